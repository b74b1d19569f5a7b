"""Tokens, packing, digests, shards and classifiers on small tables, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_root
from tradewell.llm import bpe, exact_dedup, language, packing, quality, sharding, toxicity
from tradewell.session import scratch_path

DOCS = "doc_id long, text string, digest string, shard long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts() -> list[tuple]:
    rng = random.Random(1)
    signs = list("ab's't'rellvemd  \n\t'''12!?é中½' 　ó🙂")
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(400)]
    texts += ["The cat's toys, we'll see.", "a<|endoftext|> b <|endoftext|>", "<|endoftext|><|endoftext|>", "x  <|endoftext|>'s",
              " ".join(rng.choices(["some", "longer", "words"], k=6000)), "", None]
    return [(k, t, "x", k) for k, t in enumerate(texts)] + [(None, "no id", None, None), (1, texts[1], "x", 1), (1, "again", "x", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_texts(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [(r[0], tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in odd_texts()]


def test_encoding_equals_the_tokenizer_and_decodes_back(docs, expected_ids):
    definition = bpe.read_definition(TOKENIZER)
    got = bpe.decode(bpe.encode(docs, definition, lot_bytes=3000), definition).collect()
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got), key=repr) == sorted(expected_ids, key=repr)
    assert Counter((r.doc_id, r.decoded) for r in got) == Counter((r[0], r[1] or "") for r in odd_texts())


def test_encoding_when_rows_move_between_readings(docs, expected_ids):
    """Lots that differ from one reading to the next find no answers and still get their ids."""
    def shuffle(batches):
        for batch in batches:
            yield batch.take(pa.array(np.random.default_rng().permutation(batch.num_rows)))

    moved = docs.select("doc_id", "text").mapInArrow(shuffle, "doc_id long, text string")
    got = bpe.encode(moved, bpe.read_definition(TOKENIZER), lot_bytes=3000).collect()
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got), key=repr) == sorted(expected_ids, key=repr)


def test_encoding_inside_a_task_holds_little_text():
    texts = [f"word{k} " * 10_000 for k in range(40)] + [None, ""]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())})
    found, tokenizer = [], Tokenizer.from_file(TOKENIZER)
    for rows, ids, offsets in bpe.encode_blocks(iter([batch]), bpe.vocabulary(bpe.read_definition())):
        assert sum(len(t or "") for t in rows.column("text").to_pylist()) <= 1 << 20
        found += [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    assert found == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packed_pieces_fill_sequences_without_gaps(docs, expected_ids):
    pieces = packing.pack(docs, bpe.read_definition(TOKENIZER), capacity=64).collect()
    expected, sequences = Counter(), defaultdict(list)
    for doc_id, ids in expected_ids:
        ids = ids + [packing.END_ID]
        low, high, number = 0, len(ids) % 64 or 64, 0
        while low < len(ids):
            expected[doc_id, number, low, high - low, zlib.crc32(np.array(ids[low:high], "<u4").tobytes())] += 1
            low, high, number = high, high + 64, number + 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in pieces) == expected
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist() and sum(n for _, n in parts) <= 64
    assert len(sequences) <= 1.02 * -(-sum(r.length for r in pieces) // 64) + 1


def test_packing_plan_places_every_piece_once():
    rng = random.Random(2)
    histogram = {n: rng.randint(1, 500) for n in rng.sample(range(1, 101), 60)}
    used, ranks = Counter(), defaultdict(list)
    for length, low, high, first, offset in packing.plan_packing(histogram, 100):
        ranks[length] += range(low, high)
        for k in range(high - low):
            used[first + k] += length
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in histogram.items()}
    assert max(used.values()) <= 100


def test_exact_copies_and_later_batches(spark):
    rows = [(3, "a  b"), (2, "a\tb"), (2, "a\tb"), (None, "a b"), (7, None), (6, ""), (9, "c"), (10, "a b "), (8, "x" * 100000)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], DOCS)
    got = exact_dedup.deduplicate(docs).collect()
    assert sorted((r.keep_id, r.group_size, r.kept) for r in got) == sorted(
        [(2, 4, True)] + [(2, 4, False)] * 3 + [(6, 2, True), (6, 2, False), (9, 1, True), (10, 1, True), (8, 1, True)])
    assert {r.text_sha256 for r in got if r.doc_id == 3} == {hashlib.sha256(b"a b").hexdigest()}
    index = exact_dedup.DigestIndex(spark, scratch_path(spark, "index"), buckets=4)
    assert exact_dedup.deduplicate(docs, index).where("kept").count() == 5
    more = exact_dedup.deduplicate(spark.createDataFrame([(1, "a b", "x", 0), (4, "new", "x", 0)], DOCS), index)
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in more.collect()) == [(1, 2, False), (4, 4, True)]
    assert index.rows().count() == 6


def test_a_batch_run_again_keeps_the_same_documents(spark):
    index = exact_dedup.DigestIndex(spark, scratch_path(spark, "index"), buckets=4)
    batch = spark.createDataFrame([(i, t, "x", 0) for i, t in [(5, "a b"), (5, "a b"), (6, "a  b"), (7, "c"), (None, "d")]], DOCS)
    first = sorted(exact_dedup.deduplicate(batch, index).collect(), key=repr)
    assert [r.doc_id for r in first if r.kept] == [5, 7, None]
    assert sorted(exact_dedup.deduplicate(batch, index).collect(), key=repr) == first
    wider = batch.union(spark.createDataFrame([(1, "a b", "x", 0)], DOCS))
    again = exact_dedup.deduplicate(wider, index).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0) for r in again if r.kept) == [(0, 0), (5, 5), (7, 7)]
    assert index.rows().count() == 3


def test_shards_are_even_and_gapless(docs):
    got = sharding.assign_shards(docs, shards=7, virtual_nodes=8).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(got) == len(odd_texts()) and len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in odd_texts())
    moved = sharding.assign_shards(docs.repartition(5, "text"), shards=7, virtual_nodes=8).collect()
    assert Counter(moved) == Counter(got)


def test_full_shards_pass_documents_clockwise():
    plan = sharding.plan_overflow([5, 0, 1], [0, 1, 2], [2, 2, 2])
    assert sorted((arc, shard, high - low) for arc, low, high, shard, *_ in plan) == [(0, 0, 2), (0, 1, 2), (0, 2, 1), (2, 2, 1)]


def test_held_out_accuracy(spark):
    src_dir = f"{data_root()}/sf0.1"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{src_dir}/documents.parquet").select("doc_id", "lang").collect()}
    got = [r for r in language.document_languages(spark, src_dir).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in got) > 0.95 * len(got)
    labels = {r.doc_id: r for r in spark.read.parquet(f"{src_dir}/labels.parquet").collect()}
    got = [(truth[r.doc_id], r.predicted, labels[r.doc_id].toxic) for r in toxicity.document_toxicity(spark, src_dir).collect()
           if r.held_out and r.doc_id in labels]
    assert sum(p > t for _, p, t in got) < 0.02 * len(got)
    for lang in ("en", "fr", "es", "de"):
        found = [p for k, p, t in got if k == lang and t]
        assert sum(found) > 0.75 * len(found) > 0, lang
    got = [(r.kept, labels[r.doc_id].quality) for r in quality.document_quality(spark, src_dir).collect()
           if r.doc_id in labels and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert sum(k == q for k, q in got) > 0.97 * len(got)


def test_copies_take_one_place_in_a_dictionary(spark):
    texts = ["one", "two", "three", "four"]
    labelled = spark.createDataFrame([(t, "en") for t in texts for _ in range(50)], "text string, lang string")
    assert sorted(language.learn_dictionaries(labelled, passages=4)["en"].decode().split()) == sorted(texts)


def test_classifiers_answer_odd_rows(spark, docs):
    dictionaries = {"en": b"the cat and the dog " * 20, "de": b"der hund und die katze " * 20}
    texts = spark.createDataFrame([(1, "the dog and the cat", "", 0), (2, "und die katze und der hund", "", 0), (3, "12 !", "", 0),
                                   (4, None, "", 0)], DOCS)
    assert {r.doc_id: r.best_lang for r in language.identify(texts, dictionaries).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert language.identify(docs, {}).where("best_lang = 'und' and score = 0").count() == len(odd_texts())
    nothing = spark.createDataFrame([], "text string, label int")
    assert toxicity.find_toxic(docs, toxicity.fit(docs, nothing)).where("score < 0.5").count() == len(odd_texts())
    assert quality.grade(docs, quality.fit(nothing)).where("kept").count() == len(odd_texts())


def test_texts_that_are_passed_on_travel_once(spark, docs):
    model = quality.fit(spark.createDataFrame([("good text", 1), ("bad text", 0)], "text string, label int"))
    found = quality.grade(docs, model, payload=True)
    assert found._jdf.queryExecution().analyzed().child().output().size() == 1
    graded = ["doc_id", "expected_grade", "top_chance", "kept"]
    key = lambda row: str(row)
    assert sorted(found.select(graded).collect(), key=key) == sorted(quality.grade(docs, model).select(graded).collect(), key=key)
    assert sorted(found.select("doc.*").collect(), key=key) == sorted(docs.collect(), key=key)


def test_three_grades_are_ordered(spark):
    words = ["bad", "fair", "good"]
    sample = spark.createDataFrame([(f"{words[k % 3]} {k} text", k % 3) for k in range(300)], "text string, label int")
    model = quality.fit(sample)
    docs = spark.createDataFrame([(k, f"{w} text", "", 0) for k, w in enumerate(words)], DOCS)
    grades = [r.expected_grade for r in quality.grade(docs, model).orderBy("doc_id").collect()]
    assert grades == sorted(grades) and grades[0] < 0.7 and grades[2] > 1.3 and (np.diff(model.thresholds) >= 0).all()


def test_maximal_segments_are_found():
    score = np.array([-1, 3, -1, 2, -5, 4, -1, -1, 1, -9, 2], float)
    assert toxicity.maximal_segments(score) == [(1, 4, 4.0), (5, 6, 4.0), (8, 9, 1.0), (10, 11, 2.0)]


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    src_dir = f"{data_root()}/sf0.01"
    docs = spark.read.parquet(f"{src_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = str(tmp_path / name.replace(" ", "_"))
        stage(spark, docs, src_dir).write.parquet(out)
        docs = spark.read.parquet(out)
        assert docs.columns == columns and 0.8 * before < docs.count() <= before
        before = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, src_dir)
    assert pieces.select("doc_id").distinct().count() == before


def test_pipeline_stages_take_empty_tables(spark):
    src_dir = f"{data_root()}/sf0.001"
    docs = spark.read.parquet(f"{src_dir}/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, src_dir).count() == 0
