"""Similarity joins and repeated passages against brute force, odd rows included."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradewell.llm.embeddings import SENT_ROWS, link_embeddings, send_to_cells
from tradewell.llm.graph import connected_components
from tradewell.llm.jaccard import agreement_keys, bitmaps, join_similar, keep_one_each, possible_links
from tradewell.llm.tables import mark_possible
from tradewell.llm.repeats import remove_repeats, repeated_passages

DOCS = "doc_id long, text string, kept string, component long"


def components(n: int, links) -> list[int]:
    parent = list(range(n))

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in links:
        x, y = sorted((root(a), root(b)))
        parent[y] = x
    return [root(a) for a in range(n)]


def smallest_ids(ids: list, roots: list[int]) -> list:
    least: dict = {}
    for i, r in zip(ids, roots):
        if i is not None:
            least[r] = min(least.get(r, i), i)
    return [least.get(r) for r in roots]


def ordered(rows) -> list:
    return sorted(map(tuple, rows), key=repr)


def near_copies(seed: int) -> list[tuple]:
    """Texts made up for the test: near copies of one text, tiny texts, odd rows."""
    rng = random.Random(seed)
    base = [f"w{rng.randint(0, 500)}" for _ in range(60)]
    texts = []
    for _ in range(250):
        words = list(base)
        for _ in range(rng.randint(0, 8)):
            words[rng.randrange(60)] = f"v{rng.randint(0, 99999)}"
        texts.append(" ".join(words[:rng.choice([50, 58, 60, 60])]))
    texts += [" ".join(rng.choices("a b C c d".split(), k=rng.randint(0, 9))) for _ in range(80)]
    rows = [(k, t, "x", k) for k, t in enumerate(texts)]
    return rows + [(None, texts[0], None, None), (3, texts[3], "x", 3), (3, "other words", "x", 3), (900, None, None, None),
                   (901, " \t\n", None, None), (902, "é " * 20000, None, None), (903, "É " * 20000, None, None)]


def brute_jaccard(rows, percent, words):
    sets, holders, links = [], defaultdict(list), []
    for k, (_, text, *_) in enumerate(rows):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[a:a + words]) for a in range(max(1, len(found) - words + 1))} if found else set())
        shared = Counter(j for g in sets[k] for j in holders[g])
        links += [(k, j) for j, n in shared.items() if 100 * n >= percent * (len(sets[k]) + len(sets[j]) - n)]
        for g in sets[k]:
            holders[g].append(k)
    ids = [r[0] for r in rows]
    return list(zip(ids, map(len, sets), smallest_ids(ids, components(len(rows), links))))


@pytest.mark.parametrize("percent,words,block_sets", [(90, 3, 4096), (80, 5, 4096), (80, 3, 60)])
def test_similar_texts_are_connected(spark, percent, words, block_sets):
    rows = near_copies(3)
    got = join_similar(spark.createDataFrame(rows, DOCS), percent, words, block_sets)
    assert ordered(got.select("doc_id", "n_shingles", "component_id").collect()) == ordered(brute_jaccard(rows, percent, words))


def test_one_of_each_group_stays(spark):
    rows = [r for r in near_copies(4) if r[1] != "other words"]  # so that each group has an id of its own
    kept = keep_one_each(spark.createDataFrame(rows, DOCS))
    groups = brute_jaccard(rows, 80, 5)
    assert kept.columns == ["doc_id", "text", "kept", "component"]
    expected = Counter({i: 1 for _, n, i in groups if n})
    expected.update(i for i, n, _ in groups if not n)
    assert Counter(r.doc_id for r in kept.collect()) == expected


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(300)] + [(1000, k) for k in range(1001, 1200)] + [(2000, 2000), (7, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert got == {k: 0 for k in range(301)} | {k: 1000 for k in range(1000, 1200)}


def repeating_texts() -> list[tuple]:
    rng = random.Random(5)
    words = [f"w{k:03d}é" for k in range(900)]
    passages = [" ".join(rng.choices(words, k=30)) for _ in range(6)]
    rows = []
    for k in range(120):
        parts = []
        for _ in range(rng.randint(0, 5)):
            parts += [rng.choice(passages)[rng.randint(0, 40):], " ".join(rng.choices(words, k=rng.randint(0, 12)))]
        rows.append((k, " ".join(parts), None, k))
    return rows + [(300, "a" * 5000, None, 0), (301, "ab" * 900, None, 0), (302, None, None, 0), (303, "", None, 0),
                   (None, passages[0], None, None), (5, rows[5][1], None, 5), (5, passages[1] + "!", None, 5)]


@pytest.mark.parametrize("min_bytes,group_texts", [(100, 2000), (100, 4), (40, 2000)])
def test_repeated_bytes_are_cut(spark, min_bytes, group_texts):
    rows = repeating_texts()
    texts = [(r[1] or "").encode() for r in rows]
    times = Counter(t[k:k + min_bytes] for t in texts for k in range(len(t) - min_bytes + 1))
    expected = []
    for (doc_id, *_), text in zip(rows, texts):
        cut = bytearray(len(text))
        for k in range(len(text) - min_bytes + 1):
            if times[text[k:k + min_bytes]] > 1:
                cut[k:k + min_bytes] = b"\1" * min_bytes
        runs = len(re.findall(b"\1+", bytes(cut)))
        expected.append((doc_id, len(text), runs, bytes(b for b, c in zip(text, cut) if not c)))
    got = remove_repeats(spark.createDataFrame(rows, DOCS), min_bytes, group_texts)
    assert ordered((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept_bytes)) for r in got.collect()) == ordered(expected)


def test_occurrences_of_a_repeat_have_the_same_text(spark):
    docs = spark.createDataFrame(repeating_texts(), DOCS)
    text_of = {r.row_key: (r.text or "").encode() for r in docs.select(
        F.xxhash64(F.col("doc_id").cast("string"), "text").alias("row_key"), "text").collect()}
    found = defaultdict(list)
    for r in repeated_passages(docs, 100).collect():
        found[r["repeat"], r.length].append(text_of[r.row_key][r.start:r.start + r.length])
    assert found and all(len(set(same)) == 1 for same in found.values())


@pytest.mark.parametrize("cosine,cell_vectors", [(0.95, 100), (0.8, 4096)])
def test_near_vectors_are_linked(spark, cosine, cell_vectors):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(20, 8))
    rows = [(k, (centers[rng.integers(20)] + rng.normal(size=8) * rng.choice([.02, .2, .6])).tolist(), 0) for k in range(600)]
    rows += [(2000, None, 0), (2001, [0.0] * 8, 0), (2002, [float("nan")] + [1.0] * 7, 0), (2003, [None] + [1.0] * 7, 0), (2004, [], 0),
             (2005, rows[0][1], 0), (2006, rows[0][1], 0), (2006, rows[1][1], 0), (None, rows[2][1], 0), (2007, [1.0, 2.0], 0),
             (2008, [2.0, 4.0], 0), (2009, [float("inf")] + [1.0] * 7, 0)]
    by_width, links, count = defaultdict(list), [], [0] * len(rows)
    for k, (_, v, _) in enumerate(rows):
        if v and None not in v and np.isfinite(v).all() and any(v):
            by_width[len(v)].append(k)
    for chosen in by_width.values():
        unit = np.array([rows[k][1] for k in chosen])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        for a, b in np.argwhere(unit @ unit.T >= cosine).tolist():
            if a != b:
                links.append((chosen[a], chosen[b]))
                count[chosen[a]] += 1
    ids = [r[0] for r in rows]
    got = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int"), cosine, cell_vectors)
    assert ordered(got.collect()) == ordered(zip(ids, count, smallest_ids(ids, components(len(rows), links))))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert join_similar(docs).count() == 0
    assert remove_repeats(docs).count() == 0
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_possible_keys_hold_all_that_are_listed(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("row_key"), "id")
    listed = rows.where("id % 100 = 0").select("row_key")
    marked = mark_possible(rows, listed).where("possible").select("id").collect()
    assert {r.id for r in marked} >= set(range(0, 20_000, 100)) and len(marked) < 300
    assert mark_possible(rows, listed.limit(0)).where("possible").isEmpty()


@pytest.mark.parametrize("percent, size", [(80, 30), (80, 300), (80, 3000), (90, 500), (90, 9000)])
def test_similar_sets_share_a_part(percent, size):
    """Pairs that are only just similar, made up for the test, at sizes with many and with few parts."""
    rng = np.random.default_rng(size)
    missed = 0
    for _ in range(60):
        own = size * (100 - percent) // (100 + percent)  # n-grams of each set alone
        tokens = rng.integers(0, (1 << 64) - 1, size + own, dtype=np.uint64)
        pair = [np.sort(tokens[:size]), np.sort(tokens[own:])]
        row, key = agreement_keys(np.concatenate(pair), np.array([0, size, 2 * size]), percent)
        missed += not np.isin(key[row == 0], key[row == 1]).any()
    assert missed == 0


def test_vectors_that_visit_many_cells_are_sent_in_small_batches():
    rng = np.random.default_rng(3)
    vectors, centers = rng.normal(size=(2000, 64)), rng.normal(size=(100, 64))
    centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    batch = pa.record_batch({"node": np.arange(2000), "weight": np.ones(2000, np.int64), "vector": pa.array(list(vectors))})
    sent = list(send_to_cells(iter([batch]), centers, 0.95))
    assert max(b.num_rows for b in sent) <= SENT_ROWS < sum(b.num_rows for b in sent)
    assert sorted(n for b in sent for n, v in zip(b["node"].to_pylist(), b["visits"].to_pylist()) if not v) == list(range(2000))


@pytest.mark.parametrize("count", [6, 60])
def test_a_common_part_brings_only_possibly_similar_sets_together(count):
    rng = np.random.default_rng(5)
    sets = [rng.integers(0, 1 << 63, 200, dtype=np.uint64) for _ in range(count)]
    sets.append(np.concatenate([sets[2][:190], sets[0][:10]]))
    offsets = np.arange(len(sets) + 1) * 200
    a, b = possible_links(np.zeros(len(sets), np.int64), bitmaps(np.concatenate(sets), offsets), np.full(len(sets), 200), 80)
    assert [sorted(pair) for pair in zip(a.tolist(), b.tolist())] == [[2, count]]
