"""Power-of-two sequences against the tokenizer itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tradewell.llm.binary_pieces import binary_lengths, cut_binary, read_word_definition, write_buckets

#: Texts made up for the test.
TEXTS = ["", None, " \t\n", "It's ONE'S they'LL 42 12345 ÀÉ é ﬁ Σίσυφος İstanbul", "<|endoftext|>and<|startoftext|> <|ENDOFTEXT|>",
         "a b　c d\u0085e ́x", "中文没有空格" * 50, "x" * 3000, "👩‍👩‍👧 !!?? #$% \x00\x1f", "long " * 60_000]


@pytest.fixture(scope="module")
def sequences(spark):
    rng = random.Random(2)
    rows = [(k, t, "y", 5) for k, t in enumerate(TEXTS)] + [(None, "no id", "y", 5), (3, "an id again", "y", 5)]
    rows += [(100 + k, " ".join(rng.choice(["Haus", "über", "It's", "n°7", "end."]) for _ in range(rng.randint(0, 4000))), "y", 5)
             for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, length long")
    return rows, cut_binary(docs.repartition(3), read_word_definition())


def test_sequences_hold_the_tokens(sequences):
    rows, cut = sequences
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = sorted(([i is None, i or 0], tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t, *_ in rows)
    found = cut.collect()
    documents, at = [], 0
    for r in sorted(found, key=lambda r: (r.sequence_id & (1 << 58) - 1)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.length in {1 << k for k in range(12)}
        assert r.start == at
        documents.append([[r.doc_id is None, r.doc_id or 0], ids]) if not at else documents[-1][1].extend(ids)
        at = (at + r.length) % r.doc_tokens
    assert sorted(documents) == [list(e) for e in expected]
    assert len({r.sequence_id for r in found}) == len(found)
    ranges = {}
    for r in found:
        ranges.setdefault(r.length, []).append(r.sequence_id)
    bounds = [(min(v), max(v)) for _, v in sorted(ranges.items())]
    assert all(a[1] < b[0] for a, b in zip(bounds, bounds[1:]))


def test_lengths():
    assert binary_lengths(5000, 2048) == [2048, 2048, 512, 256, 128, 8]
    assert binary_lengths(2048, 2048) == [2048] and binary_lengths(1, 2048) == [1]


def test_no_documents_and_wrong_length(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert cut_binary(docs, read_word_definition()).count() == 0
    with pytest.raises(ValueError):
        cut_binary(docs, read_word_definition(), longest=1000)


def test_buckets(spark, sequences, tmp_path):
    write_buckets(sequences[1], f"{tmp_path}/buckets")
    counts = spark.read.parquet(f"{tmp_path}/buckets").groupBy("length").count().collect()
    assert {r["length"] for r in counts} >= {1, 2048} and sum(r["count"] for r in counts) == sequences[1].count()
