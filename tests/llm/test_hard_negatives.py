"""Hard negatives against a search of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradewell.llm.hard_negatives import SortedLists, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label {}, positive_id string, block long"


def made_up_vectors(seed: int, size: int, width: int) -> list[tuple]:
    """Vectors made up for the test: clusters, many ties, odd rows."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(5, width))
    rows = []
    for k in range(size):
        v = centers[rng.integers(5)] + rng.normal(size=width) * rng.choice([0, 0.1, 1.0])
        if k % 9 == 0:
            v = np.round(v)
        rows.append((k * 3, [float(x) for x in v.astype(np.float32)], int(rng.integers(3)), "x", 1))
    good = rows[7][1]
    return rows + [(2001, None, 1, "x", 1), (2004, good, None, "x", 1), (2007, good[:-1] + [None], 1, "x", 1),
                   (2010, good[:-1] + [float("nan")], 1, "x", 1), (2013, good[:-1] + [float("inf")], 1, "x", 1),
                   (2016, [0.0] * width, 1, "x", 1), (2019, [], 1, "x", 1), (2022, good[:2], 1, "x", 1), (2025, good[1:3], 2, "x", 1),
                   (None, good, 1, "x", 1), (21, good, rows[7][2], "y", 2)]


def search_all(rows: list[tuple], is_anchor) -> list[tuple]:
    usable = {}
    for i, v, label, *_ in rows:
        if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = (np.array([math.floor(256 * x) for x in v], object), label)
    out = []
    for a, (va, la) in usable.items():
        if is_anchor(a):
            scored = sorted((-int(va @ v), i, label) for i, (v, label) in usable.items() if i != a and len(v) == len(va))
            for p, i, _ in [s for s in scored if s[2] == la][:5]:
                fits = [s for s in scored if s[2] != la and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
                out += [(a, i, n, j, -p, -s) for n, (s, j, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("kind, sizes", [("int", {}), ("string", {"block_vectors": 50, "small_block": 7, "lot_anchors": 11})])
def test_like_a_search_of_all_rows(spark, kind, sizes):
    rows = made_up_vectors(3, 400, 6)
    df = spark.createDataFrame([(i, v, label if kind == "int" or label is None else f"c{label}", a, b) for i, v, label, a, b in rows],
                               SCHEMA.format(kind))
    got = mine_hard_negatives(df, F.col("vec_id") % 6 == 0, **sizes)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = search_all(rows, lambda i: i % 6 == 0)
    assert len(expected) > 300 and sorted(map(tuple, got.collect())) == expected


def test_large_numbers_keep_all_digits(spark):
    rows = [(k, [3e5 + k, -2.5e5, 7e4 * k], k % 2, "x", 1) for k in range(30)]
    rows = [(i, [float(np.float32(x)) for x in v], *rest) for i, v, *rest in rows]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA.format("int")), F.col("vec_id") < 5)
    assert sorted(map(tuple, got.collect())) == search_all(rows, lambda i: i < 5)


def test_stops_early_when_the_best_stand_out():
    """Few candidates far ahead of the rest: most of the lists stay unread."""
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.normal(size=(20_000, 4)) * 10)
    vectors[:5] = 1000
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            read.append(np.size(key))
            return super().__getitem__(key)

    lists = SortedLists(vectors, np.arange(len(vectors)))
    lists.vectors = vectors.view(Counted)
    (ids, scores), = lists.best(np.ones(4), np.zeros(len(vectors), bool), [(-np.inf, np.inf)], 5)
    assert ids.tolist() == [0, 1, 2, 3, 4] and set(scores.tolist()) == {4000.0}
    assert sum(read) < 200


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA.format("int")), F.lit(True)).count() == 0
