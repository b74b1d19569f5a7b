"""Connected components of a graph given as a table of links.

Links are first contracted within each batch of a task, then large-star and small-star
steps replace every node's neighbours by smaller ones until each component is a star around
its smallest node.  The steps are joins and partial aggregates, so a node with very many
links is split like any skewed join key, and no component is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewell.llm.tables import stored


def contract(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links ``a``-``b`` with the smallest node that they connect it to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        following = label.copy()
        np.minimum.at(following, label[left], low)
        np.minimum.at(following, label[right], low)
        following = following[following]
        if np.array_equal(following, label):
            return nodes, nodes[label]
        label = following


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            node, root = contract(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.record_batch({"a": node[node != root], "b": root[node != root]})


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for each node that has links.

    ``links`` has two columns of 64-bit integers; direction, repeats and loops don't matter.
    """
    edges = stored(links.toDF("a", "b").where("a <> b").mapInArrow(_contract_batches, "a long, b long").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(smaller, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(smaller).where("a <> b").distinct())
        following = stored(small, "links")
        same = [e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() for e in (edges, following)]
        if same[0] == same[1]:
            return following.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                following.select("b", "b").distinct())
        edges = following
