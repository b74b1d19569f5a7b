"""Hard negatives for contrastive training, found by the threshold algorithm.

A hard negative of an anchor and a positive has another label but scores nearly as high.
Candidates are dealt into blocks; a block sorts its candidates by each component.  An anchor
reads all lists at once, each from the end where its own component's sign makes products
largest, and scores every candidate when it first meets it.  The last values read bound the
score of any candidate not met yet, so the search ends once that bound is strictly below the
worst score it would keep.  Blocks are searched apart and their best candidates merged, so
neither a block nor a lot of anchors depends on the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewell.llm.tables import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LOW_PERCENT, HIGH_PERCENT = 50, 95
BLOCK_VECTORS = 1 << 16
SMALL_BLOCK = 1 << 12  # smaller blocks than this wouldn't repay another task
LOT_ANCHORS = 1 << 14
FIRST_DEPTH = 16
EXACT = 1 << 53  # whole numbers up to here are exact as doubles


class SortedLists:
    """Candidates with a list per component, sorted by that component."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def best(self, anchor: np.ndarray, skip: np.ndarray, windows: list[tuple[float, float]], k: int
             ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best candidates whose score lies in each window, by score, then id.

        ``skip`` marks candidates that don't count.
        """
        size, met = len(self.ids), skip.copy()
        found = [(np.empty(0, np.int64), np.empty(0, self.vectors.dtype)) for _ in windows]
        rising, falling = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        done, depth = 0, min(FIRST_DEPTH, size)
        if not len(rising) and not len(falling):
            done = depth = size  # every score is 0
        while True:
            here = np.zeros(size, bool)
            if done == size:
                here[:] = True
            here[self.order[rising, size - depth:size - done]] = True
            here[self.order[falling, done:depth]] = True
            new = np.flatnonzero(here & ~met)
            met[new] = True
            scores = self.vectors[new] @ anchor
            for w, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                ids, values = (np.concatenate(x) for x in zip(found[w], (self.ids[new[inside]], scores[inside])))
                if len(values) > k:
                    enough = values >= np.partition(values, -k)[-k]
                    ids, values = ids[enough], values[enough]
                first = np.lexsort((ids, -values))[:k]
                found[w] = ids[first], values[first]
            bound = self.values[rising, size - depth] @ anchor[rising] + self.values[falling, depth - 1] @ anchor[falling]
            if depth == size or all(bound < (values[-1] if len(values) == k else low)
                                    for (_, values), (low, _) in zip(found, windows)):
                return found
            done, depth = depth, min(2 * depth, size)


def _whole_numbers(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Vectors as whole numbers of 1/256, as doubles if no sum of products can lose a digit."""
    found = []
    for column in columns:
        flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        found.append(np.floor(SCALE * flat.reshape(len(column), -1)))
    largest = max(float(np.abs(v).max(initial=0)) for v in found)
    return found if largest ** 2 * found[0].shape[1] < EXACT else [v.astype(np.int64) for v in found]


def _search(anchors: DataFrame, rows: DataFrame, blocks: int, lots: int, task, schema: str) -> DataFrame:
    """Let every anchor meet every candidate: each lot of anchors visits each block once."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    lot = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(lots)).alias("lot")
    every = lambda n, name: F.explode(F.expr(f"sequence(0L, {n - 1}L)")).alias(name)
    cells = ["width", "block", "lot"]
    return (rows.select("*", block, every(lots, "lot")).groupBy(*cells)
            .cogroup(anchors.select("*", lot, every(blocks, "block")).groupBy(*cells)).applyInArrow(task, schema))


def _positives(k: int):
    def task(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: list[tuple[int, np.ndarray, np.ndarray]] = []
        if rows.num_rows and anchors.num_rows:
            vectors, wanted = _whole_numbers(rows.column("embedding"), anchors.column("embedding"))
            ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            anchor_ids, anchor_labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
            for label in np.unique(anchor_labels):
                same = labels == label
                if same.any():
                    lists = SortedLists(vectors[same], ids[same])
                    for a in np.flatnonzero(anchor_labels == label):
                        out += [(anchor_ids[a], *x) for x in lists.best(wanted[a], lists.ids == anchor_ids[a], [(-np.inf, np.inf)], k)]
        return pa.table({"anchor_id": pa.array(np.repeat([o[0] for o in out], [len(o[1]) for o in out]), pa.int64()),
                         "positive_id": _joined(o[1] for o in out), "positive_score": _joined(o[2] for o in out)})
    return task


def _negatives(k: int, low: int, high: int):
    def task(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        keys, found = [], []
        if rows.num_rows and anchors.num_rows:
            vectors, wanted = _whole_numbers(rows.column("embedding"), anchors.column("embedding"))
            labels = rows.column("label").to_numpy()
            lists = SortedLists(vectors, rows.column("vec_id").to_numpy())
            for a, (anchor, label, positives) in enumerate(zip(*(anchors.column(c).to_pylist() for c in ("vec_id", "label", "positives")))):
                # No score of a whole number is lost: ceil of the lower and floor of the upper bound.
                windows = [(-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in positives]
                for p, best in zip(positives, lists.best(wanted[a], labels == label, windows, k)):
                    keys.append((anchor, p["positive_id"], p["positive_score"]))
                    found.append(best)
        repeat = np.repeat(np.array(keys, np.int64).reshape(-1, 3), [len(f[0]) for f in found], axis=0)
        return pa.table({"anchor_id": repeat[:, 0], "positive_id": repeat[:, 1], "negative_id": _joined(f[0] for f in found),
                         "positive_score": repeat[:, 2], "negative_score": _joined(f[1] for f in found)})
    return task


def _joined(arrays: Iterator[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *(a.astype(np.int64) for a in arrays)])


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        low: int = LOW_PERCENT, high: int = HIGH_PERCENT, block_vectors: int = BLOCK_VECTORS,
                        small_block: int = SMALL_BLOCK, lot_anchors: int = LOT_ANCHORS) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on
    ``vec_id``.  Components count as whole numbers of 1/256, rounded down, and the score of two
    rows is their inner product, which must fit 64 bits.  Positives are the rows of the
    anchor's label with the highest scores; negatives are those of another label whose score is
    ``low`` to ``high`` percent of the positive's.  Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; a positive without negatives has no row.  Rows with a NULL id, label,
    vector or component, an empty vector or a component that isn't finite take no part; of rows
    with one id, one does; vectors of different lengths don't meet.  An empty table gives no
    rows.  Other columns are ignored, whatever their names.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    row = F.min(F.struct(F.size("embedding").alias("width"), F.xxhash64("label").alias("label"), "embedding"))
    rows = stored(usable.groupBy("vec_id").agg(row.alias("row")).select("vec_id", "row.*"), "labelled_vectors")
    anchors = rows.where(is_anchor)
    count, asked = rows.count(), anchors.count()
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-count // block_vectors), min(tasks, -(-count // small_block)), 1)
    lots = max(-(-asked // lot_anchors), 1)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = _search(anchors, rows, blocks, lots, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))  # at most five
    asking = stored(anchors.join(near, "vec_id"), "anchors")

    found = _search(asking, rows, blocks, lots, _negatives(negatives, low, high),
                    "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", F.col("rank").cast("long"), "negative_id", "positive_score", "negative_score"))
