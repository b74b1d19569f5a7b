"""Numbering rows per key in order, with neighbours, however many rows a key has.

Rows are range-partitioned over the full ordering and stored with their slice and position,
so every later step sees the same slices.  Within a slice one window gives numbers and
neighbours.  A key that goes on from one slice to the next - there are fewer of these than
slices - takes its offset and its neighbours across the cut from a small table.
The ordering must be total within a key, so that retried tasks reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewell.operators.tasks import deal, session_partitions
from tradewell.session import cut_lineage

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def sequence_per_key(df: DataFrame, key: str, order: list[Column], seq: str, cols: list[str],
                     slices: int = 0) -> DataFrame:
    """Add ``seq`` = 1..n per ``key``, and ``prev_<c>`` and ``next_<c>`` of the rows next to it.

    NULL keys form one key.  ``slices`` defaults to the session's shuffle partitions.
    """
    at, ranges = F.monotonically_increasing_id(), slices or session_partitions(df.sparkSession)
    sliced = cut_lineage(df.repartitionByRange(ranges, F.col(key), *order).sortWithinPartitions(F.col(key), *order)
                         .withColumn("_at", at).withColumn("_slice", F.shiftright("_at", LOCAL_BITS)))
    here = Window.partitionBy(key, "_slice").orderBy("_at")
    rows = deal(sliced, slices, key, "_slice").withColumn("_n", F.row_number().over(here)).select(
        "*", *[F.lag(c).over(here).alias(f"prev_{c}") for c in cols], *[F.lead(c).over(here).alias(f"next_{c}") for c in cols])

    values = F.struct(F.lit(1).alias("_one"), *cols)
    # A key that goes on from the slice before is the first one of its slice.
    first = sliced.where(F.col("_at").bitwiseAND((1 << LOCAL_BITS) - 1) == 0).select(F.col(key).alias("_key")).distinct()
    going_on = sliced.join(F.broadcast(first), F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    parts = going_on.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_size"), F.min_by(values, "_at").alias("_first"),
                                              F.max_by(values, "_at").alias("_last"))
    across = Window.partitionBy(key).orderBy("_slice")
    cuts = parts.select(
        F.col(key).alias("_key"), F.col("_slice").alias("_part"), "_size",
        F.coalesce(F.sum("_size").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(across).alias("_before"), F.lead("_first").over(across).alias("_after"))
    cuts = cuts.where(F.col("_before").isNotNull() | F.col("_after").isNotNull())  # two rows a slice at most
    joined = rows.join(F.broadcast(cuts), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_slice") == F.col("_part")), "left")
    starts, ends = F.col("_n") == 1, F.col("_n") == F.col("_size")
    return joined.select(
        *df.columns, (F.col("_n") + F.coalesce("_offset", F.lit(0))).cast("long").alias(seq),
        *[x for c in cols for x in (F.when(starts, F.col(f"_before.{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}"),
                                    F.when(ends, F.col(f"_after.{c}")).otherwise(F.col(f"next_{c}")).alias(f"next_{c}"))])
