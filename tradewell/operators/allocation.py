"""Allocating parcel fees to lines.

Two rules exist.  ``allocate_rounded``: each line gets ``round(share, 4) * fee``, parts
need not add up.  ``allocate_exact``: every line but the last (by a text order) gets
the rounded share and the last takes the remainder, so parts add up exactly; a group
whose weights sum to 0 is split equally.  The rate is rounded before it multiplies a
fee.  Group sums are unordered window aggregates over one shuffle by the group key;
callers route sentinel group keys (unpacked lines) around these windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewell.functions.numbers import MONEY, WORK, money, zero_if_null

RATE = "decimal(18,4)"


def _zero(dtype: str = MONEY) -> Column:
    return F.lit(0).cast(dtype)


def share(weight: Column, total: Column) -> Column:
    """``round(weight / total, 4)`` half-up; 0 when the total is 0 or NULL."""
    ratio = F.try_divide(weight.cast(WORK), total.cast("decimal(30,8)"))
    return F.when(F.coalesce(total, _zero(WORK)) == 0, _zero(RATE)).otherwise(money(ratio)).cast(RATE)


def allocate_rounded(df: DataFrame, rate: Column, fees: list[str], prefix: str = "alloc_") -> DataFrame:
    """``alloc_F = round(rate * F, 4)`` with NULL fees as 0."""
    return df.select("*", *[money(rate.cast(RATE) * zero_if_null(F.col(f), MONEY)).alias(f"{prefix}{f}")
                            for f in fees])


def allocate_exact(df: DataFrame, group: str, weight: Column, order: Column, fees: list[str],
                   prefix: str = "alloc_") -> DataFrame:
    """Exact allocation within ``group``; adds ``alloc_rate`` and ``alloc_<fee>``."""
    whole = Window.partitionBy(group)
    ordered = Window.partitionBy(group).orderBy(order)
    w = zero_if_null(weight)
    staged = df.select("*", w.alias("_w"),
                       F.count(F.lit(1)).over(whole).alias("_n"),
                       F.sum(w).over(whole).alias("_sum"),
                       F.row_number().over(ordered).alias("_rn"))
    equal = money(F.lit(1).cast("decimal(20,8)") / F.col("_n").cast("decimal(20,0)")).cast(RATE)
    raw = F.when(F.col("_sum") == 0, equal).otherwise(share(F.col("_w"), F.col("_sum")))
    staged = staged.withColumn("_raw", raw).withColumn("_last", F.col("_rn") == F.col("_n"))
    others_rate = F.sum(F.when(~F.col("_last"), F.col("_raw"))).over(whole)
    rate = F.when(F.col("_last"), F.lit(1).cast(RATE) - F.coalesce(others_rate, _zero(RATE))).otherwise(F.col("_raw"))
    staged = staged.withColumn("alloc_rate", rate.cast(RATE))
    cols = []
    for f in fees:
        fee = zero_if_null(F.col(f), MONEY)
        part = money(F.col("_raw") * fee)
        others = F.coalesce(F.sum(F.when(~F.col("_last"), part)).over(whole), _zero())
        cols.append(F.when(F.col("_last"), (fee - others).cast(MONEY)).otherwise(part).alias(f"{prefix}{f}"))
    return staged.select("*", *cols).drop("_w", "_n", "_sum", "_rn", "_raw", "_last")


def allocate_physical(rate: Column, weight: Column, volume_on: Column) -> tuple[Column, Column]:
    """Allocated weight when the parcel bills by weight, allocated volume when it bills by
    volume (``volume_on`` = 1); the other is 0."""
    product = money(rate.cast(RATE) * zero_if_null(weight, MONEY))
    by_volume = F.coalesce(volume_on, F.lit(0)) == 1
    return (F.when(by_volume, _zero()).otherwise(product), F.when(by_volume, product).otherwise(_zero()))
