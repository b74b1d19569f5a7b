"""Scans of source tables.

A source folder holds one Parquet dataset per table, named ``<table>.parquet`` (a file
or a folder).  Daily tables carry a ``ds`` column (``yyyyMMdd`` text).  Filters on
``ds`` are plain column predicates, so Spark prunes partitions or row groups.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(src_dir: str, name: str) -> str:
    return f"{src_dir.rstrip('/')}/{name}.parquet"


def read_current(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    """Full scan of one source table."""
    return spark.read.parquet(table_path(src_dir, name))


def read_snapshot(df: DataFrame, ds: str, offset_days: int = 0) -> DataFrame:
    """One daily partition; ``offset_days=-1`` reads the day before."""
    return df.where(F.col("ds") == shift_day(ds, offset_days))


def read_history(df: DataFrame, upto: str | None = None) -> DataFrame:
    """All partitions up to and including ``upto``, or all partitions."""
    return df if upto is None else df.where(F.col("ds") <= F.lit(upto))


def read_latest_per(df: DataFrame, group: str | None = None) -> DataFrame:
    """Newest ``ds`` partition, per value of ``group`` when given.

    The newest days, one per group value, are looked up first and become literals in the
    filter, so older partitions aren't read.  Group values are few (feeds, sources).
    """
    if group is None:
        return df.where(F.col("ds") == F.lit(max_value(df, "ds")))
    last = F.array_max(F.collect_set("ds"))  # days are few; a plain maximum of texts would sort all rows
    newest = [(r[group], r["ds"]) for r in df.groupBy(group).agg(last.alias("ds")).collect()]
    chosen = F.lit(False)
    for value, ds in newest:
        chosen = chosen | (F.col(group).eqNullSafe(F.lit(value)) & (F.col("ds") == F.lit(ds)))
    return df.where(F.col("ds").isin(sorted({ds for _, ds in newest if ds is not None})) & chosen)


def shift_day(ds: str, days: int) -> str:
    return (datetime.strptime(ds, "%Y%m%d") + timedelta(days=days)).strftime("%Y%m%d")


def day_start(ds: str, days: int = 0) -> Column:
    """Midnight of ``ds`` plus ``days`` as a ``timestamp_ntz`` literal."""
    d = datetime.strptime(ds, "%Y%m%d") + timedelta(days=days)
    return F.lit(d).cast("timestamp_ntz")


def max_value(df: DataFrame, col: Column | str) -> object:
    """Largest value of one column (a single-row aggregate)."""
    return df.agg(F.max(col).alias("m")).first()["m"]


def latest_day(spark: SparkSession, src_dir: str, name: str = "ord_header") -> str:
    """The newest ``ds`` of a daily table: the default business date of a run."""
    return max_value(read_current(spark, src_dir, name), "ds")


def pick_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    ``row_number() == 1`` lets Spark insert a per-partition top-1 before the
    shuffle, so only one candidate per key and map task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
