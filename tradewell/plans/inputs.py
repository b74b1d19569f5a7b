"""Access to the raw source tables of one source folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tradewell.sources.tables import max_value, read_current


class Sources:
    """Lazily opened source tables of ``src_dir`` (one Parquet dataset per table)."""

    def __init__(self, spark: SparkSession, src_dir: str):
        self.spark = spark
        self.src_dir = src_dir

    def table(self, name: str) -> DataFrame:
        return read_current(self.spark, self.src_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def bizdate(self) -> str:
        """Default business date: the newest day of the native-order change capture."""
        return max_value(self.table("ord_header"), "ds")


def resolve_bizdate(src: Sources, bizdate: str | None) -> str:
    return bizdate or src.bizdate
