"""Snapshot merges and per-column latest values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_snapshot(delta: DataFrame, previous: DataFrame, keys: list[str],
                   columns: list[str] | None = None) -> DataFrame:
    """Full outer merge: per column, today's non-NULL value wins over yesterday's.

    Rows are never deleted and a set value never returns to NULL.
    """
    columns = columns or [c for c in delta.columns if c not in keys]
    d, p = delta.alias("d"), previous.alias("p")
    cond = [F.col(f"d.{k}") == F.col(f"p.{k}") for k in keys]
    out = d.join(p, cond, "full_outer")
    return out.select(*[F.coalesce(F.col(f"d.{k}"), F.col(f"p.{k}")).alias(k) for k in keys],
                      *[F.coalesce(F.col(f"d.{c}"), F.col(f"p.{c}")).alias(c) for c in columns])


def latest_non_null(col: str, order: list[Column]) -> Column:
    """Aggregate: the value of ``col`` from the row with the greatest ``order`` among rows
    where ``col`` is not NULL; NULL when all are NULL.  Partially aggregated."""
    return F.max(F.when(F.col(col).isNotNull(), F.struct(*order, F.col(col).alias("_v"))))["_v"]


def merge_max(delta: DataFrame, previous: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Full outer merge keeping the greater of the two values per column."""
    d, p = delta.alias("d"), previous.alias("p")
    cond = [F.col(f"d.{k}") == F.col(f"p.{k}") for k in keys]
    out = d.join(p, cond, "full_outer")
    return out.select(*[F.coalesce(F.col(f"d.{k}"), F.col(f"p.{k}")).alias(k) for k in keys],
                      *[F.greatest(F.col(f"d.{c}"), F.col(f"p.{c}")).alias(c) for c in columns])
