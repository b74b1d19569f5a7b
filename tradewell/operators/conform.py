"""Shaping a source to a column specification."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewell.functions.codes import to_code, to_flag


@dataclass(frozen=True)
class Field:
    """One target column.

    ``source`` names the source column, the target's own name by default.  ``kind`` is a Spark
    type, ``flag`` (0 or 1) or ``code`` (whole number, -1 if unreadable).  ``default`` replaces
    NULL and, for text, blank values.
    """

    name: str
    kind: str = "string"
    source: str | None = None
    default: object = None


def find_column(columns: list[str], wanted: str) -> str | None:
    """The column called ``wanted``: by exact name, else ignoring case and underscores, else none.

    An inexact name that fits several columns is an error.
    """
    if wanted in columns:
        return wanted
    plain = lambda name: name.replace("_", "").lower()
    found = [c for c in columns if plain(c) == plain(wanted)]
    if len(found) > 1:
        raise ValueError(f"{wanted} may be any of {', '.join(found)}")
    return found[0] if found else None


def conform(df: DataFrame, fields: list[Field]) -> DataFrame:
    """Rename, cast and order the columns of ``df`` as ``fields`` say; unreadable values are NULL.

    A field without a source column is NULL, or its default.  Other columns are dropped.
    """
    return df.select(*[_column(df, f).alias(f.name) for f in fields])


def _column(df: DataFrame, field: Field) -> Column:
    found = find_column(df.columns, field.source or field.name)
    value = F.lit(None) if found is None else F.col(f"`{found}`")
    if field.kind == "flag":
        return to_flag(value)
    if field.kind == "code":
        return to_code(value)
    value = value.cast("string") if field.kind == "string" else value.try_cast(field.kind)
    if field.default is None:
        return value
    if field.kind == "string":
        value = F.when(F.trim(value) != "", value)
    return F.coalesce(value, F.lit(field.default).cast(field.kind))
