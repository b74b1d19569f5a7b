"""Key predicates and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SENTINELS = ("-99", "未知")


def valid_key(col: Column, sentinels=DEFAULT_SENTINELS) -> Column:
    """Not NULL, not blank after trim and not a sentinel value."""
    return (col.isNotNull() & (F.trim(col) != "") & ~F.trim(col).isin(*sentinels))


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by '|', a NULL part written '-99'."""
    parts = [F.coalesce(c.cast("string"), F.lit("-99")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))
