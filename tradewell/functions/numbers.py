"""Money and measure expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"
# Weights and totals that are only divided are narrowed to this type.
WORK = "decimal(28,8)"
EXACT = "decimal(38,18)"


def money(expr: Column, scale: int = 4, precision: int = 18) -> Column:
    """Round half-up once and cast to ``decimal(precision, scale)``."""
    return F.round(expr, scale).cast(f"decimal({precision},{scale})")


def _parts(amount: Column) -> tuple[Column, Column]:
    """An amount's first four decimals, rounded down, and the rest, both exact.

    A decimal product has no room for 18 decimals next to large amounts, so the two are
    multiplied apart.  Amounts may have 14 digits before the point.
    """
    precise = amount.cast(EXACT)
    high = F.floor(precise, F.lit(4)).cast(MONEY)
    return high, (precise.cast("decimal(37,18)") - high).cast("decimal(18,18)")  # a digit free, so none is lost


def line_amount(price: Column, count: Column) -> Column:
    """``price`` times a whole ``count`` with all 18 decimals; NULL if either is NULL."""
    high, rest = _parts(price)
    whole = count.cast("decimal(19,0)")
    return (high * whole).cast("decimal(37,18)") + (rest * whole).cast("decimal(37,18)")


def converted(amount: Column, rate: Column) -> Column:
    """``round(amount * rate, 4)`` half-up, from all digits of both; ``rate`` has up to six decimals."""
    factor = rate.cast("decimal(18,6)")
    high, rest = _parts(F.abs(amount.cast(EXACT)))
    most = high * factor
    first = F.floor(most, F.lit(4)).cast("decimal(30,4)")
    total = money(first + F.round((most - first).cast("decimal(12,10)") + rest * factor, 4))
    return F.when(amount < 0, -total).otherwise(total).cast(MONEY)


def zero_if_null(col: Column, dtype: str = WORK) -> Column:
    return F.coalesce(col.cast(dtype), F.lit(0).cast(dtype))


VOLUME_PATTERN = r"([0-9.]+)\*([0-9.]+)\*([0-9.]+)"


def parse_volume(col: Column) -> Column:
    """``L*W*H`` text to a volume, half-up to 4 places, as is each side beforehand.

    The first ``digits*digits*digits`` match counts and surrounding text is ignored.
    No match, NULL or blank gives 0; a matched run that is not a number gives NULL.
    A volume too large for the money type gives NULL.
    """
    whole = F.regexp_extract(col, VOLUME_PATTERN, 0)
    sides = [F.regexp_extract(col, VOLUME_PATTERN, i).try_cast("decimal(22,4)") for i in (1, 2, 3)]
    # In units of the fourth decimal sides are whole numbers, and so is their product, exactly.
    units = [F.try_multiply(side, F.lit(10_000).cast("decimal(5,0)")).try_cast("decimal(26,0)") for side in sides]
    product = F.try_multiply(F.try_multiply(units[0], units[1]).try_cast("decimal(38,0)"), units[2]).try_cast("decimal(38,0)")
    product = (F.round(product, -8) * F.lit("0.000000000001").cast("decimal(12,12)")).try_cast(MONEY)
    return (F.when(col.isNull() | (whole == ""), F.lit(0).cast(MONEY))
            .otherwise(product))
