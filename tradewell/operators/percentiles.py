"""Exact percentiles per group, however large a group is."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: list[str], value: str, shares: dict[str, float], width: int,
                      between: bool = True) -> DataFrame:
    """Percentiles of a whole-number column by linear interpolation between neighbours in order.

    Without ``between`` share p of n values is the ceil(p * n)-th smallest itself.

    ``shares`` names the result columns and their shares, such as ``{"p90": 0.9}``.  Values are
    counted in steps of ``width`` first; only values in the steps that hold a wanted place are
    then counted singly.  No group is brought together or sorted as a whole.  NULLs are left out.
    """
    step = F.floor(F.col(value) / width).alias("_step")
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"), step)
    steps = rows.groupBy(*keys, "_step").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*keys)
    earlier = lambda *by: Window.partitionBy(*keys, *by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("_before", F.coalesce(F.sum("_n").over(earlier("_step")), F.lit(0))).withColumn("_last", F.sum("_n").over(whole) - 1)
    places = []
    for name, share in shares.items():
        if not between:
            nth = F.ceil((F.col("_last") + 1) * F.lit(Decimal(str(share))))
            places.append(F.struct(F.lit(name).alias("name"), (nth - 1).cast("long").alias("place"), F.lit(1.0).alias("weight")))
            continue
        at = F.col("_last") * F.lit(float(share))
        part = at - F.floor(at)
        places += [F.struct(F.lit(name).alias("name"), F.floor(at).alias("place"), (1 - part).alias("weight")),
                   F.struct(F.lit(name).alias("name"), (F.floor(at) + 1).alias("place"), part.alias("weight"))]
    inside = lambda first, count: lambda p: (p["place"] >= F.col(first)) & (p["place"] < F.col(first) + F.col(count)) & (p["weight"] > 0)
    wanted = steps.withColumn("_places", F.filter(F.array(*places), inside("_before", "_n"))).where(F.size("_places") > 0)
    single = rows.join(wanted.drop("_n", "_last"), [*keys, "_step"]).groupBy(*keys, "_step", "_value").agg(
        F.count(F.lit(1)).alias("_n"), F.first("_before").alias("_before"), F.first("_places").alias("_places"))
    single = single.withColumn("_first", F.col("_before") + F.coalesce(F.sum("_n").over(earlier("_step", "_value")), F.lit(0)))
    hit = single.select(*keys, "_value", F.explode(F.filter("_places", inside("_first", "_n"))).alias("p"))
    return hit.groupBy(*keys).agg(*[F.sum(F.when(F.col("p.name") == name, F.col("_value") * F.col("p.weight"))).alias(name) for name in shares])
