"""When parcels under way will arrive, judged by those that already did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions.text import strip
from tradewell.functions.times import from_epoch
from tradewell.operators.percentiles import exact_percentiles
from tradewell.plans.inputs import Sources, resolve_bizdate
from tradewell.plans.parcels import newest_parcels
from tradewell.plans.publish import publish_table
from tradewell.sources.tables import day_start

ROUTE = ["exprs_nm", "line_nm", "rcv_cntry"]

#: What a parcel may be compared with, closest first, and the names that must agree.
BASES = {"ROUTE": ROUTE, "LINE": ["line_nm"], "ALL": []}

#: Delivered parcels that a route or line needs to count as known.
ENOUGH = 30

CANCELLED_BAGS = [1, 2, 3]
DELIVERED = 20
DAY_SECONDS = 86_400


def transit_times(delivered: DataFrame) -> DataFrame:
    """Per route, per line and overall: delivered parcels and the 50th and 90th percentile of ``transit`` in seconds."""
    levels = F.array(*[F.struct(F.lit(basis).alias("basis_cd"), *[(F.col(c) if c in names else F.lit("")).alias(c) for c in ROUTE])
                       for basis, names in BASES.items()])
    keys = ["basis_cd", *ROUTE]
    rows = delivered.select(F.explode(levels).alias("level"), "transit").select("level.*", "transit")
    marks = exact_percentiles(rows, keys, "transit", {"typical": 0.5, "slow": 0.9}, DAY_SECONDS, between=False)
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("basis_cnt")).join(marks, keys)


def estimate_arrivals(spark: SparkSession, src_dir: str, bizdate: str | None = None, enough: int = ENOUGH) -> DataFrame:
    """Each parcel under way at the end of ``bizdate`` with the times by which half and nine tenths of its like arrive.

    Its like are the delivered parcels of the same carrier, line and country, or those of the
    line if they are fewer than ``enough``, or else all.  A parcel is late after the second time.
    """
    src = Sources(spark, src_dir)
    now = day_start(resolve_bizdate(src, bizdate), 1)
    delivery = from_epoch(F.col("trk_dly_time"), "ms")
    known = lambda time: F.when(time <= now, time)
    parcels = newest_parcels(src.parcel).where(F.col("del_flag") == 0).select(
        "pkg_no", "trk_no", *[F.lower(F.coalesce(strip(c), F.lit(""))).alias(c) for c in ROUTE],
        known(from_epoch(F.col("trk_crt_time"), "ms")).alias("sent_time"), known(delivery).alias("arrival"),
        (F.coalesce(F.col("bag_status").isin(CANCELLED_BAGS), F.lit(False))
         | (F.col("pkg_status").eqNullSafe(DELIVERED) & delivery.isNull())).alias("is_over")).where(F.col("sent_time").isNotNull())
    times = publish_table(transit_times(parcels.where(F.col("arrival") >= F.col("sent_time")).withColumn(
        "transit", F.timestamp_diff("SECOND", "sent_time", "arrival"))), "transit_times")
    out = parcels.where(F.col("arrival").isNull() & ~F.col("is_over")).withColumn("anywhere", F.lit(True))
    for basis, names in BASES.items():
        usable = times.where(F.col("basis_cd") == basis)
        if names:
            usable = usable.where(F.col("basis_cnt") >= enough)
        like = F.struct("basis_cd", "basis_cnt", "typical", "slow").alias(f"like_{basis}")
        out = out.join(usable.withColumn("anywhere", F.lit(True)).select(*(names or ["anywhere"]), like), names or ["anywhere"], "left")
    like = F.coalesce(*[F.col(f"like_{basis}") for basis in BASES])
    after = lambda c: F.timestamp_add("SECOND", like[c].cast("long"), F.col("sent_time"))
    return out.select("pkg_no", "trk_no", "sent_time", F.coalesce(like["basis_cd"], F.lit("ALL")).alias("basis_cd"),
                      F.coalesce(like["basis_cnt"], F.lit(0)).cast("long").alias("basis_cnt"), after("typical").alias("due_time"),
                      after("slow").alias("late_time"), F.when(after("slow") < now, 1).otherwise(0).cast("long").alias("is_late"))
