"""Which campaign an order is owed to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewell.functions.text import is_blank
from tradewell.functions.times import epoch_ntz
from tradewell.plans.fees import priced_lines_from
from tradewell.plans.inputs import Sources, resolve_bizdate
from tradewell.plans.orders import order_snapshot_from

WINDOW_DAYS = 30
DAY_MICROS = 86_400_000_000


def micros(time: Column) -> Column:
    """Microseconds since 1970 of a wall-clock time."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), time)


def last_before(left: DataFrame, right: DataFrame, by: str, at: str, reach: int) -> DataFrame:
    """As-of join: for each row of ``left`` the last of ``right`` with the same ``by``, up to ``reach`` before it.

    ``left`` has ``by``, ``at`` and ``row``, which tells its rows apart; ``right`` has ``by``,
    ``at`` and ``value``.  Returns ``row``, ``last`` (the value), ``last_at`` and ``count``
    (rows of ``right`` in reach, both ends included); rows that have none are left out.  Both
    tables are sorted together once per ``by``, and no pairs are formed: a row counts what came
    before it, less what came before the start of its reach.
    """
    events = right.select(by, F.col(at).alias("_at"), F.lit(1).alias("_kind"), F.lit(None).cast(left.schema["row"].dataType).alias("row"), "value")
    marks = left.where(F.col(by).isNotNull() & F.col(at).isNotNull()).select(
        by, F.explode(F.array(F.struct((F.col(at) - reach).alias("_at"), F.lit(0).alias("_kind")),
                              F.struct(F.col(at).alias("_at"), F.lit(2).alias("_kind")))).alias("m"), "row")
    together = events.unionByName(marks.select(by, "m.*", "row"), allowMissingColumns=True)
    so_far = Window.partitionBy(by).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_event = F.col("_kind") == 1
    seen = together.select("row", "_kind", F.count_if(is_event).over(so_far).alias("_seen"),
                           F.last(F.when(is_event, F.struct(F.col("_at").alias("at"), "value")), True).over(so_far).alias("_last"))
    ends = F.col("_kind") == 2
    found = seen.where(~is_event).groupBy("row").agg(
        (F.max(F.when(ends, F.col("_seen"))) - F.max(F.when(~ends, F.col("_seen")))).alias("count"), F.max(F.when(ends, F.col("_last"))).alias("_last"))
    return found.where(F.col("count") > 0).select("row", F.col("_last.value").alias("last"), F.col("_last.at").alias("last_at"), "count")


def campaign_visits(app_event: DataFrame) -> DataFrame:
    """One row per user and moment of a visit that a campaign brought; of several campaigns the first by name."""
    source = F.col("traffic_source")
    brought = app_event.where(F.col("user_id").isNotNull() & ~is_blank(source["source"]) & (source["source"] != "(direct)"))
    by_name = F.struct(source["source"].alias("source"), source["medium"].isNull().alias("no_medium"), source["medium"].alias("medium"),
                       source["name"].isNull().alias("no_name"), source["name"].alias("name"))
    return brought.groupBy("user_id", "event_timestamp").agg(F.min(by_name).alias("value"))


def attribute_orders_to_campaigns(spark: SparkSession, src_dir: str, bizdate: str | None = None, days: int = WINDOW_DAYS) -> DataFrame:
    """Credit each paid native order and its GMV to its user's last campaign visit in the days before it.

    Every order is credited once, so GMV adds up over campaigns.
    """
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    orders = order_snapshot_from(src.ord_header, day).where(F.col("pay_time").isNotNull()).select("order_no", "user_id", "create_time")
    visits = campaign_visits(src.app_event.where(F.col("ds") <= day)).withColumnRenamed("event_timestamp", "at")
    asked = orders.select(F.col("order_no").alias("row"), F.col("user_id").cast("string").alias("user_id"), micros(F.col("create_time")).alias("at"))
    credit = last_before(asked, visits, "user_id", "at", days * DAY_MICROS).withColumnRenamed("row", "order_no")
    gmv = priced_lines_from(src, day).groupBy("order_no").agg(F.sum("tot_gmv").cast("decimal(38,4)").alias("tot_gmv"))
    return orders.join(credit, "order_no", "left").join(gmv, "order_no", "left").select(
        "order_no", "user_id", F.col("last.source").alias("source"), F.col("last.medium").alias("medium"), F.col("last.name").alias("campaign"),
        F.timestamp_add("MICROSECOND", F.col("last_at"), epoch_ntz()).alias("visit_time"), F.coalesce("count", F.lit(0)).cast("long").alias("visit_cnt"),
        F.coalesce("tot_gmv", F.lit(0)).cast("decimal(38,4)").alias("tot_gmv"))
