"""How far visitors of each campaign get on the way from a product page to a purchase."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions.text import is_blank
from tradewell.plans.attribution import DAY_MICROS, WINDOW_DAYS
from tradewell.plans.inputs import Sources

#: Events that follow a product view, in order.
LATER_STEPS = ["add_to_cart", "begin_checkout", "purchase"]

#: Lots into which the events of one visitor are dealt, so that a busy one doesn't fill a task.
LOTS = 8


def journey_starts(events: DataFrame) -> DataFrame:
    """Each visitor's first product view: ``visitor``, ``start``, ``at`` and the ``origin`` that it is owed to."""
    source = F.col("traffic_source")
    by_name = [F.struct(source[c].isNull().alias("missing"), source[c].alias("name")).alias(c) for c in ("source", "medium", "name")]
    first = F.min(F.struct("at", F.struct(*by_name).alias("origin"))).alias("first")
    return (events.where(F.col("event_name") == "view_item").groupBy("visitor").agg(first)
            .select("visitor", F.col("first.at").alias("start"), F.col("first.at").alias("at"), F.col("first.origin").alias("origin")))


def next_step(reached: DataFrame, events: DataFrame, event_name: str, days: int) -> DataFrame:
    """Those of ``reached`` who do ``event_name`` at or after their last step, ``at`` the first time they do."""
    lots = reached.withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(LOTS - 1))))
    later = events.where(F.col("event_name") == event_name).select(
        "visitor", F.pmod(F.hash("at"), F.lit(LOTS)).alias("lot"), F.col("at").alias("then")).distinct()
    in_time = (F.col("then") >= F.col("at")) & (F.col("then") - F.col("start") <= days * DAY_MICROS)
    return (lots.join(later, ["visitor", "lot"]).where(in_time).groupBy("visitor")
            .agg(F.first("start").alias("start"), F.min("then").alias("at"), F.first("origin").alias("origin")))


def funnel_by_campaign(spark: SparkSession, src_dir: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Visitors per traffic source, medium and campaign who view a product, fill a cart, check out and buy.

    A visitor counts once, for the campaign of the first product view, and a step counts if it
    comes after the one before it and within ``days`` of that view.
    """
    events = Sources(spark, src_dir).app_event.where(~is_blank(F.col("user_pseudo_id"))).select(
        F.col("user_pseudo_id").alias("visitor"), "event_name", F.col("event_timestamp").alias("at"), "traffic_source")
    reached = [journey_starts(events)]
    for name in LATER_STEPS:
        reached.append(next_step(reached[-1], events, name, days))
    steps = reduce(DataFrame.unionByName, [r.select("origin", (F.col("at") - F.col("start")).alias("took"), F.lit(k).alias("step"))
                                           for k, r in enumerate(reached)])
    count = lambda k: F.count_if(F.col("step") == k)
    hours = F.sum(F.when(F.col("step") == 3, F.col("took"))) / count(3) / F.lit(3_600_000_000)
    return steps.groupBy("origin").agg(
        count(0).alias("view_cnt"), count(1).alias("cart_cnt"), count(2).alias("checkout_cnt"), count(3).alias("purchase_cnt"),
        F.when(count(3) > 0, hours).alias("avg_hours")).select(
        F.col("origin.source.name").alias("source"), F.col("origin.medium.name").alias("medium"), F.col("origin.name.name").alias("campaign"),
        "view_cnt", "cart_cnt", "checkout_cnt", "purchase_cnt", "avg_hours")
