"""How native order lines changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewell.plans.inputs import Sources, resolve_bizdate
from tradewell.session import scratch_path
from tradewell.sources.sinks import overwrite_partition, partition_path, written_days
from tradewell.sources.tables import pick_per_key, shift_day

STATE = ["goods_status", "package_no", "nums", "unit_price"]
OPEN_END = "99991231"
HISTORY_COLUMNS = ["item_no", "seq", *STATE, "valid_from", "valid_to", "is_current"]


def daily_states(ord_line: DataFrame) -> DataFrame:
    """The state in which each line left each day on which it changed: the main feed's, else the newest."""
    best = pick_per_key(ord_line, ["item_no", "ds"], [F.when(F.col("data_source") == "main", 0).otherwise(1),
                                                      F.col("update_time").desc_nulls_last(), F.col("data_source")])
    return best.select("item_no", F.lit(1).cast("long").alias("seq"), *STATE, F.col("ds").alias("valid_from"))


def stretches(states: DataFrame) -> DataFrame:
    """Join neighbouring days with the same state and number the stretches on from each line's first row."""
    by_day = Window.partitionBy("item_no").orderBy("valid_from")
    state = F.struct(*STATE)
    changed = states.withColumn("_before", F.lag(state).over(by_day)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    until = F.lead("valid_from").over(by_day)
    start = F.first("seq").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return changed.select("item_no", (start + F.row_number().over(by_day) - 1).cast("long").alias("seq"), *STATE, "valid_from",
                          F.coalesce(until, F.lit(OPEN_END)).alias("valid_to"), F.when(until.isNull(), 1).otherwise(0).cast("long").alias("is_current"))


def extend_history(history: DataFrame, states: DataFrame) -> DataFrame:
    """``history`` with the states of later days; only the open stretches of changed lines are worked on."""
    changed = states.select("item_no").distinct()
    is_open = F.col("is_current") == 1
    reopened = history.where(is_open).join(changed, "item_no", "left_semi").select(*states.columns)
    untouched = history.where(is_open).join(changed, "item_no", "left_anti").select(*HISTORY_COLUMNS)
    return history.where(~is_open).select(*HISTORY_COLUMNS).unionByName(untouched).unionByName(stretches(reopened.unionByName(states)))


def build_order_line_history(spark: SparkSession, src_dir: str, bizdate: str | None = None, table_dir: str | None = None) -> DataFrame:
    """One row per native line and stretch of days with the same status, parcel, quantity and price.

    ``table_dir`` holds one partition per run.  A run extends the newest partition before
    ``bizdate`` by the days since then; the first load builds the day before ``bizdate`` from
    all earlier days.  A rerun overwrites its own partition with the same rows.
    """
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    target = table_dir or scratch_path(spark, "order_line_history")
    done = [d for d in written_days(spark, target) if d < day]
    if not done:
        done = [shift_day(day, -1)]
        overwrite_partition(stretches(daily_states(src.ord_line.where(F.col("ds") <= done[0]))), target, done[0])
    history = spark.read.parquet(partition_path(target, done[-1]))
    since = src.ord_line.where((F.col("ds") > done[-1]) & (F.col("ds") <= day))
    overwrite_partition(extend_history(history, daily_states(since)), target, day)
    return spark.read.parquet(partition_path(target, day)).select(*HISTORY_COLUMNS)
