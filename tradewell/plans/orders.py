"""Native orders and lines: current versions, snapshots and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions.numbers import EXACT, line_amount, money, parse_volume, zero_if_null
from tradewell.operators.merge import latest_non_null, merge_snapshot
from tradewell.plans.inputs import Sources, resolve_bizdate
from tradewell.sources.sinks import overwrite_partition, read_partitioned, written_days
from tradewell.sources.tables import pick_per_key, shift_day
from tradewell.session import scratch_path

ORDER_COLUMNS = ["order_status", "user_id", "destination", "destination_id", "store_source",
                 "order_currency", "pay_rate", "postage", "fee_service", "platform_technical_fee",
                 "del_flag", "order_type", "device", "pay_time", "create_time", "update_time",
                 "extend_field"]


def current_order_lines_from(ord_line: DataFrame, bizdate: str) -> DataFrame:
    """Newest version of every native line as of ``bizdate``.

    Greatest ``ds``, then the main feed before the supplement feed, then greatest
    ``update_time``.  Exact repeats collapse to one row.
    """
    cols = [c for c in ord_line.columns if c != "ds"]
    picked = pick_per_key(
        ord_line.where(F.col("ds") <= bizdate), ["item_no"],
        [F.col("ds").desc(), F.when(F.col("data_source") == "main", 0).otherwise(1),
         F.col("update_time").desc_nulls_last(), F.col("data_source")])
    return picked.select(*cols, F.col("ds").alias("src_ds"))


def current_order_lines(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    src = Sources(spark, src_dir)
    return current_order_lines_from(src.ord_line, resolve_bizdate(src, bizdate))


def order_snapshot_from(ord_header: DataFrame, bizdate: str) -> DataFrame:
    """Accumulating order snapshot at ``bizdate`` in closed form.

    Applying each day's non-NULL values over the previous snapshot, day by day, equals
    taking per column the value of the latest day on which it was not NULL.  One
    partially aggregated ``groupBy`` computes it for all days at once.
    """
    hist = ord_header.where(F.col("ds") <= bizdate)
    aggs = [latest_non_null(c, [F.col("ds")]).alias(c) for c in ORDER_COLUMNS]
    return hist.groupBy("order_no").agg(*aggs).withColumn("ds", F.lit(bizdate))


def order_delta(ord_header: DataFrame, day: str) -> DataFrame:
    """One day's order changes; exact repeats count once."""
    return ord_header.where(F.col("ds") == day).select("order_no", *ORDER_COLUMNS).dropDuplicates(["order_no"])


def merge_order_day(ord_header: DataFrame, previous: DataFrame, day: str) -> DataFrame:
    """Snapshot(day) = delta(day) merged over Snapshot(day - 1)."""
    merged = merge_snapshot(order_delta(ord_header, day), previous.select("order_no", *ORDER_COLUMNS),
                            ["order_no"], ORDER_COLUMNS)
    return merged.withColumn("ds", F.lit(day))


def run_order_snapshot(spark: SparkSession, ord_header: DataFrame, table_dir: str, bizdate: str) -> DataFrame:
    """Bring the snapshot table in ``table_dir`` up to ``bizdate`` and return partition ``bizdate``.

    Resumes after the last written day before ``bizdate``; with no earlier partition
    the first load builds the day before ``bizdate`` from all history.  Each day reads
    the previous day's partition and overwrites its own, so reruns are idempotent.
    """
    done = [d for d in written_days(spark, table_dir) if d < bizdate]
    if not done:
        first = shift_day(bizdate, -1)
        overwrite_partition(order_snapshot_from(ord_header, first), table_dir, first)
        done = [first]
    days = [r["ds"] for r in ord_header.where((F.col("ds") > done[-1]) & (F.col("ds") <= bizdate))
            .select("ds").distinct().orderBy("ds").collect()]
    last = done[-1]
    for day in days + ([bizdate] if bizdate not in days else []):
        previous = read_partitioned(spark, table_dir).where(F.col("ds") == last)
        overwrite_partition(merge_order_day(ord_header, previous, day), table_dir, day)
        last = day
    return read_partitioned(spark, table_dir).where(F.col("ds") == bizdate).select(
        "order_no", *ORDER_COLUMNS, "ds")


def merge_order_header_snapshot(spark: SparkSession, src_dir: str, bizdate: str | None = None,
                                table_dir: str | None = None) -> DataFrame:
    """Native-order accumulating snapshot at ``bizdate``, maintained incrementally.

    ``table_dir`` is the snapshot table; by default a fresh folder under the shared
    checkpoint folder, so the first load and one daily merge both run.
    """
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    target = table_dir or scratch_path(spark, "order_header_snapshot")
    return run_order_snapshot(spark, src.ord_header, target, day)


def goods_rollup(lines: DataFrame, keys: list[str], with_orders: bool = False) -> DataFrame:
    """Quantity, distinct SKUs (all NULL SKUs count as one), goods value and discount."""
    amount = line_amount(F.col("unit_price"), F.col("nums"))
    aggs = [F.count(F.lit(1)).alias("line_cnt")]
    if with_orders:
        aggs.append(F.countDistinct("order_no").alias("order_cnt"))
    aggs += [
        F.sum("nums").alias("qty"),
        (F.countDistinct("sku_id") + F.max(F.when(F.col("sku_id").isNull(), 1).otherwise(0))).alias("sku_cnt"),
        money(F.sum(zero_if_null(amount, EXACT)), 4, 38).alias("goods_amt"),
        money(F.sum(zero_if_null(F.col("discount_amount"), EXACT)), 4, 38).alias("disc_amt"),
    ]
    return lines.groupBy(*keys).agg(*aggs)


def order_item_rollup(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """One row per order: line count, quantity, distinct SKUs, goods value, discount."""
    src = Sources(spark, src_dir)
    lines = current_order_lines_from(src.ord_line, resolve_bizdate(src, bizdate))
    return goods_rollup(lines, ["order_no"]).select(
        "order_no", "line_cnt", F.col("qty").cast("long").alias("qty"),
        F.col("sku_cnt").cast("long").alias("sku_cnt"), "goods_amt", "disc_amt")


def parse_line_volume(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each distinct volume text of the order lines with its numeric volume."""
    src = Sources(spark, src_dir)
    return src.ord_line.select("volume").distinct().select("volume", parse_volume(F.col("volume")).alias("vol"))
