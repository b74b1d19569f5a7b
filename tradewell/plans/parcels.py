"""Parcels: current versions, per-order summaries, goods value and order times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions.keys import valid_key
from tradewell.functions.times import from_epoch
from tradewell.plans.inputs import Sources, resolve_bizdate
from tradewell.plans.orders import current_order_lines_from, goods_rollup, order_snapshot_from
from tradewell.sources.tables import pick_per_key

FEES = ["tot_pre_amt", "tot_actl_amt", "tech_srv_pre_fee", "tech_srv_actl_fee", "ins_amt",
        "diff_amt", "succ_diff_amt", "cpn_amt", "disc_amt", "dep_amt", "actl_dep_amt"]


def newest_parcels(parcel: DataFrame) -> DataFrame:
    """One row per ``pkg_no``: the version with the greatest ``update_time``.

    Rows equal in ``pkg_no`` and ``update_time`` are copies, so the pick is exact.
    """
    return pick_per_key(parcel, ["pkg_no"], [F.col("update_time").desc()])


def latest_parcel_per_order_from(parcel: DataFrame) -> DataFrame:
    """Per native order: parcel count, sorted list and the newest parcel's fields."""
    parcels = newest_parcels(parcel.where(F.col("order_no").isNotNull()))
    newest = F.struct(F.col("create_time"), F.col("pkg_no"), F.col("trk_no"), F.col("exprs_nm"),
                      F.col("pkg_status"))
    agg = parcels.groupBy("order_no").agg(
        F.count(F.lit(1)).alias("pkg_cnt"),
        F.concat_ws(",", F.sort_array(F.collect_list("pkg_no"))).alias("pkg_list"),
        F.max(newest).alias("_n"))
    return agg.select("order_no", "pkg_cnt", "pkg_list",
                      F.col("_n.pkg_no").alias("latest_pkg_no"), F.col("_n.trk_no").alias("latest_trk_no"),
                      F.col("_n.exprs_nm").alias("latest_exprs_nm"),
                      F.col("_n.pkg_status").alias("latest_pkg_status"))


def latest_parcel_per_order(spark: SparkSession, src_dir: str) -> DataFrame:
    return latest_parcel_per_order_from(Sources(spark, src_dir).parcel)


def packed_lines(lines: DataFrame, parcel: DataFrame, extra_sentinels=()) -> DataFrame:
    """Lines whose ``package_no`` is a real parcel number present in ``parcel``.

    Sentinel, blank and NULL package numbers (the hot keys of this table) are filtered
    before the join, and the parcel side is reduced to distinct numbers.
    """
    keys = parcel.select(F.col("pkg_no").alias("package_no")).distinct()
    valid = lines.where(valid_key(F.col("package_no"), ("-99", *extra_sentinels)))
    return valid.join(keys, "package_no", "left_semi")


def parcel_goods_value(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Per parcel: goods value, quantity, distinct SKUs and line and order counts."""
    src = Sources(spark, src_dir)
    lines = packed_lines(current_order_lines_from(src.ord_line, resolve_bizdate(src, bizdate)), src.parcel)
    out = goods_rollup(lines, ["package_no"], with_orders=True)
    return out.select(F.col("package_no").alias("pkg_no"), "line_cnt", F.col("order_cnt").cast("long"),
                      F.col("qty").cast("long"), F.col("sku_cnt").cast("long"), "goods_amt", "disc_amt")


def build_parcel_order_times(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Per parcel: line count and the latest order and payment times of its orders."""
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    lines = packed_lines(current_order_lines_from(src.ord_line, day), src.parcel, ("未知",))
    orders = order_snapshot_from(src.ord_header, day).select("order_no", "create_time", "pay_time")
    joined = lines.select("package_no", "order_no").join(orders, "order_no", "left")
    return joined.groupBy(F.col("package_no").alias("pkg_no")).agg(
        F.count(F.lit(1)).alias("line_cnt"),
        F.max("create_time").alias("latest_ord_time"),
        F.max("pay_time").alias("latest_pay_time"))


def parcel_tracking_times(spark: SparkSession, src_dir: str) -> DataFrame:
    """Tracking epoch-millisecond times of every parcel row as timestamps and hour."""
    p = Sources(spark, src_dir).parcel
    crt = from_epoch(F.col("trk_crt_time"), "ms")
    return p.select("pkg_no", "update_time", crt.alias("trk_crt_ts"),
                    from_epoch(F.col("trk_dly_time"), "ms").alias("trk_dly_ts"),
                    F.hour(crt).alias("trk_crt_hour"))
