"""Reporting marts: undelivered-parcel monitor and native/drop-ship line pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions.keys import surrogate_key
from tradewell.functions.times import elapsed, from_epoch
from tradewell.plans.fees import priced_ds_lines_from, priced_lines_from
from tradewell.plans.inputs import Sources, resolve_bizdate
from tradewell.plans.orders import current_order_lines_from
from tradewell.plans.parcels import newest_parcels
from tradewell.plans.publish import publish_day, publish_table
from tradewell.plans.rates import ds_lines_as_of
from tradewell.sources.tables import day_start


def monitor_from(src: Sources, bizdate: str, follow_up: DataFrame) -> DataFrame:
    """Undelivered, non-abnormal parcels created in the last two calendar months, labelled
    not-sent or not-received, minus the follow-up list (``trk_no``, ``pkg_no``)."""
    as_of = day_start(bizdate, 1)
    parcels = newest_parcels(src.parcel).where(
        (F.col("create_time") >= F.add_months(as_of, -2)) & (F.col("bag_status") == 0) & (F.col("pkg_status") != 20)
        & (F.col("trk_dly_time").isNull() | (F.col("trk_dly_time") <= 0)))
    abnormal = (priced_lines_from(src, bizdate).where((F.col("is_abnormal") == 1) & F.col("package_no").isNotNull())
                .select(F.col("package_no").alias("pkg_no")).distinct())
    listed_pkg = follow_up.select("pkg_no").where(F.col("pkg_no").isNotNull()).distinct()
    listed_trk = follow_up.select(F.col("trk_no")).where(F.col("trk_no").isNotNull()).distinct()
    kept = (parcels.join(abnormal, "pkg_no", "left_anti").join(listed_pkg, "pkg_no", "left_anti")
            .join(listed_trk, "trk_no", "left_anti"))
    shipped = F.col("trk_crt_time") > 0
    return kept.select(
        "pkg_no", "trk_no", "order_no", "exprs_nm", "rcv_cntry",
        F.when(shipped, "NOT_RCV").otherwise("NOT_SND").alias("status_cd"), "create_time",
        from_epoch(F.col("trk_crt_time"), "ms").alias("snd_time"),
        elapsed(F.col("create_time"), as_of, "day", floor_zero=True).alias("age_days"))


def monitor_undelivered_parcels(spark: SparkSession, src_dir: str, follow_up: DataFrame,
                                bizdate: str | None = None, table_dir: str | None = None) -> DataFrame:
    """Parcels awaiting follow-up as of ``bizdate``; publishes partition ``bizdate``.

    ``follow_up`` is the follow-up list (columns ``trk_no``, ``pkg_no``); a parcel whose
    number or waybill is on it on any date is left out.
    """
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    return publish_day(monitor_from(src, day, follow_up), "undelivered_parcels", day, table_dir)


def line_pairs(native: DataFrame, ds_lines: DataFrame) -> DataFrame:
    """Native lines paired with the drop-ship line they were bought for, unmatched lines of
    both sides kept.  Native lines with no link skip the outer join's shuffle."""
    n = native.select("item_no", F.col("order_no").alias("native_order_no"), "plugin_line_id")
    d = ds_lines.select(F.col("id").alias("ds_line_id"), F.col("order_id").alias("ds_order_id"))
    linked = n.where(F.col("plugin_line_id").isNotNull())
    unlinked = n.where(F.col("plugin_line_id").isNull()).select(
        "item_no", "native_order_no", F.lit(None).cast("long").alias("ds_line_id"),
        F.lit(None).cast("long").alias("ds_order_id"))
    joined = linked.join(d, linked["plugin_line_id"] == d["ds_line_id"], "full_outer").select(
        "item_no", "native_order_no", "ds_line_id", "ds_order_id")
    pairs = joined.unionByName(unlinked)
    matched = F.col("item_no").isNotNull() & F.col("ds_line_id").isNotNull()
    return pairs.select(surrogate_key(F.col("item_no"), F.col("ds_line_id")).alias("rel_key"), "item_no",
                        "ds_line_id", "native_order_no", "ds_order_id",
                        F.when(matched, 1).otherwise(0).cast("long").alias("is_matched"))


def native_ds_line_pairs(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Current native lines paired with their drop-ship lines, unmatched ones of both sides kept."""
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    return line_pairs(current_order_lines_from(src.ord_line, day), ds_lines_as_of(src.ds_line, day))


def reconcile_native_ds_lines(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Native/drop-ship line pairs with column precedence between the systems.

    Shared columns come from the native side when present, else the drop-ship side.  A pair with
    a drop-ship line has that line's GMV, its share of the parcel's fees included, or none if
    the native line is abnormal.  Several native lines on one drop-ship line each carry its
    figures, so sums over drop-ship amounts count it once per native line.
    """
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    native = publish_table(priced_lines_from(src, day).select(
        "item_no", "order_no", "plugin_line_id", "nums", "goods_status", "order_status", "usr_id", "package_no", "create_time",
        "is_abnormal", "ord_gmv", "pkg_gmv", "tot_gmv"), "native_lines")
    ds_lines = priced_ds_lines_from(src, day, native)
    gmv = ["ord_gmv", "pkg_gmv", "tot_gmv"]
    n = native.select(F.col("item_no"), F.col("order_no").alias("native_order_no"), "plugin_line_id", *[F.col(c).alias(f"n_{c}") for c in (
        "nums", "goods_status", "order_status", "usr_id", "package_no", "create_time", "is_abnormal", *gmv)])
    d = ds_lines.select(F.col("id").alias("ds_line_id"), F.col("order_id").alias("ds_order_id"), "shop_id", F.upper(F.trim("currency")).alias("ds_ccy"),
                        *[F.col(c).alias(f"d_{c}") for c in ("user_id", "nums", "status", "pkg_no", "create_time", "is_abnormal", *gmv)])
    linked = n.where(F.col("plugin_line_id").isNotNull()).join(d, F.col("plugin_line_id") == F.col("ds_line_id"), "full_outer")
    pairs = linked.unionByName(n.where(F.col("plugin_line_id").isNull()), allowMissingColumns=True)  # no hot NULL key in the join
    zero = F.lit(0).cast("decimal(18,4)")
    native_abnormal, has_ds = F.coalesce("n_is_abnormal", F.lit(0)) == 1, F.col("ds_line_id").isNotNull()
    taken = lambda c: F.when(has_ds, F.when(native_abnormal, zero).otherwise(F.col(f"d_{c}"))).otherwise(F.col(f"n_{c}")).alias(c)
    return pairs.select(
        surrogate_key(F.col("item_no"), F.col("ds_line_id")).alias("rel_key"), "item_no", "ds_line_id", "native_order_no", "ds_order_id",
        F.when(F.col("item_no").isNotNull() & has_ds, 1).otherwise(0).cast("long").alias("is_matched"),
        F.coalesce("n_usr_id", "d_user_id").alias("usr_id"), F.coalesce("n_nums", "d_nums").alias("ord_cnt"),
        F.coalesce("n_create_time", "d_create_time").alias("crt_time"), F.coalesce("n_package_no", "d_pkg_no").alias("pkg_no"),
        F.col("n_goods_status").alias("tb_line_stat"), F.col("n_order_status").alias("tb_ord_stat"), F.col("d_status").alias("ds_line_stat"),
        "shop_id", "ds_ccy", F.when(native_abnormal | (F.col("d_is_abnormal") == 1), 1).otherwise(0).cast("long").alias("is_abnormal"),
        *[taken(c) for c in gmv], F.lit(day).alias("ds"))
