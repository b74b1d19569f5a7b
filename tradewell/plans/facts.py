"""Fact and wide tables composed from the other jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions import codes
from tradewell.functions.keys import valid_key
from tradewell.functions.numbers import MONEY, converted, parse_volume
from tradewell.functions.times import from_epoch
from tradewell.operators.joins import enrich
from tradewell.operators.tasks import deal, task_count
from tradewell.plans.fees import FEES, ds_parcel_fees_from, priced_ds_lines_from, priced_lines_from
from tradewell.plans.geo import current_users, resolve_country
from tradewell.plans.inputs import Sources, resolve_bizdate
from tradewell.plans.operations import MILESTONE_COLUMNS
from tradewell.plans.orders import current_order_lines_from, order_snapshot_from
from tradewell.plans.parcels import latest_parcel_per_order_from, newest_parcels, parcel_goods_value
from tradewell.plans.publish import publish_table
from tradewell.plans.rates import attach_rate, ds_lines_as_of, exch_rate_dim_from
from tradewell.plans.shops import shop_dim_from
from tradewell.plans.tracking import TrackingChain
from tradewell.session import scratch_path
from tradewell.sources.sinks import overwrite_partition, partition_path, written_days
from tradewell.sources.tables import pick_per_key, shift_day


def real_parcel(number: str) -> Column:
    """A line's parcel number, or NULL instead of the values that unpacked lines share."""
    return F.when(valid_key(F.col(number), ("-99",)), F.col(number))


def decode_line_status(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Current native lines with readable labels of line, order, parcel, payment, bag and tax status."""
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    taxes = customs_records(src.parcel_customs).select(F.col("pkg_no").alias("_customs"), "tax_type_cd", "tax_type_nm")
    df = enrich(priced_lines_from(src, day).withColumn("_real", real_parcel("package_no")), taxes, "_real", "_customs", "item_no")
    return df.select(
        "item_no", "order_no", F.coalesce(F.col("goods_status"), F.lit(-1)).alias("ord_line_stat"),
        codes.decode(F.col("goods_status"), codes.LINE_STATUS, codes.LINE_STATUS_DEFAULT, keep_null=False).alias("ord_line_stat_nm"),
        F.col("order_status").alias("ord_stat"), codes.decode(F.col("order_status"), codes.ORDER_STATUS, codes.UNKNOWN).alias("ord_stat_nm"),
        F.col("package_no").alias("pkg_no"), F.col("pkg_status").alias("pkg_stat"),
        codes.decode(F.col("pkg_status"), codes.PARCEL_STATUS, codes.UNKNOWN).alias("pkg_stat_nm"),
        F.col("pay_status").alias("pay_stat"), codes.decode(F.col("pay_status"), codes.PARCEL_PAY_STATUS, codes.UNKNOWN).alias("pay_stat_nm"),
        F.col("bag_status").alias("bag_stat"), codes.decode(F.col("bag_status"), codes.BAG_STATUS, codes.UNKNOWN).alias("bag_stat_nm"),
        "tax_type_cd", "tax_type_nm", F.lit(day).alias("ds"))


def customs_records(parcel_customs: DataFrame) -> DataFrame:
    """The newest customs record of each parcel with the label of its tax type."""
    newest = pick_per_key(parcel_customs, ["pkg_no"], [F.col("update_time").desc()])
    return newest.select("pkg_no", F.col("tax_type").alias("tax_type_cd"), codes.decode(F.col("tax_type"), codes.TAX_TYPE, codes.UNKNOWN).alias("tax_type_nm"),
                         "tax_no", "declare_amount", "declare_currency")


def tax_status(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Tax type of each native line's parcel, and whether the platform's own import-tax registration pays."""
    src = Sources(spark, src_dir)
    lines = current_order_lines_from(src.ord_line, resolve_bizdate(src, bizdate)).select("item_no", F.col("package_no").alias("pkg_no"))
    packed = lines.withColumn("_real", real_parcel("pkg_no"))
    taxes = customs_records(src.parcel_customs).select(F.col("pkg_no").alias("_customs"), "tax_type_cd", "tax_type_nm")
    return enrich(packed, taxes, "_real", "_customs", "item_no").select(
        "item_no", "pkg_no", F.coalesce("tax_type_cd", F.lit(-1)).cast("long").alias("tax_type_cd"), "tax_type_nm",
        F.when(F.col("tax_type_cd") == codes.PLATFORM_IOSS, 1).otherwise(0).cast("long").alias("is_pltf_ioss"))


def build_parcel_fact(spark: SparkSession, src_dir: str) -> DataFrame:
    """Current parcels with fees, sizes, decoded statuses, resolved country, tracking times, the
    waybill's latest valid tracking event, the customs record and what the packed goods are worth."""
    src = Sources(spark, src_dir)
    chain = TrackingChain(spark, src_dir)
    tasks = max(chain.tasks, task_count(spark, src.parcel.count()))
    # Tables joined by parcel number follow the number of tasks of this one.
    customs = customs_records(deal(src.parcel_customs, tasks, "pkg_no")).withColumnRenamed("pkg_no", "_customs")
    goods = parcel_goods_value(spark, src_dir).select(F.col("pkg_no").alias("_packed"), "line_cnt", "order_cnt", "qty", "goods_amt")
    parcels = newest_parcels(src.parcel).where(F.col("del_flag") == 0)
    parcels = resolve_country(parcels, "rcv_cntry", "rcv_cntry_cd").drop("_key", "_pri")
    latest = chain.sequenced.groupBy("express_no").agg(
        F.max(F.when(F.col("invalid_event_time") == 0, F.struct("event_seq", "event_time", "description"))).alias("_l"),
        F.count(F.lit(1)).alias("trk_node_cnt"))
    latest = latest.select(F.col("express_no").alias("_trk"), F.col("_l.event_time").alias("last_trk_time"),
                           F.col("_l.description").alias("last_trk_desc"), "trk_node_cnt")
    out = enrich(parcels, latest, "trk_no", "_trk", "pkg_no", tasks=tasks)
    out = out.join(customs, F.col("pkg_no") == F.col("_customs"), "left").join(goods, F.col("pkg_no") == F.col("_packed"), "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return out.select(
        "pkg_no", "trk_no", "order_no", "ds_order_id", F.upper(F.trim("exprs_nm")).alias("exprs_cd"), "exprs_nm",
        "line_nm", "rcv_cntry", "rcv_cntry_cd", "pkg_status",
        codes.decode(F.col("pkg_status"), codes.PARCEL_STATUS, codes.UNKNOWN).alias("pkg_stat_nm"), "pay_status",
        codes.decode(F.col("pay_status"), codes.PARCEL_PAY_STATUS, codes.UNKNOWN).alias("pay_stat_nm"), "bag_status",
        codes.decode(F.col("bag_status"), codes.BAG_STATUS, codes.UNKNOWN).alias("bag_stat_nm"),
        *[F.coalesce(F.col(f), F.lit(0)).cast(MONEY).alias(f) for f in FEES],
        *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c) for c in ["actl_wt", "pkg_len", "pkg_wid", "pkg_hgt"]],
        F.coalesce(F.col("is_vol_wt_on"), F.lit(0)).alias("is_vol_wt_on"), "create_time",
        from_epoch(F.col("trk_crt_time"), "ms").alias("snd_time"), from_epoch(F.col("trk_dly_time"), "ms").alias("rcv_time"),
        "last_trk_time", "last_trk_desc", F.coalesce(F.col("trk_node_cnt"), F.lit(0)).alias("trk_node_cnt"),
        "tax_type_cd", "tax_type_nm", "tax_no", "declare_amount", F.upper(F.trim("declare_currency")).alias("declare_ccy"),
        *[zero(c) for c in ("line_cnt", "order_cnt", "qty", "goods_amt")], "update_time")


def _order_lines(src: Sources, day: str, milestones: bool = False) -> DataFrame:
    """Priced native lines with the order's business manager, or else the user's."""
    users = current_users(src.user_acct).select(F.col("user_id").alias("_uid"), F.col("bd_user_id").alias("_usr_bd"))
    df = priced_lines_from(src, day, milestones).join(users, F.col("usr_id") == F.col("_uid"), "left")
    return df.withColumn("bd_usr_id", F.coalesce(F.col("ord_bd_id"), F.col("_usr_bd"), F.lit(-99).cast("long")))


#: Two milestones that the carrier's tracking knows better than the operation log.
CARRIER_TIMES = {"snd_ovs_time": "trk_crt_time", "rcv_time": "trk_dly_time"}


def _milestones() -> list[Column]:
    """Milestone columns of a line, taken from its parcel where the carrier reports them."""
    return [from_epoch(F.col(CARRIER_TIMES[c]), "ms").alias(c) if c in CARRIER_TIMES else F.col(c) for c in MILESTONE_COLUMNS]


def build_order_line_fact(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Native line fact: current line, decoded status, drop-ship link, business manager and
    latest parcel."""
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    df = _order_lines(src, day)
    return df.select(
        F.col("item_no").alias("ord_line_no"), F.col("order_no").alias("ord_no"), "usr_id", "bd_usr_id",
        F.col("goods_id").alias("item_id"), F.col("goods_name").alias("item_nm"), "sku_id",
        F.col("nums").alias("ord_cnt"), F.col("unit_price").cast(MONEY).alias("pur_prc"),
        F.coalesce(F.col("goods_status"), F.lit(-1)).alias("ord_line_stat"),
        codes.decode(F.col("goods_status"), codes.LINE_STATUS, codes.LINE_STATUS_DEFAULT, keep_null=False).alias("ord_line_stat_nm"),
        F.coalesce(F.col("plugin_line_id"), F.lit(-99).cast("long")).alias("ds_ord_line_no"), "ds_ord_id", "ds_line_stat",
        F.col("package_no").alias("pkg_no"), "trk_no", "pkg_status", parse_volume(F.col("volume")).alias("item_vol"),
        F.col("category_id").alias("ctgy_id"), "create_time", "update_time", F.lit(day).alias("ds"))


def build_order_line_wide(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Wide native line table: line fact columns, exact fee allocation, weight or volume
    allocation within the parcel, abnormal flag, GMV and milestone times.

    When a line was sent overseas and received comes from its parcel, the rest from the log.
    """
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    return _order_lines(src, day, milestones=True).select(
        F.col("item_no").alias("ord_line_no"), F.col("order_no").alias("ord_no"), "usr_id", "bd_usr_id",
        F.col("goods_id").alias("item_id"), F.col("nums").alias("ord_cnt"), F.col("unit_price").cast(MONEY).alias("pur_prc"),
        "goods_status", "order_status", F.upper(F.trim("order_currency")).alias("ord_ccy"),
        F.col("package_no").alias("pkg_no"), "trk_no", "alloc_rate", *[f"alloc_{f}" for f in FEES], "alloc_wt", "alloc_vol",
        "is_abnormal", "item_ord_amt", "ord_gmv", "pkg_gmv", "tot_gmv", *_milestones(), "pay_time", "ord_crt_time", F.lit(day).alias("ds"))


def _with_owner_and_rate(lines: DataFrame, src: Sources, day: str) -> DataFrame:
    """Drop-ship lines with the user's business manager and level, and the amount in CNY."""
    users = current_users(src.user_acct).select(F.col("user_id").alias("_uid"), F.col("bd_user_id").alias("bd_usr_id"),
                                               F.col("level").alias("usr_lvl"))
    df = lines.join(users, F.col("user_id") == F.col("_uid"), "left").drop("_uid")
    df = attach_rate(df.withColumn("ccy", F.upper(F.trim("currency"))), F.col("ccy"), exch_rate_dim_from(src.fx_rate, day))
    return df.withColumn("pur_amt_cny", converted(F.col("purchase_amount"), F.col("pref_rate")))


def _shops_by_id(src: Sources) -> DataFrame:
    """One shop per id, for sources that don't name the platform: the one updated last."""
    newest = pick_per_key(shop_dim_from(src.store_rec, src.shop_auth), ["shop_id"], [F.col("upd_time").desc_nulls_last(), F.col("shop_pltf_cd")])
    return newest.select(F.col("shop_id").alias("_shop"), "shop_pltf_cd", F.col("shop_name").alias("shop_nm"), F.col("usr_id").alias("shop_usr_id"))


def build_ds_line_fact(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Drop-ship line fact: current record with shop, purchase amount in CNY, business
    manager and the order's newest parcel."""
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    df = enrich(_with_owner_and_rate(ds_lines_as_of(src.ds_line, day), src, day), _shops_by_id(src), "shop_id", "_shop", "id")
    fees = ds_parcel_fees_from(src.ds_line, src.parcel, day).select("ds_line_id", "pkg_no", "alloc_rate")
    df = df.join(fees, F.col("id") == F.col("ds_line_id"), "left")
    return df.select(
        F.col("id").alias("ds_ord_line_no"), F.col("order_id").alias("ds_ord_id"), F.col("user_id").alias("usr_id"),
        F.coalesce(F.col("bd_usr_id"), F.lit(-99).cast("long")).alias("bd_usr_id"), "usr_lvl", "shop_id", "shop_pltf_cd", "shop_nm",
        F.col("status").alias("ds_line_stat"), "del_flag", "order_type", F.col("nums").alias("ord_cnt"),
        F.col("purchase_amount").cast(MONEY).alias("pur_amt"), "ccy", "pref_rate", "pur_amt_cny",
        parse_volume(F.col("volume")).alias("item_vol"), F.coalesce(F.col("ref_cnt"), F.lit(0)).alias("ref_cnt"),
        "pkg_no", "alloc_rate", "create_time", "update_time", F.lit(day).alias("ds"))


#: Columns of a drop-ship order that its lines say.
DS_ORDER_COLUMNS = ["usr_id", "shop_id", "line_cnt", "ord_cnt", "pur_amt", "pur_amt_cny", "max_line_stat", "crt_time", "upd_time"]


def ds_orders_from(lines: DataFrame) -> DataFrame:
    """Drop-ship orders summed up from their current lines."""
    return lines.groupBy("order_id").agg(
        F.max("user_id").alias("usr_id"), F.max("shop_id").alias("shop_id"), F.count(F.lit(1)).alias("line_cnt"),
        F.sum("nums").alias("ord_cnt"), F.sum(F.coalesce(F.col("purchase_amount"), F.lit(0))).cast(MONEY).alias("pur_amt"),
        F.sum("pur_amt_cny").cast(MONEY).alias("pur_amt_cny"), F.max("status").alias("max_line_stat"),
        F.min("create_time").alias("crt_time"), F.max("update_time").alias("upd_time"))


def run_ds_orders(src: Sources, table_dir: str, bizdate: str) -> DataFrame:
    """Bring the snapshot of drop-ship orders in ``table_dir`` up to ``bizdate`` and return that day.

    A day's partition is the previous day's with the orders replaced whose lines changed on that
    day; an order is summed up anew from all its current lines.  The first load builds the day
    before ``bizdate`` from all history.  Reruns overwrite the same partitions.  Amounts in CNY are
    at the current rate when the order last changed.
    """
    spark = src.spark
    summed = lambda lines, day: ds_orders_from(_with_owner_and_rate(lines, src, day)).select("order_id", *DS_ORDER_COLUMNS)
    done = [d for d in written_days(spark, table_dir) if d < bizdate]
    if not done:
        done = [shift_day(bizdate, -1)]
        overwrite_partition(summed(ds_lines_as_of(src.ds_line, done[0]), done[0]), table_dir, done[0])
    day = shift_day(done[-1], 1)
    while day <= bizdate:
        changed = src.ds_line.where(F.col("ds") == day).select("order_id").distinct()
        today = summed(ds_lines_as_of(src.ds_line.join(changed, "order_id", "left_semi"), day), day)
        previous = spark.read.parquet(partition_path(table_dir, shift_day(day, -1)))
        overwrite_partition(previous.join(changed, "order_id", "left_anti").unionByName(today), table_dir, day)
        day = shift_day(day, 1)
    return spark.read.parquet(partition_path(table_dir, bizdate))


def build_ds_order_header(spark: SparkSession, src_dir: str, bizdate: str | None = None, table_dir: str | None = None) -> DataFrame:
    """Drop-ship orders as of ``bizdate``: line totals, parcel summary with the newest parcel's
    fields and destination, and a size class; the orders are kept as an accumulating snapshot."""
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    orders = run_ds_orders(src, table_dir or scratch_path(spark, "ds_orders"), day)
    parcels = newest_parcels(src.parcel.where(F.col("ds_order_id").isNotNull())).withColumn("order_no", F.col("ds_order_id").cast("string"))
    summary = latest_parcel_per_order_from(parcels)
    out = orders.join(summary, F.col("order_id").cast("string") == F.col("order_no"), "left").drop("order_no")
    places = parcels.select(F.col("pkg_no").alias("_pkg"), "rcv_cntry")
    out = resolve_country(enrich(out, places, "latest_pkg_no", "_pkg", "order_id"), "rcv_cntry", "rcv_cntry_cd").drop("_key", "_pri")
    size = (F.when(F.col("line_cnt") >= 10, "BULK").when(F.col("line_cnt") >= 3, "MULTI").otherwise("SINGLE"))
    return out.select(F.col("order_id").alias("ds_ord_id"), "usr_id", "shop_id", "line_cnt", "ord_cnt", "pur_amt",
                      "pur_amt_cny", "max_line_stat", F.coalesce(F.col("pkg_cnt"), F.lit(0)).alias("pkg_cnt"),
                      "pkg_list", "latest_pkg_no", "latest_trk_no", "latest_exprs_nm", "latest_pkg_status", "rcv_cntry_cd",
                      size.alias("ord_size_cd"), "crt_time", "upd_time", F.lit(day).alias("ds"))


def build_ds_line_wide(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Wide drop-ship line table: shop and its owner, rounded fee allocation from the order's newest
    parcel, abnormal flag, GMV, the latest native line bought for it and that line's milestones.

    When a line was sent overseas and received comes from the drop-ship parcel.
    """
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    native = priced_lines_from(src, day, milestones=True)
    miles = [c for c in MILESTONE_COLUMNS if c not in CARRIER_TIMES]
    stored = publish_table(native.where(F.col("plugin_line_id").isNotNull()).select(
        "plugin_line_id", "item_no", "create_time", "goods_status", "order_status", "is_abnormal", *miles), "linked_native_lines")
    times = stored.select(F.col("item_no").alias("tb_ord_line_no"), *miles)
    df = _with_owner_and_rate(priced_ds_lines_from(src, day, stored), src, day)
    df = enrich(df, times.withColumnRenamed("tb_ord_line_no", "_tb"), "tb_ord_line_no", "_tb", "id")
    df = enrich(df, _shops_by_id(src), "shop_id", "_shop", "id")
    return df.select(
        F.col("id").alias("ds_ord_line_no"), F.col("order_id").alias("ds_ord_id"), F.col("user_id").alias("usr_id"),
        "bd_usr_id", "shop_id", "shop_pltf_cd", "shop_nm", "shop_usr_id", F.col("status").alias("ds_line_stat"), F.col("nums").alias("ord_cnt"),
        F.col("purchase_amount").cast(MONEY).alias("pur_amt"), "ccy", "pur_amt_cny", "pkg_no", "trk_no", "alloc_rate",
        *[f"alloc_{f}" for f in FEES], "alloc_wt", "alloc_vol", "tb_ord_line_no", "tb_line_stat", "tb_ord_stat",
        "is_abnormal", "ord_gmv", "pkg_gmv", "tot_gmv", *_milestones(), "create_time", F.lit(day).alias("ds"))
