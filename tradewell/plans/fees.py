"""Parcel fee allocation and GMV."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewell.functions import codes
from tradewell.functions.keys import valid_key
from tradewell.functions.numbers import EXACT, MONEY, converted, line_amount, money, parse_volume, zero_if_null
from tradewell.functions.text import first_han_run
from tradewell.operators.allocation import RATE, allocate_exact, allocate_physical, allocate_rounded, share
from tradewell.operators.joins import enrich
from tradewell.plans.inputs import Sources, resolve_bizdate
from tradewell.plans.operations import milestones_upto
from tradewell.plans.orders import current_order_lines_from, order_snapshot_from
from tradewell.plans.parcels import FEES, newest_parcels
from tradewell.plans.publish import publish_day
from tradewell.plans.rates import attach_rate, ds_lines_as_of, exch_rate_dim_from
from tradewell.sources.tables import day_start, pick_per_key

RETURN_LABELS = ["申请退货", "退货完成", "订单退款"]


PARCEL_COLUMNS = ["trk_no", "pkg_status", "pay_status", "bag_status", "is_vol_wt_on", "actl_wt", "pkg_len", "pkg_wid", "pkg_hgt",
                  "trk_crt_time", "trk_dly_time"]


def packed_lines_from(lines: DataFrame, parcel: DataFrame) -> DataFrame:
    """Native lines with their newest parcel's columns and shares of its fees, weight and volume.

    Lines without a real parcel number (NULL, blank, '-99') get rate 0.  They would share one hot
    key, so each is a group of its own; parcels and shares then take one shuffle by parcel.
    """
    packed = valid_key(F.col("package_no"), ("-99",))
    group = F.when(packed, F.col("package_no")).otherwise(F.concat(F.lit("\0"), "item_no"))
    held = newest_parcels(parcel).select(F.col("pkg_no").alias("_pkg"), *PARCEL_COLUMNS, *FEES)
    joined = lines.withColumn("_pkg", group).join(held, "_pkg", "left")
    weight = line_amount(F.col("unit_price"), F.col("nums"))
    allocated = allocate_exact(with_physical_shares(joined, "_pkg"), "_pkg", weight, F.col("item_no").asc(), FEES)
    own = [c for c in allocated.columns if not c.startswith("alloc_") and c not in ("_pkg", *FEES)]
    rated = lambda c: F.when(packed, F.col(c)).otherwise(F.lit(0)).cast(allocated.schema[c].dataType).alias(c)
    return allocated.select(*own, *[rated(c) for c in allocated.columns if c.startswith("alloc_")])


def exact_fees_from(lines: DataFrame, parcel: DataFrame) -> DataFrame:
    """Exact allocation of each parcel's eleven fees over its native lines."""
    return packed_lines_from(lines, parcel).select("item_no", F.col("package_no").alias("pkg_no"), "alloc_rate", *[f"alloc_{f}" for f in FEES])


def with_physical_shares(df: DataFrame, parcel: str) -> DataFrame:
    """Add ``alloc_wt`` and ``alloc_vol`` to lines that carry the sizes of their ``parcel``.

    A parcel billed by weight divides its weight by the lines' weights, one billed by volume
    divides length x width x height by the lines' volumes; the other column is 0, as are both
    if the lines have no such measure.
    """
    sides = [F.coalesce(F.col(c), F.lit(0)).cast(MONEY) for c in ("pkg_len", "pkg_wid", "pkg_hgt")]
    size = money(F.try_multiply(F.try_multiply(sides[0], sides[1]), sides[2]))
    whole = Window.partitionBy(parcel)
    weight, volume = zero_if_null(F.col("weight")), zero_if_null(parse_volume(F.col("volume")))
    by_weight, _ = allocate_physical(share(weight, F.sum(weight).over(whole)), F.col("actl_wt"), F.col("is_vol_wt_on"))
    _, by_volume = allocate_physical(share(volume, F.sum(volume).over(whole)), size, F.col("is_vol_wt_on"))
    return df.select("*", by_weight.alias("alloc_wt"), by_volume.alias("alloc_vol"))


def allocate_exact_fees(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Allocate each parcel's fees to its native order lines so that parts add up exactly."""
    src = Sources(spark, src_dir)
    lines = current_order_lines_from(src.ord_line, resolve_bizdate(src, bizdate))
    return exact_fees_from(lines, src.parcel)


def ds_parcel_fees_from(ds_line: DataFrame, parcel: DataFrame, bizdate: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rounded allocation of each drop-ship order's newest parcel over its eligible lines.

    ``carry`` names columns of the parcel to keep.
    """
    lines = ds_lines_as_of(ds_line, bizdate).where(
        (F.coalesce(F.col("del_flag"), F.lit(0)) != 1) & ~F.coalesce(F.col("order_type"), F.lit(-1)).isin(2, 4))
    versions = newest_parcels(parcel.where(F.col("ds_order_id").isNotNull() & (F.col("del_flag") == 0)))
    order_parcel = pick_per_key(versions, ["ds_order_id"],
                                [F.col("create_time").desc(), F.col("pkg_no").desc()])
    totals = lines.groupBy("order_id").agg(F.sum(zero_if_null(F.col("purchase_amount"))).alias("_total"))
    joined = (lines.join(totals, "order_id", "left")
              .join(order_parcel.withColumnRenamed("ds_order_id", "order_id"), "order_id", "left"))
    rate = F.when(F.col("pkg_no").isNull(), F.lit(0).cast(RATE)).otherwise(
        share(zero_if_null(F.col("purchase_amount")), F.col("_total")))
    staged = joined.withColumn("alloc_rate", rate)
    allocated = allocate_rounded(staged, F.col("alloc_rate"), FEES)
    wt, vol = allocate_physical(F.col("alloc_rate"), F.col("actl_wt"), F.col("is_vol_wt_on"))
    return allocated.select(
        F.col("id").alias("ds_line_id"), F.col("order_id").alias("ds_order_id"), "pkg_no", "alloc_rate",
        *[f"alloc_{f}" for f in FEES], wt.alias("alloc_wt"), vol.alias("alloc_vol"), *carry, F.lit(bizdate).alias("ds"))


def allocate_ds_parcel_fees(spark: SparkSession, src_dir: str, bizdate: str | None = None,
                            table_dir: str | None = None) -> DataFrame:
    """Spread each drop-ship order's newest parcel fees over its eligible lines; publishes day ``bizdate``."""
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    return publish_day(ds_parcel_fees_from(src.ds_line, src.parcel, day), "ds_parcel_fees", day, table_dir)


def returned_lines(ord_op: DataFrame, bizdate: str) -> DataFrame:
    """Line ids with a return-requested, return-completed or refund operation up to ``bizdate``."""
    return (ord_op.where((F.col("create_time") < day_start(bizdate, 1)) & F.col("item_id").isNotNull()
                         & first_han_run(F.col("op_type")).isin(*RETURN_LABELS))
            .select(F.col("item_id").alias("_ret_item")).distinct().withColumn("_returned", F.lit(True)))


def ds_line_abnormal(del_flag: Column, status: Column) -> Column:
    """Whether a drop-ship line was deleted or has a status without turnover."""
    return F.coalesce(del_flag == 1, F.lit(False)) | F.coalesce(status.isin(*codes.ABNORMAL_DS_STATUS), F.lit(False))


def any_of(tests: list[Column]) -> Column:
    """Whether any test holds; a NULL test doesn't."""
    return reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for t in tests])


def parcel_abnormal() -> Column:
    """Whether a parcel's payment failed or was returned, or the parcel itself came back or was cancelled."""
    return any_of([F.col("pay_status").isin(*codes.ABNORMAL_PAY_STATUS), F.col("bag_status").isin(*codes.ABNORMAL_BAG_STATUS)])


def priced_lines_from(src: Sources, bizdate: str, milestones: bool = False) -> DataFrame:
    """Every current native line with its order, drop-ship line, parcel, fees, abnormal flag and GMV.

    The lines are read and reduced to current versions once, and everything else is joined to
    them in turn.  With ``milestones`` the operation log's times come along.
    """
    lines = packed_lines_from(current_order_lines_from(src.ord_line, bizdate), src.parcel)
    orders = order_snapshot_from(src.ord_header, bizdate).select(
        "order_no", F.col("user_id").alias("usr_id"), "order_status", "order_currency", "pay_time", F.col("create_time").alias("ord_crt_time"),
        F.get_json_object("extend_field", "$.bdUserId").try_cast("long").alias("ord_bd_id"))
    ds_lines = ds_lines_as_of(src.ds_line, bizdate).select(
        F.col("id").alias("_ds_id"), F.col("order_id").alias("ds_ord_id"), F.col("del_flag").alias("ds_del_flag"), F.col("status").alias("ds_line_stat"))
    linked = enrich(lines.join(orders, "order_no", "left"), ds_lines, "plugin_line_id", "_ds_id", "item_no")
    if milestones:
        log = milestones_upto(src.ord_op, bizdate).withColumnRenamed("ord_line_no", "item_no")
        returned = F.coalesce("rtn_req_time", "rtn_cmpl_time", "ord_ref_time").isNotNull()
    else:
        log = returned_lines(src.ord_op, bizdate).withColumnRenamed("_ret_item", "item_no")
        returned = F.col("_returned")
    df = linked.join(log, "item_no", "left")
    abnormal = any_of([
        ds_line_abnormal(F.col("ds_del_flag"), F.col("ds_line_stat")), F.col("order_status").isin(*codes.ABNORMAL_ORDER_STATUS),
        F.col("goods_status").isin(*codes.ABNORMAL_LINE_STATUS), parcel_abnormal(), F.col("return_fee") > 0, returned])
    amount = money(zero_if_null(line_amount(F.col("unit_price"), F.col("nums")), EXACT))
    priced = df.withColumn("is_abnormal", F.when(abnormal, 1).otherwise(0).cast("long")).withColumn("item_ord_amt", amount)
    return with_gmv(priced, money(F.col("item_ord_amt") - zero_if_null(F.col("discount_amount"), EXACT)))


def with_gmv(df: DataFrame, order_amount: Column) -> DataFrame:
    """Add order, parcel and total GMV: no amount counts below 0, and none of an abnormal line."""
    zero = F.lit(0).cast(MONEY)
    count = lambda amount: F.when(F.col("is_abnormal") == 1, zero).otherwise(F.greatest(zero_if_null(amount, MONEY), zero)).cast(MONEY)
    counted = df.withColumn("ord_gmv", count(order_amount)).withColumn("pkg_gmv", count(F.col("alloc_tot_pre_amt")))
    return counted.withColumn("tot_gmv", (F.col("ord_gmv") + F.col("pkg_gmv")).cast(MONEY))


def priced_ds_lines_from(src: Sources, bizdate: str, native: DataFrame) -> DataFrame:
    """Every current drop-ship line with its order's newest parcel, its latest native line and its GMV.

    ``native`` holds the lines of ``priced_lines_from``.  A line is abnormal if its native line is,
    for the native order's, line's, parcel's or returns' sake, if its own status, refunds or
    parcel say so, or if it was deleted.  Native columns have the prefix ``tb_``.
    """
    carry = ("trk_no", "pay_status", "bag_status", "trk_crt_time", "trk_dly_time")
    fees = ds_parcel_fees_from(src.ds_line, src.parcel, bizdate, carry).drop("ds", "ds_order_id").withColumnRenamed("ds_line_id", "id")
    latest = pick_per_key(native.where(F.col("plugin_line_id").isNotNull()), ["plugin_line_id"],
                          [F.col("create_time").desc(), F.col("item_no").desc()])
    latest = latest.select(F.col("plugin_line_id").alias("id"), F.col("item_no").alias("tb_ord_line_no"), F.col("goods_status").alias("tb_line_stat"),
                           F.col("order_status").alias("tb_ord_stat"), F.col("is_abnormal").alias("tb_is_abnormal"))
    df = ds_lines_as_of(src.ds_line, bizdate).join(fees, "id", "left").join(latest, "id", "left")
    abnormal = any_of([ds_line_abnormal(F.col("del_flag"), F.col("status")), F.col("tb_is_abnormal") == 1, parcel_abnormal(), F.col("ref_cnt") > 0])
    return with_gmv(df.withColumn("is_abnormal", F.when(abnormal, 1).otherwise(0).cast("long")), money(F.col("purchase_amount")))


def gmv_per_line_from(src: Sources, bizdate: str) -> DataFrame:
    """Abnormal flag and order, parcel and total GMV per native line."""
    return priced_lines_from(src, bizdate).select("item_no", "order_no", "is_abnormal", "item_ord_amt", "ord_gmv", "pkg_gmv", "tot_gmv")


def gmv_per_line(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Flag abnormal native lines and compute order, parcel and total GMV per line."""
    src = Sources(spark, src_dir)
    return gmv_per_line_from(src, resolve_bizdate(src, bizdate)).drop("order_no")


def gmv_by_order_day(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Daily GMV per order day and currency, in order currency and in CNY."""
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    lines = gmv_per_line_from(src, day)
    orders = order_snapshot_from(src.ord_header, day).select("order_no", "create_time", "order_currency")
    df = lines.join(orders, "order_no", "inner").select(
        F.date_format("create_time", "yyyyMMdd").alias("day"), F.upper(F.trim("order_currency")).alias("ccy"),
        "is_abnormal", "tot_gmv")
    df = attach_rate(df, F.col("ccy"), exch_rate_dim_from(src.fx_rate, day))
    return df.groupBy("day", "ccy").agg(
        F.count(F.lit(1)).alias("line_cnt"),
        F.sum("is_abnormal").cast("long").alias("abn_cnt"),
        F.sum("tot_gmv").cast("decimal(38,4)").alias("gmv"),
        F.sum(converted(F.col("tot_gmv"), F.col("pref_rate"))).cast("decimal(38,4)").alias("gmv_cny"))
