"""What each business manager's buyers bought, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewell.functions.numbers import converted
from tradewell.plans.fees import priced_ds_lines_from, priced_lines_from
from tradewell.plans.inputs import Sources, resolve_bizdate
from tradewell.plans.publish import publish_table
from tradewell.plans.rates import attach_rate, exch_rate_dim_from
from tradewell.sources.tables import pick_per_key

NO_MANAGER = -1


def counted_sales(src: Sources, bizdate: str) -> DataFrame:
    """Every drop-ship line and every native line not bought for one, without abnormal lines.

    Returns ``side`` (``ds`` or ``native``), ``buyer``, ``create_time``, ``ccy`` and ``tot_gmv``.
    """
    native = publish_table(priced_lines_from(src, bizdate).select(
        "item_no", "plugin_line_id", "usr_id", "order_currency", "goods_status", "order_status", "create_time", "is_abnormal", "tot_gmv"), "priced_native_lines")
    ds_lines = priced_ds_lines_from(src, bizdate, native)
    unlinked = F.col("plugin_line_id").isNull()
    ds_ids = src.ds_line.where(F.col("ds") <= bizdate).select(F.col("id").alias("plugin_line_id")).distinct()
    own = native.where(unlinked).unionByName(native.where(~unlinked).join(ds_ids, "plugin_line_id", "left_anti"))
    sale = lambda df, side, buyer, currency: df.where((F.col("is_abnormal") == 0) & F.col(buyer).isNotNull()).select(
        F.lit(side).alias("side"), F.col(buyer).alias("buyer"), "create_time", F.upper(F.trim(currency)).alias("ccy"), "tot_gmv")
    return sale(ds_lines, "ds", "user_id", "currency").unionByName(sale(own, "native", "usr_id", "order_currency"))


def report_manager_results(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Buyers, new buyers and GMV in CNY per month and business manager (-1: buyers without one).

    A native line bought for a drop-ship line counts once, as the drop-ship line.  A buyer is
    new in the month of the first sale of all.  Sales in a currency without a rate add nothing
    and are counted in ``no_rate_cnt``.
    """
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    sales = attach_rate(counted_sales(src, day), F.col("ccy"), exch_rate_dim_from(src.fx_rate, day))
    cny = converted(F.col("tot_gmv"), F.col("pref_rate"))
    total = lambda side: F.sum(F.when(F.col("side") == side, cny)).alias(f"{side}_cny")
    # A buyer's sales shrink to one row a month before anything is sorted by buyer.
    monthly = sales.groupBy("buyer", F.date_format("create_time", "yyyyMM").alias("month")).agg(
        total("native"), total("ds"), F.count_if(F.col("pref_rate").isNull()).alias("no_rate"))
    monthly = monthly.withColumn("is_new", F.col("month") == F.min("month").over(Window.partitionBy("buyer")))
    users = pick_per_key(src.user_acct, ["user_id"], [F.col("update_time").desc_nulls_last()]).select(F.col("user_id").alias("buyer"), "bd_user_id")
    amount = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)")
    return monthly.join(users, "buyer", "left").groupBy("month", F.coalesce("bd_user_id", F.lit(NO_MANAGER)).cast("long").alias("bd_user_id")).agg(
        F.count(F.lit(1)).alias("buyer_cnt"), F.count_if("is_new").alias("new_buyer_cnt"), amount("native_cny").alias("native_gmv_cny"),
        amount("ds_cny").alias("ds_gmv_cny"), F.sum("no_rate").cast("long").alias("no_rate_cnt"))
