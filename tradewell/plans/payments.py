"""Payments and top-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions.numbers import money
from tradewell.functions.times import day_text
from tradewell.operators.joins import flag_exists
from tradewell.plans.publish import publish_day
from tradewell.sources.tables import day_start, max_value, read_current

def pay_time():
    """First non-NULL of trade, notify, update and create time."""
    return F.coalesce(F.col("trade_time"), F.col("notify_time"), F.col("update_time"), F.col("create_time"))


def succeeded(pay_txn: DataFrame, record_type: int) -> DataFrame:
    """Successful records of one type; exact repeats count once (one row per id)."""
    return pay_txn.where((F.col("record_type") == record_type) & (F.col("status") == 3)).dropDuplicates(["id"])


def payment_records_from(pay_txn: DataFrame, bizdate: str) -> DataFrame:
    """Successful order payments whose payment time falls on ``bizdate``, classified by source."""
    pays = succeeded(pay_txn, 1).withColumn("pay_time", pay_time()).where(
        (F.col("pay_time") >= day_start(bizdate)) & (F.col("pay_time") < day_start(bizdate, 1)))
    topups = succeeded(pay_txn, 3).where(F.col("trade_no").isNotNull())
    pays = flag_exists(pays, topups, F.col("trade_no"), "trade_no", "is_rechg_pay")
    is_bal = F.coalesce(F.upper(F.col("pay_way")) == "BALANCE", F.lit(False))
    src = (F.when(is_bal, "BALANCE").when(F.col("is_rechg_pay") == 1, "RECHG")
           .when(F.col("pay_way").isNotNull(), "THIRD").otherwise("UNKNOWN"))
    return pays.select(
        F.col("id").alias("pay_rcd_id"), F.col("transaction_id").alias("txn_id"), F.col("user_id").alias("usr_id"),
        "order_no", "trade_no", src.alias("pay_src_cd"), F.col("pay_way").alias("pay_mtd_cd"),
        F.col("currency").alias("ccy"), money(F.col("amount")).alias("ccy_amt"),
        F.when(is_bal, 1).otherwise(0).cast("long").alias("is_bal_pay"), "is_rechg_pay", "pay_time",
        F.lit(bizdate).alias("ds"))


def latest_payment_day(pay_txn: DataFrame) -> str:
    """Day of the newest successful order payment: the default business date."""
    return max_value(succeeded(pay_txn, 1).select(day_text(pay_time()).alias("d")), "d")


def build_payment_records(spark: SparkSession, src_dir: str, bizdate: str | None = None,
                          table_dir: str | None = None) -> DataFrame:
    """Daily successful order payments; publishes partition ``bizdate``."""
    txn = read_current(spark, src_dir, "pay_txn")
    day = bizdate or latest_payment_day(txn)
    return publish_day(payment_records_from(txn, day), "payment_records", day, table_dir)


def topup_records_from(pay_txn: DataFrame, bizdate: str) -> DataFrame:
    """Successful top-ups whose notification time falls on ``bizdate``."""
    rows = succeeded(pay_txn, 3).where(
        (F.col("notify_time") >= day_start(bizdate)) & (F.col("notify_time") < day_start(bizdate, 1)))
    return rows.select(
        F.col("id").alias("rechg_id"), F.col("user_id").alias("usr_id"), "trade_no", F.col("currency").alias("ccy"),
        money(F.col("amount")).alias("rechg_amt"), F.coalesce(F.col("pay_way"), F.lit("UNKNOWN")).alias("pay_mtd_cd"),
        F.col("notify_time").alias("ntfy_time"), F.lit(bizdate).alias("ds"))


def build_topup_records(spark: SparkSession, src_dir: str, bizdate: str | None = None,
                        table_dir: str | None = None) -> DataFrame:
    """Daily successful account top-ups sliced on notification time; publishes partition ``bizdate``."""
    txn = read_current(spark, src_dir, "pay_txn")
    day = bizdate or max_value(succeeded(txn, 3).select(day_text(F.col("notify_time")).alias("d")), "d")
    return publish_day(topup_records_from(txn, day), "topup_records", day, table_dir)
