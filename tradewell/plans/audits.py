"""Checks between systems and tables: payments against orders, keys against the tables they point to, and stage times."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions.numbers import converted
from tradewell.operators.percentiles import exact_percentiles
from tradewell.plans.attribution import micros
from tradewell.plans.inputs import Sources, resolve_bizdate
from tradewell.plans.operations import milestones_upto
from tradewell.plans.orders import order_snapshot_from
from tradewell.plans.payments import pay_time, succeeded
from tradewell.plans.rates import attach_rate, exch_rate_dim_from
from tradewell.sources.tables import day_start

CANCELLED = [4, 7]


def reconcile_order_payments(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Orders paid on either side with their successful payments, and the first thing that doesn't fit.

    ``issue_cd``: the payments' order is unknown, the order has no payment, isn't marked as paid,
    belongs to another user, was paid more than once, or was cancelled; else OK.
    """
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    end = day_start(day, 1)
    pays = succeeded(src.pay_txn, 1).select("order_no", "user_id", "currency", "amount", pay_time().alias("paid")).where(
        F.col("order_no").isNotNull() & (F.col("paid") < end))
    rated = attach_rate(pays.withColumn("ccy", F.upper(F.trim("currency"))), F.col("ccy"), exch_rate_dim_from(src.fx_rate, day))
    paid = rated.groupBy("order_no").agg(
        F.count(F.lit(1)).alias("pay_cnt"), F.sum(converted(F.col("amount"), F.col("pref_rate"))).alias("pay_amt_cny"),
        F.count_if(F.col("pref_rate").isNull()).alias("no_rate_cnt"), F.max("paid").alias("last_pay_time"),
        F.min("user_id").alias("_low"), F.max("user_id").alias("_high"))
    orders = order_snapshot_from(src.ord_header, day).select("order_no", F.col("user_id").alias("_user"), "order_status", "pay_time", F.lit(1).alias("_order"))
    both = orders.join(paid, "order_no", "full_outer").where(F.col("pay_cnt").isNotNull() | (F.col("pay_time") < end))
    issue = (F.when(F.col("_order").isNull(), "NO_ORDER").when(F.col("pay_cnt").isNull(), "NO_PAYMENT").when(F.col("pay_time").isNull(), "NOT_MARKED")
             .when((F.col("_low") != F.col("_user")) | (F.col("_high") != F.col("_user")), "USER").when(F.col("pay_cnt") > 1, "REPEATED")
             .when(F.col("order_status").isin(*CANCELLED), "CANCELLED").otherwise("OK"))
    zero = lambda c, kind="bigint": F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return both.select("order_no", zero("pay_cnt"), zero("pay_amt_cny", "decimal(38,4)"), zero("no_rate_cnt"), "last_pay_time", issue.alias("issue_cd"))


#: Columns that point to another table's column.  In the record feeds, a kind of record stands for the table.
LINKS = [
    ("ord_line.order_no", "ord_header.order_no"), ("ord_line.package_no", "parcel.pkg_no"), ("ord_line.plugin_line_id", "ds_line.id"),
    ("ord_line.category_id", "category.cid"), ("ord_op.item_id", "ord_line.item_no"), ("parcel.order_no", "ord_header.order_no"),
    ("parcel.ds_order_id", "ds_line.order_id"), ("pay_txn.order_no", "ord_header.order_no"), ("trk_event.express_no", "parcel.trk_no"),
    ("ord_header.user_id", "user_acct.user_id"), ("ds_line.user_id", "user_acct.user_id"), ("pay_txn.user_id", "user_acct.user_id"),
    ("ITEM.provider_id", "SUPPLIER.id"), ("ITEM.category_id", "category.cid"), ("SHOPIFY.fulfillment_service_id", "SERVICE.rec_key"),
]
RECORD_FEEDS = {"ITEM": "catalogue_rec", "SUPPLIER": "catalogue_rec", "SHOPIFY": "store_rec", "SERVICE": "store_rec"}


def key_counts(src: Sources, columns: list[str]) -> DataFrame:
    """``col``, ``key`` (as text) and ``n``: how often each value stands in each column, written ``table.column``.

    Each table is read once, whichever of its columns are asked for.
    """
    tables: dict[str, list[str]] = {}
    for column in dict.fromkeys(columns):
        owner = column.split(".")[0]
        tables.setdefault(RECORD_FEEDS.get(owner, owner), []).append(column)
    counted = []
    for table, wanted in tables.items():
        values = []
        for column in wanted:
            owner, name = column.split(".")
            belongs = F.col("src") == owner if owner in RECORD_FEEDS else F.lit(True)
            values.append(F.when(belongs, F.struct(F.lit(column).alias("col"), F.col(name).cast("string").alias("key"))))
        pairs = src.table(table).select(F.explode(F.array(*values)).alias("v")).where(F.col("v").isNotNull())
        counted.append(pairs.groupBy("v.col", "v.key").agg(F.count(F.lit(1)).alias("n")))
    return reduce(DataFrame.unionByName, counted)


def audit_references(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per link between tables: rows without a key, and rows whose key the other table doesn't know.

    NULL, blank and '-99' are no keys.  Values are compared as text, exactly.
    """
    src = Sources(spark, src_dir)
    links = F.explode(F.array(*[F.struct(F.lit(a).alias("from_col"), F.lit(b).alias("to_col")) for a, b in LINKS])).alias("l")
    links = spark.range(1).select(links).select("l.*")
    rows = key_counts(src, [a for a, _ in LINKS]).join(F.broadcast(links), F.col("col") == F.col("from_col")).drop("col")
    known = key_counts(src, [b for _, b in LINKS]).where("key is not null").select(F.col("col").alias("to_col"), "key", F.lit(1).alias("known"))
    empty = F.col("key").isNull() | (F.trim("key") == "") | (F.col("key") == "-99")
    # Keys are counted before the join, so each stands in one row however many rows have it.
    judged = rows.join(known, ["to_col", "key"], "left").withColumn("empty", empty).withColumn("orphan", ~empty & F.col("known").isNull())
    sums = judged.groupBy("from_col", "to_col").agg(
        F.sum("n").alias("row_cnt"), F.sum(F.when(F.col("empty"), F.col("n"))).alias("empty_cnt"),
        F.sum(F.when(F.col("orphan"), F.col("n"))).alias("orphan_cnt"), F.count_if("orphan").alias("orphan_keys"))
    return links.join(sums, ["from_col", "to_col"], "left").select(
        "from_col", "to_col", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("row_cnt", "empty_cnt", "orphan_cnt", "orphan_keys")])


#: Stages of fulfilment: the milestones at which each begins and ends.
STAGES = {
    "PAY": ("ord_submit_time", "ord_pay_time"), "STOCK_IN": ("ord_pay_time", "wh_stock_in_time"), "PACK": ("wh_stock_in_time", "pkg_cmpl_time"),
    "SEND": ("pkg_cmpl_time", "snd_time"), "EXPORT": ("snd_time", "snd_ovs_time"), "RECEIVE": ("snd_ovs_time", "rcv_time"),
}
HOUR_MICROS = 3_600_000_000


def stage_times_from(milestones: DataFrame) -> DataFrame:
    """Per month of the order and stage: lines that finished it, wait in it or have its times in disorder, and hours taken."""
    stages = F.array(*[F.struct(F.lit(s).alias("stage_cd"), F.col(a).alias("start"), F.col(b).alias("end")) for s, (a, b) in STAGES.items()])
    given_up = F.col("ord_cxl_time").isNotNull() | F.col("ord_ref_time").isNotNull()
    begun = milestones.where(F.col("ord_submit_time").isNotNull()).select(
        F.date_format("ord_submit_time", "yyyyMM").alias("month"), given_up.alias("given_up"), F.explode(stages).alias("s")).where("s.start is not null")
    taken = begun.select("month", "s.stage_cd", "given_up", F.col("s.end").isNull().alias("open"), (micros(F.col("s.end")) - micros(F.col("s.start"))).alias("took"))
    done = F.when(F.col("took") >= 0, F.col("took"))
    keys = ["month", "stage_cd"]
    counts = taken.groupBy(*keys).agg(
        F.count(done).alias("done_cnt"), F.count_if(F.col("took") < 0).alias("disorder_cnt"), F.count_if(F.col("open") & ~F.col("given_up")).alias("wait_cnt"),
        (F.max(done) / HOUR_MICROS).alias("hours_max"))
    middle = exact_percentiles(taken.where("took >= 0"), keys, "took", {"hours_p50": 0.5, "hours_p90": 0.9}, HOUR_MICROS)
    return counts.join(middle, keys, "left").select(
        *keys, "done_cnt", "disorder_cnt", "wait_cnt", *[(F.col(c) / HOUR_MICROS).alias(c) for c in ("hours_p50", "hours_p90")], "hours_max")


def fulfilment_stage_times(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """How long order lines take from one fulfilment milestone to the next, by order month."""
    src = Sources(spark, src_dir)
    return stage_times_from(milestones_upto(src.ord_op, resolve_bizdate(src, bizdate)))
