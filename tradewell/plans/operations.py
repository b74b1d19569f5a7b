"""Order-line operation log and lifecycle milestones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions.text import UNKNOWN, first_han_run
from tradewell.operators.merge import merge_max
from tradewell.plans.inputs import Sources, resolve_bizdate
from tradewell.plans.publish import publish_day
from tradewell.session import scratch_path
from tradewell.sources.sinks import overwrite_partition, read_partitioned, written_days
from tradewell.sources.tables import day_start, shift_day

# Milestone column and the operation labels (first Chinese run of op_type) that set it.
MILESTONES: list[tuple[str, list[str]]] = [
    ("ord_submit_time", ["订单提交"]),
    ("pend_pay_time", ["待支付"]),
    ("ord_pay_time", ["已支付"]),
    ("proc_time", ["处理中"]),
    ("ord_time", ["已订购"]),
    ("wh_stock_in_time", ["仓库已入库", "系统入库"]),
    ("pend_ob_time", ["等待出库"]),
    ("pkg_cmpl_time", ["出库打包完毕"]),
    ("snd_time", ["已发货", "批量已发货"]),
    ("snd_ovs_time", ["已寄送海外"]),
    ("arv_time", ["已到货"]),
    ("sign_time", ["已签收"]),
    ("rcv_time", ["已收到货"]),
    ("ord_cxl_time", ["取消订购"]),
    ("rtn_req_time", ["申请退货"]),
    ("rtn_cmpl_time", ["退货完成"]),
    ("ord_ref_time", ["订单退款"]),
]
MILESTONE_COLUMNS = [name for name, _ in MILESTONES]


def operations_of_day(ord_op: DataFrame, bizdate: str) -> DataFrame:
    """Operations created on ``bizdate``, whatever day they landed."""
    return ord_op.where((F.col("create_time") >= day_start(bizdate)) & (F.col("create_time") < day_start(bizdate, 1)))


def order_operations_from(ord_op: DataFrame, bizdate: str) -> DataFrame:
    """Operation rows of the day with a cleaned Chinese label and id defaults."""
    rows = operations_of_day(ord_op, bizdate).dropDuplicates(["id"])
    return rows.select(
        F.col("id").alias("opt_id"), F.coalesce(F.col("item_id"), F.lit("-99")).alias("ord_line_no"),
        F.coalesce(F.col("create_by"), F.lit(UNKNOWN)).alias("crt_usr"),
        F.coalesce(F.col("op_type"), F.lit(UNKNOWN)).alias("op_type_cd"),
        F.coalesce(first_han_run(F.col("op_type")), F.lit(UNKNOWN)).alias("op_type_cn"),
        F.coalesce(F.col("company_id"), F.lit(-99).cast("long")).alias("cmpny_id"),
        F.col("create_time").alias("crt_time"), F.lit(bizdate).alias("ds"))


def build_order_operations(spark: SparkSession, src_dir: str, bizdate: str | None = None,
                           table_dir: str | None = None) -> DataFrame:
    """Daily order-line operation log; publishes partition ``bizdate`` (reruns give the same rows)."""
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    return publish_day(order_operations_from(src.ord_op, day), "order_operations", day, table_dir)


def milestone_aggs(label: Column, ts: Column) -> list[Column]:
    return [F.max(F.when(label.isin(*labels), ts)).alias(name) for name, labels in MILESTONES]


def pivot_milestones(ops: DataFrame) -> DataFrame:
    """Latest time per milestone per line: one partially aggregated ``groupBy``."""
    rows = ops.where(F.col("item_id").isNotNull() & F.col("create_time").isNotNull())
    return rows.groupBy(F.col("item_id").alias("ord_line_no")).agg(
        *milestone_aggs(first_han_run(F.col("op_type")), F.col("create_time")))


def milestones_upto(ord_op: DataFrame, bizdate: str) -> DataFrame:
    """Full pivot over all operations created before the end of ``bizdate``."""
    return pivot_milestones(ord_op.where(F.col("create_time") < day_start(bizdate, 1)))


def advance_milestones(ord_op: DataFrame, previous: DataFrame, day: str) -> DataFrame:
    """Pivot what landed on ``day`` or later and merge it over the previous partition.

    Operations land up to days after they happened; a run takes those that the runs before
    it can't have seen, whenever they were created up to the end of ``day``.
    """
    landed = (F.col("ds") >= day) & (F.col("create_time") < day_start(day, 1))
    today = pivot_milestones(ord_op.where(landed))
    return merge_max(today, previous.select("ord_line_no", *MILESTONE_COLUMNS), ["ord_line_no"], MILESTONE_COLUMNS)


def run_milestones(spark: SparkSession, ord_op: DataFrame, table_dir: str, bizdate: str) -> DataFrame:
    """Bring the milestone table up to ``bizdate`` and return partition ``bizdate``.

    Resumes after the last written day; with none, the first load pivots all history up
    to the day before ``bizdate``.  Then each day merges over the previous partition.
    """
    done = [d for d in written_days(spark, table_dir) if d < bizdate]
    if not done:
        first = shift_day(bizdate, -1)
        overwrite_partition(milestones_upto(ord_op, first), table_dir, first)
        done = [first]
    day = shift_day(done[-1], 1)
    while day <= bizdate:
        previous = read_partitioned(spark, table_dir).where(F.col("ds") == shift_day(day, -1))
        overwrite_partition(advance_milestones(ord_op, previous, day), table_dir, day)
        day = shift_day(day, 1)
    return read_partitioned(spark, table_dir).where(F.col("ds") == bizdate).select(
        "ord_line_no", *MILESTONE_COLUMNS, "ds")


def build_item_milestones(spark: SparkSession, src_dir: str, bizdate: str | None = None,
                          table_dir: str | None = None) -> DataFrame:
    """Per line, the latest time of each lifecycle milestone, rolled forward day by day."""
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    return run_milestones(spark, src.ord_op, table_dir or scratch_path(spark, "item_milestones"), day)
