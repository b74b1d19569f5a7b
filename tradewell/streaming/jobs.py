"""Streaming jobs: waybill status, landed events, milestones and order snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions.text import first_han_run, is_blank
from tradewell.functions.times import parse_event_time
from tradewell.plans.events import LANDED_COLUMNS, landed_columns, sync_time
from tradewell.plans.operations import MILESTONE_COLUMNS, milestone_aggs
from tradewell.plans.orders import ORDER_COLUMNS
from tradewell.session import scratch_path
from tradewell.sources.tables import table_path
from tradewell.streaming import upsert_log

MAX_FILES_PER_TRIGGER = 100


def table_stream(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    """Stream the files of one source table with the table's own schema.

    A table stored as a folder is followed as files arrive in it; one stored as a single
    file is read once.
    """
    path = table_path(src_dir, name)
    reader = (spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER))
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(src_dir.rstrip("/"))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _work_dirs(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    base = (work_dir or scratch_path(spark, name)).rstrip("/")
    return f"{base}/table", f"{base}/checkpoint"


def waybill_status_updates(events: DataFrame) -> DataFrame:
    """Per waybill: rows received and the latest valid event, as a streaming aggregate.

    The latest event is the greatest (event time, create time, description, position)
    struct; NULL orders lowest, and rows without a valid time never compete.
    """
    keyed = events.where(~is_blank(F.col("express_no")))
    ts = parse_event_time(F.col("change_time"))
    latest = F.max(F.when(ts.isNotNull(), F.struct(ts.alias("t"), F.col("create_time").alias("c"),
                                                   F.col("description").alias("d"), F.col("position").alias("p"))))
    return keyed.groupBy("express_no").agg(F.count(F.lit(1)).alias("n_rows"), latest.alias("_l")).select(
        "express_no", "n_rows", F.col("_l.t").alias("last_event_time"), F.col("_l.d").alias("last_description"),
        F.col("_l.p").alias("last_position"))


def stream_waybill_latest_status(spark: SparkSession, src_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keep each waybill's latest valid tracking event current as tracking rows stream in.

    Late rows update the aggregate exactly as if they had arrived in order; the state
    store and checkpoint make a restart resume without losing or double-counting rows.
    """
    table, ckpt = _work_dirs(spark, "waybill_status_stream", work_dir)
    q = (waybill_status_updates(table_stream(spark, src_dir, "trk_event")).writeStream
         .outputMode("update").foreachBatch(upsert_log.batch_writer(table))
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    run_to_end(q)
    return upsert_log.read_current(spark, table, ["express_no"])


def stream_item_milestones(spark: SparkSession, src_dir: str, work_dir: str | None = None) -> DataFrame:
    """Maintain per-line milestone times from the operation log as operations stream in."""
    table, ckpt = _work_dirs(spark, "item_milestones_stream", work_dir)
    ops = table_stream(spark, src_dir, "ord_op").where(F.col("item_id").isNotNull() & F.col("create_time").isNotNull())
    agg = ops.groupBy(F.col("item_id").alias("ord_line_no")).agg(
        *milestone_aggs(first_han_run(F.col("op_type")), F.col("create_time")))
    q = (agg.writeStream.outputMode("update").foreachBatch(upsert_log.batch_writer(table))
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    run_to_end(q)
    return upsert_log.read_current(spark, table, ["ord_line_no"]).select("ord_line_no", *MILESTONE_COLUMNS)


def stream_order_snapshot_upsert(spark: SparkSession, src_dir: str, work_dir: str | None = None) -> DataFrame:
    """Upsert order change captures into a current order table as they stream in.

    Per column, the value of the row with the greatest (ds, update_time) among rows where
    the column is set wins, whatever order rows arrive in.
    """
    table, ckpt = _work_dirs(spark, "order_snapshot_stream", work_dir)
    rows = table_stream(spark, src_dir, "ord_header")
    aggs = [F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("ds"), F.col("update_time"), F.col(c).alias("v"))))
            .alias(c) for c in ORDER_COLUMNS]
    agg = rows.groupBy("order_no").agg(*aggs).select("order_no", *[F.col(f"{c}.v").alias(c) for c in ORDER_COLUMNS])
    q = (agg.writeStream.outputMode("update").foreachBatch(upsert_log.batch_writer(table))
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    run_to_end(q)
    return upsert_log.read_current(spark, table, ["order_no"]).select("order_no", *ORDER_COLUMNS)


def stream_land_app_events(spark: SparkSession, src_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land exported app events continuously into event-day partitions.

    The file sink with a checkpoint writes each input row exactly once, into partition
    ``ds = event_date`` whatever day the row arrived.
    """
    table, ckpt = _work_dirs(spark, "landed_events_stream", work_dir)
    events = table_stream(spark, src_dir, "app_event")
    landed = events.select(*landed_columns(events, F.col("event_date"), sync_time()))
    q = (landed.writeStream.format("parquet").partitionBy("ds").option("path", table)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    run_to_end(q)
    out = spark.read.parquet(table)
    return out.withColumn("ds", F.col("ds").cast("string")).select(*LANDED_COLUMNS)
