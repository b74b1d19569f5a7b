"""Incremental and streaming jobs agree with full rebuilds; reruns and restarts are idempotent."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.compare import norm_rows
from tradewell.plans import operations, orders, tracking
from tradewell.plans.inputs import Sources
from tradewell.sources.tables import shift_day
from tradewell.streaming import jobs


def test_daily_order_merge_equals_rebuild(spark, small_dir):
    src = Sources(spark, small_dir)
    day = src.bizdate
    table = tempfile.mkdtemp(prefix="tradewell-orders-")
    orders.run_order_snapshot(spark, src.ord_header, table, shift_day(day, -3))
    incremental = orders.run_order_snapshot(spark, src.ord_header, table, day)
    first = norm_rows(incremental.collect())
    rebuilt = orders.order_snapshot_from(src.ord_header, day)
    assert first == norm_rows(rebuilt.select(*incremental.columns).collect())
    again = orders.run_order_snapshot(spark, src.ord_header, table, day)
    assert norm_rows(again.collect()) == first


def test_daily_milestones_equal_rebuild(spark, small_dir):
    src = Sources(spark, small_dir)
    day = src.bizdate
    table = tempfile.mkdtemp(prefix="tradewell-milestones-")
    operations.run_milestones(spark, src.ord_op, table, shift_day(day, -4))
    incremental = operations.run_milestones(spark, src.ord_op, table, day).drop("ds")
    rebuilt = operations.milestones_upto(src.ord_op, day)
    assert norm_rows(incremental.collect()) == norm_rows(rebuilt.select(*incremental.columns).collect())


def test_streaming_restart_does_not_double_count(spark, small_dir):
    work = tempfile.mkdtemp(prefix="tradewell-stream-")
    first = norm_rows(jobs.stream_waybill_latest_status(spark, small_dir, work).collect())
    second = norm_rows(jobs.stream_waybill_latest_status(spark, small_dir, work).collect())
    assert first == second
    raw = Sources(spark, small_dir).trk_event.where(F.trim("express_no") != "")
    assert sum(r[1] for r in first) == raw.count()


def test_streamed_order_snapshot_equals_batch(spark, small_dir):
    src = Sources(spark, small_dir)
    streamed = jobs.stream_order_snapshot_upsert(spark, small_dir, tempfile.mkdtemp(prefix="tradewell-stream-"))
    batch = orders.order_snapshot_from(src.ord_header, src.bizdate).drop("ds")
    assert norm_rows(streamed.collect()) == norm_rows(batch.select(*streamed.columns).collect())


def test_streamed_milestones_equal_batch(spark, small_dir):
    src = Sources(spark, small_dir)
    streamed = jobs.stream_item_milestones(spark, small_dir, tempfile.mkdtemp(prefix="tradewell-stream-"))
    batch = operations.pivot_milestones(src.ord_op)
    assert norm_rows(streamed.collect()) == norm_rows(batch.select(*streamed.columns).collect())


def test_tracking_sequence_is_the_same_for_any_slices(spark, small_dir):
    chain = tracking.TrackingChain(spark, small_dir)
    clean = tracking.dedupe_events(chain.joined)
    assert norm_rows(tracking.sequence_events(clean, slices=61).collect()) == norm_rows(chain.sequenced.collect())
    timeline = [norm_rows(tracking.timeline_from(chain.sequenced, **kw).collect()) for kw in ({}, {"chunk": 7})]
    assert timeline[0] == timeline[1]


def test_daily_milestones_include_operations_that_land_late(spark, small_dir, tmp_path):
    ops = Sources(spark, small_dir).ord_op
    days = sorted(r["ds"] for r in ops.select("ds").distinct().collect())[-7:]
    for day in days:
        landed = ops.where(F.col("ds") <= day)
        last = operations.run_milestones(spark, landed, str(tmp_path / "milestones"), day)
    full = operations.milestones_upto(ops, days[-1])
    assert norm_rows(last.drop("ds").collect()) == norm_rows(full.collect())


def test_newest_snapshot_is_a_literal_partition_filter(spark, small_dir, tmp_path):
    events = Sources(spark, small_dir).trk_event
    events.write.partitionBy("ds").parquet(str(tmp_path / "trk_event.parquet"))
    latest = tracking.latest_tracking_snapshot(spark, str(tmp_path))
    assert latest.count() == tracking.latest_tracking_snapshot(spark, small_dir).count()
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2026" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_streams_follow_folder_tables(spark, small_dir, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    ops = Sources(spark, small_dir).ord_op
    early = F.col("ds") <= "20260601"
    ops.where(early).write.parquet(f"{src}/ord_op.parquet")
    jobs.stream_item_milestones(spark, src, work)
    ops.where(~early).write.mode("append").parquet(f"{src}/ord_op.parquet")
    streamed = jobs.stream_item_milestones(spark, src, work)
    assert norm_rows(streamed.collect()) == norm_rows(operations.pivot_milestones(ops).select(*streamed.columns).collect())


def test_stage_counts_balance(spark, small_dir):
    rows = {r["stage"]: r["row_cnt"] for r in tracking.reconcile_stage_counts(spark, small_dir).collect()}
    assert rows["balance_ok"] == 1
    assert rows["clean"] + rows["removed_duplicates"] == rows["joined"]
