"""Tasks keep their size while tables grow, with the same results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import norm_rows
from tradewell.operators import tasks
from tradewell.plans import facts, tracking


def largest_task(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_events_are_dealt_by_their_number(spark, small_dir, monkeypatch):
    usual = tracking.TrackingChain(spark, small_dir)
    expected = norm_rows(usual.sequenced.collect()), norm_rows(usual.summary.collect())
    monkeypatch.setattr(tasks, "TASK_ROWS", 100)
    chain = tracking.TrackingChain(spark, small_dir)
    assert chain.tasks > 2 * tasks.session_partitions(spark)
    assert largest_task(chain.sequenced) < largest_task(usual.sequenced) / 2
    assert (norm_rows(chain.sequenced.collect()), norm_rows(chain.summary.collect())) == expected


@pytest.mark.parametrize("job", [tracking.waybill_timeline, tracking.check_event_sequences, facts.build_parcel_fact])
def test_more_tasks_give_the_same_rows(spark, small_dir, monkeypatch, job):
    expected = norm_rows(job(spark, small_dir).collect())
    monkeypatch.setattr(tasks, "TASK_ROWS", 100)
    found = job(spark, small_dir)
    assert norm_rows(found.collect()) == expected
    assert f", {tracking.TrackingChain(spark, small_dir).tasks})" in found._jdf.queryExecution().toString()


def test_a_table_for_several_tasks_stays_in_them(spark, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", 1000)
    usual = tasks.session_partitions(spark)
    assert [tasks.task_count(spark, n) for n in (1000, 3000, 1000 * usual + 1)] == [0, usual, usual + 1]
    found = tasks.deal(spark.range(3000), tasks.task_count(spark, 3000), "id").groupBy("id").count()
    assert largest_task(found) < 1000


def test_only_waybills_that_can_be_sampled_are_shuffled(spark, small_dir):
    plan = tracking.sample_waybills(spark, small_dir)._jdf.queryExecution().toString()
    assert re.search(r"WindowGroupLimit \[[^\]]*sample_type[^\n]*Partial", plan)
