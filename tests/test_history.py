"""Line history kept day by day, visitors' journeys and arrival estimates on small tables made up for the tests."""

from __future__ import annotations

from datetime import datetime as dt

from pyspark.sql import functions as F

from tradewell.plans import arrivals, history, journeys
from tradewell.plans.orders import current_order_lines_from
from tradewell.sources.tables import read_current, shift_day


def test_daily_history_equals_a_rebuild_and_shows_each_day(spark, small_dir, tmp_path):
    lines = read_current(spark, small_dir, "ord_line")
    last = [r["ds"] for r in lines.select("ds").distinct().orderBy("ds").collect()][-4:]
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    for day in [last[0], last[2], last[3], last[3]]:  # a day is left out, another runs twice
        got = history.build_order_line_history(spark, small_dir, day, str(tmp_path / "history"))
        full = history.stretches(history.daily_states(lines.where(F.col("ds") <= day)))
        assert rows(got) == rows(full.select(*got.columns))
    for day in [last[0], last[3], shift_day(last[0], -5)]:
        shown = got.where((F.col("valid_from") <= day) & (F.col("valid_to") > day)).select("item_no", *history.STATE)
        assert rows(shown) == rows(current_order_lines_from(lines, day).select("item_no", *history.STATE))


def test_returning_state_starts_a_new_stretch(spark):
    days = spark.createDataFrame([("I", 1, s, p, 1, None, d) for d, s, p in [
        ("20260101", 1, None), ("20260102", 1, None), ("20260103", 2, None), ("20260105", 1, None), ("20260106", 1, "P")]],
        "item_no string, seq long, goods_status long, package_no string, nums long, unit_price decimal(38,18), valid_from string")
    got = history.stretches(days).orderBy("seq").collect()
    assert [(r.seq, r.valid_from, r.valid_to, r.is_current) for r in got] == [
        (1, "20260101", "20260103", 0), (2, "20260103", "20260105", 0), (3, "20260105", "20260106", 0), (4, "20260106", "99991231", 1)]


def test_steps_count_in_order_and_within_the_window(spark, small_dir, tmp_path):
    day, hour = 86_400_000_000, 3_600_000_000
    shop, mail = ("shop", "cpc", None), ("mail", None, "May")
    seen = [("a", "view_item", 0, shop), ("a", "view_item", 0, mail), ("a", "add_to_cart", 0, shop), ("a", "begin_checkout", hour, shop),
            ("a", "purchase", 30 * day, shop), ("a", "purchase", 30 * day, shop),
            ("b", "purchase", 1, mail), ("b", "view_item", 2, mail), ("b", "begin_checkout", 3, mail), ("b", "add_to_cart", 4, shop),
            ("c", "view_item", 5, mail), ("c", "add_to_cart", 5 + 30 * day + 1, mail), (" ", "view_item", 1, mail), ("d", "add_to_cart", 1, mail)]
    spark.createDataFrame(seen, "user_pseudo_id string, event_name string, event_timestamp long, "
                          "traffic_source struct<source:string,medium:string,name:string>").write.parquet(str(tmp_path / "app_event.parquet"))
    got = journeys.funnel_by_campaign(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [("mail", None, "May", 3, 2, 1, 1, 720.0)]


def test_arrivals_follow_the_closest_known_parcels(spark, small_dir, tmp_path):
    sent = int(dt(2026, 7, 1).timestamp() * 1000)
    hours = lambda n: n * 3_600_000
    done = [(f"D{n}", " Air ", hours(n)) for n in range(1, 11)] + [(f"S{n}", "SEA", hours(100 + n)) for n in range(1, 4)]
    parcels = [(k, line, sent, sent + took, 0, 20) for k, line, took in done] + [
        ("U1", "air", sent, 0, 0, 10), ("U2", "sea", sent, 0, 0, 10), ("U3", "air", sent, 0, 2, 10), ("U4", "air", sent, 0, 0, 20), ("U5", None, 0, 0, 0, 10)]
    schema = read_current(spark, small_dir, "parcel").schema
    known = lambda p: dict(zip(["pkg_no", "line_nm", "trk_crt_time", "trk_dly_time", "bag_status", "pkg_status"], p)) | dict(
        create_time=dt(2026, 7, 1), update_time=dt(2026, 7, 1), del_flag=0)
    spark.createDataFrame([tuple(known(p).get(f.name) for f in schema) for p in parcels], schema).write.parquet(str(tmp_path / "parcel.parquet"))
    got = {r.pkg_no: r for r in arrivals.estimate_arrivals(spark, str(tmp_path), "20260709", enough=5).collect()}
    took = lambda r: [(t - r.sent_time).total_seconds() / 3600 for t in (r.due_time, r.late_time)]
    assert sorted(got) == ["U1", "U2"]
    assert (got["U1"].basis_cd, got["U1"].basis_cnt, took(got["U1"]), got["U1"].is_late) == ("ROUTE", 10, [5, 9], 1)
    assert (got["U2"].basis_cd, got["U2"].basis_cnt, took(got["U2"])) == ("ALL", 13, [7, 102])
