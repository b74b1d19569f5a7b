"""Hand-computed cases for route profiles, samples, landed events and daily GMV."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal

from tradewell.plans import fees
from tradewell.plans.events import flatten_behavior_events, land_day
from tradewell.plans.inputs import Sources, resolve_bizdate
from tradewell.plans.orders import order_snapshot_from
from tradewell.plans.tracking import control_totals_from, route_profile_from, sample_from, top_routes_from
from tradewell.sources.sinks import read_partitioned

SUMMARY = ("express_no string, exprs_nm string, line_nm string, rcv_cntry string, pkg_status long, node_count long, "
           "first_event_time string, total_elapsed_hours decimal(18,2), exact_duplicate_count long, "
           "missing_description_count long, missing_event_time_count long, metadata_conflict_flag long")


def waybills(spark):
    """Twelve waybills on one route, two on another without a country, one on a third."""
    rows = [(f"A{k:02d}", "c1", "l1", "US", 20 if k < 5 else 8, k + 1, "t", Decimal(10 * k), 1, 0, 0, int(k == 0)) for k in range(12)]
    rows += [("B1", "c1", "l1", None, 20, 3, "t", Decimal(4), 0, 2, 0, 0), ("B2", "c1", "l1", None, 1, 5, None, None, 0, 0, 5, 1),
             ("C1", "c2", "l1", "US", 10, 1, "t", Decimal(0), 0, 0, 0, 0)]
    return spark.createDataFrame(rows, SUMMARY)


def test_route_profile(spark):
    got = {(r.exprs_nm, r.rcv_cntry): tuple(r)[3:] for r in route_profile_from(waybills(spark)).collect()}
    assert got["c1", "US"][:5] == (12, 5, 1, 6.5, 10.9)
    assert [round(x, 6) for x in got["c1", "US"][5:8]] == [55.0, 88.0, 104.5] and got["c1", "US"][8] == "LOW"
    assert got["c1", None] == (2, 1, 1, 4.0, 4.8, 4.0, 4.0, 4.0, "SPARSE")


def test_top_routes_and_their_sample(spark):
    summary = waybills(spark)
    routes = top_routes_from(route_profile_from(summary), k=1)
    assert sorted((r.size_class, r.route_rank, r.rcv_cntry, r.waybill_cnt) for r in routes.collect()) == [
        ("LOW", 1, "US", 12), ("SPARSE", 1, None, 2)]
    events = summary.selectExpr("express_no", "explode(sequence(1L, node_count)) event_seq", "'t' event_time", "'d' description", "'p' position")
    got = sorted((r.express_no, r.sample_level, r.sample_type, r.event_seq) for r in sample_from(summary, events, routes).collect())
    assert got == ([("A00", "LOW", "RECEIVED", 1)] + [("A05", "LOW", "SHIPPED", k) for k in range(1, 7)]
                   + [("B1", "SPARSE", "RECEIVED", k) for k in range(1, 4)])


def test_control_totals(spark):
    assert tuple(control_totals_from(waybills(spark)).first()) == (15, 87, 12, 2, 5, 2, 1)
    assert tuple(control_totals_from(waybills(spark).limit(0)).first()) == (0,) * 7


EVENTS = ("event_date string, event_timestamp long, event_name string, user_pseudo_id string, user_id string, platform string, "
          "stream_id long, event_value_in_usd double, event_params array<struct<key: string, value: struct<string_value: string, "
          "int_value: long, double_value: double, float_value: double>>>, device struct<category: string, operating_system: string, "
          "browser: string, language: string>, geo struct<country: string, region: string, city: string>, "
          "traffic_source struct<source: string, medium: string, name: string>, "
          "items array<struct<item_id: string, price: double, quantity: long>>, ds string")


def app_events(spark):
    """Events made up for the test: a full one, one of NULLs that landed late, one of another day."""
    full = ("20260701", 1782900000000000, "view_item", "dev", "7", "WEB", 3, 1.5,
            [("ga_session_id", ("42", None, None, None)), ("page_location", ("/a", None, None, None))], ("mobile", "iOS", "Safari", "en"),
            ("France", None, "Lyon"), ("mail", "cpc", "sale"), [("i1", 2.5, 2), ("i2", None, 1)], "20260701")
    return spark.createDataFrame([full, ("20260701", *[None] * 12, "20260703"), ("20260702", *[None] * 12, "20260702")], EVENTS)


def test_events_land_once_with_every_field(spark, tmp_path):
    table = str(tmp_path / "landed")
    for _ in range(2):
        rows = sorted(land_day(app_events(spark), "20260701", table).collect(), key=lambda r: r.user_id)
    assert read_partitioned(spark, table).count() == len(rows) == 2
    empty, full = rows
    assert (empty.user_id, empty.stream_id, empty.event_value_in_usd, empty.device_json, empty.ds) == ("", 0, None, "", "20260701")
    assert json.loads(full.geo_json) == {"country": "France", "region": None, "city": "Lyon"}
    assert json.loads(full.raw_json)["items"][1] == {"item_id": "i2", "price": None, "quantity": 1}


def test_behaviour_events_are_flattened(spark, tmp_path):
    app_events(spark).write.parquet(str(tmp_path / "app_event.parquet"))
    rows = flatten_behavior_events(spark, str(tmp_path), "20260701").collect()
    empty, full = sorted(rows, key=lambda r: r.is_login)
    assert (full.ga_session_id, full.has_session, full.page_location, full.utm_campaign, full.item_cnt, full.items_value) == (42, 1, "/a", "sale", 2, 5.0)
    assert (empty.has_session, empty.item_cnt, empty.items_value, empty.event_time) == (0, 0, 0.0, None)


def test_daily_gmv_adds_up_the_lines(spark, small_dir):
    src = Sources(spark, small_dir)
    day = resolve_bizdate(src, None)
    orders = {r.order_no: r for r in order_snapshot_from(src.ord_header, day).collect()}
    expected = defaultdict(lambda: [0, 0, Decimal(0)])
    for line in fees.gmv_per_line_from(src, day).collect():
        order = orders.get(line.order_no)
        if order:
            currency = order.order_currency and order.order_currency.strip(" ").upper()
            total = expected[order.create_time and order.create_time.strftime("%Y%m%d"), currency]
            total[0] += 1
            total[1] += line.is_abnormal
            total[2] += line.tot_gmv
    got = {(r.day, r.ccy): [r.line_cnt, r.abn_cnt, r.gmv] for r in fees.gmv_by_order_day(spark, small_dir).collect()}
    assert got and got == dict(expected)
