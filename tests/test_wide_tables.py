"""Wide line tables, drop-ship orders, line pairs, attribution and the product pool on a few orders made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tradewell.plans import attribution, catalog, facts, managers, reports
from tradewell.sources.sinks import read_partitioned

DAY = "20260703"
T = lambda day, hour=0: dt(2026, 7, day, hour)


@pytest.fixture(scope="module")
def shop(spark, small_dir, tmp_path_factory):
    """A folder with the real tables' schemas and hand-made rows."""
    root = str(tmp_path_factory.mktemp("shop"))

    def put(name: str, rows: list[dict], base: dict):
        schema = spark.read.parquet(f"{small_dir}/{name}.parquet").schema
        data = [tuple((base | r).get(f.name) for f in schema) for r in rows]
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")

    put("ord_header", [
        dict(order_no=f"O{k}", order_status=4 if k == 2 else 2, pay_time=None if k == 9 else T(1, 2), user_id=u) for k, u in
        [(1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (6, 2), (7, 2), (8, 2), (9, 2)]],
        dict(ds="20260701", order_currency="USD", order_type=1, pay_rate=D(1), create_time=T(1, 1), update_time=T(1, 1)))
    # Each line but the first meets one reason to be abnormal; each belongs to its own drop-ship line.
    put("ord_line", [
        dict(item_no="I1", order_no="O1", package_no="P1", plugin_line_id=101),
        dict(item_no="I2", order_no="O2", plugin_line_id=102),
        dict(item_no="I3", order_no="O3", goods_status=11, plugin_line_id=103),
        dict(item_no="I4", order_no="O4", package_no="P4", plugin_line_id=104),
        dict(item_no="I5", order_no="O5", package_no="P5", plugin_line_id=105),
        dict(item_no="I6", order_no="O6", return_fee=D("0.01"), plugin_line_id=106),
        dict(item_no="I7", order_no="O7", plugin_line_id=107),
        dict(item_no="I8", order_no="O8", plugin_line_id=None, package_no="-99")],
        dict(ds="20260701", goods_id="G", goods_name="Lamp", nums=2, unit_price=D("1.5"), goods_status=10, data_source="main",
             create_time=T(1, 1), update_time=T(1, 1)))
    put("parcel", [
        dict(pkg_no="P1", tot_pre_amt=D(7), trk_crt_time=int(dt(2026, 7, 2).timestamp() * 1000), trk_dly_time=0),
        dict(pkg_no="P4", pay_status=5), dict(pkg_no="P5", bag_status=3),
        dict(pkg_no="D1", ds_order_id=500, tot_pre_amt=D(10), trk_crt_time=0, rcv_cntry="The Germany")],
        dict(create_time=T(1), update_time=T(1), trk_crt_time=0, del_flag=0, pay_status=2, bag_status=0))
    put("ord_op", [dict(id=1, item_id="I7", op_type="申请退货"), dict(id=2, item_id="I1", op_type="已收到货"), dict(id=3, item_id="I1", op_type="订单提交")],
        dict(create_time=T(2, 5), ds="20260702"))
    ds = [dict(id=k, order_id=500 if k in (101, 110) else 500 + k) for k in range(101, 111)]
    ds[7] |= dict(status=9)
    ds[8] |= dict(ref_cnt=1)
    put("ds_line", ds + [dict(id=110, order_id=500, ds="20260703", nums=5, update_time=T(3)), dict(id=111, order_id=900, ds="20260703")],
        dict(ds="20260701", status=3, del_flag=0, order_type=1, nums=1, purchase_amount=D(20), currency="USD", user_id=1, create_time=T(1), update_time=T(1)))
    put("user_acct", [dict(user_id=1, bd_user_id=77), dict(user_id=2)], dict(user_name="U", status=1, create_time=T(1), update_time=T(1)))
    put("fx_rate", [dict(id=1, currency="USD", public_fx_rate=D(7))], dict(language="en", rate=D(1), status=1, update_time=T(1)))
    put("store_rec", [], {})
    put("shop_auth", [], {})
    return root


def test_each_reason_makes_a_line_abnormal(spark, shop):
    got = {r.ord_line_no: r for r in facts.build_order_line_wide(spark, shop, DAY).collect()}
    assert {k: r.is_abnormal for k, r in got.items()} == {"I1": 0, "I2": 1, "I3": 1, "I4": 1, "I5": 1, "I6": 1, "I7": 1, "I8": 0}
    one = got["I1"]
    assert (one.ord_gmv, one.pkg_gmv, one.tot_gmv, one.alloc_rate, one.bd_usr_id) == (D(3), D(7), D(10), D(1), 77)
    assert got["I8"].alloc_rate == 0 and got["I8"].tot_gmv == D(3)
    # The carrier says when it was sent and that it hasn't arrived, whatever the log says.
    assert (one.snd_ovs_time, one.rcv_time, one.ord_submit_time) == (T(2), None, T(2, 5))


def test_drop_ship_lines_follow_their_native_lines(spark, shop):
    got = {r.ds_ord_line_no: r for r in facts.build_ds_line_wide(spark, shop, DAY).collect()}
    assert {k: r.is_abnormal for k, r in got.items()} == {
        101: 0, 102: 1, 103: 1, 104: 1, 105: 1, 106: 1, 107: 1, 108: 1, 109: 1, 110: 0, 111: 0}
    one = got[101]
    assert (one.pkg_no, one.alloc_rate, one.ord_gmv, one.pkg_gmv, one.tot_gmv) == ("D1", D("0.5"), D(20), D(5), D(25))
    assert (one.tb_ord_line_no, one.ord_submit_time, one.snd_ovs_time, one.pur_amt_cny) == ("I1", T(2, 5), None, D(140))
    assert got[111].tb_ord_line_no is None


def test_pairs_carry_the_drop_ship_gmv_with_its_parcel(spark, shop):
    got = {(r.item_no, r.ds_line_id): r for r in reports.reconcile_native_ds_lines(spark, shop, DAY).collect()}
    assert len(got) == 12
    assert (got["I1", 101].tot_gmv, got["I1", 101].pkg_gmv, got["I1", 101].is_matched) == (D(25), D(5), 1)
    assert (got["I2", 102].tot_gmv, got["I2", 102].is_abnormal) == (D(0), 1)
    assert (got["I8", None].tot_gmv, got["I8", None].is_matched) == (D(3), 0)
    assert (got[None, 111].tot_gmv, got[None, 111].is_matched) == (D(20), 0)


def test_daily_merges_of_drop_ship_orders_equal_a_rebuild(spark, shop, tmp_path):
    facts.build_ds_order_header(spark, shop, "20260701", f"{tmp_path}/daily").collect()
    columns = ["usr_id", "line_cnt", "ord_cnt", "pur_amt", "pur_amt_cny", "upd_time"]
    daily = sorted(map(tuple, facts.build_ds_order_header(spark, shop, DAY, f"{tmp_path}/daily").select("ds_ord_id", *columns).collect()))
    again = facts.build_ds_order_header(spark, shop, DAY, f"{tmp_path}/daily")
    whole = facts.ds_orders_from(facts._with_owner_and_rate(facts.ds_lines_as_of(spark.read.parquet(f"{shop}/ds_line.parquet"), DAY),
                                                            facts.Sources(spark, shop), DAY))
    expected = sorted(map(tuple, whole.select("order_id", *columns).collect()))
    assert daily == expected
    assert sorted(map(tuple, again.select("ds_ord_id", *columns).collect())) == expected
    days = read_partitioned(spark, f"{tmp_path}/daily").groupBy("ds").count().collect()
    assert {r["ds"]: r["count"] for r in days} == {"20260701": 9, "20260702": 9, "20260703": 10}
    one = again.where("ds_ord_id = 500").first()
    assert (one.line_cnt, one.ord_cnt, one.latest_pkg_no, one.rcv_cntry_cd, one.ord_size_cd) == (2, 6, "D1", "DE", "SINGLE")


def test_last_before_counts_within_reach(spark):
    left = spark.createDataFrame([("a", "u", 100), ("b", "u", 50), ("c", "u", 9), ("d", "v", 100), ("e", None, 100)], "row string, u string, at long")
    right = spark.createDataFrame([("u", 10, "x"), ("u", 50, "y"), ("u", 90, "z"), ("u", 101, "late"), ("w", 1, "other")], "u string, at long, value string")
    got = sorted(map(tuple, attribution.last_before(left, right, "u", "at", 50).collect()))
    assert got == [("a", "z", 90, 2), ("b", "y", 50, 2)]


def test_pool_leaves_out_and_overrides(spark, small_dir):
    plain = {r.product_id: r for r in catalog.build_trending_product_pool(spark, small_dir).collect()}
    ids = sorted(plain)
    blocked = spark.createDataFrame([(ids[0],), (ids[1][:-1] + "_",), (None,)], "pattern string")
    gone = {i for i in ids if i == ids[0] or i[:-1] == ids[1][:-1] and len(i) == len(ids[1])}
    curated = spark.createDataFrame([(ids[-1], "Chosen", None), ("unsold", "No", None)], "product_id string, item_nm string, min_price decimal(18,4)")
    got = {r.product_id: r for r in catalog.build_trending_product_pool(spark, small_dir, blocked=blocked, curated=curated).collect()}
    assert set(got) == set(ids) - gone and ids[-1] in got
    one = got[ids[-1]]
    assert (one.item_nm, one.min_price, one.max_price, one.is_curated, one.qty_180d) == ("Chosen", None, None, 1, plain[ids[-1]].qty_180d)
    assert all(got[i] == plain[i] for i in got if i != ids[-1])


def test_managers_sales_count_linked_lines_once(spark, shop):
    """Drop-ship lines 101, 110 and 111 and the unlinked native line count; the others are abnormal or linked."""
    got = managers.report_manager_results(spark, shop, DAY).collect()
    assert sorted(tuple(r) for r in got) == [("202607", -1, 1, 1, D(21), D(0), 0), ("202607", 77, 1, 1, D(0), D(490), 0)]
