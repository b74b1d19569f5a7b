"""Hand-computed cases and properties of the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradewell.functions import geo as geo_functions
from tradewell.functions.codes import size_class
from tradewell.functions.numbers import converted, line_amount, parse_volume
from tradewell.functions.text import mask_pii
from tradewell.functions.times import parse_event_time
from tradewell.operators.allocation import allocate_exact, allocate_rounded, share
from tradewell.operators.merge import merge_snapshot
from tradewell.operators.sequence import sequence_per_key
from tradewell.plans.catalog import category_dim_from
from tradewell.plans.fees import with_physical_shares
from tradewell.plans.geo import distinct_ips, fill_location, parse_location, resolve_country
from tradewell.plans.rates import exch_rate_dim_from
from tradewell.plans.tracking import join_events_to_parcels, sequence_events
from tradewell.sources.sinks import overwrite_partition, read_partitioned

D = Decimal


def test_exact_allocation_adds_up(spark):
    df = spark.createDataFrame([("p", "a", D("1"), D("10")), ("p", "b", D("1"), D("10")), ("p", "c", D("1"), D("10"))],
                               "pkg string, item string, w decimal(18,4), fee decimal(18,4)")
    out = {r["item"]: (r["alloc_rate"], r["alloc_fee"]) for r in
           allocate_exact(df, "pkg", F.col("w"), F.col("item"), ["fee"]).collect()}
    assert out == {"a": (D("0.3333"), D("3.3330")), "b": (D("0.3333"), D("3.3330")), "c": (D("0.3334"), D("3.3340"))}


def test_exact_allocation_zero_weights_split_equally(spark):
    df = spark.createDataFrame([("p", x, D("0"), D("10")) for x in "abc"],
                               "pkg string, item string, w decimal(18,4), fee decimal(18,4)")
    rows = allocate_exact(df, "pkg", F.col("w"), F.col("item"), ["fee"]).orderBy("item").collect()
    assert [r["alloc_rate"] for r in rows] == [D("0.3333"), D("0.3333"), D("0.3334")]
    assert sum(r["alloc_fee"] for r in rows) == D("10.0000")


def test_exact_allocation_negative_fee_adds_up(spark):
    df = spark.createDataFrame([("p", "a", D("2"), D("-7.0001")), ("p", "b", D("5"), D("-7.0001")),
                                ("p", "c", D("0"), D("-7.0001"))], "pkg string, item string, w decimal(18,4), fee decimal(18,4)")
    rows = allocate_exact(df, "pkg", F.col("w"), F.col("item"), ["fee"]).collect()
    assert sum(r["alloc_fee"] for r in rows) == D("-7.0001")
    assert sum(r["alloc_rate"] for r in rows) == D("1.0000")


def test_parcel_weight_and_volume_follow_the_lines_own_measures(spark):
    lines = spark.createDataFrame(
        [("a", "heavy", D("3"), "1*1*1"), ("b", "heavy", D("1"), "9*9*9"), ("c", "bulky", D("9"), "1*1*1"),
         ("d", "bulky", D("1"), "3*1*1"), ("e", "bulky", None, None), ("f", "unmeasured", None, "n/a"),
         ("g", "-99", D("5"), "1*1*1"), ("h", None, D("5"), "1*1*1"), ("i", "unknown", D("5"), "1*1*1")],
        "item_no string, package_no string, weight decimal(38,18), volume string")
    when = dt.datetime(2026, 7, 1)
    parcels = spark.createDataFrame(
        [("heavy", D("10"), None, D("2"), D("2"), D("2"), when), ("bulky", D("10"), 1, D("2"), D("4"), D("5"), when),
         ("unmeasured", D("10"), 0, D("2"), D("2"), D("2"), when)],
        "pkg_no string, actl_wt decimal(18,4), is_vol_wt_on int, pkg_len decimal(18,4), pkg_wid decimal(18,4), "
        "pkg_hgt decimal(18,4), update_time timestamp_ntz")
    packed = lines.where("package_no <> '-99'").join(parcels.withColumnRenamed("pkg_no", "package_no"), "package_no", "left")
    out = {r["item_no"]: (r["alloc_wt"], r["alloc_vol"]) for r in with_physical_shares(packed, "package_no").collect()}
    assert out == {"a": (D("7.5"), 0), "b": (D("2.5"), 0), "c": (0, D("10")), "d": (0, D("30")), "e": (0, 0), "f": (0, 0),
                   "i": (0, 0)}


def test_rounded_allocation_loses_remainder(spark):
    df = spark.createDataFrame([(D("1"), D("3"), D("10"))] * 3, "w decimal(18,4), total decimal(18,4), fee decimal(18,4)")
    rows = allocate_rounded(df, share(F.col("w"), F.col("total")), ["fee"]).collect()
    assert [r["alloc_fee"] for r in rows] == [D("3.3330")] * 3
    zero = spark.createDataFrame([(D("0"), D("0"), D("10"))], "w decimal(18,4), total decimal(18,4), fee decimal(18,4)")
    assert allocate_rounded(zero, share(F.col("w"), F.col("total")), ["fee"]).first()["alloc_fee"] == D("0.0000")


def test_merge_snapshot_keeps_set_values(spark):
    prev = spark.createDataFrame([(1, "a", 5), (2, "b", 1)], "k int, s string, n int")
    delta = spark.createDataFrame([(1, None, 0), (3, "c", None)], "k int, s string, n int")
    out = sorted(tuple(r) for r in merge_snapshot(delta, prev, ["k"]).collect())
    assert out == [(1, "a", 0), (2, "b", 1), (3, "c", None)]


def test_category_tree_levels(spark):
    rows = [(1, 0, "n1", None), (2, 1, "n2", None), (3, 2, "n3", None), (4, 3, "n4", None), (5, 4, "n5", None),
            (9, 77, "orphan", None), (10, None, "no parent", None)]
    cat = spark.createDataFrame(rows, "cid bigint, parent_id bigint, cn_name string, hs_code string")
    out = {r["ctgy_id"]: r for r in category_dim_from(cat).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    two = out[2]
    assert (two["lvl1_ctgy_id"], two["lvl2_ctgy_id"], two["lvl3_ctgy_id"], two["lvl4_ctgy_id"]) == (1, 2, 2, 2)
    assert out[4]["is_leaf"] == 0 and out[4]["lvl4_ctgy_id"] == 4


def test_country_resolution(spark):
    df = spark.createDataFrame([("us",), ("USA",), ("The United States",), ("美国",), ("  UNITED STATES ",),
                                ("U.S.A.",), ("Atlantis",), ("",), (None,)], "t string")
    out = {r["t"]: r["cntry_cd"] for r in resolve_country(df, "t").collect()}
    assert out == {"us": "US", "USA": "US", "The United States": "US", "美国": "US", "  UNITED STATES ": "US",
                   "U.S.A.": "US", "Atlantis": "UNKNOWN", "": "UNKNOWN", None: "UNKNOWN"}


def test_location_parsing(spark):
    # Location texts in the style of an IP database, made up for the test.
    df = spark.createDataFrame([("江苏省南京市", "电信"), ("北京市", "海淀区"), ("澳大利亚", "墨尔本市"), ("局域网", ""), ("美国", "亚马逊"),
                                ("意大利巴伐利亚州", "联通")], "loc string, det string")
    cc, pv, ct = parse_location(F.col("loc"), F.col("det"))
    out = {r[0]: tuple(r[1:]) for r in df.select("loc", cc, pv, ct).collect()}
    assert out["江苏省南京市"] == ("CN", "江苏", "南京市")
    assert out["北京市"] == ("CN", "北京", "海淀区")
    assert out["澳大利亚"] == ("AU", "未知", "墨尔本市")
    assert out["美国"] == ("US", "未知", "未知")  # an operator's name is no city
    assert out["局域网"] == ("未知", "未知", "未知")
    assert out["意大利巴伐利亚州"] == ("IT", "巴伐利亚州", "巴伐利亚州")


def test_preferred_rate_and_fallback(spark):
    t = dt.datetime(2026, 1, 1)
    fx = spark.createDataFrame(
        [(1, "USD", "en", D("0"), None, D("7.1"), 1, t), (2, "TRY", "en", None, D("0"), None, 1, t),
         (3, "XXX", "en", None, None, D("0"), 0, t)],
        "id bigint, currency string, language string, public_fx_rate decimal(18,6), follow_rate decimal(18,6), "
        "rate decimal(18,6), status bigint, update_time timestamp_ntz")
    out = {r["ccy_cd"]: (r["pref_rate"], r["rate_src_cd"]) for r in exch_rate_dim_from(fx, "20260101").collect()}
    assert out == {"USD": (D("7.100000"), "RATE"), "TRY": (D("0.164000"), "FALLBACK"), "XXX": (D("0.000000"), "NONE")}


def test_amounts_keep_all_decimals(spark):
    df = spark.createDataFrame([(D("0.000000004000000000"), 12_500), (D("1.000049999999999999"), 1), (D("-1.00005"), 1), (D("99999999999999.999999999999999999"), 1),
                                (None, 1)], "price decimal(38,18), n long")
    assert [r[0] for r in df.select(line_amount(F.col("price"), F.col("n"))).collect()] == [
        D("0.00005"), D("1.000049999999999999"), D("-1.00005"), D("99999999999999.999999999999999999"), None]
    df = spark.createDataFrame([(D("1.000049999999999999"), D("1")), (D("1.00005"), D("1")), (D("-1.00005"), D("1")), (D("0.000033333333333333"), D("1.500001")),
                                (D("123456789.123456789012345678"), D("7.123456")), (None, D("1"))], "a decimal(38,18), r decimal(18,6)")
    exact = D("123456789.123456789012345678") * D("7.123456")
    assert [r[0] for r in df.select(converted(F.col("a"), F.col("r"))).collect()] == [
        D("1.0000"), D("1.0001"), D("-1.0001"), D("0.0001"), exact.quantize(D("0.0001"), ROUND_HALF_UP), None]


def test_sides_are_rounded_before_the_volume(spark):
    texts = {"1.00005*10000*1": "10001", "0.00004*1000000*9": "0", "0.0001*0.0001*4999.9999": "0", "0.01*0.01*0.5": "0.0001", "0.01*0.01*0.4999": "0"}
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert {r[0]: r[1] for r in df.select("v", parse_volume(F.col("v"))).collect()} == {t: D(v) for t, v in texts.items()}


def test_every_country_has_regions_and_an_income_group(spark):
    rows = {c[0]: c for c in geo_functions.all_countries()}
    assert len(rows) >= 249 and all(x is not None for c in rows.values() for x in c)
    listed = " ".join(geo_functions.UN_REGIONS.values()).split()
    assert sorted(listed) == sorted(rows)
    assert {c for c, r in rows.items() if r[8]} == set(geo_functions.BLOCS["is_eu"].split()) and len(geo_functions.BLOCS["is_eu"].split()) == 27
    assert rows["DK"][4:] == ("Europe", "Northern Europe", "Europe & Central Asia", "High income", 1, 1, 0, 0)
    for codes in [*geo_functions.INCOME_GROUPS.values(), *geo_functions.BLOCS.values(), *geo_functions.BANK_REGION_EXCEPTIONS.values()]:
        assert set(codes.split()) <= set(rows)


def test_declared_country_becomes_a_code_and_tabs_are_trimmed(spark):
    users = spark.createDataFrame([(1, "The United States", " ", "Y", "\t8.8.8.8 "), (2, " \t", None, None, "8.8.8.8\n"), (3, "Atlantis", None, None, None),
                                   (4, None, None, None, None)],
                                  "user_id long, country string, province string, city string, reg_ip string")
    assert [r.ip for r in distinct_ips(users).collect()] == ["8.8.8.8"]
    by_ip = spark.createDataFrame([("8.8.8.8", "DE", "P", "C")], "reg_ip string, cntry_cd string, prov string, city string")
    got = fill_location(users, by_ip).orderBy("user_id").collect()
    assert [(r.cntry, r.prov, r.city_filled) for r in got] == [("US", "P", "Y"), ("DE", "P", "C"), ("UNKNOWN", None, None), (None, None, None)]


def test_volume_parsing(spark):
    df = spark.createDataFrame([("10*20*3.5",), ("未知",), (None,), ("box 10*20*3.5 cm",), ("10x20x3",), ("",),
                                ("1.2.3*1*1",), (".*1*1",),
                                ("100000000*1*1",), ("99999*99999*99999",)], "v string")
    out = {r["v"]: r["vol"] for r in df.select("v", parse_volume(F.col("v")).alias("vol")).collect()}
    assert out["10*20*3.5"] == D("700.0000") and out["box 10*20*3.5 cm"] == D("700.0000")
    assert out["未知"] == out[None] == out["10x20x3"] == out[""] == D("0.0000")
    assert out["1.2.3*1*1"] is None and out[".*1*1"] is None
    assert out["100000000*1*1"] == D("100000000.0000") and out["99999*99999*99999"] is None


def test_masking(spark):
    # Names, addresses and contacts below are made up for the test.
    df = spark.createDataFrame([("Signed by Jo Doe, mail a@example.com",), ("call +44 7700 900-123 now",),
                                ("签收人：张三丰 已签收",), ("Delivered to 12 Baker Street, London",), (None,),
                                ("Collected by Mrs Ana de Souza at the depot",), ("Arrived at Paris hub, sorted by machine",),
                                ("收货地址：幸福路18号2栋；已派送",)], "t string")
    out = [r[0] for r in df.select(mask_pii(F.col("t"))).collect()]
    assert out[0] == "Signed by [NAME], mail [EMAIL]"
    assert out[1] == "call [PHONE] now"
    assert out[2].startswith("签收人：[NAME]")
    assert "[ADDRESS]" in out[3]
    assert out[4] is None
    assert out[5] == "Collected by Mrs [NAME] at the depot" and out[6] == "Arrived at Paris hub, sorted by machine"
    assert out[7] == "收货地址：[ADDRESS]；已派送"


def test_event_time_parsing(spark):
    vals = ["2026-05-03 10:00:00.123", "2026/05/03 10:00:00", "2026-13-45 25:61:00", " 2026-05-03 10:00:00",
            "2026-05-03T10:00:00", "", None, "2026-02-29 10:00:00", "2024-02-29 23:59:59"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    out = [r[0] for r in df.select(parse_event_time(F.col("v"))).collect()]
    assert out == [dt.datetime(2026, 5, 3, 10), None, None, None, None, None, None, None, dt.datetime(2024, 2, 29, 23, 59, 59)]


def test_sequencing_invalid_times_last(spark):
    t = dt.datetime(2026, 5, 1, 9)
    rows = [("W", "c", "l", "r", 8, "p1", "a", "2026-05-01 10:00:00", t, "z1"),
            ("W", "c", "l", "r", 8, "p2", "b", "bad", t, "z1"),
            ("W", "c", "l", "r", 8, "p3", "c", "2026-05-01 11:30:00", t, "z1")]
    df = spark.createDataFrame(rows, "express_no string, exprs_nm string, line_nm string, rcv_cntry string, "
                                     "pkg_status bigint, position string, description string, change_time string, "
                                     "create_time timestamp_ntz, feed string")
    out = {r["description"]: (r["event_seq"], r["gap_hours"]) for r in sequence_events(df).collect()}
    assert out == {"a": (1, None), "b": (3, None), "c": (2, D("1.50"))}


def _random_events(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if rnd.random() < 0.6 else f"K{rnd.randint(1, 40)}"
        rows.append((key, rnd.randint(0, 50), f"d{i}", rnd.choice([None, "x", "y"])))
    rows.append((None, 1, "null-key", None))
    return spark.createDataFrame(rows, "k string, t int, d string, p string")


def test_sequence_equals_one_window(spark):
    df = _random_events(spark)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), F.col("d"))
    plain = df.select("*", F.row_number().over(w).alias("seq"), *[f(c).over(w) for c in ("d", "p") for f in (F.lag, F.lead)])
    for slices in (1, 7, 200):
        got = sequence_per_key(df, "k", [F.col("t").asc_nulls_last(), F.col("d").asc()], "seq", ["d", "p"], slices)
        assert got.columns == ["k", "t", "d", "p", "seq", "prev_d", "next_d", "prev_p", "next_p"]
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_one_key_with_over_a_million_rows_is_numbered_without_gaps(spark):
    n = 1_200_000
    df = spark.range(0, n, 1, 12).select(F.lit("K").alias("k"), ((F.col("id") * 7919) % n).alias("t"), F.lit("x").alias("more"))
    got = sequence_per_key(df, "k", [F.col("t").asc()], "seq", ["t"])
    right = ((F.col("seq") == F.col("t") + 1) & F.col("prev_t").eqNullSafe(F.when(F.col("t") > 0, F.col("t") - 1))
             & F.col("next_t").eqNullSafe(F.when(F.col("t") < n - 1, F.col("t") + 1)))
    assert got.where(right).count() == n


def test_amounts_keep_all_decimals_until_the_product(spark):
    df = spark.createDataFrame([(D("1.00005"), D("7.000000")), (D("-2.000049999"), D("3.5")), (D("99999999.123456789"), D("7.1"))],
                               "a decimal(38,18), r decimal(18,6)")
    got = [r[0] for r in df.select(converted(F.col("a"), F.col("r"))).collect()]
    assert got == [D("7.0004"), D("-7.0002"), D("709999993.7765")]


def test_countries_beyond_the_main_markets(spark):
    df = spark.createDataFrame([("Denmark",), ("greece",), ("FI",), ("MAR",), ("丹麦",)], "t string")
    assert [r["cntry_cd"] for r in resolve_country(df, "t").orderBy("t").collect()] == ["DK", "FI", "MA", "GR", "DK"]


def test_size_classes(spark):
    df = spark.createDataFrame([(9,), (10,), (30,), (100,)], "n int")
    assert [r[0] for r in df.select(size_class(F.col("n"))).collect()] == ["SPARSE", "LOW", "MEDIUM", "HIGH"]


def test_empty_day_overwrite_leaves_other_days(spark):
    table = tempfile.mkdtemp(prefix="tradewell-part-")
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    overwrite_partition(df, table, "20260101")
    overwrite_partition(df, table, "20260102")
    assert overwrite_partition(df.limit(0), table, "20260102") == 0
    days = {r["ds"]: 0 for r in read_partitioned(spark, table).collect()}
    assert list(days) == ["20260101"]


def test_events_of_one_waybill_are_joined_in_several_tasks(spark):
    events = spark.range(2000).selectExpr("'P' express_no", "'here' position", "string(id) description", "'2024-01-01 10:00:00' change_time",
                                          "timestamp_ntz'2024-01-02 00:00:00' create_time", "'20240102' ds", "'a' feed")
    parcel = spark.range(2).selectExpr("'P' trk_no", "id pkg_no", "id update_time", "id create_time", "'x' exprs_nm", "'y' line_nm",
                                       "'z' rcv_cntry", "id pkg_status")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = join_events_to_parcels(events, parcel).select("description", "pkg_status", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(int(r["description"]) for r in rows) == list(range(2000)) and {r["pkg_status"] for r in rows} == {1}
    assert max(Counter(r["task"] for r in rows).values()) < 1500


def test_events_joined_to_few_parcels_leave_their_split(spark):
    """All events come from one split, and the parcels are few enough to be broadcast."""
    events = spark.range(0, 2000, 1, 1).selectExpr("string(id % 200) express_no", "'here' position", "string(id) description",
                                                   "'2024-01-01 10:00:00' change_time", "timestamp_ntz'2024-01-02 00:00:00' create_time",
                                                   "'20240102' ds", "'a' feed")
    parcel = spark.range(200).selectExpr("string(id) trk_no", "id pkg_no", "id update_time", "id create_time", "'x' exprs_nm", "'y' line_nm",
                                         "'z' rcv_cntry", "id pkg_status")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = join_events_to_parcels(events, parcel).select("express_no", "pkg_status", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(rows) == 2000 and all(int(r["express_no"]) == r["pkg_status"] for r in rows)
    assert max(Counter(r["task"] for r in rows).values()) < 1000
