"""Shops, authorisations, products, listings and dimensions built from a specification.

All rows are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradewell.functions import web
from tradewell.operators.conform import Field, conform
from tradewell.operators.joins import enrich_spread, overlay
from tradewell.plans import dimensions, products, shops

DAY = lambda n: dt(2026, 1, n)


def table(spark, columns: str, rows: list[dict]):
    """Rows with only some of the columns given."""
    names = [c.split()[0] for c in columns.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], columns)


STORE = ("src string, rec_key string, shop_name string, shop_domain string, shop_owner string, email string, user_id long, status long, "
         "error_code long, error_msg string, fulfillment_service_id string, install_time timestamp_ntz, update_time timestamp_ntz, "
         "shop_region string, shop_code string, seller_name string, seller_type string, created_at timestamp_ntz, site_url string, "
         "auth_status long, ssl_enabled long, del_flag long, create_time timestamp_ntz, handle string, service_name string")
AUTH = "id long, user_id long, shop_type string, shop_id string, shop_name string, status long, create_time timestamp_ntz, update_time timestamp_ntz"
CATALOGUE = ("src string, id long, sync_time timestamp_ntz, item_name string, price decimal(38;18), max_price decimal(38;18), category_id long, "
             "provider_id long, status long, sold_out_flag long, hot_flag long, del_flag long, create_time timestamp_ntz, update_time timestamp_ntz, "
             "description string, lang_pack_json string, provider_shop_name string, provider_price decimal(38;18), level long, choice_score long, "
             "suitable_country string, ext_item_id string, shop_id string, shop_platform string, product_detail string, min_price decimal(38;18), "
             "inventory long, item_id long, data_source string, confirm_status long").replace("decimal(38;18)", "double")


@pytest.fixture(scope="module")
def stores(spark):
    return table(spark, STORE, [
        dict(src="SHOPIFY", rec_key="s1", shop_name="Old", update_time=DAY(1), user_id=1),
        dict(src="SHOPIFY", rec_key="s1", shop_name="New", update_time=DAY(2), user_id=1, shop_domain="HTTP://S1.EXAMPLE//", error_code=5,
             error_msg="gone", fulfillment_service_id="f1", status=1, install_time=DAY(1)),
        dict(src="TIKTOK", rec_key="s1", shop_name="Same id", seller_name="Ann", update_time=DAY(1), created_at=DAY(1)),
        dict(src="WOOCOMMERCE", rec_key="w1", site_url=" ", user_id=7, update_time=DAY(1), del_flag=1, fulfillment_service_id="unknown"),
        dict(src="SERVICE", rec_key="f1", service_name="Hub", handle="a", status=0, update_time=DAY(1)),
        dict(src="SERVICE", rec_key="f1", service_name="Hub 2", handle="b", status=1, update_time=DAY(3))])


@pytest.fixture(scope="module")
def register(spark):
    return table(spark, AUTH, [
        dict(id=1, user_id=10, shop_type="shopify", shop_id="s1", status=0, create_time=DAY(1), update_time=DAY(4)),
        dict(id=2, user_id=10, shop_type="SHOPIFY", shop_id="s1", status=0, create_time=DAY(3), update_time=DAY(6)),
        dict(id=3, user_id=10, shop_type="SHOPIFY", shop_id="s1", status=0, create_time=DAY(6), update_time=DAY(7)),
        dict(id=4, user_id=10, shop_type="SHOPIFY", shop_id="s1", status=1, create_time=DAY(9), update_time=None),
        dict(id=5, user_id=11, shop_type="SHOPIFY", shop_id="s1", status=0, create_time=DAY(2), update_time=None),
        dict(id=6, user_id=12, shop_type="Woocommerce", shop_id="only", shop_name="Register only", status=None, create_time=DAY(5), update_time=DAY(5)),
        dict(id=7, user_id=13, shop_type="SHOPIFY", shop_id="s1", status=1, create_time=DAY(2), update_time=DAY(2)),
        dict(id=8, user_id=12, shop_type="SHOPIFY", shop_id=None, status=1, create_time=DAY(2), update_time=DAY(2)),
        dict(id=9, user_id=12, shop_type="TIKTOK", shop_id="s1", status=1, create_time=DAY(2), update_time=DAY(2))])


def test_shops_from_records_and_register(stores, register):
    found = {(r.shop_pltf_cd, r.shop_id): r for r in shops.shop_dim_from(stores, register).collect()}
    assert set(found) == {("SHOPIFY", "s1"), ("TIKTOK", "s1"), ("WOOCOMMERCE", "w1"), ("WOOCOMMERCE", "only")}
    one = found["SHOPIFY", "s1"]
    assert (one.shop_name, one.shop_url, one.usr_id, one.flfl_service_nm, one.flfl_stat) == ("New", "s1.example", 10, "Hub 2", 1)
    assert (one.is_shop_unreachable, one.shop_unreachable_rsn, one.shop_stat) == (1, "gone", 1)
    assert (found["TIKTOK", "s1"].usr_id, found["TIKTOK", "s1"].slr_nm, found["TIKTOK", "s1"].shop_stat) == (12, "Ann", 1)
    woo = found["WOOCOMMERCE", "w1"]
    assert (woo.usr_id, woo.shop_url, woo.is_del, woo.flfl_service_id, woo.flfl_service_nm) == (7, None, 1, "unknown", None)
    only = found["WOOCOMMERCE", "only"]
    assert (only.shop_name, only.usr_id, only.is_register_only, only.shop_stat, only.crt_time) == ("Register only", 12, 1, -1, DAY(5))


def test_authorisations_become_periods(spark, stores, register):
    users = spark.createDataFrame(
        [(10, "Ann", " Ann@Example.com ", 99, DAY(1), DAY(1)), (11, "Bo", None, None, DAY(1), DAY(1)), (13, "Test", "x@test.example", 99, DAY(1), DAY(1))],
        "user_id long, user_name string, email string, bd_user_id long, create_time timestamp_ntz, update_time timestamp_ntz")
    got = shops.shop_auth_from(register, stores, users).orderBy("usr_id", "period_no").collect()
    assert [(r.usr_id, r.shop_id, r.period_no, r.grant_time, r.revoke_time, r.is_active, r.reg_cnt, r.bd_usr_id) for r in got] == [
        (10, "s1", 1, DAY(1), DAY(7), 0, 3, 99), (10, "s1", 2, DAY(9), None, 1, 1, 99),
        (11, "s1", 1, DAY(2), DAY(2), 0, 1, -99), (12, "only", 1, DAY(5), None, 1, 1, -99)]


@pytest.fixture(scope="module")
def catalogue(spark):
    return table(spark, CATALOGUE, [
        dict(src="ITEM", id=1, sync_time=DAY(1), item_name="old", price=1.0),
        dict(src="ITEM", id=1, sync_time=DAY(2), item_name="Lamp", price=None, provider_id=5, category_id=3, sold_out_flag=0, del_flag=0),
        dict(src="ITEM", id=2, sync_time=DAY(1), item_name=None, price=2.5, provider_id=404, category_id=404, sold_out_flag=1, del_flag=0),
        dict(src="DETAIL", id=1, sync_time=DAY(1), description="Bright", lang_pack_json='{"en":"lamp","xx":"?"}'),
        dict(src="SUPPLIER", id=5, sync_time=DAY(1), provider_shop_name="Maker", provider_price=0.5),
        dict(src="PICK", id=1, sync_time=DAY(1), level=50), dict(src="PICK", id=2, sync_time=DAY(1), level=10),
        dict(src="LISTING", id=11, sync_time=DAY(1), item_name="Mine", ext_item_id="a", shop_id="s1", shop_platform="Shopify",
             product_detail='{"handle":"lamp-1"}', min_price=9.0, inventory=3, del_flag=0),
        dict(src="LISTING", id=12, sync_time=DAY(1), item_name="Own", ext_item_id="b", shop_id="w1", shop_platform="WooCommerce",
             product_detail='{"product":{"permalink":"https://w/p"}}', min_price=8.0, inventory=0, del_flag=0),
        dict(src="LISTING", id=13, sync_time=DAY(1), ext_item_id="a", shop_id=None, shop_platform="TIKTOK", product_detail='{"handle":', inventory=1, del_flag=0),
        dict(src="LISTING", id=14, sync_time=DAY(1), ext_item_id="c", shop_id="s1", shop_platform="SHOPIFY", del_flag=1),
        dict(src="PUBLISH", id=21, sync_time=DAY(1), ext_item_id="a", item_id=2, data_source="x", create_time=DAY(1), update_time=DAY(1)),
        dict(src="PUBLISH", id=22, sync_time=DAY(1), ext_item_id="a", item_id=1, data_source="y", create_time=DAY(2), update_time=DAY(2)),
        dict(src="PUBLISH", id=23, sync_time=DAY(1), ext_item_id="", item_id=1, data_source=None, create_time=DAY(3), update_time=DAY(9)),
        dict(src="PUBLISH", id=24, sync_time=DAY(1), ext_item_id="c", item_id=1, data_source="x", create_time=DAY(4), update_time=DAY(4))])


@pytest.fixture(scope="module")
def categories(spark):
    return spark.createDataFrame([(3, 0, "灯", "Lamps", None)], "cid long, parent_id long, cn_name string, en_name string, hs_code string")


def test_products_keep_unknown_suppliers(catalogue, categories):
    one, two = products.item_dim_from(catalogue, categories).orderBy("item_id").collect()
    assert (one.item_name, one.price, one.description, one.provider_shop_name, one.cn_name, one.grade) == ("Lamp", None, "Bright", "Maker", "灯", "S")
    assert json.loads(one.lang_json) == {"en": "lamp"}
    assert (two.provider_id, two.provider_shop_name, two.cn_name, two.grade, two.is_pick, two.lang_json) == (404, None, None, None, 1, None)


def test_listings_and_feed(stores, register, catalogue, categories):
    listings = products.listing_dim_from(catalogue, stores)
    found = {r.listing_id: r for r in listings.collect()}
    assert {k: (r.item_id, r.pub_src, r.item_url) for k, r in found.items()} == {
        11: (1, "y", "HTTP://S1.EXAMPLE/products/lamp-1"), 12: (None, None, "https://w/p"), 13: (1, "y", None), 14: (1, "x", None)}
    feed = {r.listing_id: r for r in products.listing_feed_from(
        listings, products.item_dim_from(catalogue, categories), shops.shop_dim_from(stores, register)).collect()}
    assert set(feed) == {11, 12, 13}
    over, own = feed[11], feed[12]
    assert (over.is_ctlg, over.item_name, over.price, over.cn_name, over.shop_name, over.is_buyable) == (1, "Lamp", None, "灯", "New", 1)
    assert (own.is_ctlg, own.item_name, float(own.price), own.sold_out_flag, own.description, own.is_buyable) == (0, "Own", 8.0, 0, None, 0)


def test_uptake(catalogue):
    one, two = products.item_uptake_from(catalogue).orderBy("item_id").collect()
    assert (one.pub_cnt, one.pub_srcs, one.first_pub_time, one.last_pub_time, one.live_cnt, one.shop_cnt) == (3, ["x", "y"], DAY(2), DAY(4), 2, 1)
    assert (two.pub_cnt, two.pub_srcs, two.live_cnt, two.shop_cnt) == (1, ["x"], 2, 1)


def test_an_override_wins_with_its_nulls(spark):
    base = spark.createDataFrame([(1, 5, "a", 1.5), (2, None, "b", None), (3, 6, "c", 2.0)], "row int, k int, name string, price double")
    over = spark.createDataFrame([(5, None, "extra"), (7, "unused", "extra")], "k int, name string, more string")
    assert sorted(map(tuple, overlay(base, over, "k", ["row"]).collect()), key=lambda r: r[1]) == [
        (5, 1, None, None, 1), (None, 2, "b", None, 0), (6, 3, "c", 2.0, 0)]


def test_hot_keys_are_spread(spark):
    """Two thirds of the rows have one key or none, yet no partition of the joined rows has a third."""
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id")).alias("k"))
    right = spark.range(0, 30_000, 2).select(F.col("id").alias("k"), (F.col("id") + 1).alias("v")).union(spark.sql("select 7L, 8L"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = enrich_spread(rows, right, "k")
        largest = got.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert largest < 10_000
    assert sorted(map(tuple, got.select("id", "k", "v").collect())) == sorted(
        map(tuple, rows.join(right, "k", "left").select("id", "k", "v").collect()))


def test_columns_follow_their_specification(spark):
    df = spark.createDataFrame([(" Yes ", "12", "x", None, " ")], "isOpen string, item_no string, Qty string, price string, note string")
    got = conform(df, [Field("is_open", "flag"), Field("no", "int", "itemno"), Field("qty", "code"), Field("price", "decimal(18,4)", default=0),
                       Field("note", default="-"), Field("missing", "date")])
    assert got.dtypes == [("is_open", "bigint"), ("no", "int"), ("qty", "bigint"), ("price", "decimal(18,4)"), ("note", "string"), ("missing", "date")]
    assert tuple(got.first()) == (1, 12, -1, 0, "-", None)
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([(1, 2)], "a_b int, ab_ int"), [Field("AB")])


def test_every_dimension_has_its_newest_records(spark, small_dir, tmp_path):
    got = dimensions.build_spec_dimensions(spark, small_dir, f"{tmp_path}/dims")
    counts = {r["dim_nm"]: (r["n"], r["keys"]) for r in got.groupBy("dim_nm").agg(
        F.count("*").alias("n"), F.countDistinct("rec_id").alias("keys")).collect()}
    for name, d in dimensions.DIMENSIONS.items():
        expected = spark.read.parquet(f"{small_dir}/{d.table}.parquet").where(F.col("src") == d.src).select(d.key).distinct().count()
        assert counts.get(name, (0, 0)) == (expected, expected)
        assert spark.read.parquet(f"{tmp_path}/dims/{name}").columns == [f.name for f in d.fields]
    newest = spark.read.parquet(f"{small_dir}/catalogue_rec.parquet").where("src = 'ITEM'").groupBy("id").agg(
        F.max_by("item_name", "sync_time").alias("name")).collect()
    names = {r["rec_id"]: json.loads(r["record"])["item_nm"] for r in got.where("dim_nm = 'catalogue_item'").collect()}
    assert names == {str(r["id"]): r["name"] for r in newest}


@pytest.mark.parametrize("text, items, second", [
    (None, None, None), ("", None, None), ("[]", None, None), ("1,2", ["1", "2"], "2"), ('["a", "b c"]', ["a", "b c"], "b c"),
    ("[7,,9]", ["7", "", "9"], None), ("x", ["x"], None)])
def test_lists_written_as_text(spark, text, items, second):
    row = spark.createDataFrame([(text,)], "t string").select(web.parse_list(F.col("t")), web.list_item(F.col("t"), 1)).first()
    assert tuple(row) == (items, second)


def test_language_packs(spark):
    packs = ['{"ENGLISH":"a","es":"b","zz":"c"}', "{}", "", "{bad", None]
    df = spark.createDataFrame([(k, p) for k, p in enumerate(packs)], "k int, p string")
    got = [r[0] and json.loads(r[0]) for r in df.orderBy("k").select(web.language_pack(F.col("p"), {"en": "ENGLISH"})).collect()]
    assert got == [{"en": "a", "es": "b"}, {}, None, None, None]
