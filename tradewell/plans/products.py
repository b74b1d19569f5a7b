"""Catalogue products, merchants' listings of them, and how merchants take products up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions.codes import decode
from tradewell.functions.numbers import MONEY
from tradewell.functions.web import language_pack, product_url
from tradewell.operators.joins import enrich_spread, overlay
from tradewell.plans.inputs import Sources
from tradewell.plans.publish import publish_table
from tradewell.plans.shops import platform_stores, shop_dim_from
from tradewell.sources.tables import pick_per_key

#: Curated products' grades by level; other levels have none.
GRADES = {50: "S", 40: "A", 30: "B", 20: "C"}


def current_records(catalogue_rec: DataFrame, src: str, columns: list[str]) -> DataFrame:
    """Newest version of each record of one source of the catalogue feed."""
    rows = catalogue_rec.where(F.col("src") == src).select("id", "sync_time", *columns)
    return pick_per_key(rows, ["id"], [F.col("sync_time").desc()]).drop("sync_time")


def item_dim_from(catalogue_rec: DataFrame, category: DataFrame) -> DataFrame:
    """One row per catalogue product; missing details, suppliers, categories and grades are NULL."""
    items = current_records(catalogue_rec, "ITEM", [
        "item_name", "price", "max_price", "category_id", "provider_id", "status", "sold_out_flag", "hot_flag", "del_flag",
        "create_time", "update_time"])
    details = current_records(catalogue_rec, "DETAIL", ["description", "lang_pack_json"]).select(
        "id", "description", language_pack(F.col("lang_pack_json")).alias("lang_json"))
    picks = current_records(catalogue_rec, "PICK", ["level", "choice_score", "suitable_country"]).withColumn("is_pick", F.lit(1))
    suppliers = current_records(catalogue_rec, "SUPPLIER", ["provider_shop_name", "provider_price"]).withColumnRenamed("id", "provider_id")
    names = category.select(F.col("cid").alias("category_id"), "cn_name", "en_name")
    full = items.join(details, "id", "left").join(picks, "id", "left").join(names, "category_id", "left")
    full = enrich_spread(full, suppliers, "provider_id")  # a few suppliers have most products
    money = lambda c: F.col(c).cast(MONEY).alias(c)
    return full.select(
        F.col("id").alias("item_id"), "item_name", "description", "lang_json", money("price"), money("max_price"), "category_id", "cn_name",
        "en_name", "provider_id", "provider_shop_name", money("provider_price"), F.coalesce("status", F.lit(-1)).cast("long").alias("status"),
        "sold_out_flag", F.coalesce("hot_flag", F.lit(0)).cast("long").alias("hot_flag"), "del_flag",
        F.coalesce("is_pick", F.lit(0)).cast("long").alias("is_pick"), decode(F.col("level"), GRADES).alias("grade"), "choice_score",
        "suitable_country", "create_time", "update_time")


def build_item_dim(spark: SparkSession, src_dir: str) -> DataFrame:
    """Product dimension: details, supplier, category and curated grade of every catalogue product."""
    src = Sources(spark, src_dir)
    return item_dim_from(src.catalogue_rec, src.category)


def listing_dim_from(catalogue_rec: DataFrame, store_rec: DataFrame) -> DataFrame:
    """One row per listing in a merchant's shop, with its latest publish record and its address."""
    listings = current_records(catalogue_rec, "LISTING", [
        "item_name", "ext_item_id", "shop_id", "shop_platform", "product_detail", "min_price", "inventory", "del_flag", "create_time"])
    published = current_records(catalogue_rec, "PUBLISH", ["ext_item_id", "item_id", "data_source", "confirm_status", "create_time", "update_time"])
    latest = pick_per_key(published.where(F.col("ext_item_id") != ""), ["ext_item_id"],
                          [F.col("update_time").desc_nulls_last(), F.col("create_time").desc_nulls_last(), F.col("id").desc()])
    latest = latest.select("ext_item_id", "item_id", F.col("data_source").alias("pub_src"), F.col("confirm_status").alias("cfm_stat"),
                           F.col("update_time").alias("pub_time"))
    sites = platform_stores(store_rec).where("shop_pltf_cd = 'SHOPIFY'").select("shop_id", "site")
    platform = F.upper(F.trim("shop_platform"))
    keyed = listings.withColumn("shop_pltf_cd", platform)
    joined = keyed.join(latest, "ext_item_id", "left").join(sites, "shop_id", "left")
    return joined.select(
        F.col("id").alias("listing_id"), "item_name", "ext_item_id", "item_id", "pub_src", F.coalesce("cfm_stat", F.lit(-1)).cast("long").alias("cfm_stat"),
        "pub_time", "shop_pltf_cd", "shop_id", F.col("min_price").cast(MONEY).alias("min_price"), "inventory", "del_flag",
        product_url(F.col("shop_pltf_cd"), F.col("product_detail"), F.col("site")).alias("item_url"), "create_time")


def build_listing_dim(spark: SparkSession, src_dir: str) -> DataFrame:
    """Storefront listing dimension: every listing with its latest publish record and address."""
    src = Sources(spark, src_dir)
    return listing_dim_from(src.catalogue_rec, src.store_rec)


def listing_feed_from(listings: DataFrame, items: DataFrame, shops: DataFrame) -> DataFrame:
    """Live listings as a product feed; a catalogue product's record replaces the listing's as a whole."""
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    base = listings.where(F.col("del_flag") == 0).select(
        "listing_id", "item_id", "shop_pltf_cd", "shop_id", "item_url", "inventory", "item_name", none("string", "description"),
        none("string", "lang_json"), F.col("min_price").alias("price"), none("string", "cn_name"),
        F.lit(0).cast("long").alias("sold_out_flag"), F.lit(0).cast("long").alias("ctlg_del"))
    own = ["listing_id", "shop_pltf_cd", "shop_id", "item_url", "inventory"]
    merged = overlay(base, items.withColumnRenamed("del_flag", "ctlg_del"), "item_id", own, "is_ctlg")
    full = merged.join(shops.select("shop_pltf_cd", "shop_id", "shop_name"), ["shop_pltf_cd", "shop_id"], "left")
    buyable = (F.col("inventory") > 0) & (F.col("sold_out_flag") == 0) & (F.col("ctlg_del") == 0)
    return full.select("listing_id", "is_ctlg", "shop_name", "item_name", "description", "lang_json", F.col("price").cast(MONEY).alias("price"),
                       "cn_name", "sold_out_flag", F.when(buyable, 1).otherwise(0).cast("long").alias("is_buyable"), "item_url")


def build_listing_feed(spark: SparkSession, src_dir: str, table_dir: str | None = None) -> DataFrame:
    """Product feed of all live listings for search and advertising; rewrites the whole feed table."""
    src = Sources(spark, src_dir)
    feed = listing_feed_from(listing_dim_from(src.catalogue_rec, src.store_rec), item_dim_from(src.catalogue_rec, src.category),
                             shop_dim_from(src.store_rec, src.shop_auth))
    return publish_table(feed, "listing_feed", table_dir)


def item_uptake_from(catalogue_rec: DataFrame) -> DataFrame:
    """Per product: its publications with the set of their sources, and the live listings that came of them."""
    items = current_records(catalogue_rec, "ITEM", []).withColumnRenamed("id", "item_id")
    published = current_records(catalogue_rec, "PUBLISH", ["item_id", "ext_item_id", "data_source", "create_time"]).where("item_id is not null")
    by_item = published.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("pub_cnt"), F.sort_array(F.collect_set("data_source")).alias("pub_srcs"),  # sources are a few fixed names
        F.min("create_time").alias("first_pub_time"), F.max("create_time").alias("last_pub_time"))
    listings = current_records(catalogue_rec, "LISTING", ["ext_item_id", "shop_id", "shop_platform", "del_flag"]).where(
        ~F.coalesce(F.col("del_flag") == 1, F.lit(False)) & (F.col("ext_item_id") != ""))
    pairs = published.where(F.col("ext_item_id") != "").select("item_id", "ext_item_id").distinct()
    shop = F.when(F.col("shop_id").isNotNull(), F.struct(F.upper("shop_platform").alias("platform"), "shop_id"))
    live = pairs.join(listings, "ext_item_id").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("live_cnt"), F.countDistinct(shop).alias("shop_cnt"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return items.join(by_item, "item_id", "left").join(live, "item_id", "left").select(
        "item_id", zero("pub_cnt"), F.coalesce("pub_srcs", F.array().cast("array<string>")).alias("pub_srcs"), "first_pub_time",
        "last_pub_time", zero("live_cnt"), zero("shop_cnt"))


def summarize_item_uptake(spark: SparkSession, src_dir: str) -> DataFrame:
    """How merchants take up each catalogue product: publications, sources, shops and live listings."""
    return item_uptake_from(Sources(spark, src_dir).catalogue_rec)
