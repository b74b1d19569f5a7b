"""Dimensions that are one source's current records in other columns, each built from a specification."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.operators.conform import Field, conform
from tradewell.plans.inputs import Sources
from tradewell.plans.publish import publish_table
from tradewell.session import scratch_path
from tradewell.sources.tables import pick_per_key

MONEY = "decimal(18,4)"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Dimension:
    """A feed's records of one kind: which they are, what tells them and their versions apart, and the target columns."""

    table: str
    src: str
    key: str
    version: str
    fields: list[Field]


DIMENSIONS = {
    "shopify_store": Dimension("store_rec", "SHOPIFY", "rec_key", "update_time", [
        Field("shop_id", source="rec_key"), Field("shop_nm", source="shop_name"), Field("shop_domain"), Field("slr_nm", source="shop_owner"),
        Field("email"), Field("usr_id", "bigint", "user_id", -99), Field("shop_stat", "code", "status"), Field("error_cd", "bigint", "error_code", 0),
        Field("flfl_service_id", source="fulfillment_service_id"), Field("inst_time", TIME, "install_time"), Field("upd_time", TIME, "update_time")]),
    "tiktok_store": Dimension("store_rec", "TIKTOK", "rec_key", "update_time", [
        Field("shop_id", source="rec_key"), Field("shop_nm", source="shop_name"), Field("shop_rgn_cd", source="shop_region"), Field("shop_code"),
        Field("slr_nm", source="seller_name"), Field("slr_type_cd", source="seller_type", default="UNKNOWN"), Field("crt_time", TIME, "created_at"),
        Field("upd_time", TIME, "update_time")]),
    "woocommerce_store": Dimension("store_rec", "WOOCOMMERCE", "rec_key", "update_time", [
        Field("shop_id", source="rec_key"), Field("shop_nm", source="shop_name"), Field("site_url"), Field("usr_id", "bigint", "user_id", -99),
        Field("shop_stat", "code", "status"), Field("auth_stat", "code", "auth_status"), Field("is_ssl_on", "flag", "ssl_enabled"),
        Field("is_del", "flag", "del_flag"), Field("crt_time", TIME, "create_time"), Field("upd_time", TIME, "update_time")]),
    "fulfilment_service": Dimension("store_rec", "SERVICE", "rec_key", "update_time", [
        Field("flfl_service_id", source="rec_key"), Field("handle"), Field("service_nm", source="service_name", default="UNKNOWN"),
        Field("service_stat", "code", "status"), Field("upd_time", TIME, "update_time")]),
    "catalogue_item": Dimension("catalogue_rec", "ITEM", "id", "sync_time", [
        Field("item_id", "bigint", "id"), Field("item_nm", source="item_name"), Field("min_prc", MONEY, "price", 0), Field("max_prc", MONEY, "max_price", 0),
        Field("ctgy_id", "bigint", "category_id", -99), Field("splr_id", "bigint", "provider_id", -99), Field("item_stat", "code", "status"),
        Field("is_sold_out", "flag", "sold_out_flag"), Field("is_hot", "flag", "hot_flag"), Field("is_del", "flag", "del_flag"),
        Field("crt_time", TIME, "create_time"), Field("upd_time", TIME, "update_time")]),
    "item_detail": Dimension("catalogue_rec", "DETAIL", "id", "sync_time", [
        Field("item_id", "bigint", "id"), Field("description"), Field("lang_pack_json", default="{}"), Field("sync_time", TIME)]),
    "supplier": Dimension("catalogue_rec", "SUPPLIER", "id", "sync_time", [
        Field("splr_id", "bigint", "id"), Field("splr_nm", source="provider_shop_name", default="UNKNOWN"),
        Field("splr_prc", MONEY, "provider_price", 0), Field("sync_time", TIME)]),
    "curated_item": Dimension("catalogue_rec", "PICK", "id", "sync_time", [
        Field("item_id", "bigint", "id"), Field("pick_lvl", "code", "level"), Field("choice_score", "bigint", default=0),
        Field("suit_cntry", source="suitable_country", default="ALL"), Field("sync_time", TIME)]),
    "store_listing": Dimension("catalogue_rec", "LISTING", "id", "sync_time", [
        Field("listing_id", "bigint", "id"), Field("item_nm", source="item_name"), Field("ext_item_id"), Field("shop_id"),
        Field("shop_pltf_cd", source="shop_platform", default="UNKNOWN"), Field("min_prc", MONEY, "min_price", 0), Field("inventory", "bigint", default=0),
        Field("is_del", "flag", "del_flag"), Field("crt_time", TIME, "create_time")]),
    "publish_record": Dimension("catalogue_rec", "PUBLISH", "id", "sync_time", [
        Field("pub_id", "bigint", "id"), Field("ext_item_id"), Field("item_id", "bigint", default=-99), Field("pub_src", source="data_source", default="UNKNOWN"),
        Field("cfm_stat", "code", "confirm_status"), Field("crt_time", TIME, "create_time"), Field("upd_time", TIME, "update_time")]),
}


def dimension_from(source: DataFrame, dimension: Dimension) -> DataFrame:
    """The newest version of each of the dimension's records, in its columns."""
    rows = source.where(F.col("src") == dimension.src)
    return conform(pick_per_key(rows, [dimension.key], [F.col(dimension.version).desc()]), dimension.fields)


def build_spec_dimensions(spark: SparkSession, src_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build and publish every dimension of ``DIMENSIONS``, a table each in a folder of its name.

    Returns all written rows: the dimension, the record's key as text, and the record as JSON.
    """
    src = Sources(spark, src_dir)
    root = table_dir or scratch_path(spark, "dimensions")
    rows = []
    for name, dimension in DIMENSIONS.items():
        written = publish_table(dimension_from(src.table(dimension.table), dimension), name, f"{root}/{name}")
        rows.append(written.select(F.lit(name).alias("dim_nm"), F.col(written.columns[0]).cast("string").alias("rec_id"),
                                   F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record")))
    return reduce(DataFrame.unionByName, rows)
