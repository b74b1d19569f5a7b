"""Shops of the sales platforms and who may use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewell.functions.text import collapse_spaces
from tradewell.functions.web import strip_scheme
from tradewell.plans.geo import current_users
from tradewell.plans.inputs import Sources
from tradewell.sources.tables import pick_per_key

PLATFORMS = ["SHOPIFY", "TIKTOK", "WOOCOMMERCE"]
#: Platforms whose authorisations are followed over time.
AUTH_PLATFORMS = ["SHOPIFY", "WOOCOMMERCE"]
#: E-mail addresses of test accounts.
TEST_EMAIL = r"@test\."


def platform_stores(store_rec: DataFrame) -> DataFrame:
    """The platforms' own shop records in common columns, the newest version of each shop.

    A platform's record leaves the other platforms' columns NULL, so the first of several columns
    with one meaning that isn't NULL is the platform's own.
    """
    newest = pick_per_key(store_rec.where(F.col("src").isin(*PLATFORMS)), ["src", "rec_key"], [F.col("update_time").desc()])
    return newest.select(
        F.col("src").alias("shop_pltf_cd"), F.col("rec_key").alias("shop_id"), "shop_name",
        F.coalesce("shop_domain", "site_url").alias("site"), F.col("shop_region").alias("shop_rgn_cd"), "shop_code",
        F.col("user_id").alias("_user"), F.coalesce("shop_owner", "seller_name").alias("slr_nm"), F.col("seller_type").alias("slr_type_cd"),
        F.lower(F.trim("email")).alias("email"), "status", "auth_status", "error_code", "error_msg", "ssl_enabled",
        F.col("fulfillment_service_id").alias("flfl_service_id"), "del_flag",
        F.coalesce("install_time", "created_at", "create_time").alias("create_time"), "update_time")


def registered_shops(shop_auth: DataFrame) -> DataFrame:
    """Per platform and shop the newest registration by a user; shops without an id are left out."""
    rows = shop_auth.where(F.col("shop_id").isNotNull()).withColumn("shop_pltf_cd", F.upper(F.trim("shop_type")))
    newest = pick_per_key(rows, ["shop_pltf_cd", "shop_id"],
                          [F.col("update_time").desc_nulls_last(), F.col("create_time").desc(), F.col("id").desc()])
    return newest.select("shop_pltf_cd", "shop_id", *[F.col(c).alias(f"reg_{c}") for c in (
        "user_id", "shop_name", "status", "create_time", "update_time")])


def shop_dim_from(store_rec: DataFrame, shop_auth: DataFrame) -> DataFrame:
    """One row per platform and shop, from the platforms' records and the register of authorised shops.

    The newest registration names the owner, else the platform's record does.
    """
    services = pick_per_key(store_rec.where(F.col("src") == "SERVICE"), ["rec_key"], [F.col("update_time").desc()]).select(
        F.col("rec_key").alias("flfl_service_id"), F.col("handle").alias("flfl_handle"),
        F.col("service_name").alias("flfl_service_nm"), F.col("status").alias("flfl_stat"))
    both = platform_stores(store_rec).join(registered_shops(shop_auth), ["shop_pltf_cd", "shop_id"], "full_outer")
    either = lambda own, registered: F.coalesce(F.col(own), F.col(registered))
    zero_or = lambda c, default=0: F.coalesce(F.col(c), F.lit(default)).cast("long")
    return both.join(services, "flfl_service_id", "left").select(
        "shop_pltf_cd", "shop_id", either("shop_name", "reg_shop_name").alias("shop_name"), strip_scheme(F.col("site")).alias("shop_url"), "shop_rgn_cd",
        F.col("shop_code").alias("shop_cd"), either("reg_user_id", "_user").alias("usr_id"), "slr_nm", "slr_type_cd", "email",
        F.coalesce("status", "reg_status", F.lit(-1)).cast("long").alias("shop_stat"), zero_or("auth_status", -1).alias("auth_stat"),
        F.when(zero_or("error_code") != 0, 1).otherwise(0).cast("long").alias("is_shop_unreachable"),
        F.when(zero_or("error_code") != 0, F.col("error_msg")).alias("shop_unreachable_rsn"), zero_or("ssl_enabled").alias("is_ssl_on"),
        "flfl_service_id", "flfl_handle", "flfl_service_nm", "flfl_stat", zero_or("del_flag").alias("is_del"),
        F.when(F.col("update_time").isNull(), 1).otherwise(0).cast("long").alias("is_register_only"),
        either("create_time", "reg_create_time").alias("crt_time"), either("update_time", "reg_update_time").alias("upd_time"))


def build_shop_dim(spark: SparkSession, src_dir: str) -> DataFrame:
    """Shop dimension: every shop of every platform with its owner and fulfilment service."""
    src = Sources(spark, src_dir)
    return shop_dim_from(src.store_rec, src.shop_auth)


def authorisation_periods(shop_auth: DataFrame) -> DataFrame:
    """When each user was authorised for each shop: repeated and overlapping grants become one period.

    A registration runs from its creation to its revocation (status 0, at the last update) or
    goes on.  Periods that touch are one.  A revocation without a time, or dated before the
    grant, ends the period where it began.
    """
    keys = ["user_id", "shop_pltf_cd", "shop_id"]
    end = F.greatest(F.coalesce("update_time", "create_time"), F.col("create_time"))
    open_end = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    rows = shop_auth.where(F.col("shop_id").isNotNull()).select(
        "id", "user_id", F.upper(F.trim("shop_type")).alias("shop_pltf_cd"), "shop_id", "create_time",
        F.when(F.col("status") == 0, end).otherwise(open_end).alias("_end"))
    in_order = Window.partitionBy(*keys).orderBy("create_time", "id")
    before = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.withColumn("_new", F.when(before.isNull() | (F.col("create_time") > before), 1).otherwise(0))
    numbered = starts.withColumn("period_no", F.sum("_new").over(in_order))
    periods = numbered.groupBy(*keys, "period_no").agg(
        F.min("create_time").alias("grant_time"), F.max("_end").alias("_end"), F.count(F.lit(1)).alias("reg_cnt"))
    return periods.select(*keys, F.col("period_no").cast("long").alias("period_no"), "grant_time",
                          F.when(F.col("_end") < open_end, F.col("_end")).alias("revoke_time"), "reg_cnt")


def shop_auth_from(shop_auth: DataFrame, store_rec: DataFrame, user_acct: DataFrame, platforms: list[str] | None = None,
                   test_email: str = TEST_EMAIL) -> DataFrame:
    """Authorisation periods with user, business manager and shop, without test accounts.

    ``platforms`` are those to keep; ``test_email`` is a pattern for addresses of test accounts.
    """
    users = current_users(user_acct).select(
        "user_id", F.col("user_name").alias("usr_nm"), F.lower(F.trim("email")).alias("email"), F.col("bd_user_id").alias("bd_usr_id"))
    shops = shop_dim_from(store_rec, shop_auth).select("shop_pltf_cd", "shop_id", F.col("shop_name").alias("shop_nm"), "shop_url", "is_del")
    chosen = authorisation_periods(shop_auth.where(F.upper(F.trim("shop_type")).isin(*(platforms or AUTH_PLATFORMS))))
    joined = chosen.join(users, "user_id", "left").join(shops, ["shop_pltf_cd", "shop_id"], "left")
    return joined.where(~F.coalesce(F.col("email").rlike(test_email), F.lit(False))).select(
        F.col("user_id").alias("usr_id"), "shop_pltf_cd", "shop_id", "period_no", "usr_nm", "email",
        F.coalesce("bd_usr_id", F.lit(-99)).cast("long").alias("bd_usr_id"), collapse_spaces(F.col("shop_nm")).alias("shop_nm"), "shop_url",
        "is_del", F.when(F.col("revoke_time").isNull(), 1).otherwise(0).cast("long").alias("is_active"), "grant_time", "revoke_time", "reg_cnt")


def build_shop_auth(spark: SparkSession, src_dir: str) -> DataFrame:
    """Who was authorised for which shop, and when, on the platforms that report it."""
    src = Sources(spark, src_dir)
    return shop_auth_from(src.shop_auth, src.store_rec, src.user_acct)
