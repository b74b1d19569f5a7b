"""Countries, IP geolocation and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions import geo
from tradewell.functions.ip import ip_bucket, ipv4_to_long, is_private_ip
from tradewell.functions.text import UNKNOWN, is_blank, strip
from tradewell.plans.inputs import Sources
from tradewell.session import cut_lineage, scratch_path
from tradewell.sources.sinks import append_partition, export_csv, read_partitioned
from tradewell.sources.tables import pick_per_key

BUCKET_BITS = 16


def country_table(spark: SparkSession) -> DataFrame:
    """The country reference rows."""
    return spark.createDataFrame(geo.all_countries(), geo.COUNTRY_SCHEMA)


def country_aliases(countries: DataFrame) -> DataFrame:
    """Match key -> alpha-2, keeping the best source per key: alpha-2, alpha-3, English
    name, Chinese name, then hand-kept aliases."""
    spark = countries.sparkSession
    keys = (countries.select(F.upper(strip("cntry_cd")).alias("match_key"), "cntry_cd", F.lit(1).alias("pri"))
            .unionByName(countries.select(F.upper(strip("iso_alpha3_cd")).alias("match_key"), "cntry_cd",
                                          F.lit(2).alias("pri")))
            .unionByName(countries.select(geo.country_match_key(F.col("cntry_nm_en")).alias("match_key"),
                                          "cntry_cd", F.lit(3).alias("pri")))
            .unionByName(countries.select(strip("cntry_nm").alias("match_key"), "cntry_cd", F.lit(4).alias("pri")))
            .unionByName(spark.createDataFrame(geo.COUNTRY_ALIASES, "match_key string, cntry_cd string")
                         .withColumn("pri", F.lit(5))))
    return pick_per_key(keys.where(F.col("match_key") != ""), ["match_key"], [F.col("pri"), F.col("cntry_cd")])


def resolve_country(df: DataFrame, text: str, out: str = "cntry_cd") -> DataFrame:
    """Free-text country to alpha-2, ``UNKNOWN`` on a miss.

    The alias table has a few hundred rows at most, so it is broadcast.
    """
    aliases = country_aliases(country_table(df.sparkSession)).select(
        F.col("match_key").alias("_mk"), F.col("cntry_cd").alias("_cc"), F.col("pri").alias("_pri"))
    keyed = df.withColumn("_key", geo.country_match_key(F.col(text)))
    joined = keyed.join(F.broadcast(aliases), F.col("_key") == F.col("_mk"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_cc"), F.lit("UNKNOWN"))).drop("_mk", "_cc")


def resolve_country_codes(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each distinct free-text destination of parcels and orders with its ISO code."""
    src = Sources(spark, src_dir)
    texts = (src.parcel.select(F.col("rcv_cntry").alias("raw_text"), F.lit("parcel").alias("src"))
             .unionByName(src.ord_header.select(F.col("destination").alias("raw_text"), F.lit("order").alias("src"))))
    counted = texts.groupBy("raw_text").agg(F.count_if(F.col("src") == "parcel").alias("parcel_rows"),
                                            F.count_if(F.col("src") == "order").alias("order_rows"))
    out = resolve_country(counted, "raw_text")
    by = F.create_map(*[F.lit(x) for kv in [(1, "ALPHA2"), (2, "ALPHA3"), (3, "NAME_EN"), (4, "NAME_CN"),
                                            (5, "ALIAS")] for x in kv])
    return out.select("raw_text", F.col("_key").alias("match_key"), "cntry_cd",
                      F.coalesce(F.try_element_at(by, F.col("_pri")), F.lit("NONE")).alias("matched_by"),
                      "parcel_rows", "order_rows")


def build_country_dim(spark: SparkSession, src_dir: str) -> DataFrame:
    """Country dimension with ISO codes, names, regions, income group and bloc flags, plus
    how many parcel and order rows name each country."""
    usage = resolve_country_codes(spark, src_dir).groupBy("cntry_cd").agg(
        F.sum("parcel_rows").cast("long").alias("parcel_rows"), F.sum("order_rows").cast("long").alias("order_rows"))
    dim = country_table(spark)
    return dim.join(F.broadcast(usage), "cntry_cd", "left").select(
        *dim.columns, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["parcel_rows", "order_rows"]])


def distinct_ips(user_acct: DataFrame) -> DataFrame:
    """Distinct trimmed registration IPs; NULL and blank skipped."""
    return user_acct.select(strip("reg_ip").alias("ip")).where(F.col("ip").isNotNull() & (F.col("ip") != "")).distinct()


def flag_private_ips(spark: SparkSession, src_dir: str) -> DataFrame:
    """Registration IPs flagged private or reserved by text prefix, with users per IP."""
    users = Sources(spark, src_dir).user_acct.select("user_id", strip("reg_ip").alias("ip"))
    return (users.where(F.col("ip").isNotNull() & (F.col("ip") != ""))
            .groupBy("ip").agg(F.countDistinct("user_id").alias("n_users"))
            .select("ip", is_private_ip(F.col("ip")).alias("is_private"), "n_users"))


def range_join(ips: DataFrame, ranges: DataFrame, num: str = "ip_num") -> DataFrame:
    """Attach the range containing each IPv4 number.

    Ranges are cut into /16 buckets so the join is an equi-join on the bucket plus a
    ``between`` test, never a cross product.  Each range contributes one row per bucket
    it spans.
    """
    r = (ranges.withColumn("_b", F.explode(F.sequence(ip_bucket(F.col("ip_from"), BUCKET_BITS),
                                                     ip_bucket(F.col("ip_to"), BUCKET_BITS))))
         .select("_b", "ip_from", "ip_to", "location", "detail"))
    keyed = ips.withColumn("_b", ip_bucket(F.col(num), BUCKET_BITS))
    cond = (keyed["_b"] == r["_b"]) & (F.col(num) >= F.col("ip_from")) & (F.col(num) <= F.col("ip_to"))
    return keyed.join(r, cond, "left").drop(r["_b"]).drop(keyed["_b"])


def geolocate_from(ips: DataFrame, ip_block: DataFrame) -> DataFrame:
    with_num = ips.withColumn("ip_num", ipv4_to_long(F.col("ip")))
    hit = range_join(with_num, ip_block)
    found = F.col("ip_from").isNotNull()
    return hit.select("ip", "ip_num", F.when(found, F.col("location")).otherwise(F.lit(UNKNOWN)).alias("location"),
                      F.when(found, F.col("detail")).alias("detail"),
                      F.when(found, 1).otherwise(0).cast("long").alias("is_hit"))


def geolocate_ips(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each distinct registration IP with the location text of the IPv4 range holding it."""
    src = Sources(spark, src_dir)
    return geolocate_from(distinct_ips(src.user_acct), src.ip_block)


def export_unresolved_ips(spark: SparkSession, src_dir: str, path: str | None = None) -> DataFrame:
    """Public IPs no range resolves, written as one quoted CSV file for outside lookup."""
    src = Sources(spark, src_dir)
    located = geolocate_from(distinct_ips(src.user_acct), src.ip_block)
    rows = (located.where((F.col("is_hit") == 0) & (is_private_ip(F.col("ip")) == 0))
            .select("ip").orderBy("ip"))
    target = path or scratch_path(spark, "unresolved_ips_csv")
    export_csv(rows, target)
    return spark.read.option("header", True).option("escape", '"').csv(target).select("ip")


def parse_location(location, detail):
    """Country, province and city from IP-database texts.

    The longest province name contained wins (country CN, remainder is the city, or the
    place that the detail text ends with); else the longest Chinese country name
    (remainder is the province, that place or the remainder the city).  Operators' names are no places.
    """
    loc = strip(location)
    det = strip(F.coalesce(detail, F.lit("")))
    prov = geo.longest_contained(loc, geo.province_keys())
    cntry = geo.longest_contained(loc, geo.country_name_keys())
    det = F.regexp_extract(det, geo.PLACE_PATTERN, 1)
    det_is_city = det != ""
    cn_rest = strip(F.replace(loc, prov["k"], F.lit("")))
    cn_city = (F.when(cn_rest != "", cn_rest).when(det_is_city, det).otherwise(F.lit(UNKNOWN)))
    fx_rest = strip(F.replace(loc, cntry["k"], F.lit("")))
    fx_prov = F.when(fx_rest != "", fx_rest).otherwise(F.lit(UNKNOWN))
    fx_city = F.when(det_is_city, det).when(fx_rest != "", fx_rest).otherwise(F.lit(UNKNOWN))
    reserved = loc.isNull() | (loc == "") | loc.isin(*geo.RESERVED_LOCATIONS)
    cc = (F.when(reserved, F.lit(UNKNOWN)).when(prov.isNotNull(), F.lit("CN"))
          .when(cntry.isNotNull(), cntry["v"]).otherwise(F.lit(UNKNOWN)))
    pv = (F.when(reserved, F.lit(UNKNOWN)).when(prov.isNotNull(), prov["v"])
          .when(cntry["v"] == "CN", F.lit(UNKNOWN)).when(cntry.isNotNull(), fx_prov).otherwise(F.lit(UNKNOWN)))
    ct = (F.when(reserved, F.lit(UNKNOWN)).when(prov.isNotNull(), cn_city)
          .when(cntry["v"] == "CN", F.lit(UNKNOWN)).when(cntry.isNotNull(), fx_city).otherwise(F.lit(UNKNOWN)))
    return cc, pv, ct


def parse_ip_locations(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each IP range's location and detail text parsed into country, province and city."""
    blocks = Sources(spark, src_dir).ip_block
    cc, pv, ct = parse_location(F.col("location"), F.col("detail"))
    return blocks.select("ip_from", "ip_to", "location", "detail", cc.alias("cntry_cd"), pv.alias("prov"),
                         ct.alias("city"))


def ip_geo_from(ips: DataFrame, ip_block: DataFrame) -> DataFrame:
    """IP to country, province and city; private and unresolved IPs are all unknown."""
    located = geolocate_from(ips, ip_block)
    cc, pv, ct = parse_location(F.col("location"), F.col("detail"))
    unknown = (F.col("is_hit") == 0) | (is_private_ip(F.col("ip")) == 1)
    return located.select(F.col("ip").alias("reg_ip"),
                          *[F.when(unknown, F.lit(UNKNOWN)).otherwise(c).alias(n)
                            for c, n in [(cc, "cntry_cd"), (pv, "prov"), (ct, "city")]])


def refresh_ip_geo(spark: SparkSession, src_dir: str, bizdate: str | None = None,
                   table_dir: str | None = None) -> DataFrame:
    """Append sign-up IPs not yet in the IP table with their location.

    Only distinct non-empty IPs absent from every earlier partition are resolved, so
    private and unresolved IPs, stored as unknown, are never retried.  Returns the rows
    appended by this run.
    """
    src = Sources(spark, src_dir)
    day = bizdate or src.bizdate
    target = table_dir or scratch_path(spark, "ip_geo")
    new_ips = distinct_ips(src.user_acct)
    try:
        known = read_partitioned(spark, target).select(F.col("reg_ip").alias("ip"))
        new_ips = new_ips.join(known, "ip", "left_anti")
    except Exception as exc:  # first run: the table folder does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    fresh = cut_lineage(ip_geo_from(new_ips, src.ip_block))
    append_partition(fresh, target, day)
    return fresh.select("reg_ip", "cntry_cd", "prov", "city", F.lit(day).alias("ds"))


def current_users(user_acct: DataFrame) -> DataFrame:
    """Newest version of each user (greatest ``update_time``)."""
    return pick_per_key(user_acct, ["user_id"], [F.col("update_time").desc_nulls_last(), F.col("create_time").desc()])


def fill_location(users: DataFrame, ip_geo: DataFrame) -> DataFrame:
    """Declared country, province and city win unless NULL or blank; else the IP's.

    ``cntry`` is an ISO code, ``UNKNOWN`` if the text or the IP names no country, or NULL if
    there is neither.
    """
    g = ip_geo.select(F.col("reg_ip").alias("_ip"), F.col("cntry_cd").alias("_cc"),
                      F.col("prov").alias("_pv"), F.col("city").alias("_ct"))
    located = resolve_country(users, "country", "_declared").drop("_key", "_pri")
    joined = located.join(g, strip(F.col("reg_ip")) == F.col("_ip"), "left")
    by_ip = F.when(F.col("_cc") == UNKNOWN, F.lit("UNKNOWN")).otherwise(F.col("_cc"))
    pick = lambda decl, ip: F.when(is_blank(F.col(decl)), F.col(ip)).otherwise(F.col(decl))
    return (joined.withColumn("cntry", F.when(is_blank(F.col("country")), by_ip).otherwise(F.col("_declared"))).withColumn("prov", pick("province", "_pv"))
            .withColumn("city_filled", pick("city", "_ct"))
            .withColumn("loc_src", F.when(is_blank(F.col("country")) & F.col("_cc").isNotNull(), "IP")
                        .when(is_blank(F.col("country")), "NONE").otherwise("DECLARED"))
            .drop("_ip", "_cc", "_pv", "_ct", "_declared"))


def fill_user_location(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each user's country, province and city, declared values first, else the sign-up IP's."""
    src = Sources(spark, src_dir)
    users = current_users(src.user_acct)
    filled = fill_location(users, ip_geo_from(distinct_ips(src.user_acct), src.ip_block))
    return filled.select("user_id", strip("reg_ip").alias("reg_ip"), "country", "province", "city",
                         "cntry", "prov", F.col("city_filled").alias("city_out"), "loc_src")


def build_user_dim(spark: SparkSession, src_dir: str) -> DataFrame:
    """User dimension: level, tags, referral, business manager, completed location and first
    sign-up platform (default EMAIL)."""
    src = Sources(spark, src_dir)
    users = current_users(src.user_acct)
    first = pick_per_key(src.user_acct, ["user_id"], [F.col("create_time").asc(), F.col("update_time").asc_nulls_last()])
    first_pf = first.select("user_id", F.upper(strip("reg_platform")).alias("_pf"))
    referrals = (users.where(F.col("referrer_id").isNotNull())
                 .groupBy(F.col("referrer_id").alias("_ref")).agg(F.count(F.lit(1)).alias("referral_cnt")))
    filled = fill_location(users, ip_geo_from(distinct_ips(src.user_acct), src.ip_block))
    email = F.lower(strip("email"))
    test_mail = F.coalesce(email.rlike(r"@(example\.(com|org|net)|test\.)"), F.lit(False))
    tags = F.concat_ws(",", F.array_compact(F.array(
        F.when(test_mail, F.lit("TEST_EMAIL")), F.when(F.col("referrer_id").isNotNull(), F.lit("REFERRED")),
        F.when(F.col("bd_user_id").isNotNull(), F.lit("MANAGED")))))
    out = (filled.join(first_pf, "user_id", "left")
           .join(referrals, F.col("user_id") == F.col("_ref"), "left"))
    return out.select(
        F.col("user_id").alias("usr_id"), F.col("user_name").alias("usr_nm"), email.alias("email"),
        F.coalesce(F.col("level"), F.lit(-1)).alias("usr_lvl"), tags.alias("usr_tags"),
        F.coalesce(F.col("referrer_id"), F.lit(-99)).alias("referrer_id"),
        F.when(F.col("referrer_id").isNotNull(), 1).otherwise(0).alias("is_referred"),
        F.coalesce(F.col("referral_cnt"), F.lit(0)).alias("referral_cnt"),
        F.coalesce(F.col("bd_user_id"), F.lit(-99)).alias("bd_usr_id"),
        F.coalesce(F.col("status"), F.lit(-1)).alias("usr_stat"),
        strip("reg_ip").alias("reg_ip"),
        F.when(is_blank(F.col("_pf")), F.lit("EMAIL")).otherwise(F.col("_pf")).alias("first_reg_pltf"),
        F.coalesce(F.col("cntry"), F.lit("UNKNOWN")).alias("cntry"), F.coalesce(F.col("prov"), F.lit(UNKNOWN)).alias("prov"),
        F.coalesce(F.col("city_filled"), F.lit(UNKNOWN)).alias("city"), "loc_src",
        F.col("create_time").alias("reg_time"), F.col("update_time").alias("upd_time"))
