"""App and web events: landing nested exports and flattening them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions.times import from_epoch
from tradewell.plans.inputs import Sources
from tradewell.session import scratch_path
from tradewell.sources.sinks import overwrite_partition, partition_path
from tradewell.sources.tables import max_value

TEXT_FIELDS = ["event_date", "event_name", "user_pseudo_id", "user_id", "platform"]
NUMBER_FIELDS = ["event_timestamp", "stream_id"]
NESTED_FIELDS = ["event_params", "device", "geo", "traffic_source", "items"]
LANDED_COLUMNS = (["event_date", "event_timestamp", "event_name", "user_pseudo_id", "user_id", "platform",
                   "stream_id", "event_value_in_usd"] + [f"{c}_json" for c in NESTED_FIELDS]
                  + ["raw_json", "bq_sync_time", "ds"])
JSON_OPTIONS = {"ignoreNullFields": "false"}


class LoadCountMismatch(RuntimeError):
    """Raised when a landed partition does not hold exactly the rows read."""


def landed_columns(df: DataFrame, ds: Column, synced_at: str) -> list[Column]:
    """Scalars kept (NULL text as '', NULL numbers as 0, the USD value as is), nested
    fields as JSON text with every field present, the whole row as JSON."""
    return ([F.coalesce(F.col(c), F.lit("")).alias(c) if c in TEXT_FIELDS
             else F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
             for c in ["event_date", "event_timestamp", "event_name", "user_pseudo_id", "user_id", "platform",
                       "stream_id"]]
            + [F.col("event_value_in_usd")]
            + [F.coalesce(F.to_json(F.col(c), JSON_OPTIONS), F.lit("")).alias(f"{c}_json") for c in NESTED_FIELDS]
            + [F.to_json(F.struct(*[F.col(c) for c in df.columns if c != "ds"]), JSON_OPTIONS).alias("raw_json"),
               F.lit(synced_at).alias("bq_sync_time"), ds.alias("ds")])


def sync_time() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def land_day(app_event: DataFrame, bizdate: str, table_dir: str) -> DataFrame:
    """Land every event of ``bizdate`` (whatever day it arrived) into partition ``bizdate``.

    The partition folder is replaced, so an empty day leaves it empty; the load fails
    when the written rows differ from the rows read.
    """
    day = app_event.where(F.col("event_date") == bizdate)
    landed = day.select(*landed_columns(day, F.lit(bizdate), sync_time()))
    expected = day.count()
    written = overwrite_partition(landed, table_dir, bizdate)
    if written != expected:
        raise LoadCountMismatch(f"partition {bizdate}: read {expected} rows, wrote {written}")
    spark = app_event.sparkSession
    return spark.read.parquet(partition_path(table_dir, bizdate)).withColumn("ds", F.lit(bizdate)).select(*LANDED_COLUMNS)


def land_app_events(spark: SparkSession, src_dir: str, bizdate: str | None = None,
                    table_dir: str | None = None) -> DataFrame:
    """Land one day's exported app events into the landed-events table."""
    events = Sources(spark, src_dir).app_event
    day = bizdate or max_value(events, "event_date")
    return land_day(events, day, table_dir or scratch_path(spark, "landed_events"))


def param(name: str) -> Column:
    """The first ``event_params`` record whose key equals ``name`` (case matters)."""
    return F.get(F.filter(F.col("event_params"), lambda x: x["key"] == F.lit(name)), 0)["value"]


def int_param(name: str) -> Column:
    v = param(name)
    return F.coalesce(v["int_value"], v["string_value"].try_cast("long"))


def event_fields() -> list[Column]:
    ts = from_epoch(F.col("event_timestamp"), "us", positive_only=False)
    return [F.col("event_name"), F.col("user_pseudo_id"), F.col("user_id"), F.col("platform"),
            ts.alias("event_time"), F.hour(ts).alias("event_hour"),
            int_param("ga_session_id").alias("ga_session_id"),
            int_param("ga_session_number").alias("ga_session_number"),
            int_param("engagement_time_msec").alias("engagement_time_msec"),
            param("page_location")["string_value"].alias("page_location"),
            param("page_title")["string_value"].alias("page_title"),
            param("search_term")["string_value"].alias("search_term"),
            F.col("geo.country").alias("geo_country"), F.col("device.category").alias("device_category")]


def extract_event_params(spark: SparkSession, src_dir: str) -> DataFrame:
    """Typed session, page, engagement and search fields plus event time and hour."""
    return Sources(spark, src_dir).app_event.select(*event_fields())


def flatten_behavior_events(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Daily behaviour-event fact: one row per event of the day with session, page,
    campaign, device, geography and basket fields flattened."""
    events = Sources(spark, src_dir).app_event
    day = bizdate or max_value(events, "event_date")
    rows = events.where(F.col("event_date") == day)
    items_value = F.aggregate(F.coalesce(F.col("items"), F.array()), F.lit(0.0),
                              lambda acc, x: acc + F.coalesce(x["price"], F.lit(0.0))
                              * F.coalesce(x["quantity"], F.lit(0)).cast("double"))
    return rows.select(
        *event_fields(),
        F.col("event_date"), F.col("stream_id"), F.col("event_value_in_usd"),
        int_param("ga_session_id").isNotNull().cast("long").alias("has_session"),
        param("page_referrer")["string_value"].alias("page_referrer"),
        F.col("traffic_source.source").alias("utm_source"), F.col("traffic_source.medium").alias("utm_medium"),
        F.col("traffic_source.name").alias("utm_campaign"),
        F.col("device.operating_system").alias("device_os"), F.col("device.browser").alias("device_browser"),
        F.col("device.language").alias("device_language"),
        F.col("geo.region").alias("geo_region"), F.col("geo.city").alias("geo_city"),
        F.size(F.coalesce(F.col("items"), F.array())).alias("item_cnt"), items_value.alias("items_value"),
        F.when(F.col("user_id").isNull() | (F.trim("user_id") == ""), 0).otherwise(1).alias("is_login"),
        F.lit(day).alias("ds"))
