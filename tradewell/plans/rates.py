"""Exchange-rate dimension and currency conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.functions.numbers import converted
from tradewell.plans.inputs import Sources, resolve_bizdate
from tradewell.plans.publish import publish_day
from tradewell.sources.tables import pick_per_key

RATE6 = "decimal(18,6)"

# Rates to CNY used when a currency has no positive rate of its own.
FALLBACK_RATES = {"TRY": "0.164", "COP": "0.0019", "DKK": "1.11", "NOK": "0.701", "AED": "1.855",
                  "ARS": "0.0049", "CLP": "0.0076", "CZK": "0.329", "HUF": "0.0226", "PEN": "1.984",
                  "UYU": "0.171"}


def _positive(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(RATE6)) > 0


def preferred_rate(pub: Column, fin: Column, blended: Column, ccy: Column) -> tuple[Column, Column]:
    """First positive of public, finance and blended rate; else a fallback constant; else 0.

    Returns the rate and its source tag PUB, FIN, RATE, FALLBACK or NONE.
    """
    fallback = F.create_map(*[x for k, v in FALLBACK_RATES.items() for x in (F.lit(k), F.lit(v).cast(RATE6))])
    fb = F.try_element_at(fallback, ccy)
    rate = (F.when(_positive(pub), pub).when(_positive(fin), fin).when(_positive(blended), blended)
            .when(fb.isNotNull(), fb).otherwise(F.lit(0).cast(RATE6)))
    src = (F.when(_positive(pub), "PUB").when(_positive(fin), "FIN").when(_positive(blended), "RATE")
           .when(fb.isNotNull(), "FALLBACK").otherwise("NONE"))
    return rate.cast(RATE6), src


def exch_rate_dim_from(fx_rate: DataFrame, bizdate: str) -> DataFrame:
    """Newest rate row per currency text (as stored) with its preferred rate."""
    newest = pick_per_key(fx_rate, ["currency"], [F.col("update_time").desc_nulls_last(), F.col("id").desc()])
    zero = F.lit(0).cast(RATE6)
    pub = F.coalesce(F.col("public_fx_rate"), zero)
    fin = F.coalesce(F.col("follow_rate"), zero)
    blended = F.coalesce(F.col("rate"), zero)
    rate, src = preferred_rate(pub, fin, blended, F.col("currency"))
    return newest.select(
        F.col("currency").alias("ccy_cd"), F.col("id").alias("rate_id"), F.col("language").alias("ccy_lang"),
        pub.cast(RATE6).alias("pub_rate"), fin.cast(RATE6).alias("fin_rate"), blended.cast(RATE6).alias("exch_rate"),
        rate.alias("pref_rate"), src.alias("rate_src_cd"),
        F.when(F.col("status") == 1, 1).otherwise(0).cast("long").alias("is_valid"),
        F.col("update_time").alias("upd_time"), F.lit(bizdate).alias("ds"))


def build_exch_rate_dim(spark: SparkSession, src_dir: str, bizdate: str | None = None,
                        table_dir: str | None = None) -> DataFrame:
    """Daily currency dimension: newest rate row per currency and its preferred rate to CNY."""
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    return publish_day(exch_rate_dim_from(src.fx_rate, day), "exchange_rates", day, table_dir)


def attach_rate(df: DataFrame, ccy: Column, rates: DataFrame) -> DataFrame:
    """Left-join the preferred rate of currency ``ccy`` (exact match on ``ccy_cd``).

    The rate dimension has one row per currency, a fixed small set, so it is broadcast.
    """
    r = rates.select(F.col("ccy_cd").alias("_ccy"), "pref_rate")
    return df.join(F.broadcast(r), ccy == F.col("_ccy"), "left").drop("_ccy")


def ds_lines_as_of(ds_line: DataFrame, bizdate: str) -> DataFrame:
    """Per drop-ship line id: the row with the greatest ``ds <= bizdate``, then newest update."""
    return pick_per_key(ds_line.where(F.col("ds") <= bizdate), ["id"],
                        [F.col("ds").desc(), F.col("update_time").desc()])


def convert_line_amounts_to_cny(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Each drop-ship line's purchase amount in CNY at the preferred rate."""
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    lines = ds_lines_as_of(src.ds_line, day).select(
        F.col("id").alias("ds_line_id"), F.upper(F.trim("currency")).alias("ccy"), "purchase_amount")
    out = attach_rate(lines, F.col("ccy"), exch_rate_dim_from(src.fx_rate, day))
    return out.select("ds_line_id", "ccy", "purchase_amount", "pref_rate",
                      converted(F.col("purchase_amount"), F.col("pref_rate")).alias("cny_amt"))
