"""Carrier tracking: newest snapshots, parcel join, de-duplication, sequencing,
per-waybill summaries, route profiles and samples.

One placeholder waybill may carry a large share of all events.  Every step that groups
by waybill either aggregates partially (counts, min/max, struct max) or routes hot
waybills through the skew-safe join and numbering paths of ``operators``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewell.functions.codes import decode, PARCEL_STATUS, UNKNOWN, size_class
from tradewell.functions.text import is_blank, mask_pii
from tradewell.functions.times import elapsed, format_time, parse_event_time
from tradewell.operators.joins import enrich_spread
from tradewell.operators.sequence import sequence_per_key
from tradewell.operators.tasks import deal, task_count
from tradewell.plans.inputs import Sources
from tradewell.plans.publish import publish_table
from tradewell.session import cut_lineage
from tradewell.sources.tables import pick_per_key, read_latest_per

IDENTITY = ["express_no", "change_time", "position", "description"]
PARCEL_ATTRS = ["exprs_nm", "line_nm", "rcv_cntry"]
JOINED_COLUMNS = ["express_no", "exprs_nm", "line_nm", "rcv_cntry", "pkg_status", "position",
                  "description", "change_time", "create_time", "ds", "feed"]
SEQUENCED_COLUMNS = ["express_no", "exprs_nm", "line_nm", "rcv_cntry", "pkg_status", "position",
                     "description", "event_time", "invalid_event_time", "create_time", "event_seq",
                     "prev_event_time", "next_event_time", "prev_description", "next_description",
                     "gap_hours"]
TIMELINE_CHUNK = 10_000


def newest_parcel_per_waybill(parcel: DataFrame) -> DataFrame:
    """Per waybill: greatest ``update_time``, then ``create_time``, then ``pkg_no``."""
    return pick_per_key(parcel.where(F.col("trk_no").isNotNull()), ["trk_no"],
                        [F.col("update_time").desc(), F.col("create_time").desc(), F.col("pkg_no").desc()])


def join_events_to_parcels(events: DataFrame, parcel: DataFrame, part: str | None = None) -> DataFrame:
    """Inner join of events to their waybill's newest parcel, exact key match.

    The events of a waybill that has very many are dealt over several tasks, by parts that a
    column named ``part`` can tell.
    """
    parcels = newest_parcel_per_waybill(parcel).select(
        F.col("trk_no").alias("express_no"), *PARCEL_ATTRS, "pkg_status", F.lit(True).alias("_parcel"))
    joined = enrich_spread(events.where(F.col("express_no").isNotNull()), parcels, "express_no", part=part)
    return joined.where("_parcel").select(*JOINED_COLUMNS, *([part] if part else []))


def dedupe_events(joined: DataFrame, part: str | None = None, tasks: int = 0) -> DataFrame:
    """One row per event identity, NULL equal to NULL: earliest ``create_time``, then feed.

    A ``min`` over a struct, taken before and after the shuffle, so a hot identity never lands
    whole in one task.  For ``tasks`` of its own ``joined`` needs the column ``part`` of its join;
    each part then sends one row per identity.
    """
    values = ["create_time", "feed", *PARCEL_ATTRS, "pkg_status", "ds"]
    if part:
        keep = F.min(F.struct(*values)).alias("_k")
        joined = deal(joined.groupBy(*IDENTITY, part).agg(keep), tasks, *IDENTITY).select(*IDENTITY, "_k.*")
    return joined.groupBy(*IDENTITY).agg(F.min(F.struct(*values)).alias("_k")).select(*IDENTITY, "_k.*")


def sequence_events(clean: DataFrame, slices: int = 0) -> DataFrame:
    """Number each waybill's events by time and attach neighbours and gaps."""
    timed = clean.withColumn("event_time", parse_event_time(F.col("change_time"))).withColumn(
        "invalid_event_time", F.when(F.col("event_time").isNull(), 1).otherwise(0).cast("long"))
    order = [F.col("event_time").asc_nulls_last(), F.col("create_time").asc_nulls_first(),
             F.col("change_time").asc_nulls_first(), F.col("description").asc_nulls_first(),
             F.col("position").asc_nulls_first()]
    linked = sequence_per_key(timed, "express_no", order, "event_seq", ["event_time", "description"], slices)
    gap = F.when(F.col("prev_event_time").isNotNull() & F.col("event_time").isNotNull(),
                 elapsed(F.col("prev_event_time"), F.col("event_time"), "hour"))
    return linked.withColumn("gap_hours", gap.cast("decimal(18,2)")).select(*SEQUENCED_COLUMNS)


def waybill_conflicts(parcel: DataFrame) -> DataFrame:
    """Per waybill: distinct non-blank trimmed values of carrier, line and country."""
    rows = parcel.where(F.col("trk_no").isNotNull())
    aggs = [F.countDistinct(F.when(~is_blank(F.col(a)), F.trim(F.col(a)))).alias(f"{a}_n") for a in PARCEL_ATTRS]
    return rows.groupBy("trk_no").agg(*aggs)


def summarize(clean: DataFrame, raw: DataFrame, parcel: DataFrame, tasks: int = 0) -> DataFrame:
    """One row per waybill of the sequenced events."""
    valid = F.col("invalid_event_time") == 0
    agg = clean.groupBy("express_no").agg(
        F.min(F.struct("event_seq", *PARCEL_ATTRS, "pkg_status")).alias("_first"),
        F.count(F.lit(1)).alias("node_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.min(F.when(valid, F.struct("event_seq", "description"))).alias("_fd"),
        F.max(F.when(valid, F.struct("event_seq", "description"))).alias("_ld"),
        F.count_if(is_blank(F.col("description"))).alias("missing_description_count"),
        F.count_if(F.col("invalid_event_time") == 1).alias("missing_event_time_count"))
    raw_n = raw.groupBy("express_no").agg(F.count(F.lit(1)).alias("_raw_n"))
    # Tables joined by the same key follow the number of tasks of this one.
    conflicts = waybill_conflicts(deal(parcel.where(F.col("trk_no").isNotNull()), tasks, "trk_no")).select(
        F.col("trk_no").alias("express_no"),
        F.when(F.greatest(*[F.col(f"{a}_n") for a in PARCEL_ATTRS]) > 1, 1).otherwise(0).alias("_conflict"))
    out = agg.join(raw_n, "express_no", "left").join(conflicts, "express_no", "left")
    return out.select(
        "express_no", *[F.col(f"_first.{c}").alias(c) for c in [*PARCEL_ATTRS, "pkg_status"]],
        "node_count", "first_event_time", "last_event_time",
        elapsed(F.col("first_event_time"), F.col("last_event_time"), "hour").alias("total_elapsed_hours"),
        F.col("_fd.description").alias("first_description"), F.col("_ld.description").alias("last_description"),
        F.col("missing_description_count").cast("long"), F.col("missing_event_time_count").cast("long"),
        (F.col("_raw_n") - F.col("node_count")).cast("long").alias("exact_duplicate_count"),
        F.coalesce(F.col("_conflict"), F.lit(0)).cast("long").alias("metadata_conflict_flag"))


class TrackingChain:
    """The stages of the tracking analysis over one source folder.

    Stages are built once per chain; the sequenced events are checkpointed because
    several later stages read them.
    """

    def __init__(self, spark: SparkSession, src_dir: str):
        self.spark = spark
        self.src = Sources(spark, src_dir)

    @cached_property
    def latest(self) -> DataFrame:
        """Each feed's newest snapshot partition; older days are not read."""
        return read_latest_per(self.src.trk_event, "feed").select(
            "feed", "express_no", "position", "description", "change_time", "create_time", "ds")

    @cached_property
    def joined(self) -> DataFrame:
        return join_events_to_parcels(self.latest, self.src.parcel)

    @cached_property
    def tasks(self) -> int:
        """Tasks that a shuffle of all events needs; 0 if Spark may choose."""
        return task_count(self.spark, self.latest.count())

    @cached_property
    def sequenced(self) -> DataFrame:
        dealt = join_events_to_parcels(self.latest, self.src.parcel, "_part")
        return cut_lineage(sequence_events(dedupe_events(dealt, "_part", self.tasks), self.tasks))

    @cached_property
    def summary(self) -> DataFrame:
        return summarize(self.sequenced, self.joined, self.src.parcel, self.tasks)


def latest_tracking_snapshot(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every row of each tracking feed's newest snapshot partition."""
    return TrackingChain(spark, src_dir).latest


def join_tracking_to_parcels(spark: SparkSession, src_dir: str, table_dir: str | None = None) -> DataFrame:
    """Events of the newest snapshots attached to their waybill's newest parcel; rewrites the scratch table."""
    return publish_table(TrackingChain(spark, src_dir).joined, "tracking_joined", table_dir)


def sequence_tracking_events(spark: SparkSession, src_dir: str) -> DataFrame:
    """De-duplicated events numbered per waybill in time order, with neighbours and gaps."""
    return TrackingChain(spark, src_dir).sequenced


def summarize_waybills(spark: SparkSession, src_dir: str, table_dir: str | None = None) -> DataFrame:
    """One summary row per tracked waybill; rewrites the summary table."""
    return publish_table(TrackingChain(spark, src_dir).summary, "waybill_summary", table_dir)


def waybill_latest_event(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per waybill with a valid time: its latest valid event and its node count."""
    seq = TrackingChain(spark, src_dir).sequenced
    last = F.max(F.when(F.col("invalid_event_time") == 0,
                        F.struct("event_seq", "event_time", "description", "position"))).alias("_l")
    agg = seq.groupBy("express_no").agg(last, F.count(F.lit(1)).alias("node_count"))
    return agg.where(F.col("_l").isNotNull()).select(
        "express_no", F.col("_l.event_time").alias("last_event_time"),
        F.col("_l.description").alias("last_description"), F.col("_l.position").alias("last_position"),
        "node_count")


def timeline_from(seq: DataFrame, chunk: int = TIMELINE_CHUNK, tasks: int = 0) -> DataFrame:
    """Readable timeline per waybill, built in bounded chunks of ``chunk`` events.

    Events are first joined into texts per (waybill, chunk of consecutive numbers),
    so no task collects more than ``chunk`` events; the chunk texts are then joined
    in order.  The final text of a huge waybill is as long as its history.
    """
    item = F.concat(F.coalesce(format_time(F.col("event_time")), F.lit("")), F.lit(" "),
                    F.coalesce(F.col("description"), F.lit("")))
    parts = (deal(seq.withColumn("_chunk", F.floor((F.col("event_seq") - 1) / chunk)), tasks, "express_no", "_chunk")
             .groupBy("express_no", "_chunk")
             .agg(F.sort_array(F.collect_list(F.struct("event_seq", item.alias("t")))).alias("_items"),
                  F.count(F.lit(1)).alias("_n"), F.max("event_time").alias("_last"))
             .select("express_no", "_chunk", "_n", "_last",
                     F.concat_ws(";", F.transform("_items", lambda x: x["t"])).alias("_text")))
    return parts.groupBy("express_no").agg(
        F.sum("_n").cast("long").alias("n_events"),
        F.max("_last").alias("last_event_time"),
        F.concat_ws(";", F.transform(F.sort_array(F.collect_list(F.struct("_chunk", "_text"))),
                                     lambda x: x["_text"])).alias("timeline"))


def waybill_timeline(spark: SparkSession, src_dir: str) -> DataFrame:
    """One readable timeline text per waybill listing its events in order."""
    chain = TrackingChain(spark, src_dir)
    return timeline_from(chain.sequenced, tasks=chain.tasks)


def check_event_sequences(spark: SparkSession, src_dir: str) -> DataFrame:
    """Waybills whose event numbering is not exactly 1..n; empty when correct."""
    chain = TrackingChain(spark, src_dir)
    seq = deal(chain.sequenced, chain.tasks, "express_no", "event_seq")
    agg = seq.groupBy("express_no").agg(
        F.min("event_seq").alias("min_seq"), F.max("event_seq").alias("max_seq"),
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("event_seq").alias("n_distinct_seq"))
    return agg.where((F.col("min_seq") != 1) | (F.col("max_seq") != F.col("n_rows"))
                     | (F.col("n_distinct_seq") != F.col("n_rows")))


def control_totals_from(summary: DataFrame) -> DataFrame:
    """Control totals of the waybill summary."""
    return summary.agg(
        F.count(F.lit(1)).alias("waybill_cnt"),
        F.coalesce(F.sum("node_count"), F.lit(0)).cast("long").alias("node_total"),
        F.coalesce(F.sum("exact_duplicate_count"), F.lit(0)).cast("long").alias("duplicate_total"),
        F.coalesce(F.sum("missing_description_count"), F.lit(0)).cast("long").alias("missing_description_total"),
        F.coalesce(F.sum("missing_event_time_count"), F.lit(0)).cast("long").alias("missing_time_total"),
        F.count_if(F.col("metadata_conflict_flag") == 1).alias("conflict_waybills"),
        F.count_if(F.col("first_event_time").isNull()).alias("no_valid_time_waybills"))


def control_totals(spark: SparkSession, src_dir: str) -> DataFrame:
    return control_totals_from(TrackingChain(spark, src_dir).summary)


class StageBalanceError(RuntimeError):
    """Raised when the tracking stages do not reconcile."""


def reconcile_stage_counts(spark: SparkSession, src_dir: str) -> DataFrame:
    """Row counts per tracking stage; fails when clean + removed != joined or the
    summary does not cover exactly the clean waybills."""
    chain = TrackingChain(spark, src_dir)
    counts = (chain.latest.agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit("raw"))
              .unionByName(chain.joined.agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit("joined")))
              .unionByName(chain.sequenced.agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit("clean")))
              .unionByName(chain.summary.agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit("waybills")))
              .unionByName(chain.sequenced.agg(F.countDistinct("express_no").alias("n"))
                           .withColumn("stage", F.lit("clean_waybills"))))
    got = {r["stage"]: r["n"] for r in counts.collect()}
    removed = got["joined"] - got["clean"]
    ok = int(got["clean"] + removed == got["joined"] and got["waybills"] == got["clean_waybills"]
             and removed >= 0)
    rows = [("raw", got["raw"]), ("joined", got["joined"]), ("clean", got["clean"]),
            ("removed_duplicates", removed), ("waybills", got["waybills"]), ("balance_ok", ok)]
    if not ok:
        raise StageBalanceError(f"tracking stages do not reconcile: {rows}")
    return spark.createDataFrame(rows, "stage string, row_cnt bigint")


def profile_tracking_cardinality(spark: SparkSession, src_dir: str) -> DataFrame:
    """Row count and exact distinct counts of tracking columns and of the event identity."""
    df = TrackingChain(spark, src_dir).latest
    return df.agg(F.count(F.lit(1)).alias("row_cnt"),
                  *[F.countDistinct(c).alias(f"{c}_cnt") for c in ["express_no", "position", "description", "change_time"]],
                  F.countDistinct(*IDENTITY).alias("identity_cnt"))


def profile_tracking_blanks(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per tracking column: NULL-or-blank count and percentage of the joined events."""
    cols = ["express_no", "exprs_nm", "line_nm", "rcv_cntry", "position", "description", "change_time"]
    df = TrackingChain(spark, src_dir).joined
    wide = df.agg(F.count(F.lit(1)).alias("row_cnt"), *[F.count_if(is_blank(F.col(c))).alias(c) for c in cols])
    stacked = wide.select("row_cnt", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("empty_cnt")) for c in cols])).alias("s"))
    pct = F.try_divide(F.col("s.empty_cnt").cast("decimal(38,4)") * 100, F.col("row_cnt").cast("decimal(38,0)"))
    return stacked.select(F.col("s.column_name").alias("column_name"), "row_cnt",
                          F.col("s.empty_cnt").alias("empty_cnt"),
                          F.when(F.col("row_cnt") > 0, F.round(pct, 4)).cast("decimal(18,4)").alias("empty_pct"))


def profile_tracking_duplicates(spark: SparkSession, src_dir: str) -> DataFrame:
    """Duplicate groups, surplus rows and rows involved among identical events."""
    groups = TrackingChain(spark, src_dir).latest.groupBy(*IDENTITY).count().where(F.col("count") > 1)
    return groups.agg(F.count(F.lit(1)).alias("dup_groups"),
                      F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
                      F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows_involved"))


def profile_waybill_conflicts(spark: SparkSession, src_dir: str) -> DataFrame:
    """Waybills whose parcel rows disagree on carrier, line or country."""
    per = waybill_conflicts(Sources(spark, src_dir).parcel)
    any_conflict = F.greatest(*[F.col(f"{a}_n") for a in PARCEL_ATTRS]) > 1
    wide = per.agg(F.count(F.lit(1)).alias("key_cnt"),
                   *[F.count_if(F.col(f"{a}_n") > 1).alias(a) for a in PARCEL_ATTRS],
                   F.count_if(any_conflict).alias("any"))
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col("key_cnt"), F.col(a).alias("conflict_keys"))
        for a in [*PARCEL_ATTRS, "any"]])).alias("s")).select("s.*")


def profile_event_times(spark: SparkSession, src_dir: str) -> DataFrame:
    """Counts of valid, invalid and missing tracking time texts."""
    df = TrackingChain(spark, src_dir).latest
    missing = is_blank(F.col("change_time"))
    valid = ~missing & parse_event_time(F.col("change_time")).isNotNull()
    return df.agg(F.count(F.lit(1)).alias("row_cnt"), F.count_if(missing).alias("missing_cnt"),
                  F.count_if(valid).alias("valid_cnt"), F.count_if(~missing & ~valid).alias("invalid_cnt"))


def _waybill_sizes(spark: SparkSession, src_dir: str) -> DataFrame:
    df = TrackingChain(spark, src_dir).latest
    return df.where(F.col("express_no").isNotNull()).groupBy("express_no").agg(F.count(F.lit(1)).alias("n"))


def profile_waybill_sizes(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rows per waybill: count, min, exact interpolated P50/P90/P99, max."""
    return _waybill_sizes(spark, src_dir).agg(
        F.count(F.lit(1)).alias("waybill_cnt"), F.min("n").alias("min_rows"),
        *[F.percentile(F.col("n"), p).alias(name) for name, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]],
        F.max("n").alias("max_rows"))


def approx_waybill_size_percentiles(spark: SparkSession, src_dir: str) -> DataFrame:
    """As the waybill size profile, with approximate percentiles for very large inputs."""
    return _waybill_sizes(spark, src_dir).agg(
        F.count(F.lit(1)).alias("waybill_cnt"), F.min("n").alias("min_rows"),
        *[F.percentile_approx(F.col("n"), p, 10000).cast("double").alias(name)
          for name, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]],
        F.max("n").alias("max_rows"))


ROUTE = ["exprs_nm", "line_nm", "rcv_cntry"]


def route_profile_from(summary: DataFrame, exact: bool = True) -> DataFrame:
    """Per carrier, line and country: volumes, delivered and conflict counts, node and
    transit-hour percentiles and a size class."""
    hours = F.col("total_elapsed_hours").cast("double")
    nodes = F.col("node_count").cast("double")
    if exact:
        pct = lambda c, p: F.percentile(c, p)
    else:
        pct = lambda c, p: F.percentile_approx(c, p, 10000).cast("double")
    out = summary.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("waybill_cnt"),
        F.count_if(F.col("pkg_status") == 20).alias("delivered_cnt"),
        F.count_if(F.col("metadata_conflict_flag") == 1).alias("conflict_cnt"),
        pct(nodes, 0.5).alias("node_p50"), pct(nodes, 0.9).alias("node_p90"),
        pct(hours, 0.5).alias("hours_p50"), pct(hours, 0.8).alias("hours_p80"), pct(hours, 0.95).alias("hours_p95"))
    return out.withColumn("size_class", size_class(F.col("waybill_cnt")))


def profile_routes(spark: SparkSession, src_dir: str) -> DataFrame:
    return route_profile_from(TrackingChain(spark, src_dir).summary)


def approx_route_percentiles(spark: SparkSession, src_dir: str) -> DataFrame:
    """Route profile with approximate node and transit-hour percentiles for large groups."""
    return route_profile_from(TrackingChain(spark, src_dir).summary, exact=False).select(
        *ROUTE, "waybill_cnt", "node_p50", "node_p90", "hours_p50", "hours_p80", "hours_p95")


def top_routes_from(profile: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` routes by waybill volume within each size class."""
    w = Window.partitionBy("size_class").orderBy(
        F.col("waybill_cnt").desc(), *[F.col(c).asc_nulls_first() for c in ROUTE])
    return (profile.withColumn("route_rank", F.row_number().over(w).cast("long"))
            .where(F.col("route_rank") <= k)
            .select("size_class", "route_rank", *ROUTE, "waybill_cnt"))


def top_routes_per_size_class(spark: SparkSession, src_dir: str) -> DataFrame:
    return top_routes_from(route_profile_from(TrackingChain(spark, src_dir).summary))


# Waybills sampled per route and sample type, by size class: (received, shipped).
SAMPLE_QUOTAS = {"HIGH": (3, 2), "MEDIUM": (2, 1), "LOW": (1, 1), "SPARSE": (1, 1)}


def sample_from(summary: DataFrame, sequenced: DataFrame, routes: DataFrame) -> DataFrame:
    """Deterministic stratified sample of whole waybills from the chosen routes."""
    r = routes.select(*[F.col(c).alias(f"_r_{c}") for c in ROUTE], F.col("size_class").alias("sample_level"))
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in ROUTE]
    typed = summary.withColumn("sample_type", F.when(F.col("pkg_status") == 20, "RECEIVED")
                               .when(F.col("pkg_status").isin(8, 10, 12), "SHIPPED"))
    cand = typed.where(F.col("sample_type").isNotNull()).join(F.broadcast(r), cond, "inner")
    quota = F.create_map(*[x for lvl, (rcv, snd) in SAMPLE_QUOTAS.items()
                           for x in (F.lit(f"{lvl}|RECEIVED"), F.lit(rcv), F.lit(f"{lvl}|SHIPPED"), F.lit(snd))])
    w = Window.partitionBy(*ROUTE, "sample_type").orderBy("express_no")
    most = max(max(pair) for pair in SAMPLE_QUOTAS.values())  # a plain number lets Spark drop the rest before the shuffle
    picked = (cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= most)
              .where(F.col("_rn") <= F.try_element_at(quota, F.concat_ws("|", "sample_level", "sample_type")))
              .select("express_no", "sample_level", "sample_type"))
    return sequenced.join(F.broadcast(picked), "express_no", "inner").select(
        "express_no", "sample_level", "sample_type", "event_seq", "event_time", "description", "position")


def sample_waybills(spark: SparkSession, src_dir: str) -> DataFrame:
    """All events of a stratified sample of waybills from each size class's top routes."""
    chain = TrackingChain(spark, src_dir)
    routes = top_routes_from(route_profile_from(chain.summary))
    return sample_from(chain.summary, chain.sequenced, routes)


def top_tracking_positions(spark: SparkSession, src_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent trimmed positions with row and distinct-waybill counts."""
    df = TrackingChain(spark, src_dir).latest
    value = F.when(is_blank(F.col("position")), F.lit(None)).otherwise(F.trim("position"))
    counts = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("row_cnt"),
                                                   F.countDistinct("express_no").alias("waybill_cnt"))
    ranked = counts.orderBy(F.col("row_cnt").desc(), F.col("waybill_cnt").desc(),
                            F.col("value").asc_nulls_first()).limit(n)
    w = Window.orderBy(F.col("row_cnt").desc(), F.col("waybill_cnt").desc(), F.col("value").asc_nulls_first())
    return ranked.select(F.row_number().over(w).cast("long").alias("rank"), "value", "row_cnt", "waybill_cnt")


def scan_residual_pii(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per feed: texts still matching the e-mail or phone patterns."""
    from tradewell.functions.text import EMAIL_PATTERN, INTL_PHONE_PATTERN, LONG_NUMBER_PATTERN, matches
    df = TrackingChain(spark, src_dir).latest
    e, p, n = (matches(F.col("description"), x) for x in (EMAIL_PATTERN, INTL_PHONE_PATTERN, LONG_NUMBER_PATTERN))
    return df.groupBy("feed").agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(e).alias("email_rows"),
                                  F.count_if(p).alias("intl_phone_rows"), F.count_if(n).alias("long_number_rows"),
                                  F.count_if(e | p | n).alias("any_rows"))


def clean_tracking_events(spark: SparkSession, src_dir: str) -> DataFrame:
    """Masked, de-duplicated, sequenced events with decoded parcel status.

    De-duplication compares the raw text; only the masked text is output.
    """
    seq = TrackingChain(spark, src_dir).sequenced
    return seq.select(
        "express_no", "exprs_nm", "line_nm", "rcv_cntry",
        decode(F.col("pkg_status"), PARCEL_STATUS, UNKNOWN).alias("pkg_stat_nm"), "position",
        mask_pii(F.col("description")).alias("description_masked"), "event_time", "invalid_event_time",
        "create_time", "event_seq", "prev_event_time", "next_event_time",
        mask_pii(F.col("prev_description")).alias("prev_description_masked"),
        mask_pii(F.col("next_description")).alias("next_description_masked"), "gap_hours")


def mask_tracking_text(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every event of the newest snapshots with its description masked."""
    df = TrackingChain(spark, src_dir).latest
    return df.select("feed", "express_no", "position", "change_time", "create_time",
                     mask_pii(F.col("description")).alias("description_masked"), "ds")


def build_description_dictionary(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per masked description: frequency, distinct carriers, lines and countries, first and
    last seen and example values."""
    chain = TrackingChain(spark, src_dir)
    df = chain.sequenced.withColumn("description_masked", mask_pii(F.col("description")))
    nonblank = lambda c: F.countDistinct(F.when(~is_blank(F.col(c)), F.trim(F.col(c))))
    return df.groupBy("description_masked").agg(
        F.count(F.lit(1)).alias("freq"), F.countDistinct("express_no").alias("waybill_cnt"),
        nonblank("exprs_nm").alias("exprs_cnt"), nonblank("line_nm").alias("line_cnt"),
        nonblank("rcv_cntry").alias("cntry_cnt"),
        F.min("event_time").alias("first_seen_time"), F.max("event_time").alias("last_seen_time"),
        F.max("express_no").alias("example_express_no"), F.max("position").alias("example_position"))
