"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, with one row per distinct
text ever ingested and the document that stands for it.  A new batch is reduced to one
candidate per digest, an anti-join with the index finds the digests that are new, and
only these are appended; the stored index is neither rewritten nor shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.llm.tables import stored
from tradewell.session import ensure_checkpoint_dir, scratch_path

INDEX_BUCKETS = 64


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space as one blank; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class DigestIndex:
    """The distinct texts ingested so far: ``digest`` and ``keep_id``.

    ``location`` names the folder of the table in shared storage; give the same folder and
    number of buckets in every session to go on with an index.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, location: str, id_type: str = "bigint", buckets: int = INDEX_BUCKETS):
        self.spark, self.buckets, self.location = spark, buckets, location
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, candidates: DataFrame) -> None:
        """Append those (digest, keep_id) whose digest the index lacks; digests are distinct."""
        fresh = candidates.join(self.rows().hint("merge"), "digest", "left_anti").select("digest", "keep_id")
        fresh = stored(fresh, "fresh_digests")  # a table can't be read while it is appended to
        # A bucket's rows meet in one task, so an append adds one file a bucket however many tasks run.
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        (fresh.repartition(bucket).write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.location).saveAsTable(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex | None = None, payload: bool = False) -> DataFrame:
    """Mark the one row that stays of each group of equal texts.

    Texts are equal when they agree after each run of white space is replaced by one blank;
    NULL counts as empty.  The row with the smallest ``doc_id`` stays (NULL ids last; of
    repeated rows, one).  A text that ``index`` already holds stays with its document, which
    is kept if the batch holds it: a batch that is run again, say after a failure, keeps the
    same rows.  Rows without an id can't be told from those of earlier batches, so a text
    known only from such rows is kept once a batch.  Returns one row per input row: ``doc_id``,
    ``keep_id``, ``group_size`` (rows of this batch), ``kept``, ``text_sha256``; with
    ``payload`` the input's columns under their own names in a struct ``doc`` as well.
    An empty table gives no rows.  Other columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    index = index or DigestIndex(spark, scratch_path(spark, "digest_index"), id_type)
    columns = [F.col("doc_id"), F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"),
               F.monotonically_increasing_id().alias("row")]
    if payload:
        columns.append(F.struct("*").alias("doc"))
    batch = stored(docs.select(*columns), "digests")
    groups = batch.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("row"))).alias("first"),
        F.count(F.lit(1)).alias("group_size"))
    known = index.rows().select("digest", F.struct("keep_id").alias("known"))
    groups = stored(groups.join(known, "digest", "left")
                    .select("digest", "group_size", F.col("first.row").alias("first_row"),
                            F.col("first.id").alias("first_id"), "known"), "digest_groups")
    index.add(groups.select("digest", F.col("first_id").alias("keep_id")))
    # The document of a known text may stand in this batch behind a smaller id.
    leads = F.col("known").isNull() | F.col("known.keep_id").eqNullSafe(F.col("first_id"))
    behind = (batch.join(groups.where(~leads).select("digest", F.col("known.keep_id").alias("doc_id")), ["digest", "doc_id"])
              .groupBy("digest").agg(F.min("row").alias("later_row")))
    verdicts = groups.join(behind, "digest", "left").select(
        "digest", "group_size", F.when(F.col("known").isNull(), F.col("first_id")).otherwise(F.col("known.keep_id")).alias("keep_id"),
        F.when(leads, F.col("first_row")).otherwise(F.col("later_row")).alias("kept_row"))
    return batch.join(verdicts, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("row").eqNullSafe(F.col("kept_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), *(["doc"] if payload else []))


def exact_duplicates(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return deduplicate(spark.read.parquet(f"{src_dir}/documents.parquet"))
