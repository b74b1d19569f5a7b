"""An upsert log of keyed rows written by ``foreachBatch`` and read as a current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.sources.tables import pick_per_key


def batch_writer(table_dir: str):
    """``foreachBatch`` function writing the batch's changed rows to ``batch=<id>``.

    Overwriting the batch folder makes a replayed batch idempotent.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{table_dir.rstrip('/')}/batch={batch_id}")
    return write


def read_current(spark: SparkSession, table_dir: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The newest version of each key across all batches."""
    reader = spark.read.option("basePath", table_dir)
    if schema:
        reader = reader.schema(schema)
    rows = reader.parquet(table_dir)
    return pick_per_key(rows, keys, [F.col("_batch").desc()]).drop("_batch", "batch")

