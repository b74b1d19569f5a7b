"""Publishing a job's result as a daily partition of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewell.session import scratch_path
from tradewell.sources.sinks import overwrite_partition, partition_path


def publish_day(df: DataFrame, name: str, ds: str, table_dir: str | None = None) -> DataFrame:
    """Overwrite partition ``ds`` of ``table_dir`` with ``df`` and return the written rows.

    Without ``table_dir`` the table goes to a fresh folder under the shared checkpoint
    folder.  The returned frame reads the written files, so later steps do not
    recompute the job.
    """
    spark = df.sparkSession
    target = table_dir or scratch_path(spark, name)
    columns = df.columns
    overwrite_partition(df, target, ds)
    written = spark.read.parquet(partition_path(target, ds))
    return written.withColumn("ds", F.lit(ds)).select(*columns)


def publish_table(df: DataFrame, name: str, table_dir: str | None = None) -> DataFrame:
    """Overwrite a whole unpartitioned table and return the written rows."""
    spark = df.sparkSession
    target = table_dir or scratch_path(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*df.columns)
