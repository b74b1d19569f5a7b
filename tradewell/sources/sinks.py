"""Writers: idempotent partition overwrite, table overwrite, append, CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partition_path(table_dir: str, ds: str) -> str:
    return f"{table_dir.rstrip('/')}/ds={ds}"


def overwrite_partition(df: DataFrame, table_dir: str, ds: str) -> int:
    """Replace partition ``ds`` of a table folder and return the rows written.

    The ``ds=`` folder itself is overwritten, so an empty input leaves an empty
    partition and other days stay as they are.  Rerunning a day is idempotent.
    """
    out = df.drop("ds") if "ds" in df.columns else df
    out.write.mode("overwrite").parquet(partition_path(table_dir, ds))
    spark = df.sparkSession
    return spark.read.parquet(partition_path(table_dir, ds)).count()


def overwrite_table(df: DataFrame, table_dir: str) -> None:
    """Replace a whole unpartitioned table."""
    df.write.mode("overwrite").parquet(table_dir)


def append_partition(df: DataFrame, table_dir: str, ds: str) -> None:
    """Add rows to partition ``ds``."""
    out = df.drop("ds") if "ds" in df.columns else df
    out.write.mode("append").parquet(partition_path(table_dir, ds))


def read_partitioned(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """Read a ``ds=``-partitioned table folder, keeping ``ds`` as text."""
    reader = spark.read.option("basePath", table_dir)
    if schema:
        reader = reader.schema(schema)
    df = reader.parquet(table_dir)
    return df.withColumn("ds", F.col("ds").cast("string"))


def written_days(spark: SparkSession, table_dir: str) -> list[str]:
    """The ``ds`` values present as partition folders (metadata listing only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    days = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("ds="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                days.append(name[3:])
    return sorted(days)


def export_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file with a header line and every field in double quotes.

    Inner quotes are doubled.  One file means one writing task, so only use this for
    exports meant for people or outside tools.
    """
    (df.coalesce(1).write.mode("overwrite")
     .option("header", True).option("quoteAll", True)
     .option("quote", '"').option("escape", '"')
     .csv(path))


def read_keys(spark: SparkSession, path: str) -> DataFrame:
    """Trimmed, non-blank lines of a text file as column ``key``."""
    return (spark.read.text(path).select(F.trim("value").alias("key"))
            .where(F.col("key") != ""))
