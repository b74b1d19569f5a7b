"""Small helpers shared by the operators: bounded literal tables, scratch tables, positions."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewell.session import ensure_checkpoint_dir, scratch_path


def row_key() -> Column:
    """A hash of ``doc_id`` and ``text`` that tells rows apart however ids are missing or repeated."""
    return F.xxhash64(F.col("doc_id").cast("string"), "text").alias("row_key")


def literal_table(spark: SparkSession, rows: list[tuple[int, ...]], columns: list[str]) -> DataFrame:
    """A table of a bounded number of rows of integers, built on the JVM side from one literal."""
    parsed = F.from_json(F.lit(json.dumps(rows, separators=(",", ":"))), "array<array<bigint>>")
    return spark.range(1).select(F.explode(parsed).alias("r")).select(
        *[F.col("r")[k].alias(name) for k, name in enumerate(columns)])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and return the written rows.

    Later steps and retried tasks read these files, whichever executors are lost.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


PLACES = 1 << 25


def mark_possible(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``possible``: false only where ``row_key`` is not among those of ``keys``.

    The keys' hashes are marked in a bitmap of 4 MB, whatever their number, which is broadcast,
    so rows that a join would drop needn't be shuffled for it.
    """
    place = F.pmod(F.col("row_key"), F.lit(PLACES))
    marks = keys.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit")).groupBy("_bucket").agg(
        F.bitmap_construct_agg("_bit").alias("_bits"))
    placed = df.withColumn("_bucket", F.bitmap_bucket_number(place)).withColumn("_bit", F.bitmap_bit_position(place))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("long")
    hit = F.getbit(byte, F.expr("cast(_bit % 8 as int)")) == 1
    return placed.join(F.broadcast(marks), "_bucket", "left").withColumn("possible", F.coalesce(hit, F.lit(False))).drop("_bucket", "_bit", "_bits")


def with_positions(df: DataFrame, keys: list[str], order: Column, position: str, spread: int = 64) -> DataFrame:
    """Number the rows of each key 0, 1, 2, ... without bringing a key's rows together.

    Rows of a key are dealt into ``spread`` lots by a hash of ``order``; each lot is numbered
    by itself and starts where the lots before it end.  ``df`` must be a stored table, so
    that both readings agree; rows that tie in ``order`` may take each other's numbers.
    The table of lots has ``spread`` rows a key.
    """
    dealt = df.withColumn("_lot", F.pmod(F.xxhash64(order), F.lit(spread)).cast("int"))
    sizes = dealt.groupBy(*keys, "_lot").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_lot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, "_lot", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_lot").orderBy(order)
    numbered = dealt.withColumn("_rank", F.row_number().over(within) - 1)
    return (numbered.join(starts, [*keys, "_lot"])
            .withColumn(position, (F.col("_start") + F.col("_rank")).cast("long"))
            .drop("_lot", "_start", "_rank"))
