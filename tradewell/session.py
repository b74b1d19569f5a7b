"""Spark session helpers.

Jobs never create their own session; callers pass one in.  ``build_session`` is a
convenience for command-line use and tests.  Scratch output (checkpoints, scratch
tables, streaming state) always lives under the folder named by the cluster setting
``spark.checkpoint.dir`` so that it is shared storage on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "tradewell",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC, ANSI mode, AQE with skew splitting."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.parquet.inferTimestampNTZ.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared scratch folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs "
            "that persist intermediate results")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is configured."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not fallback:
            raise RuntimeError("spark.checkpoint.dir is not set and no fallback was given")
        spark.conf.set(CHECKPOINT_KEY, fallback)
        root = fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tradewell/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (``checkpoint``) so later steps and retries reuse it.

    A reliable checkpoint survives the loss of executors, unlike a cached or
    locally checkpointed frame.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
