"""Shuffles whose tasks keep their size while a table grows.

Spark deals a shuffle over as many partitions as the session says, however many rows there
are, and then joins partitions until there is about one for each core.  Their rows, compressed
in the shuffle, take many times that space in a sort.  So tables too large for one task
get a number of tasks that Spark keeps, and more than the session's if they need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS = 500_000


def session_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, rows: int) -> int:
    """The session's shuffle partitions, or more if a task would get over ``TASK_ROWS`` of ``rows``.

    0 if one task can take all ``rows``, so that Spark may choose.
    """
    return max(session_partitions(spark), -(-rows // TASK_ROWS)) if rows > TASK_ROWS else 0


def deal(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Shuffle ``df`` by ``keys`` into ``tasks`` for the step that follows; with 0 that step's own shuffle will do.

    Rows with the same ``keys`` meet in one task, so none may have very many.
    """
    return df.repartition(tasks, *keys) if tasks else df
