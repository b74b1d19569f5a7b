"""Join helpers: hot and NULL keys spread evenly, and whole records that override others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewell.operators.tasks import deal, TASK_ROWS, task_count


def enrich(left: DataFrame, right: DataFrame, key: str, right_key: str, row: str, spread: int = 64, tasks: int = 0) -> DataFrame:
    """Left join of ``key`` with the unique ``right_key``; rows without a key stay evenly dealt.

    A NULL key never matches, yet a shuffle would send all such rows to one task.  Here they are
    dealt by ``row``, a column that tells rows apart.  ``right`` has no column name of ``left``.
    ``tasks`` is how many tasks the join gets; with 0 Spark chooses.
    """
    part = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(row), F.lit(spread))).otherwise(F.lit(0).cast("long"))
    there = right.withColumn("_there", F.lit(0).cast("long"))
    dealt = deal(left.withColumn("_part", part), tasks, key, "_part")
    return dealt.join(there, (dealt[key] == there[right_key]) & (dealt["_part"] == there["_there"]), "left").drop("_part", "_there", right_key)


def flag_exists(df: DataFrame, keys: DataFrame, on_left: Column, key_col: str, name: str) -> DataFrame:
    """Add a 0/1 column telling whether the row's key is in ``keys``."""
    k = keys.select(F.col(key_col).alias("_k")).distinct().withColumn("_hit", F.lit(1))
    return (df.join(k, on_left == F.col("_k"), "left")
            .withColumn(name, F.coalesce(F.col("_hit"), F.lit(0)).cast("long")).drop("_k", "_hit"))


def exclude(df: DataFrame, patterns: DataFrame, columns: list[str]) -> DataFrame:
    """Rows none of whose ``columns`` matches a ``pattern`` of the list, as in SQL's LIKE.

    The list is one that people keep; it travels as one array, which fails above 10,000 patterns
    rather than grow with the data.
    """
    listed = [r[0] for r in patterns.select("pattern").where("pattern is not null").distinct().limit(10_001).collect()]
    if len(listed) > 10_000:
        raise ValueError("a blocklist may have 10,000 patterns; join longer lists by key")
    if not listed:
        return df
    exact = [p for p in listed if not set(p) & set("%_\\")]
    loose = [p for p in listed if p not in set(exact)]
    kept = df
    for column in columns:
        text = F.coalesce(F.col(column).cast("string"), F.lit(""))
        if exact:
            kept = kept.where(~text.isin(exact))
        if loose:
            kept = kept.where(~F.exists(F.array(*[F.lit(p) for p in loose]), lambda p: F.like(text, p)))
    return kept


def enrich_spread(left: DataFrame, right: DataFrame, key: str, spread: int = 32, most_hot: int = 64,
                  part: str | None = None) -> DataFrame:
    """Left join on ``key``, which both sides have and which is unique in ``right``.

    A key that holds more than 1 in ``most_hot`` rows of ``left`` (so there are fewer than that)
    is dealt over ``spread`` parts or more, and so are its one row of ``right`` and all NULL keys;
    no task gets a hot key's rows alone.  The result doesn't depend on either number.  ``right``
    isn't broadcast even if it is small: later steps that sort then work on shuffle partitions,
    not on whole splits of the files of ``left``.  ``part`` names a column for the number of a
    row's part; rows of the same key and part are in one task.
    """
    counts = left.where(F.col(key).isNotNull()).groupBy(key).count().orderBy(F.desc("count"), key).limit(most_hot)
    total = left.count()
    hot = [r[0] for r in counts.collect() if r[1] * most_hot > total]
    spread = max(spread, 4 * total // TASK_ROWS)
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    parts = F.when(is_hot, F.expr(f"sequence(0L, {spread - 1}L)")).otherwise(F.array(F.lit(0).cast("long")))
    there = right.where(F.col(key).isNotNull()).withColumn("_part", F.explode(parts))
    dealt = deal(_deal(left, F.col(key).isNull() | is_hot, spread), task_count(left.sparkSession, total), key, "_part")
    joined = dealt.join(there.hint("merge"), [key, "_part"], "left")
    return joined.withColumnRenamed("_part", part) if part else joined.drop("_part")


def _deal(df: DataFrame, dealt: Column, spread: int) -> DataFrame:
    """Add ``_part``: for ``dealt`` rows a number below ``spread`` by their content, else 0."""
    content = [F.col(f.name) for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    return df.withColumn("_part", F.when(dealt, F.pmod(F.xxhash64(*content), F.lit(spread))).otherwise(F.lit(0).cast("long")))


def overlay(base: DataFrame, override: DataFrame, key: str, keep: list[str], flag: str = "is_override", spread: int = 32) -> DataFrame:
    """Where ``override`` has a row of the same ``key``, that record replaces the base's as a whole.

    All columns but ``key`` and those to ``keep`` then come from the override, NULLs included;
    columns it lacks are NULL.  ``override`` has one row per key.  ``flag`` (0 or 1) tells which record it is.  Rows of
    ``override`` without a base row are left out, and base rows without a key stay, evenly dealt.
    """
    values = {f.name: f.dataType for f in base.schema.fields if f.name not in (key, *keep)}
    record = F.struct(*[(F.col(c) if c in override.columns else F.lit(None)).cast(t).alias(c) for c, t in values.items()])
    there = override.select(key, F.lit(0).cast("long").alias("_part"), record.alias("_over"))
    joined = _deal(base, F.col(key).isNull(), spread).join(there, [key, "_part"], "left")
    replaced = F.col("_over").isNotNull()
    return joined.select(key, *keep, *[F.when(replaced, F.col("_over")[c]).otherwise(F.col(c)).alias(c) for c in values],
                         F.when(replaced, 1).otherwise(0).cast("long").alias(flag))
