"""What each filter of a document-filtering chain adds, whatever the order they run in.

A document is described by the set of filters it fails, so one row per set says all that the
audit needs.  From these counts every coalition of filters gets the number of documents that
it removes together; the steps of an order are differences between nested coalitions.

A filter's Shapley value, its mean removal over all orders, is the slope that fits the
coalitions' removals best when each coalition is weighted by the Shapley kernel and the slopes
must add up to what all filters remove.  The normal equations of that constrained least-squares
problem don't depend on the counts, so they are solved once, in rationals, and the solution is
a whole-number weight for each coalition.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
DUPLICATE = "E"


def failures(text: Column) -> dict[str, Column]:
    """The filters that judge a text by itself: what each one rejects."""
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 100,
            "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
            "C": capitals * 100 > F.length(text) * 10,
            "D": text.rlike("[#$%&*|]")}


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """Exact solution of ``matrix`` x = ``right`` for several right-hand sides."""
    size = len(matrix)
    rows = [list(m) + list(r) for m, r in zip(matrix, right)]
    for k in range(size):
        pivot = next(r for r in range(k, size) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(size):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k])]
    return [row[size:] for row in rows]


def shapley_weights(filters: int) -> list[list[int]]:
    """Weight of each coalition's removals in each filter's removals summed over all orders.

    Coalitions are bit sets.  Minimises sum of w(S) (v(S) - sum of x in S)^2 under
    sum of x = v(all), with one multiplier for the constraint.
    """
    everyone = (1 << filters) - 1
    kernel = {s: Fraction(filters - 1, comb(filters, s.bit_count()) * s.bit_count() * (filters - s.bit_count()))
              for s in range(1, everyone)}
    normal = [[sum((w for s, w in kernel.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(filters)] + [Fraction(1)]
              for i in range(filters)] + [[Fraction(1)] * filters + [Fraction(0)]]
    # One right-hand side per coalition: what a removal of one document by it alone would bring in.
    right = [[kernel[s] if s in kernel and s >> i & 1 else Fraction(0) for s in range(everyone + 1)] for i in range(filters)]
    right.append([Fraction(s == everyone) for s in range(everyone + 1)])
    weights = [[x * factorial(filters) for x in row] for row in solve(normal, right)[:filters]]
    if any(x.denominator != 1 for row in weights for x in row):
        raise ArithmeticError("sums over orders are whole numbers")
    return [[int(x) for x in row] for row in weights]


def failure_sets(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Documents by ``part``, by the set of filters they fail (``fails``) and by their labels.

    ``docs`` and ``labels`` are narrowed before they meet, and copies are counted together
    before their text's group is formed, so no group of copies reaches one task row by row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    tests = failures(text)
    bits = sum((F.when(test, F.lit(1 << k)).otherwise(F.lit(0)) for k, test in enumerate(tests.values())), F.lit(0))
    known = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                                         F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("bad"))
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       bits.alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest"))
    kind = ["digest", "part", "fails", "good", "bad"]
    rows = rows.join(known, "doc_id", "left").select("doc_id", "digest", "part", "fails", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "bad")])
    same_id = rows.groupBy(*kind, "doc_id").agg(F.count(F.lit(1)).alias("n"))  # already dealt by doc_id
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), "n")).alias("first")
    copies = same_id.groupBy(*kind).agg(F.sum("n").alias("n"), first)
    leader = F.struct("first.none", "first.id")
    stays = leader.eqNullSafe(F.min(leader).over(Window.partitionBy("digest")))  # a row per part and label
    copies = copies.withColumn("stay", F.when(stays, F.col("first.n")).otherwise(0))
    split = copies.select("part", "good", "bad", F.explode(F.array(
        F.struct("fails", F.col("stay").alias("n")),
        F.struct((F.col("fails") + (1 << len(tests))).alias("fails"), (F.col("n") - F.col("stay")).alias("n")))).alias("s"))
    return split.groupBy("part", "s.fails").agg(
        F.sum("s.n").alias("n"), F.sum(F.col("s.n") * F.col("good")).alias("good"), F.sum(F.col("s.n") * F.col("bad")).alias("bad"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Every step of every order of the five filters, for each value of column ``part``.

    A document fails A with fewer than 100 words, B if fewer than 80 % of its words are
    distinct, C if over 10 % of its characters are capitals A to Z, D if it holds one of
    ``#$%&*|``, and E if a document with a smaller id has the same text.  A NULL text is empty,
    a NULL part is the part ``""``.  Rows that repeat an id with the same text are equals: E
    takes all or none of them.  NULL ids come last.  Repeated label rows count as one, and a
    label of 1 wins.  Columns: ``part``, ``filter_order``, ``step``, ``kept``, ``removed``,
    ``redundant``, ``unique_fails``, ``good_lost``, ``toxic_lost``, ``shapley`` (removals by
    the step's filter summed over all orders).  An empty table has no parts and gives no rows.
    Other columns are ignored, whatever their names.
    """
    names = [*failures(F.lit("")), DUPLICATE]
    size, everyone = len(names), (1 << len(names)) - 1
    sets = failure_sets(docs, labels, part)
    hit = (F.col("fails").bitwiseAND(F.col("coalition")) != 0)
    coalitions = sets.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everyone)))).groupBy("part", "coalition").agg(
        F.sum("n").alias("total"), *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in ("n", "good", "bad")])
    # 32 rows a part, in order of the coalition, which is then the place in the array.
    parts = coalitions.groupBy("part").agg(F.first("total").alias("total"), F.array_sort(
        F.collect_list(F.struct("coalition", "n", "good", "bad"))).alias("v"))
    steps = []
    for number, order in enumerate(permutations(range(size))):
        before = 0
        for step, f in enumerate(order):
            steps.append([number, step + 1, f, before, before | 1 << f, 1 << f, everyone & ~(1 << f)])
            before |= 1 << f
    weights = F.array(*[F.array(*[F.lit(x).cast("long") for x in row]) for row in shapley_weights(size)])
    orders = F.array(*[F.lit("".join(names[f] for f in order)) for order in permutations(range(size))])
    parts = parts.withColumn("shapley", F.transform(weights, lambda w: F.aggregate(
        F.zip_with(w, F.col("v"), lambda x, v: x * v["n"]), F.lit(0).cast("long"), lambda a, x: a + x)))
    plan = F.from_json(F.lit(json.dumps(steps)), "array<array<int>>")  # 600 steps a part
    order, step, f, before, after, alone, without = (F.col("s")[k] for k in range(7))
    by_set = lambda coalition, column: F.get(F.col("v"), coalition)[column]
    removed = by_set(after, "n") - by_set(before, "n")
    return parts.withColumn("s", F.explode(plan)).select(
        "part", F.get(orders, order).alias("filter_order"), step.alias("step"),
        (F.col("total") - by_set(after, "n")).alias("kept"), removed.alias("removed"),
        (by_set(alone, "n") - removed).alias("redundant"),
        (by_set(F.lit(everyone), "n") - by_set(without, "n")).alias("unique_fails"),
        (by_set(after, "good") - by_set(before, "good")).alias("good_lost"),
        (by_set(after, "bad") - by_set(before, "bad")).alias("toxic_lost"), F.get(F.col("shapley"), f).alias("shapley"))


def document_filter_audit(spark: SparkSession, src_dir: str) -> DataFrame:
    """The filters' interplay over all documents, by language."""
    docs, labels = (spark.read.parquet(f"{src_dir}/{t}.parquet") for t in ("documents", "labels"))
    return audit_filters(docs, labels)
