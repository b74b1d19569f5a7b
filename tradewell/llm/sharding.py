"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Documents and the virtual nodes of every shard are hashed onto a ring of ``SECTORS`` equal
sectors; a document belongs to the next virtual node clockwise.  A shard takes documents up
to its capacity; what is beyond it goes on clockwise to the next shard with room.  The
overflow depends only on the number of documents per arc, a table with one row per virtual
node, so it is planned from those counts; documents then take their planned places by
their position within the arc.  Everything runs on built-in functions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewell.llm.tables import literal_table, stored, with_positions

SECTORS = 1 << 16
VIRTUAL_NODES = 64
SHARDS = 40
ROW_OVERHEAD = 16


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """Sector and shard of each virtual node, clockwise; of nodes in one sector the first counts."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.sha256(f"shard {shard} node {node}".encode()).digest()
            nodes.setdefault(int.from_bytes(digest[:4], "big") % SECTORS, shard)
    return sorted(nodes.items())


def plan_overflow(counts: list[int], owners: list[int], capacity: list[int]) -> list[tuple[int, ...]]:
    """Deal the documents of each arc to shards, clockwise past full ones.

    ``counts`` and ``owners`` are by arc.  Returns (arc, low, high, shard, first slot, home
    shard): positions ``low`` up to ``high`` of the arc take the shard's slots from the first
    slot on.  Together they cover every document if the capacities add up to as many.
    """
    room, plan, waiting = list(capacity), [], list(counts)
    slots, done = [0] * len(capacity), [0] * len(counts)
    for step in range(len(counts) + 1):
        for arc in [a for a, n in enumerate(waiting) if n]:
            shard = owners[(arc + step) % len(owners)]
            taken = min(waiting[arc], room[shard])
            if taken:
                plan.append((arc, done[arc], done[arc] + taken, shard, slots[shard], owners[arc]))
                room[shard] -= taken
                slots[shard] += taken
                done[arc] += taken
                waiting[arc] -= taken
    return plan


def assign_shards(docs: DataFrame, shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Put every row into one of ``shards`` shards whose row counts differ by one at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16; a NULL text has none),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, ... within the shard) and ``home_shard``, the
    one a document would have without the bound.  Rows with a NULL or repeated ``doc_id``
    are dealt like any other; an empty table gives no rows; other columns are ignored.  The
    same rows get the same shards however they are split into files.
    """
    spark = docs.sparkSession
    nodes = ring(shards, virtual_nodes)
    owners = [shard for _, shard in nodes]
    found = literal_table(spark, [(sector, arc) for arc, (sector, _) in enumerate(nodes)], ["sector", "arc"])
    ahead = Window.orderBy(F.desc("sector")).rowsBetween(Window.unboundedPreceding, 0)
    arcs = (spark.range(0, SECTORS, 1, 1).withColumnRenamed("id", "sector").join(F.broadcast(found), "sector", "left")
            .select("sector", F.coalesce(F.min("arc").over(ahead), F.lit(0)).alias("arc")))
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"))
    narrow = narrow.withColumn("sector", F.pmod(F.xxhash64(F.col("doc_id").cast("string"), "text_crc32"),
                                                F.lit(SECTORS)))
    placed = stored(narrow.join(F.broadcast(arcs), "sector").drop("sector"), "ring_arcs")
    counts = [0] * len(nodes)
    for r in placed.groupBy("arc").count().collect():  # a row per virtual node
        counts[r["arc"]] = r["count"]
    total = sum(counts)
    capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    intervals = literal_table(spark, plan_overflow(counts, owners, capacity),
                              ["arc", "low", "high", "shard", "first_slot", "home_shard"])
    # By content, so that a document's place doesn't depend on how the rows lie in files.
    order = F.struct(F.xxhash64("doc_id", "text_crc32"), "doc_id", "text_crc32", "size")
    at = with_positions(placed, ["arc"], order, "position")
    by_arc = intervals.groupBy("arc").agg(F.collect_list(F.struct("low", "high", "shard", "first_slot", "home_shard"))
                                          .alias("parts"))
    hit = F.filter("parts", lambda p: (F.col("position") >= p["low"]) & (F.col("position") < p["high"]))[0]
    return (at.join(F.broadcast(by_arc), "arc").withColumn("part", hit)
            .select("doc_id", "size", "text_crc32", F.col("part.shard").cast("int").alias("shard"),
                    (F.col("part.first_slot") + F.col("position") - F.col("part.low")).alias("slot"),
                    F.col("part.home_shard").cast("int").alias("home_shard")))


def shard_documents(spark: SparkSession, src_dir: str) -> DataFrame:
    """Documents in 40 shards of equal row counts, ready to be written slot by slot."""
    placed = assign_shards(spark.read.parquet(f"{src_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "home_shard")
