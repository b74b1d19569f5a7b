"""Best-fit packing of token sequences, planned on the histogram of lengths.

Pieces are at most as long as a sequence, so however many documents there are, a table with
one row per length says all that a packing needs.  Best-fit decreasing runs on these counts,
filling many equal sequences in one step, and yields a plan: the pieces of one length, taken
in order, go to given runs of sequences at given offsets.  Documents then find their place
by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.llm.bpe import encode_blocks, read_definition, vocabulary
from tradewell.llm.tables import stored, with_positions

CAPACITY = 1024
END_ID = 2


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over length counts.

    Returns (length, first rank, end rank, first sequence, offset): the pieces of a length
    from the first rank on stand one in each sequence from the first sequence on.
    """
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room: runs of (first sequence, count)
    plan, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            room = next((r for r in range(length, capacity + 1) if open_runs[r]), None)
            if room is None:
                each = capacity // length  # new sequences take as many pieces of this length as fit
                count = max(1, left // each)
                for k in range(min(each, left)):
                    plan.append((length, rank, rank + count, sequences, k * length))
                    rank, left = rank + count, left - count
                    filled = (k + 1) * length
                open_runs[capacity - filled].append((sequences, count))
                sequences += count
                continue
            first, count = open_runs[room].pop()
            taken = min(count, left)
            plan.append((length, rank, rank + taken, first, capacity - room))
            open_runs[room - length].append((first, taken))
            if taken < count:
                open_runs[room].append((first + taken, count - taken))
            rank, left = rank + taken, left - taken
    return plan


def cut_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those longer than a sequence.

    Of a longer document only the first piece is shorter than ``capacity``.  Returns
    ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of the little-endian ids.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for rows, ids, offsets in encode_blocks(batches, vocabulary(definition)):
            raw, owner, piece, start, length, crc = ids.astype("<u4").tobytes(), [], [], [], [], []
            for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                document, total = raw[4 * a:4 * b] + end, b - a + 1
                low, high, number = 0, total % capacity or capacity, 0
                while low < total:
                    owner.append(row)
                    piece.append(number)
                    start.append(low)
                    length.append(high - low)
                    crc.append(zlib.crc32(document[4 * low:4 * high]))
                    low, high, number = high, high + capacity, number + 1
            yield pa.record_batch({
                "doc_id": rows.column("doc_id").take(pa.array(owner, pa.int64())), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack whole documents into few sequences of at most ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset`` to the pieces of ``cut_documents``.  A NULL or empty
    text is its end token alone.  Rows with NULL or repeated ids are packed like any other;
    an empty table gives no rows; other columns are ignored.
    """
    pieces = stored(cut_documents(docs, definition, capacity, end_id)
                    .withColumn("row", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row per length
    plan = np.array(sorted(plan_packing(counts, capacity)), np.int64).reshape(-1, 5)
    ranked = with_positions(pieces, ["length"], F.col("row"), "rank").drop("row")
    base = np.int64(1) << np.int64(50)  # lengths and ranks as one ordered number
    keys = plan[:, 0] * base + plan[:, 1]

    def take_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = plan[np.searchsorted(keys, length * base + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(slot[:, 3] + rank - slot[:, 1]), pa.array(slot[:, 4])],
                names=[*kept, "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(take_slots, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, "
                                         "sequence_id long, offset long")


def pack_documents(spark: SparkSession, src_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens, ready for training."""
    return pack(spark.read.parquet(f"{src_dir}/documents.parquet"), read_definition(tokenizer))
