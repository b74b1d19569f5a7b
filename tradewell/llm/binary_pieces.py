"""Documents cut into sequences of power-of-two lengths.

The token count of a document, written in binary, says which lengths its sequences have: one
for each bit set, and as many of the longest as fit.  Sequences of one length form a bucket,
from which batches are drawn that need no padding, and no sequence ever holds two documents.
A document is cut without a look at any other, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradewell.llm.bpe import spread_ids
from tradewell.llm.textblocks import LOWER, NOT_SPACE, PrefixHash, blocks, find_words

LONGEST = 2048
END_ID = 1
KNOWN_WORDS = 500_000
ROW_BITS = 58  # 33 for rows of a partition, 25 for partitions

_LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
_SIGN = NOT_SPACE & ~_LETTER & (np.arange(256) < 0x80)


def read_word_definition(path: str | None = None) -> str:
    """The tokenizer's JSON text; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer, once per Python process.

    It must drop white space, ignore case and end tokens where letters end, so that words can be
    encoded apart.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    whole, apart = (tokenizer.encode(t, add_special_tokens=False).ids for t in (" Some\tword's 2end.\n", "some word 's 2end ."))
    if whole != apart:
        raise ValueError("a tokenizer of separate words in lower case is expected")
    return tokenizer


def find_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word, cut where letters a-z or A-Z are followed by another ASCII sign."""
    start, end, row = find_words(data, offsets)
    cut = np.flatnonzero(_LETTER[data[:-1]] & _SIGN[data[1:]]) + 1
    starts, ends = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    starts[start] = starts[cut] = ends[end] = ends[cut] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return start, end, np.searchsorted(offsets, start, side="right") - 1


def encode_words(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, the ids of all their texts, and the rows' offsets in the ids; each distinct word is encoded once."""
    tokenizer, known = word_tokenizer(definition), {}
    special = [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]
    for rows, data, offsets in blocks(batches):
        lower = LOWER[data]
        raw = lower.tobytes()
        if any(s in raw for s in special):  # these tokens' own strings are tokens, in this case only
            raw, (start, end, row) = data.tobytes(), find_words(data, offsets)
        else:
            data, (start, end, row) = lower, find_pieces(data, offsets)
        _, first, index = np.unique(PrefixHash(data).of(start, end), return_index=True, return_inverse=True)
        words = [raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = [w for w in words if w not in known]
        for word, found in zip(new, tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            known[word] = np.array(found.ids, np.uint32)
        yield rows, *spread_ids([known[w] for w in words], index, row, rows.num_rows)


def binary_lengths(total: int, longest: int) -> list[int]:
    """Lengths of a document's sequences, longest first; they add up to ``total``."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def cut_binary(docs: DataFrame, definition: str, longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut it into sequences.

    ``longest`` is a power of two.  Returns a row per sequence: ``doc_id``, ``doc_tokens`` (of
    the document, with its end), ``start`` (tokens before it), ``length``, ``ids`` (little-endian
    32-bit integers) and ``sequence_id``; ids of longer sequences are greater, so a bucket is
    one range of them.  A NULL or empty text, or one of white space, is its end token alone.
    Rows with NULL or repeated ids are cut like any other; an empty table gives no rows; other
    columns are ignored.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must have a power-of-two length")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for rows, ids, offsets in encode_words(batches, definition):
            raw = ids.astype("<u4").tobytes()
            owner, tokens, start, length, pieces = [], [], [], [], []
            for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                document, low = raw[4 * a:4 * b] + end, 0
                for size in binary_lengths(b - a + 1, longest):
                    owner.append(row)
                    tokens.append(b - a + 1)
                    start.append(low)
                    length.append(size)
                    pieces.append(document[4 * low:4 * (low + size)])
                    low += size
            yield pa.record_batch({
                "doc_id": rows.column("doc_id").take(pa.array(owner, pa.int64())), "doc_tokens": pa.array(tokens, pa.int64()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids": pa.array(pieces, pa.binary())})

    pieces = docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, doc_tokens long, start long, length long, ids binary")
    bucket = F.length(F.bin("length")).cast("long")
    return pieces.withColumn("sequence_id", F.shiftleft(bucket, ROW_BITS) + F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to ``path`` in one folder per length (``length=2048`` and so on)."""
    sequences.write.partitionBy("length").parquet(path)


def binary_sequences(spark: SparkSession, src_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as sequences of at most 2048 tokens that need no padding."""
    cut = cut_binary(spark.read.parquet(f"{src_dir}/documents.parquet"), read_word_definition(tokenizer))
    return cut.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                      F.lit(0).cast("long").alias("offset"))
