"""Byte-level BPE encoding and decoding through a table of distinct words.

BPE merges never cross the words that a text is split into, so each distinct word is
encoded once.  Documents are dealt into lots; every lot sends its distinct words, in the order
of their hashes, to the buckets of one word table.  A bucket encodes each of its words once and
answers every lot with the ids in the same order, so ids find their words by position alone.  Decoding joins each id
with its piece of text; the pieces are as many as the vocabulary.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from tradewell.llm.textblocks import PrefixHash, blocks, bpe_words

#: The split is done before this pattern is needed; words reach the encoder one at a time.
_WHOLE = r"[\s\S]+"
LOT_BYTES = 8 << 20
BUCKETS_PER_PARTITION = 4
#: What ``encode_blocks`` holds at once: bytes of text (just short of a power of two, the size of prefix hash tables) and encoded words.
ENCODED_BYTES = (1 << 20) - 2
KNOWN_WORDS = 200_000


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Ids and pieces of a byte-level BPE tokenizer in the ``tokenizers`` JSON format."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, letters = spec["model"], _byte_letters()
        kinds = [(spec.get(k) or {}).get("type") for k in ("normalizer", "pre_tokenizer", "decoder")]
        pre = spec["pre_tokenizer"] or {}
        if kinds != [None, "ByteLevel", "ByteLevel"] or pre.get("add_prefix_space") or not pre.get("use_regex", True):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if len(specials) != 1:
            raise ValueError("a tokenizer with exactly one special token is expected")
        (self.special, self.special_id), = specials.items()
        self.ranks = {bytes(letters[c] for c in piece): i for piece, i in model["vocab"].items() if piece not in specials}
        merged = [self.ranks[bytes(letters[c] for c in "".join(m if isinstance(m, list) else m.split(" ", 1)))]
                  for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the merges must stand in the order of their ids")
        self.pieces = {i: p for p, i in self.ranks.items()} | {self.special_id: self.special.encode()}
        self._encoder = tiktoken.Encoding(hashlib.sha256(definition.encode()).hexdigest(), pat_str=_WHOLE,
                                          mergeable_ranks=self.ranks, special_tokens={})

    def encode_word(self, word: bytes) -> list[int]:
        found = self.ranks.get(word)
        return [found] if found is not None else self._encoder._encode_single_piece(word)


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    """The parsed tokenizer, once per Python process."""
    return Vocabulary(definition)


def read_definition(path: str | None = None) -> str:
    """The tokenizer's JSON text, which travels to the tasks with their code (a few megabytes)."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8")


def _ids_of(vocab: Vocabulary, word: bytes) -> np.ndarray:
    return np.array([vocab.special_id] if word == vocab.special.encode() else vocab.encode_word(word), "<u4")


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per row from all rows' bytes and their offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _distinct(data: np.ndarray, offsets: np.ndarray, special: bytes):
    """Distinct words of a block, by hash: hashes, starts and ends; index of every word's distinct word; row of every word."""
    start, _ = bpe_words(data, offsets, special)
    end = np.append(start[1:], len(data))
    hashes, first, index = np.unique(PrefixHash(data).of(start, end), return_index=True, return_inverse=True)
    row = np.searchsorted(offsets, start, side="right") - 1
    return hashes, start[first], end[first], index.astype(np.int32), row.astype(np.int32)


def _words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    raw = data.tobytes()
    return [raw[a:b] for a, b in zip(start.tolist(), end.tolist())]


def spread_ids(ids: list[np.ndarray], index: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Put the ids of distinct words at every position; returns all ids and the rows' offsets."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.concatenate(ids).astype(np.uint32) if ids else np.empty(0, np.uint32)
    return _spread_flat(flat, sizes, index, row, rows)


def _spread_flat(flat: np.ndarray, sizes: np.ndarray, index: np.ndarray, row: np.ndarray, rows: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """The same from the ids of all distinct words in a row and how many each has."""
    begin = np.cumsum(sizes) - sizes
    count = sizes[index]
    total = np.cumsum(count)
    where = np.arange(total[-1] if len(total) else 0) - np.repeat(total - count - begin[index], count)
    offsets = np.zeros(rows + 1, np.int64)
    np.cumsum(np.bincount(row, weights=count, minlength=rows).astype(np.int64), out=offsets[1:])
    return flat[where], offsets


def encode_blocks(batches: Iterator[pa.RecordBatch], vocab: Vocabulary, column: str = "text"
                  ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Encode texts inside a task: rows, the ids of all of them, and the rows' offsets in the ids.

    Each distinct word of a block is encoded once; for jobs that need ids on the way to
    something smaller and so can do without the shared word table.
    """
    special = vocab.special.encode()
    known: dict[bytes, bytes] = {}
    for rows, data, offsets in blocks(batches, column, ENCODED_BYTES):
        _, start, end, index, row = _distinct(data, offsets, special)
        ids = []
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in _words(data, start, end):
            found = known.get(word)
            if found is None:
                found = known[word] = _ids_of(vocab, word).tobytes()
            ids.append(found)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        yield rows, *_spread_flat(np.frombuffer(b"".join(ids), "<u4"), sizes, index, row, rows.num_rows)


def _pack(parts: list[bytes]) -> bytes:
    """Byte strings in few bytes: their lengths, then their contents, compressed."""
    return zstandard.compress(np.fromiter(map(len, parts), "<u4", len(parts)).tobytes() + b"".join(parts))


def _unpack(packed: bytes, count: int) -> tuple[np.ndarray, bytes]:
    """Lengths and contents of ``count`` byte strings."""
    raw = zstandard.decompress(packed)
    return np.frombuffer(raw, "<u4", count).astype(np.int64), raw[4 * count:]


def _lots(batches: Iterator[pa.RecordBatch], lot_bytes: int) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Group a task's rows into lots of about ``lot_bytes`` of text, with a key for place and content."""
    part = TaskContext.get().partitionId() << 32
    held, size, number = [], 0, 0
    content = xxhash.xxh3_64(seed=part)

    def lot() -> tuple[int, list[pa.RecordBatch]]:
        return int(np.uint64(content.intdigest()).view(np.int64)), held

    for rows, data, offsets in blocks(batches):
        held.append(rows)
        size += len(data)
        content.update(offsets.tobytes())
        content.update(np.ascontiguousarray(data))
        if size >= lot_bytes:
            yield lot()
            held, size, number = [], 0, number + 1
            content = xxhash.xxh3_64(seed=part + number)
    if held:
        yield lot()


def _bucket_order(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of a lot's distinct words, given by sorted hashes, by bucket; and the bucket of each."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    return np.argsort(bucket, kind="stable"), bucket


def encode(docs: DataFrame, definition: str, lot_bytes: int = LOT_BYTES, buckets: int | None = None) -> DataFrame:
    """Encode every whole text; returns ``doc_id`` and ``ids`` (little-endian 32-bit integers).

    ``definition`` is the tokenizer's JSON.  A NULL or empty text has no ids.  The special
    token's own string is that token, as in the tokenizer itself.  Rows with NULL or repeated
    ids are encoded like any other; an empty table gives no rows; other columns are ignored.
    Words are told apart by 64-bit hashes.

    Lots follow the splits of the input, so the texts are shuffled once, compressed.  Should a
    second reading split the input otherwise, a lot finds no answers and encodes its own words.
    A task holds the words of one bucket; there are a few buckets per shuffle partition by default.
    """
    rows = docs.select("doc_id", "text")
    special = vocabulary(definition).special.encode()
    sent_ids = np.dtype("<u2" if max(vocabulary(definition).pieces) < 1 << 16 else "<u4")
    buckets = buckets or BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lot, held in _lots(batches, lot_bytes):
            found: dict[int, bytes] = {}
            for _, data, offsets in blocks(iter(held)):
                hashes, start, end, _, _ = _distinct(data, offsets, special)
                found.update(zip(hashes.tolist(), _words(data, start, end)))
            hashes = np.sort(np.fromiter(found, np.uint64, len(found)))
            order, bucket = _bucket_order(hashes, buckets)
            called, first = np.unique(bucket[order], return_index=True)
            words = [found[h] for h in hashes[order].tolist()]
            sent = [words[a:b] for a, b in zip(first.tolist(), [*first[1:].tolist(), len(words)])]
            yield pa.record_batch({"bucket": called, "lot": np.full(len(called), lot, np.int64),
                                   "count": np.fromiter(map(len, sent), np.int64, len(sent)),
                                   "words": pa.array([_pack(w) for w in sent], pa.binary())})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Questions come bucket by bucket; each word of a bucket is encoded when it first appears."""
        vocab, at, known = vocabulary(definition), None, {}
        for batch in batches:
            answers = []
            for bucket, count, packed in zip(*(batch.column(c).to_pylist() for c in ("bucket", "count", "words"))):
                if bucket != at:
                    at, known = bucket, {}
                sizes, raw = _unpack(packed, count)
                ends, ids, low = np.cumsum(sizes).tolist(), [], 0
                for high in ends:
                    word, low = raw[low:high], high
                    found = known.get(word)
                    if found is None:
                        found = known[word] = _ids_of(vocab, word).astype(sent_ids).tobytes()
                    ids.append(found)
                answers.append(_pack(ids))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("lot", "bucket", "count")), pa.array(answers, pa.binary())],
                                             names=["lot", "bucket", "count", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lot, held in _lots(batches, lot_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                for part in held:
                    stream.write_batch(part)
            yield pa.record_batch({"lot": [lot], "texts": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    def place(packed: pa.Table, answers: pa.Table) -> pa.Table:
        out = [pa.record_batch({"doc_id": pa.array([], id_type), "ids": pa.array([], pa.binary())})]
        answers = answers.sort_by("bucket")
        parts = [_unpack(i, n) for i, n in zip(answers.column("ids").to_pylist(), answers.column("count").to_pylist())]
        for texts in packed.column("texts").to_pylist():
            split = []
            for batch, data, offsets in blocks(iter(pa.ipc.open_stream(texts))):
                found, _, _, index, row = _distinct(data, offsets, special)
                split.append((batch.column("doc_id"), found, index, row))
            hashes = np.sort(np.concatenate([s[1] for s in split]))
            hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]]
            order, _ = _bucket_order(hashes, buckets)
            if sum(len(sizes) for sizes, _ in parts) == len(hashes):
                sizes = np.concatenate([np.empty(0, np.int64), *(sizes for sizes, _ in parts)]) // sent_ids.itemsize
                flat = np.frombuffer(b"".join(raw for _, raw in parts), sent_ids)
            else:  # this lot wasn't asked for
                own = {}
                for _, data, offsets in blocks(iter(pa.ipc.open_stream(texts))):
                    found, start, end, _, _ = _distinct(data, offsets, special)
                    own.update(zip(found.tolist(), _words(data, start, end)))
                ids = [_ids_of(vocabulary(definition), own[h]) for h in hashes[order].tolist()]
                sizes, flat = np.fromiter(map(len, ids), np.int64, len(ids)), np.concatenate(ids)
            position = np.empty(len(order), np.int64)
            position[order] = np.arange(len(order))
            for doc_id, found, index, row in split:
                here = position[np.searchsorted(hashes, found)]
                ids, at = _spread_flat(flat, sizes, here[index], row, len(doc_id))
                out.append(pa.record_batch({"doc_id": doc_id, "ids": _binary(ids.astype("<u4"), at * 4)}))
        return pa.Table.from_batches(out)

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    answers = (rows.mapInArrow(ask, "bucket long, lot long, count long, words binary")
               .repartition("bucket").sortWithinPartitions("bucket")
               .mapInArrow(answer, "lot long, bucket long, count long, ids binary"))
    packed = rows.mapInArrow(pack, "lot long, texts binary")
    spark_type = docs.schema["doc_id"].dataType.simpleString()
    return packed.groupBy("lot").cogroup(answers.groupBy("lot")).applyInArrow(place, f"doc_id {spark_type}, ids binary")


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for, special token included.

    Ids are joined with the vocabulary's pieces.  No ids give an empty text, and bytes that
    are not UTF-8 (ids cut within a character) give replacement characters.
    """
    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(definition)
        pieces = [np.frombuffer(vocab.pieces.get(i, b""), np.uint8) for i in range(max(vocab.pieces) + 1)]
        flat, sizes = np.concatenate(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))
        begin = np.cumsum(sizes) - sizes
        for rows, data, offsets in blocks(batches, "ids"):
            ids = data.view("<u4") if data.flags.aligned else np.frombuffer(data.tobytes(), "<u4")
            count = sizes[ids]
            end = np.concatenate(([0], np.cumsum(count)))
            where = np.arange(end[-1]) - np.repeat(end[:-1] - begin[ids], count)
            text = flat[where].tobytes()
            at = end[offsets // 4].tolist()
            decoded = pa.array([text[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([*rows.columns, decoded], names=[*rows.schema.names, "decoded"])

    return encoded.mapInArrow(join_pieces, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


def encode_and_decode(spark: SparkSession, src_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document.

    ``tokenizer`` is the path of the tokenizer's JSON, ``byte_bpe_50k.json`` in the folder
    that the environment names in TOKENIZER_DIR by default.
    """
    definition = read_definition(tokenizer)
    both = decode(encode(spark.read.parquet(f"{src_dir}/documents.parquet"), definition), definition)
    return both.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
