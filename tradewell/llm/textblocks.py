"""Texts as byte arrays: blocks of Arrow batches, prefix hashes and word splitting.

Functions that run inside Spark tasks read whole texts as UTF-8 bytes straight from the
Arrow buffers and work on numpy arrays, one block of documents at a time, so a task holds
a few megabytes of text however large its partition is.  A NULL text is an empty one.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
#: For steps that hold many arrays as long as the text: just short of a power of two, the size of prefix hash tables.
SMALL_BLOCK_BYTES = (1 << 20) - 2

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into blocks of about ``max_bytes`` of text.

    Yields the rows, their text as one byte array, and the offsets of the rows in it.
    A text longer than ``max_bytes`` forms a block of its own.
    """
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
        raw = texts.buffers()
        offsets = np.frombuffer(raw[1], dtype=np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
        data = np.frombuffer(raw[2], dtype=np.uint8) if raw[2] is not None else np.empty(0, np.uint8)
        first = 0
        while first < n:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), n)
            low, high = offsets[first], offsets[last]
            yield batch.slice(first, last - first), data[low:high], offsets[first:last + 1] - low
            first = last


def columns_of(batches: Iterator[pa.RecordBatch], struct: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Add fields of the column ``struct`` as columns of their own, without a copy.

    A text that a step reads and passes on then travels to Python once.
    """
    for batch in batches:
        rows = batch.column(batch.schema.get_field_index(struct))
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(rows.field, names)], names=[*batch.schema.names, *names])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PrefixHash:
    """64-bit hash of any substring of a byte array in constant time."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data) + 1).bit_length())
        self._up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._up[:len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]``; equal content gives equal hashes."""
        body = (self._sums[end] - self._sums[start]) * self._down[start]
        return mix(body + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def windows(self, width: int) -> np.ndarray:
        """Hash of every ``width``-byte window, by its start."""
        count = len(self._sums) - width
        if count <= 0:
            return np.empty(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:count]) * self._down[:count])


NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = False
#: ASCII letters and all bytes of other characters.
LETTERS = np.array([chr(b).isalpha() or b >= 0x80 for b in range(256)])
#: A-Z to a-z; other bytes stay.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every longest run of bytes that ``inside`` marks; runs stay within a row.

    By default these are the words between ASCII white space.
    """
    if not len(data):
        empty = np.empty(0, np.int64)
        return empty, empty, empty
    word = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], word[:-1]))
    after = np.concatenate((word[1:], [False]))
    start = np.flatnonzero(word & (~before | edge[:-1]))
    end = np.flatnonzero(word & (~after | edge[1:])) + 1
    return start, end, np.searchsorted(offsets, start, side="right") - 1


#: Code points of Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]
OTHER, LETTER, NUMBER, SPACE, SPECIAL = range(5)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    table[WHITE_SPACE] = SPACE
    return table


def _code_points(data: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """Code points of valid UTF-8 whose characters start at ``lead``."""
    first = data[lead]
    points = first.astype(np.uint32)
    for low, high, more, bits in ((0xC0, 0xE0, 1, 0x1F), (0xE0, 0xF0, 2, 0x0F), (0xF0, 0xF8, 3, 0x07)):
        at = np.flatnonzero((first >= low) & (first < high))
        if len(at):
            value = points[at] & bits
            for k in range(1, more + 1):
                value = (value << 6) | (data[lead[at] + k] & 0x3F)
            points[at] = value
    return points


def bpe_words(data: np.ndarray, offsets: np.ndarray, special: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Byte starts of the words that byte-level BPE merges within, and which are ``special``.

    Words are English contraction endings, runs of letters, of numbers or of other signs,
    each with one leading blank, and white space.  White space before a word leaves its last
    character to that word if it is a blank.  ``special`` is a word of its own wherever it
    stands, and the text on either side of it is split by itself.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, bool)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = _code_points(data, lead)
    kind = _classes()[points]
    cut = np.zeros(len(lead) + 1, bool)
    cut[np.searchsorted(lead, offsets)] = True
    if special:
        text, at = data.tobytes(), -1
        while (at := text.find(special, at + 1)) >= 0:
            row = np.searchsorted(offsets, at, side="right")
            if row < len(offsets) and at + len(special) <= offsets[row]:
                first, last = np.searchsorted(lead, (at, at + len(special)))
                kind[first:last] = SPECIAL
                cut[[first, last]] = True
                at += len(special) - 1
    run = cut[:-1].copy()
    run[0] = True
    run[1:] |= kind[1:] != kind[:-1]
    start = run.copy()
    # The last white-space character before a word.
    last = np.flatnonzero((kind[:-1] == SPACE) & run[1:] & ~cut[1:-1])
    start[last] = True
    start[last[points[last] == 0x20] + 1] = False
    # Contraction endings: an apostrophe alone, not joined to a blank, then letters.
    n = len(lead)
    quote = np.flatnonzero((points[:-1] == 0x27) & start[:-1] & run[:-1] & (kind[1:] == LETTER) & ~cut[1:-1])
    if len(quote):
        one = np.isin(points[quote + 1], [ord(c) for c in "stmd"])
        third = np.minimum(quote + 2, n - 1)
        inside = (quote + 2 < n) & ~cut[np.minimum(quote + 2, n)]
        pair = points[quote + 1].astype(np.uint64) << np.uint64(32) | points[third]
        two = ~one & inside & np.isin(pair, np.array([ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")], np.uint64))
        start[quote[one | two] + 1] = False
        for found, width in ((quote[one], 2), (quote[two], 3)):
            after = found + width
            start[after[after < n]] = True
    chosen = np.flatnonzero(start)
    return lead[chosen], kind[chosen] == SPECIAL
