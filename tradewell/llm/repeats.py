"""Repeated passages by the common-prefix intervals of a suffix array.

Every ``min_bytes`` long string picks one short string within it, its anchor, by hash, so
equal strings have equal anchors at equal distances.  The strings of a text that share an
anchor form a stretch, and only stretches with the same anchor can hold the same string.
That deals the suffixes of a whole corpus into small independent groups.

A group's suffixes are sorted with their common-prefix lengths.  A stack scan over these
finds the intervals of suffixes that share a prefix; one whose members are preceded by
different bytes can't be extended to the left and is a maximal repeat.  Every occurrence is
reported with the longest such repeat that it begins.  Equal stretches are counted first and
enter the suffix array once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.llm.tables import row_key, stored
from tradewell.llm.textblocks import SMALL_BLOCK_BYTES, PrefixHash, blocks, columns_of, mix

MIN_BYTES = 400
ANCHOR_BYTES = 48
SPAN = 1 << 22  # bytes of one text searched for anchors at a time
GROUP_TEXTS = 2000
POSITION_BITS = np.uint64(24)

OCCURRENCE = "content long, repeat long, at int, length int"


def find_stretches(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Start, number of strings, distance to the anchor, anchor hash and content hash of each stretch."""
    width = min(ANCHOR_BYTES, min_bytes)
    reach = min_bytes - width + 1  # anchors that a string can choose from
    found = []
    for base in range(0, max(len(data) - min_bytes + 1, 0), SPAN):
        part = data[base:base + SPAN + min_bytes - 1]
        prefix = PrefixHash(part)
        anchor = prefix.windows(width)
        least = (anchor >> POSITION_BITS << POSITION_BITS) | np.arange(len(anchor), dtype=np.uint64)
        step = 1
        while 2 * step <= reach:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        count = len(part) - min_bytes + 1
        least = np.minimum(least[:count], least[reach - step:reach - step + count])
        chosen = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        start = np.arange(base, base + count)
        whole = start + min_bytes <= offsets[np.searchsorted(offsets, start, side="right")]
        first = np.ones(count, bool)
        first[1:] = (chosen[1:] != chosen[:-1]) | ~whole[:-1]
        first[np.clip(offsets[(offsets >= base) & (offsets < base + count)] - base, 0, count - 1)] = True
        first &= whole
        begin = np.flatnonzero(first)
        if not len(begin):
            continue
        stop = np.flatnonzero(np.append(first[1:] | ~whole[1:], True) & whole) + 1
        lead = chosen[begin] - begin
        content = mix(prefix.of(begin, stop + min_bytes - 1) + lead.astype(np.uint64))
        found.append((begin + base, stop - begin, lead, anchor[chosen[begin]], content))
    if not found:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    return tuple(map(np.concatenate, zip(*found)))


def stretches(docs: DataFrame, min_bytes: int) -> DataFrame:
    """All different stretches of each text, by ``row_key``, with the first bytes of their occurrences in it.

    A text that says one thing over and over has very many equal stretches; they stay one row.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, max_bytes=SMALL_BLOCK_BYTES):
            start, strings, _, anchor, content = find_stretches(data, offsets, min_bytes)
            row = np.searchsorted(offsets, start, side="right") - 1
            order = np.lexsort((start, content, row))
            start, strings, anchor, content, row = (x[order] for x in (start, strings, anchor, content, row))
            new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (content != np.roll(content, 1)))
            bounds = pa.array(np.append(new, len(row)).astype(np.int32))
            yield pa.record_batch({
                "row_key": rows.column("row_key").take(pa.array(row[new])),
                "firsts": pa.ListArray.from_arrays(bounds, pa.array(start - offsets[row])),
                "size": (strings[new] + min_bytes - 1).astype(np.int32), "anchor": anchor[new].view(np.int64),
                "content": content[new].view(np.int64)})

    return docs.select(row_key(), "text").mapInArrow(
        scan, "row_key long, firsts array<long>, size int, anchor long, content long")


def maximal_repeats(texts: list[bytes], min_bytes: int) -> list[tuple[int, int, int, int]]:
    """Occurrences of the maximal repeats of at least ``min_bytes`` among different texts.

    Returns (text, start, length, repeat number).  Each start is reported once, with the
    longest maximal repeat that begins there.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    prefix = PrefixHash(data)
    start = np.arange(max(len(data) - min_bytes + 1, 0))
    owner = np.searchsorted(ends, start, side="right")
    inside = start + min_bytes <= ends[np.minimum(owner, len(texts) - 1)]
    start, owner = start[inside], owner[inside]
    if not len(start):
        return []
    key = prefix.windows(min_bytes)[start]
    order = np.argsort(key, kind="stable")  # suffixes with the same first bytes are neighbours
    start, owner, key = start[order], owner[order], key[order]
    edge = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
    # The byte before each suffix; the first suffix of a text has one of its own.
    begins = start == (ends - np.fromiter(map(len, texts), np.int64, len(texts)))[owner]
    before = np.where(begins, 256 + owner, data[start - 1])
    differs = np.maximum.reduceat(before, edge[:-1]) != np.minimum.reduceat(before, edge[:-1])
    raw, out, number = data.tobytes(), [], 0
    for a, b in zip(edge[:-1][differs].tolist(), edge[1:][differs].tolist()):
        members = sorted(range(a, b), key=lambda k: raw[start[k] + min_bytes:ends[owner[k]]])
        at, stop, left = start[members], ends[owner[members]], before[members].tolist()
        common = _common_prefix(prefix, at[:-1], at[1:], np.minimum(stop[:-1] - at[:-1], stop[1:] - at[1:]), min_bytes)
        for length, suffixes in _intervals(common.tolist(), left):
            out += [(int(owner[members[k]]), int(at[k] - (ends[owner[members[k]]] - len(texts[owner[members[k]]]))), length, number)
                    for k in suffixes]
            number += 1
    return out


def _common_prefix(prefix: PrefixHash, a: np.ndarray, b: np.ndarray, most: np.ndarray, least: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, known to be ``least`` at least."""
    low, high = np.full(len(a), least), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = prefix.of(a, a + middle) == prefix.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _intervals(common: list[int], left: list[int]) -> Iterator[tuple[int, list[int]]]:
    """Common-prefix intervals whose members differ in the byte before them, innermost first.

    ``common`` holds the common-prefix lengths of neighbours.  Yields the length and the
    suffixes that no inner interval has reported.
    """
    stack: list[list] = []  # length, bytes before, suffixes not reported yet
    for k, byte in enumerate(left):
        here = common[k] if k < len(common) else 0
        held: tuple[set, list] = ({byte}, [k])
        while stack and stack[-1][0] > here:
            length, seen, waiting = stack.pop()
            seen, waiting = seen | held[0], waiting + held[1]
            if len(seen) > 1:
                if waiting:
                    yield length, waiting
                waiting = []
            held = (seen, waiting)
        if not here:
            continue
        if stack and stack[-1][0] == here:
            stack[-1][1] |= held[0]
            stack[-1][2] += held[1]
        else:
            stack.append([here, set(held[0]), held[1]])


def _repeats_of_groups(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Suffix arrays over groups of different stretches with one anchor, a block of groups at a time."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeats() -> pa.RecordBatch:
            found = maximal_repeats(group, min_bytes) if len(group) > 1 else []
            text, at, length, number = np.array(found, np.int64).reshape(-1, 4).T
            own = np.array(contents, np.int64)
            return pa.record_batch({"content": own[text], "repeat": mix(number.astype(np.uint64) ^ own[:1].view(np.uint64)).view(np.int64)
                                    if len(text) else pa.array([], pa.int64()),
                                    "at": at.astype(np.int32), "length": length.astype(np.int32)})

        anchor, group, contents, size = None, [], [], 0
        for batch in batches:
            for here, content, text in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "text"))):
                if here != anchor and size > 1 << 20:
                    yield repeats()
                    group, contents, size = [], [], 0
                anchor, size = here, size + len(text)
                group.append(text)
                contents.append(content)
        if contents:
            yield repeats()

    return texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, OCCURRENCE)


def _repeats_of_large_groups(texts: DataFrame, min_bytes: int) -> DataFrame:
    """The same for groups too large for one task: intervals of exactly ``min_bytes``, found by counting."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, text in zip(batch.column("content").to_pylist(), batch.column("text").to_pylist()):
                key = PrefixHash(np.frombuffer(text, np.uint8)).windows(min_bytes)
                yield pa.record_batch({"content": np.full(len(key), content), "at": np.arange(len(key), dtype=np.int32),
                                       "repeat": key.view(np.int64)})

    each = texts.mapInArrow(strings, "content long, at int, repeat long")
    twice = each.groupBy("repeat").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    return each.join(twice, "repeat").select("content", "repeat", "at", F.lit(min_bytes).alias("length"))


def _search(docs: DataFrame, min_bytes: int, group_texts: int) -> tuple[DataFrame, DataFrame]:
    """Stretches whose anchor occurs again, and the repeats within each different stretch."""
    all_stretches = stored(stretches(docs, min_bytes), "stretches")
    # Stored, so that the join with it is one whose large partitions Spark can split.
    anchors = stored(all_stretches.groupBy("anchor").agg(F.sum(F.size("firsts")).alias("n"), F.min("content").alias("low"),
                                                         F.max("content").alias("high")).where("n > 1")
                     .select("anchor", (F.col("low") < F.col("high")).alias("mixed")), "shared_anchors")
    shared = stored(all_stretches.join(anchors, "anchor"), "shared_stretches")
    contents = stored(shared.groupBy("anchor", "content", "mixed").agg(
        F.sum(F.size("firsts")).alias("times"),
        F.min(F.struct("row_key", F.get("firsts", F.lit(0)).alias("first"), "size")).alias("place")), "stretch_contents")
    whole = contents.where("times > 1").select("content", F.col("content").alias("repeat"), F.lit(0).alias("at"),
                                                F.col("place.size").alias("length"))
    large = contents.where("mixed").groupBy("anchor").agg((F.count(F.lit(1)) > group_texts).alias("large"))
    places = (contents.where("mixed").join(large, "anchor").select("anchor", "content", "large", "place.*")
              .groupBy("row_key").agg(F.collect_list(F.struct("anchor", "content", "large", "first", "size")).alias("parts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            raw, parts = data.tobytes(), rows.column("parts").to_pylist()
            chosen = [(p, raw[o + p["first"]:o + p["first"] + p["size"]]) for o, ps in zip(offsets.tolist(), parts) for p in ps]
            yield pa.record_batch({
                "anchor": pa.array([p["anchor"] for p, _ in chosen], pa.int64()),
                "content": pa.array([p["content"] for p, _ in chosen], pa.int64()),
                "large": pa.array([p["large"] for p, _ in chosen], pa.bool_()), "text": pa.array([t for _, t in chosen], pa.binary())})

    texts = docs.select(row_key(), "text").join(places, "row_key").select("text", "parts").mapInArrow(
        cut, "anchor long, content long, large boolean, text binary")
    texts = stored(texts.dropDuplicates(["content"]), "stretch_texts")
    found = (whole.union(_repeats_of_groups(texts.where("not large"), min_bytes))
             .union(_repeats_of_large_groups(texts.where("large"), min_bytes)))
    return shared, found


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES, group_texts: int = GROUP_TEXTS) -> DataFrame:
    """Every occurrence of every repeated passage of at least ``min_bytes`` UTF-8 bytes.

    Returns ``row_key`` (a hash of id and text), ``start``, ``length`` and ``repeat``;
    occurrences of one passage have the same ``repeat``.  A longer passage is reported as
    overlapping ones, one for each anchor in it; together they cover just the bytes that lie
    in a string of ``min_bytes`` that begins anywhere else too.
    """
    shared, found = _search(docs, min_bytes, group_texts)
    by_content = found.groupBy("content").agg(F.collect_list(F.struct("repeat", "at", "length")).alias("found"))
    each = shared.join(by_content, "content").select("row_key", F.explode("firsts").alias("first"), "found")
    return each.select("row_key", "first", F.explode("found").alias("f")).select(
        "row_key", (F.col("first") + F.col("f.at")).alias("start"), F.col("f.length").cast("long").alias("length"), "f.repeat")


def merge_runs(runs: Column) -> Column:
    """Sorted runs of ``at`` and ``end`` with those that meet or overlap made one."""
    def add(done: Column, run: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["at"].alias("at"), F.greatest(last["end"], run["end"]).alias("end"))
        return F.when(last["end"] >= run["at"], F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))
                      ).otherwise(F.concat(done, F.array(run)))

    return F.aggregate(runs, F.array().cast("array<struct<at: int, end: int>>"), add)


def repeated_runs(docs: DataFrame, min_bytes: int = MIN_BYTES, group_texts: int = GROUP_TEXTS) -> DataFrame:
    """``row_key`` and ``spans``, the parts of each text that repeated passages cover.

    The passages of a stretch are merged once, before its occurrences are looked up, so a
    passage that very many texts share adds one run to each of them.
    """
    shared, found = _search(docs, min_bytes, group_texts)
    run = F.struct("at", (F.col("at") + F.col("length")).alias("end"))
    covered = found.groupBy("content").agg(merge_runs(F.sort_array(F.collect_set(run))).alias("runs"))
    moved = F.transform("firsts", lambda first: F.transform(
        "runs", lambda r: F.struct((first + r["at"]).alias("start"), (first + r["end"]).alias("end"))))
    return (shared.join(covered, "content").select("row_key", F.flatten(moved).alias("spans"))
            .groupBy("row_key").agg(F.flatten(F.collect_set("spans")).alias("spans")))


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, group_texts: int = GROUP_TEXTS,
                   characters: bool = False, payload: bool = False) -> DataFrame:
    """Cut from every text the bytes of passages of ``min_bytes`` that begin anywhere else too.

    Passages are judged on the input: all their occurrences go, in whichever text.  Returns
    one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the cut runs as ``start`` and
    ``end``) and ``kept_bytes``; with ``payload`` the input's columns in a struct ``doc``.  With
    ``characters`` a character that a cut divides goes as a whole, so what is kept is UTF-8.
    A NULL text counts as empty, and texts shorter than ``min_bytes`` stay.  Rows with NULL ids
    are treated like any other; a row repeated as a whole repeats all its passages.  An empty
    table gives no rows; other columns are ignored.
    """
    spans = repeated_runs(docs, min_bytes, group_texts)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    extra, own = (["doc"], [F.struct("*").alias("doc")]) if payload else ([], ["doc_id", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        if payload:
            batches = columns_of(batches, "doc", ["doc_id", "text"])
        for rows, data, offsets in blocks(batches):
            raw, removed, kept = data.tobytes(), [], []
            for a, b, found in zip(offsets[:-1].tolist(), offsets[1:].tolist(), rows.column("spans").to_pylist()):
                runs: list[dict] = []
                for start, end in sorted((s["start"], s["end"]) for s in found or []):
                    while characters and raw[a + start] & 0xC0 == 0x80:
                        start -= 1
                    while characters and a + end < b and raw[a + end] & 0xC0 == 0x80:
                        end += 1
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], end)
                    else:
                        runs.append({"start": start, "end": end})
                edges = [0, *(x for r in runs for x in (r["start"], r["end"])), b - a]
                removed.append(runs)
                kept.append(b"".join(raw[a + x:a + y] for x, y in zip(edges[::2], edges[1::2])))
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_bytes": np.diff(offsets), "removed": pa.array(removed, run),
                                   "kept_bytes": pa.array(kept, pa.binary())} | {c: rows.column(c) for c in extra})

    schema = f"doc_id {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"
    return (docs.select(row_key(), *own).join(spans, "row_key", "left").drop("row_key")
            .mapInArrow(cut, schema + (f", doc {docs.schema.simpleString()}" if payload else "")))


def documents_without_repeats(spark: SparkSession, src_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of what doesn't."""
    return remove_repeats(spark.read.parquet(f"{src_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (F.size("removed") > 0).alias("is_cut"))
