"""Jaccard similarity join of word n-gram sets with signature trees.

Two sets as similar as asked for differ in few n-grams.  If n-grams are dealt into parts at
random, the sets agree in a whole part: surely if there are more parts than differences, and
for larger sets all but surely (a chance in 10^13 to miss a pair, as with hashes that collide)
with far fewer and larger parts.  So sets that share no part needn't meet.
Sets that do and whose sizes and token bitmaps allow them to be similar form a block, directly
or through others.  Within a block they are leaves of
a signature tree: each node holds the combined token bitmaps and the range of sizes of the
sets below it, and a dual traversal skips pairs of nodes whose largest possible overlap is
too small, or whose sets are connected already.  What remains is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewell.llm.graph import connected_components
from tradewell.llm.tables import mark_possible, row_key, stored
from tradewell.llm.textblocks import LOWER, SMALL_BLOCK_BYTES, PrefixHash, blocks, find_words, mix

PERCENT = 80
WORDS = 5
BLOCK_SETS = 4096
PIVOTS = 64
LEAF_SETS = 16
SIGNATURE_WORDS = 16  # 64-bit words of a bitmap
SIZE_STEP = 1.5
SEEN_SETS = 200_000
SMALL_GROUP = 16
LARGEST_GROUP = 32_768  # sets of one part that are compared by bitmaps
AGREEING_PARTS = 30  # expected for similar sets; the chance of none is below exp(-30)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of all rows, sorted within each row, and the rows' offsets.

    Words are split at ASCII white space and compared with A-Z in lower case.  A row with
    fewer words than ``words`` has its whole sequence as its one n-gram; without words, none.
    """
    rows = len(offsets) - 1
    start, end, row = find_words(data, offsets)
    word = PrefixHash(LOWER[data]).of(start, end)
    count = np.bincount(row, minlength=rows)
    first = np.cumsum(count) - count
    size = np.minimum(count, words)[row]
    left = count[row] - (np.arange(len(word)) - first[row])
    begin = np.flatnonzero(left >= size)
    total = np.zeros(len(begin), np.uint64)
    for k in range(words):
        more = np.flatnonzero(size[begin] > k)
        total[more] = mix(total[more] + word[begin[more] + k] + np.uint64(k + 1))
    owner = row[begin]
    bounds = np.searchsorted(owner, np.arange(rows + 1))
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        tokens = np.sort(total[a:b])
        sets.append(tokens[np.concatenate(([True], tokens[1:] != tokens[:-1]))] if b - a > 1 else tokens)
    sizes = np.fromiter(map(len, sets), np.int64, rows)
    return np.concatenate(sets) if sets else total, np.concatenate(([0], np.cumsum(sizes)))


def most_differences(size: int, percent: int) -> int:
    """N-grams in which two sets of at most ``size`` may differ and still be similar enough."""
    return 2 * size * (100 - percent) // (100 + percent)


def part_counts(percent: int, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each size class: its smallest size, number of parts, and parts that may be empty.

    A set joins the class of its size and, if a similar set could be in the next, that one
    too.  There are so many more parts than differences that similar sets agree in more parts
    than may be empty; a set with more empty parts than that also offers those.  Where so few
    parts do that similar sets agree in ``AGREEING_PARTS`` of them on average, there are no more.
    """
    step = max(SIZE_STEP, 100 / percent)
    low = np.array([math.ceil(step ** k) for k in range(classes + 1)])
    parts, spare = np.zeros(classes, np.int64), np.zeros(classes, np.int64)
    for k in range(classes):
        differences = most_differences(int(low[k + 1]) - 1, percent)
        smallest, empty = low[k] * percent / 100, 0.0
        for _ in range(20):
            spare[k] = math.ceil(empty + 3 * math.sqrt(empty))
            parts[k] = differences + 1 + spare[k]
            empty = parts[k] * math.exp(-smallest / parts[k])
            if spare[k] > differences:
                break
        # Each difference spoils a random part, so of n parts n * exp(-differences / n) stay whole.
        fewer = np.arange(1, parts[k])
        whole = fewer * np.exp(-differences / fewer) * (1 - np.exp(-smallest / fewer))
        enough = np.flatnonzero(whole >= AGREEING_PARTS)
        if len(enough):
            parts[k] = spare[k] = fewer[enough[0]]
        parts[k] = parts[k] if differences else 0  # only equal sets are similar
    return low, parts, spare


def agreement_keys(tokens: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of each part of each set; similar sets that aren't equal share a key."""
    sizes = np.diff(offsets)
    classes = int(math.log(max(int(sizes.max(initial=1)), 2)) / math.log(max(SIZE_STEP, 100 / percent))) + 3
    low, parts, spare = part_counts(percent, classes)
    own = np.searchsorted(low, sizes, side="right") - 1
    nonempty = np.flatnonzero(sizes)
    found_rows, found_keys = [], []
    for shift in (0, 1):
        kind = own + shift
        chosen = nonempty[(shift == 0) | (100 * sizes[nonempty] >= percent * low[np.minimum(kind[nonempty], classes)])]
        chosen = chosen[(kind[chosen] < classes)]
        chosen = chosen[parts[kind[chosen]] > 0]
        if not len(chosen):
            continue
        row = np.repeat(chosen, sizes[chosen])
        at = np.arange(len(row)) - np.repeat(np.cumsum(sizes[chosen]) - sizes[chosen], sizes[chosen]) + offsets[row]
        token = tokens[at]
        part = ((token >> np.uint64(32)) * parts[kind[row]].astype(np.uint64)) >> np.uint64(32)
        edge = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (part[1:] != part[:-1]))))
        rows, values, part = row[edge], np.add.reduceat(mix(token), edge), part[edge]
        used = np.bincount(rows, minlength=len(sizes))
        for r in chosen[parts[kind[chosen]] - used[chosen] > spare[kind[chosen]]].tolist():
            missing = np.setdiff1d(np.arange(parts[kind[r]], dtype=np.uint64), part[rows == r])
            rows, part = np.append(rows, np.full(len(missing), r)), np.append(part, missing)
            values = np.append(values, np.zeros(len(missing), np.uint64))
        label = kind[rows].astype(np.uint64) << np.uint64(40) | part
        found_rows.append(rows)
        found_keys.append(mix(values ^ mix(label + np.uint64(1))))
    if not found_rows:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(found_rows), np.concatenate(found_keys)


def bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``SIGNATURE_WORDS`` words for each set, with a bit for each of its n-grams."""
    bits = np.zeros((len(offsets) - 1, SIGNATURE_WORDS), np.uint64)
    place = (tokens >> np.uint64(6)) % np.uint64(SIGNATURE_WORDS)
    np.bitwise_or.at(bits, (np.repeat(np.arange(len(bits)), np.diff(offsets)), place.astype(np.int64)),
                     np.uint64(1) << (tokens & np.uint64(63)))
    return bits


def may_be_similar(bits_a: np.ndarray, size_a: np.ndarray, bits_b: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """False only for sets that differ in too many n-grams, going by their bitmaps and sizes."""
    apart = np.maximum(np.bitwise_count(bits_a ^ bits_b).sum(-1, dtype=np.int64), np.abs(size_a - size_b))
    return (100 + percent) * apart <= (100 - percent) * (size_a + size_b)


def possible_links(key: np.ndarray, bits: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions that connect all sets which have a key in common and may be similar.

    Equal keys stand together.  The sets of a key that more than ``LARGEST_GROUP`` have are all connected.
    """
    edge = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
    count = np.diff(edge)
    small = np.repeat(count <= SMALL_GROUP, count)
    found = []
    for shift in range(1, min(SMALL_GROUP, len(key))):
        a = np.flatnonzero(small[:-shift] & (key[:-shift] == key[shift:]))
        near = may_be_similar(bits[a], sizes[a], bits[a + shift], sizes[a + shift], percent)
        found.append((a[near], a[near] + shift))
    for k in np.flatnonzero(count > SMALL_GROUP).tolist():
        left = np.arange(edge[k], edge[k + 1])
        if len(left) > LARGEST_GROUP:
            found.append((np.full(len(left) - 1, left[0]), left[1:]))
            continue
        reached: list[int] = []
        while len(left):
            if not reached:
                reached, left = [int(left[0])], left[1:]
            at = reached.pop()
            near = may_be_similar(bits[at], sizes[at], bits[left], sizes[left], percent)
            if near.any():
                found.append((np.full(near.sum(), at), left[near]))
                reached += left[near].tolist()
                left = left[~near]
    return (np.concatenate([x[k] for x in found]) if found else np.empty(0, np.int64) for k in (0, 1))


class SignatureTree:
    """Sets in the order of their smallest n-grams, under a binary tree of combined bitmaps."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        self.bits = bitmaps(np.concatenate(sets), np.concatenate(([0], np.cumsum(self.sizes))))
        self._nodes: dict[tuple[int, int], tuple] = {}

    def node(self, first: int, end: int) -> tuple:
        """Any set's bits, every set's bits, smallest and largest size of the sets in a range."""
        found = self._nodes.get((first, end))
        if found is None:
            bits, sizes = self.bits[first:end], self.sizes[first:end]
            found = self._nodes[first, end] = (np.bitwise_or.reduce(bits), np.bitwise_and.reduce(bits),
                                               int(sizes.min()), int(sizes.max()))
        return found


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect exactly what all such links would."""
    order = sorted(range(len(sets)), key=lambda k: (sets[k][:1].tolist(), len(sets[k])))
    tree = SignatureTree([sets[k] for k in order])
    label, links = np.arange(len(sets)), []

    def possible(overlap: int, smallest: int) -> bool:
        """Whether sets of at least ``smallest`` n-grams together can be similar with that overlap."""
        return (100 + percent) * overlap >= percent * smallest

    def compare(a: int, b: int, c: int, d: int) -> None:
        apart = np.bitwise_count(tree.bits[a:b, None] ^ tree.bits[None, c:d]).sum(2, dtype=np.int64)
        both = tree.sizes[a:b, None] + tree.sizes[None, c:d]
        for i, j in np.argwhere((100 + percent) * apart <= (100 - percent) * both).tolist():
            i, j = i + a, j + c
            if i < j and label[i] != label[j]:
                shared = len(np.intersect1d(tree.sets[i], tree.sets[j], assume_unique=True))
                if 100 * shared >= percent * (int(both[i - a, j - c]) - shared):
                    links.append((order[i], order[j]))
                    label[label == label[j]] = label[i]

    waiting = [(0, len(sets), 0, len(sets))]
    while waiting:
        a, b, c, d = waiting.pop()
        seen = label[a:b]
        if (a, b) != (c, d):
            any_a, all_a, low_a, high_a = tree.node(a, b)
            any_b, all_b, low_b, high_b = tree.node(c, d)
            overlap = min(high_a - int(np.bitwise_count(all_a & ~any_b).sum()), high_b - int(np.bitwise_count(all_b & ~any_a).sum()))
            if 100 * high_a < percent * low_b or 100 * high_b < percent * low_a or not possible(overlap, low_a + low_b):
                continue
            seen = np.concatenate([seen, label[c:d]])
        if seen.min() == seen.max():
            continue
        if max(b - a, d - c) <= LEAF_SETS:
            compare(a, b, c, d)
            continue
        halves = [[(x, y)] if y - x <= LEAF_SETS else [(x, (x + y) // 2), ((x + y) // 2, y)] for x, y in ((a, b), (c, d))]
        waiting += [(*p, *q) for p in halves[0] for q in halves[1] if p <= q]
    return links


def shared_parts(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """``key`` and ``node`` of every part that different sets have.

    The parts are shuffled once.  A task sends those of equal sets once, so copies don't crowd a key.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, data, offsets in blocks(batches, max_bytes=SMALL_BLOCK_BYTES):
            tokens, bounds = shingle_sets(data, offsets, words)
            node = set_ids(tokens, bounds)
            fresh = np.zeros(len(node), bool)
            for k, value in enumerate(node.tolist()):
                if value not in seen:
                    fresh[k] = True
                    seen.add(value)
            if len(seen) > SEEN_SETS:
                seen.clear()
            row, key = agreement_keys(tokens, bounds, percent)
            row, key = row[fresh[row]], key[fresh[row]]
            yield pa.record_batch({"node": node[row], "key": key.view(np.int64)})

    same = Window.partitionBy("key")
    dealt = docs.select("text").mapInArrow(deal, "node long, key long")
    return (dealt.select("key", "node", F.min("node").over(same).alias("low"), F.max("node").over(same).alias("high"))
            .where("low < high").dropDuplicates(["key", "node"]).select("key", "node"))


def _possible_meetings(keys: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Links that connect the sets of each key which may be similar; ``signed`` has ``node``, ``n_shingles`` and ``bits``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(table: pa.Table) -> pa.RecordBatch:
            bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(-1, SIGNATURE_WORDS)
            node = table.column("node").to_numpy()
            a, b = possible_links(table.column("key").to_numpy(), bits, table.column("n_shingles").to_numpy(), percent)
            low, high = np.minimum(node[a], node[b]), np.maximum(node[a], node[b])
            pairs = np.unique(np.stack([low, high], 1), axis=0)
            return pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})

        held: list[pa.RecordBatch] = []
        crowded = None  # a key with too many sets to hold, and its first set
        for batch in batches:
            if crowded and batch.num_rows:
                same = int(np.searchsorted(batch.column("key").to_numpy(), crowded[0], side="right"))
                yield pa.record_batch({"a": np.full(same, crowded[1]), "b": batch.column("node").slice(0, same)})
                batch = batch.slice(same)
            if not batch.num_rows:
                continue
            crowded, key = None, batch.column("key").to_numpy()
            last = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
            if last or (held and held[-1].column("key")[-1].as_py() != key[0]):
                yield linked(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
            if sum(h.num_rows for h in held) > LARGEST_GROUP:
                crowded = int(key[-1]), held[0].column("node")[0].as_py()
                yield linked(pa.Table.from_batches(held))
                held = []
        if held:
            yield linked(pa.Table.from_batches(held))

    sets = signed.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"))
    return (keys.join(sets, "node").select("key", "node", "n_shingles", "bits")
            .repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long"))


def set_ids(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit id for each set, the same for equal sets."""
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(mix(tokens ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _links_within(members: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """Links among the sets of each block; ``members`` has ``block`` and ``node``, ``texts`` a text of each node."""
    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked() -> pa.RecordBatch:
            nodes = list(held)
            pairs = link_sets([held[k] for k in nodes], percent) if len(nodes) > 1 else []
            return pa.record_batch({"a": pa.array([nodes[i] for i, _ in pairs], pa.int64()),
                                    "b": pa.array([nodes[j] for _, j in pairs], pa.int64())})

        block, held = None, {}
        for rows, data, offsets in blocks(batches, max_bytes=SMALL_BLOCK_BYTES):
            tokens, bounds = shingle_sets(data, offsets, words)
            for k, (here, node) in enumerate(zip(rows.column("block").to_pylist(), rows.column("node").to_pylist())):
                if here != block:
                    yield linked()
                    block, held = here, {}
                held[node] = tokens[bounds[k]:bounds[k + 1]].copy()
        yield linked()

    return (texts.join(members, "node").select("block", "node", "text")
            .repartition("block").sortWithinPartitions("block").mapInArrow(traverse, "a long, b long"))


def _split_large(blocks_of: DataFrame, keys: DataFrame, texts: DataFrame, percent: int, words: int,
                 block_sets: int) -> DataFrame:
    """Links of blocks with more sets than one task should hold, exact like the others.

    Such a block is cut into chunks, each joined by the same few pivot sets, which connects
    groups of copies whatever their size.  Only parts that still hold sets of different
    components are traversed again, in pairs of chunks if need be.
    """
    chunks = F.ceil(F.col("sets") / (block_sets // 2)).cast("int")
    rank = Window.partitionBy("block").orderBy("node")
    pivots = (blocks_of.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= PIVOTS)
              .select("block", "node", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk")))
    dealt = blocks_of.select("block", "node", F.pmod(F.hash("node"), chunks).alias("chunk")).union(pivots).distinct()
    dealt = dealt.select(F.xxhash64("block", "chunk").alias("block"), "node")
    first = stored(_links_within(dealt, texts, percent, words), "set_links")
    label = blocks_of.select("node").join(connected_components(first), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    inside = stored(keys.join(label, "node"), "set_parts")
    open_parts = inside.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    dealt = blocks_of.select("node", "block", F.pmod(F.hash("node"), chunks).alias("own"))
    left = stored(inside.select("key", "node").join(open_parts.select("key"), "key").join(dealt, "node"), "open_parts")
    # A set visits each pair of chunks once, however many parts call for it.
    present = left.groupBy("key").agg(F.collect_set("own").alias("others"))
    pairs = (left.join(present, "key").withColumn("other", F.explode("others"))
             .select(F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "node").distinct())
    return first.union(_links_within(pairs, texts, percent, words))


def join_similar(docs: DataFrame, percent: int = PERCENT, words: int = WORDS, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Connect documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id connected to it, itself included), ``row_key`` (a hash of id and text) and ``first_key``
    (that of the row that stands for the component).  Rows without words connect with nothing
    but have their own id.  Rows with NULL or repeated ids take part like any other; a component
    of NULL ids only has a NULL id.  An empty table gives no rows; other columns are ignored.
    N-grams are compared by 64-bit hashes.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, max_bytes=SMALL_BLOCK_BYTES):
            tokens, bounds = shingle_sets(data, offsets, words)
            size = np.diff(bounds)
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "row_key": rows.column("row_key"), "n_shingles": size,
                                   "node": pa.array(set_ids(tokens, bounds), mask=size == 0),
                                   "bits": pa.array([row.tobytes() for row in bitmaps(tokens, bounds)], pa.binary())})

    signed = stored(docs.select("doc_id", row_key(), "text").mapInArrow(
        sign, f"doc_id {id_type}, row_key long, n_shingles long, node long, bits binary"), "set_signatures")
    keys = stored(shared_parts(docs, percent, words), "set_parts")
    block = connected_components(_possible_meetings(keys, signed, percent)).select("node", F.col("component").alias("block"))
    row_of = signed.where("node is not null").groupBy("node").agg(F.min("row_key").alias("row_key"))
    members = stored(block.join(row_of, "node"), "set_blocks")
    few = mark_possible(docs.select(row_key(), "text"), members).where("possible")
    texts = stored(few.join(members.select("node", "row_key"), "row_key").select("node", "text"), "set_texts")
    sizes = members.groupBy("block").agg(F.count(F.lit(1)).alias("sets")).where(F.col("sets") > block_sets)
    large = stored(members.join(sizes, "block").select("block", "node", "sets"), "large_blocks")
    links = _links_within(members.select("block", "node").join(large.select("block").distinct(), "block", "left_anti"), texts, percent, words)
    if not large.isEmpty():
        inside = keys.join(large.select("node"), "node", "left_semi")
        links = links.union(_split_large(large, inside, texts, percent, words, block_sets))
    component = connected_components(links)
    labelled = (signed.join(component, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    first = (labelled.where("component is not null").groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("row_key").alias("key"))).alias("first")))
    return labelled.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.id")).alias("component_id"),
        "row_key", F.coalesce("first.key", "row_key").alias("first_key"))


def keep_one_each(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Those rows of ``docs`` that stand for their component: the smallest id, of repeated rows one."""
    joined = join_similar(docs, percent, words)
    repeated = joined.groupBy("row_key").agg(F.count(F.lit(1)).alias("rows"), F.max("first_key").alias("first_key"))
    judged = stored(repeated.where((F.col("rows") > 1) | (F.col("row_key") != F.col("first_key"))), "copies")
    marked = mark_possible(docs.select(row_key(), F.struct("*").alias("doc")), judged)
    # Most rows are no copies of anything and stay where they are.
    some = marked.where("possible").join(judged.where(F.col("row_key") != F.col("first_key")), "row_key", "left_anti")
    return marked.where("not possible").select("doc.*").union(some.dropDuplicates(["row_key"]).select("doc.*"))


def near_duplicates(spark: SparkSession, src_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return join_similar(spark.read.parquet(f"{src_dir}/documents.parquet"), percent=90, words=3).select(
        "doc_id", "n_shingles", "component_id")
