"""Near-duplicate embeddings by dual traversal of cover trees.

On the unit sphere a cosine threshold is a distance.  Vectors are dealt into cells around
sampled centers, and a vector visits every cell that can hold one near it.  Within a cell,
resident vectors and visitors form cover trees: nested levels of centers whose covering
radii halve.  Two nodes further apart than their radii and the distance allow are skipped
with all below them; two that lie wholly within it are linked without a comparison; the
rest is compared exactly, in double precision.  Each resident's links are thus all counted
in one place, and equal vectors are merged beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.llm.graph import connected_components, contract
from tradewell.llm.tables import stored

COSINE = 0.95
CELL_VECTORS = 4096
ENOUGH_CELLS = 32  # further vectors make cells larger, as each visits most cells if they are spread evenly,
MOST_CELL_VECTORS = 32_768  # up to this size
MOST_CENTERS = 1024
SENT_ROWS = 16_384  # visits handed on at once
TILE = 1 << 20  # cosines computed at once
LEAF_VECTORS = 64
SLACK = 1e-9  # for rounding in bounds; the comparison itself has none


@dataclass
class Node:
    """A ball of vectors: their positions, its center and radius, and smaller balls that cover them."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    parts: list[Node] = field(default_factory=list)


def distances(vectors: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (vectors @ center), 0))


def cover_tree(vectors: np.ndarray, rows: np.ndarray, center: np.ndarray | None = None) -> Node:
    """Cover tree of unit vectors; a ball that half-size balls don't divide well stays a leaf."""
    center = vectors[rows[0]] if center is None else center
    away = distances(vectors[rows], center)
    node = Node(rows, center, float(away.max()))
    if len(rows) <= LEAF_VECTORS or node.radius <= SLACK:
        return node
    left, balls = np.arange(len(rows)), []
    while len(left):
        middle = vectors[rows[left[0]]]
        near = distances(vectors[rows[left]], middle) <= node.radius / 2
        balls.append((rows[left[near]], middle))
        left = left[~near]
        if len(balls) >= 32 and len(rows) - len(left) < 4 * len(balls):
            return node
    node.parts = [cover_tree(vectors, r, c) for r, c in balls]
    return node


def link_trees(a: np.ndarray, tree_a: Node, b: np.ndarray, tree_b: Node, weight_b: np.ndarray, cosine: float
               ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Weight of the vectors of ``b`` linked to each of ``a``, and links that connect what all links do.

    In the links, positions in ``b`` follow those in ``a``.
    """
    reach, count, links, held = np.sqrt(2 - 2 * cosine), np.zeros(len(a), np.int64), [], 0
    waiting = [(tree_a, tree_b)]
    while waiting:
        x, y = waiting.pop()
        apart = float(np.sqrt(max(2 - 2 * float(x.center @ y.center), 0)))
        if apart - x.radius - y.radius > reach + 1e-6:
            continue
        if apart + x.radius + y.radius < reach - 1e-6:
            count[x.rows] += weight_b[y.rows].sum()
            links.append((x.rows, np.full(len(x.rows), len(a) + y.rows[0])))
            links.append((np.full(len(y.rows), x.rows[0]), len(a) + y.rows))
            held += len(x.rows) + len(y.rows)
        elif x.parts and (x.radius >= y.radius or not y.parts):
            waiting += [(part, y) for part in x.parts]
        elif y.parts:
            waiting += [(x, part) for part in y.parts]
        else:
            others, step = b[y.rows].T, max(1, TILE // len(y.rows))
            for first in range(0, len(x.rows), step):
                rows = x.rows[first:first + step]
                near = a[rows] @ others >= cosine
                i, j = np.nonzero(near)
                if len(i):
                    count[rows] += near @ weight_b[y.rows]
                    links.append((rows[i], len(a) + y.rows[j]))
                    held += len(i)
                if held > 2 * TILE:
                    links = [contract(*(np.concatenate([x[k] for x in links]) for k in (0, 1)))]
                    held = 0
    return count, links


def _unit_vectors(df: DataFrame) -> DataFrame:
    """Non-zero vectors of finite numbers, by the hash of their components, with their multiplicity."""
    values = F.transform("embedding", lambda v: v.cast("double") + F.lit(0.0))
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(
        "embedding", lambda v: v != 0)
    return df.select("row", "vec_id", F.when(F.coalesce(usable, F.lit(False)), values).alias("vector")).withColumn(
        "node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))


def _matrix(column: pa.ListArray) -> np.ndarray:
    vectors = column.flatten().to_numpy().reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def link_embeddings(embeddings: DataFrame, cosine: float = COSINE, cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """Connect vectors whose cosine is ``cosine`` or more, exactly.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly) and
    ``component_id`` (the smallest id connected to it, itself included).  A vector that is
    NULL, empty, zero or has a NULL or non-finite component links with nothing, nor do vectors
    of different lengths.  Repeated ids and vectors count as rows of their own.  An empty table
    gives no rows; other columns are ignored.
    """
    numbered = embeddings.select("vec_id", "embedding").withColumn("row", F.monotonically_increasing_id())
    rows = stored(_unit_vectors(numbered), "unit_vectors")
    distinct = stored(rows.where("node is not null").groupBy("node").agg(
        F.first("vector").alias("vector"), F.count(F.lit(1)).alias("weight")).withColumn("width", F.size("vector")), "distinct_vectors")
    widths = [(r["width"], r["count"]) for r in distinct.groupBy("width").count().collect()]
    found = [_link_width(distinct.where(F.col("width") == width), count, cosine, cell_vectors) for width, count in widths]
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    links = stored(links, "vector_links")
    degree = links.where("b is null").groupBy("a").agg(F.sum("n_links").alias("linked"))
    component = connected_components(links.where("b is not null").select("a", "b"))
    labelled = (rows.select("vec_id", "node").join(degree.withColumnRenamed("a", "node"), "node", "left")
                .join(component, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = labelled.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return labelled.join(least, "component", "left").select(
        "vec_id", F.coalesce(F.col("linked") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))


def send_to_cells(batches: Iterator[pa.RecordBatch], centers: np.ndarray, cosine: float) -> Iterator[pa.RecordBatch]:
    """Send each vector to its own cell and, as a visitor, to those it may have links in.

    A batch that leaves has ``SENT_ROWS`` rows at most, or one for each center if there are more.
    """
    reach = np.sqrt(2 - 2 * cosine)
    gaps = np.sqrt(np.maximum(2 - 2 * centers @ centers.T, 0))
    step = max(1, SENT_ROWS // len(centers))
    for batch in (whole.slice(first, step) for whole in batches for first in range(0, whole.num_rows, step)):
        squares = 2 - 2 * _matrix(batch.column("vector")) @ centers.T
        home = squares.argmin(axis=1)
        beyond = squares - squares[np.arange(len(home)), home][:, None]  # to the plane between two centers
        row, cell = np.nonzero(beyond <= 2 * gaps[home] * (reach + SLACK) + SLACK)
        at_home = cell == home[row]
        taken = batch.take(pa.array(row))
        yield pa.record_batch({"cell": cell.astype(np.int32), "visits": ~at_home, "node": taken.column("node"),
                               "weight": taken.column("weight"), "vector": taken.column("vector")})


def _link_width(distinct: DataFrame, count: int, cosine: float, cell_vectors: int) -> DataFrame:
    """Link counts (``a``, NULL, ``n_links`` with itself) and connecting links (``a``, ``b``, 0) of vectors of one length."""
    room = max(cell_vectors, min(-(-count // ENOUGH_CELLS), MOST_CELL_VECTORS))
    cells = min(MOST_CENTERS, -(-count // room))
    centers = _matrix(distinct.orderBy("node").limit(cells).select("vector").toArrow().column(0).combine_chunks())
    dealt = distinct.select("node", "weight", "vector").mapInArrow(
        lambda batches: send_to_cells(batches, centers, cosine), "cell int, visits boolean, node long, weight long, vector array<double>")
    dealt = stored(dealt, "vector_cells")
    sizes = dealt.where("not visits").groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / room).cast("int").alias("lots"))
    dealt = dealt.join(F.broadcast(sizes), "cell")  # a row per center
    own = F.pmod(F.hash("node"), F.col("lots"))
    residents = dealt.where("not visits").select("cell", own.alias("lot"), F.lit(0).alias("part"), "node", "weight", "vector")
    guests = dealt.select("cell", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("lot"), F.lit(1).alias("part"),
                          "node", "weight", "vector")

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Residents of a lot come first; the others stream past them."""
        at, home, nodes, tree = None, None, None, None
        held: list[pa.RecordBatch] = []

        def meet(guests: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if home is None:
                return
            table = pa.Table.from_batches(guests).combine_chunks()
            vectors = _matrix(table.column("vector").combine_chunks())
            other, weight = table.column("node").to_numpy(), table.column("weight").to_numpy()
            linked, links = link_trees(home, tree, vectors, cover_tree(vectors, np.arange(len(vectors))), weight, cosine)
            some = np.flatnonzero(linked)
            yield pa.record_batch({"a": nodes[some], "b": pa.nulls(len(some), pa.int64()), "n_links": linked[some]})
            if links:
                every = np.concatenate([nodes, other])
                node, root = contract(*(every[np.concatenate([x[k] for x in links])] for k in (0, 1)))
                apart = node != root
                yield pa.record_batch({"a": node[apart], "b": root[apart], "n_links": np.zeros(apart.sum(), np.int64)})

        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([batch.column(c).to_numpy() for c in ("cell", "lot", "part")], 1)
            edge = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]).any(1), [True])))
            for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
                here, rows = tuple(key[a].tolist()), batch.slice(a, b - a)
                if here != at:
                    if held and at[2] == 1:
                        yield from meet(held)
                    home = None
                    if here[2] == 1 and at == (*here[:2], 0):  # the residents of this lot are complete
                        table = pa.Table.from_batches(held).combine_chunks()
                        home, nodes = _matrix(table.column("vector").combine_chunks()), table.column("node").to_numpy()
                        tree = cover_tree(home, np.arange(len(home)))
                    at, held = here, []
                held.append(rows)
                if here[2] == 1 and sum(r.num_rows for r in held) >= cell_vectors:
                    yield from meet(held)
                    held = []
        if held:
            yield from meet(held)

    return (residents.union(guests).repartition("cell", "lot").sortWithinPartitions("cell", "lot", "part")
            .mapInArrow(traverse, "a long, b long, n_links long"))


def near_duplicate_vectors(spark: SparkSession, src_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings; the smallest id of a group is kept."""
    return link_embeddings(spark.read.parquet(f"{src_dir}/embeddings.parquet")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
