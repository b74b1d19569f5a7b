"""Quality grades by ordinal cumulative-link regression on hashed text.

A text is a bag of hashed features: its words, the shapes of its words, and how much it
repeats itself.  One weight vector places texts on a scale, and ordered thresholds cut the
scale into grades: P(grade > k) = sigmoid(weights . features - threshold k).  That gives an
expected grade for ranking and tail probabilities for selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.llm.samples import labelled_sample
from tradewell.llm.textblocks import LOWER, SMALL_BLOCK_BYTES, PrefixHash, blocks, columns_of, find_words

FEATURES = 1 << 16
SAMPLE_ROWS = 12_000
STEPS = 150
RATE = 0.5
SHRINKAGE = 1e-5
KEEP_CHANCE = 0.5

#: Kinds of bytes in a word's shape: capitals, other letters, digits; a sign stands for itself.
SHAPES = np.array([ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b >= 128 else ord("0") if 48 <= b <= 57 else b
                   for b in range(256)], np.uint8)


@dataclass
class QualityModel:
    """Grades in order, shared weights, and a threshold below each grade but the lowest."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value, by row; the values of a row have length one for each group of features."""
    rows = len(offsets) - 1
    start, end, row = find_words(data, offsets)
    word = PrefixHash(LOWER[data]).of(start, end)
    shape = SHAPES[data]
    change = np.ones(len(shape), bool)
    change[1:] = shape[1:] != shape[:-1]
    change[start] = True
    before = np.concatenate(([0], np.cumsum(change)))
    outline = PrefixHash(shape[change]).of(before[start], before[end])
    half = np.uint64(FEATURES // 2)
    count = np.bincount(row, minlength=rows)
    groups = []
    for values, base in ((word, 0), (outline, FEATURES // 2)):
        key = row * FEATURES + base + (values % (half - np.uint64(32))).astype(np.int64)
        found, times = np.unique(key, return_counts=True)
        norm = np.sqrt(np.bincount(found // FEATURES, weights=times.astype(float) ** 2, minlength=rows))
        groups.append((found, times / norm[found // FEATURES]))
    distinct = np.bincount(groups[0][0] // FEATURES, minlength=rows)
    repeated = np.minimum(16 * (1 - distinct / np.maximum(count, 1)), 15).astype(np.int64)
    size = np.minimum(np.log2(count + 1), 15).astype(np.int64)
    own = np.arange(rows) * FEATURES
    groups += [(own + FEATURES // 2 - 32 + repeated, np.ones(rows)), (own + FEATURES // 2 - 16 + size, np.ones(rows))]
    key, value = (np.concatenate([g[k] for g in groups]) for k in (0, 1))
    order = np.argsort(key, kind="stable")
    return key[order] // FEATURES, key[order] % FEATURES, value[order]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(sample: DataFrame) -> QualityModel:
    """Fit on ``text`` and ``label`` (integer grades) of a bounded sample, by adaptive gradient steps.

    With fewer than two grades in the sample every text gets the one grade, or 0.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, max_bytes=SMALL_BLOCK_BYTES):
            row, feature, value = features(data, offsets)
            bounds = np.searchsorted(row, np.arange(rows.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(v)) for v in
                     (feature.astype(np.int32), value.astype(np.float32))]
            yield pa.record_batch({"label": rows.column("label"), "feature": lists[0], "value": lists[1]})

    found = (sample.select("text", F.col("label").cast("int").alias("label"))
             .mapInArrow(extract, "label int, feature array<int>, value array<float>").toArrow())
    label = found.column("label").to_numpy()
    grades = sorted(set(label.tolist()))
    if len(grades) < 2:
        return QualityModel(grades or [0], np.zeros(FEATURES), np.empty(0))
    feature, value = (found.column(c).combine_chunks().flatten().to_numpy() for c in ("feature", "value"))
    row = np.repeat(np.arange(len(label)), found.column("feature").combine_chunks().value_lengths().to_numpy())
    above = label[:, None] > np.array(grades[:-1])[None]
    above = above.astype(float)
    share = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    weights, thresholds = np.zeros(FEATURES), -np.log(share / (1 - share))
    seen_w, seen_t = np.full(FEATURES, 1e-8), np.full(len(thresholds), 1e-8)
    for _ in range(STEPS):
        place = np.bincount(row, weights=value * weights[feature], minlength=len(label))
        error = above - _sigmoid(place[:, None] - thresholds)
        slope = np.bincount(feature, weights=value * error.sum(1)[row], minlength=FEATURES) / len(label) - SHRINKAGE * weights
        pull = -error.mean(0)
        seen_w += slope ** 2
        seen_t += pull ** 2
        weights += RATE * slope / np.sqrt(seen_w)
        thresholds = np.sort(thresholds + RATE * pull / np.sqrt(seen_t))
    return QualityModel(grades, weights, thresholds)


def grade(docs: DataFrame, model: QualityModel, keep_chance: float = KEEP_CHANCE, payload: bool = False) -> DataFrame:
    """Grade every whole text; returns ``doc_id``, ``expected_grade``, ``top_chance`` and ``kept``.

    ``top_chance`` is the probability of the highest grade; texts with at least
    ``keep_chance`` are kept.  A NULL or empty text is graded by its length alone.  Rows with
    NULL or repeated ids are graded like any other; an empty table gives no rows.  Other
    columns are ignored, or with ``payload`` returned in a struct ``doc``.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.diff(np.array(model.grades, float))
        if payload:
            batches = columns_of(batches, "doc", ["doc_id", "text"])
        for rows, data, offsets in blocks(batches, max_bytes=SMALL_BLOCK_BYTES):
            row, feature, value = features(data, offsets)
            place = np.bincount(row, weights=value * model.weights[feature], minlength=rows.num_rows)
            above = _sigmoid(place[:, None] - model.thresholds)
            top = above[:, -1] if len(steps) else np.ones(rows.num_rows)
            columns = {"doc_id": rows.column("doc_id"), "expected_grade": model.grades[0] + above @ steps,
                       "top_chance": top, "kept": top >= keep_chance}
            yield pa.record_batch(columns | ({"doc": rows.column("doc")} if payload else {}))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns, schema = ["doc_id", "text"], f"doc_id {id_type}, expected_grade double, top_chance double, kept boolean"
    if payload:
        columns = [F.struct("*").alias("doc")]
        schema += f", doc {docs.schema.simpleString()}"
    return docs.select(*columns).mapInArrow(predict, schema)


def document_quality(spark: SparkSession, src_dir: str) -> DataFrame:
    """Expected grade, chance of the top grade and verdict for every document."""
    docs = spark.read.parquet(f"{src_dir}/documents.parquet")
    labels = spark.read.parquet(f"{src_dir}/labels.parquet")
    return grade(docs, fit(labelled_sample(docs, labels, "quality", SAMPLE_ROWS)))
