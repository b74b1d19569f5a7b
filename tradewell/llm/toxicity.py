"""Toxic passages by maximum-scoring segment search.

Every word has a score: its log-odds between toxic and other texts under a Dirichlet prior
in proportion to the whole corpus, less its uncertainty and a small cost per word.  The
first letters of a word are scored too, and the higher score counts, so that inflected forms
are known by each other.  The maximal segments of a text are the stretches of words whose
summed score cannot be raised by moving an end.  Karlin-Altschul statistics tell how often a
segment of that score comes about by chance in ordinary text of that length, which makes
scores of short and long texts comparable.  Words are counted in a fixed number of hash
buckets, so the model's size is the same for every corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.llm.samples import held_out, labelled_sample
from tradewell.llm.textblocks import LETTERS, LOWER, PrefixHash, blocks, find_words

BUCKETS = 1 << 18
SAMPLE_ROWS = 20_000
START_LETTERS = 6
PRIOR_WORDS = 2_000.0
WORD_COST = 0.5
DEVIATIONS = 2.0
SIGNIFICANT = 0.05


@dataclass
class ToxicityModel:
    """Scores by hash bucket, extreme-value parameters and the calibration to a probability."""

    scores: np.ndarray
    decay: float
    rate: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word (letters only, lower case), and two rows of hash buckets.

    The first row is for whole words, the second, in buckets of its own, for their first letters.
    """
    start, end, row = find_words(data, offsets, LETTERS)
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    part = letters[np.minimum(np.searchsorted(letters, start) + START_LETTERS, len(letters) - 1)]
    hashes = PrefixHash(LOWER[data])
    bucket = np.stack([hashes.of(start, end), hashes.of(start, np.minimum(end, part))]) % np.uint64(BUCKETS)
    return start, end, row, bucket.astype(np.int64) + [[0], [BUCKETS]]


def count_words(texts: DataFrame, by: str | None = None) -> np.ndarray:
    """Texts that hold a word or word start, by class (0 or 1; one class without ``by``), kind and bucket.

    A text counts once however often it repeats a word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 2 * BUCKETS), np.int64)
        for rows, data, offsets in blocks(batches):
            _, _, row, bucket = word_buckets(data, offsets)
            row, bucket = np.divmod(np.unique(row * (2 * BUCKETS) + bucket), 2 * BUCKETS)
            kind = rows.column("kind").to_numpy()[row] if len(row) else np.empty(0, np.int64)
            total += np.bincount(kind * 2 * BUCKETS + bucket, minlength=4 * BUCKETS).reshape(2, 2 * BUCKETS)
        kind, bucket = np.nonzero(total)
        yield pa.record_batch({"kind": kind, "bucket": bucket, "texts": total[kind, bucket]})

    kind = F.lit(0) if by is None else (F.col(by) > 0).cast("int")
    counts = texts.select("text", kind.cast("long").alias("kind")).mapInArrow(count, "kind long, bucket long, texts long")
    found = counts.groupBy("kind", "bucket").agg(F.sum("texts").alias("texts")).toArrow()  # two rows a bucket at most
    out = np.zeros((2, 2 * BUCKETS))
    out[found.column("kind").to_numpy(), found.column("bucket").to_numpy()] = found.column("texts").to_numpy()
    return out.reshape(2, 2, BUCKETS)


def count_limits(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest mean that a Poisson count is within ``DEVIATIONS`` of (Wilson and Hilferty).

    They hold for small counts too: a word that other texts never use keeps a low upper limit.
    """
    def limit(x: np.ndarray, deviations: float) -> np.ndarray:
        return x * np.maximum(1 - 1 / (9 * x) + deviations / (3 * np.sqrt(x)), 1e-9) ** 3

    return limit(count, -DEVIATIONS), limit(count + 1, DEVIATIONS)


def word_scores(toxic: np.ndarray, other: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log-odds under the corpus prior, drawn towards zero by their uncertainty, less the cost of a word."""
    prior = PRIOR_WORDS * (corpus + 1) / (corpus + 1).sum(axis=-1, keepdims=True)
    a, b = toxic + prior, other + prior
    (a_low, a_high), (b_low, b_high) = count_limits(a), count_limits(b)
    size = np.log(a.sum(axis=-1, keepdims=True) / b.sum(axis=-1, keepdims=True))
    return np.maximum(np.log(a_low / b_high) - size, 0) - np.maximum(np.log(b_low / a_high) + size, 0) - WORD_COST


def extreme_value_decay(scores: np.ndarray, words: np.ndarray) -> float:
    """The positive root of E[exp(decay * score)] = 1 over the words of ordinary text."""
    share = words / max(words.sum(), 1)
    low, high = 0.0, 1.0
    while high < 64 and (share * np.exp(high * scores)).sum() < 1:
        low, high = high, 2 * high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return high


def maximal_segments(score: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of one text as (first word, end word, score), in linear time.

    Words below zero matter only through running sums, so the scan steps from one run of
    positive words to the next.
    """
    positive = score > 0
    if not positive.any():
        return []
    sums = np.concatenate(([0.0], np.cumsum(score)))
    edge = np.flatnonzero(np.diff(np.concatenate(([False], positive, [False])).astype(np.int8)))
    held: list[tuple[int, int, float, float]] = []  # first, end, sum before, sum after
    links: list[int] = []  # for each held segment, the last one before it whose left sum is lower
    for first, end in zip(edge[::2].tolist(), edge[1::2].tolist()):
        left, right = float(sums[first]), float(sums[end])
        while True:
            k = len(held) - 1
            while k >= 0 and held[k][2] >= left:
                k = links[k]
            if k < 0 or held[k][3] >= right:
                held.append((first, end, left, right))
                links.append(k)
                break
            first, left = held[k][0], held[k][2]
            del held[k:], links[k:]
    return [(first, end, right - left) for first, end, left, right in held]


def _evidence(model: ToxicityModel, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[float, list[dict]]]:
    """For each row: how far its segments exceed what chance gives, summed, and its significant passages."""
    start, end, row, bucket = word_buckets(data, offsets)
    bounds = np.searchsorted(row, np.arange(len(offsets)))
    score = model.scores.ravel()[bucket].max(axis=0)
    for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        passages, total = [], 0.0
        for first, last, value in maximal_segments(score[a:b]):
            expected = model.rate * (b - a) * np.exp(-model.decay * value)
            total += max(-float(np.log(max(expected, 1e-300))), 0.0)
            if expected < SIGNIFICANT:
                passages.append({"start": int(start[a + first] - offsets[k]), "end": int(end[a + last - 1] - offsets[k]),
                                 "score": float(value), "chance": float(-np.expm1(-expected))})
        yield total, passages


def find_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text; returns ``doc_id``, ``score`` and ``passages``.

    ``passages`` holds each significant segment: byte offsets in the UTF-8 text, summed score
    and the chance of such a segment in ordinary text of the same length.  A NULL or empty
    text, or one without letters, has no passage and the score of a text without evidence.
    Rows with NULL or repeated ids are scored like any other; an empty table gives no rows;
    other columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("chance", pa.float64())]))
        for rows, data, offsets in blocks(batches):
            evidence, passages = zip(*_evidence(model, data, offsets))
            logit = model.intercept + model.slope * np.array(evidence)
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "score": 1 / (1 + np.exp(-np.clip(logit, -500, 500))),
                                   "passages": pa.array(list(passages), kind)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, score double, passages array<struct<start: long, end: long, score: double, chance: double>>")


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 60) -> tuple[float, float]:
    """Slope and intercept of P(y = 1 | x) by Newton steps with a little shrinkage."""
    design, weight = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        hessian = (design * (p * (1 - p) + 1e-6)[:, None]).T @ design + 1e-2 * np.eye(2)
        weight = weight + np.clip(np.linalg.solve(hessian, design.T @ (y - p) - 1e-2 * weight), -2, 2)
    return float(weight[0]), float(weight[1])


def fit(docs: DataFrame, sample: DataFrame) -> ToxicityModel:
    """Learn word scores from the labelled ``sample`` (``text``, ``label`` 0/1) and all of ``docs``.

    With an empty sample, or one of a single class, no word is toxic and every score is low.
    """
    corpus = count_words(docs)[0]
    other, toxic = count_words(sample, "label")
    if not toxic.sum() or not other.sum():
        return ToxicityModel(np.full((2, BUCKETS), -WORD_COST), 1.0, intercept=-3.0)
    scores = word_scores(toxic, other, corpus)
    # A segment starts at a word above zero, so their share in ordinary text bounds how many there are by chance.
    rate = max((n[s > 0].sum() + 1) / (n.sum() + 1) for s, n in zip(scores, other))
    model = ToxicityModel(scores, min(extreme_value_decay(s, n) for s, n in zip(scores, other)), rate)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            yield pa.record_batch({"x": pa.array([e for e, _ in _evidence(model, data, offsets)], pa.float64()),
                                   "y": rows.column("y")})

    found = sample.select("text", (F.col("label") > 0).cast("double").alias("y")).mapInArrow(evidence, "x double, y double").toArrow()
    model.slope, model.intercept = fit_logistic(found.column("x").to_numpy(), found.column("y").to_numpy())
    return model


def document_toxicity(spark: SparkSession, src_dir: str) -> DataFrame:
    """Toxicity score and passages of every document; one fold in five is never learned from."""
    docs = spark.read.parquet(f"{src_dir}/documents.parquet")
    labels = spark.read.parquet(f"{src_dir}/labels.parquet")
    model = fit(docs, labelled_sample(docs, labels, "toxic", SAMPLE_ROWS))
    return find_toxic(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages")
