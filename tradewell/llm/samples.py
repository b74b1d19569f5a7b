"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLD_OUT_FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Documents kept apart from training: one fold in five by the CRC-32 of the id's text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HOLD_OUT_FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` documents outside the held-out fold.

    The sample is drawn by a hash of the id.  Its ids fit a broadcast, so the documents are
    read once and not shuffled.  Of several labels for one id the largest counts.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    chosen = (usable.groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
