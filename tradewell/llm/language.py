"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language gets a
zstandard raw-content dictionary of sampled passages; a text is encoded with every one of
them, and the smallest result names the language unless the runner-up comes too close.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewell.llm.samples import held_out
from tradewell.llm.textblocks import LETTERS, blocks

UNKNOWN = "und"
PASSAGES, PASSAGE_CHARS = 160, 800
PIECE_BYTES = 4096
NARROW_MARGIN = 0.01
SHARPNESS = 40.0
LEVEL = 3

#: Lower case for A-Z and one blank for every ASCII sign that is no letter.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if LETTERS[b] else 32 for b in range(256))


def learn_dictionaries(labelled: DataFrame, passages: int = PASSAGES, chars: int = PASSAGE_CHARS) -> dict[str, bytes]:
    """Dictionary content by language from (``text``, ``lang``) rows.

    Takes one passage of at most ``chars`` characters from each document and keeps ``passages``
    different ones a language, both chosen by hash, so copies of a text take one place and what
    reaches the driver is bounded by the languages.
    """
    text = F.col("text")
    rank = Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    spare = F.greatest(F.length(text) - chars, F.lit(0)) + 1
    rows = (labelled.where(F.col("lang").isNotNull() & text.rlike(r"\p{L}"))
            .select("lang", F.substring(text, F.pmod(F.hash(text), spare) + 1, F.lit(chars)).alias("passage")).distinct()
            .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= passages))
    found: dict[str, list[bytes]] = {}
    for lang, passage in sorted((r["lang"], r["passage"]) for r in rows.collect()):
        found.setdefault(lang, []).append(passage.encode().translate(PLAIN))
    return {lang: b" ".join(parts) for lang, parts in found.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = NARROW_MARGIN) -> DataFrame:
    """Language of every whole text; returns ``doc_id``, ``lang``, ``best_lang`` and ``score``.

    Long texts are encoded piece by piece, so that the dictionary matters throughout.
    ``score`` is the share of ``best_lang`` when the encoded sizes are turned into
    likelihoods.  ``lang`` is ``und`` where the runner-up is within ``margin`` of the size.
    Both are ``und`` with score 0 for a text that is NULL or has no letter, or if nothing was
    learned.  Rows with NULL or repeated ids are answered like any other; an empty table
    gives no rows; other columns are ignored.
    """
    names = sorted(dictionaries)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False))
        for rows, data, offsets in blocks(batches):
            raw, lang, best, score = data.tobytes(), [], [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                text = raw[a:b]
                if not names or not any(c.isalpha() for c in text.decode()):
                    lang.append(UNKNOWN)
                    best.append(UNKNOWN)
                    score.append(0.0)
                    continue
                text = text.translate(PLAIN)
                pieces = [text[k:k + PIECE_BYTES] for k in range(0, len(text), PIECE_BYTES)]
                sizes = np.array([sum(len(coder.compress(p)) for p in pieces) for coder in coders], float)
                first = int(sizes.argmin())
                others = np.delete(sizes, first)
                narrow = len(others) and others.min() - sizes[first] < margin * sizes[first]
                best.append(names[first])
                lang.append(UNKNOWN if narrow else names[first])
                score.append(float(1 / np.exp(SHARPNESS * (sizes[first] - sizes) / sizes[first]).sum()))
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "lang": pa.array(lang, pa.string()),
                                   "best_lang": pa.array(best, pa.string()), "score": pa.array(score, pa.float64())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(classify, f"doc_id {id_type}, lang string, best_lang string, score double")


def document_languages(spark: SparkSession, src_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in five is never learned from."""
    docs = spark.read.parquet(f"{src_dir}/documents.parquet")
    dictionaries = learn_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, dictionaries).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("best_lang").alias("lang_pred"), "score",
        (F.col("lang") != UNKNOWN).alias("clear"))
