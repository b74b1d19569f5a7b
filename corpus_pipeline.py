"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept, as Parquet, and returns those
that it keeps, with the same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.llm import exact_dedup, jaccard, packing, quality, repeats
from tradewell.llm.bpe import read_definition
from tradewell.llm.samples import labelled_sample
from tradewell.llm.tables import stored

#: Shorter than any passage of fifty words.
PASSAGE_BYTES = 200


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose chance of the top quality grade is below one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit(labelled_sample(docs, labels, "quality", quality.SAMPLE_ROWS))
    return quality.grade(docs, model, payload=True).where("kept").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.deduplicate(docs, payload=True).where("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return jaccard.keep_one_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand elsewhere too; a document with nothing else goes.

    ``n_chars`` follows the text if the documents have it.
    """
    cut = repeats.remove_repeats(docs, PASSAGE_BYTES, characters=True, payload=True)
    touched = F.size("removed") > 0
    text = F.when(touched, F.col("kept_bytes").cast("string")).otherwise(F.col("doc.text"))
    columns = {"text": text}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(touched, F.length(text)).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
    left = cut.where(~touched | text.rlike(r"\S"))
    return left.select(*[columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack what is left into sequences of 1024 tokens."""
    return packing.pack(docs, read_definition())


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
