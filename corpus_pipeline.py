"""Turns a table of documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept, as read from the Parquet files written between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm import fertility, harmonic_packing, ngram_join, personal_data, repeated_passages
from lakestar.llm.storage import documents, stored, vocabulary

#: Bytes from which a repeated passage is taken out.  50 words are longer in almost any text.
PASSAGE = 200


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` as the edited text has it, where the table has that column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and badly tokenised texts."""
    return fertility.keep_good(docs, vocabulary("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.one_of_each(docs, in_files=True)


def repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages that stand in several places out of the texts."""
    return _with_length(repeated_passages.deduplicated(docs, PASSAGE))


def private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put marks in place of personal data and secrets."""
    return _with_length(personal_data.redacted(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 2048 tokens, as pieces of documents with their ids."""
    return harmonic_packing.pack(docs, vocabulary("word_bpe_49k.json"), end_id=1, keep_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_text),
    ("personal data", private_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, data_dir), f"corpus-stage-{number}")
    return docs
