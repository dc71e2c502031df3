"""Prepares a corpus of documents for training: from raw texts to token ids.

Each stage takes (spark, docs, data_dir) and returns a frame; all but the last
return the columns of `documents`. Between stages the documents are written as
Parquet to the shared folder, so a lost executor costs a re-read of one stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorscope.llm import byte_bpe, decontamination, language_id, line_dedup, near_duplicates
from errorscope.session import checkpoint_dir
from errorscope.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str, languages: Sequence[str] | None = None) -> DataFrame:
    """Keeps documents in the wanted languages, by default all that the corpus
    labels, and writes the language found into `lang`."""
    return language_id.in_languages(docs, language_id.fit(docs.where(~language_id.held_out())), languages)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves each repeated line in one document, and counts the characters anew."""
    left = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontamination.clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids): the byte-level BPE token ids of each text."""
    return byte_bpe.encode(docs)


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
