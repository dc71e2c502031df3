"""Exact duplicates of documents, whatever their white space.

Groups of possible copies are refined step by step: by length, then by a hash
of the first characters, then by a hash of the full content. A document leaves
as soon as it is alone in its group, so most are told apart without their full
content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorscope.llm.common import cut_lineage, with_group_totals, without_space
from errorscope.sources.tables import read_table

PREFIX_CHARS = 200

EXACT_COPIES_SQL = r"""
WITH norm AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       first_value(doc_id) OVER best = doc_id AS kept, text_sha256
FROM norm
WINDOW best AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id)
"""


def content_hashes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_sha256) of each text without its white space; null counts as empty."""
    return docs.select("doc_id", F.sha2(without_space(F.coalesce("text", F.lit(""))), 256).alias("text_sha256"))


def shared_only(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys another row has too."""
    n = [F.count("*").alias("_n")], [F.sum("_n").alias("_n")]
    return with_group_totals(rows, keys, "doc_id", *n).where("_n > 1").drop("_n")


def copy_groups(docs: DataFrame, hashes: DataFrame | None = None) -> DataFrame:
    """Documents that have copies: (doc_id, keep_id, group_size).

    `keep_id` is the copy with the most code points, then the smallest id. A
    caller that has every document's content hash anyway passes it as `hashes`;
    otherwise the full text is read for the groups that the length and the
    prefix leave. Null and empty texts are copies of each other. Rows with a
    null doc_id are ignored; ids are taken as unique.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.where("doc_id IS NOT NULL")
    measured = (docs.select("doc_id", F.char_length(text).alias("n_chars"), without_space(text).alias("norm"))
                .select("doc_id", "n_chars", F.octet_length("norm").alias("n_bytes"),
                        F.xxhash64(F.substring("norm", 1, PREFIX_CHARS)).alias("prefix")))
    same_length = shared_only(cut_lineage(measured), ["n_bytes"])
    same_prefix = cut_lineage(shared_only(same_length, ["n_bytes", "prefix"]))
    full = hashes if hashes is not None else content_hashes(docs.join(same_prefix.select("doc_id"), "doc_id", "left_semi"))
    best = F.struct(F.col("n_chars").alias("n"), (-F.col("doc_id")).alias("id"))
    grouped = with_group_totals(
        same_prefix.join(full, "doc_id"), ["n_bytes", "text_sha256"], "doc_id",
        [F.count("*").alias("n_part"), F.max(best).alias("best_part")],
        [F.sum("n_part").alias("group_size"), F.max("best_part").alias("best")])
    return grouped.where("group_size > 1").select("doc_id", (-F.col("best.id")).alias("keep_id"), "group_size")


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the copy that stays, the number of copies and the content hash."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hashes = cut_lineage(content_hashes(docs))
    keep = F.coalesce("keep_id", "doc_id")
    return hashes.join(copy_groups(docs, hashes), "doc_id", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"), "text_sha256")
