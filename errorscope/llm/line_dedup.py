"""Removal of lines that many documents repeat.

Lines are compared by key: white space stripped at both ends, A to Z in lower
case. A key that is long enough and stands in enough documents stays only in
the document with the largest id; every other document loses its lines with
that key. The work is done on 128-bit hashes of the keys. The result is a
run-length bitmap of kept lines for each document, never the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from errorscope.llm.common import ASCII_SPACE, SALTS, cut_lineage, lower_ascii
from errorscope.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCS = 3

REPEATED_LINES_SQL = r"""
WITH split AS (
  SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
  SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS pos FROM split
), keys AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), repeated AS (
  SELECT key, max(doc_id) AS last_doc FROM keys WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), marked AS (
  SELECT k.doc_id, k.pos, k.line, r.key IS NOT NULL AND k.doc_id < r.last_doc AS dropped
  FROM keys k LEFT JOIN repeated r ON k.key = r.key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def text_lines(text: Column) -> Column:
    """The text split at line feeds; null is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, n_lines, pos, h1, h2) of every line whose key has `min_chars` code points or more."""
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", text_lines(F.col("text")).alias("lines"))
    each = lines.select("doc_id", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("pos", "line"))
    key = each.withColumn("key", lower_ascii(F.btrim("line", F.lit(ASCII_SPACE))))
    return key.where(F.char_length("key") >= min_chars).select(
        "doc_id", "n_lines", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Kept lines of each document that loses some: (doc_id, n_dropped, kept),
    where `kept` is an array of runs (start, len) of line positions from 0.

    Hashes are range-partitioned together with a band of the document id, so one
    line in a third of all documents spreads over many tasks. Within a partition
    they are sorted by hash, document and position; one pass over that order
    marks the first line of each document, and the bands' counts and largest ids
    are then merged. Documents without a row lose nothing. Repeated rows of one
    doc_id count as one document; rows with a null doc_id lose nothing.
    """
    key = ["h1", "h2", "band"]
    hashes = cut_lineage(line_hashes(docs, min_chars).withColumn("band", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))))
    ranged = hashes.select(*key, "doc_id", "pos").repartitionByRange(*key).sortWithinPartitions(*key, "doc_id", "pos")
    in_order = Window.partitionBy(*key).orderBy("doc_id", "pos")
    firsts = ranged.withColumn("before", F.lag("doc_id").over(in_order)).where("before IS NULL OR before <> doc_id")
    bands = firsts.groupBy(*key).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
    repeated = (bands.groupBy("h1", "h2")
                .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"),
                     F.collect_list("band").alias("bands"))
                .where(F.col("n_docs") >= min_docs)
                .select("h1", "h2", "last_doc", F.explode("bands").alias("band")))
    dropped = (hashes.join(repeated, key).where("doc_id < last_doc")
               .groupBy("doc_id").agg(F.first("n_lines").alias("n_lines"), F.sort_array(F.collect_set("pos")).alias("gone")))
    before, after = F.concat(F.array(F.lit(-1)), "gone"), F.concat("gone", F.array("n_lines"))
    runs = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("len")))
    return dropped.select("doc_id", F.size("gone").cast("long").alias("n_dropped"),
                          F.filter(runs, lambda r: r["len"] > 0).alias("kept"))


def kept_text(text: Column, kept: Column) -> Column:
    """The lines of the runs in `kept`, joined by line feeds; the whole text where `kept` is null."""
    lines = text_lines(text)
    runs = F.transform(kept, lambda r: F.array_join(F.slice(lines, r["start"] + 1, r["len"]), "\n"))
    return F.when(kept.isNull(), text).otherwise(F.array_join(runs, "\n"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """The documents, all columns, with repeated lines removed from `text`."""
    kept = keep_bitmaps(docs, min_chars, min_docs).select(F.col("doc_id").alias("_id"), "kept")
    return (docs.join(kept, docs["doc_id"] == kept["_id"], "left")
            .select(*[kept_text(docs["text"], kept["kept"]).alias("text") if c == "text" else docs[c]
                      for c in docs.columns]))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before, lines dropped and a digest of the remaining text, for each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.join(keep_bitmaps(docs), "doc_id", "left").select(
        "doc_id", F.size(text_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.sha2(F.coalesce(kept_text(F.col("text"), F.col("kept")), F.lit("")), 256).alias("kept_sha256"))
