"""Parsing of semicolon-delimited scored files: uploaded ones stored one text
line per row (upload_id, line_no, line), and folders of files.

Line 1 of each file is its header and binds columns by name, in any order.
Each data line is split and typed by expressions; the per-upload header is a
table of one row per file; adaptive execution picks the join by its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Output column → header name, and type.
UPLOAD_COLUMNS = (
    ("cylinders", "cylinders", "int"),
    ("displacement", "displacement", "double"),
    ("horsepower", "horsepower", "double"),
    ("weight", "weight", "bigint"),
    ("acceleration", "acceleration", "double"),
    ("model_year", "model year", "int"),
    ("origin", "origin", "int"),
    ("mpg", "mpg", "double"),
    ("model_pred", "model_pred", "double"),
)
SENTINELS = ("?",)
# Texts that count as numbers. A cast alone would also take "NaN" and "5d".
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def split_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, data lines): headers as (upload_id, names array); data lines
    with their fields and a `blank` flag."""
    clean = uploads.select("upload_id", "line_no", "line", _strip_cr(F.col("line")).alias("text"))
    headers = clean.filter(F.col("line_no") == 1).select(
        "upload_id", F.transform(F.split("text", ";"), lambda s: F.trim(s)).alias("names"))
    data = clean.filter(F.col("line_no") > 1).select(
        "upload_id", "line_no", "line", F.split("text", ";").alias("fields"),
        (F.trim("text") == "").alias("blank"))
    return headers, data


def bind_lines(lines: DataFrame, ids: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed rows, quarantine, lines with status) of data lines that have
    their `fields`, a `blank` flag and the `names` of their file's header.
    Columns `ids` tell where a line stands."""
    key_text = F.trim(F.element_at("fields", 1))
    good_key = key_text.rlike(r"^[+-]?[0-9]+$") & key_text.try_cast("long").isNotNull()
    reason = (F.when(F.col("names").isNull(), "no header")
              .when(F.size("fields") != F.size("names"), "field count")
              .when(~good_key, "bad key"))
    status = lines.withColumn("reason", F.when(~F.col("blank"), reason))
    good = status.filter(~F.col("blank") & F.col("reason").isNull())
    # One step at a time, so that each cell is looked up and read once.
    names = [out for out, _, _ in UPLOAD_COLUMNS]
    at = {out: F.array_position("names", name).cast("int") for out, name, _ in UPLOAD_COLUMNS}
    cells = good.select(*ids, key_text.try_cast("long").alias("row_key"), *[
        F.trim(F.when(at[c] > 0, F.element_at("fields", at[c]))).alias(c) for c in names])
    numbers = cells.select(*ids, "row_key", *[F.when(F.col(c).rlike(NUMBER), F.col(c).try_cast("double")).alias(c) for c in names])
    rows = numbers.select(*ids, "row_key", *[
        F.col(c) if kind == "double" else F.when(F.col(c) == F.floor(c), F.col(c).try_cast(kind)).alias(c)
        for c, _, kind in UPLOAD_COLUMNS])
    quarantine = status.filter(~F.col("blank") & F.col("reason").isNotNull()).select(*ids, "line", "reason")
    return rows, quarantine, status


def parse_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed rows, quarantine, data lines with status) of the uploads."""
    headers, data = split_uploads(uploads)
    return bind_lines(data.join(headers, "upload_id", "left"), ["upload_id", "line_no"])


def read_scored_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(files, typed rows, quarantine) of a folder of delimited scored files.

    `files` lists every file but those without a byte; rows and quarantined
    lines name theirs in `file`. Large files are split over tasks: a file's header is the
    first line of its first split, and binds the columns of all its lines by
    name. Later lines that repeat the header are skipped.
    """
    text = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("begins"),
        F.col("value").alias("line"), _strip_cr(F.col("value")).alias("text"))
    headers = (text.where("begins = 0").withColumn("at", F.monotonically_increasing_id())
               .groupBy("file").agg(F.min_by("text", "at").alias("header"))
               .withColumn("names", F.transform(F.split("header", ";"), lambda s: F.trim(s))))
    lines = text.join(headers, "file").where("text <> header").select(
        "file", "line", "names", F.split("text", ";").alias("fields"), (F.trim("text") == "").alias("blank"))
    rows, quarantine, _ = bind_lines(lines, ["file"])
    return headers.select("file"), rows, quarantine


def cell_problems(uploads: DataFrame) -> DataFrame:
    """Per upload: sentinel cells and non-numeric cells among good lines."""
    headers, data = split_uploads(uploads)
    joined = data.join(headers, "upload_id").filter(
        ~F.col("blank") & (F.size("fields") == F.size("names")))
    cells = joined.select("upload_id", F.posexplode("fields").alias("pos", "cell")).filter(F.col("pos") > 0)
    t = F.trim("cell")
    return cells.groupBy("upload_id").agg(
        F.count_if(t.isin(*SENTINELS)).alias("n_sentinel"),
        F.count_if((t != "") & ~t.isin(*SENTINELS) & ~t.rlike(NUMBER)).alias("n_non_numeric"))
