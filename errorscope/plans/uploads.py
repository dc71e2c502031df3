"""Uploaded scored files: typed rows with quarantine, and a per-file audit of
the stored predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from errorscope.operators.density import exceedance_by_group
from errorscope.operators.features import any_null
from errorscope.plans.risk import BANDWIDTH, REPORT_THRESHOLDS
from errorscope.session import checkpoint_dir
from errorscope.sources.tables import AuditTables
from errorscope.sources.uploads import cell_problems, parse_uploads, read_scored_files

USABLE = ("cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year", "origin", "mpg",
          "model_pred")


def ingest_uploaded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every uploaded file, one per readable data line."""
    rows, _, _ = parse_uploads(AuditTables(spark, data_dir).uploads)
    return rows


def write_uploaded_scores(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Writes typed rows, quarantined lines and per-file cell counts."""
    uploads = AuditTables(spark, data_dir).uploads
    rows, quarantine, _ = parse_uploads(uploads)
    paths = {"rows": f"{out_dir}/upload_rows", "quarantine": f"{out_dir}/upload_quarantine",
             "cells": f"{out_dir}/upload_cell_counts"}
    rows.write.mode("overwrite").parquet(paths["rows"])
    quarantine.write.mode("overwrite").parquet(paths["quarantine"])
    cell_problems(uploads).write.mode("overwrite").parquet(paths["cells"])
    return paths


def upload_scored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, parsed rows, usable rows and the stored predictions' errors."""
    uploads = AuditTables(spark, data_dir).uploads
    rows, _, status = parse_uploads(uploads)
    lines = status.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_lines"))
    parsed = rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_parsed"))
    usable = rows
    for c in USABLE:
        usable = usable.filter(F.col(c).isNotNull())
    w = Window.partitionBy("upload_id", "row_key").orderBy("line_no")
    usable = usable.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    res = F.col("mpg") - F.col("model_pred")
    m = usable.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_usable"), F.avg(F.abs(res)).alias("mae"), F.avg(res * res).alias("_mse"),
        F.var_pop("mpg").alias("_v"), F.avg(F.when(F.col("mpg") != 0, F.abs(res / F.col("mpg")))).alias("mape"))
    files = uploads.select("upload_id").distinct()
    out = files.join(lines, "upload_id", "left").join(parsed, "upload_id", "left").join(m, "upload_id", "left")
    return out.select(
        "upload_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("n_parsed", F.lit(0)).alias("n_parsed"),
        F.coalesce("n_usable", F.lit(0)).alias("n_usable"), "mae", F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_v") > 0, 1 - F.col("_mse") / F.col("_v")).alias("r2"), "mape")


def audit_scored_files(spark: SparkSession, folder: str, thresholds: Sequence[float] = REPORT_THRESHOLDS,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Risk statement of every scored file of a folder: per file and threshold,
    the probability that its model's relative error exceeds it.

    A file without a usable row keeps its rows, with n = 0 and nulls. Lines that
    cannot be read are written to `quarantine_dir`, with file and reason.
    """
    files, rows, quarantine = read_scored_files(spark, folder)
    if quarantine_dir is not None:
        quarantine.write.mode("errorifexists").parquet(quarantine_dir)
    # A filter on the cells would be moved below their parsing and parse each line again for every cell.
    usable = ~any_null(USABLE) & (F.col("mpg") != 0)
    checkpoint_dir(spark)
    errors = rows.select(
        "file", F.when(usable, F.abs((F.col("mpg") - F.col("model_pred")) / F.col("mpg"))).alias("e")).checkpoint()
    found = exceedance_by_group(errors, "e", "file", thresholds, BANDWIDTH)
    wanted = files.select("file", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"))
    return wanted.join(found, ["file", "threshold"], "left").withColumn("n", F.coalesce("n", F.lit(0)))


# Checks in DuckDB SQL.

_PARSE_SQL = """WITH
c AS (SELECT upload_id, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM csv_uploads),
h AS (SELECT upload_id, list_transform(string_split(text, ';'), lambda x: trim(x)) AS names FROM c WHERE line_no = 1),
d AS (SELECT c.upload_id, c.line_no, string_split(c.text, ';') AS fields, trim(c.text) = '' AS blank, h.names
      FROM c LEFT JOIN h USING (upload_id) WHERE c.line_no > 1),
g AS (SELECT * FROM d WHERE NOT blank AND names IS NOT NULL AND len(fields) = len(names)
      AND regexp_full_match(trim(fields[1]), '[+-]?[0-9]+')),
v AS (SELECT upload_id, line_no, trim(fields[1])::BIGINT AS row_key,
             list_transform(fields, lambda x: CASE WHEN trim(x) IN ('', '?') THEN NULL ELSE TRY_CAST(trim(x) AS DOUBLE) END) AS nums,
             names FROM g),
rows AS (SELECT upload_id, line_no, row_key,
  CASE WHEN list_position(names, 'cylinders') > 0 AND nums[list_position(names, 'cylinders')] = floor(nums[list_position(names, 'cylinders')]) THEN nums[list_position(names, 'cylinders')]::INTEGER END AS cylinders,
  nums[list_position(names, 'displacement')] AS displacement,
  nums[list_position(names, 'horsepower')] AS horsepower,
  CASE WHEN nums[list_position(names, 'weight')] = floor(nums[list_position(names, 'weight')]) THEN nums[list_position(names, 'weight')]::BIGINT END AS weight,
  nums[list_position(names, 'acceleration')] AS acceleration,
  CASE WHEN nums[list_position(names, 'model year')] = floor(nums[list_position(names, 'model year')]) THEN nums[list_position(names, 'model year')]::INTEGER END AS model_year,
  CASE WHEN nums[list_position(names, 'origin')] = floor(nums[list_position(names, 'origin')]) THEN nums[list_position(names, 'origin')]::INTEGER END AS origin,
  nums[list_position(names, 'mpg')] AS mpg,
  CASE WHEN list_position(names, 'model_pred') > 0 THEN nums[list_position(names, 'model_pred')] END AS model_pred
  FROM v)"""

INGEST_UPLOADED_SCORES_SQL = f"{_PARSE_SQL} SELECT * FROM rows"

UPLOAD_SCORED_METRICS_SQL = f"""{_PARSE_SQL},
u AS (SELECT * FROM rows WHERE cylinders IS NOT NULL AND displacement IS NOT NULL AND horsepower IS NOT NULL
      AND weight IS NOT NULL AND acceleration IS NOT NULL AND model_year IS NOT NULL AND origin IS NOT NULL
      AND mpg IS NOT NULL AND model_pred IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY upload_id, row_key ORDER BY line_no) = 1),
m AS (SELECT upload_id, count(*) AS n_usable, avg(abs(mpg - model_pred)) AS mae,
             avg((mpg - model_pred) * (mpg - model_pred)) AS mse, var_pop(mpg) AS v,
             avg(CASE WHEN mpg <> 0 THEN abs((mpg - model_pred) / mpg) END) AS mape FROM u GROUP BY ALL),
l AS (SELECT upload_id, count(*) AS n_lines FROM csv_uploads WHERE line_no > 1 GROUP BY ALL),
p AS (SELECT upload_id, count(*) AS n_parsed FROM rows GROUP BY ALL)
SELECT l.upload_id, n_lines, coalesce(n_parsed, 0) AS n_parsed, coalesce(n_usable, 0) AS n_usable, mae,
       sqrt(mse) AS rmse, CASE WHEN v > 0 THEN 1 - mse / v END AS r2, mape
FROM l LEFT JOIN p USING (upload_id) LEFT JOIN m USING (upload_id)"""
