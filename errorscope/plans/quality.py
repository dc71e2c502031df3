"""Data-quality reports over the raw tables: the prediction log, key
alignment, missing cells, and how label corrections move measured error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from errorscope.operators.labels import current_labels, first_labels
from errorscope.operators.predictions import current_predictions, nan_to_null
from errorscope.plans.context import CURRENT_LABELS_SQL, CURRENT_PREDICTIONS_SQL, SCORED_SQL, AuditContext
from errorscope.plans.scored import REGRESSION_RESIDUALS_SQL, regression_residuals
from errorscope.session import materialize

ONE_DAY_MICROS = 86_400_000_000

# A task that checks the prediction log holds every prediction it reads, so it should read about this many.
LOG_ROWS_PER_TASK = 500_000


def latest_labels_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current label of every vehicle record, corrections applied."""
    return current_labels(AuditContext.of(spark, data_dir).tables.targets)


def latest_predictions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current prediction of every model, run and vehicle."""
    return current_predictions(AuditContext.of(spark, data_dir).tables.log)


def is_late(received, scored):
    return (F.unix_micros(received) - F.unix_micros(scored)) > ONE_DAY_MICROS


def prediction_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model in the log: resends, re-scores, missing and NaN values, late
    arrivals, unknown vehicles, distinct vehicles, and registration.

    The log is shuffled once by row_id; the per-prediction, per-vehicle and
    feature-membership steps all run inside that partitioning, and only the
    final per-model sums cross the network.
    """
    ctx = AuditContext.of(spark, data_dir)
    log = ctx.tables.log
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(log.count() / LOG_ROWS_PER_TASK))
    log = log.select("model_name", "run_no", "row_id", "pred_id", "prediction", "scored_at",
                     "received_at").repartition(tasks, "row_id")
    per_pred = log.groupBy("model_name", "run_no", "row_id", "pred_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("prediction").alias("prediction"),
        F.first(is_late(F.col("received_at"), F.col("scored_at"))).alias("late"),
    )
    known = ctx.features.select("row_id").withColumn("known", F.lit(True))
    per_pred = per_pred.join(known, "row_id", "left")
    per_row = per_pred.groupBy("model_name", "row_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_preds"),
        F.count_distinct("run_no").alias("n_runs"),
        F.count_if(F.col("prediction").isNull()).alias("n_null"),
        F.count_if(F.isnan("prediction")).alias("n_nan"),
        F.count_if(F.col("late")).alias("n_late"),
        F.max(F.col("known").isNull()).alias("unknown"),
    )
    per_model = per_row.groupBy("model_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - F.col("n_preds")).alias("n_resent"),
        F.sum(F.col("n_preds") - F.col("n_runs")).alias("n_rescored"),
        F.sum("n_null").alias("n_null"),
        F.sum("n_nan").alias("n_nan"),
        F.sum("n_late").alias("n_late"),
        F.sum(F.when(F.col("unknown"), F.col("n_preds")).otherwise(0)).alias("n_unknown_row"),
        F.count(F.lit(1)).alias("n_rows_scored"),
    )
    registered = ctx.tables.registry.select("model_name", F.lit(True).alias("registered"))
    out = per_model.join(F.broadcast(registered), "model_name", "left")
    return out.select(
        "model_name", F.coalesce("registered", F.lit(False)).alias("registered"),
        *[F.col(c).cast("long").alias(c) for c in ("n_rows", "n_resent", "n_rescored", "n_null", "n_nan",
                                                    "n_late", "n_unknown_row", "n_rows_scored")])


def missing_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row_id missing from features, labels or audited run-0 predictions."""
    ctx = AuditContext.of(spark, data_dir)
    feats = ctx.tables.features.select("row_id").distinct().withColumn("in_features", F.lit(True))
    labels = ctx.tables.targets.select("row_id").distinct().withColumn("in_labels", F.lit(True))
    preds = (ctx.tables.log.filter((F.col("model_name") == ctx.audited_model) & (F.col("run_no") == 0))
             .select("row_id").distinct().withColumn("in_predictions", F.lit(True)))
    joined = feats.join(labels, "row_id", "full").join(preds, "row_id", "full")
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("in_features", "in_labels", "in_predictions")]
    out = joined.select("row_id", *flags)
    return out.filter(~(F.col("in_features") & F.col("in_labels") & F.col("in_predictions")))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and sentinel cells per column of the raw feature table (exact
    repeats counted once); NaN counts as null."""
    ctx = AuditContext.of(spark, data_dir)
    feats = ctx.tables.features.distinct()
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in feats.schema.fields:
        c = F.col(f.name)
        null = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            null = null | F.isnan(c)
        aggs.append(F.count_if(null).alias(f"null_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.trim(c) == "?").alias(f"sent_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"sent_{f.name}"))
    totals = feats.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"null_{f.name}").alias("n_null"),
                              F.col(f"sent_{f.name}").alias("n_sentinel")) for f in feats.schema.fields])
    out = totals.select("n", F.inline(rows))
    return out.select("column_name", "n", "n_null", "n_sentinel",
                      ((F.col("n_null") + F.col("n_sentinel")) / F.col("n")).alias("fraction_missing"))


def label_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and MAPE of the audited model against first-recorded and current labels."""
    ctx = AuditContext.of(spark, data_dir)
    first = first_labels(ctx.tables.targets).select("row_id", F.col("first_mpg").alias("first_y"))
    rows = ctx.scored.join(first, "row_id").filter(F.col("first_y").isNotNull())
    versions = F.array(
        F.struct(F.lit("first").alias("version"), F.col("first_y").alias("label")),
        F.struct(F.lit("current").alias("version"), F.col("y").alias("label")),
    )
    long = rows.select("prediction", (F.col("first_y") != F.col("y")).alias("changed"),
                       F.explode(versions).alias("v")).select("prediction", "changed", "v.*")
    err = F.col("label") - F.col("prediction")
    agg = long.groupBy("version").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(F.col("label") != 0, F.abs(err / F.col("label")))).alias("mape"),
        F.count_if(F.col("changed")).alias("n_changed"),
    )
    return agg


def suspect_labels(spark: SparkSession, data_dir: str, min_models: int = 3) -> DataFrame:
    """Vehicles whose label contradicts what the logged models agree on, to be
    measured again.

    Each model's residual is centred and scaled by that model's own errors. The
    medians over the models of a vehicle say what label they expect and how far
    the recorded one is off. Rows that fewer than `min_models` predicted are left out.
    """
    rows = materialize(regression_residuals(spark, data_dir).select("model_name", "row_id", "y", "prediction", "res"))
    usual = rows.groupBy("model_name").agg(F.avg("res").alias("bias"), F.stddev_pop("res").alias("sd")).where("sd > 0")
    z = (F.col("res") - F.col("bias")) / F.col("sd")
    judged = rows.join(F.broadcast(usual), "model_name").select(
        "row_id", "y", z.alias("z"), (F.col("prediction") + F.col("bias")).alias("expected"))
    found = judged.groupBy("row_id").agg(
        F.first("y").alias("y"), F.count(F.lit(1)).alias("n_models"), F.median("expected").alias("expected"),
        F.median("z").alias("score"), F.collect_list("z").alias("zs")).where(F.col("n_models") >= min_models)
    same = F.size(F.filter("zs", lambda x: F.signum(x) == F.signum("score")))
    return found.select("row_id", "y", "n_models", "expected", "score",
                        F.when(F.col("score") != 0, same / F.col("n_models")).alias("agreement"))


# Checks in DuckDB SQL.

LATEST_LABELS_UPSERT_SQL = f"WITH {CURRENT_LABELS_SQL} SELECT * FROM current_labels"

LATEST_PREDICTIONS_UPSERT_SQL = f"""WITH {CURRENT_PREDICTIONS_SQL}
SELECT model_name, run_no, row_id, pred_id, prediction, scored_at, n_scores FROM current_predictions"""

PREDICTION_LOG_QUALITY_SQL = f"""WITH {CURRENT_PREDICTIONS_SQL},
d AS (SELECT DISTINCT * FROM prediction_log),
raw AS (SELECT model_name, count(*) AS n_rows FROM prediction_log GROUP BY ALL),
feat AS (SELECT DISTINCT row_id FROM car_features),
per AS (SELECT model_name, count(*) AS n_dist, count_if(prediction IS NULL) AS n_null,
               count_if(isnan(prediction)) AS n_nan,
               count_if(epoch_us(received_at) - epoch_us(scored_at) > {ONE_DAY_MICROS}) AS n_late,
               count_if(row_id NOT IN (SELECT row_id FROM feat)) AS n_unknown_row,
               count(DISTINCT row_id) AS n_rows_scored FROM d GROUP BY ALL),
cur AS (SELECT model_name, count(*) AS n_cur FROM current_predictions GROUP BY ALL)
SELECT raw.model_name, raw.model_name IN (SELECT model_name FROM model_registry) AS registered, n_rows,
       n_rows - n_dist AS n_resent, n_dist - n_cur AS n_rescored, n_null, n_nan, n_late, n_unknown_row,
       n_rows_scored
FROM raw JOIN per USING (model_name) JOIN cur USING (model_name)"""

MISSING_LABEL_REPORT_SQL = """WITH
f AS (SELECT DISTINCT row_id FROM car_features), l AS (SELECT DISTINCT row_id FROM car_targets),
p AS (SELECT DISTINCT row_id FROM prediction_log WHERE run_no = 0
      AND model_name IN (SELECT model_name FROM model_registry WHERE audited)),
u AS (SELECT row_id FROM f UNION SELECT row_id FROM l UNION SELECT row_id FROM p)
SELECT row_id, row_id IN (SELECT row_id FROM f) AS in_features, row_id IN (SELECT row_id FROM l) AS in_labels,
       row_id IN (SELECT row_id FROM p) AS in_predictions
FROM u WHERE NOT (row_id IN (SELECT row_id FROM f) AND row_id IN (SELECT row_id FROM l)
                  AND row_id IN (SELECT row_id FROM p))"""

LABEL_CORRECTION_IMPACT_SQL = f"""WITH {SCORED_SQL},
firsts AS (SELECT row_id, mpg AS first_y FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY recorded_at ASC, (mpg IS NOT NULL) DESC, mpg DESC,
                               high_emission DESC) AS rn
  FROM (SELECT DISTINCT row_id, mpg, high_emission, recorded_at FROM car_targets)) WHERE rn = 1),
rows AS (SELECT s.y, s.prediction, f.first_y FROM scored s JOIN firsts f USING (row_id) WHERE f.first_y IS NOT NULL),
long AS (SELECT 'first' AS version, first_y AS label, prediction, first_y <> y AS changed FROM rows
         UNION ALL SELECT 'current', y, prediction, first_y <> y FROM rows)
SELECT version, count(*) AS n, avg(abs(label - prediction)) AS mae,
       avg(CASE WHEN label <> 0 THEN abs((label - prediction) / label) END) AS mape, count_if(changed) AS n_changed
FROM long GROUP BY version"""

MISSING_PROFILE_SQL = """WITH f AS (SELECT DISTINCT * FROM car_features), n AS (SELECT count(*) AS n FROM f),
c AS (
  SELECT 'row_id' AS column_name, count_if(row_id IS NULL) AS n_null, 0 AS n_sentinel FROM f
  UNION ALL SELECT 'cylinders', count_if(cylinders IS NULL), 0 FROM f
  UNION ALL SELECT 'displacement', count_if(displacement IS NULL OR isnan(displacement)), 0 FROM f
  UNION ALL SELECT 'horsepower', count_if(horsepower IS NULL), count_if(trim(horsepower) = '?') FROM f
  UNION ALL SELECT 'weight', count_if(weight IS NULL), 0 FROM f
  UNION ALL SELECT 'acceleration', count_if(acceleration IS NULL OR isnan(acceleration)), 0 FROM f
  UNION ALL SELECT 'model_year', count_if(model_year IS NULL), 0 FROM f
  UNION ALL SELECT 'origin', count_if(origin IS NULL), 0 FROM f
  UNION ALL SELECT 'car_name', count_if(car_name IS NULL), count_if(trim(car_name) = '?') FROM f
  UNION ALL SELECT 'split', count_if(split IS NULL), count_if(trim(split) = '?') FROM f
  UNION ALL SELECT 'loaded_at', count_if(loaded_at IS NULL), 0 FROM f)
SELECT column_name, n, n_null, n_sentinel::BIGINT AS n_sentinel, (n_null + n_sentinel) / n AS fraction_missing FROM c, n"""

SUSPECT_LABELS_SQL = f"""WITH r AS ({REGRESSION_RESIDUALS_SQL}),
m AS (SELECT model_name, avg(res) AS bias, stddev_pop(res) AS sd FROM r GROUP BY model_name),
z AS (SELECT row_id, y, prediction + bias AS e, (res - bias) / sd AS z FROM r JOIN m USING (model_name) WHERE sd > 0),
s AS (SELECT row_id, any_value(y) AS y, count(*) AS n_models, median(e) AS expected, median(z) AS score FROM z GROUP BY row_id)
SELECT s.row_id, any_value(s.y) AS y, any_value(n_models) AS n_models, any_value(expected) AS expected, any_value(score) AS score,
       CASE WHEN any_value(score) <> 0 THEN avg((sign(z) = sign(score))::INTEGER) END AS agreement
FROM s JOIN z USING (row_id) WHERE n_models >= 3 GROUP BY s.row_id"""
