"""Per-model metrics over the current predictions of every logged model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorscope.functions.ranking import utc_date
from errorscope.operators import metrics as m
from errorscope.plans.context import CURRENT_LABELS_SQL, CURRENT_PREDICTIONS_SQL, MODEL_PAIRS_SQL, AuditContext
from errorscope.plans.scored import classification_residuals, regression_residuals

QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy
QUANTILE_ACCURACY = 20_000
# relative standard deviation of the distinct-count sketch
DISTINCT_RSD = 0.005


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE, R² and MAPE per regression model."""
    res = regression_residuals(spark, data_dir)
    return m.regression_metrics(res, ["model_name"]).select(
        "model_name", "n", "mae", "mse", "rmse", "r2", "mape", "n_zero_y")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.confusion_counts(classification_residuals(spark, data_dir), ["model_name"])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.classification_metrics(classification_residuals(spark, data_dir), ["model_name"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.roc_points(classification_residuals(spark, data_dir), ["model_name"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.roc_auc(classification_residuals(spark, data_dir), ["model_name"])


def brier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.brier_scores(classification_residuals(spark, data_dir), ["model_name"])


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, P90 and P99 of absolute error per regression model;
    mergeable sketches, so a hot model costs no more than any other."""
    res = regression_residuals(spark, data_dir)
    agg = res.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("abs_res", list(QUANTILES), QUANTILE_ACCURACY).alias("qs"),
    )
    return agg.select("model_name", F.posexplode("qs").alias("i", "value"), "n").select(
        "model_name", F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        "n", "value")


def approx_vehicles_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximately distinct vehicles per model and UTC month."""
    log = AuditContext.of(spark, data_dir).tables.log
    month = F.trunc(utc_date(F.col("scored_at")), "month")
    return log.groupBy("model_name", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("row_id", DISTINCT_RSD).alias("approx_vehicles"),
    )


# Checks in DuckDB SQL.

_REG_SQL = f"""WITH {CURRENT_LABELS_SQL},{CURRENT_PREDICTIONS_SQL},{MODEL_PAIRS_SQL},
r AS (SELECT model_name, row_id, mpg AS y, prediction, mpg - prediction AS res
      FROM model_pairs WHERE task = 'regression' AND prediction IS NOT NULL AND mpg IS NOT NULL)"""

REGRESSION_METRICS_SQL = f"""{_REG_SQL}
SELECT model_name, count(*) AS n, avg(abs(res)) AS mae, avg(res * res) AS mse, sqrt(avg(res * res)) AS rmse,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg(res * res) / var_pop(y) END AS r2,
       avg(CASE WHEN y <> 0 THEN abs(res / y) END) AS mape, count_if(y = 0) AS n_zero_y
FROM r GROUP BY model_name"""

_CLS_SQL = f"""WITH {CURRENT_LABELS_SQL},{CURRENT_PREDICTIONS_SQL},{MODEL_PAIRS_SQL},
c AS (SELECT model_name, row_id, high_emission AS y, prediction AS score
      FROM model_pairs WHERE task = 'classification' AND prediction IS NOT NULL AND high_emission IS NOT NULL)"""

CONFUSION_MATRIX_SQL = f"""{_CLS_SQL},
cells AS (SELECT * FROM (VALUES (1, 1), (1, 0), (0, 1), (0, 0)) v(actual, predicted))
SELECT model_name, actual, predicted,
       count_if(c.y = cells.actual AND (CASE WHEN c.score > 0.5 THEN 1 ELSE 0 END) = cells.predicted) AS n
FROM c, cells GROUP BY model_name, actual, predicted"""

CLASSIFICATION_METRICS_SQL = f"""{_CLS_SQL},
k AS (SELECT model_name, count(*) AS n,
             count_if(y = 1 AND score > 0.5)::DOUBLE AS tp, count_if(y = 1 AND NOT score > 0.5)::DOUBLE AS fn,
             count_if(y <> 1 AND score > 0.5)::DOUBLE AS fp, count_if(y <> 1 AND NOT score > 0.5)::DOUBLE AS tn
      FROM c GROUP BY model_name),
r AS (SELECT model_name, n, (tp + tn) / n AS accuracy,
             CASE WHEN tp + fn <> 0 THEN tp / (tp + fn) END AS sensitivity,
             CASE WHEN tn + fp <> 0 THEN tn / (tn + fp) END AS specificity,
             CASE WHEN tp + fp <> 0 THEN tp / (tp + fp) END AS precision FROM k)
SELECT model_name, n, accuracy, (sensitivity + specificity) / 2 AS balanced_accuracy, sensitivity, specificity,
       precision,
       CASE WHEN precision + sensitivity <> 0 THEN 2 * precision * sensitivity / (precision + sensitivity) END AS f1
FROM r"""

ROC_CURVE_SQL = f"""{_CLS_SQL},
g AS (SELECT model_name, score AS threshold, count_if(y = 1) AS pos, count_if(y <> 1) AS neg FROM c GROUP BY ALL),
w AS (SELECT *, sum(pos) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS cp,
                sum(neg) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS cn,
                sum(pos) OVER (PARTITION BY model_name) AS P, sum(neg) OVER (PARTITION BY model_name) AS N FROM g)
SELECT model_name, threshold, CASE WHEN N <> 0 THEN cn / N END AS fpr, CASE WHEN P <> 0 THEN cp / P END AS tpr FROM w"""

ROC_AUC_SQL = f"""{_CLS_SQL},
g AS (SELECT model_name, score AS threshold, count_if(y = 1) AS pos, count_if(y <> 1) AS neg FROM c GROUP BY ALL),
w AS (SELECT *, sum(pos) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS cp FROM g)
SELECT model_name, sum(pos) AS n_pos, sum(neg) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (cp - pos + pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM w GROUP BY model_name"""

BRIER_SCORES_SQL = f"""{_CLS_SQL}
SELECT model_name, count(*) AS n, avg((y - score) * (y - score)) AS brier_score FROM c GROUP BY model_name"""
