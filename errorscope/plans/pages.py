"""The jobs behind whole pages and reports: the risk page refresh, the row
explanation page, and the full written assessment."""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorscope.operators import prep
from errorscope.operators.density import exceedance_table
from errorscope.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from errorscope.operators.trees import explain, load_gbt
from errorscope.plans import (
    challengers,
    collinearity,
    grids,
    leaderboard,
    models,
    risk,
    scored,
    stress,
    tuning,
)
from errorscope.plans.context import AuditContext
from errorscope.session import checkpoint_dir, materialize, sized_for_fits

SEED = 42
DASHBOARD_THRESHOLD = 0.2
STEPS_AT_A_TIME = 4
SURROGATE_TREES, SURROGATE_DEPTH, SURROGATE_RATE = 100, 5, 0.1

PANEL_SCHEMA = "panel string, name string, x_bin int, y_bin int, value double, imputed boolean"


def _dashboard_panels(spark: SparkSession, data_dir: str, threshold: float) -> dict[str, DataFrame]:
    ctx = AuditContext.of(spark, data_dir)
    exc = exceedance_table(ctx.scored, "mape", [threshold], risk.BANDWIDTH, with_grid=False)
    drivers = models.error_driver_importance(spark, ctx)
    heat = grids.risk_heatmap(spark, ctx)
    return {"exceedance": exc, "drivers": drivers, "heatmap": heat}


def risk_dashboard_refresh(spark: SparkSession, data_dir: str, threshold: float = DASHBOARD_THRESHOLD) -> DataFrame:
    """Everything the risk page shows, as one long table: the exceedance
    probability at the chosen threshold (smoothed and empirical), the error-
    driver importances, and the imputed heatmap cells."""
    p = _dashboard_panels(spark, data_dir, threshold)
    exc = p["exceedance"].select(F.explode(F.array(
        F.struct(F.lit("exceedance").alias("panel"), F.lit("probability").alias("name"),
                 F.col("probability").alias("value")),
        F.struct(F.lit("exceedance").alias("panel"), F.lit("empirical_probability").alias("name"),
                 F.col("empirical_probability").alias("value")))).alias("r")).select("r.*")
    exc = exc.select("panel", "name", F.lit(None).cast("int").alias("x_bin"), F.lit(None).cast("int").alias("y_bin"),
                     "value", F.lit(None).cast("boolean").alias("imputed"))
    drv = p["drivers"].select(F.lit("drivers").alias("panel"), F.col("feature").alias("name"),
                              F.lit(None).cast("int").alias("x_bin"), F.lit(None).cast("int").alias("y_bin"),
                              F.col("mean_abs_shap").alias("value"), F.lit(None).cast("boolean").alias("imputed"))
    heat = p["heatmap"].select(F.lit("heatmap").alias("panel"), F.lit("mape").alias("name"), "x_bin", "y_bin",
                               "value", "imputed")
    return exc.unionByName(drv).unionByName(heat)


def refresh_risk_dashboard(spark: SparkSession, data_dir: str, out_dir: str,
                           threshold: float = DASHBOARD_THRESHOLD) -> dict[str, str]:
    """Writes each panel's table under `out_dir`."""
    paths = {}
    for name, df in _dashboard_panels(spark, data_dir, threshold).items():
        paths[name] = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def _audited_rows(ctx: AuditContext) -> DataFrame:
    preds = ctx.audited_predictions.filter(F.col("prediction").isNotNull()).select("row_id", "prediction")
    return ctx.clean_features.join(preds, "row_id")


def row_explanation_page(spark: SparkSession, data_dir: str, row_ids: list[int] | None = None) -> DataFrame:
    """How each feature moves the audited model's prediction for chosen rows.

    The audited model is known only by its logged predictions, so boosted
    trees are fitted to reproduce them from the features (a surrogate) and
    their exact Shapley values give the waterfall from base value to the
    surrogate's output; the logged prediction is shown beside it. The surrogate
    learns from training rows. Without `row_ids`, every row is explained.
    """
    ctx = AuditContext.of(spark, data_dir)
    rows = materialize(_audited_rows(ctx))
    train = rows.filter(F.col("split") == "train")
    enc = prep.EncoderModel(prep.column_moments(train, NUMERIC_FEATURES), prep.category_levels(train, CATEGORICAL_FEATURES))
    wide = enc.transform(rows.withColumnRenamed("prediction", "logged"), ["row_id", "split", "logged"])
    assembled = VectorAssembler(inputCols=enc.feature_names, outputCol="features").transform(wide.filter(F.col("split") == "train"))
    model = GBTRegressor(featuresCol="features", labelCol="logged", maxIter=SURROGATE_TREES,
                         maxDepth=SURROGATE_DEPTH, stepSize=SURROGATE_RATE, seed=SEED).fit(sized_for_fits(assembled))
    trees = load_gbt(spark, model, f"{checkpoint_dir(spark).rstrip('/')}/surrogate-{uuid.uuid4().hex}")
    chosen = wide if row_ids is None else wide.filter(F.col("row_id").isin(list(row_ids)))
    return explain(chosen, trees, enc.feature_names, keep="logged").withColumnRenamed("logged", "prediction")


ASSESSMENT = {
    "scored_table": scored.prepare_scored_table,
    "exceedance_report": risk.exceedance_report,
    "residual_distributions": risk.residual_distributions,
    "residual_model": models.residual_model,
    "high_error_classifier": models.high_error_classifier,
    "tree_attributions": models.tree_attributions,
    "error_driver_importance": models.error_driver_importance,
    "regressor_leaderboard": challengers.regressor_leaderboard,
    "logged_model_leaderboard": leaderboard.logged_model_leaderboard,
    "tune_model": tuning.tune_model,
    "compare_models": leaderboard.compare_models,
    "variance_inflation": collinearity.variance_inflation,
    "correlation_matrix": collinearity.correlation_matrix,
    "missing_stress_test": stress.missing_stress_test,
    "outlier_stress_test": stress.outlier_stress_test,
    "sensitivity_coefficients": stress.sensitivity_coefficients,
    "error_by_categories": grids.error_by_categories,
    "error_grid_pivot": grids.error_grid_pivot,
    "impute_grid_percentile": grids.impute_grid_percentile,
    "risk_heatmap": grids.risk_heatmap,
}


def full_model_assessment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs every step of the written assessment and saves each result table
    as parquet under `out_dir` (by default a new folder in the shared
    checkpoint folder). Returns the index: table, rows, seconds, path.

    The steps share one scored table, the residual model and the experiment
    logs, and some run at a time; a step's seconds include waiting for what it shares.
    """
    out_dir = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/assessment-{uuid.uuid4().hex}"
    ctx = AuditContext.of(spark, data_dir)

    def run(name: str) -> tuple[str, int, float, str]:
        start = time.time()
        path = f"{out_dir}/{name}"
        ASSESSMENT[name](spark, ctx).write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), round(time.time() - start, 3), path

    with ThreadPoolExecutor(max_workers=STEPS_AT_A_TIME) as pool:
        index = list(pool.map(run, ASSESSMENT))
    return spark.createDataFrame(index, "table string, rows bigint, seconds double, path string")
