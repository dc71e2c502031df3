"""Which features drive the predictions? Jobs over the stored linear models:
scoring, exact per-row attributions, importance rankings and waterfalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from errorscope.functions.quantiles import quantile_map
from errorscope.functions.stats import safe_corr
from errorscope.operators.linear import attributions_long, background_means, load_models, predictions_long
from errorscope.plans.context import SCORED_SQL, AuditContext
from errorscope.plans.distributions import worst_error_rows
from errorscope.session import materialize
from errorscope.sources.tables import collect_small

EXPLAINED_MODEL = "fleet_ridge"


def _models(ctx: AuditContext):
    return load_models(ctx.tables.terms, ctx.scored.columns)


def _tasks(ctx: AuditContext) -> dict[str, str]:
    rows = collect_small(ctx.tables.registry.select("model_name", "task"), "model_registry")
    return {r.model_name: r.task for r in rows}


def linear_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored linear model scored on the clean feature rows."""
    ctx = AuditContext.of(spark, data_dir)
    return predictions_long(ctx.scored, _models(ctx), _tasks(ctx))


def linear_attributions_frame(ctx: AuditContext, models=None) -> DataFrame:
    models = models or _models(ctx)
    means = background_means(ctx.scored, models)
    return attributions_long(ctx.scored, models, means)


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row and term: value, contribution relative to the average row, and
    the base value (the score of the average row)."""
    return linear_attributions_frame(AuditContext.of(spark, data_dir))


def importance_frame(attr: DataFrame) -> DataFrame:
    agg = attr.groupBy("model_name", "term").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    w = Window.partitionBy("model_name").orderBy(F.col("mean_abs_contribution").desc(), F.col("term"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of each linear model ranked by mean absolute contribution."""
    return importance_frame(linear_attributions(spark, data_dir))


def attribution_summary(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Contribution quartiles and value-contribution correlation of each
    model's ten most important terms."""
    attr = linear_attributions(spark, data_dir)
    # One row per term, joined three times: each would go through all contributions again.
    ranks = materialize(importance_frame(attr).filter(F.col("rank") <= top).select("model_name", "term", "rank"))
    sel = attr.join(F.broadcast(ranks), ["model_name", "term"])
    q = quantile_map(sel, "contribution", [0.25, 0.5, 0.75], ["model_name", "term"])
    stats = sel.groupBy("model_name", "term").agg(
        F.min("contribution").alias("min_contribution"), F.max("contribution").alias("max_contribution"),
        safe_corr("value", "contribution").alias("corr_value_contribution"))
    out = ranks.join(q, ["model_name", "term"]).join(stats, ["model_name", "term"])
    return out.select("model_name", "term", "rank", "n", "min_contribution", F.col("q0").alias("q1"),
                      F.col("q1").alias("median"), F.col("q2").alias("q3"), "max_contribution",
                      "corr_value_contribution")


def attribution_dependence(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Value and contribution of every row for each model's three top terms."""
    attr = linear_attributions(spark, data_dir)
    ranks = importance_frame(attr).filter(F.col("rank") <= top).select("model_name", "term", "rank")
    return attr.join(F.broadcast(ranks), ["model_name", "term"]).select(
        "model_name", "term", "row_id", "rank", "value", "contribution")


def explain_rows_linear(spark: SparkSession, data_dir: str, n_rows: int = 20) -> DataFrame:
    """Waterfall of the ridge model's prediction for the twenty worst rows."""
    ctx = AuditContext.of(spark, data_dir)
    worst = worst_error_rows(spark, data_dir).filter(F.col("rank") <= n_rows).select("row_id")
    models = {k: v for k, v in _models(ctx).items() if k == EXPLAINED_MODEL}
    means = background_means(ctx.scored, models)
    attr = attributions_long(ctx.scored.join(F.broadcast(worst), "row_id"), models, means)
    return waterfall(attr)


def waterfall(attr: DataFrame) -> DataFrame:
    """Steps from base value to prediction, largest contribution first."""
    w = Window.partitionBy("row_id").orderBy(F.abs("contribution").desc(), F.col("term"))
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    steps = attr.select("row_id", "term", "value", "contribution", "base_value",
                        F.row_number().over(w).cast("int").alias("step"),
                        F.sum("contribution").over(cum).alias("_cum"))
    return steps.select("row_id", "step", "term", "value", "contribution",
                        (F.col("base_value") + F.col("_cum") - F.col("contribution")).alias("start"),
                        (F.col("base_value") + F.col("_cum")).alias("end"))


def top_source_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked terms mapped to their source columns; each column keeps its best
    position, importances are not summed."""
    imp = feature_importance(spark, data_dir)
    src = imp.withColumn("source_column", F.substring_index("term", "=", 1))
    best = src.groupBy("model_name", "source_column").agg(
        F.min("rank").alias("first_rank"), F.min_by("term", "rank").alias("top_term"))
    w = Window.partitionBy("model_name").orderBy("first_rank")
    return best.withColumn("source_rank", F.row_number().over(w).cast("int")).select(
        "model_name", "source_column", F.col("first_rank").cast("int").alias("first_rank"), "top_term",
        "source_rank")


def score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE and MAE of every linear regression model on the test rows."""
    ctx = AuditContext.of(spark, data_dir)
    tasks = _tasks(ctx)
    models = {k: v for k, v in _models(ctx).items() if tasks.get(k) == "regression"}
    test = ctx.scored.filter(F.col("split") == "test")
    preds = predictions_long(test, models, tasks, keep=["y"])
    err = F.col("y") - F.col("prediction")
    return preds.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("y") != 0, F.abs(err) / F.abs(F.col("y")))).alias("mape"),
        F.avg(F.abs(err)).alias("mae"))


# Checks in DuckDB SQL.

_TERMS_SQL = f"""WITH {SCORED_SQL},
terms AS (SELECT model_name, term, weight, CASE WHEN term LIKE '%=%' THEN split_part(term, '=', 1) ELSE term END AS col,
                 CASE WHEN term LIKE '%=%' THEN split_part(term, '=', 2)::BIGINT END AS level FROM linear_terms),
long AS (UNPIVOT (SELECT row_id, split, y, displacement, horsepower, weight::DOUBLE AS weight, acceleration,
                         model_year::DOUBLE AS model_year, cylinders::DOUBLE AS cylinders, origin::DOUBLE AS origin
                  FROM scored)
         ON displacement, horsepower, weight, acceleration, model_year, cylinders, origin INTO NAME col VALUE x),
vals AS (SELECT t.model_name, t.term, t.weight, l.row_id, l.split, l.y,
                CASE WHEN t.level IS NULL THEN l.x ELSE (CASE WHEN l.x = t.level THEN 1.0 ELSE 0.0 END) END AS value
         FROM terms t JOIN long l ON l.col = t.col),
intercepts AS (SELECT model_name, sum(weight) AS b FROM terms WHERE term = 'intercept' GROUP BY ALL),
scores AS (SELECT v.model_name, v.row_id, any_value(v.split) AS split, any_value(v.y) AS y,
                  coalesce(any_value(i.b), 0) + sum(v.weight * v.value) AS score
           FROM vals v LEFT JOIN intercepts i USING (model_name) GROUP BY v.model_name, v.row_id),
preds AS (SELECT s.*, CASE WHEN r.task = 'classification' THEN 1 / (1 + exp(-score)) ELSE score END AS prediction
          FROM scores s JOIN model_registry r USING (model_name))"""

LINEAR_MODEL_PREDICTIONS_SQL = f"{_TERMS_SQL} SELECT model_name, row_id, prediction FROM preds"

_ATTR_SQL = f"""{_TERMS_SQL},
means AS (SELECT model_name, term, avg(value) AS m FROM vals GROUP BY ALL),
base AS (SELECT model_name, coalesce(any_value(i.b), 0) + sum(weight * m) AS base_value
         FROM means JOIN terms USING (model_name, term) LEFT JOIN intercepts i USING (model_name) GROUP BY model_name),
attr AS (SELECT v.model_name, v.row_id, v.term, v.value, v.weight * (v.value - means.m) AS contribution, base.base_value
         FROM vals v JOIN means USING (model_name, term) JOIN base USING (model_name))"""

LINEAR_ATTRIBUTIONS_SQL = f"{_ATTR_SQL} SELECT * FROM attr"

FEATURE_IMPORTANCE_SQL = f"""{_ATTR_SQL}
SELECT model_name, term, avg(abs(contribution)) AS mean_abs_contribution,
       (row_number() OVER (PARTITION BY model_name ORDER BY avg(abs(contribution)) DESC, term))::INTEGER AS rank
FROM attr GROUP BY model_name, term"""

SCORE_MODELS_SQL = f"""{_TERMS_SQL}
SELECT model_name, count(*) AS n, avg(CASE WHEN y <> 0 THEN abs(y - prediction) / abs(y) END) AS mape,
       avg(abs(y - prediction)) AS mae
FROM preds JOIN model_registry USING (model_name) WHERE task = 'regression' AND split = 'test' GROUP BY model_name"""

ATTRIBUTION_DEPENDENCE_SQL = f"""{_ATTR_SQL},
imp AS (SELECT model_name, term,
               row_number() OVER (PARTITION BY model_name ORDER BY avg(abs(contribution)) DESC, term) AS rank
        FROM attr GROUP BY model_name, term)
SELECT a.model_name, a.term, a.row_id, imp.rank::INTEGER AS rank, a.value, a.contribution
FROM attr a JOIN imp USING (model_name, term) WHERE imp.rank <= 3"""

ATTRIBUTION_SUMMARY_SQL = f"""{_ATTR_SQL},
imp AS (SELECT model_name, term,
               row_number() OVER (PARTITION BY model_name ORDER BY avg(abs(contribution)) DESC, term) AS rank
        FROM attr GROUP BY model_name, term)
SELECT a.model_name, a.term, any_value(imp.rank)::INTEGER AS rank, count(*) AS n,
       min(a.contribution) AS min_contribution, quantile_cont(a.contribution, 0.25) AS q1,
       quantile_cont(a.contribution, 0.5) AS median, quantile_cont(a.contribution, 0.75) AS q3,
       max(a.contribution) AS max_contribution,
       CASE WHEN var_pop(a.value) > 0 AND var_pop(a.contribution) > 0
            THEN covar_pop(a.value, a.contribution) / sqrt(var_pop(a.value) * var_pop(a.contribution)) END
         AS corr_value_contribution
FROM attr a JOIN imp USING (model_name, term) WHERE imp.rank <= 10 GROUP BY a.model_name, a.term"""

TOP_SOURCE_FEATURES_SQL = f"""{_ATTR_SQL},
imp AS (SELECT model_name, term,
               row_number() OVER (PARTITION BY model_name ORDER BY avg(abs(contribution)) DESC, term) AS rank
        FROM attr GROUP BY model_name, term),
src AS (SELECT model_name, split_part(term, '=', 1) AS source_column, min(rank) AS first_rank,
               arg_min(term, rank) AS top_term FROM imp GROUP BY ALL)
SELECT model_name, source_column, first_rank::INTEGER AS first_rank, top_term,
       (row_number() OVER (PARTITION BY model_name ORDER BY first_rank))::INTEGER AS source_rank FROM src"""

EXPLAIN_ROWS_LINEAR_SQL = f"""{_ATTR_SQL},
worst AS (SELECT row_id FROM scored ORDER BY abs_res DESC, row_id LIMIT 20),
a AS (SELECT attr.* FROM attr JOIN worst USING (row_id) WHERE model_name = '{EXPLAINED_MODEL}'),
s AS (SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY abs(contribution) DESC, term) AS step,
             term, value, contribution, base_value FROM a),
c AS (SELECT *, sum(contribution) OVER (PARTITION BY row_id ORDER BY step
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM s)
SELECT row_id, step::INTEGER AS step, term, value, contribution, base_value + cum - contribution AS start,
       base_value + cum AS "end" FROM c"""
