"""Shape of the audited model's errors: Q-Q points, box statistics per level,
polynomial trends against each feature and the worst rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from errorscope.functions.normal import norm_ppf, norm_ppf_sql
from errorscope.functions.quantiles import quantile_map
from errorscope.functions.ranking import global_rank
from errorscope.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from errorscope.operators.prep import long_values
from errorscope.plans.context import SCORED_SQL, AuditContext

TREND_DEGREE = 5


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted residuals against standard normal quantiles at i/(n + 1)."""
    scored = AuditContext.of(spark, data_dir).scored
    long = long_values(scored, ["res", "mape"]).filter(F.col("value").isNotNull())
    ranked = global_rank(long, ["column_name"], "value")
    counts = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    out = ranked.join(F.broadcast(counts), "column_name")
    p = F.col("rank") / (F.col("n") + 1)
    return out.select("column_name", F.col("rank").cast("long").alias("rank"), "value",
                      norm_ppf(p).alias("theoretical"))


def error_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of absolute error per level."""
    scored = AuditContext.of(spark, data_dir).scored
    long = scored.select("abs_res", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("level")) for c in CATEGORICAL_FEATURES
    ])).alias("g")).select("g.*", F.col("abs_res").alias("value")).filter(F.col("level").isNotNull())
    q = quantile_map(long, "value", [0.25, 0.5, 0.75], ["column_name", "level"])
    q = q.select("column_name", "level", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                 F.col("q2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.withColumns({"f_lo": F.col("q1") - 1.5 * iqr, "f_hi": F.col("q3") + 1.5 * iqr})
    v = F.col("value")
    whiskers = long.join(fences.select("column_name", "level", "f_lo", "f_hi"), ["column_name", "level"]).groupBy(
        "column_name", "level").agg(
        F.min(F.when(v >= F.col("f_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("f_hi"), v)).alias("whisker_high"),
        F.count_if((v < F.col("f_lo")) | (v > F.col("f_hi"))).alias("n_outliers"),
    )
    return q.join(whiskers, ["column_name", "level"]).select(
        "column_name", "level", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def residual_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-5 least-squares polynomial of res on each standardised numeric
    feature, from power sums aggregated in one pass per column set."""
    scored = AuditContext.of(spark, data_dir).scored
    return polynomial_trends(scored, "res", NUMERIC_FEATURES, TREND_DEGREE)


def polynomial_trends(df: DataFrame, response: str, columns, degree: int) -> DataFrame:
    rows = df.select(response, *columns).filter(F.col(response).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"),
                 F.count_distinct(c).alias(f"d_{c}")]
    base = rows.agg(*aggs).first()
    power_aggs = []
    for c in columns:
        mean, sd = base[f"m_{c}"], base[f"s_{c}"]
        z = (F.col(c) - F.lit(mean)) / F.lit(sd if sd else 1.0)
        present = F.col(c).isNotNull()
        for k in range(2 * degree + 1):
            power_aggs.append(F.sum(F.when(present, F.pow(z, k))).alias(f"z{k}_{c}"))
        for k in range(degree + 1):
            power_aggs.append(F.sum(F.when(present, F.pow(z, k) * F.col(response))).alias(f"zy{k}_{c}"))
    moments = rows.agg(*power_aggs).first()
    out = []
    for c in columns:
        if base[f"d_{c}"] < degree + 1:
            out += [(c, d, None) for d in range(degree + 1)]
            continue
        g = np.array([[moments[f"z{i + j}_{c}"] for j in range(degree + 1)] for i in range(degree + 1)])
        zy = np.array([moments[f"zy{k}_{c}"] for k in range(degree + 1)])
        coef = np.linalg.solve(g, zy)
        out += [(c, d, float(coef[d])) for d in range(degree + 1)]
    return df.sparkSession.createDataFrame(out, "column_name string, degree int, coefficient double")


def worst_error_rows(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k rows with the largest absolute error, ties by smaller row_id;
    a distributed top-k, then a rank over the k rows."""
    scored = AuditContext.of(spark, data_dir).scored
    top = scored.orderBy(F.col("abs_res").desc(), F.col("row_id").asc()).limit(k)
    w = Window.orderBy(F.col("abs_res").desc(), F.col("row_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "row_id", "weight", "horsepower", "y",
                      "prediction", "abs_res", "mape")


# Checks in DuckDB SQL.

QQ_POINTS_SQL = f"""WITH {SCORED_SQL},
long AS (SELECT 'res' AS column_name, res AS value FROM scored UNION ALL SELECT 'mape', mape FROM scored),
r AS (SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY value) AS rank, value,
             count(*) OVER (PARTITION BY column_name) AS n FROM long WHERE value IS NOT NULL)
SELECT column_name, rank, value, {norm_ppf_sql('rank / (n + 1)')} AS theoretical FROM r"""

ERROR_BOX_STATS_SQL = f"""WITH {SCORED_SQL},
long AS (SELECT 'cylinders' AS column_name, cylinders::BIGINT AS level, abs_res AS v FROM scored
         UNION ALL SELECT 'model_year', model_year, abs_res FROM scored
         UNION ALL SELECT 'origin', origin, abs_res FROM scored),
q AS (SELECT column_name, level, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM long GROUP BY ALL)
SELECT q.column_name, q.level, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median,
       any_value(q3) AS q3,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS whisker_low,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS whisker_high,
       count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN long USING (column_name, level) GROUP BY q.column_name, q.level"""

WORST_ERROR_ROWS_SQL = f"""WITH {SCORED_SQL}
SELECT (row_number() OVER (ORDER BY abs_res DESC, row_id))::INTEGER AS rank, row_id, weight, horsepower, y, prediction,
       abs_res, mape FROM scored ORDER BY abs_res DESC, row_id LIMIT 100"""
