"""Do the vehicles arriving now still resemble those the model learned from?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorscope.functions.ranking import running_totals, utc_date
from errorscope.operators.features import (
    CATEGORICAL_FEATURES,
    MODEL_FEATURES,
    parse_number,
    unique_features,
)
from errorscope.plans.context import CURRENT_LABELS_SQL, CURRENT_PREDICTIONS_SQL, AuditContext
from errorscope.session import materialize

COMPARED = (*MODEL_FEATURES, "prediction", "mpg", "abs_res")


def distances(counts: DataFrame, categorical: list[str]) -> DataFrame:
    """(column_name, period, distance) between each period's values and the
    reference's, from counts (column_name, value, period, n) in which a null
    period is the reference. Values are not null.

    Categorical columns: half the summed differences of the shares, which equals
    the sum of the period's surpluses. Others: the largest difference between
    the two cumulative shares. Between two values of a period its own share
    stands still while the reference's only rises, so the largest difference
    lies at one of the period's values, just before or at it.
    """
    reference = F.sum(F.when(F.col("period").isNull(), F.col("n")).otherwise(0))
    periods = F.collect_list(F.when(F.col("period").isNotNull(), F.struct("period", "n")))
    by_value = counts.groupBy("column_name", "value").agg(reference.alias("ref"), periods.alias("periods"))
    ranked = running_totals(by_value, ["column_name"], "value", {"ref": F.col("ref")})
    cells = ranked.select("column_name", "value", "ref", "cum_ref", F.inline("periods"))
    cells = running_totals(cells.withColumn("key", F.struct("column_name", "period")), ["key"], "value", {"n": F.col("n")})
    totals = counts.groupBy("column_name", "period").agg(F.sum("n").alias("total"))
    cells = (cells.join(F.broadcast(totals.where("period IS NOT NULL")), ["column_name", "period"])
             .join(F.broadcast(totals.where("period IS NULL").select("column_name", F.col("total").alias("ref_total"))), "column_name"))
    at = F.abs(F.col("cum_n") / F.col("total") - F.col("cum_ref") / F.col("ref_total"))
    before = F.abs((F.col("cum_n") - F.col("n")) / F.col("total") - (F.col("cum_ref") - F.col("ref")) / F.col("ref_total"))
    surplus = F.greatest(F.lit(0.0), F.col("n") / F.col("total") - F.col("ref") / F.col("ref_total"))
    return cells.groupBy("column_name", "period").agg(
        F.when(F.col("column_name").isin(categorical), F.least(F.lit(1.0), F.sum(surplus)))
        .otherwise(F.max(F.greatest(at, before))).alias("distance"))


def drift_since_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's test vehicles against all training vehicles: features,
    prediction, label and absolute error of the audited model.

    Rows are reduced to counts of equal values first; all columns and months
    are then ranked together.
    """
    ctx = AuditContext.of(spark, data_dir)
    vehicles = unique_features(ctx.tables.features.where("split IN ('train', 'test')")
                               .select("row_id", "split", "loaded_at", *MODEL_FEATURES))
    rows = (vehicles.withColumn("horsepower", parse_number(F.col("horsepower")))
            .join(ctx.audited_predictions.select("row_id", "prediction"), "row_id", "left")
            .join(ctx.labels.select("row_id", "mpg"), "row_id", "left")
            .withColumn("abs_res", F.abs(F.col("mpg") - F.col("prediction"))))
    month = F.when(F.col("split") == "test", F.trunc(utc_date(F.col("loaded_at")), "month"))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in COMPARED])
    counts = materialize(rows.where("split = 'train' OR loaded_at IS NOT NULL").select(month.alias("period"), F.inline(values))
                         .groupBy("column_name", "value", "period").agg(F.count(F.lit(1)).alias("n")))
    known = F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0))
    shares = counts.groupBy("column_name", "period").agg(known.alias("n"), (1 - known / F.sum("n")).alias("nulls"))
    reference = shares.where("period IS NULL").select("column_name", F.col("nulls").alias("ref_nulls"))
    found = distances(counts.where("value IS NOT NULL"), list(CATEGORICAL_FEATURES))
    return (shares.where("period IS NOT NULL").join(F.broadcast(reference), "column_name", "left")
            .join(found, ["column_name", "period"], "left")
            .select(F.col("period").alias("month"), "column_name", "n", (F.col("nulls") - F.col("ref_nulls")).alias("null_change"), "distance"))


# Check in DuckDB SQL: both cumulative shares at every value of a column.

DRIFT_SINCE_TRAINING_SQL = f"""WITH {CURRENT_LABELS_SQL},{CURRENT_PREDICTIONS_SQL},
wide AS (
  SELECT CASE WHEN split = 'test' THEN date_trunc('month', loaded_at AT TIME ZONE 'UTC')::DATE END AS month,
         cylinders::DOUBLE AS cylinders, displacement, CASE WHEN trim(horsepower) <> '?' THEN TRY_CAST(trim(horsepower) AS DOUBLE) END AS horsepower,
         weight::DOUBLE AS weight, acceleration, model_year::DOUBLE AS model_year, origin::DOUBLE AS origin,
         p.prediction, l.mpg, abs(l.mpg - p.prediction) AS abs_res
  FROM (SELECT DISTINCT * FROM car_features WHERE split IN ('train', 'test')) f
  LEFT JOIN (SELECT row_id, prediction FROM current_predictions JOIN model_registry USING (model_name) WHERE audited AND run_no = 0) p USING (row_id)
  LEFT JOIN current_labels l USING (row_id)),
long AS (FROM wide UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(COMPARED)}))),
sizes AS (SELECT month, column_name, count(value) AS n, 1 - count(value) / count(*) AS nulls FROM long GROUP BY ALL),
counts AS (SELECT month, column_name, value, count(*) AS c FROM long WHERE value IS NOT NULL GROUP BY ALL),
points AS (SELECT t.month, t.column_name, v.value, t.n, t.nulls, r.n AS rn, r.nulls AS rnulls
           FROM sizes t JOIN sizes r ON r.column_name = t.column_name AND r.month IS NULL
           LEFT JOIN (SELECT DISTINCT column_name, value FROM counts) v ON v.column_name = t.column_name WHERE t.month IS NOT NULL),
shares AS (SELECT p.*, coalesce(a.c, 0) / nullif(p.n, 0) AS s, coalesce(b.c, 0) / nullif(p.rn, 0) AS rs FROM points p
           LEFT JOIN counts a ON a.month = p.month AND a.column_name = p.column_name AND a.value = p.value
           LEFT JOIN counts b ON b.month IS NULL AND b.column_name = p.column_name AND b.value = p.value),
sums AS (SELECT *, abs(sum(s - rs) OVER (PARTITION BY month, column_name ORDER BY value)) AS gap FROM shares)
SELECT month, column_name, any_value(n) AS n, any_value(nulls - rnulls) AS null_change,
       CASE WHEN column_name IN ('cylinders', 'model_year', 'origin') THEN sum(abs(s - rs)) / 2 ELSE max(gap) END AS distance
FROM sums GROUP BY month, column_name"""
