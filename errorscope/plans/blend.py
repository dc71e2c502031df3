"""Would a weighted mix of the logged models predict better than any of them?"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from errorscope.functions.linalg import gram, gram_from_row
from errorscope.functions.simplex import least_on_simplex
from errorscope.plans.context import AuditContext
from errorscope.plans.leaderboard import test_predictions
from errorscope.plans.validation import FOLDS, fold_of
from errorscope.session import materialize

BLEND = "blend"


def model_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the best mix of all logged regression models on the test rows
    that each of them predicted, and how the mix does on rows it did not learn from.

    As weights sum to 1, the mix's error is the mix of the models' errors. One
    aggregation gives the products of these errors by fold, from which the
    driver finds the weights of all rows and those without each fold. A second
    pass measures the models and the mix.
    """
    ctx = AuditContext.of(spark, data_dir)
    pairs = test_predictions(ctx)
    registered = ctx.tables.model_names(task="regression")
    error = F.col("y") - F.col("prediction")
    wide = materialize(pairs.groupBy("row_id").agg(F.first("y").alias("y"), *[
        F.max(F.when(F.col("model_name") == m, error)).alias(f"e{i}") for i, m in enumerate(registered)]))
    predicted = wide.agg(*[F.count(f"e{i}").alias(f"e{i}") for i in range(len(registered))]).first()
    columns = [f"e{i}" for i in range(len(registered)) if predicted[f"e{i}"]]
    models = [registered[int(c[1:])] for c in columns]
    rows = wide.select("y", *columns, fold_of(F.col("row_id")).alias("fold")).dropna()
    products = {r["fold"]: gram_from_row(r, columns) for r in gram(rows, columns, by=["fold"]).collect()} if columns else {}
    schema = "model_name string, weight double, n bigint, rmse double, mape double, rank int"
    if not products:
        return spark.createDataFrame([], schema)
    total = sum(products.values())
    weights = least_on_simplex(total)
    without = [least_on_simplex(sum((g for k, g in products.items() if k != f), np.zeros_like(total))) for f in range(FOLDS)]
    table = F.array(*[F.array(*[F.lit(float(w)) for w in fold]) for fold in without])
    own = F.element_at(table, F.col("fold") + 1)
    mixed = sum((own[i] * F.col(c) for i, c in enumerate(columns)), F.lit(0.0))
    errors = F.array(*[F.struct(F.lit(m).alias("model_name"), F.lit(float(w)).alias("weight"), F.col(c).alias("e"))
                       for m, w, c in zip(models, weights, columns)],
                     F.struct(F.lit(BLEND).alias("model_name"), F.lit(None).cast("double").alias("weight"), mixed.alias("e")))
    board = rows.select("y", F.inline(errors)).groupBy("model_name", "weight").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        F.avg(F.when(F.col("y") != 0, F.abs("e") / F.abs("y"))).alias("mape"))
    by_mape = Window.orderBy(F.col("mape").asc_nulls_last(), "model_name")
    return board.withColumn("rank", F.row_number().over(by_mape).cast("int"))
