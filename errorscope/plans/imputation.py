"""Iterative regression imputation of the raw numeric features."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorscope.functions.linalg import gram, gram_from_row, solve_least_squares
from errorscope.operators.features import NUMERIC_FEATURES
from errorscope.plans.context import AuditContext
from errorscope.session import materialize

TOLERANCE = 1e-3


def impute_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing numeric cells start at the column mean, then each column (fewest
    missing first) is regressed by least squares on the others' current values
    over the rows where it is observed, and its missing cells take the fitted
    values; rounds repeat until no column's cells change by 0.1% of its largest
    absolute value. Each regression is one Gram-matrix
    aggregation; each round is checkpointed to cut the lineage."""
    feats = AuditContext.of(spark, data_dir).features.select("row_id", *NUMERIC_FEATURES)
    return iterative_fill(feats, list(NUMERIC_FEATURES))


def iterative_fill(rows: DataFrame, cols: list[str], max_iter: int | None = None, tol: float = TOLERANCE) -> DataFrame:
    """Fills the nulls of `cols`. Raises an error if the fills still change after
    `max_iter` rounds, when given, or grow without bound."""
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols],
                     *[F.max(F.abs(c)).alias(f"a_{c}") for c in cols]).first()
    order = sorted([c for c in cols if stats[f"n_{c}"] > 0], key=lambda c: (stats[f"n_{c}"], cols.index(c)))
    scale = {c: float(stats[f"a_{c}"] or 1.0) for c in cols}
    cur = rows.select("row_id", *[F.col(c).cast("double").alias(c) for c in cols],
                      *[F.col(c).isNull().alias(f"miss_{c}") for c in cols])
    cur = materialize(cur.select("row_id", *[F.coalesce(F.col(c), F.lit(stats[f"m_{c}"])).alias(c) for c in cols],
                                 *[f"miss_{c}" for c in cols]))
    for done in count(1):
        prev = cur
        for c in order:
            others = [o for o in cols if o != c]
            fit_rows = cur.filter(~F.col(f"miss_{c}")).withColumn("_one", F.lit(1.0))
            names = ["_one", *others]
            g, xy, _ = gram_from_row(gram(fit_rows, names, c).first(), names, with_response=True)
            coef = solve_least_squares(g, xy)
            pred = F.lit(float(coef[0]))
            for o, b in zip(others, coef[1:]):
                pred = pred + F.col(o) * float(b)
            cur = cur.withColumn(c, F.when(F.col(f"miss_{c}"), pred).otherwise(F.col(c)))
        cur = materialize(cur)
        change = cur.join(prev.select("row_id", *[F.col(c).alias(f"p_{c}") for c in cols]), "row_id").agg(
            F.greatest(*[F.max(F.abs(F.col(c) - F.col(f"p_{c}"))) / scale[c] for c in cols]).alias("d")).first().d
        if change is None or change < tol:
            break
        if done == max_iter or not math.isfinite(change):
            raise ValueError(f"after {done} rounds the filled values still change by {change:.3g} of their column's largest value")
    n_filled = sum(F.col(f"miss_{c}").cast("int") for c in cols)
    return cur.select("row_id", *cols, n_filled.cast("int").alias("n_filled"))


