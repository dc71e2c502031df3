"""Per-row errors of regression and classification models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def relative_error(y: Column, prediction: Column) -> Column:
    """|y − prediction| / |y|, null when y is 0."""
    return F.when(y != 0, F.abs((y - prediction) / y))


def regression_residuals(df: DataFrame, y: str = "y", prediction: str = "prediction") -> DataFrame:
    """Adds res = y − prediction, abs_res and mape (a per-row fraction)."""
    res = F.col(y) - F.col(prediction)
    return df.withColumns({
        "res": res,
        "abs_res": F.abs(res),
        "mape": relative_error(F.col(y), F.col(prediction)),
    })


def classification_residuals(df: DataFrame, y: str = "y", score: str = "score") -> DataFrame:
    """Adds brier = 1[y = 1] − score (signed, not squared) and abs_brier."""
    brier = F.when(F.col(y) == 1, 1.0).otherwise(0.0) - F.col(score)
    return df.withColumns({"brier": brier, "abs_brier": F.abs(brier)})
