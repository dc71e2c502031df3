"""Current predictions from the append-only prediction log.

The log holds resends (same pred_id, same row) and re-scores (a new pred_id for
the same model, run and vehicle). The current prediction of a
(model_name, run_no, row_id) is the one with the latest scored_at, ties going to
the larger pred_id; arrival time plays no part, so late rows are handled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREDICTION_KEY = ("model_name", "run_no", "row_id")


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def select_log(log: DataFrame, models: Sequence[str] | None = None,
               run_no: int | None = None, min_run_no: int | None = None) -> DataFrame:
    """Filter the log by model and run; the filters reach the parquet scan."""
    out = log
    if models is not None:
        out = out.filter(F.col("model_name").isin(list(models)))
    if run_no is not None:
        out = out.filter(F.col("run_no") == run_no)
    if min_run_no is not None:
        out = out.filter(F.col("run_no") >= min_run_no)
    return out


def current_predictions(log: DataFrame, keep_received: bool = False) -> DataFrame:
    """One row per (model_name, run_no, row_id) with the current prediction.

    NaN predictions become null. `n_scores` counts distinct pred_id values.
    The log is hash-partitioned by row_id once; the aggregation and any later
    join to features or labels on row_id run without another shuffle.
    """
    payload = ["pred_id", "prediction", "scored_at"] + (["received_at"] if keep_received else [])
    rows = log.select(
        *PREDICTION_KEY,
        "pred_id",
        nan_to_null(F.col("prediction")).alias("prediction"),
        "scored_at",
        *(["received_at"] if keep_received else []),
    ).repartition("row_id")
    cur = rows.groupBy(*PREDICTION_KEY).agg(
        F.max_by(F.struct(*payload), F.struct("scored_at", "pred_id")).alias("cur"),
        F.count_distinct("pred_id").alias("n_scores"),
    )
    return cur.select(
        *PREDICTION_KEY,
        *[F.col(f"cur.{c}").alias(c) for c in payload],
        "n_scores",
    )
