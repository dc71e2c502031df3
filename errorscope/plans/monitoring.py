"""Monitoring jobs over the prediction log as it streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorscope.plans.context import CURRENT_LABELS_SQL, CURRENT_PREDICTIONS_SQL, AuditContext
from errorscope.streaming.monitor import daily_from_sums, error_sums, fresh_state_dir, run_error_monitor


def streaming_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily error figures per regression model, from the log and the labels read as streams."""
    models = AuditContext.of(spark, data_dir).tables.model_names(task="regression")
    folder = data_dir.rstrip("/")  # patterns, as a table may be one file or a folder of them
    return run_error_monitor(spark, f"{folder}/prediction_log*.parquet", f"{folder}/car_targets*.parquet", models,
                             fresh_state_dir(spark, "error-monitor"))


def daily_errors_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same daily table computed in one batch pass (for comparison)."""
    ctx = AuditContext.of(spark, data_dir)
    models = ctx.tables.model_names(task="regression")
    cur = ctx.predictions(models, run_no=0, keep_received=True)
    pairs = cur.join(ctx.labels.select("row_id", "mpg"), "row_id").withColumn("sign", F.lit(1).cast("long"))
    return daily_from_sums(error_sums(pairs))


# Check in DuckDB SQL.

STREAMING_ERROR_MONITOR_SQL = f"""WITH {CURRENT_LABELS_SQL},{CURRENT_PREDICTIONS_SQL},
p AS (SELECT cp.model_name, cp.prediction, cp.scored_at, cp.received_at, l.mpg
      FROM current_predictions cp JOIN current_labels l USING (row_id) JOIN model_registry r USING (model_name)
      WHERE r.task = 'regression' AND cp.run_no = 0 AND cp.prediction IS NOT NULL AND l.mpg IS NOT NULL)
SELECT model_name, DATE '1970-01-01' + CAST(floor(epoch_us(scored_at) / 86400000000) AS INTEGER) AS day,
       count(*) AS n, avg(abs(mpg - prediction)) AS mae, sqrt(avg((mpg - prediction) * (mpg - prediction))) AS rmse,
       avg(CASE WHEN mpg <> 0 THEN abs((mpg - prediction) / mpg) END) AS mape,
       count_if(mpg <> 0 AND abs((mpg - prediction) / mpg) > 0.2) / nullif(count_if(mpg <> 0), 0) AS share_over_20,
       count_if(epoch_us(received_at) - epoch_us(scored_at) > 86400000000) AS n_late
FROM p GROUP BY ALL"""
