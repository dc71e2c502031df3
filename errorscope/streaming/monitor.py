"""Daily error figures per model, kept current while predictions and labels
stream in, including late rows, re-scores and corrected labels.

Both sources are read as one stream of events. The state of a row is its
current label and each model's current prediction; rows are held in groups by a
hash of row_id, as each group that a batch touches costs a call. An event that
changes them gives back the pairs of prediction and label that counted until
now (sign -1) and hands out those that count from now on (sign +1). A batch adds
these to the sums per model and day that the batch before it left, so no batch
reads earlier events again.

All that a batch writes lies under its id: a batch replayed after a restart
overwrites its own output, and nothing is counted twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from errorscope.functions.ranking import utc_date
from errorscope.operators.predictions import nan_to_null
from errorscope.session import checkpoint_dir

LOG_SCHEMA = T.StructType([
    T.StructField("pred_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("run_no", T.IntegerType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])
TARGETS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("mpg", T.DoubleType()),
    T.StructField("high_emission", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampType()),
])
ONE_DAY_MICROS = 86_400_000_000
ROW_GROUPS = 2**16
SUMS = ("n", "abs_err", "sq_err", "rel_err", "n_nonzero", "n_over", "n_late")

# Stands for a missing time or id: it orders before every other.
NEVER = -(2**63)
# In the events, a label has this instead of a model's name.
LABEL = ""
PAIRS = "model_name string, prediction double, mpg double, scored long, received long, sign long"


def error_sums(pairs: DataFrame) -> DataFrame:
    """Additive sums per (model, day) of pairs of prediction and mpg, each counted `sign` times."""
    sign = F.col("sign")
    err = F.col("mpg") - F.col("prediction")
    nonzero = F.col("mpg") != 0
    rel = F.when(nonzero, F.abs(err / F.col("mpg")))
    late = (F.unix_micros("received_at") - F.unix_micros("scored_at")) > ONE_DAY_MICROS

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, sign).otherwise(0))

    both = pairs.filter(F.col("prediction").isNotNull() & F.col("mpg").isNotNull())
    return both.groupBy("model_name", utc_date(F.col("scored_at")).alias("day")).agg(
        F.sum(sign).alias("n"), F.sum(sign * F.abs(err)).alias("abs_err"), F.sum(sign * err * err).alias("sq_err"),
        F.coalesce(F.sum(sign * rel), F.lit(0.0)).alias("rel_err"), count(nonzero).alias("n_nonzero"),
        count(rel > 0.2).alias("n_over"), count(late).alias("n_late"))


def daily_from_sums(sums: DataFrame) -> DataFrame:
    """The daily table: mean errors per (model, day) that has any pair."""
    return sums.filter(F.col("n") > 0).select(
        "model_name", "day", "n", (F.col("abs_err") / F.col("n")).alias("mae"),
        F.sqrt(F.greatest(F.col("sq_err"), F.lit(0.0)) / F.col("n")).alias("rmse"),
        F.when(F.col("n_nonzero") > 0, F.col("rel_err") / F.col("n_nonzero")).alias("mape"),
        F.when(F.col("n_nonzero") > 0, F.col("n_over") / F.col("n_nonzero")).alias("share_over_20"), "n_late")


def changed_pairs(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Applies the events of a group of rows to its state, whatever their order."""
    held = json.loads(state.get[0]) if state.exists else {}
    touched = {}
    for events in batches:
        columns = events[["row_id", "model_name", "at", "pred_id", "value", "received"]]
        for row_id, model, at, pred_id, value, received in columns.itertuples(index=False, name=None):
            row = str(row_id)
            if row not in touched:
                label, current = held.get(row, ([NEVER, False, 0.0], {}))
                touched[row] = label, current
                held[row] = [label, dict(current)]
            known = not pd.isna(value)
            current = held[row][1]
            if model == LABEL:
                held[row][0] = max(held[row][0], [int(at), known, float(value) if known else 0.0])
            elif model not in current or [at, pred_id] > current[model][:2]:
                current[model] = [int(at), int(pred_id), float(value) if known else None, int(received)]
    state.update((json.dumps(held),))
    rows = []
    for row, (old_label, old) in touched.items():
        label, current = held[row]
        for model, new in current.items():
            before = old.get(model)
            if before != new or old_label != label:
                for sign, (_, has_label, mpg), pair in (-1, old_label, before), (1, label, new):
                    if pair and has_label and pair[2] is not None:
                        rows.append((model, pair[2], mpg, pair[0], pair[3], sign))
    yield pd.DataFrame(rows, columns=["model_name", "prediction", "mpg", "scored", "received", "sign"])


def _micros(name: str) -> Column:
    return F.coalesce(F.unix_micros(name), F.lit(NEVER))


def _time(name: str) -> Column:
    return F.timestamp_micros(F.nullif(F.col(name), F.lit(NEVER)))


def _events(log: DataFrame, labels: DataFrame, models: list[str]) -> DataFrame:
    scores = log.filter(F.col("model_name").isin(models) & (F.col("run_no") == 0)).select(
        "row_id", "model_name", _micros("scored_at").alias("at"), F.coalesce("pred_id", F.lit(NEVER)).alias("pred_id"),
        nan_to_null(F.col("prediction")).alias("value"), _micros("received_at").alias("received"))
    truths = labels.select(
        "row_id", F.lit(LABEL).alias("model_name"), _micros("recorded_at").alias("at"), F.lit(NEVER).alias("pred_id"),
        F.col("mpg").alias("value"), F.lit(NEVER).alias("received"))
    return scores.unionByName(truths).filter(F.col("row_id").isNotNull())


def run_error_monitor(spark: SparkSession, log_source: str, label_source: str, models: list[str], state_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Consumes all new files of the prediction log and of the labels, and
    returns the daily table, which each batch also writes to `daily/batch=<id>`.

    The sources are folders or path patterns of Parquet files. Another call with
    the same `state_dir` goes on from the stream checkpoint inside it.
    """
    def read(source: str, schema: T.StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(source)

    def add(pairs: DataFrame, batch_id: int) -> None:
        session = pairs.sparkSession
        sums = error_sums(pairs.select("model_name", "prediction", "mpg", _time("scored").alias("scored_at"),
                                       _time("received").alias("received_at"), "sign"))
        if batch_id:
            earlier = session.read.parquet(f"{state_dir}/sums/batch={batch_id - 1}")
            sums = sums.unionByName(earlier).groupBy("model_name", "day").agg(*[F.sum(c).alias(c) for c in SUMS])
        sums.write.mode("overwrite").parquet(f"{state_dir}/sums/batch={batch_id}")
        daily = daily_from_sums(session.read.parquet(f"{state_dir}/sums/batch={batch_id}"))
        daily.write.mode("overwrite").parquet(f"{state_dir}/daily/batch={batch_id}")

    events = _events(read(log_source, LOG_SCHEMA), read(label_source, TARGETS_SCHEMA), models)
    events = events.withColumn("row_group", F.pmod(F.xxhash64("row_id"), F.lit(ROW_GROUPS)))
    pairs = events.groupBy("row_group").applyInPandasWithState(
        changed_pairs, PAIRS, "held string", "append", GroupStateTimeout.NoTimeout)
    (pairs.writeStream.foreachBatch(add).outputMode("append").option("checkpointLocation", f"{state_dir}/stream_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    written = spark.read.parquet(f"{state_dir}/daily")
    last = written.agg(F.max("batch")).first()[0]
    return written.filter(F.col("batch") == last).drop("batch")


def fresh_state_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
