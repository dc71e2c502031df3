"""Restartable upserts of current labels and current predictions.

Both tables are "latest row wins" merges whose combine step (a max by
timestamp plus a distinct count) is associative, commutative and idempotent.
The stream therefore stores each micro-batch's distinct rows under its batch
id (a replayed batch overwrites its own files) and the current table is the
merge of everything stored, recomputed per key on read. The stream checkpoint
records which source files were consumed, so a restart neither skips nor
repeats input, and a repeat would be harmless anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorscope.operators.labels import current_labels
from errorscope.operators.predictions import current_predictions
from errorscope.streaming.monitor import LOG_SCHEMA, TARGETS_SCHEMA


def _writer(state_dir: str, registered: list[str] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct().withColumn("batch", F.lit(batch_id))
        if registered is not None:
            known = F.col("model_name").isin(registered)
            rows.filter(~known).write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch={batch_id}")
        rows.drop("batch").write.mode("overwrite").parquet(f"{state_dir}/rows/batch={batch_id}")
    return write


def _run(spark: SparkSession, source: str, schema, state_dir: str, glob: str | None,
         max_files_per_trigger: int | None, registered: list[str] | None) -> None:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream.foreachBatch(_writer(state_dir, registered))
             .option("checkpointLocation", f"{state_dir}/stream_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_label_upsert(spark: SparkSession, source: str, state_dir: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Consumes new label files from `source`; returns the current labels."""
    _run(spark, source, TARGETS_SCHEMA, state_dir, glob, max_files_per_trigger, None)
    return current_labels(spark.read.parquet(f"{state_dir}/rows"))


def run_prediction_upsert(spark: SparkSession, source: str, state_dir: str, registered: list[str],
                          glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consumes new log files; unregistered models are also written to
    quarantine/. Returns the current predictions."""
    _run(spark, source, LOG_SCHEMA, state_dir, glob, max_files_per_trigger, registered)
    return current_predictions(spark.read.parquet(f"{state_dir}/rows"))
