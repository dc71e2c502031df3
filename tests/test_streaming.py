"""Streams over the log and the labels give the batch answer, however the
input is cut into files, and after a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from errorscope.operators.labels import current_labels
from errorscope.operators.predictions import current_predictions
from errorscope.plans.context import AuditContext
from errorscope.plans.monitoring import daily_errors_batch, streaming_error_monitor
from errorscope.streaming.monitor import run_error_monitor
from errorscope.streaming.upserts import run_label_upsert, run_prediction_upsert

from .conftest import assert_frames_match


def _split_files(df, folder, parts, order_col):
    """Writes `df` as `parts` parquet files in arrival order, one per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"p{i:03d}"))
    return [os.path.join(folder, f"p{i:03d}") for i in range(1, parts + 1)]


def _stage(paths, dest):
    """Moves the parquet files of the given folders into one streaming source folder."""
    os.makedirs(dest, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.replace(os.path.join(p, name), os.path.join(dest, f"{os.path.basename(p)}-{name}"))


def test_error_monitor_follows_late_rows_corrected_labels_and_restarts(spark, small_dir):
    ctx = AuditContext(spark, small_dir)
    models = ctx.tables.model_names(task="regression")
    work = tempfile.mkdtemp(prefix="monitor-")
    log, labels, state = (os.path.join(work, name) for name in ("log", "labels", "state"))
    log_pieces = _split_files(ctx.tables.log, os.path.join(work, "lp"), 3, "received_at")
    label_pieces = _split_files(ctx.tables.targets, os.path.join(work, "tp"), 2, "recorded_at")
    _stage(log_pieces[:2], log)
    _stage(label_pieces[:1], labels)
    run_error_monitor(spark, log, labels, models, state, max_files_per_trigger=1)
    _stage(label_pieces[1:], labels)  # corrections of labels that have been used
    run_error_monitor(spark, log, labels, models, state)
    _stage(log_pieces[2:], log)
    expected = daily_errors_batch(spark, small_dir).toPandas()
    assert_frames_match(run_error_monitor(spark, log, labels, models, state).toPandas(), expected, ["model_name", "day"], 1e-9)
    commits = os.path.join(state, "stream_checkpoint", "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):  # as if the job had died before it recorded its last batch
        os.remove(os.path.join(commits, name))
    assert_frames_match(run_error_monitor(spark, log, labels, models, state).toPandas(), expected, ["model_name", "day"], 1e-9)


def test_error_monitor_reads_tables_stored_as_folders(spark, small_dir):
    ctx = AuditContext(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="folders-")
    for name in ("prediction_log", "car_targets", "model_registry"):
        ctx.tables.table(name).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert_frames_match(streaming_error_monitor(spark, folder).toPandas(), daily_errors_batch(spark, small_dir).toPandas(),
                        ["model_name", "day"], 1e-9)


def test_label_and_prediction_upserts_match_one_pass(spark, small_dir):
    ctx = AuditContext(spark, small_dir)
    work = tempfile.mkdtemp(prefix="upsert-")
    lab_pieces = _split_files(ctx.tables.targets, os.path.join(work, "lp"), 3, F.rand(7))
    _stage(lab_pieces, os.path.join(work, "ls"))
    labels = run_label_upsert(spark, os.path.join(work, "ls"), os.path.join(work, "lstate"), max_files_per_trigger=1)
    assert_frames_match(labels.toPandas(), current_labels(ctx.tables.targets).toPandas(), ["row_id"])
    registered = ctx.tables.model_names()
    log_pieces = _split_files(ctx.tables.log, os.path.join(work, "pp"), 3, "received_at")
    _stage(log_pieces, os.path.join(work, "ps"))
    preds = run_prediction_upsert(spark, os.path.join(work, "ps"), os.path.join(work, "pstate"), registered,
                                  max_files_per_trigger=1)
    assert_frames_match(preds.toPandas(), current_predictions(ctx.tables.log).toPandas(),
                        ["model_name", "run_no", "row_id"])
    quarantined = spark.read.parquet(os.path.join(work, "pstate", "quarantine")).select("model_name").distinct()
    assert {r.model_name for r in quarantined.collect()} <= set(
        r.model_name for r in ctx.tables.log.select("model_name").distinct().collect()) - set(registered)


def test_one_call_applies_the_events_of_many_rows():
    """Made-up events of two rows that share a state: a later score and a corrected label replace their pairs."""
    import pandas as pd

    from errorscope.streaming.monitor import LABEL, NEVER, changed_pairs

    class Held:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def apply(*events):
        columns = ["row_id", "model_name", "at", "pred_id", "value", "received"]
        found = next(changed_pairs((0,), iter([pd.DataFrame(events, columns=columns)]), held))
        return sorted(found[["model_name", "prediction", "mpg", "sign"]].itertuples(index=False, name=None))

    held = Held()
    assert apply((1, "m", 5, 1, 20.0, 6), (2, "m", 5, 2, 30.0, 6), (1, LABEL, 1, NEVER, 21.0, NEVER),
                 (2, LABEL, 1, NEVER, 31.0, NEVER)) == [("m", 20.0, 21.0, 1), ("m", 30.0, 31.0, 1)]
    assert apply((1, "m", 7, 3, 22.0, 8)) == [("m", 20.0, 21.0, -1), ("m", 22.0, 21.0, 1)]
    assert apply((2, LABEL, 2, NEVER, 33.0, NEVER)) == [("m", 30.0, 31.0, -1), ("m", 30.0, 33.0, 1)]
