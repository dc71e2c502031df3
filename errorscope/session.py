"""Session helpers: a local session for tests and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured as the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("errorscope")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in `spark.checkpoint.dir`.

    A local session without one (a test, a notebook) gets a fresh folder of its
    own. On a cluster that setting is required: executors on other machines
    could not read a folder of the driver's machine.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        master = spark.sparkContext.master
        if not re.match(r"local($|\[)", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        current = tempfile.mkdtemp(prefix="errorscope-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def materialize(df):
    """Computes a frame once into the shared checkpoint folder and returns a
    frame that reads it back, cutting the lineage.

    Used for inputs that a job reads in several branches, so that an expensive
    upstream plan (joins, aggregations) runs once, and so that a lost executor
    costs a re-read rather than a recomputation.
    """
    checkpoint_dir(df.sparkSession)
    out = df.checkpoint(eager=True)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if out.rdd.getNumPartitions() < parallelism:
        # Adaptive execution coalesced a small result into few partitions;
        # spread it so that later fan-outs and windows use every core.
        out = out.repartition(parallelism).checkpoint(eager=True)
    return out


# A model fit passes over its rows many times; a task should have this many.
FIT_ROWS_PER_TASK = 50_000


def sized_for_fits(df):
    """Merges small partitions of a materialised frame, so that the many short
    passes of a model fit don't each start more tasks than the rows need."""
    return df.coalesce(max(1, -(-df.count() // FIT_ROWS_PER_TASK)))


# A task of a fan-out (rows × experiments, rows × terms, rows × probes) should
# produce about this many rows.
FANOUT_ROWS_PER_TASK = 1_000_000


def spread_for_fanout(df, n_rows: int, factor: int, rows_per_task: int = FANOUT_ROWS_PER_TASK):
    """Repartitions `df` (n_rows rows) before each row fans out to `factor`
    rows, so the generated rows are spread over enough tasks. A small input
    that is one partition after aggregation would otherwise explode inside a
    single task."""
    import math

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    parts = max(parallelism, math.ceil(n_rows * factor / rows_per_task))
    return df.repartition(parts)
