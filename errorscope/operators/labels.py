"""Current and first-recorded labels per vehicle record.

Labels arrive with corrections: a later row for the same row_id replaces an
earlier one. Exact repeats are harmless because every step here is a max or a
distinct count, so merging the table in any batches, in any order, or replaying
a batch after a restart gives the same answer as one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL_COLUMNS = ("mpg", "high_emission", "recorded_at")


def _version():
    return F.struct(*[F.col(c) for c in LABEL_COLUMNS])


def current_labels(targets: DataFrame) -> DataFrame:
    """One row per row_id: the label with the latest recorded_at.

    Ties on recorded_at go to the larger mpg, a null mpg losing.
    `n_versions` counts the distinct label rows seen for the row_id.
    One shuffle, keyed by row_id, so joins on row_id downstream reuse it.
    """
    order = F.struct(
        F.col("recorded_at"),
        F.col("mpg").isNotNull(),
        F.col("mpg"),
        F.col("high_emission").isNotNull(),
        F.col("high_emission"),
    )
    return (
        targets.select("row_id", *LABEL_COLUMNS)
        .groupBy("row_id")
        .agg(
            F.max_by(_version(), order).alias("cur"),
            F.count_distinct(_version()).alias("n_versions"),
        )
        .select(
            "row_id",
            F.col("cur.mpg").alias("mpg"),
            F.col("cur.high_emission").alias("high_emission"),
            F.col("cur.recorded_at").alias("recorded_at"),
            "n_versions",
        )
    )


def first_labels(targets: DataFrame) -> DataFrame:
    """One row per row_id: the label with the earliest recorded_at.

    Ties on recorded_at go to the larger mpg, a null mpg losing, as for the
    current label.
    """
    order = F.struct(
        -F.unix_micros(F.col("recorded_at")),
        F.col("mpg").isNotNull(),
        F.col("mpg"),
        F.col("high_emission"),
    )
    return (
        targets.select("row_id", *LABEL_COLUMNS)
        .groupBy("row_id")
        .agg(F.max_by(_version(), order).alias("first"))
        .select(
            "row_id",
            F.col("first.mpg").alias("first_mpg"),
            F.col("first.high_emission").alias("first_high_emission"),
            F.col("first.recorded_at").alias("first_recorded_at"),
        )
    )
