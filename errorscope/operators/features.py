"""Cleaning of the raw feature table.

Feature rows can be repeated (same row_id, same values), horsepower arrives as
text with a '?' sentinel and stray spaces, and any feature can be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = ("displacement", "horsepower", "weight", "acceleration")
CATEGORICAL_FEATURES = ("cylinders", "model_year", "origin")
MODEL_FEATURES = ("cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year", "origin")
SENTINEL = "?"


def parse_number(text: Column, sentinel: str = SENTINEL) -> Column:
    """Trimmed text as double; the sentinel and unparsable text become null."""
    t = F.trim(text)
    return F.when(t == sentinel, F.lit(None).cast("double")).otherwise(t.try_cast("double"))


def is_sentinel(text: Column, sentinel: str = SENTINEL) -> Column:
    return F.coalesce(F.trim(text) == sentinel, F.lit(False))


def unique_features(features: DataFrame) -> DataFrame:
    """One row per row_id; repeated rows are exact copies of each other.

    Hash-partitioning by row_id first lets the distinct run without a second
    shuffle, and leaves the rows partitioned for joins on row_id.
    """
    return features.repartition("row_id").distinct()


def typed_features(features: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """Unique rows with horsepower parsed and a flag for the sentinel. Only the
    model columns are read; free text such as car_name never leaves the scan."""
    needed = ["row_id", "split", *MODEL_FEATURES]
    return unique_features(features.select(*needed)).select(
        "row_id",
        "split",
        "cylinders",
        "displacement",
        parse_number(F.col("horsepower"), sentinel).alias("horsepower"),
        "weight",
        "acceleration",
        "model_year",
        "origin",
        is_sentinel(F.col("horsepower"), sentinel).alias("hp_sentinel"),
    )


def any_null(columns) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond
