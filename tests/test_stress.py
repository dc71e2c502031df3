"""Damage drawn in blocks follows the keyed hash, and medians of damaged copies are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from errorscope.functions.hashing import keyed_uniform, keyed_uniforms, text_columns
from errorscope.operators.features import MODEL_FEATURES, NUMERIC_FEATURES


def vehicles(spark, n: int):
    """Made-up vehicles, with ids of several lengths."""
    i = F.col("id")
    return spark.range(n).select((i * 7).alias("row_id"), *[
        (F.pmod(F.xxhash64(i, F.lit(f)), F.lit(1000 if f in NUMERIC_FEATURES else 3)) / 1.0).alias(f)
        for f in MODEL_FEATURES])


def test_draws_of_a_block_are_those_of_single_keys(spark):
    found = keyed_uniforms("42", text_columns(np.arange(10, 60).astype("S2")), "weight")
    alone = spark.range(10, 60).select(keyed_uniform(42, F.col("id"), "weight").alias("u")).toPandas().u
    assert found.tolist() == alone.tolist()


BANDS = {f: (-10.0, 1.0, 10.0, 1.0) for f in NUMERIC_FEATURES}
