"""Keyed hash, normal distribution functions and distributed ranking."""

from __future__ import annotations

import math
import statistics

import numpy as np
from pyspark.sql import functions as F

from errorscope.functions.hashing import keyed_uniform
from errorscope.functions.quantiles import exact_quantiles
from errorscope.functions.ranking import global_rank


def test_keyed_uniform_known_value(spark):
    assert spark.range(1).select(keyed_uniform(7, 1)).first()[0] == 0.4290586688971325


def test_exact_quantiles_match_numpy_with_ties_and_groups(spark):
    rng = np.random.default_rng(3)
    vals = [(g, float(v)) for g in ("a", "b") for v in rng.integers(0, 20, size=101 if g == "a" else 8)]
    vals.append(("c", 5.0))
    df = spark.createDataFrame(vals, "g string, x double").repartition(5)
    got = {(r.g, r.q): r.value for r in exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.9, 1.0], ["g"]).collect()}
    assert len(got) == 15
    for g in ("a", "b", "c"):
        xs = np.array([v for k, v in vals if k == g])
        for q in (0.0, 0.25, 0.5, 0.9, 1.0):
            assert math.isclose(got[(g, q)], float(np.quantile(xs, q)), rel_tol=1e-12, abs_tol=1e-12)


def test_global_rank_is_a_permutation(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 97).cast("double").alias("v"), "id")
    ranked = global_rank(df, [], "v", tiebreak=[F.col("id")], rows_per_bucket=300).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 5001))
    keys = [(r.v, r.id) for r in ranked]
    assert keys == sorted(keys)
