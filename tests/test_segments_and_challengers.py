"""Error segments, challengers and saved tables, recomputed with pandas from what they are made of."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from errorscope.operators.features import NUMERIC_FEATURES
from errorscope.plans import  segments
from errorscope.plans.context import AuditContext


@pytest.fixture(scope="module")
def ctx(spark, small_dir):
    return AuditContext(spark, small_dir)


@pytest.fixture(scope="module")
def rows(ctx):
    return ctx.scored.toPandas().set_index("row_id")


@pytest.fixture(scope="module")
def clustered(spark, ctx, rows):
    return rows.join(segments.cluster_errors(spark, ctx).toPandas().set_index("row_id"), how="inner")


def mean_relative_error(df: pd.DataFrame) -> float:
    df = df[df.y != 0]
    return ((df.y - df.prediction).abs() / df.y.abs()).mean()


def test_segment_centres_and_profiles(spark, ctx, clustered):
    centres = segments.cluster_centers(spark, ctx).toPandas().set_index("cluster").sort_index()
    profile = segments.cluster_error_profile(spark, ctx).toPandas().set_index("cluster").sort_index()
    groups = clustered.groupby("cluster")
    for feature in NUMERIC_FEATURES:
        assert centres[feature].to_numpy() == pytest.approx(groups[feature].mean().to_numpy())
    assert list(centres.n) == list(profile.n) == list(groups.size())
    assert profile.share.sum() == pytest.approx(1)
    assert profile.mean_abs_res.to_numpy() == pytest.approx(groups.abs_res.mean().to_numpy())
    assert profile.mean_mape.to_numpy() == pytest.approx(groups.mape.mean().to_numpy())


def test_sweep_agrees_with_the_segments_in_use(spark, ctx, clustered):
    sweep = segments.cluster_sweep(spark, ctx).toPandas().set_index("k")
    assert list(sweep.index) == [2, 3, 4, 5, 6, 7]
    silhouettes = segments.silhouette_values(spark, ctx).toPandas()
    assert sweep.mean_silhouette[2] == pytest.approx(silhouettes.silhouette.mean())
    assert sweep.wss[7] < sweep.wss[2] and sweep.mean_silhouette.between(-1, 1).all()
