"""Weights on the simplex against a search, and laws of the mix of models."""

from __future__ import annotations

import numpy as np
import pytest

from errorscope.functions.simplex import least_on_simplex
from errorscope.plans.blend import BLEND, model_blend


@pytest.mark.parametrize("seed", range(20))
def test_no_step_towards_another_series_shortens_the_mix(seed):
    rng = np.random.default_rng(seed)
    series = rng.normal(rng.normal(0, 1, 6), rng.uniform(0.1, 2, 6), (40, 6))
    series[:, 5] = series[:, 4]
    g = series.T @ series
    w = least_on_simplex(g)
    assert w.min() >= 0 and w.sum() == pytest.approx(1)
    assert (g @ w).min() >= w @ g @ w - 1e-8 * np.trace(g)


def test_a_perfect_series_gets_all_weight_and_empty_products_some_weights():
    assert least_on_simplex(np.diag([0.0, 2.0, 3.0])) == pytest.approx([1, 0, 0])
    assert least_on_simplex(np.zeros((3, 3))).sum() == 1


def test_mix_is_no_worse_than_any_model(spark, data_dir):
    board = model_blend(spark, data_dir).toPandas().set_index("model_name")
    models = board.drop(BLEND)
    assert models.weight.min() >= 0 and models.weight.sum() == pytest.approx(1)
    assert board.n.nunique() == 1 and np.isnan(board.weight[BLEND])
    assert board.rmse[BLEND] <= models.rmse.min() * 1.02
    assert sorted(board["rank"]) == list(range(1, len(board) + 1))
    assert board.sort_values("rank").mape.is_monotonic_increasing
