"""Weights that mix a few series so that their squared sum is least."""

from __future__ import annotations

import numpy as np


def least_on_simplex(products: np.ndarray) -> np.ndarray:
    """Weights w >= 0 with sum 1 that minimise w' G w, for the matrix G of the
    series' products.

    This is the point nearest to the origin in the hull of the series. Series
    join one at a time while one of them shortens the mix; after each, the best
    mix of the chosen ones is found, and those with a weight below 0 leave.
    """
    g = products / (np.trace(products) or 1.0)
    w = np.zeros(len(g))
    w[np.argmin(np.diag(g))] = 1.0
    while True:
        slope = g @ w
        entering = int(np.argmin(slope))
        if w[entering] > 0 or slope[entering] >= w @ slope - 1e-13:
            return w
        chosen = np.append(np.flatnonzero(w), entering)
        before = w @ slope
        while True:
            # Stationary mix of the chosen series under the sum constraint.
            k = len(chosen)
            system = np.block([[g[np.ix_(chosen, chosen)], np.ones((k, 1))], [np.ones((1, k)), np.zeros((1, 1))]])
            best = np.linalg.lstsq(system, np.append(np.zeros(k), 1.0), rcond=None)[0][:k]
            if (best > 0).all():
                break
            current = w[chosen]
            falling = best <= 0
            step = np.min(current[falling] / np.maximum(current[falling] - best[falling], 1e-300))
            moved = current + step * (best - current)
            moved[falling & (moved <= 1e-15)] = 0.0
            w = np.zeros(len(g))
            w[chosen] = moved
            chosen = chosen[moved > 0]
        new = np.zeros(len(g))
        new[chosen] = best / best.sum()
        if new @ g @ new >= before:
            return w / w.sum()
        w = new
