"""Forecasts from uploaded files alone, and the forests behind them."""

from __future__ import annotations

import datetime as dt
import glob
import os

import numpy as np
import pytest

from barcast.operators.features import FEATURE_COLS
from barcast.plans import upload_jobs as U


def _error(rows: np.ndarray, label: np.ndarray, depth: int) -> float:
    """Squared error of a tree that tries every split at every node."""
    whole = ((label - label.mean()) ** 2).sum()
    best = None
    for f in range(rows.shape[1]):
        for cut in np.unique(rows[:, f])[:-1]:
            low = rows[:, f] <= cut
            left = sum(((part - part.mean()) ** 2).sum() for part in (label[low], label[~low]))
            if best is None or left < best[0] - 1e-12:
                best = left, low
    if not depth or best is None or best[0] >= whole - 1e-12:
        return whole
    return _error(rows[best[1]], label[best[1]], depth - 1) + _error(rows[~best[1]], label[~best[1]], depth - 1)


@pytest.mark.parametrize("seed", range(5))
def test_trees_split_where_the_error_falls_most(seed):
    rng = np.random.default_rng(seed)
    rows, label = rng.integers(0, 12, (60, 3)).astype(float), rng.normal(size=60)
    cuts = np.array([U.split_points(c, 16) for c in rows.T])
    places = np.column_stack([np.searchsorted(c, v) for c, v in zip(cuts, rows.T)])
    nodes = U.grown_tree(places, cuts, label, np.ones(60), 3)
    error = 0.0
    for row, value in zip(rows, label):
        at = nodes[0]
        while at[2] is not None:
            at = nodes[at[0] if row[at[2]] <= at[3] else at[1]]
        error += (value - at[4]) ** 2
    assert error == pytest.approx(_error(rows, label, 3))
    assert len(U.grown_tree(places[:1], cuts, label[:1], np.ones(1), 3)) == 1
