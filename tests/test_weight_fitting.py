"""Fitted destination weights: totals, closeness, forced zeros and totals that can't be met; all counts are made up."""

from __future__ import annotations

import numpy as np
import pytest

from remitflow.operators import weight_fitting
from remitflow.plans import landed


def test_totals_are_met_and_ratios_kept():
    draw = np.random.default_rng(3)
    weights = draw.random((6, 5)) * (draw.random((6, 5)) < 0.8)
    weights[:, 0] += 0.1
    real = draw.integers(1, 1000, (6, 5)) * (weights > 0)
    fitted = weight_fitting.fit_table(weights, real.sum(axis=1), real.sum(axis=0))
    assert np.allclose(fitted.sum(axis=1), real.sum(axis=1)) and np.allclose(fitted.sum(axis=0), real.sum(axis=0))
    # the closest table scales rows and columns only, so cross ratios of the weights stay
    i, j, k, m = next((i, j, k, m) for i in range(6) for k in range(i) for j in range(5) for m in range(j)
                      if min(weights[i, j], weights[k, m], weights[i, m], weights[k, j]) > 0)
    ratio = lambda t: t[i, j] * t[k, m] / (t[i, m] * t[k, j])
    assert ratio(fitted) == pytest.approx(ratio(weights))


def test_cells_that_can_only_be_zero_are_zero():
    # the first source must send all its 5 to the first destination, which takes no more than these
    fitted = weight_fitting.fit_table(np.array([[1.0, 0.0], [1.0, 1.0]]), np.array([5, 7]), np.array([5, 7]))
    assert fitted.tolist() == [[5, 0], [0, 7]]


def test_existence_matches_trying_all_small_tables():
    draw = np.random.default_rng(6)
    for _ in range(200):
        allowed = draw.random((2, 3)) < 0.6
        supply, demand = draw.integers(0, 4, 2), draw.integers(0, 4, 3)
        tables = np.array(np.meshgrid(*[range(4)] * 6)).reshape(6, -1).T.reshape(-1, 2, 3)
        fits = (tables.sum(axis=2) == supply).all(axis=1) & (tables.sum(axis=1) == demand).all(axis=1) & ~tables[:, ~allowed].any(axis=1)
        found = weight_fitting.transport(supply, demand, allowed)
        assert (found is not None) == fits.any()
        if fits.any():
            assert (weight_fitting.usable_cells(found, allowed) == (tables[fits] > 0).any(axis=0)).all()


WEIGHTS = "source_country string, dest_country string, weight double"
SENT = "source_country string, dest_country string"


def test_sources_use_their_own_set_or_the_general_one(spark):
    weights = spark.createDataFrame([("A", "x", 1.0), ("A", "y", 3.0), ("A", "z", 0.0), (None, "x", 2.0), (None, "w", 2.0)], WEIGHTS)
    sent = spark.createDataFrame([("A", "x")] * 4 + [("A", "y")] * 4 + [("B", "x")] * 2 + [("B", None)], SENT)
    found = {tuple(r)[:2]: (round(r.fitted_transfers, 6), round(r.fitted_weight, 6))
             for r in weight_fitting.fitted_dest_weights(sent, weights).collect()}
    assert found == {("A", "x"): (4, 0.5), ("A", "y"): (4, 0.5), ("B", "x"): (2, 1), ("B", "w"): (0, 0)}
    unreachable = weight_fitting.fitted_dest_weights(sent.union(spark.createDataFrame([("B", "q")], SENT)), weights).collect()
    assert len(unreachable) == 4 and all(r.fitted_transfers is None and r.fitted_weight is None for r in unreachable)
    assert weight_fitting.fitted_dest_weights(spark.createDataFrame([], SENT), weights).count() == 0


def test_landed_totals_are_met(spark, mid_dir):
    rows = landed.fitted_dest_weights(spark, mid_dir).collect()
    by_source = {}
    for r in rows:
        by_source[r.source_country] = by_source.get(r.source_country, 0) + (r.fitted_weight or 0)
    assert all(total == pytest.approx(1) for total in by_source.values()) or all(r.fitted_weight is None for r in rows)
