"""Market segmentation: reference SQL, brute-force checks and clustering properties."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.operators import  stats


def test_chi_square_fixture(spark):
    rows = [("a", "x")] * 30 + [("a", "y")] * 10 + [("b", "x")] * 20 + [("b", "y")] * 40
    df = spark.createDataFrame(rows, "g string, c string")
    r = stats.chi_square_test(df, "g", "c").first()
    assert math.isclose(r["statistic"], 16.6667, rel_tol=1e-4)
    assert r["dof"] == 1
    assert math.isclose(r["p_value"], 4.46e-05, rel_tol=1e-2)


def test_chi_square_counts_empty_cells(spark):
    rows = [("a", "x")] * 10 + [("b", "y")] * 10 + [(None, "x")] * 5
    r = stats.chi_square_test(spark.createDataFrame(rows, "g string, c string"), "g", "c").first()
    assert math.isclose(r["statistic"], 20.0, rel_tol=1e-9) and r["dof"] == 1


def test_chi_square_p_value_against_series(spark):
    # Upper tail for even degrees of freedom has a closed form.
    cases = [(3.0, 2), (10.0, 4), (25.0, 6), (0.5, 8), (300.0, 250), (180.0, 250)]
    df = spark.createDataFrame(cases, "x double, k int")
    got = df.select("x", "k", stats.chi_square_p_value(F.col("x"), F.col("k")).alias("p")).collect()
    for r in got:
        x, k = r["x"], r["k"]
        closed = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(k // 2))
        assert math.isclose(r["p"], closed, rel_tol=1e-9), (x, k, r["p"], closed)


def test_chi_square_p_value_odd_dof_and_edges(spark):
    # Known quantiles: the 5% and 1% critical values for 1 and 3 degrees of freedom.
    cases = [(3.841458820694124, 1, 0.05), (6.634896601021214, 1, 0.01),
             (7.814727903251178, 3, 0.05), (0.0, 3, 1.0), (None, 3, None), (5.0, 0, None)]
    df = spark.createDataFrame(cases, "x double, k int, want double")
    got = df.select(stats.chi_square_p_value(F.col("x"), F.col("k")).alias("p"), "want").collect()
    for r in got:
        if r["want"] is None:
            assert r["p"] is None
        else:
            assert math.isclose(r["p"], r["want"], rel_tol=1e-9)


POINTS = [(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0), (5.0, 20.0), (5.0, 22.0)]


def _points_df(spark):
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(POINTS)], "id int, x double, y double")


def _check_fixed_point(points: np.ndarray, labels: np.ndarray, k: int):
    assert set(labels) == set(range(k))
    cents = np.array([points[labels == c].mean(0) for c in range(k)])
    d = ((points[:, None, :] - cents[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(points)), labels]
    assert np.all(own <= d.min(1) + 1e-9)
    return cents, float(own.sum())


def _best_of_starts(points: np.ndarray, k: int, starts: int = 20) -> float:
    rng = np.random.default_rng(0)
    best = math.inf
    for _ in range(starts):
        cents = points[rng.choice(len(points), k, replace=False)]
        for _ in range(300):
            lab = ((points[:, None] - cents[None]) ** 2).sum(-1).argmin(1)
            new = np.array([points[lab == c].mean(0) if np.any(lab == c) else cents[c] for c in range(k)])
            if np.allclose(new, cents):
                break
            cents = new
        best = min(best, float(((points - cents[lab]) ** 2).sum()))
    return best
