"""Intervals, the normal tail and both trend tests on small hand-made counts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from toxtrend.functions.stats import erfc_column, wald_interval_text
from toxtrend.plans.trend import cochran_armitage, logistic_trend

INTERVALS = [
    (9000, 23000, "39.1% (38.5%, 39.7%)"),
    (40, 100, "40% (30.4%, 49.6%)"),
    (1, 10, "10% (-8.6%, 28.6%)"),
    (9, 10, "90% (71.4%, 108.6%)"),
    (0, 10, "0% (0%, 0%)"),
    (1, 16, "6.2% (-5.7%, 18.1%)"),
    (0, 0, None),
]


def test_wald_interval_text(spark):
    df = spark.createDataFrame([(x, n) for x, n, _ in INTERVALS], "x long, n long")
    got = [r[0] for r in df.select(wald_interval_text("x", "n")).collect()]
    assert got == [e for _, _, e in INTERVALS]


def test_erfc_matches_math(spark):
    xs = [0.0, 1e-6, 0.1, 0.5, 1.0, 1.5, 2.0, 2.4999, 2.5, 3.0, 4.0, 5.5, 7.0, 10.0, 26.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(erfc_column("x")).collect()]
    for x, g in zip(xs, got):
        want = math.erfc(x)
        assert g == pytest.approx(want, rel=1e-11, abs=1e-300), x


# years, positives, trials, CA z, CA p, logistic z, logistic p
TRENDS = {
    "rising": ([1999, 2000, 2001, 2002], [10, 15, 20, 25], [100] * 4,
               2.942449, 0.003256, 2.902769, 0.003699),
    "falling": ([1999, 2000, 2001, 2002], [25, 20, 15, 10], [100] * 4,
                2.942449, 0.003256, -2.902769, 0.003699),
    "gap": ([1999, 2000, 2010], [10, 20, 22], [100] * 3,
            2.241610, 0.024987, 1.647906, 0.099372),
    "flat": ([1999, 2000, 2001], [20, 20, 20], [100] * 3, 0.0, 1.0, 0.0, 1.0),
    "untested": ([1999, 2000, 2001, 2002], [10, 0, 20, 22], [100, 0, 100, 100],
                 2.364270, 0.018066, 2.328411, 0.019890),
}


def _counts(spark):
    rows = []
    for name, (years, xs, ns, *_rest) in TRENDS.items():
        rows += [(name, y, x, n) for y, x, n in zip(years, xs, ns)]
    return spark.createDataFrame(rows, "drug string, year int, x long, n long")


def test_cochran_armitage(spark):
    got = {r["drug"]: r for r in cochran_armitage(_counts(spark)).collect()}
    for name, (*_, ca_z, ca_p, _lz, _lp) in TRENDS.items():
        assert got[name]["z"] == pytest.approx(ca_z, abs=1e-5), name
        assert got[name]["p_value"] == pytest.approx(ca_p, abs=1e-5), name
    assert got["rising"]["k_years"] == 4 and got["untested"]["k_years"] == 4
    assert got["rising"]["chi_square"] == pytest.approx(2.942449 ** 2, abs=1e-4)


def test_logistic_trend(spark):
    got = {r["drug"]: r for r in logistic_trend(_counts(spark)).collect()}
    for name, (*_, lz, lp) in TRENDS.items():
        assert got[name]["z"] == pytest.approx(lz, abs=1e-5), name
        assert got[name]["p_value"] == pytest.approx(lp, abs=1e-5), name


def test_logistic_matches_row_level_newton(spark):
    # Brute force: Newton on the individual 0/1 rows with numpy.
    import numpy as np
    years, xs, ns = TRENDS["gap"][:3]
    t = np.concatenate([[y] * n for y, n in zip(years, ns)]).astype(float)
    yv = np.concatenate([[1] * x + [0] * (n - x) for x, n in zip(xs, ns)]).astype(float)
    X = np.column_stack([np.ones_like(t), t - t.mean()])
    beta = np.zeros(2)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-X @ beta))
        H = X.T @ (X * (mu * (1 - mu))[:, None])
        beta += np.linalg.solve(H, X.T @ (yv - mu))
    se = math.sqrt(np.linalg.inv(H)[1, 1])
    got = logistic_trend(_counts(spark).filter(F.col("drug") == "gap")).collect()[0]
    assert got["slope"] == pytest.approx(beta[1], rel=1e-9)
    assert got["se_slope"] == pytest.approx(se, rel=1e-6)
    assert got["intercept"] == pytest.approx(beta[0] - beta[1] * t.mean(), rel=1e-9)


def test_degenerate_groups_give_null(spark):
    rows = [("one_year", 2000, 5, 10), ("constant", 1999, 0, 10), ("constant", 2000, 0, 10),
            ("separated", 1999, 0, 10), ("separated", 2000, 10, 10), ("empty", 1999, 0, 0)]
    counts = spark.createDataFrame(rows, "drug string, year int, x long, n long")
    ca = {r["drug"]: r["z"] for r in cochran_armitage(counts).collect()}
    lg = {r["drug"]: (r["z"], r["p_value"]) for r in logistic_trend(counts).collect()}
    assert ca["one_year"] is None and ca["constant"] is None and ca["empty"] is None
    for k in ("one_year", "constant", "separated", "empty"):
        assert lg[k] == (None, None), k


def test_reversing_time_flips_logistic_sign_only(spark):
    years, xs, ns = TRENDS["gap"][:3]
    fwd = spark.createDataFrame([("d", y, x, n) for y, x, n in zip(years, xs, ns)],
                                "drug string, year int, x long, n long")
    rev = fwd.withColumn("year", -F.col("year"))
    zf = logistic_trend(fwd).collect()[0]["z"]
    zr = logistic_trend(rev).collect()[0]["z"]
    assert zr == pytest.approx(-zf, rel=1e-9)
