"""The adjusted trend against a fit on single rows, and cases without a finite fit."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from toxtrend.plans.adjusted import trend_logistic_adjusted
from toxtrend.study import CLEAN_DDL, STUDY

TERMS = ["year", "Female", "25--44 years", "45--64 years", "65 years +"]


def row_level_fit(rows):
    """Iteratively reweighted least squares over single rows, with the year as it is."""
    x = np.array([[1, year - 2000, sex == "Female", *(age == a for a in STUDY.age_labels[1:])] for _, sex, year, age, _, flag in rows], float)
    y, at = np.array([flag for *_, flag in rows], float), np.zeros(6)
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ at))
        w = p * (1 - p)
        at = np.linalg.solve((x.T * w) @ x, (x.T * w) @ (x @ at + (y - p) / w))
    return at[1:], np.sqrt(np.diag(np.linalg.inv((x.T * w) @ x)))[1:]


def test_adjusted_trend_equals_a_fit_on_rows(spark):
    r = random.Random(3)
    rows = []
    for i in range(6000):
        sex, year, age, drug = r.choice(["Male", "Male", "Female"]), r.randint(1999, 2010), r.choice(STUDY.age_labels), r.choice(["Alcohol", "Narcotic", "Other"])
        chance = 1 / (1 + math.exp(1 - 0.1 * (year - 2004) + 0.5 * (sex == "Female") - 0.3 * STUDY.age_labels.index(age)))
        rows.append((str(i), sex, year, age, drug, r.random() < chance))
    odd = [("a", None, 2000, "< 25 years", "Alcohol", True), ("b", "Male", 2000, None, "Alcohol", True), ("c", "Male", 2000, "< 25 years", "Alcohol", None)]
    # Every stimulant result of women is positive, cannabinoids are never found, and no depressant result is there.
    odd += [(f"s{i}", "Female" if i % 3 else "Male", 1999 + i % 12, STUDY.age_labels[i % 4], "Stimulant", bool(i % 3 or i % 2)) for i in range(400)]
    odd += [(f"c{i}", "Female" if i % 3 else "Male", 1999 + i % 12, STUDY.age_labels[i % 4], "Cannabinoid", False) for i in range(100)]
    found = {}
    for x in trend_logistic_adjusted(spark.createDataFrame(rows + odd, CLEAN_DDL)).collect():
        found.setdefault(x["drug"], []).append(x)
    assert list(found) == list(STUDY.trend_labels) and all([x["term"] for x in f] == TERMS for f in found.values())
    for drug in ("Alcohol", "Narcotic", "Other", "Nonalcohol"):
        own = [x for x in rows + odd[3:] if x[4] == drug or (drug == "Nonalcohol" and x[4] != "Alcohol")]
        for x, estimate, error in zip(found[drug], *row_level_fit(own)):
            assert x["trials"] == len(own)
            assert (x["estimate"], x["std_error"], x["odds_ratio"], x["z"]) == pytest.approx((estimate, error, math.exp(estimate), estimate / error), rel=1e-6)
            assert x["p_value"] == pytest.approx(math.erfc(abs(estimate / error) / math.sqrt(2)), abs=0.00051)
    for drug, trials in (("Stimulant", 400), ("Cannabinoid", 100), ("Depressant", 0)):
        assert {tuple(x)[2:] for x in found[drug]} == {(trials, None, None, None, None, None)}
