"""The year in which a trend changed course: a logistic fit with one bend, tried at every year."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from toxtrend.plans.adjusted import fit_logistic
from toxtrend.plans.trend import in_label_order, logistic_yearly_counts
from toxtrend.study import STUDY, StudyConfig

BREAK_DDL = "drug string, trials bigint, break_year int, slope_before double, slope_after double, gain double"

# Log-likelihoods closer than this count as equal; the earliest such year is taken.
EQUAL_LIKELIHOOD = 1e-6


def log_likelihood(terms: np.ndarray, at: np.ndarray, positive: np.ndarray, trials: np.ndarray) -> float:
    linear = terms @ at
    return float(positive @ linear - trials @ np.logaddexp(0, linear))


def best_break(year: np.ndarray, positive: np.ndarray, trials: np.ndarray) -> tuple[int, float, float, float] | None:
    """(break year, slope before, slope after, gain over a straight trend) of yearly counts; None if no year gives a finite fit."""
    straight = np.column_stack([np.ones(len(year)), year - year.mean()])
    fits = []
    for at_year in range(int(year.min()) + 1, int(year.max())):
        terms = np.column_stack([straight, np.maximum(0, year - at_year)])
        if found := fit_logistic(terms, positive, trials):
            fits.append((log_likelihood(terms, found[0], positive, trials), at_year, found[0]))
    base = fit_logistic(straight, positive, trials)
    if not fits or base is None:
        return None
    most = max(f[0] for f in fits)
    value, at_year, at = next(f for f in fits if f[0] >= most - EQUAL_LIKELIHOOD)
    return at_year, at[1], at[1] + at[2], 2 * (value - log_likelihood(straight, base[0], positive, trials))


def trend_break_year(clean: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Per study label: the year in which its trend bends most clearly, the yearly log-odds slopes before and after, and the gain.

    ``gain`` is the likelihood-ratio statistic against one straight trend.  Every label has a row; where no
    year gives a unique finite fit (too few years, a constant or separated outcome), only ``trials`` is given.
    The clean table is reduced to yearly counts first, so a label's fits see one row per year.
    """
    def fit(counts: pd.DataFrame) -> pd.DataFrame:
        drug, counts = counts["drug"].iloc[0], counts[counts["n"] > 0].sort_values("year")
        found = best_break(*(counts[c].to_numpy(float) for c in ("year", "x", "n"))) if len(counts) else None
        return pd.DataFrame([(drug, counts["n"].sum(), *(found or (None,) * 4))], columns=["drug", "trials", "break_year", "slope_before", "slope_after", "gain"])

    counts = logistic_yearly_counts(clean, cfg).selectExpr("drug", "year", "CAST(x AS BIGINT) AS x", "CAST(n AS BIGINT) AS n")
    absent = clean.sparkSession.createDataFrame([(label, None, 0, 0) for label in cfg.trend_labels], counts.schema)
    return in_label_order(counts.unionByName(absent).groupBy("drug").applyInPandas(fit, BREAK_DDL), ["drug"], cfg)
