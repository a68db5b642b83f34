"""Trend over the years adjusted for the drivers' sex and age group.

One logistic regression per study label, with the year, the sex and the age group as terms.  The clean
table is first reduced to counts per label, year, sex and age group: at most one row for each
such combination, however large the table.  A fit on these counts equals a fit on the rows, so each label's
few counts go to one task, which takes Newton steps with a small matrix solve.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxtrend.functions.stats import two_sided_p_sql
from toxtrend.operators.aggregates import FLAG
from toxtrend.plans.trend import in_label_order
from toxtrend.study import STUDY, StudyConfig

# Newton steps at most, and the relative step that counts as converged.  Where an outcome is separated
# from the rest, a coefficient grows by about one in every step, so the fit never converges.
NEWTON_STEPS = 30
CONVERGED_STEP = 1e-8

FIT_DDL = "drug string, term string, trials bigint, estimate double, std_error double"


def adjusted_counts(clean: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """``(drug, year, sex, agecat, x, n)``: true and known flags of each study label, known sex and age group only.

    The pooled label has the rows of every drug type but alcohol.
    """
    counts = (clean.where("sex IS NOT NULL AND agecat IS NOT NULL").groupBy("drug_type", "year", "sex", "agecat")
              .agg(F.count_if(FLAG).alias("x"), F.count(FLAG).alias("n")))
    labels = F.array(F.col("drug_type"), F.when(F.col("drug_type") != cfg.alcohol_label, cfg.pooled_label))
    return (counts.withColumn("drug", F.explode(labels)).where(F.col("drug").isin(*cfg.trend_labels))
            .groupBy("drug", "year", "sex", "agecat").agg(F.sum("x").alias("x"), F.sum("n").alias("n")))


def fit_logistic(terms: np.ndarray, positive: np.ndarray, trials: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors of a logistic regression on grouped counts; None without a unique finite fit.

    ``terms`` has one row per group and a column of ones for the intercept.
    """
    terms, positive, trials = terms[trials > 0], positive[trials > 0], trials[trials > 0]
    if not len(trials) or positive.sum() in (0, trials.sum()) or np.linalg.matrix_rank(terms) < terms.shape[1]:
        return None

    def likelihood(at):
        linear = terms @ at
        return positive @ linear - trials @ np.logaddexp(0, linear)

    at = np.zeros(terms.shape[1])
    for _ in range(NEWTON_STEPS):
        share = 1 / (1 + np.exp(-terms @ at))
        information = terms.T @ (terms * (trials * share * (1 - share))[:, None])
        try:
            step = np.linalg.solve(information, terms.T @ (positive - trials * share))
        except np.linalg.LinAlgError:
            return None
        if np.all(np.abs(step) <= CONVERGED_STEP * np.maximum(1, np.abs(at))):
            return at, np.sqrt(np.diag(np.linalg.inv(information)))
        before = likelihood(at)
        while likelihood(at + step) < before - 1e-9 * abs(before):
            step /= 2
        at = at + step
    return None


def trend_logistic_adjusted(clean: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Per study label and term: coefficient, standard error, odds ratio, z and p-value.

    Terms are the year and every sex and age group but the first of each, to which the others are
    compared.  Each label has a row for each term; where it has no unique finite fit (a
    group is absent, the outcome is constant or separated), only ``trials`` is given.
    """
    sexes, ages = [label for _, label in cfg.sex_labels], list(cfg.age_labels)
    names = ["year", *sexes[1:], *ages[1:]]

    def fit(counts: pd.DataFrame) -> pd.DataFrame:
        drug, counts = counts["drug"].iloc[0], counts[counts["n"] > 0]
        year = counts["year"] - counts["year"].mean()  # moves only the intercept
        groups = [counts["sex"] == s for s in sexes[1:]] + [counts["agecat"] == a for a in ages[1:]]
        terms = np.column_stack([np.ones(len(counts)), year, *groups]).astype(float)
        found = fit_logistic(terms, counts["x"].to_numpy(float), counts["n"].to_numpy(float))
        estimate, error = (v[1:] for v in found) if found else (None, None)
        return pd.DataFrame({"drug": drug, "term": names, "trials": counts["n"].sum(), "estimate": estimate, "std_error": error})

    counts = adjusted_counts(clean, cfg)
    absent = clean.sparkSession.createDataFrame([(label, None, None, None, 0, 0) for label in cfg.trend_labels], counts.schema)
    fitted = counts.unionByName(absent).groupBy("drug").applyInPandas(fit, FIT_DDL)
    tested = fitted.selectExpr("*", "exp(estimate) AS odds_ratio", "estimate / std_error AS z")
    place = F.array_position(F.array(*map(F.lit, names)), F.col("term"))
    return in_label_order(tested.selectExpr("*", f"bround({two_sided_p_sql('z')}, 3) AS p_value"), ["drug", place], cfg)
