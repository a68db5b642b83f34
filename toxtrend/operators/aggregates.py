"""Grouped measures over a long table of (possibly missing) test results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxtrend.functions.stats import percent

FLAG = "positive_for_drug"


def count_non_missing(flag: str = FLAG) -> Column:
    """Number of usable (non-NULL) results."""
    return F.count(F.col(flag))


def count_positive(flag: str = FLAG) -> Column:
    """Number of true results; 0 when all are missing (``sum`` would give NULL)."""
    return F.count_if(F.col(flag))


def prevalence(df: DataFrame, keys: Sequence[str | Column], flag: str = FLAG,
               digits: int = 1) -> DataFrame:
    """Per group: usable results, positives, and the rounded percent positive.

    A NULL key forms its own group.  ``perc_positive`` is rounded half to even
    and is NULL when a group has no usable result.
    """
    agg = df.groupBy(*keys).agg(
        count_non_missing(flag).alias("n_non_missing"),
        count_positive(flag).alias("positive_test"))
    return agg.withColumn("perc_positive", percent("positive_test", "n_non_missing", digits))


def share_percent(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` as a double, not rounded; NULL when ``whole`` is 0."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(F.lit(100.0) * part, whole.cast("double"))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def require_same_rows(found: DataFrame, expected: DataFrame) -> None:
    """Raise an error unless both hold the same rows as often, whatever their order; NULL equals NULL.

    One shuffle on whole rows, which are counted before it; a few differing rows come to the error.
    """
    columns = expected.columns
    signed = found.select(*columns, F.lit(1).alias("extra")).unionAll(expected.select(*columns, F.lit(-1).alias("extra")))
    differing = signed.groupBy(*columns).agg(F.sum("extra").alias("extra")).where("extra != 0").limit(5).collect()
    if differing:
        raise ValueError(f"rows differ (extra below 0: missing), among them {differing}")


def count_distinct_with_null(c: str) -> Column:
    """Exact distinct count that, like a set of values, also counts one NULL."""
    return (F.countDistinct(F.col(c))
            + F.when(F.count(F.col(c)) < F.count(F.lit(1)), 1).otherwise(0))
