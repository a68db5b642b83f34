"""Column profiles of the raw records and of the clean long table.

Values are counted per column before the shuffle, and exact quartiles are read off the running totals of
these counts, so no task holds the values or the counts of all others in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxtrend.functions.recode import lit_sql

# Numeric columns of the raw records that are profiled (st_case is an identifier).
RAW_NUMERIC = ("veh_no", "per_no", "year", "state", "per_typ", "inj_sev", "lag_hrs", "lag_mins",
               "age", "alc_res", "drugres1", "drugres2", "drugres3", "sex", "drinking", "drugs")
# Category columns of the clean table profiled by value counts.
CLEAN_CATEGORIES = ("sex", "agecat", "drug_type", "positive_for_drug")


def value_counts(df: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    """(column_name, value, n): how often each value, NULL included, occurs in each column; values are cast to ``dtype``."""
    pairs = ", ".join(f"named_struct('column_name', {lit_sql(c)}, 'value', CAST({c} AS {dtype}))" for c in columns)
    return df.selectExpr(f"inline(array({pairs}))").groupBy("column_name", "value").agg(F.count("*").alias("n"))


def spread(counts: DataFrame) -> DataFrame:
    """Rows, NULLs, range, mean and exact quartiles of each column, from its numeric ``value_counts``.

    The quartile p lies at the zero-based position (n - 1) p of the sorted values, between two neighbours if
    need be.  The value at a position is the first whose running total exceeds it.
    """
    known = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    column = Window.partitionBy("column_name")
    totals = counts.select("column_name", "value", "n", known.alias("known"), F.sum(known).over(column.orderBy("value")).alias("up_to"),
                           F.sum(known).over(column).alias("all"))

    def quartile(p: float):
        at = (F.col("all") - 1) * F.lit(p)
        low, high = (F.min(F.when(F.col("up_to") > position, F.col("value"))) for position in (F.floor(at), F.ceil(at)))
        return low + (high - low) * F.max(at - F.floor(at))
    return totals.groupBy("column_name").agg(
        F.sum("n").alias("rows"), (F.sum("n") - F.sum("known")).alias("nulls"), F.min("value").alias("min"), quartile(0.25).alias("q1"),
        quartile(0.5).alias("median"), F.try_divide(F.sum(F.col("value") * F.col("n")), F.sum("known")).alias("mean"), quartile(0.75).alias("q3"),
        F.max("value").alias("max"))


def numeric_profile(df: DataFrame, columns: Sequence[str] = RAW_NUMERIC) -> DataFrame:
    """One row per column, also for an empty table: rows, nulls, min, q1, median, mean, q3, max (NULL if no value)."""
    counts = value_counts(df, columns, "DOUBLE")
    return spread(counts.unionByName(df.sparkSession.createDataFrame([(c, None, 0) for c in columns], counts.schema)))


def clean_table_profile(clean: DataFrame, categories: Sequence[str] = CLEAN_CATEGORIES) -> DataFrame:
    """Long profile of the clean table: (column_name, statistic, value).

    ``year`` gets min, quartiles, mean and max; each category column a count
    per value (``true``/``false`` for the flag) and ``NA`` for its NULLs when
    there are any; ``unique_id`` its row count.  All of them come from one count of values.
    """
    counts = value_counts(clean, ["year", *categories], "STRING")
    year = spread(counts.where("column_name = 'year'").withColumn("value", F.col("value").cast("double")))
    stats = ", ".join(f"named_struct('column_name', 'year', 'statistic', '{s}', 'value', {s})" for s in ("min", "q1", "median", "mean", "q3", "max"))
    numbers = year.selectExpr(f"inline(array({stats}, named_struct('column_name', 'unique_id', 'statistic', 'count', 'value', CAST(rows AS DOUBLE))))")
    return numbers.unionByName(counts.where("column_name != 'year'").selectExpr(
        "column_name", "coalesce(value, 'NA') AS statistic", "CAST(n AS DOUBLE) AS value"))


# Reference SQL (DuckDB) -----------------------------------------------------------

RAW_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"avg({c}) AS mean, quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max FROM person_records"
    for c in RAW_NUMERIC)


def _clean_profile_sql() -> str:
    from toxtrend.plans.clean import CLEAN_LONG_TABLE_SQL
    clean = f"({CLEAN_LONG_TABLE_SQL}) clean"
    year = (f"SELECT 'year' AS column_name, s AS statistic, v AS value FROM (SELECT "
            f"CAST(min(year) AS DOUBLE) AS mn, quantile_cont(year, 0.25) AS q1, "
            f"quantile_cont(year, 0.5) AS med, avg(year) AS mean, quantile_cont(year, 0.75) AS q3, "
            f"CAST(max(year) AS DOUBLE) AS mx FROM {clean}) y, "
            f"LATERAL (VALUES ('min', mn), ('q1', q1), ('median', med), ('mean', mean), ('q3', q3), "
            f"('max', mx)) t(s, v)")
    ids = f"SELECT 'unique_id', 'count', CAST(count(*) AS DOUBLE) FROM {clean}"
    parts = [year, ids]
    for c in CLEAN_CATEGORIES:
        text = f"lower(CAST({c} AS VARCHAR))" if c == "positive_for_drug" else c
        parts.append(f"SELECT '{c}', coalesce({text}, 'NA'), CAST(count(*) AS DOUBLE) FROM {clean} "
                     f"GROUP BY {text}")
    return "\nUNION ALL\n".join(parts)


CLEAN_TABLE_PROFILE_SQL = _clean_profile_sql()
