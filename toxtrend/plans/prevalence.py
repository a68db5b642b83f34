"""Prevalence tables of the study report, computed from the clean long table.

Each function takes the clean long table (``unique_id, sex, year, agecat,
drug_type, positive_for_drug``) and returns a small grouped table.  Every
table is one partial-plus-final aggregation, except the "any drug" tables,
which first collapse each person with a map-side combined aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxtrend.functions.recode import bin_right_closed, composite_key
from toxtrend.functions.stats import wald_interval_text
from toxtrend.operators.aggregates import FLAG, prevalence, share_percent
from toxtrend.plans.clean import CLEAN_LONG_TABLE_SQL, any_ignore_missing
from toxtrend.study import STUDY, StudyConfig


def year_period(cfg: StudyConfig = STUDY):
    return bin_right_closed("year", cfg.period_breaks, cfg.period_labels)


def prevalence_by_sex_period_long(clean: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Counts and percent positive by drug type, sex and year period, known sex only."""
    rows = clean.filter(F.col("sex").isNotNull()).withColumn("period", year_period(cfg))
    return prevalence(rows, ["drug_type", "sex", "period"]).select(
        "drug_type", "sex", "period", "n_non_missing", "positive_test", "perc_positive")


def prevalence_by_sex_period_wide(clean: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """The report's crosstab: one row per drug type, one column per ``<sex>_<period>``.

    Column values are declared up front (sorted as text, so Female comes
    first), which fixes the schema and saves a job to discover them.
    """
    long = prevalence_by_sex_period_long(clean, cfg)
    keyed = long.withColumn("sex_period", composite_key("sex", "period"))
    levels = sorted(f"{sex}_{p}" for _, sex in cfg.sex_labels for p in cfg.period_labels)
    return (keyed.groupBy("drug_type").pivot("sex_period", levels)
            .agg(F.first("perc_positive")).orderBy("drug_type"))


def prevalence_by_drug_year_age(clean: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Non-alcohol prevalence by drug type, year and age group; unknown age is a group."""
    rows = clean.filter(F.col("drug_type") != cfg.alcohol_label)
    return prevalence(rows, ["drug_type", "year", "agecat"])


def any_drug_by(clean: DataFrame, group: str, cfg: StudyConfig = STUDY) -> DataFrame:
    """Persons, positive persons and percent positive for any non-alcohol drug, by year and ``group``.

    A person counts as positive if any of their non-alcohol rows is true;
    untested people count as negative.  The person collapse is a grouped
    aggregate (combined map-side), then a small second aggregate.
    """
    rows = clean.filter((F.col("drug_type") != cfg.alcohol_label) & F.col(group).isNotNull())
    per_person = rows.groupBy("year", group, "unique_id").agg(
        any_ignore_missing(FLAG).alias("positive"))
    out = per_person.groupBy("year", group).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if("positive").alias("positive_persons"))
    return out.withColumn("perc_positive", share_percent("positive_persons", "persons"))


def any_drug_by_year_age(clean: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    return any_drug_by(clean, "agecat", cfg).select("year", "agecat", "perc_positive")


def any_drug_by_year_sex(clean: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    return any_drug_by(clean, "sex", cfg).select(
        "year", "sex", "persons", "positive_persons", "perc_positive")


def prevalence_by_year_drug(clean: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Non-alcohol prevalence by year and drug type over drivers of known age."""
    rows = clean.filter((F.col("drug_type") != cfg.alcohol_label) & F.col("agecat").isNotNull())
    return prevalence(rows, ["year", "drug_type"])


def single_drug_by_year_age(clean: DataFrame, drug: str) -> DataFrame:
    """Prevalence of one drug type by year and known age group."""
    rows = clean.filter((F.col("drug_type") == drug) & F.col("agecat").isNotNull())
    return prevalence(rows, ["year", "agecat"])


def cannabinoid_by_year_age(clean: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    return single_drug_by_year_age(clean, "Cannabinoid")


def prevalence_by_drug_year(clean: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Prevalence of every drug type, alcohol included, by year."""
    return prevalence(clean, ["drug_type", "year"])


def prevalence_by_all_groups(clean: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Prevalence by drug type, year, sex and age group; unknown sex and age are groups."""
    return prevalence(clean, ["drug_type", "year", "sex", "agecat"])


def prevalence_ci_by_drug_year(clean: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Counts and the Wald interval text per drug type and year."""
    agg = prevalence(clean, ["drug_type", "year"])
    return agg.select("drug_type", "year", "n_non_missing", "positive_test",
                      wald_interval_text("positive_test", "n_non_missing").alias("percent"))


def endpoint_ci_table(clean: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Interval text per drug type for the first and last study years, one column per year.

    The year filter reaches the scan (and prunes year partitions of a saved
    table); the two years are then conditional counts of one aggregation, so
    no pivot job is needed.
    """
    years = list(cfg.endpoint_years)
    rows = clean.filter(F.col("year").isin(years))
    aggs = []
    for y in years:
        in_year = F.col("year") == y
        aggs.append(F.count(F.when(in_year, F.col(FLAG))).alias(f"n_{y}"))
        aggs.append(F.count_if(in_year & F.col(FLAG)).alias(f"x_{y}"))
    agg = rows.groupBy("drug_type").agg(*aggs)
    return agg.select("drug_type", *[
        wald_interval_text(f"x_{y}", f"n_{y}").alias(str(y)) for y in years])


# Reference SQL (DuckDB) over the clean long table -----------------------------------


def _measures(where: str, keys: str) -> str:
    return f"""
SELECT {keys},
  count(positive_for_drug) AS n_non_missing,
  count(*) FILTER (WHERE positive_for_drug) AS positive_test,
  round_even(100.0 * count(*) FILTER (WHERE positive_for_drug) / NULLIF(count(positive_for_drug), 0), 1)
    AS perc_positive
FROM ({CLEAN_LONG_TABLE_SQL}) clean {where}
GROUP BY {keys}
"""


PERIOD_SQL = ("CASE WHEN year >= 1999 AND year <= 2002 THEN '1999-2002' "
              "WHEN year > 2002 AND year <= 2006 THEN '2003-2006' "
              "WHEN year > 2006 AND year <= 2010 THEN '2007-2010' END")

PREVALENCE_BY_SEX_PERIOD_LONG_SQL = f"""
SELECT drug_type, sex, period, n_non_missing, positive_test, perc_positive FROM (
{_measures("WHERE sex IS NOT NULL", f"drug_type, sex, {PERIOD_SQL}")}
) t(drug_type, sex, period, n_non_missing, positive_test, perc_positive)
"""
PREVALENCE_BY_DRUG_YEAR_AGE_SQL = _measures("WHERE drug_type <> 'Alcohol'", "drug_type, year, agecat")
PREVALENCE_BY_YEAR_DRUG_SQL = _measures("WHERE drug_type <> 'Alcohol' AND agecat IS NOT NULL",
                                        "year, drug_type")
CANNABINOID_BY_YEAR_AGE_SQL = _measures("WHERE drug_type = 'Cannabinoid' AND agecat IS NOT NULL",
                                        "year, agecat")
PREVALENCE_BY_DRUG_YEAR_SQL = _measures("", "drug_type, year")
PREVALENCE_BY_ALL_GROUPS_SQL = _measures("", "drug_type, year, sex, agecat")


def _any_drug_sql(group: str) -> str:
    return f"""
SELECT year, {group}, count(*) AS persons, count(*) FILTER (WHERE positive) AS positive_persons,
       100.0 * count(*) FILTER (WHERE positive) / count(*) AS perc_positive
FROM (SELECT year, {group}, unique_id, coalesce(bool_or(positive_for_drug), FALSE) AS positive
      FROM ({CLEAN_LONG_TABLE_SQL}) clean
      WHERE drug_type <> 'Alcohol' AND {group} IS NOT NULL
      GROUP BY year, {group}, unique_id) p
GROUP BY year, {group}
"""


ANY_DRUG_BY_YEAR_SEX_SQL = _any_drug_sql("sex")
ANY_DRUG_BY_YEAR_AGE_SQL = f"SELECT year, agecat, perc_positive FROM ({_any_drug_sql('agecat')}) a"


def _text_sql(v: str) -> str:
    return f"regexp_replace(printf('%.1f', round_even(CAST({v} AS DOUBLE), 1) + 0.0), '\\.0$', '')"


def _interval_sql(x: str, n: str) -> str:
    p = f"(CAST({x} AS DOUBLE) / NULLIF({n}, 0))"
    centre = f"round_even({p} * 100.0, 1)"
    margin = f"((1.96 * sqrt({p} * (1.0 - {p}) / {n})) * 100.0)"
    lower, upper = f"round_even({centre} - {margin}, 1)", f"round_even({centre} + {margin}, 1)"

    def fix(t: str) -> str:
        return f"CASE WHEN {t} = '-0' THEN '0' ELSE {t} END"

    return (f"CASE WHEN {n} > 0 THEN {fix(_text_sql(centre))} || '% (' || {fix(_text_sql(lower))} "
            f"|| '%, ' || {fix(_text_sql(upper))} || '%)' END")


PREVALENCE_CI_BY_DRUG_YEAR_SQL = f"""
SELECT drug_type, year, n_non_missing, positive_test,
       {_interval_sql('positive_test', 'n_non_missing')} AS percent
FROM ({PREVALENCE_BY_DRUG_YEAR_SQL}) m
"""

ENDPOINT_CI_TABLE_SQL = f"""
SELECT drug_type,
  max(CASE WHEN year = 1999 THEN percent END) AS "1999",
  max(CASE WHEN year = 2010 THEN percent END) AS "2010"
FROM ({PREVALENCE_CI_BY_DRUG_YEAR_SQL}) c
WHERE year IN (1999, 2010)
GROUP BY drug_type
"""

# The crosstab of percent positive: one column per sex and period, sorted as text.
_WIDE_LEVELS = [f"{sex}_{period}" for sex in ("Female", "Male")
                for period in ("1999-2002", "2003-2006", "2007-2010")]
PREVALENCE_BY_SEX_PERIOD_WIDE_SQL = "SELECT drug_type, " + ", ".join(
    f"max(CASE WHEN sex || '_' || period = '{level}' THEN perc_positive END) AS \"{level}\""
    for level in _WIDE_LEVELS) + f" FROM ({PREVALENCE_BY_SEX_PERIOD_LONG_SQL}) l GROUP BY drug_type"
