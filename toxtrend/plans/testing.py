"""What was tested and found together, how regularly each state tests, and prevalence weighted for who was not tested."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxtrend.functions.stats import percent
from toxtrend.plans import clean as C
from toxtrend.study import STUDY, StudyConfig


def substance_combinations_by_year(raw: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Per year: how many fully tested persons have exactly each combination of alcohol and drug groups.

    A person counts only if their alcohol result and their drug results are known.  Combinations are
    the names joined by ``+`` in alphabetical order, or ``None``.
    """
    persons = C.person_drug_indicators(raw, cfg).where("alcohol IS NOT NULL AND none_only IS NOT NULL")
    names = F.array_compact(F.array(*(F.when(F.col(d.lower()), d) for d in sorted(cfg.drug_types))))
    combination = F.when(F.size(names) > 0, F.array_join(names, "+")).otherwise("None")
    counts = persons.groupBy("year", combination.alias("combination")).agg(F.count("*").alias("persons"))
    total = F.sum("persons").over(Window.partitionBy("year"))
    return counts.withColumn("total", total).select("year", "combination", "persons", percent("persons", "total").alias("perc_persons"))


def state_testing_coverage(raw: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Per state: percent of fatally injured drivers tested for alcohol and for drugs, over all years and in the worst year."""
    rows = C.cohort_filter(raw, cfg, any_state=True).selectExpr(
        "state", *C.PERSON_ID, f"({C.alcohol_sql(cfg)}) IS NOT NULL AS alcohol", f"({C.slot_mask_sql(cfg)}) != 0 AS drug")
    tests = ("alcohol", "drug")
    persons = rows.groupBy("state", *C.PERSON_ID_COLUMNS).agg(*(F.bool_or(t).alias(t) for t in tests))
    years = persons.groupBy("state", "year").agg(F.count("*").alias("persons"), *(F.count_if(t).alias(t) for t in tests))
    return years.groupBy("state").agg(
        F.sum("persons").alias("persons"), *(F.sum(t).alias(t) for t in tests),
        *(F.min(percent(t, "persons")).alias(f"lowest_{t}") for t in tests)).select(
        "state", "persons", *(percent(t, "persons").alias(f"perc_{t}") for t in tests), *(f"lowest_{t}" for t in tests),
        F.col("state").isin(*cfg.states).alias("in_study"))


def prevalence_weighted_for_untested(raw: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Per year and drug type: percent positive among the tested, and among all drivers if untested ones were like the
    tested ones of their state, sex and age group.

    A person counts once for each (state, sex, age group) they were recorded with.  Groups in which nobody was
    tested have no one to stand for them; ``covered`` counts the others.  Persons are reduced in one
    shuffle, and then to counts per group.
    """
    rows = C.cohort_filter(raw, cfg).selectExpr(
        *C.PERSON_ID, f"{C.slot_mask_sql(cfg)} AS slot_mask", f"{C.alcohol_sql(cfg)} AS alcohol",
        f"named_struct('state', state, 'sex', {C.sex_label_sql(cfg)}, 'agecat', {C.age_group_sql(cfg)}) AS place")
    persons = rows.groupBy(*C.PERSON_ID_COLUMNS).agg(
        F.expr("bit_or(slot_mask)").alias("mask"), C.any_three_valued("alcohol").alias("alcohol"), F.collect_set("place").alias("places"))
    flags = {d: "alcohol" if d == cfg.alcohol_label else f"CASE WHEN mask != 0 THEN mask & {1 << cfg.slot_categories.index(d)} != 0 END" for d in cfg.drug_types}
    strata = persons.select("year", F.explode("places").alias("place"), *(F.expr(f).alias(d) for d, f in flags.items())).groupBy("year", "place").agg(
        F.count("*").alias("persons"), *(F.struct(F.lit(d).alias("drug_type"), F.count(d).alias("tested"), F.count_if(d).alias("x")).alias(f"of_{d}") for d in flags))
    long = strata.select("year", "persons", F.inline(F.array(*(f"of_{d}" for d in flags))))
    covered = F.sum(F.when(F.col("tested") > 0, F.col("persons")).otherwise(0))
    weighted = F.sum(F.try_divide(F.col("persons") * 100.0 * F.col("x"), F.col("tested")))
    return long.groupBy("year", "drug_type").agg(
        F.sum("persons").alias("persons"), F.sum("tested").alias("tested"), covered.alias("covered"),
        F.try_divide(100.0 * F.sum("x"), F.sum("tested")).alias("perc_tested"), F.try_divide(weighted, covered).alias("perc_weighted"))


# Reference SQL (DuckDB, over a ``person_records`` view) ---------------------------

PREVALENCE_WEIGHTED_FOR_UNTESTED_SQL = f"""
WITH units AS (SELECT DISTINCT unique_id, year, state, sex, agecat
               FROM ({C.RECODED_ROWS_SQL.replace("SELECT unique_id, year,", "SELECT state, unique_id, year,", 1)}) r),
flags AS (SELECT unique_id, unnest([{{'drug': 'Alcohol', 'flag': alcohol}}, {{'drug': 'Cannabinoid', 'flag': cannabinoid}}, {{'drug': 'Depressant', 'flag': depressant}},
            {{'drug': 'Narcotic', 'flag': narcotic}}, {{'drug': 'Other', 'flag': other}}, {{'drug': 'Stimulant', 'flag': stimulant}}]) AS f
          FROM ({C.PERSON_DRUG_INDICATORS_SQL}) p),
strata AS (SELECT year, f.drug AS drug_type, count(*) AS n, count(f.flag) AS t, count(*) FILTER (WHERE f.flag) AS x
           FROM units JOIN flags USING (unique_id) GROUP BY year, f.drug, state, sex, agecat)
SELECT year, drug_type, sum(n)::BIGINT, sum(t)::BIGINT, coalesce(sum(n) FILTER (WHERE t > 0), 0)::BIGINT,
       100.0 * sum(x) / nullif(sum(t), 0), sum(n * 100.0 * x / t) FILTER (WHERE t > 0) / sum(n) FILTER (WHERE t > 0)
FROM strata GROUP BY year, drug_type
"""

SUBSTANCE_COMBINATIONS_SQL = f"""
SELECT year, combination, count(*) AS persons, round_even(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY year), 1)::DOUBLE AS perc_persons
FROM (SELECT year, coalesce(nullif(concat_ws('+', CASE WHEN alcohol THEN 'Alcohol' END, CASE WHEN cannabinoid THEN 'Cannabinoid' END,
                CASE WHEN depressant THEN 'Depressant' END, CASE WHEN narcotic THEN 'Narcotic' END,
                CASE WHEN other THEN 'Other' END, CASE WHEN stimulant THEN 'Stimulant' END), ''), 'None') AS combination
      FROM ({C.PERSON_DRUG_INDICATORS_SQL}) p WHERE alcohol IS NOT NULL AND none_only IS NOT NULL) c
GROUP BY year, combination
"""

_ALL_STATES_SQL = C.RECODE_PERSONS_SQL.replace(" AND state IN (6, 15, 17, 33, 44, 54)", "").replace("SELECT unique_id, year, sex", "SELECT state, unique_id, year, sex")
_ALL_STATES_SQL = _ALL_STATES_SQL.replace("SELECT unique_id, year,\n  CASE sex", "SELECT state, unique_id, year,\n  CASE sex")

STATE_TESTING_COVERAGE_SQL = f"""
SELECT state, sum(n)::BIGINT AS persons, round_even(100.0 * sum(a) / sum(n), 1)::DOUBLE AS perc_alcohol, round_even(100.0 * sum(d) / sum(n), 1)::DOUBLE AS perc_drug,
       min(round_even(100.0 * a / n, 1))::DOUBLE AS lowest_alcohol, min(round_even(100.0 * d / n, 1))::DOUBLE AS lowest_drug,
       state IN (6, 15, 17, 33, 44, 54) AS in_study
FROM (SELECT state, year, count(*) AS n, count(*) FILTER (WHERE a) AS a, count(*) FILTER (WHERE d) AS d
      FROM (SELECT state, unique_id, year, bool_or(alcohol IS NOT NULL) AS a, bool_or(coalesce(drug1, drug2, drug3) IS NOT NULL) AS d
            FROM ({_ALL_STATES_SQL}) r GROUP BY state, unique_id, year) p GROUP BY state, year) y
GROUP BY state
"""
