"""Data-quality audits of the delivered person records and of the cleaning.

Every audit is one or two grouped aggregations with partial aggregation
before the shuffle, so a hot key (a large state, a re-delivered batch) is
combined map-side; none collects rows into a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxtrend.functions.recode import classify_ranges_sql, lit_sql, missing_code_sql
from toxtrend.operators.aggregates import FLAG
from toxtrend.plans import clean as C
from toxtrend.study import DRUG_SLOTS, PERSON_KEY, STUDY, StudyConfig

# The eighteen delivered columns of a person record.
RECORD_COLUMNS = ("st_case", "veh_no", "per_no", "year", "state", "per_typ", "inj_sev",
                  "lag_hrs", "lag_mins", "age", "alc_res", "drugres1", "drugres2", "drugres3",
                  "sex", "drinking", "drugs", "received_at")


def drug_code_categories(raw: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Every distinct drug result code over all slots of all rows, its category and slot count."""
    codes = raw.selectExpr(f"explode(array({', '.join(DRUG_SLOTS)})) AS code").filter("code IS NOT NULL")
    counts = codes.groupBy("code").agg(F.count(F.lit(1)).alias("slot_count"))
    return counts.selectExpr("CAST(code AS INT) AS code",
                             f"{classify_ranges_sql('code', cfg.drug_rules)} AS category",
                             "slot_count")


def driver_died_sql(cfg: StudyConfig = STUDY) -> str:
    return f"(per_typ = {cfg.driver_code} AND inj_sev = {cfg.fatal_code})"


def cohort_attrition_by_year(raw: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Per year: rows left after each cohort filter, persons kept and clean rows made."""
    died = driver_died_sql(cfg)
    states = f"state IN ({', '.join(str(s) for s in cfg.states)})"
    steps = raw.groupBy("year").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.expr(f"count_if({died})").alias("drivers_died"),
        F.expr(f"count_if({died} AND {states})").alias("in_states"),
        F.expr(f"count_if({died} AND {states} AND {C.within_hour_sql(cfg)})").alias("within_hour"))
    persons = C.person_masks(raw, cfg).groupBy("year").agg(F.count(F.lit(1)).alias("persons"))
    clean_rows = C.clean_long(raw, cfg).groupBy("year").agg(F.count(F.lit(1)).alias("clean_rows"))
    out = steps.join(persons, "year", "left").join(clean_rows, "year", "left")
    return out.selectExpr("year", "raw_rows", "drivers_died", "in_states", "within_hour",
                          "coalesce(persons, 0) AS persons", "coalesce(clean_rows, 0) AS clean_rows")


def sentinel_code_audit(raw: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Per year and column: all rows, values coded as missing under the year's rule, and NULLs."""
    rules = {
        "age": missing_code_sql("age", "year", cfg.recode_cutoff_year,
                                cfg.age_missing_old, cfg.age_missing_new),
        "lag_hrs": missing_code_sql("lag_hrs", "year", cfg.recode_cutoff_year,
                                    cfg.lag_hrs_missing_old, cfg.lag_hrs_missing_new),
        "lag_mins": f"lag_mins IN ({', '.join(str(c) for c in cfg.lag_mins_missing)})",
        "alc_res": f"alc_res > {cfg.alc_res_max_valid}",
        "sex": f"NOT (sex IN ({', '.join(str(c) for c, _ in cfg.sex_labels)}))",
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, (col, rule) in enumerate(rules.items()):
        aggs.append(F.expr(f"count_if({rule})").alias(f"code_{i}"))
        aggs.append(F.expr(f"count_if({col} IS NULL)").alias(f"null_{i}"))
    per_year = raw.groupBy("year").agg(*aggs)
    items = ", ".join(f"named_struct('column_name', {lit_sql(col)}, 'code_rows', code_{i}, "
                      f"'null_rows', null_{i})" for i, col in enumerate(rules))
    return per_year.selectExpr("year", "rows", f"inline(array({items}))").select(
        "year", "column_name", "rows", "code_rows", "null_rows")


def exact_duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Distinct full rows that occur at least twice, with their copy count (NULL equals NULL)."""
    copies = raw.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return copies.filter("copies >= 2")


def raw_key_repeats(raw: DataFrame) -> DataFrame:
    """Person keys held by two or more rows: rows, distinct versions and first and last delivery.

    Exact repeats are first collapsed per full row (combined map-side), so the
    per-key step sees one row per version.
    """
    versions = raw.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = versions.groupBy(*PERSON_KEY).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    return per_key.filter("rows >= 2")


def conflicting_flag_counts(clean: DataFrame) -> DataFrame:
    """Per year and drug: persons, persons with both a true and a false row, persons all unknown."""
    per_person = clean.groupBy("year", "drug_type", "unique_id").agg(
        F.expr(f"count_if({FLAG})").alias("n_true"),
        F.expr(f"count_if(NOT {FLAG})").alias("n_false"))
    return per_person.groupBy("year", "drug_type").agg(
        F.count(F.lit(1)).alias("persons"),
        F.expr("count_if(n_true > 0 AND n_false > 0)").alias("conflicted"),
        F.expr("count_if(n_true = 0 AND n_false = 0)").alias("unknown"))


def rows_by_year_state(raw: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Rows, distinct crashes and fatally injured drivers per year and state."""
    return raw.groupBy("year", "state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("st_case").alias("crashes"),
        F.expr(f"count_if({driver_died_sql(cfg)})").alias("drivers_died"))


def untested_person_counts(raw: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Per year: cohort persons, those without a usable alcohol or drug result, and both."""
    rows = C.cohort_filter(raw, cfg).selectExpr(
        *PERSON_KEY, f"{C.slot_mask_sql(cfg)} AS slot_mask", f"{C.alcohol_sql(cfg)} AS alcohol")
    per = rows.groupBy(*PERSON_KEY).agg(
        F.expr("bit_or(slot_mask)").alias("category_mask"),
        F.count("alcohol").alias("known_alcohol"))
    return per.groupBy("year").agg(
        F.count(F.lit(1)).alias("persons"),
        F.expr("count_if(known_alcohol = 0)").alias("no_alcohol"),
        F.expr("count_if(category_mask = 0)").alias("no_drug"),
        F.expr("count_if(known_alcohol = 0 AND category_mask = 0)").alias("neither"))


def age_group_counts(raw: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Cohort rows and distinct persons per year and age group; unknown age is a group."""
    rec = C.recode_persons(raw, cfg)
    per_person = rec.groupBy("year", "agecat", "unique_id").agg(F.count(F.lit(1)).alias("n"))
    return per_person.groupBy("year", "agecat").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("persons"))


def approx_distinct_persons(raw: DataFrame, cfg: StudyConfig = STUDY, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cohort persons per year (relative error ``rsd``)."""
    return C.study_cohort(raw, cfg).groupBy("year").agg(
        F.approx_count_distinct("unique_id", rsd).cast("bigint").alias("persons_estimate"))


def approx_age_quartiles(raw: DataFrame, cfg: StudyConfig = STUDY, accuracy: int = 10_000) -> DataFrame:
    """Approximate age quartiles per year; the rank error is at most 1 / ``accuracy`` of the rows."""
    rec = C.recode_persons(raw, cfg).filter("age IS NOT NULL")
    agg = rec.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return agg.selectExpr("year", "rows", "CAST(q[0] AS INT) AS q1", "CAST(q[1] AS INT) AS median",
                          "CAST(q[2] AS INT) AS q3")


# Reference SQL (DuckDB, over a ``person_records`` view) ---------------------------

_DIED = "per_typ = 1 AND inj_sev = 4"
_STATES = "state IN (6, 15, 17, 33, 44, 54)"
_HOUR = "(lag_hrs < 1 OR (lag_hrs = 1 AND lag_mins = 0))"
_ALL = ", ".join(RECORD_COLUMNS)
_KEY = ", ".join(PERSON_KEY)
_CATEGORY = ("CASE WHEN code = 1 THEN 'None' WHEN code BETWEEN 100 AND 295 THEN 'Narcotic' "
             "WHEN code BETWEEN 300 AND 395 THEN 'Depressant' WHEN code BETWEEN 400 AND 495 THEN 'Stimulant' "
             "WHEN code BETWEEN 600 AND 695 THEN 'Cannabinoid' "
             "WHEN code BETWEEN 500 AND 595 OR code BETWEEN 700 AND 996 THEN 'Other' END")

DRUG_CODE_CATEGORIES_SQL = f"""
SELECT CAST(code AS INT) AS code, {_CATEGORY} AS category, count(*) AS slot_count
FROM (SELECT drugres1 AS code FROM person_records UNION ALL SELECT drugres2 FROM person_records
      UNION ALL SELECT drugres3 FROM person_records) s
WHERE code IS NOT NULL GROUP BY code
"""

COHORT_ATTRITION_BY_YEAR_SQL = f"""
SELECT r.year, r.raw_rows, r.drivers_died, r.in_states, r.within_hour,
       coalesce(p.persons, 0) AS persons, coalesce(c.clean_rows, 0) AS clean_rows
FROM (SELECT year, count(*) AS raw_rows, count(*) FILTER (WHERE {_DIED}) AS drivers_died,
             count(*) FILTER (WHERE {_DIED} AND {_STATES}) AS in_states,
             count(*) FILTER (WHERE {_DIED} AND {_STATES} AND {_HOUR}) AS within_hour
      FROM person_records GROUP BY year) r
LEFT JOIN (SELECT year, count(DISTINCT unique_id) AS persons FROM ({C.COHORT_ROWS_SQL}) k GROUP BY year) p
  ON p.year = r.year
LEFT JOIN (SELECT year, count(*) AS clean_rows FROM ({C.CLEAN_LONG_TABLE_SQL}) k GROUP BY year) c
  ON c.year = r.year
"""


def _sentinel_part(name: str, rule: str) -> str:
    return (f"SELECT year, '{name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {rule}) AS code_rows, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS null_rows FROM person_records GROUP BY year")


SENTINEL_CODE_AUDIT_SQL = "\nUNION ALL\n".join([
    _sentinel_part("age", "(year <= 2008 AND age = 99) OR (year > 2008 AND age IN (998, 999))"),
    _sentinel_part("lag_hrs", "(year <= 2008 AND lag_hrs IN (99, 999)) OR (year > 2008 AND lag_hrs = 999)"),
    _sentinel_part("lag_mins", "lag_mins = 99"),
    _sentinel_part("alc_res", "alc_res > 94"),
    _sentinel_part("sex", "sex NOT IN (1, 2)"),
])

EXACT_DUPLICATE_RAW_ROWS_SQL = f"""
SELECT {_ALL}, count(*) AS copies FROM person_records GROUP BY {_ALL} HAVING count(*) >= 2
"""

RAW_KEY_REPEATS_SQL = f"""
SELECT {_KEY}, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT {_ALL}, count(*) AS copies FROM person_records GROUP BY {_ALL}) v
GROUP BY {_KEY} HAVING sum(copies) >= 2
"""

CONFLICTING_FLAG_COUNTS_SQL = f"""
SELECT year, drug_type, count(*) AS persons,
       count(*) FILTER (WHERE has_true AND has_false) AS conflicted,
       count(*) FILTER (WHERE known = 0) AS unknown
FROM (SELECT year, drug_type, unique_id, coalesce(bool_or(positive_for_drug), FALSE) AS has_true,
             coalesce(bool_or(NOT positive_for_drug), FALSE) AS has_false,
             count(positive_for_drug) AS known
      FROM ({C.CLEAN_LONG_TABLE_SQL}) clean GROUP BY year, drug_type, unique_id) p
GROUP BY year, drug_type
"""

ROWS_BY_YEAR_STATE_SQL = f"""
SELECT year, state, count(*) AS rows, count(DISTINCT st_case) AS crashes,
       count(*) FILTER (WHERE {_DIED}) AS drivers_died
FROM person_records GROUP BY year, state
"""

UNTESTED_PERSON_COUNTS_SQL = f"""
SELECT year, count(*) AS persons, count(*) FILTER (WHERE known = 0) AS no_alcohol,
       count(*) FILTER (WHERE n_cats = 0) AS no_drug,
       count(*) FILTER (WHERE known = 0 AND n_cats = 0) AS neither
FROM (SELECT r.unique_id, min(r.year) AS year, count(r.alcohol) AS known,
             coalesce(max(c.n), 0) AS n_cats
      FROM ({C.RECODED_ROWS_SQL}) r
      LEFT JOIN (SELECT unique_id, count(*) AS n FROM ({C.PERSON_CATEGORIES_SQL}) x GROUP BY unique_id) c
        ON c.unique_id = r.unique_id
      GROUP BY r.unique_id) p
GROUP BY year
"""

AGE_GROUP_COUNTS_SQL = f"""
SELECT year, agecat, count(*) AS rows, count(DISTINCT unique_id) AS persons
FROM ({C.RECODED_ROWS_SQL}) r GROUP BY year, agecat
"""

CLEAN_TABLE_SHAPE_SQL = f"SELECT count(*) AS n_rows, CAST(6 AS INT) AS n_columns FROM ({C.CLEAN_LONG_TABLE_SQL}) c"
DISTINCT_PERSON_COUNT_SQL = f"SELECT count(DISTINCT unique_id) AS persons FROM ({C.CLEAN_LONG_TABLE_SQL}) c"

LATE_ARRIVALS_BY_YEAR_SQL = """
SELECT year, count(*) AS rows,
       count(*) FILTER (WHERE received_at >= make_timestamptz(year + 2, 1, 1, 0, 0, 0.0, 'UTC')) AS late_rows,
       max(received_at) AS last_received
FROM person_records GROUP BY year
"""
