"""Cohort selection, recoding and the clean long table of test results.

The clean long table has one row per driver, drug type and result.  A person's
drug results are pooled over all of their rows and result slots into a set S of
categories (``None``, a tested-negative result, counts as a category); each
drug type then gets a true row when it is in S and a false row when S holds any
other category, so a person with two categories is both positive and negative
for each of them.  Identical rows are then merged.

Plan shape: the person rows are pre-aggregated per person key into two bit
masks (the categories found, and the (sex, age group, alcohol) combinations
seen), which is a fixed-width partial aggregate, so only one exchange on the
person key is needed and a key that holds many repeated rows is combined on the
map side.  Output rows are generated from the masks within that one stage, and
are distinct by construction, so no distinct step is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxtrend.functions.recode import (
    bin_left_closed_sql, classify_ranges_sql, composite_key_sql, label_codes_sql, lit_sql,
    mask_has_sql, mask_to_names, null_codes_sql, threshold_flag_sql, versioned_null_codes_sql,
)
from toxtrend.study import CLEAN_COLUMNS, DRUG_SLOTS, PERSON_KEY, STUDY, StudyConfig


# SQL text of the recoding rules -------------------------------------------------

def unique_id_sql() -> str:
    """``st_case_veh_no_per_no_year`` with NULL parts written NA."""
    return composite_key_sql(*PERSON_KEY)


# Per-person aggregates group by (unique_id, year).  The id is a one-to-one text
# form of the person key, and grouping on it leaves the rows hash-partitioned on
# the columns that later per-person steps group by (trend counts, "any drug"
# tables, conflict audits), so those steps reuse the partitioning with no second
# exchange of the clean table.
PERSON_ID_COLUMNS = ("unique_id", "year")
PERSON_ID = (f"{unique_id_sql()} AS unique_id", "year")


def lag_hours_sql(cfg: StudyConfig = STUDY) -> str:
    return versioned_null_codes_sql("lag_hrs", "year", cfg.recode_cutoff_year,
                                    cfg.lag_hrs_missing_old, cfg.lag_hrs_missing_new)


def within_hour_sql(cfg: StudyConfig = STUDY) -> str:
    """True for deaths within an hour; NULL when hours, or the minutes the test needs, are unknown."""
    hrs = lag_hours_sql(cfg)
    mins = null_codes_sql("lag_mins", cfg.lag_mins_missing)
    return f"(({hrs}) < 1 OR (({hrs}) = 1 AND ({mins}) = 0))"


def sex_label_sql(cfg: StudyConfig = STUDY) -> str:
    return label_codes_sql("sex", cfg.sex_labels)


def age_sql(cfg: StudyConfig = STUDY) -> str:
    return versioned_null_codes_sql("age", "year", cfg.recode_cutoff_year,
                                    cfg.age_missing_old, cfg.age_missing_new)


def age_group_sql(cfg: StudyConfig = STUDY, labels=None) -> str:
    return bin_left_closed_sql(f"({age_sql(cfg)})", cfg.age_breaks,
                               labels if labels is not None else cfg.age_labels)


def alcohol_sql(cfg: StudyConfig = STUDY) -> str:
    """NULL when the blood alcohol code is missing or untested, else positive at the threshold."""
    return threshold_flag_sql("alc_res", cfg.alc_res_max_valid, cfg.alc_res_positive_min)


def drug_category_sql(slot: str, cfg: StudyConfig = STUDY) -> str:
    return classify_ranges_sql(slot, cfg.drug_rules)


# Array column that holds a row's drug results where their number differs between files.
DRUG_RESULTS = "drug_results"


def slot_mask_sql(cfg: StudyConfig = STUDY, results: str | None = None) -> str:
    """Bit mask of the categories in a row's result slots; code ranges map straight to bits.

    ``results`` names an array of slots of any length; without it, the three slot columns count.
    """
    cats = list(cfg.slot_categories)
    bit_rules = [(lo, hi, 1 << cats.index(label)) for lo, hi, label in cfg.drug_rules]
    if results:
        return f"coalesce(aggregate({results}, 0, (mask, code) -> mask | coalesce({classify_ranges_sql('code', bit_rules)}, 0)), 0)"
    return " | ".join(f"coalesce({classify_ranges_sql(s, bit_rules)}, 0)" for s in DRUG_SLOTS)


def _levels(cfg: StudyConfig):
    sexes = [label for _, label in cfg.sex_labels] + [None]
    ages = list(cfg.age_labels) + [None]
    alcohol = [True, False, None]
    if len(sexes) * len(ages) * len(alcohol) > 63:
        raise ValueError("too many (sex, age group, alcohol) combinations for a 64-bit mask")
    return sexes, ages, alcohol


def variant_index_sql(cfg: StudyConfig = STUDY) -> str:
    """Index of a row's (sex, age group, alcohol) combination; a missing level takes the last slot."""
    sexes, ages, alcohol_levels = _levels(cfg)
    sex_codes = [(code, i) for i, (code, _) in enumerate(cfg.sex_labels)]
    sex_i = f"coalesce({label_codes_sql('sex', sex_codes)}, {len(sexes) - 1})"
    age_i = f"coalesce({age_group_sql(cfg, list(range(len(ages) - 1)))}, {len(ages) - 1})"
    alc = alcohol_sql(cfg)
    alc_i = f"CASE WHEN {alc} THEN 0 WHEN NOT {alc} THEN 1 ELSE 2 END"
    n_age, n_alc = len(ages), len(alcohol_levels)
    return f"CAST({sex_i} * {n_age * n_alc} + {age_i} * {n_alc} + {alc_i} AS INT)"


# Row-level plans -----------------------------------------------------------------

def unique_id(cfg: StudyConfig = STUDY) -> Column:
    return F.expr(unique_id_sql())


def cohort_filter(raw: DataFrame, cfg: StudyConfig = STUDY, any_state: bool = False) -> DataFrame:
    """Rows of fatally injured drivers in the study states (or in ``any_state``) who died within an hour.

    The driver, injury and state predicates are plain comparisons, so they reach
    the Parquet scan as pushed filters.  A row whose one-hour test is unknown
    is dropped.
    """
    return raw.filter(
        f"per_typ = {cfg.driver_code} AND inj_sev = {cfg.fatal_code} "
        + ("" if any_state else f"AND state IN ({', '.join(str(s) for s in cfg.states)}) ") + f"AND {within_hour_sql(cfg)}")


def study_cohort(raw: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """The study cohort with its person key, one row per qualifying input row."""
    return cohort_filter(raw, cfg).select(
        unique_id(cfg).alias("unique_id"), "st_case", "veh_no", "per_no", "year", "state",
        "received_at")


def recode_persons(raw: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Cohort rows with sex and age labels, the alcohol flag and each slot's drug category."""
    return cohort_filter(raw, cfg).selectExpr(
        f"{unique_id_sql()} AS unique_id", "year",
        f"{sex_label_sql(cfg)} AS sex",
        f"{age_sql(cfg)} AS age",
        f"{age_group_sql(cfg)} AS agecat",
        f"{alcohol_sql(cfg)} AS alcohol",
        *[f"{drug_category_sql(s, cfg)} AS drug{i + 1}" for i, s in enumerate(DRUG_SLOTS)])


def person_masks(raw: DataFrame, cfg: StudyConfig = STUDY, by: Sequence[str] = ()) -> DataFrame:
    """Per person key: the category mask S, the variant mask V and the row count.

    V has bit ``v`` set when a row had variant ``v`` of (sex, age group,
    alcohol); see ``variant_index_sql``.  Both masks are merged with
    ``bit_or``, which aggregates partially before the shuffle.  Rows with an array
    ``drug_results`` are cleaned over all of its slots.  ``by`` adds columns to the key.
    """
    results = DRUG_RESULTS if DRUG_RESULTS in raw.columns else None
    rows = cohort_filter(raw, cfg).selectExpr(
        *PERSON_ID, *by, f"{slot_mask_sql(cfg, results)} AS slot_mask", f"{variant_index_sql(cfg)} AS variant")
    return rows.groupBy(*PERSON_ID_COLUMNS, *by).agg(
        F.expr("bit_or(slot_mask)").alias("category_mask"),
        F.expr("bit_or(shiftleft(CAST(1 AS BIGINT), variant))").alias("variant_mask"),
        F.expr("count(1)").alias("n_rows"))


def merge_masks(masks: DataFrame) -> DataFrame:
    """Combine mask rows of the same person (from separate batches) into one.

    ``bit_or`` is associative, commutative and idempotent, so the merged masks
    do not depend on how the person's rows were split into batches.
    """
    return masks.groupBy(*PERSON_ID_COLUMNS).agg(
        F.expr("bit_or(category_mask)").alias("category_mask"),
        F.expr("bit_or(variant_mask)").alias("variant_mask"),
        F.expr("sum(n_rows)").alias("n_rows"))


def _variant_rows(masks: DataFrame, cfg: StudyConfig) -> DataFrame:
    """One row per (person, variant seen), with the variant decoded.

    ``first_of_pair`` marks the lowest variant of each (sex, agecat) pair, so
    drug rows, which do not depend on the alcohol flag, are made once per pair.
    """
    sexes, ages, alcohol_levels = _levels(cfg)
    n_age, n_alc = len(ages), len(alcohol_levels)
    n_variants = len(sexes) * n_age * n_alc
    candidates = ", ".join(f"CASE WHEN variant_mask & {1 << i} != 0 THEN {i} END"
                           for i in range(n_variants))
    rows = (masks.selectExpr(*PERSON_ID_COLUMNS, "category_mask", "variant_mask",
                             f"explode(array({candidates})) AS v")
            .filter("v IS NOT NULL"))

    def pick(levels, index: str, dtype: str) -> str:
        items = ", ".join(f"CAST({lit_sql(x)} AS {dtype})" for x in levels)
        return f"element_at(array({items}), CAST({index} AS INT) + 1)"

    first = (f"(variant_mask & shiftleft(CAST({(1 << n_alc) - 1} AS BIGINT), v - v % {n_alc})"
             f" & (shiftleft(CAST(1 AS BIGINT), v) - 1)) = 0")
    return rows.selectExpr(
        *PERSON_ID_COLUMNS, "category_mask",
        f"{pick(sexes, f'v div {n_age * n_alc}', 'STRING')} AS sex",
        f"{pick(ages, f'(v div {n_alc}) % {n_age}', 'STRING')} AS agecat",
        f"{pick(alcohol_levels, f'v % {n_alc}', 'BOOLEAN')} AS alcohol",
        f"{first} AS first_of_pair")


def _candidate_rows_sql(cfg: StudyConfig, one_row_per_drug: bool) -> str:
    """Array of candidate (drug_type, positive_for_drug, keep) rows of one variant row."""
    all_bits = (1 << len(cfg.slot_categories)) - 1

    def row(drug: str, flag: str, keep: str) -> str:
        return (f"named_struct('drug_type', {lit_sql(drug)}, "
                f"'positive_for_drug', CAST({flag} AS BOOLEAN), 'keep', {keep})")

    out = [row(cfg.alcohol_label, "alcohol", "TRUE")]
    for d in cfg.drug_groups:
        bit = 1 << list(cfg.slot_categories).index(d)
        has = f"(category_mask & {bit}) != 0"
        others = f"(category_mask & {all_bits & ~bit}) != 0"
        false_keep = f"(NOT ({has}) AND category_mask != 0)" if one_row_per_drug else f"({others})"
        out.append(row(d, "NULL", "first_of_pair AND category_mask = 0"))
        out.append(row(d, "TRUE", f"first_of_pair AND {has}"))
        out.append(row(d, "FALSE", f"first_of_pair AND {false_keep}"))
    return f"array({', '.join(out)})"


def clean_long(raw: DataFrame, cfg: StudyConfig = STUDY, one_row_per_drug: bool = False) -> DataFrame:
    """The clean long table from raw person rows (columns in ``CLEAN_COLUMNS`` order).

    With ``one_row_per_drug`` a drug found in the person's set gives only its
    true row, never a false row as well.  Rows are distinct by construction:
    each seen (sex, agecat, alcohol) variant gives one alcohol row, and each
    seen (sex, agecat) pair gives the drug rows once.
    """
    return clean_from_masks(person_masks(raw, cfg), cfg, one_row_per_drug)


def clean_from_masks(masks: DataFrame, cfg: StudyConfig = STUDY,
                     one_row_per_drug: bool = False) -> DataFrame:
    """The clean long table generated from per-person masks (see ``person_masks``)."""
    variants = _variant_rows(masks, cfg)
    rows = (variants.selectExpr(*PERSON_ID_COLUMNS, "sex", "agecat",
                                f"inline({_candidate_rows_sql(cfg, one_row_per_drug)})")
            .filter("keep"))
    return rows.select(*CLEAN_COLUMNS)


def tested_persons(masks: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Mask rows of persons with at least one usable alcohol or drug result."""
    sexes, ages, alcohol = _levels(cfg)
    known = sum(1 << i for i in range(len(sexes) * len(ages) * len(alcohol)) if alcohol[i % len(alcohol)] is not None)
    return masks.where(f"category_mask != 0 OR variant_mask & {known} != 0")


def person_drug_sets(raw: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Each cohort person's sorted set of slot categories and their row count."""
    return person_masks(raw, cfg).select(
        "unique_id",
        mask_to_names("category_mask", cfg.slot_categories).alias("drug_set"),
        "n_rows")


def person_drug_indicators(raw: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """One wide row per cohort person: alcohol and a flag per drug group.

    Drug flags are NULL when the person has no classified result; ``alcohol`` is
    true if any row is true, else NULL if any row is unknown, else false.
    """
    rows = cohort_filter(raw, cfg).selectExpr(
        *PERSON_ID, f"{slot_mask_sql(cfg)} AS slot_mask", f"{alcohol_sql(cfg)} AS alcohol")
    per = rows.groupBy(*PERSON_ID_COLUMNS).agg(
        F.expr("bit_or(slot_mask)").alias("category_mask"),
        any_three_valued("alcohol").alias("alcohol"))
    none_bit = 1 << list(cfg.slot_categories).index("None")
    flags = [f"CASE WHEN category_mask != 0 THEN "
             f"{mask_has_sql('category_mask', cfg.slot_categories, d)} END AS {d.lower()}"
             for d in cfg.drug_groups]
    return per.selectExpr(
        "unique_id", "year", "alcohol", *flags,
        f"CASE WHEN category_mask != 0 THEN category_mask = {none_bit} END AS none_only")


def any_three_valued(c: str) -> Column:
    """Aggregate OR: true if any value is true, else NULL if any is NULL, else false."""
    return F.expr(f"CASE WHEN bool_or({c}) THEN TRUE WHEN count({c}) < count(1) THEN NULL "
                  f"ELSE FALSE END")


def any_ignore_missing(c: str) -> Column:
    """Aggregate OR ignoring NULLs: an all-NULL group is false."""
    return F.expr(f"count_if({c}) > 0")


def clean_columns(df: DataFrame) -> DataFrame:
    return df.select(*CLEAN_COLUMNS)


# Reference SQL (DuckDB, over a ``person_records`` view) ---------------------------
# These state the cleaning rule the long way, as separate category rows joined back
# to the cohort rows, so that tests can check the mask-based plan against them.

COHORT_ROWS_SQL = """
SELECT *,
  concat_ws('_', coalesce(CAST(st_case AS VARCHAR), 'NA'), coalesce(CAST(veh_no AS VARCHAR), 'NA'),
                 coalesce(CAST(per_no AS VARCHAR), 'NA'), coalesce(CAST(year AS VARCHAR), 'NA')) AS unique_id
FROM person_records
WHERE per_typ = 1 AND inj_sev = 4 AND state IN (6, 15, 17, 33, 44, 54)
  AND (lag_hrs < 1 OR (lag_hrs = 1 AND lag_mins = 0))
"""

RECODED_ROWS_SQL = f"""
SELECT unique_id, year,
  CASE sex WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END AS sex,
  recoded_age AS age,
  CASE WHEN recoded_age >= 0 AND recoded_age < 25 THEN '< 25 years'
       WHEN recoded_age >= 25 AND recoded_age < 45 THEN '25--44 years'
       WHEN recoded_age >= 45 AND recoded_age < 65 THEN '45--64 years'
       WHEN recoded_age >= 65 AND recoded_age <= 1000 THEN '65 years +' END AS agecat,
  CASE WHEN alc_res <= 94 THEN alc_res >= 1 END AS alcohol,
  drugres1, drugres2, drugres3
FROM (SELECT *, CASE WHEN year <= 2008 AND age = 99 THEN NULL
                     WHEN year > 2008 AND age IN (998, 999) THEN NULL ELSE age END AS recoded_age
      FROM ({COHORT_ROWS_SQL}) c) r
"""


def _category_sql(code: str) -> str:
    return (f"CASE WHEN {code} = 1 THEN 'None' "
            f"WHEN {code} BETWEEN 100 AND 295 THEN 'Narcotic' "
            f"WHEN {code} BETWEEN 300 AND 395 THEN 'Depressant' "
            f"WHEN {code} BETWEEN 400 AND 495 THEN 'Stimulant' "
            f"WHEN {code} BETWEEN 600 AND 695 THEN 'Cannabinoid' "
            f"WHEN {code} BETWEEN 500 AND 595 OR {code} BETWEEN 700 AND 996 THEN 'Other' END")


PERSON_CATEGORIES_SQL = f"""
SELECT DISTINCT unique_id, category FROM (
  SELECT unique_id, {_category_sql('drugres1')} AS category FROM ({RECODED_ROWS_SQL}) a
  UNION ALL SELECT unique_id, {_category_sql('drugres2')} FROM ({RECODED_ROWS_SQL}) b
  UNION ALL SELECT unique_id, {_category_sql('drugres3')} FROM ({RECODED_ROWS_SQL}) c) s
WHERE category IS NOT NULL
"""

STUDY_COHORT_SQL = f"""
SELECT unique_id, st_case, veh_no, per_no, year, state, received_at FROM ({COHORT_ROWS_SQL}) c
"""

RECODE_PERSONS_SQL = f"""
SELECT unique_id, year, sex, age, agecat, alcohol,
  {_category_sql('drugres1')} AS drug1, {_category_sql('drugres2')} AS drug2,
  {_category_sql('drugres3')} AS drug3
FROM ({RECODED_ROWS_SQL}) r
"""

PERSON_DRUG_SETS_SQL = f"""
SELECT p.unique_id, coalesce(list_sort(list(c.category) FILTER (WHERE c.category IS NOT NULL)), []) AS drug_set,
       p.n_rows
FROM (SELECT unique_id, count(*) AS n_rows FROM ({COHORT_ROWS_SQL}) c GROUP BY unique_id) p
LEFT JOIN ({PERSON_CATEGORIES_SQL}) c ON c.unique_id = p.unique_id
GROUP BY p.unique_id, p.n_rows
"""

PERSON_DRUG_INDICATORS_SQL = f"""
SELECT p.unique_id, p.year,
  CASE WHEN p.any_true THEN TRUE WHEN p.n_known < p.n_rows THEN NULL ELSE FALSE END AS alcohol,
  CASE WHEN s.n > 0 THEN s.has_c END AS cannabinoid,
  CASE WHEN s.n > 0 THEN s.has_d END AS depressant,
  CASE WHEN s.n > 0 THEN s.has_n END AS narcotic,
  CASE WHEN s.n > 0 THEN s.has_o END AS other,
  CASE WHEN s.n > 0 THEN s.has_s END AS stimulant,
  CASE WHEN s.n > 0 THEN s.n = 1 AND s.has_none END AS none_only
FROM (SELECT unique_id, min(year) AS year, count(*) AS n_rows, count(alcohol) AS n_known,
             coalesce(bool_or(alcohol), FALSE) AS any_true
      FROM ({RECODED_ROWS_SQL}) r GROUP BY unique_id) p
LEFT JOIN (SELECT unique_id, count(*) AS n,
             bool_or(category = 'Cannabinoid') AS has_c, bool_or(category = 'Depressant') AS has_d,
             bool_or(category = 'Narcotic') AS has_n, bool_or(category = 'Other') AS has_o,
             bool_or(category = 'Stimulant') AS has_s, bool_or(category = 'None') AS has_none
           FROM ({PERSON_CATEGORIES_SQL}) c GROUP BY unique_id) s ON s.unique_id = p.unique_id
"""


def _clean_long_sql(one_row_per_drug: bool) -> str:
    flag = ("CASE WHEN c.category IS NULL THEN NULL "
            + ("WHEN d.drug IN (SELECT category FROM ({cats}) x WHERE x.unique_id = r.unique_id) THEN TRUE "
               if one_row_per_drug else "")
            + "ELSE c.category = d.drug END")
    flag = flag.replace("{cats}", PERSON_CATEGORIES_SQL)
    return f"""
SELECT unique_id, sex, year, agecat, drug_type, positive_for_drug FROM (
  SELECT DISTINCT unique_id, sex, year, agecat, 'Alcohol' AS drug_type, alcohol AS positive_for_drug
  FROM ({RECODED_ROWS_SQL}) a
  UNION
  SELECT DISTINCT r.unique_id, r.sex, r.year, r.agecat, d.drug AS drug_type, {flag} AS positive_for_drug
  FROM ({RECODED_ROWS_SQL}) r
  CROSS JOIN (VALUES ('Cannabinoid'), ('Depressant'), ('Narcotic'), ('Other'), ('Stimulant')) d(drug)
  LEFT JOIN ({PERSON_CATEGORIES_SQL}) c ON c.unique_id = r.unique_id
) t
"""


# The clean long table: one Alcohol row per distinct (sex, agecat, alcohol) of a person's
# rows; for each drug group, NULL without categories, else (category = drug) per category.
CLEAN_LONG_TABLE_SQL = _clean_long_sql(False)
CLEAN_LONG_ONE_ROW_PER_DRUG_SQL = _clean_long_sql(True)

# Without the persons who have no usable result at all.
CLEAN_TESTED_PERSONS_SQL = f"""
SELECT * FROM ({CLEAN_LONG_TABLE_SQL}) clean
WHERE unique_id IN (SELECT unique_id FROM ({CLEAN_LONG_TABLE_SQL}) c WHERE positive_for_drug IS NOT NULL)
"""

# One crash year (2010) of the clean table: the all-years rows of that year, since
# the person key carries the year and the missing-value rule depends only on it.
CLEAN_YEAR_2010_SQL = f"SELECT * FROM ({CLEAN_LONG_TABLE_SQL}) clean WHERE year = 2010"
