"""Published prevalence as it stood at the end of each delivery year.

A person's category and variant masks (see ``clean.person_masks``) only ever gain bits as rows arrive.
So every person has few moments of change, one per year in which rows of theirs came, and the masks at such
a moment are the running OR up to it.  What a change adds to the yearly counts is the
difference between the counts of the masks after and before it.  The sums of these differences over the
delivery years are the counts at the end of each: one pass, instead of one cleaning per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxtrend.functions.recode import lit_sql
from toxtrend.functions.stats import percent
from toxtrend.plans import clean as C
from toxtrend.study import STUDY, StudyConfig

# Calendar year in UTC, whatever the session's time zone.
RECEIVED_YEAR = "year(date_from_unix_date(CAST(floor(unix_seconds(received_at) / 86400) AS INT)))"


def _result_counts_sql(categories: str, variants: str, cfg: StudyConfig) -> str:
    """Array of (drug_type, n_rows, n, x): the clean rows that a person's masks give, known ones and true ones.

    A variant is a (sex, age group, alcohol) combination; alcohol has one row for each, and a drug group
    one true and one false row, as found, for each (sex, age group).
    """
    sexes, ages, alcohol = C._levels(cfg)
    pairs = range(0, len(sexes) * len(ages) * len(alcohol), len(alcohol))
    bits = {flag: sum(1 << (p + i) for p in pairs) for i, flag in enumerate(alcohol)}
    any_alcohol = " | ".join(f"shiftright({variants}, {i})" for i in range(len(alcohol)))
    n_pairs = f"bit_count(({any_alcohol}) & {bits[True]})"
    counts = [(cfg.alcohol_label, f"bit_count({variants})", f"bit_count({variants} & {bits[True] | bits[False]})", f"bit_count({variants} & {bits[True]})")]
    all_bits = (1 << len(cfg.slot_categories)) - 1
    for drug in cfg.drug_groups:
        bit = 1 << cfg.slot_categories.index(drug)
        found, others = (f"CAST({categories} & {b} != 0 AS INT)" for b in (bit, all_bits & ~bit))
        counts.append((drug, f"{n_pairs} * greatest(1, {found} + {others})", f"{n_pairs} * ({found} + {others})", f"{n_pairs} * {found}"))
    return "array(" + ", ".join(f"named_struct('drug_type', {lit_sql(d)}, 'n_rows', {r}, 'n', {n}, 'x', {x})" for d, r, n, x in counts) + ")"


def prevalence_as_of_year(raw: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Counts and percent positive by drug type and crash year, from the rows received up to the end of each year.

    One row per ``as_of_year`` (a UTC calendar year in which any row was received), drug type and crash year
    with clean rows by then.  Each is what ``prevalence_by_drug_year`` gives for these rows alone.
    """
    received = raw.withColumn("as_of_year", F.expr(RECEIVED_YEAR))
    changes = C.person_masks(received, cfg, ("as_of_year",))
    so_far = Window.partitionBy(*C.PERSON_ID_COLUMNS).orderBy("as_of_year").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*C.PERSON_ID_COLUMNS).orderBy("as_of_year")
    masks = [("category_mask", "c"), ("variant_mask", "v")]
    now = changes.select("year", "as_of_year", *C.PERSON_ID_COLUMNS[:1], *(F.bit_or(m).over(so_far).alias(a) for m, a in masks))
    steps = now.select("year", "as_of_year", "c", "v", *(F.coalesce(F.lag(a).over(before), F.lit(0)).alias(f"{a}0") for _, a in masks))
    after, earlier = _result_counts_sql("c", "v", cfg), _result_counts_sql("c0", "v0", cfg)
    gains = (steps.where("c != c0 OR v != v0").selectExpr("year", "as_of_year", f"{after} AS now", f"{earlier} AS old")
             .selectExpr("year", "as_of_year", "inline(arrays_zip(now, old))")
             .groupBy("as_of_year", "year", "now.drug_type").agg(*(F.sum(F.col(f"now.{c}") - F.col(f"old.{c}")).alias(c) for c in ("n_rows", "n", "x"))))
    years = received.select("as_of_year").distinct().withColumnRenamed("as_of_year", "at")
    # Few rows: at most one per drug type, crash year and delivery year.
    totals = years.join(gains, F.col("as_of_year") <= F.col("at")).groupBy("at", "drug_type", "year").agg(*(F.sum(c).alias(c) for c in ("n_rows", "n", "x")))
    return totals.where("n_rows > 0").select(F.col("at").alias("as_of_year"), "drug_type", "year", F.col("n").alias("n_non_missing"),
                                             F.col("x").alias("positive_test"), percent("x", "n").alias("perc_positive"))
