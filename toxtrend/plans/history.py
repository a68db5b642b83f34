"""Versions of person records over time, and what changed between two releases of the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxtrend.functions.recode import lit_sql
from toxtrend.plans import clean as C
from toxtrend.plans.audits import RECORD_COLUMNS
from toxtrend.plans.revisions import clean_over_sql
from toxtrend.study import PERSON_KEY, STUDY, StudyConfig

VALUES = [c for c in RECORD_COLUMNS if c not in PERSON_KEY and c != "received_at"]


def person_version_history(raw: DataFrame) -> DataFrame:
    """Every version of each person record, with the period in which it was the latest one.

    The distinct rows delivered for a person at one instant are a snapshot.  A snapshot that differs from
    the one before opens a version, which is valid from then until the next version opens (``valid_to`` NULL:
    still valid); usually it is one row.  Rows with ``valid_from <= t`` and ``valid_to`` NULL or after ``t`` are the
    records as known at ``t``.

    One shuffle on the person key: repeated deliveries are merged before it, and the steps after it keep its
    partitioning.  A person's distinct deliveries are held together in memory.
    """
    persons = raw.groupBy(*PERSON_KEY).agg(F.collect_set(F.struct("received_at", F.struct(*VALUES).alias("record"))).alias("deliveries"))
    snapshots = (persons.select(*PERSON_KEY, F.inline("deliveries")).groupBy(*PERSON_KEY, "received_at")
                 .agg(F.sort_array(F.collect_list("record")).alias("snapshot")))
    in_time = Window.partitionBy(*PERSON_KEY).orderBy("received_at")
    opened = snapshots.withColumn("before", F.lag("snapshot").over(in_time)).where("NOT (snapshot <=> before)")
    versions = opened.select(*PERSON_KEY, "snapshot", F.row_number().over(in_time).alias("version"),
                             F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_time).alias("valid_to"))
    return versions.select(*PERSON_KEY, "version", "valid_from", "valid_to", F.inline("snapshot")).select(
        *PERSON_KEY, *VALUES, "version", "valid_from", "valid_to")


def _release_sql(rows: str) -> str:
    """Masks (c: categories, v: variants) of the latest of a person's ``rows``; without any in the cohort, v is 0."""
    return (f"aggregate({rows}, named_struct('at', CAST(NULL AS TIMESTAMP), 'c', 0, 'v', 0L), (m, r) -> CASE "
            "WHEN m.at IS NULL OR r.received_at > m.at THEN named_struct('at', r.received_at, 'c', r.slot_mask, 'v', r.variant_bit) "
            "WHEN r.received_at = m.at THEN named_struct('at', m.at, 'c', m.c | r.slot_mask, 'v', m.v | r.variant_bit) ELSE m END)")


def _results_sql(release: str, cfg: StudyConfig) -> str:
    """Array of a release's result per drug type: positive, negative, both, unknown, or NULL without the person."""
    sexes, ages, alcohol = C._levels(cfg)
    seen = {flag: sum(1 << i for i in range(len(sexes) * len(ages) * len(alcohol)) if alcohol[i % len(alcohol)] is flag) for flag in (True, False)}
    found = {cfg.alcohol_label: [f"{release}.v & {seen[flag]} != 0" for flag in (True, False)]}
    for drug in cfg.drug_groups:
        bit = 1 << cfg.slot_categories.index(drug)
        found[drug] = [f"{release}.c & {bit} != 0", f"{release}.c & {((1 << len(cfg.slot_categories)) - 1) & ~bit} != 0"]
    return "array(" + ", ".join(
        f"CASE WHEN {release}.v = 0 THEN NULL WHEN {yes} AND {no} THEN 'both' WHEN {yes} THEN 'positive' WHEN {no} THEN 'negative' ELSE 'unknown' END"
        for yes, no in (found[d] for d in cfg.drug_types)) + ")"


def clean_release_changes(raw: DataFrame, released: str, cfg: StudyConfig = STUDY) -> DataFrame:
    """Test results that differ between the clean table as released at ``released`` and today's.

    Each release is cleaned from every person's latest rows by then.  One row per person and drug type whose
    result changed; ``before`` or ``after`` is NULL where that release lacks the person, because they came later or
    a revision took them out of the cohort.

    Both releases come from one shuffle: each row is reduced to its time and two masks, and a
    person's few distinct ones are compared in place.
    """
    in_cohort = (f"coalesce(per_typ = {cfg.driver_code} AND inj_sev = {cfg.fatal_code} AND state IN ({', '.join(map(str, cfg.states))}) "
                 f"AND {C.within_hour_sql(cfg)}, FALSE)")
    rows = raw.selectExpr(*C.PERSON_ID, "received_at", f"CASE WHEN {in_cohort} THEN {C.slot_mask_sql(cfg)} ELSE 0 END AS slot_mask",
                          f"CASE WHEN {in_cohort} THEN shiftleft(1L, {C.variant_index_sql(cfg)}) ELSE 0L END AS variant_bit")
    persons = rows.groupBy(*C.PERSON_ID_COLUMNS).agg(F.collect_set(F.struct("received_at", "slot_mask", "variant_bit")).alias("deliveries"))
    earlier = f"filter(deliveries, d -> d.received_at < CAST({lit_sql(released)} AS TIMESTAMP))"
    releases = (persons.where("exists(deliveries, d -> d.variant_bit != 0)").withColumn("earlier", F.expr(earlier))
                .selectExpr(*C.PERSON_ID_COLUMNS, f"{_release_sql('earlier')} AS old", f"{_release_sql('deliveries')} AS new"))
    drugs = f"array({', '.join(map(lit_sql, cfg.drug_types))})"
    return (releases.selectExpr(*C.PERSON_ID_COLUMNS, f"{drugs} AS drug_type", f"{_results_sql('old', cfg)} AS before", f"{_results_sql('new', cfg)} AS after")
            .selectExpr(*C.PERSON_ID_COLUMNS, "inline(arrays_zip(drug_type, before, after))").where("NOT (before <=> after)"))


# Reference SQL (DuckDB, over a ``person_records`` view) ---------------------------

_KEY, _VALUES = ", ".join(PERSON_KEY), ", ".join(VALUES)

PERSON_VERSION_HISTORY_SQL = f"""
WITH deliveries AS (SELECT DISTINCT {_KEY}, received_at, {_VALUES} FROM person_records),
snapshots AS (SELECT {_KEY}, received_at, list_sort(list(CAST(({_VALUES}) AS VARCHAR))) AS snapshot FROM deliveries GROUP BY {_KEY}, received_at),
compared AS (SELECT *, lag(snapshot) OVER (PARTITION BY {_KEY} ORDER BY received_at) AS earlier FROM snapshots),
versions AS (SELECT {_KEY}, received_at, row_number() OVER w AS version, lead(received_at) OVER w AS valid_to
             FROM compared WHERE snapshot IS DISTINCT FROM earlier WINDOW w AS (PARTITION BY {_KEY} ORDER BY received_at))
SELECT {', '.join('d.' + c for c in (*PERSON_KEY, *VALUES))}, version, d.received_at AS valid_from, valid_to
FROM deliveries d JOIN versions v ON d.received_at = v.received_at AND {' AND '.join(f'd.{c} IS NOT DISTINCT FROM v.{c}' for c in PERSON_KEY)}
"""


def _release_results_sql(condition: str) -> str:
    latest = f"SELECT * FROM person_records WHERE {condition} QUALIFY rank() OVER (PARTITION BY {_KEY} ORDER BY received_at DESC) = 1"
    return f"""
SELECT unique_id, year, drug_type, CASE WHEN bool_or(positive_for_drug) AND bool_or(NOT positive_for_drug) THEN 'both'
  WHEN bool_or(positive_for_drug) THEN 'positive' WHEN bool_or(NOT positive_for_drug) THEN 'negative' ELSE 'unknown' END AS result
FROM ({clean_over_sql(latest)}) c GROUP BY unique_id, year, drug_type"""


# Changes since the release of 2012.
CLEAN_RELEASE_CHANGES_SQL = f"""
SELECT coalesce(o.unique_id, n.unique_id) AS unique_id, coalesce(o.year, n.year) AS year, coalesce(o.drug_type, n.drug_type) AS drug_type,
       o.result AS before, n.result AS after
FROM ({_release_results_sql("received_at < TIMESTAMP '2012-01-01'")}) o
FULL JOIN ({_release_results_sql("TRUE")}) n ON o.unique_id = n.unique_id AND o.drug_type = n.drug_type
WHERE o.result IS DISTINCT FROM n.result
"""
