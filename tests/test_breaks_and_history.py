"""The year of a bend against fits on single rows, version periods, quarantine, compaction and profiles, on rows made up here."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from toxtrend import jobs
from toxtrend.plans import history, profiles, validation
from toxtrend.plans.breaks import trend_break_year
from toxtrend.sources.compaction import compact_table, file_counts
from toxtrend.study import CLEAN_DDL, STUDY

from fixtures import RAW_DDL


def likelihood_of_rows(terms, y):
    """Highest log-likelihood of a logistic regression on single rows, and its coefficients."""
    at = np.zeros(terms.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-terms @ at))
        at = at + np.linalg.solve((terms.T * (p * (1 - p))) @ terms, terms.T @ (y - p))
    return np.sum(np.where(y == 1, np.log(p), np.log(1 - p))), at


def test_break_year_equals_the_best_fit_on_rows(spark):
    r = random.Random(5)
    rows = []
    for i in range(5000):
        year = r.randint(1999, 2010)
        chance = 1 / (1 + math.exp(1 - 0.3 * min(year - 1999, 5) + 0.25 * max(0, year - 2004)))
        rows.append((str(i), "Male", year, None, "Alcohol", r.random() < chance))
    rows += [(f"n{i}", None, 1999 + i % 2, None, "Narcotic", i % 3 == 0) for i in range(60)]  # no year in between
    rows += [(f"o{i}", None, 1999 + i % 12, None, "Other", False) for i in range(60)]  # never found
    rows += [("u", None, 1990, None, "Alcohol", None)]  # unknown: its year doesn't count
    found = {x["drug"]: x for x in trend_break_year(spark.createDataFrame(rows, CLEAN_DDL)).collect()}
    assert list(found) == list(STUDY.trend_labels)
    year, y = (np.array([x[c] for x in rows[:5000]], float) for c in (2, 5))
    line = np.column_stack([np.ones(5000), year - 2004])
    fits = [(*likelihood_of_rows(np.column_stack([line, np.maximum(0, year - b)]), y), b) for b in range(2000, 2010)]
    most, at, best = max(fits, key=lambda f: f[0])
    x = found["Alcohol"]
    assert (x["trials"], x["break_year"]) == (5000, best) and 2002 <= best <= 2006
    assert (x["slope_before"], x["slope_after"], x["gain"]) == pytest.approx((at[1], at[1] + at[2], 2 * (most - likelihood_of_rows(line, y)[0])), rel=1e-5)
    assert [tuple(found[d])[1:] for d in ("Narcotic", "Other", "Stimulant")] == [(60, None, None, None, None), (60, None, None, None, None), (0, None, None, None, None)]


def record(crash, veh, per, day, year=2005, state=6, per_typ=1, inj_sev=4, age=30, sex=1):
    return (year, crash, veh, per, state, per_typ, inj_sev, 0, 5, age, 0, 1, 0, 0, sex, 0, 0, dt.datetime(2010, 1, day))


def test_versions_follow_changes_only(spark):
    rows = [record(61, None, 1, 1), record(61, None, 1, 2), record(61, None, 1, 3, age=31), record(61, None, 1, 4),
            record(61, None, 1, 4, age=40), record(61, None, 1, 4, age=40), record(62, 1, 1, 9)]
    found = history.person_version_history(spark.createDataFrame(rows[::-1], RAW_DDL)).orderBy("st_case", "version", "age").collect()
    day = lambda d: d and d.day
    assert [(x["st_case"], x["age"], x["version"], day(x["valid_from"]), day(x["valid_to"])) for x in found] == [
        (61, 30, 1, 1, 3), (61, 31, 2, 3, 4), (61, 30, 3, 4, None), (61, 40, 3, 4, None), (62, 30, 1, 9, None)]
    assert history.person_version_history(spark.createDataFrame([], RAW_DDL)).count() == 0


def test_offending_rows_are_set_apart_with_their_checks(spark, scratch):
    rows = [record(61, 1, 1, 1), record(61, 1, 2, 1, inj_sev=0), record(61, 2, 1, 1, sex=5), record(61, 2, 1, 2),  # two drivers in vehicle 1
            record(62, 0, 1, 1), record(62, 0, 2, 1),  # vehicle 0 is no vehicle
            record(71, 1, 1, 1, inj_sev=3, age=120), record(71, None, 2, 1, inj_sev=None, per_typ=None, age=None)]
    found = validation.validate_person_records(spark, spark.createDataFrame(rows, RAW_DDL), scratch).collect()
    assert {x["check"]: x["violations"] for x in found} == {"bad_code": 2, "state_mismatch": 2, "no_death": 1, "two_drivers": 1}
    apart = spark.read.parquet(f"{scratch}/quarantine").orderBy("st_case", "veh_no", "per_no").collect()
    assert [(x["st_case"], x["veh_no"], x["per_no"], sorted(x["failed"])) for x in apart] == [
        (61, 1, 1, ["two_drivers"]), (61, 1, 2, ["two_drivers"]), (61, 2, 1, ["bad_code"]),
        (71, None, 2, ["no_death", "state_mismatch"]), (71, 1, 1, ["bad_code", "no_death", "state_mismatch"])]


def test_compaction_keeps_rows_and_bounds_files(spark, scratch):
    rows = [record(61, 1, 1, 1)] * 70 + [record(6100 + i, 1, 1, 1 + i % 20) for i in range(50)] + [record(62, None, 1, 1, year=2006)]
    for part in range(4):
        spark.createDataFrame(rows[part::4], RAW_DDL).repartition(5).write.mode("append").partitionBy("year").parquet(f"{scratch}/table")
    columns = ["year", *(c for c in spark.read.parquet(f"{scratch}/table").columns if c != "year")]
    new = compact_table(spark, f"{scratch}/table", f"{scratch}/compacted", columns, file_rows=25)
    counts = {x["year"]: (x["rows"], x["files"]) for x in file_counts(new).collect()}
    assert counts[2005][0] == 120 and 5 <= counts[2005][1] <= 10 and counts[2006] == (1, 1)
    assert new.groupBy("_metadata.file_path").count().agg({"count": "max"}).first()[0] <= 25
    report = jobs.compact_person_table(spark, f"{scratch}/compacted", f"{scratch}/again").orderBy("year").collect()
    assert [tuple(x) for x in report] == [(2005, 120, 1, 1), (2006, 1, 1, 1)]


def test_compaction_report_reads_the_new_table_once(spark, scratch):
    rows = [record(61, 1, 1, 1), record(61, 1, 1, 1), record(61, 1, 2, 2), record(62, 1, 1, 1, year=None), (*record(63, 1, 1, 1, year=2007)[:-1], None)]
    spark.createDataFrame(rows, RAW_DDL).write.partitionBy("year").parquet(f"{scratch}/table")
    report = jobs.compact_person_table(spark, f"{scratch}/table", f"{scratch}/new")
    assert sorted(map(tuple, report.collect())) == [(2005, 3, 1, 1), (2007, 1, 0, 1)]  # rows without a year are kept, not reported
    assert spark.read.parquet(f"{scratch}/new/table").count() == len(rows)
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_quartiles_of_few_values_and_of_none(spark):
    few = spark.createDataFrame([(7, None), (1, None), (7, None), (2, None), (None, None)], "a int, b int")
    found = {x["column_name"]: tuple(x)[1:] for x in profiles.numeric_profile(few, ["a", "b"]).collect()}
    assert found == {"a": (5, 1, 1.0, 1.75, 4.5, 4.25, 7.0, 7.0), "b": (5, 5, *[None] * 6)}
    assert [tuple(x) for x in profiles.numeric_profile(few.limit(0), ["a"]).collect()] == [("a", 0, 0, *[None] * 6)]
