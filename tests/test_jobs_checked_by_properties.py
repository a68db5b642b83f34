"""Jobs whose result is not one fixed SQL statement, checked on the test tables.

The approximate sketches are held to their stated error bounds against exact
counts; the dBase jobs are checked by exact round trips and by cleaning the
decoded rows with the reference SQL; the report listing is compared with the
datasets computed directly.
"""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from toxtrend import jobs
from toxtrend.plans import clean, prevalence, trend
from toxtrend.plans.report import numbered

from sqlcheck import duck, rows_of_spark

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_persons_within_five_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = dict(duck(tables).execute(
        f"SELECT year, count(DISTINCT unique_id) FROM ({clean.STUDY_COHORT_SQL}) c GROUP BY year").fetchall())
    got = {r["year"]: r["persons_estimate"] for r in jobs.approx_distinct_persons(spark, tables).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n, (year, got[year], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_age_quartiles_within_rank_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    ages: dict[int, list[int]] = {}
    for year, age in duck(tables).execute(
            f"SELECT year, age FROM ({clean.RECODE_PERSONS_SQL}) r WHERE age IS NOT NULL").fetchall():
        ages.setdefault(year, []).append(age)
    got = jobs.approx_age_quartiles(spark, tables).collect()
    assert {r["year"] for r in got} == set(ages)
    for r in got:
        values = ages[r["year"]]
        n = len(values)
        assert r["rows"] == n
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert v in values
            assert sum(x < v for x in values) / n <= p + 0.01
            assert sum(x <= v for x in values) / n >= p - 0.01


@pytest.mark.parametrize("folder", FOLDERS)
def test_dbf_to_csv_round_trip_keeps_every_live_record(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    decoded = jobs.dbf_scan_person_files(spark, tables)
    back = jobs.dbf_to_csv_by_year(spark, tables)
    assert rows_of_spark(back) == rows_of_spark(decoded.select(*back.columns))


@pytest.mark.parametrize("folder", FOLDERS)
def test_dbf_record_counts_agree_with_the_scan(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    live = {r["file_name"]: r["n"] for r in jobs.dbf_scan_person_files(spark, tables)
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = jobs.dbf_deleted_record_counts(spark, tables).collect()
    assert len(counts) == jobs.dbf_files(spark, tables).count()
    for r in counts:
        assert r["live_records"] == live.get(r["file_name"], 0)
        assert r["live_records"] + r["deleted_records"] <= r["declared_records"]


def test_report_listing_holds_each_dataset(spark, data_root):
    tables = f"{data_root}/sf0.001"
    listing = jobs.report_tables(spark, tables).collect()
    by_name: dict[str, list[dict]] = {}
    for r in listing:
        by_name.setdefault(r["dataset"], []).append(json.loads(r["row"]))
    table = jobs.clean_table(spark, tables)
    direct = {
        "prevalence_by_drug_year_age": prevalence.prevalence_by_drug_year_age(table),
        "cannabinoid_by_year_age": prevalence.cannabinoid_by_year_age(table),
        "trend_ca_table": trend.trend_ca_table(table),
        "trend_logistic_table": trend.trend_logistic_table(table),
    }
    assert len(by_name) == 8
    for name, df in direct.items():
        want = Counter(json.dumps(json.loads(r[0]), sort_keys=True)
                       for r in df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})).collect())
        got = Counter(json.dumps(row, sort_keys=True) for row in by_name[name])
        assert got == want, name
    # each dataset's rows are numbered 0, 1, ... in their written order
    for name in by_name:
        numbers = sorted(r["row_no"] for r in listing if r["dataset"] == name)
        assert numbers == list(range(len(numbers)))


def test_report_rows_are_in_level_order_with_missing_last(spark):
    rows = spark.createDataFrame([(None, 2000), ("65 years +", 1999), ("< 25 years", 2001), ("< 25 years", None), ("25--44 years", 2000)],
                                 "agecat string, year int")
    assert [tuple(r) for r in numbered(rows).orderBy("row_no").collect()] == [
        ("< 25 years", 2001, 0), ("< 25 years", None, 1), ("25--44 years", 2000, 2), ("65 years +", 1999, 3), (None, 2000, 4)]
