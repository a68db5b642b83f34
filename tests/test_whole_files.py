"""Files as they are delivered: any number of result columns, unusable files, and files as they are written."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from toxtrend import jobs
from toxtrend.operators.aggregates import require_same_rows
from toxtrend.plans import clean, prevalence, report
from toxtrend.plans.as_of import RECEIVED_YEAR, prevalence_as_of_year
from toxtrend.sources.tables import save_table
from toxtrend.study import PERSON_COLUMNS, STUDY

from fixtures import edge_frame

HEADER = ",".join(PERSON_COLUMNS)


def lines_of(spark, files):
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_all_result_columns_of_a_file_count(spark, scratch):
    others = [c for c in PERSON_COLUMNS if "drugres" not in c]
    person = {"st_case": 1, "veh_no": 1, "per_no": 1, "state": 6, "per_typ": 1, "inj_sev": 4, "lag_hrs": 0, "lag_mins": 5, "age": 30, "alc_res": 0, "sex": 1}
    values = ",".join(str(person[c]) for c in others)
    lines = lines_of(spark, {
        "person_1999_000.csv": [",".join([*others, *(f"DrugRes{i}" for i in range(1, 7))]), f"{values},0,0,NA,,1,600", f"{values},0,0,x,0,0,100"],
        "person_2000_000.csv": [",".join(["DRUGRES1 ", *others]), f"300,{values}"],
        "person_2001_000.csv": [",".join(others), values],
    })
    found = {}
    for r in jobs.clean_any_result_slots(spark, lines, scratch).collect():
        found.setdefault((r["year"], r["drug_type"]), set()).add(r["positive_for_drug"])
    assert found[1999, "Cannabinoid"] == {True, False} and found[1999, "Narcotic"] == {False}  # the line with an x is malformed
    assert found[2000, "Depressant"] == {True} and found[2001, "Narcotic"] == {None}


def test_unusable_files_are_reported_and_others_load(spark, scratch):
    line = ",".join(["1"] * len(PERSON_COLUMNS))
    lines = lines_of(spark, {
        "person_1999_000.csv": [HEADER.upper() + "\r", line + "\r", "1,2\r"], "1999_000.csv": [HEADER, line],
        "person_2000_000.csv": [HEADER + ", Age", line + ",1"], "person_2001_000.csv": [HEADER.replace("sex", "gender"), line, line],
        "person_2002_000.csv": [HEADER], "1998.csv": ["sex,SEX", "1,2"]})
    lines = lines.unionByName(spark.createDataFrame([("person_2003_000.csv", 1, line)], lines.schema))
    assert {tuple(r) for r in jobs.load_usable_files(spark, lines, scratch).select("file_name", "reason", "data_lines", "loaded_rows").collect()} == {
        ("person_1999_000.csv", None, 2, 1), ("1999_000.csv", "no_year", 1, 0), ("person_2000_000.csv", "repeated_column", 1, 0),
        ("person_2001_000.csv", "missing_column", 2, 0), ("person_2002_000.csv", None, 0, 0), ("1998.csv", "no_year", 1, 0),
        ("person_2003_000.csv", "missing_column", 1, 0)}
    assert spark.read.parquet(f"{scratch}/rejected").count() == 10
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/ingest").groupBy("part").count().collect()} == {("quarantine", 1), ("rows", 1)}


def test_prevalence_as_of_each_year_equals_cleaning_what_had_come(spark, data_root):
    raw = jobs.person_records(spark, f"{data_root}/odd")
    found = {tuple(r) for r in prevalence_as_of_year(raw).collect()}
    years = sorted(r[0] for r in raw.selectExpr(RECEIVED_YEAR).distinct().collect())
    assert {r[0] for r in found} <= set(years)
    for year in (years[0], years[3], years[-1]):
        table = prevalence.prevalence_by_drug_year(clean.clean_long(raw.where(F.expr(RECEIVED_YEAR) <= year)))
        assert {r[1:] for r in found if r[0] == year} == {tuple(r) for r in table.select("drug_type", "year", "n_non_missing", "positive_test", "perc_positive").collect()}


def test_differing_rows_are_caught(spark):
    rows = clean.clean_long(edge_frame(spark))
    one = rows.limit(1)
    require_same_rows(rows.repartition(3), rows)
    for other in (rows.unionByName(one), rows.exceptAll(one), rows.exceptAll(one).unionByName(one.withColumn("sex", F.lit("x")))):
        with pytest.raises(ValueError):
            require_same_rows(other, rows)
        with pytest.raises(ValueError):
            require_same_rows(rows, other)


def test_published_files_keep_the_reading_order(spark, scratch):
    rows = report.publish_csv(spark, clean.clean_long(edge_frame(spark)), scratch).collect()
    column = lambda dataset, name: [r["text"] if r["text"] is not None else r["number"] for r in sorted(rows, key=lambda r: r["row_no"]) if (r["dataset"], r["column_name"]) == (dataset, name)]
    assert column("trend_ca_table", "drug") == list(STUDY.trend_labels) == column("trend_logistic_table", "drug")
    assert column("cannabinoid_by_year_age", "agecat")[:4] == list(STUDY.age_labels)
    assert column("prevalence_by_sex_period_long", "sex")[:2] == ["Male", "Male"]
    files = list(Path(f"{scratch}/trend_ca_table").glob("*.csv"))
    assert len(files) == 1 and [line.split(",")[0] for line in files[0].read_text().splitlines()] == ["drug", *STUDY.trend_labels]
    assert "Cannabinoid,1999,NA," in next(Path(f"{scratch}/prevalence_by_drug_year_age").glob("*.csv")).read_text()


def test_files_follow_the_size_of_a_year(spark, scratch):
    rows = spark.range(400_000, numPartitions=8).selectExpr("id", "uuid() AS text", "IF(id < 100, 1999, 2000) AS year")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    try:
        save_table(rows, f"{scratch}/rows")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    count = lambda year: len(list(Path(f"{scratch}/rows/year={year}").glob("*.parquet")))
    assert count(1999) == 1 and 1 < count(2000) < 9
