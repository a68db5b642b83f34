"""Runnable jobs: each takes a SparkSession and the folder of input tables.

The input folder holds one Parquet table per name (``person_records.parquet``,
``person_csv_lines.parquet``, ``person_dbf_files.parquet``).  Jobs that save
results write under the shared folder named by ``spark.checkpoint.dir``, in a
fresh sub-folder per run, and return the saved result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from toxtrend.operators.aggregates import require_same_rows, table_shape
from toxtrend.plans import adjusted as ADJ
from toxtrend.plans import as_of as AS_OF
from toxtrend.plans import audits as A
from toxtrend.plans import breaks as BREAKS
from toxtrend.plans import clean as C
from toxtrend.plans import history as H
from toxtrend.plans import profiles as PR
from toxtrend.plans import report as REPORT
from toxtrend.plans import revisions as RV
from toxtrend.plans import prevalence as P
from toxtrend.plans import testing as TESTING
from toxtrend.plans import trend as T
from toxtrend.plans import validation as V
from toxtrend.session import broadcast_if_small, run_dir
from toxtrend.sources import compaction as CO
from toxtrend.sources import csv_lines as CSV
from toxtrend.sources import dbf as DBF
from toxtrend.sources.files import read_csv_by_name, write_csv_by_year
from toxtrend.sources.tables import load_table, read_table, save_table
from toxtrend.streaming import csv_ingest as SI
from toxtrend.streaming import deliveries as SD
from toxtrend.streaming import untested as SU
from toxtrend.streaming.runner import table_stream
from toxtrend.study import CLEAN_COLUMNS, CLEAN_DDL, PERSON_COLUMNS, PERSON_TYPES, STUDY

PERSON_RECORDS = "person_records"
PERSON_CSV_LINES = "person_csv_lines"
PERSON_DBF_FILES = "person_dbf_files"


def person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PERSON_RECORDS)


def clean_table(spark: SparkSession, tables_dir: str, one_row_per_drug: bool = False) -> DataFrame:
    """The clean long table computed from the person records (not saved)."""
    return C.clean_long(person_records(spark, tables_dir), STUDY, one_row_per_drug)


def save_clean(spark: SparkSession, clean: DataFrame, job: str) -> DataFrame:
    """Write the clean table partitioned by year and reload it in its column order."""
    path = save_table(clean, f"{run_dir(spark, job)}/clean_long")
    return load_table(spark, path, CLEAN_COLUMNS, CLEAN_DDL)


# Cohort and cleaning ---------------------------------------------------------

def study_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.study_cohort(person_records(spark, tables_dir))


def recode_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.recode_persons(person_records(spark, tables_dir))


def person_drug_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.person_drug_sets(person_records(spark, tables_dir))


def person_drug_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.person_drug_indicators(person_records(spark, tables_dir))


def clean_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every year into the long table, save it partitioned by year, reload it."""
    return save_clean(spark, clean_table(spark, tables_dir), "clean_all_years")


def clean_all_years_one_row_per_drug(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_table(spark, tables_dir, one_row_per_drug=True)


def clean_tested_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table without persons who have no usable alcohol or drug result."""
    return C.clean_from_masks(C.tested_persons(C.person_masks(person_records(spark, tables_dir))))


def clean_year(spark: SparkSession, tables_dir: str, year: int = 2010) -> DataFrame:
    """Clean one crash year; the year filter is pushed to the scan."""
    from pyspark.sql import functions as F
    raw = person_records(spark, tables_dir).filter(F.col("year") == year)
    return C.clean_long(raw, STUDY)


def clean_year_range(spark: SparkSession, tables_dir: str, first: int = STUDY.first_year, last: int = STUDY.last_year) -> DataFrame:
    """Clean each year from ``first`` to ``last`` in a run of its own, and check the union of these runs.

    Each run replaces its year's partition of one table, so it can be repeated.  The job fails if the
    table differs from the rows that cleaning all years at once gives for these years.
    """
    from pyspark.sql import functions as F
    path = f"{run_dir(spark, 'clean_year_range')}/clean_long"
    save_table(spark.createDataFrame([], CLEAN_DDL), path)
    for year in range(first, last + 1):
        (clean_year(spark, tables_dir, year).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year").parquet(path))
    union = load_table(spark, path, CLEAN_COLUMNS, CLEAN_DDL)
    require_same_rows(union, clean_table(spark, tables_dir).where(F.col("year").between(first, last)))
    return union


# Prevalence --------------------------------------------------------------------

def prevalence_by_sex_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's drug-by-sex-and-period crosstab (wide)."""
    return P.prevalence_by_sex_period_wide(clean_table(spark, tables_dir))


def prevalence_by_sex_period_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.prevalence_by_sex_period_long(clean_table(spark, tables_dir))


def prevalence_by_drug_year_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-alcohol prevalence by drug, year and age group, saved as a table and reloaded."""
    out = P.prevalence_by_drug_year_age(clean_table(spark, tables_dir))
    path = save_table(out, f"{run_dir(spark, 'prevalence_by_drug_year_age')}/table", partition_by=())
    return load_table(spark, path, out.columns)


def any_drug_by_year_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.any_drug_by_year_age(clean_table(spark, tables_dir))


def any_drug_by_year_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.any_drug_by_year_sex(clean_table(spark, tables_dir))


def prevalence_by_year_drug(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.prevalence_by_year_drug(clean_table(spark, tables_dir))


def cannabinoid_by_year_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.cannabinoid_by_year_age(clean_table(spark, tables_dir))


def endpoint_ci_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.endpoint_ci_table(clean_table(spark, tables_dir))


def prevalence_ci_by_drug_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.prevalence_ci_by_drug_year(clean_table(spark, tables_dir))


def prevalence_by_drug_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.prevalence_by_drug_year(clean_table(spark, tables_dir))


def prevalence_as_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prevalence by drug type and crash year as it stood at the end of each delivery year."""
    return AS_OF.prevalence_as_of_year(person_records(spark, tables_dir))


def prevalence_by_all_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.prevalence_by_all_groups(clean_table(spark, tables_dir))


# Trend tests -------------------------------------------------------------------

def yearly_trend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.yearly_trend_counts(clean_table(spark, tables_dir))


def trend_ca_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trend_ca_table(clean_table(spark, tables_dir))


def trend_logistic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trend_logistic_table(clean_table(spark, tables_dir))


def trend_ca_unrounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trend_ca_unrounded(clean_table(spark, tables_dir))


def trend_logistic_fit_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trend_logistic_fit_details(clean_table(spark, tables_dir))


def trend_ca_by_drug_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trend_ca_table(clean_table(spark, tables_dir), STUDY, by=("sex",))


def trend_ca_by_drug_agecat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trend_ca_table(clean_table(spark, tables_dir), STUDY, by=("agecat",))


def trend_logistic_by_drug_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trend_logistic_table(clean_table(spark, tables_dir), STUDY, by=("sex",))


def trend_logistic_by_drug_agecat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trend_logistic_table(clean_table(spark, tables_dir), STUDY, by=("agecat",))


def trend_logistic_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend of each study label over the years, adjusted for sex and age group."""
    return ADJ.trend_logistic_adjusted(clean_table(spark, tables_dir))


def trend_break_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year in which each study label's trend bends most clearly."""
    return BREAKS.trend_break_year(clean_table(spark, tables_dir))


# Sources and sinks ------------------------------------------------------------------

# Column order of the typed person table built from CSV files.
PERSON_TABLE_ORDER = ("st_case", "veh_no", "per_no", "year", "state", "per_typ", "inj_sev",
                      "lag_hrs", "lag_mins", "age", "alc_res", "drugres1", "drugres2",
                      "drugres3", "sex")
PERSON_TABLE_TYPES = {**PERSON_TYPES, "year": "int"}
# Column types of the delivered person records, in their order.
RECORD_TYPES = {"st_case": "bigint", "veh_no": "int", "per_no": "bigint", "year": "int",
                "state": "int", "per_typ": "int", "inj_sev": "int", "lag_hrs": "int",
                "lag_mins": "int", "age": "int", "alc_res": "int", "drugres1": "int",
                "drugres2": "int", "drugres3": "int", "sex": "int", "drinking": "int",
                "drugs": "int", "received_at": "timestamp"}


def dbf_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PERSON_DBF_FILES)


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PERSON_CSV_LINES)


def dbf_scan_person_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DBF.dbf_scan(dbf_files(spark, tables_dir))


def dbf_deleted_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DBF.dbf_record_counts(dbf_files(spark, tables_dir))


def _dbf_to_csv(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the live dBase records as yearly CSV (stored field names in the header); read back."""
    rows = DBF.dbf_scan(dbf_files(spark, tables_dir)).select("year", *PERSON_COLUMNS)
    path = write_csv_by_year(rows, f"{out_dir}/yearly_csv",
                             header_names={c: c.upper() for c in PERSON_COLUMNS})
    return read_csv_by_name(spark, path, PERSON_TABLE_TYPES, ("year", *PERSON_COLUMNS))


def dbf_to_csv_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dbf_to_csv(spark, tables_dir, run_dir(spark, "dbf_to_csv_by_year"))


def dbf_to_csv(spark: SparkSession, files: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Convert dBase files to yearly CSV, every field under its stored name; return what was written, read back.

    Names and types come from the files' headers; the result has lower-case names.
    """
    fields = DBF.stored_fields(files)
    rows = DBF.dbf_scan_all(files, fields).drop("file_name", "record_no")
    path = write_csv_by_year(rows, f"{out_dir or run_dir(spark, 'dbf_to_csv')}/yearly_csv")
    return read_csv_by_name(spark, path, {"year": "int", **{name.lower(): dtype for name, dtype in fields.items()}})


def clean_any_result_slots(spark: SparkSession, lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Clean CSV person files whose number of drug result columns differs; saved by year and reloaded."""
    path = save_table(C.clean_long(CSV.csv_scan_any_slots(lines)), f"{out_dir or run_dir(spark, 'clean_any_result_slots')}/clean_long")
    return load_table(spark, path, CLEAN_COLUMNS, CLEAN_DDL)


def load_usable_files(spark: SparkSession, lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Load the CSV person files that are usable as a whole; report every file.

    Writes three tables under ``out_dir``: ``ingest`` (typed rows and malformed lines, see ``staged_scan``),
    ``rejected`` (all lines of rejected files, by reason) and ``files``, the report, which is returned: file_name,
    reason (NULL if usable), data_lines and loaded_rows.
    """
    from pyspark.sql import functions as F
    out_dir = out_dir or run_dir(spark, "load_usable_files")
    save_table(CSV.file_checks(lines), f"{out_dir}/checks", partition_by=())
    checks = load_table(spark, f"{out_dir}/checks")
    checked = lines.join(broadcast_if_small(checks.select("file_name", "reason")), "file_name")
    save_table(checked.where("reason IS NOT NULL"), f"{out_dir}/rejected", partition_by=("reason",))
    save_table(CSV.staged_scan(checked.where("reason IS NULL").drop("reason")), f"{out_dir}/ingest", partition_by=("part", "year"))
    loaded = load_table(spark, f"{out_dir}/ingest").where(F.col("part") == CSV.ROWS_PART).groupBy("file_name").agg(F.count("*").alias("loaded_rows"))
    report = checks.join(loaded, "file_name", "left").na.fill(0, ["loaded_rows"])
    save_table(report, f"{out_dir}/files", partition_by=())
    return load_table(spark, f"{out_dir}/files")


def csv_scan_person_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CSV.csv_scan(csv_lines(spark, tables_dir))


def csv_header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CSV.header_layouts(csv_lines(spark, tables_dir))


def csv_ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CSV.csv_quarantine(csv_lines(spark, tables_dir))


def _ingest_csv(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Parse the CSV lines once; write the typed rows and the quarantine as one table
    partitioned by (part, year); reload the typed rows in table order."""
    path = save_table(CSV.staged_scan(csv_lines(spark, tables_dir)), f"{out_dir}/ingest",
                      partition_by=("part", "year"))
    return CSV.staged_rows(spark.read.parquet(path)).select(*PERSON_TABLE_ORDER)


def csv_to_person_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_csv(spark, tables_dir, run_dir(spark, "csv_to_person_table"))


def person_records_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the person records as yearly CSV and read them back with their types."""
    path = write_csv_by_year(person_records(spark, tables_dir),
                             f"{run_dir(spark, 'person_records_to_csv')}/yearly_csv")
    return read_csv_by_name(spark, path, RECORD_TYPES)


def clean_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return save_clean(spark, clean_table(spark, tables_dir), "clean_table_roundtrip")


def clean_from_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job from CSV lines: parse, quarantine, clean, save by year, reload."""
    out_dir = run_dir(spark, "clean_from_csv_files")
    persons = _ingest_csv(spark, tables_dir, out_dir)
    path = save_table(C.clean_long(persons, STUDY), f"{out_dir}/clean_long")
    return load_table(spark, path, CLEAN_COLUMNS, CLEAN_DDL)


def clean_from_dbf_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job from dBase files: decode, write yearly CSV, clean, save by year, reload."""
    out_dir = run_dir(spark, "clean_from_dbf_files")
    persons = _dbf_to_csv(spark, tables_dir, out_dir)
    path = save_table(C.clean_long(persons, STUDY), f"{out_dir}/clean_long")
    return load_table(spark, path, CLEAN_COLUMNS, CLEAN_DDL)


# Audits and profiles ------------------------------------------------------------

def drug_code_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.drug_code_categories(person_records(spark, tables_dir))


def cohort_attrition_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.cohort_attrition_by_year(person_records(spark, tables_dir))


def sentinel_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sentinel_code_audit(person_records(spark, tables_dir))


def raw_key_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.raw_key_repeats(person_records(spark, tables_dir))


def exact_duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.exact_duplicate_raw_rows(person_records(spark, tables_dir))


def conflicting_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.conflicting_flag_counts(clean_table(spark, tables_dir))


def rows_by_year_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rows_by_year_state(person_records(spark, tables_dir))


def substance_combinations_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TESTING.substance_combinations_by_year(person_records(spark, tables_dir))


def prevalence_weighted_for_untested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly prevalence among all cohort drivers, with tested drivers standing for similar untested ones."""
    return TESTING.prevalence_weighted_for_untested(person_records(spark, tables_dir))


def state_testing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TESTING.state_testing_coverage(person_records(spark, tables_dir))


def untested_person_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.untested_person_counts(person_records(spark, tables_dir))


def age_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.age_group_counts(person_records(spark, tables_dir))


def approx_distinct_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_persons(person_records(spark, tables_dir))


def approx_age_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_age_quartiles(person_records(spark, tables_dir))


def clean_table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_shape(clean_table(spark, tables_dir))


def distinct_person_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import functions as F
    return clean_table(spark, tables_dir).agg(F.countDistinct("unique_id").alias("persons"))


def clean_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.clean_table_profile(clean_table(spark, tables_dir))


def raw_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.numeric_profile(person_records(spark, tables_dir))


# Revisions and incremental refresh ------------------------------------------------

# Default split of the deliveries into an earlier and a later batch.
DEFAULT_CUTOFF = "2006-01-01 00:00:00"


def _table_schema(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def upsert_person_revisions(spark: SparkSession, tables_dir: str,
                            cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Merge the deliveries into a person-keyed table in two batches, then re-merge the second.

    Rows received before ``cutoff`` are merged first, later rows second; the
    second batch is then merged again, which leaves the table unchanged.  Each
    merge rewrites only the year partitions its rows touch.
    """
    from pyspark.sql import functions as F
    raw = person_records(spark, tables_dir)
    out = run_dir(spark, "upsert_person_revisions")
    table = f"{out}/table"
    early = raw.filter(F.col("received_at") < F.lit(cutoff).cast("timestamp"))
    late = raw.filter(F.col("received_at") >= F.lit(cutoff).cast("timestamp"))
    for i, batch in enumerate((early, late, late)):
        RV.merge_into_table(spark, table, batch, f"{out}/staging/merge_{i}")
    return load_table(spark, table, A.RECORD_COLUMNS, _table_schema(raw.select(*A.RECORD_COLUMNS)))


# A late delivery, in the default runs of the jobs below.
LATE_DELIVERY = "2012-01-01 00:00:00+00:00"


def upsert_person_revisions_by_year(spark: SparkSession, tables_dir: str, year: int = 2010, since: str = LATE_DELIVERY) -> DataFrame:
    """Merge the rows of one crash year received from ``since`` on into the table of all others; tell what changed per year.

    The table is stored by year, and the merge rewrites the files of that year only.
    """
    from pyspark.sql import functions as F
    raw = person_records(spark, tables_dir).select(*A.RECORD_COLUMNS)
    out = run_dir(spark, "upsert_person_revisions_by_year")
    late = (F.col("year") == year) & (F.col("received_at") >= F.lit(since).cast("timestamp"))
    table, schema = f"{out}/table", _table_schema(raw)
    RV.merge_into_table(spark, table, raw.where(~late), f"{out}/staging/others")
    files = load_table(spark, table, schema=schema).select("year", F.col("_metadata.file_path").alias("file")).distinct()
    save_table(files, f"{out}/files_before", partition_by=())
    save_table(load_table(spark, table, schema=schema).where(F.col("year") == year), f"{out}/year_before")
    RV.merge_into_table(spark, table, raw.where(late), f"{out}/staging/delivery")
    before = load_table(spark, f"{out}/year_before", schema=schema)  # no other year can change
    return RV.merge_summary(raw, raw.where(late), before, load_table(spark, table, schema=schema), load_table(spark, f"{out}/files_before"))


def person_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered version of each person record, with the period in which it was valid."""
    return H.person_version_history(person_records(spark, tables_dir))


def clean_release_changes(spark: SparkSession, tables_dir: str, released: str = LATE_DELIVERY) -> DataFrame:
    """Test results that differ between the clean table as it was at ``released`` and today's."""
    return H.clean_release_changes(person_records(spark, tables_dir), released)


def compact_person_table(spark: SparkSession, path: str, out_dir: str | None = None, file_rows: int = CO.FILE_ROWS) -> DataFrame:
    """Rewrite the person table stored by year at ``path`` into few files; tells each year's rows, monthly deliveries and files."""
    from pyspark.sql import functions as F
    compacted = f"{out_dir or run_dir(spark, 'compact_person_table')}/table"
    new = CO.compact_table(spark, path, compacted, list(A.RECORD_COLUMNS), file_rows=file_rows)
    day = F.expr("date_from_unix_date(CAST(floor(unix_seconds(received_at) / 86400) AS INT))")
    return CO.file_counts(new, deliveries=F.trunc(day, "month")).where("year IS NOT NULL").select("year", "rows", "deliveries", "files")


def validate_person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the code book and of crash logic per year; offending rows are written to a quarantine."""
    return V.validate_person_records(spark, person_records(spark, tables_dir), run_dir(spark, "validate_person_records"))


def clean_from_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the latest version of each person record, save it by year and reload it."""
    latest = RV.latest_per_key(person_records(spark, tables_dir))
    return save_clean(spark, C.clean_long(latest, STUDY), "clean_from_latest_snapshot")


def incremental_clean_by_year(spark: SparkSession, tables_dir: str,
                              cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Clean rows received before ``cutoff``, then refresh only the years that later rows touch.

    The refresh rewrites each touched year partition from all rows of that
    year, using dynamic partition overwrite; other partitions are not written.
    """
    from pyspark.sql import functions as F
    raw = person_records(spark, tables_dir)
    path = f"{run_dir(spark, 'incremental_clean_by_year')}/clean_long"
    first = raw.filter(F.col("received_at") < F.lit(cutoff).cast("timestamp"))
    save_table(C.clean_long(first, STUDY), path)
    new_rows = raw.filter(F.col("received_at") >= F.lit(cutoff).cast("timestamp"))
    touched = RV.years_in(new_rows)
    if touched:
        refreshed = C.clean_long(raw.filter(F.col("year").isin(touched)), STUDY)
        (refreshed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year").parquet(path))
    return load_table(spark, path, CLEAN_COLUMNS, CLEAN_DDL)


# Streaming ------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, job: str, folder: str | None) -> tuple[str, str]:
    """Where a streaming job writes and keeps its progress: under ``folder``, which a later call can go on from."""
    base = folder or run_dir(spark, job)
    return f"{base}/output", f"{base}/checkpoint"


def stream_latest_person_snapshot(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_latest_person_snapshot", folder)
    stream = table_stream(spark, tables_dir, PERSON_RECORDS)
    return SD.stream_latest_snapshot(spark, stream, out, ck)


def stream_late_arrivals_by_year(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_late_arrivals_by_year", folder)
    stream = table_stream(spark, tables_dir, PERSON_RECORDS)
    return SD.stream_late_arrivals(spark, stream, out, ck).select(
        "year", "rows", "late_rows", "last_received")


def stream_clean_person_records(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_clean_person_records", folder)
    stream = table_stream(spark, tables_dir, PERSON_RECORDS)
    return SD.stream_clean(spark, stream, out, ck)


def stream_prevalence_by_drug_year(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_prevalence_by_drug_year", folder)
    stream = table_stream(spark, tables_dir, PERSON_RECORDS)
    return SD.stream_prevalence(spark, stream, out, ck)


def stream_untested_person_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Keep the yearly counts of persons without usable results current; they can fall as results arrive."""
    out, ck = _stream_dirs(spark, "stream_untested_person_counts", folder)
    return SU.stream_untested_counts(spark, table_stream(spark, tables_dir, PERSON_RECORDS), out, ck)


def stream_csv_file_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_csv_file_ingest", folder)
    stream = table_stream(spark, tables_dir, PERSON_CSV_LINES)
    return SI.stream_csv_ingest(spark, stream, out, ck)


# Report -------------------------------------------------------------------------

def report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean once, save the clean table, and write every report dataset from it."""
    base = run_dir(spark, "report_tables")
    path = save_table(clean_table(spark, tables_dir), f"{base}/clean_long")
    clean = load_table(spark, path, CLEAN_COLUMNS, CLEAN_DDL)
    return REPORT.write_report(spark, clean, f"{base}/report")


def publish_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean once, and publish every dataset of the report as a CSV file in reading order."""
    base = run_dir(spark, "publish_report_csv")
    clean = load_table(spark, save_table(clean_table(spark, tables_dir), f"{base}/clean_long"), CLEAN_COLUMNS, CLEAN_DDL)
    return REPORT.publish_csv(spark, clean, f"{base}/csv")
