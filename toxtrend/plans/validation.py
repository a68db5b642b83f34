"""Checks of person records against their code book, and of crashes that don't add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtrend.session import broadcast_if_small
from toxtrend.sources.tables import load_table, save_table
from toxtrend.study import DRUG_SLOTS, STUDY, StudyConfig

# Codes that each column may hold, as inclusive ranges; age is told apart by year below.
CODE_BOOK = {
    "state": [(1, 56)],
    "per_typ": [(1, 3), (5, 6), (9, 9)],
    "inj_sev": [(0, 6), (9, 9)],
    "lag_hrs": [(0, 720), (999, 999)],
    "lag_mins": [(0, 59), (99, 99)],
    "alc_res": [(0, 99)],
    **{slot: [(0, 1), (100, 999)] for slot in DRUG_SLOTS},
    "sex": [(1, 2), (8, 9)],
    "drinking": [(0, 1), (8, 9)],
    "drugs": [(0, 1), (8, 9)],
}
# Highest age code up to the year in which the coding changed, and after it.
AGE_CODES = (99, 999)

ROW_CHECKS = ("bad_code", "state_mismatch")
GROUP_CHECKS = ("no_death", "two_drivers")


def bad_code_sql(cfg: StudyConfig = STUDY) -> str:
    """Whether any column of a row holds a value outside its codes; NULL is no violation."""
    outside = [f"NOT ({' OR '.join(f'{c} BETWEEN {low} AND {high}' for low, high in codes)})" for c, codes in CODE_BOOK.items()]
    outside.append(f"age NOT BETWEEN 0 AND IF(year <= {cfg.recode_cutoff_year}, {AGE_CODES[0]}, {AGE_CODES[1]})")
    return f"coalesce({' OR '.join(outside)}, FALSE)"


def odd_crashes(raw: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """Crashes without a death, and vehicles with more than one driver: (check, crash_year, crash, vehicle).

    ``vehicle`` is NULL for a whole crash.  Rows are counted per vehicle before the shuffle, and crashes are put
    together from their vehicles.
    """
    driver = F.when(F.col("per_typ") == cfg.driver_code, F.col("per_no"))
    vehicles = raw.groupBy("year", "st_case", "veh_no").agg(
        F.count_if(F.col("inj_sev") == cfg.fatal_code).alias("deaths"), F.min(driver).alias("first"), F.max(driver).alias("last"))
    crashes = vehicles.groupBy("year", "st_case").agg(
        F.sum("deaths").alias("deaths"), F.collect_list(F.when((F.col("veh_no") > 0) & (F.col("first") < F.col("last")), F.col("veh_no"))).alias("two_drivers"))
    found = F.concat(F.when(F.col("deaths") == 0, F.array(F.struct(F.lit("no_death").alias("check"), F.lit(None).cast("int").alias("vehicle")))).otherwise(F.array()),
                     F.transform("two_drivers", lambda v: F.struct(F.lit("two_drivers").alias("check"), v.cast("int").alias("vehicle"))))
    return crashes.select(F.col("year").alias("crash_year"), F.col("st_case").alias("crash"), F.inline(found))


def validate_person_records(spark: SparkSession, raw: DataFrame, folder: str, cfg: StudyConfig = STUDY) -> DataFrame:
    """Check all rows, set offending ones apart, and return the violations per year and check.

    Writes ``folder/crashes`` (see ``odd_crashes``) and ``folder/quarantine``: the offending rows with ``failed``,
    the checks that each fails.  Single rows are checked for codes outside the code book and for a crash number that
    doesn't begin with the state; repeated rows count each time.  For the other checks crashes
    and vehicles are counted, and every row of them is set apart.  Each year has a row per check, 0 if nothing is found.
    """
    crashes = load_table(spark, save_table(odd_crashes(raw, cfg), f"{folder}/crashes", partition_by=()))
    per_crash = broadcast_if_small(crashes.groupBy("crash_year", "crash").agg(F.collect_list(F.struct("check", "vehicle")).alias("odd")))
    # A crash as a whole concerns all its rows, a vehicle its own.
    of_crash = F.expr("transform(filter(coalesce(odd, array()), o -> o.vehicle IS NULL OR o.vehicle <=> veh_no), o -> o.check)")
    own = F.array_compact(F.array(F.when(F.expr(bad_code_sql(cfg)), "bad_code"),
                                  F.when(~F.col("st_case").cast("string").startswith(F.col("state").cast("string")), "state_mismatch")))
    checked = (raw.join(per_crash, F.expr("year = crash_year AND st_case = crash"), "left")
               .withColumn("failed", F.concat(own, of_crash)).drop("crash_year", "crash", "odd"))
    quarantine = load_table(spark, save_table(checked.where("size(failed) > 0"), f"{folder}/quarantine"))
    rows = quarantine.select("year", F.explode("failed").alias("check")).where(F.col("check").isin(*ROW_CHECKS))
    none = raw.select("year").distinct().select("year", F.explode(F.array(*map(F.lit, ROW_CHECKS + GROUP_CHECKS))).alias("check"), F.lit(0).alias("n"))
    found = rows.groupBy("year", "check").agg(F.count("*").alias("n")).unionByName(
        crashes.groupBy(F.col("crash_year").alias("year"), "check").agg(F.count("*").alias("n")))
    return none.unionByName(found).groupBy("year", "check").agg(F.sum("n").alias("violations"))


# Reference SQL (DuckDB, over a ``person_records`` view) ---------------------------

VALIDATE_PERSON_RECORDS_SQL = """
WITH checks AS (
  SELECT year, 'bad_code' AS "check", count(*) AS n FROM person_records
  WHERE state NOT BETWEEN 1 AND 56 OR per_typ NOT IN (1, 2, 3, 5, 6, 9) OR inj_sev NOT IN (0, 1, 2, 3, 4, 5, 6, 9)
     OR (lag_hrs != 999 AND lag_hrs NOT BETWEEN 0 AND 720) OR (lag_mins != 99 AND lag_mins NOT BETWEEN 0 AND 59)
     OR age < 0 OR (year <= 2008 AND age > 99) OR age > 999 OR alc_res NOT BETWEEN 0 AND 99
     OR (drugres1 NOT IN (0, 1) AND drugres1 NOT BETWEEN 100 AND 999) OR (drugres2 NOT IN (0, 1) AND drugres2 NOT BETWEEN 100 AND 999)
     OR (drugres3 NOT IN (0, 1) AND drugres3 NOT BETWEEN 100 AND 999)
     OR sex NOT IN (1, 2, 8, 9) OR drinking NOT IN (0, 1, 8, 9) OR drugs NOT IN (0, 1, 8, 9)
  GROUP BY year
  UNION ALL SELECT year, 'state_mismatch', count(*) FROM person_records WHERE NOT starts_with(st_case::VARCHAR, state::VARCHAR) GROUP BY year
  UNION ALL SELECT year, 'no_death', count(*) FROM (SELECT year, st_case FROM person_records GROUP BY year, st_case HAVING count(*) FILTER (WHERE inj_sev = 4) = 0) c GROUP BY year
  UNION ALL SELECT year, 'two_drivers', count(*) FROM (SELECT year, st_case, veh_no FROM person_records WHERE per_typ = 1 AND veh_no > 0
                                                       GROUP BY year, st_case, veh_no HAVING count(DISTINCT per_no) > 1) v GROUP BY year
  UNION ALL SELECT DISTINCT year, unnest(['bad_code', 'state_mismatch', 'no_death', 'two_drivers']), 0 FROM person_records)
SELECT year, "check", sum(n)::BIGINT AS violations FROM checks GROUP BY year, "check"
"""
