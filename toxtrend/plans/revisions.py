"""Revised deliveries: keep each person's latest version, and refresh the clean table by year.

The latest version of a key is the maximum of ``struct(received_at, <other
columns>)``: a plain aggregate that is combined map-side, so a key with many
deliveries never gathers in one task.  Because the maximum is associative,
commutative and idempotent, merging batches gives the same table whatever the
batch split or order, and merging the same rows again changes nothing.  Ties
on ``received_at`` are broken by the other columns, so the choice among
distinct rows delivered at the same instant is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtrend.plans.audits import RECORD_COLUMNS
from toxtrend.study import PERSON_KEY

TIME_COLUMN = "received_at"


def latest_per_key(rows: DataFrame, key: Sequence[str] = PERSON_KEY,
                   columns: Sequence[str] = RECORD_COLUMNS, time_col: str = TIME_COLUMN) -> DataFrame:
    """One row per key (NULL equal to NULL): the row with the greatest delivery time."""
    rest = [c for c in columns if c not in key and c != time_col]
    best = F.max(F.struct(F.col(time_col).alias(time_col), *[F.col(c) for c in rest])).alias("best")
    agg = rows.groupBy(*key).agg(best)
    return agg.select(*[F.col(c) if c in key else F.col(f"best.{c}").alias(c) for c in columns])


def merge_latest(table: DataFrame | None, updates: DataFrame, key: Sequence[str] = PERSON_KEY,
                 columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """The keyed table after merging ``updates`` into ``table`` (latest version per key wins)."""
    rows = updates.select(*columns) if table is None else table.select(*columns).unionByName(
        updates.select(*columns))
    return latest_per_key(rows, key, columns)


def merge_into_table(spark: SparkSession, table_path: str, updates: DataFrame, staging_path: str,
                     key: Sequence[str] = PERSON_KEY, columns: Sequence[str] = RECORD_COLUMNS) -> str:
    """Merge ``updates`` into the keyed table at ``table_path`` (partitioned by year) in place.

    The key holds the year, so a merge can only change the year partitions its
    updates touch: those partitions are merged with the updates, written to
    ``staging_path`` (a fresh folder), and then replace the same partitions of
    the table by dynamic partition overwrite.  Other partitions are neither
    read nor written, so a merge costs the size of the years it touches, not
    of the table.  The staged copy stays, so a failed replace can be re-run.

    A table that isn't there yet has nothing to replace and is written without a staged copy.  If the
    stored rows stand against all updates, as when a batch is merged again, nothing is replaced.
    """
    if not _exists(spark, table_path):
        if not updates.isEmpty():
            merge_latest(None, updates, key, columns).write.partitionBy("year").parquet(table_path)
        return table_path
    touched = [r[0] for r in updates.select("year").distinct().collect()]
    if not touched:
        return table_path
    known = [y for y in touched if y is not None]
    in_touched = F.col("year").isin(known) if known else F.lit(False)
    if None in touched:
        in_touched = in_touched | F.col("year").isNull()
    current = spark.read.parquet(table_path).filter(in_touched)
    # The last column compared: of equal rows, the stored one wins.
    merged = merge_latest(current.withColumn("stored", F.lit(True)), updates.withColumn("stored", F.lit(False)), key, [*columns, "stored"])
    merged.write.partitionBy("year").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    if not staged.where("NOT stored").isEmpty():
        (staged.select(*columns).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(table_path))
    return table_path


def merge_summary(raw: DataFrame, delivery: DataFrame, before: DataFrame, after: DataFrame, files_before: DataFrame,
                  key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """What merging ``delivery`` did to each crash year of ``raw``, from the keyed table before and after it.

    Gives the delivery's rows, the table's rows, the keys that were added and those whose row was replaced, and
    whether the year's files are others than those listed in ``files_before`` (year, file).  Only years with
    other files are compared row by row.
    """
    files = after.select("year", F.col("_metadata.file_path").alias("file")).distinct()
    rewritten = files.join(files_before, ["year", "file"], "left_anti").select("year").distinct().withColumn("rewritten", F.lit(True))
    values = [c for c in before.columns if c not in key]

    def side(table, name):
        return table.join(F.broadcast(rewritten), "year", "left_semi").select(*key, F.struct(*values).alias("row"), F.lit(name).alias("side"))
    pairs = side(before, "old").unionByName(side(after, "new")).groupBy(*key).agg(
        *(F.max(F.when(F.col("side") == s, F.col("row"))).alias(s) for s in ("old", "new")))
    changes = pairs.groupBy("year").agg(F.count_if(F.expr("old IS NULL")).alias("added"), F.count_if(F.expr("old IS NOT NULL AND NOT (old <=> new)")).alias("replaced"))
    return (raw.select("year").distinct().join(delivery.groupBy("year").agg(F.count("*").alias("delivered_rows")), "year", "left")
            .join(after.groupBy("year").agg(F.count("*").alias("persons")), "year", "left").join(changes, "year", "left").join(rewritten, "year", "left")
            .na.fill(0).na.fill(False).select("year", "delivered_rows", "persons", "added", "replaced", "rewritten"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def years_in(rows: DataFrame) -> list[int]:
    """The distinct crash years of a batch of rows (a short list, one entry per year)."""
    return sorted(r[0] for r in rows.select("year").distinct().collect() if r[0] is not None)


# Reference SQL (DuckDB, over a ``person_records`` view) ---------------------------
# The latest row per key, ties on delivery time broken like the struct maximum
# (later columns compared in order, a value above NULL).

_REST = [c for c in RECORD_COLUMNS if c not in PERSON_KEY and c != TIME_COLUMN]

LATEST_PER_KEY_SQL = f"""
SELECT {', '.join(RECORD_COLUMNS)} FROM (
  SELECT DISTINCT ON ({', '.join(PERSON_KEY)}) * FROM person_records
  ORDER BY {', '.join(PERSON_KEY)}, {TIME_COLUMN} DESC NULLS LAST,
           {', '.join(f'{c} DESC NULLS LAST' for c in _REST)}) t
"""


def clean_over_sql(source_sql: str) -> str:
    """The reference clean-table SQL with ``person_records`` replaced by another row source."""
    from toxtrend.plans.clean import CLEAN_LONG_TABLE_SQL
    return CLEAN_LONG_TABLE_SQL.replace("FROM person_records", f"FROM ({source_sql}) source_rows")


CLEAN_FROM_LATEST_SNAPSHOT_SQL = clean_over_sql(LATEST_PER_KEY_SQL)

# A delivery of rows of 2010 that came from 2012 on, merged into a table of all other rows.
_OTHERS_SQL = LATEST_PER_KEY_SQL.replace("FROM person_records", "FROM (SELECT * FROM person_records WHERE NOT (year = 2010 AND received_at >= TIMESTAMP '2012-01-01')) o")

MERGE_OF_ONE_YEAR_SQL = f"""
WITH late AS (SELECT * FROM person_records WHERE year = 2010 AND received_at >= TIMESTAMP '2012-01-01'),
old AS ({_OTHERS_SQL}), new AS ({LATEST_PER_KEY_SQL}),
keys AS (SELECT n.year, o.st_case IS NULL AS added, o.received_at < n.received_at AS replaced
         FROM new n LEFT JOIN old o ON {' AND '.join(f'o.{c} IS NOT DISTINCT FROM n.{c}' for c in PERSON_KEY)})
SELECT year, (SELECT count(*) FROM late WHERE late.year = keys.year) AS delivered_rows, count(*) AS persons, count(*) FILTER (WHERE added) AS added,
       count(*) FILTER (WHERE replaced) AS replaced, year = 2010 AND (SELECT count(*) FROM late) > 0 AS rewritten
FROM keys GROUP BY year
"""
