"""Fewer files for a table that grew by many small deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtrend.operators.aggregates import require_same_rows
from toxtrend.session import broadcast_if_small

# Most rows of a file.
FILE_ROWS = 1_000_000


def file_counts(table: DataFrame, by: str = "year", **distinct: Column) -> DataFrame:
    """Per value of the partition column ``by``: its rows and data files, of a table read from files.

    Each further column, given by name, is counted in the same pass: its distinct values, NULL not among them.
    """
    files = table.groupBy(by, F.col("_metadata.file_path").alias("file"), *(c.alias(name) for name, c in distinct.items())).agg(F.count("*").alias("n"))
    return files.groupBy(by).agg(F.sum("n").alias("rows"), F.countDistinct("file").alias("files"), *(F.countDistinct(name).alias(name) for name in distinct))


def compact_table(spark: SparkSession, path: str, compacted: str, columns: list[str], by: str = "year", file_rows: int = FILE_ROWS) -> DataFrame:
    """Write the Parquet table at ``path`` to the new folder ``compacted`` in few files per value of ``by``; returns it.

    A value with n rows gets at most ``2 * ceil(n / file_rows)`` files, none with more than ``file_rows`` rows: its rows
    are dealt evenly to ``ceil(n / file_rows)`` tasks by their place in the old files, so repeated rows spread as well,
    and a retried task gets the same rows.  The job fails if the two tables don't hold the same rows.

    The old table stays as it is, for readers to leave once this has returned; a job that stops midway
    leaves only an unfinished new folder.
    """
    old = spark.read.parquet(path)
    counted = file_counts(old, by).select(F.col(by).alias("of"), F.ceil(F.col("rows") / file_rows).alias("parts"))
    parts = broadcast_if_small(spark.createDataFrame(counted.toArrow()))  # a row per value; counted once
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")
    dealt = old.select(*columns, place).join(parts, F.col(by).eqNullSafe(F.col("of")))
    (dealt.withColumn("part", F.pmod("place", "parts")).repartition(by, "part").select(*columns)
     .write.option("maxRecordsPerFile", file_rows).partitionBy(by).parquet(compacted))
    new = spark.read.parquet(compacted)
    require_same_rows(new, old.select(*columns))
    return new
