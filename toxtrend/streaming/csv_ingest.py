"""Streaming ingest of CSV person files delivered as lines.

The lines of a file can come in several micro-batches, in any order.  A file counts once its lines
are all there, from the header on without a gap; until then they wait in a table of their own.  Headers
are kept too, so that lines which are appended to a file later are parsed under it.  Typed rows
and quarantined lines come from one parse and are written from ``foreachBatch`` into a folder per batch
id, partitioned by (part, year).  A batch reads only what earlier batches left, and a replayed one overwrites its
own folders, so no line is lost or added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtrend.sources import csv_lines as CSV
from toxtrend.streaming.runner import batch_folders, latest_batch, run_to_end, write_batch

LINES_DDL = "file_name string, line_no bigint, line string"
FILES_DDL = "file_name string, header string, n_lines bigint, whole boolean"


def _earlier(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before ``batch_id`` wrote under ``root``; empty for the first one."""
    folder = latest_batch(spark, root, batch_id)
    return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)


def _with_new_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The record of files after ``lines`` came: header, lines counted so far, and whether none is missing."""
    new = lines.groupBy("file_name").agg(F.count("*").alias("more"), F.max("line_no").alias("last"),
                                         F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("new_header"))
    joined = files.join(new, "file_name", "full").na.fill(0, ["n_lines", "more"])
    whole = F.col("last").isNull() | (F.col("n_lines") + F.col("more") == F.col("last") + 1)
    return joined.select("file_name", F.coalesce("header", "new_header").alias("header"),
                         (F.col("n_lines") + F.when(whole, F.col("more")).otherwise(0)).alias("n_lines"), whole.alias("whole"))


def stream_csv_ingest(spark: SparkSession, stream: DataFrame, out_root: str,
                      checkpoint: str) -> DataFrame | None:
    """Ingest all available files; return every typed row written so far.

    Besides its rows, each micro-batch writes the lines that still wait (``waiting``) and one row for every file
    seen (``files``) under ``out_root``.
    """
    waiting_root, files_root = f"{out_root}/waiting", f"{out_root}/files"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        known = _earlier(spark, files_root, batch_id, FILES_DDL)
        came = batch.select("file_name", "line_no", "line").unionByName(_earlier(spark, waiting_root, batch_id, LINES_DDL))
        counted = known.select("file_name", "n_lines")
        lines = (came.dropDuplicates(["file_name", "line_no"]).join(counted, "file_name", "left")
                 .where("n_lines IS NULL OR line_no >= n_lines").drop("n_lines").persist())
        write_batch(_with_new_lines(known, lines), files_root, batch_id)
        files = spark.read.schema(FILES_DDL).parquet(latest_batch(spark, files_root, batch_id + 1))
        headers = known.where("n_lines > 0").selectExpr("file_name", "0L AS line_no", "header AS line")
        whole = lines.join(files.where("whole").select("file_name"), "file_name", "left_semi")
        write_batch(CSV.staged_scan(whole.unionByName(headers)), out_root, batch_id, partition_by=("part", "year"))
        write_batch(lines.join(files.where("NOT whole").select("file_name"), "file_name", "left_semi"), waiting_root, batch_id)
        lines.unpersist()

    run_to_end(stream, checkpoint, on_batch, output_mode="append")
    staged = _written(spark, out_root)
    return None if staged is None else CSV.staged_rows(staged)


def _written(spark: SparkSession, out_root: str) -> DataFrame | None:
    folders = batch_folders(spark, out_root)
    if not folders:
        return None
    return spark.read.schema(CSV.STAGED_DDL).option("basePath", out_root).parquet(*folders)


def quarantined(spark: SparkSession, out_root: str) -> DataFrame | None:
    staged = _written(spark, out_root)
    return None if staged is None else CSV.staged_quarantine(staged)
