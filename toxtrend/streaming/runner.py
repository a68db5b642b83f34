"""Structured Streaming plumbing: table streams, idempotent batch sinks and a run-to-end helper.

Outputs are written from ``foreachBatch`` into one folder per micro-batch id,
overwriting that folder if the batch is replayed after a restart.  Together
with the query checkpoint this gives each input row exactly one effect on the
output, however often the job stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

BATCH_PREFIX = "batch_id="
COMPACTED_PREFIX = "compacted_through="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet table ``name`` of ``tables_dir`` as a stream of arriving files.

    A table stored as a single file is picked out of its folder by name.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def folder_stream(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> str:
    """Write one micro-batch's output to its own folder; a replay overwrites the same folder."""
    path = f"{root.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def batch_folders(spark: SparkSession, root: str) -> list[str]:
    """The batch folders written under ``root``, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return [f"{root.rstrip('/')}/{n}" for n in sorted(n for n in names if n.startswith(BATCH_PREFIX))]


def folder_id(folder: str) -> int:
    """The batch id at the end of a batch or compaction folder name."""
    return int(folder.rstrip("/").rsplit("=", 1)[1])


def latest_finished(spark: SparkSession, root: str, prefix: str, before: int | None = None) -> str | None:
    """The newest finished folder under ``root`` with ``prefix``, and an id below ``before`` if given.

    A write ends with its ``_SUCCESS`` file, so a folder without one was left by a job that died.
    """
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folders = sorted((f"{root.rstrip('/')}/{s.getPath().getName()}" for s in fs.listStatus(p) if s.getPath().getName().startswith(prefix)), reverse=True)
    return next((f for f in folders if (before is None or folder_id(f) < before) and fs.exists(path(f"{f}/_SUCCESS"))), None)


def latest_compaction(spark: SparkSession, root: str) -> str | None:
    """The newest finished compaction folder under ``root``, if any."""
    return latest_finished(spark, root, COMPACTED_PREFIX)


def latest_batch(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The newest finished batch folder under ``root`` (with an id below ``before``), if any."""
    return latest_finished(spark, root, BATCH_PREFIX, before)


def run_to_end(stream_out: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
               output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available now through ``on_batch``, then stop.

    Progress and state live in ``checkpoint``; starting again with the same
    checkpoint resumes after the last committed batch.
    """
    writer = (stream_out.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
