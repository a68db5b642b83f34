"""Streaming jobs over person records as they are delivered.

Every job here keeps a table whose value is an associative, commutative and
idempotent aggregate of the delivered rows:

- latest snapshot: per person key, the maximum of ``struct(received_at, ...)``;
- clean table and prevalence: per person, the ``bit_or`` of the category and
  variant masks of the cleaning rule, from which the clean rows (and the
  prevalence by drug and year) are generated;
- late arrivals: per crash year, sums of rows and late rows and the last
  delivery time.

So no streaming state is kept.  Each micro-batch is reduced on its own with
the job's aggregate (combined map-side, so repeated keys in a batch shrink
before the shuffle) and written to its own batch folder; a replayed batch
overwrites its folder, so each delivered row takes effect once however often
the job restarts.  The current table is the same aggregate over all batch
folders, computed when it is read (merge on read).  Each batch writes only
the keys it touched, never the whole table, and there is no watermark, so no
late row is dropped.  Once enough batch folders have piled up, the merged
table is written once as a compaction folder, and later reads combine it with
the newer batch folders only.  A compaction counts once it is finished; one that was
interrupted is ignored and written again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtrend.plans import clean as C
from toxtrend.plans import prevalence as P
from toxtrend.plans import revisions as RV
from toxtrend.plans.audits import RECORD_COLUMNS
from toxtrend.streaming.runner import (
    COMPACTED_PREFIX, batch_folders, folder_id, latest_compaction, run_to_end, write_batch,
)
from toxtrend.study import CLEAN_COLUMNS, STUDY, StudyConfig

# Batch folders past the last compaction that trigger a new compaction.
COMPACT_EVERY = 16


def late_arrivals(rows: DataFrame) -> DataFrame:
    """Per crash year: rows, rows delivered from 1 January (UTC) of year + 2 on, and the last delivery time."""
    late = "received_at >= make_timestamp(year + 2, 1, 1, 0, 0, 0, 'UTC')"
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr(f"count_if({late})").alias("late_rows"),
        F.max("received_at").alias("last_received"))


def merge_late_arrivals(parts: DataFrame) -> DataFrame:
    """Combine per-batch late-arrival counts into one row per year."""
    return parts.groupBy("year").agg(
        F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"),
        F.max("last_received").alias("last_received"))


def append_reduced(spark: SparkSession, stream: DataFrame, out_root: str, checkpoint: str,
                   reduce: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                   partition_by: Sequence[str] = (),
                   compact_every: int = COMPACT_EVERY) -> DataFrame | None:
    """Run ``stream`` to the end, writing ``reduce(batch)`` of each micro-batch to its own folder,
    and return ``merge`` over the newest compaction and the batch folders after it.

    ``merge`` must give rows of the same shape as ``reduce``.  When at least
    ``compact_every`` batch folders follow the newest compaction, the merged
    rows are written as a new compaction folder.  Returns None before the
    first batch.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(reduce(batch), out_root, batch_id, partition_by)

    run_to_end(stream, checkpoint, on_batch, output_mode="append")
    compaction = latest_compaction(spark, out_root)
    done_through = folder_id(compaction) if compaction else -1
    folders = [f for f in batch_folders(spark, out_root) if folder_id(f) > done_through]
    parts = []
    if compaction:
        parts.append(spark.read.parquet(compaction))
    if folders:
        parts.append(spark.read.option("basePath", out_root).parquet(*folders).drop("batch_id"))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    merged = merge(rows)
    if len(folders) >= compact_every:
        path = f"{out_root.rstrip('/')}/{COMPACTED_PREFIX}{folder_id(folders[-1]):012d}"
        writer = merged.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        merged = spark.read.parquet(path).select(*merged.columns)
    return merged


def stream_latest_snapshot(spark: SparkSession, stream: DataFrame, out_root: str,
                           checkpoint: str) -> DataFrame | None:
    """Keep the latest delivered version of every person key."""
    latest = append_reduced(spark, stream, out_root, checkpoint, RV.latest_per_key,
                            lambda rows: RV.latest_per_key(rows.select(*RECORD_COLUMNS)),
                            partition_by=("year",))
    return None if latest is None else latest.select(*RECORD_COLUMNS)


def stream_late_arrivals(spark: SparkSession, stream: DataFrame, out_root: str,
                         checkpoint: str) -> DataFrame | None:
    """Keep per-year counts of delivered and late rows."""
    return append_reduced(spark, stream, out_root, checkpoint, late_arrivals, merge_late_arrivals)


def _person_masks(spark: SparkSession, stream: DataFrame, out_root: str, checkpoint: str,
                  cfg: StudyConfig) -> DataFrame | None:
    return append_reduced(spark, stream, out_root, checkpoint,
                          lambda batch: C.person_masks(batch, cfg), C.merge_masks,
                          partition_by=("year",))


def stream_clean(spark: SparkSession, stream: DataFrame, out_root: str, checkpoint: str,
                 cfg: StudyConfig = STUDY) -> DataFrame | None:
    """Keep the clean long table current: a person's new rows widen their masks, and the
    clean rows generated from the merged masks replace that person's earlier rows."""
    masks = _person_masks(spark, stream, out_root, checkpoint, cfg)
    return None if masks is None else C.clean_from_masks(masks, cfg).select(*CLEAN_COLUMNS)


def stream_prevalence(spark: SparkSession, stream: DataFrame, out_root: str, checkpoint: str,
                      cfg: StudyConfig = STUDY) -> DataFrame | None:
    """Keep prevalence by drug type and year current as deliveries arrive."""
    masks = _person_masks(spark, stream, out_root, checkpoint, cfg)
    if masks is None:
        return None
    return P.prevalence_by_drug_year(C.clean_from_masks(masks, cfg), cfg).select(
        "drug_type", "year", "n_non_missing", "positive_test", "perc_positive")
