"""Yearly counts of persons without usable test results, kept current while deliveries stream in.

A later row can give a person their first usable result, so a count that was already reported can fall.
The stream therefore keeps one small state per cohort person: whether a usable alcohol and a usable drug
result have been seen.  Each micro-batch gets the new state of the persons it touched, looks up the state
they had after the batch before, and adds the differences to the last table of counts.  It writes the
new table to its own folder; a replayed batch starts from the same earlier table and state, so nothing
counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtrend.plans import clean as C
from toxtrend.session import STATE_SETTINGS, session_settings
from toxtrend.streaming.runner import latest_batch, run_to_end, write_batch
from toxtrend.study import STUDY, StudyConfig

COUNTS = ("persons", "no_alcohol", "no_drug", "neither")
COUNTS_DDL = "year int, persons bigint, no_alcohol bigint, no_drug bigint, neither bigint"


# Bits of a person's state.
ALCOHOL, DRUG = 1, 2


def _counted(seen: str) -> list[str]:
    """What a person with the state ``seen`` adds to ``COUNTS``; 0 where there is none."""
    missing = (f"{seen} IS NOT NULL", f"{seen} & {ALCOHOL} = 0", f"{seen} & {DRUG} = 0", f"{seen} = 0")
    return [f"coalesce(CAST({m} AS BIGINT), 0)" for m in missing]


def _state_before(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """unique_id, year and ``before``, the state of every person after the batch before ``batch_id``."""
    entries = spark.read.format("statestore").option("batchId", batch_id - 1).load(checkpoint)
    return entries.select("key.unique_id", "key.year", F.col("value")[entries.schema["value"].dataType.names[0]].alias("before"))


def stream_untested_counts(spark: SparkSession, stream: DataFrame, out_root: str, checkpoint: str,
                           cfg: StudyConfig = STUDY) -> DataFrame | None:
    """Process what is available; return the current counts per year (None before the first batch).

    State and progress are kept in ``checkpoint``, without expiry, since results can arrive years late.
    """
    persons = C.cohort_filter(stream, cfg).selectExpr(
        *C.PERSON_ID, f"IF(({C.alcohol_sql(cfg)}) IS NOT NULL, {ALCOHOL}, 0) | IF(({C.slot_mask_sql(cfg)}) != 0, {DRUG}, 0) AS seen")
    states = persons.groupBy(*C.PERSON_ID_COLUMNS).agg(F.bit_or("seen").alias("after"))
    changes = [f"{now} - {before} AS {c}" for c, now, before in zip(COUNTS, _counted("after"), _counted("before"))]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        touched = (batch.join(_state_before(spark, checkpoint, batch_id), [*C.PERSON_ID_COLUMNS], "left") if batch_id
                   else batch.withColumn("before", F.lit(None).cast("int")))
        rows, earlier = touched.selectExpr("year", *changes), latest_batch(spark, out_root, batch_id)
        if earlier:
            rows = rows.unionByName(spark.read.parquet(earlier))
        write_batch(rows.groupBy("year").agg(*(F.sum(c).alias(c) for c in COUNTS)).coalesce(1), out_root, batch_id)

    with session_settings(spark, STATE_SETTINGS):
        run_to_end(states, checkpoint, on_batch, output_mode="update")
    current = latest_batch(spark, out_root)
    return spark.read.schema(COUNTS_DDL).parquet(current) if current else None
