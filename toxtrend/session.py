"""Helpers shared by the jobs: where to write, session settings, and guarded broadcasts."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast after a size check.
DEFAULT_BROADCAST_ROWS = 200_000

# State on disk; files aren't allocated ahead, which would take megabytes for each partition.
# A partition's store is closed when its task ends, so that only those of running tasks take memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",  # of all partitions on an executor together
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
}


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings for the jobs that run inside the ``with`` block; those from before come back after it."""
    before = {k: spark.conf.get(k, None) for k in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory); jobs never fall back to a machine-local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/toxtrend/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it has at most ``max_rows`` rows.

    Above the bound the DataFrame is returned unchanged and the planner picks a
    shuffle join, where adaptive execution can split skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def order_columns(df: DataFrame, columns) -> DataFrame:
    """Select ``columns`` in the given order (restores order after a partitioned reload)."""
    return df.select(*columns)
