"""Parquet tables: reading the delivered tables, saving and reloading results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ("year",),
               mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet, partitioned by ``partition_by`` (the crash year by default).

    Rows are first dealt by these columns into tasks of about the advisory partition size: a small
    year ends up in one file, a large one is written by several tasks.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
    writer.parquet(path)
    return path


def load_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
               schema: str | None = None) -> DataFrame:
    """Reload a saved table; ``columns`` restores the original column order.

    A partitioned write moves the partition columns to the end, and partition
    discovery would infer their types, so the schema can be given explicitly.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df
