"""CSV folders written per crash year and read back by header name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# Text written for a missing value.
NA_TEXT = "NA"
# ISO-8601 timestamps with microseconds and the zone offset.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv_by_year(df: DataFrame, path: str, header_names: Mapping[str, str] | None = None,
                      partition_by: str = "year", mode: str = "errorifexists") -> str:
    """Write ``df`` as CSV with a header, one folder per value of ``partition_by``.

    Missing values are written as ``NA`` and timestamps as ISO-8601 text with
    microseconds.  ``header_names`` renames columns in the header only.  A text ``NA`` can't be told
    from a missing value.  The number of files follows the size of each folder.
    """
    names = header_names or {}
    out = df.select(*[df[c].alias(names.get(c, c)) if c != partition_by else df[c]
                      for c in df.columns])
    (out.hint("rebalance", partition_by).write.mode(mode).partitionBy(partition_by)
     .option("header", True).option("nullValue", NA_TEXT)
     .option("timestampFormat", ISO_TIMESTAMP)
     .csv(path))
    return path


def read_csv_by_name(spark: SparkSession, path: str, types: Mapping[str, str],
                     order: Sequence[str] | None = None) -> DataFrame:
    """Read a CSV folder written by ``write_csv_by_year``, binding columns by header name.

    Every field is read as text and cast by name (header names compared
    without letter case); ``NA`` and empty fields are NULL.  Timestamp columns
    are parsed as ISO-8601.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("nullValue", NA_TEXT).csv(path))
    by_lower = {c.lower(): c for c in raw.columns}
    cols = []
    for name in (order or list(types)):
        src = by_lower[name.lower()]
        t = types[name]
        if t == "timestamp":
            expr = f"to_timestamp(`{src}`, {_lit(ISO_TIMESTAMP)})"
        else:
            expr = f"CAST(`{src}` AS {t})"
        cols.append(f"{expr} AS {name}")
    return raw.selectExpr(*cols)


def _lit(text: str) -> str:
    return "'" + text.replace("'", "\\'") + "'"
