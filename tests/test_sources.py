"""dBase decoding, CSV lines under drifting headers, and file round trips."""

from __future__ import annotations

import datetime as dt
import struct

from pyspark.sql import functions as F
from toxtrend.sources.files import read_csv_by_name, write_csv_by_year
from toxtrend.sources.tables import load_table, save_table


def make_dbf(fields, records, deleted=(), declared=None):
    """Bytes of a dBase III file: fields are (name, length); records are tuples of text or None."""
    n = len(records)
    header_len = 32 + 32 * len(fields) + 1
    rec_len = 1 + sum(length for _, length in fields)
    head = struct.pack("<BBBBIHH20x", 3, 99, 1, 1, declared if declared is not None else n,
                       header_len, rec_len)
    desc = b""
    for name, length in fields:
        desc += struct.pack("<11sc4xBB14x", name.encode(), b"N", length, 0)
    body = b""
    for i, rec in enumerate(records):
        body += b"*" if i in deleted else b" "
        for (_, length), value in zip(fields, rec):
            text = "" if value is None else str(value)
            body += text.rjust(length).encode()
    return head + desc + b"\r" + body + b"\x1a"


def lines_frame(spark, files):
    rows = []
    arrived = dt.datetime(2011, 5, 1)
    for name, lines in files.items():
        rows += [(name, i, line, arrived) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, arrived_at timestamp")


def test_csv_round_trip_writes_na_and_binds_by_name(spark, scratch):
    ts = dt.datetime(2001, 2, 3, 4, 5, 6, 789012)
    df = spark.createDataFrame([(1999, 5, None, ts), (2000, None, 7, None)],
                               "year int, st_case bigint, age int, received_at timestamp")
    path = write_csv_by_year(df, f"{scratch}/csv", header_names={"age": "AGE"})
    text = "".join(open(p).read() for p in __import__("glob").glob(f"{scratch}/csv/year=1999/*.csv"))
    assert "NA" in text and "AGE" in text and "2001-02-03T04:05:06.789012" in text
    back = read_csv_by_name(spark, path, {"st_case": "bigint", "year": "int", "age": "int",
                                          "received_at": "timestamp"})
    assert sorted(back.collect(), key=lambda r: r["year"]) == [(5, 1999, None, ts), (None, 2000, 7, None)]


def test_parquet_round_trip_restores_order(spark, scratch):
    df = spark.createDataFrame([("a", 1999, True), ("b", 2000, None)], "k string, year int, f boolean")
    path = save_table(df, f"{scratch}/t")
    back = load_table(spark, path, df.columns, "k string, year int, f boolean")
    assert back.columns == df.columns
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.filter(F.col("year") == 2000).count() == 1
