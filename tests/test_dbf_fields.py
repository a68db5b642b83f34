"""dBase files with fields of every type, under each file's own header."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from toxtrend import jobs


def dbf_file(fields, records):
    """A dBase III file: ``fields`` has (name, type, length, decimals), ``records`` their texts."""
    head = b"".join(n.encode().ljust(11, b"\0") + t.encode() + bytes(4) + bytes([w, d]) + bytes(14) for n, t, w, d in fields)
    body = b"".join(flag.encode() + b"".join(v.encode("latin-1").rjust(f[2]) for f, v in zip(fields, values)) for flag, *values in records)
    width = 1 + sum(f[2] for f in fields)
    return (b"\x03\x0b\x01\x01" + len(records).to_bytes(4, "little") + (len(head) + 33).to_bytes(2, "little")
            + width.to_bytes(2, "little") + bytes(20) + head + b"\r" + body + b"\x1a")


# Made-up files: the second has other fields, in another order, one of them wider.
FILES = [
    ("person_1999_a.dbf", dbf_file([("Town", "C", 10, 0), ("BAC", "F", 6, 2), ("SURE", "L", 1, 0), ("SEEN", "D", 8, 0), ("COUNT", "N", 5, 0), ("NOTE", "C", 4, 0)],
                                   [(" ", 'Zürich, "', "0.08", "T", "19990131", "12", "NA?"), ("*", "gone", "1", "F", "19990101", "1", ""),
                                    (" ", "", "", "?", "", "", ""), (" ", "a", "-1.5", "f", "19991399", "x", "b")])),
    ("person_2000_a.dbf", dbf_file([("COUNT", "N", 12, 0), ("town", "C", 3, 0), ("CODE", "N", 3, 0)], [(" ", "123456789012", "Ulm", "7")])),
    ("person_2001_a.dbf", dbf_file([("NOTE", "N", 4, 0)], [])),
]


@pytest.fixture()
def files(spark):
    return spark.createDataFrame(FILES, "file_name string, content binary")


def test_every_field_survives_the_way_through_csv(spark, files, scratch):
    rows = jobs.dbf_to_csv(spark, files, scratch)
    expected = [
        (1999, 'Zürich, "', 0.08, True, dt.date(1999, 1, 31), 12, "NA?", None), (1999, None, None, None, None, None, None, None),
        (1999, "a", -1.5, False, None, None, "b", None), (2000, "Ulm", None, None, None, 123456789012, None, 7)]
    assert sorted(map(repr, map(tuple, rows.select("year", "town", "bac", "sure", "seen", "count", "note", "code").collect()))) == sorted(map(repr, expected))
    written = "".join(spark.read.text(f"{scratch}/yearly_csv/year=1999").toPandas()["value"])
    assert "Town" in written and "NA,NA" in written
