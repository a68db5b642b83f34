"""Hand-made person rows with the cleaning edge cases, and helpers to build frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

RAW_DDL = ("year int, st_case bigint, veh_no int, per_no bigint, state int, per_typ int, "
           "inj_sev int, lag_hrs int, lag_mins int, age int, alc_res int, drugres1 int, "
           "drugres2 int, drugres3 int, sex int, drinking int, drugs int, received_at timestamp")

# year, st_case, veh_no, per_no, state, per_typ, inj_sev, lag_hrs, lag_mins, age, alc_res,
# drugres1, drugres2, drugres3, sex -- then a note on what the row exercises.
EDGE_ROWS = [
    (1999, 1, 1, 1, 6, 1, 4, 0, 30, 24, 0, 1, 0, 0, 1, "tested and negative"),
    (1999, 2, 1, 1, 15, 1, 4, 1, 0, 25, 1, 600, 0, 0, 2, "exactly one hour; one category"),
    (1999, 3, 1, 1, 17, 1, 4, 0, 99, 45, 94, 100, 300, 0, 1, "unknown minutes; two categories"),
    (1999, 4, 1, 1, 33, 1, 4, 0, 0, 65, 95, 695, 1, 1, 2, "one category plus None"),
    (1999, 5, 1, 1, 44, 1, 4, 0, 5, 99, 96, 0, 997, 999, 9, "no usable result; still kept"),
    (1999, 6, 1, 1, 54, 1, 4, 0, 5, 44, 8, 400, 500, 996, 1, "both Other ranges"),
    (2010, 1, 1, 1, 6, 1, 4, 0, 5, 99, 0, 295, 395, 495, 8, "age 99 is real; three categories"),
    (2010, 2, 1, 1, 6, 1, 4, 0, 5, 998, None, 600, 700, 1, 2, "later code for unknown age"),
    (2010, 3, 1, 1, 6, 1, 4, 0, 5, 64, 10, 296, 696, None, 1, "codes in the gaps"),
    (2010, 4, None, 1, 6, 1, 4, 0, 5, 0, 0, 600, 601, 602, 1, "missing key part; one category repeated"),
    (2010, 5, 1, 2, 6, 2, 4, 0, 5, 30, 0, 1, 0, 0, 1, "dropped: not a driver"),
    (2010, 6, 1, 1, 6, 1, 3, 0, 5, 30, 0, 1, 0, 0, 1, "dropped: not fatal"),
    (2010, 7, 1, 1, 48, 1, 4, 0, 5, 30, 0, 1, 0, 0, 1, "dropped: other state"),
    (2010, 8, 1, 1, 6, 1, 4, 1, 1, 30, 0, 1, 0, 0, 1, "dropped: 61 minutes"),
    (2010, 9, 1, 1, 6, 1, 4, 1, 99, 30, 0, 1, 0, 0, 1, "dropped: one hour and unknown minutes"),
    (2010, 10, 1, 1, 6, 1, 4, 999, 0, 30, 0, 1, 0, 0, 1, "dropped: unknown hours"),
]

RECEIVED = dt.datetime(2011, 3, 1, 12, 0, 0)


def edge_frame(spark: SparkSession, rows=EDGE_ROWS):
    data = [tuple(r[:15]) + (0, 0, RECEIVED) for r in rows]
    return spark.createDataFrame(data, RAW_DDL)


def wide_flags(rows):
    """{unique_id: {drug_type: set of flags}} from clean long rows."""
    out: dict[str, dict[str, set]] = {}
    for r in rows:
        out.setdefault(r["unique_id"], {}).setdefault(r["drug_type"], set()).add(r["positive_for_drug"])
    return out
