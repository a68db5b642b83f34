"""Expressions and joins shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than the space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

# Rows of long texts that go to Python at once; 10,000 as by default take much memory on both sides.
TEXT_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}

# A key is hot when it holds more than one row in this many; so at most this many keys are hot.
HOT_KEYS = 1000


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Number of words in a text, 0 for NULL."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("long")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left join of ``rows`` with ``groups`` (one row per key, ``size`` = its row count).

    Keys with more than ``total / HOT_KEYS`` rows are joined by broadcast, so that their rows
    stay where they are; there can be at most ``HOT_KEYS`` of them.  All other rows are shuffled
    on the key, and none of those keys is large.
    """
    is_hot = F.col(size) > F.lit(max(total, 1) / HOT_KEYS)
    hot = F.broadcast(groups.where(is_hot))
    return rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(groups.where(~is_hot), key, "left"))


def with_place(docs: DataFrame) -> DataFrame:
    """doc_id, text and a unique name of each document in two numbers, ``doc`` and ``row``.

    ``doc`` is doc_id, which orders the documents; NULL comes last.  ``row`` is the row's place in
    the files that ``docs`` must be read from, and tells repeated ids apart.
    """
    meta = docs.metadataColumn("_metadata")
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
                       (F.shiftleft(F.xxhash64(meta["file_path"]), 40) + meta["row_index"]).alias("row"), "doc_id", text_or_empty().alias("text"))
