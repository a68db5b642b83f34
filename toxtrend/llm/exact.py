"""Exact deduplication with streaming state.

Documents stream by as (digest, identifier, locator).  The state, kept on disk by RocksDB and
never expired, has one entry per digest: the smallest identifier seen, the locator of that
row's content (file and row), and the number of rows.  Later runs with the same folder go on
from that state.  Rows that hit an entry of another row are then compared by their full bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtrend.llm.common import join_groups, text_or_empty
from toxtrend.session import STATE_SETTINGS, session_settings


def normalised(column: str = "text") -> Column:
    """The text with every run of spaces and ASCII controls 9 to 13 as one space.

    Single spaces already are what they should be, so only other runs are matched.
    """
    return F.regexp_replace(text_or_empty(column), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def seen_digests(spark: SparkSession, digests: str, state: str) -> DataFrame:
    """Stream what is new in the table at ``digests`` into the state at ``state``; return the state.

    One row per digest: ``digest``, ``first`` (no_id, doc_id, file, row) and ``group_size``.
    """
    schema = spark.read.parquet(digests).schema
    with session_settings(spark, STATE_SETTINGS):
        (spark.readStream.schema(schema).parquet(digests).groupBy("digest")
         .agg(F.min("place").alias("first"), F.count("*").alias("group_size"))
         .writeStream.outputMode("update").format("noop").option("checkpointLocation", state)
         .trigger(availableNow=True).start().awaitTermination())
        entries = spark.read.format("statestore").load(state)
    first, size = entries.schema["value"].dataType.names
    return entries.select("key.digest", F.col("value")[first].alias("first"), F.col("value")[size].alias("group_size"))


def exact_duplicates(docs: DataFrame, folder: str, digest=sha256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest, file, row.

    ``docs`` must be read from Parquet files, whose paths and row numbers are the locators.
    Documents are equal when their normalised texts have the same bytes; NULL counts as empty.
    Of equal documents the one with the smallest doc_id is kept, NULL ids last, and of repeated
    rows with the same id the first by file and row.  ``folder`` (shared) gets the digests and
    the state.  ``digest`` may be any function of the text: equal digests are only a hint.
    """
    spark = docs.sparkSession
    meta = docs.metadataColumn("_metadata")
    located = docs.select("doc_id", normalised().alias("content"), meta["file_path"].alias("file"), meta["row_index"].alias("row"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row")
    located.select(digest(F.col("content")).alias("digest"), place.alias("place")).write.mode("append").parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    seen = seen_digests(spark, f"{folder}/digests", f"{folder}/state").where("group_size > 1")
    seen.write.mode("overwrite").parquet(f"{folder}/groups")
    members = join_groups(digests, spark.read.parquet(f"{folder}/groups"), "digest", "group_size", digests.count())

    hits = members.where("group_size > 1").select("digest", "place", "place.file", "place.row")
    located.select("content", "file", "row").join(hits, ["file", "row"]).select("digest", "place", "content").write.mode(
        "overwrite").parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")
    contents = hits.groupBy("digest", "content").agg(F.min("place").alias("first"), F.count("*").alias("group_size"))
    mixed = contents.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    apart = hits.join(mixed, "digest", "left_semi").join(contents, ["digest", "content"]).drop("content")
    same = members.join(mixed, "digest", "left_anti").select("digest", "place", F.coalesce("first", "place").alias("first"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
    return same.unionByName(apart).select(
        "place.doc_id", F.col("first.doc_id").alias("keep_id"), F.col("group_size").cast("long").alias("group_size"),
        (F.col("place") == F.col("first")).alias("kept"), "digest", "place.file", "place.row")
