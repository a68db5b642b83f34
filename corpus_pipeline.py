"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage works on what the one before it kept, written as Parquet and read again.  All but the
last return the columns of the documents; the last returns the token ids of each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtrend.llm import jobs
from toxtrend.llm.common import TEXT_BATCHES, word_count
from toxtrend.llm.exact import exact_duplicates
from toxtrend.llm.mixing import mix_sources
from toxtrend.llm.pieces import encode_pieces
from toxtrend.llm.simhash import near_duplicates
from toxtrend.llm.toxicity import score_toxicity
from toxtrend.session import broadcast_if_small, run_dir, session_settings


def place(docs: DataFrame) -> tuple[Column, Column]:
    """Where each row is: a hash of its file's path, and its number in that file."""
    meta = docs.metadataColumn("_metadata")
    return F.xxhash64(meta["file_path"]).alias("file"), meta["row_index"].alias("row")


def located(docs: DataFrame) -> DataFrame:
    """``text`` under an id that is unique even where doc_ids repeat or are NULL: (no id, id, file, row)."""
    return docs.select("text", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *place(docs)).alias("doc_id"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose (file, row) is in ``dropped``."""
    rows = docs.select(F.struct("*").alias("doc"), *place(docs))
    return rows.join(broadcast_if_small(dropped.select("file", "row")), ["file", "row"], "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    folder = run_dir(spark, "pipeline-toxicity")
    with session_settings(spark, TEXT_BATCHES):
        score_toxicity(located(docs), jobs.toxicity_model(docs, sf_dir, folder)).where("score >= 0.5").select("doc_id.*").write.parquet(f"{folder}/dropped")
    return without(docs, spark.read.parquet(f"{folder}/dropped"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    folder = run_dir(spark, "pipeline-exact")
    exact_duplicates(docs, folder).where("NOT kept").select(F.xxhash64("file").alias("file"), "row").write.parquet(f"{folder}/dropped")
    return without(docs, spark.read.parquet(f"{folder}/dropped"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    folder = run_dir(spark, "pipeline-near")
    with session_settings(spark, TEXT_BATCHES):
        near_duplicates(located(docs), folder).where("doc_id != component_id").select("doc_id.*").write.parquet(f"{folder}/dropped")
    return without(docs, spark.read.parquet(f"{folder}/dropped"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    folder = run_dir(spark, "pipeline-mix")
    docs.select(*place(docs), "doc_id", "source", word_count().alias("size")).write.parquet(f"{folder}/sizes")
    mix_sources(spark.read.parquet(f"{folder}/sizes"), folder).where("copies > 0").select("file", "row", "copies").write.parquet(f"{folder}/taken")
    taken = docs.select(F.struct("*").alias("doc"), *place(docs)).join(broadcast_if_small(spark.read.parquet(f"{folder}/taken")), ["file", "row"])
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def to_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document the mix takes, repeats included."""
    folder = run_dir(spark, "pipeline-ids")
    with session_settings(spark, TEXT_BATCHES):
        encode_pieces(docs, jobs.piece_model()).select("doc_id", F.size("ids").alias("n_tokens"), "ids").write.parquet(f"{folder}/ids")
    return spark.read.parquet(f"{folder}/ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("token ids", to_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the token ids."""
    folder = run_dir(spark, "pipeline")
    docs = jobs.documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
