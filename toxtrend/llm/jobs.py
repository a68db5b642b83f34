"""Runnable jobs of the training-data operators: each takes a SparkSession and the folder of tables.

A job applies its operator to a whole table and reduces what the operator made (texts, ids,
spans) to one comparable row per document, conversation or query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtrend.llm.chat import conversation_digests
from toxtrend.llm.common import word_count
from toxtrend.llm.exact import exact_duplicates
from toxtrend.llm.mixing import mix_sources
from toxtrend.llm.neighbours import nearest
from toxtrend.llm.phrases import remove_repeated_phrases
from toxtrend.llm.pieces import encode_pieces
from toxtrend.llm.placement import place_on_shards, write_shards
from toxtrend.llm.repair import repair_conversations
from toxtrend.llm.search import ranked_search
from toxtrend.llm.simhash import near_duplicates
from toxtrend.llm.suffixes import cut_repeats
from toxtrend.llm.token_counts import characters_within, count_tokens, token_total
from toxtrend.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from toxtrend.session import run_dir
from toxtrend.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARDS = [f"shard-{i:03}" for i in range(64)]

# Labels are learned from four fifths of the ids; the other fifth measures the model.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as f:
        return f.read()


def toxicity_model(docs: DataFrame, tables_dir: str, folder: str) -> ToxicityModel:
    labels = read_table(docs.sparkSession, tables_dir, "labels")
    return fit_toxicity(docs, labels.where(f"NOT ({HELD_OUT})"), folder)


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the document kept in its place, the size of its group of equal texts."""
    found = exact_duplicates(documents(spark, tables_dir), run_dir(spark, "exact_dedup"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 20th vector, its 20 nearest among all others."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, run_dir(spark, "nearest_vectors"))


def piece_encoding(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number and digest of its SentencePiece ids, and digest of the decoded text."""
    ids = encode_pieces(documents(spark, tables_dir), piece_model(tokenizer_dir))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: whether its label was held out, its score, and the label that predicts."""
    docs = documents(spark, tables_dir)
    scored = score_toxicity(docs, toxicity_model(docs, tables_dir, run_dir(spark, "toxicity")))
    return scored.select("doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document to its shard; per document, as read back: its slot, its shard and a digest of its text."""
    placed = place_on_shards(documents(spark, tables_dir), F.col("doc_id"), SHARDS)
    shards = write_shards(placed, f"{run_dir(spark, 'shard_placement')}/shards")
    return shards.select("doc_id", "slot", "shard", "source", "n_chars", F.sha2("text", 256).alias("text_sha256"))


def near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near duplicates."""
    return near_duplicates(documents(spark, tables_dir), run_dir(spark, "near_dedup"))


def phrase_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier document has already, and a digest of the rest."""
    found = remove_repeated_phrases(documents(spark, tables_dir), run_dir(spark, "phrase_dedup"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many repeat elsewhere and in how many runs, and a digest of the rest."""
    found = cut_repeats(documents(spark, tables_dir), run_dir(spark, "suffix_dedup"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    folder = run_dir(spark, "source_mix")
    documents(spark, tables_dir).select("doc_id", "source", word_count().alias("size")).write.parquet(f"{folder}/sizes")
    mixed = mix_sources(spark.read.parquet(f"{folder}/sizes"), folder)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def chat_windows(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of its targets, read back from the windows."""
    return conversation_digests(turns)


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation: faults found, cost and letters of the cheapest edits, and a digest of the repaired turns."""
    edits = repair_conversations(turns).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.sort_array(F.collect_list(F.struct("place", "edit", F.concat("role", F.lit(":"), "text").alias("said")))).alias("edits"))
    return edits.withColumn("audit", F.array_join("edits.edit", "")).withColumn(
        "repaired_sha256", F.sha2(F.array_join("edits.said", "\n"), 256)).drop("edits")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every benchmark item, the 20 documents that rank highest for its text."""
    return ranked_search(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), run_dir(spark, "benchmark_search"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: bytes, tokens, whether they exceed a context of 4096, and how many characters fit into one."""
    counted = count_tokens(documents(spark, tables_dir), piece_model(tokenizer_dir))
    return counted.select("doc_id", "n_bytes", token_total(F.col("counts")).cast("long").alias("n_tokens"),
                          (token_total(F.col("counts")) > CONTEXT_TOKENS).alias("over_limit"),
                          characters_within(F.col("counts"), CONTEXT_TOKENS).alias("chars_in_limit"))
