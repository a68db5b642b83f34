"""Removing passages that an earlier document has already, with automata of repeated phrases.

First the passages that recur are confirmed: equal runs of words are found by sorting (see
``suffixes``), and each is traced to the first document that has it.  The first document's own
words are then the phrases to look for.  Documents are dealt into shards; a shard's phrases, each
once, are compiled into an Aho-Corasick automaton, and all documents of the shard stream through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxtrend.llm.common import with_place
from toxtrend.llm.segments import word_tokens
from toxtrend.llm.suffixes import PARTLY, SUFFIX, all_suffixes, compare_suffixes, segment_suffixes
from toxtrend.session import broadcast_if_small

# Words in a mark, and the words of phrases that an automaton holds on average.
MARK, SHARD_WORDS = 5, 100_000


def _runs(width: int):
    """Joins the claims of a document (its windows that an earlier one has) into the longest phrases."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for shard, claims in zip(rows.column(0), rows.column(1)):
                at, n, doc, row, there = (claims.values.field(i).to_numpy() for i in range(5))
                order = np.lexsort((at, at - there, row, doc))
                at, n, doc, row, there = (x[order] for x in (at, n, doc, row, there))
                new = np.ones(len(at), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (row[1:] != row[:-1]) | (np.diff(at - there) != 0) | (at[1:] > at[:-1] + n[:-1])
                first = np.flatnonzero(new)
                until = np.maximum.reduceat(there + n, first) + width - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), shard.as_py(), np.int32)), *(pa.array(x) for x in (doc[first], row[first])),
                     pa.array(there[first].astype(np.int32)), pa.array(until.astype(np.int32))], ["shard", "doc", "row", "at", "until"])
    return joined


def _words(text: pa.Scalar) -> list[bytes]:
    return (text.as_buffer() or pa.py_buffer(b"")).to_pybytes().split()


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of phrases, cut from the documents that have them first."""
    for rows in batches:
        for doc, text, runs in zip(rows.column(0).to_numpy(), rows.column(1), rows.column(2)):
            words, shard = _words(text), runs.values.field(0)
            texts = [b" ".join(words[a:b]) for a, b in zip(runs.values.field(1).to_pylist(), runs.values.field(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([shard, pa.array(np.full(len(texts), doc)), pa.array(texts).cast(pa.string())], ["shard", "doc", "text"])


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compile each shard's phrases, which come first, and take them out of its documents."""
    shard, phrases, automaton = None, {}, None
    for rows in batches:
        kept, sizes, removed, ids = [], [], [], []
        for number, is_document, doc, doc_id, text in zip(*(c.to_pylist() for c in rows.columns[:4]), rows.column(4)):
            if number != shard:
                shard, phrases, automaton = number, {}, None
            if not is_document:
                phrase = f" {text.as_py()} "
                phrases[phrase] = min(doc, phrases.get(phrase, doc))
                continue
            if automaton is None:
                automaton = ahocorasick.Automaton()
                for phrase, first in phrases.items():
                    automaton.add_word(phrase, (len(phrase), first))
                automaton.make_automaton()
                phrases.clear()
            words = _words(text)
            if len(automaton):
                found = [(end - length + 1, end) for end, (length, first) in automaton.iter(f" {b' '.join(words).decode()} ") if first < doc]
                if found:
                    starts = np.cumsum([0, *(len(w.decode()) + 1 for w in words)])
                    change = np.zeros(len(words) + 1, np.int64)
                    for end, step in ((0, 1), (1, -1)):
                        np.add.at(change, np.searchsorted(starts, [f[end] for f in found]), step)
                    stays = np.cumsum(change[:-1]) == 0
                    removed.append(len(words) - int(stays.sum()))
                    sizes.append(len(words))
                    kept.append(b" ".join(w for w, s in zip(words, stays) if s))
                    ids.append(doc_id)
                    continue
            removed.append(0)
            sizes.append(len(words))
            kept.append(b" ".join(words))
            ids.append(doc_id)
        yield pa.RecordBatch.from_arrays([pa.array(ids, rows.schema.field("doc_id").type), pa.array(kept, pa.binary()).cast(pa.string()),
                                          pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())], ["doc_id", "kept", "n_words", "n_removed"])


def earlier_windows(docs: DataFrame, folder: str, width: int) -> DataFrame:
    """Runs of windows (doc, row, at, n) that an earlier document has, and where (``first``: doc, row, at).

    Segments that share only their mark with others are compared by window, once for each distinct
    text, at its first place.  What is found there also holds for the other places of the text.
    """
    spark, key, place = docs.sparkSession, ["mark", "whole"], F.struct("doc", "row", "at", "n")
    found = compare_suffixes(partial(segment_suffixes, length=width, mark_length=MARK, tokens=word_tokens), docs, f"{folder}/compared")
    texts = found.groupBy(key).agg(F.min(place).alias("first"), F.bit_or("state").alias("state"))
    (texts.where(F.col("state").bitwiseAND(PARTLY) > 0).select("first.*", "mark").groupBy("doc", "row")
     .agg(F.collect_list(F.struct("at", "n", "mark")).alias("parts")).write.parquet(f"{folder}/partly"))
    all_suffixes(docs, broadcast_if_small(spark.read.parquet(f"{folder}/partly")), width, word_tokens).write.parquet(f"{folder}/windows")
    suffixes = found.unionByName(spark.read.schema(SUFFIX).parquet(f"{folder}/windows").withColumn("state", F.lit(0)))
    suffixes.groupBy(key).agg(F.min(place).alias("first"), F.bit_or("state").alias("states")).write.parquet(f"{folder}/firsts")
    # Later documents have the whole segment from the first; places in documents with the same id don't.
    again = F.expr(f"first.doc = doc AND n > 1 AND states & {PARTLY} > 0 AND (first.row != row OR first.at != at)")
    (suffixes.join(spark.read.parquet(f"{folder}/firsts"), key).where((F.col("first.doc") < F.col("doc")) | again)
     .select("doc", "row", "at", "n", "first").write.parquet(f"{folder}/traced"))
    traced = spark.read.parquet(f"{folder}/traced")
    earlier = traced.where("first.doc < doc")
    windows = (traced.where("first.doc = doc").distinct().withColumn("step", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
               .select("doc", F.col("row").alias("to_row"), (F.col("at") + F.col("step")).alias("to_at"),
                       F.col("first.row").alias("row"), (F.col("first.at") + F.col("step")).alias("at")))
    (windows.join(earlier.where("n = 1"), ["doc", "row", "at"])
     .select("doc", F.col("to_row").alias("row"), F.col("to_at").alias("at"), "n", "first").write.parquet(f"{folder}/again"))
    return earlier.unionByName(spark.read.parquet(f"{folder}/again"))


def remove_repeated_phrases(docs: DataFrame, folder: str, width: int = 13) -> DataFrame:
    """doc_id, ``kept`` (the words that stay, joined by one space), n_words and n_removed of every document.

    A word goes if it's in ``width`` consecutive words that also stand in a document with a smaller
    doc_id; NULL ids come last, and rows with the same id don't affect each other.  Words are
    compared as they are.  NULL texts have no words, and texts of fewer words stay whole.  ``docs`` must be
    read from files; ``folder`` (shared) gets what is found on the way.
    """
    spark, docs = docs.sparkSession, with_place(docs)
    claims = earlier_windows(docs, folder, width)
    shards = (claims.agg(F.sum("n")).first()[0] or 0) // SHARD_WORDS + 1
    shard = F.pmod(F.xxhash64("doc", "row"), F.lit(shards)).cast("int").alias("shard")
    by_doc = claims.groupBy("doc", "row").agg(F.collect_list(F.struct("at", "n", "first.doc", "first.row", F.col("first.at").alias("there"))).alias("claims"))
    runs = by_doc.select(shard, "claims").mapInArrow(_runs(width), "shard int, doc long, row long, at int, until int").distinct()
    runs.groupBy("doc", "row").agg(F.collect_list(F.struct("shard", "at", "until")).alias("runs")).write.parquet(f"{folder}/runs")
    phrases = (docs.join(broadcast_if_small(spark.read.parquet(f"{folder}/runs")), ["doc", "row"]).select("doc", "text", "runs")
               .mapInArrow(_phrases, "shard int, doc long, text string"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    both = (phrases.select("shard", F.lit(False).alias("is_document"), "doc", F.lit(None).cast(id_type).alias("doc_id"), "text")
            .unionByName(docs.select(shard, F.lit(True).alias("is_document"), "doc", "doc_id", "text")))
    return (both.repartition("shard").sortWithinPartitions("shard", "is_document")
            .mapInArrow(_located, f"doc_id {id_type}, kept string, n_words long, n_removed long"))
