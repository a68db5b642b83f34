"""Near duplicates by SimHash fingerprints.

A fingerprint is cut into segments of two bits, and each segment is reduced to its number of set
bits.  The Manhattan distance of two such count vectors is at most the number of differing bits,
so fingerprints that link are near each other on the grid of counts: if they differ in at most
three bits, then in one half of the vector the counts differ by one at most.  A join over grid
cells, each half being a cell with its neighbours, finds these pairs; the bits are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from toxtrend.llm.common import join_groups
from toxtrend.llm.components import components

SEED = 42
# Shingles whose bits are counted at once.
CHUNK = 1 << 15

LOW_BITS = 0x55555555  # the lower bit of each segment of a half
SEGMENTS_PER_HALF = 16


def fingerprint(text: str, words: int = 3) -> int:
    """64 bits, each set if it is set in more than half of the text's hashed shingles.

    A-Z are lowered, words are split at spaces and ASCII controls 9 to 13.  A text with fewer
    words than a shingle is one shingle; one without words has fingerprint zero.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    words = min(words, len(parts))
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(parts) - words + 1]
    votes, n = np.zeros(64, np.int64), len(starts)
    for at in range(0, n, CHUNK):
        cut = map(slice, starts[at:at + CHUNK].tolist(), ends[at + words - 1:at + CHUNK + words - 1].tolist())
        hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, cut), repeat(SEED)), "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and ``fingerprint`` (its 64 bits as a long) of every document; NULL texts are empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            marks = np.fromiter((fingerprint(t.as_py() or "", words) for t in rows.column(1)), np.uint64, rows.num_rows)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {key}, fingerprint long")


def segment_counts(bits: Column) -> Column:
    """For the 32 bits of a half: the set bits of each two-bit segment, held in those two bits."""
    low = F.lit(LOW_BITS)
    return bits.bitwiseAND(low) + F.shiftright(bits, 1).bitwiseAND(low)


def linked_fingerprints(marks: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints in ``marks`` that differ in 1 to ``distance`` bits."""
    if not 0 <= distance <= 3:
        raise ValueError("one half of the counts is within one only up to a distance of 3")
    bits = F.col("fingerprint")
    halves = F.array(bits.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(bits, 32))
    cells = (marks.select("fingerprint", F.posexplode(halves).alias("half", "bits"))
             .select("fingerprint", (segment_counts(F.col("bits")) * 2 + F.col("half")).alias("cell")))
    steps = []
    for i in range(SEGMENTS_PER_HALF):
        count = F.shiftright("cell", 2 * i + 1).bitwiseAND(F.lit(3))
        step = F.lit(2 << 2 * i)
        steps += [F.when(count < 2, F.col("cell") + step), F.when(count > 0, F.col("cell") - step)]
    near = cells.select(F.col("fingerprint").alias("a"), F.explode(F.array_compact(F.array("cell", *steps))).alias("cell"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (near.join(cells.select(F.col("fingerprint").alias("b"), "cell"), "cell")
            .where((F.col("a") > F.col("b")) & (apart <= distance)).select("a", "b").distinct())


def near_duplicates(docs: DataFrame, folder: str, words: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; a component is
    all that links reach, named by its smallest doc_id (NULL only if all ids in it are NULL).
    Texts without words share fingerprint zero.  Only distinct fingerprints are compared, so
    copies cost nothing.  ``folder`` (shared) gets the fingerprints and the rounds of linking.
    """
    spark = docs.sparkSession
    with_fingerprints(docs, words).write.parquet(f"{folder}/fingerprints")
    marked = spark.read.parquet(f"{folder}/fingerprints")
    marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    roots = components(linked_fingerprints(distinct, distance), f"{folder}/links")
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(named, "root").select("fingerprint", "rows", "component_id")
    return join_groups(marked, classes, "fingerprint", "rows", marked.count()).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
