"""Cutting out long byte strings that occur more than once, by sorting suffixes.

Sorting the suffix at every byte would move each text hundreds of times.  So each document is
first cut into segments (see ``segments``), and one suffix per segment is sorted: by its leading
tokens, a hash of the mark and a hash of the segment's whole text.  Sampled splitters
range-partition the suffixes, each bucket sorts its own, and every suffix is compared with its
neighbours, at last across the borders of buckets.  A segment equal to a neighbour is repeated as a whole.
Where only the marks are equal, as at the ends of repeated passages, the suffixes at all bytes of
the segment are sorted and compared in the same way.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxtrend.llm.common import with_place
from toxtrend.llm.segments import BYTE_VALUES, Hashes, mixed, segments
from toxtrend.session import broadcast_if_small, session_settings

# Bytes that go to Python at once; by rows alone, a batch of long texts could take any memory.
BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

# Documents whose remaining bytes are handed on at once.
CUT_ROWS = 1000

# Bytes in a mark.  Longer marks mean more segments, but fewer that share only the mark.
MARK = 60

SUFFIX = "doc long, row long, at int, n int, mark long, whole long"
KEYS = ["mark", "whole", "doc", "row", "at"]

# Splitters come from the suffixes of one in so many documents, and from so many suffixes for each bucket.
SAMPLED_ONE_IN, SAMPLES_PER_BUCKET = 50, 100

# What a comparison found: the suffix equals a neighbour, or only its first token does.
EQUAL, PARTLY = 1, 2


def _suffix_batch(doc, row, at, n, mark, whole) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(row), pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32)),
         pa.array(mark.view(np.int64)), pa.array(whole.view(np.int64))], ["doc", "row", "at", "n", "mark", "whole"])


def utf8(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8)


def byte_tokens(data: np.ndarray) -> np.ndarray:
    return BYTE_VALUES[data]


def _suffixes(docs: DataFrame, cut: Callable, numbered: Callable | None) -> DataFrame:
    """What ``cut`` makes of ``docs``, with the bucket of each suffix if ``numbered`` tells it.

    Both run in one Python process; as two steps they would take two for each task.
    """
    if numbered is None:
        return docs.mapInArrow(cut, SUFFIX)
    return docs.mapInArrow(lambda batches: numbered(cut(batches)), f"{SUFFIX}, bucket int")


def segment_suffixes(docs: DataFrame, length: int, mark_length: int, tokens: Callable = byte_tokens, numbered: Callable | None = None) -> DataFrame:
    """One suffix per segment: where it starts, its number of windows, and its leading tokens."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for doc, row, text in zip(rows.column(0).to_numpy(), rows.column(1).to_numpy(), rows.column(2)):
                at, n, mark, whole = segments(tokens(utf8(text)), length, mark_length)
                if len(at):
                    yield _suffix_batch(np.full(len(at), doc), np.full(len(at), row), at, n, mark, whole)
    return _suffixes(docs.select("doc", "row", "text"), cut, numbered)


def all_suffixes(docs: DataFrame, partly: DataFrame, length: int, tokens: Callable = byte_tokens, numbered: Callable | None = None) -> DataFrame:
    """The suffixes at all tokens of the segments in ``partly`` (doc, row, parts: start, windows and mark)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for doc, row, text, parts in zip(rows.column(0).to_numpy(), rows.column(1).to_numpy(), rows.column(2), rows.column(3)):
                values = tokens(utf8(text))
                first, count, mark = (parts.values.field(i).to_numpy() for i in range(3))
                hashed = [Hashes(values[a:a + n + length - 1]).of_length(length) for a, n in zip(first.tolist(), count.tolist())]
                at = np.concatenate([np.arange(a, a + n) for a, n in zip(first, count)])
                yield _suffix_batch(np.full(len(at), doc), np.full(len(at), row), at, np.ones(len(at)),
                                    np.repeat(mark, count), mixed(np.concatenate(hashed)))
    return _suffixes(docs.join(partly, ["doc", "row"]).select("doc", "row", "text", "parts"), cut, numbered)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each suffix of a sorted bucket with its neighbours; give those with anything equal.

    The first and the last suffix always come out, with the bucket's number (else -1).
    """
    bucket, held, before = TaskContext.get().partitionId(), None, np.zeros(1, np.int32)

    def found(rows: pa.RecordBatch, state: np.ndarray, edges: list[int]) -> pa.RecordBatch:
        edge = np.full(len(state), -1, np.int32)
        edge[edges] = bucket
        keep = pa.array((state > 0) | (edge >= 0))
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(state), pa.array(edge)], [*rows.schema.names, "state", "edge"]).filter(keep)

    for rows in batches:
        if not rows.num_rows:
            continue
        first = held is None
        both = rows if first else pa.Table.from_batches([held, rows]).combine_chunks().to_batches()[0]
        mark, whole = both.column("mark").to_numpy(), both.column("whole").to_numpy()
        near = np.where(mark[1:] != mark[:-1], 0, np.where(whole[1:] == whole[:-1], EQUAL, PARTLY)).astype(np.int32)
        state = np.concatenate([before, near])
        state[:-1] |= near
        if len(state) > 1:
            yield found(both.slice(0, len(state) - 1), state[:-1], [0] if first else [])
        elif first:
            yield found(both, state, [0])
        held, before = both.slice(len(state) - 1), state[-1:]
    if held is not None:
        yield found(held, before, [0])


def _in_buckets(splitters: list[tuple]):
    """Number the bucket of each suffix: how many splitters are at or before it in the order of ``KEYS``."""
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.array([s[0] for s in splitters], np.int64)
        for rows in batches:
            mark = rows.column("mark").to_numpy()
            bucket = np.searchsorted(marks, mark, "right").astype(np.int32)
            tied = np.flatnonzero(np.searchsorted(marks, mark, "left") < bucket)  # only these need their other keys
            if len(tied):
                keys = zip(*(rows.column(k).take(pa.array(tied)).to_pylist() for k in KEYS))
                bucket[tied] = [bisect_right(splitters, k) for k in keys]
            yield rows.append_column("bucket", pa.array(bucket))
    return numbered


def compare_suffixes(suffixes: Callable[..., DataFrame], docs: DataFrame, folder: str) -> DataFrame:
    """The suffixes of ``docs`` that share their first token with another one, with ``state`` (EQUAL, PARTLY or both).

    ``suffixes`` makes them, given documents and, as ``numbered``, what numbers their buckets.

    Splitters come from the suffixes of a sample of documents and have all sort keys, so even equal
    suffixes are split over buckets if they are many.  Only the two outer suffixes of each bucket go to
    the driver, to compare them across the borders.  Rows can come twice, with the same or another state.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = suffixes(docs.where(F.pmod(F.xxhash64("doc", "row"), F.lit(SAMPLED_ONE_IN)) == 0)).select(KEYS)
    with session_settings(spark, BATCHES):
        sampled = sorted(map(tuple, sample.orderBy(F.xxhash64(*KEYS)).limit(SAMPLES_PER_BUCKET * buckets).collect()))
        splitters = [sampled[i * len(sampled) // buckets] for i in range(1, buckets)] if sampled else []
        (suffixes(docs, numbered=_in_buckets(splitters)).repartitionById(buckets, "bucket").drop("bucket")
         .sortWithinPartitions(*KEYS).mapInArrow(_compared, f"{SUFFIX}, state int, edge int").write.parquet(folder))
    found = spark.read.parquet(folder)
    outer = found.where("edge >= 0").orderBy("edge", *KEYS).collect()
    across = [(*(r[c] for c in ("doc", "row", "at", "n", "mark", "whole")), EQUAL if a["whole"] == b["whole"] else PARTLY)
              for a, b in zip(outer, outer[1:]) if a["edge"] != b["edge"] and a["mark"] == b["mark"] for r in (a, b)]
    return found.where("state > 0").drop("edge").unionByName(spark.createDataFrame(across, f"{SUFFIX}, state int"))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the overlapping spans of each document."""
    for rows in batches:
        spans = []
        for each in rows.column(2):
            start, to = (np.sort(each.values.field(i).to_numpy()) for i in range(2))
            first = np.flatnonzero(np.concatenate([[True], start[1:] > to[:-1]]))
            spans.append([{"at": a, "to": b} for a, b in zip(start[first].tolist(), to[np.append(first[1:], len(to)) - 1].tolist())])
        yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(spans, pa.list_(pa.struct([("at", pa.int32()), ("to", pa.int32())])))], rows.schema.names)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (batch.slice(at, CUT_ROWS) for batch in batches for at in range(0, batch.num_rows, CUT_ROWS)):
        kept, sizes, removed, runs = [], [], [], []
        for text, spans in zip(rows.column(1), rows.column(2)):
            data = utf8(text)
            change = np.zeros(len(data) + 1, np.int64)
            if spans.is_valid:
                np.add.at(change, spans.values.field(0).to_numpy(), 1)
                np.add.at(change, spans.values.field(1).to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            kept.append(data[~gone].tobytes())
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            runs.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()))
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(kept, pa.binary()), *map(pa.array, (sizes, removed, runs))],
                                         ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def cut_repeats(docs: DataFrame, folder: str, length: int = 200) -> DataFrame:
    """doc_id, ``kept`` (the bytes that stay), n_bytes, n_removed and n_spans of every document.

    Every byte goes that is covered by a string of ``length`` bytes which also starts anywhere
    else, in the same document or another, all copies alike.  Texts are UTF-8 bytes, and what
    stays need not be valid UTF-8.  NULL and shorter texts stay whole.  Repeated rows are
    documents of their own.  ``docs`` must be read from files; ``folder`` (shared) gets what was found.
    """
    spark, docs = docs.sparkSession, with_place(docs)
    found = compare_suffixes(partial(segment_suffixes, length=length, mark_length=min(MARK, length)), docs, f"{folder}/compared")
    (found.where(F.col("state").bitwiseAND(PARTLY) > 0).groupBy("doc", "row", "at").agg(F.max("n").alias("n"), F.max("mark").alias("mark"))
     .groupBy("doc", "row").agg(F.collect_list(F.struct("at", "n", "mark")).alias("parts")).write.parquet(f"{folder}/partly"))
    partly = broadcast_if_small(spark.read.parquet(f"{folder}/partly"))
    windows = compare_suffixes(partial(all_suffixes, partly=partly, length=length), docs, f"{folder}/windows")
    repeated = found.unionByName(windows).where(F.col("state").bitwiseAND(EQUAL) > 0)
    span = F.struct("at", (F.col("at") + F.col("n") + F.lit(length - 1)).alias("to"))
    repeated.groupBy("doc", "row").agg(F.collect_list(span).alias("spans")).mapInArrow(
        _merged, "doc long, row long, spans array<struct<at int, to int>>").write.parquet(f"{folder}/spans")
    spans = broadcast_if_small(spark.read.parquet(f"{folder}/spans"))
    return docs.join(spans, ["doc", "row"], "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long")
