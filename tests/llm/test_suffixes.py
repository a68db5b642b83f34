"""Repeated byte strings, against a scan of every window."""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import pyarrow as pa

from toxtrend.llm.suffixes import _cut, cut_repeats


def cut_by_scan(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), sum(g for g, _ in groupby(gone))


def test_cuts_what_a_scan_finds(spark, saved, scratch, texts_with_copies):
    docs = saved([(i, t, "other") for i, t in enumerate(texts_with_copies)], "doc_id long, text string, kept string")
    for length in (60, 200):
        found = {r["doc_id"]: tuple(r)[1:] for r in cut_repeats(docs, f"{scratch}/{length}", length).collect()}
        expected = dict(enumerate(cut_by_scan(texts_with_copies, length)))
        assert {i: (bytes(k), *n) for i, (k, *n) in found.items()} == expected
        assert sum(n[2] > 0 for n in expected.values()) > 20


def test_repeated_ids_and_null_ids_are_documents_of_their_own(spark, saved, scratch):
    docs = saved([(1, "a" * 60), (1, "b" * 60), (None, "b" * 60), (None, None)], "doc_id long, text string")
    rows = cut_repeats(docs, f"{scratch}/out", 60).collect()
    assert sorted((r["n_bytes"], r["n_removed"]) for r in rows) == [(0, 0), (60, 0), (60, 60), (60, 60)]


def test_an_empty_table_gives_no_rows(spark, saved, scratch):
    assert cut_repeats(saved([], "doc_id long, text string"), f"{scratch}/out").count() == 0


def test_a_task_needs_one_python_process_to_cut_and_number_suffixes(spark, saved, scratch, monkeypatch):
    """Each process takes memory of its own, beside that of the executor."""
    docs, steps = saved([(i, "a" * 60) for i in range(9)], "doc_id long, text string"), []
    by_id = type(docs).repartitionById

    def watched(suffixes, *how):
        steps.append(suffixes._jdf.queryExecution().executedPlan().toString().count("MapInArrow"))
        return by_id(suffixes, *how)
    monkeypatch.setattr(type(docs), "repartitionById", watched)
    assert [r["n_removed"] for r in cut_repeats(docs, f"{scratch}/out", 60).collect()] == [60] * 9
    assert steps == [1, 1]


def test_remaining_bytes_are_handed_on_a_few_documents_at_a_time():
    spans = pa.array([[{"at": 1, "to": 3}]] * 2500, pa.list_(pa.struct([("at", pa.int32()), ("to", pa.int32())])))
    rows = pa.RecordBatch.from_arrays([pa.array(range(2500)), pa.array(["abcd"] * 2500), spans], ["doc_id", "text", "spans"])
    found = list(_cut(iter([rows])))
    assert [b.num_rows for b in found] == [1000, 1000, 500]
    assert [r for b in found for r in b.to_pylist()] == [{"doc_id": i, "kept": b"ad", "n_bytes": 4, "n_removed": 2, "n_spans": 1} for i in range(2500)]
