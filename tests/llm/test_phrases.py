"""Passages of earlier documents, against a scan of every window."""

from __future__ import annotations

import re

import pytest

from toxtrend.llm import phrases
from toxtrend.llm.phrases import remove_repeated_phrases


def removed_by_scan(texts, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for at in range(len(w) - width + 1):
            first.setdefault(tuple(w[at:at + width]), i)
    for i, w in enumerate(words):
        gone = set()
        for at in range(len(w) - width + 1):
            if first[tuple(w[at:at + width])] < i:
                gone.update(range(at, at + width))
        yield " ".join(x for at, x in enumerate(w) if at not in gone), len(w), len(gone)


@pytest.mark.parametrize("shard_words", [500_000, 200])
def test_removes_what_a_scan_finds(spark, saved, scratch, texts_with_copies, monkeypatch, shard_words):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    docs = saved([(i, t, 1) for i, t in enumerate(texts_with_copies)], "doc_id long, text string, shard int")
    found = {r["doc_id"]: tuple(r)[1:] for r in remove_repeated_phrases(docs, f"{scratch}/out").collect()}
    expected = dict(enumerate(removed_by_scan(texts_with_copies, 13)))
    assert found == expected
    assert sum(n[2] > 0 for n in expected.values()) > 20


def test_rows_with_the_same_id_stay_and_null_ids_come_last(spark, saved, scratch):
    text = " ".join(map(str, range(20)))
    docs = saved([(4, text), (4, text), (None, text), (None, None), (7, text + " more")], "doc_id long, text string")
    rows = remove_repeated_phrases(docs, f"{scratch}/out").collect()
    assert sorted((r["doc_id"] or 99, r["n_removed"], r["kept"]) for r in rows) == [
        (4, 0, text), (4, 0, text), (7, 20, "more"), (99, 0, ""), (99, 20, "")]


@pytest.mark.parametrize("doc_id", [7, None])
def test_edges_of_passages_go_from_all_rows_with_one_id(spark, saved, scratch, monkeypatch, doc_id):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 1)  # hardly any two rows share a shard
    # Made-up texts: every row quotes the same part of an earlier passage, between the same words.
    passage = [f"p{i}" for i in range(60)]
    before, after = ([f"{side}{i}" for i in range(20)] for side in "ab")
    text = " ".join([*before, *passage[7:48], *after])
    docs = saved([(1, " ".join(passage)), *[(doc_id, text)] * 6], "doc_id long, text string")
    rows = [r for r in remove_repeated_phrases(docs, f"{scratch}/out").collect() if r["doc_id"] != 1]
    assert [(r["n_removed"], r["kept"]) for r in rows] == [(41, " ".join(before + after))] * 6


def test_edges_of_passages_quoted_twice_in_one_document(spark, saved, scratch, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 1)
    # Made-up texts: passages quoted twice after the same words, up to different ends.
    texts = [" ".join(f"p{k}-{i}" for i in range(60)) for k in range(20)]
    for k in range(20):
        lead, words = [f"lead{k}-{i}" for i in range(20)], texts[k].split()
        texts.append(" ".join([*lead, *words[5:50], "x", *lead, *words[5:25 + k], "y"]))
    docs = saved(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:] for r in remove_repeated_phrases(docs, f"{scratch}/out").collect()}
    assert found == dict(enumerate(removed_by_scan(texts, 13)))


def test_an_empty_table_gives_no_rows(spark, saved, scratch):
    assert remove_repeated_phrases(saved([], "doc_id long, text string"), f"{scratch}/out").count() == 0
