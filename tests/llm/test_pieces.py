"""What the piece encoder keeps in memory."""

from __future__ import annotations

from sys import getsizeof

from toxtrend.llm import jobs, pieces


def test_remembered_words_take_little_memory():
    codec = pieces.PieceCodec(jobs.piece_model())
    for at in range(0, 250_000, 1000):  # made-up texts of numbers, each a new word
        text = " ".join(f"n{i}" for i in range(at, at + 1000))
        assert at % 50_000 or codec.encode(text).tolist() == codec.library.encode(text)
        codec.encode(text)
    held = sum(getsizeof(x) for words in (codec.remembered, codec.older) for item in words.items() for x in item)
    assert 0 < held < 16_000_000


def test_remembered_pairs_are_bounded(monkeypatch, texts_with_copies):
    monkeypatch.setattr(pieces, "REMEMBERED_PAIRS", 50)
    codec = pieces.PieceCodec(jobs.piece_model())
    for text in filter(None, texts_with_copies):
        assert codec.encode(text).tolist() == codec.library.encode(text)
        assert sum(len(fits) for _, _, fits in codec.automaton.values()) == codec.pairs <= 50
