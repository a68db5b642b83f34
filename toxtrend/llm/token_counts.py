"""Exact token counts at every prefix of a text.

The encoding of a prefix ends with one token, and what lies before that token is encoded as if it
stood alone.  So the count at a prefix is the count at a shorter prefix plus one, and one pass fills a
table of counts for all of them.  The table then tells what a cut anywhere costs, and where
to cut for a budget, without encoding anything again.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxtrend.llm.pieces import SPACE, PieceCodec

# Words remembered with their counts, and the longest such word.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 500_000, 40

# Characters of text counted before a batch is handed on.
BATCH_CHARS = 2_000_000


class PrefixCounts(dict):
    """By word: token counts of its first 1, 2, ... characters, as 32-bit numbers in bytes.

    Words are those of the codec, across whose borders no token reaches.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.codec = PieceCodec(model)

    def _counts(self, text: str) -> list[int]:
        """Counts at all prefixes of a text made of known characters."""
        last, counts = [None] * len(text) + [-1], [0] * (len(text) + 1)  # by last position; at -1 the empty prefix
        for end, (token, length, fits) in self.codec.automaton.iter(text):
            if last[end] is None and (before := last[end - length]) is not None:
                if (fit := fits.get(before)) is None:
                    fit = fits[before] = self.codec._fits(before, token)
                if fit:
                    last[end], counts[end] = token, counts[end - length] + 1
        return counts[:-1]

    def _mixed_counts(self, word: str) -> list[int]:
        """The same for any characters; one unknown to the model takes a token for each of its bytes."""
        counts = [0]
        for known, run in groupby(word, self.codec.known.__contains__):
            before, run = counts[-1], "".join(run)
            counts += (before + c for c in (self._counts(run) if known else accumulate(len(c.encode()) for c in run)))
        return counts[1:]

    def __missing__(self, word: str) -> bytes:
        counts = array("i", self._counts(word) if self.codec.known.issuperset(word) else self._mixed_counts(word)).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = counts
        return counts

    def table(self, text: str) -> np.ndarray:
        """Token counts of the first 0, 1, 2, ... characters of ``text``."""
        words = self.codec.words.findall(SPACE + text.replace(" ", SPACE))
        within = np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        totals = within[lengths.cumsum() - 1]
        counts = within + np.repeat(totals.cumsum(dtype=np.int32) - totals, lengths)
        counts[0] = 0  # the space put before a text costs nothing while the text is empty
        return counts


@lru_cache(1)
def prefix_counts(model: bytes) -> PrefixCounts:
    """One table for all tasks of a worker, so that each finds what earlier ones have learned."""
    return PrefixCounts(model)


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` reduced to doc_id, ``n_bytes`` (in UTF-8) and ``counts`` (array of int).

    ``counts[i]`` is the number of tokens that the SentencePiece ``model`` gives for the first i
    characters, so the last entry is the count of the whole text; begin and end ids aren't counted.
    NULL and empty texts have the one entry 0.  Repeated rows are counted each; other columns
    aren't read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = prefix_counts(model)
        for rows in batches:
            texts, start, tables, chars = rows.column(1), 0, [], 0
            for place, text in enumerate(texts, 1):
                tables.append(known.table(text.as_py() or ""))
                chars += len(tables[-1])
                if chars >= BATCH_CHARS or place == len(texts):
                    ends = np.cumsum([0, *map(len, tables)], dtype=np.int32)
                    sizes = pc.fill_null(pc.binary_length(texts.slice(start, len(tables))), 0).cast(pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).slice(start, len(tables)), sizes, pa.ListArray.from_arrays(ends, np.concatenate(tables))],
                        ["doc_id", "n_bytes", "counts"])
                    start, tables, chars = place, [], 0

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {key}, n_bytes long, counts array<int>")


def token_total(counts: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(counts, -1)


def tokens_of_first(counts: Column, characters: Column | int) -> Column:
    """Tokens of the first ``characters`` characters; NULL beyond the text's end."""
    return F.get(counts, F.lit(characters) if isinstance(characters, int) else characters)


def characters_within(counts: Column, budget: int) -> Column:
    """The most characters of the text's start that take at most ``budget`` tokens."""
    return F.when(F.array_max(counts) <= budget, F.size(counts) - 1).otherwise(
        F.array_max(F.transform(counts, lambda c, i: F.when(c <= budget, i))))
