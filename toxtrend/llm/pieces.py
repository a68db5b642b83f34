"""SentencePiece BPE encoding by a prefix table, and decoding.

In a BPE encoding every prefix that ends at a token border is itself encoded by the tokens up to
there, so each prefix of a text has one possible last token.  An Aho-Corasick automaton over the
pieces reports the pieces that end at each position; the one that is compatible with the last
token of the prefix before it is stored.  The ids are then read off the table from the end.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"  # stands for the space inside pieces

# Words remembered with their ids before the older half is given up, and the longest such word.
# Every Python process of an executor keeps its own, also while it does other work.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 50_000, 40

# Pairs of tokens remembered before they are learned anew.
REMEMBERED_PAIRS = 500_000

# Characters of text encoded before a batch is handed on.
BATCH_CHARS = 1_000_000


class PieceCodec:
    """Encodes and decodes with a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        kept = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.library = library
        self.pieces = {i: library.id_to_piece(i) for i in kept}
        if library.normalize("a  b") != f"{SPACE}a{SPACE}{SPACE}b" or any(SPACE in p.lstrip(SPACE) for p in self.pieces.values()):
            raise ValueError("the model must keep spaces, and have them only at the start of pieces")
        self.scores = {p: library.get_score(i) for i, p in self.pieces.items()}
        self.known = set("".join(self.pieces.values()))
        self.byte_id = {int(library.id_to_piece(i)[3:5], 16): i for i in ids if library.is_byte(i)}
        self.bytes = {i: p.replace(SPACE, " ").encode() for i, p in self.pieces.items()}
        self.bytes.update({i: bytes([b]) for b, i in self.byte_id.items()})
        self.automaton = ahocorasick.Automaton()
        for i, p in self.pieces.items():
            self.automaton.add_word(p, (i, len(p), {}))  # the dict remembers which tokens fit before it
        self.automaton.make_automaton()
        self.pairs = 0  # in all these dicts
        # No piece spans a border before a space, or next to a line break if no piece holds one.
        stop = "".join(c for c in "\n\r\t" if c not in self.known)
        self.words = re.compile(f"{SPACE}+[^{SPACE}{stop}]*|[^{SPACE}{stop}]+" + (f"|[{stop}]" if stop else ""))
        self.remembered: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.older: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """BPE by its definition: join the best-scored neighbours, leftmost first, while any join."""
        parts, score = list(text), self.scores.get
        while len(parts) > 1:
            best = max(((s, -i) for i in range(len(parts) - 1) if (s := score(parts[i] + parts[i + 1])) is not None), default=None)
            if best is None:
                break
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits(self, before: int, after: int) -> bool:
        """Whether two tokens stay apart when their joined text is encoded (before is -1 at the start)."""
        pair = [self.pieces[i] for i in (before, after) if i >= 0]
        return self._merged("".join(pair)) == pair

    def _learned(self, fits: dict[int, bool], before: int, token: int) -> bool:
        if self.pairs >= REMEMBERED_PAIRS:
            for _, _, known in self.automaton.values():
                known.clear()
            self.pairs = 0
        self.pairs += 1
        fit = fits[before] = self._fits(before, token)
        return fit

    def _table(self, text: str) -> list[int]:
        """Ids of a text made of known characters."""
        last = [None] * len(text) + [-1]  # by the last position of a prefix; at -1 that of the empty one
        for end, (token, length, fits) in self.automaton.iter(text):
            if last[end] is None and (before := last[end - length]) is not None:
                if (fit := fits.get(before)) is None:
                    fit = self._learned(fits, before, token)
                if fit:
                    last[end] = token
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(token := last[at])
            at -= len(self.pieces[token])
        return ids[::-1]

    def _word(self, word: str) -> bytes:
        if (ids := self.older.get(word)) is not None:
            pass
        elif self.known.issuperset(word):
            ids = array("i", self._table(word)).tobytes()
        else:
            ids = array("i", chain.from_iterable(
                self._table("".join(run)) if known else [self.byte_id[b] for b in "".join(run).encode()]
                for known, run in groupby(word, self.known.__contains__))).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.remembered) >= REMEMBERED_WORDS:
                self.older, self.remembered = self.remembered, {}
            self.remembered[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        words = self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join([self.remembered.get(word) or self._word(word) for word in words]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        ids = ids.tolist()
        try:
            text = b"".join(map(self.bytes.__getitem__, ids)).decode()
        except (KeyError, UnicodeDecodeError):  # control ids, or bytes that are no text
            return self.library.decode(ids)
        return text[1:] if text[:1] == " " else text


@lru_cache(1)
def piece_codec(model: bytes) -> PieceCodec:
    """One codec for all tasks of a worker, so that each finds what earlier ones have learned."""
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` reduced to doc_id, ``ids`` (array of int) and ``decoded`` (the text of these ids).

    Whole texts are encoded, without begin or end ids.  NULL and empty texts have no ids and
    decode to the empty text.  Repeated rows are encoded each; other columns aren't read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)

        def batch(keys, ids, texts):
            return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(ids, pa.list_(pa.int32())), pa.array(texts, pa.string())],
                                              ["doc_id", "ids", "decoded"])
        for rows in batches:
            kind, keys, ids, texts, chars = rows.column(0).type, [], [], [], 0
            for key, text in zip(rows.column(0), rows.column(1)):
                found = codec.encode(text.as_py() or "")
                keys.append(key.as_py())
                texts.append(codec.decode(found))
                ids.append(found)
                chars += len(texts[-1])
                if chars >= BATCH_CHARS:
                    yield batch(keys, ids, texts)
                    keys, ids, texts, chars = [], [], [], 0
            if keys:
                yield batch(keys, ids, texts)
            pa.default_memory_pool().release_unused()  # the process stays after its task, and would keep it

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, ids array<int>, decoded string")
