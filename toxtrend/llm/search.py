"""Ranked lexical search for a table of queries over all documents, by MaxScore with pair bounds.

One pass over the documents keeps, of each, how often it has the queries' terms.  These postings
are dealt into shards of bounded size, each an inverted index in numpy arrays.  A shard knows the
highest impact of every term and, from the intersection of two terms' lists, the highest impact of
both together, which is often well below the sum.  A query adds up its terms from the rarest on;
once the best bound on what the rest can add is below the last place of the ranking, no new
document can enter, and only those still in reach are looked up in the remaining lists.

Queries are taken in blocks with a bounded number of terms, so no table must be small.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Terms of all queries that are answered in one pass over the documents.
BLOCK_TERMS = 200_000

# Postings of a shard; a worker takes about 50 bytes for each.
SHARD_POSTINGS = 1_000_000

# Letters, digits and all bytes of non-ASCII characters stay, A-Z in lower case; the rest separates terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """Maximal runs of ASCII letters, digits and non-ASCII characters, only A-Z lower-cased."""
    return text.translate(TERM_BYTES).split()


class Shard:
    """An inverted index over some documents, in the order of their ids."""

    def __init__(self, documents: pa.Table, weights: np.ndarray, n_documents: int, n_terms: int, places: int):
        documents = documents.take(pc.sort_indices(documents["doc_id"])).combine_chunks()
        self.ids, self.places = documents["doc_id"], places
        length = documents["n"].to_numpy()
        terms, times = (documents[c].combine_chunks().flatten().to_numpy() for c in ("terms", "times"))
        document = np.repeat(np.arange(len(length), dtype=np.int32), pc.list_value_length(documents["terms"]).to_numpy())
        damping = 12 * (75 + 25 * length * n_documents // n_terms)
        order = np.argsort(terms, kind="stable")
        terms, times, self.documents = terms[order], times[order].astype(np.int64), document[order]
        self.impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + damping[self.documents]))
        self.starts = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.starts[term], self.starts[term + 1])
        return self.documents[own], self.impacts[own]

    def highest(self, term: int) -> int:
        return int(self.postings(term)[1].max(initial=0))

    def impact_in(self, term: int, documents: np.ndarray) -> np.ndarray:
        """Impact of a term in each of ``documents``, 0 where it is absent."""
        having, impacts = self.postings(term)
        if not len(having):
            return np.zeros(len(documents), np.int64)
        at = np.minimum(np.searchsorted(having, documents), len(having) - 1)
        return np.where(having[at] == documents, impacts[at], 0)

    def pair(self, a: int, b: int) -> tuple[int, int]:
        """The most that two terms add to one document, and what they add at least to ``places`` documents.

        Both come from the intersection of their lists, computed once for all queries.
        """
        if (known := self.pairs.get((a, b))) is None:
            short, long = sorted((a, b), key=lambda t: self.starts[t + 1] - self.starts[t])
            documents, impacts = self.postings(short)
            other = self.impact_in(long, documents)
            joint = (impacts + other)[other > 0]
            sure = int(np.partition(joint, -self.places)[-self.places]) if len(joint) >= self.places else 0
            known = self.pairs[a, b] = max(int(joint.max(initial=0)), self.highest(a), self.highest(b)), sure
        return known

    def _left(self, query: list[tuple[int, int]]) -> list[int]:
        """Bounds on what the terms from each place of the query on can add to a document.

        A term counts alone or with its neighbour, whichever combination gives the lowest sum.
        """
        left = [0] * (len(query) + 1)
        for i in range(len(query) - 1, -1, -1):
            term, times = query[i]
            left[i] = left[i + 1] + times * self.highest(term)
            if i + 1 < len(query):
                after, times_after = query[i + 1]
                both, more = min(times, times_after), (term, times) if times > times_after else (after, times_after)
                left[i] = min(left[i], left[i + 2] + both * self.pair(term, after)[0] + (more[1] - both) * self.highest(more[0]))
        return left

    def _last_place(self, scores: np.ndarray) -> int:
        return int(np.partition(scores, -self.places)[-self.places]) if len(scores) >= self.places else 0

    def search(self, query: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the highest-scoring documents for (term, times) pairs, rarest first."""
        left = self._left(query)
        needed = max((self.pair(a, b)[1] for (a, _), (b, _) in pairwise(query)), default=0)
        scores, at = np.zeros(len(self.ids), np.int64), 0
        while at < len(query) and left[at] >= max(needed, 1):
            documents, impacts = self.postings(query[at][0])
            scores[documents] += query[at][1] * impacts
            at += 1
            needed = max(needed, self._last_place(scores))
        found = np.flatnonzero(scores + left[at] >= max(needed, 1))
        scores = scores[found]
        for place in range(at, len(query)):
            scores = scores + query[place][1] * self.impact_in(query[place][0], found)
            needed = max(needed, self._last_place(scores))
            near = scores + left[place + 1] >= needed
            found, scores = found[near], scores[near]
        found, scores = found[scores > 0], scores[scores > 0]
        best = np.lexsort((found, -scores))[:self.places]
        return found[best], scores[best]


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with a term: doc_id, ``n`` (all its terms), and ``terms`` and ``times`` of those in ``numbers``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lengths, terms, times = [], [], []
            for text in rows.column(1):
                words = terms_of(text.as_py() or b"")
                counts = Counter(words)
                own = counts.keys() & numbers.keys()
                lengths.append(len(words))
                terms.append([numbers[w] for w in own])
                times.append([counts[w] for w in own])
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        read, f"doc_id {key}, n long, terms array<int>, times array<int>").where("n > 0")


def _answer(docs: DataFrame, queries: list[tuple[object, Counter]], key: str, folder: str, places: int) -> DataFrame:
    """The ``places`` best documents of each shard for every (item_id, terms) in ``queries``."""
    numbers = {term: i for i, term in enumerate(sorted({t for _, terms in queries for t in terms}))}
    _postings(docs, numbers).write.parquet(folder)
    index = docs.sparkSession.read.parquet(folder)
    total = index.agg(F.count("*").alias("documents"), F.sum("n").alias("terms"), F.sum(F.size("terms")).alias("postings")).first()
    having = index.select(F.explode("terms").alias("term")).groupBy("term").count()
    weights = np.zeros(len(numbers), np.int64)
    for term, weight in having.select("term", F.floor(1000 * F.ln((2.0 * total["documents"] + 2) / (2 * F.col("count") + 1)))).collect():
        weights[term] = weight
    asked = [(item, sorted(((numbers[t], n) for t, n in terms.items()), key=lambda x: (-weights[x[0]], x[0]))) for item, terms in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def answers():
            shard = Shard(pa.Table.from_batches(held), weights, total["documents"], total["terms"], places)
            for number, (_, query) in enumerate(asked):
                found, scores = shard.search(query)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), number, np.int32)), shard.ids.take(pa.array(found)).combine_chunks(),
                                                  pa.array(scores)], ["query", "doc_id", "score"])
        for rows in batches:
            held.append(rows)
            size += pc.sum(pc.list_value_length(rows.column("terms"))).as_py() or 0
            if size >= SHARD_POSTINGS:
                yield from answers()
                held, size = [], 0
        if held:
            yield from answers()

    ids = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(asked)], f"query int, item_id {key}")
    shards = max(1, (total["postings"] or 0) // SHARD_POSTINGS + 1)
    found = index.coalesce(shards).mapInArrow(search, f"query int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= places)
            .join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))


def ranked_search(docs: DataFrame, items: DataFrame, folder: str, places: int = 20) -> DataFrame:
    """item_id, rank (from 1), doc_id, score: the ``places`` highest-scoring documents of each item.

    A term's impact grows with its rarity and its occurrences in the document, and falls with the
    document's length; a score is the sum over the item's terms, repeats included.  Only scores
    above 0 count; equal scores go by the smaller doc_id, NULL last.  NULL texts have no terms: such
    documents are no documents here, and such items find none.  Repeated rows are documents, or
    items, of their own.  ``folder`` (shared) gets the postings.  Other columns aren't read.
    """
    key = items.schema["item_id"].dataType.simpleString()
    parts, queries, size = [], [], 0
    for item, text in items.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        terms = Counter(terms_of(bytes(text or b"")))
        if terms:
            queries.append((item, terms))
            size += len(terms)
        if size >= BLOCK_TERMS:
            parts.append(_answer(docs, queries, key, f"{folder}/postings-{len(parts)}", places))
            queries, size = [], 0
    if queries or not parts:
        parts.append(_answer(docs, queries, key, f"{folder}/postings-{len(parts)}", places))
    answer = parts[0]
    for part in parts[1:]:
        answer = answer.unionByName(part)
    return answer
