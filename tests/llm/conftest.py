"""Small tables for the training-data operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture()
def saved(spark, scratch):
    """Writes rows as Parquet in several files and reads them again, so that documents have places."""
    def save(rows, schema, name="rows", files=3):
        spark.createDataFrame(rows, schema).repartition(files).write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")
    return save


@pytest.fixture()
def texts_with_copies():
    """Made-up texts: random words with long copied passages, near copies, copies, odd characters and empties."""
    r = random.Random(5)
    words = ["".join(r.choices("abcdeéß", k=r.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(r.choices(words, k=n))
    passages = [prose(60) for _ in range(4)]
    texts = [prose(r.randint(1, 150)) for _ in range(30)]
    texts += [f"{prose(20)}\n{r.choice(passages)} \t {prose(20)}" for _ in range(20)]
    texts += [texts[3]] * 5 + [texts[4].replace(" ", "  ", 1)] * 2
    for _ in range(12):
        edited = texts[30].split(" ")
        edited[r.randrange(len(edited))] = "changed"
        texts.append(" ".join(edited))
    return [*texts, None, "", " ", "x", "ab " * 400, passages[0] * 2, prose(9000), "the same " * 9]
