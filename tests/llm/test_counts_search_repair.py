"""Token counts, ranked search and conversation repair on small rows, against plain versions of them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest
import sentencepiece
from pyspark.sql import functions as F

from toxtrend.llm import jobs, repair, search
from toxtrend.llm.repair import repair_conversations
from toxtrend.llm.search import ranked_search
from toxtrend.llm.token_counts import characters_within, count_tokens, token_total, tokens_of_first


def test_counts_of_all_prefixes_equal_the_library(spark, texts_with_copies):
    library = sentencepiece.SentencePieceProcessor(model_proto=jobs.piece_model())
    size = lambda text: len(library.encode(text))
    odd = ["Tabs\tand\nlines  and   spaces ", "日本語 🙂🙂x ▁ <s> </s>", " lead", "a" * 300, "é🙂", "\x00\x07"]
    short = odd + [t[:200] for t in texts_with_copies if t]
    rows = [(i, t, 1) for i, t in enumerate([*short, *texts_with_copies])]
    counted = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_bytes int"), jobs.piece_model())
    found = {r["doc_id"]: r for r in counted.withColumns({
        "all": token_total(F.col("counts")), "of_9": tokens_of_first(F.col("counts"), 9), "in_20": characters_within(F.col("counts"), 20)}).collect()}
    for i, text, _ in rows:
        text = text or ""
        assert found[i]["n_bytes"] == len(text.encode()) and found[i]["all"] == size(text)
        assert found[i]["of_9"] == (size(text[:9]) if len(text) >= 9 else None)
    for i, text in enumerate(short):
        counts = [size(text[:n]) for n in range(len(text) + 1)]
        assert found[i]["counts"] == counts
        assert found[i]["in_20"] == max(n for n, c in enumerate(counts) if c <= 20)
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), jobs.piece_model()).count() == 0


def plain_ranking(docs, items, places):
    """Scores every document for every item."""
    split = lambda text: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(i, Counter(split(t))) for i, t in docs if split(t)]
    n, total, having = len(held), sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    for item, text in items:
        scored = []
        for doc, counts in held:
            m = 75 + 25 * counts.total() * n // total
            scored.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                                for t in split(text) if counts[t]), doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scored if s[0] < 0)[:places], 1))


@pytest.mark.parametrize("shard, block", [(search.SHARD_POSTINGS, search.BLOCK_TERMS), (200, 15)])
def test_ranking_equals_scoring_everything(spark, scratch, monkeypatch, texts_with_copies, shard, block):
    monkeypatch.setattr(search, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    r = random.Random(8)
    common = [f"w{i}" for i in range(60)]
    prose = lambda n: " ".join(r.choices(common, [1 / (i + 1) for i in range(60)], k=n))
    docs = [(i, t) for i, t in enumerate(texts_with_copies + [prose(r.randint(1, 80)) for _ in range(600)] + ["É-é_x", "w59," * 40])]
    items = [(i, prose(r.randint(1, 25))) for i in range(40)] + [(90, None), (91, "unheard"), (92, "W1 w1 w1 w2"), (93, texts_with_copies[30]), (94, "é É")]
    tables = [spark.createDataFrame([(*row, 0) for row in rows], f"{key} long, text string, score int") for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    found = sorted(map(tuple, ranked_search(*tables, f"{scratch}/a", 7).collect()))
    assert found == sorted(plain_ranking(docs, items, 7)) and len(found) > 200
    assert ranked_search(tables[0].limit(0), tables[1], f"{scratch}/b").count() == 0
    assert ranked_search(tables[0], tables[1].limit(0), f"{scratch}/c").count() == 0


def plain_repair(turns):
    """Cost and letters by trying all edits, with up to two turns inserted at a place; ``turns`` has (role, fault)."""
    @cache
    def best(at, last, inserted):
        options = [(0, "")] if at == len(turns) and last in ("", "a") else []
        following = "a" if last == "u" else "u"

        def take(cost, letter, *then):
            rest = best(*then)
            options.append((cost + rest[0], letter + rest[1]))
        if inserted < 2:
            take(3, "I", at, following, inserted + 1)
        if at < len(turns):
            role, fault = turns[at]
            take(4, "D", at + 1, last, 0)
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                take(3 + more, "R", at + 1, following, 0)
                if role == following or (role == "s" and last == ""):
                    take(more, "K", at + 1, role, 0)
        return min(options, default=(10**9, ""))
    return best(0, "", 0)


@pytest.mark.parametrize("block", [repair.BLOCK_TURNS, 2])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK_TURNS", block)
    # Made-up turns, many of them at fault.
    r = random.Random(9)
    rows = [(c, t, r.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), r.choice(["Yes.", "No", "Go on!", f"Turn {t}.", f"{t}?", " \n", None, ""]))
            for c in range(250) for t in range(r.randint(1, 12))]
    rows += [(500, t, "user" if t % 4 < 2 else "assistant", f"Turn {t}.") for t in range(90)]
    rows += [(600, None, "user", "Hi."), (None, 1, "system", "Be kind."), (None, 1, "system", "Be kind.")]
    own = defaultdict(list)
    for row in sorted(rows, key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or "")):
        own[row[0]].append((row[2] or "", row[3] or ""))
    found = defaultdict(list)
    edits = repair_conversations(spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn int, role string, text string, place int"))
    for x in edits.orderBy("conv_id", "place").collect():
        found[x["conv_id"]].append(x)
    assert found.keys() == own.keys()
    for c, turns in own.items():
        faults = [None if not t.strip() else "duplicate" if (role, t) in turns[:i] else "truncated" if t.strip()[-1] not in ".!?" else None
                  for i, (role, t) in enumerate(turns)]
        faults = ["blank" if not t.strip() else f for f, (_, t) in zip(faults, turns)]
        assert (sum(x["cost"] for x in found[c]), "".join(x["edit"] for x in found[c])) == plain_repair(tuple(zip((t[0][:1] for t in turns), faults)))
        assert [x["fault"] for x in found[c] if x["edit"] != "I"] == faults
        stays = [x for x in found[c] if x["edit"] != "D"]
        assert re.fullmatch("(s?(ua)+)?", "".join(x["role"][0] for x in stays))
        assert [x["text"] for x in stays if x["edit"] != "I"] == [t for (_, t), x in zip(turns, [x for x in found[c] if x["edit"] != "I"]) if x["edit"] != "D"]
    assert repair_conversations(edits.select("conv_id", "turn", "role", "text").limit(0)).count() == 0
