"""The other training-data operators on small rows, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from toxtrend.llm import jobs, mixing, neighbours
from toxtrend.llm.chat import about_tokens, conversation_digests, format_conversations
from toxtrend.llm.exact import exact_duplicates
from toxtrend.llm.mixing import mix_sources
from toxtrend.llm.neighbours import nearest, neighbour_graph
from toxtrend.llm.pieces import encode_pieces
from toxtrend.llm.placement import _order, lookup_table, place_on_shards, write_shards
from toxtrend.llm.simhash import near_duplicates
from toxtrend.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id long, text string, digest string"


def test_exact_copies_keep_the_smallest_id(spark, saved, scratch, texts_with_copies):
    docs = saved([(i, t, "other") for i, t in enumerate(texts_with_copies)], DOCS)
    groups = defaultdict(list)
    for i, t in enumerate(texts_with_copies):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = {i: (g[0], len(g), i == g[0], hashlib.sha256(t.encode()).digest()) for t, g in groups.items() for i in g}
    found = exact_duplicates(docs, f"{scratch}/a").collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], bytes(r["digest"])) for r in found} == expected
    # Digests that clash are told apart by the texts themselves.
    clash = exact_duplicates(docs, f"{scratch}/b", digest=lambda text: F.unhex(F.hex(F.length(text) % 3))).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in clash} == {i: e[:3] for i, e in expected.items()}


def test_exact_copies_leave_no_state_store_open(spark, saved, scratch):
    """An open store keeps a folder of its own among Spark's temporary files, and memory with it."""
    local = Path(os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir()))
    stores = lambda: {path for depth in ("*", "*/*", "*/*/*") for path in local.glob(f"spark-{depth}/StateStoreId*")}
    before = stores()
    assert exact_duplicates(saved([(i, f"text {i % 5}", None) for i in range(20)], DOCS), f"{scratch}/out").where("kept").count() == 5
    assert stores() <= before


def test_near_copies_link_by_differing_bits(spark, saved, scratch, texts_with_copies):
    def bits(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)] if n else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    marks = [bits(t) for t in texts_with_copies]
    root = list(range(len(marks)))
    for _ in marks:
        root = [min(root[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 3) for a in marks]
    found = near_duplicates(saved([(i, t, None) for i, t in enumerate(texts_with_copies)], DOCS), f"{scratch}/out").collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {
        i: (f"{m:016x}", root[i]) for i, m in enumerate(marks)}


def test_pieces_equal_the_library(spark, saved, texts_with_copies):
    library = sentencepiece.SentencePieceProcessor(model_proto=jobs.piece_model())
    texts = [*texts_with_copies, "Tabs\tand\nlines  and   spaces ", "日本語 🙂 ▁ <s> </s>", "a" * 3000]
    for r in encode_pieces(saved([(i, t, None) for i, t in enumerate(texts)], DOCS), jobs.piece_model()).collect():
        ids = library.encode(texts[r["doc_id"]] or "")
        assert r["ids"] == ids and r["decoded"] == library.decode(ids)


def test_conversations_read_back_whole(spark):
    # Made-up turns, some of which hold control strings.
    r = random.Random(1)
    say = lambda: " ".join(r.choices(["</s>", "[INST]", "<|user|>", "<\\|x|>", "hello", "you", "\n", "a|>\nb"], k=r.randint(0, 60)))
    turns = [(c, t, "system" if not t and c % 2 else ("user", "assistant")[t % 2], say()) for c in range(12) for t in range(r.randint(1, 40))]
    turns += [(99, 0, None, None), (None, 0, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {x["conv_id"]: x for x in conversation_digests(table, budget=200, history=40).collect()}
    for c in {t[0] for t in turns}:
        own = [(x[2] or "", x[3] or "") for x in turns if x[0] == c]
        loss = "".join(text for role, text in own if role == "assistant")
        assert found[c]["n_turns"] == len(own) and found[c]["loss_chars"] == len(loss)
        assert found[c]["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert found[c]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert max(x["n_windows"] for x in found.values()) > 3
    assert format_conversations(table.limit(0)).count() == 0


def test_windows_keep_budget_system_turn_and_history(spark):
    # Made-up turns; the number of letters stands for their tokens.
    r, budget, history = random.Random(8), 100, 25
    turns = [(c, t, "system" if not t and c % 2 else ("user", "assistant")[t % 2], chr(97 + t % 26) * r.randint(1, 30)) for c in range(8) for t in range(60)]
    turns.append((3, 60, "assistant", "long" * 50))
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    windows = format_conversations(table, budget, history, tokens=F.length).orderBy("conv_id", "window").collect()
    for c in range(8):
        own, done = [(x[2], x[3]) for x in turns if x[0] == c], 0
        for w in (x for x in windows if x["conv_id"] == c):
            said = [tuple(part[2:].split("|>\n", 1)) for part in w["text"].split("</s>\n")[:-1]]
            old, new = said[:w["repeated"]], said[w["repeated"]:]
            assert new == own[done:done + len(new)] and len(new) > 0
            if w["window"]:
                system = own[:c % 2]  # comes again in every window
                assert old[:len(system)] == system
                again = old[len(system):]
                assert again == own[done - len(again):done] and sum(len(text) for _, text in again) <= history
            assert sum(len(text) for _, text in said) <= budget or len(new) == 1
            targets = [w["text"][m["start"] - 1:m["start"] - 1 + m["length"]] for m in w["loss"]]
            assert targets == [text for role, text in new if role == "assistant"]
            done += len(new)
        assert done == len(own)


def test_token_estimate_holds_for_text_without_spaces(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=jobs.piece_model())
    r = random.Random(9)
    texts = ["The quick brown fox jumps over the lazy dog, twice. " * 20, "今日は天気がいいから散歩しましょう。" * 20, "".join(r.choices("0123456789", k=500)),
             "".join(r.choices("ABCDEFGHabcdefghijkl0123456789+/", k=900)), "antidisestablishmentarianism" * 20]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", about_tokens(F.col("text")).alias("n"))
    for x in rows.collect():
        assert 0.4 * len(library.encode(texts[x["id"]])) < x["n"] < 3 * len(library.encode(texts[x["id"]])), x


def test_shards_hold_whole_rows_where_a_plain_table_puts_them(spark, scratch):
    names, size = ["1", "2", "x y"], 101
    wishes = [[(start + n * step) % size for n in range(size)] for start, step in (_order(name, size) for name in names)]
    plain, turn = {}, 0
    while len(plain) < size:
        plain[next(slot for slot in wishes[turn % 3] if slot not in plain)] = names[turn % 3]
        turn += 1
    assert [names[i] for i in lookup_table(names, size)] == [plain[slot] for slot in range(size)]
    rows = [(i % 90, "word " * (i % 7), i) for i in range(200)] + [(None, None, 1), (None, "", 1), (5, "long " * 50_000, 1), (5, "again", 1), (5, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot long")
    found = write_shards(place_on_shards(docs, F.col("doc_id"), names, size), f"{scratch}/shards").collect()
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in found))) == sorted(str(r[:2]) for r in rows)
    assert all(r["shard"] == plain[r["slot"]] for r in found) and len({(r["doc_id"], r["shard"]) for r in found}) == 91
    assert write_shards(place_on_shards(docs.limit(0), F.col("doc_id"), names, size), f"{scratch}/none").count() == 0


def test_shards_get_even_shares_and_few_keys_move(spark):
    names = [f"s{i}" for i in range(10)]
    table, fewer = lookup_table(names, 10007), lookup_table(names[:-1], 10007)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer)) < 0.25 * len(table)
    rows = spark.range(1000).withColumn("shard", F.lit("old")).unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS id, 'old' AS shard"))
    placed = place_on_shards(rows, F.col("id"), names, 10007).collect()
    assert len(placed) == 1001 and all(r["shard"] == names[table[r["slot"]]] for r in placed)


def test_mix_meets_targets(spark, scratch):
    r = random.Random(2)
    rows = [(i, r.choice(["a", "b", "b", "b", "c", None]), r.randint(0, 300)) for i in range(4000)] + [(None, "empty", 0)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), f"{scratch}/mix").collect()
    taken, target = defaultdict(int), {}
    for x in found:
        taken[x["source"]] += x["size"] * x["copies"]
        target[x["source"]] = x["target"]
        assert 0 <= x["copies"] <= 3
    assert len(found) == len(rows) and all(abs(taken[s] - t) <= 0.01 * t + 300 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(x[2] for x in rows))


def test_tilts_solve_the_balance_of_each_source(spark, scratch):
    r = random.Random(7)
    sizes = {"few": [r.randint(1, 90) for _ in range(30)], "many": [int(r.lognormvariate(4, 1.5)) + 1 for _ in range(3000)], None: [5, 5, 800], "b": [40] * 500}
    rows = [(i, s, n) for s in sizes for i, n in enumerate(sizes[s])] + [(1, "none", 0), (2, "many", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sums = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    targets = mixing.source_targets(sums)
    found = {x["source"]: x["tilt"] for x in mixing.source_tilts(docs, targets, f"{scratch}/tilts").collect()}
    assert set(found) == set(sizes)
    for x in targets.where("source_size > 0").collect():
        size = np.array(sizes[x["source"]])
        mean = x["source_size"] / x["source_rows"]
        words = lambda tilt: (size * np.minimum(3, np.exp(np.minimum(50, tilt * size / (size + mean))))).sum()
        low, high = -1e4, 1e4
        for _ in range(200):
            low, high = ((low + high) / 2, high) if words((low + high) / 2) < x["target"] * (1 - 1e-12) else (low, (low + high) / 2)
        assert words(found[x["source"]]) == pytest.approx(x["target"], rel=2e-5)
        assert x["target"] == pytest.approx(3 * x["source_size"]) or found[x["source"]] == pytest.approx(high, rel=1e-3, abs=1e-3)


def test_mix_keeps_odd_rows_and_their_columns(spark, scratch):
    rows = [(1, "a", 10, "x"), (1, "a", 10, "x"), (None, None, 0, None), (None, None, 7, "y"), (3, "b", 0, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, tilt string").withColumns(
        {"mix_rate": F.lit("old"), "target": F.lit("old"), "lang": F.lit("en")})
    found = mix_sources(docs, f"{scratch}/odd").collect()
    assert sorted(map(str, (x[:4] for x in found))) == sorted(map(str, ((r[0], r[1], r[2], r[3]) for r in rows)))
    assert all(x["lang"] == "en" and x["target"] != "old" and 0 <= x["copies"] <= 3 for x in found)
    again = mix_sources(docs, f"{scratch}/again").collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mix_sources(docs.limit(0), f"{scratch}/none").count() == 0


@pytest.mark.parametrize("block_rows", [10_000, 100])
def test_mix_makes_up_for_long_documents(spark, scratch, monkeypatch, block_rows):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block_rows)
    r = random.Random(4)
    rows = [(i, "abcdef"[i % 6], r.randint(1, 300)) for i in range(3000)]
    rows += [(3000 + i, "abcdef"[i % 6], size) for i, size in enumerate([60_000] * 6 + [25_000] * 12)]
    taken, target = defaultdict(int), {}
    for x in mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), f"{scratch}/mix").collect():
        taken[x["source"]] += x["size"] * x["copies"]
        target[x["source"]] = x["target"]
        assert 0 <= x["copies"] <= 3
    assert len(target) == 6 and all(abs(taken[s] - t) <= 0.005 * t for s, t in target.items())


def test_nearest_vectors_are_found(spark, scratch):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 1.5, (1500, 1))
    vectors[100:160] = vectors[100]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] + [1.0] * 15), (2004, [1.0]), (None, [1.0] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for x in nearest(rows, F.col("vec_id") % 20 == 0, f"{scratch}/out").orderBy("query_id", "rank").collect():
        found[x["query_id"]].append(x["vec_id"])
    assert sorted(found) == list(range(0, 1500, 20)) and all(len(f) == 20 for f in found.values())
    hits = sum(len(set(f) & {i for i in np.lexsort((np.arange(1500), -(vectors @ vectors[q]))) if i != q and i in set(
        np.argsort(-(vectors @ vectors[q]), kind="stable")[:21])}) for q, f in found.items() if not 100 <= q < 160)
    assert hits >= 0.9 * 20 * sum(not 100 <= q < 160 for q in found)
    assert found[100] == list(range(101, 121))
    assert nearest(rows.limit(0), F.col("vec_id") == 0, f"{scratch}/none").count() == 0


def test_buckets_hold_all_vectors_that_lists_name(spark, monkeypatch, scratch):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 50)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 8))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<double>")
    # Lists may come out in another order each time they are computed.
    collect_list, mixed = F.collect_list, F.udf(lambda x: random.sample(x, len(x)), "array<long>").asNondeterministic()
    monkeypatch.setattr(neighbours.F, "collect_list", lambda column: mixed(collect_list(column)))
    edges = neighbour_graph(rows, f"{scratch}/graph", 900).collect()
    assert len(edges) == 900 * neighbours.DEGREE
    with pytest.raises(LookupError):
        neighbours._places(np.array([1, 3]), np.array([2]))


def test_one_very_long_vector_spoils_nothing(spark, scratch):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 12))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1] *= 1000
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    first = {x["query_id"]: x["vec_id"] for x in nearest(rows, F.col("vec_id") % 20 == 0, f"{scratch}/out").where("rank = 1").collect()}
    assert all(first[q] == 1 for q in first if vectors[q] @ vectors[1] > 1)
    graph = defaultdict(set)
    for x in neighbour_graph(spark.read.parquet(f"{scratch}/out/vectors"), f"{scratch}/graph", 3000).collect():
        graph[x["node"]].add(x["other"])
    score = vectors @ vectors.T - (vectors ** 2).sum(axis=1) / 2  # the nearest by distance
    hits = [len(graph[i] & set([j for j in np.argsort(-score[i])[:21].tolist() if j != i])) / 20 for i in range(2, 3000, 10)]
    assert np.mean(hits) > 0.9


def test_toxicity_ranks_held_out_documents(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.1")  # enough labels to learn from
    docs, labels = jobs.documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet").dropDuplicates(["doc_id"])
    scored = jobs.toxicity(spark, tables).join(labels, "doc_id").where("held_out AND toxic IS NOT NULL").collect()
    good, bad = ([x["score"] for x in scored if x["toxic"] == t] for t in (0, 1))
    assert np.mean([(b > g) + 0.5 * (b == g) for b in bad for g in good]) > 0.9
    untaught = fit_toxicity(docs, labels.limit(0), f"{scratch}/none")
    assert {x["score"] for x in score_toxicity(docs, untaught).collect()} == {0.0}
