"""Approximate nearest neighbours by inner product, on a graph built by NN-descent.

The graph starts with random neighbours.  In each round, the neighbours of every vector, in both
directions, are joined with their vectors and compared with each other, since neighbours of
neighbours are likely neighbours; each vector keeps the best it has seen.  A query then walks the
graph greedily: it looks at the neighbours of the best vectors found so far, until hardly any is left to follow.

Vectors are dealt into buckets of bounded size, so that numpy compares many at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Neighbours kept of each vector (and as many that point to it), and the rounds of building at most.
DEGREE, BUILD_ROUNDS = 20, 10

# Building ends when a round replaces less than this share of all edges.
LEAST_NEW = 0.05

# Vectors that a query keeps in mind, and how many of them it follows at once.
BEAM, STEP = 600, 200

BUCKET_ROWS = 4096


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(rows: DataFrame, copies: int) -> DataFrame:
    """``vector`` once each, with ``node`` (its smallest id) and ``ids`` (its ``copies`` smallest ids)."""
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (rows.withColumn("place", place).where(F.col("place") <= copies)
            .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("node", F.col("ids")[0]))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _best(owner: np.ndarray, other: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Positions of each owner's ``most`` best others, each once, best first, ties to the smaller."""
    order = np.lexsort((-score, other, owner))
    order = order[np.concatenate([[True], (np.diff(owner[order]) != 0) | (np.diff(other[order]) != 0)])[:len(order)]]
    order = order[np.lexsort((other[order], -score[order], owner[order]))]
    return order[np.arange(len(order)) - np.searchsorted(owner[order], owner[order]) < most]


def _places(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` is in the sorted ``ids``; all must be there."""
    at = np.searchsorted(ids, wanted)
    if len(at) and (at.max() >= len(ids) or (ids[at] != wanted).any()):
        raise LookupError("a vector is missing from its bucket")
    return at


def _compare_neighbours(lists: pa.Table, vectors: pa.Table) -> pa.Table:
    """Compare the members of each list with each other; give those better than what a member has."""
    schema = pa.schema([("node", pa.int64()), ("other", pa.int64()), ("score", pa.float64())])
    if not lists.num_rows or not vectors.num_rows:
        return schema.empty_table()
    ids = vectors["node"].to_numpy()
    order = np.argsort(ids)
    ids, values, least = ids[order], _matrix(vectors["vector"])[order], vectors["least"].to_numpy()[order]
    found = []
    for members in lists["members"].to_pylist():
        at = _places(ids, np.asarray(members))
        score = values[at] @ values[at].T
        np.fill_diagonal(score, -np.inf)
        a, b = np.nonzero(score > least[at][:, None])
        found.append((at[a], at[b], score[a, b]))
    a, b, score = (np.concatenate(x) for x in zip(*found))
    keep = _best(a, b, score, DEGREE)
    return pa.table([ids[a[keep]], ids[b[keep]], score[keep]], schema)


def _keep_best(edges: pa.Table) -> pa.Table:
    """Each node's best edges; one that was known before and is found again doesn't count as new."""
    node, other, score, new = (edges[c].to_numpy(zero_copy_only=False) for c in ("node", "other", "score", "new"))
    order = np.lexsort((new, other, node))
    node, other, score, new = (x[order] for x in (node, other, score, new))
    once = np.flatnonzero(np.concatenate([[True], (np.diff(node) != 0) | (np.diff(other) != 0)])[:len(node)])
    keep = once[_best(node[once], other[once], score[once], DEGREE)]
    return pa.table([node[keep], other[keep], score[keep], new[keep]], ["node", "other", "score", "new"])


def _bucket(node: str | Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(buckets)).cast("int").alias("bucket")


def both_ways(edges: DataFrame) -> DataFrame:
    """``node`` and ``members``: its neighbours and up to ``DEGREE`` nodes that have it as theirs.

    A node may be the neighbour of very many; they share ``DEGREE`` slots, one each stays.
    """
    slot = F.pmod(F.xxhash64("node", "other"), F.lit(DEGREE))
    back = edges.groupBy(F.col("other").alias("to"), slot.alias("slot")).agg(F.min("node").alias("from"))
    both = edges.select("node", "other").unionByName(back.select(F.col("to").alias("node"), F.col("from").alias("other")))
    return both.groupBy("node").agg(F.collect_set("other").alias("members"))


def neighbour_graph(vectors: DataFrame, folder: str, count: int) -> DataFrame:
    """Edges (node, other, score) to the approximate nearest neighbours of ``vectors`` (node, vector)."""
    spark, buckets = vectors.sparkSession, count // BUCKET_ROWS + 1
    edge = "node long, other long, score double"
    # Random neighbours: the nodes are put in several random orders, and next ones in blocks linked.
    blocks = count // 64 + 1
    orders = vectors.select("node", F.explode(F.sequence(F.lit(1), F.lit(3))).alias("order"))
    block = F.pmod(F.xxhash64("order", "node"), F.lit(blocks))
    lists = orders.groupBy("order", block.alias("block")).agg(F.min("node").alias("node"), F.collect_list("node").alias("members"))
    least = vectors.select("node", F.lit(float("-inf")).alias("least"))
    edges = spark.createDataFrame([], edge)
    for number in range(BUILD_ROUNDS + 1):
        lists = lists.select(_bucket("node", buckets), "members")
        needed = lists.select(F.col("bucket").alias("needed_in"), F.explode("members").alias("node")).distinct()
        known = needed.join(vectors.join(least, "node", "left").na.fill(float("-inf"), ["least"]), "node")
        found = lists.groupBy("bucket").cogroup(known.groupBy("needed_in")).applyInArrow(_compare_neighbours, edge)
        (edges.withColumn("new", F.lit(False)).unionByName(found.withColumn("new", F.lit(True)))
         .groupBy(_bucket("node", buckets)).applyInArrow(_keep_best, f"{edge}, new boolean").write.parquet(f"{folder}/round-{number}"))
        written = spark.read.parquet(f"{folder}/round-{number}")
        edges, (new, total) = written.drop("new"), written.agg(F.count_if("new"), F.count("*")).first()
        if new <= LEAST_NEW * total:
            break
        lists = both_ways(edges)
        least = edges.groupBy("node").agg(F.when(F.count("*") >= DEGREE, F.min("score")).otherwise(float("-inf")).alias("least"))
    return edges


def _asks(reached: pa.Table) -> pa.Table:
    """The nodes that each query has reached, each once, by the bucket that holds them."""
    order = np.argsort(reached["query"].to_numpy(), kind="stable")
    query, members = reached["query"].to_numpy()[order], reached["members"].combine_chunks().take(pa.array(order))
    found = []
    for first, last in zip(borders := np.flatnonzero(np.diff(query, prepend=query[0] - 1)), [*borders[1:], len(query)]):
        bucket, node = (members[first:last].flatten().field(i).to_numpy() for i in range(2))
        node, at = np.unique(node, return_index=True)
        by_bucket = np.argsort(bucket[at], kind="stable")
        bucket, node = bucket[at][by_bucket], node[by_bucket]
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        lists = pa.ListArray.from_arrays(pa.array([*starts, len(node)], pa.int32()), pa.array(node))
        found.append(pa.table([np.full(len(starts), query[first]), bucket[starts], lists], ["query", "bucket", "nodes"]))
    return pa.concat_tables(found)


def _score(asked: pa.Table, vectors: pa.Table) -> pa.Table:
    """Inner products of queries with the nodes they ask for in a bucket; only those above ``least`` come out."""
    schema = pa.schema([("query", pa.int64()), ("node", pa.int64()), ("score", pa.float64()), ("followed", pa.bool_())])
    if not asked.num_rows or not vectors.num_rows:
        return schema.empty_table()
    ids = vectors["node"].to_numpy()
    order = np.argsort(ids)
    ids, values, found = ids[order], _matrix(vectors["vector"])[order], []
    for query, vector, least, nodes in zip(asked["query"].to_numpy(), _matrix(asked["vector"]), asked["least"].to_numpy(), asked["nodes"]):
        nodes = nodes.values.to_numpy()
        score = (values[_places(ids, nodes)] * vector).sum(axis=1)
        good = score > least
        found.append((np.full(good.sum(), query), nodes[good], score[good]))
    query, node, score = (np.concatenate(x) for x in zip(*found))
    return pa.table([query, node, score, np.zeros(len(node), bool)], schema)


def _keep_beam(seen: pa.Table) -> pa.Table:
    """Each query's best nodes; the best that weren't followed yet are marked to be followed next."""
    seen = seen.sort_by([("followed", "descending")])  # of repeated nodes the followed one stays
    query, node, score, followed = (seen[c].to_numpy() for c in ("query", "node", "score", "followed"))
    keep = _best(query, node, score, BEAM)
    query, node, score, followed = query[keep], node[keep], score[keep], followed[keep]
    waiting = np.cumsum(~followed)
    first = np.searchsorted(query, query)
    return pa.table([query, node, score, followed, ~followed & (waiting - waiting[first] + ~followed[first] <= STEP)],
                    ["query", "node", "score", "followed", "next"])


def search_graph(queries: DataFrame, vectors: DataFrame, edges: DataFrame, folder: str, count: int) -> DataFrame:
    """The best nodes found (query, node, score) for ``queries`` (query, node where it starts, vector)."""
    spark, buckets = vectors.sparkSession, count // BUCKET_ROWS + 1
    placed = lambda node: F.struct(_bucket(node, buckets), node.alias("node"))
    both_ways(edges).select("node", F.transform("members", placed).alias("members")).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    dealt = vectors.select(_bucket("node", buckets), "node", "vector")
    beam = spark.createDataFrame([], "query long, node long, score double, followed boolean")
    least = queries.select("query", F.lit(float("-inf")).alias("least"))
    # Besides its own place, each query starts at nodes all over the graph, and at the longest vectors (the
    # least padded): these are near many queries, but few nodes lead to them.
    longest = vectors.orderBy(F.element_at("vector", -1), "node").limit(64)
    spread = vectors.where(F.pmod(F.xxhash64("node"), F.lit(count // 64 + 1)) == 0).select("node").union(longest.select("node")).distinct()
    starts = spread.agg(F.collect_list(placed(F.col("node"))).alias("members"))
    reached = queries.crossJoin(F.broadcast(starts)).select("query", F.concat("members", F.array(placed(F.col("node")))).alias("members"))
    number, asking = 0, queries.count()
    while True:
        asks = (reached.groupBy(_bucket("query", buckets)).applyInArrow(_asks, "query long, bucket int, nodes array<long>")
                .join(queries.select("query", "vector"), "query").join(least, "query"))
        found = asks.groupBy("bucket").cogroup(dealt.groupBy("bucket")).applyInArrow(_score, "query long, node long, score double, followed boolean")
        (beam.unionByName(found).groupBy(F.pmod(F.xxhash64("query"), F.lit(buckets))).applyInArrow(
            _keep_beam, "query long, node long, score double, followed boolean, next boolean").write.parquet(f"{folder}/step-{number}"))
        seen = spark.read.parquet(f"{folder}/step-{number}")
        if seen.where("next").count() < max(asking, 1):  # what few queries still find changes next to nothing
            return seen.select("query", "node", "score")
        beam = seen.select("query", "node", "score", (F.col("followed") | F.col("next")).alias("followed"))
        least = seen.groupBy("query").agg(F.when(F.count("*") >= BEAM, F.min("score")).otherwise(float("-inf")).alias("least"))
        reached = seen.where("next").select("query", "node").join(links, "node").select("query", "members")
        number += 1


def nearest(rows: DataFrame, is_query: Column, folder: str, most: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score: the ``most`` nearest rows found for each query, nearest first.

    ``rows`` has vec_id (unique) and embedding.  Nearness is the inner product in double precision,
    ties go to the smaller vec_id, and a query isn't its own neighbour.  Rows with a NULL id take no part,
    nor do vectors that are NULL or zero, have NULL or non-finite components, or another length than
    most vectors.  Equal vectors are searched as one.  ``folder`` (shared) gets the graph and the steps of the search.
    """
    spark = rows.sparkSession
    rows = (rows.select(F.col("vec_id").alias("id"), is_query.alias("asks"), F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & usable(F.col("vector"))))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.where(F.size("vector") == (length[0] if length else 0))
    distinct_vectors(rows, most + 1).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    # One more component makes all vectors equally long, so that near ones have large products.
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = distinct.agg(F.count("*"), F.max(square)).first()
    padding = F.sqrt(F.greatest(F.lit(0.0), F.lit(longest or 0.0) - square))
    distinct.select("node", F.concat("vector", F.array(padding)).alias("vector")).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    edges = neighbour_graph(vectors, f"{folder}/graph", count)
    starts = rows.where("asks").select(F.col("id").alias("query"), "vector").join(distinct.select("vector", "node"), "vector")
    starts.select("query", "node", F.concat("vector", F.array(F.lit(0.0))).alias("vector")).write.parquet(f"{folder}/queries")
    found = search_graph(spark.read.parquet(f"{folder}/queries"), vectors, edges, folder, count)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (found.join(distinct.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("id"))
            .where("id != query").withColumn("rank", rank).where(F.col("rank") <= most)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score"))
