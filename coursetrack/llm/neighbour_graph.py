"""Nearest vectors by inner product, found by greedy search in a graph of neighbours.

Equal vectors become one node.  Nodes are dealt to shards that fit a task with ease.  The
graph grows by descent: each node begins with the nearest of two random-hyperplane buckets,
then joins over the links bring it the neighbours of its neighbours, of which it keeps the
nearest.  A query walks every shard's graph from a few spread nodes and one of each
connected part, always on from the best nodes seen; the shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursetrack.catalog import read_table
from coursetrack.llm.graph import local_roots
from coursetrack.llm.tables import written

SHARD, QUERIES_AT_ONCE = 8_192, 8_192
LINKS, SHARED = 16, 8  # links of a node, and how many of them (and of those to it) it tells its neighbours
ROUNDS = 3

USABLE = "coalesce(forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(embedding, x -> x <> 0), false)"


def _level(rows: pd.DataFrame) -> np.ndarray:
    """Vectors with one more component that makes them equally long.

    The largest inner product with a query then means the smallest angle.
    """
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.sqrt((vectors**2).sum(1).max())
    return np.c_[vectors, np.sqrt(np.maximum(1 - (vectors**2).sum(1), 0))].astype(np.float32)


def _nearest(vectors: np.ndarray, node: int, others: np.ndarray) -> np.ndarray:
    others = np.unique(others[others != node])
    return others[np.argsort(-(vectors[others] @ vectors[node]), kind="stable")[:LINKS]]


def _graph(rows: pd.DataFrame, near: list[np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame({"shard": rows["shard"], "node": np.arange(len(rows), dtype=np.int32), "near": near})


def first_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Each node's nearest ones in two random-hyperplane buckets of some 1000 nodes."""
    rows = rows.sort_values("first")
    vectors = _level(rows)
    near = [[np.zeros(0, np.int64)] for _ in vectors]
    planes = max(0, int(np.ceil(np.log2(len(rows) / 1024))))
    draw = np.random.default_rng(len(rows))
    for _ in range(2):
        signs = vectors @ draw.standard_normal((vectors.shape[1], planes)) > 0
        bucket = signs @ (1 << np.arange(planes)) if planes else np.zeros(len(rows), np.int64)
        order = np.argsort(bucket, kind="stable")
        for held in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            most = min(LINKS + 1, len(held))
            for part in np.array_split(held, -(-len(held) // 1024)):
                closest = np.argpartition(-(vectors[part] @ vectors[held].T), most - 1, axis=1)[:, :most]
                for node, others in zip(part, held[closest]):
                    near[node].append(others)
    return _graph(rows, [_nearest(vectors, i, np.concatenate(n)) for i, n in enumerate(near)])


def nearer_links(told: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """Each node's nearest ones of those that its neighbours told it."""
    rows = rows.sort_values("first")
    vectors, near = _level(rows), [np.zeros(0, np.int64)] * len(rows)
    for node, others in zip(told["node"], told["told"]):
        near[node] = _nearest(vectors, node, np.asarray(others))
    return _graph(rows, near)


def descend(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """One round: every node hears of the neighbours of its neighbours and keeps the nearest."""
    links = graph.select("shard", "node", F.posexplode("near").alias("rank", "other")).where(f"rank < {SHARED}")
    back = links.select("shard", F.col("other").alias("node"), F.col("node").alias("other"))
    chance = F.row_number().over(Window.partitionBy("shard", "node").orderBy(F.xxhash64("node", "other")))
    around = links.drop("rank").union(back.withColumn("n", chance).where(f"n <= {SHARED}").drop("n")).distinct()
    lists = around.groupBy("shard", "node").agg(F.collect_list("other").alias("told"))
    heard = around.join(lists.withColumnRenamed("node", "other"), ["shard", "other"]).select("shard", "node", "told")
    heard = heard.union(graph.select("shard", "node", "near")).groupBy("shard", "node")
    told = heard.agg(F.array_distinct(F.flatten(F.collect_list("told"))).alias("told"))
    return told.groupBy("shard").cogroup(nodes.groupBy("shard")).applyInPandas(nearer_links, graph.schema)


def _both_ways(near: list[np.ndarray]) -> np.ndarray:
    """Links of every node and up to as many of those to it; the number of nodes fills the gaps."""
    size = len(near)
    source, target = np.repeat(np.arange(size), [len(n) for n in near]), np.concatenate([*near, np.zeros(0, np.int64)]).astype(np.int64)
    links = np.full((size + 1, 2 * LINKS), size)
    for column, a, b in ((0, source, target), (LINKS, target, source)):
        order = np.lexsort((np.random.default_rng(0).permutation(len(a)), a))
        a, b = a[order], b[order]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        links[a[place < LINKS], column + place[place < LINKS]] = b[place < LINKS]
    return links


def walk(vectors: np.ndarray, links: np.ndarray, starts: np.ndarray, queries: np.ndarray, width: int, step: int = 8) -> np.ndarray:
    """The ``width`` best nodes that each query sees, following the links of the best ones first.

    ``starts`` are nodes from which all queries set out.  A result equal to the number of
    nodes stands for none.
    """
    size, row = len(vectors), np.arange(len(queries))[:, None]
    vectors = np.vstack([vectors, np.zeros_like(vectors[:1])])
    seen = np.zeros((len(queries), size + 1), bool)
    seen[:, size] = True
    found = np.full((len(queries), width), size)
    score, ahead = np.full(found.shape, -np.inf, np.float32), np.zeros(found.shape, bool)
    fresh = np.tile(starts, (len(queries), 1))
    while True:
        fresh = np.sort(np.where(seen[row, fresh], size, fresh), axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = size
        seen[row, fresh] = True
        reached = np.where(fresh < size, np.matmul(vectors[fresh], queries[:, :, None])[:, :, 0], -np.inf)
        found, score, ahead = np.hstack([found, fresh]), np.hstack([score, reached]), np.hstack([ahead, fresh < size])
        keep = np.argpartition(-score, width - 1, axis=1)[:, :width]
        found, score, ahead = found[row, keep], score[row, keep], ahead[row, keep]
        if not ahead.any():
            return found
        best = np.argpartition(np.where(ahead, -score, np.inf), step - 1, axis=1)[:, :step]
        fresh = links[np.where(ahead[row, best], found[row, best], size)].reshape(len(queries), -1)
        ahead[row, best] = False


def _search(most: int, width: int):
    """The ``most`` nearest rows of one shard for each query of a block."""

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            rows = rows.sort_values("first")
            vectors, links = _level(rows), _both_ways(rows["near"].to_list())
            linked = np.nonzero(links[:-1] < len(rows))
            parts = np.unique(local_roots(len(rows), linked[0], links[linked]))
            starts = np.union1d(parts, np.arange(0, len(rows), max(1, len(rows) // 128)))
            plain, members = np.stack(rows["embedding"].to_numpy()).astype(np.float64), rows["members"].to_numpy()
            asked, names = np.stack(queries["embedding"].to_numpy()).astype(np.float64), queries["query_id"].to_numpy()
            level = np.c_[asked / np.abs(asked).max(1, keepdims=True), np.zeros(len(asked))].astype(np.float32)
            for block in np.array_split(np.arange(len(asked)), -(-len(asked) // 256)):
                for query, nodes in zip(block, walk(vectors, links, starts, level[block], width)):
                    nodes = nodes[nodes < len(rows)]
                    score = plain[nodes] @ asked[query]
                    ids = np.concatenate([members[n] for n in nodes])
                    score = np.repeat(score, [len(members[n]) for n in nodes])[ids != names[query]]
                    ids = ids[ids != names[query]]
                    best = np.lexsort((ids, -score))[:most]
                    found.append(pd.DataFrame({"query_id": names[query], "vec_id": ids[best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, most: int = 20, width: int = 192) -> DataFrame:
    """The ``most`` rows of ``vectors`` with the largest inner products for each query.

    Both tables have vec_id (an integer, unique, not null) and embedding (an array of floats or
    doubles).  Returns query_id, rank (from 1), vec_id and score, the inner product in double
    precision; equal scores go by ascending vec_id.  A row isn't found for its own vec_id.
    Vectors that are null, empty, zero or hold a null or non-finite value take no part, and
    those of another length aren't compared.  The search is approximate: ``width`` is how many nodes of
    a shard a query keeps in view, and a larger one finds more.
    """
    usable = vectors.where(USABLE).select("vec_id", "embedding")
    # Of equal vectors no more than these can be in a result.
    order = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    equal = usable.withColumn("n", order).where(f"n <= {most + 1}").groupBy("embedding")
    distinct = written(equal.agg(F.min("vec_id").alias("first"), F.collect_list("vec_id").alias("members")), "distinct-vectors")
    sizes = {r.length: -(-r["count"] // SHARD) for r in distinct.groupBy(F.size("embedding").alias("length")).count().collect()}
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    shards = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.size("embedding")]
    numbered = lambda shard: F.shiftleft(F.size("embedding").cast("long"), 32) + shard
    nodes = written(distinct.withColumn("shard", numbered(F.pmod(F.xxhash64("first"), shards))), "graph-nodes")
    graph = nodes.select("shard", "first", "embedding").groupBy("shard").applyInPandas(first_links, "shard bigint, node int, near array<int>")
    graph = written(graph, "neighbours")
    for _ in range(ROUNDS):
        graph = written(descend(graph, nodes.select("shard", "first", "embedding")), "neighbours")

    number = F.row_number().over(Window.partitionBy("shard").orderBy("first")) - 1
    linked = nodes.withColumn("node", number).join(graph, ["shard", "node"])
    asked = queries.where(USABLE).select(F.col("vec_id").alias("query_id"), "embedding").where(F.size("embedding").isin(list(sizes)))
    blocks = -(-asked.count() // QUERIES_AT_ONCE)
    if not blocks:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    linked = linked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.transform(F.sequence(F.lit(0), shards - 1), numbered)))
    found = linked.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        _search(most, width), "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(f"rank <= {most}").select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, base, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
