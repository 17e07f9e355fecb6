"""Ranked search and nearest vectors against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pandas as pd

from coursetrack.llm import neighbour_graph, ranked_search

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def ranking(docs, items, most):
    """Every document scored for every item, term by term."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    held = [(i, terms(t)) for i, t in docs]
    held = [(i, t) for i, t in held if t]
    count, total = len(held), sum(len(t) for _, t in held)
    rows = []
    for item, text in items:
        scores = []
        for doc, words in held:
            norm, score = 10 + 90 * len(words) * count // total, 0
            for term in set(terms(text)) & set(words):
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in w for _, w in held) + 1)))
                tf = words.count(term)
                score += weight * (10**9 * tf // (1000 * tf + 8 * norm))
            if score:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return rows


def made_up_texts(draw, count, most):
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "ABC", "abc", "x_y", "日本"]
    return [draw.choice([" ", ", ", "\n"]).join(words[min(int(draw.expovariate(0.08)), 65)] for _ in range(draw.randint(0, most))) for _ in range(count)]


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD", 200)
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 12)
    draw = random.Random(4)
    docs = [(3 * i, t) for i, t in enumerate(made_up_texts(draw, 400, 40))] + [(5000 + i, "w1 w2 w3") for i in range(30)]
    docs += [(6000, None), (6001, "w7 " * 3000), (6002, "-_ ")]
    items = [*enumerate(made_up_texts(draw, 20, 12)), (90, None), (91, ""), (92, "nowhere")]
    found = ranked_search.ranked_documents(
        spark.createDataFrame([(i, t, 7, "x") for i, t in docs], "doc_id long, text string, shard int, terms string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert sorted(map(tuple, found.collect())) == sorted(ranking(docs, items, 10))


def test_bounds_reject_no_best_document(monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    monkeypatch.setattr(ranked_search, "WINDOW", 3)
    draw = np.random.default_rng(7)
    counts = draw.poisson(0.05 * np.arange(1, 13), (900, 12)) * draw.integers(1, 4, (900, 12))
    sizes = counts.sum(1) + 1
    rows = [{"shard": 0, "doc_id": i, "size": n, "terms": np.flatnonzero(c), "counts": c[c > 0]} for i, (c, n) in enumerate(zip(counts, sizes))]
    shard = ranked_search._index(900, int(sizes.sum()))(pd.DataFrame(rows)).iloc[0]
    norms = np.frombuffer(shard["norms"], np.int64)
    weights = [1 + 90 * (12 - t) for t in range(12)]
    lists = [ranked_search._Postings(s, norms, weights[s["term"]]) for s in shard["lists"]]
    read = []
    monkeypatch.setattr(ranked_search._Postings, "read", lambda p, first, wanted, plain=ranked_search._Postings.read: read.append(wanted.sum()) or plain(p, first, wanted))
    best, scores = ranked_search.best_in_shard(lists, 900, 5)
    wanted = (ranked_search.contribution(counts, norms[:, None]) * weights).sum(1)
    order = np.lexsort((np.arange(900), -wanted))[:5]
    assert best.tolist() == order.tolist() and scores.tolist() == wanted[order].tolist()
    assert sum(read) < 0.8 * 12 * 225  # a good part of all blocks was never read


def test_ranking_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.limit(0)).count() == 0


def test_nearest_vectors_reach_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "SHARD", 1500)
    monkeypatch.setattr(neighbour_graph, "QUERIES_AT_ONCE", 100)
    draw = np.random.default_rng(3)
    groups = 3 * draw.standard_normal((60, 24))
    vectors = groups[draw.integers(0, 60, 4000)] + draw.standard_normal((4000, 24))
    vectors *= draw.uniform(0.3, 2, (4000, 1))
    vectors[3000:3300] = vectors[5]  # equal vectors, more than a result holds
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, node int, members string")
    found = collections.defaultdict(list)
    for r in neighbour_graph.nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 4000, 20):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(4000), -scores.round(9))) if i != query][:20]
        ids = [i for i, _ in found[query]]
        assert len(ids) == len(set(ids)) == 20 and query not in ids
        assert np.allclose([s for _, s in found[query]], scores[ids])
        hits += len(set(ids) & set(order))
    assert hits > 0.9 * 20 * 200 and not set(found) - {*range(0, 4000, 20)}


def test_nearest_vectors_of_few_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 1.0]), (9, [1.0])], "vec_id long, embedding array<float>")
    found = neighbour_graph.nearest_vectors(table, table.where("vec_id in (1, 9)"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 1.0), (1, 2, 3, 0.5)]
    assert neighbour_graph.nearest_vectors(table.limit(0), table).count() == 0
    assert neighbour_graph.nearest_vectors(table, table.limit(0)).count() == 0
