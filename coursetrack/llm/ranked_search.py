"""Ranked search of documents for the words of short texts.

Documents are dealt to shards, each with an inverted index: per term, blocks of 256
documents with narrow postings and the block's largest contribution to a score.  A shard is
searched with these bounds.  Terms that together can't lift a document into the current
best ones are not essential: only documents that hold another term are looked at, and the
bounds of their blocks reject most of them before postings of the other terms are read.
The best documents of all shards are merged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursetrack.catalog import read_table
from coursetrack.llm.tables import written

BLOCK, WINDOW, SHARD = 256, 8, 16_384  # documents, blocks, documents
ITEMS_AT_ONCE = 5_000

# Bytes of a text in UTF-8: capitals A-Z become small, ASCII letters, digits and all other characters stay, the rest separates terms.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

INDEX = "shard bigint, docs binary, norms binary, lists array<struct<term: int, bounds: binary, ends: binary, places: binary, counts: binary, width: int>>"


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a text in UTF-8, repeats kept; a null text has none."""
    return (text or b"").translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, number of terms and, for the terms in ``numbers``, how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                found = terms_of(text.as_buffer().to_pybytes() if text.is_valid else None)
                held = Counter(filter(numbers.__contains__, found))
                sizes.append(len(found))
                terms.append([numbers[t] for t in held])
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "size", "terms", "counts"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id bigint, size bigint, terms array<int>, counts array<bigint>").where("size > 0")


def contribution(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score, apart from the term's weight."""
    return 1_000_000_000 * count // (1000 * count + 8 * norm)


def _index(documents: int, total: int):
    """Inverted index of the documents of one shard, numbered by ascending doc_id."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable")
        norms = 10 + 90 * rows["size"].to_numpy() * documents // total
        place = np.repeat(np.arange(len(rows)), rows["terms"].map(len))
        lists = []
        if len(place):
            term, count = np.concatenate(rows["terms"].to_numpy()), np.concatenate(rows["counts"].to_numpy())
            order = np.argsort(term, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(term[order])) + 1):
                at, held = place[part], count[part]
                bounds = np.zeros(-(-len(rows) // BLOCK), np.int64)
                np.maximum.at(bounds, at // BLOCK, contribution(held, norms[at]))
                ends = np.searchsorted(at, BLOCK * np.arange(len(bounds) + 1))
                narrow = held.astype(np.min_scalar_type(held.max()))
                lists.append((int(term[part[0]]), bounds.tobytes(), ends.astype(np.int32).tobytes(), (at % BLOCK).astype(np.uint8).tobytes(), narrow.tobytes(), narrow.itemsize))
        names = ("term", "bounds", "ends", "places", "counts", "width")
        return pd.DataFrame({
            "shard": [rows["shard"].iloc[0]], "docs": [rows["doc_id"].to_numpy().tobytes()], "norms": [norms.astype(np.int64).tobytes()],
            "lists": [[dict(zip(names, values)) for values in lists]],
        })

    return build


class _Postings:
    """One term's postings in a shard; ``read`` widens those of the wanted blocks alone."""

    def __init__(self, stored: dict, norms: np.ndarray, weight: int):
        self.bounds = weight * np.frombuffer(stored["bounds"], np.int64)
        self.ends = np.frombuffer(stored["ends"], np.int32)
        self.places = np.frombuffer(stored["places"], np.uint8)
        self.counts = np.frombuffer(stored["counts"], f"u{stored['width']}")
        self.norms, self.weight = norms, weight

    def read(self, first: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents, counted from block ``first``, of the wanted blocks after it, and what the term adds to each."""
        ends = self.ends[first : first + len(wanted) + 1]
        held = np.diff(ends)
        chosen = slice(ends[0], ends[-1]) if wanted.all() else ends[0] + np.flatnonzero(np.repeat(wanted, held))
        at = np.repeat(BLOCK * np.flatnonzero(wanted), held[wanted]) + self.places[chosen]
        return at, self.weight * contribution(self.counts[chosen].astype(np.int64), self.norms[BLOCK * first + at])


def best_in_shard(lists: list[_Postings], documents: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of a shard's ``most`` best documents, equal scores by ascending number."""
    lists = sorted(lists, key=lambda p: p.bounds.max())
    reach = np.cumsum([p.bounds.max() for p in lists])
    best, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for first in range(0, -(-documents // BLOCK), WINDOW):
        essential = int(np.searchsorted(reach, least, "right"))
        blocks = min(WINDOW, -(-documents // BLOCK) - first)
        score = np.zeros(blocks * BLOCK, np.int64)
        for postings in lists[essential:]:
            at, added = postings.read(first, np.ones(blocks, bool))
            score[at] += added
        left = np.flatnonzero(score)
        rest = np.sum([p.bounds[first : first + blocks] for p in lists[:essential]], axis=0) if essential else np.zeros(blocks, np.int64)
        for postings in reversed(lists[:essential]):
            left = left[score[left] + rest[left // BLOCK] > least]
            if not len(left):
                break
            wanted = np.zeros(blocks, bool)
            wanted[left // BLOCK] = True
            at, added = postings.read(first, wanted)
            score[at] += added
            rest = rest - postings.bounds[first : first + blocks]
        left = left[score[left] > least]
        best, scores = np.concatenate([best, BLOCK * first + left]), np.concatenate([scores, score[left]])
        order = np.lexsort((best, -scores))[:most]
        best, scores = best[order], scores[order]
        least = scores[-1] if len(scores) == most else 0
    return best, scores


def _search(items: list[tuple[int, list[int]]], weights: dict[int, int], most: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                docs, norms = np.frombuffer(shard["docs"], np.int64), np.frombuffer(shard["norms"], np.int64)
                lists = {s["term"]: _Postings(s, norms, weights[s["term"]]) for s in shard["lists"] if weights.get(s["term"])}
                found = []
                for item, terms in items:
                    held = [lists[t] for t in terms if t in lists]
                    if held:
                        best, scores = best_in_shard(held, len(docs), most)
                        found.append((np.full(len(best), item), docs[best], scores))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["item_id", "doc_id", "score"])

    return search


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents for each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``items`` has item_id and text; both ids are integers and not
    null.  A term is a run of letters, digits and characters beyond ASCII; only A-Z lose their
    case.  Scores weigh a term by its rarity and damp its count by the document's length.
    Documents without a term of the item aren't ranked.  Null and empty texts, and items whose
    terms no document holds, give no rows.  Repeated rows of ``docs`` count each; an item_id must
    be unique.  Items are handled in blocks of ``ITEMS_AT_ONCE``, which is all that a task
    holds besides one shard.
    """
    spark = docs.sparkSession
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    results = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect()
        terms = {r.item_id: sorted(set(terms_of((r.text or "").encode()))) for r in chosen}
        numbers = {t: i for i, t in enumerate(sorted({t for held in terms.values() for t in held}))}
        counted = written(term_counts(docs, numbers), "term-counts")
        documents, total = counted.agg(F.count("*"), F.sum("size")).first()
        if not documents or not numbers:
            continue
        holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        weights = {r["term"]: floor(1000 * log((2 * documents + 2) / (2 * r["count"] + 1))) for r in holding}
        shards = -(-documents // SHARD)
        dealt = counted.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards))).repartition(shards, "shard")
        index = written(dealt.groupBy("shard").applyInPandas(_index(documents, total), INDEX), "term-index")
        wanted = [(item, [numbers[t] for t in held]) for item, held in terms.items()]
        found = index.repartition(shards, "shard").mapInArrow(_search(wanted, weights, most), "item_id bigint, doc_id bigint, score bigint")
        rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
        ranked = found.withColumn("rank", rank).where(F.col("rank") <= most)
        results = results.union(written(ranked.select("item_id", "rank", "doc_id", "score"), "ranked-documents"))
    return results


def documents_for_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The ten best documents for every benchmark item, to find where test texts leaked into the corpus."""
    return ranked_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
