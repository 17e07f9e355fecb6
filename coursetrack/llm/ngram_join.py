"""Exact similarity join of documents by the Jaccard index of their word n-grams.

The overlaps of all documents are the product of the document by n-gram incidence matrix
with its transpose.  It is computed in blocks, and only where a link is possible:

1. Documents with equal sets are one row of the matrix.
2. Two sets of known sizes that link can differ in few n-grams.  When the n-grams are
   dealt into more parts than that, one part at least is the same in both.  Documents
   that share a part form the blocks of the matrix; everything outside them is zero or
   below the bound.  There are more parts than needed, so each set leaves out those that
   say least: common phrases alone don't join texts to a block.  Near copies share most of
   their parts; a few of these already tell which go together, and such documents then
   count as one, or each of their other shared parts would report the same again.
3. Within a block the overlap counts of all pairs accumulate n-gram by n-gram, and pairs
   below the bound of their sizes are discarded.  Large blocks are cut into tiles.

Tasks return who belongs together, never pairs, so large groups of near copies stay small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrack.catalog import read_table
from coursetrack.llm.graph import connected_components, local_roots
from coursetrack.llm.tables import slices, written

# Parts that a task holds before it writes them, and parts of a block of the search.
PARTS_AT_ONCE = 1_000_000

# Parts of a set, those with the least hashes, that tell near copies in advance.
LEADING_PARTS = 24

# More n-grams than any text has.
MOST_NGRAMS = 2**31

# Documents on a side of a tile.
TILE = 1000

# Up to so many documents, an n-gram's pairs are added one by one.
RARE = 8

# Common n-grams are found in one of so many documents, and at most so many are used.
# They only decide which parts are left out first; the links don't depend on them.
COMMON_SHARE = 16
COMMON_MOST = 1_000_000


_random = np.random.default_rng(64)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[[0x20, *range(0x09, 0x0E)]] = 0  # white space


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word: a sum of byte values, each times a factor for its place."""
    data = np.frombuffer(raw, np.uint8)
    values = _BYTE[data]
    starts = np.flatnonzero((values != 0) & (np.concatenate(([0], values[:-1])) == 0))
    if not len(starts):
        return starts, values[:0]
    length = np.diff(np.append(starts, len(data)))
    factors = np.cumprod(np.full(length.max(), 0x9E3779B97F4A7C15, np.uint64))
    values = values[starts[0] :] * factors[np.arange(starts[0], len(data)) - np.repeat(starts, length)]
    return starts, mixed(np.add.reduceat(values, starts - starts[0]))


def _sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on."""
    grams = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for i in range(width):
        grams = mixed(grams * np.uint64(0xC2B2AE3D27D4EB4F) + words[i : i + len(grams)])
    return grams


def ngram_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """For each text, sorted hashes of its distinct word n-grams.

    A text with fewer words has one, of all of them.
    """
    texts = [t or "" for t in texts]
    for a, b in slices(texts):
        raw = [t.encode() for t in texts[a:b]]
        starts, words = word_hashes(b"\n".join(raw).lower())  # on bytes, lower() changes A-Z alone
        grams = _sequence_hashes(words, n)
        ends = np.cumsum([len(r) + 1 for r in raw])
        cuts = np.searchsorted(starts, ends).tolist()
        for first, last in zip([0, *cuts], cuts):
            own = np.sort(grams[first : last - n + 1] if last - first >= n else _sequence_hashes(words[first:last], last - first))
            yield own[np.diff(own, prepend=own[:1] + np.uint64(1)) != 0] if last > first else own[:0]


class SizeBounds:
    """Levels of set sizes, and into how many parts the sets of a level are dealt.

    Sets that link lie in the same level or in neighbouring ones.
    """

    def __init__(self, percent: int, largest: int):
        self.percent, self.top = percent, [1]
        while self.top[-1] < largest:
            self.top.append(max(self.top[-1] + 1, self.top[-1] * 100 // percent))
        self.top.append(self.top[-1] * 100 // percent + 1)
        apart = [2 * size * (100 - percent) // (100 + percent) for size in self.top]
        # Linked sets have at least so many equal parts, so each can do without all but one of that number.
        self.spare = [1 + most // 2 for most in apart]
        self.parts = [most + spare for most, spare in zip(apart, self.spare)]

    def part_hashes(self, grams: np.ndarray, common: np.ndarray) -> np.ndarray:
        """Hashes of the parts of a set, at its own level and the next.

        Parts with the fewest n-grams outside ``common`` (sorted) are left out.  The order is the
        same for all sets, so two sets with enough equal parts keep one of them both.
        """
        found = []
        rare = np.ones(len(grams), np.uint64)
        if len(common):
            rare[common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams] = 0
        level = int(np.searchsorted(self.top, len(grams)))
        for at in (level, level + 1):
            parts = self.parts[at]
            part = ((grams >> np.uint64(40)) * np.uint64(parts)) >> np.uint64(24)
            first = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
            sums = np.add.reduceat(grams, first)
            named = mixed(mixed(sums) + part[first] * np.uint64(1 << 20) + np.uint64(at))
            kept = parts - self.spare[at] + 1
            rank = np.minimum(np.add.reduceat(rare, first), np.uint64(63))
            named = rank << np.uint64(58) | named >> np.uint64(6)
            found.append(mixed(np.partition(named, -kept)[-kept:] if len(first) > kept else named))
            if len(first) < kept:  # so many empty parts that only these may be shared
                empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[first])
                found.append(mixed(empty * np.uint64(1 << 20) + np.uint64(at)))
        return np.concatenate(found)


def _set_sizes(n: int, bounds: SizeBounds, common: np.ndarray):
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(ngram_sets(batch.column("text").to_pylist(), n))
            digest = [(int(np.add.reduce(s)), int(np.bitwise_xor.reduce(mixed(s)))) for s in sets]
            leading = [np.sort(bounds.part_hashes(s, common))[:LEADING_PARTS].view(np.int64) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([a.to_bytes(8, "little") + b.to_bytes(8, "little") for a, b in digest], pa.binary()),
                 pa.array(leading, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "leading"],
            )

    return measure


def _same_part(parts: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours in order of part that share it."""
    order = np.argsort(parts, kind="stable")
    same = np.flatnonzero(parts[order[1:]] == parts[order[:-1]])
    return docs[order[same]], docs[order[same + 1]]


def _common_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """Sorted hashes of n-grams that many documents hold."""

    def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(texts := [t or "" for t in batch.column("text").to_pylist()]):
                found = np.concatenate(list(ngram_sets(texts[a:b], n)))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["gram"])

    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(COMMON_SHARE)) == 0).mapInArrow(grams, "gram bigint")
    often = some.groupBy("gram").count().where("count > 1").orderBy(F.desc("count")).limit(COMMON_MOST)
    return np.sort(often.select("gram").toArrow().column("gram").to_numpy().view(np.uint64))


def _leads(sizes: DataFrame) -> DataFrame:
    """For documents that reach an earlier one by leading parts, the smallest such doc_id."""
    parts = sizes.dropna(subset=["doc_id"]).select("doc_id", F.explode("leading").alias("part"))
    shared = parts.groupBy("part").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).where("lead < last")
    near = connected_components(parts.join(shared, "part").select(F.col("doc_id").alias("a"), F.col("lead").alias("b")))
    return written(near.where("component < node").select(F.col("node").alias("doc_id"), F.col("component").alias("lead")), "leads")


def _parts(n: int, bounds: SizeBounds, blocks: int, common: np.ndarray):
    """Parts of all sets, as arrays by block.

    Documents of a task that share a part are joined at once and go on as one, so that a
    frequent part leaves a task once.
    """

    def packed(ids: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        names, docs = np.unique(np.array(ids, np.int64), return_inverse=True)
        docs = np.repeat(docs, [len(f) for f in found])
        parts = np.concatenate(found)
        root = local_roots(len(names), *_same_part(parts, docs))
        joined = np.flatnonzero(root != np.arange(len(names)))
        link = mixed(names[root[joined]].astype(np.uint64) * np.uint64(2) + np.uint64(1))
        parts, first = np.unique(parts, return_index=True)
        parts = np.concatenate((parts, link, link))
        docs = np.concatenate((names[root[docs[first]]], names[joined], names[root[joined]]))
        block = ((parts >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        cuts = np.searchsorted(block[order], np.arange(blocks + 1))
        rows = [(b, parts[order[i:j]].tobytes(), docs[order[i:j]].tobytes()) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], ["block", "parts", "docs"]
        )

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, held = [], [], 0
        for batch in batches:
            for doc_id, grams in zip(batch.column("doc_id").to_pylist(), ngram_sets(batch.column("text").to_pylist(), n)):
                if doc_id is None or not len(grams):
                    continue
                ids.append(doc_id)
                found.append(bounds.part_hashes(grams, common))
                held += len(found[-1])
                if held > PARTS_AT_ONCE:
                    yield packed(ids, found)
                    ids, found, held = [], [], 0
        if ids:
            yield packed(ids, found)

    return deal


def _shared_parts(rows: pd.DataFrame) -> pd.DataFrame:
    names, docs = np.unique(np.frombuffer(b"".join(rows["docs"]), np.int64), return_inverse=True)
    root = local_roots(len(names), *_same_part(np.frombuffer(b"".join(rows["parts"]), np.uint64), docs))
    return pd.DataFrame({"a": names, "b": names[root]})[root != np.arange(len(names))]


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches by links, from the overlaps of all pairs."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    grams, docs = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(grams, kind="stable")
    docs = docs[order]
    first = np.flatnonzero(np.diff(grams[order], prepend=grams[order[0]] + np.uint64(1)))
    often = np.diff(np.append(first, len(docs)))
    overlap = np.zeros((n, n), np.float32)
    for times in np.unique(often[(often > 1) & (often <= RARE)]):  # rare n-grams: add their pairs
        columns = docs[first[often == times][:, None] + np.arange(times)]
        i, j = np.triu_indices(times, 1)
        np.add.at(overlap, (columns[:, i].ravel(), columns[:, j].ravel()), 1)
    frequent = np.flatnonzero(often > RARE)
    for block in np.array_split(frequent, -(-len(frequent) // 2048)) if len(frequent) else []:  # frequent ones: multiply blocks of columns
        incidence = np.zeros((n, len(block)), np.float32)
        for column, gram in enumerate(block):
            incidence[docs[first[gram] : first[gram] + often[gram]], column] = 1
        overlap += incidence @ incidence.T
    shared = np.triu(overlap, 1).astype(np.int64)
    a, b = np.nonzero((shared > 0) & ((100 + percent) * shared >= percent * (sizes[:, None] + sizes)))
    return local_roots(n, a, b)


def _verified(n: int, percent: int):
    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, block in rows.groupby("block"):
            names = block["doc_id"].to_numpy()
            root = linked_groups(list(ngram_sets(list(block["text"]), n)), percent)
            links.append(pd.DataFrame({"a": names, "b": names[root]})[names != names[root]])
        return pd.concat(links)

    return verify


def ngram_groups(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """Groups of documents linked by a Jaccard index of at least ``percent`` / 100.

    ``docs`` has doc_id and text.  A document's set holds its distinct word n-grams (words
    are parted by ASCII white space, A-Z count as a-z), or the whole sequence if it has
    fewer words.  Returns doc_id, n_shingles (size of the set) and component_id (smallest
    doc_id reachable by links), one row per input row.  Null, empty and blank texts have
    an empty set and link with nothing; a null doc_id stays null.
    """
    docs = docs.select("doc_id", "text")
    bounds, common = SizeBounds(percent, MOST_NGRAMS), _common_ngrams(docs, n)
    held = "doc_id bigint, n_shingles bigint, set_id binary, leading array<bigint>"
    sizes = written(docs.mapInArrow(_set_sizes(n, bounds, common), held), "ngram-sets")
    blocks = max(8, (sizes.agg(F.sum("n_shingles")).first()[0] or 0) // PARTS_AT_ONCE)
    firsts = written(sizes.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first")), "distinct-sets")

    leads = _leads(sizes)
    named = docs.join(leads.hint("merge"), "doc_id", "left").select(F.coalesce("lead", "doc_id").alias("doc_id"), "text")
    parts = named.mapInArrow(_parts(n, bounds, blocks, common), "block bigint, parts binary, docs binary")
    shared = parts.groupBy("block").applyInPandas(_shared_parts, "a bigint, b bigint")
    near = connected_components(shared.union(leads))
    members = written(near.join(firsts.withColumnRenamed("first", "node"), "node").select("node", "component"), "block-members")
    tiles = members.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    placed = members.join(tiles, "component").select("node", "component", "tiles", own.alias("own"), other.alias("other"))
    # Small blocks share a task; a tile of a large one has its own.
    task = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("component"), F.lit(blocks * 8))).otherwise(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
    placed = placed.select(F.col("node").alias("doc_id"), F.col("component").alias("block"), task.alias("task"))
    texts = docs.dropna().join(placed.hint("merge"), "doc_id")  # texts are moved in the same way at any size
    links = texts.groupBy("task").applyInPandas(_verified(n, percent), "a bigint, b bigint")

    groups = connected_components(links).withColumnRenamed("node", "first")
    found = sizes.join(firsts, "set_id", "left").join(groups, "first", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id")).alias("component_id"))


def document_ngram_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word sequences."""
    return ngram_groups(read_table(spark, base, "documents"))
