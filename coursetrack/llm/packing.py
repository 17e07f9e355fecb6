"""Packing of tokenised documents into as few fixed-size sequences as possible.

Linear grouping: lengths above a share of the capacity are sorted and cut into groups of
equally many pieces, and each group counts with its largest length.  With so few sizes,
the ways to fill a sequence can be searched well.  The real pieces then take the places
of their groups, and the short pieces go where they fit best.

Only the number of pieces of each length matters for this, so the plan is made from a
table of at most ``capacity`` rows; Spark numbers the pieces of each length and looks up
their places.
"""

from __future__ import annotations

import base64
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from coursetrack.catalog import read_table
from coursetrack.llm.piece_tokens import LONGEST_WORD, tokenizer_file
from coursetrack.llm.tables import numbered, slices, written

CAPACITY = 2048
END_OF_DOCUMENT = 0

END_TEXT = "<|endoftext|>"

# Words that a Python worker remembers (about 200 bytes each); beyond it the memory starts afresh.
MOST_WORDS = 400_000

# Split of byte-level BPE into words, as the vocabulary was made for.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A word always starts at a space that a character follows, so a text may be cut there
# and its parts encoded one by one.  Where no white space follows a space, that is each space.
PART_START = re.compile(r"(?= \S)")
SPACES = re.compile(r" (?:\s|$)")


class WordTokens(dict):
    """Token ids of parts of a text, each with the space before it, as unsigned 32-bit integers.

    Looking up a part encodes it on first use.
    """

    def __init__(self, rank_file: str):
        super().__init__()
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.coding = Encoding(rank_file, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={END_TEXT: len(ranks)})

    def part(self, text: str) -> bytes:
        ids = self.coding.encode(text, allowed_special="all") if END_TEXT in text else self.coding.encode_ordinary(text)
        return array("I", ids).tobytes()

    def __missing__(self, part: str) -> bytes:
        found = self.part(" " + part)
        if len(part) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[part] = found
        return found

    def encode(self, text: str) -> bytes:
        if SPACES.search(text):
            first, *parts = PART_START.split(text)
            parts = [p[1:] for p in parts]
        else:
            first, *parts = text.split(" ")
        return b"".join([self.part(first), *map(self.__getitem__, parts)])


_tokenizers: dict[str, WordTokens] = {}


def words_of(path: str) -> WordTokens:
    """The tokenizer of this Python worker, which keeps its words from task to task."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokens(path)
    return _tokenizers[path]


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every whole text, cut where they exceed ``capacity``.

    A document is its ids and one end id.  Returns doc_id, piece (from 0), start (ids of
    the document before it), length and ids (binary, unsigned 32-bit integers); all
    pieces but the first are full.  A null text counts as empty and gives one piece.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = words_of(rank_file)
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            names = batch.column("doc_id").to_pylist()
            for a, b in slices(texts):
                rows = []
                for doc_id, ids in zip(names[a:b], map(words.encode, texts[a:b])):
                    ids += end
                    size = len(ids) // 4
                    cuts = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                    rows += [(doc_id, i, s, e - s, ids[4 * s : 4 * e]) for i, (s, e) in enumerate(zip(cuts, cuts[1:]))]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids"]
                )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def best_filling(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """Numbers of the sizes that fill a sequence best, the first size among them.

    Sums that can be reached are bits of an integer, kept after each added size.
    """
    steps, reach = [], 1 << sizes[0]
    for i, size in enumerate(sizes):
        for _ in range(min(left[i] - (i == 0), capacity // size)):
            steps.append((i, reach))
            reach = (reach | reach << size) & (1 << capacity + 1) - 1
    total, chosen = reach.bit_length() - 1, [0]
    for i, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(i)
            total -= sizes[i]
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 128, small: float = 0.125) -> list[tuple[int, list[int]]]:
    """Sequences for ``counts`` pieces by length, as (number of equal ones, lengths in order).

    The plan's size depends on the capacity alone, not on the number of pieces.
    """
    runs: list[tuple[int, list[int]]] = []
    large = sorted((n for n in counts if n > small * capacity), reverse=True)
    share = max(1, -(-sum(counts[n] for n in large) // groups))
    members: list[list[list[int]]] = []
    room = 0
    for length in large:
        rest = counts[length]
        while rest:
            if not room:
                members.append([])
                room = share
            taken = min(rest, room)
            members[-1].append([length, taken])
            rest, room = rest - taken, room - taken
    sizes, left = [m[0][0] for m in members], [sum(n for _, n in m) for m in members]
    while left:
        filling = best_filling(sizes, left, capacity)
        each = {i: filling.count(i) for i in filling}
        times = min(left[i] // n for i, n in each.items())
        for i, n in each.items():
            left[i] -= n * times
        while times:  # the real lengths take their places, as many equal sequences at a time as there are
            equal = max(1, min(times, *(members[i][0][1] // n for i, n in each.items())))
            lengths = []
            for i in filling:
                lengths.append(members[i][0][0])
                members[i][0][1] -= equal
                if not members[i][0][1]:
                    members[i].pop(0)
            runs.append((equal, lengths))
            times -= equal
        kept = [i for i, n in enumerate(left) if n]
        sizes, left, members = [sizes[i] for i in kept], [left[i] for i in kept], [members[i] for i in kept]
    free = sorted((capacity - sum(lengths), i) for i, (_, lengths) in enumerate(runs))
    for length in sorted((n for n in counts if n <= small * capacity), reverse=True):
        rest = counts[length]
        while rest:
            at = bisect_left(free, (length, -1))
            if at == len(free):
                each = capacity // length
                runs.append((-(-rest // each), []))
                free.append((capacity, len(runs) - 1))
            space, i = free.pop(at)
            equal, lengths = runs[i]
            each = min(space // length, rest)
            used = min(equal, rest // each)
            runs[i] = (used, lengths + [length] * each)
            insort(free, (space - each * length, i))
            if used < equal:
                runs.append((equal - used, lengths))
                insort(free, (space, len(runs) - 1))
            rest -= used * each
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece in a sequence: adds sequence_id and offset.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``), and any other columns but
    those added.  Offsets of a sequence have no gaps.  An empty table gives an empty one.
    """
    columns = pieces.columns
    pieces = written(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for equal, lengths in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, taken[length], sequence, offset))
            taken[length] += equal
            offset += length
        sequence += equal
    length, first, sequences, offsets = np.array(sorted(places), np.int64).reshape(-1, 4).T
    key = (length << 48) + first

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(key, (length.to_numpy() << 48) + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + number.to_numpy() - first[at], "offset": offsets[at]})

    # Full pieces are the most frequent ones and have the most token ids.  So only lengths are
    # grouped to number the pieces, and the ids meet their places by row, in tasks of equal size.
    ranked = numbered(pieces.select("_row", "doc_id", "piece", "length"), "length", ["doc_id", "piece"], "_number")
    placed = ranked.select("_row", place(F.col("length").cast("long"), F.col("_number").cast("long")).alias("_place"))
    return pieces.join(placed, "_row").select(*columns, "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(digests)
