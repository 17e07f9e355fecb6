"""Exact SentencePiece BPE encoding and decoding of whole texts.

A text is encoded by backtracking.  An Aho-Corasick automaton finds the pieces that
occur in it; from the left, the longest piece is taken whose neighbour on the left
stays separate when the two are merged again; where none fits, the last piece is
taken back, and a bit field remembers positions that can't be reached.

No piece crosses from a character to a following space mark, so a text falls into
"words" with their leading space, and a word into runs, between neighbours that no piece
holds.  Runs are encoded independently, and each task keeps the ids that it has met.
"""

from __future__ import annotations

import codecs
import heapq
import os
from array import array
from collections.abc import Iterable, Iterator
from math import inf
from operator import itemgetter

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrack.catalog import read_table
from coursetrack.llm.tables import slices

SPACE = "▁"

# Words (and runs, and pairs of pieces) that a Python worker remembers; beyond it the memory
# starts afresh.  Longer words, such as whole texts without spaces, are encoded anew each time.
MOST_WORDS, LONGEST_WORD = 1_000_000, 64

codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder(dict):
    """Ids of words, each with the space before it, as unsigned 32-bit integers.

    Looking up a word encodes it on first use.
    """

    def __init__(self, model_file: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.first, self.last = (array("I", [i]).tobytes() for i in (self.begin, self.end))
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.priority = {self.pieces[i]: -model.get_score(i) for i in plain}
        self.bytes = {int(self.pieces[i][3:-1], 16): i for i in range(size) if model.is_byte(i)}
        self.decoded = [b""] * size
        for i in plain:
            self.decoded[i] = self.pieces[i].replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.decoded[i] = bytes([value])
        self.unknown = model.unk_id()
        self.decoded[self.unknown] = " ⁇ ".encode()
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.longest = max(map(len, self.ids), default=1)
        self.neighbours = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        # For each beginning of a piece, the longest piece that it starts with or is.
        self.within: dict[str, str] = {"": ""}
        for piece in self.ids:
            for n in range(1, len(piece) + 1):
                start = piece[:n]
                if start not in self.within:
                    self.within[start] = start if start in self.ids else self.within[start[:-1]]
        self.separate: dict[tuple[str, str], bool] = {}
        self.runs: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of ``text`` by merging the best neighbours first, the leftmost on a tie."""
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        queue: list[tuple[float, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts):
                cost = self.priority.get(parts[left] + parts[right])
                if cost is not None:
                    heapq.heappush(queue, (cost, left, right, len(parts[left]) + len(parts[right])))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, length = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or len(parts[left]) + len(parts[right]) != length:
                continue
            parts[left] += parts[right]
            parts[right] = None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None]

    def merge_pair(self, text: str) -> list[str]:
        """As ``merge``, without a queue: for texts of few characters, such as two pieces."""
        parts, cost = list(text), self.priority.get
        while len(parts) > 1:
            costs = [cost(a + b, inf) for a, b in zip(parts, parts[1:])]
            best = min(costs)
            if best == inf:
                break
            at = costs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stays_separate(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives the same two pieces.

        With nothing on the left, whether merging the text of a piece gives that piece.
        """
        known = self.separate.get((left, right))
        if known is None:
            if len(self.separate) >= MOST_WORDS:
                self.separate.clear()
            known = self.separate[left, right] = self.merge_pair(left + right) == ([left, right] if left else [right])
        return known

    def backtrack(self, text: str) -> list[str]:
        """Pieces of ``text``, all of whose characters are pieces of their own."""
        separate, within = self.separate, self.within
        taken, before, at = [""], "", 0
        for last, _ in self.automaton.iter_long(text):  # the longest match fits at most steps
            piece = text[at : last + 1]
            known = separate.get((before, piece))
            if not (self.stays_separate(before, piece) if known is None else known):
                break
            taken.append(piece)
            before, at = piece, last + 1
        failed = bytearray(len(text) // 8 + 1)
        piece = None
        while at < len(text):
            if piece is None:
                ahead = text[at : at + self.longest]
                piece = within[ahead[: self.automaton.longest_prefix(ahead)]]
            while piece:  # from the longest piece to shorter ones
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1:
                    known = separate.get((before, piece))
                    if self.stays_separate(before, piece) if known is None else known:
                        break
                piece = within[piece[:-1]]
            if piece:
                taken.append(piece)
                before, at, piece = piece, end, None
            else:
                failed[at >> 3] |= 1 << (at & 7)
                last_piece = taken.pop()
                before, at, piece = taken[-1], at - len(last_piece), within[last_piece[:-1]]
        return taken[1:]

    def encode_run(self, run: str) -> bytes:
        """Ids of characters whose neighbours all occur in pieces, or of a single one.

        Pieces of several space marks share one priority, for which backtracking isn't
        defined; runs that hold them are merged directly.
        """
        if len(run) == 1 and run not in self.ids:
            ids = [self.bytes.get(b, self.unknown) for b in run.encode()] if self.bytes else [self.unknown]
        else:
            ids = map(self.ids.__getitem__, self.merge(run) if SPACE * 2 in run else self.backtrack(run))
        found = array("I", ids).tobytes()
        if len(run) <= LONGEST_WORD:
            if len(self.runs) >= MOST_WORDS:
                self.runs.clear()
            self.runs[run] = found
        return found

    def __missing__(self, word: str) -> bytes:
        """Encode a word with the spaces before it, of which the last isn't in ``word``."""
        part = SPACE + word.replace(" ", SPACE)
        cuts = [i for i, pair in enumerate(zip(part, part[1:]), 1) if pair not in self.neighbours]
        runs = [part[a:b] for a, b in zip([0, *cuts], [*cuts, len(part)])]
        found = b"".join([self.runs.get(run) or self.encode_run(run) for run in runs])
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` with the begin and end ids."""
        words = text.replace(SPACE, " ").split(" ") if text else []
        if "" in words:  # several spaces in a row belong to the word after them
            joined, spaces = [], ""
            for word in words[:-1]:
                if word:
                    joined.append(spaces + word)
                spaces = "" if word else spaces + " "
            words = [*joined, spaces + words[-1]]
        return b"".join([self.first, *map(self.__getitem__, words), self.last])

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``, without the space mark that encoding puts before it."""
        numbers = array("I", ids)
        raw = b"".join(itemgetter(*numbers, self.begin, self.begin)(self.decoded))
        first = next((i for i in numbers if i not in (self.begin, self.end)), self.begin)
        if self.pieces[first].startswith(SPACE):
            raw = raw[1:]
        return raw.decode("utf-8", "replace_each_byte")


_encoders: dict[str, PieceEncoder] = {}


def encoder_of(model_file: str) -> PieceEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    if model_file not in _encoders:
        _encoders[model_file] = PieceEncoder(model_file)
    return _encoders[model_file]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text, then decode its ids again.

    Returns doc_id, ids (binary, little-endian unsigned 32-bit integers with begin and
    end ids) and decoded, one row per input row.  A null text counts as empty.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model_file)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for first, last in slices(texts):
                ids = [encoder.encode(t) for t in texts[first:last]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary, decoded string")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of the ids of every document, and digest of the decoded text."""
    encoded = encode_pieces(read_table(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
