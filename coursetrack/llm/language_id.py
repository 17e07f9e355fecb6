"""Language identification of texts, also of texts that mix languages.

A text is cut into words (runs of letters).  The Unicode script of a word leaves
only the languages seen in that script, character trigrams score the word for each
of them, and a Viterbi pass with a penalty for switching labels the whole text with
spans of one language each.

Scores come from trigram counts of a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrack.catalog import read_table
from coursetrack.llm.tables import slices

UNKNOWN = "und"
BUCKETS = 1 << 16

# First and last code point of the script ranges that separate languages.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}

SPAN_TYPE = "array<struct<start:bigint,end:bigint,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log scores of trigram buckets (buckets x languages) and scripts by language."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letter and script number by code point; other characters have letter 0."""
    lower = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            small = char.lower()
            lower[point] = ord(small) if len(small) == 1 else point
    script = np.zeros(0x110000, np.int8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first : last + 1] = number
    return lower, script


@dataclass
class _Words:
    """Words of several texts: their first letter, end, text and trigram buckets."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    script: np.ndarray
    buckets: np.ndarray
    first_bucket: np.ndarray


def _words(texts: list[str]) -> _Words:
    lower, script = _characters()
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = lower[points]
    inside = letters > 0
    before = np.concatenate(([0], letters[:-1])).astype(np.uint32)
    after = np.concatenate((letters[1:], [0])).astype(np.uint32)
    at = np.flatnonzero(inside)
    mixed = before[at] * np.uint32(0x9E3779B1) + letters[at] * np.uint32(0x85EBCA6B) + after[at] * np.uint32(0xC2B2AE35)
    edges = np.diff(np.concatenate(([False], inside, [False])).astype(np.int8))
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    text_start = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    text = np.searchsorted(text_start, start, side="right") - 1
    return _Words(
        start - text_start[text], end - text_start[text], text, script[points[start]],
        (mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1), np.searchsorted(at, start),
    )


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts of each language in a task: a row for each bucket or script that occurs."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
        for first, last in slices(texts):
            words = _words(texts[first:last])
            length = np.diff(np.append(words.first_bucket, len(words.buckets)))
            names = np.array(langs[first:last], dtype=object)[words.text]
            for lang in set(langs[first:last]):
                own = names == lang
                count = counts.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64))
                count[:BUCKETS] += np.bincount(words.buckets[np.repeat(own, length)], minlength=BUCKETS)
                count[BUCKETS:] += np.bincount(words.script[own], minlength=len(SCRIPTS) + 1)
    for lang, count in counts.items():
        feature = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(feature), pa.string()), "feature": feature, "n": count[feature]})


def train_language_model(labelled: DataFrame, per_language: int = 2000, tasks: int = 8) -> LanguageModel:
    """Fit trigram scores on about ``per_language`` labelled texts of each language.

    ``labelled`` has doc_id, text and lang.  The sample follows a hash of doc_id, so it
    is the same in each run; languages with fewer texts are used whole.  The driver
    receives one number per language and trigram bucket, whatever the size of the table.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), bool))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    draw = F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.where(draw < share[F.col("lang")]).repartition(tasks, "doc_id")
    counted = sample.select("lang", "text").mapInArrow(_count_trigrams, "lang string, feature bigint, n bigint")
    counts = counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(sizes)
    column = np.searchsorted(languages, counts["lang"].to_pylist()) if len(counts) else np.zeros(0, np.int64)
    table = np.ones((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    table[counts["feature"].to_numpy(), column] += counts["n"].to_numpy()
    scores = np.log(table[:BUCKETS] / table[:BUCKETS].sum(axis=0))
    scripts = table[BUCKETS:] - 1
    return LanguageModel(languages, scores.astype(np.float32), scripts > 0.01 * scripts.sum(axis=0))


def _viterbi(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word; all texts advance together, one word at a time."""
    first = np.flatnonzero(np.diff(text, prepend=-1))
    length = np.diff(np.append(first, len(text)))
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    best = np.zeros((len(first), scores.shape[1]))
    came = np.empty(scores.shape, np.int16)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    active = np.searchsorted(-length, -np.arange(length[0]), side="left")
    for step, n in enumerate(active):
        top = best[:n].argmax(axis=1)
        switched = best[np.arange(n), top][:, None] - penalty
        keep = best[:n] >= switched
        came[first[:n] + step] = np.where(keep, stay, top[:, None])
        best[:n] = np.where(keep, best[:n], switched) + scores[first[:n] + step]
    label = np.empty(len(text), np.int64)
    state = best.argmax(axis=1)
    for step in range(length[0] - 1, -1, -1):
        n = active[step]
        at = first[:n] + step
        label[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return label


def label_words(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """The most likely language of each word, when each switch costs ``penalty``.

    Most texts have one language.  A text keeps its best single language without the
    full pass if no run of words gains over half the penalty in another one: k such
    runs cost at least k-1 switches, so none of them can pay.
    """
    first = np.flatnonzero(np.diff(text, prepend=-1))
    single = np.add.reduceat(scores, first, axis=0, dtype=np.float64).argmax(axis=1)
    length = np.diff(np.append(first, len(text)))
    label = np.repeat(single, length)
    gain = scores - scores[np.arange(len(text)), label][:, None]
    mixed = np.zeros(len(first), bool)
    for i, (a, n) in enumerate(zip(first, length)):
        total = np.cumsum(gain[a : a + n], axis=0, dtype=np.float64)
        low = np.minimum.accumulate(total - gain[a : a + n], axis=0)
        mixed[i] = (total - low).max() > penalty / 2
    if mixed.any():
        again = np.repeat(mixed, length)
        label[again] = _viterbi(scores[again], text[again], penalty)
    return label


def language_spans(texts: list[str], model: LanguageModel, penalty: float) -> list[list[tuple[int, int, int]]]:
    """For each text, its spans (first character, end, language number) in order."""
    words = _words(texts)
    if not len(words.start) or not model.languages:
        return [[] for _ in texts]
    scores = np.add.reduceat(model.scores[words.buckets], words.first_bucket, axis=0)
    allowed = model.allowed[words.script]
    narrowed = allowed.any(axis=1)[:, None] & ~allowed
    scores = np.where(narrowed, scores.min(axis=1, keepdims=True) - 20, scores)
    label = label_words(scores, words.text, penalty)
    turn = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.diff(label, prepend=-1) != 0))
    last = np.append(turn[1:], len(label)) - 1
    spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for text, *span in zip(words.text[turn].tolist(), words.start[turn].tolist(), words.end[last].tolist(), label[turn].tolist()):
        spans[text].append(tuple(span))
    return spans


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 20.0, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Language, score and spans of every text.

    Returns the columns ``keep`` of ``docs``, then lang_pred, score and spans (start and end
    in code points, lang), one row per input row.  ``lang_pred`` is the language of most characters in spans, the
    alphabetically first on a tie, and ``score`` its share.  Null texts, texts without a
    letter and any text under an untrained model give ``und``, score 0 and no spans.
    """

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = [s for a, b in slices(texts) for s in language_spans(texts[a:b], model, penalty)]
            langs, shares = [], []
            for spans in found:
                held = [0] * max(1, len(model.languages))
                for start, end, lang in spans:
                    held[lang] += end - start
                top = held.index(max(held))
                langs.append(model.languages[top] if spans else UNKNOWN)
                shares.append(held[top] / max(1, sum(held)))
            named = [[{"start": a, "end": b, "lang": model.languages[k]} for a, b, k in spans] for spans in found]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), pa.array(langs, pa.string()), pa.array(shares, pa.float64()), pa.array(named, kind)],
                [*keep, "lang_pred", "score", "spans"],
            )

    columns = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(label, f"{columns}, lang_pred string, score double, spans {SPAN_TYPE}")


def held_out() -> F.Column:
    """A quarter of the documents, chosen by id, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learnt from the labelled three quarters."""
    docs = read_table(spark, base, "documents")
    model = train_language_model(docs.where(~held_out()))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
