"""Removal of repeated passages: runs of words that an earlier text already holds.

A passage counts from ``min_words`` words on, wherever in a line it starts or ends; white
space does not matter.  All texts count as one long sequence, ordered by doc_id, in which
every word has a place.  Places whose next ``min_words`` words are equal form an interval of
the suffixes in order; all but its first place start a repeated window, and windows that
overlap or touch make up a maximal passage.  The first copy stays, later ones go.

Few places are ever compared.  Windows next to each other share a mark, the word with the
least hash in their first half, and the half window from there on; where that occurs only
once, so do the windows.  Of the rest, all windows of one mark are compared at once, and one
by one only where no earlier place holds them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursetrack.catalog import read_table
from coursetrack.llm.ngram_join import mixed, word_hashes
from coursetrack.llm.tables import positions, slices, written

TEXT = ["doc_id", "text_id"]
SPACE = " \t\n\x0b\f\r"

# Low bits that hold a word's number beside its hash.
NUMBER = np.uint64(2**31 - 1)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(a * np.uint64(0xC2B2AE3D27D4EB4F) + b)


def _doubled(values: np.ndarray, join: Callable[[np.ndarray, np.ndarray], np.ndarray], reach: int, span: int = 1) -> np.ndarray:
    """For each place, ``join`` over ``reach`` values from there on, by spans that double.

    ``values`` already covers ``span`` places each; the last two spans may overlap.
    """
    while span < reach:
        step = min(span, reach - span)
        values = join(values[:-step], values[step:])
        span += step
    return values


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and where each text starts (and the last one ends)."""
    raw = [t.encode() for t in texts]
    starts, words = word_hashes(b"\n".join(raw))
    return words, np.searchsorted(starts, np.cumsum([0, *(len(r) + 1 for r in raw)]))


def _marks(min_words: int):
    """Marks of each text with enough words, as structs: the first and last window that share the
    mark, a hash of the half window from the mark on, and one of all words of these windows."""
    half = (min_words + 1) // 2
    reach = min_words - half + 1

    def marks(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        words, cuts = _words(texts)
        sizes = np.diff(cuts)
        long = np.flatnonzero(sizes >= min_words)
        if not len(long):
            return long, sizes[long], np.zeros(1, np.int32), [words[:0]] * 4
        halves = _doubled(words, _joined, half)
        windows = _doubled(halves, _joined, min_words, half)
        least = _doubled(words & ~NUMBER | np.arange(len(words), dtype=np.uint64), np.minimum, reach)[: len(windows)]
        opens = np.diff(least, prepend=~least[:1]) != 0
        opens[cuts[long]] = True
        # Windows that reach into the next text belong to none.
        count = sizes[long] - min_words + 1
        inside = np.zeros(len(windows) + 1, np.int64)
        np.add.at(inside, cuts[long], 1)
        np.add.at(inside, cuts[long] + count, -1)
        first = np.flatnonzero(opens & (np.cumsum(inside)[:-1] > 0))
        text = np.searchsorted(cuts[long], first, side="right") - 1
        last = np.minimum(np.append(first[1:], len(windows)), (cuts[long] + count)[text]) - 1
        # The first and the last window overlap or touch, so they hold all words of those between.
        held = _joined(_joined(windows[first], windows[last]), (last - first).astype(np.uint64))
        start = cuts[long][text]
        return long, sizes[long], np.searchsorted(text, np.arange(len(long) + 1)), [first - start, last - start, halves[(least[first] & NUMBER).astype(np.int64)], held]

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in slices(texts):
                rows, sizes, offsets, (first, last, key, held) = marks(texts[a:b])
                columns = [pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(key.view(np.int64)), pa.array(held.view(np.int64))]
                found = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(columns, ["first", "last", "key", "hash"]))
                ids = [batch.column(c).take(pa.array(rows + a)) for c in TEXT]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(sizes.astype(np.int32)), found], [*TEXT, "words", "marks"])

    return mark


def _windows(min_words: int):
    """The windows of the ``parts`` of each text: place, the key of their mark and a hash of their words."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            starts, parts = batch.column("start").to_numpy(), batch.column("parts")
            for a, b in slices(texts):
                words, cuts = _words(texts[a:b])
                windows = _doubled(_doubled(words, _joined, (min_words + 1) // 2), _joined, min_words, (min_words + 1) // 2)
                own = parts.slice(a, b - a)
                text = np.repeat(np.arange(b - a), own.value_lengths().to_numpy())
                first, last, key = (own.flatten().field(c).to_numpy() for c in ("first", "last", "key"))
                count = last.astype(np.int64) - first + 1
                at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
                text, key = np.repeat(text, count), np.repeat(key, count)
                start = starts[a:b][text]
                columns = [start, start + at, key, windows[cuts[text] + at].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["start", "place", "key", "hash"])

    return find


def _with_first(places: DataFrame, how: str) -> DataFrame:
    """``places`` whose words occur at several places, with the first of these."""
    firsts = places.groupBy("key", "hash").agg(F.min("place").alias("first_place"), F.max("place").alias("last_place"))
    return written(places.join(firsts.where("first_place < last_place").drop("last_place"), ["key", "hash"], how), "first-places")


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Maximal runs of words that are made of windows an earlier place already holds.

    Returns doc_id, text_id, first and end (word numbers from 0, end exclusive).  "Earlier"
    goes by doc_id, a null one first, then by word.  A copy that overlaps its own first
    place stays.  Equal rows count as one text; a later copy of a whole text is one run.
    """
    texts = docs.select("doc_id", F.xxhash64("text", F.lit(1)).alias("text_id"), "text")
    held = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_id bigint, words int, marks array<struct<first: int, last: int, key: bigint, hash: bigint>>"
    marked = written(texts.mapInArrow(_marks(min_words), held), "passage-marks")

    # Only the first copy of a whole text takes part; its place is that of its first word.
    first = marked.groupBy("text_id").agg(F.min(F.struct("doc_id")).alias("of")).select("text_id", F.col("of.doc_id").alias("of"), F.lit(0).alias("all"))
    longest = marked.agg(F.max("words")).first()[0] or 1
    first = positions(first, "all", ["of", "text_id"], "number").select(F.col("text_id").alias("first_id"), "of", (F.col("number") * longest).alias("start"))
    first = written(first, "first-copies")
    copies = marked.select(*TEXT).distinct().join(first, F.col("text_id") == F.col("first_id")).where("NOT doc_id <=> of")
    same = (F.col("text_id") == F.col("first_id")) & F.col("doc_id").eqNullSafe(F.col("of"))

    marks = marked.join(first, same).select("start", F.inline("marks")).withColumn("place", F.col("start") + F.col("first"))
    again = marks.groupBy("key").agg(F.min("place").alias("low"), F.max("place").alias("high")).where("low < high")
    marks = written(marks.join(again, "key", "left_semi"), "repeated-marks")
    later = F.expr(f"first_place < start OR place >= first_place + {min_words}")
    marks = _with_first(marks, "left").withColumn("later", F.coalesce(later, F.lit(False)))
    whole = marks.where("later").select("start", "place", (F.col("start") + F.col("last") + min_words).alias("end"))

    parts = marks.where("NOT later").groupBy("start").agg(F.collect_set(F.struct("first", "last", "key")).alias("parts"))
    parts = written(parts.join(first, "start"), "parts-to-compare")
    windows = texts.join(parts.hint("merge"), same).select("start", "text", "parts")
    windows = written(windows.mapInArrow(_windows(min_words), "start bigint, place bigint, key bigint, hash bigint"), "passage-windows")
    single = _with_first(windows, "inner").where(later).select("start", "place", (F.col("place") + min_words).alias("end"))

    before = Window.partitionBy("start").orderBy("place", "end").rowsBetween(Window.unboundedPreceding, -1)
    runs = whole.union(single).withColumn("opens", F.coalesce((F.col("place") > F.max("end").over(before)).cast("int"), F.lit(1)))
    runs = runs.withColumn("run", F.sum("opens").over(Window.partitionBy("start").orderBy("place", "end").rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("start", "run").agg(F.min("place").alias("place"), F.max("end").alias("end")).join(first, "start")
    number = lambda c: (F.col(c) - F.col("start")).cast("int")
    runs = runs.select(F.col("of").alias("doc_id"), F.col("first_id").alias("text_id"), number("place").alias("first"), number("end").alias("end"))
    return runs.union(copies.select(*TEXT, F.lit(0), F.lit(2**30)))


def _without_runs(runs: Column) -> Column:
    """``text`` without ``runs``; a line break inside a run stays as one between its neighbours."""

    def cut(words: Column) -> Column:
        def part(i: Column) -> Column:
            start = F.when(i == 0, 0).otherwise(runs[F.greatest(i - 1, F.lit(0))]["end"])
            run = runs[F.least(i, F.size(runs) - 1)]
            joined = lambda a, b: F.array_join(F.slice(words, a + 1, F.greatest(b - a, F.lit(0))), "")
            kept = joined(start, F.when(i == F.size(runs), F.size(words)).otherwise(run["first"]))
            breaks = (i < F.size(runs)) & F.contains(joined(run["first"], run["end"]), F.lit("\n"))
            return _let(kept, lambda text: F.when(
                breaks & (text != "") & ~text.rlike(r"\n\s*$"), F.concat(F.rtrim(text, F.lit(SPACE)), F.lit("\n"))
            ).otherwise(text))

        text = F.array_join(F.transform(F.sequence(F.lit(0), F.size(runs)), part), "")
        return F.when(F.element_at(runs, -1)["end"] >= F.size(words), F.rtrim(text, F.lit(SPACE))).otherwise(text)

    return _let(F.regexp_extract_all("text", F.lit(r"\s*+\S++\s*+"), F.lit(0)), cut)


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the later copies of repeated passages.

    Keeps the columns and rows of ``docs``, with ``text`` shortened, and adds (or replaces)
    ``removed_lines`` (long), the number of lines that went as a whole.  Null texts stay
    null; a text that was one copy as a whole becomes empty.
    """
    runs = repeated_runs(docs.select("doc_id", "text"), min_words)
    cut = runs.groupBy(*TEXT).agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("runs")).select(F.struct("*").alias("cut"))
    # The columns of ``docs`` travel in one struct, so that none can clash with those used here.
    held = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    same = F.col("doc_id").eqNullSafe(F.col("cut.doc_id")) & (F.xxhash64("text", F.lit(1)) == F.col("cut.text_id"))
    joined = held.join(cut.hint("merge"), same, "left").select("row", "text", F.col("cut.runs").alias("runs"))
    joined = joined.withColumn("kept", F.when(F.col("runs").isNotNull(), _without_runs(F.col("runs"))))
    lines = lambda text: F.when(F.col(text) == "", 0).otherwise(F.regexp_count(text, F.lit("\n")) + 1)
    removed = F.coalesce(lines("text") - F.when(F.col("kept").isNotNull(), lines("kept")), F.lit(0)).cast("long").alias("removed_lines")
    columns = [F.coalesce("kept", "text").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return joined.select(*columns, removed)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document without passages of 50 words or more that an earlier one holds."""
    return remove_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text"))
