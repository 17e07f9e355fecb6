"""Repeated passages, near copies and fingerprints against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from coursetrack.llm import fingerprints, line_dedup, ngram_join

SCHEMA = "doc_id long, text string, text_id string, line int"


def frame(spark, rows):
    """Documents with two more columns, whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def without_repeats(rows, least):
    """The words left when every run of ``least`` words that an earlier place holds is deleted."""
    first, left = {}, {}
    for i, text in rows:
        words, gone = text.split(), set()
        for a in range(len(words) - least + 1):
            place = first.setdefault(tuple(words[a : a + least]), (i, a))
            if place[0] != i or place[1] + least <= a:
                gone |= set(range(a, a + least))
        left[i] = [w for n, w in enumerate(words) if n not in gone]
    return left


@pytest.mark.parametrize("least", [7, 12])
def test_repeated_passages_equal_brute_force(spark, least):
    draw = random.Random(5)
    rows = [(i, "\n".join(draw.choice(["a b", "c d e", "f", "", "g h i j k", "l m"]) for _ in range(draw.randint(1, 14)))) for i in range(60)]
    passages = [" ".join(f"w{draw.randint(0, 400)}" for _ in range(40)).split() for _ in range(8)]
    for i in range(60, 200):
        part = draw.choice(passages)[draw.randint(0, 20) : draw.randint(21, 40)]
        rows.append((i, f"own{i} " + draw.choice([" ", "\n"]).join(part) + f" end{i}\nlast{i}"))
    found = line_dedup.remove_repeated_lines(frame(spark, rows), min_words=least)
    assert found.columns == ["doc_id", "text", "text_id", "line", "removed_lines"]
    assert {r.doc_id: r.text.split() for r in found.collect()} == without_repeats(rows, least)


def test_passages_inside_lines_go(spark):
    shared = " ".join(f"s{i}" for i in range(60))
    rows = [(1, f"one {shared} two"), (2, f"three {shared} four\nfive"), (3, "six\nseven " + shared.replace(" ", "\n") + "\neight")]
    found = line_dedup.remove_repeated_lines(frame(spark, rows)).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in found} == {1: (rows[0][1], 0), 2: ("three four\nfive", 0), 3: ("six\nseven\neight", 59)}


def test_whole_repeated_lines_go(spark):
    lines = [" ".join(f"l{n}w{i}" for i in range(30)) for n in range(2)]
    rows = [(1, "\n".join(["a", *lines, "b"])), (2, "\n".join(["c", *lines, "d"])), (3, "\n".join(["  e", *lines])), (4, "\n".join([*lines, "f", ""]))]
    found = line_dedup.remove_repeated_lines(frame(spark, rows)).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in found} == {1: (rows[0][1], 0), 2: ("c\nd", 2), 3: ("  e", 2), 4: ("f\n", 2)}


def test_repeated_lines_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "a b c"), (3, "a b c"), (3, "a b c")]
    found = line_dedup.remove_repeated_lines(frame(spark, rows), min_words=3).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found if r.doc_id != 1) == [(0, "a b c"), (2, ""), (3, ""), (3, "")]
    assert line_dedup.remove_repeated_lines(frame(spark, [])).count() == 0


def ngrams(text, n=4):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def groups_of(rows, percent):
    sets, root = {i: ngrams(t) for i, t in rows}, {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.mark.parametrize("tile", [1000, 20])
def test_ngram_groups_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "TILE", tile)
    draw = random.Random(3)
    base = [[f"w{draw.randint(0, 300)}" for _ in range(draw.choice([1, 3, 5, 12, 40, 90, 200]))] for _ in range(20)]
    rows = []
    for i in range(300):
        words = list(draw.choice(base))
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3, 5])):
            words[draw.randrange(len(words))] = f"X{draw.randint(0, 9999)}"
        rows.append((i * 3, draw.choice([" ", "\n"]).join(words)))
    rows += [(5001, None), (5002, ""), (5003, " \n")]
    found = ngram_join.ngram_groups(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_of(rows, 85)


def test_common_phrases_alone_share_no_part():
    draw = np.random.default_rng(2)
    phrase = np.sort(draw.integers(0, 2**64 - 1, 60, dtype=np.uint64))
    bounds = ngram_join.SizeBounds(80, 400)
    own = [draw.integers(0, 2**64 - 1, 240, dtype=np.uint64) for _ in range(300)]
    parts = [bounds.part_hashes(np.sort(np.append(o, phrase)), phrase) for o in own]
    assert len(np.unique(np.concatenate(parts))) == sum(map(len, parts))
    for o, found in zip(own, parts):  # 270 of 330 n-grams in common
        near = np.append(o[30:], draw.integers(0, 2**64 - 1, 30, dtype=np.uint64))
        assert np.isin(bounds.part_hashes(np.sort(np.append(near, phrase)), phrase), found).any()


def test_near_copies_are_not_reported_by_every_block(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PARTS_AT_ONCE", 500)
    reported, components = [], ngram_join.connected_components
    monkeypatch.setattr(ngram_join, "connected_components", lambda links: reported.append(links.count()) or components(links))
    rows = [(i, " ".join("changed" + str(i) if w == i else f"w{w}" for w in range(300))) for i in range(200)]
    found = ngram_join.ngram_groups(frame(spark, rows).repartition(8)).collect()
    assert {r.component_id for r in found} == {0}
    assert reported[-2] < 2 * len(rows)


def test_texts_meet_their_leads_in_the_same_way_at_any_size(spark, monkeypatch):
    plans, components = [], ngram_join.connected_components
    monkeypatch.setattr(ngram_join, "connected_components", lambda links: plans.append(links._jdf.queryExecution().executedPlan().toString()) or components(links))
    ngram_join.ngram_groups(frame(spark, [(1, "a b c d e"), (2, "a b c d e")]))
    assert "SortMergeJoin" in plans[1] and "BroadcastHashJoin" not in plans[1]


def test_ngram_groups_odd_rows(spark):
    found = ngram_join.ngram_groups(frame(spark, [(None, "a b c"), (4, "a b c"), (4, "a b c"), (2, "A  B c")]))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [(0, 0), (2, 2), (4, 2), (4, 2)]
    assert ngram_join.ngram_groups(frame(spark, [])).count() == 0


def test_near_fingerprints_equal_brute_force(spark):
    draw = random.Random(1)
    values = {draw.getrandbits(64) for _ in range(150)}
    values |= {v ^ sum(1 << draw.randrange(64) for _ in range(3)) & (1 << 64) - 1 for v in values}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = fingerprints.near_fingerprints(spark.createDataFrame([(v,) for v in signed * 2], "fingerprint long"))
    wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert {(r.a, r.b) for r in found.collect()} == wanted and found.count() == len(wanted)


def test_edited_texts_take_the_start_of_the_next(spark):
    texts = {9: "abcdef", 7: None, 5: "é😀xyz12", 2: "0123456789"}
    found = fingerprints.with_edited_text(frame(spark, [*texts.items(), (9, "abcdef")])).collect()
    assert {r.doc_id: r.edited for r in found} == {9: "abcd", 7: "", 5: "é😀xyz01", 2: "0123456abc"}
    assert len(found) == 4


def test_equal_texts_have_equal_fingerprints(spark):
    rows = [(1, "one two three"), (2, "One two  three"), (3, ""), (4, "x" * 100_000)]
    found = {r.doc_id: r.fingerprint for r in fingerprints.simhash(frame(spark, rows), ["doc_id"]).collect()}
    assert found[1] == found[2] != found[4] and found[3] == 0
