"""Conversation repair against a search of all edit sequences.  All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pandas as pd
import pytest

from coursetrack.llm import turn_repair


def cheapest(roles, faults):
    """Cost and first audit in ASCII order, by trying edits in order of cost and then of audit."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, at, made = heapq.heappop(heap)
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", made):
            return cost, audit
        if len(made) > 2 * len(roles) + 3 or not re.fullmatch("s?(ua)*u?", made):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", at, made + role))
        if at < len(roles):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, made))
            if faults[at] not in "bd":
                more = 3 * (faults[at] == "t")
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, made + roles[at]))
                for role in "ua":
                    heapq.heappush(heap, (cost + more + 3, audit + "R", at + 1, made + role))


@pytest.mark.parametrize("piece", [64, 2, 1])
def test_audits_equal_search_of_all_edits(monkeypatch, piece):
    monkeypatch.setattr(turn_repair, "PIECE", piece)
    draw = random.Random(piece)
    for _ in range(250):
        size = draw.randint(0, 6)
        roles, faults = "".join(draw.choices("suua?a", k=size)), "".join(draw.choices("---tbd", k=size))
        assert turn_repair.audit_of(roles, faults) == cheapest(roles, faults), (roles, faults)


def test_long_conversations_are_aligned_in_pieces():
    roles = "s" + "uaau" * 5000
    cost, audit = turn_repair.audit_of(roles, "-" * len(roles))
    assert len(audit) - audit.count("I") == len(roles) and cost == 3 * audit.count("I") + 3 * audit.count("R") + 4 * audit.count("D")


def test_edits_of_many_conversations_share_frames():
    part = lambda start, roles: [{"start": start, "roles": roles}]
    held = [(part(0, "ua"), "KK"), (part(2, "a"), "IK"), (part(3, "u"), "KI"), (part(4, "?"), "D")]
    frames = list(turn_repair._edits(iter([pd.DataFrame(held[:2], columns=["parts", "audit"]), pd.DataFrame(held[2:], columns=["parts", "audit"])])))
    assert len(frames) == 1 and [tuple(r) for r in frames[0].itertuples(index=False)] == [
        (0, 1, "K", None), (1, 1, "K", None), (2, 0, "I", "user"), (2, 1, "K", None), (3, 1, "K", None), (3, 2, "I", "assistant"), (4, 1, "D", None),
    ]
    long = pd.DataFrame([(part(0, "ua" * 30_000), "KK" * 30_000)] * 2, columns=["parts", "audit"])
    assert [len(f) for f in turn_repair._edits(iter([long]))] == [50_000, 50_000, 20_000]
    assert not list(turn_repair._edits(iter([long[:0]])))


def test_repaired_turns_and_report(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello"), (1, 2, "assistant", "Hello"), (1, 5, "user", " \n"),
        (2, None, "assistant", "So."), (2, 3, None, "What?"), (3, 1, None, None), (None, 0, "user", "Alone."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, place string, first int")
    asked = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, None)], "conv_id long")
    found = {r.conv_id: r for r in turn_repair.repair_report(turns, asked).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(found[1])[1:] == (2, 1, 1, 1, 1, 11, "KKKDD", digest("system:Be kind.", "user:Hi!", "assistant:Hello"))
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 1, 6, "RR", digest("user:So.", "assistant:What?"))
    assert tuple(found[3])[1:] == (0, 1, 0, 0, 0, 4, "D", digest())
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "", digest())
    assert tuple(found[None])[1:] == (0, 0, 0, 0, 0, 3, "KI", digest("user:Alone.", "assistant:"))
