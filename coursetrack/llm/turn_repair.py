"""Repair of conversations so that user and assistant alternate, after at most one system turn.

Turns are kept, given another role, deleted or inserted at least cost.  The initials of the
roles are aligned with each feasible length of the wanted pattern, by edit distance within a
band that the best cost so far allows.  Long conversations are aligned in pieces: each piece
from every role that can stand before it to every role it can end with, so that joining the
pieces gives the same result as one alignment of the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrack.llm.tables import written

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; the last for a truncated turn that stays
PIECE = 64  # turns aligned at once
ROWS_PER_PART = 4096
SPACE = " \t\n\x0b\f\r"

# What still has to be inserted after the last turn, by its role's initial.
CLOSING = {"": "", "a": "", "u": "I", "s": "II"}
FOLLOWS = {"": "u", "s": "u", "a": "u", "u": "a"}
ROLE = {"u": "user", "a": "assistant"}


def _align(roles: str, faults: str, target: str, most: int) -> tuple[int, str] | None:
    """Cost and edits that turn ``roles`` into ``target``, the edits first in ASCII order among the cheapest.

    None if that costs more than ``most``.  No turn is inserted after the last given one.
    """
    n, m, never = len(roles), len(target), 1 << 60
    gone = faults.count("b") + faults.count("d")  # turns that are deleted in any case
    more = m - (n - gone)
    spare = most - DELETE * gone - (INSERT * more if more > 0 else -DELETE * more)
    if spare < 0:
        return None
    # Every step further off costs an insertion and a deletion.
    off = spare // (INSERT + DELETE)
    low, high = min(0, more) - off, max(0, more) + off
    live = [0, *accumulate(fault not in "bd" for fault in faults)]
    rest = [never] * m + [0, never]
    edits = []
    for i in range(n - 1, -1, -1):
        role, stays, kept = roles[i], faults[i] not in "bd", TRUNCATED * (faults[i] == "t")
        after, rest, chosen = rest, [never] * (m + 2), [""] * (m + 1)
        for j in range(min(m, live[i] + high), max(0, live[i] + low) - 1, -1):
            # In ASCII order, so that the first of equal costs stays.
            cost, edit = DELETE + after[j], "D"
            if j < m:
                wanted = target[j]
                if wanted != "s" and INSERT + rest[j + 1] < cost:
                    cost, edit = INSERT + rest[j + 1], "I"
                if stays and role == wanted:
                    if kept + after[j + 1] < cost:
                        cost, edit = kept + after[j + 1], "K"
                elif stays and wanted != "s" and REROLE + kept + after[j + 1] < cost:
                    cost, edit = REROLE + kept + after[j + 1], "R"
            rest[j], chosen[j] = cost, edit
        edits.append(chosen)
    if rest[0] > most:
        return None
    i = j = 0
    audit = []
    while i < n:
        edit = edits[n - 1 - i][j]
        audit.append(edit)
        i += edit != "I"
        j += edit != "D"
    return rest[0], "".join(audit)


@lru_cache(1 << 15)
def _piece(roles: str, faults: str, before: str) -> dict[str, tuple[int, str]]:
    """Cheapest edits of a piece after the role ``before``, for each role that can then be the last."""
    kept = sum(f not in "bd" for f in faults)
    best: dict[str, tuple[int, str]] = {}
    for length in sorted(range(2 * kept + 1), key=lambda size: abs(size - kept)):
        start = FOLLOWS[before]
        targets = [("ua" if start == "u" else "au") * length]
        if not before and length:
            targets.append("s" + "ua" * length)
        for target in {t[:length] for t in targets}:
            last = target[-1:] or before
            # Rerole what isn't deleted: a cost that no length exceeds.
            most = best[last][0] if last in best else DELETE * len(roles) + (REROLE + TRUNCATED) * len(roles) + INSERT * length
            found = _align(roles, faults, target, most)
            if found and (last not in best or found < best[last]):
                best[last] = found
    return best


def audit_of(roles: str, faults: str) -> tuple[int, str]:
    """Least cost of a conversation's repair and its edits: Keep, Rerole, Delete, Insert by their initials.

    ``roles`` holds each turn's initial, ``faults`` a letter for each: b(lank), d(uplicate),
    t(runcated) or another.  Of the cheapest repairs the one first in ASCII order is taken.
    """
    live, steps = {"": (0, 0)}, []
    for at in range(0, len(roles), PIECE):
        options: dict[str, list] = {}
        for before, (cost, rank) in live.items():
            for last, (more, audit) in _piece(roles[at : at + PIECE], faults[at : at + PIECE], before).items():
                options.setdefault(last, []).append((cost + more, rank, audit, before))
        chosen = {last: min(found) for last, found in options.items()}
        # No audit so far begins another one, so their order stays whatever follows.
        order = sorted(chosen, key=lambda last: chosen[last][1:3])
        live = {last: (chosen[last][0], order.index(last)) for last in chosen}
        steps.append(chosen)
    cost, _, last = min((cost + INSERT * len(CLOSING[last]), rank, last) for last, (cost, rank) in live.items())
    audit = [CLOSING[last]]
    for chosen in reversed(steps):
        audit.append(chosen[last][2])
        last = chosen[last][3]
    return cost, "".join(reversed(audit))


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for parts in batch.column("parts").to_pylist():
            roles, faults = "".join(p["roles"] for p in parts), "".join(p["faults"] for p in parts)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            rows.append((*(faults.count(f) for f in "bdt"), illegal, *audit_of(roles, faults)))
        names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        columns = [pa.array(c, pa.string() if n == "audit" else pa.int64()) for n, c in zip(names, zip(*rows))] if rows else []
        if rows:
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names])


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per edit: the place of its turn (of the next one for an insertion) and the role it gives."""
    columns, rows = ["place", "step", "edit", "new_role"], []
    for batch in batches:
        for parts, audit in zip(batch["parts"], batch["audit"]):
            turns = ((p["start"] + i, role) for p in parts for i, role in enumerate(p["roles"]))
            place, initial = next(turns)
            last, after = "", 1
            for edit in audit:
                role = None
                if edit in "IR":
                    last = FOLLOWS[last]
                    role = ROLE[last]
                elif edit == "K":
                    last = initial
                if edit == "I":
                    rows.append((place, 0 if initial else after, edit, role))
                    after += 1
                else:
                    rows.append((place, 1, edit, role))
                    place, initial = next(turns, (place, ""))
                    after = 2
                if len(rows) == 50_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audits of conversations, and their turns after the repair.

    ``turns`` has conv_id, turn, role and text; nulls in role and text count as one space, a
    null conv_id is a conversation of its own.  Turns go by number, null first, then by role
    and text.  Blank turns and those that repeat an earlier one's role and text are deleted.

    The first result has a row per conversation: gaps (turn numbers missing between the first
    and the last), blank, duplicate and truncated (turns by their first fault), illegal
    (neighbouring roles that may not follow each other), cost and audit, the edits' initials
    in order.  The second has conv_id, place, step (together the order), edit, role and text of
    every turn that stays or is inserted.  A conversation's audit, a letter per edit, is
    handled by one task; its texts never are.
    """
    plain = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    short = [F.left(c, F.lit(64)) for c in ("role", "text")]
    placed = plain.repartitionByRange("conv_id", "turn", *short).sortWithinPartitions("conv_id", "turn", *short, "role", "text")
    words = F.rtrim("text", F.lit(SPACE))
    initial = F.left("role", F.lit(1))
    # Turns are judged as they are written, so that the search for repeats and the audits read no texts.
    placed = written(placed.select(
        "*", F.monotonically_increasing_id().alias("place"), F.md5(F.to_json(F.struct("conv_id", "role", "text"))).alias("same"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
        F.when(words == "", "b").when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-").alias("fault"),
    ), "placed-turns")

    seen = placed.select("conv_id", "turn", "place", "same", "initial", "fault")
    repeated = seen.groupBy("same").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    fault = F.expr("CASE WHEN fault <> 'b' AND place > first THEN 'd' ELSE fault END").alias("fault")
    marked = seen.join(repeated.drop("last"), "same", "left").select("conv_id", "turn", "place", "initial", fault)

    ordered = F.sort_array(F.collect_list(F.struct("place", "initial", "fault")))
    parts = marked.groupBy("conv_id", F.expr(f"place div {ROWS_PER_PART}")).agg(ordered.alias("held")).select(
        "conv_id", F.struct(F.col("held")[0]["place"].alias("start"), F.array_join("held.initial", "").alias("roles"), F.array_join("held.fault", "").alias("faults")).alias("part")
    )
    parts = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    audits = written(parts.mapInArrow(_audits, f"conv_id {kind}, parts {parts.schema['parts'].dataType.simpleString()}, "
                                      "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"), "turn-audits")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    numbers = placed.groupBy(F.col("conv_id").alias("of")).agg(gaps.alias("gaps"))
    report = audits.join(numbers, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    edits = audits.select("parts", "audit").mapInPandas(_edits, "place bigint, step int, edit string, new_role string").where("edit <> 'D'")
    repaired = edits.join(placed, "place").select(
        "conv_id", "place", "step", "edit", F.coalesce("new_role", "role").alias("role"), F.expr("if(edit = 'I', '', text)").alias("text")
    )
    return report, repaired


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lines of each conversation; its rows follow each other, over batches too."""
    held, digest, started = None, None, False
    names, found = ["conv_id", "sha256"], []
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
            if started and conversation == held:
                digest.update(b"\n")
            else:
                if started:
                    found.append((held, digest.hexdigest()))
                held, digest, started = conversation, hashlib.sha256(), True
            digest.update(line.encode())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], kind), pa.array([d for _, d in found])], names)
            found = []
    if started:
        yield pa.RecordBatch.from_arrays([pa.array([held], kind), pa.array([digest.hexdigest()])], names)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's transcript, its lines ``role:text`` in order of place and step.

    The lines pass through a task one by one, so a long conversation needs no more memory.
    """
    lines = turns.select("conv_id", "place", "step", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line")
    return lines.mapInArrow(_digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of every conversation in ``conversations`` (conv_id) and its repaired transcript's digest.

    Conversations without turns have zeros, an empty audit and the digest of an empty text.
    """
    report, repaired = repair_conversations(turns)
    result = conversations.select("conv_id").distinct()
    for part in (report, transcript_digests(repaired).withColumnRenamed("sha256", "repaired_sha256")):
        part = part.withColumnRenamed("conv_id", "of")
        result = result.join(part, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    numbers = [c for c in report.columns if c not in ("conv_id", "audit")]
    return result.fillna(0, numbers).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
