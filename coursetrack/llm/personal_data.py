"""Personal data in texts: fixed patterns, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers match fixed patterns.  They seed a
bootstrapped search.  The words before a span are a lexical pattern; patterns and the
values that follow them form a graph.  Long random-looking words seed one more kind, secrets.  A pattern is as sure of a kind as the values that
it is seen with, a value as the patterns that lead to it, and a few rounds spread this
from the seeds.  Values that sure patterns announce become spans too, such as a customer
number that always follows "card no."

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursetrack.catalog import read_table
from coursetrack.llm.tables import written

KINDS = ["email", "ip", "card", "phone"]

# What the search by context looks at: words with a digit or @, and neighbouring groups of digits.
WORD, GROUPS = "word", "groups"
CANDIDATES = [WORD, GROUPS]
DIGITS = r"[0-9][0-9()./-]*+(?![^\s,;:!?)\"'])"

# What each kind matches, from the left and without overlap.  Starts are tied to the start
# of a run of characters (or the end of the last match) and runs never give back, so that
# long runs take linear time.  The test is a quick way to skip a text.
PATTERNS = {
    "email": (
        "contains(text, '@')",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]++"
        r"[A-Za-z0-9.-]*?(?<=[A-Za-z0-9-])(?!\.?[A-Za-z0-9-])",
    ),
    "ip": ("contains(text, '.')", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("true", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])"),
    "phone": ("contains(text, '+')", r"\+[0-9][ ().0-9-]+[0-9]"),
    WORD: ("true", r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"),
    GROUPS: ("true", rf"(?<!\S)[+(]*+{DIGITS}(?: ++\(?{DIGITS})++"),
}

# Which matches count; a failed one is dropped.
CHECKS = {
    "email": "true",
    "ip": r"forall(split(value, '[.]'), p -> length(ltrim('0', p)) <= 3 AND int(right(concat('0', p), 3)) <= 255)",
    "card": "luhn_check(regexp_replace(value, '[^0-9]', ''))",
    "phone": "length(regexp_replace(value, '[^0-9]', '')) BETWEEN 10 AND 15",
    WORD: "length(value) > 1 AND contains(value, '@') OR length(regexp_replace(value, '[^0-9]', '')) >= 4",
    GROUPS: "length(regexp_replace(value, '[^0-9]', '')) >= 4",
}

# Keys and tokens: at least 20 letters and digits in a row that change places often.
SECRET, RANDOM_LOOKING = "secret", r"(?<![A-Za-z0-9])(?=[A-Za-z0-9]{20})[A-Za-z]*+(?:[0-9]++[A-Za-z]++){4}"

# What may surround a value without being part of it.
AROUND, AFTER = "\"'([{<", ".,;:!?)]}>\"'#$%&*"

TEXT = ["doc_id", "text_id"]

# Characters before a match that its context is taken from, and the most matches they can hold.
CONTEXT, CONTEXT_MATCHES = 80, 40


def _text_id() -> F.Column:
    return F.xxhash64("text").alias("text_id")


def matches(docs: DataFrame) -> DataFrame:
    """Checked matches of all patterns: doc_id, text_id, kind, start, end, value, before.

    ``before`` has the last two words before the match, in lower case.  A text is split at
    its matches, and the lengths of the parts add up to positions in code points.
    """
    found = []
    for kind, (test, pattern) in PATTERNS.items():
        parts = F.arrays_zip(F.split("text", pattern).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("value"))
        found.append(F.struct(F.lit(kind).alias("kind"), F.when(F.expr(test), parts).alias("parts")))
    texts = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", _text_id(), F.inline(F.array(*found)))
    parts = texts.select(*TEXT, "kind", F.posexplode("parts").alias("n", "part")).where("part.value IS NOT NULL")
    values = parts.select(
        *TEXT, "kind", "n", F.expr("part.value AS value"), F.expr("bigint(char_length(part.gap)) AS skipped"),
        F.expr(f"right(part.gap, {CONTEXT})").alias("gap"),
    ).dropDuplicates([*TEXT, "kind", "n"])
    so_far = Window.partitionBy(*TEXT, "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("skipped") + F.char_length("value")).over(so_far)
    recent = Window.partitionBy(*TEXT, "kind").orderBy("n").rowsBetween(-CONTEXT_MATCHES, -1)
    text_before = F.concat(F.array_join(F.collect_list(F.concat("gap", "value")).over(recent), ""), "gap")
    before = F.lower(F.regexp_extract(F.right(text_before, F.lit(CONTEXT)), r"(\S+\s+\S+)\s*$", 1))
    placed = values.withColumns({"end": end, "before": before}).withColumn("start", F.col("end") - F.char_length("value"))
    candidate = F.col("kind").isin(CANDIDATES)
    opening = F.when(F.col("kind") == WORD, F.char_length("value") - F.char_length(F.ltrim("value", F.lit(AROUND)))).otherwise(0)
    placed = placed.withColumn("start", F.col("start") + opening)
    trimmed = F.when(F.col("kind") == WORD, F.rtrim(F.ltrim("value", F.lit(AROUND)), F.lit(AFTER))).when(candidate, F.rtrim("value", F.lit(AFTER)))
    placed = placed.withColumn("value", F.coalesce(trimmed, "value")).withColumn("end", F.col("start") + F.char_length("value"))
    passed = F.coalesce(*[F.when(F.col("kind") == kind, F.expr(check)) for kind, check in CHECKS.items()])
    return placed.where(passed).select(*TEXT, "kind", "start", "end", "value", "before")


def _free_candidates(found: DataFrame) -> DataFrame:
    """Candidates that no match of a fixed pattern overlaps."""
    text = Window.partitionBy(*TEXT).orderBy("start", "end")
    fixed = ~F.col("kind").isin(CANDIDATES)
    marked = found.withColumn("reached", F.max(F.when(fixed, F.col("end"))).over(text.rowsBetween(Window.unboundedPreceding, -1)))
    marked = marked.withColumn("next", F.min(F.when(fixed, F.col("start"))).over(text.rowsBetween(1, Window.unboundedFollowing)))
    return marked.where(~fixed & (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("next", "end") >= F.col("end")))


def announced_values(seeds: DataFrame, candidates: DataFrame, rounds: int = 3, support: int = 3, sure: float = 0.8) -> DataFrame:
    """Values of ``candidates`` that their contexts show to be of a kind: value, kind.

    Both inputs have value and before, ``seeds`` also kind.  A pattern counts once it has
    been seen with ``support`` different values of the kind; a value needs a score of
    ``sure``.
    """
    known = seeds.select("value", "kind").distinct().withColumn("score", F.lit(1.0))
    links = seeds.select("before", "value").union(candidates.select("before", "value")).where("before <> ''").distinct()
    links = written(links, "pattern-links")
    most = 4 * links.count()
    sizes = links.groupBy("before").agg(F.count("*").alias("n")).where(F.col("n") > support)
    scores = known = written(known, "seed-values", most)
    for _ in range(rounds):
        seen = links.join(scores, "value").groupBy("before", "kind").agg(F.sum("score").alias("held")).where(F.col("held") >= support)
        patterns = seen.join(sizes, "before").select("before", "kind", (F.col("held") / (F.col("n") + 1)).alias("confidence"))
        doubt = F.exp(F.sum(F.log(1 - F.col("confidence"))))
        reached = links.join(patterns, "before").groupBy("value", "kind").agg((1 - doubt).alias("score"))
        reached = written(reached.where(F.col("score") >= sure / 2), "value-scores", most)
        if not reached.count():
            break
        scores = known.union(reached.join(known, "value", "left_anti"))
    best = scores.join(known, "value", "left_anti").where(F.col("score") >= sure)
    return best.groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text: doc_id, text_id, kind, start, end, base.

    ``base`` tells spans of fixed patterns from those found by context.  Positions are code
    points, the end exclusive.  Null and empty texts have none; equal rows count once.
    """
    found = written(matches(docs.select("doc_id", "text")), "identifier-matches")
    base = found.where(~F.col("kind").isin(CANDIDATES))
    candidates = written(_free_candidates(found), "identifier-candidates")
    secrets = candidates.where((F.col("kind") == WORD) & F.col("value").rlike(RANDOM_LOOKING)).withColumn("kind", F.lit(SECRET)).select(*base.columns)
    seeds = base.unionByName(secrets)
    announced = candidates.drop("kind").join(announced_values(seeds, candidates), "value")
    # A number in groups covers the groups that are values of their own.
    wider = Window.partitionBy(*TEXT).orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    announced = announced.withColumn("reached", F.max("end").over(wider)).where("reached IS NULL OR reached <= start")
    columns = [*TEXT, "kind", "start", "end"]
    return base.select(*columns, F.lit(True).alias("base")).union(secrets.union(announced.select(*secrets.columns)).select(*columns, F.lit(False)))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as ``<email>``.

    Overlapping spans become one, named for the first.  Keeps all rows and columns.
    """
    order = Window.partitionBy(*TEXT).orderBy("start", "end", "kind")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = personal_spans(docs).withColumn("opens", F.coalesce((F.col("start") >= reached).cast("int"), F.lit(1)))
    spans = spans.withColumn("span", F.sum("opens").over(order)).groupBy(*TEXT, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", F.struct("start", "end", "kind")).alias("kind")
    )
    listed = spans.groupBy(*TEXT).agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("_spans"))
    listed = written(listed.select(F.struct("*").alias("_found")), "identifier-spans").hint("merge")
    # The columns of ``docs`` travel in one struct, so that none can clash with those used here.
    held = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text")
    joined = held.join(listed, F.col("doc_id").eqNullSafe(F.col("_found.doc_id")) & (F.xxhash64("text") == F.col("_found.text_id")), "left")
    joined = joined.select("_row", "text", F.col("_found._spans").alias("_spans"))
    # The part before each span with its name, then the rest.
    parts = """concat(array_join(transform(_spans, (s, i) -> concat(
        substring(text, int(if(i = 0, 0, _spans[greatest(i - 1, 0)].end)) + 1, int(s.start - if(i = 0, 0, _spans[greatest(i - 1, 0)].end))),
        '<', s.kind, '>')), ''), substring(text, int(element_at(_spans, -1).end) + 1))"""
    masked = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.expr(parts))
    return joined.select(*[masked.alias("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Number of identifiers of each kind in every document, and where they are."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    order = F.array_position(F.array(*map(F.lit, [*KINDS, SECRET])), F.col("kind"))
    named = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "end").alias("name"))
    listed = lambda spans: F.array_join(F.transform(F.sort_array(F.collect_list(spans)), lambda s: s["name"]), ",")
    counts = [F.count_if(F.col("base") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in KINDS]
    by_text = personal_spans(docs).groupBy(*TEXT).agg(
        *counts, F.count_if(F.col("kind") == SECRET).alias("n_secret"), F.count("*").alias("n_spans"),
        listed(F.when(F.col("base"), named)).alias("fixed"), listed(named).alias("spans")
    )
    by_text = by_text.withColumnRenamed("doc_id", "of")
    texts = docs.select("doc_id", F.coalesce(_text_id(), F.lit(0)).alias("text"))
    joined = texts.join(by_text, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text") == F.col("text_id")), "left")
    return joined.select(
        "doc_id",
        *[F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.coalesce("fixed", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_secret", "n_spans")],
    )
