"""Training texts of conversations from the view of each speaker.

For every participant the dialogue is rendered once, with that speaker as the assistant and
the others as users with their names.  Only the assistant's words are to be learnt, so each
text comes with the spans that count in the loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrack.catalog import read_table
from coursetrack.llm.tables import positions

SYSTEM, UNNAMED = "system", "unknown"

# A longer conversation continues in further rows, so that none outgrows a task.
TURNS_PER_PART = 256


def speaker_views(turns: DataFrame) -> DataFrame:
    """One rendered dialogue for each conversation and participant.

    ``turns`` has conv_id, turn, role (the speaker's name, or system) and text.  Returns
    conv_id, part (from 0), speaker, text, n_turns and learnt: spans of the speaker's own
    words in ``text`` (code points, end exclusive).

    Turns go by number, null first, then by role and text.  Parts hold 256 turns of the
    conversation; each later one begins with the system turns before it.  Equal rows count once, a null role is the speaker "unknown" and a null text is
    empty.  System turns keep their role in every view and are no participant; a
    conversation of system turns alone has no view.  Markers inside texts and names are broken up, and line
    breaks in names become spaces.
    """
    role, words = F.coalesce("role", F.lit(UNNAMED)), F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    name = F.regexp_replace(F.replace(role, F.lit("<|"), F.lit("< |")), r"[\r\n]+", " ")
    rows = turns.select("conv_id", "turn", name.alias("role"), words.alias("words")).distinct()
    rows = positions(rows, "conv_id", ["turn", "role", "words"], "place").withColumn("part", F.expr(f"place div {TURNS_PER_PART}"))
    # A system turn also stands in the parts after its own, once for each wording.
    parts = rows.groupBy(F.col("conv_id").alias("of")).agg(F.max("part").alias("last"))
    system = rows.where(F.col("role") == SYSTEM).groupBy("conv_id", "role", "words").agg(*[F.min(c).alias(c) for c in ("turn", "place", "part")])
    system = system.join(parts, F.col("conv_id").eqNullSafe(F.col("of"))).where("part < last")
    again = system.withColumn("part", F.explode(F.sequence(F.col("part") + 1, "last"))).select(*rows.columns)
    rows = rows.union(again)
    turn = F.struct("place", "role", "words")
    dialogues = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    speakers = rows.where(F.col("role") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    views = dialogues.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
    heads = """transform(turns, t -> concat('<|im_start|>', CASE
        WHEN t.role = speaker THEN 'assistant' WHEN t.role = 'system' THEN 'system'
        ELSE concat('user name=', t.role) END, '\n'))"""
    views = views.withColumn("heads", F.expr(heads))
    views = views.withColumn("pieces", F.expr("transform(turns, (t, i) -> concat(heads[i], t.words, '<|im_end|>\n'))"))
    starts = "transform(turns, (t, i) -> aggregate(slice(pieces, 1, i), 0L, (n, p) -> n + char_length(p)) + char_length(heads[i]))"
    views = views.withColumn("starts", F.expr(starts))
    own = """filter(transform(turns, (t, i) -> if(t.role = speaker,
        struct(starts[i] AS start, starts[i] + char_length(t.words) AS end), NULL)), s -> s IS NOT NULL)"""
    return views.select(
        "conv_id", "part", "speaker", F.array_join("pieces", "").alias("text"), F.size("turns").alias("n_turns"), F.expr(own).alias("learnt")
    )


def conversation_views(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation as a training text for each of its speakers."""
    return speaker_views(read_table(spark, base, "conversations"))
