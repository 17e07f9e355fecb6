"""SimHash fingerprints of texts, and search for those within a Hamming radius.

Every word votes with its weight on each of 64 bits, for the bit if its hash has it and
against it if not; the signs are the fingerprint.  Similar texts differ in few bits.

For the search the bits are cut into blocks.  Two fingerprints within the radius agree in
all blocks but ``radius``, so each choice of the other blocks is a table keyed by them, and
equal keys give all pairs.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursetrack.catalog import read_table
from coursetrack.llm.tables import written

BITS = 64

# Bits 0 and 32: two counters share a 64-bit sum.
PAIR = (1 << 32) + 1


def simhash(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Fingerprint (long) of the words of ``text`` for each distinct value of ``keys``.

    Words are parted by white space and compared without case.  A word weighs the square of
    its length, up to 16 letters, since short words say little about a text; repeated words
    vote each time.  A text without words has fingerprint 0.
    """
    words = texts.select(*keys, F.explode(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")).alias("word"))
    length = F.least(F.char_length("word"), F.lit(16)).cast("long")
    votes = words.select(*keys, F.xxhash64("word").alias("hash"), (length * length).alias("weight"))
    bits = [F.sum(F.shiftright("hash", i).bitwiseAND(PAIR) * F.col("weight")).alias(f"b{i}") for i in range(BITS // 2)]
    sums = votes.groupBy(*keys).agg(F.sum("weight").alias("total"), *bits)
    terms = []
    for i in range(BITS // 2):
        low, high = F.col(f"b{i}").bitwiseAND((1 << 32) - 1), F.shiftrightunsigned(f"b{i}", 32)
        terms += [F.when(2 * votes_for > F.col("total"), F.lit(1 << at if at < 63 else -(1 << 63))).otherwise(0) for at, votes_for in ((i, low), (i + 32, high))]
    fingerprint = terms[0]
    for term in terms[1:]:
        fingerprint = fingerprint.bitwiseOR(term)
    return sums.select(*keys, fingerprint.alias("fingerprint"))


def likeness(a: str, b: str) -> F.Column:
    """Share of equal bits."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / BITS


def near_fingerprints(fingerprints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs a < b of distinct values of ``fingerprint`` that differ in at most ``radius`` bits.

    More blocks make longer keys, for larger tables, and more tables.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    signed = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])
    distinct = fingerprints.select("fingerprint").distinct().withColumn("masks", signed)
    tables = distinct.select("fingerprint", F.posexplode("masks").alias("table", "mask"))
    tables = written(tables.select("table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint"), "fingerprint-tables")
    a, b = tables.withColumnRenamed("fingerprint", "a"), tables.withColumnRenamed("fingerprint", "b")
    close = (F.col("x.a") < F.col("y.b")) & (F.bit_count(F.col("x.a").bitwiseXOR(F.col("y.b"))) <= radius)
    pairs = a.alias("x").join(b.alias("y"), (F.col("x.table") == F.col("y.table")) & (F.col("x.key") == F.col("y.key")) & close)
    return pairs.select("a", "b").distinct()


def successors(rows: DataFrame, key: list[str]) -> DataFrame:
    """For each distinct row the next one in descending order of ``key``, after the last the first.

    Adds ``next``, a struct of ``key``.  Rows are sorted by range; only the first row of
    each range is looked at from outside it.
    """
    order = [F.desc_nulls_last(k) for k in key]
    ranged = written(rows.distinct().repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "row-order")
    row = F.struct(*key)
    within = ranged.withColumn("place", F.row_number().over(Window.partitionBy("range").orderBy(*order)))
    inside = F.lead(row).over(Window.partitionBy("range").orderBy(*order))
    heads = within.where("place = 1").select("range", row.alias("head"))
    ranges = Window.partitionBy(F.lit(0)).orderBy("range")
    after = F.coalesce(F.lead("head").over(ranges), F.first("head").over(ranges))
    return ranged.withColumn("next", inside).join(heads.select("range", after.alias("after")), "range").select(
        *rows.columns, F.coalesce("next", "after").alias("next")
    )


def with_edited_text(docs: DataFrame) -> DataFrame:
    """Each text, and a copy whose last third is replaced by the start of the next text.

    Returns doc_id, doc_key (0 for a null doc_id), text_id, next (doc_id and text_id), text
    and edited, one row for each distinct doc_id and text.  "Next" goes by descending doc_id, from the last to the first.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Plain equality on keys that are never null lets the joins and the votes share one partitioning.
    text_id = F.xxhash64("text", F.col("doc_id").isNull()).alias("text_id")
    texts = texts.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("doc_key"), text_id, "text")
    sizes = texts.select("doc_id", "text_id", F.expr("char_length(text) div 3").alias("replaced"))
    order = written(successors(sizes, ["doc_id", "text_id"]), "next-texts")
    key = ["doc_key", "text_id"]
    following = order.selectExpr("coalesce(next.doc_id, 0) AS doc_key", "next.text_id", "doc_id AS of", "text_id AS of_text", "next", "replaced")
    # Both joins use the same columns of the texts, so Spark shuffles the texts once.
    keyed = texts.drop("doc_id")
    heads = keyed.join(following.hint("merge"), key).selectExpr(
        "of AS doc_id", "coalesce(of, 0) AS doc_key", "of_text AS text_id", "next", "replaced", "left(text, int(replaced)) AS head"
    )
    edited = "concat(left(text, int(char_length(text) - replaced)), head) AS edited"
    return keyed.join(heads.hint("merge"), key).selectExpr("doc_id", *key, "next", "text", edited).dropDuplicates(key)


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document and of its edited text, and how alike they are.

    ``near_texts`` counts the other fingerprints within three bits.
    """
    texts = with_edited_text(read_table(spark, base, "documents"))
    key = ["doc_id", "doc_key", "text_id", "next", "n_chars", "edited_sha256"]
    both = texts.select(
        "doc_id", "doc_key", "text_id", "next", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("version", "text"),
    )
    voted = simhash(both, [*key, "version"])
    version = lambda n: F.max(F.when(F.col("version") == n, F.col("fingerprint")))
    found = written(voted.groupBy(*key).agg(version(0).alias("own"), version(1).alias("edited")), "fingerprints")
    pairs = near_fingerprints(found.select(F.col("own").alias("fingerprint")))
    near = pairs.select("a").union(pairs.select("b")).groupBy("a").agg(F.count("*").alias("near_texts")).withColumnRenamed("a", "own")
    following = found.select(F.struct("doc_id", "text_id").alias("next"), F.col("own").alias("following"))
    hexed = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return found.join(following, "next").join(near, "own", "left").select(
        "doc_id", "n_chars", "edited_sha256", hexed("own").alias("fingerprint"), hexed("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"), likeness("own", "following").alias("near_next"),
        F.coalesce("near_texts", F.lit(0)).alias("near_texts"),
    )
