"""Combining, numbering, previewing and de-duplicating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetrack.config import run_dir


VIDEO_LOG_COLUMNS = (
    "user_id", "video_id", "degree_id", "first_view_date", "last_view_date",
    "views_per_user", "degree", "period",
)


def union_logs(loaded: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Concatenate two video logs by column name, duplicates kept."""
    cols = list(VIDEO_LOG_COLUMNS)
    return loaded.select(*cols).unionByName(new_rows.select(*cols))


def preview_table(df: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows in ascending order of all columns (NULL first), repeatable."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in df.columns]).limit(n)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest), with ``carry`` columns.

    A ``max`` over a struct compares fields left to right and treats NULL as
    the smallest value, which is exactly the tie-break rule; being an
    ordinary aggregate it combines on the map side, so a hot key never needs
    all its rows in one place.
    """
    best = F.max(F.struct(*[F.col(c) for c in order + carry])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + carry])


def latest_section_feedback(section_reviews: DataFrame) -> DataFrame:
    """Each learner's latest feedback per section (later date, then higher rating wins)."""
    out = latest_per_key(
        section_reviews, ["user_id", "section_id"], ["submit_date", "rating"], ["text", "degree"]
    )
    return out.select("user_id", "section_id", "submit_date", "text", "rating", "degree")


def merge_video_progress(current: DataFrame | None, month_log: DataFrame) -> DataFrame:
    """Upsert a month of video log into the one-row-per-(learner, video) progress table.

    The winner of a key has the latest ``last_view_date``, then the larger
    ``views_per_user`` (NULL lowest), then the larger ``degree``;
    ``first_view_date`` is the earliest seen.  Both are associative and
    idempotent, so merging months one at a time, in any order, or all at
    once gives the same table, and re-merging a month changes nothing.
    """
    cols = ["user_id", "video_id", "first_view_date", "last_view_date", "views_per_user", "degree"]
    rows = month_log.select(*cols)
    if current is not None:
        rows = current.select(*cols).unionByName(rows)
    return rows.groupBy("user_id", "video_id").agg(
        F.min("first_view_date").alias("first_view_date"),
        F.max(F.struct("last_view_date", "views_per_user", "degree")).alias("_w"),
    ).select(
        "user_id", "video_id", "first_view_date",
        F.col("_w.last_view_date").alias("last_view_date"),
        F.col("_w.views_per_user").alias("views_per_user"),
        F.col("_w.degree").alias("degree"),
    )


# Rows per range when numbering rows; each range is sorted by one task.
ROWS_PER_RANGE = 2_000_000


def number_rows(df: DataFrame, order: list, partitions: int | None = None, name: str = "pos") -> DataFrame:
    """Number rows 1..n in a global order without a single-partition window.

    Rows are range-partitioned on the order (plus a tie-breaker, so even a
    run of identical rows can be split), each range is numbered locally, and
    the local numbers are shifted by the row counts of the ranges before it.
    The number of ranges grows with the row count, so no range exceeds about
    ``ROWS_PER_RANGE`` rows; the offset table has one row per range.
    """
    spark = df.sparkSession
    if partitions is None:
        rows = df.count()
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_RANGE))
    n_parts = partitions
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = [*order, F.col("_tie")]
    # Written once: a second computation could draw other range limits.
    ranged = keyed.repartitionByRange(n_parts, *ordered).withColumn("_part", F.spark_partition_id())
    path = run_dir(spark, "numbered-rows")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*ordered))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        local.join(offsets, "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_tie", "_part", "_local", "_offset")
    )


def attach_text_by_position(video_views: DataFrame, section_reviews: DataFrame, offset: int = 0) -> DataFrame:
    """Give video log row ``i`` (in full column order) corpus text ``i + offset``.

    The corpus is every non-NULL review text in binary order; rows past its
    end get NULL.  Two calls with offsets 0 and n hand two tables of n rows
    disjoint slices of one corpus.
    """
    rows = number_rows(video_views, [F.asc_nulls_first(c) for c in video_views.columns], name="pos")
    corpus = number_rows(
        section_reviews.select("text").where(F.col("text").isNotNull()), [F.asc("text")], name="_tpos"
    ).select((F.col("_tpos") - offset).alias("pos"), "text")
    return rows.select("pos", "user_id", "video_id", "degree_id").join(corpus, "pos", "left")


PREVIEW_TABLE_SQL = """
SELECT * FROM mentor_threads
ORDER BY user_id NULLS FIRST, section_id NULLS FIRST, project_id NULLS FIRST, post_date NULLS FIRST,
         prompt NULLS FIRST, post_text NULLS FIRST, post_score NULLS FIRST, answer_date NULLS FIRST,
         answer_text NULLS FIRST, answer_score NULLS FIRST, degree NULLS FIRST, period NULLS FIRST
LIMIT 10
"""

MERGE_VIDEO_PROGRESS_SQL = """
SELECT user_id, video_id, first_view_date, last_view_date, views_per_user, degree FROM (
  SELECT user_id, video_id, min(first_view_date) OVER (PARTITION BY user_id, video_id) AS first_view_date,
         last_view_date, views_per_user, degree,
         row_number() OVER (PARTITION BY user_id, video_id
                            ORDER BY last_view_date DESC, views_per_user DESC NULLS LAST, degree DESC) AS rn
  FROM video_views)
WHERE rn = 1
"""

LATEST_SECTION_FEEDBACK_SQL = """
SELECT user_id, section_id, submit_date, text, rating, degree FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, section_id
                               ORDER BY submit_date DESC NULLS LAST, rating DESC NULLS LAST, text DESC, degree DESC) AS rn
  FROM section_reviews)
WHERE rn = 1
"""

ATTACH_TEXT_BY_POSITION_SQL = """
WITH v AS (SELECT row_number() OVER (ORDER BY user_id NULLS FIRST, video_id NULLS FIRST, degree_id NULLS FIRST,
             first_view_date NULLS FIRST, last_view_date NULLS FIRST, views_per_user NULLS FIRST,
             degree NULLS FIRST, period NULLS FIRST) AS pos, user_id, video_id, degree_id FROM video_views),
t AS (SELECT row_number() OVER (ORDER BY text) AS tpos, text FROM section_reviews WHERE text IS NOT NULL)
SELECT v.pos, v.user_id, v.video_id, v.degree_id, t.text FROM v LEFT JOIN t ON t.tpos = v.pos
"""
