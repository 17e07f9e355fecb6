"""Data-quality measurements over the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrack.catalog import DECLARED_KEYS, EVENT_TIME
from coursetrack.functions.text import VARCHAR_BYTES, is_blank
from coursetrack.functions.time import month_start, months_between_calendar

DEGREE_IDS = {"data_science": 1, "data_analytics": 2, "data_engineering": 3}


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table and whether it is non-empty (the gate for later steps)."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return _stack(counts).withColumn("passed", F.col("row_count") > 0)


def late_arrivals(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, degree and month file, and how many happened before that month."""
    parts = []
    for name, df in tables.items():
        ev = F.col(EVENT_TIME[name])
        parts.append(
            df.select(
                F.lit(name).alias("table_name"), "degree", "period",
                months_between_calendar(ev, F.col("period")).alias("months_late"),
            )
        )
    late = F.col("months_late") > 0
    return (
        _stack(parts)
        .groupBy("table_name", "degree", "period")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.coalesce(F.max(F.when(late, F.col("months_late"))), F.lit(0)).cast("int").alias("max_months_late"),
        )
    )


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """How often declared keys repeat and how many rows are exact copies, per table.

    Whole rows are counted first (a map-side combine collapses exact copies),
    then the distinct rows are folded onto their key; neither step needs a
    whole table or a whole key in one task.
    """
    parts = []
    for name, df in tables.items():
        keys = list(DECLARED_KEYS[name])
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = whole.groupBy(*keys).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
        parts.append(
            per_key.agg(
                F.sum("_rows").alias("rows"),
                F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
                F.count(F.lit(1)).alias("_keys"),
                F.sum("_distinct").alias("_distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                "repeated_keys",
                F.coalesce(F.col("rows") - F.col("_keys"), F.lit(0)).cast("long").alias("surplus_rows"),
                F.coalesce(F.col("rows") - F.col("_distinct_rows"), F.lit(0)).cast("long").alias("exact_copies"),
            )
        )
    return _stack(parts)


# (activity table, column, dimension table, dimension column)
ORPHAN_CHECKS = (
    ("video_views", "video_id", "course_videos", "video_id"),
    ("section_reviews", "section_id", "course_projects", "section_id"),
    ("mentor_threads", "section_id", "course_projects", "section_id"),
    ("project_reviews", "project_id", "course_projects", "project_id"),
    ("mentor_threads", "project_id", "course_projects", "project_id"),
    ("video_views", "user_id", "learners", "user_id"),
    ("section_reviews", "user_id", "learners", "user_id"),
    ("project_reviews", "user_id", "learners", "user_id"),
    ("mentor_threads", "user_id", "learners", "user_id"),
)


def orphan_ids(activity: dict[str, DataFrame], dimensions: dict[str, DataFrame]) -> DataFrame:
    """Activity rows whose id has no dimension row, per check.

    Every check's values are counted per distinct value first, all checks are
    stacked, and one left join against the stacked dimension ids settles
    which values are orphans.
    """
    values = _stack([
        activity[t].where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(
            F.count(F.lit(1)).alias("n")
        ).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit(f"{d}.{dc}").alias("dim"), "value", "n")
        for t, c, d, dc in ORPHAN_CHECKS
    ])
    dims = _stack([
        dimensions[d].select(F.lit(f"{d}.{dc}").alias("dim"), F.col(dc).alias("value"))
        for d, dc in sorted({(d, dc) for _, _, d, dc in ORPHAN_CHECKS})
    ]).distinct().withColumn("known", F.lit(True))
    # A check without values still has its row.
    spark = values.sparkSession
    checks = spark.createDataFrame([(t, c) for t, c, _, _ in ORPHAN_CHECKS], "table_name string, column_name string")
    joined = checks.join(values.join(dims, ["dim", "value"], "left"), ["table_name", "column_name"], "left")
    orphan = F.col("known").isNull() & F.col("n").isNotNull()
    return joined.groupBy("table_name", "column_name").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_ids"),
    )


def inconsistent_view_dates(video_views: DataFrame) -> DataFrame:
    """One row per video log row and contradiction it shows."""
    degree_id = F.create_map(*[x for k, v in DEGREE_IDS.items() for x in (F.lit(k), F.lit(v))])[F.col("degree")]
    issues = F.array(
        F.when(F.col("first_view_date") > F.col("last_view_date"), F.lit("first_after_last")),
        F.when(F.col("views_per_user") < 1, F.lit("views_below_one")),
        F.when(
            F.col("degree_id").isNotNull() & ~F.col("degree_id").eqNullSafe(degree_id),
            F.lit("degree_mismatch"),
        ),
    )
    found = F.filter(issues, lambda x: x.isNotNull())
    return video_views.withColumn("issue", F.explode(found))


LATE_ARRIVALS_SQL = """
WITH a AS (
  SELECT 'video_views' AS table_name, degree, period, last_view_date AS ev FROM video_views
  UNION ALL SELECT 'section_reviews', degree, period, submit_date FROM section_reviews
  UNION ALL SELECT 'project_reviews', degree, period, submit_date FROM project_reviews
  UNION ALL SELECT 'mentor_threads', degree, period, CAST(post_date AS TIMESTAMP) FROM mentor_threads),
b AS (SELECT *, (year(period) * 12 + month(period)) - (year(ev) * 12 + month(ev)) AS ml FROM a)
SELECT table_name, degree, period, count(*) AS rows, count(*) FILTER (WHERE ml > 0) AS late_rows,
       CAST(coalesce(max(ml) FILTER (WHERE ml > 0), 0) AS INT) AS max_months_late
FROM b GROUP BY table_name, degree, period
"""

DUPLICATE_KEYS_SQL = """
SELECT 'video_views' AS table_name, count(*) AS rows,
  (SELECT count(*) FROM (SELECT 1 FROM video_views GROUP BY user_id, video_id, last_view_date HAVING count(*) > 1)) AS repeated_keys,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, video_id, last_view_date FROM video_views)) AS surplus_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM video_views)) AS exact_copies
FROM video_views
UNION ALL
SELECT 'section_reviews', count(*),
  (SELECT count(*) FROM (SELECT 1 FROM section_reviews GROUP BY user_id, section_id HAVING count(*) > 1)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, section_id FROM section_reviews)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM section_reviews))
FROM section_reviews
UNION ALL
SELECT 'project_reviews', count(*),
  (SELECT count(*) FROM (SELECT 1 FROM project_reviews GROUP BY user_id, project_id HAVING count(*) > 1)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, project_id FROM project_reviews)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM project_reviews))
FROM project_reviews
UNION ALL
SELECT 'mentor_threads', count(*),
  (SELECT count(*) FROM (SELECT 1 FROM mentor_threads GROUP BY user_id, prompt, post_date HAVING count(*) > 1)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, prompt, post_date FROM mentor_threads)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mentor_threads))
FROM mentor_threads
"""

ORPHAN_IDS_SQL = """
WITH c AS (
  SELECT 'video_views' AS table_name, 'video_id' AS column_name, video_id AS v,
         video_id IN (SELECT video_id FROM course_videos WHERE video_id IS NOT NULL) AS known FROM video_views
  UNION ALL SELECT 'section_reviews', 'section_id', section_id, section_id IN (SELECT section_id FROM course_projects WHERE section_id IS NOT NULL) FROM section_reviews
  UNION ALL SELECT 'mentor_threads', 'section_id', section_id, section_id IN (SELECT section_id FROM course_projects WHERE section_id IS NOT NULL) FROM mentor_threads
  UNION ALL SELECT 'project_reviews', 'project_id', project_id, project_id IN (SELECT project_id FROM course_projects WHERE project_id IS NOT NULL) FROM project_reviews
  UNION ALL SELECT 'mentor_threads', 'project_id', project_id, project_id IN (SELECT project_id FROM course_projects WHERE project_id IS NOT NULL) FROM mentor_threads
  UNION ALL SELECT 'video_views', 'user_id', user_id, user_id IN (SELECT user_id FROM learners WHERE user_id IS NOT NULL) FROM video_views
  UNION ALL SELECT 'section_reviews', 'user_id', user_id, user_id IN (SELECT user_id FROM learners WHERE user_id IS NOT NULL) FROM section_reviews
  UNION ALL SELECT 'project_reviews', 'user_id', user_id, user_id IN (SELECT user_id FROM learners WHERE user_id IS NOT NULL) FROM project_reviews
  UNION ALL SELECT 'mentor_threads', 'user_id', user_id, user_id IN (SELECT user_id FROM learners WHERE user_id IS NOT NULL) FROM mentor_threads)
SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (WHERE NOT known) AS orphan_rows,
       count(DISTINCT v) FILTER (WHERE NOT known) AS orphan_ids
FROM c WHERE v IS NOT NULL GROUP BY table_name, column_name
"""

INCONSISTENT_VIEW_DATES_SQL = """
SELECT *, 'first_after_last' AS issue FROM video_views WHERE first_view_date > last_view_date
UNION ALL SELECT *, 'views_below_one' FROM video_views WHERE views_per_user < 1
UNION ALL SELECT *, 'degree_mismatch' FROM video_views
  WHERE degree_id IS NOT NULL AND degree_id IS DISTINCT FROM
        (CASE degree WHEN 'data_science' THEN 1 WHEN 'data_analytics' THEN 2 WHEN 'data_engineering' THEN 3 END)
"""

CHECK_NOT_EMPTY_SQL = """
SELECT table_name, row_count, row_count > 0 AS passed FROM (
  SELECT 'learners' AS table_name, count(*) AS row_count FROM learners
  UNION ALL SELECT 'course_projects', count(*) FROM course_projects
  UNION ALL SELECT 'course_videos', count(*) FROM course_videos
  UNION ALL SELECT 'enrolments', count(*) FROM enrolments
  UNION ALL SELECT 'video_views', count(*) FROM video_views
  UNION ALL SELECT 'section_reviews', count(*) FROM section_reviews
  UNION ALL SELECT 'project_reviews', count(*) FROM project_reviews
  UNION ALL SELECT 'mentor_threads', count(*) FROM mentor_threads)
"""


def section_review_text_quality(section_reviews: DataFrame) -> DataFrame:
    """Share of blank, over-long and non-ASCII review texts per section and month of submission."""
    text = F.col("text")
    share = lambda condition: F.avg(F.coalesce(condition, F.lit(False)).cast("double"))
    return section_reviews.groupBy("section_id", month_start(F.col("submit_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        share(text.isNull() | is_blank(text)).alias("blank_share"),
        share(F.octet_length(text) > VARCHAR_BYTES).alias("long_share"),
        share(F.octet_length(text) > F.char_length(text)).alias("non_ascii_share"),
    )


# White space as in ``is_blank``; only UTF-8 texts with a character above U+007F have more bytes than characters.
SECTION_REVIEW_TEXT_QUALITY_SQL = r"""
SELECT section_id, CAST(date_trunc('month', submit_date) AS DATE) AS month, count(*) AS reviews,
       avg(CASE WHEN text IS NULL OR regexp_full_match(text, '[\t\n\x0B\f\r\p{Zs}]*') THEN 1.0 ELSE 0 END) AS blank_share,
       avg(CASE WHEN strlen(text) > 256 THEN 1.0 ELSE 0 END) AS long_share,
       avg(CASE WHEN strlen(text) > length(text) THEN 1.0 ELSE 0 END) AS non_ascii_share
FROM section_reviews GROUP BY ALL
"""
