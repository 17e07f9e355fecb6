"""Engagement and rating reports over the loaded activity tables.

All of them are grouped aggregates.  Where a hot key (video 1, learner 7)
could concentrate rows, the plans aggregate before they shuffle or join, so
a hot key is reduced to one row per map task before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetrack.functions.text import blank_to_null, fold_case, strip_white_space
from coursetrack.functions.time import month_start, months_between_calendar
from coursetrack.operators.joins import broadcast_if_small


def activity_months(
    video_views: DataFrame, section_reviews: DataFrame, project_reviews: DataFrame,
    mentor_threads: DataFrame,
) -> DataFrame:
    """(degree, user_id, month) of every activity row with an event time."""
    parts = [
        video_views.select("degree", "user_id", month_start(F.col("last_view_date")).alias("month")),
        section_reviews.select("degree", "user_id", month_start(F.col("submit_date")).alias("month")),
        project_reviews.select("degree", "user_id", month_start(F.col("submit_date")).alias("month")),
        mentor_threads.select("degree", "user_id", month_start(F.col("post_date")).alias("month")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("month").isNotNull())


def monthly_active_learners(
    video_views: DataFrame, section_reviews: DataFrame, project_reviews: DataFrame,
    mentor_threads: DataFrame,
) -> DataFrame:
    """Distinct active learners per degree and calendar month, all activity types."""
    acts = activity_months(video_views, section_reviews, project_reviews, mentor_threads)
    # Distinct (degree, month, user) first: the partial aggregate removes a hot
    # learner's repeats on the map side, then the count is a plain aggregate.
    return (
        acts.distinct()
        .groupBy("degree", "month")
        .agg(F.count(F.lit(1)).alias("active_learners"))
    )


def video_engagement_by_month(video_views: DataFrame) -> DataFrame:
    """Per degree, month file and video: log rows, distinct learners, total views."""
    per_learner = video_views.groupBy("degree", "period", "video_id", "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("views_per_user").alias("views")
    )
    return per_learner.groupBy("degree", "period", "video_id").agg(
        F.sum("rows").alias("view_rows"),
        F.count(F.lit(1)).alias("learners"),
        F.sum("views").alias("total_views"),
    )


def rating_distribution(section_reviews: DataFrame, project_reviews: DataFrame) -> DataFrame:
    """How often each rating value was given, per kind, degree and section or project."""
    both = section_reviews.select(
        F.lit("section").alias("kind"), "degree", F.col("section_id").alias("target_id"), "rating"
    ).unionByName(
        project_reviews.select(
            F.lit("project").alias("kind"), "degree", F.col("project_id").alias("target_id"), "rating"
        )
    )
    return both.groupBy("kind", "degree", "target_id", "rating").agg(
        F.count(F.lit(1)).alias("reviews")
    )


def rating_trend_by_month(section_reviews: DataFrame) -> DataFrame:
    """Average rating per degree, section and calendar month of submission."""
    return (
        section_reviews.where(F.col("submit_date").isNotNull())
        .groupBy("degree", "section_id", month_start(F.col("submit_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("rating").alias("rated"),
            F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        )
    )


def mentor_response_time(mentor_threads: DataFrame) -> DataFrame:
    """Answered share and answer delay in days per degree and section."""
    days = F.datediff(F.col("answer_date"), F.col("post_date"))
    return mentor_threads.groupBy("degree", "section_id").agg(
        F.count(F.lit(1)).alias("threads"),
        F.count("answer_date").alias("answered"),
        F.avg(days.cast("double")).alias("avg_days"),
        F.max(days).alias("max_days"),
    )


def unanswered_threads(mentor_threads: DataFrame) -> DataFrame:
    """Questions whose answer is missing or blank, oldest first."""
    waiting = mentor_threads.where(blank_to_null(F.col("answer_text")).isNull())
    return waiting.select(
        "user_id", "section_id", "project_id", "post_date", "prompt", "post_score", "degree"
    ).orderBy(F.asc("post_date"), F.desc_nulls_last("post_score"))


def top_rows_with_ties(
    df: DataFrame, group_cols: list[str], score_col: str, k: int
) -> DataFrame:
    """Rows whose rank in their group is at most ``k`` (rank = 1 + strictly higher rows).

    Ranks are computed on the distinct scores of each group with their row
    counts, not on the rows themselves, so a group holding a large share of
    the rows never has to be sorted in one task.  The (at most ``k``) winning
    scores per group are then matched back to the rows.
    """
    scored = df.where(F.col(score_col).isNotNull())
    counts = scored.groupBy(*group_cols, score_col).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*group_cols).orderBy(F.desc(score_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        counts.withColumn("rank", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int"))
        .where(F.col("rank") <= k)
        .select(*[F.col(c).alias(f"_k_{c}") for c in [*group_cols, score_col]], "rank")
    )
    # Group keys may be NULL (a NULL section is still a group), so match null-safely.
    cond = [scored[c].eqNullSafe(F.col(f"_k_{c}")) for c in group_cols] + [
        scored[score_col] == F.col(f"_k_{score_col}")
    ]
    joined = scored.join(broadcast_if_small(ranks), cond, "inner")
    return joined.drop(*[f"_k_{c}" for c in [*group_cols, score_col]])


def top_threads_per_section(mentor_threads: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-scored questions per degree and section, ties kept."""
    top = top_rows_with_ties(mentor_threads, ["degree", "section_id"], "post_score", k)
    return top.select("degree", "section_id", "rank", "user_id", "post_date", "prompt", "post_score")


def top_videos_per_degree(video_views: DataFrame, course_videos: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-watched videos per degree by total views, ties kept."""
    totals = (
        video_views.groupBy("degree", "video_id")
        .agg(F.sum("views_per_user").alias("total_views"))
        .where(F.col("total_views").isNotNull())
    )
    w = Window.partitionBy("degree").orderBy(F.desc("total_views"))
    ranked = totals.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)
    names = broadcast_if_small(course_videos.select("video_id", "video_name"))
    return ranked.join(names, "video_id", "left").select(
        "degree", "rank", "video_id", "video_name", "total_views"
    )


def learner_activity_features(
    learners: DataFrame, video_views: DataFrame, section_reviews: DataFrame,
    project_reviews: DataFrame, mentor_threads: DataFrame,
) -> DataFrame:
    """One activity profile per learner, zero counts for inactive learners.

    Each activity table is reduced to one row per learner (partial
    aggregation absorbs very active learners), the four reductions are
    stacked and folded with one more aggregate, and the result is matched to
    the learner table once.
    """
    per_video = video_views.groupBy("user_id", "video_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("views_per_user").alias("views"),
        F.min("last_view_date").alias("first_activity"),
        F.max("last_view_date").alias("last_activity"),
    )
    videos = per_video.groupBy("user_id").agg(
        F.sum("rows").alias("video_rows"),
        F.count(F.lit(1)).alias("distinct_videos"),
        F.sum("views").alias("total_views"),
        F.min("first_activity").alias("first_activity"),
        F.max("last_activity").alias("last_activity"),
    )

    def reviews(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.count(F.lit(1)).alias(name),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rating_n"),
            F.min("submit_date").alias("first_activity"),
            F.max("submit_date").alias("last_activity"),
        )

    posted = F.col("post_date").cast("timestamp_ntz")
    mentor = mentor_threads.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("mentor_posts"),
        F.min(posted).alias("first_activity"),
        F.max(posted).alias("last_activity"),
    )
    stacked = (
        videos.unionByName(reviews(section_reviews, "section_reviews"), allowMissingColumns=True)
        .unionByName(reviews(project_reviews, "project_reviews"), allowMissingColumns=True)
        .unionByName(mentor, allowMissingColumns=True)
    )
    folded = stacked.groupBy("user_id").agg(
        F.sum("video_rows").alias("video_rows"),
        F.sum("distinct_videos").alias("distinct_videos"),
        F.sum("total_views").alias("total_views"),
        F.sum("section_reviews").alias("section_reviews"),
        F.sum("project_reviews").alias("project_reviews"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_n").alias("rating_n"),
        F.sum("mentor_posts").alias("mentor_posts"),
        F.min("first_activity").alias("first_activity"),
        F.max("last_activity").alias("last_activity"),
    )
    zero = F.lit(0).cast("long")
    return learners.select("user_id").join(folded, "user_id", "left").select(
        "user_id",
        F.coalesce("video_rows", zero).alias("video_rows"),
        F.coalesce("distinct_videos", zero).alias("distinct_videos"),
        F.coalesce("total_views", zero).alias("total_views"),
        F.coalesce("section_reviews", zero).alias("section_reviews"),
        F.coalesce("project_reviews", zero).alias("project_reviews"),
        F.when(F.col("rating_n") > 0, F.col("rating_sum") / F.col("rating_n")).alias("avg_rating"),
        F.coalesce("mentor_posts", zero).alias("mentor_posts"),
        "first_activity",
        "last_activity",
    )


def cohort_retention(video_views: DataFrame) -> DataFrame:
    """Share of each first-view cohort still watching 0, 1, 2, ... months later."""
    learner_months = (
        video_views.where(F.col("last_view_date").isNotNull())
        .select("user_id", month_start(F.col("last_view_date")).alias("month"))
        .distinct()
    )
    # After the distinct a learner has at most one row per month, so the
    # per-learner window is small even for the most active learner.
    with_cohort = learner_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("user_id"))
    )
    active = with_cohort.groupBy(
        "cohort", months_between_calendar(F.col("cohort"), F.col("month")).alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_learners"))
    sizes = active.where(F.col("months_since") == 0).select(
        "cohort", F.col("active_learners").alias("cohort_size")
    )
    return active.join(sizes, "cohort").select(
        "cohort",
        F.col("months_since").cast("int").alias("months_since"),
        "active_learners",
        "cohort_size",
        (F.col("active_learners") / F.col("cohort_size")).alias("retention"),
    )


def location_key(location) -> F.Column:
    """Location for grouping: surrounding white space removed, lower case, blank -> NULL."""
    return fold_case(strip_white_space(blank_to_null(location)))


def views_by_location(video_views: DataFrame, learners: DataFrame) -> DataFrame:
    """Video engagement per normalised learner location."""
    per_learner = video_views.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("views_per_user").alias("views")
    )
    places = learners.select("user_id", location_key(F.col("location")).alias("location_key"))
    return per_learner.join(places, "user_id", "inner").groupBy("location_key").agg(
        F.count(F.lit(1)).alias("learners"),
        F.sum("rows").alias("view_rows"),
        F.sum("views").alias("total_views"),
    )


def video_retention_vs_rating(
    video_views: DataFrame, course_videos: DataFrame, section_reviews: DataFrame,
    course_projects: DataFrame,
) -> DataFrame:
    """Average video views and average rating side by side for each section."""
    per_video = video_views.groupBy("video_id").agg(
        F.count("views_per_user").alias("n"), F.sum("views_per_user").alias("s")
    )
    videos = broadcast_if_small(course_videos.select("video_id", "section_name"))
    views = per_video.join(videos, "video_id").groupBy("section_name").agg(
        F.sum("n").alias("view_rows"), F.sum("s").alias("view_sum")
    )
    ratings = section_reviews.groupBy("section_id").agg(
        F.count("rating").alias("review_rows"), F.sum("rating").alias("rating_sum")
    )
    sections = course_projects.select("section_id", "section_name").distinct()
    zero = F.lit(0).cast("long")
    return (
        sections.join(views, "section_name", "left")
        .join(ratings, "section_id", "left")
        .select(
            "section_id",
            "section_name",
            F.coalesce("view_rows", zero).alias("view_rows"),
            F.when(F.col("view_rows") > 0, F.col("view_sum") / F.col("view_rows")).alias("avg_views"),
            F.coalesce("review_rows", zero).alias("review_rows"),
            F.when(F.col("review_rows") > 0, F.col("rating_sum") / F.col("review_rows")).alias("avg_rating"),
        )
    )


def normalized_status(status) -> F.Column:
    return F.lower(strip_white_space(status))


def withdrawal_rates(enrolments: DataFrame) -> DataFrame:
    """Share of enrolments that ended in withdrawal, per degree and enrolment month."""
    st = normalized_status(F.col("status"))
    return (
        enrolments.groupBy("degree", month_start(F.col("enrolled_at")).alias("enrol_month"))
        .agg(
            F.count(F.lit(1)).alias("enrolments"),
            F.count_if(st == "withdrawn").alias("withdrawn"),
            F.count_if(st == "graduated").alias("graduated"),
            F.count_if(st.isNull() | ~st.isin("withdrawn", "graduated", "active")).alias("unknown"),
        )
        .withColumn("withdrawal_rate", F.col("withdrawn") / F.col("enrolments"))
    )


MONTHLY_ACTIVE_LEARNERS_SQL = """
WITH a AS (
  SELECT degree, user_id, CAST(date_trunc('month', last_view_date) AS DATE) AS month FROM video_views
  UNION ALL SELECT degree, user_id, CAST(date_trunc('month', submit_date) AS DATE) FROM section_reviews
  UNION ALL SELECT degree, user_id, CAST(date_trunc('month', submit_date) AS DATE) FROM project_reviews
  UNION ALL SELECT degree, user_id, CAST(date_trunc('month', post_date) AS DATE) FROM mentor_threads)
SELECT degree, month, count(DISTINCT user_id) AS active_learners
FROM a WHERE month IS NOT NULL GROUP BY degree, month
"""

VIDEO_ENGAGEMENT_BY_MONTH_SQL = """
SELECT degree, period, video_id, count(*) AS view_rows, count(DISTINCT user_id) AS learners,
       CAST(sum(views_per_user) AS BIGINT) AS total_views
FROM video_views GROUP BY degree, period, video_id
"""

RATING_DISTRIBUTION_SQL = """
SELECT kind, degree, target_id, rating, count(*) AS reviews FROM (
  SELECT 'section' AS kind, degree, section_id AS target_id, rating FROM section_reviews
  UNION ALL SELECT 'project', degree, project_id, rating FROM project_reviews)
GROUP BY kind, degree, target_id, rating
"""

RATING_TREND_BY_MONTH_SQL = """
SELECT degree, section_id, CAST(date_trunc('month', submit_date) AS DATE) AS month,
       count(*) AS reviews, count(rating) AS rated, avg(rating) AS avg_rating
FROM section_reviews WHERE submit_date IS NOT NULL
GROUP BY degree, section_id, month
"""

MENTOR_RESPONSE_TIME_SQL = """
SELECT degree, section_id, count(*) AS threads, count(answer_date) AS answered,
       avg(answer_date - post_date) AS avg_days, max(answer_date - post_date) AS max_days
FROM mentor_threads GROUP BY degree, section_id
"""

UNANSWERED_THREADS_SQL = r"""
SELECT user_id, section_id, project_id, post_date, prompt, post_score, degree
FROM mentor_threads
WHERE answer_text IS NULL OR regexp_full_match(answer_text, '[\t\n\x0B\f\r\p{Zs}]*')
ORDER BY post_date ASC, post_score DESC NULLS LAST
"""

TOP_THREADS_PER_SECTION_SQL = """
SELECT degree, section_id, rank, user_id, post_date, prompt, post_score FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY degree, section_id ORDER BY post_score DESC) AS INT) AS rank
  FROM mentor_threads WHERE post_score IS NOT NULL)
WHERE rank <= 3
"""

TOP_VIDEOS_PER_DEGREE_SQL = """
WITH t AS (
  SELECT degree, video_id, CAST(sum(views_per_user) AS BIGINT) AS total_views
  FROM video_views GROUP BY degree, video_id HAVING count(views_per_user) > 0),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY degree ORDER BY total_views DESC) AS INT) AS rank FROM t)
SELECT r.degree, r.rank, r.video_id, v.video_name, r.total_views
FROM r LEFT JOIN course_videos v ON r.video_id = v.video_id WHERE r.rank <= 5
"""

LEARNER_ACTIVITY_FEATURES_SQL = """
WITH v AS (SELECT user_id, count(*) AS video_rows, count(DISTINCT video_id) AS distinct_videos,
                  CAST(sum(views_per_user) AS BIGINT) AS total_views,
                  min(last_view_date) AS f, max(last_view_date) AS l FROM video_views GROUP BY user_id),
s AS (SELECT user_id, count(*) AS n, sum(rating) AS rs, count(rating) AS rn,
             min(submit_date) AS f, max(submit_date) AS l FROM section_reviews GROUP BY user_id),
p AS (SELECT user_id, count(*) AS n, sum(rating) AS rs, count(rating) AS rn,
             min(submit_date) AS f, max(submit_date) AS l FROM project_reviews GROUP BY user_id),
m AS (SELECT user_id, count(*) AS n, CAST(min(post_date) AS TIMESTAMP) AS f,
             CAST(max(post_date) AS TIMESTAMP) AS l FROM mentor_threads GROUP BY user_id)
SELECT u.user_id, coalesce(v.video_rows, 0) AS video_rows, coalesce(v.distinct_videos, 0) AS distinct_videos,
       coalesce(v.total_views, 0) AS total_views, coalesce(s.n, 0) AS section_reviews,
       coalesce(p.n, 0) AS project_reviews,
       CASE WHEN coalesce(s.rn, 0) + coalesce(p.rn, 0) > 0
            THEN (coalesce(s.rs, 0) + coalesce(p.rs, 0)) / (coalesce(s.rn, 0) + coalesce(p.rn, 0)) END AS avg_rating,
       coalesce(m.n, 0) AS mentor_posts,
       least(v.f, s.f, p.f, m.f) AS first_activity, greatest(v.l, s.l, p.l, m.l) AS last_activity
FROM learners u LEFT JOIN v USING (user_id) LEFT JOIN s USING (user_id)
     LEFT JOIN p USING (user_id) LEFT JOIN m USING (user_id)
"""

COHORT_RETENTION_SQL = """
WITH um AS (SELECT DISTINCT user_id, CAST(date_trunc('month', last_view_date) AS DATE) AS month
            FROM video_views WHERE last_view_date IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM um GROUP BY user_id),
a AS (SELECT c.cohort, CAST((year(um.month) * 12 + month(um.month)) - (year(c.cohort) * 12 + month(c.cohort)) AS INT) AS months_since,
             count(*) AS active_learners
      FROM um JOIN c USING (user_id) GROUP BY 1, 2),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT a.cohort, a.months_since, a.active_learners, s.cohort_size,
       a.active_learners / s.cohort_size AS retention
FROM a JOIN s USING (cohort)
"""

VIEWS_BY_LOCATION_SQL = r"""
WITH l AS (SELECT user_id,
    CASE WHEN location IS NULL OR regexp_full_match(location, '[\t\n\x0B\f\r\p{Zs}]*') THEN NULL
         ELSE lower(regexp_replace(location, '^[\t\n\x0B\f\r\p{Zs}]+|[\t\n\x0B\f\r\p{Zs}]+$', '', 'g')) END AS location_key
  FROM learners)
SELECT l.location_key, count(DISTINCT v.user_id) AS learners, count(*) AS view_rows,
       CAST(sum(v.views_per_user) AS BIGINT) AS total_views
FROM video_views v JOIN l ON v.user_id = l.user_id GROUP BY l.location_key
"""

VIDEO_RETENTION_VS_RATING_SQL = """
WITH s AS (SELECT DISTINCT section_id, section_name FROM course_projects),
v AS (SELECT d.section_name, count(v.views_per_user) AS view_rows, avg(v.views_per_user) AS avg_views
      FROM video_views v JOIN course_videos d ON v.video_id = d.video_id GROUP BY d.section_name),
r AS (SELECT section_id, count(rating) AS review_rows, avg(rating) AS avg_rating
      FROM section_reviews GROUP BY section_id)
SELECT s.section_id, s.section_name, coalesce(v.view_rows, 0) AS view_rows, v.avg_views,
       coalesce(r.review_rows, 0) AS review_rows, r.avg_rating
FROM s LEFT JOIN v ON s.section_name = v.section_name LEFT JOIN r ON s.section_id = r.section_id
"""

WITHDRAWAL_RATES_SQL = r"""
WITH e AS (SELECT degree, CAST(date_trunc('month', enrolled_at) AS DATE) AS enrol_month,
  lower(regexp_replace(status, '^[\t\n\x0B\f\r\p{Zs}]+|[\t\n\x0B\f\r\p{Zs}]+$', '', 'g')) AS st FROM enrolments)
SELECT degree, enrol_month, count(*) AS enrolments,
       count(*) FILTER (WHERE st = 'withdrawn') AS withdrawn,
       count(*) FILTER (WHERE st = 'graduated') AS graduated,
       count(*) FILTER (WHERE st IS NULL OR st NOT IN ('withdrawn', 'graduated', 'active')) AS unknown,
       (count(*) FILTER (WHERE st = 'withdrawn')) / count(*) AS withdrawal_rate
FROM e GROUP BY degree, enrol_month
"""

STREAM_VIDEO_TOTALS_SQL = """
SELECT degree, period, count(*) AS view_rows, count(DISTINCT user_id) AS learners,
       CAST(sum(views_per_user) AS BIGINT) AS total_views
FROM video_views GROUP BY degree, period
"""

STREAM_DEDUPE_FEEDBACK_SQL = "SELECT DISTINCT * FROM section_reviews"


def learner_funnel(
    enrolments: DataFrame, video_views: DataFrame, section_reviews: DataFrame,
    project_reviews: DataFrame, mentor_threads: DataFrame,
) -> DataFrame:
    """How far enrolments get: watched a video, gave feedback, asked a mentor (same degree).

    Each activity table is reduced to distinct (learner, degree, step) rows,
    folded to one row of step flags per learner and degree, and matched to
    the enrolments once; counts are per degree and enrolment month.
    """
    steps = (
        video_views.select("user_id", "degree", F.lit("watched").alias("step"))
        .unionByName(section_reviews.select("user_id", "degree", F.lit("feedback").alias("step")))
        .unionByName(project_reviews.select("user_id", "degree", F.lit("feedback").alias("step")))
        .unionByName(mentor_threads.select("user_id", "degree", F.lit("mentor").alias("step")))
        .distinct()
    )
    flags = steps.groupBy("user_id", "degree").agg(
        F.max((F.col("step") == "watched").cast("int")).alias("watched"),
        F.max((F.col("step") == "feedback").cast("int")).alias("feedback"),
        F.max((F.col("step") == "mentor").cast("int")).alias("mentor"),
    )
    joined = enrolments.select("user_id", "degree", month_start(F.col("enrolled_at")).alias("enrol_month")).join(
        flags, ["user_id", "degree"], "left"
    )
    return joined.groupBy("degree", "enrol_month").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.count_if(F.col("watched") == 1).alias("watched"),
        F.count_if(F.col("feedback") == 1).alias("gave_feedback"),
        F.count_if(F.col("mentor") == 1).alias("asked_mentor"),
    )


LEARNER_FUNNEL_SQL = """
WITH s AS (
  SELECT DISTINCT user_id, degree, 'watched' AS step FROM video_views
  UNION SELECT DISTINCT user_id, degree, 'feedback' FROM section_reviews
  UNION SELECT DISTINCT user_id, degree, 'feedback' FROM project_reviews
  UNION SELECT DISTINCT user_id, degree, 'mentor' FROM mentor_threads)
SELECT e.degree, CAST(date_trunc('month', e.enrolled_at) AS DATE) AS enrol_month, count(*) AS enrolments,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM s WHERE s.user_id = e.user_id AND s.degree = e.degree AND s.step = 'watched')) AS watched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM s WHERE s.user_id = e.user_id AND s.degree = e.degree AND s.step = 'feedback')) AS gave_feedback,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM s WHERE s.user_id = e.user_id AND s.degree = e.degree AND s.step = 'mentor')) AS asked_mentor
FROM enrolments e GROUP BY e.degree, enrol_month
"""


def retention_factors(
    video_views: DataFrame, course_videos: DataFrame, course_projects: DataFrame,
    section_reviews: DataFrame, project_reviews: DataFrame, mentor_threads: DataFrame,
) -> DataFrame:
    """How sections' views per learner go with their ratings and mentor activity.

    One row per factor with the Pearson correlation over the sections that have both
    values; NULL with fewer than two sections or when one side is constant.  Activity is
    summed per id before it meets the catalog.
    """
    sections = course_projects.select("section_id", "section_name").dropna().distinct()
    sums = lambda table, key, value: table.groupBy(key).agg(F.sum(value).alias("s"), F.count(value).alias("n"))
    mean = F.sum("s") / F.when(F.sum("n") > 0, F.sum("n"))
    views = sums(video_views, "video_id", "views_per_user").join(broadcast_if_small(course_videos.select("video_id", "section_name")), "video_id")
    projects = broadcast_if_small(course_projects.select("project_id", "section_id").dropna().distinct())
    threads = mentor_threads.groupBy("section_id").agg(F.count(F.lit(1)).alias("threads"), F.count("answer_date").alias("answered"))
    by_section = (
        sections.join(views.groupBy("section_name").agg(mean.alias("retention")), "section_name", "left")
        .join(sums(section_reviews, "section_id", "rating").groupBy("section_id").agg(mean.alias("section_rating")), "section_id", "left")
        .join(sums(project_reviews, "project_id", "rating").join(projects, "project_id").groupBy("section_id").agg(mean.alias("project_rating")), "section_id", "left")
        .join(threads, "section_id", "left")
        .withColumn("answered_share", F.col("answered") / F.col("threads"))
        .withColumn("mentor_threads", F.coalesce("threads", F.lit(0)).cast("double"))
    )
    factors = ("section_rating", "project_rating", "mentor_threads", "answered_share")
    listed = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in factors]))
    pairs = by_section.select("retention", listed.alias("f")).select("f.factor", "f.value", "retention")
    both = pairs.where("value IS NOT NULL AND retention IS NOT NULL").groupBy("factor").agg(
        F.count(F.lit(1)).alias("sections"),
        F.when((F.min("value") < F.max("value")) & (F.min("retention") < F.max("retention")), F.corr("retention", "value")).alias("correlation"),
    )
    names = by_section.sparkSession.createDataFrame([(f,) for f in factors], "factor string")
    return names.join(both, "factor", "left").select("factor", F.coalesce("sections", F.lit(0)).alias("sections"), "correlation")


RETENTION_FACTORS_SQL = """
WITH sections AS (SELECT DISTINCT section_id, section_name FROM course_projects
                  WHERE section_id IS NOT NULL AND section_name IS NOT NULL),
r AS (SELECT section_name, avg(views_per_user) AS retention FROM video_views JOIN course_videos USING (video_id) GROUP BY 1),
s AS (SELECT section_id, avg(rating) AS section_rating FROM section_reviews GROUP BY 1),
p AS (SELECT c.section_id, avg(rating) AS project_rating FROM project_reviews
      JOIN (SELECT DISTINCT project_id, section_id FROM course_projects) c USING (project_id) GROUP BY 1),
m AS (SELECT section_id, count(*) AS threads, count(answer_date) / count(*) AS answered_share FROM mentor_threads GROUP BY 1),
a AS (SELECT retention, section_rating, project_rating, coalesce(threads, 0)::DOUBLE AS mentor_threads, answered_share
      FROM sections LEFT JOIN r USING (section_name) LEFT JOIN s USING (section_id)
      LEFT JOIN p USING (section_id) LEFT JOIN m USING (section_id)),
f AS (SELECT 'section_rating' AS factor, section_rating AS value, retention FROM a
      UNION ALL SELECT 'project_rating', project_rating, retention FROM a
      UNION ALL SELECT 'mentor_threads', mentor_threads, retention FROM a
      UNION ALL SELECT 'answered_share', answered_share, retention FROM a)
SELECT factor, count(*) FILTER (value IS NOT NULL AND retention IS NOT NULL) AS sections, corr(retention, value) AS correlation
FROM f GROUP BY factor
"""
