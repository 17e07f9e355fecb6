"""Reports against hand-computed edge cases and against DuckDB SQL over the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import duckdb_rows, rows_bag
from coursetrack import jobs
from coursetrack.operators import cleaning, engagement, quality, reshape

T = dt.datetime


@pytest.fixture(scope="module")
def golden(spark):
    videos = spark.createDataFrame(
        [(1, "Welcome", "Basics", "x"), (2, "Joins", "SQL", "x"), (3, "Unwatched", "SQL", "x")],
        "video_id bigint, video_name string, section_name string, degree_name string",
    )
    projects = spark.createDataFrame(
        [(1, 2, "Report", "SQL", "x"), (2, 1, "Dashboard", "Basics", "x"), (3, 3, "Essay", "Ethics", "x")],
        "project_id bigint, section_id bigint, project_name string, section_name string, degree_name string",
    )
    log = spark.createDataFrame(
        [(1, 1, T(2019, 1, 1, 10, 59), T(2019, 1, 1, 11, 1), 1),
         (2, 1, T(2019, 1, 1, 10, 0), T(2019, 1, 1, 10, 59), 2),
         (3, 1, T(2019, 1, 1, 0, 0), T(2019, 1, 2, 2, 0), 2),
         (1, 2, T(2019, 1, 3, 0, 0), T(2019, 1, 5, 0, 0), 4),
         (2, 2, None, T(2019, 1, 5, 0, 0), None),
         (1, 99, T(2019, 1, 3, 0, 0), T(2019, 1, 3, 0, 0), 7)],
        "user_id bigint, video_id bigint, first_view_date timestamp_ntz, last_view_date timestamp_ntz, "
        "views_per_user int",
    ).withColumn("degree", F.lit("data_science"))

    feedback = spark.createDataFrame(
        [(1, 1, 3), (2, 1, 2), (1, 2, 1), (1, 3, None), (1, 99, 3)],
        "user_id bigint, section_id bigint, rating int",
    ).withColumn("degree", F.lit("data_science"))
    mentor = spark.createDataFrame(
        [(1, 5, 1), (2, 9, None), (3, -2, 7)], "user_id bigint, post_score int, answer_score int"
    ).select(
        F.lit(None).cast("date").alias("post_date"), F.lit(None).cast("date").alias("answer_date"),
        "user_id", F.lit(1).cast("bigint").alias("section_id"), F.lit(1).cast("bigint").alias("project_id"),
        F.lit("p").alias("prompt"), F.lit("t").alias("post_text"), "post_score",
        F.lit("a").alias("answer_text"), "answer_score", F.lit("data_science").alias("degree"),
    )
    return videos, projects, log, feedback, mentor


def _plain(rows):
    return [tuple(float(v) if hasattr(v, "as_tuple") else v for v in r) for r in rows]


ORACLES = [
    (jobs.monthly_active_learners, engagement.MONTHLY_ACTIVE_LEARNERS_SQL),
    (jobs.video_engagement_by_month, engagement.VIDEO_ENGAGEMENT_BY_MONTH_SQL),
    (jobs.rating_distribution, engagement.RATING_DISTRIBUTION_SQL),
    (jobs.rating_trend_by_month, engagement.RATING_TREND_BY_MONTH_SQL),
    (jobs.mentor_response_time, engagement.MENTOR_RESPONSE_TIME_SQL),
    (jobs.unanswered_threads, engagement.UNANSWERED_THREADS_SQL),
    (jobs.top_threads_per_section, engagement.TOP_THREADS_PER_SECTION_SQL),
    (jobs.top_videos_per_degree, engagement.TOP_VIDEOS_PER_DEGREE_SQL),
    (jobs.learner_activity_features, engagement.LEARNER_ACTIVITY_FEATURES_SQL),
    (jobs.cohort_retention, engagement.COHORT_RETENTION_SQL),
    (jobs.views_by_location, engagement.VIEWS_BY_LOCATION_SQL),
    (jobs.video_retention_vs_rating, engagement.VIDEO_RETENTION_VS_RATING_SQL),
    (jobs.withdrawal_rates, engagement.WITHDRAWAL_RATES_SQL),
    (jobs.check_not_empty, quality.CHECK_NOT_EMPTY_SQL),
    (jobs.late_arrivals, quality.LATE_ARRIVALS_SQL),
    (jobs.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    (jobs.orphan_ids, quality.ORPHAN_IDS_SQL),
    (jobs.inconsistent_view_dates, quality.INCONSISTENT_VIEW_DATES_SQL),
    (jobs.blanks_to_null, cleaning.BLANKS_TO_NULL_SQL),
    (jobs.cap_ratings, cleaning.CAP_RATINGS_SQL),
    (jobs.filter_period, cleaning.FILTER_PERIOD_SQL),
    (jobs.project_feedback_keys, cleaning.PROJECT_FEEDBACK_KEYS_SQL),
    (jobs.preview_table, reshape.PREVIEW_TABLE_SQL),
    (jobs.latest_section_feedback, reshape.LATEST_SECTION_FEEDBACK_SQL),
    (jobs.merge_video_progress, reshape.MERGE_VIDEO_PROGRESS_SQL),
    (jobs.attach_text_by_position, reshape.ATTACH_TEXT_BY_POSITION_SQL),
    (jobs.stream_video_totals, engagement.STREAM_VIDEO_TOTALS_SQL),
    (jobs.stream_dedupe_feedback, engagement.STREAM_DEDUPE_FEEDBACK_SQL),
    (jobs.learner_funnel, engagement.LEARNER_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    got = job(spark, data_dir).collect()
    assert rows_bag(got) == rows_bag(duckdb_rows(data_dir, sql))


@pytest.mark.parametrize("job,column,descending,nulls_first", [
    (jobs.avg_video_views_per_user, "avg", True, True),
    (jobs.avg_section_rating, "avg", False, False),
    (jobs.highest_prompt_score, "post_score", True, True),
    (jobs.highest_answer_score, "answer_score", True, True),
])
def test_report_order(spark, odd, job, column, descending, nulls_first):
    values = [r[column] for r in job(spark, odd).collect()]
    nulls = [v is None for v in values]
    if nulls_first:
        assert nulls == sorted(nulls, reverse=True)
    else:
        assert nulls == sorted(nulls)
    present = [v for v in values if v is not None]
    assert present == sorted(present, reverse=descending)
