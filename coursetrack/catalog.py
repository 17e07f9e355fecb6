"""Access to the loaded tables of a data set folder.

A data set folder holds one Parquet table per name (``<folder>/<name>.parquet``).
The typed activity tables carry ``degree`` and ``period``; the catalog tables
(``course_videos``, ``course_projects``) are small and fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACTIVITY_TABLES = ("video_views", "section_reviews", "project_reviews", "mentor_threads")

# Event time of each activity table: the moment the activity happened.
EVENT_TIME = {
    "video_views": "last_view_date",
    "section_reviews": "submit_date",
    "project_reviews": "submit_date",
    "mentor_threads": "post_date",
}

# Declared keys of each activity table (not unique, never NULL).
DECLARED_KEYS = {
    "video_views": ("user_id", "video_id", "last_view_date"),
    "section_reviews": ("user_id", "section_id"),
    "project_reviews": ("user_id", "project_id"),
    "mentor_threads": ("user_id", "prompt", "post_date"),
}

# Activity table name by landing dataset name.
TABLE_OF_DATASET = {
    "video_log": "video_views",
    "section_feedback": "section_reviews",
    "project_feedback": "project_reviews",
    "mentor_activity": "mentor_threads",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a data set folder."""
    return spark.read.parquet(table_path(base, name))
