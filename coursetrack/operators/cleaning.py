"""Row-preserving cleaning steps: blanks, column widths, rating caps, slices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coursetrack.functions.text import VARCHAR_BYTES, blank_to_null, cut_utf8

MENTOR_TEXT_COLUMNS = ("prompt", "post_text", "answer_text")


def blanks_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Empty or white-space-only text becomes NULL in every (or the given) string column."""
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: blank_to_null(F.col(c)) for c in names})


def truncate_columns(
    df: DataFrame, columns: tuple[str, ...] = MENTOR_TEXT_COLUMNS, max_bytes: int = VARCHAR_BYTES
) -> DataFrame:
    """Cut text to ``max_bytes`` UTF-8 bytes at a character boundary instead of rejecting it."""
    return df.withColumns({c: cut_utf8(F.col(c), max_bytes) for c in columns})


def cap_ratings(df: DataFrame, column: str = "rating", top: int = 3) -> DataFrame:
    """Ratings above ``top`` become ``top``; NULL and lower values stay."""
    c = F.col(column)
    return df.withColumn(column, F.when(c > top, F.lit(top)).otherwise(c))


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def filter_period(
    df: DataFrame, year: int, month: int, degree: str | None = None,
    time_column: str = "last_view_date",
) -> DataFrame:
    """Rows whose event time lies in one calendar month, optionally of one degree.

    Written as a half-open range on the raw column so that Parquet row
    groups outside the month are skipped.
    """
    start, end = month_bounds(year, month)
    c = F.col(time_column)
    cond = (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))
    if degree is not None:
        cond = cond & (F.col("degree") == degree)
    return df.where(cond)


def project_feedback_keys(video_views: DataFrame, target: str = "section") -> DataFrame:
    """Feedback keys from the video log: ``video_id`` renamed to ``{target}_id``."""
    if target not in ("section", "project"):
        raise ValueError("target must be 'section' or 'project'")
    return video_views.select("user_id", F.col("video_id").alias(f"{target}_id"), "degree_id")


CAP_RATINGS_SQL = """
SELECT user_id, section_id, submit_date, text,
       CASE WHEN rating > 3 THEN 3 ELSE rating END AS rating, degree, period
FROM section_reviews
"""

FILTER_PERIOD_SQL = """
SELECT * FROM video_views
WHERE year(last_view_date) = 2020 AND month(last_view_date) = 2 AND degree = 'data_science'
"""

PROJECT_FEEDBACK_KEYS_SQL = "SELECT user_id, video_id AS section_id, degree_id FROM video_views"

BLANKS_TO_NULL_SQL = r"""
SELECT user_id,
  CASE WHEN regexp_full_match(name, '[\t\n\x0B\f\r\p{Zs}]*') THEN NULL ELSE name END AS name,
  CASE WHEN regexp_full_match(github_handle, '[\t\n\x0B\f\r\p{Zs}]*') THEN NULL ELSE github_handle END AS github_handle,
  CASE WHEN regexp_full_match(location, '[\t\n\x0B\f\r\p{Zs}]*') THEN NULL ELSE location END AS location,
  CASE WHEN regexp_full_match(email, '[\t\n\x0B\f\r\p{Zs}]*') THEN NULL ELSE email END AS email,
  CASE WHEN regexp_full_match(company, '[\t\n\x0B\f\r\p{Zs}]*') THEN NULL ELSE company END AS company
FROM learners
"""
