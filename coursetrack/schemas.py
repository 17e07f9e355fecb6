"""Fixed schemas of the uploaded datasets, in file column order.

CSV fields bind by position to these columns; JSON fields bind by name.
Nothing is ever inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType, DateType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

LONG, INT, TIMESTAMP, DATE, TEXT = "long", "int", "timestamp", "date", "text"

SPARK_TYPE: dict[str, DataType] = {
    LONG: LongType(), INT: IntegerType(), TIMESTAMP: TimestampNTZType(), DATE: DateType(),
    TEXT: StringType(),
}


@dataclass(frozen=True)
class Dataset:
    name: str
    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...]
    table: str

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def header(self) -> str:
        return ",".join(self.names)

    def struct(self) -> StructType:
        return StructType([StructField(c, SPARK_TYPE[k]) for c, k in self.columns])


DATASETS: dict[str, Dataset] = {
    d.name: d
    for d in (
        Dataset(
            "video_log",
            (("user_id", LONG), ("video_id", LONG), ("degree_id", INT), ("first_view_date", TIMESTAMP),
             ("last_view_date", TIMESTAMP), ("views_per_user", INT)),
            ("user_id", "video_id", "last_view_date"),
            "video_views",
        ),
        Dataset(
            "section_feedback",
            (("user_id", LONG), ("section_id", LONG), ("submit_date", TIMESTAMP), ("text", TEXT),
             ("rating", INT)),
            ("user_id", "section_id"),
            "section_reviews",
        ),
        Dataset(
            "project_feedback",
            (("user_id", LONG), ("project_id", LONG), ("submit_date", TIMESTAMP), ("text", TEXT),
             ("rating", INT)),
            ("user_id", "project_id"),
            "project_reviews",
        ),
        Dataset(
            "mentor_activity",
            (("user_id", LONG), ("section_id", LONG), ("project_id", LONG), ("post_date", DATE),
             ("prompt", TEXT), ("post_text", TEXT), ("post_score", INT), ("answer_date", DATE),
             ("answer_text", TEXT), ("answer_score", INT)),
            ("user_id", "prompt", "post_date"),
            "mentor_threads",
        ),
        Dataset(
            "users_dim",
            (("user_id", LONG), ("name", TEXT), ("github_handle", TEXT), ("location", TEXT),
             ("email", TEXT), ("company", TEXT)),
            ("user_id",),
            "learners",
        ),
        Dataset(
            "projects_dim",
            (("project_id", LONG), ("section_id", LONG), ("project_name", TEXT),
             ("section_name", TEXT), ("degree_name", TEXT)),
            ("project_id",),
            "course_projects",
        ),
        Dataset(
            "videos_dim",
            (("video_id", LONG), ("video_name", TEXT), ("section_name", TEXT), ("degree_name", TEXT)),
            ("video_id",),
            "course_videos",
        ),
    )
}

ACTIVITY_DATASETS = ("video_log", "section_feedback", "project_feedback", "mentor_activity")
DIMENSION_DATASETS = ("users_dim", "projects_dim", "videos_dim")
DEGREES = ("data_science", "data_analytics", "data_engineering")

# Load error codes, in order of precedence for one record.
COLUMN_COUNT, BAD_INTEGER, BAD_DATE, BAD_TIMESTAMP, NULL_KEY, BAD_JSON, BAD_TEXT = 1, 2, 3, 4, 5, 6, 7
ERROR_REASONS = {
    COLUMN_COUNT: "COLUMN_COUNT", BAD_INTEGER: "BAD_INTEGER", BAD_DATE: "BAD_DATE",
    BAD_TIMESTAMP: "BAD_TIMESTAMP", NULL_KEY: "NULL_KEY", BAD_JSON: "BAD_JSON", BAD_TEXT: "BAD_TEXT",
}
TYPE_ERROR = {LONG: BAD_INTEGER, INT: BAD_INTEGER, TIMESTAMP: BAD_TIMESTAMP, DATE: BAD_DATE, TEXT: BAD_TEXT}

_TYPE_NAMES: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(), "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def struct(*columns: tuple[str, str]) -> StructType:
    """A schema from (name, type name) pairs; usable before any session exists."""
    return StructType([StructField(n, _TYPE_NAMES[t]) for n, t in columns])


VIDEO_VIEWS = struct(
    ("user_id", "bigint"), ("video_id", "bigint"), ("degree_id", "int"),
    ("first_view_date", "timestamp_ntz"), ("last_view_date", "timestamp_ntz"),
    ("views_per_user", "int"), ("degree", "string"), ("period", "date"),
)
SECTION_REVIEWS = struct(
    ("user_id", "bigint"), ("section_id", "bigint"), ("submit_date", "timestamp_ntz"),
    ("text", "string"), ("rating", "int"), ("degree", "string"), ("period", "date"),
)
LANDING_RECORDS = struct(
    ("file_path", "string"), ("record_no", "bigint"), ("record", "string"), ("arrived_at", "timestamp_ntz"),
)
