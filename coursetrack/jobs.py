"""Runnable jobs: one function per report or pipeline step.

Every job takes ``(spark, data_dir)``, where ``data_dir`` is a data set
folder holding the loaded tables and the landing records, and returns a
DataFrame.  Jobs that write (loads, marts, exports) put their tables in a
fresh run folder under the shared ``spark.checkpoint.dir`` and return the
written result read back.
"""

from __future__ import annotations

import uuid
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from coursetrack.catalog import ACTIVITY_TABLES, TABLE_OF_DATASET, read_table
from coursetrack.config import run_dir
from coursetrack.operators import (
    cleaning, dimensions, engagement, learning, marts, quality, quarantine, reshape, sketches, staging,
)
from coursetrack.operators.marts import MARTS
from coursetrack.functions.text import csv_fields, csv_unquote
from coursetrack.plans import chain, files, incremental, pipeline, privacy
from coursetrack.plans.warehouse import Warehouse
from coursetrack.schemas import ACTIVITY_DATASETS, DATASETS
from coursetrack.sources.files import landing_from_files
from coursetrack.streaming import dedupe, ingest, totals
from coursetrack.sources.landing import landing_files, latest_records, month_folder, select_files


# -- reports ---------------------------------------------------------------

def avg_video_views_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.avg_video_views_per_user(
        read_table(spark, data_dir, "video_views"), read_table(spark, data_dir, "course_videos")
    )


def avg_video_view_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.avg_video_view_range(
        read_table(spark, data_dir, "video_views"), read_table(spark, data_dir, "course_videos")
    )


def avg_section_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.avg_section_rating(
        read_table(spark, data_dir, "section_reviews"), read_table(spark, data_dir, "course_projects")
    )


def avg_project_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.avg_project_rating(
        read_table(spark, data_dir, "project_reviews"), read_table(spark, data_dir, "course_projects")
    )


def highest_prompt_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.highest_prompt_score(read_table(spark, data_dir, "mentor_threads"))


def highest_answer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.highest_answer_score(read_table(spark, data_dir, "mentor_threads"))


# -- engagement ------------------------------------------------------------

def _activity(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, t) for t in ACTIVITY_TABLES]


def monthly_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.monthly_active_learners(*_activity(spark, data_dir))


def video_engagement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.video_engagement_by_month(read_table(spark, data_dir, "video_views"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.rating_distribution(
        read_table(spark, data_dir, "section_reviews"), read_table(spark, data_dir, "project_reviews")
    )


def rating_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.rating_trend_by_month(read_table(spark, data_dir, "section_reviews"))


def mentor_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.mentor_response_time(read_table(spark, data_dir, "mentor_threads"))


def unanswered_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.unanswered_threads(read_table(spark, data_dir, "mentor_threads"))


def top_threads_per_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.top_threads_per_section(read_table(spark, data_dir, "mentor_threads"))


def top_videos_per_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.top_videos_per_degree(
        read_table(spark, data_dir, "video_views"), read_table(spark, data_dir, "course_videos")
    )


def learner_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.learner_activity_features(
        read_table(spark, data_dir, "learners"), *_activity(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.cohort_retention(read_table(spark, data_dir, "video_views"))


def views_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.views_by_location(
        read_table(spark, data_dir, "video_views"), read_table(spark, data_dir, "learners")
    )


def video_retention_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.video_retention_vs_rating(
        read_table(spark, data_dir, "video_views"), read_table(spark, data_dir, "course_videos"),
        read_table(spark, data_dir, "section_reviews"), read_table(spark, data_dir, "course_projects"),
    )


def withdrawal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.withdrawal_rates(read_table(spark, data_dir, "enrolments"))


# -- approximate reports ---------------------------------------------------

def approx_distinct_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_learners(read_table(spark, data_dir, "video_views"))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_view_quantiles(read_table(spark, data_dir, "video_views"))


def approx_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_videos(read_table(spark, data_dir, "video_views"))


def approx_monthly_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_monthly_active_learners(*_activity(spark, data_dir))


# -- learner modelling -----------------------------------------------------

def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.churn_model(read_table(spark, data_dir, "enrolments"), *_activity(spark, data_dir))


def learner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.learner_segments(read_table(spark, data_dir, "learners"), *_activity(spark, data_dir))


def ab_test_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.ab_test_groups(read_table(spark, data_dir, "enrolments"), seed=42)


# -- data quality ----------------------------------------------------------

def _named(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of all tables, recorded so that no report is built from an empty one."""
    names = ("learners", "course_projects", "course_videos", "enrolments", *ACTIVITY_TABLES)
    wh = _warehouse(spark, "check-not-empty")
    wh.record_checks({r["table_name"]: r["row_count"] for r in quality.check_not_empty(_named(spark, data_dir, names)).collect()})
    return wh.checks()


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(_named(spark, data_dir, ACTIVITY_TABLES))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(_named(spark, data_dir, ACTIVITY_TABLES))


def orphan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_ids(
        _named(spark, data_dir, ACTIVITY_TABLES),
        _named(spark, data_dir, ("learners", "course_videos", "course_projects")),
    )


def inconsistent_view_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.inconsistent_view_dates(read_table(spark, data_dir, "video_views"))


# -- cleaning and reshaping ------------------------------------------------

def blanks_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.blanks_to_null(read_table(spark, data_dir, "learners"))


def truncate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.truncate_columns(read_table(spark, data_dir, "mentor_threads"))


def cap_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cap_ratings(read_table(spark, data_dir, "section_reviews"))


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_period(read_table(spark, data_dir, "video_views"), 2020, 2, "data_science")


def project_feedback_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.project_feedback_keys(read_table(spark, data_dir, "video_views"), "section")


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.preview_table(read_table(spark, data_dir, "mentor_threads"), 10)


def latest_section_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.latest_section_feedback(read_table(spark, data_dir, "section_reviews"))


def attach_text_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.attach_text_by_position(
        read_table(spark, data_dir, "video_views"), read_table(spark, data_dir, "section_reviews"), offset=0
    )


def section_review_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.section_review_text_quality(read_table(spark, data_dir, "section_reviews"))


def retention_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("video_views", "course_videos", "course_projects", "section_reviews", "project_reviews", "mentor_threads")
    return engagement.retention_factors(*[read_table(spark, data_dir, n) for n in names])


# -- loading from the landing area -----------------------------------------

def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_records")


def _loaded_csv(spark: SparkSession, data_dir: str, name: str, dataset: str, budget: int | None = None) -> Warehouse:
    wh = _warehouse(spark, name)
    pipeline.load_csv_files(wh, _landing(spark, data_dir), dataset, budget)
    return wh


def load_csv(spark: SparkSession, data_dir: str, dataset: str = "video_log") -> DataFrame:
    """Typed rows of a dataset's CSV files; rejects go to the error table beside them."""
    rows = pipeline.loaded_table(_loaded_csv(spark, data_dir, "load-csv", dataset), dataset)
    return rows.select(*pipeline.activity_schema(DATASETS[dataset]).names)


def split_rejects(spark: SparkSession, data_dir: str, budget: int = quarantine.DEFAULT_REJECT_BUDGET,
                  dataset: str = "video_log") -> DataFrame:
    """Rejected records of a load, which fails before it writes when they reach the budget."""
    errors = pipeline.open_errors(_loaded_csv(spark, data_dir, "split-rejects", dataset, budget), dataset)
    return errors.select("file_path", "record_no", "record", "err_code", "err_reason", "degree", "period")


def error_table(spark: SparkSession, data_dir: str, dataset: str = "video_log") -> DataFrame:
    """Fields of the rejected records as text, to be corrected and loaded again."""
    errors = pipeline.open_errors(_loaded_csv(spark, data_dir, "error-table", dataset), dataset)
    return errors.drop("record", "degree", "period")


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = DATASETS["video_log"]
    return quarantine.coerce_types(quarantine.tag_csv_load(_landing(spark, data_dir), "video_log"), spec)


def load_partition(spark: SparkSession, data_dir: str, degree: str = "data_science",
                   year: int = 2021, month: int = 2) -> DataFrame:
    spec = DATASETS["video_log"]
    folder = month_folder(degree, year, month)
    # The prefix filter reaches the Parquet scan, so other folders are not read.
    landing = _landing(spark, data_dir).where(F.col("file_path").startswith(folder))
    files = select_files(landing_files(landing), datasets=["video_log"], path_prefix=folder)
    return quarantine.accepted_rows(quarantine.tag_csv_load(landing, "video_log", files), spec)


def load_json_lines(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    spec = DATASETS["mentor_activity"]
    tagged = quarantine.tag_json_lines_load(_landing(spark, data_dir), "mentor_activity")
    return quarantine.first_accepted(tagged, spec, limit)


def load_json_columnar(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = DATASETS["project_feedback"]
    tagged = quarantine.tag_columnar_load(_landing(spark, data_dir), "project_feedback")
    return quarantine.rows_where(tagged, F.col("err_code").isNull(),
                                 [*spec.names, "degree", "period", "file_path", "row_index"])


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.load_reconciliation(_landing(spark, data_dir))


def tables_with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.tables_with_errors(_landing(spark, data_dir))


def staging_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.staging_status(_landing(spark, data_dir), override=set())


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.landing_file_inventory(_landing(spark, data_dir))


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.missing_files(_landing(spark, data_dir))


def union_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.union_logs(read_table(spark, data_dir, "video_views"), load_csv(spark, data_dir))


def learner_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = dimensions.snapshot_rows(dimensions.tag_snapshot(_landing(spark, data_dir)))
    return dimensions.learner_snapshot_diff(snapshot, read_table(spark, data_dir, "learners"))


# -- pipeline runs (write to a fresh warehouse under the shared folder) ----

def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, run_dir(spark, name))


def _catalog(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in ("course_videos", "course_projects")}


def _history(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {ds: read_table(spark, data_dir, TABLE_OF_DATASET[ds]) for ds in ACTIVITY_DATASETS}


def init_table(spark: SparkSession, data_dir: str, reset: bool = False) -> DataFrame:
    """Prepare the video log table of a warehouse that already holds the loaded history."""
    wh = _warehouse(spark, "init-table")
    spec = DATASETS["video_log"]
    path = wh.table_path(spec.table)
    read_table(spark, data_dir, "video_views").write.partitionBy("degree", "period").parquet(path)
    schema = pipeline.activity_schema(spec)
    table_schema = StructType([f for f in schema.fields if f.name not in ("file_path", "record_no")])
    wh.create_table(path, table_schema, reset=reset)
    return wh.read(path, table_schema).select(*reshape.VIDEO_LOG_COLUMNS)


def append_month(spark: SparkSession, data_dir: str, dataset: str = "section_feedback",
                 year: int = 2021, month: int = 1,
                 budget: int = quarantine.DEFAULT_REJECT_BUDGET) -> DataFrame:
    wh = _warehouse(spark, "append-month")
    spec = DATASETS[dataset]
    path = wh.table_path(spec.table)
    wh.create_table(path, pipeline.activity_schema(spec))
    pipeline.load_months(wh, _landing(spark, data_dir), [dataset], [(year, month)], budget)
    pipeline.publish_status(wh, pipeline.staging_status(wh, [dataset]))
    period = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    return pipeline.loaded_table(wh, dataset).where(F.col("period") == period).select(
        *pipeline.activity_schema(spec).names
    )


def _dimensions(wh: Warehouse, landing: DataFrame, data_dir: str) -> dict[str, DataFrame]:
    """Dimensions after a refresh; catalog tables without a new snapshot stay as loaded."""
    fresh = pipeline.refresh_dimensions(wh, landing)
    stored = _catalog(wh.spark, data_dir)
    return {n: df if n not in stored or wh.exists(wh.published_path(n)) else stored[n] for n, df in fresh.items()}


def monthly_run(spark: SparkSession, data_dir: str, year: int = 2021, month: int = 1) -> DataFrame:
    wh = _warehouse(spark, "monthly-run")
    landing = _landing(spark, data_dir)
    dims = _dimensions(wh, landing, data_dir)
    counts = pipeline.load_months(wh, landing, ACTIVITY_DATASETS, [(year, month)])
    per_pair = counts.groupBy("dataset", "degree").agg(
        F.sum("loaded").alias("loaded"), F.sum("rejected").alias("rejected")
    ).withColumn("clean", F.col("rejected") == 0).collect()
    status = spark.createDataFrame(
        [(r["dataset"], r["degree"], int(r["rejected"]), bool(r["clean"])) for r in per_pair],
        "dataset string, degree string, open_rejects bigint, clean boolean",
    )
    pipeline.publish_status(wh, status)
    clean = {(r["dataset"], r["degree"]) for r in per_pair if r["clean"]}
    history = _history(spark, data_dir)
    activity = {ds: pipeline.activity_view(wh, ds, history[ds]) for ds in ACTIVITY_DATASETS}
    built = pipeline.build_marts(wh, activity, dims, allowed=clean)
    per_dataset = {name: ds for name, (_, _, _, ds) in MARTS.items()}
    n_built = {}
    for r in built.collect():
        key = (per_dataset[r["mart"]], r["degree"])
        n_built[key] = n_built.get(key, 0) + (1 if r["built"] else 0)
    rows = [
        (r["dataset"], r["degree"], int(r["loaded"]), int(r["rejected"]), bool(r["clean"]),
         int(n_built.get((r["dataset"], r["degree"]), 0)) if r["clean"] else 0)
        for r in per_pair
    ]
    return spark.createDataFrame(
        rows, "dataset string, degree string, loaded bigint, rejected bigint, clean boolean, marts_built int"
    )


def _month_range(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    out, (y, m) = [], first
    while (y, m) <= last:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def backfill(spark: SparkSession, data_dir: str, first: tuple[int, int] = (2021, 1),
             last: tuple[int, int] = (2021, 3)) -> DataFrame:
    wh = _warehouse(spark, "backfill")
    landing = _landing(spark, data_dir)
    dims = _dimensions(wh, landing, data_dir)
    counts = pipeline.load_months(wh, landing, ACTIVITY_DATASETS, _month_range(first, last))
    status = pipeline.staging_status(wh)
    pipeline.publish_status(wh, status)
    clean = {(r["dataset"], r["degree"]) for r in status.where("clean").collect()}
    history = _history(spark, data_dir)
    activity = {ds: pipeline.activity_view(wh, ds, history[ds]) for ds in ACTIVITY_DATASETS}
    pipeline.build_marts(wh, activity, dims, allowed=clean)
    return counts


def marts_by_degree(spark: SparkSession, data_dir: str,
                    dirty: set[tuple[str, str]] | None = None) -> DataFrame:
    wh = _warehouse(spark, "marts-by-degree")
    dirty = {("video_log", "data_science")} if dirty is None else dirty
    return pipeline.build_marts(wh, _history(spark, data_dir), _catalog(spark, data_dir), blocked=dirty)


def gated_mart(spark: SparkSession, data_dir: str, mode: str = "skip") -> DataFrame:
    wh = _warehouse(spark, "gated-mart")
    counts = pipeline.load_months(wh, _landing(spark, data_dir), ["video_log"])
    status = pipeline.staging_status(wh, ["video_log"]).collect()
    clean = sorted(r["degree"] for r in status if r["clean"])
    dirty = sorted(r["degree"] for r in status if not r["clean"])
    if mode == "fail" and dirty:
        raise RuntimeError(f"video log staging is not clean for: {', '.join(dirty)}")
    del counts
    rows = pipeline.loaded_table(wh, "video_log")
    pipeline.build_marts(
        wh, {"video_log": rows}, _catalog(spark, data_dir),
        allowed={("video_log", d) for d in clean}, marts=["avg_video_views_per_user"],
    )
    schema = "degree string, video_id bigint, video_name string, section_name string, avg decimal(10,1)"
    written = wh.read(wh.mart_path("avg_video_views_per_user"), StructType.fromDDL(schema))
    return written.where(F.col("degree").isin(clean)).select(
        "degree", "video_id", "video_name", "section_name", "avg"
    ).orderBy(F.desc_nulls_first("avg"))


def _loaded_and_repaired(spark: SparkSession, data_dir: str, name: str):
    wh = _warehouse(spark, name)
    counts = pipeline.load_months(wh, _landing(spark, data_dir), ["video_log"])
    fixes = quarantine.views_per_user_fixes(pipeline.open_errors(wh, "video_log"))
    repaired = pipeline.repair(wh, "video_log", fixes)
    return wh, counts, repaired


def repair_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, repaired = _loaded_and_repaired(spark, data_dir, "repair-errors")
    return repaired.select("file_path", "record_no", *DATASETS["video_log"].names, "err_code", "err_reason")


def replay_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _, _ = _loaded_and_repaired(spark, data_dir, "replay-errors")
    replayed = pipeline.replay(wh, "video_log")
    pipeline.publish_status(wh, pipeline.staging_status(wh, ["video_log"]))
    return replayed


def repair_and_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, counts, _ = _loaded_and_repaired(spark, data_dir, "repair-and-replay")
    replayed = pipeline.replay(wh, "video_log")
    status = pipeline.staging_status(wh, ["video_log"])
    pipeline.publish_status(wh, status)
    clean = {(r["dataset"], r["degree"]) for r in status.where("clean").collect()}
    history = _history(spark, data_dir)
    pipeline.build_marts(
        wh, {"video_log": pipeline.activity_view(wh, "video_log", history["video_log"])},
        _catalog(spark, data_dir), allowed=clean,
        marts=["avg_video_views_per_user", "avg_video_view_range"],
    )
    keys = ["degree", "period"]
    before = counts.select(*keys, F.col("loaded").alias("loaded_before"))
    again = replayed.groupBy(*keys).agg(F.count(F.lit(1)).alias("replayed"))
    still = pipeline.open_errors(wh, "video_log").groupBy(*keys).agg(F.count(F.lit(1)).alias("open_rejects"))
    zero = F.lit(0).cast("long")
    return before.join(again, keys, "left").join(still, keys, "left").select(
        *keys, "loaded_before", F.coalesce("replayed", zero).alias("replayed"),
        F.coalesce("open_rejects", zero).alias("open_rejects"),
    )


def refresh_dimension(spark: SparkSession, data_dir: str, refresh: bool = True) -> DataFrame:
    wh = _warehouse(spark, "refresh-dimension")
    # The learner table loaded so far is the current snapshot before the refresh.
    wh.publish("learners", read_table(spark, data_dir, "learners"))
    return pipeline.refresh_dimension(wh, _landing(spark, data_dir), "users_dim", refresh)


SECTION_RATINGS_QUERY = """
SELECT r.degree, r.section_id, s.section_name, CAST(avg AS DECIMAL(10, 1)) AS avg
FROM (SELECT degree, section_id, sum(rating) div count(rating) AS avg
      FROM {section_reviews} GROUP BY degree, section_id) r
JOIN (SELECT DISTINCT section_id, section_name FROM {course_projects}) s USING (section_id)
ORDER BY avg NULLS LAST
"""


def _tables_in(spark: SparkSession, data_dir: str, query: str) -> dict[str, DataFrame]:
    """Tables that a query names in braces."""
    return {name: read_table(spark, data_dir, name) for _, name, _, _ in Formatter().parse(query) if name}


def materialize_mart(spark: SparkSession, data_dir: str, name: str = "section_ratings",
                     query: str = SECTION_RATINGS_QUERY) -> DataFrame:
    """Replace the report table ``name`` with the result of ``query``, which names tables in braces."""
    wh = _warehouse(spark, "materialize-mart")
    report = spark.sql(query, **_tables_in(spark, data_dir, query))
    wh.publish_report(name, report)
    return wh.report(name, report.schema)


# From section ratings to the reviews of badly rated sections, and the names of sections rated below zero.
WEAK_SECTIONS_CHAIN = [
    chain.Step("section_ratings", SECTION_RATINGS_QUERY, ("section_reviews", "course_projects")),
    chain.Step("weak_sections", "SELECT * FROM {section_ratings} WHERE avg < 2", ("section_ratings",)),
    chain.Step("weak_reviews", "SELECT r.* FROM {section_reviews} r LEFT SEMI JOIN {weak_sections} s "
               "ON r.degree = s.degree AND r.section_id = s.section_id", ("section_reviews", "weak_sections")),
    chain.Step("negative_sections", "SELECT * FROM {section_ratings} WHERE avg < 0", ("section_ratings",)),
    chain.Step("negative_names", "SELECT DISTINCT section_name FROM {negative_sections}", ("negative_sections",)),
]


def run_report_chain(spark: SparkSession, data_dir: str, steps: list[chain.Step] | None = None) -> DataFrame:
    """Build report tables that depend on each other; status and row count of each step."""
    steps = WEAK_SECTIONS_CHAIN if steps is None else steps
    given = {name for step in steps for name in step.reads} - {step.table for step in steps}
    return chain.run_chain(_warehouse(spark, "report-chain"), steps, _named(spark, data_dir, sorted(given)))


SECTIONS_QUERY = "SELECT DISTINCT section_id, section_name, degree_name FROM {course_projects}"


def load_dimension_sql(spark: SparkSession, data_dir: str, name: str = "sections",
                       query: str = SECTIONS_QUERY) -> DataFrame:
    """Append the rows of ``query``, which names tables in braces, to the dimension ``name``."""
    wh = _warehouse(spark, "load-dimension-sql")
    rows = spark.sql(query, **_tables_in(spark, data_dir, query))
    path = wh.table_path(name)
    wh.create_table(path, rows.schema, partition_cols=())
    rows.write.mode("append").parquet(path)
    return wh.read(path, rows.schema)


def incremental_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four average reports as of every month: the history first, then its last month as a month's run would."""
    wh = _warehouse(spark, "incremental-reports")
    activity = _named(spark, data_dir, ("video_views", "section_reviews", "project_reviews"))
    periods = [t.select("period").distinct() for t in activity.values()]
    months = sorted({r["period"] for p in periods for r in p.collect()})
    for loaded in (months[:-1], months[-1:]):
        if loaded:
            incremental.load_months(wh, loaded, activity, _catalog(spark, data_dir))
    return incremental.report_versions(wh)


# -- files -----------------------------------------------------------------

def export_partitioned(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    out = f"{run_dir(spark, 'export-partitioned')}/export"
    columns = ["user_id", "section_id", "submit_date", "text", "rating"]
    files.export_partitioned(read_table(spark, data_dir, "section_reviews"), out, year, columns)
    schema = ("user_id bigint, section_id bigint, submit_date timestamp_ntz, text string, rating int, "
              "degree string, month int")
    return files.read_export(spark, out, schema)


def prepare_upload_files(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    root = run_dir(spark, "prepare-upload-files")
    target = f"{root}/upload"
    files.prepare_upload_files(read_table(spark, data_dir, "project_reviews"), f"{root}/staged", target, year)
    uploaded = landing_from_files(spark, target, "*.csv")
    spec = DATASETS["project_feedback"]
    rows = quarantine.accepted_rows(quarantine.tag_csv_load(uploaded, "project_feedback"), spec)
    return rows.select(*spec.names, "degree", F.month("period").alias("month"))


def convert_json_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "convert-json-to-csv")
    target = f"{root}/converted"
    landing = _landing(spark, data_dir)
    chosen = select_files(landing_files(landing), datasets=["mentor_activity"], formats=["json"])
    _, refused = files.convert_json_lines_to_csv(latest_records(landing, chosen), f"{root}/staged", target)
    refused.write.parquet(f"{root}/not_converted")
    uploaded = landing_from_files(spark, target, "*.csv").where(F.col("record_no") > 0)
    raw = csv_fields(F.col("record"))
    names = DATASETS["mentor_activity"].names
    values = {}
    for i, n in enumerate(names):
        field = F.try_element_at(raw, F.lit(i + 1))
        values[n] = F.when(field != "", csv_unquote(field))
    return uploaded.select(F.col("file_path").alias("csv_path"), "record_no",
                           *[v.alias(k) for k, v in values.items()])


# -- streaming ---------------------------------------------------------------

def stream_video_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream-video-totals")
    query = totals.start_video_totals(spark, data_dir, f"{root}/out", f"{root}/checkpoint",
                                      glob="video_views.parquet")
    query.awaitTermination()
    return totals.video_totals(spark, f"{root}/out")


def stream_dedupe_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream-dedupe-feedback")
    query = dedupe.start_feedback_dedupe(spark, data_dir, f"{root}/out", f"{root}/checkpoint",
                                         glob="section_reviews.parquet")
    query.awaitTermination()
    return spark.read.schema(dedupe.SECTION_REVIEWS_SCHEMA).parquet(f"{root}/out")


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "ingest-new-files")
    query = ingest.start_ingest(wh, data_dir, f"{wh.root}/checkpoint", glob="landing_records.parquet")
    query.awaitTermination()
    return ingest.ingested_files(wh)


def compact_tables(spark: SparkSession, data_dir: str, rows_per_file: int = 1000) -> DataFrame:
    """Ingest every uploaded file, then rewrite the small files this leaves into few."""
    wh = _warehouse(spark, "compact-tables")
    query = ingest.start_ingest(wh, data_dir, f"{wh.root}/checkpoint", glob="landing_records.parquet")
    query.awaitTermination()
    return ingest.compact(wh, rows_per_file)


def merge_video_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the video log into the progress table one month file at a time, in period order."""
    wh = _warehouse(spark, "merge-video-progress")
    views = read_table(spark, data_dir, "video_views")
    periods = [r["period"] for r in views.select("period").distinct().orderBy("period").collect()]
    # Set aside by month first: a merge then reads its own month, not the whole log.
    staging = wh.staging_path(uuid.uuid4().hex)
    wh.append(views, staging, ("period",))
    try:
        by_month = wh.read(staging, views.schema)
        for period in periods:
            pipeline.merge_progress(wh, by_month.where(F.col("period").eqNullSafe(F.lit(period))))
    finally:
        wh.remove_staging(staging)
    return pipeline.merge_progress(wh, views.limit(0))


# -- learners' personal data -------------------------------------------------

def _withdrawn_learners(enrolments: DataFrame) -> DataFrame:
    """Learners all of whose enrolments were withdrawn."""
    withdrawn = F.coalesce(engagement.normalized_status(F.col("status")) == "withdrawn", F.lit(False))
    return enrolments.groupBy("user_id").agg(F.every(withdrawn).alias("left")).where("left").select("user_id")


def erase_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase learners who withdrew from everything, also from uploads and quarantines; rebuild the reports."""
    wh = _warehouse(spark, "erase-learners")
    tables = _named(spark, data_dir, (*privacy.LEARNER_TABLES, "landing_records"))
    for name, table in tables.items():
        if name in ACTIVITY_TABLES:
            wh.append(table, wh.table_path(name))
        else:
            wh.publish(name, table)
    pipeline.quarantine_rejects(wh, tables["landing_records"])
    schemas = {name: table.schema for name, table in tables.items()}
    erased = privacy.erase_learners(wh, _withdrawn_learners(tables["enrolments"]), schemas)
    activity = {ds: wh.read(wh.table_path(t), schemas[t]) for ds, t in TABLE_OF_DATASET.items()}
    pipeline.build_marts(wh, activity, _catalog(spark, data_dir))
    return erased


def analyst_copy(spark: SparkSession, data_dir: str, secret: str = "a1") -> DataFrame:
    """Copies of the learner and activity tables under keyed pseudonyms; returns that of the video log."""
    target = run_dir(spark, "analyst-copy")
    tables = _named(spark, data_dir, privacy.LEARNER_TABLES)
    privacy.publish_analyst_copy(tables, target, secret)
    columns = ["learner_key", *[c for c in tables["video_views"].columns if c != "user_id"]]
    types = {f.name: f for f in tables["video_views"].schema.fields}
    schema = StructType([StructField("learner_key", StringType()), *[types[c] for c in columns[1:]]])
    return spark.read.schema(schema).parquet(f"{target}/video_views").select(*columns)


def email_campaign_groups(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return learning.email_campaign_groups(read_table(spark, data_dir, "learners"), *_activity(spark, data_dir), seed=seed)


def learner_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.learner_funnel(read_table(spark, data_dir, "enrolments"), *_activity(spark, data_dir))
