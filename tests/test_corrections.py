"""Cases at the edges of reports, loads and numbering.  Rows made here are invented for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coursetrack import jobs
from coursetrack.config import run_dir
from coursetrack.functions.text import fold_case
from coursetrack.operators import engagement, quality, reshape
from coursetrack.operators.quarantine import RejectBudgetExceeded
from coursetrack.plans import pipeline
from coursetrack.plans.warehouse import Warehouse
from coursetrack.streaming import ingest

from conftest import duckdb_rows, rows_bag


def test_fold_case(spark):
    words = spark.createDataFrame([("ΟΔΟΣ οδος",), ("İstanbul",), ("STRASSE",)], "w string")
    assert [r[0] for r in words.select(fold_case(F.col("w"))).collect()] == ["οδοσ οδοσ", "İstanbul", "strasse"]


def test_every_orphan_check_has_a_row(spark, small):
    read = lambda n: spark.read.parquet(f"{small}/{n}.parquet")
    activity = {n: read(n) for n in ("video_views", "section_reviews", "project_reviews", "mentor_threads")}
    activity["mentor_threads"] = activity["mentor_threads"].limit(0)
    found = quality.orphan_ids(activity, {n: read(n) for n in ("learners", "course_videos", "course_projects")}).collect()
    assert len(found) == 9 and all(r.rows == r.orphan_rows == 0 for r in found if r.table_name == "mentor_threads")


def test_numbering_has_no_gaps_without_exchange_reuse(spark, small):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = reshape.number_rows(spark.read.parquet(f"{small}/video_views.parquet"), [F.asc("user_id")])
        n, distinct, last = rows.agg(F.count("*"), F.countDistinct("pos"), F.max("pos")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert n == distinct == last


def test_budget_holds_for_each_month(spark, small):
    landing = spark.read.parquet(f"{small}/landing_records.parquet")
    months = [(2021, m) for m in (1, 2, 3)]
    wh = Warehouse(spark, run_dir(spark, "months"))
    rejected = pipeline.load_months(wh, landing, ["video_log"], months).groupBy("period").agg(F.sum("rejected").alias("n")).collect()
    most = max(r.n for r in rejected)
    assert sum(r.n for r in rejected) > most + 1
    pipeline.load_months(Warehouse(spark, run_dir(spark, "within")), landing, ["video_log"], months, budget=most + 1)
    with pytest.raises(Exception, match="budget"):
        pipeline.load_months(Warehouse(spark, run_dir(spark, "beyond")), landing, ["video_log"], months, budget=most)


def test_upload_split_over_batches_loads_in_full(spark, small):
    landing = spark.read.parquet(f"{small}/landing_records.parquet")
    root = run_dir(spark, "split-upload")
    landing.where("record_no % 2 = 0").coalesce(1).write.parquet(f"{root}/in")
    wh = Warehouse(spark, root)
    start = lambda: ingest.start_ingest(wh, f"{root}/in", f"{root}/checkpoint", max_files_per_trigger=1).awaitTermination()
    start()
    landing.where("record_no % 2 = 1").coalesce(1).write.mode("append").parquet(f"{root}/in")
    start()
    batch = Warehouse(spark, run_dir(spark, "whole-upload"))
    pipeline.load_months(batch, landing, ["video_log"])
    assert rows_bag(ingest.ingested_rows(wh, "video_log").collect()) == rows_bag(pipeline.loaded_table(batch, "video_log").collect())


def test_empty_report_clears_earlier_rows(spark, small):
    read = lambda n: spark.read.parquet(f"{small}/{n}.parquet")
    wh = Warehouse(spark, run_dir(spark, "empty-report"))
    build = lambda videos: pipeline.build_marts(
        wh, {"video_log": read("video_views")}, {"course_videos": videos}, marts=["avg_video_views_per_user"]
    ).collect()
    assert all(r.built and r.row_count > 0 for r in build(read("course_videos")))
    assert all(r.built and r.row_count == 0 for r in build(read("course_videos").limit(0)))


def test_new_reports_equal_sql(spark, small):
    for job, sql in ((jobs.section_review_text_quality, quality.SECTION_REVIEW_TEXT_QUALITY_SQL), (jobs.retention_factors, engagement.RETENTION_FACTORS_SQL)):
        assert rows_bag(job(spark, small).collect()) == rows_bag(duckdb_rows(small, sql))


def test_named_query_jobs(spark, small):
    report = jobs.materialize_mart(spark, small, "degrees", "SELECT degree, count(*) AS n FROM {section_reviews} GROUP BY degree")
    assert report.columns == ["degree", "n"] and report.count() == 3
    assert rows_bag(jobs.materialize_mart(spark, small).collect()) == rows_bag(jobs.avg_section_rating(spark, small).collect())


def test_split_rejects_keeps_records_and_budget(spark, small):
    rejects = jobs.split_rejects(spark, small).collect()
    landing = spark.read.parquet(f"{small}/landing_records.parquet").where("file_path LIKE '%/video_log-%'")
    records = {(r.file_path, r.record_no, r.record) for r in landing.collect()}
    assert rejects and {(r.file_path, r.record_no, r.record) for r in rejects} <= records
    jobs.split_rejects(spark, small, budget=len(rejects) + 1)
    with pytest.raises(RejectBudgetExceeded):
        jobs.split_rejects(spark, small, budget=len(rejects))


def test_csv_load_sets_rejects_aside(spark, small):
    wh = Warehouse(spark, run_dir(spark, "csv-load"))
    pipeline.load_csv_files(wh, spark.read.parquet(f"{small}/landing_records.parquet"), "video_log")
    assert pipeline.loaded_table(wh, "video_log").count() == jobs.load_csv(spark, small).count()
    assert pipeline.open_errors(wh, "video_log").count() == jobs.error_table(spark, small).count() > 0


def test_failed_check_blocks_reports(spark, small):
    read = lambda n: spark.read.parquet(f"{small}/{n}.parquet")
    wh = Warehouse(spark, run_dir(spark, "failed-check"))
    build = lambda: pipeline.build_marts(
        wh, {"video_log": read("video_views")}, {"course_videos": read("course_videos")}, marts=["avg_video_views_per_user"]
    ).collect()
    wh.record_checks({"course_videos": 0})
    assert not any(r.built for r in build())
    wh.record_checks({"course_videos": 5})
    assert all(r.built for r in build())
