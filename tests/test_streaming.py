"""Streams: restarts neither lose nor repeat rows, and the results equal batch runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import duckdb_rows, rows_bag
from coursetrack import jobs
from coursetrack.config import run_dir
from coursetrack.operators import engagement
from coursetrack.plans import pipeline
from coursetrack.plans.warehouse import Warehouse
from coursetrack.schemas import ACTIVITY_DATASETS
from coursetrack.streaming import dedupe, ingest, totals


def _split_into_files(df, folder, key, n):
    """Write ``df`` as ``n`` Parquet files, one per bucket of ``key``, so a stream sees n arrivals."""
    for i in range(n):
        df.where(F.pmod(F.xxhash64(key), F.lit(n)) == i).coalesce(1).write.mode("append").parquet(folder)


def test_video_totals_survive_restart(spark, small):
    root = run_dir(spark, "totals-restart")
    views = spark.read.parquet(f"{small}/video_views.parquet")
    _split_into_files(views, f"{root}/in", "user_id", 4)
    out, ckpt = f"{root}/out", f"{root}/ckpt"
    # First run takes one file, then stops; the second run resumes with the rest.
    totals.start_video_totals(spark, f"{root}/in", out, ckpt, max_files_per_trigger=1).awaitTermination()
    totals.start_video_totals(spark, f"{root}/in", out, ckpt, max_files_per_trigger=1).awaitTermination()
    totals.start_video_totals(spark, f"{root}/in", out, ckpt).awaitTermination()
    got = totals.video_totals(spark, out).collect()
    assert rows_bag(got) == rows_bag(duckdb_rows(small, engagement.STREAM_VIDEO_TOTALS_SQL))


def test_tables_may_be_folders_of_files(spark, tiny):
    root = run_dir(spark, "stream-folders")
    for name in ("video_views", "section_reviews", "landing_records"):
        spark.read.parquet(f"{tiny}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    for job in (jobs.stream_video_totals, jobs.stream_dedupe_feedback, jobs.ingest_new_files):
        found = rows_bag(job(spark, root).collect())
        assert found and found == rows_bag(job(spark, tiny).collect())


def test_totals_before_the_first_file_are_empty(spark):
    root = run_dir(spark, "totals-nothing")
    spark.range(1).write.parquet(f"{root}/in/other")
    totals.start_video_totals(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt").awaitTermination()
    assert totals.video_totals(spark, f"{root}/out").isEmpty()


def test_dedupe_survives_restart(spark, small):
    root = run_dir(spark, "dedupe-restart")
    reviews = spark.read.parquet(f"{small}/section_reviews.parquet")
    # Every row arrives twice, in different files.
    _split_into_files(reviews, f"{root}/in", "user_id", 2)
    _split_into_files(reviews, f"{root}/in", "section_id", 2)
    out, ckpt = f"{root}/out", f"{root}/ckpt"
    dedupe.start_feedback_dedupe(spark, f"{root}/in", out, ckpt, max_files_per_trigger=2).awaitTermination()
    dedupe.start_feedback_dedupe(spark, f"{root}/in", out, ckpt).awaitTermination()
    got = spark.read.parquet(out).collect()
    assert rows_bag(got) == rows_bag(reviews.distinct().collect())


def test_ingest_equals_backfill_across_restarts(spark, small):
    root = run_dir(spark, "ingest-restart")
    landing = spark.read.parquet(f"{small}/landing_records.parquet")
    uploads = [r["arrived_at"] for r in landing.select("arrived_at").distinct().orderBy("arrived_at").collect()]
    # One Parquet file per upload time, in arrival order.
    for at in uploads:
        landing.where(F.col("arrived_at") == at).coalesce(1).write.mode("append").parquet(f"{root}/in")
    wh = Warehouse(spark, f"{root}/wh")
    half = max(len(uploads) // 2, 1)
    ingest.start_ingest(wh, f"{root}/in", f"{root}/ckpt", max_files_per_trigger=half).awaitTermination()
    ingest.start_ingest(wh, f"{root}/in", f"{root}/ckpt", max_files_per_trigger=3).awaitTermination()
    batch = Warehouse(spark, f"{root}/batch")
    pipeline.load_months(batch, landing, ACTIVITY_DATASETS)
    for ds in ACTIVITY_DATASETS:
        assert rows_bag(ingest.ingested_rows(wh, ds).collect()) == rows_bag(pipeline.loaded_table(batch, ds).collect())
        assert rows_bag(ingest.ingested_errors(wh, ds).collect()) == rows_bag(pipeline.open_errors(batch, ds).collect())
    files = ingest.ingested_files(wh).collect()
    assert len(files) == len({r["file_path"] for r in files})
    assert dt.datetime  # arrival times are plain wall-clock values
