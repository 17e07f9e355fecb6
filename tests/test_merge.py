"""Merging into stored blocks, also when a merge stops half-way."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows_bag
from coursetrack import jobs
from coursetrack.catalog import read_table
from coursetrack.config import run_dir
from coursetrack.operators.reshape import merge_video_progress
from coursetrack.plans import pipeline
from coursetrack.plans.warehouse import Warehouse


def test_a_stopped_merge_changes_nothing(spark, tiny, monkeypatch):
    views = read_table(spark, tiny, "video_views")
    first, second = views.where("period < '2020-06-01'"), views.where("period >= '2020-06-01'")
    wh = Warehouse(spark, run_dir(spark, "test-merge"))
    before = rows_bag(pipeline.merge_progress(wh, first, 50).collect())

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as broken:  # stops after the new rows are written, before they count
        broken.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(Stopped):
            pipeline.merge_progress(wh, second, 50)
    again = Warehouse(spark, wh.root)
    assert rows_bag(pipeline.merge_progress(again, views.limit(0), 50).collect()) == before
    wanted = merge_video_progress(wh.blocks("video_progress", pipeline.PROGRESS_SCHEMA).limit(0), views)
    for _ in range(2):
        merged = pipeline.merge_progress(again, second, 50)
        assert rows_bag(merged.collect()) == rows_bag(wanted.select(merged.columns).collect())
    assert len(spark.read.parquet(f"{wh.root}/blocks/video_progress/rows").select("write").distinct().collect()) <= 3


def test_few_changes_leave_a_long_history_alone(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "progress"))
    log = lambda first, last, views: spark.range(first, last).selectExpr(
        "id AS user_id", "1L AS video_id", "timestamp_ntz'2020-01-01' AS first_view_date",
        f"timestamp_ntz'2020-01-01' + make_dt_interval({views}) AS last_view_date", f"{views} AS views_per_user", "'a' AS degree",
    )
    files = lambda: {f.name for f in (tmp_path / "progress/blocks/video_progress/rows").glob("write=*/block=0/*.parquet")}
    months = [log(0, 100, 1), log(0, 5, 2), log(98, 105, 3), log(3, 20, 4)]
    written = []
    for n, month in enumerate(months, 1):
        merged = pipeline.merge_progress(wh, month)
        seen = months[0]
        for earlier in months[1:n]:
            seen = seen.unionByName(earlier)
        assert rows_bag(merged.collect()) == rows_bag(merge_video_progress(None, seen).collect())
        written.append(files())
    assert written[0] == written[1] == written[2] and not written[2] & written[3]
    assert wh.blocks("video_progress", pipeline.PROGRESS_SCHEMA).where("block <> 0").isEmpty()


def test_each_merge_reads_its_own_month_only(spark, tmp_path, monkeypatch):
    day = lambda m: dt.datetime(2021, m, 5)
    rows = [(1, 1, day(1), day(1), 3, "a", dt.date(2021, 1, 1)), (1, 1, None, day(2), None, "b", dt.date(2021, 2, 1)),
            (None, 2, day(2), day(2), 1, "a", dt.date(2021, 2, 1)), (2, None, None, None, None, None, None)]
    schema = "user_id bigint, video_id bigint, first_view_date timestamp_ntz, last_view_date timestamp_ntz, views_per_user int, degree string, period date"
    views = spark.createDataFrame([*rows, *rows[:2]], schema)
    views.write.parquet(f"{tmp_path}/video_views.parquet")
    scans, merge = [], pipeline.merge_progress

    def noted(wh, month_log, *rest):
        plan = month_log._jdf.queryExecution().executedPlan().toString()
        scans.extend(line for line in plan.splitlines() if "FileScan" in line and month_log.count())
        return merge(wh, month_log, *rest)

    monkeypatch.setattr(pipeline, "merge_progress", noted)
    merged = jobs.merge_video_progress(spark, str(tmp_path))
    assert len(scans) == 3 and not [line for line in scans if "PartitionFilters: []" in line]
    assert rows_bag(merged.collect()) == rows_bag(merge_video_progress(None, views).collect())
