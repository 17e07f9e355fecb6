"""Registered pipeline jobs checked by their laws against independent computations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import rows_bag
from coursetrack import jobs
from coursetrack.operators import reshape
from coursetrack.plans import pipeline
from coursetrack.plans.warehouse import Warehouse

ACTIVITY = ("video_log", "section_feedback", "project_feedback", "mentor_activity")
DEGREES = ("data_science", "data_analytics", "data_engineering")


def test_missing_files_against_python(spark, small):
    paths = [r["file_path"] for r in spark.read.parquet(f"{small}/landing_records.parquet")
             .select("file_path").distinct().collect()]
    present, months = set(), set()
    for p in paths:
        parts = p.split("/")
        if parts[0] == "dimension_tables" or len(parts) != 4:
            continue
        dataset = parts[3].split("-")[0].split(".")[0]
        if dataset not in ACTIVITY:
            continue
        month = dt.date(int(parts[1]), int(parts[2]), 1)
        present.add((dataset, parts[0], month))
        months.add(month)
    lo, hi = min(months), max(months)
    expected = set()
    m = lo
    while m <= hi:
        for d in ACTIVITY:
            for g in DEGREES:
                if (d, g, m) not in present:
                    expected.add((d, g, m))
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    got = {(r["dataset"], r["degree"], r["period"]) for r in jobs.missing_files(spark, small).collect()}
    assert got == expected


def test_monthly_run_counts_and_marts(spark, small):
    got = {(r["dataset"], r["degree"]): r for r in jobs.monthly_run(spark, small).collect()}
    rec = [r for r in jobs.load_reconciliation(spark, small).collect() if r["period"] == dt.date(2021, 1, 1)]
    expected = {}
    for r in rec:
        lo, rj = expected.get((r["dataset"], r["degree"]), (0, 0))
        expected[(r["dataset"], r["degree"])] = (lo + r["loaded"], rj + r["rejected"])
    assert {k: (v["loaded"], v["rejected"]) for k, v in got.items()} == expected
    per_dataset = {"video_log": 2, "section_feedback": 1, "project_feedback": 1, "mentor_activity": 2}
    for (dataset, _), r in got.items():
        assert r["clean"] == (r["rejected"] == 0)
        assert r["marts_built"] == (per_dataset[dataset] if r["clean"] else 0)


def test_repair_and_replay_law(spark, small):
    got = jobs.repair_and_replay(spark, small).collect()
    rec = {(r["degree"], r["period"]): r["records"] for r in jobs.load_reconciliation(spark, small).collect()
           if r["dataset"] == "video_log"}
    assert {(r["degree"], r["period"]) for r in got} == set(rec)
    for r in got:
        assert r["loaded_before"] + r["replayed"] + r["open_rejects"] == rec[(r["degree"], r["period"])]


def test_append_month_job_equals_loader(spark, small):
    got = jobs.append_month(spark, small).collect()
    from coursetrack.operators import quarantine
    from coursetrack.schemas import DATASETS

    landing = spark.read.parquet(f"{small}/landing_records.parquet")
    rows = quarantine.accepted_rows(quarantine.tag_csv_load(landing, "section_feedback"),
                                    DATASETS["section_feedback"])
    expected = rows.where(F.col("period") == dt.date(2021, 1, 1)).collect()
    assert got and rows_bag(got) == rows_bag(expected)


def test_load_dimension_sql_appends_distinct_sections(spark, tiny):
    got = jobs.load_dimension_sql(spark, tiny).collect()
    expected = spark.read.parquet(f"{tiny}/course_projects.parquet").select(
        "section_id", "section_name", "degree_name").distinct().collect()
    assert rows_bag(got) == rows_bag(expected)


def test_progress_merge_is_order_free_and_idempotent(spark, tiny):
    views = spark.read.parquet(f"{tiny}/video_views.parquet")
    periods = [r[0] for r in views.select("period").distinct().orderBy(F.desc("period")).collect()]
    current = None
    for p in periods:
        current = reshape.merge_video_progress(current, views.where(F.col("period") == p))
    again = reshape.merge_video_progress(current, views.where(F.col("period") == periods[0]))
    at_once = reshape.merge_video_progress(None, views)
    assert rows_bag(current.collect()) == rows_bag(at_once.collect()) == rows_bag(again.collect())


def test_progress_merge_leaves_other_learners_files_alone(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "progress"))
    schema = "user_id bigint, video_id bigint, first_view_date timestamp_ntz, last_view_date timestamp_ntz, views_per_user int, degree string"
    day = lambda n: dt.datetime(2020, 1, n)
    first = spark.createDataFrame([(1, 1, day(1), day(2), 3, "a"), (25, 1, None, day(3), 1, "a"), (None, 2, day(1), day(1), 1, "b")], schema)
    second = spark.createDataFrame([(1, 1, day(3), day(4), 1, "b"), (2, 1, day(5), day(5), None, "a")], schema)
    files = lambda block: {f.name for f in (tmp_path / "progress/blocks/video_progress/rows").glob(f"write=*/block={block}/*.parquet")}
    pipeline.merge_progress(wh, first, learners_per_block=10)
    near, far = files(0), files(2)
    for _ in range(2):
        got = pipeline.merge_progress(wh, second, learners_per_block=10)
        assert rows_bag(got.collect()) == rows_bag(reshape.merge_video_progress(first, second).collect())
    assert far and files(2) == far
    assert near and not near & files(0)
