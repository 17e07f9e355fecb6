"""Physical plans: filters reach the scan, catalogs broadcast, no Python evaluation."""

from __future__ import annotations

import contextlib
import io

import pytest

from coursetrack import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


REPORTS = [jobs.avg_video_views_per_user, jobs.avg_video_view_range, jobs.avg_section_rating,
           jobs.avg_project_rating]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_broadcast_the_catalog_after_partial_aggregation(spark, small, job):
    plan = plan_text(job(spark, small))
    assert "BroadcastHashJoin" in plan
    assert plan.count("HashAggregate") >= 2
    assert "SortMergeJoin" not in plan


def test_month_filter_is_pushed_to_the_scan(spark, small):
    plan = plan_text(jobs.filter_period(spark, small))
    assert "GreaterThanOrEqual(last_view_date" in plan and "EqualTo(degree,data_science)" in plan


def test_partition_load_reads_only_its_folder(spark, small):
    plan = plan_text(jobs.load_partition(spark, small))
    assert "StringStartsWith(file_path,data_science/2021/2/)" in plan


def test_reports_read_only_needed_columns(spark, small):
    plan = plan_text(jobs.avg_video_views_per_user(spark, small))
    assert "ReadSchema: struct<video_id:bigint,views_per_user:int,degree:string>" in plan


NO_PYTHON = [jobs.load_csv, jobs.load_json_lines, jobs.load_json_columnar, jobs.staging_status,
             jobs.learner_activity_features, jobs.attach_text_by_position, jobs.ab_test_groups,
             jobs.truncate_columns, jobs.views_by_location]


@pytest.mark.parametrize("job", NO_PYTHON, ids=[j.__name__ for j in NO_PYTHON])
def test_no_python_evaluation(spark, small, job):
    plan = plan_text(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
