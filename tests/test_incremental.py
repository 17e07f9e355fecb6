"""Reports from monthly totals against reports built in full."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from coursetrack.catalog import read_table
from coursetrack.config import run_dir
from coursetrack.plans import incremental
from coursetrack.plans.warehouse import Warehouse


def test_a_month_reads_no_other_month(spark, tiny):
    """The other months' values can't be read at all here."""
    guarded = {
        name: read_table(spark, tiny, name).withColumn(column, F.expr(f"if(period = '2020-12-01', {column}, raise_error('another month'))").cast("int"))
        for name, column in (("video_views", "views_per_user"), ("section_reviews", "rating"), ("project_reviews", "rating"))
    }
    catalog = {t: read_table(spark, tiny, t) for t in ("course_videos", "course_projects")}
    wh = Warehouse(spark, run_dir(spark, "test-incremental"))
    incremental.load_months(wh, [dt.date(2020, 12, 1)], guarded, catalog)
    assert incremental.report_versions(wh).count() > 0
