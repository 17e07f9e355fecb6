"""Average reports kept up to date from monthly totals.

Each month leaves a sum and a count per degree and item.  These add up, so a month's load reads
that month's activity alone, and a report as of any month needs only stored totals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrack.functions.stats import integer_average
from coursetrack.functions.time import hour_boundaries_crossed
from coursetrack.operators.joins import broadcast_if_small
from coursetrack.plans.warehouse import Warehouse

TOTALS = "degree string, item_id bigint, total bigint, counted bigint, period date"
VERSIONS = "report string, degree string, item_id bigint, item_name string, avg bigint, as_of date"


@dataclass(frozen=True)
class AverageReport:
    """An average of ``value`` over the rows of ``table`` per degree and ``item``, named by ``catalog``."""

    table: str
    item: str
    value: Column | str
    catalog: str
    catalog_item: str
    catalog_name: str


def average_reports() -> dict[str, AverageReport]:
    hours = hour_boundaries_crossed(F.col("first_view_date"), F.col("last_view_date"))
    return {
        "avg_video_views_per_user": AverageReport("video_views", "video_id", "views_per_user", "course_videos", "video_id", "video_name"),
        "avg_video_view_range": AverageReport("video_views", "video_id", hours, "course_videos", "video_id", "video_name"),
        "avg_section_rating": AverageReport("section_reviews", "section_id", "rating", "course_projects", "section_id", "section_name"),
        # Projects are matched by the catalog's section id, as in the report that is built in full.
        "avg_project_rating": AverageReport("project_reviews", "project_id", "rating", "course_projects", "section_id", "project_name"),
    }


def load_months(wh: Warehouse, months: Iterable[dt.date], activity: dict[str, DataFrame], catalog: dict[str, DataFrame]) -> None:
    """Bring the four average reports up to date with the activity of ``months``.

    Only these months' partitions of ``activity`` are read; loading a month again replaces its
    totals.  Every report has a version for each month; those from the first of ``months`` on
    are written again.
    """
    months = sorted(months)
    for name, report in average_reports().items():
        rows = activity[report.table].where(F.col("period").isin(months))
        totals = rows.select("degree", F.col(report.item).alias("item_id"), F.col(report.value) if isinstance(report.value, str) else report.value.alias("value"), "period")
        totals = totals.toDF("degree", "item_id", "value", "period").groupBy("degree", "item_id", "period").agg(
            F.sum("value").cast("long").alias("total"), F.count("value").alias("counted")
        )
        path = f"{wh.root}/totals/{name}"
        wh.replace_partitions(totals.select("degree", "item_id", "total", "counted", "period"), path, [(m,) for m in months], partition_cols=("period",))

        stored = wh.read(path, TOTALS)
        later = [r["period"] for r in stored.select("period").distinct().collect() if r["period"] >= months[0]]
        as_of = F.explode(F.filter(F.array(*[F.lit(m) for m in later]), lambda m: m >= F.col("period")))
        if later:
            sums = stored.withColumn("as_of", as_of).groupBy("degree", "item_id", "as_of").agg(F.sum("total").alias("total"), F.sum("counted").alias("counted"))
            items = catalog[report.catalog].select(F.col(report.catalog_item).alias("item_id"), F.col(report.catalog_name).alias("item_name")).distinct()
            versions = sums.join(broadcast_if_small(items), "item_id").select(
                F.lit(name).alias("report"), "degree", "item_id", "item_name",
                integer_average(F.col("total"), F.col("counted")).cast("long").alias("avg"), "as_of",
            )
            wh.replace_partitions(versions, f"{wh.root}/report_versions", [(name, m) for m in later], partition_cols=("report", "as_of"))


def report_versions(wh: Warehouse) -> DataFrame:
    """Every version of the average reports: report, as_of, degree, item_id, item_name, avg."""
    return wh.read(f"{wh.root}/report_versions", VERSIONS).select("report", "as_of", "degree", "item_id", "item_name", "avg")
