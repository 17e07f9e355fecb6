"""Approximate reports for very large activity tables.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, the Apache
DataSketches implementation built into Spark) and quantiles use
Greenwald-Khanna summaries (``percentile_approx``); both merge
per-partition sketches, so only one small sketch per group and map task
crosses the network, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetrack.operators.engagement import activity_months
from coursetrack.operators.joins import broadcast_if_small

# log2 of the HLL sketch size: 2^14 buckets give a relative standard error
# of about 0.8%, which keeps a 5% error bound six standard errors away.
HLL_LG_K = 14
# Groups estimated below this are recounted exactly (the sketch is within a
# few percent, so every group with at most 100 learners falls below it).
EXACT_BELOW = 200
# GK summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(column: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Estimated number of distinct values of ``column`` (an aggregate)."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))).cast("long")


def approx_distinct_learners(video_views: DataFrame, lg_k: int = HLL_LG_K,
                             exact_below: int = EXACT_BELOW) -> DataFrame:
    """Estimated distinct learners per degree and video; small groups counted exactly."""
    est = video_views.groupBy("degree", "video_id").agg(distinct_estimate("user_id", lg_k).alias("estimate"))
    small = est.where(F.col("estimate") < exact_below).select("degree", "video_id")
    exact = (
        video_views.join(broadcast_if_small(small), ["degree", "video_id"], "left_semi")
        .select("degree", "video_id", "user_id")
        .distinct()
        .groupBy("degree", "video_id")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(exact, ["degree", "video_id"], "left").select(
        "degree", "video_id", F.coalesce("exact", "estimate").cast("long").alias("learners_est")
    )


def approx_view_quantiles(video_views: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of views per learner for each video (all degrees)."""
    q = F.percentile_approx("views_per_user", [0.5, 0.9], accuracy)
    return (
        video_views.where(F.col("views_per_user").isNotNull())
        .groupBy("video_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("video_id", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def approx_top_videos(video_views: DataFrame, share: float = 0.05) -> DataFrame:
    """Videos holding at least ``share`` of their degree's view rows, with row counts.

    Per-video counts combine on the map side, so the shuffle carries one row
    per video and map task; the counts are therefore exact, which satisfies
    any error bound, and the per-degree total is a window over those few rows.
    """
    counts = video_views.groupBy("degree", "video_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = F.sum("est_rows").over(Window.partitionBy("degree"))
    return (
        counts.withColumn("_total", total)
        .where(F.col("est_rows") >= F.lit(share) * F.col("_total"))
        .select("degree", "video_id", "est_rows")
    )


def approx_monthly_active_learners(
    video_views: DataFrame, section_reviews: DataFrame, project_reviews: DataFrame,
    mentor_threads: DataFrame, lg_k: int = HLL_LG_K,
) -> DataFrame:
    """Estimated distinct active learners per degree and month."""
    acts = activity_months(video_views, section_reviews, project_reviews, mentor_threads)
    return acts.groupBy("degree", "month").agg(distinct_estimate("user_id", lg_k).alias("active_est"))
