"""Learner-level modelling: churn scores, behavioural segments, A/B groups."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetrack.functions.text import WHITE_SPACE_CLASS, strip_white_space
from coursetrack.functions.time import month_start
from coursetrack.operators.engagement import normalized_status
from coursetrack.schemas import DEGREES


def _activity_events(
    video_views: DataFrame, section_reviews: DataFrame, project_reviews: DataFrame,
    mentor_threads: DataFrame,
) -> DataFrame:
    """(user_id, degree, kind, event time, views) of every activity row."""
    return (
        video_views.select("user_id", "degree", F.lit("video").alias("kind"),
                           F.col("last_view_date").alias("ts"), F.col("views_per_user").alias("views"))
        .unionByName(section_reviews.select("user_id", "degree", F.lit("review").alias("kind"),
                                            F.col("submit_date").alias("ts"), F.lit(None).cast("int").alias("views")))
        .unionByName(project_reviews.select("user_id", "degree", F.lit("review").alias("kind"),
                                            F.col("submit_date").alias("ts"), F.lit(None).cast("int").alias("views")))
        .unionByName(mentor_threads.select("user_id", "degree", F.lit("mentor").alias("kind"),
                                           F.col("post_date").cast("timestamp_ntz").alias("ts"),
                                           F.lit(None).cast("int").alias("views")))
    )


def _degree_activity(events: DataFrame) -> DataFrame:
    """Per learner and degree: activity counts, views, months active, first and last event."""
    per_month = events.groupBy("user_id", "degree", month_start(F.col("ts")).alias("m")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("kind") == "video").alias("video_rows"),
        F.count_if(F.col("kind") == "review").alias("review_rows"),
        F.count_if(F.col("kind") == "mentor").alias("mentor_rows"),
        F.sum("views").alias("views"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per_month.groupBy("user_id", "degree").agg(
        F.sum("rows").alias("rows"),
        F.sum("video_rows").alias("video_rows"),
        F.sum("review_rows").alias("review_rows"),
        F.sum("mentor_rows").alias("mentor_rows"),
        F.sum("views").alias("views"),
        F.count("m").alias("months"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


# One indicator per degree; the degree list is fixed, so no indexer has to be fitted.
DEGREE_FLAGS = tuple(f"is_{d}" for d in DEGREES)

CHURN_FEATURES = (
    "log_rows", "log_video_rows", "log_review_rows", "log_mentor_rows", "log_views", "months",
    "log_other_rows", "days_to_last", "days_to_first", "active_span_days", "enrol_month_index",
)


def churn_features(
    enrolments: DataFrame, video_views: DataFrame, section_reviews: DataFrame,
    project_reviews: DataFrame, mentor_threads: DataFrame,
) -> DataFrame:
    """Features per enrolment from the learner's activity, its degree and start date.

    Status and status change time are never used.  Activity in the enrolled
    degree and in other degrees are kept apart.
    """
    per_degree = _degree_activity(
        _activity_events(video_views, section_reviews, project_reviews, mentor_threads)
    )
    per_user = per_degree.groupBy("user_id").agg(F.sum("rows").alias("all_rows"))
    e = enrolments.select("enrolment_id", "user_id", "degree", "enrolled_at", "status")
    j = e.join(per_degree, ["user_id", "degree"], "left").join(per_user, "user_id", "left")
    z = F.lit(0)

    def log1p(c: str) -> F.Column:
        return F.log1p(F.coalesce(F.col(c), z).cast("double"))

    def days(a: F.Column, b: F.Column) -> F.Column:
        return F.coalesce(F.datediff(a, b).cast("double"), F.lit(-1.0))

    return j.select(
        "enrolment_id", "user_id", "degree", "status",
        log1p("rows").alias("log_rows"),
        log1p("video_rows").alias("log_video_rows"),
        log1p("review_rows").alias("log_review_rows"),
        log1p("mentor_rows").alias("log_mentor_rows"),
        log1p("views").alias("log_views"),
        F.coalesce(F.col("months"), z).cast("double").alias("months"),
        F.log1p((F.coalesce(F.col("all_rows"), z) - F.coalesce(F.col("rows"), z)).cast("double")).alias("log_other_rows"),
        days(F.col("last_ts"), F.col("enrolled_at")).alias("days_to_last"),
        days(F.col("first_ts"), F.col("enrolled_at")).alias("days_to_first"),
        days(F.col("last_ts"), F.col("first_ts")).alias("active_span_days"),
        (F.year("enrolled_at") * 12 + F.month("enrolled_at")).cast("double").alias("enrol_month_index"),
    )


def churn_label(status: F.Column) -> F.Column:
    """1 for withdrawn, 0 for graduated or active, NULL when unknown."""
    st = normalized_status(status)
    return F.when(st == "withdrawn", 1.0).when(st.isin("graduated", "active"), 0.0)


def churn_model(
    enrolments: DataFrame, video_views: DataFrame, section_reviews: DataFrame,
    project_reviews: DataFrame, mentor_threads: DataFrame, holdout_mod: int = 5,
) -> DataFrame:
    """Score every enrolment with a churn probability from a logistic regression.

    Trained on labelled enrolments with ``enrolment_id % holdout_mod != 0``;
    the others are held out for evaluation.  MLlib fits the model with
    distributed tree aggregation, so training data never gathers in one task.
    """
    feats = churn_features(enrolments, video_views, section_reviews, project_reviews, mentor_threads)
    feats = feats.withColumn("label", churn_label(F.col("status"))).withColumns({
        flag: (F.col("degree") == degree).cast("double") for flag, degree in zip(DEGREE_FLAGS, DEGREES)
    })
    train = feats.where(F.col("label").isNotNull() & (F.col("enrolment_id") % holdout_mod != 0))
    assembler = VectorAssembler(inputCols=[*CHURN_FEATURES, *DEGREE_FLAGS], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=15, regParam=0.01).fit(
        assembler.transform(train)
    )
    scored = model.transform(assembler.transform(feats))
    return scored.select(
        "enrolment_id", "user_id", "degree",
        vector_to_array(F.col("probability"))[1].alias("churn_probability"),
    )


def learner_segments(
    learners: DataFrame, video_views: DataFrame, section_reviews: DataFrame,
    project_reviews: DataFrame, mentor_threads: DataFrame,
) -> DataFrame:
    """Behavioural segment per learner for campaigns: recency and frequency rules.

    Segments: ``inactive`` (no activity), ``dormant`` (last activity among the
    oldest quarter), ``power`` (top tenth by activity, not dormant),
    ``engaged`` (above the median), ``casual`` (the rest).  Thresholds come
    from approximate quantiles, computed in one distributed aggregate.
    """
    events = _activity_events(video_views, section_reviews, project_reviews, mentor_threads)
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("activity_rows"),
        F.count_if(F.col("kind") == "video").alias("video_rows"),
        F.count_if(F.col("kind") == "review").alias("review_rows"),
        F.count_if(F.col("kind") == "mentor").alias("mentor_posts"),
        F.max("ts").alias("last_activity"),
    )
    # Two single-row aggregates: the newest activity and the quantile cuts.
    as_of = per_user.agg(F.max("last_activity")).first()[0]
    with_recency = per_user.withColumn(
        "recency_days", F.datediff(F.lit(as_of).cast("timestamp_ntz"), F.col("last_activity"))
    )
    cuts = with_recency.agg(
        F.percentile_approx("recency_days", 0.75, 10_000).alias("dormant_after"),
        F.percentile_approx("activity_rows", 0.5, 10_000).alias("median_rows"),
        F.percentile_approx("activity_rows", 0.9, 10_000).alias("power_rows"),
    ).first()
    profiled = learners.select("user_id").join(with_recency, "user_id", "left").withColumns({
        "dormant_after": F.lit(cuts["dormant_after"]),
        "median_rows": F.lit(cuts["median_rows"]),
        "power_rows": F.lit(cuts["power_rows"]),
    })
    segment = (
        F.when(F.col("activity_rows").isNull(), F.lit("inactive"))
        .when(F.col("recency_days") > F.col("dormant_after"), F.lit("dormant"))
        .when(F.col("activity_rows") >= F.col("power_rows"), F.lit("power"))
        .when(F.col("activity_rows") > F.col("median_rows"), F.lit("engaged"))
        .otherwise(F.lit("casual"))
    )
    zero = F.lit(0).cast("long")
    return profiled.select(
        "user_id",
        segment.alias("segment"),
        F.coalesce("activity_rows", zero).alias("activity_rows"),
        F.coalesce("video_rows", zero).alias("video_rows"),
        F.coalesce("review_rows", zero).alias("review_rows"),
        F.coalesce("mentor_posts", zero).alias("mentor_posts"),
        "last_activity",
        "recency_days",
    )


# Hash buckets per stratum used to number learners without a whole-stratum window.
AB_BUCKET_BITS = 12


def ab_test_groups(enrolments: DataFrame, seed: int = 42) -> DataFrame:
    """Balanced, reproducible A/B split of learners within each degree stratum.

    The stratum is the degree of a learner's earliest enrolment.  Learners
    are ordered within their stratum by a seeded hash of their id and
    alternately assigned A and B, so group sizes differ by at most one and
    the split depends only on the learners, their strata and the seed.  The
    order is numbered per hash bucket plus the sizes of earlier buckets, so
    no stratum is ever sorted in a single task.
    """
    first = enrolments.groupBy("user_id").agg(
        F.min(F.struct("enrolled_at", "enrolment_id", "degree")).alias("_first")
    ).select("user_id", F.col("_first.degree").alias("stratum"))
    return _balanced_groups(first, "stratum", seed)


def _balanced_groups(learners: DataFrame, stratum: str, seed: int) -> DataFrame:
    """``learners`` with ``test_group``: A and B by turns in the order of a seeded hash of user_id, per stratum."""
    h = F.xxhash64(F.col("user_id"), F.lit(seed))
    keyed = learners.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), 64 - AB_BUCKET_BITS))
    sizes = keyed.groupBy(stratum, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.partitionBy(stratum).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_size")
    local = F.row_number().over(Window.partitionBy(stratum, "_bucket").orderBy("_h", "user_id"))
    numbered = keyed.withColumn("_local", local).join(offsets, [stratum, "_bucket"])
    pos = F.col("_offset") + F.col("_local")
    return numbered.select(
        *learners.columns, F.when(pos % 2 == 1, F.lit("A")).otherwise(F.lit("B")).alias("test_group")
    )


# Steps of ln(1 + activity rows) in the histogram that segment limits are chosen from; some 200 hold any activity.
LEVELS_PER_UNIT = 10


def segment_limits(histogram: list[tuple[float, int]], segments: int) -> list[float]:
    """Lower limits of the segments that leave the least variance within them.

    ``histogram`` lists values in ascending order with their counts.  All cuts between them
    are considered, segment by segment.
    """
    values, counts = (np.array(c, float) for c in zip(*histogram))
    total = lambda x: np.concatenate([[0.0], np.cumsum(x)])
    n, s, q = total(counts), total(counts * values), total(counts * values**2)
    start, end = np.triu_indices(len(values) + 1, 1)
    within = np.full((len(values) + 1,) * 2, np.inf)
    within[start, end] = q[end] - q[start] - (s[end] - s[start]) ** 2 / (n[end] - n[start])
    least, cuts = within[0], []
    for _ in range(min(segments, len(values)) - 1):
        spread = least[:, None] + within
        cuts.append(spread.argmin(axis=0))
        least = spread.min(axis=0)
    limits, end = [], len(values)
    for cut in reversed(cuts):
        end = cut[end]
        limits.append(float(values[end]))
    return sorted(limits)


def email_campaign_groups(
    learners: DataFrame, video_views: DataFrame, section_reviews: DataFrame, project_reviews: DataFrame,
    mentor_threads: DataFrame, segments: int = 5, seed: int = 42,
) -> DataFrame:
    """Learners who can be mailed, each with a segment by activity and a test group: user_id, email, segment, test_group.

    An address is valid with one ``@``, text on both sides of it and no white space inside; of
    learners who share one, the smallest user_id is mailed.  Segment limits are chosen from a
    histogram of the learners' activity, so that learners of a segment are alike.
    """
    email = F.lower(strip_white_space(F.col("email")))
    mailed = learners.select("user_id", email.alias("email")).where(
        F.col("email").rlike(r"\A[^@]+@[^@]+\z") & ~F.col("email").rlike(WHITE_SPACE_CLASS)
    ).groupBy("email").agg(F.min("user_id").alias("user_id"))
    tables = (video_views, section_reviews, project_reviews, mentor_threads)
    counts = [t.groupBy("user_id").agg(F.count("*").alias("rows")) for t in tables]
    rows = reduce(DataFrame.union, counts).groupBy("user_id").agg(F.sum("rows").alias("rows"))
    level = F.log1p(F.coalesce("rows", F.lit(0)))
    active = mailed.join(rows, "user_id", "left").select("user_id", "email", level.alias("level"))
    step = F.round(F.col("level") * LEVELS_PER_UNIT) / LEVELS_PER_UNIT
    histogram = sorted(tuple(r) for r in active.groupBy(step).agg(F.count("*")).collect())
    limits = segment_limits(histogram, segments) if histogram else []
    above = sum((step >= limit).cast("int") for limit in limits) if limits else F.lit(0)
    placed = active.select("user_id", "email", F.format_string("activity %d", above + 1).alias("segment"))
    return _balanced_groups(placed, "segment", seed).select("user_id", "email", "segment", "test_group")
