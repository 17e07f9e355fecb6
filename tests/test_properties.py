"""Queries without a fixed answer, checked by their stated laws and bounds."""

from __future__ import annotations

import collections
import json

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import rows_bag
from coursetrack import jobs
from coursetrack.functions.text import clean_text
from coursetrack.operators.learning import churn_label


def _views(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/video_views.parquet")


@pytest.mark.parametrize("which", ["odd", "small", "medium"])
def test_approx_distinct_learners_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {(r["degree"], r["video_id"]): r["n"] for r in _views(spark, data_dir).groupBy("degree", "video_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {(r["degree"], r["video_id"]): r["learners_est"] for r in jobs.approx_distinct_learners(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["odd", "small"])
def test_approx_view_quantiles_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    values = collections.defaultdict(list)
    for r in _views(spark, data_dir).where(F.col("views_per_user").isNotNull()).select("video_id", "views_per_user").collect():
        values[r[0]].append(r[1])
    got = jobs.approx_view_quantiles(spark, data_dir).collect()
    assert {r["video_id"] for r in got} == set(values)
    for r in got:
        vals = values[r["video_id"]]
        assert r["n"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vals
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= (q + 0.01) * len(vals) and at_or_below >= (q - 0.01) * len(vals)


@pytest.mark.parametrize("which", ["odd", "small"])
def test_approx_top_videos_heavy_hitters(spark, request, which):
    data_dir = request.getfixturevalue(which)
    counts = collections.Counter((r[0], r[1]) for r in _views(spark, data_dir).select("degree", "video_id").collect())
    totals = collections.Counter()
    for (d, _), c in counts.items():
        totals[d] += c
    got = {(r["degree"], r["video_id"]): r["est_rows"] for r in jobs.approx_top_videos(spark, data_dir).collect()}
    for (d, v), c in counts.items():
        if c >= 0.05 * totals[d]:
            assert (d, v) in got
        if c < 0.04 * totals[d]:
            assert (d, v) not in got
    for (d, v), est in got.items():
        assert abs(est - counts[(d, v)]) <= 0.005 * totals[d]


@pytest.mark.parametrize("which", ["odd", "small", "medium"])
def test_approx_monthly_active_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {(r["degree"], r["month"]): r["active_learners"] for r in jobs.monthly_active_learners(spark, data_dir).collect()}
    got = {(r["degree"], r["month"]): r["active_est"] for r in jobs.approx_monthly_active_learners(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_ab_groups_balanced_and_reproducible(spark, small):
    enrol = spark.read.parquet(f"{small}/enrolments.parquet")
    got = jobs.ab_test_groups(spark, small).collect()
    assert len(got) == len({r["user_id"] for r in got}) == enrol.select("user_id").distinct().count()
    sizes = collections.Counter((r["stratum"], r["test_group"]) for r in got)
    for stratum in {r["stratum"] for r in got}:
        assert abs(sizes[(stratum, "A")] - sizes[(stratum, "B")]) <= 1
    # Same learners in another order give the same split.
    from coursetrack.operators.learning import ab_test_groups

    shuffled = ab_test_groups(enrol.orderBy(F.rand(7)).repartition(5), seed=42).collect()
    assert rows_bag(shuffled) == rows_bag(got)
    other_seed = ab_test_groups(enrol, seed=43).collect()
    assert rows_bag(other_seed) != rows_bag(got)
    by_stratum = collections.defaultdict(list)
    for r in got:
        by_stratum[r["stratum"]].append((r["user_id"], r["test_group"]))
    for members in by_stratum.values():
        if len(members) > 10:
            smallest = sorted(members)[: len(members) // 2]
            assert len({g for _, g in smallest}) == 2


def test_churn_model_auc_on_held_out(spark, medium):
    scores = jobs.churn_model(spark, medium)
    enrol = spark.read.parquet(f"{medium}/enrolments.parquet")
    assert scores.count() == enrol.count()
    held = scores.join(enrol.select("enrolment_id", churn_label(F.col("status")).alias("label")), "enrolment_id") \
        .where(F.col("label").isNotNull() & (F.col("enrolment_id") % 5 == 0))
    assert held.count() >= 500
    assert held.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(held)
    assert auc >= 0.60


def test_learner_segments_cover_every_learner(spark, small):
    got = jobs.learner_segments(spark, small).collect()
    learners = spark.read.parquet(f"{small}/learners.parquet").count()
    assert len(got) == learners == len({r["user_id"] for r in got})
    assert {r["segment"] for r in got} <= {"inactive", "dormant", "power", "engaged", "casual"}


def test_snapshot_diff_matches_python(spark, small):
    from coursetrack.operators import dimensions

    landing = spark.read.parquet(f"{small}/landing_records.parquet")
    snapshot = dimensions.snapshot_rows(dimensions.tag_snapshot(landing)).collect()
    cols = ["name", "github_handle", "location", "email", "company"]
    learners = spark.read.parquet(f"{small}/learners.parquet")
    old = {r["user_id"]: tuple(r[c] for c in cols) for r in learners.select(
        "user_id", *[clean_text(F.col(c)).alias(c) for c in cols]).collect()}
    snap = collections.defaultdict(set)
    for r in snapshot:
        snap[r["user_id"]].add(tuple(r[c] for c in cols))
    got = {r["user_id"]: (r["change"], list(r["changed_columns"])) for r in jobs.learner_snapshot_diff(spark, small).collect()}
    assert got.keys() == set(old) | set(snap)
    for uid, (change, changed) in got.items():
        if uid not in old:
            assert change == "new"
        elif uid not in snap:
            assert change == "removed"
        elif len(snap[uid]) > 1:
            assert change == "conflict"
        else:
            (s,) = snap[uid]
            diff = [c for c, a, b in zip(cols, s, old[uid]) if a != b]
            assert (change, changed) == (("changed", diff) if diff else ("same", []))


@pytest.mark.parametrize("which", ["odd", "small"])
def test_columnar_loader_matches_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    landing = spark.read.parquet(f"{data_dir}/landing_records.parquet")
    latest = {}
    rows = [r for r in landing.collect() if r["file_path"].endswith(".json")
            and r["file_path"].split("/")[-1].startswith("project_feedback-")]
    for r in rows:
        latest[r["file_path"]] = max(latest.get(r["file_path"], r["arrived_at"]), r["arrived_at"])
    expected = set()
    for r in rows:
        if r["arrived_at"] != latest[r["file_path"]]:
            continue
        try:
            doc = json.loads(r["record"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not all(isinstance(v, dict) for v in doc.values()):
            continue
        for idx in {i for col in doc.values() for i in col}:
            uid = doc.get("user_id", {}).get(idx)
            pid = doc.get("project_id", {}).get(idx)
            rating = doc.get("rating", {}).get(idx)
            ints = [v for v in (uid, pid, rating, doc.get("submit_date", {}).get(idx)) if v is not None]
            text = doc.get("text", {}).get(idx)
            if any(not isinstance(v, int) or isinstance(v, bool) for v in ints) or uid is None or pid is None:
                continue
            if text is not None and not isinstance(text, str):
                continue
            if rating is not None and not -(2 ** 31) <= rating < 2 ** 31:
                continue
            expected.add((r["file_path"], int(idx), uid, pid, rating))
    got = {(r["file_path"], r["row_index"], r["user_id"], r["project_id"], r["rating"])
           for r in jobs.load_json_columnar(spark, data_dir).collect()}
    assert got == expected


def test_export_round_trip(spark, odd):
    got = jobs.export_partitioned(spark, odd).collect()
    sr = spark.read.parquet(f"{odd}/section_reviews.parquet")
    expected = sr.where(F.year("submit_date") == 2020).select(
        "user_id", "section_id", "submit_date", "text", "rating", "degree", F.month("submit_date").alias("month")
    ).collect()
    assert rows_bag(got) == rows_bag(expected)


def test_upload_files_round_trip(spark, odd):
    got = jobs.prepare_upload_files(spark, odd).collect()
    pr = spark.read.parquet(f"{odd}/project_reviews.parquet")
    expected = pr.where(F.year("submit_date") == 2020).select(
        "user_id", "project_id", "submit_date", clean_text(F.col("text")).alias("text"), "rating", "degree",
        F.month("submit_date").alias("month"),
    ).collect()
    assert rows_bag(got) == rows_bag(expected)


def test_json_to_csv_round_trip(spark, small):
    got = jobs.convert_json_to_csv(spark, small).collect()
    landing = spark.read.parquet(f"{small}/landing_records.parquet")
    latest = {}
    rows = [r for r in landing.collect() if r["file_path"].endswith(".json")
            and r["file_path"].split("/")[-1].startswith("mentor_activity-")]
    for r in rows:
        latest[r["file_path"]] = max(latest.get(r["file_path"], r["arrived_at"]), r["arrived_at"])
    files = collections.defaultdict(list)
    for r in rows:
        if r["arrived_at"] == latest[r["file_path"]]:
            files[r["file_path"]].append(r)
    cols = ["user_id", "section_id", "project_id", "post_date", "prompt", "post_text", "post_score",
            "answer_date", "answer_text", "answer_score"]
    expected = set()
    for path, recs in files.items():
        try:
            objs = [(r["record_no"], json.loads(r["record"], parse_int=str, parse_float=str)) for r in recs]
        except ValueError:
            continue
        if not all(isinstance(o, dict) for _, o in objs):
            continue
        for no, o in objs:
            values = tuple(None if o.get(c) is None else (o[c] if isinstance(o[c], str) else json.dumps(o[c]))
                           for c in cols)
            expected.add((path[: -len(".json")] + ".csv", no + 1) + values)
    assert {tuple(r) for r in got} == expected
