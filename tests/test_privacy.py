"""Erasing learners, copies without identifiers, and e-mail campaign groups.  People and addresses are made up."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import hmac
import itertools
import json
import math
import time

from pyspark.sql import functions as F

from coursetrack import jobs
from coursetrack.catalog import read_table
from coursetrack.config import run_dir
from coursetrack.operators import learning
from coursetrack.plans import pipeline, privacy
from coursetrack.plans.warehouse import Warehouse
from coursetrack.schemas import ACTIVITY_DATASETS

FOLDER = "data_science/2021/1"


def test_uploads_lose_the_listed_learners(spark):
    document = '{"user_id": {"0": 7, "1": 8, "2": null}, "rating": {"0": 2.50, "1": 2.0, "2": 1e2}, "text": {"0": "a 1", "1": "b -2.50", "2": "\\"3\\""}}'
    records = [
        ("video_log-000-000.csv", ["user_id,video_id", "7,1,1,1,1,1", '"7",2', "8,7,7,7,7,7", " ,1", "77,7"]),
        ("mentor_activity-000-000.json", ['{"user_id": 7, "prompt": "p"}', '{"user_id": "7"}', '{"user_id": 8}', "{broken 7"]),
        ("project_feedback-000-000.json", [document]),
    ]
    rows = [(f"{FOLDER}/{name}", i, r, dt.datetime(2021, 2, day)) for day in (1, 2) for name, held in records for i, r in enumerate(held)]
    rows += [("dimension_tables/users_dim-0-0.csv", i, r, dt.datetime(2021, 2, 1)) for i, r in enumerate(["user_id,name", "7,Ann", "8,Bo"])]
    rows += [("dimension_tables/videos_dim-0-0.csv", i, r, dt.datetime(2021, 2, 1)) for i, r in enumerate(["video_id", "7,Intro"])]
    landing = spark.createDataFrame(rows, "file_path string, record_no bigint, record string, arrived_at timestamp_ntz")
    left = privacy.erase_uploads(landing, spark.createDataFrame([(7,)], "user_id bigint"))
    found = collections.defaultdict(list)
    for r in left.where("arrived_at <> '2021-02-01' OR file_path LIKE 'dim%'").orderBy("record_no").collect():
        found[r.file_path.rpartition("/")[2]].append(r.record)
    assert found["video_log-000-000.csv"] == ["user_id,video_id", "8,7,7,7,7,7", " ,1", "77,7"]
    assert found["mentor_activity-000-000.json"] == ['{"user_id": "7"}', '{"user_id": 8}', "{broken 7"]
    assert found["users_dim-0-0.csv"] == ["user_id,name", "8,Bo"] and found["videos_dim-0-0.csv"] == ["video_id", "7,Intro"]
    (kept,) = found["project_feedback-000-000.json"]
    assert json.loads(kept, parse_float=str) == {"user_id": {"1": 8, "2": None}, "rating": {"1": "2.0", "2": "1e2"}, "text": {"1": "b -2.50", "2": '"3"'}}


def test_long_documents_lose_their_rows_quickly(spark):
    n = 20_000
    document = json.dumps({"user_id": {str(i): i for i in range(n)}, "rating": {str(i): i % 5 for i in range(n)}})
    rows = [(f"{FOLDER}/project_feedback-000-000.json", 0, document, dt.datetime(2021, 2, 1))]
    landing = spark.createDataFrame(rows, "file_path string, record_no bigint, record string, arrived_at timestamp_ntz")
    started = time.monotonic()
    left = json.loads(privacy.erase_uploads(landing, spark.range(0, n, 2).withColumnRenamed("id", "user_id")).first().record)
    assert time.monotonic() - started < 60
    assert left == {"user_id": {str(i): i for i in range(1, n, 2)}, "rating": {str(i): i % 5 for i in range(1, n, 2)}}


def test_erased_learners_stay_away(spark, tiny):
    wh = Warehouse(spark, run_dir(spark, "test-erasure"))
    tables = {name: read_table(spark, tiny, name) for name in (*privacy.LEARNER_TABLES, "landing_records")}
    short = [(f"{FOLDER}/video_log-900-000.csv", i, r, dt.datetime(2021, 2, 1)) for i, r in enumerate(["user_id", "3,1", "-4,1"])]  # too few fields
    tables["landing_records"] = tables["landing_records"].union(spark.createDataFrame(short, tables["landing_records"].schema))
    for name, table in tables.items():
        if name in privacy.ACTIVITY_TABLES:
            wh.append(table, wh.table_path(name))
        else:
            wh.publish(name, table)
    pipeline.quarantine_rejects(wh, tables["landing_records"])
    schemas = {name: table.schema for name, table in tables.items()}
    listed = tables["learners"].where("user_id % 3 = 0").select("user_id").union(spark.range(3, 4)).distinct()
    erased = {r.table_name: r for r in privacy.erase_learners(wh, listed.union(listed).union(spark.createDataFrame([(-5,)], "user_id bigint")), schemas).collect()}
    for name in privacy.LEARNER_TABLES:
        gone = tables[name].join(listed, "user_id", "left_semi").count()
        assert (erased[name].rows_erased, erased[name].rows_left) == (gone, tables[name].count() - gone)
    left = wh.read(wh.table_path("video_views"), schemas["video_views"])
    assert left.exceptAll(tables["video_views"].join(listed, "user_id", "left_anti").select(left.columns)).isEmpty()
    assert all(r.rows_erased == 0 for r in privacy.erase_learners(wh, listed, schemas).collect())

    gone = {str(r.user_id) for r in listed.collect()}
    quarantined = [r.user_id for ds in ACTIVITY_DATASETS for r in pipeline.open_errors(wh, ds).select("user_id").collect()]
    assert "-4" in quarantined and not gone & set(quarantined)
    again = Warehouse(spark, run_dir(spark, "test-erasure"))
    pipeline.load_months(again, wh.current("landing_records", schemas["landing_records"]))
    for dataset in ("video_log", "project_feedback", "mentor_activity"):
        loaded = pipeline.loaded_table(again, dataset)
        assert loaded.count() and loaded.join(listed, "user_id", "left_semi").isEmpty()


def test_erasing_reads_each_table_twice_at_most(spark, monkeypatch):
    """Once to find the months that hold listed learners, once to write those months; also with nulls and repeats."""
    wh = Warehouse(spark, run_dir(spark, "test-erasure"))
    months = [dt.date(2021, m, 1) for m in (1, 2, 3)]
    views = [(7, 1, "a", months[0]), (7, 1, "a", months[0]), (8, 1, "a", months[0]), (None, 2, "a", months[0]), (7, 3, "a", months[1]), (8, 4, "a", months[2]), (8, 5, None, months[2])]
    table = spark.createDataFrame(views, "user_id bigint, video_id bigint, degree string, period date")
    wh.append(table, wh.table_path("video_views"))
    wh.publish("learners", spark.createDataFrame([(7,), (8,), (None,)], "user_id bigint"))
    landing = spark.createDataFrame([], "file_path string, record_no bigint, record string, arrived_at timestamp_ntz")
    schemas = {name: table.schema for name in privacy.LEARNER_TABLES} | {"learners": "user_id bigint", "landing_records": landing.schema}

    written, replace = [], Warehouse.replace_partitions

    def noted(self, df, path, scope, *rest):
        written.append((path, set(scope), {f.partition("/tables/")[2].partition("/")[0] for f in df.inputFiles() if "/erasures/" not in f}))
        replace(self, df, path, scope, *rest)

    monkeypatch.setattr(Warehouse, "replace_partitions", noted)
    listed = spark.createDataFrame([(7,), (7,), (None,), (99,)], "user_id bigint")
    erased = {r.table_name: r[1:] for r in privacy.erase_learners(wh, listed, schemas).collect()}
    assert erased == {name: (0, 0) for name in privacy.LEARNER_TABLES} | {"video_views": (3, 4), "learners": (1, 2)}
    assert written == [(wh.table_path("video_views"), {("a", months[0]), ("a", months[1])}, {"video_views"})]
    left = wh.read(wh.table_path("video_views"), table.schema).collect()
    assert collections.Counter(map(tuple, left)) == collections.Counter(v for v in views if v[0] != 7)


def test_quarantining_validates_records_once(spark, tiny, monkeypatch):
    plans, append = {}, Warehouse.append

    def noted(self, df, path, *rest):
        plans[path.rpartition("/")[2]] = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        append(self, df, path, *rest)

    monkeypatch.setattr(Warehouse, "append", noted)
    pipeline.quarantine_rejects(Warehouse(spark, run_dir(spark, "test-quarantine")), read_table(spark, tiny, "landing_records"))
    for dataset in ("video_log", "section_feedback", "mentor_activity"):
        assert not [line for line in plans[dataset] if "Filter" in line.split("(")[0] and "record#" in line]


def test_analyst_keys_are_keyed_hashes(spark, tiny):
    views = read_table(spark, tiny, "video_views")
    copy = privacy.without_identifiers(views, privacy.learner_keys(spark, "a1"))
    assert "a1" not in copy._jdf.queryExecution().toString() and "5c5c" not in copy._jdf.queryExecution().toString().lower()
    key = lambda user, secret="a1": hmac.new(secret.encode(), str(user).encode(), hashlib.sha256).hexdigest()
    wanted = collections.Counter((key(r.user_id), *r[1:]) for r in views.collect())
    assert collections.Counter(map(tuple, copy.collect())) == wanted
    assert collections.Counter(map(tuple, jobs.analyst_copy(spark, tiny).collect())) == wanted
    long = "s" * 100
    one = spark.createDataFrame([(5, "Ann", "x")], "user_id bigint, name string, company string")
    assert privacy.without_identifiers(one, privacy.learner_keys(spark, long)).first() == (key(5, long), "x")


def test_segment_limits_equal_brute_force():
    histogram = [(0.0, 50), (0.7, 20), (1.1, 9), (1.4, 30), (2.0, 4), (2.2, 12), (3.0, 3), (4.0, 1)]

    def within(limits):
        cost = 0
        for low, high in zip((-1, *limits), (*limits, 99)):
            part = [(v, n) for v, n in histogram if low <= v < high]
            mean = sum(v * n for v, n in part) / sum(n for _, n in part)
            cost += sum(n * (v - mean) ** 2 for v, n in part)
        return cost

    for segments in (2, 3, 4):
        best = min(itertools.combinations([v for v, _ in histogram[1:]], segments - 1), key=within)
        assert learning.segment_limits(histogram, segments) == list(best)
    assert learning.segment_limits(histogram[:1], 5) == []


def test_campaign_groups(spark, small):
    activity = [read_table(spark, small, t) for t in privacy.ACTIVITY_TABLES]
    learners = read_table(spark, small, "learners")
    found = {r.user_id: r for r in jobs.email_campaign_groups(spark, small).collect()}
    other = learning.email_campaign_groups(learners.orderBy(F.rand(1)), *[t.repartition(3) for t in activity]).collect()
    assert {r.user_id: r for r in other} == found
    wanted = {}
    for r in learners.orderBy("user_id").collect():
        email = (r.email or "").strip().lower()
        if email.count("@") == 1 and all(email.split("@")) and not any(c.isspace() for c in email):
            wanted.setdefault(email, r.user_id)
    assert {r.email: r.user_id for r in found.values()} == wanted
    rows = collections.Counter(r.user_id for t in activity for r in t.select("user_id").collect())
    groups, levels = collections.defaultdict(list), collections.defaultdict(list)
    for r in found.values():
        groups[r.segment].append(r.test_group)
        levels[r.segment].append(math.log(1 + rows[r.user_id]))
    assert 2 <= len(groups) <= 10 and all(abs(g.count("A") - g.count("B")) <= 1 for g in groups.values())
    mean = lambda x: sum(x) / len(x)
    every = [v for held in levels.values() for v in held]
    between = sum(len(held) * (mean(held) - mean(every)) ** 2 for held in levels.values())
    assert between > 0.8 * sum((v - mean(every)) ** 2 for v in every)
