"""CSV files on storage, read in many splits, and chains of report tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from coursetrack import jobs
from coursetrack.config import run_dir
from coursetrack.operators.quarantine import RejectBudgetExceeded
from coursetrack.plans import chain, pipeline
from coursetrack.plans.warehouse import Warehouse

HEADER = ["user_id", "project_id", "submit_date", "text", "rating"]


def upload(rows, separator=","):
    text = io.StringIO()
    csv.writer(text, delimiter=separator, lineterminator="\n").writerows([HEADER, *rows])
    return text.getvalue()


@pytest.fixture()
def small_splits(spark):
    """Files are cut every 150 bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "150", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def made_up_feedback(count, seed=1):
    draw = random.Random(seed)
    parts = ["fine", "so;so", "a, b", '"well"', "line\nbreak", "\n\n", "é", "1\n2\n3,4;5\n"]
    return [[i, draw.randint(1, 9), 1546300800000 + i, "x" + "".join(draw.choices(parts, k=draw.randint(0, 30))) + "x", draw.randint(1, 3)] for i in range(count)]


@pytest.mark.parametrize("separator", [",", ";", "\t", "|"])
def test_stored_files_load_alike_with_any_separator(spark, tmp_path, small_splits, separator):
    rows = made_up_feedback(40)
    folder = tmp_path / "up/data_science/2021/2"
    folder.mkdir(parents=True)
    # Made-up broken records: a word for a number, and a missing field.
    (folder / "project_feedback-000-000.csv").write_text(upload([*rows, ["x", 1, 1, "", 1], [7, 1, 1, ""]], separator))
    (folder / "section_feedback-000-000.csv").write_text(upload(rows, separator))
    wh = Warehouse(spark, run_dir(spark, "test-stored"))
    for _ in range(2):  # a repeated load replaces its rows
        pipeline.load_stored_csv(wh, str(tmp_path / "up"), "project_feedback", separator)
        loaded = {r.user_id: r for r in pipeline.loaded_table(wh, "project_feedback").collect()}
        assert pipeline.loaded_table(wh, "project_feedback").count() == len(loaded) == 40
        assert all(loaded[r[0]].text.encode() == r[3].encode()[:256] or len(r[3].encode()) > 256 for r in rows)
        assert {(r.degree, r.period, r.file_path) for r in loaded.values()} == {
            ("data_science", dt.date(2021, 2, 1), "data_science/2021/2/project_feedback-000-000.csv")}
        assert {r.record_no: r.err_reason for r in pipeline.open_errors(wh, "project_feedback").collect()} == {41: "BAD_INTEGER", 42: "COLUMN_COUNT"}


def test_too_many_rejects_in_a_file_write_nothing(spark, tmp_path):
    folder = tmp_path / "data_science/2021/2"
    folder.mkdir(parents=True)
    (folder / "project_feedback-000-000.csv").write_text(upload([*made_up_feedback(5), ["x"], ["y"]]))
    wh = Warehouse(spark, run_dir(spark, "test-stored"))
    with pytest.raises(RejectBudgetExceeded, match="project_feedback-000-000.csv: 2 rejected"):
        pipeline.load_stored_csv(wh, str(tmp_path), "project_feedback", reject_limit=2)
    assert pipeline.loaded_table(wh, "project_feedback").isEmpty() and pipeline.open_errors(wh, "project_feedback").isEmpty()


def test_chain_statuses(spark, small):
    found = {r.step: (r.status, r.row_count) for r in jobs.run_report_chain(spark, small).collect()}
    ratings = jobs.avg_section_rating(spark, small)
    weak = ratings.where("avg < 2")
    reviews = spark.read.parquet(f"{small}/section_reviews.parquet").join(weak, ["degree", "section_id"], "left_semi")
    assert found == {
        "section_ratings": ("built", ratings.count()), "weak_sections": ("built", weak.count()), "weak_reviews": ("built", reviews.count()),
        "negative_sections": ("empty", 0), "negative_names": ("skipped", None),
    }


def test_skipped_tables_keep_their_rows(spark):
    wh = Warehouse(spark, run_dir(spark, "test-chain"))
    steps = [chain.Step("big", "SELECT * FROM {numbers} WHERE n > 5 ORDER BY n DESC", ("numbers",)), chain.Step("total", "SELECT sum(n) AS n FROM {big}", ("big",))]
    chain.run_chain(wh, steps, {"numbers": spark.range(2000).toDF("n")})
    assert [r.n for r in wh.report("big", spark.range(1).toDF("n").schema).collect()] == list(range(1999, 5, -1))
    again = chain.run_chain(wh, steps, {"numbers": spark.range(3).toDF("n")})
    assert [tuple(r) for r in again.collect()] == [("big", "empty", 0), ("total", "skipped", None)]
    schema = spark.range(1).toDF("n").schema
    assert wh.report("big", schema).isEmpty() and wh.report("total", schema).first().n == sum(range(6, 2000))
    with pytest.raises(ValueError, match="reads later"):
        chain.run_chain(wh, [chain.Step("a", "SELECT * FROM {later}", ("later",))], {})


def test_materialised_report_keeps_its_order(spark, small, monkeypatch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files
    try:
        averages = [r.avg for r in jobs.materialize_mart(spark, small).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert averages == sorted(averages) and len(averages) == jobs.avg_section_rating(spark, small).count()
