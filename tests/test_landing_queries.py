"""Landing-area queries checked against plain Python and against each other."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from conftest import rows_bag
from coursetrack import jobs
from coursetrack.schemas import DATASETS

VIDEO_COLUMNS = DATASETS["video_log"].names


def _latest_video_log(spark, data_dir):
    landing = spark.read.parquet(f"{data_dir}/landing_records.parquet").collect()
    rows = [r for r in landing if r["file_path"].endswith(".csv")
            and r["file_path"].split("/")[-1].startswith("video_log-")]
    latest = {}
    for r in rows:
        latest[r["file_path"]] = max(latest.get(r["file_path"], r["arrived_at"]), r["arrived_at"])
    return [r for r in rows if r["arrived_at"] == latest[r["file_path"]] and r["record_no"] > 0]


@pytest.mark.parametrize("which", ["odd", "small"])
def test_error_table_fields_as_written(spark, request, which):
    data_dir = request.getfixturevalue(which)
    records = {(r["file_path"], r["record_no"]): r["record"] for r in _latest_video_log(spark, data_dir)}
    errors = jobs.error_table(spark, data_dir).collect()
    assert errors
    for e in errors:
        fields = next(csv.reader(io.StringIO(records[(e["file_path"], e["record_no"])])), [""])
        fields = (fields + [None] * 6)[:6]
        assert [e[c] for c in VIDEO_COLUMNS] == [f if f != "" else None for f in fields]
        assert e["err_reason"] in {"COLUMN_COUNT", "BAD_INTEGER", "BAD_TIMESTAMP", "NULL_KEY"}


@pytest.mark.parametrize("which", ["odd", "small"])
def test_coerce_types_lists_failed_columns(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = jobs.coerce_types(spark, data_dir).collect()
    records = {(r["file_path"], r["record_no"]): r["record"] for r in _latest_video_log(spark, data_dir)}
    six = {k for k, v in records.items() if len(next(csv.reader(io.StringIO(v)), [""])) == 6}
    assert {(r["file_path"], r["record_no"]) for r in got} == six
    for r in got:
        fields = next(csv.reader(io.StringIO(records[(r["file_path"], r["record_no"])])))
        for name, text in zip(VIDEO_COLUMNS, fields):
            present = text.strip() != ""
            assert (name in r["failed"]) == (present and r[name] is None)


def test_union_logs_keeps_every_row(spark, small):
    union = jobs.union_logs(spark, small).count()
    assert union == spark.read.parquet(f"{small}/video_views.parquet").count() + jobs.load_csv(spark, small).count()


def test_load_partition_is_the_folder_slice_of_load_csv(spark, small):
    part = jobs.load_partition(spark, small).collect()
    full = jobs.load_csv(spark, small).where(F.col("file_path").startswith("data_science/2021/2/")).collect()
    assert part and rows_bag(part) == rows_bag(full)
    assert {(r["degree"], str(r["period"])) for r in part} == {("data_science", "2021-02-01")}


@pytest.mark.parametrize("which", ["odd", "small"])
def test_truncate_columns_laws(spark, request, which):
    data_dir = request.getfixturevalue(which)
    before = spark.read.parquet(f"{data_dir}/mentor_threads.parquet").collect()
    after = jobs.truncate_columns(spark, data_dir).collect()
    assert len(before) == len(after)
    for row in after:
        for c in ("prompt", "post_text", "answer_text"):
            v = row[c]
            if v is not None:
                assert len(v.encode()) <= 256
    # Map each possible cut back to a source text it could come from.
    originals = {}
    for r in before:
        for c in ("prompt", "post_text", "answer_text"):
            v = r[c]
            if v is not None:
                originals.setdefault(v.encode()[:256].decode("utf-8", errors="ignore"), v)
    for row in after:
        for c in ("prompt", "post_text", "answer_text"):
            v = row[c]
            if v is None:
                continue
            src = originals[v]
            assert src.startswith(v)
            if v != src:
                assert len((v + src[len(v)]).encode()) > 256


def test_landing_file_inventory_counts(spark, small):
    inv = {r["file_path"]: r for r in jobs.landing_file_inventory(spark, small).collect()}
    landing = spark.read.parquet(f"{small}/landing_records.parquet").collect()
    assert set(inv) == {r["file_path"] for r in landing}
    for path, r in inv.items():
        uploads = {x["arrived_at"] for x in landing if x["file_path"] == path}
        assert r["uploads"] == len(uploads) and r["arrived_at"] == max(uploads)
        if r["format"] == "csv":
            header = [x["record"] for x in landing if x["file_path"] == path
                      and x["arrived_at"] == r["arrived_at"] and x["record_no"] == 0]
            spec = DATASETS.get(r["dataset"])
            assert r["header_ok"] == bool(spec and header and header[0] == spec.header)
        else:
            assert r["header_ok"] is None
