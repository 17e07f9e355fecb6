"""The landing loader: a hand-made dirty file, the reject budget, repair and replay,
and agreement with a plain-Python reading of the real landing records."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re

import pytest
from pyspark.sql import functions as F

from coursetrack.operators import quarantine
from coursetrack.plans import pipeline
from coursetrack.plans.warehouse import Warehouse
from coursetrack.schemas import DATASETS
from coursetrack.config import run_dir

# Made-up upload with deliberately broken records, for the test only.
DIRTY_FILE = [
    "user_id,project_id,submit_date,text,rating",
    "1,1,1546300800000,plain,3",
    '2,1,1546300800123,"comma, and ""quote""",2',
    '3,1,1546300800000,"two\nlines",1',
    '4,1,1546300800000,"   ",2',
    "5,1,1546300800000,,",
    "1,1,1546300800000,duplicate key,1",
    '6,1,1546300800000,"a, b",2.0',
    "7,1,2019-01-01,iso time,2",
    ",1,1546300800000,no key,2",
    "8,1,1546300800000",
    "9,1,1546300800000,extra,2,surplus",
    "2147483648,1,1546300800000,overflow,2",
    "10,1,9223372036854775807,huge time,2",
]
PATH = "data_science/2019/1/project_feedback-000-000.csv"


@pytest.fixture()
def dirty_landing(spark):
    rows = [(PATH, i, r, dt.datetime(2019, 2, 1)) for i, r in enumerate(DIRTY_FILE)]
    # A replaced earlier upload of the same path must be ignored.
    rows.append((PATH, 1, "999,1,1546300800000,old upload,1", dt.datetime(2019, 1, 20)))
    return spark.createDataFrame(rows, "file_path string, record_no bigint, record string, arrived_at timestamp_ntz")


def test_dirty_file_loads_and_rejects(dirty_landing):
    tagged = quarantine.tag_csv_load(dirty_landing, "project_feedback")
    got = {r["record_no"]: r["err_reason"] for r in tagged.collect()}
    # Ids are 64-bit, so 2147483648 is a valid learner id.
    assert {k for k, v in got.items() if v is None} == {1, 2, 3, 4, 5, 6, 12}
    assert got[7] == "BAD_INTEGER"
    assert got[8] == "BAD_TIMESTAMP" and got[13] == "BAD_TIMESTAMP"
    assert got[9] == "NULL_KEY"
    assert got[10] == "COLUMN_COUNT" and got[11] == "COLUMN_COUNT"
    rows = {r["record_no"]: r for r in quarantine.accepted_rows(tagged, DATASETS["project_feedback"]).collect()}
    assert rows[2]["text"] == 'comma, and "quote"'
    assert rows[3]["text"] == "two\nlines"
    assert rows[4]["text"] is None and rows[5]["text"] is None and rows[5]["rating"] is None
    assert rows[2]["submit_date"] == dt.datetime(2019, 1, 1, 0, 0, 0, 123000)
    assert 999 not in {r["user_id"] for r in rows.values()}


def test_reject_budget(dirty_landing):
    tagged = quarantine.tag_csv_load(dirty_landing, "project_feedback")
    assert quarantine.check_reject_budget(tagged, 7) == 6
    with pytest.raises(quarantine.RejectBudgetExceeded):
        quarantine.check_reject_budget(tagged, 6)


def test_budget_failure_writes_nothing(spark, dirty_landing):
    wh = Warehouse(spark, run_dir(spark, "budget-test"))
    with pytest.raises(quarantine.RejectBudgetExceeded):
        pipeline.load_months(wh, dirty_landing, ["project_feedback"], budget=6)
    assert not wh.exists(wh.table_path("project_reviews"))
    assert not wh.exists(wh.errors_path("project_feedback"))


def test_repair_and_replay(spark, dirty_landing):
    wh = Warehouse(spark, run_dir(spark, "replay-test"))
    pipeline.load_months(wh, dirty_landing, ["project_feedback"])
    errors = pipeline.open_errors(wh, "project_feedback")
    assert errors.where(F.col("user_id") == "6").first()["text"] == "a, b"
    fixes = quarantine.corrections_frame(spark, [(PATH, 7, "rating", "3"), (PATH, 7, "rating", "2")])
    repaired = pipeline.repair(wh, "project_feedback", fixes)
    assert repaired.where(F.col("record_no") == 7).first()["rating"] == "2"
    replayed = pipeline.replay(wh, "project_feedback").collect()
    assert [(r["user_id"], r["rating"], r["text"]) for r in replayed] == [(6, 2, "a, b")]
    assert pipeline.open_errors(wh, "project_feedback").count() == 5
    assert pipeline.loaded_table(wh, "project_feedback").count() == 8
    assert pipeline.replay(wh, "project_feedback").count() == 0
    assert pipeline.loaded_table(wh, "project_feedback").count() == 8
    status = pipeline.staging_status(wh, ["project_feedback"]).collect()
    assert [(r["open_rejects"], r["clean"]) for r in status] == [(5, False)]


def test_header_only_file_loads_nothing(spark):
    landing = spark.createDataFrame(
        [("data_science/2019/1/video_log-000-000.csv", 0, DATASETS["video_log"].header, dt.datetime(2019, 2, 1))],
        "file_path string, record_no bigint, record string, arrived_at timestamp_ntz",
    )
    wh = Warehouse(spark, run_dir(spark, "header-only"))
    counts = pipeline.load_months(wh, landing, ["video_log"]).collect()
    assert [(r["loaded"], r["rejected"]) for r in counts] == [(0, 0)]
    assert pipeline.loaded_table(wh, "video_log").count() == 0


# -- plain-Python reading of the landing records ---------------------------

INT = re.compile(r"-?[0-9]+")
BLANK = re.compile(r"[\t\n\x0b\x0c\r\s]*")
MIN_MS, MAX_MS = -62135596800000, 253402300799999


def _latest(landing_rows):
    latest = {}
    for r in landing_rows:
        latest[r["file_path"]] = max(latest.get(r["file_path"], r["arrived_at"]), r["arrived_at"])
    return [r for r in landing_rows if r["arrived_at"] == latest[r["file_path"]]]


def _blank(v):
    return v is None or (BLANK.fullmatch(v) is not None and all(c.isspace() or c == "" for c in v))


def _cut(text):
    if text is None or _blank(text):
        return None
    raw = text.encode()
    if len(raw) <= 256:
        return text
    return raw[:256].decode("utf-8", errors="ignore")


def _int(text, bits):
    if text is None or not INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _ts(text):
    v = _int(text, 64)
    if v is None or not MIN_MS <= v <= MAX_MS:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)


def python_csv(records, spec):
    out = {}
    for r in records:
        if r["record_no"] == 0:
            continue
        fields = next(csv.reader(io.StringIO(r["record"]), strict=True), [])
        if not fields:
            fields = [""]
        if len(fields) != len(spec.columns):
            out[(r["file_path"], r["record_no"])] = 1
            continue
        code, values = None, []
        for (name, kind), text in zip(spec.columns, fields):
            text = None if _blank(text) else text
            value = {"long": lambda t: _int(t, 64), "int": lambda t: _int(t, 32), "timestamp": _ts,
                     "text": _cut}[kind](text) if text is not None else None
            if code is None and text is not None and value is None and kind != "text":
                code = 4 if kind == "timestamp" else 2
            if code is None and text is None and name in spec.keys:
                code = 5
            values.append(value)
        out[(r["file_path"], r["record_no"])] = code if code else tuple(values)
    return out


@pytest.mark.parametrize("which", ["tiny", "odd", "small"])
@pytest.mark.parametrize("dataset", ["video_log", "section_feedback"])
def test_csv_loader_agrees_with_python(spark, request, which, dataset):
    data_dir = request.getfixturevalue(which)
    spec = DATASETS[dataset]
    landing = spark.read.parquet(f"{data_dir}/landing_records.parquet")
    rows = [r for r in landing.collect() if r["file_path"].endswith(".csv")
            and r["file_path"].split("/")[-1].startswith(dataset + "-")
            and not r["file_path"].startswith("dimension_tables/")]
    expected = python_csv(_latest(rows), spec)
    tagged = quarantine.tag_csv_load(landing, dataset).collect()
    got = {(r["file_path"], r["record_no"]): r["err_code"] if r["err_code"] else tuple(r[c] for c in spec.names)
           for r in tagged}
    assert got == expected


def python_json_lines(records, spec):
    out = {}
    for r in records:
        try:
            obj = json.loads(r["record"])
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            out[(r["file_path"], r["record_no"])] = 6
            continue
        code, values = None, []
        for name, kind in spec.columns:
            v = obj.get(name)
            bad = False
            if v is None:
                value = None
            elif kind in ("long", "int"):
                ok = isinstance(v, int) and not isinstance(v, bool)
                value = _int(str(v), 64 if kind == "long" else 32) if ok else None
                bad = value is None
            elif kind == "date":
                value = None
                if isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
                    try:
                        value = dt.date.fromisoformat(v)
                    except ValueError:
                        value = None
                bad = value is None
            else:
                bad = not isinstance(v, str)
                value = None if bad else _cut(v)
            if code is None and bad:
                code = {"long": 2, "int": 2, "date": 3, "text": 7}[kind]
            if code is None and value is None and name in spec.keys:
                code = 5
            values.append(value)
        out[(r["file_path"], r["record_no"])] = code if code else tuple(values)
    return out


@pytest.mark.parametrize("which", ["tiny", "odd", "small"])
def test_json_lines_loader_agrees_with_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    spec = DATASETS["mentor_activity"]
    landing = spark.read.parquet(f"{data_dir}/landing_records.parquet")
    rows = [r for r in landing.collect() if r["file_path"].endswith(".json")
            and r["file_path"].split("/")[-1].startswith("mentor_activity-")]
    expected = python_json_lines(_latest(rows), spec)
    tagged = quarantine.tag_json_lines_load(landing, "mentor_activity").collect()
    got = {(r["file_path"], r["record_no"]): r["err_code"] if r["err_code"] else tuple(r[c] for c in spec.names)
           for r in tagged}
    assert got == expected
