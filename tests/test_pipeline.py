"""Pipeline laws: reruns replace, backfill equals month-by-month, gates block, versions swap."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_bag
from coursetrack import jobs
from coursetrack.config import run_dir
from coursetrack.plans import pipeline
from coursetrack.plans.warehouse import Warehouse
from coursetrack.schemas import ACTIVITY_DATASETS, DATASETS


def _landing(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/landing_records.parquet")


def _tables(wh):
    out = {}
    for ds in ACTIVITY_DATASETS:
        out[ds] = rows_bag(pipeline.loaded_table(wh, ds).collect())
        out[ds + "_errors"] = rows_bag(pipeline.open_errors(wh, ds).collect())
    return out


def test_month_reload_replaces(spark, small):
    wh = Warehouse(spark, run_dir(spark, "reload"))
    landing = _landing(spark, small)
    first = pipeline.load_months(wh, landing, ["section_feedback"], [(2021, 1)]).collect()
    before = _tables(wh)
    again = pipeline.load_months(wh, landing, ["section_feedback"], [(2021, 1)]).collect()
    assert rows_bag(first) == rows_bag(again)
    assert _tables(wh) == before
    loaded = sum(r["loaded"] for r in first)
    assert pipeline.loaded_table(wh, "section_feedback").count() == loaded


def test_backfill_equals_month_by_month(spark, small):
    landing = _landing(spark, small)
    at_once = Warehouse(spark, run_dir(spark, "at-once"))
    pipeline.load_months(at_once, landing, ACTIVITY_DATASETS, [(2021, 1), (2021, 2), (2021, 3)])
    stepwise = Warehouse(spark, run_dir(spark, "stepwise"))
    for month in [(2021, 3), (2021, 1), (2021, 2)]:
        pipeline.load_months(stepwise, landing, ACTIVITY_DATASETS, [month])
    assert _tables(at_once) == _tables(stepwise)


def test_reconciliation_law(spark, small):
    rec = jobs.load_reconciliation(spark, small).collect()
    assert rec and all(r["loaded"] + r["rejected"] == r["records"] for r in rec)
    backfilled = jobs.backfill(spark, small).collect()
    by_key = {(r["dataset"], r["degree"], r["period"]): (r["loaded"], r["rejected"]) for r in backfilled}
    assert by_key == {(r["dataset"], r["degree"], r["period"]): (r["loaded"], r["rejected"]) for r in rec}


def test_staging_and_tables_with_errors_agree(spark, small):
    errors = jobs.tables_with_errors(spark, small).collect()
    status = {(r["dataset"], r["degree"]): r for r in jobs.staging_status(spark, small).collect()}
    per_pair = {}
    for r in errors:
        per_pair[(r["dataset"], r["degree"])] = per_pair.get((r["dataset"], r["degree"]), 0) + r["rejects"]
    for key, row in status.items():
        assert row["open_rejects"] == per_pair.get(key, 0)
        assert row["clean"] == (row["open_rejects"] == 0)


def test_gated_mart_skip_and_fail(spark, small):
    status = {r["degree"]: r["clean"] for r in jobs.staging_status(spark, small).collect()
              if r["dataset"] == "video_log"}
    got = jobs.gated_mart(spark, small).collect()
    assert {r["degree"] for r in got} == {d for d, ok in status.items() if ok}
    if not all(status.values()):
        with pytest.raises(RuntimeError):
            jobs.gated_mart(spark, small, mode="fail")


def test_publish_keeps_previous_version_on_failure(spark, tiny):
    wh = Warehouse(spark, run_dir(spark, "publish"))
    first = spark.createDataFrame([(1,)], "x int")
    wh.publish("t", first)
    failing = spark.range(3).select(F.assert_true(F.col("id") < 1).alias("x"))
    with pytest.raises(Exception):
        wh.publish("t", failing)
    assert [r["x"] for r in wh.current("t", first.schema).collect()] == [1]
    wh.publish("t", spark.createDataFrame([(2,), (3,)], "x int"))
    assert sorted(r["x"] for r in wh.current("t", first.schema).collect()) == [2, 3]


def test_materialize_mart_equals_report(spark, tiny):
    got = jobs.materialize_mart(spark, tiny).collect()
    expected = jobs.avg_section_rating(spark, tiny).collect()
    assert rows_bag(got) == rows_bag(expected)


def test_init_table(spark, tiny):
    assert jobs.init_table(spark, tiny, reset=True).count() == 0
    assert jobs.init_table(spark, tiny, reset=False).count() == spark.read.parquet(
        f"{tiny}/video_views.parquet").count()


def test_refresh_dimension(spark, tiny):
    refreshed = jobs.refresh_dimension(spark, tiny, refresh=True)
    kept = jobs.refresh_dimension(spark, tiny, refresh=False)
    assert rows_bag(kept.collect()) == rows_bag(spark.read.parquet(f"{tiny}/learners.parquet").collect())
    assert refreshed.count() > 0 and refreshed.count() != kept.count()


def test_month_run_rerun_changes_nothing(spark, small):
    wh = Warehouse(spark, run_dir(spark, "rerun"))
    landing = _landing(spark, small)
    pipeline.load_months(wh, landing, ACTIVITY_DATASETS, [(2021, 1)])
    once = _tables(wh)
    pipeline.load_months(wh, landing, ACTIVITY_DATASETS, [(2021, 1)])
    assert _tables(wh) == once
    assert set(DATASETS) >= set(ACTIVITY_DATASETS)
