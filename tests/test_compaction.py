"""Compaction of ingested tables.  The uploads are made up."""

from __future__ import annotations

import datetime as dt

from conftest import rows_bag
from coursetrack.config import run_dir
from coursetrack.plans.warehouse import Warehouse
from coursetrack.schemas import LANDING_RECORDS
from coursetrack.streaming import ingest

FOLDER = "data_science/2021/1"


def upload(spark, name, rows, day):
    records = ["user_id,video_id,degree_id,first_view_date,last_view_date,views_per_user", *[f"{r},1,1,1,1,{day}" for r in rows]]
    data = [(f"{FOLDER}/video_log-{name}-000.csv", i, r, dt.datetime(2021, 2, day)) for i, r in enumerate(records)]
    return spark.createDataFrame(data, LANDING_RECORDS)


def test_compaction_keeps_every_row_once(spark, monkeypatch):
    wh = Warehouse(spark, run_dir(spark, "test-compaction"))
    for batch in range(4):
        ingest.ingest_batch(wh, upload(spark, f"00{batch}", range(100 * batch, 100 * batch + 30), 1), batch)
    before = rows_bag(ingest.ingested_rows(wh, "video_log").collect())

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as broken:  # the new files count, the old ones are still there
        broken.setattr(Warehouse, "remove_partition", stop)
        try:
            ingest.compact(wh, 50)
        except Stopped:
            pass
    assert rows_bag(ingest.ingested_rows(wh, "video_log").collect()) == before
    (month,) = ingest.compact(wh, 50).collect()
    assert month["rows"] == 120 and month.files_before == month.files_after <= 1 + 2 * 120 / 50

    # A later upload of a compacted file replaces its own rows alone, and is compacted in turn.
    ingest.ingest_batch(wh, upload(spark, "001", [7, 8], 5), 4)
    for _ in range(2):
        found = sorted((r.user_id, r.views_per_user) for r in ingest.ingested_rows(wh, "video_log").collect())
        assert found == sorted([*[(u, 1) for b in (0, 2, 3) for u in range(100 * b, 100 * b + 30)], (7, 5), (8, 5)])
        (month,) = ingest.compact(wh, 1000).collect()
        assert month["rows"] == 92
    assert month.files_before == month.files_after == 1
