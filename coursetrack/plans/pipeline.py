"""The monthly pipeline: load months, quarantine rejects, gate and rebuild reports.

A load validates every record of the chosen files once, keeps the tagged
rows on the executors (memory, spilling to disk) while the per-folder counts
are taken, checks the reject budget, and only then replaces the month
partitions of the activity table and of its error table.  Loading a month
again therefore replaces it, never duplicates it.  Reports are rebuilt per
degree, and only for degrees whose inputs are clean and non-empty; the
degrees left out keep their earlier report rows.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType,
)

from coursetrack.catalog import TABLE_OF_DATASET
from coursetrack.config import ensure_checkpoint_dir
from coursetrack.operators import quarantine
from coursetrack.operators.joins import broadcast_if_small
from coursetrack.operators.marts import MARTS, build_mart
from coursetrack.operators.quarantine import DEFAULT_REJECT_BUDGET, RejectBudgetExceeded
from coursetrack.operators.reshape import merge_video_progress
from coursetrack.operators.staging import activity_files
from coursetrack.plans.warehouse import Warehouse
from coursetrack.schemas import ACTIVITY_DATASETS, DATASETS, DIMENSION_DATASETS, Dataset
from coursetrack.sources.files import csv_lines, landing_from_files
from coursetrack.sources.landing import BROADCAST_FILES, DIMENSION_FOLDER, landing_files, latest_records, path_fields, select_files
from coursetrack.sources.records import (
    validate_csv, validate_csv_wide, validate_json_columnar, validate_json_lines,
)

LEDGER_SCHEMA = StructType([
    StructField("dataset", StringType()), StructField("degree", StringType()),
    StructField("period", DateType()), StructField("loaded", LongType()),
    StructField("rejected", LongType()), StructField("load_id", StringType()),
])

MART_RESULT_SCHEMA = StructType([
    StructField("mart", StringType()), StructField("degree", StringType()),
    StructField("built", BooleanType()), StructField("row_count", LongType()),
])


def activity_schema(spec: Dataset) -> StructType:
    return StructType([
        *spec.struct().fields,
        StructField("degree", StringType()), StructField("period", DateType()),
        StructField("file_path", StringType()), StructField("record_no", LongType()),
    ])


def error_schema(spec: Dataset) -> StructType:
    return StructType([
        StructField("file_path", StringType()), StructField("record_no", LongType()),
        StructField("record", StringType()),
        *[StructField(n, StringType()) for n in spec.names],
        StructField("err_code", IntegerType()), StructField("err_reason", StringType()),
        StructField("degree", StringType()), StructField("period", DateType()),
    ])


def tag_dataset(landing: DataFrame, files: DataFrame, dataset: str) -> DataFrame:
    """All records of a dataset's files in every encoding, typed, tagged and with field texts."""
    spec = DATASETS[dataset]
    records = latest_records(landing, select_files(files, datasets=[dataset]))
    common = [*spec.names, "degree", "period", "file_path", "record_no", "record", "err_code", "err_reason"]
    csv = validate_csv(records.where(F.col("format") == "csv"), spec)
    csv = csv.select(*common, *[
        F.when(F.try_element_at("_texts", F.lit(i + 1)) != "", F.try_element_at("_texts", F.lit(i + 1))).alias(f"_t_{n}")
        for i, n in enumerate(spec.names)
    ])
    json = records.where(F.col("format") == "json")
    if dataset == "project_feedback":
        js = validate_json_columnar(json, spec).withColumn("record_no", F.col("row_index")).withColumn(
            "record", F.lit(None).cast("string")
        )
    else:
        js = validate_json_lines(json, spec)
    js = js.select(*common, *[f"_t_{n}" for n in spec.names])
    return csv.unionByName(js)


def tag_datasets(landing: DataFrame, files: DataFrame, datasets) -> DataFrame:
    """All records of the chosen files of several datasets, typed and tagged, one pass per encoding.

    The result is wide: the columns of every dataset, NULL where a record's
    dataset lacks them, plus field texts ``_t_<column>`` for error tables.
    """
    records = latest_records(landing, select_files(files, datasets=list(datasets)))
    common = ["dataset", "degree", "period", "file_path", "record_no", "record", "err_code", "err_reason"]
    parts = [validate_csv_wide(records.where(F.col("format") == "csv"), tuple(datasets))]
    json = records.where(F.col("format") == "json")
    json_datasets = [r["dataset"] for r in files.where(
        (F.col("format") == "json") & F.col("dataset").isin(list(datasets))
    ).select("dataset").distinct().collect()]
    for dataset in sorted(json_datasets):
        spec = DATASETS[dataset]
        mine = json.where(F.col("dataset") == dataset)
        if dataset == "project_feedback":
            js = validate_json_columnar(mine, spec).withColumn("record_no", F.col("row_index")).withColumn(
                "record", F.lit(None).cast("string")
            )
        else:
            js = validate_json_lines(mine, spec)
        parts.append(js.select(*common, *spec.names, *[f"_t_{n}" for n in spec.names]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def rejected_records(tagged: DataFrame, spec: Dataset) -> DataFrame:
    """Error table rows of tagged records: the record, its field texts and its first error."""
    return tagged.where(F.col("err_code").isNotNull()).select(
        "file_path", "record_no", "record", *[F.col(f"_t_{n}").alias(n) for n in spec.names],
        "err_code", "err_reason", "degree", "period",
    )


def quarantine_rejects(wh: Warehouse, landing: DataFrame) -> None:
    """Put every record that a load would reject into the error tables, without loading the others."""
    # Each dataset's records are set aside once: the list of files and the match with it take passes over all of them.
    staging = wh.staging_path(uuid.uuid4().hex)
    listed = landing_files(landing)
    listed.write.parquet(f"{staging}/files")
    try:
        files = activity_files(wh.spark.read.schema(listed.schema).parquet(f"{staging}/files"))
        latest = broadcast_if_small(files.select("file_path", "arrived_at", "dataset"), BROADCAST_FILES)
        records = landing.join(latest, ["file_path", "arrived_at"]).select(*landing.columns, "dataset")
        wh.append(records, f"{staging}/records", ("dataset",))
        for dataset in ACTIVITY_DATASETS:
            mine = wh.read(f"{staging}/records", records.schema).where(F.col("dataset") == dataset).select(*landing.columns)
            tagged = tag_dataset(mine, files, dataset)
            rejects = quarantine.rows_where(tagged, F.col("err_code").isNotNull(), tagged.columns)
            wh.append(rejected_records(rejects, DATASETS[dataset]), wh.errors_path(dataset))
    finally:
        wh.remove_staging(staging)


def load_months(
    wh: Warehouse, landing: DataFrame, datasets=ACTIVITY_DATASETS,
    months: list[tuple[int, int]] | None = None, budget: int | None = None,
) -> DataFrame:
    """Load the chosen months of each dataset into the warehouse; counts per folder.

    All datasets are validated together (one landing scan, one pass per
    encoding) and kept on the executors while the per-folder counts are
    taken; then each dataset's month partitions and error partitions are
    replaced.  Returns (dataset, degree, period, loaded, rejected) for every
    folder with a file.  With a ``budget``, a dataset and month that rejects so
    many records raises ``RejectBudgetExceeded`` before anything is written.
    """
    spark = wh.spark
    files = select_files(activity_files(landing_files(landing)), datasets=list(datasets), months=months)
    folders = files.select("dataset", "degree", "period").distinct().collect()
    load_id = uuid.uuid4().hex
    present_sets = sorted({r["dataset"] for r in folders})
    if not present_sets:
        return spark.createDataFrame([], LEDGER_SCHEMA).drop("load_id")
    # The validated records are written once to a staging folder of this run
    # and read back: later steps get short plans, and a lost executor does not
    # force the text to be parsed again.
    staging = wh.staging_path(load_id)
    tag_datasets(landing, files, present_sets).write.parquet(staging)
    tagged = spark.read.parquet(staging)
    out_rows = []
    try:
        counts = {
            (r["dataset"], r["degree"], r["period"]): (r["loaded"], r["rejected"])
            for r in tagged.groupBy("dataset", "degree", "period").agg(
                F.count_if(F.col("err_code").isNull()).alias("loaded"),
                F.count_if(F.col("err_code").isNotNull()).alias("rejected"),
            ).collect()
        }
        for dataset, period in sorted({(d, p) for d, _, p in counts}) if budget is not None else ():
            rejected = sum(r for (d, _, p), (_, r) in counts.items() if (d, p) == (dataset, period))
            if rejected >= budget:
                raise RejectBudgetExceeded(
                    f"{dataset} {period}: {rejected} rejected records reach the budget of {budget}"
                )
        for dataset in present_sets:
            spec = DATASETS[dataset]
            scope = sorted({(r["degree"], r["period"]) for r in folders if r["dataset"] == dataset})
            mine = tagged.where(F.col("dataset") == dataset)
            rows = mine.where(F.col("err_code").isNull()).select(*activity_schema(spec).names)
            errors = rejected_records(mine, spec)
            mine_counts = {(g, p): v for (d, g, p), v in counts.items() if d == dataset}
            wh.replace_partitions(rows, wh.table_path(spec.table), scope,
                                  {k for k, (l, _) in mine_counts.items() if l > 0})
            wh.replace_partitions(errors, wh.errors_path(dataset), scope,
                                  {k for k, (_, r) in mine_counts.items() if r > 0})
            for deg, per in scope:
                loaded, rejected = mine_counts.get((deg, per), (0, 0))
                out_rows.append((dataset, deg, per, int(loaded), int(rejected), load_id))
    finally:
        wh.remove_staging(staging)
    result = spark.createDataFrame(out_rows, LEDGER_SCHEMA)
    if out_rows:
        result.write.mode("append").parquet(wh.ledger_path)
    return result.drop("load_id")


def load_csv_files(wh: Warehouse, landing: DataFrame, dataset: str, budget: int | None = None) -> None:
    """Load all CSV files of a dataset into a fresh warehouse.

    Accepted rows go to the activity table and rejects to the error table next to
    it, both by degree and month.  With a ``budget``, that many rejects raise
    ``RejectBudgetExceeded`` before either is written.
    """
    spec = DATASETS[dataset]
    staging = wh.staging_path(uuid.uuid4().hex)
    quarantine.tag_csv_load(landing, dataset).write.parquet(staging)
    try:
        tagged = wh.spark.read.parquet(staging)
        if budget is not None:
            quarantine.check_reject_budget(tagged, budget)
        wh.append(quarantine.accepted_rows(tagged, spec), wh.table_path(spec.table))
        wh.append(quarantine.error_table(tagged, spec), wh.errors_path(dataset))
    finally:
        wh.remove_staging(staging)


def load_stored_csv(wh: Warehouse, folder: str, dataset: str, separator: str = ",", header_records: int = 1,
                    reject_limit: int = DEFAULT_REJECT_BUDGET) -> None:
    """Load a dataset's CSV files from ``folder`` on storage, laid out like the landing area.

    The months that have a file are replaced in the activity table and in the error table.
    A file with ``reject_limit`` rejected records or more fails the load before anything is written.
    """
    spec = DATASETS[dataset]
    glob = f"{dataset}-*.csv"
    staging = wh.staging_path(uuid.uuid4().hex)
    records = landing_from_files(wh.spark, folder, glob).withColumns(path_fields(F.col("file_path")))
    validate_csv(records, spec, separator, header_records).write.parquet(staging)
    try:
        tagged = wh.spark.read.parquet(staging)
        rejected = tagged.where("err_code IS NOT NULL").groupBy("file_path").count()
        worst = rejected.where(F.col("count") >= reject_limit).orderBy(F.desc("count")).first()
        if worst:
            raise RejectBudgetExceeded(f"{worst['file_path']}: {worst['count']} rejected records reach the limit of {reject_limit}")
        folders = {path.rpartition("/")[0] for path in csv_lines(wh.spark, folder, glob).inputFiles()}
        months = wh.spark.createDataFrame([(f"{'/'.join(f.split('/')[-3:])}/-",) for f in folders], "path string")
        scope = [tuple(r) for r in months.select(*[path_fields(F.col("path"))[c].alias(c) for c in ("degree", "period")]).distinct().collect()]
        wh.replace_partitions(quarantine.accepted_rows(tagged, spec), wh.table_path(spec.table), scope)
        wh.replace_partitions(quarantine.error_table(tagged, spec), wh.errors_path(dataset), scope)
    finally:
        wh.remove_staging(staging)


def loaded_table(wh: Warehouse, dataset: str) -> DataFrame:
    spec = DATASETS[dataset]
    return wh.read(wh.table_path(spec.table), activity_schema(spec))


def open_errors(wh: Warehouse, dataset: str) -> DataFrame:
    spec = DATASETS[dataset]
    return wh.read(wh.errors_path(dataset), error_schema(spec))


def ledger(wh: Warehouse) -> DataFrame:
    return wh.read(wh.ledger_path, LEDGER_SCHEMA)


def activity_view(wh: Warehouse, dataset: str, base: DataFrame | None = None) -> DataFrame:
    """The full activity table: earlier history (``base``) plus the months loaded here.

    Months loaded into the warehouse replace the same months of the history;
    the replaced (degree, period) list is small and broadcast.
    """
    spec = DATASETS[dataset]
    cols = [*spec.names, "degree", "period"]
    loaded = loaded_table(wh, dataset).select(*cols)
    if base is None:
        return loaded
    scopes = ledger(wh).where(F.col("dataset") == dataset).select("degree", "period").distinct()
    kept = base.select(*cols).join(broadcast_if_small(scopes), ["degree", "period"], "left_anti")
    return kept.unionByName(loaded)


def staging_status(wh: Warehouse, datasets=ACTIVITY_DATASETS,
                   override: set[tuple[str, str]] | None = None) -> DataFrame:
    """(dataset, degree, open_rejects, clean) for every loaded pair, from the error tables."""
    pairs = ledger(wh).where(F.col("dataset").isin(list(datasets))).select("dataset", "degree").distinct()
    rejects = None
    for ds in datasets:
        part = open_errors(wh, ds).select(F.lit(ds).alias("dataset"), "degree")
        rejects = part if rejects is None else rejects.unionByName(part)
    counts = rejects.groupBy("dataset", "degree").agg(F.count(F.lit(1)).alias("open_rejects"))
    forced = F.lit(False)
    for d, g in sorted(override or set()):
        forced = forced | ((F.col("dataset") == d) & (F.col("degree") == g))
    return pairs.join(counts, ["dataset", "degree"], "left").select(
        "dataset", "degree", F.coalesce("open_rejects", F.lit(0).cast("long")).alias("open_rejects"),
    ).withColumn("clean", (F.col("open_rejects") == 0) | forced)


def publish_status(wh: Warehouse, status: DataFrame) -> None:
    """Write the staging status for downstream gates (one small table, replaced whole)."""
    wh.publish("staging_status", status)



def build_marts(
    wh: Warehouse, activity: dict[str, DataFrame], catalog: dict[str, DataFrame],
    blocked: set[tuple[str, str]] = frozenset(), allowed: set[tuple[str, str]] | None = None,
    marts: list[str] | None = None,
) -> DataFrame:
    """Rebuild each report for the degrees whose inputs are clean and non-empty.

    ``activity`` maps dataset names to their full tables.  A (dataset, degree)
    pair is built unless it is in ``blocked`` or, when ``allowed`` is given,
    missing from it.  A report that reads a table whose last row-count check
    failed is not built at all.  Built degrees replace their report partition; the
    others keep their earlier rows.  Rows per degree of every input, and of
    every written report, are each counted in one job.  Returns
    (mart, degree, built, row_count).
    """
    spark = wh.spark
    names = marts or list(MARTS)
    needed = sorted({MARTS[n][3] for n in names} & set(activity))
    stacked = None
    for ds in needed:
        part = activity[ds].select(F.lit(ds).alias("dataset"), "degree")
        stacked = part if stacked is None else stacked.unionByName(part)
    degree_rows: dict[str, dict[str, int]] = {ds: {} for ds in needed}
    if stacked is not None:
        for r in stacked.groupBy("dataset", "degree").agg(F.count(F.lit(1)).alias("n")).collect():
            degree_rows[r["dataset"]][r["degree"]] = int(r["n"])
    plan: dict[str, list[str]] = {}
    schemas = {}
    failed = wh.failed_checks()
    for name in names:
        _, _, catalog_name, dataset = MARTS[name]
        present = degree_rows.get(dataset, {})
        built = [] if failed & {catalog_name, TABLE_OF_DATASET[dataset]} else sorted(
            d for d, n in present.items()
            if n > 0 and (dataset, d) not in blocked and (allowed is None or (dataset, d) in allowed)
        )
        plan[name] = built
        if built:
            source = activity[dataset].where(F.col("degree").isin(built))
            report = build_mart(name, source, catalog.get(catalog_name) if catalog_name else None)
            schemas[name] = report.schema
            scope = [(d,) for d in built]
            if catalog_name:  # a join with the catalog can leave a degree without rows
                report = report.persist()
                wh.replace_partitions(report, wh.mart_path(name), scope, partition_cols=("degree",))
                report.unpersist()
            else:
                wh.replace_partitions(report, wh.mart_path(name), scope, set(scope), ("degree",))
    # The row count check reads the written partitions back.
    written = None
    for name, built in plan.items():
        if built:
            part = wh.read(wh.mart_path(name), schemas[name]).where(F.col("degree").isin(built)).select(
                F.lit(name).alias("mart"), "degree"
            )
            written = part if written is None else written.unionByName(part)
    counts: dict[tuple[str, str], int] = {}
    if written is not None:
        for r in written.groupBy("mart", "degree").agg(F.count(F.lit(1)).alias("n")).collect():
            counts[(r["mart"], r["degree"])] = int(r["n"])
    results = []
    for name, built in plan.items():
        for d in sorted(degree_rows.get(MARTS[name][3], {})):
            ok = d in built
            results.append((name, d, ok, counts.get((name, d), 0) if ok else None))
    return spark.createDataFrame(results, MART_RESULT_SCHEMA)


# -- dimensions ------------------------------------------------------------

DIMENSION_TABLE = {"users_dim": "learners", "projects_dim": "course_projects", "videos_dim": "course_videos"}


def refresh_dimension(wh: Warehouse, landing: DataFrame, dataset: str = "users_dim",
                      refresh: bool = True, budget: int | None = None) -> DataFrame:
    """Replace a dimension with its newest snapshot when ``refresh``; quarantine bad rows.

    The snapshot becomes a new published version only after the budget
    check, so a failing refresh leaves the earlier snapshot current.
    Returns the dimension after the call.
    """
    spec = DATASETS[dataset]
    table = DIMENSION_TABLE[dataset]
    if refresh:
        files = select_files(landing_files(landing), path_prefix=f"{DIMENSION_FOLDER}/{dataset}-")
        tagged = quarantine.tag_csv_load(landing, dataset, files).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts = tagged.agg(
                F.count_if(F.col("err_code").isNull()).alias("loaded"),
                F.count_if(F.col("err_code").isNotNull()).alias("rejected"),
            ).first()
            if budget is not None and counts["rejected"] >= budget:
                raise RejectBudgetExceeded(f"{counts['rejected']} rejected records reach the budget of {budget}")
            wh.publish(table, tagged.where(F.col("err_code").isNull()).select(*spec.names))
            wh.publish(f"{dataset}_errors", quarantine.error_table(tagged, spec).drop("record", "degree", "period"))
            wh.record_checks({table: counts["loaded"]})
        finally:
            tagged.unpersist()
    return wh.current(table, spec.struct())


def refresh_dimensions(wh: Warehouse, landing: DataFrame, refresh: bool = True,
                       budget: int | None = None) -> dict[str, DataFrame]:
    """Refresh every dimension from its newest snapshot; returns the current table per name.

    The three snapshots are validated in one pass and counted in one job;
    each dimension is then published as a new version, with its rejects.
    """
    if refresh:
        files = select_files(landing_files(landing), path_prefix=f"{DIMENSION_FOLDER}/").where(
            F.col("dataset").isin(list(DIMENSION_DATASETS)) & (F.col("format") == "csv")
        )
        present = sorted({r["dataset"] for r in files.select("dataset").distinct().collect()})
        if present:
            records = latest_records(landing, files)
            tagged = validate_csv_wide(records, tuple(present)).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                per_set = tagged.groupBy("dataset").agg(
                    F.count_if(F.col("err_code").isNull()).alias("loaded"),
                    F.count_if(F.col("err_code").isNotNull()).alias("rejected"),
                ).collect()
                rejected = {r["dataset"]: int(r["rejected"]) for r in per_set}
                loaded = {r["dataset"]: int(r["loaded"]) for r in per_set}
                for dataset in present:
                    if budget is not None and rejected.get(dataset, 0) >= budget:
                        raise RejectBudgetExceeded(
                            f"{dataset}: {rejected[dataset]} rejected records reach the budget of {budget}"
                        )
                for dataset in present:
                    spec = DATASETS[dataset]
                    mine = tagged.where(F.col("dataset") == dataset)
                    wh.publish(DIMENSION_TABLE[dataset], mine.where(F.col("err_code").isNull()).select(*spec.names))
                    # An empty error table is only needed to replace earlier rejects.
                    if rejected.get(dataset, 0) or wh.exists(wh.published_path(f"{dataset}_errors")):
                        wh.publish(f"{dataset}_errors", mine.where(F.col("err_code").isNotNull()).select(
                            "file_path", "record_no", *[F.col(f"_t_{n}").alias(n) for n in spec.names],
                            "err_code", "err_reason",
                        ))
                wh.record_checks({DIMENSION_TABLE[d]: loaded.get(d, 0) for d in present})
            finally:
                tagged.unpersist()
    return {DIMENSION_TABLE[d]: wh.current(DIMENSION_TABLE[d], DATASETS[d].struct()) for d in DIMENSION_DATASETS}


# -- repair and replay -----------------------------------------------------

def repair(wh: Warehouse, dataset: str, corrections: DataFrame) -> DataFrame:
    """Apply corrections to the open rejects and write the error table back."""
    spec = DATASETS[dataset]
    ensure_checkpoint_dir(wh.spark)
    errors = open_errors(wh, dataset)
    scope = [tuple(r) for r in errors.select("degree", "period").distinct().collect()]
    # The repaired table is cut from its lineage before the error table it was
    # read from is rewritten.
    repaired = quarantine.repair_errors(errors, corrections, spec).checkpoint(eager=True)
    wh.replace_partitions(repaired.select(*error_schema(spec).names), wh.errors_path(dataset), scope)
    return repaired


def replay(wh: Warehouse, dataset: str) -> DataFrame:
    """Load the open rejects that now pass; the rest stay open with recomputed codes.

    Returns the replayed rows.  Replaying again adds nothing, also after a stop
    between the two writes: records that are already loaded are left out.
    """
    spec = DATASETS[dataset]
    ensure_checkpoint_dir(wh.spark)
    errors = open_errors(wh, dataset)
    scope = [tuple(r) for r in errors.select("degree", "period").distinct().collect()]
    checked = quarantine.revalidate_errors(errors, spec).checkpoint(eager=True)
    fresh = quarantine.replayed_rows(checked, spec)
    remaining = quarantine.still_open(checked, spec)
    loaded = loaded_table(wh, dataset).select("file_path", "record_no")
    wh.append(fresh.join(loaded, ["file_path", "record_no"], "left_anti").select(*fresh.columns), wh.table_path(spec.table))
    wh.replace_partitions(remaining, wh.errors_path(dataset), scope)
    return fresh


PROGRESS_SCHEMA = (
    "user_id bigint, video_id bigint, first_view_date timestamp_ntz, last_view_date timestamp_ntz, "
    "views_per_user int, degree string"
)
CHANGES = 1 << 62  # added to the number of a block: the block of its changes


def merge_progress(wh: Warehouse, month_log: DataFrame, learners_per_block: int = 100_000) -> DataFrame:
    """Upsert a month of video log into the stored progress table, in place, and return the table.

    The table is stored in blocks of learners with neighbouring ids.  Only blocks with a
    learner of ``month_log`` are written, and become current all at once: a merge that stops
    half-way leaves the table as it was.  Changes that are few for their block are merged in a block
    of their own beside it until they reach a quarter of its rows, so a long history isn't written again
    every month.  A table must always be merged with the same ``learners_per_block``.
    """
    block = F.coalesce(F.expr(f"user_id div {learners_per_block}"), F.lit(0))
    stored = wh.blocks("video_progress", PROGRESS_SCHEMA)
    counted = month_log.select(block.alias("block"), F.lit(True).alias("new")).unionByName(stored.select("block", F.lit(False).alias("new")))
    rows = {(r["block"], r["new"]): r["count"] for r in counted.groupBy("block", "new").count().collect()}
    touched = [b for b, new in rows if new]
    if touched:
        held = {b: rows.get((b, False), 0) for b in [*touched, *[b + CHANGES for b in touched]]}
        few = [b for b in touched if 4 * (rows[b, True] + held[b + CHANGES]) < held[b]]
        full = [b for b in touched if b not in few]
        replaced = [*full, *[b + CHANGES for b in few], *[b + CHANGES for b in full if held[b + CHANGES]]]
        merged = merge_video_progress(stored.where(F.col("block").isin(replaced)), month_log)
        place = F.when(block.isin(few), block + CHANGES).otherwise(block)
        wh.replace_blocks("video_progress", merged.select("*", place.alias("block")), replaced)
    return merge_video_progress(None, wh.blocks("video_progress", PROGRESS_SCHEMA))
