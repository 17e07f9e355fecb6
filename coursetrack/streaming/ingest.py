"""Ingest landing files as they arrive, each upload exactly once.

The landing records stream in (as Parquet files of records).  Every
micro-batch finds the uploads it holds, keeps per path only the newest one
and only if no newer one is loaded, and validates its records with the
loader's rules.  Typed tables are partitioned by degree, period, a key of the
file path and the batch, so a re-run batch replaces exactly what it wrote, and
an upload that arrives in several batches adds up.  A ledger row per upload
and batch says which rows count; the checkpoint makes a restart resume after
the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from coursetrack.operators.joins import broadcast_if_small
from coursetrack.operators.staging import activity_files
from coursetrack.plans.pipeline import activity_schema, error_schema, tag_dataset
from coursetrack.plans.warehouse import PARTITION_COLS, Warehouse
from coursetrack.schemas import ACTIVITY_DATASETS, DATASETS, LANDING_RECORDS, struct
from coursetrack.sources.landing import landing_files
from coursetrack.streaming import arriving

LANDING_SCHEMA = LANDING_RECORDS
LEDGER_SCHEMA = struct(
    ("file_path", "string"), ("arrived_at", "timestamp_ntz"), ("dataset", "string"), ("degree", "string"),
    ("period", "date"), ("loaded", "bigint"), ("rejected", "bigint"), ("batch", "bigint"),
)
# An upload may arrive in several batches, each of which writes partitions of its own.
FILE_PARTITIONS = ("degree", "period", "file_key", "batch")


def file_key(path) -> F.Column:
    return F.lower(F.hex(F.xxhash64(path)))


def ingested(wh: Warehouse) -> DataFrame:
    """Ledger of every loaded upload."""
    return wh.read(f"{wh.root}/ingest_ledger", LEDGER_SCHEMA)


def ingest_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Load the records of one micro-batch, unless a newer upload of their path is loaded.

    Further records of the newest upload are added; a newer upload supersedes the rows of
    the earlier ones, which readers then leave out.
    """
    spark = wh.spark
    files = activity_files(landing_files(batch))
    seen = ingested(wh).where(F.col("batch") != batch_id).groupBy("file_path").agg(
        F.max("arrived_at").alias("_seen")
    )
    fresh = files.join(seen, "file_path", "left").where(
        F.col("_seen").isNull() | (F.col("arrived_at") >= F.col("_seen"))
    ).drop("_seen").withColumn("file_key", file_key(F.col("file_path")))
    chosen = fresh.select("file_path", "arrived_at", "dataset", "degree", "period", "file_key").collect()
    ledger_rows = []
    for dataset in ACTIVITY_DATASETS:
        mine = [r for r in chosen if r["dataset"] == dataset]
        if not mine:
            continue
        spec = DATASETS[dataset]
        chosen_df = fresh.where(F.col("dataset") == dataset)
        tagged = tag_dataset(batch, chosen_df, dataset).withColumn("file_key", file_key(F.col("file_path")))
        tagged = tagged.withColumn("batch", F.lit(batch_id).cast("long"))
        tagged = tagged.persist()
        try:
            counts = {
                r["file_path"]: (r["loaded"], r["rejected"])
                for r in tagged.groupBy("file_path").agg(
                    F.count_if(F.col("err_code").isNull()).alias("loaded"),
                    F.count_if(F.col("err_code").isNotNull()).alias("rejected"),
                ).collect()
            }
            scope = [(r["degree"], r["period"], r["file_key"], batch_id) for r in mine]
            rows = tagged.where(F.col("err_code").isNull()).select(*activity_schema(spec).names, "file_key", "batch")
            errors = tagged.where(F.col("err_code").isNotNull()).select(
                "file_path", "record_no", "record", *[F.col(f"_t_{n}").alias(n) for n in spec.names],
                "err_code", "err_reason", "degree", "period", "file_key", "batch",
            )
            by_key = {r["file_path"]: (r["degree"], r["period"], r["file_key"], batch_id) for r in mine}
            wh.replace_partitions(rows, wh.table_path(spec.table), scope,
                                  {by_key[p] for p, (l, _) in counts.items() if l > 0}, FILE_PARTITIONS)
            wh.replace_partitions(errors, wh.errors_path(dataset), scope,
                                  {by_key[p] for p, (_, r) in counts.items() if r > 0}, FILE_PARTITIONS)
        finally:
            tagged.unpersist()
        for r in mine:
            loaded, rejected = counts.get(r["file_path"], (0, 0))
            ledger_rows.append((r["file_path"], r["arrived_at"], dataset, r["degree"], r["period"],
                                int(loaded), int(rejected), int(batch_id)))
    spark.createDataFrame(ledger_rows, LEDGER_SCHEMA).drop("batch").write.mode("overwrite").parquet(
        f"{wh.root}/ingest_ledger/batch={batch_id}"
    )


def start_ingest(
    wh: Warehouse, source_dir: str, checkpoint: str, glob: str = "*.parquet",
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting landing record files from ``source_dir`` into the warehouse."""
    stream = arriving(wh.spark, source_dir, glob, LANDING_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, i: ingest_batch(wh, df, i)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def newest_uploads(wh: Warehouse) -> DataFrame:
    """Ledger rows of each path's newest upload, one for each batch that held a part of it."""
    ledger = ingested(wh)
    newest = ledger.groupBy("file_path").agg(F.max("arrived_at").alias("arrived_at"))
    return ledger.join(newest, ["file_path", "arrived_at"])


def ingested_files(wh: Warehouse) -> DataFrame:
    """Per path, the counts of its newest upload."""
    return newest_uploads(wh).groupBy("file_path", "dataset", "degree", "period").agg(
        F.sum("loaded").alias("loaded"), F.sum("rejected").alias("rejected")
    )


def _month(degree="degree", period="period") -> F.Column:
    return F.xxhash64(degree, period)


def _stored(wh: Warehouse, path: str, schema: StructType) -> DataFrame:
    """Every stored row, also of superseded uploads, with its file: from single uploads and from compacted months."""
    name = path.rpartition("/")[2]
    stored = StructType([*schema.fields, *struct(("file_key", "string"), ("batch", "bigint")).fields])
    single = wh.read(path, stored)
    single = single.withColumn("stored_file", F.input_file_name()).withColumn("block", _month())
    # Uploads that a compacted month holds count there, also while their own files are still there.
    single = single.join(wh.compacted(name), "block", "left").where("upto IS NULL OR batch > upto").drop("upto")
    packed = wh.blocks(name, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stored.fields), with_file=True)
    return single.unionByName(packed)


def _current(wh: Warehouse, path: str, schema: StructType) -> DataFrame:
    uploads = newest_uploads(wh).select("file_path", "batch")
    rows = _stored(wh, path, schema)
    return rows.join(broadcast_if_small(uploads), ["file_path", "batch"], "left_semi").select(
        *[c for c in schema.names if c not in PARTITION_COLS], *PARTITION_COLS  # as in a table read from storage
    )


def ingested_rows(wh: Warehouse, dataset: str) -> DataFrame:
    """The typed rows loaded by ingestion for one dataset."""
    spec = DATASETS[dataset]
    return _current(wh, wh.table_path(spec.table), activity_schema(spec))


def ingested_errors(wh: Warehouse, dataset: str) -> DataFrame:
    return _current(wh, wh.errors_path(dataset), error_schema(DATASETS[dataset]))


def compact(wh: Warehouse, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite the small files that single uploads left behind; their number per month before and after.

    A dataset's month in a degree is rewritten if it has more than 1 + 2 * rows / ``rows_per_file``
    files or a larger one; its rows then lie in files of at most ``rows_per_file`` rows.
    The new files become current at once, and only then are those they replace removed, so every row can be
    read exactly once at any moment.  Rows keep their upload, which a later one still replaces.
    Don't run it while uploads are being ingested.
    """
    results = None
    for dataset in ACTIVITY_DATASETS:
        spec = DATASETS[dataset]
        path, schema = wh.table_path(spec.table), activity_schema(spec)
        before = _stored_files(wh, path, schema).collect()
        crowded = [r for r in before if r["files"] > 1 + 2 * r["rows"] / rows_per_file or r["largest"] > rows_per_file]
        if crowded:
            upto = ingested(wh).agg(F.max("batch")).first()[0]
            # A fifth of room, as the rows are dealt to the files by hash.
            files = {r["block"]: max(1, -(-5 * r["rows"] // (4 * rows_per_file))) for r in crowded}
            uploads = broadcast_if_small(newest_uploads(wh).select("file_path", "batch"))
            rows = _stored(wh, path, schema).where(F.col("block").isin(list(files))).join(uploads, ["file_path", "batch"], "left_semi")
            counts = wh.spark.createDataFrame(list(files.items()), "block bigint, files bigint")
            dealt = rows.drop("stored_file").join(F.broadcast(counts), "block").withColumn("part", F.pmod(F.xxhash64("file_path", "record_no"), "files"))
            dealt = dealt.repartition(sum(files.values()), "block", "part").drop("files", "part")
            replaced = wh.read(path, StructType([*schema.fields, *struct(("file_key", "string"), ("batch", "bigint")).fields]))
            replaced = replaced.where(_month().isin(list(files))).select(*FILE_PARTITIONS).distinct().collect()
            wh.replace_blocks(spec.table, dealt, list(files), upto, rows_per_file)
            for r in replaced:
                wh.remove_partition(path, FILE_PARTITIONS, tuple(r))
        after = {r["block"]: r for r in (_stored_files(wh, path, schema).collect() if crowded else before)}
        counted = [(dataset, r["degree"], r["period"], after[r["block"]]["rows"], r["files"], after[r["block"]]["files"]) for r in before if r["rows"]]
        part = wh.spark.createDataFrame(counted, "dataset string, degree string, period date, rows bigint, files_before bigint, files_after bigint")
        results = part if results is None else results.union(part)
    return results


def _stored_files(wh: Warehouse, path: str, schema: StructType) -> DataFrame:
    """Per month: its current rows, its stored files and the rows of the largest one."""
    uploads = newest_uploads(wh).select("file_path", "batch", F.lit(1).alias("newest"))
    rows = _stored(wh, path, schema).join(broadcast_if_small(uploads), ["file_path", "batch"], "left")
    files = rows.groupBy("block", "degree", "period", "stored_file").agg(F.count("newest").alias("rows"), F.count("*").alias("held"))
    return files.groupBy("block", "degree", "period").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.max("held").alias("largest"))
