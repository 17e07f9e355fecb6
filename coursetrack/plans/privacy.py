"""Learners' personal data: erasing it everywhere, and copies for analysts without it."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursetrack.catalog import ACTIVITY_TABLES
from coursetrack.functions.convert import to_long
from coursetrack.functions.json import mark_numbers, unmark_numbers
from coursetrack.functions.text import blank_to_null, csv_fields, csv_unquote
from coursetrack.operators.joins import broadcast_if_small
from coursetrack.plans.pipeline import open_errors
from coursetrack.plans.warehouse import PARTITION_COLS, Warehouse
from coursetrack.schemas import ACTIVITY_DATASETS
from coursetrack.sources.landing import path_fields

LEARNER_TABLES = ("learners", "enrolments", *ACTIVITY_TABLES)
NAMING_DATASETS = (*ACTIVITY_DATASETS, "users_dim")  # their records name a learner first
ROW_MAPS = "map<string, map<string, variant>>"


# -- erasure -------------------------------------------------------------------

def _column_rows(record: Column) -> Column:
    """A column-oriented document as a map from column to its values by row index."""
    return F.from_json(mark_numbers(record), ROW_MAPS)


def _named(user_id: Column, row: Column | None = None) -> Column:
    return F.struct(user_id.alias("user_id"), (F.lit(None) if row is None else row).cast("string").alias("row"))


def named_learners(landing: DataFrame) -> DataFrame:
    """``landing`` with ``named``: the learners that a record holds data about (user_id, row).

    A CSV record names the learner in its first field and a JSON line the one in user_id,
    even if the record would be rejected; a column-oriented document names one for each row,
    and only there ``row`` is set.
    """
    fields = path_fields(F.col("file_path"))
    csv = to_long(blank_to_null(csv_unquote(F.coalesce(csv_fields(F.col("record"))[0], F.split("record", ",", -1)[0]))))
    line = F.try_variant_get(F.try_parse_json("record"), "$.user_id", "variant")
    line = F.when(F.schema_of_variant(line) == "BIGINT", F.try_variant_get(line, "$", "bigint"))
    cells = F.map_entries(F.try_element_at(F.from_json("record", ROW_MAPS), F.lit("user_id")))
    cells = F.transform(cells, lambda cell: _named(
        F.when(F.schema_of_variant(cell["value"]) == "BIGINT", F.try_variant_get(cell["value"], "$", "bigint")), cell["key"]
    ))
    named = (
        F.when(~fields["dataset"].isin(*NAMING_DATASETS), None)
        .when(fields["format"] == "csv", F.when(F.col("record_no") > 0, F.array(_named(csv))))
        .when(fields["dataset"] == "project_feedback", cells)
        .otherwise(F.array(_named(line)))
    )
    return landing.withColumn("named", F.filter(named, lambda learner: learner["user_id"].isNotNull()))


def _without_rows(record: Column, rows: Column) -> Column:
    """A column-oriented document without the given rows; numbers stay as written.

    Each column is matched with the rows as a whole, so the work grows with the document's length.
    """
    gone = F.map_from_arrays(rows, rows)

    def kept(cells: Column) -> Column:
        matched = F.map_zip_with(cells, gone, lambda _, cell, row: F.struct(cell.alias("cell"), row.alias("gone")))
        return F.transform_values(F.map_filter(matched, lambda _, m: m["gone"].isNull()), lambda _, m: m["cell"])

    return unmark_numbers(F.to_json(F.transform_values(_column_rows(record), lambda _, cells: kept(cells)), {"ignoreNullFields": "false"}))


def erase_uploads(landing: DataFrame, listed: DataFrame) -> DataFrame:
    """Uploaded records without those of the ``listed`` learners; the others keep their numbers."""
    columns = landing.columns
    landing = landing.withColumn("_text", F.xxhash64("record"))  # different records may share a number
    key = ["file_path", "arrived_at", "record_no", "_text"]
    # Only records that name a listed learner are matched by key; texts of the others aren't shuffled twice.
    # With inline_outer no filter on the parsed names is put before it, which would parse every record twice.
    named = named_learners(landing).select(*key, F.inline_outer("named"))
    hits = named.join(broadcast_if_small(listed), "user_id", "left_semi").groupBy(*key).agg(F.collect_set("row").alias("gone"))
    found = landing.join(hits, key, "left")
    columnar = path_fields(F.col("file_path"))
    whole = (columnar["format"] == "csv") | (columnar["dataset"] != "project_feedback")
    record = F.when(F.col("gone").isNotNull(), _without_rows(F.col("record"), F.col("gone"))).otherwise(F.col("record"))
    return found.where(F.col("gone").isNull() | ~whole).withColumn("record", record).select(*columns)


def erase_learners(wh: Warehouse, listed: DataFrame, schemas: dict[str, StructType]) -> DataFrame:
    """Erase the learners in ``listed`` (user_id, of any size, repeats allowed) from the warehouse.

    ``schemas`` gives the schema of each of the learner tables and of landing_records.  The list is
    written down first, so that erasing can't change it and a stopped run can be repeated.
    Activity tables and quarantines are rewritten only in the months that hold a listed
    learner, other tables as new versions.  Uploaded files lose the learners' records too, so
    no later load or replay brings them back.  Returns table_name, rows_erased and rows_left.
    """
    spark = wh.spark
    path = f"{wh.root}/erasures/{uuid.uuid4().hex}"
    listed.select(F.col("user_id").cast("long").alias("user_id")).where("user_id IS NOT NULL").distinct().write.parquet(path)
    gone = broadcast_if_small(spark.read.schema("user_id bigint").parquet(path))

    landing = wh.current("landing_records", schemas["landing_records"])
    wh.publish("landing_records", erase_uploads(landing, gone))
    gone = gone.withColumnRenamed("user_id", "_learner")
    stored = {}
    for name in LEARNER_TABLES:
        table = wh.read(wh.table_path(name), schemas[name]) if name in ACTIVITY_TABLES else wh.current(name, schemas[name])
        stored[name] = table.withColumn("_learner", F.col("user_id"))
    quarantines = {wh.errors_path(ds): open_errors(wh, ds).withColumn("_learner", to_long(blank_to_null(F.col("user_id")))) for ds in ACTIVITY_DATASETS}
    held = _rows_by_month(stored | quarantines, gone)
    counts = []
    for name, table in stored.items():
        months = held[name]
        erased = sum(n for _, n in months.values())
        if name in ACTIVITY_TABLES:
            _erase_months(wh, table, wh.table_path(name), months, gone)
        elif erased:
            wh.publish(name, _without(table, gone))
        counts.append((name, erased, sum(rows for rows, _ in months.values()) - erased))
    for path, errors in quarantines.items():
        _erase_months(wh, errors, path, held[path], gone)
    return spark.createDataFrame(counts, "table_name string, rows_erased bigint, rows_left bigint")


def _without(table: DataFrame, gone: DataFrame) -> DataFrame:
    """``table`` without its column ``_learner`` and the rows of learners in ``gone``."""
    return table.join(gone, "_learner", "left_anti").select(*[c for c in table.columns if c != "_learner"])


def _rows_by_month(tables: dict[str, DataFrame], gone: DataFrame) -> dict[str, dict[tuple, tuple[int, int]]]:
    """For each table and month, its rows and how many of them are of learners in ``gone``.

    All tables are counted in one job.  One that isn't kept by month has a single month without values.
    """
    stacked = None
    for name, table in tables.items():
        month = PARTITION_COLS if set(PARTITION_COLS) <= set(table.columns) else [
            F.lit(None).cast(kind).alias(c) for c, kind in zip(PARTITION_COLS, ("string", "date"))
        ]
        part = table.select(F.lit(name).alias("table_name"), *month, "_learner")
        stacked = part if stacked is None else stacked.unionByName(part)
    listed = gone.withColumnRenamed("_learner", "_gone")
    counted = stacked.join(listed, F.col("_learner") == F.col("_gone"), "left").groupBy("table_name", *PARTITION_COLS).agg(
        F.count(F.lit(1)).alias("held"), F.count("_gone").alias("erased")
    )
    found: dict[str, dict[tuple, tuple[int, int]]] = {name: {} for name in tables}
    for r in counted.collect():
        found[r["table_name"]][r["degree"], r["period"]] = (r["held"], r["erased"])
    return found


def _erase_months(wh: Warehouse, table: DataFrame, path: str, months: dict[tuple, tuple[int, int]], gone: DataFrame) -> None:
    """Rewrite the months of a table that hold rows of learners in ``gone``; ``months`` has the counts of each."""
    scope = [month for month, (_, erased) in months.items() if erased]
    if scope:
        held = F.struct(*PARTITION_COLS).isin([F.struct(F.lit(d), F.lit(p)) for d, p in scope])
        # Months are swapped only when all their new files are written, so the table can be read until then.
        wh.replace_partitions(_without(table.where(held), gone), path, scope, {m for m in scope if months[m][0] > months[m][1]})


# -- copies without identifiers --------------------------------------------------

def learner_keys(spark, secret: str) -> DataFrame:
    """One row with the two padded keys of an HMAC with SHA-256.

    As a table they stay out of query plans, which may be logged or shared.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    pads = tuple(bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C))
    return F.broadcast(spark.createDataFrame([pads], "_inner binary, _outer binary"))


def without_identifiers(table: DataFrame, keys: DataFrame) -> DataFrame:
    """``table`` with learner_key, the HMAC of user_id, in its place and without names and addresses."""
    message = F.coalesce(F.col("user_id").cast("string"), F.lit("")).cast("binary")
    digest = F.unhex(F.sha2(F.concat("_inner", message), 256))
    hidden = {"user_id", "name", "github_handle", "email"}
    return table.join(keys).select(
        F.sha2(F.concat("_outer", digest), 256).alias("learner_key"), *[c for c in table.columns if c not in hidden]
    )


def publish_analyst_copy(tables: dict[str, DataFrame], target: str, secret: str) -> None:
    """Write each table to ``target`` with keys in place of learners' identities.

    Equal user_ids have equal keys in all tables and all runs with the same ``secret``, which
    is not stored; without it neither can be worked out from the other.  Activity tables
    are partitioned by degree and month, of which later runs replace those they bring.
    """
    for name, table in tables.items():
        writer = without_identifiers(table, learner_keys(table.sparkSession, secret)).write.mode("overwrite")
        if name in ACTIVITY_TABLES:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLS)
        writer.parquet(f"{target}/{name}")
