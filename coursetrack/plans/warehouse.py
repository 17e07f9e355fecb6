"""A folder of Parquet tables on shared storage.

Layout under ``root``:

* ``tables/<name>``   activity and dimension tables; activity tables are
  partitioned by ``degree`` and ``period`` so a month can be replaced alone;
* ``errors/<dataset>`` open rejects of each dataset, partitioned the same way;
* ``marts/<name>``    reports, partitioned by ``degree``;
* ``published/<name>/v=<n>`` whole-table versions for tables that are
  replaced as a unit (the highest committed version is current);
* ``blocks/<name>``   tables replaced block by block, with the list of current blocks;
* ``loads``           one ledger row per loaded (dataset, degree, period);
* ``staging/<load>``  validated records of one load while it is written out,
  removed when the load ends.

Month partitions are replaced with dynamic partition overwrite, which
writes new files first and swaps partitions at commit; a month whose new
content is empty is overwritten with an empty file so stale rows cannot
survive a reload.  Tables are always read with their explicit schema.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PARTITION_COLS = ("degree", "period")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, set[str]] = {}  # writes of this object, by table
        self._filled: set[str] = set()  # partition folders that this object wrote

    # -- paths ------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def errors_path(self, dataset: str) -> str:
        return f"{self.root}/errors/{dataset}"

    def mart_path(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    def published_path(self, name: str) -> str:
        return f"{self.root}/published/{name}"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/loads"

    def staging_path(self, load_id: str) -> str:
        return f"{self.root}/staging/{load_id}"

    def remove_staging(self, path: str) -> None:
        """Remove a staging folder this warehouse created for one load."""
        if not path.startswith(f"{self.root}/staging/"):
            raise ValueError(f"not a staging folder of this warehouse: {path}")
        fs, p = _hadoop_fs(self.spark, path)
        fs.delete(p, True)

    # -- reading ----------------------------------------------------------
    def read(self, path: str, schema: StructType | str) -> DataFrame:
        """A table by path with its schema; an absent table reads as empty."""
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    def exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    # -- writing ----------------------------------------------------------
    def create_table(self, path: str, schema: StructType, partition_cols=PARTITION_COLS,
                     reset: bool = False) -> None:
        """Create an empty table; with ``reset`` an existing one is replaced by an empty one."""
        if reset or not self.exists(path):
            empty = self.spark.createDataFrame([], schema)
            (empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy(*partition_cols).parquet(path))

    def replace_partitions(self, df: DataFrame, path: str, scope: list[tuple],
                           present: set[tuple] | None = None,
                           partition_cols=PARTITION_COLS) -> None:
        """Replace exactly the partitions in ``scope`` with the rows of ``df``.

        Partitions of ``scope`` that ``df`` leaves empty are overwritten with
        an empty file; partitions outside ``scope`` are untouched.  Callers
        that already counted ``df`` per partition pass the non-empty ones as
        ``present``; otherwise they are found with a distinct.
        """
        if present is None:
            present = {tuple(r) for r in df.select(*partition_cols).distinct().collect()}
        if present:
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy(*partition_cols).parquet(path))
            self._filled |= {f"{path}/{_partition_folder(partition_cols, values)}" for values in present}
        data_schema = StructType([f for f in df.schema.fields if f.name not in partition_cols])
        for values in scope:
            if tuple(values) in present:
                continue
            folder = _partition_folder(partition_cols, values)
            # Only a partition left from an earlier load can hold stale rows.
            if self.exists(f"{path}/{folder}"):
                self.spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/{folder}")

    def remove_partition(self, path: str, partition_cols: tuple[str, ...], values: tuple) -> None:
        """Remove a partition if this object wrote it; others stay for the storage's own clean-up."""
        folder = f"{path}/{_partition_folder(partition_cols, values)}"
        if folder in self._filled:
            fs, p = _hadoop_fs(self.spark, folder)
            fs.delete(p, True)
            self._filled.discard(folder)

    def append(self, df: DataFrame, path: str, partition_cols=PARTITION_COLS) -> None:
        df.write.mode("append").partitionBy(*partition_cols).parquet(path)

    # -- whole-table versions ---------------------------------------------
    def publish(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new version of ``name``; it becomes current only once committed.

        A failing query leaves no committed version behind, so readers keep
        seeing the previous one.
        """
        path = f"{self.published_path(name)}/v={_stamp()}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def current(self, name: str, schema: StructType) -> DataFrame:
        """The latest committed version of a published table (empty if none)."""
        base = self.published_path(name)
        if not self.exists(base):
            return self.spark.createDataFrame([], schema)
        fs, p = _hadoop_fs(self.spark, base)
        versions = []
        for status in fs.listStatus(p):
            child = status.getPath()
            name_ = child.getName()
            if status.isDirectory() and name_.startswith("v=") and fs.exists(
                self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")
            ):
                versions.append(name_)
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{base}/{max(versions)}")

    def publish_report(self, name: str, report: DataFrame) -> None:
        """Replace a report table; its rows keep the order that the query gave them."""
        self.publish(name, report.withColumn("_place", F.monotonically_increasing_id()))

    def report(self, name: str, schema: StructType) -> DataFrame:
        """The current version of a report table, in order."""
        return self.current(name, StructType([*schema.fields, StructField("_place", LongType())])).orderBy("_place").drop("_place")

    # -- tables replaced block by block ------------------------------------
    def _current_blocks(self, name: str) -> DataFrame:
        """The write that holds each block now, a row for each: block, write, upto."""
        writes = self.read(f"{self.root}/blocks/{name}/writes", "block bigint, write string, upto bigint")
        return writes.groupBy("block").agg(F.max("write").alias("write"), F.max_by("upto", "write").alias("upto"))

    def compacted(self, name: str) -> DataFrame:
        """The blocks of a table and the last batch that each holds: block, upto."""
        return F.broadcast(self._current_blocks(name).select("block", "upto"))

    def blocks(self, name: str, schema: str, with_file: bool = False) -> DataFrame:
        """The current rows of a table that is replaced in blocks, with their ``block`` and, if asked, ``stored_file``."""
        rows = self.read(f"{self.root}/blocks/{name}/rows", f"{schema}, write string, block bigint")
        if with_file:
            rows = rows.withColumn("stored_file", F.input_file_name())
        return rows.join(F.broadcast(self._current_blocks(name)), ["write", "block"], "left_semi").select(*[c for c in rows.columns if c != "write"])

    def replace_blocks(self, name: str, rows: DataFrame, blocks: list[int], upto: int | None = None,
                       rows_per_file: int = 0) -> None:
        """Replace the given blocks of a table by ``rows``, which names its ``block``.

        ``upto`` is noted with the blocks.  With ``rows_per_file`` (0: no limit) the caller has
        spread the rows over tasks, and no file gets more.

        The rows are written beside the old ones, and become current with one more file that
        lists the blocks; a stop before that changes nothing.  Of the replaced rows, those that
        this warehouse object wrote are then removed.
        """
        write = _stamp()
        replaced = [] if name not in self._written else [
            (r["write"], r["block"]) for r in self._current_blocks(name).where(F.col("block").isin(blocks)).collect()
        ]
        folder = f"{self.root}/blocks/{name}"
        spread = rows if rows_per_file else rows.hint("rebalance", "block")
        spread.write.option("maxRecordsPerFile", rows_per_file).partitionBy("block").parquet(f"{folder}/rows/write={write}")
        self.spark.createDataFrame([(b, write, upto) for b in blocks], "block bigint, write string, upto bigint").coalesce(1).write.mode("append").parquet(f"{folder}/writes")
        for old, block in replaced:
            if old in self._written[name]:
                fs, path = _hadoop_fs(self.spark, f"{folder}/rows/write={old}/block={block}")
                fs.delete(path, True)
        self._written.setdefault(name, set()).add(write)

    # -- row count checks -------------------------------------------------
    def record_checks(self, counts: dict[str, int]) -> None:
        """Append (table_name, row_count, passed) rows; a table with no rows fails its check."""
        rows = [(name, int(n), int(n) > 0) for name, n in sorted(counts.items())]
        self.spark.createDataFrame(rows, "table_name string, row_count bigint, passed boolean").withColumn(
            "checked_at", F.current_timestamp()
        ).write.mode("append").parquet(f"{self.root}/checks")

    def checks(self) -> DataFrame:
        """The last row-count check of each table: table_name, row_count, passed."""
        schema = StructType.fromDDL("table_name string, row_count bigint, passed boolean, checked_at timestamp")
        last = self.read(f"{self.root}/checks", schema).groupBy("table_name").agg(
            F.max_by(F.struct("row_count", "passed"), "checked_at").alias("last")
        )
        return last.select("table_name", "last.*")

    def failed_checks(self) -> set[str]:
        """Tables whose last row-count check failed; reports that read them must wait."""
        return {r["table_name"] for r in self.checks().where("NOT passed").collect()}

    # -- load ledger ------------------------------------------------------
    def record_loads(self, counts: DataFrame, load_id: str) -> None:
        """Append (dataset, degree, period, loaded, rejected) rows for one load."""
        stamped = counts.select(
            "dataset", "degree", "period", "loaded", "rejected",
            F.lit(load_id).alias("load_id"), F.current_timestamp().alias("recorded_at"),
        )
        stamped.write.mode("append").parquet(self.ledger_path)


def _stamp() -> str:
    """A name for a new version; later ones sort after earlier ones."""
    return f"t{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}{uuid.uuid4().hex[:6]}"


def _partition_folder(partition_cols, values) -> str:
    return "/".join(f"{c}={_partition_text(v)}" for c, v in zip(partition_cols, values))


def _partition_text(v) -> str:
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    return str(v)
