"""The landing area: uploaded files as rows of records.

``landing_records`` holds one row per record of an uploaded file
(``file_path``, ``record_no``, ``record``, ``arrived_at``).  A file is all
rows sharing a path and an upload time; a later upload of a path replaces
the earlier one.  Paths look like ``{degree}/{year}/{month}/{dataset}-*.{ext}``
for activity files (month not zero-padded) and
``dimension_tables/{dataset}-*.csv`` for dimension snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrack.operators.joins import broadcast_if_small

DIMENSION_FOLDER = "dimension_tables"

_ACTIVITY_PATH = r"^([^/]+)/([0-9]{1,4})/([0-9]{1,2})/[^/]+$"


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def path_fields(path: Column) -> dict[str, Column]:
    """Dataset, degree, period and format encoded in a landing path.

    Degree and period are NULL for dimension snapshots; the dataset is the
    file name up to the first ``-`` (or up to the extension).
    """
    name = file_name(path)
    is_dim = path.startswith(DIMENSION_FOLDER + "/")
    year = F.regexp_extract(path, _ACTIVITY_PATH, 2)
    month = F.regexp_extract(path, _ACTIVITY_PATH, 3)
    period = F.try_to_date(F.concat_ws("-", year, month, F.lit("1")), "yyyy-M-d")
    return {
        "dataset": F.regexp_extract(name, r"^([^-.]*)", 1),
        "degree": F.when(~is_dim & path.rlike(_ACTIVITY_PATH), F.regexp_extract(path, _ACTIVITY_PATH, 1)),
        "period": F.when(~is_dim & path.rlike(_ACTIVITY_PATH), period),
        "format": F.lower(F.regexp_extract(name, r"\.([^./]+)$", 1)),
    }


# Files whose list, at some 200 bytes each, is still cheap to send to every executor.
BROADCAST_FILES = 200_000


def landing_files(landing: DataFrame) -> DataFrame:
    """One row per path: its latest upload time and what the path says.

    The per-path maximum is an ordinary aggregate, so a file with very many
    records is combined on the map side rather than gathered in one task.
    """
    latest = landing.groupBy("file_path").agg(F.max("arrived_at").alias("arrived_at"))
    return latest.withColumns(path_fields(F.col("file_path")))


def upload_counts(landing: DataFrame) -> DataFrame:
    """Number of distinct uploads per path."""
    return landing.select("file_path", "arrived_at").distinct().groupBy("file_path").agg(
        F.count(F.lit(1)).alias("uploads")
    )


def latest_records(landing: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Records of each path's latest upload, tagged with dataset, degree, period and format.

    ``files`` may restrict the paths (for example to one month or dataset);
    it defaults to every path.  The file table has one short row per path; up to
    ``BROADCAST_FILES`` of them are broadcast, so that the records' text is not
    shuffled for the match.
    """
    files = landing_files(landing) if files is None else files
    meta = files.select("file_path", "arrived_at", "dataset", "degree", "period", "format")
    meta = broadcast_if_small(meta, BROADCAST_FILES)
    return spread_for_parsing(landing).join(meta, ["file_path", "arrived_at"], "inner")


def spread_for_parsing(records: DataFrame) -> DataFrame:
    """Spread records over the cores when the input arrives in fewer splits than cores.

    Parsing and validating text is CPU work per record; a landing table
    stored as a few large row groups would otherwise be parsed by a few
    tasks.  Large inputs already have many splits and are left as they are.
    The hash on (file_path, record_no) keeps the spread deterministic.
    """
    spark = records.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores, "file_path", "record_no")


def select_files(
    files: DataFrame,
    datasets: list[str] | tuple[str, ...] | None = None,
    formats: list[str] | tuple[str, ...] | None = None,
    degrees: list[str] | tuple[str, ...] | None = None,
    months: list[tuple[int, int]] | None = None,
    path_prefix: str | None = None,
) -> DataFrame:
    """Restrict the file table by dataset, format, degree, (year, month) or path prefix."""
    cond = F.lit(True)
    if datasets is not None:
        cond = cond & F.col("dataset").isin(list(datasets))
    if formats is not None:
        cond = cond & F.col("format").isin(list(formats))
    if degrees is not None:
        cond = cond & F.col("degree").isin(list(degrees))
    if months is not None:
        wanted = [f"{y:04d}-{m:02d}-01" for y, m in months]
        cond = cond & F.col("period").cast("string").isin(wanted)
    if path_prefix is not None:
        cond = cond & F.col("file_path").startswith(path_prefix)
    return files.where(cond)


def month_folder(degree: str, year: int, month: int) -> str:
    """The landing folder of one degree and month (month not zero-padded)."""
    return f"{degree}/{year}/{month}/"
