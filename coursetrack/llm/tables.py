"""Written intermediate tables and text batches shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetrack.config import run_dir

# Characters handled at once inside a task; bounds what a long batch needs in memory.
CHARS_PER_SLICE = 2_000_000


# Rows of a small table that one task handles with ease.
ROWS_PER_TASK = 250_000


def written(df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back.

    This cuts the lineage: a lost executor costs the running tasks, not the
    steps before them.  ``rows`` is the most that ``df`` can have, if known; few
    rows are then handled by few tasks.
    """
    if rows is not None:
        df = df.coalesce(1 + rows // ROWS_PER_TASK)
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(texts: list[str], most: int = CHARS_PER_SLICE) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts holding about ``most`` characters each."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def numbered(rows: DataFrame, group: str, order: list[str], name: str, rows_per_bucket: int = 50_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps, as column ``name``.

    Each group is spread over hash buckets, numbered within a bucket and shifted by the
    sizes of the buckets before it, so that a group holding most rows is no single task.
    ``group`` must not be null; ``order`` identifies a row.
    """
    buckets = max(1, -(-rows.count() // rows_per_bucket))
    keyed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = keyed.groupBy(group, "_bucket").agg(F.count("*").alias("_rows")).select(
        group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift")
    )
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return keyed.join(shifts, [group, "_bucket"]).withColumn(name, within - 1 + F.col("_shift")).drop("_bucket", "_shift")


def positions(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 in the given order (null first), as column ``name``.

    The table is sorted as a whole, so a group that holds most rows lies in many tasks; each
    task's rows are then shifted by those that its groups have in earlier ones.
    """
    by = [group, *order]
    # Long texts take part in the order, but only their starts choose the task.
    short = [F.left(c, F.lit(64)) if rows.schema[c].dataType.simpleString() == "string" else F.col(c) for c in by]
    ordered = rows.repartitionByRange(*short).sortWithinPartitions(*short, *by).withColumn("_at", F.monotonically_increasing_id())
    ordered = written(ordered, "ordered-rows")
    task = F.shiftright("_at", 33)
    starts = ordered.groupBy(F.col(group).alias("_of"), task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy("_of").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_shift", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    same = F.col(group).eqNullSafe(F.col("_of")) & (task == F.col("_task"))
    return ordered.join(starts, same).withColumn(name, F.col("_at") - F.col("_first") + F.col("_shift")).select(*rows.columns, name)
