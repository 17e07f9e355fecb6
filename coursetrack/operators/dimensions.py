"""Dimension snapshots: loading, comparing with the loaded dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrack.functions.text import clean_text
from coursetrack.operators.quarantine import rows_where, tag_csv_load
from coursetrack.schemas import DATASETS
from coursetrack.sources.landing import DIMENSION_FOLDER, landing_files, select_files


def tag_snapshot(landing: DataFrame, dataset: str = "users_dim") -> DataFrame:
    """Every record of the dimension's snapshot files (latest uploads), typed and tagged."""
    files = select_files(landing_files(landing), path_prefix=f"{DIMENSION_FOLDER}/{dataset}-")
    return tag_csv_load(landing, dataset, files)


def snapshot_rows(tagged: DataFrame, dataset: str = "users_dim") -> DataFrame:
    """Accepted snapshot rows in the dimension's column order, repeats kept."""
    return rows_where(tagged, F.col("err_code").isNull(), DATASETS[dataset].names)


def learner_snapshot_diff(snapshot: DataFrame, learners: DataFrame) -> DataFrame:
    """new / removed / conflict / changed / same per learner, with the changed columns.

    Both sides are compared as they would be loaded: blank text is NULL and
    text is cut to the column width.  A snapshot holding one id on differing
    rows is a conflict.  Both sides are reduced to one row per id by an
    aggregate before the full outer join on ``user_id``.
    """
    cols = [c for c in DATASETS["users_dim"].names if c != "user_id"]
    cleaned = learners.select("user_id", *[clean_text(F.col(c)).alias(c) for c in cols])
    snap = snapshot.groupBy("user_id").agg(
        F.min(F.struct(*cols)).alias("_lo"), F.max(F.struct(*cols)).alias("_hi")
    ).select("user_id", F.col("_lo").alias("_s"), (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict"))
    old = cleaned.select("user_id", F.struct(*cols).alias("_o"))
    j = snap.join(old, "user_id", "full")
    differs = F.filter(
        F.array(*[F.when(~F.col(f"_s.{c}").eqNullSafe(F.col(f"_o.{c}")), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("_o").isNull(), F.lit("new"))
        .when(F.col("_s").isNull(), F.lit("removed"))
        .when(F.col("_conflict"), F.lit("conflict"))
        .when(F.size(differs) > 0, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return j.select(
        "user_id", change.alias("change"),
        F.when(change == "changed", differs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
