"""Quarantine of rejected records: reject logs, error tables, repair and replay.

A load tags every record with its first error.  Accepted rows go to the
activity table; rejected ones go to an error table that keeps each field as
text, so a person can correct the text and replay the record without
reading the source files again.  Replayed records leave the error table;
the rest stay open with their error recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrack.schemas import COLUMN_COUNT, DATASETS, Dataset
from coursetrack.sources.landing import landing_files, latest_records, select_files
from coursetrack.sources.records import bind_texts, error_reason, validate_csv

# Loads fail once this many records of one load are rejected.
DEFAULT_REJECT_BUDGET = 100_000


class RejectBudgetExceeded(RuntimeError):
    """Raised before anything is written when a load rejects too many records."""


def load_columns(spec: Dataset) -> list[str]:
    return [*spec.names, "degree", "period", "file_path", "record_no"]


def tag_csv_load(landing: DataFrame, dataset: str, files: DataFrame | None = None) -> DataFrame:
    """Every data record of a dataset's CSV files (latest uploads), typed and tagged."""
    spec = DATASETS[dataset]
    chosen = select_files(landing_files(landing) if files is None else files,
                          datasets=[dataset], formats=["csv"])
    return validate_csv(latest_records(landing, chosen), spec)


def rows_where(df: DataFrame, condition, columns: list) -> DataFrame:
    """The given columns of the rows meeting ``condition``, validation evaluated once.

    A plain filter on the error code would be copied by the optimizer below
    the projection that computes it (and below exchanges), so every record
    would be validated twice.  Keeping each row as a one-element array that
    is emptied when the condition fails, then exploding it, drops the same
    rows without a filter the optimizer could move.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    kept = F.filter(F.array(F.struct(*cols)), lambda _: condition)
    return df.select(F.inline(kept))


def accepted_rows(tagged: DataFrame, spec: Dataset) -> DataFrame:
    """Rows that passed every check, in the loaded table's column order."""
    return rows_where(tagged, F.col("err_code").isNull(), load_columns(spec))


def check_reject_budget(tagged: DataFrame, budget: int = DEFAULT_REJECT_BUDGET) -> int:
    """Count the load's rejects and fail when they reach ``budget``.

    Only the count reaches the driver.  Call it before writing anything so a
    failed load leaves no rows and no rejects behind.
    """
    n = tagged.where(F.col("err_code").isNotNull()).count()
    if n >= budget:
        raise RejectBudgetExceeded(f"{n} rejected records reach the budget of {budget}")
    return n


def error_table(tagged: DataFrame, spec: Dataset) -> DataFrame:
    """Each reject with its record, its fields as text (split and unquoted as the loader does) and its error.

    Empty fields and missing fields are NULL; surplus fields are dropped;
    the text is otherwise kept exactly as written.
    """
    fields = {}
    for i, name in enumerate(spec.names):
        text = F.try_element_at(F.col("_texts"), F.lit(i + 1))
        fields[name] = F.when(text != "", text)
    return rows_where(tagged, F.col("err_code").isNotNull(), [
        "file_path", "record_no", "record", *[v.alias(k) for k, v in fields.items()],
        "err_code", "err_reason", "degree", "period",
    ])


def coerce_types(tagged: DataFrame, spec: Dataset) -> DataFrame:
    """Well-formed records (right field count) converted, failures as NULL plus their names."""
    return rows_where(tagged, F.col("_n") == len(spec.columns), [
        "file_path", "record_no", *spec.names, F.col("_failed").alias("failed")
    ])


def corrections_frame(spark, corrections: list[tuple[str, int, str, str | None]]) -> DataFrame:
    """A correction list (file_path, record_no, column, new_text) as a DataFrame, keeping list order."""
    rows = [(p, int(r), c, t, i) for i, (p, r, c, t) in enumerate(corrections)]
    return spark.createDataFrame(
        rows, "file_path string, record_no bigint, column string, new_text string, seq bigint"
    )


def repair_errors(errors: DataFrame, corrections: DataFrame, spec: Dataset) -> DataFrame:
    """Replace the named fields' text of open rejects; the last correction of a field wins.

    ``corrections`` has columns file_path, record_no, column, new_text and
    seq (list order).  Corrections naming no open reject are ignored; error
    codes stay as they are until a replay.
    """
    last = corrections.groupBy("file_path", "record_no", "column").agg(
        F.max_by(F.struct("new_text"), "seq").alias("fix")
    )
    wide = last.groupBy("file_path", "record_no").agg(
        *[F.max(F.when(F.col("column") == c, F.col("fix"))).alias(f"_fix_{c}") for c in spec.names]
    )
    joined = errors.join(wide, ["file_path", "record_no"], "left")
    return joined.withColumns({
        c: F.when(F.col(f"_fix_{c}").isNotNull(), F.col(f"_fix_{c}.new_text")).otherwise(F.col(c))
        for c in spec.names
    }).drop(*[f"_fix_{c}" for c in spec.names])


def revalidate_errors(errors: DataFrame, spec: Dataset) -> DataFrame:
    """Re-run the load rules on (repaired) error-table text.

    Records rejected for their field count stay rejected as they are; for the
    others the code is recomputed and typed values are attached.
    """
    texts = [F.col(c) for c in spec.names]
    values, code, _ = bind_texts(texts, F.lit(len(spec.columns)), spec)
    new_code = F.when(F.col("err_code") == COLUMN_COUNT, F.lit(COLUMN_COUNT)).otherwise(code)
    return errors.withColumns({f"_v_{k}": v for k, v in values.items()}).withColumn(
        "_new_code", new_code
    )


def replayed_rows(revalidated: DataFrame, spec: Dataset) -> DataFrame:
    """Repaired rejects that now pass, as activity rows (with file_path and record_no)."""
    return revalidated.where(F.col("_new_code").isNull()).select(
        *[F.col(f"_v_{c}").alias(c) for c in spec.names], "degree", "period", "file_path", "record_no"
    )


def still_open(revalidated: DataFrame, spec: Dataset) -> DataFrame:
    """Rejects that still fail after repair, with their recomputed code."""
    return revalidated.where(F.col("_new_code").isNotNull()).select(
        "file_path", "record_no", "record", *spec.names,
        F.col("_new_code").alias("err_code"), error_reason(F.col("_new_code")).alias("err_reason"),
        "degree", "period",
    )


def views_per_user_fixes(errors: DataFrame) -> DataFrame:
    """The standard correction of video log rejects: a views field written '2.0' becomes '2'."""
    return errors.where(F.col("views_per_user") == "2.0").select(
        "file_path", "record_no", F.lit("views_per_user").alias("column"),
        F.lit("2").alias("new_text"), F.lit(0).cast("long").alias("seq"),
    )


def tag_json_lines_load(landing: DataFrame, dataset: str = "mentor_activity",
                        files: DataFrame | None = None) -> DataFrame:
    """Every record of a dataset's JSON-lines files (latest uploads), typed and tagged."""
    from coursetrack.sources.records import validate_json_lines

    chosen = select_files(landing_files(landing) if files is None else files,
                          datasets=[dataset], formats=["json"])
    return validate_json_lines(latest_records(landing, chosen), DATASETS[dataset])


def tag_columnar_load(landing: DataFrame, dataset: str = "project_feedback",
                      files: DataFrame | None = None) -> DataFrame:
    """Every row of a dataset's column-oriented JSON files (latest uploads), typed and tagged."""
    from coursetrack.sources.records import validate_json_columnar

    chosen = select_files(landing_files(landing) if files is None else files,
                          datasets=[dataset], formats=["json"])
    return validate_json_columnar(latest_records(landing, chosen), DATASETS[dataset])


def first_accepted(tagged: DataFrame, spec: Dataset, limit: int | None = None) -> DataFrame:
    """Accepted rows, optionally only the first ``limit`` in (file_path, record_no) order."""
    rows = accepted_rows(tagged, spec)
    if limit is not None:
        rows = rows.orderBy("file_path", "record_no").limit(limit)
    return rows
