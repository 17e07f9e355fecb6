"""Structured Streaming jobs: running totals, de-duplication, file ingestion.

All of them use a checkpoint location for progress, so a stopped query
resumes where it ended; sinks are either Spark's exactly-once file sink or
``foreachBatch`` writers that overwrite a folder named by the batch id, so
a re-run batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def arriving(spark: SparkSession, source_dir: str, glob: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files and tables of ``source_dir`` whose names match ``glob``.

    A table may be one file or a folder of files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In braces a plain name is a pattern too; a stream takes a path that isn't one for a folder.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{glob}}}")
