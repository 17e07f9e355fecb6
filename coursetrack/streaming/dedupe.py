"""Pass each distinct section feedback row on exactly once, however late it arrives.

``dropDuplicates`` over every column keeps the rows seen so far in the
state store (no watermark, since a copy may arrive at any time); the file
sink commits output together with the checkpoint, so a restart emits no row
twice.  For very large streams use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from coursetrack.schemas import SECTION_REVIEWS
from coursetrack.streaming import arriving

SECTION_REVIEWS_SCHEMA = SECTION_REVIEWS


def start_feedback_dedupe(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
    glob: str = "*.parquet", max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    reviews = arriving(spark, source_dir, glob, SECTION_REVIEWS_SCHEMA, max_files_per_trigger)
    distinct = reviews.dropDuplicates(SECTION_REVIEWS_SCHEMA.names)
    writer = (distinct.writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
