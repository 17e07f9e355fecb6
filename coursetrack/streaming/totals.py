"""Running totals of video activity per degree and month file, as the log streams in.

No watermark is used: a row counts in its period whenever it arrives.
Each micro-batch writes its partial counts and its distinct
(degree, period, learner) set under ``batch=<id>``; the totals are the sum
of the partials and the distinct count over the learner sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursetrack.plans.warehouse import Warehouse
from coursetrack.schemas import VIDEO_VIEWS
from coursetrack.streaming import arriving

VIDEO_VIEWS_SCHEMA = VIDEO_VIEWS


def start_video_totals(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
    glob: str = "*.parquet", max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start the totals stream over Parquet files of the video log under ``source_dir``."""
    stream = arriving(spark, source_dir, glob, VIDEO_VIEWS_SCHEMA, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("degree", "period").agg(
            F.count(F.lit(1)).alias("view_rows"), F.sum("views_per_user").alias("total_views")
        )
        learners = batch.select("degree", "period", "user_id").distinct()
        partial.write.mode("overwrite").parquet(f"{out_dir}/partials/batch={batch_id}")
        learners.write.mode("overwrite").parquet(f"{out_dir}/learners/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def video_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals per degree and period from everything the stream has written."""
    out = Warehouse(spark, out_dir)  # before the first batch both tables read as empty
    partials = out.read(f"{out_dir}/partials", "degree string, period date, view_rows bigint, total_views bigint")
    learners = out.read(f"{out_dir}/learners", "degree string, period date, user_id bigint")
    sums = partials.groupBy("degree", "period").agg(
        F.sum("view_rows").alias("view_rows"), F.sum("total_views").alias("total_views")
    )
    distinct = learners.distinct().groupBy("degree", "period").agg(F.count(F.lit(1)).alias("learners"))
    return sums.join(distinct, ["degree", "period"], "left").select(
        "degree", "period", "view_rows", F.coalesce("learners", F.lit(0)).cast("long").alias("learners"),
        "total_views",
    )
