"""Shards of near-equal bytes by k-d tree partitioning over document metadata.

The tree starts with all documents.  Each node is cut at the byte-weighted median of the
dimension in which its documents spread widest, until every leaf is one shard.  Medians
are found in Spark: a histogram of the node's bytes, then finer ones inside the bin that
holds the median.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursetrack.catalog import read_table
from coursetrack.llm.tables import numbered, written

# Each histogram has 2^12 bins of the 2^63 places along a dimension.
BIN_BITS, PLACE_BITS = 12, 63

# A group of equal texts beyond this share of a shard is placed before the tree is cut.
LARGE_GROUP = 0.01


def _placed_groups(points: DataFrame, total: int, shards: int) -> tuple[list[tuple[int, int]], list[int], list[float]]:
    """Shards of large groups of equal texts, the groups that exceed a shard, and the bytes left in each shard.

    There are at most ``shards / LARGE_GROUP`` such groups.  The largest go first, each
    to the shard with most room.
    """
    sizes = points.groupBy("text_id").agg(F.sum("size").alias("held"), F.count("*").alias("n"))
    large = sizes.where((F.col("held") > LARGE_GROUP * total / shards) & (F.col("n") > 1)).orderBy(F.desc("held"), "text_id").collect()
    room, placed, split = [total / shards] * shards, [], []
    for group in large:
        shard = max(range(shards), key=lambda i: room[i])
        if group["held"] > room[shard]:
            split.append(group["text_id"])
        else:
            room[shard] -= group["held"]
            placed.append((group["text_id"], shard))
    return placed, split, room


def _places(points: DataFrame, dimensions: list[str], split: DataFrame) -> DataFrame:
    """Each dimension as whole numbers: 31 bits for the value, 32 to part equal values.

    Equal texts get equal numbers, but for the groups in ``split``, which are spread by doc_id.
    """
    ends = points.agg(*[f(d).alias(f"{n}_{d}") for d in dimensions for n, f in (("min", F.min), ("max", F.max))]).first()
    spread = points.join(F.broadcast(split), "text_id", "left")
    tie = F.xxhash64("text_id", F.when(F.col("split"), F.col("doc_id"))).bitwiseAND(0xFFFFFFFF)
    for d in dimensions:
        low, high = ends[f"min_{d}"] or 0.0, ends[f"max_{d}"] or 0.0
        value = F.floor((F.col(d) - low) / ((high - low) or 1.0) * (2**31 - 1))
        spread = spread.withColumn(d, F.shiftleft(value, 32) + tie)
    return written(spread.drop("split", "text_id"), "shard-points")


def kd_shards(docs: DataFrame, dimensions: dict[str, F.Column], shards: int) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into ``shards`` leaves of near-equal bytes.

    ``dimensions`` are numeric expressions over the text.  Returns doc_id, size (UTF-8
    bytes and 1; 1 for a null text), text_crc32 (0 for a null text) and shard (from 0),
    one row per input row.  Equal texts share a shard wherever they fit into one.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1).cast("long")
    text_crc32 = F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32")
    values = [F.coalesce(e.cast("double"), F.lit(0.0)).alias(d) for d, e in dimensions.items()]
    points = written(docs.select("doc_id", size.alias("size"), text_crc32, F.xxhash64("text").alias("text_id"), *values), "shard-sizes")
    placed, split, room = _placed_groups(points, points.agg(F.sum("size")).first()[0] or 0, shards)
    spark = docs.sparkSession
    whole = points.join(F.broadcast(spark.createDataFrame(placed, "text_id bigint, shard int")), "text_id")
    points = points.join(F.broadcast(spark.createDataFrame(placed, "text_id bigint, shard int")), "text_id", "left_anti")
    # A node is named by its first shard and how many shards it will become; it is cut by the bytes that still fit.
    split = spark.createDataFrame([(g, True) for g in split], "text_id bigint, split boolean")
    points = _places(points, list(dimensions), split).withColumn("shard", F.lit(0)).withColumn("shards", F.lit(shards))
    room_before = F.array(*[F.lit(float(sum(room[:i]))) for i in range(shards + 1)])
    fits = lambda first, count: room_before[F.col("shard") + first + count] - room_before[F.col("shard") + first]
    places = F.array(*dimensions)
    for _ in range(ceil(log2(shards)) if shards > 1 else 0):
        spreads = [F.max(d) - F.min(d) for d in dimensions]
        nodes = points.where("shards > 1").groupBy("shard", "shards").agg(F.sum("size").alias("total"), F.array(*spreads).alias("spreads"))
        widest = "int(array_position(spreads, array_max(spreads)) - 1) AS axis"
        half = F.expr("shards div 2")
        target = F.col("total") * fits(F.lit(0), half) / F.greatest(fits(F.lit(0), F.col("shards")), F.lit(1.0))
        nodes = nodes.select("shard", F.expr(widest), target.alias("target"), F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("before"))
        nodes = written(nodes, "shard-nodes", shards)
        for shift in range(PLACE_BITS - BIN_BITS, 0, -BIN_BITS):
            at = points.join(nodes.drop("after"), "shard").withColumn("bin", F.shiftright(places[F.col("axis")] - F.col("low"), shift))
            inside = F.col("bin").between(0, (1 << BIN_BITS) - 1)
            bins = at.where(inside).groupBy("shard", "axis", "target", "low", "before", "bin").agg(F.sum("size").alias("held"))
            so_far = F.sum("held").over(Window.partitionBy("shard").orderBy("bin"))
            bins = bins.withColumn("after", F.col("before") + so_far).where("after >= target")
            node = F.struct(
                "axis", "target", (F.col("low") + F.shiftleft("bin", shift)).alias("low"), (F.col("after") - F.col("held")).alias("before"), "after"
            )
            nodes = written(bins.groupBy("shard").agg(F.min_by(node, "bin").alias("node")).select("shard", "node.*"), "shard-nodes", shards)
        # The last bin goes to the side that leaves the cut nearest to the target.
        cut = F.col("low") + F.when(F.col("after") - F.col("target") < F.col("target") - F.col("before"), 1 << shift).otherwise(0)
        upper = F.coalesce(places[F.col("axis")] >= cut, F.lit(False))
        points = written(
            points.join(nodes, "shard", "left")
            .withColumn("upper", upper)
            .withColumns({"shard": F.when(F.col("upper"), F.col("shard") + half).otherwise(F.col("shard")).cast("int"),
                          "shards": F.when(F.col("upper"), F.col("shards") - half).when(F.col("shards") > 1, half).otherwise(1).cast("int")})
            .select(*points.columns),
            "shard-points",
        )
    columns = ["doc_id", "size", "text_crc32", "shard"]
    return points.select(*columns).union(whole.select(*columns))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Eight shards of all documents with near-equal bytes, and each row's place in its shard."""
    dimensions = {
        "length": F.ln(F.char_length("text") + 1),
        "wide_letters": F.octet_length("text") / F.greatest(F.char_length("text"), F.lit(1)),
    }
    shards = kd_shards(read_table(spark, base, "documents"), dimensions, shards=8)
    placed = numbered(shards, "shard", ["doc_id", "text_crc32"], "slot")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
