"""Near-duplicate embeddings by random-hyperplane hashing.

The signs of a vector's products with random planes are its bucket in a table.  Vectors at
a small angle share a bucket in at least one of several tables with a probability that sets
the number of tables.  Pairs that meet in a bucket are verified by exact cosine, each in
the first table where they meet, and linked vectors form connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrack.catalog import read_table
from coursetrack.llm.graph import connected_components, local_roots
from coursetrack.llm.tables import written

# Vectors that a bucket should hold, and those on a side of a tile of a larger one.
BUCKET, TILE = 512, 1024


def table_shape(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Planes per table and number of tables that find a pair at ``cosine`` with ``recall``."""
    planes = max(1, min(31, ceil(log2(max(1, vectors) / BUCKET)))) if vectors > BUCKET else 1
    together = (1 - acos(cosine) / pi) ** planes
    return planes, ceil(log(1 - recall) / log(1 - together))


def _hashed(planes: int, tables: int, with_vectors: bool):
    """A row per vector and table: bucket, and what verification needs."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = 1 << np.arange(planes)
        for batch in batches:
            arrays = batch.column("embedding")
            vectors = np.array(arrays.to_pylist(), np.float64).reshape(len(batch), -1)
            normals = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], planes * tables))
            keys = ((vectors @ normals > 0).reshape(len(batch), tables, planes) @ bits).astype(np.int64)
            table = np.tile(np.arange(tables), len(batch))
            row = np.repeat(np.arange(len(batch)), tables)
            bucket = (table.astype(np.int64) << 32) + keys.ravel()
            columns = {"bucket": pa.array(bucket)}
            if with_vectors:
                columns |= {name: batch.column(name).take(pa.array(row)) for name in ("vec_id", "copies", "embedding")}
                columns["keys"] = pa.array([k.astype(np.int32).tobytes() for k in keys], pa.binary()).take(pa.array(row))
            yield pa.RecordBatch.from_pydict(columns)

    return sign


def _links(cosine: float):
    """Links of the vectors of one tile: per vector their number, and the first one reached."""

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = vectors @ vectors.T >= cosine
        np.fill_diagonal(linked, False)
        names = rows["vec_id"].to_numpy()
        root = local_roots(len(rows), *np.nonzero(np.triu(linked)))
        side, (low, high) = rows["own"].to_numpy(), rows[["low", "high"]].iloc[0]
        if low != high:
            linked &= side[:, None] != side
        if linked.any():
            keys = np.stack([np.frombuffer(k, np.int32) for k in rows["keys"]])
            for earlier in keys.T[: rows["bucket"].iloc[0] >> 32]:
                linked &= earlier[:, None] != earlier
        return pd.DataFrame({"vec_id": names, "links": linked @ rows["copies"].to_numpy(), "root": names[root]})[(root != np.arange(len(rows))) | linked.any(axis=1)]

    return verify


def near_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.999) -> DataFrame:
    """Links and components of vectors with at least ``cosine`` between them.

    ``vectors`` has vec_id and embedding (an array of floats or doubles).  Returns vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id reachable) and
    kept (the vector names its component), one row per input row.  ``recall`` is the chance
    to find a pair right at the threshold; closer pairs are found more surely.  Vectors
    that are null, empty, zero or hold a null or non-finite value link with nothing, nor do
    vectors of different lengths.  Equal vectors are compared once and count each.
    """
    rows = vectors.select("vec_id", "embedding")
    usable = F.expr(
        "coalesce(forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(embedding, x -> x <> 0), false)"
    )
    distinct = rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = written(distinct, "distinct-vectors")
    lengths = [(r.length, r.n) for r in distinct.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n")).collect()]
    results = []
    for length, n in lengths:
        planes, tables = table_shape(n, cosine, recall)
        same = distinct.where(F.size("embedding") == length).select(F.col("first").alias("vec_id"), "copies", "embedding")
        sizes = same.select("embedding").mapInArrow(_hashed(planes, tables, False), "bucket bigint").groupBy("bucket").count()
        large = written(sizes.where(F.col("count") > TILE).select("bucket", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")), "large-buckets")
        kind = same.schema["embedding"].dataType.simpleString()
        hashed = same.mapInArrow(_hashed(planes, tables, True), f"bucket bigint, vec_id bigint, copies bigint, embedding {kind}, keys binary")
        tiles = F.coalesce("tiles", F.lit(1))
        placed = hashed.join(large, "bucket", "left").withColumn("own", F.pmod(F.xxhash64("vec_id"), tiles).cast("int"))
        placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        placed = placed.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("tiles", "other")
        results.append(placed.groupBy("bucket", "low", "high").applyInPandas(_links(cosine), "vec_id bigint, links bigint, root bigint"))
    if not results:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    found = written(found, "vector-links")
    components = connected_components(found.selectExpr("vec_id AS a", "root AS b"))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "first")
    groups = distinct.join(counts, "first", "left").join(components.withColumnRenamed("node", "first"), "first", "left")
    groups = written(groups.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")), "vector-groups")
    joined = rows.join(groups, "embedding", "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))


def embedding_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95."""
    return near_vectors(read_table(spark, base, "embeddings"))
