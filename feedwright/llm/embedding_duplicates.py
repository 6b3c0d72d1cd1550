"""Near-duplicate embeddings by exact comparison within clusters.

Each vector belongs to its nearest cluster. It is also compared with the vectors
of every other cluster that something in range of it could belong to, which
follows from the angle to the border between the two clusters. So no link is
lost, whatever the number of clusters, and clearly separate vectors never meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.components import connected_components
from feedwright.llm.storage import stored
from feedwright.llm.vectors import matrix, usable_vectors
from feedwright.session import read_table

LEAST_COSINE = 0.95
#: Vectors on each side of a comparison; a larger cluster is split into parts.
SHARD_SIZE = 3_000
#: Vectors that the clusters are fitted to.
SAMPLE_SIZE = 20_000
_MOST_CLUSTERS = 1_000
_ROUNDS = 6
_QUERIES_AT_ONCE = 500
#: Allowance for rounding when a vector's distance to a border is measured.
_ROUNDING = 1e-9


def _unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _sample(vectors: DataFrame, count: int) -> np.ndarray:
    """About ``SAMPLE_SIZE`` vectors of length 1, chosen by a hash of the id."""
    draw = F.pmod(F.xxhash64("id", F.lit("clusters")), F.lit(1_000_000)) / 1_000_000
    return _unit(matrix(vectors.where(draw < SAMPLE_SIZE / max(count, 1)).orderBy("id").select("vector").toArrow()["vector"]))


def cluster_centres(points: np.ndarray, clusters: int) -> np.ndarray:
    """Spherical k-means."""
    centres = points[np.random.default_rng(7).permutation(len(points))[:clusters]]
    for _ in range(_ROUNDS):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        filled = np.linalg.norm(sums, axis=1) > 0
        centres[filled] = _unit(sums[filled])
    return centres


def _clusters_in_reach(centres: np.ndarray) -> Column:
    """A vector's ``own`` cluster, the nearest, and all ``clusters`` up to that number that vectors in range of it can belong to."""
    gaps = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    widest = np.sqrt(1 - LEAST_COSINE ** 2)

    @F.arrow_udf("struct<own:int,clusters:array<int>>")
    def in_reach(vectors: pa.Array) -> pa.Array:
        points = matrix(pa.chunked_array([vectors]))
        scores = _unit(points) @ centres.T if len(points) else np.zeros((0, len(centres)))
        own = scores.argmax(axis=1)
        # A vector in range is at most this far beyond the plane between the two centres.
        near = scores.max(axis=1, keepdims=True) - scores <= widest * gaps[own] + _ROUNDING
        near &= np.arange(len(centres)) <= own[:, None]
        ends = np.append(0, np.cumsum(near.sum(axis=1)))
        clusters = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(near)[1], pa.int32()))
        return pa.StructArray.from_arrays([pa.array(own, pa.int32()), clusters], names=["own", "clusters"])

    return in_reach("vector")


def _links_in_shard(members: pa.Table, asking: pa.Table) -> pa.Table:
    """Links of the cluster's own vectors (``asking``) with its members; two own vectors are linked once."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if len(members) and len(asking):
        ids, queries = members["id"].to_numpy(), asking["query"].to_numpy()
        visiting = members["visiting"].to_numpy()
        points, directions = _unit(matrix(members["vector"])), _unit(matrix(asking["vector"]))
        for low in range(0, len(queries), _QUERIES_AT_ONCE):
            row, node = np.nonzero(directions[low:low + _QUERIES_AT_ONCE] @ points.T >= LEAST_COSINE)
            a, b = queries[low + row], ids[node]
            once = visiting[node] | (a > b)
            found.append((np.maximum(a, b)[once], np.minimum(a, b)[once]))
    return pa.table([np.concatenate(part) for part in zip(*found, strict=True)], names=["a", "b"])


def _links(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """All pairs (a, b), a > b, of vectors in range of each other."""
    placed = stored(vectors.select("id", "vector", _clusters_in_reach(centres).alias("place"))
                    .select("id", "vector", "place.*"), "places")
    members = placed.select("id", "vector", "own", F.explode("clusters").alias("cluster"))
    sizes = (members.groupBy("cluster")
             .agg(F.ceil(F.count("*") / SHARD_SIZE).alias("parts"),
                  F.ceil(F.count_if(F.col("own") == F.col("cluster")) / SHARD_SIZE).alias("splits"))
             .where("splits > 0"))
    sizes = F.broadcast(stored(sizes, "cluster_sizes"))

    # Each split of a cluster's own vectors meets each part of its members.
    def some(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), count)

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    members = members.join(sizes, "cluster").select(
        "cluster", some("parts").alias("part"), every("splits").alias("split"), "id", "vector",
        (F.col("own") != F.col("cluster")).alias("visiting"))
    asking = placed.withColumnRenamed("own", "cluster").join(sizes, "cluster").select(
        F.col("cluster").alias("cluster"), every("parts").alias("part"), some("splits").alias("split"),
        F.col("id").alias("query"), F.col("vector").alias("vector"))
    keys = ["cluster", "part", "split"]
    return stored(members.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(_links_in_shard, "a long, b long"), "links")


def embedding_duplicates(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Links between embeddings with a cosine of 0.95 or more, and their connected groups.

    Returns a row for each input row: the id, ``n_links`` (other ids in range),
    ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether that is the row's own id). Equal vectors are linked and searched
    for once. A vector that is null, zero, of unusual length or with null or
    non-finite components has no links.
    """
    usable = usable_vectors(rows, id_column, vector_column)
    vectors = stored(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct_vectors")
    count = vectors.count()
    sample = _sample(vectors, count)
    if len(sample):
        links = _links(vectors, cluster_centres(sample, min(-(-count // SHARD_SIZE), _MOST_CLUSTERS)))
    else:
        links = rows.sparkSession.createDataFrame([], "a long, b long")

    both = links.union(links.select("b", "a")).toDF("id", "other")
    others = (both.join(vectors.select(F.col("id").alias("other"), "copies"), "other")
              .groupBy("id").agg(F.sum("copies").alias("others")))
    found = (vectors.join(others, "id", "left").join(connected_components(links), "id", "left")
             .select(F.col("vector").alias("__vector"),
                     (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    own = F.col(id_column).cast("long")
    return (rows.select(id_column, F.col(vector_column).cast("array<double>").alias("__vector"))
            .join(found, "__vector", "left")
            .select(id_column, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", own).alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return embedding_duplicates(read_table(spark, tables_dir, "embeddings"))
