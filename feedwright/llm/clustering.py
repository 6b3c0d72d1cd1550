"""Centroid clustering in exact integers, with Orchard's search for the nearest centroid.

Every centroid has a list of the others, sorted by distance from it. A vector
walks the list of the nearest centroid found so far and jumps to another list as
soon as that list's centroid is nearer. By the triangle inequality no centroid
can be nearer, or as near, once the list is strictly beyond twice the current
distance. Squared distances are whole numbers, so results don't depend on how
the vectors are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.storage import stored
from feedwright.llm.vectors import matrix
from feedwright.session import read_table

CLUSTERS = 8
ROUNDS = 10
SEED = 3
SCALE = 1024
LENGTH = 64
#: Scaled components stay below this, so that squared distances and their differences fit 64 bits.
_LARGEST = 2**26


def orchard_search(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every point (ties: the smallest), and its squared distance.

    All points of the batch take their next step together; both arrays hold integers.
    """
    gaps = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
    lists = np.argsort(gaps, axis=1, kind="stable")
    nearest = np.zeros(len(points), np.int64)
    distance = ((points - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(points), len(centroids)), bool)
    visited[:, 0] = True
    place = np.zeros(len(points), np.int64)
    walking = np.arange(len(points))
    while len(walking):
        at = nearest[walking]
        candidate = lists[at, place[walking]]
        place[walking] += 1
        within = gaps[at, candidate] <= 4 * distance[walking]
        new = within & ~visited[walking, candidate]
        point, found = walking[new], candidate[new]
        visited[point, found] = True
        reached = ((points[point] - centroids[found]) ** 2).sum(axis=1)
        nearer = (reached < distance[point]) | ((reached == distance[point]) & (found < nearest[point]))
        point = point[nearer]
        nearest[point], distance[point], place[point] = found[nearer], reached[nearer], 0
        walking = walking[within]
        walking = walking[place[walking] < len(centroids)]
    return nearest, distance


def scaled_vectors(rows: DataFrame, id_column: str, vector_column: str, length: int = LENGTH,
                   scale: int = SCALE) -> DataFrame:
    """Rows ``id``, ``vector``: every component x of the vectors as the integer floor(scale * x).

    Vectors of another length and those that are null or hold null or
    non-finite components are left out. A component whose integer reaches 2**26
    is an error, because distances might not fit a long.
    """
    component = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(x * scale))
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = rows.where(finite & (F.size(vector_column) == length))
    fits = F.forall(F.col(vector_column).cast("array<double>"), lambda x: F.abs(x * scale) < _LARGEST - 1)
    return kept.select(F.col(id_column).alias("id"), F.when(fits, component).otherwise(
        F.raise_error(F.lit("a vector component is too large to be clustered in integers"))).alias("vector"))


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """Componentwise sums of every non-empty cluster's vectors, and last their number.

    Every batch of vectors adds up its own, so little is shuffled and the driver
    gets a few numbers per cluster.
    """
    places = centroids.shape[1] + 1

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(pa.chunked_array([batch["vector"]]))
            nearest, _ = orchard_search(points, centroids)
            for cluster in np.unique(nearest):
                members = points[nearest == cluster]
                yield pa.RecordBatch.from_pydict({"cluster": np.full(places, cluster), "place": np.arange(places),
                                                  "total": np.append(members.sum(axis=0), len(members))})

    found = (vectors.select("vector").mapInArrow(summed, "cluster long, place long, total long")
             .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")))
    sums: dict[int, list[int]] = {}
    for cluster, _, total in sorted(found.collect()):
        sums.setdefault(cluster, []).append(int(total))
    return sums


def fit_centroids(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> np.ndarray:
    """Centroids of integer vectors (``id``, ``vector``) after ``rounds`` rounds.

    The first centroids are the vectors whose ids have the smallest SHA-256
    digest together with the seed, fewer if there are fewer vectors. An empty
    cluster keeps its centroid.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(F.asc_nulls_last(draw), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row["vector"] for row in first], np.int64)
    for _ in range(rounds if len(first) else 0):
        moved = centroids.copy()
        for cluster, (*sums, count) in _cluster_sums(vectors, centroids).items():
            moved[cluster] = [total // count for total in sums]
        if (moved == centroids).all():
            break  # all later rounds would repeat this one
        centroids = moved
    return centroids


def clustered(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and ``distance`` (squared) of every integer vector."""
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = orchard_search(matrix(pa.chunked_array([batch["vector"]])), centroids)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                             names=["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(assigned, f"id {kind}, cluster int, distance long")


def cluster_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    length: int = LENGTH, scale: int = SCALE) -> DataFrame:
    """The cluster of every vector, with the inertia of its cluster and of all.

    Returns a row for each vector that takes part (see ``scaled_vectors``):
    the id, ``cluster`` (ties: the smaller number), ``distance`` (squared, of the
    integer vectors), ``cluster_inertia``, ``inertia`` and ``centroid_sha256``, a
    digest of the centroid's components joined by commas. Repeated rows count as
    often as they stand there, and null ids are never among the first centroids
    while others exist. An empty table gives no rows; other columns are not read.
    """
    vectors = stored(scaled_vectors(rows, id_column, vector_column, length, scale), "scaled_vectors")
    centroids = fit_centroids(vectors, clusters, rounds, seed)
    assigned = stored(clustered(vectors, centroids), "clusters")
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = rows.sparkSession.createDataFrame(
        [(k, sums[k], sum(sums.values()), digests[k]) for k in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(facts), "cluster")  # one row per cluster
            .select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all embeddings."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
