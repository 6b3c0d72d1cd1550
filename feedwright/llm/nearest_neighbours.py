"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected at random to a few dimensions and ordered along a Hilbert
curve there, several times with other projections and shifts. Neighbours in
space are often neighbours on one of the curves. A query is compared with all
vectors in a window around its place on each curve, and the best of all windows
are its result. How wide the windows must be is measured on a sample of queries
whose true neighbours are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from feedwright.llm.storage import stored
from feedwright.llm.vectors import matrix, usable_vectors
from feedwright.session import read_table

CURVES = 4
#: Share of the sample's true neighbours that the windows must hold.
RECALL = 0.93
#: Queries of which the true neighbours are found to choose the windows.
SAMPLE_SIZE = 300
#: Consecutive vectors of a curve that are compared at once, and how many such tiles of queries meet them in one task.
#: Each tile returns its own best for every query, so few large tiles return less than many small ones.
TILE = 16_384
_QUERY_TILES = 4
_QUERIES_AT_ONCE = 128
_DIMENSIONS = 8
_BITS = 7


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid cell (a row of coordinates below 2**bits) on the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for k in range(len(x)):
            high = (x[k] >> bit & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(high, low, swap)
            x[k] ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | row >> bit & 1
    return keys


@F.arrow_udf(ArrayType(LongType()))
def _curve_keys(vectors: pa.Array) -> pa.Array:
    """Keys of each vector on all curves; its direction counts, not its length."""
    points = matrix(pa.chunked_array([vectors]))
    if not len(points):
        return pa.array([], pa.list_(pa.int64()))
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    random, keys = np.random.default_rng(41), []
    spread = 3 / np.sqrt(points.shape[1])
    for _ in range(CURVES):
        projected = points @ random.standard_normal((points.shape[1], _DIMENSIONS)) / np.sqrt(points.shape[1])
        place = 0.25 + 0.25 * projected / spread + 0.5 * random.random(_DIMENSIONS)
        keys.append(hilbert_keys(np.clip(place * (1 << _BITS), 0, (1 << _BITS) - 1).astype(np.int64), _BITS))
    return pa.array(list(np.stack(keys, axis=1)), pa.list_(pa.int64()))


def _placed(vectors: DataFrame) -> DataFrame:
    """A row for each vector and ``curve``, with its ``place`` in the order of the curve."""
    keyed = vectors.select("id", "vector", F.posexplode(_curve_keys("vector")).alias("curve", "key"))
    ordered = stored(
        keyed.repartitionByRange("curve", "key", "id").sortWithinPartitions("curve", "key", "id")
        .withColumn("at", F.monotonically_increasing_id()), "curves")
    part, curves = F.shiftright("at", 33), Window.partitionBy("curve")
    # One row for each curve and partition: how many vectors of the curve come before it.
    before = (ordered.groupBy("curve", part.alias("part")).agg(F.count("*").alias("n"), F.min("at").alias("begin"))
              .withColumn("before", F.sum("n").over(curves.orderBy("part")) - F.col("n")).drop("n"))
    return stored(ordered.withColumn("part", part).join(before, ["curve", "part"])
                  .select("id", "vector", "curve", (F.col("before") + F.col("at") - F.col("begin")).alias("place")), "places")


def _compared(queries: DataFrame, placed: DataFrame, half_width: int, most: int) -> DataFrame:
    """The ``most`` nearest of each window, and all that tie with the last: ``query``, ``id``, ``score``."""
    def tile(place: Column) -> Column:
        return F.floor(place / TILE)

    query_part = F.floor(tile(F.col("place")) / _QUERY_TILES)
    asked = queries.select(
        F.col("curve").alias("curve"), F.col("id").alias("query"), F.col("vector").alias("vector"), query_part.alias("part"),
        F.explode(F.sequence(tile(F.greatest(F.col("place") - half_width, F.lit(0))),
                             tile(F.least(F.col("place") + half_width, F.col("last"))))).alias("tile"))
    reach = F.lit(half_width + TILE)
    parts = F.sequence(F.floor(tile(F.greatest(F.col("place") - reach, F.lit(0))) / _QUERY_TILES),
                       F.floor(tile(F.least(F.col("place") + reach, F.col("last"))) / _QUERY_TILES))
    there = placed.select("curve", "id", "vector", tile(F.col("place")).alias("tile"), F.explode(parts).alias("part"))

    def nearest(near: pa.Table, asking: pa.Table) -> pa.Table:
        ids, points = near["id"].to_numpy(), matrix(near["vector"])
        asking_ids, asking_points = asking["query"].to_numpy(), matrix(asking["vector"])
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for low in range(0, len(asking_ids) if len(ids) else 0, _QUERIES_AT_ONCE):
            some = asking_points[low:low + _QUERIES_AT_ONCE]
            scores = some @ points.T
            rank = max(len(ids) - most, 0)
            least = np.partition(scores, rank, axis=1)[:, rank]
            row, column = np.nonzero(scores >= (least - 1e-12 * np.abs(least))[:, None])
            found.append((asking_ids[low + row], ids[column], (some[row] * points[column]).sum(axis=1)))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], names=["query", "id", "score"])

    keys = ["curve", "tile", "part"]
    return (there.groupBy(*keys).cogroup(asked.groupBy(*keys))
            .applyInArrow(nearest, "query long, id long, score double"))


def _best(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.groupBy("query", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))


def _compared_with_all(sample: DataFrame, vectors: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest of each batch of ``vectors`` for a few queries, which every task gets: ``query``, ``id``, ``score``."""
    few = sample.toArrow()
    asking, asking_ids = matrix(few["vector"]), few["id"].to_numpy()

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            scores = asking @ matrix(pa.chunked_array([batch["vector"]])).T
            top = np.argsort(-scores, axis=1, kind="stable")[:, :most]
            yield pa.RecordBatch.from_pydict({"query": np.repeat(asking_ids, top.shape[1]), "id": ids[top].ravel(),
                                              "score": np.take_along_axis(scores, top, 1).ravel()})

    if not len(asking_ids):
        return vectors.limit(0).select(F.col("id").alias("query"), "id", F.lit(0.0).alias("score"))
    return vectors.select("id", "vector").mapInArrow(nearest, "query long, id long, score double")


def _half_width(placed: DataFrame, queries: DataFrame, neighbours: int) -> int:
    """How far from a query, on its best curve, the given share of its true neighbours lie at most."""
    first = queries.where("curve = 0")
    share = SAMPLE_SIZE / max(first.count(), 1)
    draw = F.pmod(F.xxhash64("id", F.lit("windows")), F.lit(1_000_000)) / 1_000_000
    sample = first.where(draw < share).select("id", "vector").limit(2 * SAMPLE_SIZE)
    true = stored(_best(_compared_with_all(sample, placed.where("curve = 0"), neighbours + 1), neighbours + 1)
                  .where("query != id").select("query", "id"), "true_neighbours")
    there = placed.select("id", "curve", "place")
    near = (true.join(there, "id").join(there.select(F.col("id").alias("query"), "curve", F.col("place").alias("own")),
                                        ["query", "curve"])
            .groupBy("query", "id").agg(F.min(F.abs(F.col("place") - F.col("own"))).alias("distance")))
    return int(near.agg(F.percentile_approx("distance", RECALL, 10_000)).first()[0] or 0)


def nearest_neighbours(rows: DataFrame, is_query: Column, neighbours: int, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The nearest other vectors, by inner product, of each row for which ``is_query`` (over ``id``) holds.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the
    smaller id. Rows without a usable vector take no part. Rows with the same
    vector are compared once and listed apart; repeats of a whole row count
    once. Fewer rows than ``neighbours`` give fewer results.
    """
    vectors = stored(usable_vectors(rows, id_column, vector_column), "vectors")
    most = neighbours + 1
    number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = stored(
        vectors.withColumn("number", number).where(F.col("number") <= most)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("id", F.element_at("ids", 1)), "distinct_vectors")
    asking = stored(vectors.where(is_query).join(distinct.select("vector", F.col("id").alias("query")), "vector")
                    .select(F.col("id").alias("query_id"), "query"), "queries")

    placed = _placed(distinct.select("id", "vector"))
    placed = placed.withColumn("last", F.lit(distinct.count() - 1))
    queries = placed.join(asking.select(F.col("query").alias("id")).distinct(), "id", "left_semi")
    found = _best(_compared(queries, placed, _half_width(placed, queries, neighbours), most), most)

    listed = (found.drop("rank").join(distinct.select("id", "ids"), "id").join(asking, "query")
              .select("query_id", F.explode("ids").alias("id"), "score").where("id != query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return listed.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return (nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0, 20)
            .withColumnRenamed("id", "vec_id"))
