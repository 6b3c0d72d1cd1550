"""Exact search for the largest inner products, with an index of distances from pivots.

One more component makes all vectors equally long, and queries are stretched to
that length, the radius. The largest inner product then has the smallest
distance, and the triangle inequality holds: a vector at distance r from a pivot
is at least |D - r| away from a query at distance D from that pivot.

The index keeps the vectors sorted by nearest pivot and distance, cut into annuli
of equal size. A query first searches an annulus that it lies in. What it finds
bounds the distance of anything better, and only annuli within that bound are
searched then, again from the inside out and as far as the bound reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.storage import stored
from feedwright.llm.vectors import matrix
from feedwright.session import read_table

NEIGHBOURS = 5
SCALE = 256
PIVOTS = 32
#: Most vectors in an annulus; a power of two.
ANNULUS_ROWS = 8192
_STEP = 512
_QUERIES_AT_ONCE = 1024
#: Share of the radius by which rounding may change a distance.
_SLACK = 1e-6


def integer_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int = SCALE) -> DataFrame:
    """Rows ``id``, ``vector``: every component x as the integer floor(scale * x), one row per id.

    Vectors that are null or hold null or non-finite components are left out, and
    so are null ids.
    """
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    component = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(x * scale))
    return (rows.where(finite & F.col(id_column).isNotNull()).groupBy(F.col(id_column).cast("long").alias("id"))
            .agg(F.min(component).alias("vector")))


def _distances(points: np.ndarray, pivots: np.ndarray, radius: float) -> np.ndarray:
    """Distance of each point (row) from each pivot (column), all lengthened to the radius."""
    added, added_to_pivot = (np.sqrt(np.maximum(radius**2 - (v**2).sum(axis=1), 0)) for v in (points, pivots))
    inner = points @ pivots.T + added[:, None] * added_to_pivot
    return np.sqrt(np.maximum(2 * radius**2 - 2 * inner, 0))


def _stretched(vectors: np.ndarray, radius: float) -> np.ndarray:
    lengths = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    return vectors * (radius / np.where(lengths > 0, lengths, np.inf))


def pivot_index(vectors: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """``vectors`` with the nearest ``pivot``, the distance ``away`` from it and the number of the ``annulus``."""
    @F.arrow_udf("struct<pivot:int,away:double>")
    def keyed(column: pa.Array) -> pa.Array:
        found = _distances(matrix(pa.chunked_array([column])).astype(float), pivots, radius)
        return pa.StructArray.from_arrays([pa.array(found.argmin(axis=1).astype(np.int32)), pa.array(found.min(axis=1))],
                                          names=["pivot", "away"])

    keys = stored(vectors.withColumn("key", keyed("vector")).select("id", "vector", "key.*"), "pivot_keys")
    in_order = keys.repartitionByRange("pivot", "away", "id").sortWithinPartitions("pivot", "away", "id")
    # Rows of a sorted partition have consecutive numbers from a multiple of 2**33 on.
    block = F.floor(F.monotonically_increasing_id() / ANNULUS_ROWS)
    return stored(in_order.withColumn("annulus", block * len(pivots) + F.col("pivot")), "pivot_index")


def _search_annulus(queries: dict[str, np.ndarray], members: dict[str, np.ndarray], radius: float, count: int) -> pa.RecordBatch:
    """The ``count`` best members for each query; members are sorted by distance from the pivot."""
    asked, away, reach = queries["vector"], queries["away"], queries["reach"].copy()
    lengths = np.sqrt((asked**2).sum(axis=1))
    scores, names = np.full((len(asked), count), -np.inf), np.full((len(asked), count), np.iinfo(np.int64).max)
    starts = np.arange(0, len(members["id"]), _STEP)
    inner, outer = members["away"][starts], members["away"][np.minimum(starts + _STEP, len(members["id"])) - 1]
    gaps = np.maximum(np.maximum(inner - away[:, None], away[:, None] - outer), 0)
    for step in np.argsort(gaps.sum(axis=0), kind="stable"):
        near = np.flatnonzero(gaps[:, step] <= reach)
        part = slice(starts[step], starts[step] + _STEP)
        by_id = np.argsort(members["id"][part])
        ids = members["id"][part][by_id]
        found = asked[near] @ members["vector"][part][by_id].T
        found[queries["id"][near, None] == ids] = -np.inf
        top = np.argsort(-found, axis=1, kind="stable")[:, :count]
        both = np.concatenate([scores[near], np.take_along_axis(found, top, 1)], axis=1)
        both_names = np.concatenate([names[near], ids[top]], axis=1)
        top = np.lexsort((both_names, -both), axis=1)[:, :count]
        scores[near], names[near] = np.take_along_axis(both, top, 1), np.take_along_axis(both_names, top, 1)
        reach = np.minimum(reach, _reach(scores[:, -1], lengths, radius))
    rows, places = np.nonzero(scores > -np.inf)
    return pa.RecordBatch.from_pydict({"query_id": queries["id"][rows], "id": names[rows, places],
                                       "score": scores[rows, places].astype(np.int64)})


def _reach(score: np.ndarray, lengths: np.ndarray, radius: float) -> np.ndarray:
    """Distance at which stretched queries of these lengths have the score; infinite without a score or a length."""
    with np.errstate(divide="ignore", invalid="ignore"):
        squared = 2 * radius**2 - 2 * radius * score / lengths
    return np.where((lengths > 0) & (score > -np.inf), np.sqrt(np.maximum(squared, 0)) + _SLACK * radius, np.inf)


def _searched(visits: DataFrame, queries: DataFrame, index: DataFrame, radius: float, count: int) -> DataFrame:
    """The best rows (``id``, ``score``) found for each ``query_id`` in each annulus that it visits.

    A task reads an annulus and then the queries that visit it, batch by batch, so
    it holds one annulus at a time however many queries there are.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        annulus, members = None, []
        for batch in batches:
            kinds = np.stack([batch["annulus"].to_numpy(), batch["asks"].cast(pa.int8()).to_numpy()], axis=1)
            borders = np.flatnonzero((kinds[1:] != kinds[:-1]).any(axis=1)) + 1
            for low, high in zip([0, *borders], [*borders, len(kinds)], strict=True):
                if kinds[low, 0] != annulus:
                    annulus, members = kinds[low, 0], []
                rows = {c: batch[c][low:high].to_numpy(zero_copy_only=False) for c in ("id", "away", "reach")}
                rows["vector"] = matrix(pa.chunked_array([batch["vector"][low:high]])).astype(float)
                if not kinds[low, 1]:
                    members.append(rows)
                    continue
                if len(members) > 1:
                    members = [{c: np.concatenate([m[c] for m in members]) for c in rows}]
                for k in range(0, high - low, _QUERIES_AT_ONCE):
                    yield _search_annulus({c: v[k:k + _QUERIES_AT_ONCE] for c, v in rows.items()}, members[0], radius, count)

    visitors = visits.join(queries, "query_id").select(
        "annulus", F.lit(True).alias("asks"), F.col("query_id").alias("id"), "away", "reach", "vector")
    visited = index.join(visits.select("annulus").distinct(), "annulus", "left_semi").select(
        "annulus", F.lit(False).alias("asks"), "id", "away", F.lit(0.0).alias("reach"), "vector")
    return (visited.union(visitors).repartition("annulus").sortWithinPartitions("annulus", "asks", "away")
            .mapInArrow(search, "query_id long, id long, score long"))


def _best(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best rows of each query in order (``best``: an array of negative score and id); few rows come in."""
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id")))
    return found.groupBy("query_id").agg(F.slice(order, 1, count).alias("best"))


def _search_equal_lengths(vectors: DataFrame, is_query: Column, count: int) -> DataFrame:
    """Results for ``vectors`` that all have the same number of components."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    radius = max(vectors.agg(F.max(squares)).first()[0], 1.0) ** 0.5
    if radius**2 >= 2**53:
        raise OverflowError("vectors are too long for exact inner products")
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").toArrow()
    pivots = matrix(drawn["vector"]).astype(float)
    index = pivot_index(vectors, pivots, radius)
    annuli = stored(index.groupBy("annulus", "pivot").agg(F.min("away").alias("inner"), F.max("away").alias("outer")), "annuli")
    queries = index.where(is_query).select(F.col("id").alias("query_id"), "vector")

    @F.arrow_udf("array<double>")
    def from_pivots(column: pa.Array) -> pa.Array:
        asked = matrix(pa.chunked_array([column])).astype(float)
        return pa.array(list(_distances(_stretched(asked, radius), pivots, radius)), pa.list_(pa.float64()))

    gap = F.greatest(F.col("inner") - F.col("away"), F.col("away") - F.col("outer"), F.lit(0.0))
    near = (stored(queries.select("query_id", F.posexplode(from_pivots("vector")).alias("pivot", "away")), "query_distances")
            .join(annuli, "pivot").select("query_id", "annulus", "away", gap.alias("gap")))
    first = stored(near.groupBy("query_id").agg(F.min(F.struct("gap", "away", "annulus")).alias("first"))
                   .select("query_id", "first.annulus", "first.away", F.lit(float("inf")).alias("reach")), "first_visits")
    found = stored(_searched(first, queries, index, radius, count), "first_found")

    @F.arrow_udf("double")
    def reach(column: pa.Array, score: pa.Array) -> pa.Array:
        lengths = np.sqrt((matrix(pa.chunked_array([column])).astype(float)**2).sum(axis=1))
        known = score.cast(pa.float64()).fill_null(-np.inf).to_numpy(zero_copy_only=False)
        return pa.array(_reach(known, lengths, radius))

    last = F.when(F.size("best") == count, -F.element_at("best", count)["minus"])
    bounds = stored(queries.join(_best(found, count), "query_id", "left").select("query_id", reach("vector", last).alias("reach")),
                    "bounds")
    others = (near.join(bounds, "query_id").where("gap <= reach")
              .join(first.select("query_id", "annulus"), ["query_id", "annulus"], "left_anti")
              .select("query_id", "annulus", "away", "reach"))
    return found.union(_searched(stored(others, "visits"), queries, index, radius, count))


def largest_inner_products(rows: DataFrame, is_query: Column, count: int = NEIGHBOURS, id_column: str = "vec_id",
                           vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The ``count`` rows with the largest inner product for each query, in exact integers.

    ``is_query`` is a condition on ``id``. Every other row is a candidate. Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``, ties to the smaller id, and
    fewer rows where there are fewer candidates. Components become
    floor(scale * x). Vectors that are null or hold null or non-finite components,
    and rows without an id, take no part; zero vectors do. Vectors are compared
    with those of the same length. Of rows that repeat an id, the one with the
    smallest vector counts. Other columns are not read.

    Where vectors have no structure, bounds exclude little, and the work is that of
    comparing every query with every row, in blocks.
    """
    vectors = stored(integer_vectors(rows, id_column, vector_column, scale), "integer_vectors")
    lengths = sorted(r[0] for r in vectors.select(F.size("vector")).distinct().collect())
    found = [_search_equal_lengths(vectors.where(F.size("vector") == n), is_query, count) for n in lengths]
    if not found:
        return vectors.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.col("id").alias("score"))
    return (_best(reduce(DataFrame.union, found), count)
            .select("query_id", F.posexplode("best").alias("place", "found"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "found.id", (-F.col("found.minus")).alias("score")))


def embedding_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every 50th embedding."""
    found = largest_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")
