"""Results equal those of comparing all rows, whatever the vectors look like."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwright.llm import exact_search
from feedwright.llm.exact_search import largest_inner_products

SCHEMA = "vec_id long, embedding array<float>, score int, rank int"


def all_compared(points: np.ndarray, queries: range, count: int) -> set[tuple]:
    scaled = np.floor(256 * points.astype(float)).astype(np.int64)
    found = set()
    for query in queries:
        scores = scaled @ scaled[query]
        order = [k for k in np.lexsort((np.arange(len(points)), -scores)) if k != query][:count]
        found |= {(query, place + 1, k, scores[k]) for place, k in enumerate(order)}
    return found


@pytest.mark.parametrize("spread", [0.05, 5.0])
def test_equals_comparing_all_rows(spark, monkeypatch, spread):
    monkeypatch.setattr(exact_search, "ANNULUS_ROWS", 64)
    monkeypatch.setattr(exact_search, "_STEP", 16)
    random = np.random.default_rng(4)
    centres = random.standard_normal((20, 8))
    points = centres[random.integers(0, 20, 2000)] + spread * random.standard_normal((2000, 8))
    points *= random.choice([0.2, 1, 3], (2000, 1))  # lengths differ
    points[500:1100] = points[50]  # a third of all rows are equal
    points[100] = 0
    points = points.astype(np.float32)
    table = spark.createDataFrame([(k, p.tolist(), 0, 0) for k, p in enumerate(points)], SCHEMA).repartition(4)
    got = largest_inner_products(table, F.col("id") % 50 == 0)
    assert {tuple(r) for r in got.collect()} == all_compared(points, range(0, 2000, 50), 5)


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (50, [2.0, 1.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0]), (100, [4.0]), (150, None),
            (200, [None, 1.0]), (250, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (None, [9.0, 9.0]), (300, []), (4, [])]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)
    one = 256 * 256
    assert {tuple(r) for r in largest_inner_products(table, F.col("id") % 50 == 0).collect()} == {
        (0, 1, 1, 5 * one), (0, 2, 50, 4 * one), (50, 1, 0, 4 * one), (50, 2, 1, 4 * one), (100, 1, 2, 12 * one), (300, 1, 4, 0)}
    assert largest_inner_products(table.limit(0), F.col("id") % 50 == 0).count() == 0
