"""The Hilbert curve, and results against brute force."""

import numpy as np
from pyspark.sql import functions as F

from feedwright.llm.nearest_neighbours import hilbert_keys, nearest_neighbours


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_recall_and_odd_rows(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((30, 16))
    points = (centres[random.integers(0, 30, 3000)] + 0.4 * random.standard_normal((3000, 16))).astype(np.float32)
    points[1000:1100] = points[7]
    rows = [(k, p.tolist(), 1) for k, p in enumerate(points)]
    rows += [(5000, None, 1), (5020, [0.0] * 16, 1), (5040, [float("nan")] * 16, 1), (5060, [None] * 16, 1), (5080, [1.0], 1),
             (5100, [], 1), (None, points[0].tolist(), 1), rows[20]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    got = nearest_neighbours(table, F.col("id") % 20 == 0, 20).toPandas()
    assert set(got["query_id"]) == set(range(0, 3000, 20))
    exact, hits = points.astype(float), 0
    for query, found in got.sort_values("rank").groupby("query_id"):
        scores = exact @ exact[query]
        order = [k for k in np.lexsort((np.arange(3000), -np.round(scores, 12))) if k != query][:20]
        hits += len(set(order) & set(found["id"]))
        assert found["rank"].tolist() == list(range(1, 21))
        assert np.allclose(found["score"], scores[found["id"]], rtol=1e-12)
        if 1000 <= query < 1100:
            copies = [k for k in [7, *range(1000, 1100)] if k != query]
            listed = found["id"][found["id"].isin(copies)].tolist()
            assert listed == copies[:len(listed)]
    assert hits / (150 * 20) >= 0.9


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("id") == 0, 20).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 2, 5.0), (0, 2, 1, 4.0)]
    assert nearest_neighbours(table.limit(0), F.col("id") == 0, 20).count() == 0
