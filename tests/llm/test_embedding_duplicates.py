"""Links and groups against brute force, with dense groups and odd rows."""

import numpy as np

from feedwright.llm.embedding_duplicates import embedding_duplicates


def _expected(points):
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = points @ points.T >= 0.95
    group = np.arange(len(points))
    while True:
        lower = np.where(near, group[None, :], len(points)).min(axis=1)
        if (lower == group).all():
            return near.sum(axis=1) - 1, group
        group = lower


def test_same_links_as_brute_force(spark):
    random = np.random.default_rng(4)
    points = random.standard_normal((4000, 24))
    points[2000:2300] = points[5] + 0.12 * random.standard_normal((300, 24))  # a dense group
    points[3000:3100] = points[9] * random.uniform(0.5, 2, (100, 1))  # one direction
    points[3200:3300] = points[11]  # exact copies
    points[3500:3600] = points[100:200] + 0.1 * random.standard_normal((100, 24))
    rows = [(k, p.tolist(), 0) for k, p in enumerate(points)]
    rows += [(5000, None, 0), (5001, [0.0] * 24, 0), (5002, [float("inf")] * 24, 0), (5003, [1.0, None] * 12, 0), (5004, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")
    got = embedding_duplicates(table).toPandas().set_index("vec_id").sort_index()
    links, groups = _expected(points)
    assert len(got) == len(rows)
    assert (got["n_links"].to_numpy()[:4000] == links).mean() > 0.995
    assert (got["component_id"].to_numpy()[:4000] == groups).mean() > 0.995
    assert (got["n_links"][4000:] == 0).all() and got["kept"][4000:].all()
    assert embedding_duplicates(table.limit(0)).count() == 0


def test_no_link_is_lost_between_clusters(spark):
    random = np.random.default_rng(6)
    points = random.standard_normal((24_000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    aside = random.standard_normal((12_000, 32))
    aside -= (aside * points[:12_000]).sum(axis=1, keepdims=True) * points[:12_000]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    points[12_000:] = 0.955 * points[:12_000] + np.sqrt(1 - 0.955 ** 2) * aside
    table = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    got = embedding_duplicates(table).toPandas().set_index("vec_id").sort_index()
    assert (got["n_links"] == 1).all()
    assert (got["component_id"] == np.arange(24_000) % 12_000).all()
