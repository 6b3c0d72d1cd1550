"""Targets by hand, fair rounding, and mixes of small tables."""

from collections import defaultdict

import numpy as np
import pytest

from feedwright.llm.mixing import mixed_documents, mixture, settle, share_targets


def test_targets_share_the_excess():
    # 5 : 2 : 1 of 150; the first may take 20 at most, and 130 are split 2 : 1 with at most 160 and 40.
    assert share_targets([10, 80, 20], [5, 2, 1], 150) == pytest.approx([20, 130 * 2 / 3 + 10 / 3, 40])
    assert share_targets([0, 10], [5, 2], 15) == [0, 15]
    assert share_targets([], [], 0) == []


def test_rounding_keeps_sum_and_expectation():
    chances = np.array([0.3, 0.9, 0.5, 0.2, 0.7, 0.4])
    random = np.random.default_rng(1)
    found = np.array([settle(chances, random.random(6)) for _ in range(20_000)])
    assert np.allclose(found.sum(axis=1), chances.sum())
    assert np.allclose(found.mean(axis=0), chances, atol=0.02)
    assert (((found == 0) | (found == 1)).sum(axis=1) >= 5).all()


def _documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_words_taken_come_near_the_targets(spark):
    random = np.random.default_rng(2)
    rows = [(k, "w " * int(random.pareto(1.2) * 20 + 1), "abcde"[min(k % 9, 4)] if k % 50 else None, 0) for k in range(3000)]
    documents = _documents(spark, rows)
    found = mixture(documents).collect()
    assert sorted(r.doc_id for r in found) == list(range(3000))
    taken, target = defaultdict(int), {}
    for r in found:
        source = rows[r.doc_id][2]
        taken[source] += r.taken
        target[source] = r.target
        assert r.size == len(rows[r.doc_id][1].split()) and r.taken in (0, r.size, 2 * r.size)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in found))
    for source in target:
        assert taken[source] == pytest.approx(target[source], rel=0.02), source
    again = mixture(documents.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in found}


def test_odd_rows(spark):
    rows = [(None, "a b", "x", 1), (None, "a b", "x", 2), (1, None, "x", 3), (1, "", None, 4), (2, "c", None, 5),
            (2, "c", None, 6), (2, "c", None, 7)]
    documents = _documents(spark, rows)
    found = mixture(documents).collect()
    assert len(found) == len(rows)
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert mixed.count() == sum(r.copies for r in found if r.size)
    assert mixture(documents.limit(0)).count() == 0
    assert mixed_documents(documents.limit(0)).count() == 0
