"""The history of published runs against separate reconciliations as of their ticks."""

from __future__ import annotations

import datetime as dt

import pytest

from feedwright.operators import history as HIS
from feedwright.operators.reconcile import INVENTORY_COLUMNS
from feedwright.plans import history_jobs as JOBS
from feedwright.plans import inventory_jobs as INV
from feedwright.sources import deliveries as DEL

UTC = dt.timezone.utc


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def naive(instant: dt.datetime | None) -> dt.datetime | None:
    return instant and instant.replace(tzinfo=None)


def test_standing_spans(spark):
    rows = [(1, "p", at(1), at(1)), (1, "p", at(1), at(1)), (2, "p", at(4), at(5, 1, 30)), (3, "p", at(3), at(6)),  # 3 is late
            (4, "p", at(7), at(7, 0, 1)), (5, "p", at(8), at(7, 0, 59)),  # both are seen first at one o'clock
            (6, "q", at(1), at(9)), (7, "q", at(2), at(20))]  # 7 comes after the last tick
    versions = spark.createDataFrame(rows, "delivery_id long, path string, modified_at timestamp, landed_at timestamp")
    spans = DEL.standing_spans(versions, ["path"], ["modified_at", "delivery_id"], "landed_at", DEL.Ticks(at(2), at(10)))
    got = {(r["delivery_id"], r["valid_from"], r["valid_to"]) for r in spans.collect()}
    assert got == {(1, naive(at(2)), naive(at(5, 2))), (2, naive(at(5, 2)), naive(at(7, 1))), (5, naive(at(7, 1)), None),
                   (6, naive(at(9)), None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_reconciliations_at_every_tick(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    versions = [r.asDict() for r in JOBS.inventory_versions(spark, tables).collect()]
    history = sorted(JOBS.publish_history(spark, tables).collect())
    assert history
    before: dict = {}
    for k, run in enumerate(history):
        there = {v["product_id"]: tuple(v[c] for c in INVENTORY_COLUMNS) for v in versions
                 if v["valid_from"] <= run["tick"] and (v["valid_to"] is None or v["valid_to"] > run["tick"])}
        if k % 3 == 0 or k == len(history) - 1:
            as_of = INV.reconciled(spark, tables, run["tick"].replace(tzinfo=UTC), sort=False).collect()
            assert {tuple(r) for r in as_of} == set(there.values())
        added, removed = there.keys() - before.keys(), before.keys() - there.keys()
        changed = [p for p in there.keys() & before.keys() if there[p] != before[p]]
        assert tuple(run)[1:] == (len(there), len(added), len(removed), len(changed), len(added) + len(removed) + len(changed))
        before = there
    for product in {v["product_id"] for v in versions}:
        spans = sorted((v["valid_from"], v["valid_to"] or dt.datetime.max) for v in versions if v["product_id"] == product)
        assert all(end <= start for (_, end), (start, _) in zip(spans[:-1], spans[1:], strict=True))


def _feed(spark, rows):
    """Conformed rows of one supplier, made up for the tests: product, quantity, price, from, to."""
    full = [(k, 1, "a", "e", p, "sup", "d", q, x, 22.0, x, "s", "Y", f, t) for k, (p, q, x, f, t) in enumerate(rows)]
    return spark.createDataFrame(full, "delivery_id long, line_no long, aic string, ean string, product_id string, supplier string, "
                                 "description string, qty long, unit_price double, vat_rate double, list_price double, sku string, "
                                 "feed_flag string, valid_from timestamp, valid_to timestamp")


@pytest.fixture
def made_up_versions(spark):
    supplier = _feed(spark, [
        ("p", 50, 2.0, at(1), at(3)), ("p", 30, 2.0, at(3), at(4)), ("p", 30, 2.0, at(4), at(5)),  # unchanged on the 4th
        ("p", 10, 2.0, at(7), None),  # gone for two days
        ("q", 5, 1.0, at(1), None), ("q", 5, 1.0, at(2), at(3)),  # twice on the 2nd
        (None, 5, 1.0, at(1), None)])
    catalog = spark.createDataFrame([], "url string, position int, product_id string, aic string, ean string, description string, "
                                    "supplier string, catalog_qty long, catalog_unit_price double, valid_from timestamp, valid_to timestamp")
    return HIS.inventory_versions(supplier, supplier, catalog)


def test_versions_of_gone_repeated_and_unchanged_products(made_up_versions):
    got = {(r["product_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["sellable_qty"])
           for r in made_up_versions.collect()}
    assert got == {("p", 1, 3, 50), ("p", 3, 5, 30), ("p", 7, None, 10), ("q", 1, 2, 5), ("q", 3, None, 5)}


def test_replenishment_counts_no_time_while_a_product_was_gone(made_up_versions):
    got = {r["product_id"]: tuple(r)[1:] for r in HIS.replenishment_forecast(made_up_versions, at(9)).collect()}
    assert got == {"p": ("sup", 10, 20, 6.0, 20 / 6, 3.0), "q": ("sup", 5, 0, 7.0, 0.0, None)}


def test_forecast_runs_over_the_tables(spark, data_dir):
    rows = JOBS.replenishment_forecast(spark, f"{data_dir}/odd").collect()
    assert rows and len({r["product_id"] for r in rows}) == len(rows)
    assert all(r["sold"] >= 0 and r["days"] >= 0 for r in rows)
