"""Reports on deliveries, catalogs and surveys, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from feedwright.operators.catalog_comparison import CATALOG_FIELDS, compare_catalogs
from feedwright.operators.feed_audit import audit_deliveries
from feedwright.operators.reconcile import INVENTORY_COLUMNS
from feedwright.operators.themes import note_themes

LINES = "delivery_id long, product_id string, qty long, unit_price double"


def test_each_delivery_is_compared_with_the_version_before_it(spark):
    def at(day):
        return dt.datetime(2026, 1, day)
    listed = [(1, "supplier_a", "x", at(1), at(1)), (3, "supplier_a", "x", at(3), at(3)), (3, "supplier_a", "x", at(3), at(3)),
              (2, "supplier_a", "x", at(2), at(9)), (4, "supplier_a", "x", at(4), at(4)), (5, "supplier_b", "x", at(1), at(1))]
    deliveries = spark.createDataFrame(listed, "delivery_id long, source string, path string, modified_at timestamp, landed_at timestamp")
    a = spark.createDataFrame([
        (1, "p", 1, 1.0), (1, "q", 1, None), (1, None, 1, 1.0),
        (2, "p", 1, 2.0), (2, "q", 5, None), (2, "r", -1, 1.0),       # arrives last, but is the second version
        (3, "p", 1, 2.0), (3, "p", 1, 2.0), (3, "q", 5, 0.0)], LINES)  # a price appears; r goes; 4 has no lines
    b = spark.createDataFrame([(5, "p", 1, 1.0), (1, "zz", 1, 1.0)], LINES)  # a line of supplier B under A's delivery doesn't count
    got = {r["delivery_id"]: tuple(r)[3:] for r in audit_deliveries(deliveries, a, b).collect()}
    # previous, lines, bad, products, added, removed, repriced, restocked
    assert got == {1: (None, 3, 1, 2, 2, 0, 0, 0), 2: (1, 3, 1, 3, 1, 0, 1, 1), 3: (2, 3, 2, 2, 0, 1, 1, 0),
                   4: (3, 0, 0, 0, 0, 2, 0, 0), 5: (None, 1, 0, 1, 1, 0, 0, 0)}


def test_catalogs_are_compared_with_repeated_and_missing_keys(spark):
    catalog = "product_id string, " + ", ".join(f"{c} string" for c in CATALOG_FIELDS)
    inventory = ", ".join(f"{c} string" for c in INVENTORY_COLUMNS)

    def records(*rows):
        return spark.createDataFrame([(key, *[value] * len(CATALOG_FIELDS)) for key, value in rows], catalog)

    def published(*rows):
        return spark.createDataFrame([(key, *[value] * (len(INVENTORY_COLUMNS) - 1)) for key, value in rows], inventory)
    got = compare_catalogs(records(("a", "1"), ("b", None), ("c", "1"), ("c", "1"), (None, "1")),
                           records(("a", "2"), ("b", None), ("c", "1"), ("d", "1"), (None, "2")),
                           published(("a", "1"), ("b", "1"), ("only suppliers", "1")),
                           published(("a", "1"), ("b", "2"), ("d", "1"), ("only suppliers", "1")))
    assert {tuple(r) if r[3] is None else (*r[:3], tuple(r[3]), *r[4:]) for r in got.drop("inventory_columns").collect()} == {
        ("a", 1, 1, tuple(sorted(CATALOG_FIELDS)), "both"), ("b", 1, 1, (), "both"), ("c", 2, 1, None, "neither"), ("d", 0, 1, None, "api_only")}
    changed = {r["product_id"]: r["inventory_columns"] for r in got.collect()}
    assert changed == {"a": [], "b": sorted(set(INVENTORY_COLUMNS) - {"product_id"}), "c": None, "d": None}


def test_themes_separate_companies_that_write_about_different_things(spark):
    schema = ("submission_id string, received_at timestamp, submitted_at timestamp, company_name string, "
              "strategic_challenges_notes string, blockers_notes string, recurring_decision_questions string, "
              "areas array<struct<area:string,criticality:string>>")
    now = dt.datetime(2026, 1, 1)
    stock, people = "magazzino scorte consegne fornitori", "formazione competenze personale assunzioni"
    rows = [(f"{company}{i}", now, now, f" {company} ", f"Il {text} {text}", None, "", [("x", text)])
            for company, text in (("Acme", stock), ("Bolt", people)) for i in range(20)]
    rows += [rows[0], ("none", now, now, "Quiet", None, None, " e di ", None)]  # a second copy, and one without words
    found = note_themes(spark.createDataFrame(rows, schema), themes=2, words_per_theme=4, raised_from=0.6).collect()
    assert {(r["company"], frozenset(r["words"]), r["submissions"], r["texts"]) for r in found} == {
        ("Acme", frozenset(stock.split()), 20, 40), ("Bolt", frozenset(people.split()), 20, 40)}
    assert note_themes(spark.createDataFrame(rows[-1:], schema)).collect() == []
