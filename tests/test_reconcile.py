"""Reconciliation: golden notebook and script sets, rule edge cases, quarantine."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedwright.operators.conform import conform_catalog, conform_source_a, conform_source_b
from feedwright.operators.reconcile import reconcile_inventory, supplier_view
from feedwright.operators.summaries import availability_summary, coverage_summary

A_COLS = "delivery_id long, line_no long, product_id string, description string, supplier string, " \
         "list_price string, ean string, unit_price string, qty string, vat_rate string, sku string"
B_COLS = "delivery_id long, line_no long, aic string, ean string, product_id string, supplier string, " \
         "description string, qty string, unit_price string, vat_rate string, list_price string, " \
         "sku string, feed_flag string"
C_COLS = "url string, position int, product_id string, aic string, ean string, description string, " \
         "supplier string, catalog_qty string, catalog_unit_price string"

# Five-product demo sets: supplier A writes keys without the leading zero and
# decimal commas; B's EAN for one product is 13 spaces, A's EAN for another is empty.
NOTEBOOK_A = [
    ("12345678", "9,10", "24", "8001"), ("23456789", "13,75", "8", "8002"),
    ("34567890", "16,40", "0", "8003"), ("45678901", "10,20", "13", ""),
    ("56789012", "19,10", "5", "8005"),
]
NOTEBOOK_B = [
    ("012345678", "9.40", "19", "8001"), ("023456789", "13.10", "10", "8002"),
    ("034567890", "16.90", "4", " " * 13), ("045678901", "10.10", "16", "8004"),
    ("067890123", "7.25", "11", "8006"),
]
NOTEBOOK_C = [
    ("012345678", "21", "9.25"), ("023456789", "7", "13.55"), ("034567890", "2", "17.20"),
    ("056789012", "5", "19.00"), ("099999999", "3", "8.90"),
]


def _inputs(spark, a_rows, b_rows, c_rows):
    a = spark.createDataFrame(
        [(1, i + 1, pid, f"item {pid}", "Supp", "1,00", ean, price, qty, "22", f"A-{pid}")
         for i, (pid, price, qty, ean) in enumerate(a_rows)], A_COLS)
    b = spark.createDataFrame(
        [(2, i + 1, f"AIC{pid}", ean, pid, "Supp", f"item {pid}", qty, price, "22", "1.00", f"B-{pid}", "Y")
         for i, (pid, price, qty, ean) in enumerate(b_rows)], B_COLS)
    c = spark.createDataFrame(
        [("u", i, pid, f"AIC{pid}", "800", f"ITEM {pid}", "Cat", qty, price)
         for i, (pid, qty, price) in enumerate(c_rows)], C_COLS)
    return conform_source_a(a), conform_source_b(b), conform_catalog(c)


def test_notebook_golden_set(spark):
    a, b, c = _inputs(spark, NOTEBOOK_A, NOTEBOOK_B, NOTEBOOK_C)
    inv = reconcile_inventory(a, b, c)
    rows = {r["product_id"]: r for r in inv.collect()}
    assert list(rows) == sorted(rows)
    assert set(rows) == {"012345678", "023456789", "034567890", "045678901", "056789012", "099999999"}
    expected = {
        "012345678": (9.4, 19, "supplier_and_catalog", "Source B", "Source B", 0.3, 0.033, -5, "in_stock", 178.6, "no_action"),
        "023456789": (13.75, 8, "supplier_and_catalog", "Source A", "Source A", -0.65, 0.0496, 2, "in_stock", 110.0, "no_action"),
        "034567890": (16.9, 0, "supplier_and_catalog", "Source B", "Source A", 0.5, 0.0305, 4, "out_of_stock", 0.0, "stock_replenishment"),
        "045678901": (10.2, 13, "supplier_only", "Source A", "Source A", -0.1, 0.0099, 3, "in_stock", 132.6, "catalog_mapping"),
        "056789012": (19.0, 5, "catalog_only", None, None, None, None, None, "low_stock", 95.0, "catalog_mapping"),
        "099999999": (8.9, 3, "catalog_only", None, None, None, None, None, "low_stock", 26.7, "catalog_mapping"),
    }
    keys = ["selected_unit_price", "sellable_qty", "source_coverage", "selected_price_source",
            "stock_constraint_source", "price_gap", "price_gap_pct", "stock_gap",
            "availability_status", "sellable_inventory_value", "review_priority"]
    for pid, want in expected.items():
        assert tuple(rows[pid][k] for k in keys) == want, pid
    assert rows["034567890"]["ean"] == "UNKNOWN"
    assert rows["056789012"]["sku"] == "CATALOG_ONLY" and rows["099999999"]["sku"] == "CATALOG_ONLY"
    assert not any(r["price_gap_flag"] or r["stock_gap_flag"] for r in rows.values())

    cov = {(r[0], r[1]): tuple(r[2:]) for r in coverage_summary(inv).collect()}
    assert cov == {("supplier_and_catalog", "matched"): (3, 27, 288.6),
                   ("catalog_only", "missing_from_supplier_feeds"): (2, 8, 121.7),
                   ("supplier_only", "missing_from_catalog"): (1, 13, 132.6)}
    avail = {(r[0], r[1]): tuple(r[2:]) for r in availability_summary(inv).collect()}
    assert avail == {("low_stock", "catalog_mapping"): (2, 121.7),
                     ("in_stock", "catalog_mapping"): (1, 132.6),
                     ("in_stock", "no_action"): (2, 288.6),
                     ("out_of_stock", "stock_replenishment"): (1, 0.0)}


def test_script_golden_set(spark):
    a, b, c = _inputs(spark, NOTEBOOK_A[:3], NOTEBOOK_B[:3],
                      [NOTEBOOK_C[0], NOTEBOOK_C[1], NOTEBOOK_C[4]])
    rows = {r["product_id"]: r for r in reconcile_inventory(a, b, c).collect()}
    assert set(rows) == {"012345678", "023456789", "034567890", "099999999"}
    assert rows["034567890"]["source_coverage"] == "supplier_only"
    assert rows["034567890"]["review_priority"] == "catalog_mapping"


def test_rule_edges(spark):
    # ties, a missing A price, the 5% boundary and a zero price
    a_rows = [("1", "5,00", "3", "e"), ("2", None, "4", "e"), ("3", "100,00", "10", "e"),
              ("4", "100,00", "10", "e"), ("5", "0,00", "10", "e"), ("6", "7,00", "20", "e")]
    b_rows = [("000000001", "5.00", "3", "e"), ("000000002", "5", "4", "e"),
              ("000000003", "105", "10", "e"), ("000000004", "105.01", "10", "e"),
              ("000000005", "5", "10", "e"), ("000000006", "7", "14", "e")]
    a, b, c = _inputs(spark, a_rows, b_rows, [])
    v = {r["product_id"]: r for r in supplier_view(a, b).collect()}
    assert (v["000000001"]["selected_price_source"], v["000000001"]["stock_constraint_source"]) == ("Source B", "Source B")
    r2 = v["000000002"]
    assert (r2["selected_unit_price"], r2["selected_price_source"], r2["price_gap"], r2["price_gap_pct"]) == (5.0, "Source A", None, None)
    assert (v["000000003"]["price_gap_pct"], v["000000004"]["price_gap_pct"], v["000000005"]["price_gap_pct"]) == (0.05, 0.0501, None)
    inv = {r["product_id"]: r for r in reconcile_inventory(a, b, c).collect()}
    assert inv["000000003"]["price_gap_flag"] is False and inv["000000004"]["price_gap_flag"] is True
    assert inv["000000006"]["stock_gap_flag"] is True and inv["000000006"]["stock_gap"] == -6


def test_catalog_price_fallback_and_quarantine(spark):
    a_rows = [("1", None, "3", "e"), ("2", "1,00", "-1", "e"), ("3", "1,00", "1", "e"),
              ("3", "1,00", "1", "e"), ("", "1,00", "1", "e"), ("7", "2,00", "2", "e")]
    b_rows = [("000000001", None, "3", "e"), ("000000002", "1", "1", "e"), ("000000003", "1", "1", "e"),
              ("000000007", "2", "2", "e")]
    c_rows = [("000000001", "9", "7"), ("000000002", "1", "1"), ("000000007", "-1", "2"),
              ("000000008", "4", "3")]
    a, b, c = _inputs(spark, a_rows, b_rows, c_rows)
    inv = {r["product_id"]: r for r in reconcile_inventory(a, b, c).collect()}
    # 2: negative in A; 3: repeated in A; 7: negative catalog quantity; null key dropped
    assert set(inv) == {"000000001", "000000008"}
    assert inv["000000001"]["selected_unit_price"] == 7.0 and inv["000000001"]["sellable_qty"] == 3
    from feedwright.operators.reconcile import quarantined_keys
    assert sorted(r[0] for r in quarantined_keys(a, b, c).collect()) == ["000000002", "000000003", "000000007"]


def test_result_independent_of_partitioning(spark):
    a, b, c = _inputs(spark, NOTEBOOK_A, NOTEBOOK_B, NOTEBOOK_C)
    base = sorted(reconcile_inventory(a, b, c).collect())
    again = sorted(reconcile_inventory(a.repartition(3), b.repartition(5), c.repartition(2)).collect())
    assert base == again


def test_output_keys_are_a_and_b_or_catalog(spark):
    a, b, c = _inputs(spark, NOTEBOOK_A, NOTEBOOK_B, NOTEBOOK_C)
    keys = {r[0] for r in reconcile_inventory(a, b, c).select("product_id").collect()}
    ka = {r[0] for r in a.select("product_id").collect()}
    kb = {r[0] for r in b.select("product_id").collect()}
    kc = {r[0] for r in c.select("product_id").collect()}
    assert keys == (ka & kb) | kc
    assert reconcile_inventory(a, b, c).where(F.col("product_id").isNull()).count() == 0
