"""Quality gates and catalog API responses."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from feedwright.operators import quality as Q
from feedwright.sources import catalog_api as API


def _feed(spark, rows):
    return spark.createDataFrame(rows, "product_id string, qty long, unit_price double, list_price double")


def _inputs(spark, a, b, c):
    ref = F.col("product_id")
    return [Q.QualityInput(Q.SOURCE_A, _feed(spark, a), "qty", "unit_price", ("list_price",), ref),
            Q.QualityInput(Q.SOURCE_B, _feed(spark, b), "qty", "unit_price", ("list_price",), ref),
            Q.QualityInput(Q.CATALOG, _feed(spark, c), "qty", "unit_price", (), ref)]


def test_duplicates_count_rows_beyond_first_with_null_as_a_key(spark):
    a = [("000000001",) + (1, 1.0, 1.0)] * 3 + [(None, 1, 1.0, 1.0)] * 2 + [("000000002", 1, 1.0, 1.0)]
    qi = _inputs(spark, a, [("x", 1, 1.0, 1.0)], [("y", 1, 1.0, 1.0)])
    d = {r[0]: r[1] for r in Q.duplicate_keys(qi).collect()}
    assert d == {"Source A": 3, "Source B": 0, "Catalog": 0}
    rep = {r[0]: tuple(r[1:]) for r in Q.quality_report(qi).collect()}
    assert rep["Source A"] == (6, 3, 2, 0)


def test_gate_order_and_list_price_only_reported(spark):
    a = [("1", -1, 1.0, -5.0), ("2", 1, 1.0, 1.0)]
    b = [("1", 1, 1.0, 1.0), ("1", 1, 1.0, 1.0)]
    c = [("1", 1, None, None)]
    qi = _inputs(spark, a, b, c)
    v = Q.validate_inputs(qi).orderBy("check_order").collect()
    assert [(r["check_order"], r["source"], r["check"]) for r in v] == [
        (2, "Source B", "duplicate_product_id"), (4, "Source A", "negative_quantity")]
    try:
        Q.raise_on_violations(Q.validate_inputs(qi))
        raise AssertionError("gate did not raise")
    except Q.InputValidationError as e:
        assert "Source B: duplicate_product_id" in str(e)
    only_list = _inputs(spark, [("1", 1, 1.0, -2.0)], [("1", 1, 1.0, 1.0)], [("1", 1, 1.0, 1.0)])
    assert Q.validate_inputs(only_list).count() == 0
    assert {r[0]: r[4] for r in Q.quality_report(only_list).collect()}["Source A"] == 1


def test_route_exceptions_reasons(spark):
    a = [("1", 1, 1.0, 1.0), ("1", -1, -2.0, 1.0), (None, 1, 1.0, 1.0), ("3", 0, 0.0, 1.0)]
    qi = _inputs(spark, a, [("z", 1, 1.0, 1.0)], [("z", 1, 1.0, 1.0)])
    got = sorted(((r["product_id"], tuple(r["reasons"])) for r in Q.route_exceptions(qi).collect()
                  if r["source"] == "Source A"), key=repr)
    assert got == sorted([("1", ("duplicate_product_id",)),
                          ("1", ("duplicate_product_id", "negative_quantity", "negative_unit_price")),
                          (None, ("missing_product_id",))], key=repr)


def _payloads(spark, bodies):
    rows = [(i, f"u{i}", 200, b) for i, b in enumerate(bodies)]
    return (spark.createDataFrame(rows, "payload_id long, url string, http_status int, body string")
            .withColumn("requested_at", F.current_timestamp()).withColumn("attempt", F.lit(1))
            .withColumn("error", F.lit(None).cast("string")))


def test_unwrap_shapes(spark):
    bodies = ['{"products": 3}', "{}", '[{"product_id": "1"}]', '{"products": [{"a": 1}, {"b": 2}], "page": 1}',
              '{"products": [1,', None, '{"products": null}']
    got = {r["payload_id"]: (r["accepted"], r["products"])
           for r in API.unwrap_products(_payloads(spark, bodies)).collect()}
    assert got == {0: (False, None), 1: (False, None), 2: (True, 1), 3: (True, 2), 4: (False, None),
                   5: (False, None), 6: (False, None)}


def test_missing_fields(spark):
    bodies = ['[{"product_id": null, "aic": 1}, {"ean": "x", "description": "d", "supplier": "s", '
              '"catalog_qty": 1, "catalog_unit_price": 2}]', "[]", '[5, {"aic": 1}]']
    got = {r[0]: r[1] for r in API.missing_fields(_payloads(spark, bodies)).collect()}
    assert got[0] == []
    assert got[1] == sorted(API.CATALOG_FIELDS)
    assert got[2] == sorted(set(API.CATALOG_FIELDS) - {"aic"})


def test_hash_laws(spark):
    recs = [{"product_id": "1", "aic": "a", "tags": ["x"]}, {"product_id": "2", "aic": "b"}]
    reordered_keys = [{"aic": "a", "tags": ["x"], "product_id": "1"}, {"aic": "b", "product_id": "2"}]
    bodies = [json.dumps({"products": recs, "page": 1, "next": None}),
              json.dumps({"next": "n", "products": reordered_keys}),
              json.dumps(recs),
              json.dumps(list(reversed(recs))),
              json.dumps([recs[0], {"product_id": "2", "aic": "c"}]),
              json.dumps([recs[0], {"product_id": "2", "aic": "b", "extra": 1}])]
    d = {r[0]: r[1] for r in API.hash_payloads(_payloads(spark, bodies)).collect()}
    assert d[0] == d[1] == d[2]
    assert len({d[0], d[3], d[4], d[5]}) == 4


def test_record_text_and_fetch_outcomes(spark):
    body = json.dumps({"products": [{"product_id": 10000000.0, "catalog_qty": "n/d",
                                     "catalog_unit_price": 12.50, "aic": None, "ean": 8000700000135}]})
    p = _payloads(spark, [body])
    rec = API.catalog_from_records(API.current_payloads(p)).collect()[0]
    assert (rec["product_id"], rec["catalog_qty"], rec["aic"], rec["ean"]) == ("10000000", "n/d", None, "8000700000135")
    assert rec["catalog_unit_price"] == "12.5" and rec["position"] == 0
    log = spark.createDataFrame([
        (1, "a", 1, 503, None, None), (2, "a", 2, None, None, "timeout"), (3, "a", 3, 200, "[]", None),
        (4, "b", 1, 200, '{"products": 3}', None), (5, "c", 1, 500, None, None),
        (6, "c", 2, None, None, "read timed out")],
        "payload_id long, url string, attempt int, http_status int, body string, error string")
    out = {r["url"]: (r["attempts"], r["succeeded"], r["last_status"], r["error"])
           for r in API.fetch_outcomes(log).collect()}
    assert out == {"a": (3, True, 200, None), "b": (1, False, 200, "bad body"),
                   "c": (2, False, None, "read timed out")}


def test_quarantine_report_counts_every_left_out_row(spark):
    a = [("000000001", -1, 1.0, 1.0), ("000000002", 1, 1.0, 1.0), ("000000003", 1, 1.0, 1.0),
         (None, 1, 1.0, 1.0)]
    b = [("000000002", 1, 1.0, 1.0), ("000000002", 1, 1.0, 1.0), ("000000003", 1, 1.0, 1.0),
         ("000000001", 1, 1.0, 1.0)]
    c = [("000000003", 1, 2.0, None)]
    # give every row its own reference (the helper uses the key as reference)
    qi = [Q.QualityInput(q.source, q.df.withColumn("_i", F.monotonically_increasing_id()), q.qty, q.price,
                         q.other_numeric, F.col("_i").cast("string")) for q in _inputs(spark, a, b, c)]
    keys = spark.createDataFrame([("000000001",), ("000000002",)], "product_id string")
    got = {(r[0], r[1]): r[2] for r in Q.quarantine_report(qi, keys).collect()}
    assert got == {("Source A", "negative_quantity"): 1, ("Source A", "key_quarantined_in_other_input"): 1,
                   ("Source A", "missing_product_id"): 1, ("Source B", "duplicate_product_id"): 2,
                   ("Source B", "key_quarantined_in_other_input"): 1}


def test_text_after_the_json_value_is_rejected(spark):
    bodies = ['[{"a":1}]', '[{"a":1}] trailing', '{"products":[{"a":1}]} x', '{"products":[]}', " [ ] ", "[1]] [[2]", "[1],[2]", "", None,
              '{"products":3}']
    rows = [(k, "u", 200, b) for k, b in enumerate(bodies)]
    calls = spark.createDataFrame(rows, "payload_id long, url string, http_status int, body string")
    got = {r["payload_id"]: r["products"] for r in API.unwrap_products(calls).collect() if r["accepted"]}
    assert got == {0: 1, 3: 0, 4: 0}
