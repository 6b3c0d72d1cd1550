"""A hot key holding a third of all rows: results stay whole and correct,
and the grouping pre-aggregates before its shuffle. Rows are generated with
Spark for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedwright.operators import quality as Q
from feedwright.operators.reconcile import keyed_sources, reconcile_inventory

N = 30_000
HOT = "000000042"


def _feed(spark, with_aic: bool):
    ids = spark.range(N).select(
        F.when(F.col("id") % 3 == 0, F.lit(HOT))
        .otherwise(F.lpad(F.col("id").cast("string"), 9, "0")).alias("product_id"),
        F.col("id").alias("line_no"),
        (F.col("id") % 50).cast("bigint").alias("qty"),
        (F.col("id") % 70 + 1).cast("double").alias("unit_price"),
        F.lit(1.0).alias("list_price"))
    if with_aic:
        ids = ids.select("*", F.lit("AIC").alias("aic"), F.lit("EAN").alias("ean"), F.lit("SKU").alias("sku"),
                         F.lit("d").alias("description"), F.lit("s").alias("supplier"))
    return ids


def test_hot_key_is_quarantined_and_the_rest_is_whole(spark):
    a, b = _feed(spark, False), _feed(spark, True)
    c = spark.createDataFrame([(HOT, "x", "e", "d", "s", 1, 1.0), ("000000001", "x", "e", "d", "s", 2, 3.0)],
                              "product_id string, aic string, ean string, description string, supplier string, "
                              "catalog_qty long, catalog_unit_price double")
    inv = reconcile_inventory(a, b, c, sort=False)
    keys = {r[0] for r in inv.select("product_id").collect()}
    expected = {f"{i:09d}" for i in range(N) if i % 3 != 0}
    assert HOT not in keys and keys == expected
    plan = keyed_sources(a, b, c)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "Exchange hashpartitioning(product_id" in plan

    ref = F.col("line_no").cast("string")
    qi = [Q.QualityInput(Q.SOURCE_A, a, "qty", "unit_price", ("list_price",), ref),
          Q.QualityInput(Q.SOURCE_B, b, "qty", "unit_price", ("list_price",), ref)]
    ex = Q.route_exceptions(qi)
    assert ex.where(F.col("product_id") == HOT).count() == 2 * (N // 3)
    assert ex.where(F.col("product_id") != HOT).count() == 0
    dup = {r[0]: r[1] for r in Q.duplicate_keys(qi).collect()}
    assert dup == {Q.SOURCE_A: N // 3 - 1, Q.SOURCE_B: N // 3 - 1}
