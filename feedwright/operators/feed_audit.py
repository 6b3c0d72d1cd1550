"""What each delivered supplier file changed against the version before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.sources.deliveries import FEED_SOURCES, unique_deliveries

COUNTS = ("lines", "bad_lines", "products", "added", "removed", "repriced", "restocked")


def _distinct(column: str) -> Column:
    """The distinct values of a known product in one file; a missing value counts as one."""
    return F.sort_array(F.collect_set(F.when(F.col("product_id").isNotNull(), F.struct(column))))


def audit_deliveries(deliveries: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """One row per delivery, superseded ones included, with counts of its lines and products.

    ``a`` and ``b`` are the conformed lines of all deliveries. ``previous_id`` is the
    delivery of the same path that comes next before it by file time, however late
    either arrived. A line is bad if its product id is missing or repeats in the
    file, or if its quantity or unit price is negative. Products are added, removed,
    repriced or restocked against the previous delivery; a first delivery adds all
    of its products. Exact repeats of lines change only ``lines`` and ``bad_lines``.

    Lines are grouped to one row per file and product first. Each of these is then
    compared with its neighbours in the path's history, so no two files are joined.
    """
    history = Window.partitionBy("source", "path").orderBy("version")
    by_file_time = Window.partitionBy("source", "path").orderBy("modified_at", "delivery_id")
    versions = (unique_deliveries(deliveries).withColumn("version", F.row_number().over(by_file_time))
                .select("source", "delivery_id", "path", "version"))

    lines = None
    for source, rows in zip(FEED_SOURCES, (a, b), strict=True):
        part = rows.select(F.lit(source).alias("source"), "delivery_id", "product_id", "qty", "unit_price")
        lines = part if lines is None else lines.union(part)
    products = (lines.groupBy("source", "delivery_id", "product_id")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count_if((F.col("qty") < 0) | (F.col("unit_price") < 0)).alias("negative"),
                     _distinct("unit_price").alias("prices"), _distinct("qty").alias("qtys"))
                .join(versions, ["source", "delivery_id"]))

    of_product = Window.partitionBy("source", "path", "product_id").orderBy("version")
    known = F.col("product_id").isNotNull()
    in_previous = F.coalesce(F.lag("version").over(of_product) == F.col("version") - 1, F.lit(False))
    in_next = F.coalesce(F.lead("version").over(of_product) == F.col("version") + 1, F.lit(False))
    compared = products.select(
        "source", "delivery_id", "lines",
        F.when(known & (F.col("lines") == 1), F.col("negative")).otherwise(F.col("lines")).alias("bad_lines"),
        known.alias("products"), (known & ~in_previous).alias("added"), (known & ~in_next).alias("dropped_next"),
        (known & in_previous & (F.lag("prices").over(of_product) != F.col("prices"))).alias("repriced"),
        (known & in_previous & (F.lag("qtys").over(of_product) != F.col("qtys"))).alias("restocked"))
    counts = compared.groupBy("source", "delivery_id").agg(
        F.sum("lines").alias("lines"), F.sum("bad_lines").alias("bad_lines"),
        *[F.count_if(c).alias(c) for c in ("products", "added", "dropped_next", "repriced", "restocked")])
    return (versions.join(counts, ["source", "delivery_id"], "left")
            .withColumn("previous_id", F.lag("delivery_id").over(history))
            .withColumn("removed", F.lag("dropped_next").over(history))
            .select("delivery_id", "source", "path", "previous_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS]))
