"""Differences between two product catalogs, and what they change in the inventory."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.operators.reconcile import INVENTORY_COLUMNS

CATALOG_FIELDS = ("aic", "ean", "description", "supplier", "catalog_qty", "catalog_unit_price")


def _differing(left: str, right: str, columns: Iterable[str]) -> Column:
    """Sorted names of the columns in which two rows differ, nulls equal to nulls."""
    return F.array_compact(F.array(*[
        F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in sorted(columns)]))


def compare_catalogs(xml: DataFrame, api: DataFrame, xml_inventory: DataFrame, api_inventory: DataFrame) -> DataFrame:
    """One row per product of either conformed catalog, with the differences between the two.

    Columns: product_id; xml_rows and api_rows, the product's rows in each catalog;
    catalog_fields, the fields that differ (null unless each catalog has exactly one
    row); published, which inventories hold the product (both, xml_only, api_only or
    neither); inventory_columns, the columns that differ there (null unless both).

    Catalogs and inventories are stacked and grouped once by product, which takes
    one shuffle and no joins. Rows without a product id are counted out afterwards:
    a filter on the key would be pushed into every scan and normalize each key twice.
    """
    parts = [df.select("product_id", F.struct(*columns).alias(name)) for name, df, columns in (
        ("xml", xml, CATALOG_FIELDS), ("api", api, CATALOG_FIELDS),
        ("xml_inventory", xml_inventory, INVENTORY_COLUMNS), ("api_inventory", api_inventory, INVENTORY_COLUMNS))]
    known = F.col("product_id").isNotNull()
    products = (reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts).groupBy("product_id")
                .agg(F.count(F.when(known, F.col("xml"))).alias("xml_rows"),
                     F.count(F.when(known, F.col("api"))).alias("api_rows"),
                     *[F.any_value(c, ignoreNulls=True).alias(c) for c in ("xml", "api", "xml_inventory", "api_inventory")])
                .where(F.col("xml_rows") + F.col("api_rows") > 0))
    in_xml, in_api = F.col("xml_inventory").isNotNull(), F.col("api_inventory").isNotNull()
    return products.select(
        "product_id", "xml_rows", "api_rows",
        F.when((F.col("xml_rows") == 1) & (F.col("api_rows") == 1), _differing("xml", "api", CATALOG_FIELDS)).alias("catalog_fields"),
        F.when(in_xml & in_api, "both").when(in_xml, "xml_only").when(in_api, "api_only").otherwise("neither").alias("published"),
        F.when(in_xml & in_api, _differing("xml_inventory", "api_inventory", INVENTORY_COLUMNS)).alias("inventory_columns"))
