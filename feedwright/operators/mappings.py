"""Proposals for products that the catalog doesn't know under their product id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import UNKNOWN_EAN, strip_whitespace
from feedwright.operators.rules import SUPPLIER_ONLY


def _codes() -> Column:
    """The row's codes by kind, without those that say nothing."""
    trimmed = {kind: strip_whitespace(kind) for kind in ("ean", "aic")}
    return F.array_compact(F.array(*[
        F.when(~code.isin("", UNKNOWN_EAN), F.struct(F.lit(kind).alias("kind"), code.alias("code"))) for kind, code in trimmed.items()]))


def propose_catalog_mappings(inventory: DataFrame, a: DataFrame, b: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog records that may be supplier products missing from the catalog.

    A product of ``inventory`` that only the suppliers have is paired with every
    record of ``catalog`` that carries its ean or its aic and whose product id
    stands in neither feed. Columns: product_id, url and position of the record,
    catalog_product_id, and matched_on (ean_and_aic, ean or aic).

    Each code is a row of its own with its kind, so one join on equal codes finds
    both kinds of match, and a frequent code can be split like any skewed key.
    """
    supplied = a.select("product_id").union(b.select("product_id")).distinct()
    records = (catalog.join(supplied, "product_id", "left_anti")
               .select("url", "position", F.col("product_id").alias("catalog_product_id"), F.inline(_codes())))
    products = (inventory.where(F.col("source_coverage") == SUPPLIER_ONLY)
                .select("product_id", F.inline(_codes())))
    kinds = (products.join(records, ["kind", "code"])
             .groupBy("product_id", "url", "position", "catalog_product_id")
             .agg(F.bool_or(F.col("kind") == "ean").alias("ean"), F.bool_or(F.col("kind") == "aic").alias("aic")))
    return kinds.select("product_id", "url", "position", "catalog_product_id",
                        F.when(F.col("ean") & F.col("aic"), "ean_and_aic").when(F.col("ean"), "ean").otherwise("aic").alias("matched_on"))
