"""Summaries of the reconciled inventory.

Each is one grouped aggregation with partial aggregation before the shuffle;
money is summed as an exact 2-decimal amount so the result does not depend
on partitioning, and a group whose values are all missing sums to 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import exact_money_sum


def coverage_summary(inventory: DataFrame) -> DataFrame:
    """Products, sellable quantity and inventory value per source coverage and
    catalog alignment status; largest groups first."""
    return (inventory.groupBy("source_coverage", "catalog_alignment_status")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.coalesce(F.sum("sellable_qty"), F.lit(0)).cast("bigint").alias("sellable_qty"),
                 exact_money_sum("sellable_inventory_value").alias("inventory_value"))
            .orderBy(F.desc("products"), "source_coverage", "catalog_alignment_status"))


def availability_summary(inventory: DataFrame) -> DataFrame:
    """Products and inventory value per availability status and review
    priority; ordered by priority name, then largest groups first."""
    return (inventory.groupBy("availability_status", "review_priority")
            .agg(F.count(F.lit(1)).alias("products"),
                 exact_money_sum("sellable_inventory_value").alias("inventory_value"))
            .orderBy("review_priority", F.desc("products"), "availability_status"))


def review_queue_by_supplier(inventory: DataFrame) -> DataFrame:
    """Review workload per supplier (as written, null its own group) and
    review priority: products and inventory value."""
    return (inventory.groupBy("supplier", "review_priority")
            .agg(F.count(F.lit(1)).alias("products"),
                 exact_money_sum("sellable_inventory_value").alias("inventory_value")))
