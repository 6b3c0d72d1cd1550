"""Price, stock and review rules of the inventory reconciliation.

``pa``/``pb`` are the unit prices and ``qa``/``qb`` the quantities of
supplier A and B. Thresholds and labels are parameters with the defaults
the business uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions import round_half_even

SOURCE_A = "Source A"
SOURCE_B = "Source B"

SUPPLIER_AND_CATALOG = "supplier_and_catalog"
SUPPLIER_ONLY = "supplier_only"
CATALOG_ONLY = "catalog_only"

# Catalog alignment label for each source coverage label.
ALIGNMENT_BY_COVERAGE: dict[str, str] = {
    SUPPLIER_AND_CATALOG: "matched",
    SUPPLIER_ONLY: "missing_from_catalog",
    CATALOG_ONLY: "missing_from_supplier_feeds",
}


@dataclass(frozen=True)
class ReviewThresholds:
    """Limits above which a gap needs commercial review; low stock ceiling."""

    price_gap_pct: float = 0.05
    stock_gap: int = 5
    low_stock_max: int = 5


def selected_unit_price(pb: Column, pa: Column) -> Column:
    """The higher of the two prices, ignoring a missing one."""
    return F.greatest(pb, pa)


def sellable_qty(qb: Column, qa: Column) -> Column:
    """The lower of the two quantities: never promise more than both hold."""
    return F.least(qb, qa)


def selected_price_source(pb: Column, pa: Column) -> Column:
    """Source B when its price is at least A's; Source A otherwise, including
    whenever either price is missing."""
    return F.when(pb >= pa, F.lit(SOURCE_B)).otherwise(F.lit(SOURCE_A))


def stock_constraint_source(qb: Column, qa: Column) -> Column:
    """Source B when its quantity is at most A's, else Source A."""
    return F.when(qb <= qa, F.lit(SOURCE_B)).otherwise(F.lit(SOURCE_A))


def price_gap(pb: Column, pa: Column) -> Column:
    """pb - pa, signed, rounded half-even to 2 decimals."""
    return round_half_even(pb - pa, 2)


def price_gap_pct(gap: Column, pb: Column, pa: Column) -> Column:
    """Absolute rounded gap over the lower price, 4 decimals; a ratio, null
    unless both prices exist and the lower is above 0."""
    low = F.least(pb, pa)
    return F.when(pb.isNotNull() & pa.isNotNull() & (low > 0),
                  round_half_even(F.abs(gap) / low, 4))


def stock_gap(qb: Column, qa: Column) -> Column:
    """qb - qa, signed."""
    return qb - qa


def availability_status(qty: Column, t: ReviewThresholds = ReviewThresholds()) -> Column:
    """0 out_of_stock, 1..low_stock_max low_stock, above in_stock, else unknown."""
    return (F.when(qty == 0, F.lit("out_of_stock"))
            .when(qty.between(1, t.low_stock_max), F.lit("low_stock"))
            .when(qty > t.low_stock_max, F.lit("in_stock"))
            .otherwise(F.lit("unknown")))


def catalog_alignment_status(coverage: Column) -> Column:
    """Alignment label for a coverage label (null for anything else)."""
    result = None
    for cov, label in ALIGNMENT_BY_COVERAGE.items():
        result = (F.when(coverage == cov, F.lit(label)) if result is None
                  else result.when(coverage == cov, F.lit(label)))
    return result


def sellable_inventory_value(price: Column, qty: Column) -> Column:
    """price * qty rounded half-even to 2 decimals; null without a price."""
    return round_half_even(price * qty, 2)


def price_gap_flag(pct: Column, t: ReviewThresholds = ReviewThresholds()) -> Column:
    """A price gap ratio strictly above the limit; a missing ratio is no gap."""
    return F.coalesce(pct, F.lit(0.0)) > F.lit(t.price_gap_pct)


def stock_gap_flag(gap: Column, t: ReviewThresholds = ReviewThresholds()) -> Column:
    """A stock gap strictly above the limit either way; a missing gap is no gap."""
    return F.abs(F.coalesce(gap, F.lit(0))) > F.lit(t.stock_gap)


def catalog_gap_flag(coverage: Column) -> Column:
    """Any coverage other than supplier_and_catalog needs catalog mapping."""
    return coverage != F.lit(SUPPLIER_AND_CATALOG)


def review_priority(catalog_gap: Column, availability: Column,
                    price_flag: Column, stock_flag: Column) -> Column:
    """First match wins: catalog gap, out of stock, any gap flag, else none."""
    return (F.when(catalog_gap, F.lit("catalog_mapping"))
            .when(availability == F.lit("out_of_stock"), F.lit("stock_replenishment"))
            .when(price_flag | stock_flag, F.lit("commercial_review"))
            .otherwise(F.lit("no_action")))
