"""Reconcile supplier A, supplier B and the catalog into one row per product.

Plan shape. Instead of a chain of joins (one shuffle per input per join,
and skew wherever one key is hot), the conformed inputs are stacked with
``unionByName`` and grouped once by product_id. The grouping carries, per
source, the row count, whether any quantity or unit price is negative, and
the source's row; map-side partial aggregation collapses a hot key before
the single shuffle. Every rule after that is a projection over one grouped
row. Quarantined keys (null, repeated within a source, or negative in some
source) are dropped in that same pass.

Semantics kept on purpose: a product must be in both supplier feeds to get a
supplier view; a product in only one feed is dropped, unless the catalog has
it, in which case it is reported as catalog_only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import CATALOG_ONLY_SKU
from feedwright.operators import rules as R

_A_FIELDS = ("unit_price", "qty")
_B_FIELDS = ("aic", "ean", "sku", "description", "supplier", "unit_price", "qty")
_C_FIELDS = ("aic", "ean", "description", "supplier", "catalog_qty", "catalog_unit_price")

SUPPLIER_VIEW_COLUMNS = (
    "product_id", "aic", "ean", "sku", "description", "supplier", "selected_unit_price",
    "sellable_qty", "selected_price_source", "stock_constraint_source", "price_gap",
    "price_gap_pct", "stock_gap",
)
ALIGN_COLUMNS = (
    "product_id", "aic", "ean", "sku", "description", "supplier", "selected_unit_price",
    "sellable_qty", "source_coverage",
)
INVENTORY_COLUMNS = (
    "product_id", "aic", "ean", "sku", "description", "supplier", "selected_unit_price",
    "sellable_qty", "source_coverage", "selected_price_source", "stock_constraint_source",
    "price_gap", "price_gap_pct", "stock_gap", "availability_status",
    "catalog_alignment_status", "sellable_inventory_value", "price_gap_flag",
    "stock_gap_flag", "catalog_gap_flag", "review_priority",
)
# The types of these columns, for reading published files.
INVENTORY_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in zip(INVENTORY_COLUMNS, (
    *["string"] * 6, "double", "long", "string", "string", "string", "double", "double", "long", "string", "string", "double",
    "boolean", "boolean", "boolean", "string"), strict=True))
INVENTORY_WITH_CATALOG_COLUMNS = (
    INVENTORY_COLUMNS[:14] + ("catalog_qty", "catalog_unit_price") + INVENTORY_COLUMNS[14:])


def _stack(sources: dict[str, tuple[DataFrame, str, str, tuple[str, ...]]], carried: tuple[str, ...] = ()) -> DataFrame:
    """Rows of every source with product_id, qty, price and a struct column
    named after the source holding its fields (null in other sources' rows).
    Columns named in ``carried`` come along."""
    parts = []
    for tag, (df, qty, price, fields) in sources.items():
        parts.append(df.select(
            "product_id",
            F.col(qty).cast("bigint").alias("_qty"),
            F.col(price).cast("double").alias("_price"),
            F.struct(*fields).alias(tag), *carried))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked


def inventory_sources(a: DataFrame, b: DataFrame, catalog: DataFrame | None,
                      catalog_fields: tuple[str, ...] = _C_FIELDS) -> dict[str, tuple[DataFrame, str, str, tuple[str, ...]]]:
    """The inputs by tag, each with its quantity and price columns and the fields that the rules use."""
    sources = {"a": (a, "qty", "unit_price", _A_FIELDS),
               "b": (b, "qty", "unit_price", _B_FIELDS)}
    if catalog is not None:
        sources["c"] = (catalog, "catalog_qty", "catalog_unit_price", catalog_fields)
    return sources


def stacked_facts(sources: dict[str, tuple[DataFrame, str, str, tuple[str, ...]]], by: tuple[str, ...] = ()) -> DataFrame:
    """What the rules need of each product, per value of the ``by`` columns.

    Columns: product_id, ``by``, ``negative`` (some quantity or price is),
    ``keyed`` (rows with a key), and ``<tag>_rows`` and ``<tag>`` (some row) of
    every source.
    """
    negative = F.coalesce(F.col("_qty") < 0, F.lit(False)) | F.coalesce(F.col("_price") < 0, F.lit(False))
    # Null keys are found by counting non-null keys in the group rather than
    # by a predicate on the key: a key predicate would be pushed below the
    # union into every input and re-evaluate the key normalization there.
    aggs = [F.bool_or(negative).alias("negative"), F.count("product_id").alias("keyed")]
    for tag in sources:
        aggs += [F.count(tag).alias(f"{tag}_rows"), F.any_value(tag, ignoreNulls=True).alias(tag)]
    return _stack(sources, by).groupBy("product_id", *by).agg(*aggs)


def keyed_sources(a: DataFrame, b: DataFrame, catalog: DataFrame | None = None,
                  catalog_fields: tuple[str, ...] = _C_FIELDS) -> DataFrame:
    """Group all inputs by product_id in one shuffle.

    Columns: product_id, ``<tag>_rows`` and ``<tag>`` (the row when there is
    exactly one) for tags a, b and c, and ``quarantined``: the key is null,
    repeats within a source, or has a negative quantity or unit price in any
    source.
    """
    sources = inventory_sources(a, b, catalog, catalog_fields)
    out = with_quarantine(stacked_facts(sources), tuple(sources))
    if catalog is None:
        out = out.withColumn("c_rows", F.lit(0).cast("bigint")).withColumn(
            "c", F.lit(None).cast(f"struct<{','.join(f + ':string' for f in catalog_fields)}>"))
    return out


def with_quarantine(facts: DataFrame, tags: tuple[str, ...]) -> DataFrame:
    """``facts`` with ``quarantined`` in place of what it is decided from."""
    repeated = reduce(Column.__or__, [F.col(f"{tag}_rows") > 1 for tag in tags])
    return facts.withColumn("quarantined", (F.col("keyed") == 0) | repeated | F.col("negative")).drop("negative", "keyed")


def quarantined_keys(a: DataFrame, b: DataFrame, catalog: DataFrame) -> DataFrame:
    """Non-null product ids left out of the reconciliation (one row each)."""
    g = keyed_sources(a, b, catalog)
    return g.where(F.col("quarantined")).select("product_id").where(F.col("product_id").isNotNull())


def _view_columns() -> dict[str, Column]:
    """Supplier-view values for a grouped row that is in both feeds."""
    pa, pb = F.col("a.unit_price"), F.col("b.unit_price")
    qa, qb = F.col("a.qty"), F.col("b.qty")
    gap = R.price_gap(pb, pa)
    return {
        "aic": F.col("b.aic"), "ean": F.col("b.ean"), "sku": F.col("b.sku"),
        "description": F.col("b.description"), "supplier": F.col("b.supplier"),
        "selected_unit_price": R.selected_unit_price(pb, pa),
        "sellable_qty": R.sellable_qty(qb, qa),
        "selected_price_source": R.selected_price_source(pb, pa),
        "stock_constraint_source": R.stock_constraint_source(qb, qa),
        "price_gap": gap,
        "price_gap_pct": R.price_gap_pct(gap, pb, pa),
        "stock_gap": R.stock_gap(qb, qa),
    }


def supplier_view(a: DataFrame, b: DataFrame) -> DataFrame:
    """Match the two supplier feeds on product_id and pick price and stock
    conservatively. Keys quarantined in either feed are left out; one row per
    key present in both. Identity and text come from B with no fallback."""
    g = keyed_sources(a, b).where(~F.col("quarantined") & (F.col("a_rows") == 1) & (F.col("b_rows") == 1))
    cols = _view_columns()
    return g.select("product_id", *[cols[c].alias(c) for c in SUPPLIER_VIEW_COLUMNS[1:]])


def _aligned(g: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Supplier view and catalog combined for each clean key in (A and B) or C; ``carried`` columns come along."""
    in_view = (F.col("a_rows") == 1) & (F.col("b_rows") == 1)
    in_cat = F.col("c_rows") == 1
    g = g.where(~F.col("quarantined") & (in_view | in_cat))
    view = _view_columns()

    def v(name: str) -> Column:
        return F.when(in_view, view[name])

    coverage = (F.when(in_view & in_cat, F.lit(R.SUPPLIER_AND_CATALOG))
                .when(in_view, F.lit(R.SUPPLIER_ONLY))
                .otherwise(F.lit(R.CATALOG_ONLY)))
    return g.select(
        "product_id",
        F.coalesce(v("aic"), F.col("c.aic")).alias("aic"),
        F.coalesce(v("ean"), F.col("c.ean")).alias("ean"),
        F.coalesce(v("sku"), F.lit(CATALOG_ONLY_SKU)).alias("sku"),
        F.coalesce(v("description"), F.col("c.description")).alias("description"),
        F.coalesce(v("supplier"), F.col("c.supplier")).alias("supplier"),
        F.coalesce(v("selected_unit_price"), F.col("c.catalog_unit_price").cast("double"))
        .alias("selected_unit_price"),
        F.coalesce(v("sellable_qty"), F.col("c.catalog_qty").cast("bigint"), F.lit(0).cast("bigint"))
        .alias("sellable_qty"),
        coverage.alias("source_coverage"),
        v("selected_price_source").alias("selected_price_source"),
        v("stock_constraint_source").alias("stock_constraint_source"),
        v("price_gap").alias("price_gap"),
        v("price_gap_pct").alias("price_gap_pct"),
        v("stock_gap").alias("stock_gap"),
        F.col("c.catalog_qty").cast("bigint").alias("catalog_qty"),
        F.col("c.catalog_unit_price").cast("double").alias("catalog_unit_price"),
        *carried,
    )


def align_catalog(a: DataFrame, b: DataFrame, catalog: DataFrame) -> DataFrame:
    """Full match of the supplier view with the catalog (quarantine over all
    three inputs): attributes from the supplier view, else the catalog; sku
    else CATALOG_ONLY; price and stock fall back to the catalog's."""
    return _aligned(keyed_sources(a, b, catalog)).select(*ALIGN_COLUMNS)


def classify(aligned: DataFrame, t: R.ReviewThresholds = R.ReviewThresholds()) -> DataFrame:
    """Availability, alignment, value, gap flags and review priority."""
    avail = R.availability_status(F.col("sellable_qty"), t)
    gap_flag = R.catalog_gap_flag(F.col("source_coverage"))
    pflag = R.price_gap_flag(F.col("price_gap_pct"), t)
    sflag = R.stock_gap_flag(F.col("stock_gap"), t)
    labelled = aligned.withColumns({
        "availability_status": avail,
        "catalog_alignment_status": R.catalog_alignment_status(F.col("source_coverage")),
        "sellable_inventory_value": R.sellable_inventory_value(F.col("selected_unit_price"),
                                                              F.col("sellable_qty")),
        "price_gap_flag": pflag,
        "stock_gap_flag": sflag,
        "catalog_gap_flag": gap_flag,
    })
    return labelled.withColumn(
        "review_priority",
        R.review_priority(F.col("catalog_gap_flag"), F.col("availability_status"),
                          F.col("price_gap_flag"), F.col("stock_gap_flag")))


def reviewed(grouped: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Inventory rows of grouped products (see keyed_sources), followed by the ``carried`` columns."""
    return classify(_aligned(grouped, carried)).select(*INVENTORY_COLUMNS, *carried)


def reconcile_inventory(a: DataFrame, b: DataFrame, catalog: DataFrame,
                        keep_catalog_columns: bool = False,
                        thresholds: R.ReviewThresholds = R.ReviewThresholds(),
                        sort: bool = True) -> DataFrame:
    """One reviewed row per product in (A and B) or the catalog.

    Columns are INVENTORY_COLUMNS, or INVENTORY_WITH_CATALOG_COLUMNS when
    ``keep_catalog_columns`` (the catalog's own quantity and price, null when
    the key has no catalog row). Sorted by product_id as text.
    """
    out = classify(_aligned(keyed_sources(a, b, catalog)), thresholds)
    columns = INVENTORY_WITH_CATALOG_COLUMNS if keep_catalog_columns else INVENTORY_COLUMNS
    out = out.select(*columns)
    return out.orderBy("product_id") if sort else out
