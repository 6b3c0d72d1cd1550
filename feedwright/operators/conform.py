"""Standardize raw feed, API and XML catalog rows into typed rows.

Each conform step is two projections over its input, fused into the scan's
code-generated stage: the first trims the product key once, the second
zero-fills it and converts every other field. Keeping the trimmed key as a
column of its own stops the optimizer from repeating the trim for each of
its uses. Repeated rows are kept (they are reported by the quality
operators, not silently dropped here).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import (
    UNKNOWN_EAN,
    clean_text,
    fill_sentinel,
    key_text,
    null_words_to_null,
    parse_decimal,
    to_number,
    to_quantity,
    zero_fill,
)

SOURCE_A_COLUMNS = ("delivery_id", "line_no", "product_id", "description", "supplier",
                    "list_price", "ean", "unit_price", "qty", "vat_rate", "sku")
SOURCE_B_COLUMNS = ("delivery_id", "line_no", "aic", "ean", "product_id", "supplier",
                    "description", "qty", "unit_price", "vat_rate", "list_price", "sku",
                    "feed_flag")


def _nw(name: str):
    return null_words_to_null(F.col(name))


def _with_key_text(df: DataFrame, null_words: bool) -> DataFrame:
    raw = _nw("product_id") if null_words else F.col("product_id")
    return df.withColumn("_key", key_text(raw))


def _key() -> F.Column:
    return zero_fill(F.col("_key")).alias("product_id")


def conform_source_a(raw: DataFrame) -> DataFrame:
    """Supplier A (decimal commas). Reader null words become null first; the
    key is normalized, text cleaned, a missing EAN becomes UNKNOWN, prices
    parse commas, quantity is whole with missing as 0; sku is unchanged."""
    return _with_key_text(raw, True).select(
        "delivery_id", "line_no",
        _key(),
        clean_text(_nw("description")).alias("description"),
        clean_text(_nw("supplier")).alias("supplier"),
        parse_decimal(_nw("list_price")).alias("list_price"),
        fill_sentinel(clean_text(_nw("ean")), UNKNOWN_EAN).alias("ean"),
        parse_decimal(_nw("unit_price")).alias("unit_price"),
        to_quantity(_nw("qty")).alias("qty"),
        to_number(_nw("vat_rate")).alias("vat_rate"),
        _nw("sku").alias("sku"),
    )


def conform_source_b(raw: DataFrame) -> DataFrame:
    """Supplier B (decimal points): as supplier A, but numbers take no comma,
    so ``9,40`` is null. aic, sku and feed_flag are carried unchanged; the
    trailing empty field is dropped and feed_flag never filters rows."""
    return _with_key_text(raw, True).select(
        "delivery_id", "line_no",
        _nw("aic").alias("aic"),
        fill_sentinel(clean_text(_nw("ean")), UNKNOWN_EAN).alias("ean"),
        _key(),
        clean_text(_nw("supplier")).alias("supplier"),
        clean_text(_nw("description")).alias("description"),
        to_quantity(_nw("qty")).alias("qty"),
        to_number(_nw("unit_price")).alias("unit_price"),
        to_number(_nw("vat_rate")).alias("vat_rate"),
        to_number(_nw("list_price")).alias("list_price"),
        _nw("sku").alias("sku"),
        _nw("feed_flag").alias("feed_flag"),
    )


def _conform_catalog_fields(df: DataFrame, keys: list[str]) -> DataFrame:
    return _with_key_text(df, False).select(
        *keys,
        _key(),
        F.col("aic"),
        clean_text("ean").alias("ean"),
        clean_text("description").alias("description"),
        clean_text("supplier").alias("supplier"),
        to_quantity("catalog_qty").alias("catalog_qty"),
        to_number("catalog_unit_price").alias("catalog_unit_price"),
    )


def conform_catalog(records: DataFrame) -> DataFrame:
    """API catalog records (text fields) to typed rows keyed by url and
    position. No EAN sentinel; ``n/d`` quantity is 0 and ``-1`` stays -1."""
    return _conform_catalog_fields(records, ["url", "position"])


def conform_catalog_xml(rows: DataFrame) -> DataFrame:
    """XML catalog rows to typed rows, one per Product element, repeats kept.
    Reader null words do not apply to XML text; a decimal comma price is null."""
    return _conform_catalog_fields(rows, ["archive_id"])
