"""Column -> Column rules used across the feed, catalog and survey jobs."""

from feedwright.functions.numbers import (
    NUMBER_PATTERN,
    exact_money_sum,
    parse_decimal,
    round_half_even,
    to_number,
    to_quantity,
)
from feedwright.functions.text import (
    CATALOG_ONLY_SKU,
    NULL_WORDS,
    UNKNOWN_EAN,
    WHITESPACE,
    clean_text,
    fill_sentinel,
    html_escape,
    key_text,
    normalize_product_id,
    null_words_to_null,
    strip_whitespace,
    zero_fill,
)

__all__ = [
    "CATALOG_ONLY_SKU", "NULL_WORDS", "NUMBER_PATTERN", "UNKNOWN_EAN", "WHITESPACE",
    "clean_text", "exact_money_sum", "fill_sentinel", "html_escape", "key_text",
    "normalize_product_id", "null_words_to_null", "parse_decimal", "round_half_even",
    "strip_whitespace", "to_number", "to_quantity", "zero_fill",
]
