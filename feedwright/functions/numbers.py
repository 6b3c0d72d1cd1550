"""Number rules for supplier feeds: strict parsing, quantities, rounding, exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions._cols import ColumnOrName, as_col
from feedwright.functions.text import strip_whitespace

# A number is an optional sign, digits with an optional fractional part (or a
# point and digits), and an optional exponent. Anything else is not a number,
# including infinities, NaN and type suffixes such as ``1.5d``.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INFINITY = float("inf")


def to_number(col: ColumnOrName) -> Column:
    """Parse text as a double, or null when it is not a finite number.

    White space around the text is ignored; a decimal comma is not a number.
    The text is trimmed and matched once: a non-number extracts as the empty
    string, which casts to null; an overflow to infinity is nulled.
    """
    number = F.regexp_extract(strip_whitespace(as_col(col)), NUMBER_PATTERN, 0)
    value = number.try_cast("double")
    return F.nullif(F.nullif(value, F.lit(_INFINITY)), F.lit(-_INFINITY))


def parse_decimal(col: ColumnOrName) -> Column:
    """Parse a price written with a decimal comma: every comma becomes a point.

    ``12,50`` is 12.5 and ``1,234`` is 1.234; ``1.234,56`` has two points and
    is null.
    """
    return to_number(F.translate(as_col(col), ",", "."))


def to_quantity(col: ColumnOrName) -> Column:
    """Whole stock quantity: parse, truncate toward zero, missing becomes 0."""
    return F.coalesce(to_number(col).try_cast("bigint"), F.lit(0).cast("bigint"))


def round_half_even(col: ColumnOrName, digits: int) -> Column:
    """Round like NumPy: scale the binary value by 10**digits, round half to
    even, scale back. Adding 0.0 turns a negative zero into zero."""
    scale = float(10 ** digits)
    return F.rint(as_col(col) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def exact_money_sum(col: ColumnOrName) -> Column:
    """Sum of 2-decimal amounts, exact and independent of row order.

    Summed as a decimal so partitioning cannot change the result; a group
    whose values are all null sums to 0.
    """
    total = F.sum(as_col(col).cast("decimal(28,2)"))
    return F.coalesce(total, F.lit(0).cast("decimal(38,2)")).cast("double")
