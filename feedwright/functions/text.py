"""Text rules for supplier feeds: null words, trimming, product keys, HTML escaping.

Every function maps a Column to a Column and compiles to built-in Spark
expressions, so the rules stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions._cols import ColumnOrName, as_col

# Cell values that a delimited-text reader treats as missing by default.
# Matched exactly: case-sensitive and untrimmed.
NULL_WORDS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Characters that count as white space when trimming: the Unicode White_Space
# set plus the four information separators U+001C..U+001F.
WHITESPACE: str = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Sentinels written into conformed feeds.
UNKNOWN_EAN = "UNKNOWN"
CATALOG_ONLY_SKU = "CATALOG_ONLY"

PRODUCT_ID_WIDTH = 9


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# NULL_WORDS as one SQL array literal: a single expression to build, where a
# list of 19 literals would cost 19 round trips to the JVM per column.
_NULL_WORDS_SQL = "array(" + ", ".join(_sql_string(w) for w in NULL_WORDS) + ")"


def null_words_to_null(col: ColumnOrName) -> Column:
    """Null for a cell that exactly equals one of NULL_WORDS, else the cell."""
    c = as_col(col)
    return F.when(~F.array_contains(F.expr(_NULL_WORDS_SQL), c), c)


def strip_whitespace(col: ColumnOrName) -> Column:
    """Trim WHITESPACE characters from both ends; inner text is unchanged."""
    return F.btrim(as_col(col), F.lit(WHITESPACE))


def clean_text(col: ColumnOrName) -> Column:
    """Trim white space; an empty result or the exact text ``nan`` becomes null.

    Case, accents and inner white space are kept, so ``NAN`` stays ``NAN``.
    ``nullif`` evaluates the trimmed text once.
    """
    return F.nullif(F.nullif(strip_whitespace(col), F.lit("")), F.lit("nan"))


def fill_sentinel(col: ColumnOrName, value: str) -> Column:
    """Replace null with a literal marker such as UNKNOWN_EAN."""
    return F.coalesce(as_col(col), F.lit(value))


def key_text(col: ColumnOrName) -> Column:
    """The product key before zero-filling: drop one trailing ``.0`` (a number
    that went through a float), trim white space, blank becomes null."""
    no_float_tail = F.regexp_replace(as_col(col), r"\.0(?=\n?\z)", "")
    return F.nullif(strip_whitespace(no_float_tail), F.lit(""))


def zero_fill(col: ColumnOrName, width: int = PRODUCT_ID_WIDTH) -> Column:
    """Zero-fill key text to ``width`` characters, zeros placed after a
    leading sign; longer keys are kept whole, never truncated.

    Built from two regular expressions over ``width`` zeros, a marker and
    the text, so the input is referenced once: the first drops as many of
    the added zeros as the text's length allows (at most ``width``), the
    second removes the marker and moves a leading sign in front of the
    zeros. A key that holds a sign elsewhere, such as ``0-5``, is padded
    without moving it.
    """
    marked = F.concat(F.lit("0" * width + "\x00"), as_col(col))
    padded = F.regexp_replace(marked, "^0{0,%d}(?=(?s:.){%d})" % (width, width + 1), "")
    return F.regexp_replace(padded, "^(0*)\x00([-+]?)", "$2$1")


def normalize_product_id(col: ColumnOrName, width: int = PRODUCT_ID_WIDTH) -> Column:
    """Turn a raw product id into the fixed-width text business key.

    In order: drop one trailing ``.0``, trim white space, map blank to null,
    then zero-fill to ``width`` characters with the zeros placed after a
    leading sign. Longer keys are kept whole; case and inner characters are
    unchanged. In wide projections select ``key_text`` first and apply
    ``zero_fill`` to it in a second projection, so the trimming runs once.
    """
    return zero_fill(key_text(col), width)


def html_escape(col: ColumnOrName) -> Column:
    """Escape ``& < > " '`` for safe inclusion in HTML text or attributes."""
    c = as_col(col)
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    c = F.replace(c, F.lit(">"), F.lit("&gt;"))
    c = F.replace(c, F.lit('"'), F.lit("&quot;"))
    return F.replace(c, F.lit("'"), F.lit("&#x27;"))
