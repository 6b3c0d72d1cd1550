"""Scalar rules: product keys, numbers, text, rounding."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from feedwright.functions import (
    clean_text,
    normalize_product_id,
    null_words_to_null,
    parse_decimal,
    round_half_even,
    to_number,
    to_quantity,
)


def _apply(spark, fn, values, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize_product_id(spark):
    raw = ["12345678.0", " 42 ", "1234567890", "-12", "123.0 ", None, "   ", "\t7\xa0", "abc", "-", "+5"]
    assert _apply(spark, normalize_product_id, raw) == [
        "012345678", "000000042", "1234567890", "-00000012", "0000123.0", None, None,
        "000000007", "000000abc", "-00000000", "+00000005"]


def test_normalize_matches_python_zfill_rule(spark):
    raw = ["1", "01", "1.0", "000000001", "12.00", "x.0", " 9.0", " -3 "]
    expected = []
    for r in raw:
        s = r[:-2] if r.endswith(".0") else r
        s = s.strip()
        expected.append(s.zfill(9) if s else None)
    assert _apply(spark, normalize_product_id, raw) == expected


def test_parse_decimal(spark):
    assert _apply(spark, parse_decimal, ["12,50", "1,234", "1.234,56", "abc", " 3,5 ", None]) == [
        12.5, 1.234, None, None, 3.5, None]


def test_to_number(spark):
    assert _apply(spark, to_number, ["9,40", "1e3", "1.5d", "NaN", "8.", ".5", "-2", "inf",
                                     "1e400", " 7 ", "", None, "1f"]) == [
        None, 1000.0, None, None, 8.0, 0.5, -2.0, None, None, 7.0, None, None, None]


def test_to_quantity(spark):
    assert _apply(spark, to_quantity, ["3.7", "-0.5", "x", None, "-4", "1e3", " 14", "NaN"]) == [
        3, 0, 0, 0, -4, 1000, 14, 0]


def test_clean_text(spark):
    raw = ["\tx\xa0", "nan", "NAN", "   ", " a  b ", "\x1cz\x1f", None, ""]
    assert _apply(spark, clean_text, raw) == ["x", None, "NAN", None, "a  b", "z", None, None]


def test_null_words(spark):
    raw = ["NA", "na", " NA", "N/A", "", "None", "value", None, "<NA>", "-nan"]
    assert _apply(spark, null_words_to_null, raw) == [
        None, "na", " NA", None, None, None, "value", None, None, None]


@pytest.mark.parametrize("digits", [2, 4])
def test_round_half_even_matches_numpy_rule(spark, digits):
    import numpy as np
    values = [0.125, 0.375, -0.001, 2.675, 1.005, 0.5 / 10 ** digits, -0.0049, 123.456789]
    got = _apply(spark, lambda c: round_half_even(c, digits), values, "double")
    for v, g in zip(values, got):
        want = float(np.round(v, digits)) + 0.0
        assert g == want and math.copysign(1, g) == math.copysign(1, want)


def test_normalize_matches_zfill_on_random_keys(spark):
    import random
    rnd = random.Random(11)
    alphabet = ["0", "1", "7", "9", "-", "+", ".", "a", " ", "\t", "\n", "\xa0"]
    raw = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 13))) for _ in range(400)]
    raw += ["-", "+", "0-5", "1.0", "12.0\n", "-0", "a\nb", "1" * 9, "1" * 10]

    def expected(r):
        s = r[:-2] if r.endswith(".0") else (r[:-3] + "\n" if r.endswith(".0\n") else r)
        s = s.strip()
        return s.zfill(9) if s else None
    assert _apply(spark, normalize_product_id, raw) == [expected(r) for r in raw]
