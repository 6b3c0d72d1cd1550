"""Joining large data with smaller caller-supplied tables (rules, bands, options)."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame


def join_on(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str],
            how: str = "inner", extra: Column | None = None) -> DataFrame:
    """Equi-join on key pairs, plus an optional extra condition.

    Column names of the two sides must not clash. Adaptive execution picks the
    join from the measured sizes and splits skewed keys.
    """
    conditions = [left[a] == right[b] for a, b in zip(left_keys, right_keys, strict=True)]
    return left.join(right, reduce(and_, conditions + ([] if extra is None else [extra])), how)
