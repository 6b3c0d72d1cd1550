"""Training folds and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """A fixed fold number for each id, from the CRC-32 of its decimal text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, class_column: str, id_column: str, size: int) -> DataFrame:
    """About ``size`` rows of each class, or all where there are fewer, chosen by a hash of the id.

    Classes are few: their counts come to the driver.
    """
    counts = rows.groupBy(class_column).count().collect()
    share = F.lit(1.0)
    for name, count in counts:
        share = F.when(F.col(class_column).eqNullSafe(F.lit(name)), F.lit(size / count)).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return rows.where(draw < share)
