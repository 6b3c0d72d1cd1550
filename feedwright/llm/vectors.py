"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Distinct rows ``id``, ``vector`` (array of double) with a vector that can be compared.

    Vectors that are null, zero or hold null or non-finite components are left
    out, and so are those whose length isn't the most frequent one.
    """
    found = rows.select(F.col(id_column).cast("long").alias("id"),
                        F.col(vector_column).cast("array<double>").alias("vector"))
    found = found.where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    lengths = found.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size("vector") == (usual["length"] if usual else 0)).distinct()


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow column, one per row."""
    values = column.combine_chunks()
    components = values.flatten().to_numpy()
    return components.reshape(len(values), len(components) // max(len(values), 1))
