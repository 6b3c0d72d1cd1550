"""Mixing sources to target weights by pivotal dependent rounding.

A source's target fixes how many copies of each of its documents are wanted,
usually a fraction. Two documents with fractional copies are paired, and mass
moves from one to the other, at random but fair, until one of them is whole.
Groups of documents of similar size are reduced this way to one unsettled
document each, groups of those again, and so on up a tree. The words taken thus
stay near the target although every document is taken whole.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.llm.storage import stored, unused_name
from feedwright.session import read_table

#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix for each word of the corpus, and the most copies of a document.
MIX_SHARE = 1.5
MOST_COPIES = 2
#: Documents in a group of the reduction tree.
GROUP_SIZE = 5_000
#: Draws of which the last step takes the one nearest to the target.
_DRAWS = 200
_WORD = r"[^\x20\x09-\x0D]+"


def share_targets(sizes: list[int], weights: list[float], total: float, most: float = MOST_COPIES) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``most`` times its size, and the excess is split again by weight."""
    targets = [0.0] * len(sizes)
    open_ones = [k for k, size in enumerate(sizes) if size > 0]
    left = min(total, most * sum(sizes))
    while open_ones:
        unit = left / sum(weights[k] for k in open_ones)
        full = [k for k in open_ones if unit * weights[k] >= most * sizes[k]]
        for k in full or open_ones:
            targets[k] = most * sizes[k] if full else unit * weights[k]
        if not full:
            break
        left -= sum(targets[k] for k in full)
        open_ones = [k for k in open_ones if k not in full]
    return targets


def settle(chances: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Pair fractional chances in order, each time moving mass until one of the two is 0 or 1.

    Every chance keeps its expected value and their sum stays the same, so at
    most one is still fractional at the end.
    """
    chances = chances.copy()
    held = -1
    for k in range(len(chances)):
        if not 1e-9 < chances[k] < 1 - 1e-9:
            chances[k] = round(chances[k])
            continue
        if held < 0:
            held = k
            continue
        a, b = chances[held], chances[k]
        if a + b <= 1:
            first_wins = draws[k] * (a + b) < a
            a, b = (a + b, 0.0) if first_wins else (0.0, a + b)
        else:
            first_wins = draws[k] * (2 - a - b) < 1 - b
            a, b = (1.0, a + b - 1) if first_wins else (a + b - 1, 1.0)
        chances[held], chances[k] = a, b
        if not 1e-9 < a < 1 - 1e-9:
            chances[held] = round(a)
            held = k
        if not 1e-9 < chances[k] < 1 - 1e-9:
            chances[k] = round(chances[k])
            held = held if held != k else -1
    return chances


def _draws(keys: np.ndarray, level: int) -> np.ndarray:
    """Fixed random numbers from 0 to 1 for the documents' keys."""
    return np.random.default_rng([level, *(keys[:1].view(np.uint64) & 0xFFFFFFFF).tolist()]).random(len(keys))


def _in_order(group: pa.Table) -> pa.Table:
    return group.sort_by([("size", "descending"), ("key", "ascending")])


def _settle_groups(documents: DataFrame, level: int) -> DataFrame:
    """Leave at most one fractional document in each part of a source's documents of similar size."""
    def settled(group: pa.Table) -> pa.Table:
        group = _in_order(group)
        chances = settle(group["chance"].to_numpy(), _draws(group["key"].to_numpy(), level))
        return group.set_column(group.column_names.index("chance"), "chance", pa.array(chances))

    return documents.groupBy("source_number", "size_class", "part").applyInArrow(settled, documents.schema)


def _settle_last(documents: DataFrame) -> DataFrame:
    """Settle the few documents left of each source so that its words come nearest to the target.

    ``taken`` has the words that the mix takes of the source's other documents.
    """
    def settled(group: pa.Table) -> pa.Table:
        group = _in_order(group)
        chances, sizes = group["chance"].to_numpy(), group["size"].to_numpy()
        wanted = group["target"][0].as_py() - group["taken"][0].as_py() - group["whole"].to_numpy() @ sizes
        random = np.random.default_rng(len(chances))
        tries = [settle(chances, random.random(len(chances))) for _ in range(_DRAWS)]
        tries = [np.where((t > 0) & (t < 1), random.random() < t, t) for t in tries]
        best = min(tries, key=lambda t: abs(t @ sizes - wanted))
        return group.set_column(group.column_names.index("chance"), "chance", pa.array(best)).drop_columns("taken")

    return documents.groupBy("source_number").applyInArrow(settled, documents.drop("taken").schema)


def _source_targets(documents: DataFrame) -> DataFrame:
    """Size and target of each source, numbered by name with null last; one row per source is on the driver."""
    totals = documents.groupBy("name").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r["name"] is None, (r["name"] or "").encode("utf-8")))
    sizes = [r["size"] for r in totals]
    weights = [SOURCE_WEIGHTS[k % len(SOURCE_WEIGHTS)] for k in range(len(totals))]
    targets = share_targets(sizes, weights, MIX_SHARE * sum(sizes))
    rows = [(k, r["name"], r["size"], float(targets[k]), math.ceil(r["n"] / GROUP_SIZE)) for k, r in enumerate(totals)]
    return documents.sparkSession.createDataFrame(
        rows, "source_number int, source string, source_size long, target double, groups long")


def mixture(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """How many words of each document the mix takes, as whole copies of it.

    Returns a row for each input row: the id, ``key`` (a hash of id and text),
    ``size`` in words, ``source_size`` and ``target`` of its source, ``copies``
    and ``taken`` (copies times size). A null text has no words; documents
    without words are not taken. A null source is a source of its own. Repeated
    rows are documents like any others. The same input gives the same mix.
    """
    sized = stored(documents.select(
        F.col(id_column).alias("id"), F.col("source").alias("name"), F.xxhash64(id_column, "text").alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (sized.join(_source_targets(sized), F.col("name").eqNullSafe(F.col("source")))
               .withColumn("whole", F.floor(copies + 1e-9).cast("double"))
               .withColumn("chance", F.greatest(copies - F.col("whole"), F.lit(0.0)))
               .withColumn("size_class", F.floor(4 * F.log2(F.greatest("size", F.lit(1)))).cast("int"))
               .withColumn("part", F.pmod("key", "groups"))
               .drop("name", "source", "groups"))

    fractional = (F.col("chance") > 0) & (F.col("chance") < 1)
    settled, rest, level = planned.where(~fractional), planned.where(fractional), 0
    while level == 0 or rest.agg(F.max("part")).first()[0]:
        state = stored(_settle_groups(rest, level), "settled")
        settled = settled.unionByName(state.where(~fractional))
        rest = state.where(fractional).withColumn("part", F.floor(F.col("part") / GROUP_SIZE))
        level += 1
    taken = settled.groupBy("source_number").agg(F.sum((F.col("whole") + F.col("chance")) * F.col("size")).alias("taken"))
    last = _settle_last(rest.join(taken, "source_number", "left").fillna(0.0, ["taken"]))
    return (settled.unionByName(last)
            .withColumn("copies", (F.col("whole") + F.col("chance")).cast("int"))
            .select(F.col("id").alias(id_column), "key", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with each row as often as the mix takes it; other columns stay, whatever their names."""
    key, copies, copy = (unused_name(documents, name) for name in ("mix_key", "mix_copies", "mix_copy"))
    taken = mixture(documents).groupBy(F.col("key").alias(key)).agg(F.sort_array(F.collect_list("copies")).alias(copies))
    # Rows that repeat an id and its text share a key: the first of them gets the first number of copies, and so on.
    number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    keyed = documents.withColumn(key, F.xxhash64("doc_id", "text")).join(taken, key)
    repeated = keyed.withColumn(copies, F.element_at(copies, number)).where(F.col(copies) > 0)
    return (repeated.withColumn(copy, F.explode(F.sequence(F.lit(1), copies)))
            .select(documents.columns))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    return mixture(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
