"""Near-duplicate documents by min-max hashing of word shingles.

A document is the set of its distinct runs of five words. Under each of 48
permutations both the smallest and the largest shingle are kept, so 48 hash
passes give 96 signature values, each equal in two documents with probability
of their Jaccard similarity. The values form 24 bands of 4; documents that
agree in a band are candidates, and every candidate link is confirmed on the
full shingle sets. At the threshold of 0.75 a pair shares no band, and so is
missed, about once in 9,000 times; at 0.8 once in 300,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructType

from feedwright.llm.components import connected_components
from feedwright.llm.storage import pass_few_rows, stored, unused_name
from feedwright.llm.text_arrays import (
    byte_codes,
    constants,
    hash_spans,
    is_not_blank,
    mix,
    text_pieces,
    word_spans,
)
from feedwright.session import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
PERMUTATIONS = 48
BAND_VALUES = 4
BANDS = 2 * PERMUTATIONS // BAND_VALUES
_KEY = ["id_key", "text_key"]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, in_word: np.ndarray,
                 size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes.

    A text of fewer than ``size`` words has its whole word sequence as its one
    shingle, a text without words has none.
    """
    starts, ends, first = word_spans(data, offsets, in_word)
    words = np.concatenate([hash_spans(data, starts, ends, codes), np.zeros(size, np.uint64)])
    factors = constants(size, 11)
    runs = np.zeros(len(starts), dtype=np.uint64)
    for k in range(size):
        runs += words[k:k + len(starts)] * factors[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(runs[a:b - size + 1]))
        else:
            whole = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([whole][:b - a], dtype=np.uint64)))
    return sets


def min_max_values(sets: list[np.ndarray], permutations: int) -> np.ndarray:
    """The smallest and the largest hash of non-empty shingle sets under each permutation, one row for each set."""
    flat = np.concatenate(sets)
    begin = np.cumsum([0, *map(len, sets[:-1])])
    values = np.empty((len(sets), 2 * permutations), dtype=np.uint64)
    for k, (factor, shift) in enumerate(zip(constants(permutations, 13), constants(permutations, 17), strict=True)):
        permuted = flat * factor + shift
        permuted ^= permuted >> np.uint64(32)
        values[:, k] = np.minimum.reduceat(permuted, begin)
        values[:, permutations + k] = np.maximum.reduceat(permuted, begin)
    return values


def min_max_bands(sets: list[np.ndarray]) -> np.ndarray:
    """Band keys of non-empty shingle sets, one row of ``BANDS`` for each set."""
    values = min_max_values(sets, PERMUTATIONS)
    bands = values.reshape(len(sets), BANDS, BAND_VALUES) * constants(BAND_VALUES, 19)
    return mix(bands.sum(axis=2, dtype=np.uint64) + constants(BANDS, 23))


@F.arrow_udf(StructType().add("n_shingles", "long").add("digest_a", "long").add("digest_b", "long")
             .add("bands", ArrayType(LongType())))
def _sketch(texts: pa.Array) -> pa.Array:
    codes, in_word = byte_codes(fold_case=True), is_not_blank()
    counts, digests, bands = [], [], []
    for data, offsets in text_pieces(texts):
        sets = shingle_sets(data, offsets, codes, in_word)
        sizes = np.array([len(s) for s in sets])
        counts.append(sizes)
        digests.append(np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64))
        keys = np.zeros((len(sets), BANDS), dtype=np.uint64)
        if sizes.any():
            keys[sizes > 0] = min_max_bands([s for s in sets if len(s)])
        bands.append(keys)
    if not counts:
        return pa.array([], pa.struct([("n_shingles", pa.int64()), ("digest_a", pa.int64()),
                                       ("digest_b", pa.int64()), ("bands", pa.list_(pa.int64()))]))
    digest = np.concatenate(digests).view(np.int64)
    keys = np.concatenate(bands).view(np.int64)
    ends = np.arange(len(keys) + 1, dtype=np.int32) * BANDS
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(counts)), pa.array(digest[:, 0].copy()), pa.array(digest[:, 1].copy()),
         pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
        names=["n_shingles", "digest_a", "digest_b", "bands"])


def _set_pairs(left: pa.Array, right: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    codes, in_word = byte_codes(fold_case=True), is_not_blank()

    def sets(texts: pa.Array) -> list[np.ndarray]:
        return [s for data, offsets in text_pieces(texts) for s in shingle_sets(data, offsets, codes, in_word)]

    for low in range(0, len(left), 500):
        yield from zip(sets(left[low:low + 500]), sets(right[low:low + 500]), strict=True)


@F.arrow_udf(BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    found = []
    for a, b in _set_pairs(left, right):
        shared = len(a) + len(b) - len(np.union1d(a, b))
        found.append(100 * shared >= SIMILARITY_PERCENT * (len(a) + len(b) - shared) > 0)
    return pa.array(found, pa.bool_())


@F.arrow_udf(ArrayType(LongType()))
def _differences(left: pa.Array, right: pa.Array) -> pa.Array:
    """The shingles that only one of two texts has."""
    return pa.array([np.setxor1d(a, b, assume_unique=True).view(np.int64) for a, b in _set_pairs(left, right)],
                    pa.list_(pa.int64()))


def _with_texts(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    left = candidates.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("text").alias("text_a"))
    right = candidates.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("text").alias("text_b"))
    return pairs.hint("merge").join(left, "a").hint("merge").join(right, "b")


def _confirmed(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    return stored(_with_texts(pairs, candidates).where(_similar("text_a", "text_b")).select("a", "b").distinct(), "confirmed_links")


def _placed(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """``pairs`` with the components of both families."""
    components = stored(connected_components(links), "components")
    of_b = components.select(F.col("id").alias("b"), F.col("component_id").alias("component_b"))
    return (pairs.join(components.withColumnRenamed("id", "a"), "a", "left").join(of_b, "b", "left")
            .select(*pairs.columns, F.coalesce("component_id", "a").alias("component"),
                    F.coalesce("component_b", "b").alias("component_b")))


def _pairs_around_centres(placed: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pairs of families around one centre that may be linked though their components differ.

    With D for the shingles in which a family differs from the centre, x and y
    differ in |Dx| + |Dy| - 2 |Dx & Dy| shingles. So they are linked exactly if
    excess(x) + excess(y) <= 2 * differ * |Dx & Dy|, with excess(x) = differ * |Dx| - agree * |x|
    and the weights below. Of two families in different components one has no link with the
    centre, which makes the left side positive: they must share differences, and
    the more the further they are from the centre. Their rarest shared difference
    is then followed by enough others, in order of frequency, in both families.
    Families are joined only on differences for which that can be so.
    """
    differ, agree = 100 + SIMILARITY_PERCENT, 100 - SIMILARITY_PERCENT
    split = placed.groupBy("b").agg((F.min("component") != F.max("component")).alias("split")).where("split").select("b")
    compared = (_with_texts(placed.select("a", "b", "component").join(split, "b"), candidates)
                .select("a", "b", "component", "size_a", "size_b", _differences("text_a", "text_b").alias("differences"))
                .withColumn("excess", differ * F.size("differences") - agree * F.col("size_a")))
    # The fewest differences shared with a family that has no link with the centre, and, for such a family, with any other.
    least = F.floor((agree * F.col("size_b") + F.col("excess")) / (2 * differ)) + 1
    least_far = F.ceil((SIMILARITY_PERCENT * F.col("excess") - 100 * agree * F.col("size_a")) / (SIMILARITY_PERCENT * differ))
    shingles = compared.select(
        "a", "b", "component", "excess", least.alias("least"),
        F.when(F.col("excess") > agree * F.col("size_b"), F.greatest(least_far, F.lit(1))).alias("least_far"),
        F.explode("differences").alias("shingle"))
    following = Window.partitionBy("b", "a").orderBy(F.desc("n"), "shingle")
    shingles = stored(
        shingles.withColumn("n", F.count("*").over(Window.partitionBy("b", "shingle"))).where("n > 1")
        .withColumn("following", F.row_number().over(following))
        .where("following >= least or following >= least_far").drop("n"), "shared_differences")
    far = shingles.where("following >= least_far").select(
        "b", "shingle", F.col("a").alias("x"), F.col("component").alias("component_x"),
        F.col("excess").alias("excess_x"), F.col("following").alias("following_x"))
    return (shingles.where("following >= least").join(far, ["b", "shingle"])
            .where((F.col("component") != F.col("component_x"))
                   & (F.col("excess") + F.col("excess_x") <= 2 * differ * F.least("following", "following_x")))
            .select(F.greatest("a", "x").alias("a"), F.least("a", "x").alias("b")).distinct())


def _links(families: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links that connect all families with similar shingle sets.

    Most links of a large group are never looked at. The centre of a band is its
    family that shares bands with most others: of many copies with changes of
    their own, the one closest to what they have in common. First each family is
    compared with one centre, then with those of its other bands that are still
    in another component. Families that are apart even after that are compared
    only if they share enough of their differences from a centre.
    """
    members = families.select("id", F.explode("bands").alias("band"))
    counts = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(counts, "band"), "band_members")
    # Candidates grow with the corpus, so they are never broadcast, and all texts are shuffled only here.
    weights = stored(members.groupBy("id").agg(F.sum("n").alias("weight")), "weights")
    wanted = families.select("id", "size", *_KEY).join(weights, "id", "left_semi")
    candidates = stored(texts.join(wanted.hint("merge"), _KEY).dropDuplicates(_KEY).select("id", "size", "text"), "candidates")
    most_central = F.min(F.struct(-F.col("weight"), F.col("id").alias("b"))).alias("centre")
    centres = members.join(weights, "id").groupBy("band").agg(most_central)
    around = stored(members.join(centres, "band").where(F.col("id") != F.col("centre.b"))
                    .select(F.col("id").alias("a"), "centre").distinct(), "around_centres")
    first = stored(around.groupBy("a").agg(F.min("centre").alias("centre")).select("a", "centre.b"), "first_pairs")
    around = around.select("a", "centre.b")
    links = _confirmed(first, candidates)

    second = stored(_placed(around, links).where("component != component_b").select("a", "b")
                    .join(first, ["a", "b"], "left_anti"), "second_pairs")
    links = links.union(_confirmed(second, candidates))

    others = stored(_pairs_around_centres(stored(_placed(around, links), "placed"), candidates), "other_pairs")
    return links.union(_confirmed(others, candidates))


def _keyed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Texts with a key that only rows with the same id and text share."""
    known = F.coalesce(F.col(id_column).cast("long"), F.lit(-2**63))
    return documents.select(known.alias("id_key"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))


def _grouped(texts: DataFrame) -> DataFrame:
    """Every text's key, ``n_shingles`` and the number of its ``component``; null where it has no shingles.

    Texts with equal shingle sets are one family from the start, so thousands of
    exact copies cost one comparison.
    """
    sketches = stored(pass_few_rows(texts).select(*_KEY, _sketch("text").alias("sketch")).select(*_KEY, "sketch.*"), "sketches")
    families = stored(
        sketches.where("n_shingles > 0").groupBy("digest_a", "digest_b", "n_shingles", "bands")
        .agg(F.min(F.struct(*_KEY)).alias("first"))
        .select("digest_a", "digest_b", F.col("n_shingles").alias("size"), "bands", "first.*",
                F.monotonically_increasing_id().alias("id")), "families")
    components = connected_components(_links(families, texts))
    groups = stored(families.join(components, "id", "left")
                    .select("digest_a", "digest_b", F.col("size").alias("n_shingles"),
                            F.coalesce("component_id", "id").alias("component")), "family_components")
    return sketches.drop("bands").join(groups, ["digest_a", "digest_b", "n_shingles"], "left").select(*_KEY, "n_shingles", "component")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Returns a row for each input row: the id, ``n_shingles`` (distinct
    shingles), ``component_id`` (the smallest id reachable over links between
    documents whose shingle sets overlap by 75 % or more) and ``kept`` (whether
    the id is that smallest one). Ids are integers. Words are separated by
    ASCII white space and A-Z match a-z. Null and blank texts have no shingles
    and are linked with nothing; other columns are not read.

    Rows that repeat an id stay separate rows and are linked only if their texts
    are similar. A null id is never the smallest while its group has others.
    """
    grouped = stored(_grouped(_keyed(documents, id_column, text_column)), "groups")
    known = F.when(F.col("id_key") != -2**63, F.col("id_key"))
    smallest = stored(grouped.where("component is not null").groupBy("component").agg(F.min(known).alias("component_id")), "smallest_ids")
    return (grouped.join(smallest, "component", "left")
            .select(known.alias(id_column), "n_shingles", F.coalesce("component_id", known).alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, the one with the lowest id.

    Rows are dropped, not ids: a row stays if its text is unlike all others, even
    if it repeats an id or has none. Rows without words all stay.
    """
    grouped = stored(_grouped(_keyed(documents, "doc_id", "text")).where("component is not null"), "groups")
    order = F.struct(F.col("id_key") == -2**63, *_KEY)
    keepers = stored(grouped.groupBy("component").agg(F.min(order).alias("first")), "keepers")
    rows = (grouped.groupBy("component", *_KEY).agg(F.count("*").alias("rows")).join(keepers, "component")
            .withColumn("keeps", F.struct(*_KEY) == F.struct("first.id_key", "first.text_key")))
    marks = stored(rows.where("not keeps or rows > 1").select(*_KEY, "keeps"), "dropped_or_repeated")

    names = {c: unused_name(documents, c) for c in _KEY}
    keyed = documents.withColumns({names["id_key"]: F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)),
                                   names["text_key"]: F.xxhash64("text")})
    marks = marks.withColumnsRenamed(names)
    keys = list(names.values())
    others = keyed.join(marks, keys, "left_anti")
    repeated = keyed.join(marks.where("keeps"), keys, "left_semi").dropDuplicates(keys)
    return others.union(repeated).select(documents.columns)
