"""Data-quality operators over the conformed inputs.

All counts come from one two-level aggregation per source: group by
product_id (partial aggregation before the shuffle, so a hot or null key
costs one row per map task), then a global sum over the groups. Only the
final per-source counts (a handful of rows) ever reach the driver, and only
when a gate must decide whether to stop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import NULL_WORDS


@dataclass(frozen=True)
class QualityInput:
    """A conformed input with the names of its quantity and unit price columns.

    ``other_numeric`` lists further numeric columns counted by the quality
    report (list_price for the supplier feeds); ``ref`` is the expression
    that identifies one input row in exception reports.
    """

    source: str
    df: DataFrame
    qty: str
    price: str
    other_numeric: tuple[str, ...] = ()
    ref: F.Column | None = None


VIOLATIONS = "check_order int, source string, check string, violations long"
SOURCE_A = "Source A"
SOURCE_B = "Source B"
CATALOG = "Catalog"


def _neg(col: str) -> F.Column:
    return F.count_if(F.col(col) < 0)


def source_profile(q: QualityInput) -> DataFrame:
    """One row: source, rows, duplicate_product_ids (rows beyond the first per
    key, null counting as one key), missing_product_ids, negative_qty,
    negative_unit_price, negative_other."""
    other = [_neg(c) for c in q.other_numeric]
    per_key = q.df.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        _neg(q.qty).alias("nq"),
        _neg(q.price).alias("np"),
        (sum(other[1:], other[0]) if other else F.lit(0).cast("bigint")).alias("no"))
    zero = F.lit(0).cast("bigint")
    return per_key.agg(
        F.lit(q.source).alias("source"),
        F.coalesce(F.sum("n"), zero).alias("rows"),
        F.coalesce(F.sum(F.col("n") - 1), zero).alias("duplicate_product_ids"),
        F.coalesce(F.sum(F.when(F.col("product_id").isNull(), F.col("n"))), zero).alias("missing_product_ids"),
        F.coalesce(F.sum("nq"), zero).alias("negative_qty"),
        F.coalesce(F.sum("np"), zero).alias("negative_unit_price"),
        F.coalesce(F.sum("no"), zero).alias("negative_other"))


def profiles(inputs: list[QualityInput]) -> DataFrame:
    """One quality profile row per input (see source_profile), stacked."""
    out = source_profile(inputs[0])
    for q in inputs[1:]:
        out = out.unionByName(source_profile(q))
    return out


def duplicate_keys(inputs: list[QualityInput]) -> DataFrame:
    """Rows beyond the first for each normalized product id, per source."""
    return profiles(inputs).select("source", "duplicate_product_ids")


def negative_values(inputs: list[QualityInput]) -> DataFrame:
    """Negative quantity and unit price cells per source and column."""
    parts = []
    for q in inputs:
        neg = q.df.agg(_neg(q.qty).alias("q"), _neg(q.price).alias("p"))
        parts.append(neg.select(F.inline(F.array(
            F.struct(F.lit(q.source).alias("source"), F.lit(q.qty).alias("column"),
                     F.col("q").alias("negative_cells")),
            F.struct(F.lit(q.source).alias("source"), F.lit(q.price).alias("column"),
                     F.col("p").alias("negative_cells"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(inputs: list[QualityInput]) -> DataFrame:
    """Per input: rows, repeated and missing product ids, and negative
    numeric cells (quantity, unit price and the input's other numeric
    columns). Reports without stopping the job."""
    return profiles(inputs).select(
        "source", "rows", "duplicate_product_ids", "missing_product_ids",
        (F.col("negative_qty") + F.col("negative_unit_price") + F.col("negative_other"))
        .alias("negative_numeric_values"))


def validate_inputs(inputs: list[QualityInput]) -> DataFrame:
    """The fail-fast gate's violations in the order they are checked.

    Checks 1-3: duplicate product ids per input; then for each input in turn
    negative quantity and negative unit price; then missing product ids per
    input. check_order is the position in that full list; only checks with
    violations are returned, and the lowest check_order is the error raised.
    """
    n = len(inputs)
    p = profiles(inputs)
    rows = []
    for i, q in enumerate(inputs):
        src = F.col("source") == F.lit(q.source)
        rows.append((i + 1, src, "duplicate_product_id", "duplicate_product_ids"))
        rows.append((n + 2 * i + 1, src, "negative_quantity", "negative_qty"))
        rows.append((n + 2 * i + 2, src, "negative_unit_price", "negative_unit_price"))
        rows.append((3 * n + i + 1, src, "missing_product_id", "missing_product_ids"))
    candidates = F.array(*[
        F.when(cond, F.struct(F.lit(order).alias("check_order"), F.col("source"),
                              F.lit(check).alias("check"), F.col(metric).alias("violations")))
        for order, cond, check, metric in rows])
    return (p.select(F.inline(F.array_compact(candidates)))
            .where(F.col("violations") > 0)
            .select("check_order", "source", "check", "violations"))


class InputValidationError(ValueError):
    """Raised by the gate with the first violation in check order."""


def raise_on_violations(violations: DataFrame) -> None:
    """Stop before any write when the gate found a violation.

    Collects at most one row: the first violation in check order.
    """
    first = violations.orderBy("check_order").limit(1).collect()
    if first:
        r = first[0]
        raise InputValidationError(f"{r['source']}: {r['check']} ({r['violations']} rows)")


def check_one_to_one(inputs: list[QualityInput]) -> DataFrame:
    """product_id values (null included) that occur in more than one row of
    an input, matched or not, with their row counts."""
    out = None
    for q in inputs:
        part = (q.df.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1)
                .select(F.lit(q.source).alias("source"), "product_id", "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def route_exceptions(inputs: list[QualityInput]) -> DataFrame:
    """Rows to quarantine instead of failing the run, with sorted reasons.

    missing_product_id (null key), duplicate_product_id (every row of a key
    that occurs more than once in its input), negative_quantity,
    negative_unit_price. Repeated keys are found by aggregation and joined
    back, so a hot key is never gathered into a single window partition;
    adaptive execution splits a skewed join partition.
    """
    out = None
    for q in inputs:
        # Counting non-null keys drops the null group without a key predicate,
        # and the null-safe join infers none either, so no filter on the key
        # is pushed into the input's normalization.
        repeated = (q.df.groupBy("product_id").agg(F.count("product_id").alias("_n"))
                    .where(F.col("_n") > 1)
                    .select(F.col("product_id").alias("_repeated_key"), F.lit(True).alias("_repeated")))
        rows = q.df.select("product_id", q.ref.alias("ref"), q.qty, q.price)
        flagged = rows.join(repeated, rows["product_id"].eqNullSafe(repeated["_repeated_key"]), "left")
        reasons = F.array_sort(F.array_compact(F.array(
            F.when(F.col("_repeated"), F.lit("duplicate_product_id")),
            F.when(F.col("product_id").isNull(), F.lit("missing_product_id")),
            F.when(F.col(q.qty) < 0, F.lit("negative_quantity")),
            F.when(F.col(q.price) < 0, F.lit("negative_unit_price")))))
        part = (flagged.select(F.lit(q.source).alias("source"), "ref", "product_id",
                               reasons.alias("reasons"))
                .where(F.size("reasons") > 0))
        out = part if out is None else out.unionByName(part)
    return out


QUARANTINED_ELSEWHERE = "key_quarantined_in_other_input"


def quarantine_report(inputs: list[QualityInput], quarantined_keys: DataFrame) -> DataFrame:
    """Rows left out of the reconciliation, per input and reason.

    A row counts once under each of its own reasons (see route_exceptions);
    a clean row whose key is quarantined because of another input counts
    under ``key_quarantined_in_other_input``. ``quarantined_keys`` holds
    the non-null product_id values left out (one row each). Columns:
    source, reason, rows.
    """
    own = route_exceptions(inputs).select("source", "ref", "reasons")
    keys = quarantined_keys.select(F.col("product_id").alias("_bad_key"), F.lit(True).alias("_bad"))
    out = None
    for q in inputs:
        rows = q.df.select(F.lit(q.source).alias("source"), q.ref.alias("ref"), "product_id")
        flagged = (rows.join(own, ["source", "ref"], "left")
                   .join(keys, rows["product_id"].eqNullSafe(keys["_bad_key"]), "left"))
        reasons = F.when(F.size(F.coalesce("reasons", F.array().cast("array<string>"))) > 0, F.col("reasons")) \
            .when(F.col("_bad"), F.array(F.lit(QUARANTINED_ELSEWHERE)))
        part = (flagged.select("source", F.explode(reasons).alias("reason"))
                .groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows")))
        out = part if out is None else out.unionByName(part)
    return out


def null_token_census(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw cells exactly equal to a reader null word, per source, string
    column and word. The cells are unpivoted after filtering, and counted
    with partial aggregation."""
    out = None
    for source, df in raw.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        cells = F.filter(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("token")) for c in cols]),
            lambda x: x["token"].isin(*NULL_WORDS))
        part = (df.select(F.inline(cells))
                .groupBy("column", "token").agg(F.count(F.lit(1)).alias("cells"))
                .select(F.lit(source).alias("source"), "column", "token", "cells"))
        out = part if out is None else out.unionByName(part)
    return out
