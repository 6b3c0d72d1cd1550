"""Every version of every product's inventory row, from inputs that are valid for a time.

Input rows carry the ticks from and to which their file or response stood. A
product is reconciled only at ticks where one of its own inputs starts or ends,
not once per tick together with all others. Equal rows at adjoining ticks then
make one version. The work grows with the changes in the inputs, however many
ticks there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.operators import reconcile as REC
from feedwright.operators import rules as R

SPAN = ("valid_from", "valid_to")


def _at_change_ticks(facts: DataFrame, tags: tuple[str, ...]) -> DataFrame:
    """The facts of each product at every tick where one of its inputs starts or ends.

    An input also counts at the tick where it ends, as nothing, so that a product
    without any input left is seen there.
    """
    starts = F.collect_set("valid_from").over(Window.partitionBy("product_id"))
    ends = F.collect_set("valid_to").over(Window.partitionBy("product_id"))
    spread = (facts.withColumn("_ticks", F.array_union(starts, ends))
              .withColumn("tick", F.explode(F.filter(
                  "_ticks", lambda t: (t >= F.col("valid_from")) & F.coalesce(t <= F.col("valid_to"), F.lit(True)))))
              .withColumn("_stands", F.coalesce(F.col("tick") < F.col("valid_to"), F.lit(True))))
    aggs = [F.bool_or(F.col("negative") & F.col("_stands")).alias("negative"), F.sum("keyed").alias("keyed")]
    for tag in tags:
        aggs += [F.sum(F.when(F.col("_stands"), F.col(f"{tag}_rows")).otherwise(0)).alias(f"{tag}_rows"),
                 F.any_value(F.when(F.col("_stands"), F.col(tag)), ignoreNulls=True).alias(tag)]
    return spread.groupBy("product_id", "tick").agg(*aggs)


def inventory_versions(a: DataFrame, b: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per product and unbroken time in which its inventory row stayed the same.

    The inputs are conformed rows with ``valid_from`` and ``valid_to`` (null: to
    the end). Returns the inventory columns and the same two for the version.
    Rows are compared in every column, nulls equal to nulls. A product that
    disappears and returns starts a new version, even if unchanged.
    """
    sources = REC.inventory_sources(a, b, catalog)
    facts = REC.stacked_facts(sources, SPAN)
    in_time = Window.partitionBy("product_id").orderBy("tick")
    grouped = (REC.with_quarantine(_at_change_ticks(facts, tuple(sources)), tuple(sources))
               .withColumn("next_tick", F.lead("tick").over(in_time)))
    rows = REC.reviewed(grouped, ("tick", "next_tick"))

    others = F.struct(*[c for c in REC.INVENTORY_COLUMNS if c != "product_id"])
    continues = F.lag("next_tick").over(in_time).eqNullSafe(F.col("tick")) & F.lag(others).over(in_time).eqNullSafe(others)
    number = F.sum(F.when(F.col("_continues"), 0).otherwise(1)).over(in_time)
    versions = (rows.withColumn("_continues", continues).withColumn("_number", number)
                .groupBy("product_id", "_number")
                .agg(F.min("tick").alias("valid_from"), F.max_by("next_tick", "tick").alias("valid_to"),
                     F.min_by(others, "tick").alias("row")))
    return versions.select("product_id", *SPAN, "row.*")


def published_changes(versions: DataFrame, ticks: DataFrame) -> DataFrame:
    """What each published run changed: tick, row_count, added, removed, changed and changed_products.

    ``ticks`` lists the published runs (``tick``), also those that changed no product.
    """
    borders = F.array(F.struct(F.col("valid_from").alias("tick"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                      F.struct(F.col("valid_to").alias("tick"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    products = (versions.select("product_id", F.inline(borders)).where("tick is not null")
                .groupBy("product_id", "tick").agg(F.max("starts").alias("starts"), F.max("ends").alias("ends")))
    counts = (products.select("tick", (F.col("starts") > F.col("ends")).cast("long").alias("added"),
                              (F.col("ends") > F.col("starts")).cast("long").alias("removed"),
                              (F.col("starts") + F.col("ends") == 2).cast("long").alias("changed"))
              .union(ticks.select("tick", *[F.lit(0).cast("long")] * 3))
              .groupBy("tick").agg(*[F.sum(c).alias(c) for c in ("added", "removed", "changed")]))
    so_far = Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)  # one row per tick
    return counts.select("tick", F.sum(F.col("added") - F.col("removed")).over(so_far).alias("row_count"),
                         "added", "removed", "changed",
                         (F.col("added") + F.col("removed") + F.col("changed")).alias("changed_products"))


def replenishment_forecast(versions: DataFrame, last_run: dt.datetime | None) -> DataFrame:
    """How long the sellable stock of each supplier product lasts at the rate at which it has fallen so far.

    Columns: product_id, supplier, sellable_qty, sold (sum of all decreases),
    days (time for which the product was published), daily_sales and days_left;
    the last two are null where nothing can be divided. Rows that only the
    catalog knows are left out, as their stock isn't the suppliers'. A decrease
    counts only where one version follows another at once, so neither stock nor
    time is counted while a product was gone.
    """
    in_time = Window.partitionBy("product_id").orderBy("valid_from")
    follows = F.lag("valid_to").over(in_time) == F.col("valid_from")
    fall = F.when(follows, F.greatest(F.lag("sellable_qty").over(in_time) - F.col("sellable_qty"), F.lit(0)))
    end = F.coalesce("valid_to", F.lit(last_run).cast("timestamp"))
    current = F.col("valid_to").isNull()
    totals = (versions.where(F.col("source_coverage") != R.CATALOG_ONLY)
              .withColumn("fall", fall).groupBy("product_id")
              .agg(F.max(F.when(current, F.struct("supplier", "sellable_qty"))).alias("current"),
                   F.coalesce(F.sum("fall"), F.lit(0)).alias("sold"),
                   (F.sum(F.unix_micros(end) - F.unix_micros("valid_from")) / 86_400e6).alias("days")))
    daily = F.when(F.col("days") > 0, F.col("sold") / F.col("days"))
    return (totals.where("current is not null").select("product_id", "current.*", "sold", "days", daily.alias("daily_sales"))
            .withColumn("days_left", F.when(F.col("daily_sales") > 0, F.col("sellable_qty") / F.col("daily_sales"))))
