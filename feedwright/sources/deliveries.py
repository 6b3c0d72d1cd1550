"""The landing-zone delivery log: which file version stands at each feed path.

Supplier files are re-delivered at fixed paths. The version that counts is
the one with the latest file time (``modified_at``), ties broken by the larger
``delivery_id``; arrival order (``landed_at``) does not matter, so a late
delivery of an older version never replaces a newer one.

Everything here is an aggregation keyed by path (partial aggregation before
the shuffle) or a window per path over the small delivery log; no pairs of
deliveries are ever formed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEED_SOURCES = ("supplier_a", "supplier_b")


def unique_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per delivery_id; a delivery listed twice counts once."""
    return deliveries.dropDuplicates(["delivery_id"])


def _version_order() -> F.Column:
    return F.struct(F.col("modified_at"), F.col("delivery_id"))


def deliveries_as_of(deliveries: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Deliveries that had landed by ``as_of`` (all of them when None)."""
    if as_of is None:
        return deliveries
    return deliveries.where(F.col("landed_at") <= F.lit(as_of))


def current_deliveries(deliveries: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The delivery standing at each (source, path), optionally as of an instant.

    Columns: source, path, delivery_id, modified_at, landed_at, versions
    (distinct deliveries of the path that had landed).
    """
    landed = unique_deliveries(deliveries_as_of(deliveries, as_of))
    latest = F.max_by(F.struct("delivery_id", "modified_at", "landed_at"), _version_order())
    return (landed.groupBy("source", "path")
            .agg(latest.alias("current"), F.count(F.lit(1)).alias("versions"))
            .select("source", "path", "current.delivery_id", "current.modified_at",
                    "current.landed_at", "versions"))


def current_delivery_ids(deliveries: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """delivery_id of the version standing at each path, in one aggregation.

    A repeated listing is an identical copy, so picking the newest version
    needs no de-duplication pass first.
    """
    newest = F.max_by(F.col("delivery_id"), _version_order())
    return (deliveries_as_of(deliveries, as_of)
            .groupBy("source", "path").agg(newest.alias("delivery_id"))
            .select("delivery_id"))


def rows_of_current_deliveries(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Feed rows that belong to a current delivery (a left-semi join on delivery_id).

    The current set has one row per path, so it is small next to the rows;
    adaptive execution broadcasts it when its measured size allows.
    """
    return rows.join(current.select("delivery_id"), "delivery_id", "left_semi")


def late_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries that landed after a newer version of the same path.

    A delivery D is late when some E of the same path has a later
    (modified_at, delivery_id) and landed strictly before D. superseded_by
    is the newest such E. Computed with one window per path: the running
    maximum version over deliveries that landed strictly earlier.
    """
    d = unique_deliveries(deliveries).withColumn("_landed_us", F.unix_micros("landed_at"))
    earlier = (Window.partitionBy("source", "path").orderBy("_landed_us")
               .rangeBetween(Window.unboundedPreceding, -1))
    newest_before = F.max(_version_order()).over(earlier)
    return (d.withColumn("_newest_before", newest_before)
            .where(F.col("_newest_before") > _version_order())
            .select("delivery_id", "source", "path", "modified_at", "landed_at",
                    F.col("_newest_before.delivery_id").alias("superseded_by")))


def changed_paths(deliveries: DataFrame, before: dt.datetime, after: dt.datetime) -> DataFrame:
    """Feed paths whose current delivery differs between two instants.

    Paths that had no delivery at ``before`` are included with a null
    before_delivery_id.
    """
    b = current_deliveries(deliveries, before).select(
        "source", "path", F.col("delivery_id").alias("before_delivery_id"))
    a = current_deliveries(deliveries, after).select(
        "source", "path", F.col("delivery_id").alias("after_delivery_id"))
    return (b.join(a, ["source", "path"], "full")
            .where(~F.col("before_delivery_id").eqNullSafe(F.col("after_delivery_id")))
            .select("source", "path", "before_delivery_id", "after_delivery_id"))


@dataclass(frozen=True)
class Ticks:
    """Instants at which a refresh wakes up: from ``first`` to ``last``, ``seconds`` apart."""

    first: dt.datetime
    last: dt.datetime
    seconds: int = 3600

    def first_at_or_after(self, instant: Column) -> Column:
        """The tick that first sees something from ``instant``; null after the last one."""
        start, last = int(self.first.timestamp()), int(self.last.timestamp())
        behind = F.greatest(F.unix_micros(instant) - start * 1_000_000, F.lit(0))
        tick = start + self.seconds * F.ceil(behind / (self.seconds * 1_000_000))
        return F.when(tick <= last, F.timestamp_seconds(tick))


def standing_spans(versions: DataFrame, keys: list[str], order: list[str], arrived: str, ticks: Ticks) -> DataFrame:
    """From which tick to which each version stands: ``versions`` with ``valid_from`` and ``valid_to``.

    At a tick, the version of a key that stands is the one with the greatest
    ``order`` of those that have arrived. ``valid_to`` is the tick at which a
    later one takes its place, null if none does. Versions that never stand at a
    tick are left out, and equal ones count once. There are few versions per key.
    """
    newest, columns = F.struct(*order), versions.columns
    seen = (versions.withColumn("valid_from", ticks.first_at_or_after(F.col(arrived))).where("valid_from is not null")
            .groupBy(*keys, "valid_from").agg(F.max_by(F.struct(*columns), newest).alias("version"))
            .select("version.*", "valid_from"))
    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    before = F.max(newest).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    return (seen.withColumn("_before", before).where(F.col("_before").isNull() | (newest > F.col("_before"))).drop("_before")
            .withColumn("valid_to", F.lead("valid_from").over(in_time)))


def hourly_refresh_replay(deliveries: DataFrame, first_tick: dt.datetime,
                          last_tick: dt.datetime, tick_seconds: int = 3600) -> DataFrame:
    """Replay a refresh loop that wakes every ``tick_seconds``.

    At tick T the state is the current delivery per path among deliveries
    landed by T. One row per tick whose state differs from the previous
    tick's (the first tick compares with an empty state): changed_paths and
    paths, the number of paths with a current delivery.

    Each delivery becomes visible at the first tick at or after its arrival.
    Per path, a tick changes the state when a delivery visible from that
    tick beats every version visible before it (window per path). The
    per-tick counts are then aggregated; only the running path count needs
    an ordered pass, and that runs over one row per changing tick, a set
    bounded by the number of ticks, not by the data.
    """
    first_s = int(first_tick.timestamp())
    last_s = int(last_tick.timestamp())
    tick_us = tick_seconds * 1_000_000
    after_first = F.unix_micros("landed_at") - F.lit(first_s * 1_000_000)
    steps = F.when(after_first <= 0, F.lit(0)).otherwise(
        F.floor((after_first + F.lit(tick_us - 1)) / F.lit(tick_us)))
    tick_s = F.lit(first_s) + steps.cast("bigint") * F.lit(tick_seconds)
    d = (unique_deliveries(deliveries)
         .withColumn("_tick_s", tick_s)
         .where(F.col("_tick_s") <= F.lit(last_s)))
    per_tick = (d.groupBy("source", "path", "_tick_s")
                .agg(F.max(_version_order()).alias("_best")))
    before = (Window.partitionBy("source", "path").orderBy("_tick_s")
              .rowsBetween(Window.unboundedPreceding, -1))
    changes = (per_tick
               .withColumn("_best_before", F.max("_best").over(before))
               .where(F.col("_best_before").isNull() | (F.col("_best") > F.col("_best_before")))
               .groupBy("_tick_s")
               .agg(F.count(F.lit(1)).alias("changed_paths"),
                    F.count_if(F.col("_best_before").isNull()).alias("_new_paths")))
    running = Window.orderBy("_tick_s").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        F.timestamp_seconds(F.col("_tick_s")).alias("tick"),
        F.col("changed_paths"),
        F.sum("_new_paths").over(running).cast("bigint").alias("paths"))
