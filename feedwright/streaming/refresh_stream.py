"""Refresh the published inventory as feed deliveries arrive.

The delivery log is read as a stream. Each micro-batch first records its
deliveries in a registry table (one folder per batch id, overwritten if the
batch is replayed after a failure, so the registry holds every delivery
exactly once). If that changes the current delivery of some path, or the
last attempt did not succeed, it recomputes the current delivery per path
from the whole registry and republishes the reconciliation to a new folder;
otherwise it records a skipped run. Rows are conformed once, when their
delivery first becomes current, and the catalog once per start of the stream;
every rebuild reads them from there. Because the
current version is the latest file time, not the latest arrival, a late
delivery of an older version never replaces a newer one. A failed batch
records a failed run and leaves the last good output in place; the next
batch rebuilds from the registry. Progress lives in the stream checkpoint,
so a restart neither loses nor repeats a batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedwright.operators.conform import conform_source_a, conform_source_b
from feedwright.plans.inputs import InventoryInputs
from feedwright.plans.inventory_jobs import publish_reconciliation
from feedwright.plans.refresh import run_log_path
from feedwright.session import new_run_folder, new_run_id, path_exists
from feedwright.sinks import run_log as RL
from feedwright.sources.deliveries import (
    current_deliveries,
    current_delivery_ids,
    rows_of_current_deliveries,
)


@dataclass(frozen=True)
class RefreshStreamPaths:
    """Folders of one streaming refresh: outputs, registry and checkpoint."""

    root: str

    @property
    def registry(self) -> str:
        return f"{self.root}/delivery_registry"

    def conformed(self, name: str) -> str:
        return f"{self.root}/conformed/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def run_log(self) -> str:
        return run_log_path(self.root)


def _versions_changed(before: DataFrame, after: DataFrame) -> bool:
    """Whether the current delivery of some path differs (two small
    set-difference probes over one row per path)."""
    return (after.exceptAll(before).limit(1).count() > 0
            or before.exceptAll(after).limit(1).count() > 0)


def _last_attempt_succeeded(spark: SparkSession, log: str) -> bool:
    runs = RL.read_runs(spark, log).where(F.col("status") != RL.SKIPPED)
    last = runs.agg(F.max_by("status", F.struct("finished_at", "run_id")).alias("s")).collect()
    return bool(last) and last[0]["s"] == RL.SUCCESS


def _conformed_rows(spark: SparkSession, store: str, batch_id: int, rows: DataFrame,
                    conform: Callable[[DataFrame], DataFrame], current: DataFrame) -> DataFrame:
    """Conformed rows of the ``current`` deliveries, from ``store``.

    Only deliveries that no other batch has stored are read from ``rows`` and
    conformed. They get a folder of their own per batch, which a replay overwrites.
    """
    schema = T.StructType([*conform(rows).schema.fields, T.StructField("batch", T.LongType())])
    missing = current.select("delivery_id")
    if path_exists(spark, store):
        stored = spark.read.schema(schema).parquet(store).where(F.col("batch") != batch_id)
        missing = missing.join(stored.select("delivery_id").distinct(), "delivery_id", "left_anti")
    conform(rows_of_current_deliveries(rows, missing)).write.mode("overwrite").parquet(f"{store}/batch={batch_id}")
    return rows_of_current_deliveries(spark.read.schema(schema).parquet(store).drop("batch"), current)


def _refresh_batch(spark: SparkSession, paths: RefreshStreamPaths, feed_a_rows: DataFrame,
                   feed_b_rows: DataFrame, catalog: DataFrame):
    catalogs: list[DataFrame] = []

    def conformed_catalog() -> DataFrame:
        if not catalogs:
            folder = new_run_folder(paths.conformed("catalog"))
            catalog.write.parquet(folder)
            catalogs.append(spark.read.schema(catalog.schema).parquet(folder))
        return catalogs[0]

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["delivery_id"]).write.mode("overwrite").parquet(
            f"{paths.registry}/batch={batch_id}")
        started = dt.datetime.now(dt.timezone.utc)
        run_id = int(started.timestamp() * 1_000_000)
        listed = spark.read.parquet(paths.registry)
        registry = listed.drop("batch")
        # the registry without this batch's folder is the state before it,
        # also when the batch is replayed after a failure
        before = current_delivery_ids(listed.where(F.col("batch") != batch_id).drop("batch"))
        if (not _versions_changed(before, current_delivery_ids(registry))
                and _last_attempt_succeeded(spark, paths.run_log)):
            RL.record_run(spark, paths.run_log, run_id, started, False, RL.SKIPPED, None, None, None)
            return
        try:
            current = current_deliveries(registry)
            a = _conformed_rows(spark, paths.conformed("supplier_a"), batch_id, feed_a_rows, conform_source_a, current)
            b = _conformed_rows(spark, paths.conformed("supplier_b"), batch_id, feed_b_rows.drop("trailing"),
                                conform_source_b, current)
            published = publish_reconciliation(spark, InventoryInputs(a, b, conformed_catalog()), paths.root,
                                               new_run_id())
        except Exception as exc:
            RL.record_run(spark, paths.run_log, run_id, started, False, RL.FAILED, None, None,
                          None, f"batch {batch_id}: {exc}")
            raise  # so that a restart processes the batch again
        RL.record_run(spark, paths.run_log, run_id, started, False, RL.SUCCESS, published.path,
                      published.row_count, None)
    return process


def refresh_on_arrival(spark: SparkSession, deliveries: DataFrame, feed_a_rows: DataFrame,
                       feed_b_rows: DataFrame, catalog: DataFrame, root: str,
                       available_now: bool = True, interval: str = "1 hour") -> StreamingQuery:
    """Start the streaming refresh over a streaming DataFrame of delivery
    listings. ``catalog`` is the conformed catalog each rebuild uses.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it wakes every ``interval``.
    """
    paths = RefreshStreamPaths(root.rstrip("/"))
    writer = (deliveries.writeStream
              .foreachBatch(_refresh_batch(spark, paths, feed_a_rows, feed_b_rows, catalog))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def published_inventory(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """The inventory of the last successful run of a streaming refresh."""
    from feedwright.sinks.csv_export import read_csv
    log = run_log_path(root.rstrip("/"))
    last = RL.last_run(RL.read_runs(spark, log)).collect()
    if not last or not path_exists(spark, last[0]["output_path"]):
        return None
    return read_csv(spark, last[0]["output_path"], schema)
