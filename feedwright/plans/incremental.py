"""Keep the published inventory up to date by reconciling only what new input touches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators import quality as Q
from feedwright.operators import reconcile as REC
from feedwright.operators.conform import conform_catalog, conform_source_a, conform_source_b
from feedwright.plans import inputs as IN
from feedwright.plans.inventory_jobs import CHANGE_AFTER, publish_reconciliation
from feedwright.plans.refresh import run_log_path
from feedwright.session import new_run_folder, new_run_id, read_table, work_dir
from feedwright.sinks import run_log as RL
from feedwright.sinks.csv_export import Published, read_csv, write_csv
from feedwright.sources import catalog_api as API
from feedwright.sources import deliveries as DEL

_SCHEMA = REC.INVENTORY_SCHEMA + ", refreshed boolean"


def _changed(current: Callable[[dt.datetime | None], DataFrame], last: dt.datetime, now: dt.datetime | None) -> DataFrame:
    """Versions that stand at one of two instants, but not at both."""
    before, after = current(last), current(now)
    return before.join(after, before.columns, "left_anti").union(after.join(before, before.columns, "left_anti"))


def touched_products(spark: SparkSession, tables_dir: str, last: dt.datetime, now: dt.datetime | None = None) -> DataFrame:
    """Distinct product ids in feed files and catalog responses that stand at only one of two instants.

    Null is among them if such a file has rows without a key.
    """
    deliveries = read_table(spark, tables_dir, "feed_deliveries")
    payloads = read_table(spark, tables_dir, "catalog_payloads")
    changed = _changed(partial(DEL.current_delivery_ids, deliveries), last, now)
    responses = _changed(lambda at: API.current_payloads(payloads, at, keep_body=False).select("payload_id"), last, now)
    found = API.with_products(payloads.join(responses, "payload_id", "left_semi"))
    conformed = [conform_source_a(DEL.rows_of_current_deliveries(read_table(spark, tables_dir, "feed_a_rows"), changed)),
                 conform_source_b(DEL.rows_of_current_deliveries(read_table(spark, tables_dir, "feed_b_rows").drop("trailing"), changed)),
                 conform_catalog(API.catalog_from_records(found))]
    return reduce(DataFrame.union, [rows.select("product_id") for rows in conformed]).distinct()


def _publish(spark: SparkSession, tables_dir: str, root: str, standing: DataFrame, last: dt.datetime, now: dt.datetime | None,
             on_violation: str) -> Published:
    run_id = new_run_id()
    touched = touched_products(spark, tables_dir, last, now).persist(StorageLevel.MEMORY_AND_DISK)

    def only_touched(rows: DataFrame) -> DataFrame:
        keys = touched.select(F.col("product_id").alias("touched_id"))
        return rows.join(keys, F.col("product_id").eqNullSafe(F.col("touched_id")), "left_semi")

    inputs = IN.api_inputs(spark, tables_dir, now)
    inputs = IN.InventoryInputs(*[only_touched(rows) for rows in (inputs.a, inputs.b, inputs.catalog)])
    try:
        with IN.conformed_once(inputs) as kept:
            violations = new_run_folder(f"{root}/validation", run_id)
            Q.validate_inputs(kept.quality_inputs()).coalesce(1).write.parquet(violations)
            if on_violation == "fail":
                Q.raise_on_violations(spark.read.schema(Q.VIOLATIONS).parquet(violations))
            Q.route_exceptions(kept.quality_inputs()).write.parquet(new_run_folder(f"{root}/quarantine", run_id))
            again = REC.reconcile_inventory(kept.a, kept.b, kept.catalog, sort=False)
            carried = standing.join(touched, "product_id", "left_anti").select(*REC.INVENTORY_COLUMNS)
            inventory = carried.withColumn("refreshed", F.lit(False)).union(again.withColumn("refreshed", F.lit(True)))
            return write_csv(inventory.orderBy("product_id"), new_run_folder(f"{root}/inventory", run_id))
    finally:
        touched.unpersist()


def take_in_changes(spark: SparkSession, tables_dir: str, root: str, standing: DataFrame, last: dt.datetime,
                    now: dt.datetime | None = None, on_violation: str = "quarantine") -> DataFrame:
    """Publish the inventory after taking in what arrived after ``last``, up to ``now`` (None: everything).

    ``standing`` is the inventory published as of ``last``. Products that no
    changed file or response mentions keep their rows; all others are reconciled
    again, and leave the inventory if nothing is left of them. Returns the
    published rows with ``refreshed``, which says what was reconciled again.

    Violations and quarantined rows of the products touched are stored as in a
    full run, and the run is recorded. A failed run leaves earlier outputs as
    they are.
    """
    started = dt.datetime.now(dt.timezone.utc)
    record = partial(RL.record_run, spark, run_log_path(root), int(started.timestamp() * 1_000_000), started, False)
    try:
        published = _publish(spark, tables_dir, root, standing, last, now, on_violation)
    except Exception as exc:
        record(RL.FAILED, None, None, None, str(exc))
        raise
    record(RL.SUCCESS, published.path, published.row_count, None)
    return read_csv(spark, published.path, _SCHEMA)


def incremental_refresh(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                        last: dt.datetime = CHANGE_AFTER) -> DataFrame:
    """Publish the inventory as of ``last``, then bring it up to date from what arrived since."""
    root = out_root or new_run_folder(f"{work_dir(spark)}/incremental")
    first = publish_reconciliation(spark, IN.api_inputs(spark, tables_dir, last), root, new_run_id())
    return take_in_changes(spark, tables_dir, root, read_csv(spark, first.path, REC.INVENTORY_SCHEMA), last)
