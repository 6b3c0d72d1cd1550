"""Jobs over the whole history of the hourly refresh.

They replay every run that the refresh would have published since the first
delivery: which rows stood at which tick, what each run changed, and how fast the
stock of a product falls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators import history as HIS
from feedwright.operators.conform import conform_catalog, conform_source_a, conform_source_b
from feedwright.plans.inventory_jobs import REPLAY_FIRST_TICK, REPLAY_LAST_TICK
from feedwright.session import read_table
from feedwright.sources import catalog_api as API
from feedwright.sources import deliveries as DEL

HOURLY = DEL.Ticks(REPLAY_FIRST_TICK, REPLAY_LAST_TICK)


def _delivery_spans(spark: SparkSession, tables_dir: str, ticks: DEL.Ticks) -> DataFrame:
    deliveries = read_table(spark, tables_dir, "feed_deliveries")
    return DEL.standing_spans(deliveries, ["source", "path"], ["modified_at", "delivery_id"], "landed_at", ticks)


def _payload_spans(spark: SparkSession, tables_dir: str, ticks: DEL.Ticks) -> DataFrame:
    calls = API.accepted_payload_ids(read_table(spark, tables_dir, "catalog_payloads"))
    return DEL.standing_spans(calls, ["url"], ["requested_at", "payload_id"], "requested_at", ticks)


def published_ticks(spark: SparkSession, tables_dir: str, ticks: DEL.Ticks = HOURLY) -> DataFrame:
    """Ticks at which the current version of some feed file or catalog response changed."""
    return (_delivery_spans(spark, tables_dir, ticks).select(F.col("valid_from").alias("tick"))
            .union(_payload_spans(spark, tables_dir, ticks).select("valid_from")).distinct())


def inventory_versions(spark: SparkSession, tables_dir: str, ticks: DEL.Ticks = HOURLY) -> DataFrame:
    """History of every product's published inventory row, with the time in which each version was valid."""
    def with_span(rows: DataFrame, spans: DataFrame, conform, key: str) -> DataFrame:
        """Conformed rows of all versions that ever stood, with their span; the list of versions is short."""
        return conform(rows).join(spans.select(F.col(key), *HIS.SPAN), key)

    deliveries = _delivery_spans(spark, tables_dir, ticks)
    a = with_span(read_table(spark, tables_dir, "feed_a_rows"), deliveries.where("source = 'supplier_a'"),
                  conform_source_a, "delivery_id")
    b = with_span(read_table(spark, tables_dir, "feed_b_rows").drop("trailing"), deliveries.where("source = 'supplier_b'"),
                  conform_source_b, "delivery_id")
    payloads = read_table(spark, tables_dir, "catalog_payloads")
    spans = _payload_spans(spark, tables_dir, ticks).select(F.col("payload_id").alias("url"), *HIS.SPAN)
    # A url has several responses over time, so records are told apart by the response instead.
    responses = API.with_products(payloads).select(F.col("payload_id").alias("url"), "products")
    catalog = conform_catalog(API.catalog_from_records(responses.join(spans.select("url"), "url", "left_semi"))).join(spans, "url")
    return HIS.inventory_versions(a, b, catalog)


def publish_history(spark: SparkSession, tables_dir: str, ticks: DEL.Ticks = HOURLY) -> DataFrame:
    """Every run that the hourly refresh published, with its row count and what it changed."""
    return HIS.published_changes(inventory_versions(spark, tables_dir, ticks), published_ticks(spark, tables_dir, ticks))


def replenishment_forecast(spark: SparkSession, tables_dir: str, ticks: DEL.Ticks = HOURLY) -> DataFrame:
    """How many days the stock of each supplier product lasts at the rate at which it has fallen so far."""
    last_run = published_ticks(spark, tables_dir, ticks).agg(F.max("tick")).first()[0]
    return HIS.replenishment_forecast(inventory_versions(spark, tables_dir, ticks), last_run)
