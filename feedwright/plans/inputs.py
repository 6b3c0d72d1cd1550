"""Load the conformed current inputs of the inventory jobs from a tables folder.

The current supplier snapshot is the rows of the delivery standing at each
feed path; the current API catalog is the latest accepted response per URL.
Both can be taken as of an instant to replay what a refresh saw then.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.conform import (
    conform_catalog,
    conform_catalog_xml,
    conform_source_a,
    conform_source_b,
)
from feedwright.operators.quality import CATALOG, SOURCE_A, SOURCE_B, QualityInput
from feedwright.session import kept, read_table
from feedwright.sources.catalog_api import catalog_from_records, current_payloads
from feedwright.sources.catalog_xml import scan_catalog_xml
from feedwright.sources.deliveries import current_delivery_ids, rows_of_current_deliveries


@dataclass(frozen=True)
class InventoryInputs:
    """Conformed supplier A, supplier B and catalog rows."""

    a: DataFrame
    b: DataFrame
    catalog: DataFrame

    def quality_inputs(self, catalog_ref: F.Column | None = None) -> list[QualityInput]:
        feed_ref = F.concat_ws(":", F.col("delivery_id").cast("string"), F.col("line_no").cast("string"))
        if catalog_ref is None:
            catalog_ref = F.concat(F.col("url"), F.lit("#"), F.col("position").cast("string"))
        return [
            QualityInput(SOURCE_A, self.a, "qty", "unit_price", ("list_price",), feed_ref),
            QualityInput(SOURCE_B, self.b, "qty", "unit_price", ("list_price",), feed_ref),
            QualityInput(CATALOG, self.catalog, "catalog_qty", "catalog_unit_price", (), catalog_ref),
        ]


@contextmanager
def conformed_once(inputs: InventoryInputs) -> Iterator[InventoryInputs]:
    """The same inputs, kept by the executors while in use, so that several actions read and conform them once."""
    frames = [kept(df) for df in (inputs.a, inputs.b, inputs.catalog)]
    try:
        yield InventoryInputs(*frames)
    finally:
        for df in frames:
            df.unpersist()


def current_feed_rows(spark: SparkSession, tables_dir: str, table: str,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Raw rows of ``table`` that belong to the current delivery of their path."""
    current = current_delivery_ids(read_table(spark, tables_dir, "feed_deliveries"), as_of)
    return rows_of_current_deliveries(read_table(spark, tables_dir, table), current)


def conformed_feeds(spark: SparkSession, tables_dir: str,
                    as_of: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Conformed supplier A and B rows of the current deliveries (optionally as of an instant)."""
    a = conform_source_a(current_feed_rows(spark, tables_dir, "feed_a_rows", as_of))
    b = conform_source_b(current_feed_rows(spark, tables_dir, "feed_b_rows", as_of).drop("trailing"))
    return a, b


def catalog_records(spark: SparkSession, tables_dir: str,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Text records of the current accepted API response per URL (optionally as of an instant)."""
    payloads = read_table(spark, tables_dir, "catalog_payloads")
    return catalog_from_records(current_payloads(payloads, as_of, keep_body=False))


def conformed_api_catalog(spark: SparkSession, tables_dir: str,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """Typed API catalog rows, keyed by url and position."""
    return conform_catalog(catalog_records(spark, tables_dir, as_of))


def xml_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text rows of every direct Product element of the zipped XML exports."""
    return scan_catalog_xml(read_table(spark, tables_dir, "catalog_archives"))


def conformed_xml_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed XML catalog rows, one per Product element, repeats kept."""
    return conform_catalog_xml(xml_catalog_rows(spark, tables_dir))


def api_inputs(spark: SparkSession, tables_dir: str,
               as_of: dt.datetime | None = None) -> InventoryInputs:
    """Inputs of the hourly job: both feeds and the API catalog."""
    a, b = conformed_feeds(spark, tables_dir, as_of)
    return InventoryInputs(a, b, conformed_api_catalog(spark, tables_dir, as_of))


def xml_inputs(spark: SparkSession, tables_dir: str) -> InventoryInputs:
    """Inputs of the notebook job: both feeds and the XML catalog exports."""
    a, b = conformed_feeds(spark, tables_dir)
    return InventoryInputs(a, b, conformed_xml_catalog(spark, tables_dir))

