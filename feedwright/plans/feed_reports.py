"""Reports for those who run the inventory refresh: delivered files, and the change of catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators import catalog_comparison as CMP
from feedwright.operators import feed_audit as AUD
from feedwright.operators.conform import conform_source_a, conform_source_b
from feedwright.operators.reconcile import INVENTORY_COLUMNS, reconcile_inventory
from feedwright.plans import inputs as IN
from feedwright.plans import inventory_jobs as INV
from feedwright.session import read_table


def audit_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every delivered file changed against the version before it, and how many of its lines are bad."""
    return AUD.audit_deliveries(read_table(spark, tables_dir, "feed_deliveries"),
                                conform_source_a(read_table(spark, tables_dir, "feed_a_rows")),
                                conform_source_b(read_table(spark, tables_dir, "feed_b_rows").drop("trailing")))


def compare_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on which the XML exports and the API catalog disagree, and what that changes in the inventory."""
    a, b = IN.conformed_feeds(spark, tables_dir)
    xml, api = IN.conformed_xml_catalog(spark, tables_dir), IN.conformed_api_catalog(spark, tables_dir)
    return CMP.compare_catalogs(xml, api, reconcile_inventory(a, b, xml, sort=False), reconcile_inventory(a, b, api, sort=False))


# Reference statements (DuckDB, input tables as views).

_LINE_CHANGES = """
lines AS (SELECT 'supplier_a' AS source, delivery_id, product_id, qty, unit_price FROM a
          UNION ALL SELECT 'supplier_b', delivery_id, product_id, qty, unit_price FROM b),
d AS (SELECT delivery_id, source, path, lag(delivery_id) OVER (PARTITION BY source, path ORDER BY modified_at, delivery_id) AS previous_id
      FROM (SELECT DISTINCT delivery_id, source, path, modified_at FROM feed_deliveries)),
checked AS (SELECT *, product_id IS NULL OR count(*) OVER (PARTITION BY source, delivery_id, product_id) > 1
                      OR coalesce(qty < 0, false) OR coalesce(unit_price < 0, false) AS bad FROM lines),
totals AS (SELECT source, delivery_id, count(*) AS lines, count(*) FILTER (bad) AS bad_lines FROM checked GROUP BY ALL),
p AS (SELECT source, delivery_id, product_id, list_sort(list(DISTINCT coalesce(CAST(unit_price AS VARCHAR), 'none'))) AS prices,
             list_sort(list(DISTINCT qty)) AS qtys FROM lines WHERE product_id IS NOT NULL GROUP BY ALL),
now AS (SELECT d.delivery_id, p.* EXCLUDE (source, delivery_id) FROM d JOIN p USING (source, delivery_id)),
old AS (SELECT d.delivery_id, p.* EXCLUDE (source, delivery_id) FROM d JOIN p ON p.source = d.source AND p.delivery_id = d.previous_id),
changes AS (
  SELECT delivery_id, count(now.prices) AS products, count(*) FILTER (old.prices IS NULL) AS added,
         count(*) FILTER (now.prices IS NULL) AS removed, count(*) FILTER (now.prices <> old.prices) AS repriced,
         count(*) FILTER (now.qtys <> old.qtys) AS restocked
  FROM now FULL JOIN old USING (delivery_id, product_id) GROUP BY delivery_id)
SELECT d.delivery_id, d.source, d.path, d.previous_id, coalesce(lines, 0), coalesce(bad_lines, 0), coalesce(products, 0),
       coalesce(added, 0), coalesce(removed, 0), coalesce(repriced, 0), coalesce(restocked, 0)
FROM d LEFT JOIN totals USING (source, delivery_id) LEFT JOIN changes USING (delivery_id)
"""

AUDIT_DELIVERIES_SQL = f"WITH {INV.input_ctes(deliveries='feed_deliveries')},{_LINE_CHANGES}"


def _differing_sql(left: str, right: str, columns) -> str:
    names = ", ".join(f"CASE WHEN {left}.{c} IS DISTINCT FROM {right}.{c} THEN '{c}' END" for c in sorted(columns))
    return f"list_filter([{names}], lambda c: c IS NOT NULL)"


# Over a view ``xml_rows`` of the archives' Product elements, as DuckDB cannot open zips.
COMPARE_CATALOGS_FROM_ROWS_SQL = f"""
WITH x AS ({INV.CONFORM_CATALOG_XML_FROM_ROWS_SQL}), p AS ({INV.CONFORM_CATALOG_SQL}),
xi AS ({INV.RECONCILE_INVENTORY_XML_FROM_ROWS_SQL}), pi AS ({INV.RECONCILE_INVENTORY_SQL}),
n AS (SELECT product_id, count(*) FILTER (side = 'x') AS xml_rows, count(*) FILTER (side = 'p') AS api_rows
      FROM (SELECT product_id, 'x' AS side FROM x UNION ALL SELECT product_id, 'p' FROM p)
      WHERE product_id IS NOT NULL GROUP BY product_id),
fields AS (SELECT product_id, {_differing_sql('x', 'p', CMP.CATALOG_FIELDS)} AS catalog_fields
           FROM n JOIN x USING (product_id) JOIN p USING (product_id) WHERE xml_rows = 1 AND api_rows = 1)
SELECT n.product_id, xml_rows, api_rows, catalog_fields,
       CASE WHEN xi.product_id IS NOT NULL AND pi.product_id IS NOT NULL THEN 'both' WHEN xi.product_id IS NOT NULL THEN 'xml_only'
            WHEN pi.product_id IS NOT NULL THEN 'api_only' ELSE 'neither' END,
       CASE WHEN xi.product_id IS NOT NULL AND pi.product_id IS NOT NULL THEN {_differing_sql('xi', 'pi', INVENTORY_COLUMNS)} END
FROM n LEFT JOIN fields USING (product_id) LEFT JOIN xi ON xi.product_id = n.product_id LEFT JOIN pi ON pi.product_id = n.product_id
"""
