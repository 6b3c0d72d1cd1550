"""Jobs over the generated input tables, compared with reference SQL run by
DuckDB on the same files, and checked on the small table copy with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pytest

from feedwright.plans import feed_reports as REPORTS
from feedwright.plans import inventory_jobs as INV
from feedwright.plans import survey_jobs as SRV


def _norm(v):
    """Comparable form of a value from either engine: structs and maps become
    sorted (key, value) pairs, since DuckDB returns both as dicts."""
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def test_export_reads_back_what_was_reconciled(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    exported = INV.export_inventory(spark, tables, out_root=scratch)
    assert sorted(exported.collect(), key=repr) == sorted(INV.reconciled(spark, tables).collect(), key=repr)


def test_odd_tables_run_end_to_end(spark, data_dir):
    tables = f"{data_dir}/odd"
    inv = INV.reconciled(spark, tables)
    keys = [r[0] for r in inv.select("product_id").collect()]
    assert len(keys) == len(set(keys)) and None not in keys
    assert INV.notebook_quality_report(spark, tables).count() == 3
    assert SRV.assign_feedback_bands(spark, tables).count() == SRV.scan_submissions(spark, tables).count()


def _xml_rows(con, folder):
    """Product elements directly under the root of each archive's catalog
    member, as text rows, extracted here independently of the library."""
    import io
    import xml.etree.ElementTree as ET
    import zipfile
    tags = ["ProductID", "AIC", "EAN", "Name", "Supplier", "Quantity", "UnitPrice"]
    rows = []
    for archive_id, content in con.execute(f"SELECT archive_id, content FROM '{folder}/catalog_archives.parquet'").fetchall():
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            if "product_catalog.xml" not in z.namelist():
                continue
            root = ET.fromstring(z.read("product_catalog.xml"))
        for p in root.findall("Product"):
            rows.append([archive_id] + [(p.find(t).text if p.find(t) is not None else None) for t in tags])
    import pandas as pd
    return pd.DataFrame(rows, columns=["archive_id", "product_id", "aic", "ean", "description", "supplier",
                                       "catalog_qty", "catalog_unit_price"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_xml_jobs_match_reference_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    con = _duck(tables)
    xml_rows = _xml_rows(con, tables)
    con.register("xml_rows", xml_rows)
    for job, sql in ((INV.reconciled_xml, INV.RECONCILE_INVENTORY_XML_FROM_ROWS_SQL),
                     (INV.conform_catalog_xml, INV.CONFORM_CATALOG_XML_FROM_ROWS_SQL),
                     (REPORTS.compare_catalogs, REPORTS.COMPARE_CATALOGS_FROM_ROWS_SQL)):
        got = sorted((tuple(_norm(x) for x in r) for r in job(spark, tables).collect()), key=repr)
        want = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
        assert got == want, job.__name__
