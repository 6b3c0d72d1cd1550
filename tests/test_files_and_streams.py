"""Files and streams: CSV publishing round trip, feed file scans, encodings,
zip/XML archives, and restartable streams. All inputs are small rows made up
for the tests, including odd ones (quotes, separators, line breaks, padding)."""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import functions as F
from feedwright.sources import catalog_xml as XML
from feedwright.streaming import submissions_stream as SS


def _write(path, text, enc="utf-8"):
    with open(path, "wb") as fh:
        fh.write(text.encode(enc))


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def test_zip_and_xml_scan(spark):
    xml = ('<?xml version="1.0" encoding="UTF-8"?>\n<Catalog>\n'
           '<Product><ProductID> 012 </ProductID><AIC>020</AIC><EAN></EAN><Name>A &amp; B</Name>'
           '<Quantity>n/d</Quantity><UnitPrice>2,5</UnitPrice></Product>\n'
           '<Discontinued><Product><ProductID>099</ProductID></Product></Discontinued>\n'
           '<Product><ProductID>013</ProductID><Name>  pad  </Name></Product>\n</Catalog>')
    archives = spark.createDataFrame([
        (1, "a.zip", _zip([("product_catalog.xml", xml), ("README.txt", "hi")])),
        (2, "b.zip", _zip([("catalog_renamed.xml", xml)]))], "archive_id long, path string, content binary")
    members = XML.scan_zip_members(archives)
    assert sorted((r[0], r[2], r[3]) for r in members.collect()) == [
        (1, "README.txt", 2), (1, "product_catalog.xml", len(xml.encode())), (2, "catalog_renamed.xml", len(xml.encode()))]
    rows = [tuple(r) for r in XML.scan_catalog_xml(archives).orderBy("product_id").collect()]
    assert rows == [(1, " 012 ", "020", "", "A & B", None, "n/d", "2,5"),
                    (1, "013", None, None, "  pad  ", None, None, None)]


def test_submission_stream_restart_keeps_each_id_once(spark, scratch):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    schema = "submission_id string, received_at timestamp, company_name string"
    first = spark.createDataFrame([("a", t, "A"), ("b", t, "B")], schema)
    second = spark.createDataFrame([("a", t + dt.timedelta(hours=3), "A again"), ("c", t, "C")], schema)
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    for i, batch in enumerate([first, second]):
        batch.coalesce(1).write.parquet(f"{landing}/p{i}")
        stream = spark.readStream.schema(first.schema).option("recursiveFileLookup", "true").parquet(landing)
        SS.stream_submissions(spark, stream, store, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(store).select("submission_id", "company_name").collect())
    assert got == [("a", "A"), ("b", "B"), ("c", "C")]
    assert os.path.isdir(ckpt)


def test_long_catalogs_are_read_in_parts(spark):
    import io
    import zipfile
    product = "<Product><ProductID>{}</ProductID><Name> n &amp; m </Name><More><AIC>deeper</AIC></More></Product>"
    listed = "".join(product.format(k) for k in range(25))
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.writestr("product_catalog.xml", f"<Catalog>x<Discontinued>{listed}</Discontinued>{listed} y</Catalog>")
    other = io.BytesIO()
    with zipfile.ZipFile(other, "w") as archive:
        archive.writestr("product_catalog.xml", f"<Prices>{listed}</Prices>")
    archives = spark.createDataFrame([(1, bytearray(content.getvalue())), (2, bytearray(other.getvalue()))], "archive_id long, content binary")
    rows = XML.scan_catalog_xml(archives, rows_at_once=10).collect()
    assert [tuple(r)[:5] for r in rows] == [(1, str(k), None, None, " n & m ") for k in range(25)]


def test_rows_of_a_delivery_are_conformed_once(spark, scratch):
    from feedwright.streaming.refresh_stream import _conformed_rows
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 1)], "delivery_id long, line_no long")
    store = f"{scratch}/supplier_a"

    def after(batch_id, current):
        current = spark.createDataFrame([(i,) for i in current], "delivery_id long")
        found = _conformed_rows(spark, store, batch_id, rows, lambda df: df, current)
        return sorted(map(tuple, found.collect()))

    assert after(0, [1]) == [(1, 1), (1, 2)]
    for _ in range(2):  # the second time as after a failure
        assert after(1, [1, 2]) == [(1, 1), (1, 2), (2, 1)]
        assert sorted(map(tuple, spark.read.parquet(f"{store}/batch=1").collect())) == [(2, 1)]
    assert after(2, [2, 3]) == [(2, 1), (3, 1)]
