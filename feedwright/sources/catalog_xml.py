"""Weekly zipped XML catalog exports.

Each archive is one row (archive_id, path, modified_at, content). Opening a
zip and reading XML need Python's zipfile and ElementTree, so this runs in
``mapInPandas`` on the executors, one archive row at a time; Spark spreads the
archives over tasks and everything downstream is plain DataFrame work. Catalogs
are unzipped and parsed as a stream, so that a task holds few products at a time
however long a catalog is.
"""

from __future__ import annotations

import io
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import IO

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The per-archive helpers below run on executors; shipping this module by
# value means executors need nothing installed beyond PySpark and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CATALOG_MEMBER = "product_catalog.xml"
CATALOG_ROOT = "Catalog"
PRODUCT = "Product"

# XML child tag of a Product element -> catalog column.
XML_FIELDS: tuple[tuple[str, str], ...] = (
    ("ProductID", "product_id"),
    ("AIC", "aic"),
    ("EAN", "ean"),
    ("Name", "description"),
    ("Supplier", "supplier"),
    ("Quantity", "catalog_qty"),
    ("UnitPrice", "catalog_unit_price"),
)

MEMBER_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

XML_ROW_SCHEMA = T.StructType(
    [T.StructField("archive_id", T.LongType())]
    + [T.StructField(col, T.StringType()) for _, col in XML_FIELDS])


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive_id, path, content in zip(batch["archive_id"], batch["path"], batch["content"]):
            rows = []
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for info in archive.infolist():
                    data = b"" if info.is_dir() else archive.read(info)
                    rows.append((archive_id, path, info.filename, len(data), data))
            if rows:
                yield pd.DataFrame(rows, columns=MEMBER_SCHEMA.fieldNames())


def scan_zip_members(archives: DataFrame) -> DataFrame:
    """One row per member of each archive: archive_id, path, member name as
    stored, decompressed size and bytes."""
    return archives.select("archive_id", "path", "content").mapInPandas(_members, MEMBER_SCHEMA)


def _products(catalog: IO[bytes]) -> Iterator[list[str | None]]:
    """Fields of each Product directly under the root; elements are dropped as soon as they are read."""
    open_elements: list[ET.Element] = []
    for event, element in ET.iterparse(catalog, ("start", "end")):
        if event == "start":
            if not open_elements and element.tag != CATALOG_ROOT:
                return
            open_elements.append(element)
            continue
        open_elements.pop()
        if len(open_elements) == 1 and element.tag == PRODUCT:
            found = [element.find(tag) for tag, _ in XML_FIELDS]
            yield [None if child is None else child.text or "" for child in found]
        in_product = len(open_elements) > 1 and open_elements[1].tag == PRODUCT
        if open_elements and not in_product:
            open_elements[-1].remove(element)


def scan_catalog_xml(archives: DataFrame, member_name: str = CATALOG_MEMBER, rows_at_once: int = 10_000) -> DataFrame:
    """One text row per Product element directly under the root element.

    Reads only members named exactly ``member_name``; Product elements nested
    deeper (such as under Discontinued) are ignored. Text keeps its
    surrounding white space, entities are decoded, an absent tag is null and
    an empty one is empty text. Leading zeros are kept because every field stays text.
    """
    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column for _, column in XML_FIELDS]
        for batch in batches:
            for archive_id, content in zip(batch["archive_id"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in (i for i in archive.infolist() if i.filename == member_name):
                        with archive.open(info) as catalog:
                            products = _products(catalog)
                            while rows := list(islice(products, rows_at_once)):
                                part = pd.DataFrame(rows, columns=names)
                                part.insert(0, "archive_id", archive_id)
                                yield part

    return archives.select("archive_id", "content").mapInPandas(scanned, XML_ROW_SCHEMA)
