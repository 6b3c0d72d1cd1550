"""Refreshes from small feed and catalog files, made up for the tests."""

from __future__ import annotations

import json
import os

import pytest

from feedwright.operators.quality import InputValidationError
from feedwright.sources.catalog_api import CATALOG_FIELDS


def a_line(product, qty, price="12,50", description="Caffè"):
    return ";".join([product, description, "Sup", price, "80001", price, "", "", str(qty), "", "", "", "", "", "22", "S1"])


def b_line(product, qty, price="12.40", description="Caffè"):
    return "|".join(["A1", "80001", product, "Sup", description, str(qty), price, "22", price, "S1", "Y", ""])


def record(product, **fields):
    return dict.fromkeys(CATALOG_FIELDS) | {"product_id": product, "catalog_qty": 4} | fields


@pytest.fixture
def landing(spark, scratch):
    """Writes the given files and returns their listing."""
    def land(a: dict[str, bytes], b: dict[str, bytes], catalog: dict[str, str]):
        rows = []
        for source, files in (("supplier_a", a), ("supplier_b", b), ("catalog_api", catalog)):
            os.makedirs(f"{scratch}/in/{source}", exist_ok=True)
            for name, content in files.items():
                path = f"{scratch}/in/{source}/{name}"
                if content is not None:
                    with open(path, "wb") as fh:
                        fh.write(content if isinstance(content, bytes) else content.encode())
                rows.append((source, path, len(rows)))
        return spark.createDataFrame(rows, "source string, path string, delivery_id long")
    return land


def table(spark, root, name):
    return [r.asDict() for r in spark.read.parquet(f"{root}/{name}").collect()]


A = {"one.csv": "\n".join([a_line("11", 9), a_line("12", 8, description='"Tè; ""verde""\nsfuso"'), "13;cut;short", a_line("14", 3)]).encode("cp1252"),
     "two.csv": ("\n".join([a_line("15", -2), a_line("16", 7) + ";more"]) + "\n").encode("utf-16")}
B = {"one.txt": "\n".join([b_line(p, 5) for p in ("11", "12", "13", "14", "15", "16")] + [b_line("17", 1) + "|X"]).encode("utf-8-sig")}
CATALOG = {"1.json": json.dumps({"products": [record("11"), record("20")]}), "2.json": "[] trailing"}


def test_small_inputs_are_kept_in_few_partitions(spark):
    from feedwright.plans.inputs import InventoryInputs, conformed_once
    grouped = [spark.range(1000 + k).groupBy("id").count() for k in range(3)]
    with conformed_once(InventoryInputs(*grouped)) as inputs:
        most = spark.sparkContext.defaultParallelism
        assert most < int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert all(df.rdd.getNumPartitions() <= most for df in (inputs.a, inputs.b, inputs.catalog))
        assert inputs.a.count() == 1000
