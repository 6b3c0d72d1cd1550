"""Values at the edges come through whole: large and small numbers, equal band starts, empty texts."""

from pyspark.sql import functions as F

from feedwright.operators.survey import STRATEGIC_TENSION, _band, scoring_weights
from feedwright.sources.catalog_api import json_scalar_text


def test_json_numbers_are_written_out(spark):
    texts = {"1e16": "10000000000000000", "-1e16": "-10000000000000000", "1e-7": "0.0000001", "1.25e-7": "0.000000125",
             "1.5e20": "150000000000000000000", "12345678.5e0": "12345678.5", "1e3": "1000", "12.50": "12.5", "100": "100",
             "10000000.0": "10000000", "0.0": "0", "0e0": "0", "\"1.0E16\"": "1.0E16", "\"x.0\"": "x.0", "null": None}
    rows = spark.createDataFrame([(t,) for t in texts], "json string")
    got = rows.select("json", json_scalar_text(F.parse_json("json")).alias("text")).collect()
    assert {r.json: r.text for r in got} == texts


def test_bands_with_one_start_are_all_kept(spark):
    bands = spark.createDataFrame([("Score_1", 0.0, 10.0, "low", ""), ("Score_1", 0.0, 60.0, "any", ""),
                                   ("Score_1", 0.0, 60.0, "any", "")],
                                  "score_name string, lo double, hi double, title string, description string")
    scores = spark.createDataFrame([("a", 5.0), ("b", 15.0), ("c", 99.0)], "submission_id string, Score_1 double")
    got = _band(scores, bands, STRATEGIC_TENSION, "band").collect()
    assert {r.submission_id: r.band and r.band.title for r in got} == {"a": "low", "b": "any", "c": None}


def test_weights_keep_their_precision(spark):
    rules = spark.createDataFrame([("q", "o", "c", 0.123456789)], "question string, option string, component string, weight double")
    assert float(scoring_weights(rules).first()["_rw"]) == 0.123456789
