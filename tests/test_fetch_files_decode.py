"""Fetching with an injected transport, file fingerprints, and decoding the
multi-select encoding back. Transports and files here are made up for the
tests; no network is used."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from feedwright.operators import survey as SV
from feedwright.sources import catalog_api as API


def test_fetch_retries_and_logs_every_attempt(spark):
    # Defined inside the test so that Spark ships it to the workers by value.
    def _flaky_transport():
        calls = {}

        def send(url, token, timeout):
            calls[url] = calls.get(url, 0) + 1
            n = calls[url]
            if url.endswith("/down"):
                raise TimeoutError("read timed out")
            if url.endswith("/flaky") and n < 3:
                return (503, "busy") if n == 1 else (200, '{"products": 3}')
            return 200, '{"products": [{"product_id": "1"}], "page": 1}'
        return send

    waits = []
    requests = spark.createDataFrame([("https://api.test/ok",), ("https://api.test/flaky",),
                                      ("https://api.test/down",)], "url string")
    log = API.fetch_payloads(requests.coalesce(1), _flaky_transport, sleep=waits.append)
    rows = sorted((r["url"].rsplit("/", 1)[1], r["attempt"], r["http_status"], r["error"] is not None)
                  for r in log.collect())
    assert rows == [("down", 1, None, True), ("down", 2, None, True), ("down", 3, None, True),
                    ("flaky", 1, 503, False), ("flaky", 2, 200, False), ("flaky", 3, 200, False),
                    ("ok", 1, 200, False)]
    out = {r["url"].rsplit("/", 1)[1]: (r["attempts"], r["succeeded"], r["error"])
           for r in API.fetch_outcomes(log).collect()}
    assert out["ok"] == (1, True, None) and out["flaky"] == (3, True, None)
    assert out["down"][0:2] == (3, False) and "timed out" in out["down"][2]
    assert log.select("payload_id").distinct().count() == 7
    current = {r["url"].rsplit("/", 1)[1] for r in API.current_payloads(log).collect()}
    assert current == {"ok", "flaky"}


def test_decode_inverts_encode(spark):
    schema = ("submission_id string, received_at timestamp, challenges array<string>, blockers array<string>, "
              "decision_basis array<string>, analytics_ai_risks array<string>, "
              "areas array<struct<area:string,criticality:string,owner_name:string,owner_email:string>>")
    rows = [("s1", None, ["b, with comma", "a"], ["x"], None, [], [("Sales", "c", None, None)]),
            ("s2", None, ["a"], None, ["d"], ["r"], None)]
    subs = spark.createDataFrame(rows, schema).withColumn("received_at", F.current_timestamp())
    decoded = {(r[0], r[1]): r[2] for r in SV.decode_multiselect(SV.encode_multiselect(subs)).collect()}
    assert decoded[("s1", "challenges")] == ["a", "b, with comma"]
    assert decoded[("s2", "blockers")] == [] and decoded[("s1", "areas")] == ["Sales"]
    assert decoded[("s2", "decision_basis")] == ["d"] and decoded[("s1", "analytics_ai_risks")] == []
