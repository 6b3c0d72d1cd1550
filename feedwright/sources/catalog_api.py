"""Catalog API responses: shape check, current payload per URL, records, digests.

Responses are logged one row per attempt (payload_id, url, requested_at,
attempt, http_status, body, error). Bodies are parsed once with
``try_parse_json`` into a VARIANT: an accepted body is a JSON array of
product records, or an object whose ``products`` member is such an array.
All logic stays in Spark expressions; the product arrays are bounded by the
API page size, so per-row array functions are cheap.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fetch helpers run on executors; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The seven fields every catalog record is expected to carry, in record order.
CATALOG_FIELDS: tuple[str, ...] = (
    "product_id", "aic", "ean", "description", "supplier", "catalog_qty", "catalog_unit_price",
)
_END = "end of body"


def with_products(payloads: DataFrame) -> DataFrame:
    """Adds ``products`` (the record array) and ``accepted`` (status 200 and a
    well-shaped body). The parsed body is its own projection, so each body is
    parsed once however often the result is used.

    The parser ignores whatever follows the first JSON value. The body is
    therefore parsed as the first item of a list with a known second one: text
    after the value breaks that list.
    """
    listed = F.concat(F.lit("["), "body", F.lit(f',"{_END}"]'))
    parsed = payloads.withColumn("_parsed", F.when(F.col("http_status") == 200, F.try_parse_json(listed)))
    whole = (F.try_variant_get("_parsed", "$[1]", "string") == _END) & F.try_variant_get("_parsed", "$[2]", "variant").isNull()
    records = F.coalesce(F.try_variant_get("_parsed", "$[0]", "array<variant>"),
                         F.try_variant_get("_parsed", "$[0].products", "array<variant>"))
    return (parsed.withColumn("products", F.when(whole, records))
            .withColumn("accepted", F.col("products").isNotNull())
            .drop("_parsed"))


def unwrap_products(payloads: DataFrame) -> DataFrame:
    """Accept or reject each HTTP 200 response and count its records."""
    p = with_products(payloads.where(F.col("http_status") == 200))
    return p.select("payload_id", "url", "accepted",
                    F.when(F.col("accepted"), F.size("products")).cast("bigint").alias("products"))


def accepted_payload_ids(payloads: DataFrame) -> DataFrame:
    """payload_id, url and requested_at of the accepted responses."""
    return _accepted_only(payloads, F.struct("url", "requested_at"), "call").select("payload_id", "call.*")


def current_payloads(payloads: DataFrame, as_of: dt.datetime | None = None,
                     keep_body: bool = True) -> DataFrame:
    """Per url, the accepted response with the latest requested_at (ties: the
    larger payload_id). Columns: url, payload_id, requested_at, body (unless
    ``keep_body`` is false, which halves what the aggregation shuffles),
    products.

    Rejected responses get a null ordering, which ``max_by`` skips, so no
    filter on the parsed body runs ahead of the aggregation.
    """
    p = payloads if as_of is None else payloads.where(F.col("requested_at") <= F.lit(as_of))
    order = F.when(F.col("accepted"), F.struct("requested_at", "payload_id"))
    kept = ["payload_id", "requested_at"] + (["body"] if keep_body else []) + ["products"]
    latest = F.max_by(F.struct(*kept), order)
    return (with_products(p)
            .groupBy("url").agg(latest.alias("p"))
            .where(F.col("p").isNotNull())
            .select("url", *[f"p.{c}" for c in kept]))


def current_payload_ids(payloads: DataFrame) -> DataFrame:
    """Per url, payload_id and requested_at of the response that current_payloads picks; nulls if none was accepted.

    Only ids and times are shuffled, no bodies.
    """
    order = F.when(F.col("accepted"), F.struct("requested_at", "payload_id"))
    return (with_products(payloads).groupBy("url").agg(F.max(order).alias("p"))
            .select("url", "p.payload_id", "p.requested_at"))


def _scalar_text(text: Column, kind: Column) -> Column:
    """Shortest decimal text of a JSON scalar from its raw text and variant
    type name (plain columns, each referenced more than once).

    A double in exponent form (``1.25E-7``) is written out: its digits, with
    the point moved by the exponent.
    """
    sign = F.regexp_extract(text, "^-?", 0)
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*|[-.]", ""), "(?<=.)0+$", "")
    exponent = F.coalesce(F.regexp_extract(text, "E(.*)", 1).try_cast("int"), F.lit(0))
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0"))
    fraction = F.substring(digits, exponent + 2, F.length(digits))
    written_out = F.when(exponent < 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)).otherwise(
        F.concat(sign, whole, F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise("")))
    trimmed = F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")
    is_number = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    return (F.when(is_number & text.contains("E"), written_out)
            .when(is_number & text.contains("."), trimmed)
            .otherwise(text))


def json_scalar_text(value: Column) -> Column:
    """Text of a JSON scalar held in a VARIANT.

    A string is returned as is; a number as its shortest decimal text, an
    integral value without a fraction (``10000000.0`` gives ``10000000``,
    ``12.50`` gives ``12.5``); JSON null or an absent key gives null. For
    many rows, prefer ``catalog_from_records``'s staged projections, which
    read each variant once.
    """
    return _scalar_text(F.try_variant_get(value, "$", "string"), F.schema_of_variant(value))


def catalog_from_records(current: DataFrame) -> DataFrame:
    """One row per record of each current response, fields as text.

    Columns: url, position (0-based), then the seven catalog fields; other
    keys are dropped. Three projections: each field's value is looked up in
    the record once, then its text and type once, then combined.
    """
    exploded = current.select("url", F.posexplode("products").alias("position", "record"))
    values = exploded.select(
        "url", F.col("position").cast("int").alias("position"),
        *[F.try_variant_get(F.col("record"), f"$.{name}", "variant").alias(f"_v_{name}")
          for name in CATALOG_FIELDS])
    parts = values.select("url", "position", *[
        c for name in CATALOG_FIELDS for c in (
            F.try_variant_get(F.col(f"_v_{name}"), "$", "string").alias(f"_t_{name}"),
            F.schema_of_variant(F.col(f"_v_{name}")).alias(f"_k_{name}"))])
    return parts.select("url", "position", *[
        _scalar_text(F.col(f"_t_{name}"), F.col(f"_k_{name}")).alias(name)
        for name in CATALOG_FIELDS])


def _has_key(name: str):
    def has(record: Column) -> Column:
        return F.try_variant_get(record, f"$.{name}", "variant").isNotNull()
    return has


def _accepted_only(payloads: DataFrame, value: Column, name: str) -> DataFrame:
    """payload_id and ``value`` for accepted responses only. The rows are
    kept by exploding a one-element array that is null for rejected ones,
    so no filter on the parsed body exists for the optimizer to push below
    the parse (which would parse every body a second time)."""
    keep = F.when(F.col("accepted"), F.array(value))
    return with_products(payloads).select("payload_id", F.explode(keep).alias(name))


def missing_fields(payloads: DataFrame) -> DataFrame:
    """Per accepted response, the required catalog fields that no record carries as a
    key, sorted. A key holding JSON null is present; an empty list misses all."""
    checks = []
    for name in sorted(CATALOG_FIELDS):
        present = F.exists("products", _has_key(name))
        checks.append(F.when(~present, F.lit(name)))
    return _accepted_only(payloads, F.array_compact(F.array(*checks)), "missing")


def hash_payloads(payloads: DataFrame) -> DataFrame:
    """SHA-256 digest of each accepted response's product list.

    VARIANT objects keep their keys sorted, so key order and the envelope do
    not change the digest; record order, extra fields and values do.
    """
    digest = F.sha2(F.to_json(F.col("products").cast("variant")), 256)
    return _accepted_only(payloads, digest, "digest")


def fetch_outcomes(payloads: DataFrame) -> DataFrame:
    """Outcome of fetching each url from its log of attempts.

    attempts, succeeded (some attempt returned an accepted body), last_status
    (of the highest attempt), and error: null on success, else the last
    attempt's error text, ``http N`` for a status N, or ``bad body``.
    """
    p = with_products(payloads)
    last = F.max_by(F.struct("http_status", "error", "accepted"),
                    F.struct("attempt", "payload_id"))
    g = (p.groupBy("url")
         .agg(F.count(F.lit(1)).alias("attempts"),
              F.bool_or("accepted").alias("succeeded"),
              last.alias("last")))
    status = F.col("last.http_status")
    error = F.coalesce(
        F.col("last.error"),
        F.when(status != 200, F.concat(F.lit("http "), status.cast("string"))),
        F.when((status == 200) & ~F.col("last.accepted"), F.lit("bad body")))
    return g.select("url", "attempts", "succeeded",
                    status.alias("last_status"),
                    F.when(~F.col("succeeded"), error).alias("error"))


def failed_fetches(payloads: DataFrame) -> DataFrame:
    """The urls without an accepted response: url, attempts, last_status and error."""
    return fetch_outcomes(payloads).where(~F.col("succeeded")).drop("succeeded")


def raise_on_failed_fetches(payloads: DataFrame) -> None:
    """Raise if any url has no accepted response; the message names the first one."""
    found = failed_fetches(payloads).agg(F.count("*").alias("urls"), F.min(F.struct("url", "error")).alias("first")).first()
    if found["urls"]:
        raise RuntimeError(f"{found['urls']} catalog urls were not fetched, first {found['first']['url']}: "
                           f"{found['first']['error']}")


class MissingFieldsError(ValueError):
    """Raised when a catalog lacks a required field altogether."""


def raise_on_missing_fields(responses: DataFrame, no_records: str = "fail") -> None:
    """Raise if a required catalog field is a key in no record of all ``responses`` (``products``) together.

    A key that holds JSON null is present. Without any record all fields are
    missing, unless ``no_records`` is ``"pass"``.
    """
    found = responses.agg(
        F.coalesce(F.bool_or(F.size("products") > 0), F.lit(False)).alias("records"),
        F.struct(*[F.coalesce(F.bool_or(F.exists("products", _has_key(name))), F.lit(False)).alias(name)
                   for name in sorted(CATALOG_FIELDS)]).alias("present")).first()
    missing = [name for name, present in found["present"].asDict().items() if not present]
    if missing and (found["records"] or no_records == "fail"):
        raise MissingFieldsError(f"no catalog record has {', '.join(missing)}")


# ------------------------------------------------------------------ fetching

@dataclass(frozen=True)
class FetchPolicy:
    """Per-request timeout, attempts per URL and the cap on the wait between
    attempts (the wait after attempt n is min(2**n, max_wait_s) seconds)."""

    timeout_s: float = 30.0
    attempts: int = 3
    max_wait_s: float = 30.0


FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

# A transport factory is called once per task on the executor and returns a
# function (url, bearer_token or None, timeout_s) -> (http_status, body).
TransportFactory = Callable[[], Callable[[str, "str | None", float], tuple[int, str]]]


def _well_shaped(body: str | None) -> bool:
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        return False
    return isinstance(doc, list) or (isinstance(doc, dict) and isinstance(doc.get("products"), list))


def _fetcher(factory: TransportFactory, policy: FetchPolicy, sleep: Callable[[float], None]):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = factory()
        for batch in batches:
            tokens = batch["token"] if "token" in batch else [None] * len(batch)
            rows = []
            for url, token in zip(batch["url"], tokens):
                for attempt in range(1, policy.attempts + 1):
                    at = dt.datetime.now(dt.timezone.utc)
                    status, body, error = None, None, None
                    try:
                        status, body = send(url, token, policy.timeout_s)
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                    key = f"{url}|{attempt}|{at.isoformat()}".encode()
                    pid = int.from_bytes(hashlib.blake2b(key, digest_size=8).digest(), "big", signed=True)
                    rows.append((pid, url, at, attempt, status, body, error))
                    if status == 200 and _well_shaped(body):
                        break
                    if attempt < policy.attempts:
                        sleep(min(2 ** attempt, policy.max_wait_s))
            yield pd.DataFrame(rows, columns=FETCH_LOG_SCHEMA.fieldNames())
    return fetch


def fetch_payloads(requests: DataFrame, factory: TransportFactory, policy: FetchPolicy = FetchPolicy(),
                   sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every URL of ``requests`` (url, optional token) through an
    injected transport, with retries; returns one row per attempt in the
    catalog log's layout, ready for ``current_payloads``.

    An error, a non-200 status or a body that is not a product list is
    retried; there is no wait after the last attempt. URLs are spread over
    tasks by Spark; the calls themselves are plain Python on executors.
    """
    return requests.mapInPandas(_fetcher(factory, policy, sleep), FETCH_LOG_SCHEMA)
