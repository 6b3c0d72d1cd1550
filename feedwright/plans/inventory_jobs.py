"""Inventory jobs over a folder of input tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
jobs that publish also write under the session's shared work folder
(``feedwright.session.work_dir``). The reconciliation itself is pure
DataFrame code in ``feedwright.operators``; this module wires inputs,
quality gates and publishing together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import (
    WHITESPACE,
    clean_text,
    key_text,
    null_words_to_null,
    parse_decimal,
    to_number,
    to_quantity,
    zero_fill,
)
from feedwright.operators import quality as Q
from feedwright.operators import reconcile as REC
from feedwright.operators import summaries as SUM
from feedwright.operators.mappings import propose_catalog_mappings as propose_mappings
from feedwright.plans import inputs as IN
from feedwright.session import new_run_folder, new_run_id, read_table, work_dir
from feedwright.sinks.csv_export import Published, read_csv, write_csv
from feedwright.sources import catalog_api as API
from feedwright.sources import deliveries as DEL
from feedwright.sources import catalog_xml as XML

UTC = dt.timezone.utc

# Instants compared by the change reports, and the replayed range of the
# hourly refresh loop.
CHANGE_BEFORE = dt.datetime(2026, 3, 10, 0, 0, 0, tzinfo=UTC)
CHANGE_AFTER = dt.datetime(2026, 3, 20, 0, 0, 0, tzinfo=UTC)
REPLAY_FIRST_TICK = dt.datetime(2026, 3, 2, 1, 0, 0, tzinfo=UTC)
REPLAY_LAST_TICK = dt.datetime(2026, 4, 15, 0, 0, 0, tzinfo=UTC)


# ---------------------------------------------------------------- raw values

def _distinct_raw(spark: SparkSession, tables_dir: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Distinct raw values (null included) of some columns of some tables."""
    parts = [read_table(spark, tables_dir, table).select(F.col(col).alias("raw"))
             for table, col in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def normalize_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw product id of both feeds with its business key."""
    raw = _distinct_raw(spark, tables_dir, [("feed_a_rows", "product_id"), ("feed_b_rows", "product_id")])
    return (raw.select("raw", key_text("raw").alias("_key"))
            .select("raw", zero_fill("_key").alias("product_id")))


def parse_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier A prices (decimal commas) parsed; reader null words are null."""
    raw = _distinct_raw(spark, tables_dir, [("feed_a_rows", "unit_price"), ("feed_a_rows", "list_price")])
    return raw.select("raw", parse_decimal(null_words_to_null("raw")).alias("value"))


def to_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier B prices and VAT rates parsed with no comma handling."""
    raw = _distinct_raw(spark, tables_dir, [("feed_b_rows", "unit_price"), ("feed_b_rows", "list_price"),
                                            ("feed_b_rows", "vat_rate")])
    return raw.select("raw", to_number(null_words_to_null("raw")).alias("value"))


def to_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock quantities of both feeds as whole numbers, missing as 0."""
    raw = _distinct_raw(spark, tables_dir, [("feed_a_rows", "qty"), ("feed_b_rows", "qty")])
    return raw.select("raw", to_quantity("raw").alias("qty"))


def clean_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions, supplier names and EANs of both feeds, cleaned."""
    raw = _distinct_raw(spark, tables_dir, [
        ("feed_a_rows", "description"), ("feed_a_rows", "supplier"), ("feed_a_rows", "ean"),
        ("feed_b_rows", "description"), ("feed_b_rows", "supplier"), ("feed_b_rows", "ean")])
    return raw.select("raw", clean_text("raw").alias("cleaned"))


def null_token_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed cells that a delimited-text reader would read as missing."""
    return Q.null_token_census({
        Q.SOURCE_A: read_table(spark, tables_dir, "feed_a_rows"),
        Q.SOURCE_B: read_table(spark, tables_dir, "feed_b_rows"),
    })


# ---------------------------------------------------------------- deliveries

def current_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery standing at each feed path, and how many versions it had."""
    return DEL.current_deliveries(read_table(spark, tables_dir, "feed_deliveries"))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that landed after a newer version of their path."""
    return DEL.late_deliveries(read_table(spark, tables_dir, "feed_deliveries"))


def changed_paths(spark: SparkSession, tables_dir: str,
                  before: dt.datetime = CHANGE_BEFORE, after: dt.datetime = CHANGE_AFTER) -> DataFrame:
    """Feed paths whose current delivery changed between two instants."""
    return DEL.changed_paths(read_table(spark, tables_dir, "feed_deliveries"), before, after)


def hourly_refresh_replay(spark: SparkSession, tables_dir: str,
                          first_tick: dt.datetime = REPLAY_FIRST_TICK,
                          last_tick: dt.datetime = REPLAY_LAST_TICK) -> DataFrame:
    """Ticks of an hourly refresh loop at which the inputs changed."""
    return DEL.hourly_refresh_replay(read_table(spark, tables_dir, "feed_deliveries"),
                                     first_tick, last_tick)


# ---------------------------------------------------------------- conform

def conform_source_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the current supplier A snapshot, one per raw row."""
    return IN.conformed_feeds(spark, tables_dir)[0]


def conform_source_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the current supplier B snapshot, one per raw row."""
    return IN.conformed_feeds(spark, tables_dir)[1]


def conform_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the current API catalog records."""
    return IN.conformed_api_catalog(spark, tables_dir)


def conform_catalog_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the XML catalog exports."""
    return IN.conformed_xml_catalog(spark, tables_dir)


# ---------------------------------------------------------------- catalog API

def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_payloads")


def unwrap_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each HTTP 200 catalog response by shape and count its records."""
    return API.unwrap_products(_payloads(spark, tables_dir))


def catalog_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current API catalog records as text fields, by url and position."""
    return IN.catalog_records(spark, tables_dir)


def missing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required catalog fields that no record of an accepted response carries."""
    return API.missing_fields(_payloads(spark, tables_dir))


def hash_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A content digest of each accepted response's product list, for change detection."""
    return API.hash_payloads(_payloads(spark, tables_dir))


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of fetching each catalog URL, from the log of attempts."""
    return API.fetch_outcomes(_payloads(spark, tables_dir))


def archive_payloads(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Keep the last accepted raw response per URL for audit: written as JSON
    into a new folder for this run, and returned as read back."""
    root = out_root or f"{work_dir(spark)}/payload_archive"
    current = API.current_payloads(_payloads(spark, tables_dir)).select(
        "url", "payload_id", "requested_at", "body")
    folder = new_run_folder(root)
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    current.write.mode("errorifexists").option("timestampFormat", micros).json(folder)
    return spark.read.schema(current.schema).option("timestampFormat", micros).json(folder)


# ---------------------------------------------------------------- XML archives

def scan_zip_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of every catalog archive, decompressed."""
    return XML.scan_zip_members(read_table(spark, tables_dir, "catalog_archives"))


def scan_catalog_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text row per direct Product element of the archives' catalog member."""
    return IN.xml_catalog_rows(spark, tables_dir)


# ---------------------------------------------------------------- reconciliation

def supplier_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products in both supplier feeds with a conservative price and sellable stock."""
    a, b = IN.conformed_feeds(spark, tables_dir)
    return REC.supplier_view(a, b)


def align_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplier view fully matched with the API catalog, with catalog fallbacks."""
    i = IN.api_inputs(spark, tables_dir)
    return REC.align_catalog(i.a, i.b, i.catalog)


def reconciled(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
               sort: bool = True) -> DataFrame:
    """The hourly reconciliation as a lazy DataFrame (no side effects)."""
    i = IN.api_inputs(spark, tables_dir, as_of)
    return REC.reconcile_inventory(i.a, i.b, i.catalog, sort=sort)


def reconciled_xml(spark: SparkSession, tables_dir: str, sort: bool = True) -> DataFrame:
    """The notebook reconciliation, catalog from the XML exports (lazy)."""
    i = IN.xml_inputs(spark, tables_dir)
    return REC.reconcile_inventory(i.a, i.b, i.catalog, keep_catalog_columns=True, sort=sort)


def publish_reconciliation(spark: SparkSession, inputs: IN.InventoryInputs, root: str,
                           run_id: str, on_violation: str = "quarantine",
                           reports: dict[str, DataFrame] | None = None) -> Published:
    """Validate, quarantine, reconcile and publish one run under ``root``.

    The gate's violation summary is written first, to ``validation/run=<id>``.
    With ``on_violation="fail"`` the first violation in check order then raises
    ``InputValidationError``, and nothing else is written. With
    ``on_violation="quarantine"`` (the default) rows with missing or repeated
    keys or impossible values go to ``quarantine/run=<id>`` and their keys are left
    out, ``reports`` go to folders of their names, and the 21-column CSV is
    published to ``inventory/run=<id>``. Nothing published earlier is touched.
    """
    if on_violation not in ("quarantine", "fail"):
        raise ValueError(f"on_violation must be 'quarantine' or 'fail', not {on_violation!r}")
    with IN.conformed_once(inputs) as kept:
        qi = kept.quality_inputs()
        summary = new_run_folder(f"{root}/validation", run_id)
        Q.validate_inputs(qi).coalesce(1).write.mode("errorifexists").parquet(summary)
        if on_violation == "fail":
            Q.raise_on_violations(spark.read.schema(Q.VIOLATIONS).parquet(summary))
        for name, report in {"quarantine": Q.route_exceptions(qi), **(reports or {})}.items():
            report.write.mode("errorifexists").parquet(new_run_folder(f"{root}/{name}", run_id))
        inventory = REC.reconcile_inventory(kept.a, kept.b, kept.catalog)
        return write_csv(inventory, new_run_folder(f"{root}/inventory", run_id))


def reconcile_inventory(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Hourly job: reconcile the current feeds with the API catalog, publish
    the reviewed inventory to a new folder and append a run record.

    Returns the published rows, read back from the CSV folder.
    """
    from feedwright.plans.refresh import run_log_path
    from feedwright.sinks.run_log import SUCCESS, record_run
    root = out_root or f"{work_dir(spark)}/hourly"
    started = dt.datetime.now(UTC)
    run_id = new_run_id()
    published = publish_reconciliation(spark, IN.api_inputs(spark, tables_dir), root, run_id)
    record_run(spark, run_log_path(root), _numeric_run_id(), started, False, SUCCESS,
               published.path, published.row_count, None)
    return read_csv(spark, published.path, reconciled(spark, tables_dir, sort=False).schema)


def _numeric_run_id() -> int:
    return int(dt.datetime.now(UTC).timestamp() * 1_000_000)


def reconcile_inventory_xml(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Notebook job: reconcile with the XML catalog exports.

    Before the join it writes, without stopping, the quality report per
    input and the one-to-one check of both join inputs under
    ``<out_root>/notebook_checks/run=<id>``. Returns the sorted inventory.
    """
    root = out_root or f"{work_dir(spark)}/notebook_checks"
    i = IN.xml_inputs(spark, tables_dir)
    qi = i.quality_inputs(catalog_ref=F.col("archive_id").cast("string"))
    folder = new_run_folder(root)
    Q.quality_report(qi).coalesce(1).write.parquet(f"{folder}/quality_report")
    Q.check_one_to_one(qi).write.parquet(f"{folder}/one_to_one")
    return REC.reconcile_inventory(i.a, i.b, i.catalog, keep_catalog_columns=True)


# ---------------------------------------------------------------- quality

def _api_quality(spark: SparkSession, tables_dir: str) -> list[Q.QualityInput]:
    return IN.api_inputs(spark, tables_dir).quality_inputs()


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows beyond the first per product id, for each input."""
    return Q.duplicate_keys(_api_quality(spark, tables_dir))


def negative_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative quantity and unit price cells, per input and column."""
    return Q.negative_values(_api_quality(spark, tables_dir))


def validate_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refresh gate's violations in check order."""
    return Q.validate_inputs(_api_quality(spark, tables_dir))


def check_one_to_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids that occur more than once in an input, with their row counts."""
    return Q.check_one_to_one(_api_quality(spark, tables_dir))


def route_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input rows to quarantine, with their reasons."""
    return Q.route_exceptions(_api_quality(spark, tables_dir))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the current inputs left out of the hourly inventory, per
    input and reason, including clean rows whose key was bad elsewhere."""
    i = IN.api_inputs(spark, tables_dir)
    return Q.quarantine_report(i.quality_inputs(), REC.quarantined_keys(i.a, i.b, i.catalog))


def notebook_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality report per input of the XML-catalog job, without stopping it."""
    i = IN.xml_inputs(spark, tables_dir)
    return Q.quality_report(i.quality_inputs(catalog_ref=F.col("archive_id").cast("string")))


# ---------------------------------------------------------------- summaries

def coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products, stock and value per source coverage and catalog alignment."""
    return SUM.coverage_summary(reconciled(spark, tables_dir, sort=False))


def availability_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and value per availability status and review priority."""
    return SUM.availability_summary(reconciled(spark, tables_dir, sort=False))


def review_queue_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review workload per supplier and review priority."""
    return SUM.review_queue_by_supplier(reconciled(spark, tables_dir, sort=False))


# ---------------------------------------------------------------- exports

def export_inventory(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish the 21-column inventory as CSV with a header in a new folder,
    record the row count in the export log, and return the files read back."""
    from feedwright.plans.refresh import run_log_path
    from feedwright.sinks.run_log import SUCCESS, record_run
    root = out_root or f"{work_dir(spark)}/exports"
    started = dt.datetime.now(UTC)
    inventory = reconciled(spark, tables_dir)
    published = write_csv(inventory, new_run_folder(f"{root}/inventory"))
    record_run(spark, run_log_path(root), _numeric_run_id(), started, False, SUCCESS,
               published.path, published.row_count, None)
    return read_csv(spark, published.path, inventory.schema)


REPORT_COLUMNS = (
    "product_id", "aic", "ean", "sku", "description", "supplier", "selected_unit_price",
    "sellable_qty", "sellable_inventory_value", "availability_status", "source_coverage",
    "catalog_alignment_status", "review_priority", "selected_price_source",
    "stock_constraint_source", "price_gap", "price_gap_pct", "stock_gap",
)


def export_report(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the 18-column review handoff of the notebook inventory (no
    flags) as CSV with a header in a new folder; return it read back."""
    root = out_root or f"{work_dir(spark)}/exports"
    report = reconciled_xml(spark, tables_dir).select(*REPORT_COLUMNS)
    published = write_csv(report, new_run_folder(f"{root}/report"))
    return read_csv(spark, published.path, report.schema)


# ---------------------------------------------------------------- changes

def inventory_changes(spark: SparkSession, tables_dir: str,
                      before: dt.datetime = CHANGE_BEFORE, after: dt.datetime = CHANGE_AFTER) -> DataFrame:
    """Products whose published row differs between two refresh instants:
    added, removed or changed (any column, nulls equal to nulls)."""
    old = reconciled(spark, tables_dir, before, sort=False)
    new = reconciled(spark, tables_dir, after, sort=False)
    others = [c for c in REC.INVENTORY_COLUMNS if c != "product_id"]
    o = old.select("product_id", F.struct(*others).alias("old"))
    n = new.select("product_id", F.struct(*others).alias("new"))
    j = o.join(n, "product_id", "full")
    change = (F.when(F.col("old").isNull(), F.lit("added"))
              .when(F.col("new").isNull(), F.lit("removed"))
              .when(~F.col("old").eqNullSafe(F.col("new")), F.lit("changed")))
    return j.select("product_id", change.alias("change")).where(F.col("change").isNotNull())


def propose_catalog_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog records that carry the EAN or AIC of a supplier product missing from the catalog."""
    i = IN.api_inputs(spark, tables_dir)
    return propose_mappings(REC.reconcile_inventory(i.a, i.b, i.catalog, sort=False), i.a, i.b, i.catalog)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables (as views of the same names) that
# state what some jobs return; tests compare the jobs with them.

CURRENT_DELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, source, path, modified_at, landed_at FROM feed_deliveries)
SELECT source, path,
       arg_max(delivery_id, (modified_at, delivery_id)) AS delivery_id,
       arg_max(modified_at, (modified_at, delivery_id)) AS modified_at,
       arg_max(landed_at, (modified_at, delivery_id)) AS landed_at,
       CAST(count(*) AS BIGINT) AS versions
FROM d GROUP BY source, path
"""

LATE_DELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, source, path, modified_at, landed_at FROM feed_deliveries),
late AS (
  SELECT x.delivery_id, x.source, x.path, x.modified_at, x.landed_at,
         arg_max(y.delivery_id, (y.modified_at, y.delivery_id)) AS superseded_by
  FROM d x JOIN d y ON x.source = y.source AND x.path = y.path
   AND (y.modified_at > x.modified_at OR (y.modified_at = x.modified_at AND y.delivery_id > x.delivery_id))
   AND y.landed_at < x.landed_at
  GROUP BY ALL)
SELECT * FROM late
"""

TO_QUANTITIES_SQL = """
WITH raw AS (SELECT qty AS raw FROM feed_a_rows UNION SELECT qty FROM feed_b_rows),
t AS (SELECT raw, trim(raw, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS s FROM raw)
SELECT raw, CAST(coalesce(CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(s AS DOUBLE)) THEN trunc(TRY_CAST(s AS DOUBLE)) END, 0) AS BIGINT) AS qty
FROM t
"""

FINGERPRINT_ARCHIVES_SQL = """
SELECT path, true AS "exists", CAST(octet_length(content) AS BIGINT) AS size,
       CAST(floor(epoch_us(modified_at) / 1000000) AS BIGINT) AS modified_utc,
       sha256(content) AS sha256
FROM catalog_archives
"""


def _sql_text_rules():
    """SQL fragments of the text and number rules, for the reference SQL."""
    from feedwright.functions import NULL_WORDS, NUMBER_PATTERN, WHITESPACE
    ws = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
    words = ", ".join("'" + w.replace("'", "''") + "'" for w in NULL_WORDS)
    pattern = NUMBER_PATTERN[1:-1]

    def nw(c):
        return f"(CASE WHEN {c} IN ({words}) THEN NULL ELSE {c} END)"

    def clean(c):
        return f"NULLIF(NULLIF(trim({c}, {ws}), ''), 'nan')"

    def key(c):
        k = f"NULLIF(trim(regexp_replace({c}, '\\.0(\\n?)$', '\\1'), {ws}), '')"
        return (f"(CASE WHEN {k} IS NULL THEN NULL WHEN length({k}) >= 9 THEN {k} "
                f"WHEN {k}[1] IN ('-', '+') THEN {k}[1] || repeat('0', 9 - length({k})) || {k}[2:] "
                f"ELSE repeat('0', 9 - length({k})) || {k} END)")

    def number(c):
        s = f"trim({c}, {ws})"
        v = f"TRY_CAST({s} AS DOUBLE)"
        return (f"(CASE WHEN regexp_full_match({s}, '{pattern}') AND isfinite({v}) THEN {v} END)")

    def qty(c):
        return f"coalesce(CAST(trunc({number(c)}) AS BIGINT), 0)"

    def json_text(j):
        return (f"(CASE json_type({j}) WHEN 'VARCHAR' THEN json_extract_string({j}, '$') "
                f"WHEN 'NULL' THEN NULL "
                f"WHEN 'DOUBLE' THEN (CASE WHEN CAST({j} AS DOUBLE) = floor(CAST({j} AS DOUBLE)) "
                f"AND abs(CAST({j} AS DOUBLE)) < 1e15 THEN CAST(CAST(CAST({j} AS DOUBLE) AS BIGINT) AS VARCHAR) "
                f"ELSE CAST(CAST({j} AS DOUBLE) AS VARCHAR) END) "
                f"ELSE CAST({j} AS VARCHAR) END)")
    return nw, clean, key, number, qty, json_text


def input_ctes(as_of: str | None = None, deliveries: str = "cur") -> str:
    """WITH-clause entries for the conformed current inputs: cur, a, b, parsed,
    current_payload, records, rec_text, c; optionally as of an instant given
    as an SQL timestamp literal. ``deliveries`` names the table of the deliveries
    whose feed rows count."""
    landed = f"WHERE landed_at <= {as_of}" if as_of else ""
    requested = f"WHERE requested_at <= {as_of}" if as_of else ""
    nw, clean, key, number, qty, json_text = _sql_text_rules()
    fields = ["product_id", "aic", "ean", "description", "supplier", "catalog_qty", "catalog_unit_price"]
    rec_fields = ", ".join(f"{json_text(f'json_extract(rec, {chr(39)}$.{f}{chr(39)})')} AS {f}" for f in fields)
    return f"""
cur AS (
  SELECT arg_max(delivery_id, (modified_at, delivery_id)) AS delivery_id
  FROM (SELECT DISTINCT delivery_id, source, path, modified_at FROM feed_deliveries {landed}) GROUP BY source, path),
a AS (
  SELECT delivery_id, line_no, {key(nw('product_id'))} AS product_id,
         {clean(nw('description'))} AS description, {clean(nw('supplier'))} AS supplier,
         {number("translate(" + nw('list_price') + ", ',', '.')")} AS list_price,
         coalesce({clean(nw('ean'))}, 'UNKNOWN') AS ean,
         {number("translate(" + nw('unit_price') + ", ',', '.')")} AS unit_price,
         {qty(nw('qty'))} AS qty, {number(nw('vat_rate'))} AS vat_rate, {nw('sku')} AS sku
  FROM feed_a_rows WHERE delivery_id IN (SELECT delivery_id FROM {deliveries})),
b AS (
  SELECT delivery_id, line_no, {nw('aic')} AS aic, coalesce({clean(nw('ean'))}, 'UNKNOWN') AS ean,
         {key(nw('product_id'))} AS product_id, {clean(nw('supplier'))} AS supplier,
         {clean(nw('description'))} AS description, {qty(nw('qty'))} AS qty,
         {number(nw('unit_price'))} AS unit_price, {number(nw('vat_rate'))} AS vat_rate,
         {number(nw('list_price'))} AS list_price, {nw('sku')} AS sku, {nw('feed_flag')} AS feed_flag
  FROM feed_b_rows WHERE delivery_id IN (SELECT delivery_id FROM {deliveries})),
parsed AS (
  SELECT url, payload_id, requested_at,
         CASE WHEN http_status = 200 AND json_valid(body) THEN
           CASE WHEN json_type(body) = 'ARRAY' THEN CAST(body AS JSON)
                WHEN json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.products')) = 'ARRAY'
                THEN json_extract(body, '$.products') END END AS products
  FROM catalog_payloads {requested}),
current_payload AS (
  SELECT url, arg_max(payload_id, (requested_at, payload_id)) AS payload_id,
         arg_max(requested_at, (requested_at, payload_id)) AS requested_at,
         arg_max(products, (requested_at, payload_id)) AS products
  FROM parsed WHERE products IS NOT NULL GROUP BY url),
records AS (
  SELECT url, unnest(l) AS rec, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS position
  FROM (SELECT url, CAST(json_extract(products, '$[*]') AS JSON[]) AS l FROM current_payload)),
rec_text AS (SELECT url, position, {rec_fields} FROM records),
c AS (
  SELECT url, position, {key('product_id')} AS product_id, aic, {clean('ean')} AS ean,
         {clean('description')} AS description, {clean('supplier')} AS supplier,
         {qty('catalog_qty')} AS catalog_qty, {number('catalog_unit_price')} AS catalog_unit_price
  FROM rec_text)"""


def _clean_key_ctes(sources: tuple[str, ...]) -> str:
    """stacked, bad (quarantined keys over ``sources``), and ca/cb/cc: the
    clean rows of each input."""
    cols = {"a": ("qty", "unit_price"), "b": ("qty", "unit_price"), "c": ("catalog_qty", "catalog_unit_price")}
    stacked = "\n  UNION ALL ".join(
        f"SELECT product_id, '{t}' AS src, {cols[t][0]} AS qty, {cols[t][1]} AS price FROM {t}" for t in sources)
    repeats = " OR ".join(f"count(*) FILTER (WHERE src = '{t}') > 1" for t in sources)
    clean = ",\n".join(
        f"c{t} AS (SELECT * FROM {t} WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM bad))"
        for t in ("a", "b", "c"))
    return f"""stacked AS (
  {stacked}),
bad AS (
  SELECT product_id FROM stacked WHERE product_id IS NOT NULL GROUP BY product_id
  HAVING {repeats} OR bool_or(coalesce(qty < 0, false) OR coalesce(price < 0, false))),
{clean}"""


def _view_cte() -> str:
    """The supplier view over the clean rows ca and cb."""
    return """view AS (
  SELECT cb.product_id, cb.aic, cb.ean, cb.sku, cb.description, cb.supplier,
         greatest(cb.unit_price, ca.unit_price) AS selected_unit_price,
         least(cb.qty, ca.qty) AS sellable_qty,
         CASE WHEN cb.unit_price >= ca.unit_price THEN 'Source B' ELSE 'Source A' END AS selected_price_source,
         CASE WHEN cb.qty <= ca.qty THEN 'Source B' ELSE 'Source A' END AS stock_constraint_source,
         round_even((cb.unit_price - ca.unit_price) * 100, 0) / 100 + 0.0 AS price_gap,
         CASE WHEN cb.unit_price IS NOT NULL AND ca.unit_price IS NOT NULL
                   AND least(cb.unit_price, ca.unit_price) > 0
              THEN round_even(abs(round_even((cb.unit_price - ca.unit_price) * 100, 0) / 100)
                              / least(cb.unit_price, ca.unit_price) * 10000, 0) / 10000 + 0.0 END AS price_gap_pct,
         cb.qty - ca.qty AS stock_gap
  FROM cb JOIN ca ON cb.product_id = ca.product_id)"""


def _aligned_cte() -> str:
    """The supplier view fully matched with the clean catalog rows cc."""
    return """aligned AS (
  SELECT coalesce(v.product_id, cc.product_id) AS product_id,
         coalesce(v.aic, cc.aic) AS aic, coalesce(v.ean, cc.ean) AS ean,
         coalesce(v.sku, 'CATALOG_ONLY') AS sku,
         coalesce(v.description, cc.description) AS description, coalesce(v.supplier, cc.supplier) AS supplier,
         coalesce(v.selected_unit_price, cc.catalog_unit_price) AS selected_unit_price,
         CAST(coalesce(v.sellable_qty, cc.catalog_qty, 0) AS BIGINT) AS sellable_qty,
         CASE WHEN v.product_id IS NOT NULL AND cc.product_id IS NOT NULL THEN 'supplier_and_catalog'
              WHEN v.product_id IS NOT NULL THEN 'supplier_only' ELSE 'catalog_only' END AS source_coverage,
         v.selected_price_source, v.stock_constraint_source, v.price_gap, v.price_gap_pct,
         CAST(v.stock_gap AS BIGINT) AS stock_gap,
         CAST(cc.catalog_qty AS BIGINT) AS catalog_qty, cc.catalog_unit_price
  FROM view v FULL OUTER JOIN cc ON v.product_id = cc.product_id)"""


def _xml_input_ctes() -> str:
    """As input_ctes, with the catalog c taken from a view ``xml_rows`` of the
    archives' Product elements as text (archive_id and the seven fields)."""
    nw, clean, key, number, qty, _ = _sql_text_rules()
    feeds = input_ctes().split(",\nparsed AS (")[0]
    return f"""{feeds},
c AS (
  SELECT archive_id, {key('product_id')} AS product_id, aic, {clean('ean')} AS ean,
         {clean('description')} AS description, {clean('supplier')} AS supplier,
         {qty('catalog_qty')} AS catalog_qty, {number('catalog_unit_price')} AS catalog_unit_price
  FROM xml_rows)"""


def _reconcile_inventory_sql(as_of: str | None = None, xml: bool = False) -> str:
    inputs = _xml_input_ctes() if xml else input_ctes(as_of)
    catalog_cols = "catalog_qty, catalog_unit_price, " if xml else ""
    return f"""
WITH {inputs},
{_clean_key_ctes(("a", "b", "c"))},
{_view_cte()},
{_aligned_cte()},
labelled AS (
  SELECT *,
         CASE WHEN sellable_qty = 0 THEN 'out_of_stock' WHEN sellable_qty BETWEEN 1 AND 5 THEN 'low_stock'
              WHEN sellable_qty > 5 THEN 'in_stock' ELSE 'unknown' END AS availability_status,
         CASE source_coverage WHEN 'supplier_and_catalog' THEN 'matched'
              WHEN 'supplier_only' THEN 'missing_from_catalog' ELSE 'missing_from_supplier_feeds' END
              AS catalog_alignment_status,
         round_even(selected_unit_price * sellable_qty * 100, 0) / 100 + 0.0 AS sellable_inventory_value,
         coalesce(price_gap_pct, 0) > 0.05 AS price_gap_flag,
         abs(coalesce(stock_gap, 0)) > 5 AS stock_gap_flag,
         source_coverage <> 'supplier_and_catalog' AS catalog_gap_flag
  FROM aligned)
SELECT product_id, aic, ean, sku, description, supplier, selected_unit_price, sellable_qty, source_coverage,
       selected_price_source, stock_constraint_source, price_gap, price_gap_pct, stock_gap, {catalog_cols}
       availability_status, catalog_alignment_status, sellable_inventory_value, price_gap_flag,
       stock_gap_flag, catalog_gap_flag,
       CASE WHEN catalog_gap_flag THEN 'catalog_mapping' WHEN availability_status = 'out_of_stock'
            THEN 'stock_replenishment' WHEN price_gap_flag OR stock_gap_flag THEN 'commercial_review'
            ELSE 'no_action' END AS review_priority
FROM labelled
"""


# The reconciled inventory as one DuckDB statement over the input tables.
RECONCILE_INVENTORY_SQL = _reconcile_inventory_sql()

# The XML-catalog reconciliation and catalog conform step, over a view
# ``xml_rows`` of the archives' Product elements (DuckDB cannot open zips).
RECONCILE_INVENTORY_XML_FROM_ROWS_SQL = _reconcile_inventory_sql(xml=True)
CONFORM_CATALOG_XML_FROM_ROWS_SQL = f"WITH {_xml_input_ctes()}\nSELECT * FROM c"

# Summaries of the reconciled inventory, over the statement above.
COVERAGE_SUMMARY_SQL = f"""
SELECT source_coverage, catalog_alignment_status, CAST(count(*) AS BIGINT) AS products,
       CAST(coalesce(sum(sellable_qty), 0) AS BIGINT) AS sellable_qty,
       CAST(coalesce(sum(CAST(sellable_inventory_value AS DECIMAL(28,2))), 0) AS DOUBLE) AS inventory_value
FROM ({RECONCILE_INVENTORY_SQL}) GROUP BY source_coverage, catalog_alignment_status
"""

AVAILABILITY_SUMMARY_SQL = f"""
SELECT availability_status, review_priority, CAST(count(*) AS BIGINT) AS products,
       CAST(coalesce(sum(CAST(sellable_inventory_value AS DECIMAL(28,2))), 0) AS DOUBLE) AS inventory_value
FROM ({RECONCILE_INVENTORY_SQL}) GROUP BY availability_status, review_priority
"""

REVIEW_QUEUE_BY_SUPPLIER_SQL = f"""
SELECT supplier, review_priority, CAST(count(*) AS BIGINT) AS products,
       CAST(coalesce(sum(CAST(sellable_inventory_value AS DECIMAL(28,2))), 0) AS DOUBLE) AS inventory_value
FROM ({RECONCILE_INVENTORY_SQL}) GROUP BY supplier, review_priority
"""


def _with_inputs(body: str) -> str:
    return f"WITH {input_ctes()}\n{body}"


def _rule_sql(fn: str, arg: str) -> str:
    nw, clean, key, number, qty, _ = _sql_text_rules()
    rules = {"nw": nw, "clean": clean, "key": key, "number": number, "qty": qty}
    return rules[fn](arg)


def _census_sql() -> str:
    from feedwright.functions import NULL_WORDS
    words = ", ".join("'" + w.replace("'", "''") + "'" for w in NULL_WORDS)
    a_cols = "product_id, description, supplier, list_price, ean, unit_price, qty, vat_rate, sku"
    b_cols = ("aic, ean, product_id, supplier, description, qty, unit_price, vat_rate, list_price, sku, "
              "feed_flag, trailing")
    parts = []
    for source, table, cols in (("Source A", "feed_a_rows", a_cols), ("Source B", "feed_b_rows", b_cols)):
        cols = ", ".join(f'"{c.strip()}"' for c in cols.split(","))
        parts.append(f"""SELECT '{source}' AS source, col AS "column", val AS token, CAST(count(*) AS BIGINT) AS cells
FROM (UNPIVOT (SELECT {cols} FROM {table}) ON {cols} INTO NAME col VALUE val)
WHERE val IN ({words}) GROUP BY col, val""")
    return "\nUNION ALL\n".join(parts)


def _per_source_sql(template: str) -> str:
    """One SELECT per conformed input (a, b, c), stacked; the template uses
    {t} for the table, {src} for the source name, {q} and {p} for its
    quantity and unit price columns."""
    specs = (("a", "Source A", "qty", "unit_price"), ("b", "Source B", "qty", "unit_price"),
             ("c", "Catalog", "catalog_qty", "catalog_unit_price"))
    return "\nUNION ALL\n".join(template.format(t=t, src=src, q=q, p=p) for t, src, q, p in specs)


CONFORM_SOURCE_A_SQL = _with_inputs("SELECT * FROM a")
CONFORM_SOURCE_B_SQL = _with_inputs("SELECT * FROM b")
CONFORM_CATALOG_SQL = _with_inputs("SELECT * FROM c")
CATALOG_FROM_RECORDS_SQL = _with_inputs("SELECT * FROM rec_text")

NORMALIZE_PRODUCT_IDS_SQL = f"""
SELECT raw, {_rule_sql("key", "raw")} AS product_id
FROM (SELECT product_id AS raw FROM feed_a_rows UNION SELECT product_id FROM feed_b_rows)
"""
PARSE_DECIMALS_SQL = f"""
SELECT raw, {_rule_sql("number", "translate(" + _rule_sql("nw", "raw") + ", ',', '.')")} AS value
FROM (SELECT unit_price AS raw FROM feed_a_rows UNION SELECT list_price FROM feed_a_rows)
"""
TO_NUMBERS_SQL = f"""
SELECT raw, {_rule_sql("number", _rule_sql("nw", "raw"))} AS value
FROM (SELECT unit_price AS raw FROM feed_b_rows UNION SELECT list_price FROM feed_b_rows
      UNION SELECT vat_rate FROM feed_b_rows)
"""
CLEAN_TEXTS_SQL = f"""
SELECT raw, {_rule_sql("clean", "raw")} AS cleaned
FROM (SELECT description AS raw FROM feed_a_rows UNION SELECT supplier FROM feed_a_rows
      UNION SELECT ean FROM feed_a_rows UNION SELECT description FROM feed_b_rows
      UNION SELECT supplier FROM feed_b_rows UNION SELECT ean FROM feed_b_rows)
"""
NULL_TOKEN_CENSUS_SQL = _census_sql()

DUPLICATE_KEYS_SQL = _with_inputs(_per_source_sql(
    "SELECT '{src}' AS source, CAST(count(*) - count(DISTINCT product_id) "
    "- CASE WHEN count(*) > count(product_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicate_product_ids FROM {t}"))
NEGATIVE_VALUES_SQL = _with_inputs(_per_source_sql(
    "SELECT '{src}' AS source, '{q}' AS \"column\", CAST(count(*) FILTER (WHERE {q} < 0) AS BIGINT) "
    "AS negative_cells FROM {t} UNION ALL SELECT '{src}', '{p}', CAST(count(*) FILTER (WHERE {p} < 0) AS BIGINT) "
    "FROM {t}"))
CHECK_ONE_TO_ONE_SQL = _with_inputs(_per_source_sql(
    "SELECT '{src}' AS source, product_id, CAST(count(*) AS BIGINT) AS rows FROM {t} "
    "GROUP BY product_id HAVING count(*) > 1"))

SUPPLIER_VIEW_SQL = f"""
WITH {input_ctes()},
{_clean_key_ctes(("a", "b"))},
{_view_cte()}
SELECT * FROM view
"""
ALIGN_CATALOG_SQL = f"""
WITH {input_ctes()},
{_clean_key_ctes(("a", "b", "c"))},
{_view_cte()},
{_aligned_cte()}
SELECT product_id, aic, ean, sku, description, supplier, selected_unit_price, sellable_qty, source_coverage
FROM aligned
"""

SOURCE_SNAPSHOT_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, source, path, modified_at FROM feed_deliveries),
feeds AS (
  SELECT source, path, arg_max(delivery_id, (modified_at, delivery_id)) AS version_id,
         CAST(floor(epoch_us(arg_max(modified_at, (modified_at, delivery_id))) / 1000000) AS BIGINT) AS modified_utc
  FROM d GROUP BY source, path),
accepted AS (
  SELECT url, payload_id, requested_at FROM catalog_payloads
  WHERE http_status = 200 AND json_valid(body)
    AND (json_type(body) = 'ARRAY'
         OR (json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.products')) = 'ARRAY'))),
cur AS (
  SELECT url, arg_max(payload_id, (requested_at, payload_id)) AS version_id,
         CAST(floor(epoch_us(max(requested_at)) / 1000000) AS BIGINT) AS modified_utc
  FROM accepted GROUP BY url)
SELECT * FROM feeds
UNION ALL
SELECT 'catalog_api', u.url, cur.version_id, cur.modified_utc
FROM (SELECT DISTINCT url FROM catalog_payloads) u LEFT JOIN cur ON u.url = cur.url
"""

CHANGED_PATHS_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, source, path, modified_at, landed_at FROM feed_deliveries),
t1 AS (SELECT source, path, arg_max(delivery_id, (modified_at, delivery_id)) AS before_delivery_id
       FROM d WHERE landed_at <= TIMESTAMPTZ '2026-03-10 00:00:00+00' GROUP BY source, path),
t2 AS (SELECT source, path, arg_max(delivery_id, (modified_at, delivery_id)) AS after_delivery_id
       FROM d WHERE landed_at <= TIMESTAMPTZ '2026-03-20 00:00:00+00' GROUP BY source, path)
SELECT coalesce(t1.source, t2.source) AS source, coalesce(t1.path, t2.path) AS path,
       t1.before_delivery_id, t2.after_delivery_id
FROM t1 FULL OUTER JOIN t2 ON t1.source = t2.source AND t1.path = t2.path
WHERE t1.before_delivery_id IS DISTINCT FROM t2.after_delivery_id
"""

VALIDATE_INPUTS_SQL = _with_inputs(""", m AS (""" + _per_source_sql(
    "SELECT '{src}' AS source, count(*) - count(DISTINCT product_id) "
    "- CASE WHEN count(*) > count(product_id) THEN 1 ELSE 0 END AS dup, "
    "count(*) FILTER (WHERE {q} < 0) AS nq, count(*) FILTER (WHERE {p} < 0) AS np, "
    "count(*) - count(product_id) AS missing FROM {t}") + """),
o(source, i) AS (VALUES ('Source A', 0), ('Source B', 1), ('Catalog', 2)),
checks AS (
  SELECT 1 + i AS check_order, source, 'duplicate_product_id' AS "check", dup AS violations FROM m JOIN o USING (source)
  UNION ALL SELECT 4 + 2 * i, source, 'negative_quantity', nq FROM m JOIN o USING (source)
  UNION ALL SELECT 5 + 2 * i, source, 'negative_unit_price', np FROM m JOIN o USING (source)
  UNION ALL SELECT 10 + i, source, 'missing_product_id', missing FROM m JOIN o USING (source))
SELECT CAST(check_order AS INTEGER) AS check_order, source, "check", CAST(violations AS BIGINT) AS violations
FROM checks WHERE violations > 0
""")

_T1_SQL = "TIMESTAMPTZ '2026-03-10 00:00:00+00'"
_T2_SQL = "TIMESTAMPTZ '2026-03-20 00:00:00+00'"

INVENTORY_CHANGES_SQL = f"""
SELECT coalesce(o.product_id, n.product_id) AS product_id,
       CASE WHEN o.product_id IS NULL THEN 'added' WHEN n.product_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM ({_reconcile_inventory_sql(_T1_SQL)}) o
FULL OUTER JOIN ({_reconcile_inventory_sql(_T2_SQL)}) n ON o.product_id = n.product_id
WHERE o.product_id IS NULL OR n.product_id IS NULL
   OR row(o.aic, o.ean, o.sku, o.description, o.supplier, o.selected_unit_price, o.sellable_qty,
          o.source_coverage, o.selected_price_source, o.stock_constraint_source, o.price_gap, o.price_gap_pct,
          o.stock_gap, o.availability_status, o.catalog_alignment_status, o.sellable_inventory_value,
          o.price_gap_flag, o.stock_gap_flag, o.catalog_gap_flag, o.review_priority)
      IS DISTINCT FROM
      row(n.aic, n.ean, n.sku, n.description, n.supplier, n.selected_unit_price, n.sellable_qty,
          n.source_coverage, n.selected_price_source, n.stock_constraint_source, n.price_gap, n.price_gap_pct,
          n.stock_gap, n.availability_status, n.catalog_alignment_status, n.sellable_inventory_value,
          n.price_gap_flag, n.stock_gap_flag, n.catalog_gap_flag, n.review_priority)
"""

_EXCEPTION_ROWS = """
rep_a AS (SELECT product_id FROM a WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1),
rep_b AS (SELECT product_id FROM b WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1),
rep_c AS (SELECT product_id FROM c WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1),
flagged AS (
  SELECT 'Source A' AS source, CAST(delivery_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS ref, product_id,
         product_id IN (SELECT product_id FROM rep_a) AS rep, qty AS q, unit_price AS p FROM a
  UNION ALL
  SELECT 'Source B', CAST(delivery_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR), product_id,
         product_id IN (SELECT product_id FROM rep_b), qty, unit_price FROM b
  UNION ALL
  SELECT 'Catalog', url || '#' || CAST(position AS VARCHAR), product_id,
         product_id IN (SELECT product_id FROM rep_c), catalog_qty, catalog_unit_price FROM c),
reasoned AS (
  SELECT source, ref, product_id,
         list_sort(list_filter([CASE WHEN rep THEN 'duplicate_product_id' END,
                                CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
                                CASE WHEN q < 0 THEN 'negative_quantity' END,
                                CASE WHEN p < 0 THEN 'negative_unit_price' END], lambda x: x IS NOT NULL)) AS reasons
  FROM flagged)"""

ROUTE_EXCEPTIONS_SQL = _with_inputs(f""",{_EXCEPTION_ROWS}
SELECT source, ref, product_id, reasons FROM reasoned WHERE len(reasons) > 0
""")

QUARANTINE_REPORT_SQL = f"""
WITH {input_ctes()},
{_clean_key_ctes(("a", "b", "c"))},{_EXCEPTION_ROWS},
left_out AS (
  SELECT source, CASE WHEN len(reasons) > 0 THEN reasons ELSE ['key_quarantined_in_other_input'] END AS rs
  FROM reasoned WHERE len(reasons) > 0 OR product_id IN (SELECT product_id FROM bad))
SELECT source, reason, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT source, unnest(rs) AS reason FROM left_out) GROUP BY source, reason
"""

_ACCEPTED_CTE = """accepted AS (
  SELECT *, CASE WHEN ok THEN (CASE WHEN json_type(body) = 'ARRAY' THEN CAST(body AS JSON)
                                    ELSE json_extract(body, '$.products') END) END AS products
  FROM (SELECT payload_id, url, requested_at, attempt, http_status, body, error,
               CASE WHEN http_status = 200 AND coalesce(json_valid(body), false)
                    THEN json_type(body) = 'ARRAY'
                         OR (json_type(body) = 'OBJECT'
                             AND coalesce(json_type(json_extract(body, '$.products')) = 'ARRAY', false))
                    ELSE false END AS ok
        FROM catalog_payloads))"""

UNWRAP_PRODUCTS_SQL = f"""
WITH {_ACCEPTED_CTE}
SELECT payload_id, url, coalesce(ok, false) AS accepted,
       CASE WHEN ok THEN CAST(json_array_length(products) AS BIGINT) END AS products
FROM accepted WHERE http_status = 200
"""

MISSING_FIELDS_SQL = f"""
WITH {_ACCEPTED_CTE},
recs AS (SELECT payload_id, unnest(CAST(json_extract(products, '$[*]') AS JSON[])) AS rec FROM accepted WHERE ok),
keys AS (SELECT payload_id, list_distinct(flatten(list(CASE WHEN json_type(rec) = 'OBJECT' THEN json_keys(rec) END)))
                AS k FROM recs GROUP BY payload_id)
SELECT a.payload_id,
       list_filter(['aic', 'catalog_qty', 'catalog_unit_price', 'description', 'ean', 'product_id', 'supplier'],
                   lambda f: NOT coalesce(list_contains(k.k, f), false)) AS missing
FROM accepted a LEFT JOIN keys k ON a.payload_id = k.payload_id WHERE a.ok
"""

FETCH_OUTCOMES_SQL = f"""
WITH {_ACCEPTED_CTE},
g AS (SELECT url, CAST(count(*) AS BIGINT) AS attempts, bool_or(ok) AS succeeded FROM accepted GROUP BY url),
last AS (
  SELECT url, http_status AS last_status, error AS last_error, ok AS last_ok FROM accepted
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY attempt DESC, payload_id DESC) = 1)
SELECT url, attempts, succeeded, last_status,
       CASE WHEN succeeded THEN NULL
            ELSE coalesce(last_error,
                          CASE WHEN last_status <> 200 THEN 'http ' || CAST(last_status AS VARCHAR) END,
                          CASE WHEN last_status = 200 AND NOT last_ok THEN 'bad body' END) END AS error
FROM g JOIN last USING (url)
"""

ARCHIVE_PAYLOADS_SQL = f"""
WITH {_ACCEPTED_CTE}
SELECT url, arg_max(payload_id, (requested_at, payload_id)) AS payload_id,
       arg_max(requested_at, (requested_at, payload_id)) AS requested_at,
       arg_max(body, (requested_at, payload_id)) AS body
FROM accepted WHERE ok GROUP BY url
"""

HOURLY_REFRESH_REPLAY_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, source, path, modified_at, landed_at FROM feed_deliveries),
ticks AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 01:00:00+00',
                                        TIMESTAMPTZ '2026-04-15 00:00:00+00', INTERVAL 1 HOUR)) AS tick),
state AS (
  SELECT t.tick, d.source, d.path, arg_max(d.delivery_id, (d.modified_at, d.delivery_id)) AS delivery_id
  FROM ticks t JOIN d ON d.landed_at <= t.tick GROUP BY t.tick, d.source, d.path),
diff AS (
  SELECT coalesce(s.tick, p.tick + INTERVAL 1 HOUR) AS tick
  FROM state s FULL OUTER JOIN state p
    ON s.tick = p.tick + INTERVAL 1 HOUR AND s.source = p.source AND s.path = p.path
  WHERE s.delivery_id IS DISTINCT FROM p.delivery_id
    AND coalesce(s.tick, p.tick + INTERVAL 1 HOUR) <= TIMESTAMPTZ '2026-04-15 00:00:00+00')
SELECT tick, CAST(count(*) AS BIGINT) AS changed_paths,
       CAST((SELECT count(*) FROM state WHERE state.tick = diff.tick) AS BIGINT) AS paths
FROM diff GROUP BY tick
"""

_TRIMMED_CODES = "trim(ean, {0}) AS ean, trim(aic, {0}) AS aic".format(" || ".join(f"chr({ord(c)})" for c in WHITESPACE))

PROPOSE_CATALOG_MAPPINGS_SQL = _with_inputs(f""",
open_products AS (
  SELECT product_id, {_TRIMMED_CODES}
  FROM ({RECONCILE_INVENTORY_SQL}) WHERE source_coverage = 'supplier_only'),
unmatched AS (
  SELECT url, position, product_id, {_TRIMMED_CODES} FROM c
  WHERE product_id IS NULL OR product_id NOT IN (
    SELECT product_id FROM a WHERE product_id IS NOT NULL UNION SELECT product_id FROM b WHERE product_id IS NOT NULL)),
matches AS (
  SELECT o.product_id, r.url, r.position, r.product_id AS catalog_product_id,
         coalesce(o.ean = r.ean AND o.ean NOT IN ('', 'UNKNOWN'), false) AS ean,
         coalesce(o.aic = r.aic AND o.aic NOT IN ('', 'UNKNOWN'), false) AS aic
  FROM open_products o, unmatched r)
SELECT product_id, url, position, catalog_product_id,
       CASE WHEN ean AND aic THEN 'ean_and_aic' WHEN ean THEN 'ean' ELSE 'aic' END AS matched_on
FROM matches WHERE ean OR aic""")
