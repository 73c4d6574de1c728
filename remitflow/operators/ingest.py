"""From raw invoice-line extracts to one transfer per invoice.

Extracts arrive with different header spellings. They are mapped to eight
canonical names, stacked by name, typed and cleaned. Every line gets exactly
one verdict: kept, or the first cleaning rule it fails, so kept lines and
quarantined lines always add up to the input. Kept lines roll up to one
transfer per invoice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitflow.functions.money import to_minor_units
from remitflow.functions.parsing import (
    DEFAULT_LAYOUTS, canonical_customer_id, is_missing_customer, parse_line_timestamp)
from remitflow.functions.rounding import round_even
from remitflow.operators.spreading import spread

# Header spellings of the known extract layouts and their canonical names;
# matching is exact and case-sensitive.
HEADER_ALIASES = {
    "Invoice": "invoice", "InvoiceNo": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price", "UnitPrice": "price",
    "Customer ID": "customer_id", "CustomerID": "customer_id",
    "Country": "country",
}

# Canonical line columns, in output order, with their stored types.
LINE_COLUMNS = (
    ("invoice", T.StringType()),
    ("stock_code", T.StringType()),
    ("description", T.StringType()),
    ("quantity", T.LongType()),
    ("invoice_date", T.StringType()),
    ("price", T.DoubleType()),
    ("customer_id", T.StringType()),
    ("country", T.StringType()),
)
LINE_NAMES = tuple(name for name, _ in LINE_COLUMNS)

REQUIRED_COLUMNS = ("invoice", "price", "customer_id", "invoice_date", "quantity", "country")

# Cleaning rules in the order they are tested; a line is named after the
# first one it fails.
REJECTION_REASONS = ("no_customer", "cancelled", "bad_quantity", "bad_price", "bad_date")
KEPT = "kept"


def canonical_name(header: str) -> str:
    """Canonical column name of a header; unknown headers keep their name."""
    return HEADER_ALIASES.get(header, header)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename known header spellings to canonical names; others pass through."""
    renames = {c: canonical_name(c) for c in df.columns if canonical_name(c) != c}
    return df.withColumnsRenamed(renames) if renames else df


def header_mapping(spark: SparkSession, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each extract: table, stored header, canonical name.

    Only schemas are read; no data rows.
    """
    rows = [(table, header, canonical_name(header))
            for table, df in extracts.items() for header in df.columns]
    schema = "source_table string, original_name string, column_name string"
    return spark.createDataFrame(rows, schema)


def missing_columns(df: DataFrame) -> list[str]:
    """Required canonical columns absent after header mapping, sorted."""
    present = {canonical_name(c) for c in df.columns}
    return sorted(set(REQUIRED_COLUMNS) - present)


def require_columns(df: DataFrame, source: str = "input") -> DataFrame:
    """Return the mapped frame, or stop with the sorted missing column names."""
    missing = missing_columns(df)
    if missing:
        raise ValueError(f"{source} is missing expected columns: {missing}")
    return normalize_columns(df)


def column_check(spark: SparkSession, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per extract: sorted missing required columns and validity."""
    rows = [(table, missing_columns(df), not missing_columns(df))
            for table, df in extracts.items()]
    schema = "source_table string, missing_columns array<string>, is_valid boolean"
    return spark.createDataFrame(rows, schema)


def to_canonical_lines(df: DataFrame) -> DataFrame:
    """Map headers and cast to the canonical line schema; absent columns are null."""
    mapped = normalize_columns(df)
    cols = []
    for name, dtype in LINE_COLUMNS:
        source = F.col(f"`{name}`") if name in mapped.columns else F.lit(None)
        cols.append(source.cast(dtype).alias(name))
    return mapped.select(*cols)


def union_extracts(*extracts: DataFrame) -> DataFrame:
    """Stack extracts by canonical column name, keeping every row.

    Values are copied unchanged; ``invoice_date`` stays text.
    """
    if not extracts:
        raise ValueError("union_extracts needs at least one extract")
    stacked = to_canonical_lines(extracts[0])
    for df in extracts[1:]:
        stacked = stacked.unionByName(to_canonical_lines(df), allowMissingColumns=True)
    return stacked


def _verdict(parsed_ts: Column) -> Column:
    """The first failed cleaning rule, or null for a line that is kept."""
    qty, price = F.col("quantity"), F.col("price")
    return (F.when(is_missing_customer(F.col("customer_id")), F.lit("no_customer"))
             .when(F.upper(F.col("invoice")).startswith("C"), F.lit("cancelled"))
             .when(qty.isNull() | (qty <= 0), F.lit("bad_quantity"))
             .when(price.isNull() | F.isnan(price) | (price <= 0), F.lit("bad_price"))
             .when(parsed_ts.isNull(), F.lit("bad_date")))


def judge_lines(lines: DataFrame, date_layouts: Sequence[str] = DEFAULT_LAYOUTS) -> DataFrame:
    """Canonical lines plus ``_ts`` (parsed date) and ``reason`` (null = kept)."""
    with_ts = lines.withColumn("_ts", parse_line_timestamp(F.col("invoice_date"), date_layouts))
    return with_ts.withColumn("reason", _verdict(F.col("_ts")))


def clean_lines(lines: DataFrame, date_layouts: Sequence[str] = DEFAULT_LAYOUTS) -> DataFrame:
    """Keep lines that can be a valid send, typed, with sender id and amount.

    ``line_amount_gbp`` is quantity x price rounded to pence, ties to even.
    Repeated lines are kept.
    """
    judged = judge_lines(lines, date_layouts).where(F.col("reason").isNull())
    amount = round_even(F.col("quantity").cast("double") * F.col("price"), 2)
    return judged.select(
        "invoice", "stock_code", "description", "quantity",
        F.col("_ts").alias("invoice_date"), "price",
        canonical_customer_id(F.col("customer_id")).alias("customer_id"),
        "country", amount.alias("line_amount_gbp"))


def line_rejections(lines: DataFrame, date_layouts: Sequence[str] = DEFAULT_LAYOUTS) -> DataFrame:
    """Every dropped line, unchanged, with the first rule it fails."""
    judged = judge_lines(lines, date_layouts).where(F.col("reason").isNotNull())
    return judged.select(*LINE_NAMES, "reason")


def cleaning_audit(lines: DataFrame, date_layouts: Sequence[str] = DEFAULT_LAYOUTS) -> DataFrame:
    """One row: lines read, kept and dropped (zeros for empty input)."""
    judged = judge_lines(lines, date_layouts)
    counts = judged.agg(F.count(F.lit(1)).alias("lines_in"),
                        F.count_if(F.col("reason").isNull()).alias("lines_kept"))
    return counts.select(F.col("lines_in").cast("long"), F.col("lines_kept").cast("long"),
                         (F.col("lines_in") - F.col("lines_kept")).cast("long").alias("lines_dropped"))


def line_outcomes(lines: DataFrame) -> DataFrame:
    """Lines per outcome: kept or each rejection reason, zeros included.

    One aggregate pass over the lines, then the counts are unpivoted.
    """
    judged = judge_lines(lines)
    outcomes = (KEPT, *REJECTION_REASONS)
    aggs = [F.count_if(F.col("reason").isNull()).cast("long").alias(KEPT)]
    aggs += [F.count_if(F.col("reason") == F.lit(r)).cast("long").alias(r) for r in REJECTION_REASONS]
    wide = judged.agg(*aggs)
    return wide.unpivot([], list(outcomes), "outcome", "n_lines")


def lines_to_transfers(clean: DataFrame) -> DataFrame:
    """Roll kept lines up to one transfer per invoice.

    Sender and country come from the earliest-dated line, ties broken by the
    smaller value; the amount is the exact sum of the line amounts.

    Lines are first combined per (invoice, sender, country) with fixed-width
    buffers (earliest time, pence, line count), a hash aggregate over the big
    table. Lines of an invoice nearly always share sender and country, so the
    second step, which picks the earliest (time, value) pairs, runs on about
    one row per invoice.
    """
    d = F.col("invoice_date")
    per_value = (clean.groupBy("invoice", "customer_id", "country")
                      .agg(F.min(d).alias("t"),
                           F.sum(to_minor_units(F.col("line_amount_gbp"))).alias("cents"),
                           F.count(F.lit(1)).alias("n")))
    return transfers_from_parts(per_value)


def transfers_from_lines(lines: DataFrame) -> DataFrame:
    """Judge raw canonical lines and roll the kept ones up to transfers in one pass.

    Same rows as ``lines_to_transfers(clean_lines(lines))``.
    """
    return transfers_from_parts(invoice_parts(lines))


def invoice_parts(lines: DataFrame) -> DataFrame:
    """What raw canonical lines add to their invoices, per (invoice, sender, country).

    Earliest time ``t``, amount in ``cents`` and ``n`` lines of the kept lines. Parts of
    several deliveries can be stacked before they are rolled up. Filtering first
    would let the optimizer copy the date parse into both the filter and the
    projection; here each line is parsed once and the cleaning verdict gates
    conditional aggregates instead. Groups with no kept line are dropped.
    """
    judged = judge_lines(lines)
    kept = F.col("reason").isNull()
    amount = round_even(F.col("quantity").cast("double") * F.col("price"), 2)
    return (judged.groupBy("invoice",
                           canonical_customer_id(F.col("customer_id")).alias("customer_id"),
                           "country")
                  .agg(F.min(F.when(kept, F.col("_ts"))).alias("t"),
                       F.sum(F.when(kept, to_minor_units(amount))).alias("cents"),
                       F.count_if(kept).alias("n"))
                  .where(F.col("n") > 0))


def transfers_from_parts(per_value: DataFrame) -> DataFrame:
    """Per-(invoice, sender, country) parts to one transfer per invoice."""
    first_customer = F.min(F.struct(F.col("t"), F.col("customer_id").alias("v")))
    first_country = F.min(F.struct(F.col("t"), F.col("country").alias("v")))
    return (per_value.groupBy("invoice")
                     .agg(first_customer.alias("_c"), first_country.alias("_s"),
                          F.min("t").alias("transfer_ts"),
                          (F.sum("cents") / F.lit(100.0)).alias("send_amount_gbp"),
                          F.sum("n").alias("n_line_items"))
                     .select(F.col("invoice").alias("transfer_id"),
                             F.col("_c.v").alias("customer_id"), "transfer_ts",
                             F.col("_s.v").alias("source_country"),
                             "send_amount_gbp", F.col("n_line_items").cast("long")))


def lines_to_transfers_one_pass(clean: DataFrame) -> DataFrame:
    """:func:`lines_to_transfers` as a single aggregation per invoice.

    Gives the same rows. It is the form for streaming, where one stateful
    aggregation keeps each invoice's state and merges late lines into it.
    """
    d = F.col("invoice_date")
    first_customer = F.min(F.struct(d.alias("t"), F.col("customer_id").alias("v")))
    first_country = F.min(F.struct(d.alias("t"), F.col("country").alias("v")))
    return (clean.groupBy("invoice")
                 .agg(first_customer.alias("_c"), first_country.alias("_s"),
                      F.min(d).alias("transfer_ts"),
                      F.sum(to_minor_units(F.col("line_amount_gbp"))).alias("cents"),
                      F.count(F.lit(1)).alias("n_line_items"))
                 .select(F.col("invoice").alias("transfer_id"),
                         F.col("_c.v").alias("customer_id"), "transfer_ts",
                         F.col("_s.v").alias("source_country"),
                         (F.col("cents") / F.lit(100.0)).alias("send_amount_gbp"),
                         F.col("n_line_items").cast("long")))


def transfer_counts(transfers: DataFrame) -> DataFrame:
    """Number of transfers and of distinct senders."""
    return transfers.agg(F.count(F.lit(1)).cast("long").alias("n_transfers"),
                         F.count_distinct("customer_id").cast("long").alias("n_senders"))


def lines_country_changes(clean: DataFrame) -> DataFrame:
    """Senders whose kept lines carry two or more distinct country texts.

    Lines are first reduced per (sender, invoice, country), so the distinct
    counts per sender run on a much smaller table.
    """
    per_invoice = (clean.groupBy("customer_id", "invoice", "country")
                        .agg(F.min("invoice_date").alias("first_date")))
    return _country_changes(per_invoice)


def country_changes_from_lines(lines: DataFrame) -> DataFrame:
    """:func:`lines_country_changes` straight from raw canonical lines.

    The cleaning verdict gates the aggregates instead of filtering first, so
    each line's date is parsed once; groups without a kept line are dropped.
    """
    judged = judge_lines(lines)
    kept = F.col("reason").isNull()
    per_invoice = (judged.groupBy(canonical_customer_id(F.col("customer_id")).alias("customer_id"),
                                  "invoice", "country")
                         .agg(F.min(F.when(kept, F.col("_ts"))).alias("first_date"),
                              F.count_if(kept).alias("n"))
                         .where(F.col("n") > 0).drop("n"))
    return _country_changes(per_invoice)


def _country_changes(per_invoice: DataFrame) -> DataFrame:
    first = F.min(F.struct(F.col("first_date").alias("t"), F.col("country").alias("v")))
    per = per_invoice.groupBy("customer_id").agg(
        F.count_distinct("country").cast("long").alias("n_countries"),
        F.count_distinct("invoice").cast("long").alias("n_transfers"),
        first.alias("_f"))
    return (per.where(F.col("n_countries") >= 2)
               .select("customer_id", "n_countries", "n_transfers",
                       F.col("_f.v").alias("first_country")))


def duplicate_lines(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Raw lines stored more than once within one extract, with copy counts.

    Grouping treats two nulls, and two NaNs, as equal.
    """
    # prices stay out, as grouping first makes equal those that are written differently, such as 0 and -0
    keys = [name for name in LINE_NAMES if name != "price"]
    parts = []
    for table, df in extracts.items():
        lines = spread(to_canonical_lines(df), *keys)
        dup = (lines.groupBy(*LINE_NAMES).agg(F.count(F.lit(1)).alias("n_copies"))
                    .where(F.col("n_copies") >= 2))
        parts.append(dup.select(F.lit(table).alias("source_table"), *LINE_NAMES,
                                F.col("n_copies").cast("long")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB): both extracts stacked under canonical names.
UNION_EXTRACTS_SQL = """
SELECT CAST(Invoice AS VARCHAR) AS invoice, CAST(StockCode AS VARCHAR) AS stock_code,
       CAST(Description AS VARCHAR) AS description, CAST(Quantity AS BIGINT) AS quantity,
       CAST(InvoiceDate AS VARCHAR) AS invoice_date, CAST(Price AS DOUBLE) AS price,
       CAST(CustomerID AS VARCHAR) AS customer_id, CAST(Country AS VARCHAR) AS country
FROM invoice_lines
UNION ALL
SELECT CAST(InvoiceNo AS VARCHAR), CAST(StockCode AS VARCHAR), CAST(Description AS VARCHAR),
       CAST(Quantity AS BIGINT), CAST(InvoiceDate AS VARCHAR), CAST(UnitPrice AS DOUBLE),
       CAST(CustomerID AS VARCHAR), CAST(Country AS VARCHAR)
FROM legacy_invoice_lines
"""

# Reference SQL: every stacked line with its parsed date and verdict.
JUDGED_LINES_SQL = f"""
WITH u AS ({UNION_EXTRACTS_SQL}),
j AS (
  SELECT *, CASE
      WHEN regexp_full_match(invoice_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
        THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(invoice_date, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}')
        THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS ts
  FROM u)
SELECT *, CASE
    WHEN customer_id IS NULL OR trim(customer_id) = '' OR trim(customer_id) = 'NA' THEN 'no_customer'
    WHEN starts_with(upper(invoice), 'C') THEN 'cancelled'
    WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
    WHEN price IS NULL OR (NOT isfinite(price) AND NOT isinf(price)) OR price <= 0 THEN 'bad_price'
    WHEN ts IS NULL THEN 'bad_date' END AS reason
FROM j
"""

# Reference SQL: kept lines.
CLEAN_LINES_SQL = f"""
SELECT invoice, stock_code, description, quantity, ts AS invoice_date, price,
       coalesce(CAST(CAST(trunc(TRY_CAST(trim(customer_id) AS DOUBLE)) AS BIGINT) AS VARCHAR),
                trim(customer_id)) AS customer_id,
       country, round_even(quantity * price * 100, 0) / 100 AS line_amount_gbp
FROM ({JUDGED_LINES_SQL}) WHERE reason IS NULL
"""

# Reference SQL: quarantined lines.
LINE_REJECTIONS_SQL = f"""
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, reason
FROM ({JUDGED_LINES_SQL}) WHERE reason IS NOT NULL
"""

# Reference SQL: cleaning audit.
CLEANING_AUDIT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS lines_in,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS lines_kept,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS lines_dropped
FROM ({JUDGED_LINES_SQL})
"""

# Reference SQL: one transfer per invoice.
LINES_TO_TRANSFERS_SQL = f"""
SELECT invoice AS transfer_id,
       min(struct_pack(t := invoice_date, v := customer_id)).v AS customer_id,
       min(invoice_date) AS transfer_ts,
       min(struct_pack(t := invoice_date, v := country)).v AS source_country,
       CAST(sum(CAST(round(line_amount_gbp * 100) AS BIGINT)) AS DOUBLE) / 100.0 AS send_amount_gbp,
       CAST(count(*) AS BIGINT) AS n_line_items
FROM ({CLEAN_LINES_SQL}) GROUP BY invoice
"""

# Reference SQL: transfer and sender counts.
TRANSFER_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_transfers, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_senders
FROM ({LINES_TO_TRANSFERS_SQL})
"""

# Reference SQL: senders whose kept lines carry several countries.
LINES_COUNTRY_CHANGES_SQL = f"""
SELECT customer_id, CAST(count(DISTINCT country) AS BIGINT) AS n_countries,
       CAST(count(DISTINCT invoice) AS BIGINT) AS n_transfers,
       min(struct_pack(t := invoice_date, v := country)).v AS first_country
FROM ({CLEAN_LINES_SQL}) GROUP BY customer_id HAVING count(DISTINCT country) >= 2
"""

# Reference SQL: raw lines stored more than once within an extract.
DUPLICATE_LINES_SQL = """
SELECT 'invoice_lines' AS source_table, Invoice AS invoice, StockCode AS stock_code,
       Description AS description, Quantity AS quantity, InvoiceDate AS invoice_date, Price AS price,
       CustomerID AS customer_id, Country AS country, CAST(count(*) AS BIGINT) AS n_copies
FROM invoice_lines GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'legacy_invoice_lines', InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
       CustomerID, Country, CAST(count(*) AS BIGINT)
FROM legacy_invoice_lines GROUP BY ALL HAVING count(*) >= 2
"""

# Reference SQL: header mapping of both extracts.
NORMALIZE_COLUMNS_SQL = """
SELECT table_name AS source_table, column_name AS original_name,
       CASE column_name WHEN 'Invoice' THEN 'invoice' WHEN 'InvoiceNo' THEN 'invoice'
         WHEN 'StockCode' THEN 'stock_code' WHEN 'Description' THEN 'description'
         WHEN 'Quantity' THEN 'quantity' WHEN 'InvoiceDate' THEN 'invoice_date'
         WHEN 'Price' THEN 'price' WHEN 'UnitPrice' THEN 'price'
         WHEN 'Customer ID' THEN 'customer_id' WHEN 'CustomerID' THEN 'customer_id'
         WHEN 'Country' THEN 'country' ELSE column_name END AS column_name
FROM information_schema.columns
WHERE table_name IN ('invoice_lines', 'legacy_invoice_lines')
"""

# Reference SQL: outcome counts, zeros included.
LINE_OUTCOMES_SQL = """
WITH o(outcome) AS (VALUES ('kept'), ('no_customer'), ('cancelled'), ('bad_quantity'),
                           ('bad_price'), ('bad_date')),
j AS (SELECT coalesce(reason, 'kept') AS outcome FROM ({judged}))
SELECT o.outcome, CAST(count(j.outcome) AS BIGINT) AS n_lines
FROM o LEFT JOIN j ON o.outcome = j.outcome GROUP BY o.outcome
"""

# Reference SQL: required columns missing from each extract after mapping.
REQUIRE_COLUMNS_SQL = f"""
WITH t(source_table) AS (VALUES ('invoice_lines'), ('legacy_invoice_lines')),
req(name) AS (VALUES ('invoice'), ('price'), ('customer_id'), ('invoice_date'), ('quantity'),
                     ('country')),
have AS (SELECT source_table, column_name AS name FROM ({NORMALIZE_COLUMNS_SQL})),
miss AS (SELECT t.source_table, req.name FROM t CROSS JOIN req
         WHERE NOT EXISTS (SELECT 1 FROM have h
                           WHERE h.source_table = t.source_table AND h.name = req.name))
SELECT t.source_table,
       coalesce((SELECT list(m.name ORDER BY m.name) FROM miss m
                 WHERE m.source_table = t.source_table), CAST([] AS VARCHAR[])) AS missing_columns,
       NOT EXISTS (SELECT 1 FROM miss m WHERE m.source_table = t.source_table) AS is_valid
FROM t
"""
