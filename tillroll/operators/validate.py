"""Typing and validation of scanned invoice rows.

Every data line ends up either as a typed detail row or as a quarantined
line with the first reason it fails, in this order: ``malformed`` (field count
differs from the header's), ``timestamp`` (no valid invoice time),
``amount`` (money text present but not a number below 10^14), ``venue_id``
(over 12 characters), ``invoice_id`` (over 32 characters). A missing amount or
identifier is not a reason: the amount becomes 0 and the identifier null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.values import (
    amount_decimal,
    amount_status,
    day_of,
    invoice_ok,
    parse_invoice_time,
    venue_ok,
)
from tillroll.schema import REASONS
from tillroll.sources.csv_lines import CSV_LINES_CTE


# Time and money text of the well-formed rows (joined to the quote-aware line split).
_SCANNED_SQL = CSV_LINES_CTE + r""",
scan AS (
  SELECT file_id, line_no,
    vals[NULLIF(list_position(names, 'datetime_created'), 0)] AS dt_raw,
    vals[COALESCE(NULLIF(list_position(names, 'total'), 0), NULLIF(list_position(names, 'amount'), 0))] AS amount_raw,
    COALESCE(NULLIF(list_position(names, 'total'), 0), NULLIF(list_position(names, 'amount'), 0)) IS NOT NULL AS has_money
  FROM lines WHERE well_formed)
"""

# Invoice time text of every well-formed row and its UTC timestamp.
PARSE_TIMESTAMP_SQL = _SCANNED_SQL + r""", parts AS (
  SELECT file_id, line_no, dt_raw AS raw,
    CASE
      WHEN regexp_full_match(dt_raw, '(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?')
        THEN regexp_extract(dt_raw, '^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?$',
                            ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z'])
      WHEN regexp_full_match(dt_raw, '(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2}):(\d{2}))?')
        THEN regexp_extract(dt_raw, '^(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2}):(\d{2}))?()()$',
                            ['mo', 'd', 'y', 'h', 'mi', 's', 'f', 'z'])
    END AS p
  FROM scan),
local AS (
  SELECT file_id, line_no, raw, p,
    CASE WHEN p IS NOT NULL AND COALESCE(NULLIF(p.s, ''), '0')::INT <= 59 THEN
      try_strptime(p.y || '-' || p.mo || '-' || p.d || ' ' || COALESCE(NULLIF(p.h, ''), '00') || ':' ||
                   COALESCE(NULLIF(p.mi, ''), '00') || ':' || COALESCE(NULLIF(p.s, ''), '00') || '.' ||
                   rpad(COALESCE(p.f, ''), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')
    END AS t
  FROM parts)
SELECT file_id, line_no, raw,
  CAST(CASE WHEN COALESCE(p.z, '') IN ('', 'Z') THEN t
       ELSE t - (CASE WHEN p.z[1] = '-' THEN -1 ELSE 1 END) *
                (CAST(p.z[2:3] AS INT) * INTERVAL 1 HOUR + CAST(p.z[5:6] AS INT) * INTERVAL 1 MINUTE) END AS TIMESTAMP) AS ts
FROM local
"""

# Money text of every well-formed row, its status and its rounded amount.
CAST_AMOUNT_SQL = _SCANNED_SQL + r""", t AS (SELECT file_id, line_no, amount_raw AS raw, has_money,
               regexp_replace(amount_raw, '^\s+|\s+$', '', 'g') AS txt FROM scan),
c AS (SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?')
                     THEN TRY_CAST(txt AS DECIMAL(38,4)) END AS d FROM t)
SELECT file_id, line_no, raw,
  CASE WHEN raw IS NULL OR txt = '' OR txt IN ('NA','N/A','n/a','#N/A','<NA>','NULL','null','NaN','nan','None') OR NOT has_money THEN 'missing'
       WHEN d IS NOT NULL AND abs(d) < 100000000000000 THEN 'ok' ELSE 'invalid' END AS status,
  CASE WHEN NOT (raw IS NULL OR txt = '' OR txt IN ('NA','N/A','n/a','#N/A','<NA>','NULL','null','NaN','nan','None') OR NOT has_money)
        AND d IS NOT NULL AND abs(d) < 100000000000000 THEN CAST(d AS DOUBLE) END AS amount
FROM c
"""

# Missing amounts as 0 and flagged; invalid amounts left out.
FILL_MISSING_AMOUNT_SQL = (
    "SELECT file_id, line_no, COALESCE(amount, 0) AS amount, status = 'missing' AS filled FROM ("
    + CAST_AMOUNT_SQL
    + ") WHERE status <> 'invalid'"
)


# Every data line of the eligible files, typed and given its first failing reason.
TYPED_LINES_SQL = r"""
WITH elig AS (
  SELECT file_id, path, regexp_extract(path, '^/landing/([^/]+)/', 1) AS team FROM landing_files
  WHERE regexp_full_match(path, '^/landing/([^/]+)/(invoices_[0-9]{8}\.csv)$')),
hdr AS (
  SELECT l.file_id, string_split(l.text, ',') AS names
  FROM landing_lines l JOIN elig USING (file_id) WHERE l.line_no = 1),
raw AS (
  SELECT l.file_id, l.line_no, l.text, h.names,
         regexp_extract_all(',' || l.text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS pieces
  FROM landing_lines l JOIN hdr h USING (file_id)
  WHERE l.line_no > 1 AND l.text <> ''),
lines AS (
  SELECT file_id, line_no, text, names, len(pieces) = len(names) AS well_formed,
         list_transform(pieces, lambda x: NULLIF(CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"')
                                                  THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS vals
  FROM raw),
scan AS (
  SELECT file_id, line_no, text, well_formed,
    CASE WHEN well_formed THEN vals[NULLIF(list_position(names, 'venue_id'), 0)] END AS venue_id,
    CASE WHEN well_formed THEN vals[NULLIF(list_position(names, 'invoice_id'), 0)] END AS invoice_id,
    CASE WHEN well_formed THEN vals[NULLIF(list_position(names, 'datetime_created'), 0)] END AS dt_raw,
    CASE WHEN well_formed THEN vals[COALESCE(NULLIF(list_position(names, 'total'), 0), NULLIF(list_position(names, 'amount'), 0))] END AS amount_raw,
    COALESCE(NULLIF(list_position(names, 'total'), 0), NULLIF(list_position(names, 'amount'), 0)) IS NOT NULL AS has_money
  FROM lines)
, parts AS (
  SELECT file_id, line_no, dt_raw AS raw,
    CASE
      WHEN regexp_full_match(dt_raw, '(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?')
        THEN regexp_extract(dt_raw, '^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?$',
                            ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z'])
      WHEN regexp_full_match(dt_raw, '(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2}):(\d{2}))?')
        THEN regexp_extract(dt_raw, '^(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2}):(\d{2}))?()()$',
                            ['mo', 'd', 'y', 'h', 'mi', 's', 'f', 'z'])
    END AS p
  FROM scan),
local AS (
  SELECT file_id, line_no, raw, p,
    CASE WHEN p IS NOT NULL AND COALESCE(NULLIF(p.s, ''), '0')::INT <= 59 THEN
      try_strptime(p.y || '-' || p.mo || '-' || p.d || ' ' || COALESCE(NULLIF(p.h, ''), '00') || ':' ||
                   COALESCE(NULLIF(p.mi, ''), '00') || ':' || COALESCE(NULLIF(p.s, ''), '00') || '.' ||
                   rpad(COALESCE(p.f, ''), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')
    END AS t
  FROM parts),
tsq AS (
SELECT file_id, line_no, raw,
  CAST(CASE WHEN COALESCE(p.z, '') IN ('', 'Z') THEN t
       ELSE t - (CASE WHEN p.z[1] = '-' THEN -1 ELSE 1 END) *
                (CAST(p.z[2:3] AS INT) * INTERVAL 1 HOUR + CAST(p.z[5:6] AS INT) * INTERVAL 1 MINUTE) END AS TIMESTAMP) AS ts
FROM local
)
, t AS (SELECT file_id, line_no, amount_raw AS raw, has_money,
               regexp_replace(amount_raw, '^\s+|\s+$', '', 'g') AS txt FROM scan),
c AS (SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?')
                     THEN TRY_CAST(txt AS DECIMAL(38,4)) END AS d FROM t),
amt AS (
SELECT file_id, line_no, raw,
  CASE WHEN raw IS NULL OR txt = '' OR txt IN ('NA','N/A','n/a','#N/A','<NA>','NULL','null','NaN','nan','None') OR NOT has_money THEN 'missing'
       WHEN d IS NOT NULL AND abs(d) < 100000000000000 THEN 'ok' ELSE 'invalid' END AS status,
  CASE WHEN NOT (raw IS NULL OR txt = '' OR txt IN ('NA','N/A','n/a','#N/A','<NA>','NULL','null','NaN','nan','None') OR NOT has_money)
        AND d IS NOT NULL AND abs(d) < 100000000000000 THEN CAST(d AS DOUBLE) END AS amount
FROM c
)
,
typed AS (
  SELECT s.file_id, s.line_no, s.text, s.venue_id, s.invoice_id, tsq.ts, amt.status, amt.amount,
    CASE WHEN NOT s.well_formed THEN 'malformed'
         WHEN tsq.ts IS NULL THEN 'timestamp'
         WHEN amt.status = 'invalid' THEN 'amount'
         WHEN length(s.venue_id) > 12 THEN 'venue_id'
         WHEN length(s.invoice_id) > 32 THEN 'invoice_id' END AS reason
  FROM scan s JOIN tsq USING (file_id, line_no) JOIN amt USING (file_id, line_no))
"""

# Invalid data lines with their first failing reason.
QUARANTINE_REJECTS_SQL = TYPED_LINES_SQL + "SELECT file_id, line_no, text, reason FROM typed WHERE reason IS NOT NULL"

# Valid data lines typed to the detail schema.
CONFORM_SCHEMA_SQL = TYPED_LINES_SQL + (
    "SELECT file_id, line_no, venue_id, invoice_id, ts AS datetime_created, "
    "COALESCE(amount, 0) AS amount FROM typed WHERE reason IS NULL"
)

# Per eligible file: data lines, valid rows, rejects by reason, filled amounts.
REJECT_SUMMARY_SQL = TYPED_LINES_SQL + r"""SELECT e.file_id, e.path, e.team,
  COUNT(t.line_no) AS data_lines,
  COUNT(t.line_no) FILTER (WHERE t.reason IS NULL) AS valid,
  COUNT(t.line_no) FILTER (WHERE t.reason = 'malformed') AS malformed,
  COUNT(t.line_no) FILTER (WHERE t.reason = 'timestamp') AS bad_timestamp,
  COUNT(t.line_no) FILTER (WHERE t.reason = 'amount') AS bad_amount,
  COUNT(t.line_no) FILTER (WHERE t.reason = 'venue_id') AS long_venue,
  COUNT(t.line_no) FILTER (WHERE t.reason = 'invoice_id') AS long_invoice,
  COUNT(t.line_no) FILTER (WHERE t.reason IS NULL AND t.status = 'missing') AS missing_amount
FROM elig e LEFT JOIN typed t USING (file_id)
GROUP BY e.file_id, e.path, e.team
"""


def typed_rows(scan: DataFrame) -> DataFrame:
    """Add ``ts``, ``amount_status``, ``amount_value``, ``venue_ok``, ``invoice_ok`` and ``reason``.

    The typed values come out of a one-row generator (``inline``). A filter
    on them, such as "valid rows only", then stays above the generator, so
    each line is parsed once instead of the parse being copied into the
    filter and into the join condition with the file layouts. The values are
    a column before they go there: inside the generator, every use of a part
    they share, such as a matched pattern, would be worked out again.
    """
    typed_values = F.struct(
        parse_invoice_time("datetime_created").alias("ts"),
        amount_status("amount", F.col("has_money_column")).alias("amount_status"),
        amount_decimal("amount").cast("double").alias("amount_value"),
        venue_ok("venue_id").alias("venue_ok"),
        invoice_ok("invoice_id").alias("invoice_ok"),
    )
    typed = scan.withColumn("typed_values", typed_values).select(*scan.columns, F.inline(F.array("typed_values")))
    malformed, timestamp, amount, venue, invoice = REASONS
    reason = (
        F.when(~F.col("well_formed"), F.lit(malformed))
        .when(F.col("ts").isNull(), F.lit(timestamp))
        .when(F.col("amount_status") == "invalid", F.lit(amount))
        .when(~F.col("venue_ok"), F.lit(venue))
        .when(~F.col("invoice_ok"), F.lit(invoice))
    )
    return typed.withColumn("reason", reason)


def cast_ids(scan: DataFrame) -> DataFrame:
    """Identifiers as written, with flags for the declared 12 and 32 character limits."""
    return scan.where("well_formed").select(
        "file_id", "line_no", "venue_id", "invoice_id",
        venue_ok("venue_id").alias("venue_ok"), invoice_ok("invoice_id").alias("invoice_ok"),
    )


def parse_timestamps(scan: DataFrame) -> DataFrame:
    """Invoice time text and its UTC timestamp (null when not a valid time)."""
    return scan.where("well_formed").select(
        "file_id", "line_no", F.col("datetime_created").alias("raw"),
        parse_invoice_time("datetime_created").alias("ts"),
    )


def cast_amounts(scan: DataFrame) -> DataFrame:
    """Money text, its status (ok, missing or invalid) and the rounded amount when ok."""
    status = amount_status("amount", F.col("has_money_column"))
    return scan.where("well_formed").select(
        "file_id", "line_no", F.col("amount").alias("raw"), status.alias("status"),
        F.when(status == "ok", amount_decimal("amount").cast("double")).alias("amount"),
    )


def fill_missing_amounts(scan: DataFrame) -> DataFrame:
    """Missing amounts become 0 and are flagged; invalid amounts are left out, never filled."""
    typed = cast_amounts(scan).where(F.col("status") != "invalid")
    return typed.select(
        "file_id", "line_no",
        F.when(F.col("status") == "ok", F.col("amount")).otherwise(F.lit(0.0)).alias("amount"),
        (F.col("status") == "missing").alias("filled"),
    )


def quarantine_rejects(typed: DataFrame) -> DataFrame:
    """Every invalid data line, its raw text unchanged and the first reason it fails."""
    return typed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "text", "reason")


def conform_schema(typed: DataFrame) -> DataFrame:
    """Valid rows typed to the detail schema; other header fields are dropped."""
    return typed.where(F.col("reason").isNull()).select(
        "file_id",
        "line_no",
        "venue_id",
        "invoice_id",
        F.col("ts").alias("datetime_created"),
        F.when(F.col("amount_status") == "ok", F.col("amount_value")).otherwise(F.lit(0.0)).alias("amount"),
    )


def staged_rows(typed: DataFrame, *keep: str) -> DataFrame:
    """Valid rows as staged for the detail table: source path, line, typed values, day, and the columns to ``keep``."""
    return typed.where(F.col("reason").isNull()).select(
        "path",
        "line_no",
        "venue_id",
        "invoice_id",
        F.col("ts").alias("datetime_created"),
        F.when(F.col("amount_status") == "ok", F.col("amount_value")).otherwise(F.lit(0.0)).alias("amount"),
        day_of("ts").alias("day"),
        *keep,
    )


def reject_summary(files: DataFrame, typed: DataFrame) -> DataFrame:
    """Per file: data lines, valid rows, rejects by reason and amounts filled with 0.

    ``files`` lists the files to report (one row each, ``file_id, path, team``),
    so empty and header-only files appear with zero counts.
    """
    reason = F.col("reason")
    counts = typed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(reason.isNull()).alias("valid"),
        *[F.count_if(reason == r).alias(name) for r, name in zip(
            REASONS, ["malformed", "bad_timestamp", "bad_amount", "long_venue", "long_invoice"])],
        F.count_if(reason.isNull() & (F.col("amount_status") == "missing")).alias("missing_amount"),
    )
    metrics = ["data_lines", "valid", "malformed", "bad_timestamp", "bad_amount", "long_venue", "long_invoice", "missing_amount"]
    return files.select("file_id", "path", "team").join(counts, "file_id", "left").select(
        "file_id", "path", "team", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics]
    )
