"""Named jobs over a landing area stored as tables.

Each function takes a session and a folder holding the ``landing_files``,
``landing_lines`` and ``file_ledger`` tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.values import day_of
from tillroll.operators import corrections, validate
from tillroll.sources import csv_lines, landing
from tillroll.sources.landing import LandingArea
from tillroll.sources.tables import read_table

# Eligible landing files, straight from the listing.
LANDING_MANIFEST_SQL = r"""
SELECT file_id, path,
       regexp_extract(path, '^/landing/([^/]+)/(invoices_[0-9]{8}\.csv)$', 1) AS team,
       regexp_extract(path, '^/landing/([^/]+)/(invoices_[0-9]{8}\.csv)$', 2) AS file_name,
       size_bytes, modified_at
FROM landing_files
WHERE regexp_full_match(path, '^/landing/([^/]+)/(invoices_[0-9]{8}\.csv)$')
"""

# Eligible files whose identity is not in the ledger.
PENDING_FILES_SQL = r"""
SELECT f.file_id, f.path, f.size_bytes, f.modified_at,
       EXISTS (SELECT 1 FROM file_ledger l WHERE l.path = f.path) AS seen_before
FROM landing_files f
WHERE regexp_full_match(f.path, '^/landing/([^/]+)/(invoices_[0-9]{8}\.csv)$')
  AND NOT EXISTS (SELECT 1 FROM file_ledger l
                  WHERE l.path = f.path AND l.size_bytes = f.size_bytes AND l.modified_at = f.modified_at)
"""

# Eligible files re-delivered under a consumed path, with the last consumption.
REDELIVERED_FILES_SQL = r"""
WITH led AS (SELECT DISTINCT * FROM file_ledger),
last AS (
  SELECT path, batch_id, size_bytes, modified_at,
         ROW_NUMBER() OVER (PARTITION BY path ORDER BY processed_at DESC, modified_at DESC, batch_id DESC) AS rn
  FROM led),
times AS (SELECT path, COUNT(DISTINCT (size_bytes, modified_at)) AS consumed_times FROM led GROUP BY path)
SELECT f.file_id, f.path, f.size_bytes, f.modified_at,
       l.batch_id AS last_batch_id, l.size_bytes AS last_size_bytes, l.modified_at AS last_modified_at,
       t.consumed_times
FROM landing_files f
JOIN last l ON l.path = f.path AND l.rn = 1
JOIN times t ON t.path = f.path
WHERE regexp_full_match(f.path, '^/landing/([^/]+)/(invoices_[0-9]{8}\.csv)$')
  AND NOT EXISTS (SELECT 1 FROM file_ledger x
                  WHERE x.path = f.path AND x.size_bytes = f.size_bytes AND x.modified_at = f.modified_at)
"""

# Where each listed file goes after a committed run.
ARCHIVE_CONSUMED_FILES_SQL = r"""
SELECT file_id, path,
       regexp_full_match(path, '^/landing/([^/]+)/(invoices_[0-9]{8}\.csv)$') AS archived,
       CASE WHEN regexp_full_match(path, '^/landing/([^/]+)/(invoices_[0-9]{8}\.csv)$')
            THEN '/archive/' || regexp_extract(path, '^/landing/([^/]+)/', 1) || '/' ||
                 regexp_extract(path, '([^/]+)$', 1)
            ELSE path END AS new_path
FROM landing_files
"""

# Per team folder: listed, eligible, ignored, pending, empty and header-only files, bytes.
TEAM_DELIVERY_REPORT_SQL = r"""
WITH f AS (
  SELECT *, regexp_extract(path, '^/landing/([^/]+)/', 1) AS team,
         regexp_full_match(path, '^/landing/([^/]+)/(invoices_[0-9]{8}\.csv)$') AS elig
  FROM landing_files),
n AS (SELECT file_id, COUNT(*) AS n FROM landing_lines GROUP BY 1),
led AS (SELECT DISTINCT path, size_bytes, modified_at FROM file_ledger)
SELECT team, COUNT(*) AS files, COUNT(*) FILTER (WHERE elig) AS eligible,
       COUNT(*) FILTER (WHERE NOT elig) AS ignored,
       COUNT(*) FILTER (WHERE elig AND NOT EXISTS (
           SELECT 1 FROM led WHERE led.path = f.path AND led.size_bytes = f.size_bytes
                              AND led.modified_at = f.modified_at)) AS pending,
       COUNT(*) FILTER (WHERE elig AND size_bytes = 0) AS zero_byte,
       COUNT(*) FILTER (WHERE elig AND COALESCE(n.n, 0) = 1) AS header_only,
       COALESCE(SUM(size_bytes) FILTER (WHERE elig), 0) AS eligible_bytes
FROM f LEFT JOIN n USING (file_id)
WHERE team <> ''
GROUP BY team
"""


# Typed data lines of the eligible files, the pending ones among them, their valid
# rows as staged, and the stored detail rows together with the staged rows.
PENDING_STAGED_SQL = validate.TYPED_LINES_SQL.rstrip() + r""",
pend AS (
  SELECT e.file_id, e.path FROM elig e JOIN landing_files f USING (file_id)
  WHERE NOT EXISTS (SELECT 1 FROM file_ledger l
                    WHERE l.path = f.path AND l.size_bytes = f.size_bytes AND l.modified_at = f.modified_at)),
staged AS (
  SELECT p.path, t.line_no, t.venue_id, t.invoice_id, t.ts AS datetime_created,
         COALESCE(t.amount, 0) AS amount, CAST(t.ts AS DATE) AS day
  FROM typed t JOIN pend p USING (file_id) WHERE t.reason IS NULL),
combined AS (
  SELECT venue_id, invoice_id, datetime_created, amount FROM invoice_detail
  UNION ALL SELECT venue_id, invoice_id, datetime_created, amount FROM staged)
"""

# Valid rows of the pending files as staged (source path, line, typed values, day).
STAGED_ROWS_SQL = PENDING_STAGED_SQL + "SELECT * FROM staged"

# Per-venue daily totals of the valid rows of all eligible files.
LANDING_DAILY_TOTALS_SQL = validate.TYPED_LINES_SQL + r"""
SELECT venue_id, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS datetime_created,
       CAST(SUM(CAST(COALESCE(amount, 0) AS DECIMAL(38,4))) AS DOUBLE) AS amount
FROM typed WHERE reason IS NULL GROUP BY 1, 2
"""

# Days the pending batch touches, with batch and stored row counts.
TOUCHED_DAYS_SQL = PENDING_STAGED_SQL + r"""
SELECT s.day, COUNT(*) AS batch_rows,
       (SELECT COUNT(*) FROM invoice_detail d WHERE CAST(d.datetime_created AS DATE) = s.day) AS history_rows
FROM staged s GROUP BY s.day
"""

# Size and time bounds of the pending batch.
PENDING_BATCH_BOUNDS_SQL = PENDING_STAGED_SQL + r"""
SELECT (SELECT COUNT(*) FROM pend) AS files, COUNT(*) AS rows,
       MIN(datetime_created) AS first_created, MAX(datetime_created) AS last_created
FROM staged
"""


def landing_area(spark: SparkSession, tables_dir: str, with_ledger: bool = True) -> LandingArea:
    """The landing area and ledger stored as tables in ``tables_dir``."""
    files = read_table(spark, tables_dir, "landing_files")
    lines = read_table(spark, tables_dir, "landing_lines")
    ledger = read_table(spark, tables_dir, "file_ledger") if with_ledger else None
    return LandingArea(files=files, lines=lines, ledger=ledger)


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the job would read: /landing/<team>/invoices_<8 digits>.csv."""
    return landing_area(spark, tables_dir, with_ledger=False).manifest


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible files not yet consumed by identity (path, size, modification time)."""
    return landing_area(spark, tables_dir).pending


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible files reusing a consumed path with another size or time."""
    area = landing_area(spark, tables_dir)
    return landing.redelivered_files(area.manifest, area.listed_ledger)


def archive_consumed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every listed file goes once the run over the pending files has committed."""
    return landing.archive_plan(landing_area(spark, tables_dir))


def team_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team folder: delivered, eligible, ignored, pending, empty and header-only files."""
    return landing.team_delivery_report(landing_area(spark, tables_dir))


def file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header of each eligible file mapped onto the invoice fields."""
    return csv_lines.file_headers(landing_area(spark, tables_dir, with_ledger=False))


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each eligible header with ``total`` renamed to ``amount``."""
    return csv_lines.rename_columns(landing_area(spark, tables_dir, with_ledger=False))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-text invoice rows of every eligible file, fields matched by header name."""
    scan = csv_lines.csv_scan(landing_area(spark, tables_dir, with_ledger=False))
    return scan.select("file_id", "line_no", "n_fields", *csv_lines.INVOICE_TEXT_COLUMNS)


def csv_infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type each column of each eligible file would be given by inference."""
    return csv_lines.csv_infer_schema(landing_area(spark, tables_dir, with_ledger=False))


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed rows of all eligible files aligned by header name, before any rename."""
    columns = ["venue_id", "invoice_id", "datetime_created", "total", "amount", "note"]
    return csv_lines.union_by_name(landing_area(spark, tables_dir, with_ledger=False), columns)


def union_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed rows of the four-field files aligned by position."""
    return csv_lines.union_by_position(landing_area(spark, tables_dir, with_ledger=False))


def _scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.csv_scan(landing_area(spark, tables_dir, with_ledger=False))


def cast_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers as written with the 12/32 character flags."""
    return validate.cast_ids(_scan(spark, tables_dir))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice time text and its UTC timestamp."""
    return validate.parse_timestamps(_scan(spark, tables_dir))


def cast_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money text, its status and rounded amount."""
    return validate.cast_amounts(_scan(spark, tables_dir))


def fill_missing_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing amounts as 0, flagged; invalid amounts left out."""
    return validate.fill_missing_amounts(_scan(spark, tables_dir))


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid data lines of all eligible files with their first failing reason."""
    return validate.quarantine_rejects(validate.typed_rows(_scan(spark, tables_dir)))


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of all eligible files typed to the detail schema."""
    return validate.conform_schema(validate.typed_rows(_scan(spark, tables_dir)))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per eligible file: data lines, valid rows, rejects by reason, filled amounts."""
    area = landing_area(spark, tables_dir, with_ledger=False)
    typed = validate.typed_rows(csv_lines.csv_scan(area))
    return validate.reject_summary(area.manifest, typed)


def pending_typed(area: LandingArea) -> DataFrame:
    """Typed and validated data lines of the pending files."""
    return validate.typed_rows(csv_lines.csv_scan(area, area.pending))


def stage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the pending files as the staging job loads them (no table written)."""
    return validate.staged_rows(pending_typed(landing_area(spark, tables_dir)))


def strict_batch_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of the default strict mode for the pending batch: ok, or fail with any reject."""
    area = landing_area(spark, tables_dir)
    return batch_check(area)


def batch_check(area: LandingArea) -> DataFrame:
    """One row: pending files, their data lines, rejected lines and ok / fail."""
    per_file = pending_typed(area).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    totals = area.pending.select("file_id").join(per_file, "file_id", "left").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
    )
    return totals.select(
        "files", "data_lines", "rejected",
        F.when(F.col("rejected") > 0, "fail").otherwise("ok").alias("outcome"),
    )


def pending_batch_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pending batch's file count, staged row count and time bounds."""
    area = landing_area(spark, tables_dir)
    per_file = validate.staged_rows(pending_typed(area)).groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("datetime_created").alias("first_created"),
        F.max("datetime_created").alias("last_created"),
    )
    return area.pending.select("path").join(per_file, "path", "left").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.min("first_created").alias("first_created"),
        F.max("last_created").alias("last_created"),
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pending file: staged rows older or newer than the date in its name."""
    area = landing_area(spark, tables_dir)
    staged = validate.staged_rows(pending_typed(area))
    file_day = F.regexp_extract("path", r"invoices_([0-9]{8})\.csv$", 1)
    files = area.pending.select(
        "file_id", "path", F.try_to_timestamp(file_day, F.lit("yyyyMMdd")).cast("date").alias("file_date")
    )
    day, file_date = F.col("day"), F.col("file_date")
    per_file = (
        staged.join(files.select("path", "file_date"), "path")
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(day < file_date).alias("late_rows"),
            F.count_if(day > file_date).alias("early_rows"),
            F.min(day).alias("oldest_day"),
            F.max(day).alias("newest_day"),
        )
    )
    return files.join(per_file, "path", "left").select(
        "file_id", "path", "file_date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "late_rows", "early_rows")],
        "oldest_day", "newest_day",
    )


def touched_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days the pending batch changes, with batch rows and existing detail rows per day."""
    area = landing_area(spark, tables_dir)
    staged = validate.staged_rows(pending_typed(area))
    detail = read_table(spark, tables_dir, "invoice_detail")
    return days_touched(staged, detail)


def days_touched(staged: DataFrame, detail: DataFrame) -> DataFrame:
    """Distinct days of staged rows with their batch and history row counts."""
    batch = staged.groupBy("day").agg(F.count(F.lit(1)).alias("batch_rows"))
    history = (
        detail.where(F.col("datetime_created").isNotNull())
        .groupBy(day_of("datetime_created").alias("day"))
        .agg(F.count(F.lit(1)).alias("history_rows"))
    )
    return batch.join(history, "day", "left").select(
        "day", "batch_rows", F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows")
    )


def landing_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-venue daily totals straight from all eligible landing files."""
    from tillroll.operators.rollup import daily_venue_totals

    return daily_venue_totals(conform_schema(spark, tables_dir))


def reject_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per team folder and reason, with the number of files they come from.

    Each team can be sent its own errors; the counts add up to the rejected
    lines of all eligible files.
    """
    area = landing_area(spark, tables_dir, with_ledger=False)
    rejects = validate.quarantine_rejects(validate.typed_rows(csv_lines.csv_scan(area)))
    teams = area.manifest.select("file_id", "team")
    return (
        rejects.join(teams, "file_id")
        .groupBy("team", "reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_id").alias("files"))
    )


def missing_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days for which a team delivered no file."""
    files, ledger = (read_table(spark, tables_dir, name) for name in ("landing_files", "file_ledger"))
    return corrections.missing_deliveries(files, ledger)
