"""Named jobs that run the ingestion steps against a store of their own.

Each function takes a session and a folder holding the input tables. It
creates a fresh store below the shared checkpoint folder, loads the detail
table (and, where the job needs them, the ledger and a rollup rebuilt from
the detail table) as the starting state, runs its step and returns what the
step leaves behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import corrections, validate
from tillroll.operators.rollup import daily_money
from tillroll.plans import batch
from tillroll.plans.landing_jobs import PENDING_STAGED_SQL, landing_area, pending_typed
from tillroll.plans.store import DETAIL_COLUMNS, ROLLUP_COLUMNS, InvoiceStore
from tillroll.session import new_work_area
from tillroll.sources import csv_lines
from tillroll.sources.tables import read_table

STAGED_SCHEMA = (
    "path string, line_no int, venue_id string, invoice_id string, "
    "datetime_created timestamp_ntz, amount double, day date"
)

# The stored detail rows with the staged batch appended once.
TABLE_APPEND_SQL = PENDING_STAGED_SQL + "SELECT * FROM combined"

# Daily rollup over the stored detail rows and the staged batch.
BATCH_RUN_ROLLUP_SQL = PENDING_STAGED_SQL + r"""
SELECT venue_id, CAST(CAST(datetime_created AS DATE) AS TIMESTAMP) AS datetime_created,
       CAST(SUM(CAST(amount AS DECIMAL(38,4))) AS DOUBLE) AS amount
FROM combined WHERE datetime_created IS NOT NULL GROUP BY 1, 2
"""

# The same rollup restricted to the days the staged batch touches.
REPLACED_DAYS_SQL = PENDING_STAGED_SQL + r"""
SELECT venue_id, CAST(CAST(datetime_created AS DATE) AS TIMESTAMP) AS datetime_created,
       CAST(SUM(CAST(amount AS DECIMAL(38,4))) AS DOUBLE) AS amount
FROM combined WHERE CAST(datetime_created AS DATE) IN (SELECT day FROM staged) GROUP BY 1, 2
"""

# Rollup of the rows between the staged batch's earliest and latest invoice time.
APPENDED_RANGE_SQL = PENDING_STAGED_SQL + r"""
SELECT venue_id, CAST(CAST(datetime_created AS DATE) AS TIMESTAMP) AS datetime_created,
       CAST(SUM(CAST(amount AS DECIMAL(38,4))) AS DOUBLE) AS amount
FROM combined
WHERE datetime_created BETWEEN (SELECT MIN(datetime_created) FROM staged) AND (SELECT MAX(datetime_created) FROM staged)
GROUP BY 1, 2
"""

# Rows removed by the delete jobs: one venue, and every refund.
DELETE_PREDICATE = "venue_id = '000000042' OR amount < 0"

# The detail table after the delete: rows where the predicate is not true.
DELETE_ROWS_SQL = """
SELECT venue_id, invoice_id, datetime_created, amount, batch_id FROM invoice_detail
WHERE (venue_id = '000000042' OR amount < 0) IS NOT TRUE
"""

# The daily rollup of the detail rows that survive the delete.
DELETE_AND_REFRESH_SQL = """
SELECT venue_id, CAST(CAST(datetime_created AS DATE) AS TIMESTAMP) AS datetime_created,
       CAST(SUM(CAST(amount AS DECIMAL(38,4))) AS DOUBLE) AS amount
FROM invoice_detail
WHERE datetime_created IS NOT NULL AND (venue_id = '000000042' OR amount < 0) IS NOT TRUE
GROUP BY 1, 2
"""

# The daily rollup without the latest processed batch present in the detail table.
BACKOUT_BATCH_SQL = """
WITH latest AS (
  SELECT batch_id FROM (SELECT batch_id, MAX(processed_at) AS p FROM file_ledger GROUP BY batch_id) l
  WHERE batch_id IN (SELECT batch_id FROM invoice_detail)
  ORDER BY p DESC, batch_id DESC LIMIT 1)
SELECT venue_id, CAST(CAST(datetime_created AS DATE) AS TIMESTAMP) AS datetime_created,
       CAST(SUM(CAST(amount AS DECIMAL(38,4))) AS DOUBLE) AS amount
FROM invoice_detail
WHERE datetime_created IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM latest)
GROUP BY 1, 2
"""


def open_store(spark: SparkSession, tables_dir: str, purpose: str, *, ledger: bool = True, rollup: bool = True) -> InvoiceStore:
    """A fresh store holding the stored detail table, ledger and rollup as starting state."""
    root = new_work_area(spark, purpose)
    store = InvoiceStore(spark, f"tillroll_{uuid.uuid4().hex[:12]}", root).create_tables()
    detail = read_table(spark, tables_dir, "invoice_detail")
    store.seed_detail(detail)
    if ledger:
        store.seed_ledger(read_table(spark, tables_dir, "file_ledger"))
    if rollup:
        store.rebuild_rollup()
    return store


def _landing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "landing_lines")


def stage_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging run: pending files' valid rows into the detail table, rejects quarantined."""
    store = open_store(spark, tables_dir, "stage", rollup=False)
    files, lines = _landing(spark, tables_dir)
    result = batch.run_pending(store, files, lines, on_error=batch.QUARANTINE, refresh_rollup=False)
    if result.staged is None:
        return spark.createDataFrame([], STAGED_SCHEMA)
    return result.staged


def table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail table after appending the staged batch once, by column name."""
    store = open_store(spark, tables_dir, "append", rollup=False)
    area = landing_area(spark, tables_dir)
    staged = validate.staged_rows(pending_typed(area))
    store.append_detail(staged, batch_id="appended")
    return store.detail().select("venue_id", "invoice_id", "datetime_created", "amount")


def refresh_rollup_replace_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup rows of the days the pending batch touches, after replacing those days."""
    store = open_store(spark, tables_dir, "replace")
    files, lines = _landing(spark, tables_dir)
    result = batch.run_pending(store, files, lines, on_error=batch.QUARANTINE)
    return store.rollup().where(F.col("day").isin(result.days)).select(*ROLLUP_COLUMNS)


def refresh_rollup_append_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup rows the range-append mode writes for the pending batch."""
    store = open_store(spark, tables_dir, "append-range")
    files, lines = _landing(spark, tables_dir)
    result = batch.run_pending(store, files, lines, on_error=batch.QUARANTINE, mode=batch.APPEND_RANGE)
    if result.rollup_rows is None:
        return spark.createDataFrame([], "venue_id string, datetime_created timestamp_ntz, amount double")
    return result.rollup_rows


def rollup_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per venue and day: what range-append mode would write next to the replaced totals."""
    area = landing_area(spark, tables_dir)
    staged = validate.staged_rows(pending_typed(area)).checkpoint(eager=True)
    detail = read_table(spark, tables_dir, "invoice_detail")
    appended = batch.refresh_preview(detail, staged, batch.APPEND_RANGE, daily_money).withColumnRenamed("money", "appended")
    correct = batch.refresh_preview(detail, staged, batch.REPLACE_DAYS, daily_money).withColumnRenamed("money", "correct")
    a, c = appended.alias("a"), correct.alias("c")
    joined = a.join(
        c,
        F.col("a.venue_id").eqNullSafe(F.col("c.venue_id")) & (F.col("a.datetime_created") == F.col("c.datetime_created")),
        "full",
    )
    same = F.col("appended") == F.col("correct")
    status = (
        F.when(F.col("appended").isNotNull() & F.col("correct").isNotNull() & same, "ok")
        .when(F.col("appended").isNotNull() & F.col("correct").isNotNull(), "partial")
        .when(F.col("appended").isNotNull(), "extra")
        .otherwise("missing")
    )
    present_a = F.col("a.datetime_created").isNotNull()
    return joined.select(
        F.when(present_a, F.col("a.venue_id")).otherwise(F.col("c.venue_id")).alias("venue_id"),
        F.coalesce(F.col("a.datetime_created"), F.col("c.datetime_created")).alias("datetime_created"),
        F.col("appended").cast("double").alias("appended"),
        F.col("correct").cast("double").alias("correct"),
        status.alias("status"),
    )


def invoice_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole rollup table after one run over all pending files."""
    store = open_store(spark, tables_dir, "run")
    files, lines = _landing(spark, tables_dir)
    batch.run_pending(store, files, lines, on_error=batch.QUARANTINE)
    return store.rollup().select(*ROLLUP_COLUMNS)


def replay_backfill(spark: SparkSession, tables_dir: str, retry: int = 0) -> DataFrame:
    """The rollup table after catching up file by file, with one batch retried."""
    store = open_store(spark, tables_dir, "backfill")
    files, lines = _landing(spark, tables_dir)
    batch.run_backlog(store, files, lines, retry=retry, together=1_000, on_error=batch.QUARANTINE)
    return store.rollup().select(*ROLLUP_COLUMNS)


def original_mode_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup rows the original job appends when it reads every eligible file present."""
    store = open_store(spark, tables_dir, "original", ledger=False, rollup=False)
    files, lines = _landing(spark, tables_dir)
    result, _moves = batch.run_original_mode(store, files, lines)
    if result.rollup_rows is None:
        return spark.createDataFrame([], "venue_id string, datetime_created timestamp_ntz, amount double")
    return result.rollup_rows


def delete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail table after deleting the rows a predicate selects."""
    store = open_store(spark, tables_dir, "delete", ledger=False, rollup=False)
    store.delete_detail(DELETE_PREDICATE, refresh_rollup=False)
    return store.detail().select(*DETAIL_COLUMNS)


def delete_and_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup after deleting detail rows and refreshing the days that lost rows."""
    store = open_store(spark, tables_dir, "delete-refresh", ledger=False)
    store.delete_detail(DELETE_PREDICATE)
    return store.rollup().select(*ROLLUP_COLUMNS)


def latest_batch(detail: DataFrame, ledger: DataFrame) -> DataFrame:
    """The most recently processed batch present in the detail table (one row at most)."""
    batches = detail.select("batch_id").distinct()
    processed = ledger.groupBy("batch_id").agg(F.max("processed_at").alias("processed_at"))
    return processed.join(batches, "batch_id", "left_semi").agg(
        F.max_by("batch_id", F.struct("processed_at", "batch_id")).alias("batch_id")
    )


def back_out_latest(store: InvoiceStore) -> None:
    """Remove the latest batch; a removal that was interrupted is completed instead."""
    if store.settle_open_batches():
        return
    target = latest_batch(store.detail(), store.ledger()).first()
    if target is not None and target.batch_id is not None:
        store.delete_batch(target.batch_id)


def backout_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup after removing the latest batch's rows and ledger entries."""
    store = open_store(spark, tables_dir, "backout")
    back_out_latest(store)
    return store.rollup().select(*ROLLUP_COLUMNS)


# The daily rollup appended twice to the external table, read back.
JDBC_APPEND_SQL = """
WITH t AS (
  SELECT venue_id, CAST(CAST(datetime_created AS DATE) AS TIMESTAMP) AS datetime_created,
         CAST(SUM(CAST(amount AS DECIMAL(38,4))) AS DOUBLE) AS amount
  FROM invoice_detail WHERE datetime_created IS NOT NULL GROUP BY 1, 2)
SELECT * FROM t UNION ALL SELECT * FROM t
"""

# Rollup rows of March 2025 selected inside the external database.
JDBC_QUERY_SQL = """
SELECT venue_id, CAST(CAST(datetime_created AS DATE) AS TIMESTAMP) AS datetime_created,
       CAST(SUM(CAST(amount AS DECIMAL(38,4))) AS DOUBLE) AS amount
FROM invoice_detail
WHERE datetime_created >= TIMESTAMP '2025-03-01' AND datetime_created < TIMESTAMP '2025-04-01'
GROUP BY 1, 2
"""


def _embedded_database_url() -> str:
    """An in-process database for this job only (no server, no port)."""
    return f"jdbc:derby:memory:tillroll_{uuid.uuid4().hex[:12]};create=true"


def jdbc_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily rollup appended twice to an external database table, read back."""
    from tillroll.operators.rollup import daily_venue_totals
    from tillroll.sources import jdbc

    url = _embedded_database_url()
    totals = daily_venue_totals(read_table(spark, tables_dir, "invoice_detail")).checkpoint(eager=True)
    for run in ("first", "second"):
        jdbc.append_batch(totals, url, "DAILY_ROLLUP", run)
    first, last = totals.agg(F.min(F.to_date("datetime_created")), F.max(F.to_date("datetime_created"))).first()
    if first is None or first == last:
        return jdbc.jdbc_read(spark, url, "DAILY_ROLLUP").select(*ROLLUP_COLUMNS)
    by_day = '(SELECT r.*, DATE(r."datetime_created") AS "day" FROM DAILY_ROLLUP r) by_day'
    stored = jdbc.jdbc_read(spark, url, by_day, partition_column='"day"', lower_bound=first, upper_bound=last)
    return stored.select(*ROLLUP_COLUMNS)


def jdbc_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup rows of March 2025, selected inside the database and read in parallel."""
    from tillroll.operators.rollup import daily_venue_totals
    from tillroll.sources import jdbc

    url = _embedded_database_url()
    totals = daily_venue_totals(read_table(spark, tables_dir, "invoice_detail"))
    jdbc.jdbc_append(totals, url, "DAILY_ROLLUP")
    # The read is split on the invoice day, a DATE the query exposes for it.
    march = (
        '(SELECT r.*, DATE(r."datetime_created") AS "day" FROM DAILY_ROLLUP r '
        'WHERE r."datetime_created" >= TIMESTAMP(\'2025-03-01 00:00:00\') '
        'AND r."datetime_created" < TIMESTAMP(\'2025-04-01 00:00:00\')) march'
    )
    return jdbc.jdbc_read(
        spark, url, march,
        partition_column='"day"',
        lower_bound="2025-03-01",
        upper_bound="2025-04-01",
        num_partitions=4,
    ).select(*ROLLUP_COLUMNS)


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the store's tables, load the stored detail table and ledger, and list them.

    One row per table: its name, partition column and row count after loading.
    """
    store = open_store(spark, tables_dir, "create")
    counts = [
        (name, partition, store.spark.table(store.name(name)).count())
        for name, partition in (
            ("invoice_table", "day"),
            ("invoice_aggregated_data_table", "day"),
            ("invoice_day_parts", "day"),
            ("file_ledger", None),
            ("quarantine", "batch_id"),
        )
    ]
    return spark.createDataFrame(counts, "table_name string, partitioned_by string, rows bigint")


def consume_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files recorded by a run over the pending files; a second run records none.

    Returns the ledger rows the first run added (one per consumed file
    identity); the second run over the same listing finds nothing pending.
    """
    store = open_store(spark, tables_dir, "consume", rollup=False)
    files, lines = _landing(spark, tables_dir)
    first = batch.run_pending(store, files, lines, on_error=batch.QUARANTINE, refresh_rollup=False)
    second = batch.run_pending(store, files, lines, on_error=batch.QUARANTINE, refresh_rollup=False)
    if second.batch_id is not None:
        raise RuntimeError("files were consumed twice")
    if first.batch_id is None:
        return store.ledger().where(F.lit(False)).select("path", "size_bytes", "modified_at", "batch_id")
    return store.ledger().where(F.col("batch_id") == first.batch_id).select("path", "size_bytes", "modified_at", "batch_id")


def _with_rollup(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Store corrected detail rows together with their rollup; returns the rows as written."""
    written = new_work_area(spark, f"{purpose}-rows")
    rows.write.parquet(written)
    rows = spark.read.parquet(written)
    store = InvoiceStore(spark, f"tillroll_{uuid.uuid4().hex[:12]}", new_work_area(spark, purpose)).create_tables()
    store.seed_detail(rows.select(*DETAIL_COLUMNS))
    store.rebuild_rollup()
    return rows


def settle_resent_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail table with one current row for each invoice, and a rollup of those rows."""
    detail, ledger = (read_table(spark, tables_dir, name) for name in ("invoice_detail", "file_ledger"))
    return _with_rollup(spark, corrections.settle_resent(detail, ledger), "settle")


def repair_venue_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail table with venue codes as the directory has them, and a rollup of those rows."""
    detail, venues = (read_table(spark, tables_dir, name) for name in ("invoice_detail", "venues"))
    return _with_rollup(spark, corrections.repair_venue_codes(detail, venues), "repair")


def recover_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected landing line, with its values if it could be repaired and loaded."""
    area = landing_area(spark, tables_dir, with_ledger=False)
    typed = validate.typed_rows(csv_lines.csv_scan(area))
    store = InvoiceStore(spark, f"tillroll_{uuid.uuid4().hex[:12]}", new_work_area(spark, "recover")).create_tables()
    rejects = typed.where(F.col("reason").isNotNull()).select("path", "line_no", "text", "reason")
    store.write_quarantine(rejects, "delivered")
    checked = batch.recover_quarantined(store, area, read_table(spark, tables_dir, "venues"))
    recovered = F.col("reason").isNull()
    amount = F.when(F.col("amount_status") == "ok", F.col("amount_value")).otherwise(F.lit(0.0))
    values = {"venue_id": F.col("venue_id"), "invoice_id": F.col("invoice_id"), "datetime_created": F.col("ts"), "amount": amount}
    return checked.select(
        "file_id",
        "line_no",
        F.col("first_reason").alias("reason"),
        recovered.alias("recovered"),
        *[F.when(recovered, value).alias(name) for name, value in values.items()],
    )
