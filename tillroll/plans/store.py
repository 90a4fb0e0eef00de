"""The stored tables of the ingestion job and their idempotent writes.

Seven catalog tables live in one database whose folder is the store's root:

* ``invoice_table``: detail rows, partitioned by ``day``; ``path`` and
  ``line_no`` trace a row back to its landing line (null for imported rows);
* ``invoice_aggregated_data_table``: the daily rollup, partitioned by ``day``;
* ``invoice_day_parts``: exact partial sums per (venue, day, batch), partitioned
  by ``day``. A refresh sums these instead of re-reading every detail row of
  the touched days; they are written wherever detail rows are;
* ``file_ledger``: files each committed batch consumed. Rows are only ever added: one with
  negative ``entries`` takes back as many earlier ones of the same file and batch;
* ``quarantine``: rejected lines with their reason, partitioned by ``batch_id``;
* ``batch_bounds``: row counts and earliest and latest invoice time of each loaded batch;
* ``batch_log``: when a batch's load or removal started and that it was completed,
  from which the next run clears up after one that was interrupted.

A new batch's rows are appended. All other changes replace whole days: their new content
is first stored beside the tables and logged, then put in place. An overwrite deletes
files before it adds new ones, so one that stops halfway loses rows; the next run puts
the stored content in place again. The rollup is recomputed for whole days, quarantine
partitions are keyed by batch, and a ledger commit adds only identities not yet
recorded. The partition of a day left without rows is dropped.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.values import day_of, midnight, money, ntz_literal
from tillroll.operators.rollup import daily_venue_totals
from tillroll.session import new_work_area
from tillroll.sources import folders

DETAIL_TABLE = "invoice_table"
ROLLUP_TABLE = "invoice_aggregated_data_table"
PARTS_TABLE = "invoice_day_parts"
LEDGER_TABLE = "file_ledger"
QUARANTINE_TABLE = "quarantine"
BOUNDS_TABLE = "batch_bounds"
LOG_TABLE = "batch_log"

# Entries of the batch log.
LOAD, REMOVE, REPLACE, RECOVER, DONE = "load", "remove", "replace", "recover", "done"
# Quarantine rows with this reason say that the line was loaded after all. They and the loaded
# rows carry the line's batch id followed by this mark and the id of the recovery.
RECOVERED = "recovered"
RECOVERY_MARK = "+recovered-"

DETAIL_COLUMNS = ["venue_id", "invoice_id", "datetime_created", "amount", "batch_id"]
ROLLUP_COLUMNS = ["venue_id", "datetime_created", "amount"]
LEDGER_COLUMNS = ["path", "size_bytes", "modified_at", "processed_at", "batch_id"]
# Small files of a day are merged into files of about this size.
FILE_BYTES = 128 << 20

_DDL = {
    DETAIL_TABLE: (
        "venue_id STRING, invoice_id STRING, datetime_created TIMESTAMP_NTZ, amount DOUBLE, "
        "batch_id STRING, path STRING, line_no BIGINT, day DATE",
        "day",
    ),
    ROLLUP_TABLE: ("venue_id STRING, datetime_created TIMESTAMP_NTZ, amount DOUBLE, day DATE", "day"),
    PARTS_TABLE: (
        "venue_id STRING, datetime_created TIMESTAMP_NTZ, batch_id STRING, money DECIMAL(38,4), day DATE",
        "day",
    ),
    LEDGER_TABLE: (
        "path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ, processed_at TIMESTAMP_NTZ, batch_id STRING, "
        "entries INT",
        None,
    ),
    QUARANTINE_TABLE: ("path STRING, line_no BIGINT, text STRING, reason STRING, batch_id STRING", "batch_id"),
    BOUNDS_TABLE: (
        "batch_id STRING, files BIGINT, staged_rows BIGINT, rejected_rows BIGINT, days BIGINT, "
        "earliest TIMESTAMP_NTZ, latest TIMESTAMP_NTZ",
        None,
    ),
    LOG_TABLE: ("run_id STRING, batch_id STRING, action STRING, work STRING", None),
}


class InvoiceStore:
    """Detail, rollup, ledger and quarantine tables of one ingestion job."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"not a plain database name: {database!r}")
        self.spark = spark
        self.database = database
        self.location = location
        # Overwrites replace only the partitions present in the written data.
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")

    # -- tables ------------------------------------------------------------

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create_tables(self) -> InvoiceStore:
        """Create the database and the tables if they do not exist yet."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        for table, (columns, partition) in _DDL.items():
            layout = f" PARTITIONED BY ({partition})" if partition else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet{layout}")
        return self

    def _read(self, table: str) -> DataFrame:
        # A write may come from another session (a streaming micro-batch runs
        # in a clone), so drop any cached file listing before reading.
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def detail(self) -> DataFrame:
        return self._read(DETAIL_TABLE)

    def rollup(self) -> DataFrame:
        return self._read(ROLLUP_TABLE)

    def parts(self) -> DataFrame:
        return self._read(PARTS_TABLE)

    def ledger(self) -> DataFrame:
        """Files of all committed batches that were not removed again."""
        return self._ledger_entries().drop("entries")

    def _ledger_entries(self) -> DataFrame:
        return self._read(LEDGER_TABLE).groupBy(LEDGER_COLUMNS).agg(F.sum("entries").alias("entries")).where("entries > 0")

    def bounds(self) -> DataFrame:
        """Row counts and time bounds of the batches in the ledger."""
        committed = self.ledger().select("batch_id").distinct()
        return self._read(BOUNDS_TABLE).dropDuplicates(["batch_id"]).join(committed, "batch_id", "left_semi")

    def folder(self) -> str:
        """The folder of the store's database."""
        return self.location or self.spark.catalog.getDatabase(self.database).locationUri

    def quarantine(self) -> DataFrame:
        """Rejected lines that were not recovered since."""
        stored = self._read(QUARANTINE_TABLE)
        recovered = stored.where(F.col("reason") == RECOVERED).select("path", "line_no", "text")
        return stored.where(F.col("reason") != RECOVERED).join(recovered, ["path", "line_no", "text"], "left_anti").select(stored.columns)

    # -- writes ------------------------------------------------------------

    def _insert(self, df: DataFrame, table: str, overwrite: bool, dealt: bool = False) -> None:
        columns, partition = _DDL[table]
        order = [c.split()[0] for c in columns.split(", ")]
        # Rebalance on the partition column: one writer per partition value,
        # with adaptive execution splitting a partition that is much larger.
        # Rows already ``dealt`` to their writers stay as they are.
        out = df.select(*order)
        if partition and not dealt:
            out = out.hint("rebalance", partition)
        out.write.insertInto(self.name(table), overwrite=overwrite)

    def seed_detail(self, rows: DataFrame) -> None:
        """Load an existing detail table (e.g. from an older loader) as the starting content."""
        self._insert(_with_lineage(rows).withColumn("day", day_of("datetime_created")), DETAIL_TABLE, overwrite=True)
        self._insert(day_parts(rows), PARTS_TABLE, overwrite=True)

    def append_detail(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Append rows by column name, without de-duplication (not replay-safe)."""
        if batch_id is not None:
            rows = rows.withColumn("batch_id", F.lit(batch_id))
        self._insert(_with_lineage(rows).withColumn("day", day_of("datetime_created")), DETAIL_TABLE, overwrite=False)
        self._insert(day_parts(rows), PARTS_TABLE, overwrite=False)

    def replace_batch(self, rows: DataFrame, batch_id: str, days: list | None = None) -> DataFrame:
        """Write a batch's detail rows so that a rerun of the batch changes nothing.

        Normally the rows are appended. If an earlier attempt of the same
        batch left rows behind (it failed before its ledger commit), the days
        it touched are rewritten as their other batches' rows plus this
        batch's rows. The check reads only the batch's day partitions and its
        ``batch_id`` column. ``days`` may give the batch's days when the
        caller already knows them. Returns the touched days (one row per day).
        """
        staged = rows.withColumns({"batch_id": F.lit(batch_id), "day": day_of("datetime_created")})
        if days is None:
            days = [r.day for r in staged.select("day").distinct().collect()]
        return self.replace_batches(staged, [batch_id], list(days))

    def replace_batches(self, rows: DataFrame, batch_ids: list[str], day_list: list) -> DataFrame:
        """Write the detail rows of several batches, named in ``batch_id``, as :meth:`replace_batch` does for one."""
        staged = _with_lineage(rows).select(*DETAIL_COLUMNS, "path", "line_no", day_of("datetime_created").alias("day"))
        if not day_list:
            return self.spark.createDataFrame([], "day date")
        current = self.detail()
        of_batches = F.col("batch_id").isin(batch_ids)
        leftover = current.where(F.col("day").isin(day_list) & of_batches)
        if leftover.limit(1).count() == 0:
            self._insert(staged, DETAIL_TABLE, overwrite=False)
            self._insert(day_parts(staged), PARTS_TABLE, overwrite=False)
        else:
            kept = current.where(F.col("day").isin(day_list) & ~of_batches)
            self._replace_days(kept.unionByName(staged), day_list, refresh_rollup=False)
        return self.spark.createDataFrame([(d,) for d in day_list], "day date")

    def delete_detail(self, predicate: str, refresh_rollup: bool = True) -> list:
        """Delete detail rows where ``predicate`` is true; returns the days that lost rows.

        Only partitions holding matching rows are rewritten, and those left without rows
        are dropped; a row where the predicate is null is kept. The rollup of these days
        is refreshed unless ``refresh_rollup`` is false. A delete that is interrupted
        has either changed nothing or is completed by the next change or run.
        """
        self._finish_replacements()
        pred = F.expr(predicate)
        current = self.detail()
        hit_days = [r.day for r in current.where(pred).select("day").distinct().collect()]
        if hit_days:
            remaining = current.where(_on_days(hit_days) & ~F.coalesce(pred, F.lit(False)))
            self._replace_days(remaining, hit_days, refresh_rollup, by_day=True)
        return hit_days

    def compact(self, file_bytes: int = FILE_BYTES) -> list:
        """Merge the small files that frequent runs leave in a day; returns the days merged.

        A day ends in as many files as ``file_bytes`` asks for, one at least. Days that
        have no more files than that are left alone, so a second call changes nothing.
        """
        self._finish_replacements()
        sizes = self.file_sizes().agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes")).collect()
        wanted = {r.day: max(1, math.ceil(r.bytes / file_bytes)) for r in sizes}
        merged = [r.day for r in sizes if r.files > wanted[r.day]]
        if merged:
            # One row for each calendar day.
            parts = self.spark.createDataFrame([(day, wanted[day]) for day in merged], "day date, parts int")
            rows = self.detail().alias("d").join(F.broadcast(parts).alias("p"), F.col("d.day").eqNullSafe(F.col("p.day")))
            part = F.pmod(F.xxhash64("d.venue_id", "d.invoice_id", "d.datetime_created"), F.col("parts"))
            content = rows.select("d.*", part.alias("part")).repartition("day", "part").drop("part")
            self._replace_days(content, merged, refresh_rollup=False, dealt=True)
        return merged

    def file_sizes(self):
        """The detail table's files with their ``bytes``, grouped by day."""
        files = self.detail().select("day", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
        return files.distinct().groupBy("day")

    def _replace_days(
        self, content: DataFrame, days: list, refresh_rollup: bool = True, dealt: bool = False, by_day: bool = False
    ) -> None:
        """Replace all detail rows of ``days`` by ``content``, and what is summed from them.

        Content that comes straight from the detail table is ``by_day`` already: it is
        written as it is read, without being dealt out again.
        The content is stored and logged before the tables change, so that an interrupted
        replacement can be repeated.
        """
        folder = new_work_area(self.spark, "days")
        content.write.parquet(folder)
        listed = [None if day is None else day.isoformat() for day in days]
        work = json.dumps({"folder": folder, "days": listed, "rollup": refresh_rollup, "dealt": dealt, "by_day": by_day})
        run_id = self.log_start(None, REPLACE, work)
        self._put_in_place(work)
        self.log_done(run_id, None)
        folders.remove_own_folder(self.spark, folder)

    def _put_in_place(self, work: str) -> None:
        todo = json.loads(work)
        days = [None if day is None else dt.date.fromisoformat(day) for day in todo["days"]]
        content = self.spark.read.schema(self.detail().schema).parquet(todo["folder"])
        left = {r.day for r in content.select("day").distinct().collect()}
        emptied = [day for day in days if day not in left]
        if todo["dealt"]:
            # Each stored file holds what one writer was dealt.
            self._insert(content.repartition("day", F.col("_metadata.file_path")), DETAIL_TABLE, overwrite=True, dealt=True)
        else:
            self._insert(content, DETAIL_TABLE, overwrite=True, dealt=todo.get("by_day", False))
        self._insert(day_parts(content), PARTS_TABLE, overwrite=True)
        for table in (DETAIL_TABLE, PARTS_TABLE):
            self._drop_days(table, emptied)
        if todo["rollup"]:
            self.replace_rollup_days(days)

    def delete_batch(self, batch_id: str) -> list:
        """Remove a batch's rows everywhere, its ledger entries last; returns the days it touched.

        The removal is logged before it starts, so :meth:`settle_open_batches` completes
        one that was interrupted.
        """
        run_id = self.log_start(batch_id, REMOVE)
        days = self._remove_batch(batch_id)
        self.log_done(run_id, batch_id)
        return days

    def load_recovered(self, rows: DataFrame) -> int:
        """Load quarantined lines that turned out to be valid, and take them out of quarantine.

        ``rows`` holds the quarantined ``path``, ``line_no``, ``text`` and ``batch_id`` with the
        detail values. Removing that batch removes these rows too. What an interrupted call
        wrote is taken back by :meth:`settle_open_batches`. Returns the number of rows loaded.
        """
        rows = rows.checkpoint()
        days = [r.day for r in rows.select(day_of("datetime_created").alias("day")).distinct().collect()]
        if not days:
            return 0
        run_id = self.log_start(None, RECOVER)
        marked = rows.withColumn("batch_id", F.concat("batch_id", F.lit(RECOVERY_MARK + run_id)))
        self._insert(marked.withColumn("reason", F.lit(RECOVERED)), QUARANTINE_TABLE, overwrite=False)
        self.append_detail(marked)
        self.replace_rollup_days(days)
        self.log_done(run_id, None)
        return rows.count()

    def _remove_batches(self, batches: str) -> list:
        """Remove the detail rows and quarantined lines of the batches that a predicate selects."""
        days = self.delete_detail(batches)
        listed = self._read(QUARANTINE_TABLE).where(batches).select("batch_id").distinct().collect()
        self._drop_partitions(QUARANTINE_TABLE, [f"batch_id = '{_quote(row.batch_id)}'" for row in listed])
        return days

    def _remove_batch(self, *batch_ids: str) -> list:
        listed = ", ".join(f"'{_quote(batch_id)}'" for batch_id in batch_ids)
        days = self._remove_batches(f"batch_id IN ({listed}) OR substring_index(batch_id, '{RECOVERY_MARK}', 1) IN ({listed})")
        recorded = self._ledger_entries().where(F.col("batch_id").isin(*batch_ids)).checkpoint(eager=True)
        if recorded.limit(1).count():
            self._insert(recorded.withColumn("entries", -F.col("entries")), LEDGER_TABLE, overwrite=False)
        return days

    # -- unfinished work -----------------------------------------------------

    def log_start(self, batch_id: str | None, action: str, work: str | None = None) -> str:
        """Log what is about to be done, to a batch or as described by ``work``; returns the id of this attempt."""
        run_id = uuid.uuid4().hex
        self._log(run_id, batch_id, action, work)
        return run_id

    def log_done(self, run_id: str, batch_id: str | None) -> None:
        self._log(run_id, batch_id, DONE)

    def log_loads(self, batch_ids: list[str]) -> dict[str, str]:
        """Log that several batches are about to be loaded; returns the id of each one's attempt."""
        runs = {batch_id: uuid.uuid4().hex for batch_id in batch_ids}
        self._log_all([(run_id, batch_id, LOAD, None) for batch_id, run_id in runs.items()])
        return runs

    def log_all_done(self, runs: dict[str, str]) -> None:
        self._log_all([(run_id, batch_id, DONE, None) for batch_id, run_id in runs.items()])

    def _log(self, run_id: str, batch_id: str | None, action: str, work: str | None = None) -> None:
        self._log_all([(run_id, batch_id, action, work)])

    def _log_all(self, entries: list[tuple]) -> None:
        self._insert(self.spark.createDataFrame(entries, _DDL[LOG_TABLE][0]).coalesce(1), LOG_TABLE, overwrite=False)

    def settle_open_batches(self) -> list[str]:
        """Clear up after interrupted runs; returns the batches whose removal was completed.

        Replaced days are put in place again. A load that never reached the ledger is taken
        back, so its files are pending again with whatever arrived since; so is an unfinished
        recovery of quarantined lines. The store has one writer at a time: call this only when
        no other run is at work.
        """
        self._finish_replacements()
        open_runs = self._open_runs().where(F.col("action") != REPLACE).collect()
        for run in open_runs:
            if run.action == RECOVER:
                self._remove_batches(f"endswith(batch_id, '{RECOVERY_MARK}{run.run_id}')")
                self.log_done(run.run_id, None)
        of_batches = [run for run in open_runs if run.action != RECOVER]
        if of_batches:
            known = self.ledger().where(F.col("batch_id").isin([run.batch_id for run in of_batches]))
            committed = {row.batch_id for row in known.select("batch_id").distinct().collect()}
            unwanted = {run.batch_id for run in of_batches if run.action == REMOVE or run.batch_id not in committed}
            if unwanted:
                self._remove_batch(*sorted(unwanted))
            self._log_all([(run.run_id, run.batch_id, DONE, None) for run in of_batches])
        return [run.batch_id for run in open_runs if run.action == REMOVE]

    def _finish_replacements(self) -> None:
        """Put the stored content of days in place whose replacement was interrupted."""
        for run in self._open_runs().where(F.col("action") == REPLACE).collect():
            self._put_in_place(run.work)
            self.log_done(run.run_id, None)

    def _open_runs(self) -> DataFrame:
        return (
            self._read(LOG_TABLE)
            .groupBy("run_id", "batch_id")
            .agg(
                F.min(F.when(F.col("action") != DONE, F.col("action"))).alias("action"),
                F.max("work").alias("work"),
                F.count_if(F.col("action") == DONE).alias("done"),
            )
            .where("done = 0")
        )

    def _drop_partitions(self, table: str, specs: list[str]) -> None:
        if specs:
            listed = ", ".join(f"PARTITION ({spec})" for spec in specs)
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {listed}")

    def _drop_days(self, table: str, days: list) -> None:
        """Drop the given day partitions; None stands for the rows without a time."""
        self._drop_partitions(table, ["day = null" if d is None else f"day = DATE'{d.isoformat()}'" for d in days])

    def rebuild_rollup(self, detail: DataFrame | None = None) -> None:
        """Recompute the whole rollup, from the stored partial sums or from ``detail``.

        The rollup is written from a different table than it reads, so the
        aggregate streams straight into the write.
        """
        if detail is None:
            totals = _totals_of_parts(self.parts())
        else:
            totals = daily_venue_totals(detail).withColumn("day", F.to_date("datetime_created"))
        self._insert(totals, ROLLUP_TABLE, overwrite=True)

    def replace_rollup_days(self, days: list) -> None:
        """Recompute the rollup of the given days from the full detail content.

        The days' partial sums (one row per venue and batch of the day) are
        summed again, so the refresh reads a small fraction of the detail rows
        and no row of other days; days left without rows are cleared.
        """
        days = [d for d in days if d is not None]
        if not days:
            return
        parts = self.parts().where(F.col("day").isin(days))
        totals = _totals_of_parts(parts)
        present = {r.day for r in parts.select("day").distinct().collect()}
        self._insert(totals, ROLLUP_TABLE, overwrite=True)
        self._drop_days(ROLLUP_TABLE, [d for d in days if d not in present])

    def append_rollup(self, rows: DataFrame) -> None:
        """Append rollup rows as they are (range-append mode; not replay-safe)."""
        self._insert(rows.withColumn("day", F.to_date("datetime_created")), ROLLUP_TABLE, overwrite=False)

    def record_files(self, files: DataFrame, batch_id: str | None, processed_at) -> None:
        """Commit consumed files to the ledger; identities already recorded are not added again.

        Without a ``batch_id``, the files name their batches themselves.
        """
        rows = files.select(
            "path", "size_bytes", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
            ntz_literal(processed_at).alias("processed_at"),
            F.col("batch_id") if batch_id is None else F.lit(batch_id).alias("batch_id"),
            F.lit(1).alias("entries"),
        ).dropDuplicates(["path", "size_bytes", "modified_at"])
        known = self.ledger().select("path", "size_bytes", "modified_at")
        new = rows.join(known, ["path", "size_bytes", "modified_at"], "left_anti")
        self._insert(new, LEDGER_TABLE, overwrite=False)

    def seed_ledger(self, ledger: DataFrame) -> None:
        """Load the ledger of earlier runs."""
        self._insert(
            ledger.select(
                "path", "size_bytes", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
                F.col("processed_at").cast("timestamp_ntz").alias("processed_at"), "batch_id", F.lit(1).alias("entries"),
            ),
            LEDGER_TABLE,
            overwrite=True,
        )

    def record_bounds(self, batch_id: str, files: int, staged: int, rejected: int, days: int, bounds: tuple) -> None:
        """Publish a batch's row counts and time bounds; they show once the batch is in the ledger."""
        self.record_all_bounds([(batch_id, files, staged, rejected, days, *bounds)])

    def record_all_bounds(self, rows: list[tuple]) -> None:
        """Publish several batches' counts and bounds, given in the table's order of columns."""
        self._insert(self.spark.createDataFrame(rows, _DDL[BOUNDS_TABLE][0]).coalesce(1), BOUNDS_TABLE, overwrite=False)

    def write_quarantine(self, rejects: DataFrame, batch_id: str | None = None) -> None:
        """Store rejected lines with their reasons, replacing the batches' partitions.

        Without a ``batch_id``, the lines name their batches themselves.
        """
        if batch_id is not None:
            rejects = rejects.withColumn("batch_id", F.lit(batch_id))
        self._insert(rejects, QUARANTINE_TABLE, overwrite=True)


def _on_days(days: list) -> Column:
    """Whether a row's day is one of ``days``; None stands for the rows without a time."""
    timed = F.col("day").isin([day for day in days if day is not None])
    return F.coalesce(timed, F.lit(None in days))


def _totals_of_parts(parts: DataFrame) -> DataFrame:
    """Rollup rows from partial sums: exact per venue and day, then the nearest double."""
    return (
        parts.groupBy("venue_id", "datetime_created")
        .agg(F.sum("money").cast("double").alias("amount"))
        .withColumn("day", F.to_date("datetime_created"))
    )


def day_parts(rows: DataFrame) -> DataFrame:
    """Exact partial sums of detail rows per venue, day and batch (timed rows only)."""
    return (
        rows.where(F.col("datetime_created").isNotNull())
        .groupBy("venue_id", midnight("datetime_created").alias("datetime_created"), "batch_id")
        .agg(F.sum(money("amount")).alias("money"))
        .withColumn("day", F.to_date("datetime_created"))
    )


def _with_lineage(rows: DataFrame) -> DataFrame:
    """Rows with the source ``path`` and ``line_no`` columns, null when unknown."""
    for name, kind in (("path", "string"), ("line_no", "bigint")):
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast(kind))
    return rows


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
