"""The ingestion run: detect, stage, roll up and commit a batch of landing files.

A run takes the pending files of a landing area (eligible, identity not in the
ledger), parses and validates their lines once, and then writes in this
order: quarantine, detail rows, rollup, ledger. The ledger is last, so a run
that fails at any step leaves its files pending. The next run first takes back
what the failed one wrote, then loads all files pending by then, which converges
to the tables of a run without failure.

Two rollup modes exist:

* ``replace_days`` (default): every day the batch touches is recomputed from
  the whole detail table and replaced, so overlapping or late batches never
  leave partial totals;
* ``append_range``: the rows between the batch's earliest and latest invoice
  time (earlier batches included) are aggregated and appended, as the
  original job did. The first and last day come out partial and a replay
  appends again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillroll.operators import recovery, validate
from tillroll.operators.rollup import daily_venue_totals
from tillroll.operators.timeline import time_range
from tillroll.plans.store import LOAD, InvoiceStore
from tillroll.session import new_work_area
from tillroll.sources import csv_lines
from tillroll.sources.landing import LandingArea, archive_plan

REPLACE_DAYS = "replace_days"
APPEND_RANGE = "append_range"
FAIL = "fail"
QUARANTINE = "quarantine"
STEPS = ("quarantine", "detail", "rollup", "ledger")
BACKLOG_SCHEMA = "file_id bigint, path string, size_bytes bigint, modified_at timestamp_ntz"


class BatchRejected(Exception):
    """Raised in strict mode when a batch holds invalid lines; nothing was written.

    ``report`` lists every failing file and reason with its number of lines.
    """

    def __init__(self, batch_id: str, report: DataFrame):
        self.batch_id = batch_id
        self.report = report
        total = report.agg(F.count_distinct("path").alias("files"), F.sum("n").alias("lines")).first()
        super().__init__(f"batch {batch_id} rejected before any write: {total.lines} invalid lines in {total.files} files")


class StopAfter(Exception):
    """Raised to stop a run after a given step (to exercise recovery)."""


@dataclass
class BatchResult:
    batch_id: str | None
    files: list = field(default_factory=list)
    days: list = field(default_factory=list)
    staged_rows: int = 0
    rejected_rows: int = 0
    staged: DataFrame | None = None
    bounds: tuple | None = None
    rollup_rows: DataFrame | None = None


def batch_id_for(files: list) -> str:
    """Deterministic id of a set of file identities, so a rerun reuses it."""
    ident = sorted(f"{r.path}|{r.size_bytes}|{r.modified_at.isoformat()}" for r in files)
    return "b-" + hashlib.sha1("\n".join(ident).encode()).hexdigest()[:20]


def parse_batch(area: LandingArea, files: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """Typed and validated lines of the given files, parsed once and stored; rejected ones have their text.

    ``parts`` (``file_id, part``) may divide the files into parts that are read one at a time.
    """
    typed = validate.typed_rows(csv_lines.csv_scan(area, files))
    lines = typed.select(
        "file_id", "path", "line_no", F.when(F.col("reason").isNotNull(), F.col("text")).alias("text"),
        "venue_id", "invoice_id", "ts", "amount_status", "amount_value", "reason",
    )
    spark, folder = files.sparkSession, new_work_area(files.sparkSession, "parsed")
    if parts is None:
        lines.write.parquet(folder)
    else:
        lines = lines.join(F.broadcast(parts), "file_id")
        lines.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
    return spark.read.schema(lines.schema).parquet(folder)


def _summary() -> list[Column]:
    """Counts, time bounds and touched days of parsed lines (the days are few, one entry per calendar day)."""
    valid = F.col("reason").isNull()
    return [
        F.count_if(valid).alias("staged"),
        F.count_if(~valid).alias("rejected"),
        F.min(F.when(valid, F.col("ts"))).alias("lo"),
        F.max(F.when(valid, F.col("ts"))).alias("hi"),
        F.collect_set(F.when(valid, F.to_date("ts"))).alias("days"),
    ]


def reject_report(typed: DataFrame) -> DataFrame:
    """Failing files and reasons of a batch: ``path``, ``reason``, ``n`` lines."""
    return typed.where(F.col("reason").isNotNull()).groupBy("path", "reason").agg(F.count(F.lit(1)).alias("n"))


def run_batch(
    store: InvoiceStore,
    area: LandingArea,
    *,
    files: DataFrame | None = None,
    mode: str = REPLACE_DAYS,
    on_error: str = FAIL,
    use_ledger: bool = True,
    refresh_rollup: bool = True,
    parsed: DataFrame | None = None,
    processed_at: dt.datetime | None = None,
    stop_after: str | None = None,
) -> BatchResult:
    """Run one batch over ``files`` (default: the pending files of ``area``).

    ``parsed`` may hold the files' lines already typed by :func:`parse_batch`.
    """
    spark = store.spark
    if files is None:
        files = area.pending
    file_rows = files.select("file_id", "path", "size_bytes", "modified_at").collect()
    if not file_rows:
        return BatchResult(batch_id=None)
    batch_id = batch_id_for(file_rows)
    batch_files = spark.createDataFrame(file_rows, BACKLOG_SCHEMA)
    typed = parse_batch(area, batch_files) if parsed is None else parsed

    summary = typed.agg(*_summary()).first()
    if on_error == FAIL and summary.rejected:
        raise BatchRejected(batch_id, reject_report(typed))

    def step_done(step: str) -> None:
        if stop_after == step:
            raise StopAfter(step)

    # The range-append mode is not safe to repeat: what it appended cannot be told apart.
    recoverable = use_ledger and mode == REPLACE_DAYS
    run_id = store.log_start(batch_id, LOAD) if recoverable else None
    if summary.rejected:
        rejects = typed.where(F.col("reason").isNotNull()).select("path", "line_no", "text", "reason")
        store.write_quarantine(rejects, batch_id)
    step_done("quarantine")

    staged = validate.staged_rows(typed)
    bounds = (summary.lo, summary.hi)
    days = sorted(d for d in summary.days if d is not None)
    if mode == REPLACE_DAYS:
        store.replace_batch(staged, batch_id, days)
    else:
        store.append_detail(staged, batch_id)
    step_done("detail")

    rollup_rows = None
    if not refresh_rollup:
        pass
    elif mode == REPLACE_DAYS:
        store.replace_rollup_days(days)
    elif bounds[0] is not None:
        rollup_rows = daily_venue_totals(time_range(store.detail(), bounds[0], bounds[1])).checkpoint(eager=True)
        store.append_rollup(rollup_rows)
    step_done("rollup")

    if use_ledger:
        store.record_bounds(batch_id, len(file_rows), summary.staged, summary.rejected, len(days), bounds)
        store.record_files(batch_files, batch_id, processed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    if run_id:
        store.log_done(run_id, batch_id)
    step_done("ledger")
    return BatchResult(
        batch_id, file_rows, days, summary.staged, summary.rejected, staged=staged, bounds=bounds, rollup_rows=rollup_rows
    )


def run_pending(store: InvoiceStore, files: DataFrame, lines: DataFrame, **options) -> BatchResult:
    """Detect the pending files of a landing area against the store's ledger and run them as one batch."""
    store.settle_open_batches()
    area = LandingArea(files=files, lines=lines, ledger=store.ledger())
    return run_batch(store, area, **options)


def run_batches(
    store: InvoiceStore,
    files: list[Row],
    parsed: DataFrame,
    *,
    on_error: str = FAIL,
    processed_at: dt.datetime | None = None,
) -> list[BatchResult]:
    """Load several files, each as a batch of its own, writing each table once.

    Every batch has its own log, detail, quarantine, bounds and ledger rows, as if
    :func:`run_batch` had run for each file in turn, and can be backed out by itself. The
    days that any of them touches are recomputed once. ``parsed`` holds the files' lines.
    In strict mode, the batches before the first one with an invalid line are loaded.
    The results leave out the staged rows, which the detail table has under each batch's id.
    """
    spark = store.spark
    ids = {row.file_id: batch_id_for([row]) for row in files}
    found = {row.file_id: row for row in parsed.groupBy("file_id").agg(*_summary()).collect()}
    rejected = [place for place, row in enumerate(files) if row.file_id in found and found[row.file_id].rejected]
    if on_error == FAIL and rejected:
        before, first = files[: rejected[0]], files[rejected[0]].file_id
        if before:
            lines = parsed.where(F.col("file_id").isin([row.file_id for row in before]))
            run_batches(store, before, lines, processed_at=processed_at)
        raise BatchRejected(ids[first], reject_report(parsed.where(F.col("file_id") == first)))

    results = []
    for row in files:
        of_file = found.get(row.file_id)
        days = sorted(day for day in of_file.days if day is not None) if of_file else []
        counts = (of_file.staged, of_file.rejected) if of_file else (0, 0)
        bounds = (of_file.lo, of_file.hi) if of_file else (None, None)
        results.append(BatchResult(ids[row.file_id], [row], days, *counts, bounds=bounds))
    all_days = sorted({day for result in results for day in result.days})
    batch_files = spark.createDataFrame([(*row, ids[row.file_id]) for row in files], f"{BACKLOG_SCHEMA}, batch_id string")
    typed = parsed.join(F.broadcast(batch_files.select("file_id", "batch_id")), "file_id")

    runs = store.log_loads(list(ids.values()))
    if rejected:
        store.write_quarantine(typed.where(F.col("reason").isNotNull()).select("path", "line_no", "text", "reason", "batch_id"))
    store.replace_batches(validate.staged_rows(typed, "batch_id"), list(ids.values()), all_days)
    store.replace_rollup_days(all_days)
    store.record_all_bounds([(r.batch_id, 1, r.staged_rows, r.rejected_rows, len(r.days), *r.bounds) for r in results])
    store.record_files(batch_files, None, processed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    store.log_all_done(runs)
    return results


def run_backlog(
    store: InvoiceStore,
    files: DataFrame,
    lines: DataFrame,
    retry: int | None = None,
    together: int = 1,
    **options,
) -> list[BatchResult]:
    """Catch up on a backlog: one batch per pending file, oldest first (ties by path).

    The backlog's lines are parsed once. Up to ``together`` successive batches are written
    together (see :func:`run_batches`), which a long backlog needs: each write takes
    seconds, however small the file.
    ``retry`` names the position (0-based) of a batch that is run a second
    time right after it committed, as a retried task would: same batch id,
    same partitions rewritten, nothing written twice.
    """
    store.settle_open_batches()
    area = LandingArea(files=files, lines=lines, ledger=store.ledger())
    backlog = area.pending.select("file_id", "path", "size_bytes", "modified_at").orderBy("modified_at", "path").collect()
    if not backlog:
        return []
    groups: list[list[Row]] = []
    for i, row in enumerate(backlog):
        # The retried batch comes right before its retry.
        if not groups or len(groups[-1]) >= together or retry in (i, i - 1):
            groups.append([])
        groups[-1].append(row)
    parts = [(row.file_id, part) for part, group in enumerate(groups) for row in group]
    stored = parse_batch(
        area, store.spark.createDataFrame(backlog, BACKLOG_SCHEMA), store.spark.createDataFrame(parts, "file_id bigint, part int")
    )
    results = []
    for part, group in enumerate(groups):
        # Each file was pending when the backlog was listed; this run is the
        # only writer, so it is run as listed.
        parsed = stored.where(F.col("part") == part)
        if len(group) > 1:
            results += run_batches(store, group, parsed, **options)
            continue
        one = store.spark.createDataFrame(group, BACKLOG_SCHEMA)
        for _ in range(2 if retry is not None and group[0] is backlog[retry] else 1):
            results.append(run_batch(store, area, files=one, parsed=parsed, **options))
    return results


def recover_quarantined(store: InvoiceStore, area: LandingArea, venues: DataFrame) -> DataFrame:
    """Load the store's quarantined lines whose failing fields can be repaired; the rest stay.

    Returns every line that was in quarantine as :func:`tillroll.operators.recovery.recover_rejects`
    does. ``area`` gives the headers of the files; lines of files it no longer has stay in
    quarantine. Recovered lines leave it, so a second call loads nothing again.
    """
    store.settle_open_batches()
    waiting = store.quarantine()
    layouts = csv_lines.file_layouts(area).dropDuplicates(["path"])
    lines = csv_lines.csv_scan_lines(csv_lines.split_fields(waiting.drop("reason").join(layouts, "path")))
    checked = recovery.recover_rejects(validate.typed_rows(lines), venues).checkpoint()
    loaded = validate.staged_rows(checked.where(F.col("reason").isNull()))
    store.load_recovered(loaded.join(waiting, ["path", "line_no"]))
    return checked


def run_original_mode(store: InvoiceStore, files: DataFrame, lines: DataFrame) -> tuple[BatchResult, DataFrame]:
    """The original run: every eligible file, invalid rows quarantined, range rollup appended.

    No ledger is consulted or written; the returned plan says where each
    listed file is moved afterwards (files read go to the archive).
    """
    area = LandingArea(files=files, lines=lines, ledger=None)
    result = run_batch(
        store, area, files=area.manifest, mode=APPEND_RANGE, on_error=QUARANTINE, use_ledger=False
    )
    moves = archive_plan(area, pending=area.manifest)
    return result, moves


def refresh_preview(detail: DataFrame, staged: DataFrame, mode: str = REPLACE_DAYS, totals=daily_venue_totals) -> DataFrame:
    """Rollup rows a batch would write, computed without touching any table.

    ``replace_days``: the touched days recomputed over detail plus staged
    rows. ``append_range``: the rows between the staged bounds aggregated.
    ``totals`` sums the rows of each venue and day.
    """
    content = detail.select("venue_id", "invoice_id", "datetime_created", "amount").unionByName(
        staged.select("venue_id", "invoice_id", "datetime_created", "amount")
    )
    if mode == REPLACE_DAYS:
        days = staged.select(F.col("day").cast("timestamp_ntz").alias("datetime_created")).distinct()
        return totals(content).join(days, "datetime_created", "left_semi")
    lo, hi = staged.agg(F.min("datetime_created"), F.max("datetime_created")).first()
    if lo is None:
        return totals(content.where(F.lit(False)))
    return totals(time_range(content, lo, hi))

