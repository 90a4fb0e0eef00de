"""The scheduled job: load what arrived in a landing folder into a store that lasts between runs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import validate
from tillroll.plans import batch
from tillroll.plans.store import InvoiceStore
from tillroll.sources import csv_lines, folders
from tillroll.sources.landing import LandingArea, archive_plan, read_landing_folder


def folder_rows(spark: SparkSession, landing: str) -> tuple[DataFrame, DataFrame]:
    """The valid rows of a real folder's eligible files, typed, and the invalid lines with their reasons.

    Both have the file's ``path`` and the ``line_no`` in it.
    """
    typed = validate.typed_rows(csv_lines.csv_scan(read_landing_folder(spark, landing)))
    rejects = typed.where("reason is not null").select("path", "line_no", "text", "reason")
    return validate.staged_rows(typed).drop("day"), rejects


@dataclass(frozen=True)
class RunSummary:
    """What one run did; the bounds are the earliest and latest invoice time it loaded."""

    batch_id: str | None = None
    files: int = 0
    staged_rows: int = 0
    rejected_rows: int = 0
    days_replaced: int = 0
    earliest: dt.datetime | None = None
    latest: dt.datetime | None = None
    files_archived: int = 0
    files_left: int = 0


def archive_consumed(store: InvoiceStore, landing: str, archive: str, listed: LandingArea | None = None) -> int:
    """Move landing files that the ledger knows to ``archive``; returns how many were moved.

    The ledger alone decides, so a run that stopped before or while it moved files leaves
    the rest to the next one. A file that was replaced since it was listed is not moved.
    """
    spark = store.spark
    area = listed or read_landing_folder(spark, landing)
    area = LandingArea(files=area.files, lines=area.lines, ledger=store.ledger())
    moves = archive_plan(area, pending=area.manifest.limit(0)).where("archived").join(area.files.drop("path"), "file_id")
    unchanged = {(path, size, modified) for path, size, modified in folders.list_files(spark, landing)}
    wanted = []
    for move in moves.collect():
        inside = move.path.removeprefix("/landing")
        if (inside, move.size_bytes, move.modified_at) in unchanged:
            wanted.append((landing.rstrip("/") + inside, archive.rstrip("/") + move.new_path.removeprefix("/archive")))
    folders.move_files(spark, wanted)
    return len(wanted)


def run_folder(
    store: InvoiceStore, landing: str, archive: str | None = None, most_files: int | None = None, **options
) -> RunSummary:
    """Load the landing folder's pending files as one batch, then archive what was consumed.

    A file is pending unless the ledger has its path, size and modification time, so new
    content under a known name is loaded too. ``most_files`` limits the batch to the oldest
    ones; ``options`` go to :func:`tillroll.plans.batch.run_batch`. Invalid lines are quarantined.

    Work that an interrupted run left is settled first. Files move to ``archive`` only after
    the ledger commit; without that folder they stay. A second run at the same time
    raises :class:`tillroll.sources.folders.FolderInUse`. A run without new files changes no table.
    """
    spark = store.spark
    with folders.sole_user(spark, store.folder()):
        store.settle_open_batches()
        area = read_landing_folder(spark, landing, store.ledger())
        files = area.pending
        if most_files is not None:
            files = files.orderBy("modified_at", "path").limit(most_files)
        result = batch.run_batch(store, area, files=files, **{"on_error": batch.QUARANTINE, **options})
        moved = archive_consumed(store, landing, archive, area) if archive else 0
        left = folders.count_files(spark, landing)
    earliest, latest = result.bounds or (None, None)
    return RunSummary(
        result.batch_id, len(result.files), result.staged_rows, result.rejected_rows, len(result.days), earliest, latest, moved, left
    )


def run_until_caught_up(store: InvoiceStore, landing: str, archive: str | None = None, most_files: int | None = None) -> list[RunSummary]:
    """Runs of at most ``most_files`` files each, oldest first, until none is pending."""
    runs = []
    while True:
        run = run_folder(store, landing, archive, most_files)
        if run.batch_id is None:
            return runs
        runs.append(run)
