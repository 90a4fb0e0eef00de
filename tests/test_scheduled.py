"""The scheduled job on real folders, with deliveries made up for the tests."""

from __future__ import annotations

import os
import uuid

import pytest

from tillroll.plans import batch, scheduled
from tillroll.plans.store import InvoiceStore
from tillroll.sources import folders
from tillroll.sources.landing import read_landing_folder

HEADER = "venue_id,invoice_id,datetime_created,total\n"


def deliver(root: str, name: str, text: str, modified: int) -> None:
    path = f"{root}/landing/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as out:
        out.write(text)
    os.utime(path, (modified, modified))


@pytest.fixture
def store(spark, scratch_dir) -> InvoiceStore:
    return InvoiceStore(spark, f"t_{uuid.uuid4().hex[:10]}", f"{scratch_dir}/store").create_tables()


def totals(store: InvoiceStore) -> dict:
    return {(r.venue_id, r.datetime_created.day): r.amount for r in store.rollup().collect()}


def test_runs_load_new_files_and_archive_them(store, scratch_dir):
    landing, archive = f"{scratch_dir}/landing", f"{scratch_dir}/archive"
    deliver(scratch_dir, "t 1/invoices_20250301.csv", HEADER + "a,1,2025-03-01 10:00:00,5\nb,2,never,1\n", 1_000)
    deliver(scratch_dir, "t 1/invoices_20250302.csv", "", 2_000)
    deliver(scratch_dir, "t 1/notes.csv", HEADER, 1_000)
    run = scheduled.run_folder(store, landing, archive)
    assert (run.files, run.staged_rows, run.rejected_rows, run.days_replaced) == (2, 1, 1, 1)
    assert (run.files_archived, run.files_left) == (2, 1) and run.earliest == run.latest
    assert sorted(path for path, *_ in folders.list_files(store.spark, archive)) == [
        "/t 1/invoices_20250301.csv", "/t 1/invoices_20250302.csv",
    ]
    # Without new files, nothing changes; the same name with new content is loaded and kept beside the old file.
    assert scheduled.run_folder(store, landing, archive) == scheduled.RunSummary(files_left=1)
    deliver(scratch_dir, "t 1/invoices_20250301.csv", HEADER + "a,3,2025-03-01 11:00:00,7\r\n", 3_000)
    assert scheduled.run_folder(store, landing, archive).staged_rows == 1
    assert totals(store) == {("a", 1): 12.0}
    assert len(folders.list_files(store.spark, archive)) == 3
    assert sorted((r.files, r.staged_rows, r.rejected_rows) for r in store.bounds().collect()) == [(1, 1, 0), (2, 1, 1)]


def test_only_pending_files_are_read(store, scratch_dir):
    landing = f"{scratch_dir}/landing"
    deliver(scratch_dir, "t/invoices_20250301.csv", HEADER + "a,1,2025-03-01 10:00:00,5\n", 1_000)
    scheduled.run_folder(store, landing)
    deliver(scratch_dir, "t/invoices_20250302.csv", HEADER + "a,2,2025-03-01 12:00:00,2\n", 2_000)
    area = read_landing_folder(store.spark, landing, store.ledger())
    assert [(r.line_no, r.text[:3]) for r in area.lines.orderBy("line_no").collect()] == [(1, "ven"), (2, "a,2")]
    assert area.files.count() == 2
    # A loaded file that is not archived stays, and counts as left.
    assert scheduled.run_folder(store, landing).files_left == 2
    assert read_landing_folder(store.spark, landing, store.ledger()).lines.isEmpty()


@pytest.mark.parametrize("step", batch.STEPS)
def test_a_stopped_run_is_made_good(store, scratch_dir, step):
    landing, archive = f"{scratch_dir}/landing", f"{scratch_dir}/archive"
    deliver(scratch_dir, "t/invoices_20250301.csv", HEADER + "a,1,2025-03-01 10:00:00,5\n", 1_000)
    with pytest.raises(batch.StopAfter):
        scheduled.run_folder(store, landing, archive, stop_after=step)
    assert folders.list_files(store.spark, archive) == []
    deliver(scratch_dir, "t/invoices_20250302.csv", HEADER + "a,2,2025-03-01 12:00:00,2\n", 2_000)
    assert scheduled.run_folder(store, landing, archive).files_archived == 2
    assert totals(store) == {("a", 1): 7.0} and store.detail().count() == 2


def processes_time(spark) -> int:
    """Time used by processes that Spark's driver started, in clock ticks."""
    with open(f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/stat") as stat:
        fields = stat.read().rsplit(")", 1)[1].split()
    return int(fields[13]) + int(fields[14])


def test_listing_and_moving_many_files(spark, scratch_dir):
    for number in range(300):
        deliver(scratch_dir, f"t{number % 3}/deep/{number}.csv", "x" * (number % 2), 1_000)
    before = processes_time(spark)
    listed = folders.list_files(spark, f"{scratch_dir}/landing")
    # No process is started for each file.
    assert processes_time(spark) - before < 10
    assert len({path for path, *_ in listed}) == 300 and sum(size for _, size, _ in listed) == 150
    assert folders.list_files(spark, f"{scratch_dir}/landing/t1/deep/1.csv") == [("", 1, listed[0][2])]
    source, target = f"{scratch_dir}/landing/t0/deep", f"{scratch_dir}/moved/a.csv"
    folders.move_files(spark, [(f"{source}/0.csv", target), (f"{source}/3.csv", target)])
    assert sorted((path, size) for path, size, _ in folders.list_files(spark, f"{scratch_dir}/moved")) == [("/a.csv", 0), ("/a.csv.2", 1)]


def test_a_second_writer_is_kept_out(store, scratch_dir):
    with folders.sole_user(store.spark, store.folder()):
        with pytest.raises(folders.FolderInUse):
            scheduled.run_folder(store, f"{scratch_dir}/landing")
    assert scheduled.run_folder(store, f"{scratch_dir}/landing").batch_id is None
