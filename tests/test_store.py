"""Store writes and batch runs: overlapping batches, replays, failures, deletes."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from landing_rows import FILES, LINES
from pyspark.sql import functions as F

from tillroll.plans import batch
from tillroll.plans.store import InvoiceStore
from tillroll.plans.store_jobs import back_out_latest
from tillroll.session import new_work_area

HEADER = "venue_id,invoice_id,datetime_created,total"
# Two made-up deliveries whose time ranges overlap on 2021-01-01.
BATCH_1 = [HEADER, "v1,A,2021-01-01 09:00:00,10", "v1,B,2021-01-01 12:00:00,20"]
BATCH_2 = [HEADER, "v1,C,2021-01-01 11:00:00,5", "v1,D,2021-01-02 08:00:00,7"]


def _store(spark) -> InvoiceStore:
    return InvoiceStore(spark, f"t_{uuid.uuid4().hex[:10]}", new_work_area(spark, "test")).create_tables()


def _landing(spark, deliveries):
    files, lines = [], []
    for i, (path, content) in enumerate(deliveries):
        size = sum(len(x.encode()) + 1 for x in content)
        files.append((i + 1, path, size, dt.datetime(2021, 1, 3) + dt.timedelta(hours=i)))
        lines += [(i + 1, n + 1, t) for n, t in enumerate(content)]
    return spark.createDataFrame(files, FILES), spark.createDataFrame(lines, LINES)


def _assert_consistent(store):
    """Partial sums and rollup agree with the detail rows they summarise."""
    from tillroll.operators.rollup import daily_venue_totals
    from tillroll.plans.store import day_parts

    detail = store.detail()
    fresh_parts = sorted(tuple(r) for r in day_parts(detail).collect())
    stored_parts = sorted(tuple(r) for r in store.parts().select("venue_id", "datetime_created", "batch_id", "money", "day").collect())
    assert stored_parts == fresh_parts
    want = sorted((r.venue_id, r.datetime_created, r.amount) for r in daily_venue_totals(detail).collect())
    got = sorted((r.venue_id, r.datetime_created, r.amount) for r in store.rollup().collect())
    assert got == want


def _rollup(store):
    return sorted((r.venue_id, r.datetime_created.date().isoformat(), r.amount) for r in store.rollup().collect())


def test_overlapping_batches_replace_days(spark):
    store = _store(spark)
    files, lines = _landing(spark, [("/landing/t/invoices_20210101.csv", BATCH_1)])
    batch.run_pending(store, files, lines)
    files, lines = _landing(spark, [("/landing/t/invoices_20210101.csv", BATCH_1), ("/landing/t/invoices_20210102.csv", BATCH_2)])
    batch.run_pending(store, files, lines)
    assert _rollup(store) == [("v1", "2021-01-01", 35.0), ("v1", "2021-01-02", 7.0)]
    # A replay of the same listing finds nothing pending and changes nothing.
    assert batch.run_pending(store, files, lines).batch_id is None
    assert _rollup(store) == [("v1", "2021-01-01", 35.0), ("v1", "2021-01-02", 7.0)]
    assert store.detail().count() == 4 and store.ledger().count() == 2
    _assert_consistent(store)


def test_overlapping_batches_append_range(spark):
    store = _store(spark)
    files, lines = _landing(spark, [("/landing/t/invoices_20210101.csv", BATCH_1)])
    batch.run_pending(store, files, lines, mode=batch.APPEND_RANGE)
    files, lines = _landing(spark, [("/landing/t/invoices_20210101.csv", BATCH_1), ("/landing/t/invoices_20210102.csv", BATCH_2)])
    batch.run_pending(store, files, lines, mode=batch.APPEND_RANGE)
    # The second range starts at 11:00: it counts B again and misses A.
    assert _rollup(store) == [("v1", "2021-01-01", 25.0), ("v1", "2021-01-01", 30.0), ("v1", "2021-01-02", 7.0)]


@pytest.mark.parametrize("step", batch.STEPS[:-1])
def test_rerun_after_failure_converges(spark, step):
    deliveries = [("/landing/t/invoices_20210101.csv", BATCH_1), ("/landing/t/invoices_20210102.csv", BATCH_2)]
    files, lines = _landing(spark, deliveries)
    clean = _store(spark)
    batch.run_pending(clean, files, lines)
    broken = _store(spark)
    with pytest.raises(batch.StopAfter):
        batch.run_pending(broken, files, lines, stop_after=step)
    batch.run_pending(broken, files, lines)
    assert _rollup(broken) == _rollup(clean)
    assert sorted(map(tuple, broken.detail().drop("batch_id").collect())) == sorted(map(tuple, clean.detail().drop("batch_id").collect()))
    assert broken.ledger().count() == clean.ledger().count() == 2
    _assert_consistent(broken)


@pytest.mark.parametrize("step", batch.STEPS)
def test_new_file_after_a_failed_run_is_counted_once(spark, step):
    store = _store(spark)
    bad_line = "v1,X,not a time,1"
    first = ("/landing/t/invoices_20210101.csv", [*BATCH_1, bad_line])
    files, lines = _landing(spark, [first])
    with pytest.raises(batch.StopAfter):
        batch.run_pending(store, files, lines, on_error=batch.QUARANTINE, stop_after=step)
    files, lines = _landing(spark, [first, ("/landing/t/invoices_20210102.csv", BATCH_2)])
    batch.run_pending(store, files, lines, on_error=batch.QUARANTINE)
    assert _rollup(store) == [("v1", "2021-01-01", 35.0), ("v1", "2021-01-02", 7.0)]
    assert sorted(r.invoice_id for r in store.detail().collect()) == ["A", "B", "C", "D"]
    assert [r.text for r in store.quarantine().collect()] == [bad_line]
    assert store.ledger().count() == 2
    _assert_consistent(store)


def _stop_before_write(monkeypatch, store, number):
    """Let the store's write of the given number fail; returns whether it was reached."""
    real, seen = store._insert, []

    def insert(df, table, overwrite, **options):
        seen.append(table)
        if len(seen) == number:
            raise OSError("stopped by the test")
        real(df, table, overwrite, **options)

    monkeypatch.setattr(store, "_insert", insert)
    return seen


@pytest.mark.parametrize("number", range(1, 7))
def test_interrupted_back_out_is_completed(spark, monkeypatch, number):
    store = _store(spark)
    first = ("/landing/t/invoices_20210101.csv", BATCH_1)
    batch.run_pending(store, *_landing(spark, [first]))
    batch.run_pending(store, *_landing(spark, [first, ("/landing/t/invoices_20210102.csv", BATCH_2)]))
    with monkeypatch.context() as patch:
        _stop_before_write(patch, store, number)
        with pytest.raises(OSError):
            back_out_latest(store)
    back_out_latest(store)
    assert _rollup(store) == [("v1", "2021-01-01", 30.0)]
    assert [r.path for r in store.ledger().collect()] == [first[0]]
    _assert_consistent(store)


def _stop_during_write(monkeypatch, store, number):
    """Let the store's write of the given number fail halfway: old partitions gone, or half of the new rows there."""
    real, seen = store._insert, []

    def insert(df, table, overwrite, **options):
        seen.append(table)
        if len(seen) == number:
            if overwrite:
                key = "batch_id" if table == "quarantine" else "day"
                for row in df.select(F.col(key).cast("string")).distinct().collect():
                    store._drop_partitions(table, [f"{key} = '{row[0]}'"])
            else:
                real(df.where("pmod(hash(*), 2) = 0"), table, False)
            raise OSError("stopped by the test")
        real(df, table, overwrite, **options)

    monkeypatch.setattr(store, "_insert", insert)


@pytest.mark.parametrize("number", range(2, 8))
def test_back_out_stopped_during_a_write_loses_nothing(spark, monkeypatch, number):
    store = _store(spark)
    files = _landing(spark, [("/landing/t/invoices_20210101.csv", BATCH_1), ("/landing/t/invoices_20210102.csv", BATCH_2)])
    first = ("/landing/t/invoices_20210101.csv", BATCH_1)
    batch.run_pending(store, *_landing(spark, [first]))
    batch.run_pending(store, *files)
    with monkeypatch.context() as patch:
        _stop_during_write(patch, store, number)
        with pytest.raises(OSError):
            back_out_latest(store)
    # The next run completes the back-out, and the file that it freed is loaded again.
    batch.run_pending(store, *files)
    assert _rollup(store) == [("v1", "2021-01-01", 35.0), ("v1", "2021-01-02", 7.0)]
    assert store.detail().count() == 4 and store.ledger().count() == 2
    _assert_consistent(store)


def test_compaction_keeps_rows_and_batches(spark):
    store = _store(spark)
    deliveries = [(f"/landing/t/invoices_2021010{i}.csv", [*BATCH_1, f"v{i},X{i},2021-01-02 10:00:00,{i}"]) for i in range(1, 4)]
    results = batch.run_backlog(store, *_landing(spark, deliveries))
    rows = sorted(map(str, store.detail().collect()))
    assert {r.day.day: r["count"] for r in store.file_sizes().count().collect()} == {1: 3, 2: 3}
    assert sorted(day.day for day in store.compact()) == [1, 2]
    assert {r.day.day: r["count"] for r in store.file_sizes().count().collect()} == {1: 1, 2: 1}
    assert sorted(map(str, store.detail().collect())) == rows
    assert store.compact() == []
    store.delete_batch(results[1].batch_id)
    assert _rollup(store) == [("v1", "2021-01-01", 60.0), ("v1", "2021-01-02", 1.0), ("v3", "2021-01-02", 3.0)]
    _assert_consistent(store)


@pytest.mark.parametrize("number", range(1, 4))
def test_interrupted_delete_is_repaired_by_a_rerun(spark, monkeypatch, number):
    store = _store(spark)
    batch.run_pending(store, *_landing(spark, [("/landing/t/invoices_20210101.csv", BATCH_1)]))
    with monkeypatch.context() as patch:
        _stop_before_write(patch, store, number)
        with pytest.raises(OSError):
            store.delete_detail("invoice_id = 'A'")
    store.delete_detail("invoice_id = 'A'")
    assert _rollup(store) == [("v1", "2021-01-01", 20.0)]
    _assert_consistent(store)


def test_a_delete_writes_days_as_they_lie(spark, monkeypatch):
    store = _store(spark)
    batch.run_pending(store, *_landing(spark, [("/landing/t/invoices_20210101.csv", [*BATCH_1, *BATCH_2[1:]])]))
    real, written = store._insert, {}

    def insert(df, table, overwrite, dealt=False):
        written[table] = dealt
        real(df, table, overwrite, dealt)

    monkeypatch.setattr(store, "_insert", insert)
    store.delete_detail("invoice_id = 'A'")
    # The rows already lie by day, so they are not dealt out again.
    assert written["invoice_table"]
    assert sorted(r.invoice_id for r in store.detail().collect()) == ["B", "C", "D"]
    assert {r.day.day: r["count"] for r in store.file_sizes().count().collect()} == {1: 1, 2: 1}
    _assert_consistent(store)


def test_delete_of_all_untimed_rows_and_of_whole_days(spark):
    store = _store(spark)
    day = dt.datetime(2021, 1, 1, 9)
    rows = [("v1", "A", day, 1.0, "b"), ("v1", "B", None, 2.0, "b"), ("v2", "C", day + dt.timedelta(days=1), 3.0, "b")]
    store.seed_detail(spark.createDataFrame(rows, "venue_id string, invoice_id string, datetime_created timestamp_ntz, amount double, batch_id string"))
    store.rebuild_rollup()
    store.delete_detail("datetime_created is null or venue_id = 'v2'")
    assert [r.invoice_id for r in store.detail().collect()] == ["A"]
    for table in ("invoice_table", "invoice_day_parts", "invoice_aggregated_data_table"):
        assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {store.name(table)}").collect()] == ["day=2021-01-01"]
    _assert_consistent(store)


def test_retried_batch_writes_nothing_twice(spark):
    deliveries = [("/landing/t/invoices_20210101.csv", BATCH_1), ("/landing/t/invoices_20210102.csv", BATCH_2)]
    files, lines = _landing(spark, deliveries)
    one_run = _store(spark)
    batch.run_pending(one_run, files, lines)
    backlog = _store(spark)
    results = batch.run_backlog(backlog, files, lines, retry=0)
    assert len(results) == 3 and results[0].batch_id == results[1].batch_id
    assert _rollup(backlog) == _rollup(one_run)
    assert backlog.detail().count() == 4 and backlog.ledger().count() == 2


def test_batches_written_together_equal_single_ones(spark):
    bad_line = "v1,X,not a time,1"
    deliveries = [(f"/landing/t/invoices_2021010{i}.csv", [*BATCH_1, f"v{i},X{i},2021-01-0{i} 10:00:00,{i}"]) for i in range(1, 5)]
    deliveries += [("/landing/t/invoices_20210105.csv", [HEADER, bad_line]), ("/landing/t/invoices_20210106.csv", [])]
    landing = _landing(spark, deliveries)
    single, joint = _store(spark), _store(spark)
    wanted = batch.run_backlog(single, *landing, retry=1, on_error=batch.QUARANTINE)
    results = batch.run_backlog(joint, *landing, retry=1, together=100, on_error=batch.QUARANTINE)
    shown = [[(r.batch_id, r.days, r.staged_rows, r.rejected_rows, r.bounds) for r in found] for found in (wanted, results)]
    assert shown[0] == shown[1] and len(results) == 7
    for name in ("detail", "rollup", "quarantine"):
        assert sorted(map(str, getattr(joint, name)().collect())) == sorted(map(str, getattr(single, name)().collect()))
    assert joint.ledger().select("path", "batch_id").distinct().count() == joint.ledger().count() == 6
    # The last four batches left one file a day, not one each; each can still be backed out.
    files = {r.day.day: r["count"] for r in joint.file_sizes().count().collect()}
    assert max(files.values()) <= 3 and joint.bounds().count() == 6
    joint.delete_batch(results[3].batch_id)
    assert joint.ledger().count() == 5 and joint.detail().count() == 9
    _assert_consistent(joint)


def test_batches_written_together_are_taken_back_after_a_stop(spark, monkeypatch):
    store = _store(spark)
    landing = _landing(spark, [("/landing/t/invoices_20210101.csv", BATCH_1), ("/landing/t/invoices_20210102.csv", BATCH_2)])
    with monkeypatch.context() as patch:
        patch.setattr(store, "record_files", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            batch.run_backlog(store, *landing, together=2)
    assert store.detail().count() == 4
    store.settle_open_batches()
    assert store.detail().count() == 0
    batch.run_backlog(store, *landing, together=2)
    assert _rollup(store) == [("v1", "2021-01-01", 35.0), ("v1", "2021-01-02", 7.0)]
    _assert_consistent(store)


def test_strict_mode_fails_before_any_write(spark):
    store = _store(spark)
    files, lines = _landing(spark, [("/landing/t/invoices_20210101.csv", BATCH_1 + ["v1,X,not a time,1"])])
    with pytest.raises(batch.BatchRejected) as err:
        batch.run_pending(store, files, lines)
    assert [tuple(r) for r in err.value.report.collect()] == [("/landing/t/invoices_20210101.csv", "timestamp", 1)]
    assert store.detail().count() == 0 and store.rollup().count() == 0 and store.ledger().count() == 0
    batch.run_pending(store, files, lines, on_error=batch.QUARANTINE)
    assert store.detail().count() == 2 and store.quarantine().count() == 1


def test_delete_then_refresh_drops_empty_days(spark):
    store = _store(spark)
    files, lines = _landing(spark, [("/landing/t/invoices_20210101.csv", BATCH_1), ("/landing/t/invoices_20210102.csv", BATCH_2)])
    batch.run_pending(store, files, lines)
    days = store.delete_detail("invoice_id = 'D' OR amount < 6")
    store.replace_rollup_days(days)
    assert _rollup(store) == [("v1", "2021-01-01", 30.0)]
    assert store.delete_detail("invoice_id = 'D' OR amount < 6") == []
    assert store.detail().where(F.col("day") == dt.date(2021, 1, 2)).count() == 0
    _assert_consistent(store)


def test_backout_batch(spark):
    store = _store(spark)
    files, lines = _landing(spark, [("/landing/t/invoices_20210101.csv", BATCH_1)])
    batch.run_pending(store, files, lines)
    files, lines = _landing(spark, [("/landing/t/invoices_20210101.csv", BATCH_1), ("/landing/t/invoices_20210102.csv", BATCH_2)])
    second = batch.run_pending(store, files, lines)
    store.replace_rollup_days(store.delete_batch(second.batch_id))
    assert _rollup(store) == [("v1", "2021-01-01", 30.0)]
    assert store.ledger().count() == 1
    # The backed-out file is pending again and reloads to the same totals.
    batch.run_pending(store, files, lines)
    assert _rollup(store) == [("v1", "2021-01-01", 35.0), ("v1", "2021-01-02", 7.0)]
    _assert_consistent(store)
