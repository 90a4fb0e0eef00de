"""Rejected lines that are repaired and loaded; suspect amounts; forecasts."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from helpers import same_as_sql
from landing_rows import area
from pyspark.sql import functions as F

from tillroll.operators import amounts, forecast
from tillroll.plans import batch, detail_jobs
from tillroll.plans.store import InvoiceStore, day_parts
from tillroll.session import new_work_area

DETAIL = "venue_id string, invoice_id string, datetime_created timestamp_ntz, amount double, batch_id string"
PATH = "/landing/bar/invoices_20250320.csv"
UUID = "0b7738ca-e509-7a1d-78d8-1ff58c29449E"
# Made-up lines of one delivery: valid, repairable and hopeless ones.
LINES = [
    "venue_id,invoice_id,datetime_created,total",
    "000000001,A,2025-03-20 10:00:00,5",
    '000000001,B,2025-03-20 11:00:00,"1,250.00"',
    f'VEN-000000001,{UUID},20/03/2025 12:30:00,"€ 12,50"',
    "VEN-000000009,D,2025-03-20,1",
    "000000001,E,2025-03-20,1.2.3",
    "000000001,F,2025-03-20",
]


def _store_with_rejects(spark):
    landing = area(spark, {PATH: LINES})
    store = InvoiceStore(spark, f"t_{uuid.uuid4().hex[:10]}", new_work_area(spark, "test")).create_tables()
    loaded = batch.run_pending(store, landing.files, landing.lines, on_error=batch.QUARANTINE)
    return store, landing, spark.createDataFrame([("000000001",), (None,)], "venue_id string"), loaded.batch_id


def _state(store):
    stored = sorted(map(tuple, store.parts().select("venue_id", "batch_id", "money").collect()))
    assert stored == sorted(map(tuple, day_parts(store.detail()).select("venue_id", "batch_id", "money").collect()))
    invoices = sorted(row.invoice_id for row in store.detail().collect())
    return invoices, [row.amount for row in store.rollup().collect()], sorted(row.line_no for row in store.quarantine().collect())


def test_recovered_lines_are_loaded_once_and_leave_with_their_batch(spark):
    store, landing, venues, batch_id = _store_with_rejects(spark)
    checked = batch.recover_quarantined(store, landing, venues)
    assert {row.line_no: row.reason for row in checked.collect()} == {3: None, 4: None, 5: "venue_id", 6: "amount", 7: "malformed"}
    hexadecimal = UUID.replace("-", "")
    after = ([hexadecimal, "A", "B"], [1267.5], [5, 6, 7])
    assert _state(store) == after
    assert batch.recover_quarantined(store, landing, venues).count() == 3
    assert _state(store) == after
    store.delete_batch(batch_id)
    assert _state(store) == ([], [], [])


@pytest.mark.parametrize("step", ["append_detail", "replace_rollup_days", "log_done"])
def test_an_interrupted_recovery_is_taken_back(spark, monkeypatch, step):
    store, landing, venues, _ = _store_with_rejects(spark)

    def stop(*_args):
        raise InterruptedError(step)

    with monkeypatch.context() as patched:
        patched.setattr(store, step, stop)
        with pytest.raises(InterruptedError):
            store.load_recovered(
                store.quarantine().where("line_no = 3").selectExpr(
                    "*", "'000000001' venue_id", "'B' invoice_id", "timestamp_ntz'2025-03-20 11:00:00' datetime_created", "1250D amount"))
    store.settle_open_batches()
    assert _state(store) == (["A"], [5.0], [3, 4, 5, 6, 7])


def test_suspect_amounts_match_sql(spark, odd, sf001):
    for folder in (odd, sf001):
        same_as_sql(detail_jobs.suspect_amounts(spark, folder), folder, amounts.SUSPECT_AMOUNTS_SQL)


def test_suspect_amounts_by_hand(spark):
    usual = [("1", str(n), None, float(n), "b") for n in range(1, 5)]
    rows = [*usual, ("1", "x", None, -150.0, "b"), ("1", "x", None, -150.0, "b"), ("1", "y", None, 149.9, "b"), ("1", "z", None, 0.0, "b"),
            ("2", "few", None, 1.0, "b"), ("2", "few", None, 900.0, "b"), (None, "n", None, 1e9, "b")]
    got = amounts.suspect_amounts(spark.createDataFrame(rows, DETAIL), factor=37, min_invoices=7)
    # The fourth of seven sizes is 4.
    assert sorted((row.invoice_id, row.usual_amount) for row in got.collect()) == [("x", 4.0), ("x", 4.0), ("y", 4.0)]
    assert amounts.suspect_amounts(spark.createDataFrame([], DETAIL)).count() == 0


def test_forecast_by_hand(spark):
    def row(venue, day, amount):
        return (venue, "i", dt.datetime.fromisoformat(day), amount, "b")

    rows = [row("1", "2025-03-16 23:59:59", 8.0), row("1", "2025-01-20", 80.0), row("1", "2025-01-19 23:59:59", 1000.0),
            row("1", "2025-03-17", 5.0), row("1", "2025-03-24", 7.0), row("2", "2025-03-17", 5.0), row(None, "2025-03-16", 1.0),
            ("1", "i", None, 3.0, "b")]
    got = forecast.venue_week_forecast(spark.createDataFrame(rows, DETAIL), dt.date(2025, 3, 17))
    assert [tuple(r) for r in got.collect()] == [("1", 8.0, 11.0, 5.0)]


def test_forecast_beats_last_week(spark, sf001):
    error = F.abs(F.col("forecast") - F.col("actual")), F.abs(F.col("last_week") - F.col("actual"))
    ours, naive = detail_jobs.venue_week_forecast(spark, sf001).agg(*[F.median(e) for e in error]).first()
    assert ours <= naive
