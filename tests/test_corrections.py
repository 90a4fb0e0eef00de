"""Corrections of the stored history: against SQL on odd rows, and against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import same_as_sql

from tillroll.operators import corrections
from tillroll.plans import detail_jobs, landing_jobs, store_jobs

CASES = [
    (detail_jobs.venue_opening_gaps, corrections.VENUE_OPENING_GAPS_SQL),
    (detail_jobs.restated_month_totals, corrections.RESTATED_MONTH_TOTALS_SQL),
    (landing_jobs.missing_deliveries, corrections.MISSING_DELIVERIES_SQL),
    (store_jobs.settle_resent_invoices, corrections.SETTLED_INVOICES_SQL),
    (store_jobs.repair_venue_codes, corrections.REPAIRED_VENUE_CODES_SQL),
]
DETAIL = "venue_id string, invoice_id string, datetime_created timestamp_ntz, amount double, batch_id string"
LEDGER = "batch_id string, path string, processed_at timestamp_ntz"
MAY, JUNE = dt.datetime(2024, 5, 31, 23, 59), dt.datetime(2024, 6, 1)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, odd, sf001, job, sql):
    for folder in (odd, sf001):
        same_as_sql(job(spark, folder), folder, sql)


def rows(frame) -> list[tuple]:
    return sorted((tuple(row) for row in frame.collect()), key=str)


def test_invoices_before_the_opening_day(spark):
    detail = spark.createDataFrame(
        [("1", "a", MAY, 2.0, "b"), ("1", "a", MAY, 2.0, "b"), ("1", "b", JUNE, 9.0, "b"), ("2", "c", MAY, 1.0, "b"),
         ("3", "d", MAY, 1.0, "b"), (None, "e", MAY, 1.0, "b"), ("1", "f", None, 1.0, "b")], DETAIL)
    venues = spark.createDataFrame([("1", "Bar", JUNE.date()), ("2", "Inn", None)], "venue_id string, venue_name string, opened_on date")
    assert rows(corrections.venue_opening_gaps(detail, venues)) == [("1", "Bar", JUNE.date(), MAY, 1, 2, 4.0)]


def test_totals_then_and_now(spark):
    detail = spark.createDataFrame(
        [("1", "a", MAY, 2.0, "early"), ("1", "b", MAY, 3.0, "late"), ("1", "c", JUNE, 50.0, "late"),
         ("2", "d", MAY, 4.0, "unlisted"), ("3", "e", MAY, 5.0, "early")], DETAIL)
    ledger = spark.createDataFrame([("early", "p", JUNE), ("early", "p", JUNE), ("early", "p", dt.datetime(2024, 7, 1)),
                                    ("late", "q", dt.datetime(2024, 6, 2))], LEDGER)
    got = corrections.restated_totals(detail, ledger, dt.date(2024, 5, 1), JUNE)
    assert rows(got) == [("1", 1, 2.0, 5.0), ("2", 1, None, 4.0)]


def test_days_without_a_delivery(spark):
    names = ["a/invoices_20240501", "a/invoices_20240504", "a/invoices_20240230", "b/invoices_20240506", "a/other_20240502"]
    files = spark.createDataFrame([(f"/landing/{name}.csv",) for name in names], "path string")
    ledger = spark.createDataFrame([("x", "/landing/a/invoices_20240501.csv", JUNE)], LEDGER)
    assert rows(corrections.missing_deliveries(files, ledger)) == [
        ("a", dt.date(2024, 5, 2), dt.date(2024, 5, 3), 2, False),
        ("a", dt.date(2024, 5, 5), dt.date(2024, 5, 6), 2, True),
    ]


def test_one_row_for_each_invoice(spark):
    detail = spark.createDataFrame(
        [("1", "a", MAY, 2.0, "new"), ("1", "a", JUNE, 7.0, "zz-unlisted"), ("1", "a", None, 9.0, "new"), ("2", "a", MAY, 1.0, "new"),
         (None, "a", MAY, 3.0, "new"), ("1", None, MAY, 4.0, "new"), ("1", None, MAY, 4.0, "new")], DETAIL)
    ledger = spark.createDataFrame([("new", "p", JUNE)], LEDGER)
    settled = corrections.settle_resent(detail, ledger)
    assert rows(settled) == sorted(
        [("1", "a", MAY, 2.0, "new", 2), ("2", "a", MAY, 1.0, "new", 0), (None, "a", MAY, 3.0, "new", 0),
         ("1", None, MAY, 4.0, "new", 0), ("1", None, MAY, 4.0, "new", 0)], key=str)
    again = corrections.settle_resent(settled.drop("dropped_rows"), ledger)
    assert again.where("dropped_rows > 0").count() == 0


def test_venue_codes_regain_their_zeros(spark):
    want = {"1148.0": "001148", "1148": "001148", "001148": "001148", "7": "7", "7.0": "7.0", "nan": None, "NaN": "NaN",
            "1148.00": "1148.00", " 1148": " 1148", "5": "5", None: None, "0.0": "000", "1148.0\n": "1148.0\n"}
    detail = spark.createDataFrame([(code, "a", MAY, 1.0, "b") for code in want], DETAIL)
    venues = spark.createDataFrame([("001148",), ("07",), ("007",), ("000",), ("Inn",)], "venue_id string")
    repaired = corrections.repair_venue_codes(detail, venues)
    assert {row.stored_venue_id: row.venue_id for row in repaired.collect()} == want
