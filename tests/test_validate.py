"""Validation: first failing reason, conformed rows, per-file report, laws."""

from __future__ import annotations

import datetime as dt

from landing_rows import area
from pyspark.sql import functions as F

from tillroll.operators import validate
from tillroll.plans import landing_jobs
from tillroll.sources import csv_lines

HEADER = "venue_id,invoice_id,datetime_created,total"
# Made-up dirty rows: one per kind of value the loader meets.
DIRTY = [
    HEADER,
    "007,A,2021-01-01 10:00:00,10.50",
    "007,B,2021-01-01,",
    "007,C,01/02/2021,NA",
    ",D,2021-01-01 11:00:00,-3",
    "8,E,2021-01-01T23:30:00-02:00,1e3",
    "8,F,2021-01-01,abc",
    "8,G,2021-02-30,1",
    "8,H,,1",
    "1234567890123,I,2021-01-01,1",
    "8,J,2021-01-01,1," ,
    "8," + "K" * 33 + ",2021-01-01,1",
]


def test_dirty_values(spark):
    a = area(spark, {"/landing/t/invoices_20210101.csv": DIRTY})
    typed = validate.typed_rows(csv_lines.csv_scan(a))
    reasons = {r.line_no: r.reason for r in validate.quarantine_rejects(typed).collect()}
    assert reasons == {7: "amount", 8: "timestamp", 9: "timestamp", 10: "venue_id", 11: "malformed", 12: "invoice_id"}
    rows = {r.invoice_id: (r.venue_id, r.datetime_created, r.amount) for r in validate.conform_schema(typed).collect()}
    assert rows == {
        "A": ("007", dt.datetime(2021, 1, 1, 10), 10.5),
        "B": ("007", dt.datetime(2021, 1, 1), 0.0),
        "C": ("007", dt.datetime(2021, 1, 2), 0.0),
        "D": (None, dt.datetime(2021, 1, 1, 11), -3.0),
        "E": ("8", dt.datetime(2021, 1, 2, 1, 30), 1000.0),
    }
    assert sum(v[2] for v in rows.values()) == 1007.5
    (summary,) = validate.reject_summary(a.manifest, typed).collect()
    assert (summary.data_lines, summary.valid, summary.malformed, summary.bad_timestamp, summary.bad_amount,
            summary.long_venue, summary.long_invoice, summary.missing_amount) == (11, 5, 1, 2, 1, 1, 1, 2)
    filled = {r.line_no: (r.amount, r.filled) for r in validate.fill_missing_amounts(csv_lines.csv_scan(a)).collect()}
    assert 7 not in filled and filled[3] == (0.0, True) and filled[2] == (10.5, False)


def test_lines_are_typed_once_where_they_are_read(spark):
    a = area(spark, {"/landing/t/invoices_20210101.csv": DIRTY})
    plan = validate.typed_rows(csv_lines.csv_scan(a))._jdf.queryExecution().executedPlan().toString()
    generator = next(line for line in plan.splitlines() if "Generate inline" in line)
    # The pattern of a time is matched before, where its result is shared.
    assert "RLIKE" not in generator and "RLIKE" in plan
    # Lines find their file's header without being dealt out by file.
    line_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "BroadcastHashJoin" in line_join


def test_laws_on_tables(spark, odd):
    # Valid plus rejected lines equal the data lines; report and rows agree.
    summary = landing_jobs.reject_summary(spark, odd)
    totals = summary.agg(*[F.sum(c).alias(c) for c in
                           ["data_lines", "valid", "malformed", "bad_timestamp", "bad_amount", "long_venue", "long_invoice"]]).first()
    assert totals.valid + totals.malformed + totals.bad_timestamp + totals.bad_amount + totals.long_venue + totals.long_invoice == totals.data_lines
    assert landing_jobs.conform_schema(spark, odd).count() == totals.valid
    assert landing_jobs.quarantine_rejects(spark, odd).count() == totals.data_lines - totals.valid
    conformed = landing_jobs.conform_schema(spark, odd)
    assert conformed.where(F.col("datetime_created").isNull() | F.col("amount").isNull()).count() == 0
    assert conformed.where((F.char_length("venue_id") > 12) | (F.char_length("invoice_id") > 32)).count() == 0
    ok_sum = landing_jobs.cast_amount(spark, odd).where("status = 'ok'").agg(F.sum("amount")).first()[0]
    filled_sum = landing_jobs.fill_missing_amount(spark, odd).agg(F.sum("amount")).first()[0]
    assert abs(ok_sum - filled_sum) < 1e-6


def test_strict_check_and_bounds(spark, sf001):
    check = landing_jobs.strict_batch_check(spark, sf001).first()
    bounds = landing_jobs.pending_batch_bounds(spark, sf001).first()
    staged = landing_jobs.stage_rows(spark, sf001)
    assert check.files == bounds.files == landing_jobs.pending_files(spark, sf001).count()
    assert bounds.rows == staged.count() == check.data_lines - check.rejected
    assert check.outcome == ("fail" if check.rejected else "ok")
    lo, hi = staged.agg(F.min("datetime_created"), F.max("datetime_created")).first()
    assert (bounds.first_created, bounds.last_created) == (lo, hi)


def test_reject_by_team_adds_up(spark, odd):
    by_team = landing_jobs.reject_by_team(spark, odd)
    summary = landing_jobs.reject_summary(spark, odd)
    per_team = {
        r.team: r.n for r in summary.groupBy("team").agg((F.sum("data_lines") - F.sum("valid")).alias("n")).collect()
    }
    got = {r.team: r.n for r in by_team.groupBy("team").agg(F.sum("lines").alias("n")).collect()}
    assert got == {t: n for t, n in per_team.items() if n}
    reasons = {(r.team, r.reason): r.lines for r in by_team.collect()}
    rejects = landing_jobs.quarantine_rejects(spark, odd).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in rejects} == {
        reason: sum(n for (t, rr), n in reasons.items() if rr == reason) for (_, reason) in reasons
    }


def test_late_arrivals_and_touched_days_brute_force(spark, sf001):
    import collections
    import os

    from helpers import duck

    staged = landing_jobs.stage_rows(spark, sf001).collect()
    pending = {r.path: r.file_id for r in landing_jobs.pending_files(spark, sf001).collect()}
    per_file = collections.defaultdict(list)
    for r in staged:
        per_file[r.path].append(r.day)
    for r in landing_jobs.late_arrivals(spark, sf001).collect():
        days = per_file.get(r.path, [])
        digits = os.path.basename(r.path)[len("invoices_"):-len(".csv")]
        try:
            file_date = dt.date(int(digits[:4]), int(digits[4:6]), int(digits[6:]))
        except ValueError:
            file_date = None
        assert r.file_id == pending[r.path] and r.file_date == file_date and r.rows == len(days)
        assert r.late_rows == (sum(d < file_date for d in days) if file_date else 0)
        assert r.early_rows == (sum(d > file_date for d in days) if file_date else 0)
        assert (r.oldest_day, r.newest_day) == ((min(days), max(days)) if days else (None, None))
    history = dict(duck(sf001, "SELECT CAST(datetime_created AS DATE), COUNT(*) FROM invoice_detail "
                               "WHERE datetime_created IS NOT NULL GROUP BY 1"))
    batch_days = collections.Counter(r.day for r in staged)
    got = {r.day: (r.batch_rows, r.history_rows) for r in landing_jobs.touched_days(spark, sf001).collect()}
    assert got == {d: (n, history.get(d, 0)) for d, n in batch_days.items()}


def test_union_by_name_brute_force(spark, odd):
    import csv
    import io

    from tillroll.sources.landing import LandingArea
    from tillroll.sources.tables import read_table

    a = LandingArea(read_table(spark, odd, "landing_files"), read_table(spark, odd, "landing_lines"))
    eligible = {r.file_id for r in a.manifest.collect()}
    lines = sorted((r.file_id, r.line_no, r.text) for r in a.lines.collect() if r.file_id in eligible)
    names, want = {}, {}
    columns = ["venue_id", "invoice_id", "datetime_created", "total", "amount", "note"]
    for fid, n, text in lines:
        if n == 1:
            names[fid] = text.split(",")
            continue
        if text == "":
            continue
        fields = next(csv.reader(io.StringIO(text)))
        if len(fields) != len(names[fid]):
            continue
        row = dict(zip(names[fid], fields))
        want[(fid, n)] = tuple((row.get(c) or None) for c in columns)
    got = {(r.file_id, r.line_no): tuple(r)[2:] for r in landing_jobs.union_by_name(spark, odd).collect()}
    assert got == want
