"""Typing of invoice text: CSV fields, timestamps, amounts, identifiers."""

from __future__ import annotations

import csv
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.csv_text import csv_fields, csv_value
from tillroll.functions.values import amount_status, amount_decimal, money, parse_invoice_time


def _split(spark, lines):
    df = spark.createDataFrame([(t,) for t in lines], "text string")
    fields = csv_fields("text")
    out = df.select(F.transform(fields, csv_value).alias("v")).collect()
    return [r.v for r in out]


def test_csv_fields_quoting(spark):
    lines = ['a,b,c', ',a', 'a,b,', '"x,y","say ""hi""",z', '"","",""', '"a"b"']
    got = _split(spark, lines)
    assert got[0] == ["a", "b", "c"]
    assert got[1] == [None, "a"]
    assert got[2] == ["a", "b", None]
    assert got[3] == ["x,y", 'say "hi"', "z"]
    assert got[4] == [None, None, None]
    assert got[5] == ['"a"b"']


def test_csv_fields_long_free_text(spark):
    line = "1,A," + '"' + "note, with comma " * 800 + '"'
    (got,) = _split(spark, [line])
    assert len(got) == 3 and got[2].startswith("note, with comma") and len(got[2]) == len("note, with comma ") * 800


field_text = st.text(alphabet=st.sampled_from(list('ab ,"é1')), max_size=6)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(field_text, min_size=1, max_size=5), min_size=1, max_size=8))
def test_csv_fields_round_trip(spark, rows):
    # Lines written by Python's csv writer parse back to the same fields.
    lines = []
    for row in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(row)
        lines.append(buf.getvalue())
    got = _split(spark, lines)
    for row, fields in zip(rows, got):
        assert fields == [v if v != "" else None for v in row]


def _times(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    return [r.ts for r in df.select(parse_invoice_time("raw").alias("ts")).collect()]


def test_parse_timestamp_accepted_forms(spark):
    got = _times(spark, [
        "2025-03-01", "2025-03-01 10:00:00", "2025-03-01T10:00:00", "2025-03-01 10:00:00.5",
        "2025-03-01T23:30:00-02:00", "2025-03-01T10:00:00Z", "2025-03-01T10:00:00.123456+05:30",
        "03/02/2025", "03/02/2025 10:11:12",
    ])
    assert got == [
        dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 1, 10),
        dt.datetime(2025, 3, 1, 10, 0, 0, 500000), dt.datetime(2025, 3, 2, 1, 30), dt.datetime(2025, 3, 1, 10),
        dt.datetime(2025, 3, 1, 4, 30, 0, 123456), dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 2, 10, 11, 12),
    ]


def test_parse_timestamp_rejects(spark):
    bad = ["2025-02-30", "2025-03-01 24:00:00", "2025-03-01 10:60:00", "2025-03-01 10:00:60", "31/12/2025",
           "", None, "abc", "2025-03-01 10:00", "2025-3-1", "2025-03-01T10:00:00.1234567", " 2025-03-01",
           "2025-03-01Z", "13/01/2025"]
    assert _times(spark, bad) == [None] * len(bad)


def test_parse_timestamp_same_instant(spark):
    # One instant in different accepted forms gives one value.
    got = set(_times(spark, ["2025-03-02 01:30:00", "2025-03-02T01:30:00Z", "2025-03-01T23:30:00-02:00",
                             "2025-03-02T03:30:00.000+02:00", "03/02/2025 01:30:00"]))
    assert got == {dt.datetime(2025, 3, 2, 1, 30)}


def test_amount_status(spark):
    raw = ["10.50", "", "NA", " 12 ", "1e3", "-3", "1,250.00", "inf", "1d", "€12.50", ".5", "NaN",
           None, "99999999999999.9999", "99999999999999.99999", "1.00005", "-1.00005", "nan", "None", "abc"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    rows = df.select(amount_status("raw").alias("s"), amount_decimal("raw").cast("double").alias("a")).collect()
    status = [r.s for r in rows]
    assert status == ["ok", "missing", "missing", "ok", "ok", "ok", "invalid", "invalid", "invalid", "invalid",
                      "ok", "missing", "missing", "ok", "invalid", "ok", "ok", "missing", "missing", "invalid"]
    assert rows[0].a == 10.5 and rows[4].a == 1000.0 and rows[15].a == 1.0001 and rows[16].a == -1.0001


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.00005,), (-1.00005,), (0.12345,), (1e-5,)], "a double")
    got = [float(r.m) for r in df.select(money("a").alias("m")).collect()]
    assert got == [1.0001, -1.0001, 0.1235, 0.0]


ISO = r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?"
US = r"(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2}):(\d{2}))?"
MISSING = {"NA", "N/A", "n/a", "#N/A", "<NA>", "NULL", "null", "NaN", "nan", "None"}


def python_time(raw):
    """Invoice time rules in plain Python, for comparison."""
    import re

    if raw is None:
        return None
    m = re.fullmatch(ISO, raw, flags=re.ASCII)
    if m:
        y, mo, d, h, mi, s, frac, zone = m.groups()
    else:
        m = re.fullmatch(US, raw, flags=re.ASCII)
        if not m:
            return None
        mo, d, y, h, mi, s = m.groups()
        frac = zone = None
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                            int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def python_amount(raw):
    """Money text rules in plain Python: (status, rounded value)."""
    import decimal
    import re

    text = raw.strip() if raw is not None else None
    if text is None or text == "" or text in MISSING:
        return "missing", None
    if not re.fullmatch(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?", text, flags=re.ASCII):
        return "invalid", None
    try:
        value = decimal.Decimal(text).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
    except decimal.InvalidOperation:
        return "invalid", None
    if abs(value) >= 10**14:
        return "invalid", None
    return "ok", float(value)


def test_time_and_amount_rules_on_all_landing_values(spark, data_root):
    import os

    from tillroll.plans import landing_jobs

    for folder in ("odd", "sf0.01"):
        tables = os.path.join(data_root, folder)
        for r in landing_jobs.parse_timestamp(spark, tables).collect():
            assert r.ts == python_time(r.raw), r.raw
        for r in landing_jobs.cast_amount(spark, tables).collect():
            if r.status == "missing" and r.raw is None:
                continue
            assert (r.status, r.amount) == python_amount(r.raw), r.raw


def test_times_and_numbers_with_a_trailing_line_end_are_invalid(spark):
    from tillroll.functions.values import parse_invoice_time

    raw = ["2025-03-01\r", "2025-03-01\n", "2025-03-01 10:00:00\r", "03/01/2025\n", "2025-03-01 10:00:00Z\n", "2025-03-01"]
    rows = spark.createDataFrame([(r,) for r in raw], "raw string").select(parse_invoice_time("raw").alias("ts")).collect()
    assert [r.ts is not None for r in rows] == [False] * 5 + [True]
