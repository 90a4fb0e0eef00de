"""Reading landing files as CSV by their own headers, checked against Python's csv module."""

from __future__ import annotations

import csv
import io
import os

import pytest
from landing_rows import area
from pyspark.sql import functions as F

from tillroll.sources import csv_lines
from tillroll.sources.landing import LandingArea
from tillroll.sources.tables import read_table


def brute_force_scan(files, lines):
    """The expected csv_scan rows, computed line by line in plain Python."""
    eligible = {f.file_id for f in files}
    by_file = {}
    for r in lines:
        if r.file_id in eligible:
            by_file.setdefault(r.file_id, []).append((r.line_no, r.text))
    out = {}
    for fid, rows in by_file.items():
        rows.sort()
        names = dict(rows).get(1)
        if names is None:
            continue
        names = names.split(",")
        for line_no, text in rows:
            if line_no == 1 or text == "":
                continue
            fields = next(csv.reader(io.StringIO(text)))
            ok = len(fields) == len(names)

            def pick(name):
                if not ok or name not in names:
                    return None
                v = fields[names.index(name)]
                return v if v != "" else None

            money = pick("total") if "total" in names else pick("amount")
            out[(fid, line_no)] = (len(fields), pick("venue_id"), pick("invoice_id"), pick("datetime_created"), money)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_scan_matches_python_csv(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    a = LandingArea(read_table(spark, tables, "landing_files"), read_table(spark, tables, "landing_lines"))
    got = {
        (r.file_id, r.line_no): (r.n_fields, r.venue_id, r.invoice_id, r.datetime_created, r.amount)
        for r in csv_lines.csv_scan(a).collect()
    }
    want = brute_force_scan(a.manifest.collect(), a.lines.collect())
    assert got == want


def test_header_drift_is_matched_by_name(spark):
    a = area(spark, {
        "/landing/t/invoices_20210101.csv": ["venue_id,invoice_id,datetime_created,total", "1,A,2021-01-01,10"],
        "/landing/t/invoices_20210102.csv": ["amount,datetime_created,invoice_id,venue_id", "20,2021-01-01,B,1"],
        "/landing/t/invoices_20210103.csv": ["venue_id,invoice_id,datetime_created,note", "1,C,2021-01-01,x"],
    })
    rows = {r.invoice_id: (r.venue_id, r.amount) for r in csv_lines.csv_scan(a).collect()}
    assert rows == {"A": ("1", "10"), "B": ("1", "20"), "C": ("1", None)}
    by_name = {r.invoice_id: (r.total, r.amount, r.note) for r in csv_lines.union_by_name(a).collect()}
    assert by_name == {"A": ("10", None, None), "B": (None, "20", None), "C": (None, None, "x")}
    positional = sorted(tuple(r)[2:] for r in csv_lines.union_by_position(a).collect())
    assert positional == [
        ("1", "A", "2021-01-01", "10"),
        ("1", "C", "2021-01-01", "x"),
        ("20", "2021-01-01", "B", "1"),
    ]
    renamed = {r.file_id: r.renamed for r in csv_lines.rename_columns(a).collect()}
    assert renamed[1] == "venue_id,invoice_id,datetime_created,amount"
    assert renamed[2] == "amount,datetime_created,invoice_id,venue_id"
    headers = {r.file_id: (r.amount_pos, r.extra_columns) for r in csv_lines.file_headers(a).collect()}
    assert headers == {1: (4, 0), 2: (1, 0), 3: (None, 1)}


def test_infer_schema(spark):
    a = area(spark, {
        "/landing/t/invoices_20210101.csv": [
            "venue_id,invoice_id,datetime_created,total,note",
            "000000017,A,2021-01-01,10.5,",
            "18,B,01/02/2021 10:00:00,NA,hello",
            "19,C,2021-01-03T10:00:00Z,1e3,x,too many",
        ],
    })
    got = {r.column_name: (r.inferred_type, r.present_values) for r in csv_lines.csv_infer_schema(a).collect()}
    assert got == {
        "venue_id": ("BIGINT", 2),
        "invoice_id": ("STRING", 2),
        "datetime_created": ("TIMESTAMP", 2),
        "total": ("DOUBLE", 1),
        "note": ("STRING", 1),
    }


def test_malformed_rows_keep_no_text(spark):
    a = area(spark, {"/landing/t/invoices_20210101.csv": ["venue_id,invoice_id,datetime_created,total", "1,A,2021-01-01", ""]})
    (row,) = csv_lines.csv_scan(a).collect()
    assert row.n_fields == 3 and not row.well_formed and row.venue_id is None and row.amount is None
    assert csv_lines.csv_scan(a).where(F.col("line_no") == 3).count() == 0
