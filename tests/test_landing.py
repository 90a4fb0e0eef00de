"""Landing listing: eligible names, pending and re-delivered files, archive plan."""

from __future__ import annotations

import datetime as dt

from landing_rows import area

from tillroll.sources.landing import archive_plan, redelivered_files, team_delivery_report

HEADER = "venue_id,invoice_id,datetime_created,total"


def test_manifest_matches_names_exactly(spark):
    names = {
        "/landing/t1/invoices_20210101.csv": True,
        "/landing/t1/invoices_99999999.csv": True,
        "/landing/t1/invoices_20210102.csv.bak": False,
        "/landing/t1/Invoices_20210101.csv": False,
        "/landing/t1/invoices_2021.csv": False,
        "/landing/t1/invoices-20210101.csv": False,
        "/landing/t1/invoices_20210101.CSV": False,
        "/landing/t1/other.csv": False,
        "/landing/t1/sub/invoices_20210103.csv": False,
        "/landing/invoices_20210103.csv": False,
    }
    a = area(spark, {p: [HEADER] for p in names})
    listed = {r.path: (r.team, r.file_name) for r in a.manifest.collect()}
    assert set(listed) == {p for p, ok in names.items() if ok}
    assert listed["/landing/t1/invoices_99999999.csv"] == ("t1", "invoices_99999999.csv")


def test_pending_redelivered_and_archive(spark):
    files = {
        "/landing/t1/invoices_20250301.csv": [HEADER, "1,A,2025-03-01,1"],
        "/landing/t1/invoices_20250302.csv": [HEADER, "1,B,2025-03-02,2"],
        "/landing/t1/invoices_20250303.csv": [HEADER],
        "/landing/t1/other.csv": [HEADER, "1,C,2025-03-02,2"],
    }
    start = dt.datetime(2025, 3, 20)
    size1 = len(HEADER) + 1 + len("1,A,2025-03-01,1") + 1
    ledger = [
        # consumed exactly as listed (twice, as a retried run would record it)
        ("b1", "/landing/t1/invoices_20250301.csv", size1, start, start),
        ("b1", "/landing/t1/invoices_20250301.csv", size1, start, start),
        # an older version of the second file
        ("b0", "/landing/t1/invoices_20250302.csv", 5, start - dt.timedelta(days=3), start - dt.timedelta(days=2)),
        ("b2", "/landing/t1/invoices_20250302.csv", 7, start - dt.timedelta(days=1), start - dt.timedelta(days=1)),
    ]
    a = area(spark, files, ledger=ledger, start=start)
    pending = {r.path: r.seen_before for r in a.pending.collect()}
    assert pending == {"/landing/t1/invoices_20250302.csv": True, "/landing/t1/invoices_20250303.csv": False}
    (redelivered,) = redelivered_files(a.manifest, a.ledger).collect()
    assert redelivered.last_batch_id == "b2" and redelivered.last_size_bytes == 7 and redelivered.consumed_times == 2
    moves = {r.path: (r.archived, r.new_path) for r in archive_plan(a).collect()}
    assert moves["/landing/t1/other.csv"] == (False, "/landing/t1/other.csv")
    assert moves["/landing/t1/invoices_20250301.csv"] == (True, "/archive/t1/invoices_20250301.csv")
    assert all(archived for p, (archived, _) in moves.items() if p != "/landing/t1/other.csv")
    (report,) = team_delivery_report(a).collect()
    assert (report.files, report.eligible, report.ignored, report.pending, report.header_only) == (4, 3, 1, 2, 1)


def test_read_landing_folder(spark, scratch_dir):
    import os

    from tillroll.operators import validate
    from tillroll.sources import csv_lines
    from tillroll.sources.landing import read_landing_folder

    # Made-up files on disk: one eligible delivery, one empty file, one decoy.
    content = {
        "t1/invoices_20250301.csv": "venue_id,invoice_id,datetime_created,total\n1,A,2025-03-01,\"1,5\"\n\n2,B,2025-03-01,2\n",
        "t1/invoices_20250302.csv": "",
        "t1/notes.txt": "venue_id\n9\n",
    }
    root = os.path.join(scratch_dir, "landing")
    for name, text in content.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8") as out:
            out.write(text)
    a = read_landing_folder(spark, root)
    listing = {r.path: r.size_bytes for r in a.files.collect()}
    assert listing == {"/landing/" + k: len(v.encode()) for k, v in content.items()}
    assert sorted(r.path for r in a.manifest.collect()) == ["/landing/t1/invoices_20250301.csv", "/landing/t1/invoices_20250302.csv"]
    eligible_id = {r.path: r.file_id for r in a.files.collect()}["/landing/t1/invoices_20250301.csv"]
    lines = sorted((r.line_no, r.text) for r in a.lines.where(f"file_id = {eligible_id}").collect())
    assert [n for n, _ in lines] == [1, 2, 3, 4] and lines[2] == (3, "")
    typed = validate.typed_rows(csv_lines.csv_scan(a))
    assert {r.invoice_id: r.reason for r in typed.collect()} == {"A": "amount", "B": None}


def test_large_and_windows_files_are_numbered_across_splits(spark, scratch_dir):
    import os

    from tillroll.operators import validate
    from tillroll.sources import csv_lines
    from tillroll.sources.landing import read_landing_folder

    # Made-up deliveries: one of many splits with Windows line ends, one small with another header.
    os.makedirs(f"{scratch_dir}/landing/t1")
    rows = [f"v{i},I{i},2025-03-01,{i}" for i in range(5000)]
    with open(f"{scratch_dir}/landing/t1/invoices_20250301.csv", "w", newline="") as out:
        out.write("\r\n".join(["venue_id,invoice_id,datetime_created,total", *rows, ""]))
    with open(f"{scratch_dir}/landing/t1/invoices_20250302.csv", "w", newline="") as out:
        out.write("amount,datetime_created,invoice_id,venue_id\n7,2025-03-02,X,v1")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        area = read_landing_folder(spark, f"{scratch_dir}/landing")
        typed = validate.typed_rows(csv_lines.csv_scan(area)).where("reason is null").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {r.invoice_id: (r.line_no, float(r.amount_value)) for r in typed}
    assert found == {f"I{i}": (i + 2, float(i)) for i in range(5000)} | {"X": (2, 7.0)}


def test_unused_money_column_counts_as_extra(spark):
    from landing_rows import area
    from tillroll.sources import csv_lines

    listing = area(spark, {"/landing/t/invoices_20250301.csv": ["venue_id,invoice_id,datetime_created,total,amount"]})
    assert [r.extra_columns for r in csv_lines.file_headers(listing).collect()] == [1]
