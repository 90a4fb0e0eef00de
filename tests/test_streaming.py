"""Streaming ingestion over real files: equals the batch run, survives a restart."""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

from landing_rows import FILES, LINES

from tillroll.plans import batch
from tillroll.plans.store import InvoiceStore
from tillroll.session import new_work_area
from tillroll.streaming import ingest

HEADER = "venue_id,invoice_id,datetime_created,total"
# Made-up deliveries: header drift, a decoy name, a sub-folder and a bad line.
WAVE_1 = {
    "t1/invoices_20210101.csv": [HEADER, "v1,A,2021-01-01 09:00:00,10", "v1,B,2021-01-01 12:00:00,20"],
    "t1/other.csv": [HEADER, "v9,Z,2021-01-01 09:00:00,99"],
}
WAVE_2 = {
    "t2/invoices_20210102.csv": ["amount,datetime_created,invoice_id,venue_id", "5,2021-01-01 11:00:00,C,v1", "7,2021-01-02,D,v2"],
    "t2/sub/invoices_20210103.csv": [HEADER, "v9,Y,2021-01-03,1"],
    "t2/invoices_20210104.csv": [HEADER, "v3,E,not a time,3", "v3,F,2021-01-04,3"],
}


def _write(root, files, start):
    for i, (name, lines) in enumerate(files.items()):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write("".join(line + "\n" for line in lines))
        t = (start + dt.timedelta(hours=i)).replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (t, t))


def _store(spark):
    return InvoiceStore(spark, f"s_{uuid.uuid4().hex[:10]}", new_work_area(spark, "stream-test")).create_tables()


def _rollup(store):
    return sorted((r.venue_id, r.datetime_created.isoformat(), r.amount) for r in store.rollup().collect())


def test_stream_equals_batch_across_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    store = _store(spark)
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    _write(landing, WAVE_1, dt.datetime(2021, 1, 2))
    ingest.start_ingest(spark, landing, store, checkpoint, files_per_trigger=1).awaitTermination()
    _write(landing, WAVE_2, dt.datetime(2021, 1, 3))
    ingest.start_ingest(spark, landing, store, checkpoint, files_per_trigger=1).awaitTermination()
    # A third start with no new file reads nothing again.
    ingest.start_ingest(spark, landing, store, checkpoint, files_per_trigger=1).awaitTermination()

    staged = sorted((r.path, r.line_no, r.venue_id, r.amount) for r in store.detail().collect())
    assert staged == [
        ("/landing/t1/invoices_20210101.csv", 2, "v1", 10.0),
        ("/landing/t1/invoices_20210101.csv", 3, "v1", 20.0),
        ("/landing/t2/invoices_20210102.csv", 2, "v1", 5.0),
        ("/landing/t2/invoices_20210102.csv", 3, "v2", 7.0),
        ("/landing/t2/invoices_20210104.csv", 3, "v3", 3.0),
    ]
    assert store.quarantine().count() == 1 and store.ledger().count() == 3

    # The same files as one batch give the same rollup.
    rows, lines = [], []
    for i, (name, content) in enumerate({**WAVE_1, **WAVE_2}.items()):
        rows.append((i, "/landing/" + name, sum(len(x.encode()) + 1 for x in content), dt.datetime(2021, 1, 2)))
        lines += [(i, n + 1, t) for n, t in enumerate(content)]
    one = _store(spark)
    batch.run_pending(one, spark.createDataFrame(rows, FILES), spark.createDataFrame(lines, LINES), on_error=batch.QUARANTINE)
    assert _rollup(store) == _rollup(one)


def test_running_totals_across_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    table = os.path.join(scratch_dir, "totals")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    ledger = spark.createDataFrame([], "batch_id string, path string, size_bytes bigint, modified_at timestamp_ntz, processed_at timestamp_ntz")
    _write(landing, WAVE_1, dt.datetime(2021, 1, 2))
    ingest.start_running_totals(spark, landing, ledger, table, checkpoint, files_per_trigger=1).awaitTermination()
    _write(landing, WAVE_2, dt.datetime(2021, 1, 3))
    ingest.start_running_totals(spark, landing, ledger, table, checkpoint, files_per_trigger=1).awaitTermination()
    got = sorted(
        (r.venue_id, r.datetime_created.isoformat(), r.amount)
        for r in spark.read.schema(ingest.TOTALS_SCHEMA).parquet(table).collect()
    )
    assert got == [
        ("v1", "2021-01-01T00:00:00", 35.0),
        ("v2", "2021-01-02T00:00:00", 7.0),
        ("v3", "2021-01-04T00:00:00", 3.0),
    ]


def test_running_totals_of_a_long_file(spark, scratch_dir):
    landing, table = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "totals")
    ledger = spark.createDataFrame([], "batch_id string, path string, size_bytes bigint, modified_at timestamp_ntz, processed_at timestamp_ntz")
    # Made-up invoices of 100 venues on two days.
    lines = [HEADER, *(f"v{i % 100},I{i:030d},2021-01-0{1 + i % 2} 09:00:00,1.5" for i in range(40_000))]
    _write(landing, {"t1/invoices_20210101.csv": lines}, dt.datetime(2021, 1, 2))
    began = time.monotonic()
    ingest.start_running_totals(spark, landing, ledger, table, os.path.join(scratch_dir, "checkpoint")).awaitTermination()
    # Seconds when each line is read once, minutes if the whole file is taken again for each line.
    assert time.monotonic() - began < 60
    totals = spark.read.schema(ingest.TOTALS_SCHEMA).parquet(table)
    assert totals.count() == 100 and {r.amount for r in totals.collect()} == {600.0}
    assert all(len([f for f in os.listdir(f"{table}/day=2021-01-0{day}") if f.endswith(".parquet")]) == 1 for day in (1, 2))
