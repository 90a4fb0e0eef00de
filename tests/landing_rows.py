"""Small landing areas built by the tests (made-up files and lines)."""

from __future__ import annotations

import datetime as dt

from tillroll.sources.landing import LandingArea

FILES = "file_id bigint, path string, size_bytes bigint, modified_at timestamp_ntz"
LINES = "file_id bigint, line_no int, text string"
LEDGER = "batch_id string, path string, size_bytes bigint, modified_at timestamp_ntz, processed_at timestamp_ntz"


def area(spark, files: dict[str, list[str]], ledger=None, start=dt.datetime(2025, 3, 20)) -> LandingArea:
    """Files given as path -> lines; sizes and times follow from the content and order."""
    file_rows, line_rows = [], []
    for i, (path, lines) in enumerate(files.items()):
        size = sum(len(line.encode()) + 1 for line in lines)
        file_rows.append((i + 1, path, size, start + dt.timedelta(hours=i)))
        line_rows += [(i + 1, n + 1, text) for n, text in enumerate(lines)]
    led = spark.createDataFrame(ledger or [], LEDGER)
    return LandingArea(
        files=spark.createDataFrame(file_rows, FILES), lines=spark.createDataFrame(line_rows, LINES), ledger=led
    )
