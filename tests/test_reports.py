"""Detail-table rollups and reports, each compared with its SQL statement."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import duck, same_as_sql
from pyspark.sql import functions as F

from tillroll.operators import rollup, timeline
from tillroll.plans import detail_jobs


def test_flagship_on_sf001(spark, sf001):
    same_as_sql(detail_jobs.daily_venue_totals(spark, sf001), sf001, rollup.DAILY_VENUE_TOTALS_SQL)


def _detail(spark, rows):
    return spark.createDataFrame(
        rows, "venue_id string, invoice_id string, datetime_created timestamp_ntz, amount double, batch_id string"
    )


def test_rollup_keeps_days_apart(spark):
    d = _detail(spark, [
        ("1", "a", dt.datetime(2021, 1, 1), 10.0, "b"), ("1", "b", dt.datetime(2021, 1, 2), 20.0, "b"),
        ("2", "c", dt.datetime(2021, 1, 1), 30.0, "b"), ("2", "d", dt.datetime(2021, 1, 2), 40.0, "b"),
    ])
    got = sorted(tuple(r) for r in rollup.daily_venue_totals(d).collect())
    assert [r[2] for r in got] == [10.0, 20.0, 30.0, 40.0]


def test_boundaries(spark):
    d = _detail(spark, [
        ("v", "a", dt.datetime(2021, 1, 1), 1.0, "b"), ("v", "b", dt.datetime(2021, 1, 1, 23, 59, 59, 999999), 2.0, "b"),
        ("v", "c", dt.datetime(2021, 1, 2), 4.0, "b"), ("v", "d", dt.datetime(2021, 1, 4), 8.0, "b"),
        (None, "e", None, 16.0, "b"),
    ])
    picked = timeline.time_range(d, dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2))
    assert sorted(r.invoice_id for r in picked.collect()) == ["a", "b", "c"]
    totals = {r.datetime_created.date().isoformat(): r.amount for r in rollup.daily_venue_totals(d).collect()}
    assert totals == {"2021-01-01": 3.0, "2021-01-02": 4.0, "2021-01-04": 8.0}


def test_sum_law_and_partitioning(spark, odd):
    # The rollup total equals the rounded total of timed rows, however the rows are split.
    detail = spark.read.parquet(os.path.join(odd, "invoice_detail.parquet"))
    want = duck(odd, "SELECT CAST(SUM(CAST(amount AS DECIMAL(38,4))) AS DOUBLE) FROM invoice_detail "
                     "WHERE datetime_created IS NOT NULL")[0][0]
    for parts in (1, 7):
        got = rollup.daily_venue_totals(detail.repartition(parts)).agg(F.sum(F.col("amount").cast("decimal(38,4)"))).first()[0]
        assert float(got) == pytest.approx(want, abs=1e-6)


def test_approximate_sketches_within_bounds(spark, odd):
    exact = {r[0]: r[1] for r in duck(odd, "SELECT CAST(datetime_created AS DATE), COUNT(DISTINCT venue_id) "
                                            "FROM invoice_detail WHERE datetime_created IS NOT NULL GROUP BY 1")}
    approx = {r.day: r.approx_venues for r in detail_jobs.approx_distinct_venues_per_day(spark, odd).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    groups = {}
    for venue, month, amount in duck(odd, "SELECT venue_id, CAST(date_trunc('month', datetime_created) AS DATE), "
                                          "CAST(CAST(amount AS DECIMAL(38,4)) AS DOUBLE) FROM invoice_detail "
                                          "WHERE datetime_created IS NOT NULL AND venue_id IS NOT NULL"):
        groups.setdefault((venue, month), []).append(amount)

    def quantile(values, q):
        values = sorted(values)
        need = q * len(values)
        for i, v in enumerate(values):
            if i + 1 >= need - 1e-9:
                return v
        return values[-1]

    for r in detail_jobs.approx_amount_quantiles(spark, odd).collect():
        values = groups[(r.venue_id, r.month)]
        assert r.n == len(values)
        assert quantile(values, 0.49) <= r.p50 <= quantile(values, 0.51)
        assert quantile(values, 0.94) <= r.p95 <= quantile(values, 0.96)
