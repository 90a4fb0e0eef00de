"""Ordering and per-batch time bounds of the detail table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.values import day_of, ntz_literal

DETAIL_COLUMNS = ["venue_id", "invoice_id", "datetime_created", "amount", "batch_id"]

# One row per batch: its size, untimed rows and time bounds.
BATCH_BOUNDS_SQL = """
SELECT batch_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE datetime_created IS NULL) AS null_times,
       MIN(datetime_created) AS first_created, MAX(datetime_created) AS last_created
FROM invoice_detail GROUP BY batch_id
"""

# Most frequent invoice day of each batch, ties to the earliest day.
BATCH_MODE_DAY_SQL = """
WITH d AS (
  SELECT batch_id, CAST(datetime_created AS DATE) AS day, COUNT(*) AS n
  FROM invoice_detail WHERE datetime_created IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id ORDER BY n DESC, day) AS rn,
         SUM(n) OVER (PARTITION BY batch_id) AS timed_rows FROM d)
SELECT batch_id, day AS mode_day, n AS rows_on_day, timed_rows FROM r WHERE rn = 1
"""

_EPOCH = dt.datetime(1970, 1, 1)


def _micros(ts: Column) -> Column:
    """Microseconds since 1970 of a zone-free timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", ntz_literal(_EPOCH), ts)


def time_range(detail: DataFrame, lo: dt.datetime, hi: dt.datetime, column: str = "datetime_created") -> DataFrame:
    """Rows with ``lo <= column <= hi``, both ends included; null times never match.

    On a day-partitioned table the matching ``day`` predicate is added so whole
    partitions are pruned, not just row groups.
    """
    ts = F.col(column)
    cond = ts.between(ntz_literal(lo), ntz_literal(hi))
    if "day" in detail.columns:
        cond = cond & F.col("day").between(F.lit(lo.date()), F.lit(hi.date()))
    return detail.where(cond)


def batch_bounds(detail: DataFrame) -> DataFrame:
    """Per batch: rows, rows without time, earliest and latest invoice time (nulls never a bound)."""
    ts = F.col("datetime_created")
    return detail.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ts.isNull()).alias("null_times"),
        F.min(ts).alias("first_created"),
        F.max(ts).alias("last_created"),
    )


def _tie_break() -> list[Column]:
    # invoice_id, venue_id, amount ascending with nulls last.
    return [
        F.col("invoice_id").isNull(), F.col("invoice_id"),
        F.col("venue_id").isNull(), F.col("venue_id"),
        F.col("amount").isNull(), F.col("amount"),
    ]


def _extreme_invoice(detail: DataFrame, latest: bool) -> DataFrame:
    micros = _micros(F.col("datetime_created"))
    key = F.struct((-micros if latest else micros).alias("t"), *_tie_break())
    name = "latest" if latest else "earliest"
    timed = detail.where(F.col("datetime_created").isNotNull())
    # The extreme times come from a hash aggregate; only their rows are compared by struct.
    extreme = (F.max if latest else F.min)("datetime_created").alias("extreme")
    ends = timed.groupBy(F.col("batch_id").alias("of_batch")).agg(extreme)
    at_end = F.col("batch_id").eqNullSafe(F.col("of_batch")) & (F.col("datetime_created") == F.col("extreme"))
    return (
        timed.join(ends, at_end, "left_semi")
        .groupBy("batch_id")
        .agg(F.min_by(F.struct("datetime_created", "invoice_id", "venue_id", "amount"), key).alias("r"))
        .select(
            "batch_id",
            F.col("r.datetime_created").alias(name),
            F.col("r.invoice_id").alias("invoice_id"),
            F.col("r.venue_id").alias("venue_id"),
            F.col("r.amount").alias("amount"),
        )
    )


def earliest_timestamp(detail: DataFrame) -> DataFrame:
    """Top-1 ascending per batch: the earliest invoice, ties by invoice, venue, amount."""
    return _extreme_invoice(detail, latest=False)


def latest_timestamp(detail: DataFrame) -> DataFrame:
    """Top-1 descending per batch: the latest invoice, ties by invoice, venue, amount."""
    return _extreme_invoice(detail, latest=True)


def batch_mode_day(detail: DataFrame) -> DataFrame:
    """Per batch, the calendar day holding most of its timed rows (ties: earliest day)."""
    per_day = (
        detail.where(F.col("datetime_created").isNotNull())
        .groupBy("batch_id", day_of("datetime_created").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_day.groupBy("batch_id").agg(
        F.min_by(F.struct("day", "n"), F.struct((-F.col("n")).alias("m"), F.col("day"))).alias("best"),
        F.sum("n").alias("timed_rows"),
    ).select(
        "batch_id",
        F.col("best.day").alias("mode_day"),
        F.col("best.n").alias("rows_on_day"),
        F.col("timed_rows").cast("bigint").alias("timed_rows"),
    )


def sort_by_time(detail: DataFrame) -> DataFrame:
    """The whole table in time order with a 1-based position.

    Order: time ascending with nulls last, then venue, invoice, amount and
    batch ascending with nulls last; strings compare by code point. The sort
    is range-partitioned across executors and checkpointed; positions are the
    rank inside each sorted partition plus the row count of the partitions
    before it, so no step funnels the table through a single task.
    """
    order = [F.col(c).asc_nulls_last() for c in DETAIL_COLUMNS[2:3] + ["venue_id", "invoice_id", "amount", "batch_id"]]
    ordered = detail.select(*DETAIL_COLUMNS).orderBy(*order).checkpoint(eager=True)
    numbered = ordered.select(
        "*",
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    # One row per sorted partition: the running sum below is over a tiny frame.
    sizes = numbered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select(
        "part",
        (F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).alias("before"),
    )
    local = F.col("row_id") - F.shiftleft(F.col("part").cast("bigint"), 33)
    return numbered.join(F.broadcast(offsets), "part").select(
        (F.coalesce("before", F.lit(0)) + local + 1).cast("bigint").alias("pos"), *DETAIL_COLUMNS
    )

