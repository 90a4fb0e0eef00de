"""Per-venue daily totals: the rollup the whole ingestion job keeps current.

Amounts are summed as exact decimals after rounding each row half away from
zero to 4 decimals, so a total never depends on partitioning or row order.
Spark plans the aggregate as a partial (map-side) plus a final hash
aggregate, so a venue that holds a large share of all rows is combined on
every executor before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.values import midnight, money, money_sum

# Exact answer of the daily rollup over a detail table ``invoice_detail``.
DAILY_VENUE_TOTALS_SQL = """
SELECT venue_id,
       CAST(CAST(datetime_created AS DATE) AS TIMESTAMP) AS datetime_created,
       CAST(SUM(CAST(amount AS DECIMAL(38,4))) AS DOUBLE) AS amount
FROM invoice_detail
WHERE datetime_created IS NOT NULL
GROUP BY 1, 2
"""

# Exact answer of the daily rollup over the shared ``events`` table read as invoices.
EVENTS_DAILY_TOTALS_SQL = """
SELECT CAST(user_id AS VARCHAR) AS venue_id,
       CAST(CAST(ts AS DATE) AS TIMESTAMP) AS datetime_created,
       CAST(SUM(CAST(COALESCE(value, 0) AS DECIMAL(38,4))) AS DOUBLE) AS amount
FROM events
WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

# Each distinct invoice time with its midnight and how often it occurs.
DAY_BUCKET_SQL = """
SELECT datetime_created,
       CAST(CAST(datetime_created AS DATE) AS TIMESTAMP) AS day,
       COUNT(*) AS rows
FROM invoice_detail
WHERE datetime_created IS NOT NULL
GROUP BY 1
"""


def events_as_invoices(events: DataFrame) -> DataFrame:
    """The shared events table read as invoices: user as venue, event as invoice."""
    return events.select(
        F.col("user_id").cast("string").alias("venue_id"),
        F.col("event_id").cast("string").alias("invoice_id"),
        F.col("ts").cast("timestamp_ntz").alias("datetime_created"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("amount"),
    )


def daily_venue_totals(detail: DataFrame) -> DataFrame:
    """Sum of amounts per venue and calendar day over timed rows.

    A null venue is its own group; days without invoices get no row.
    """
    return (
        detail.where(F.col("datetime_created").isNotNull())
        .groupBy("venue_id", midnight("datetime_created").alias("datetime_created"))
        .agg(money_sum("amount").alias("amount"))
    )


def daily_money(detail: DataFrame, *keys: str | Column) -> DataFrame:
    """Exact decimal sums per venue, day and extra keys, kept as decimals for further rollups."""
    return (
        detail.where(F.col("datetime_created").isNotNull())
        .groupBy("venue_id", midnight("datetime_created").alias("datetime_created"), *keys)
        .agg(F.sum(money("amount")).alias("money"))
    )


def day_bucket(detail: DataFrame) -> DataFrame:
    """Each distinct invoice time with its calendar day as a midnight timestamp."""
    return (
        detail.where(F.col("datetime_created").isNotNull())
        .groupBy("datetime_created")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("datetime_created", midnight("datetime_created").alias("day"), "rows")
    )

