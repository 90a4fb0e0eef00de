"""Named jobs over the stored detail table, the venue directory and events.

Each function takes a session and a folder holding the tables
(``invoice_detail``, ``venues``, ``file_ledger``, ``events``) and returns a
lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import amounts, corrections, forecast, reports, rollup, timeline
from tillroll.sources.tables import read_table

# Fixed bounds of the detail range selection (zone-free, both inclusive).
DETAIL_RANGE = (dt.datetime(2025, 2, 10, 12, 0, 0), dt.datetime(2025, 2, 12, 6, 0, 0))
# Fixed bounds of the events range selection.
EVENTS_RANGE = (dt.datetime(2024, 1, 10, 12, 0, 0), dt.datetime(2024, 1, 12, 6, 0, 0))

# Detail rows inside the fixed inclusive range.
TIME_RANGE_FILTER_SQL = """
SELECT venue_id, invoice_id, datetime_created, amount, batch_id
FROM invoice_detail
WHERE datetime_created BETWEEN TIMESTAMP '2025-02-10 12:00:00' AND TIMESTAMP '2025-02-12 06:00:00'
"""

# Events read as invoices inside the fixed inclusive range.
EVENTS_RANGE_FILTER_SQL = """
SELECT CAST(user_id AS VARCHAR) AS venue_id, CAST(event_id AS VARCHAR) AS invoice_id,
       ts AS datetime_created, COALESCE(value, 0) AS amount
FROM events
WHERE ts BETWEEN TIMESTAMP '2024-01-10 12:00:00' AND TIMESTAMP '2024-01-12 06:00:00'
"""

# Whole detail table, with a dense 1-based position in full sort order.
SORT_BY_TIME_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY datetime_created NULLS LAST, venue_id NULLS LAST, invoice_id NULLS LAST,
                                   amount NULLS LAST, batch_id NULLS LAST) AS pos,
       venue_id, invoice_id, datetime_created, amount, batch_id
FROM invoice_detail
"""

# Earliest invoice of each batch with the tie-break on invoice, venue, amount.
EARLIEST_TIMESTAMP_SQL = """
SELECT batch_id, datetime_created AS earliest, invoice_id, venue_id, amount FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id ORDER BY datetime_created,
            invoice_id NULLS LAST, venue_id NULLS LAST, amount NULLS LAST) AS rn
  FROM invoice_detail WHERE datetime_created IS NOT NULL) WHERE rn = 1
"""

# Latest invoice of each batch with the tie-break on invoice, venue, amount.
LATEST_TIMESTAMP_SQL = """
SELECT batch_id, datetime_created AS latest, invoice_id, venue_id, amount FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id ORDER BY datetime_created DESC,
            invoice_id NULLS LAST, venue_id NULLS LAST, amount NULLS LAST) AS rn
  FROM invoice_detail WHERE datetime_created IS NOT NULL) WHERE rn = 1
"""

# The detail table read back whole.
DETAIL_READ_BACK_SQL = """
SELECT venue_id, invoice_id, datetime_created, amount, batch_id FROM invoice_detail
"""

# Detail rows of February 2025.
FEBRUARY_DETAIL_SQL = """
SELECT venue_id, invoice_id, datetime_created, amount, batch_id FROM invoice_detail
WHERE datetime_created >= TIMESTAMP '2025-02-01 00:00:00' AND datetime_created < TIMESTAMP '2025-03-01 00:00:00'
"""

# Detail rows of 1 March 2025 through midnight of 2 March, both inclusive.
FIRST_OF_MARCH_DETAIL_SQL = """
SELECT venue_id, invoice_id, datetime_created, amount, batch_id FROM invoice_detail
WHERE datetime_created BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-02 00:00:00'
"""


def _detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_detail").select(*timeline.DETAIL_COLUMNS)


def daily_venue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship rollup: exact amount per venue and calendar day of the detail table."""
    return rollup.daily_venue_totals(_detail(spark, tables_dir))


def events_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily rollup over the shared events table read as invoices."""
    return rollup.daily_venue_totals(rollup.events_as_invoices(read_table(spark, tables_dir, "events")))


def events_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events read as invoices inside a fixed inclusive time range."""
    invoices = rollup.events_as_invoices(read_table(spark, tables_dir, "events"))
    return timeline.time_range(invoices, *EVENTS_RANGE)


def time_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows inside a fixed inclusive time range."""
    return timeline.time_range(_detail(spark, tables_dir), *DETAIL_RANGE)


def day_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct invoice time with its midnight and row count."""
    return rollup.day_bucket(_detail(spark, tables_dir))


def sort_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole detail table in time order with positions."""
    return timeline.sort_by_time(_detail(spark, tables_dir))


def batch_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: size, rows without time and time bounds."""
    return timeline.batch_bounds(_detail(spark, tables_dir))


def earliest_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest invoice of each batch."""
    return timeline.earliest_timestamp(_detail(spark, tables_dir))


def latest_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest invoice of each batch."""
    return timeline.latest_timestamp(_detail(spark, tables_dir))


def batch_mode_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent invoice day of each batch."""
    return timeline.batch_mode_day(_detail(spark, tables_dir))


def monthly_yearly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, year and grand-total report of the detail table."""
    return reports.monthly_yearly_report(_detail(spark, tables_dir))


def venue_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 venues per month, ties sharing a rank."""
    return reports.venue_monthly_rank(_detail(spark, tables_dir))


def venue_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venues whose monthly rank changed from the month before."""
    return reports.venue_rank_changes(_detail(spark, tables_dir))


def city_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per city of the venue directory."""
    return reports.city_daily_totals(_detail(spark, tables_dir), read_table(spark, tables_dir, "venues"))


def venue_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rollup with venue attributes."""
    return reports.venue_enrichment(daily_venue_totals(spark, tables_dir), read_table(spark, tables_dir, "venues"))


def unknown_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue codes unknown to the directory, with their volume."""
    return reports.unknown_venues(_detail(spark, tables_dir), read_table(spark, tables_dir, "venues"))


def duplicate_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices stored more than once."""
    return reports.duplicate_invoices(_detail(spark, tables_dir))


def approx_distinct_venues_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct venues per day."""
    return reports.approx_distinct_venues_per_day(_detail(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of amounts per venue and month."""
    return reports.approx_amount_quantiles(_detail(spark, tables_dir))


def sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caller SQL over the detail table registered under its stored name."""
    from tillroll.plans.sql import register_tables, run_sql

    register_tables(spark, {"invoice_table": _detail(spark, tables_dir)})
    return run_sql(spark, "SELECT venue_id, invoice_id, datetime_created, amount, batch_id FROM invoice_table")


def sql_date_param(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows of one calendar month, the month bound as a parameter."""
    from tillroll.plans.sql import MONTH_ROWS_SQL, register_tables, run_sql

    register_tables(spark, {"invoice_table": _detail(spark, tables_dir)})
    return run_sql(spark, MONTH_ROWS_SQL, period="2025-02")


def sql_range_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows between two bound timestamps, both inclusive."""
    from tillroll.plans.sql import RANGE_ROWS_SQL, register_tables, run_sql

    register_tables(spark, {"invoice_table": _detail(spark, tables_dir)})
    return run_sql(spark, RANGE_ROWS_SQL, previous_date="2025-03-01 00:00:00", current_date="2025-03-02 00:00:00")


def venue_weekly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-venue weekly totals for the teams' weekly report."""
    return reports.venue_weekly_totals(_detail(spark, tables_dir))


def venue_opening_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venues with invoices from before they opened."""
    return corrections.venue_opening_gaps(_detail(spark, tables_dir), read_table(spark, tables_dir, "venues"))


def restated_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venues whose February total changed after the report of 3 March 2025."""
    ledger = read_table(spark, tables_dir, "file_ledger")
    reported_at = dt.datetime(2025, 3, 3, 12)
    return corrections.restated_totals(_detail(spark, tables_dir), ledger, dt.date(2025, 2, 1), reported_at)


def suspect_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices far above their venue's usual amount."""
    return amounts.suspect_amounts(_detail(spark, tables_dir))


def venue_week_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected totals of the week from 17 March 2025 on, beside what was invoiced."""
    return forecast.venue_week_forecast(_detail(spark, tables_dir), dt.date(2025, 3, 17))
