"""Expected venue totals of the coming week, for planning staff and purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.values import money, ntz_literal

WEEKS = 8


def venue_week_forecast(detail: DataFrame, week_start: dt.date, weeks: int = WEEKS) -> DataFrame:
    """``forecast`` of each venue's total for the seven days from ``week_start`` on.

    The forecast is the mean of the venue's last ``weeks`` weekly totals, weeks without
    invoices included: a single week varies far more than its mean. ``last_week`` and
    ``actual`` are the totals of the week before and of the forecast week, 0 when there is
    none. Venues without an invoice in those ``weeks`` are left out, as are null venues.
    Rows from ``week_start`` on change only ``actual``.
    """
    start = dt.datetime.combine(week_start, dt.time())
    week = dt.timedelta(days=7)
    created = F.col("datetime_created")

    def within(first: dt.datetime, end: dt.datetime) -> Column:
        return (created >= ntz_literal(first)) & (created < ntz_literal(end))

    def total(first: dt.datetime, end: dt.datetime) -> Column:
        return F.coalesce(F.sum(F.when(within(first, end), money("amount"))), F.lit(0))

    history = within(start - weeks * week, start)
    return (
        detail.where(F.col("venue_id").isNotNull() & within(start - weeks * week, start + week))
        .groupBy("venue_id")
        .agg(
            total(start - week, start).cast("double").alias("last_week"),
            (total(start - weeks * week, start).cast("double") / weeks).alias("forecast"),
            total(start, start + week).cast("double").alias("actual"),
            F.count_if(history).alias("invoices"),
        )
        .where("invoices > 0")
        .select("venue_id", "last_week", "forecast", "actual")
    )
