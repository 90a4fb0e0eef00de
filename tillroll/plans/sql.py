"""Caller-supplied SQL over the stored tables, with bound parameters.

Parameters are always bound (``:name`` markers), never pasted into the SQL
text, so a value such as ``2025-02' OR '1'='1`` stays a value: it fails to
parse as a month and selects nothing.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Detail rows of one calendar month given as ``:period`` = 'YYYY-MM'.
MONTH_ROWS_SQL = """
SELECT venue_id, invoice_id, datetime_created, amount, batch_id
FROM invoice_table
WHERE datetime_created >= CAST(try_cast(concat(:period, '-01') AS DATE) AS TIMESTAMP_NTZ)
  AND datetime_created < CAST(add_months(try_cast(concat(:period, '-01') AS DATE), 1) AS TIMESTAMP_NTZ)
"""

# Detail rows between ``:previous_date`` and ``:current_date``, both inclusive.
RANGE_ROWS_SQL = """
SELECT venue_id, invoice_id, datetime_created, amount, batch_id
FROM invoice_table
WHERE datetime_created BETWEEN try_cast(:previous_date AS TIMESTAMP_NTZ)
                           AND try_cast(:current_date AS TIMESTAMP_NTZ)
"""


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Make frames queryable by SQL under the given names (session-scoped views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, query: str, **params: Any) -> DataFrame:
    """Run SQL with named parameters bound as values."""
    return spark.sql(query, args=params) if params else spark.sql(query)
