"""Amounts far above what their venue usually invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.values import money

# Ranks that the estimated quantiles may be off, as a share of a venue's rows.
SKETCH_ERROR = 1 / 10_000

# Rows at least 50 times the median amount of a venue with 20 invoices or more.
SUSPECT_AMOUNTS_SQL = """
WITH sizes AS (
  SELECT venue_id, abs(CAST(amount AS DECIMAL(38,4))) AS size FROM invoice_detail
  WHERE venue_id IS NOT NULL AND CAST(amount AS DECIMAL(38,4)) <> 0),
ranked AS (
  SELECT venue_id, size, row_number() OVER (PARTITION BY venue_id ORDER BY size) AS place,
         count(*) OVER (PARTITION BY venue_id) AS n
  FROM sizes),
usual AS (SELECT venue_id, min(size) AS usual FROM ranked WHERE 2 * place >= n AND n >= 20 GROUP BY venue_id)
SELECT venue_id, invoice_id, datetime_created, amount, batch_id, CAST(usual AS DOUBLE) AS usual_amount
FROM invoice_detail JOIN usual USING (venue_id)
WHERE abs(CAST(amount AS DECIMAL(38,4))) >= 50 * usual
"""


def usual_amounts(sizes: DataFrame, min_invoices: int) -> DataFrame:
    """The exact median ``usual`` of ``size`` for each ``venue_id`` with ``min_invoices`` rows or more.

    It is the smallest size that at least half of the venue's rows don't exceed. Estimated
    quantiles just below and above the middle enclose it; rows below them are only counted,
    and only the sizes between them are sorted. So a venue with a third of all rows
    never has them sorted in one task.
    """
    # As doubles throughout, which keeps the order of sizes too large for exact ones.
    near = F.col("size").cast("double")
    around = F.percentile_approx(near, [0.5 - 2 * SKETCH_ERROR, 0.5 + 2 * SKETCH_ERROR], int(1 / SKETCH_ERROR))
    enclosed = sizes.groupBy("venue_id").agg(around.alias("around"), F.count("*").alias("n")).where(F.col("n") >= min_invoices)
    # Sizes below the enclosed range are counted together, as one row.
    placed = F.when(near >= F.col("around")[0], F.col("size")).otherwise(F.lit(0))
    counts = (
        sizes.join(enclosed, "venue_id")
        .where(near <= F.col("around")[1])
        .groupBy("venue_id", "n", placed.alias("size"))
        .agg(F.count("*").alias("rows"))
    )
    upwards = Window.partitionBy("venue_id").orderBy("size")
    reached = counts.withColumn("reached", F.sum("rows").over(upwards))
    return reached.where(F.col("reached") * 2 >= F.col("n")).groupBy("venue_id").agg(F.min("size").alias("usual"))


def suspect_amounts(detail: DataFrame, factor: int = 50, min_invoices: int = 20) -> DataFrame:
    """Detail rows whose amount is at least ``factor`` times their venue's usual one, with ``usual_amount``.

    Refunds are judged by their absolute value. Amounts of 0 don't count towards the usual
    amount, nor do rows without a venue, which are never returned. Repeated rows count and
    are returned each time.
    """
    size = F.abs(money("amount"))
    sizes = detail.where(F.col("venue_id").isNotNull()).select("venue_id", size.alias("size")).where("size > 0")
    usual = usual_amounts(sizes, min_invoices)
    return (
        detail.join(usual, "venue_id")
        .where(size >= F.col("usual") * factor)
        .select(*detail.columns, F.col("usual").cast("double").alias("usual_amount"))
    )
