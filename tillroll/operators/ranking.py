"""Ranking within groups without putting a whole group into one task.

``rank`` over a window partitioned by the group puts every row of a group
(e.g. every venue of a month) into a single task. Here the rows are sorted
globally with range partitioning instead, so a large group spreads over many
partitions; each row's position in its group is its index inside its sorted
partition plus the row counts of the same group in earlier partitions (a
table with one row per partition and group). Equal values get the position
of the first of them, which is the rank: 1 plus the number of rows in the
group with a strictly larger value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def rank_desc(df: DataFrame, group: str, value: str, tie_break: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: 1 + number of rows of the same ``group`` with a larger ``value``.

    ``tie_break`` makes the sort order total; it does not affect ranks.
    ``value`` must not be null.
    """
    ordered = df.orderBy(F.col(group).asc(), F.col(value).desc(), F.col(tie_break).asc()).checkpoint(eager=True)
    numbered = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_row"),
    )
    # One row per (sorted partition, group): tiny next to the data.
    spans = numbered.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select("_part", group, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    positioned = numbered.join(F.broadcast(offsets), ["_part", group]).select(
        *df.columns, (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("_pos")
    )
    firsts = positioned.groupBy(group, value).agg(F.min("_pos").alias(rank_col))
    return positioned.join(firsts, [group, value]).select(*df.columns, F.col(rank_col).cast("int"))
