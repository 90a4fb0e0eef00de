"""Distributed ranking equals window rank, with ties spread over many partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.ranking import rank_desc


def test_rank_desc_matches_window_rank(spark):
    rng = random.Random(7)
    # Made-up amounts: few distinct values so ties are large and cross partitions.
    rows = [(f"m{rng.randint(1, 3)}", f"v{i}", float(rng.choice([0, 5, 5, 10, 20, 20, 20]))) for i in range(3000)]
    df = spark.createDataFrame(rows, "month string, venue_id string, money double").repartition(13)
    # Keep 17 sorted partitions: without this, adaptive execution merges them into one.
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = rank_desc(df, "month", "money", "venue_id")
        got = {(r.month, r.venue_id): r.rank for r in ranked.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    window = Window.partitionBy("month").orderBy(F.col("money").desc())
    want = {(r.month, r.venue_id): r.rank for r in df.withColumn("rank", F.rank().over(window)).collect()}
    assert got == want
