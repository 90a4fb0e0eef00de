"""Reading the stored input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder, e.g. ``landing_lines``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a CPU-heavy input over all cores when its scan yields fewer splits.

    A small table stored as one row group arrives as a single partition; the
    per-line parsing that follows would then run in one task. On a large
    input the scan already has many splits and nothing is shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
