"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that the one before kept, and its result is written as
Parquet before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import session
from tillroll.llm import decontamination, near_duplicates, packing, quality_rules, site_lines
from tillroll.llm.jobs import vocabulary_file

# What operators read. Other columns pass by under names of their own, so that no result replaces them.
READ = ("doc_id", "text", "source")
ROW_KEY = "key of doc_id and text"


def _set_apart(docs: DataFrame) -> DataFrame:
    return docs.withColumnsRenamed({name: f"own {name}" for name in docs.columns if name not in READ})


def _put_back(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select([F.col(name if name in READ else f"`own {name}`").alias(name) for name in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    session.configure(spark)
    return _put_back(quality_rules.quality_scores(_set_apart(docs)).where("quality.kept"), docs)


def without_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources repeat; ``n_chars`` follows the text, null without one."""
    cleaned = _put_back(site_lines.remove_site_lines(_set_apart(docs)), docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Documents are told apart by doc_id and text, so different texts under one doc_id both count.
    """
    keyed = docs.withColumn(ROW_KEY, F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicates(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"))
    kept = groups.where("kept").select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return keyed.join(kept, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY, "doc_id"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _put_back(decontamination.find_leaks(_set_apart(docs), benchmark).where(F.size("leaks") == 0), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1,024 tokens."""
    return packing.pack_documents(docs, vocabulary_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", good_documents),
    ("line_dedup", without_site_lines),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the packed sequences."""
    area = session.new_work_area(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{area}/{name}")
        docs = spark.read.parquet(f"{area}/{name}")
    return docs
