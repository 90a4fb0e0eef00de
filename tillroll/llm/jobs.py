"""The operators of this package applied to a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination,
    near_duplicates,
    packing,
    quality_rules,
    resampling,
    secret_scan,
    site_lines,
    subword_scores,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that share 85 percent of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), min_percent=85)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text counts and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.quality_scores(docs).select("doc_id", "quality.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), vocabulary_file())
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's secrets: counts by kind, a checksum of the pattern matches, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = secret_scan.fit_random_strings(secret_scan.labelled_tokens(docs))
    names = F.array(*[F.lit(name) for name, *_ in secret_scan.PATTERNS], F.lit("random"))

    def listed(spans: Column) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
        return F.array_join(parts, ",")

    def counted(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("secrets", lambda s: s["kind"] < len(secret_scan.PATTERNS))
    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *[counted(kind).alias(f"n_{name}") for kind, (name, *_) in enumerate(secret_scan.PATTERNS)],
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity; a third of the documents is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each passage of a benchmark item in a document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def documents_without_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources have."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return site_lines.remove_site_lines(docs)


def resampled_documents(spark: SparkSession, folder: str, target_docs: int = 200_000) -> DataFrame:
    """Documents drawn to resemble those labelled as good, as large a share as is labelled so.

    The model of the good texts is fitted on about ``target_docs`` of them at most, chosen by a
    hash of their doc_id. Their ids are few enough to go to every task, so no text is shuffled.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share, good = labels.agg(F.avg("quality"), F.count_if(F.col("quality") == 1)).first()
    part = min(1.0, target_docs / max(1, good))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < part * 1_000_003
    target = docs.join(F.broadcast(labels.where((F.col("quality") == 1) & chosen)), "doc_id", "left_semi")
    return resampling.resample(docs, target, share or 0.0)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability under word counts and under subword pieces.

    A seventh of the documents is held out from training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = subword_scores.score_texts(docs, pieces, trains=~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
