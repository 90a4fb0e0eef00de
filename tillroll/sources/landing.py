"""The landing area: which files the job reads, which are new, which are archived.

A landing area is described by two frames:

* ``files``: the listing, ``file_id, path, size_bytes, modified_at``;
* ``lines``: the content, ``file_id, line_no, text`` with line 1 the header.

:func:`read_landing_folder` builds both from a real folder; the stored
``landing_files`` / ``landing_lines`` tables have the same layout. The ledger
(``batch_id, path, size_bytes, modified_at, processed_at``) records the files
earlier runs consumed; a file's identity is its (path, size, modification time).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.schema import ELIGIBLE_PATH_PATTERN
from tillroll.sources import folders

IDENTITY = ["path", "size_bytes", "modified_at"]


def team_of(path: F.Column) -> F.Column:
    """Team folder of a landing path: the segment after /landing/."""
    return F.nullif(F.regexp_extract(path, r"^/landing/([^/]+)/", 1), F.lit(""))


def landing_manifest(files: DataFrame) -> DataFrame:
    """Files the ingestion job reads: ``/landing/<team>/invoices_<8 digits>.csv``.

    Matching is on the path alone: case-sensitive, anchored, one folder level.
    The digits are never read as a date; empty and header-only files are listed.
    """
    path = F.col("path")
    return files.where(path.rlike(ELIGIBLE_PATH_PATTERN)).select(
        "file_id",
        "path",
        F.regexp_extract(path, ELIGIBLE_PATH_PATTERN, 1).alias("team"),
        F.regexp_extract(path, ELIGIBLE_PATH_PATTERN, 2).alias("file_name"),
        "size_bytes",
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
    )


def ledger_identities(ledger: DataFrame) -> DataFrame:
    """Distinct identities of consumed files; retried runs that repeat rows count once."""
    return ledger.select(
        "path", "size_bytes", F.col("modified_at").cast("timestamp_ntz").alias("modified_at")
    ).distinct()


@dataclass
class LandingArea:
    """A landing listing with its content and the ledger of consumed files."""

    files: DataFrame
    lines: DataFrame
    ledger: DataFrame | None = None

    @cached_property
    def manifest(self) -> DataFrame:
        return landing_manifest(self.files)

    @cached_property
    def listed_ledger(self) -> DataFrame:
        """Ledger rows whose path is in the current listing (the rest cannot match)."""
        ledger = self.ledger if self.ledger is not None else _empty_ledger(self.files)
        paths = self.manifest.select("path")
        return ledger.join(paths, "path", "left_semi")

    @cached_property
    def pending(self) -> DataFrame:
        """Eligible files whose identity matches no ledger row."""
        return pending_files(self.manifest, self.listed_ledger)

    @cached_property
    def consumed(self) -> DataFrame:
        """Eligible files whose identity is already in the ledger."""
        return self.manifest.join(ledger_identities(self.listed_ledger), IDENTITY, "left_semi")


def _empty_ledger(files: DataFrame) -> DataFrame:
    return files.sparkSession.createDataFrame(
        [], "batch_id string, path string, size_bytes bigint, modified_at timestamp_ntz, processed_at timestamp_ntz"
    )


def pending_files(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Eligible files not yet consumed, judged by (path, size, modification time).

    ``seen_before`` is true when the path was consumed before in any version,
    i.e. the file was re-delivered under a known name.
    """
    identities = ledger_identities(ledger)
    seen_paths = ledger.select("path").distinct().withColumn("seen_before", F.lit(True))
    return (
        manifest.join(identities, IDENTITY, "left_anti")
        .join(seen_paths, "path", "left")
        .select(
            "file_id",
            "path",
            "size_bytes",
            "modified_at",
            F.coalesce("seen_before", F.lit(False)).alias("seen_before"),
        )
    )


def redelivered_files(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Eligible files that reuse a consumed path with another size or time.

    The last consumption is the ledger row with the latest ``processed_at``
    (ties: greatest ``modified_at``, then greatest ``batch_id``).
    """
    ledger = ledger.select(
        "batch_id", "path", "size_bytes",
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
        F.col("processed_at").cast("timestamp_ntz").alias("processed_at"),
    )
    order = F.struct(F.col("processed_at"), F.col("modified_at"), F.col("batch_id"))
    last = ledger.groupBy("path").agg(
        F.max_by(F.struct("batch_id", "size_bytes", "modified_at"), order).alias("last"),
        F.count_distinct("size_bytes", "modified_at").alias("consumed_times"),
    )
    return (
        manifest.join(ledger_identities(ledger), IDENTITY, "left_anti")
        .join(last, "path")
        .select(
            "file_id",
            "path",
            "size_bytes",
            "modified_at",
            F.col("last.batch_id").alias("last_batch_id"),
            F.col("last.size_bytes").alias("last_size_bytes"),
            F.col("last.modified_at").alias("last_modified_at"),
            "consumed_times",
        )
    )


def archive_plan(area: LandingArea, pending: DataFrame | None = None) -> DataFrame:
    """Where each listed file goes once a run has committed its batch.

    Consumed files (this run's pending files plus eligible files whose
    identity is already in the ledger) move to ``/archive/<team>/<name>``;
    every other file, decoys and sub-folders included, stays where it is.
    """
    pending = area.pending if pending is None else pending
    consumed = (
        pending.select("file_id")
        .unionByName(area.consumed.select("file_id"))
        .distinct()
        .withColumn("archived", F.lit(True))
    )
    return (
        area.files.select("file_id", "path")
        .join(consumed, "file_id", "left")
        .join(area.manifest.select("file_id", "team", "file_name"), "file_id", "left")
        .select(
            "file_id",
            "path",
            F.coalesce("archived", F.lit(False)).alias("archived"),
            F.when(
                F.col("archived"), F.concat(F.lit("/archive/"), "team", F.lit("/"), "file_name")
            ).otherwise(F.col("path")).alias("new_path"),
        )
    )


def team_delivery_report(area: LandingArea) -> DataFrame:
    """Per team folder: files delivered, eligible, ignored, pending, empty, header-only, bytes.

    A file holds exactly one line when its size is its first line's bytes plus
    the newline, so only line 1 of each file is read, never the whole content.
    """
    first_lines = (
        area.lines.where(F.col("line_no") == 1)
        .join(area.manifest.select("file_id"), "file_id", "left_semi")
        .select("file_id", (F.octet_length("text") + 1).alias("first_line_bytes"))
    )
    eligible = (
        area.manifest.join(first_lines, "file_id", "left")
        .join(area.pending.select("file_id").withColumn("is_pending", F.lit(True)), "file_id", "left")
        .select(
            "file_id",
            F.lit(True).alias("is_eligible"),
            F.coalesce("is_pending", F.lit(False)).alias("is_pending"),
            (F.col("size_bytes") == 0).alias("zero_byte"),
            F.coalesce(F.col("size_bytes") == F.col("first_line_bytes"), F.lit(False)).alias("header_only"),
            "size_bytes",
        )
    )
    return (
        area.files.select("file_id", team_of(F.col("path")).alias("team"))
        .where(F.col("team").isNotNull())
        .join(eligible, "file_id", "left")
        .groupBy("team")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("is_eligible")).alias("eligible"),
            F.count_if(F.col("is_pending")).alias("pending"),
            F.count_if(F.col("zero_byte")).alias("zero_byte"),
            F.count_if(F.col("header_only")).alias("header_only"),
            F.coalesce(F.sum(F.when(F.col("is_eligible"), F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("eligible_bytes"),
        )
        .select(
            "team", "files", "eligible", (F.col("files") - F.col("eligible")).alias("ignored"),
            "pending", "zero_byte", "header_only", "eligible_bytes",
        )
    )


def read_landing_folder(spark: SparkSession, folder: str, ledger: DataFrame | None = None) -> LandingArea:
    """Listing of all files below a real landing folder, empty ones included, and the eligible ones' lines.

    With a ``ledger``, only the lines of files that are not in it are read.
    Large files are read in several splits. A line's number is its place in its split
    plus the lines of the file's earlier splits. Lines end in a newline, with or without
    a carriage return before it.
    """
    root = folder.rstrip("/")
    listing = [(f"/landing{path}", size, modified) for path, size, modified in folders.list_files(spark, root)]
    file_id = F.xxhash64("path").alias("file_id")
    files = spark.createDataFrame(listing, "path string, size_bytes bigint, modified_at timestamp_ntz").select(file_id, "*")
    wanted = landing_manifest(files) if ledger is None else LandingArea(files=files, lines=files, ledger=ledger).pending
    eligible = [row.path.removeprefix("/landing") for row in wanted.where("size_bytes > 0").select("path").collect()]
    if not eligible:
        lines = spark.createDataFrame([], "file_id bigint, line_no bigint, text string")
        return LandingArea(files=files, lines=lines, ledger=ledger)

    # Readers take paths as patterns, and give them back as the path of a URI.
    paths = [root + re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in eligible]
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.array_join(F.slice(F.split(name, "/"), -2, 2), "/")
    rows = spark.read.option("lineSep", "\n").text(paths).select(
        F.xxhash64(F.concat(F.lit("/landing/"), below)).alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.regexp_replace("value", r"\r\z", "").alias("text"),
    )
    earlier = Window.partitionBy("file_id").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        rows.groupBy("file_id", "split")
        .agg(F.min("row").alias("first"), F.count("*").alias("n"))
        .select("file_id", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
        .checkpoint()
    )
    line_no = F.col("row") - F.col("first") + F.col("before") + 1
    # One row for each split, so that the lines stay where they were read.
    lines = rows.join(F.broadcast(splits), ["file_id", "split"]).select("file_id", line_no.alias("line_no"), "text")
    return LandingArea(files=files, lines=lines, ledger=ledger)
