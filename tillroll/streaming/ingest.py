"""Structured Streaming ingestion of landing files as they arrive.

Two queries are offered:

* :func:`start_ingest` loads pending files into an :class:`InvoiceStore` at each trigger:
  invalid lines quarantined, touched rollup days replaced, files committed last. The store's
  ledger is its position: it holds each file's path, size and modification time, so new
  content under a known name is loaded, which a stream of file names would pass over.
* :func:`start_running_totals` reads the landing folder with the binary-file stream source
  and keeps per-venue daily totals in the streaming state store (update mode). Changed
  totals are merged into a day-partitioned table. Each file arrives whole, so its header
  travels with its lines. The state lies in RocksDB, on the executors' disks.

A stopped query resumes without losing or re-reading a file. There is no watermark:
invoices of any age are accepted, so the totals state holds one entry per venue and day.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.csv_text import unix_lines
from tillroll.functions.values import midnight, money
from tillroll.operators import validate
from tillroll.plans.scheduled import run_until_caught_up
from tillroll.plans.store import InvoiceStore
from tillroll.schema import ELIGIBLE_PATH_PATTERN
from tillroll.sources import csv_lines
from tillroll.sources.landing import IDENTITY, ledger_identities

ELIGIBLE_GLOB = "*/invoices_" + "[0-9]" * 8 + ".csv"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
TOTALS_SCHEMA = "venue_id string, datetime_created timestamp_ntz, amount double, day date"


def landing_file_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of eligible landing files: ``file_id, path, size_bytes, modified_at, content``.

    ``path`` is given relative to the landing folder as ``/landing/<team>/<name>``,
    the form the ledger records. A trigger takes every file that has arrived, unless
    ``files_per_trigger`` sets a limit.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("maxFileAge", "36500d")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.load(f"{landing_dir.rstrip('/')}/{ELIGIBLE_GLOB}")
    inner = re.escape(landing_dir.removeprefix("file:").strip("/"))
    rel = F.regexp_extract(F.col("path"), rf"^(?:file:)?/*{inner}(/.*)$", 1)
    path = F.concat(F.lit("/landing"), rel)
    return (
        raw.select(
            F.xxhash64(path).alias("file_id"),
            path.alias("path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            unix_lines(F.decode(F.col("content"), "UTF-8")).alias("content"),
        )
        .where(F.col("path").rlike(ELIGIBLE_PATH_PATTERN))
    )


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    store: InvoiceStore,
    checkpoint_location: str,
    *,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "10 minutes",
) -> StreamingQuery:
    """Start the ingestion stream; it loads what is pending at each trigger, or once with ``available_now``.

    Files are loaded oldest first, at most ``files_per_trigger`` as one batch.
    """

    def ingest(_tick: DataFrame, _epoch_id: int) -> None:
        run_until_caught_up(store, landing_dir, most_files=files_per_trigger)

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = ticks.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def staged_stream(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Valid, typed rows of a file stream, leaving out files whose identity is in the ledger."""
    fresh = files.join(ledger_identities(ledger), IDENTITY, "left_anti")
    typed = validate.typed_rows(csv_lines.csv_scan_lines(csv_lines.file_content_lines(fresh)))
    return validate.staged_rows(typed)


def running_totals(staged: DataFrame) -> DataFrame:
    """Per venue and day, the exact running total of staged amounts (stateful)."""
    return staged.groupBy("venue_id", midnight("datetime_created").alias("datetime_created")).agg(
        F.sum(money("amount")).alias("money")
    )


def merge_totals(table_path: str):
    """``foreachBatch`` function merging changed totals into a day-partitioned Parquet table.

    Only the days present in the micro-batch are rewritten: their other
    venues' rows are kept, the changed (venue, day) rows replaced.
    """

    def merge(changed: DataFrame, epoch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.select(
            "venue_id", "datetime_created", F.col("money").cast("double").alias("amount"),
            F.to_date("datetime_created").alias("day"),
        ).checkpoint(eager=True)
        days = [r.day for r in changed.select("day").distinct().collect()]
        if not days:
            return
        current = spark.read.schema(TOTALS_SCHEMA).parquet(table_path).where(F.col("day").isin(days))
        kept = current.alias("c").join(
            changed.alias("n"),
            F.col("c.venue_id").eqNullSafe(F.col("n.venue_id"))
            & (F.col("c.datetime_created") == F.col("n.datetime_created")),
            "left_anti",
        )
        merged = kept.select(*changed.columns).unionByName(changed).checkpoint(eager=True)
        # Dealt by day, a day's rows go to one file, not to one of every task.
        (
            merged.repartition("day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(table_path)
        )

    return merge


def start_running_totals(
    spark: SparkSession,
    landing_dir: str,
    ledger: DataFrame,
    table_path: str,
    checkpoint_location: str,
    *,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "10 minutes",
) -> StreamingQuery:
    """Start the running per-venue daily totals over newly arriving files."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Create the (empty) totals table so the first merge can read it.
    spark.createDataFrame([], TOTALS_SCHEMA).write.mode("append").partitionBy("day").parquet(table_path)
    totals = running_totals(staged_stream(landing_file_stream(spark, landing_dir, files_per_trigger), ledger))
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(merge_totals(table_path))
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
