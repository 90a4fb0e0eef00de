"""Load new invoice files into a lasting store, or run one named job over a tables folder.

    python -m tillroll ingest hdfs:///landing hdfs:///archive invoices --location hdfs:///warehouse/invoices
    python -m tillroll daily_venue_totals /data/invoices /data/out/daily_venue_totals

``ingest`` is the command to schedule: each call loads the files that arrived since the last
one, archives them, and prints what it did as one line of JSON. Its tables are found
again through the session's catalog, so that must last too (a Hive metastore). A named job
writes its result as Parquet.

The session reads ``spark.checkpoint.dir`` from the environment's Spark
configuration (``spark-submit --conf``); jobs that keep tables need it.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import sys

from pyspark.sql import DataFrame

from tillroll.plans import detail_jobs, landing_jobs, scheduled, store_jobs
from tillroll.plans.store import InvoiceStore
from tillroll.session import build_session


def available_jobs() -> dict:
    """Every public function of the job modules that takes (spark, tables_dir)."""
    jobs = {}
    for module in (landing_jobs, detail_jobs, store_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"] and returns_frame:
                jobs[name] = fn
    return jobs


def ingest(argv: list[str]) -> None:
    """Run the scheduled job once."""
    parser = argparse.ArgumentParser(prog="python -m tillroll ingest", description=ingest.__doc__)
    parser.add_argument("landing", help="folder with one folder of invoice files for each team")
    parser.add_argument("archive", help="folder that loaded files move to")
    parser.add_argument("database", help="name of the store's database")
    parser.add_argument("--location", default=None, help="folder of the database, when it is first made")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name="tillroll-ingest", **{"spark.sql.catalogImplementation": "hive"})
    store = InvoiceStore(spark, args.database, args.location).create_tables()
    run = scheduled.run_folder(store, args.landing, args.archive)
    print(json.dumps(dataclasses.asdict(run), default=str))
    spark.stop()


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["ingest"]:
        return ingest(argv[1:])
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tillroll", description="Run one named job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding the input Parquet tables")
    parser.add_argument("output", help="folder to write the result to (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"tillroll-{args.job}")
    jobs[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
