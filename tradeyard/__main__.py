"""Command line: run the pipeline's jobs over real folders.

    python -m tradeyard curate-file --job-name NAME --input-path raw/yyyymmdd=D/f.csv \\
        --raw-root /lake/raw --processed-root /lake/processed [--mode MODE]
    python -m tradeyard curate --raw-root /lake/raw --processed-root P --quarantine-root Q
    python -m tradeyard backfill --raw-root /lake/raw --processed-root P --quarantine-root Q
    python -m tradeyard ingest --raw-root /lake/raw --processed-root P --quarantine-root Q --checkpoint C
    python -m tradeyard load --raw-root /lake/raw --tables-root T [--load-type INCREMENTAL|FULL]
    python -m tradeyard staged-load --processed-root P --tables-root T [--load-type INCREMENTAL|FULL]

Each command prints one JSON line describing what it did. The landed-file
inventory of ``load`` comes from listing the raw folder.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import functions as F

from tradeyard.plans import curation, loads
from tradeyard.session import build_session
from tradeyard.sinks.lake import write_processed
from tradeyard.sinks.store import TableStore
from tradeyard.sources.catalog import create_tables
from tradeyard.sources.files import list_objects, raw_file_reader, read_raw_files, stream_raw_files
from tradeyard.streaming import ingest


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tradeyard")
    sub = p.add_subparsers(dest="command", required=True)

    one = sub.add_parser("curate-file", help="curate the one raw file named by --input-path")
    one.add_argument("--job-name", required=True)
    one.add_argument("--input-path", required=True, help="object key, e.g. raw/yyyymmdd=20260401/a.csv")
    one.add_argument("--raw-root", required=True, help="folder holding the objects under raw/")
    one.add_argument("--processed-root", required=True)
    one.add_argument("--mode", default="", help="recorded in the output only")

    helps = {
        "curate": "curate every file of a raw folder into the lake and the quarantine",
        "backfill": "curate historic folders whose names contain a date",
        "ingest": "curate only files not taken by an earlier run (checkpointed)",
    }
    for name, text in helps.items():
        c = sub.add_parser(name, help=text)
        c.add_argument("--raw-root", required=True)
        c.add_argument("--processed-root", required=True)
        c.add_argument("--quarantine-root", required=True)
        if name == "ingest":
            c.add_argument("--checkpoint", required=True)

    load = sub.add_parser("load", help="ledger loader")
    load.add_argument("--raw-root", required=True)
    load.add_argument("--tables-root", required=True)
    load.add_argument("--load-type", default="INCREMENTAL")

    staged = sub.add_parser("staged-load", help="staged loader")
    staged.add_argument("--processed-root", required=True)
    staged.add_argument("--tables-root", required=True)
    staged.add_argument("--load-type", default="INCREMENTAL")
    for command in (load, staged):
        command.add_argument("--database", help="also open the tables to SQL by name in this catalog database")
    return p


def main(argv: list[str] | None = None, spark=None) -> dict:
    args = _parser().parse_args(argv)
    spark = spark or build_session(f"tradeyard-{args.command}")

    def tables() -> TableStore:
        return create_tables(spark, args.database, args.tables_root) if args.database else TableStore(spark, args.tables_root)

    if args.command == "curate-file":
        reader = raw_file_reader(spark, args.raw_root)
        curation.check_input_path(spark, args.input_path, args.job_name)
        lines = reader([args.input_path])
        rows = curation.curate_lines_of_file(spark, lines, args.input_path, args.job_name)
        written = not lines.filter(F.col("line_no") > 1).isEmpty()
        if written:
            write_processed(rows, args.processed_root)
        result = {"job": args.job_name, "input_path": args.input_path, "mode": args.mode, "written": written}
    elif args.command in ("curate", "backfill"):
        lines = read_raw_files(spark, args.raw_root)
        job = curation.run_curation if args.command == "curate" else curation.backfill_job
        result = {"written": job(spark, lines, args.processed_root, args.quarantine_root)}
    elif args.command == "ingest":
        ingest.ingest_new_files(
            stream_raw_files(spark, args.raw_root), args.processed_root, args.quarantine_root, args.checkpoint
        )
        result = {"status": "SUCCESS"}
    elif args.command == "load":
        landed = list_objects(spark, args.raw_root).withColumn("etag", F.lit(None).cast("string"))
        summary = loads.load_files(
            spark, raw_file_reader(spark, args.raw_root), landed, tables(), args.load_type
        )
        result = summary.first().asDict()
    else:
        summary = loads.load_staged(spark, args.processed_root, tables(), args.load_type)
        result = summary.first().asDict()
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
    sys.exit(0)
