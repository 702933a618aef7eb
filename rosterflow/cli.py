"""Command line: build the extracts and the Staff interchange.

    python -m rosterflow.cli live-extract  (--tables DIR | --database NAME) --out DIR
    python -m rosterflow.cli staged-extract (--tables DIR | --database NAME) --out DIR [--intended-suffix]
    python -m rosterflow.cli interchange --associations FILE... --extract PATH --out DIR
                                         [--run-time 2020-03-06T14:05] [--encoding UTF-16]
                                         [--skip-malformed]

Without ``--master`` the session comes from the environment (spark-submit).
"""

from __future__ import annotations

import argparse
import datetime

from rosterflow.plans.interchange import interchange_from_files
from rosterflow.plans.live_extract import live_extract_from
from rosterflow.plans.staged_extract import staged_extract_from
from rosterflow.schemas import EXTRACT_COLUMNS
from rosterflow.session import build_session
from rosterflow.sources.tables import CatalogTables, Tables
from rosterflow.sources.tsv import write_tsv


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one command, return the exit status."""
    parser = argparse.ArgumentParser(prog="rosterflow")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("live-extract", "staged-extract"):
        cmd = sub.add_parser(name)
        source = cmd.add_mutually_exclusive_group(required=True)
        source.add_argument("--tables", help="folder of <table>.parquet files")
        source.add_argument("--database", help="catalog database that holds the tables")
        cmd.add_argument("--out", required=True, help="output folder for the tab-delimited extract")
        cmd.add_argument("--single-file", action="store_true")
        if name == "staged-extract":
            cmd.add_argument("--intended-suffix", action="store_true",
                             help="decode generation codes by their code column")
    inter = sub.add_parser("interchange")
    inter.add_argument("--associations", nargs="+", required=True)
    inter.add_argument("--extract", nargs="+", required=True)
    inter.add_argument("--out", required=True)
    inter.add_argument("--run-time", default=None, help="local run time, ISO format (default: now)")
    inter.add_argument("--encoding", default="UTF-8")
    inter.add_argument("--skip-malformed", action="store_true",
                       help="save association records that do not parse beside --out instead of failing")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "interchange":
        run_ts = datetime.datetime.fromisoformat(args.run_time) if args.run_time else None
        records = interchange_from_files(spark, args.associations, args.extract, args.out, run_ts,
                                         args.encoding, skip_malformed=args.skip_malformed)
        print(f"{records.count()} Staff records written to {args.out}")
        return 0
    tables = CatalogTables(spark, args.database) if args.database else Tables(spark, args.tables)
    if args.command == "live-extract":
        extract = live_extract_from(tables)
    else:
        extract = staged_extract_from(tables, suffix_key="gen_code" if args.intended_suffix else "name_suffix")
    write_tsv(extract, args.out, single_file=args.single_file,
              order=EXTRACT_COLUMNS if args.single_file else ())
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
