"""Command line: run the layer jobs or show a report.

    python -m achatlake run     --landing DIR --lake DIR [--as-of TS] [--prefix P]
    python -m achatlake layer   {bronze,silver,gold,publish} --landing DIR --lake DIR [--as-of TS]
    python -m achatlake report  NAME --landing DIR [--as-of TS] [--rows N]

With spark-submit, pass this file or ``-m achatlake`` through a wrapper; the
session takes its master and settings from the submit command.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from achatlake import reports
from achatlake.config import DEFAULT_PREFIX, as_of_text
from achatlake.plans import jobs
from achatlake.session import build_session
from achatlake.sources.lake import Lake


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="achatlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="bronze, silver, gold and publish in order")
    layer = sub.add_parser("layer", help="one layer job")
    layer.add_argument("name", choices=("bronze", "silver", "gold", "publish"))
    report = sub.add_parser("report", help="show one report")
    report.add_argument("name")
    report.add_argument("--rows", type=int, default=50)
    for p in (run, layer, report):
        p.add_argument("--landing", required=p is not layer)
        p.add_argument("--as-of", help="clock of the date rules; default: now")
        p.add_argument("--master", default=None)
    for p in (run, layer):
        p.add_argument("--lake", required=True)
        p.add_argument("--prefix", default=DEFAULT_PREFIX)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "run":
        jobs.end_to_end_job(spark, args.landing, Lake(args.lake), args.as_of, args.prefix).show()
    elif args.command == "layer":
        lake = Lake(args.lake)
        if args.name == "bronze":
            if not args.landing:
                parser.error("--landing is required for the bronze layer")
            out = jobs.bronze_ingest(spark, args.landing, lake)
        elif args.name == "silver":
            out = jobs.silver_job(spark, lake, args.as_of)
        elif args.name == "gold":
            out = jobs.gold_job(spark, lake)
        else:
            out = jobs.publish_tables(spark, lake, args.prefix)
        out.show(truncate=False)
    else:
        fn = getattr(reports, args.name, None)
        if fn is None or not callable(fn) or args.name.startswith("_"):
            parser.error(f"unknown report {args.name}")
        kwargs = {"as_of": as_of_text(args.as_of)} if "as_of" in inspect.signature(fn).parameters else {}
        fn(spark, args.landing, **kwargs).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
