"""Command line: run one job over a folder of tables and store its result.

    python -m clickreef list
    python -m clickreef run product_funnel --tables /data/shop --out /data/reports/product_funnel

The result is written as Parquet (``--format`` picks another Spark format)
to a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from clickreef.plans.catalog import JOBS
from clickreef.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickreef")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the input Parquet tables")
    run.add_argument("--out", required=True, help="where to store the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--master", default=None, help="Spark master; the cluster's default when omitted")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(args.master)
    JOBS[args.job](spark, args.tables).write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
