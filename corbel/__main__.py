"""Command line: list the analyses, or run one over a folder of Parquet tables.

    python -m corbel list
    python -m corbel run revenue_per_hotel /data/export --out /data/out/revenue_per_hotel
    python -m corbel run top_airports /data/ontime --show 20
"""

from __future__ import annotations

import argparse
import sys

from corbel.catalog import describe, runners
from corbel.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="corbel")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the analyses")
    run = commands.add_parser("run", help="run one analysis over <root>/<table>.parquet")
    run.add_argument("name")
    run.add_argument("root")
    run.add_argument("--out", help="write the result here (Parquet unless --format)")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="errorifexists")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    available = runners()
    if args.command == "list":
        for name in available:
            print(f"{name:28s} {describe(name)}")
        return 0
    if args.name not in available:
        print(f"unknown analysis {args.name!r}; see `python -m corbel list`", file=sys.stderr)
        return 2
    spark = build_session()
    result = available[args.name](spark, args.root)
    if args.out:
        result.write.mode(args.mode).format(args.format).save(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
