"""Command line: ``python -m ledgerlake <command> ...``.

Commands:

* ``refresh SOURCE ROOT``: full refresh of the warehouse at ROOT from the
  extracts in SOURCE, then the assertion suite (non-zero exit on failure).
* ``report NAME SOURCE OUT``: run one report over SOURCE and write it as
  Parquet to OUT.
* ``merge-drops ROOT SOURCE``: upsert the drop-file lines found in SOURCE
  into the clean transactions stored under ROOT.
* ``list``: print the report names.
"""

from __future__ import annotations

import argparse
import sys

from ledgerlake import jobs


def report_names() -> list[str]:
    """Names of the runnable reports in :mod:`ledgerlake.jobs`."""
    return sorted(
        name for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake", description="Retail-bank warehouse on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh")
    p.add_argument("source")
    p.add_argument("root")
    p.add_argument("--as-of", default=None)
    p.add_argument("--loaded-at", default=None)
    p.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    p = sub.add_parser("report")
    p.add_argument("name", choices=report_names())
    p.add_argument("source")
    p.add_argument("out")
    p = sub.add_parser("merge-drops")
    p.add_argument("root")
    p.add_argument("source")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(report_names()))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("ledgerlake").getOrCreate()
    if args.command == "refresh":
        from ledgerlake.plans import quality, refresh
        from ledgerlake.plans.warehouse import DEFAULT_AS_OF, DEFAULT_LOADED_AT

        try:
            report = refresh.refresh_warehouse(
                spark, args.source, args.root, args.as_of or DEFAULT_AS_OF, args.loaded_at or DEFAULT_LOADED_AT,
                source_format=args.format,
            )
        except quality.AssertionFailure as exc:
            print(f"assertions failed: {exc}", file=sys.stderr)
            return 2
        report.show(30, truncate=False)
    elif args.command == "report":
        getattr(jobs, args.name)(spark, args.source).write.mode("errorifexists").parquet(args.out)
    elif args.command == "merge-drops":
        from ledgerlake.plans import refresh
        from ledgerlake.sources.drop_lines import read_lines

        refresh.merge_drops(spark, args.root, read_lines(spark, args.source))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
