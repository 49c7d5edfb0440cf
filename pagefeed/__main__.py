"""Run one job from the command line and write (or show) its result.

    python -m pagefeed hourly_domain_counts /data/feed --param as_of="2026-05-09 06:30:00" \\
        --out /data/reports/hourly --format parquet

Parameters are passed as ``name=value`` text; whole numbers become integers.  The session is
whatever ``spark-submit`` or the Spark defaults provide.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pagefeed import jobs


def available_jobs() -> dict:
    """Every public job of :mod:`pagefeed.jobs` (functions taking ``spark, data_dir``)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ \
                and params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def _value(text: str):
    return int(text) if text.lstrip("-").isdigit() else text


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m pagefeed", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding the landed Parquet tables")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"pagefeed {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
