"""Command line: run one job over a folder of dump tables and store its result.

    python -m sitepulse user_activity /data/qa --out /data/out/user_activity
    python -m sitepulse user_activity /data/qa --option days=30 --option as_of=2024-07-01T00:00:00
    python -m sitepulse --list

The session comes from the environment (spark-submit, cluster defaults); the
result is written as Parquet, or shown when no ``--out`` is given.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sitepulse import jobs
from sitepulse.session import DEFAULT_CONF


def available_jobs() -> dict:
    """Every public job of ``sitepulse.jobs``: functions taking (spark, root, ...)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "root"]:
            found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sitepulse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--option", action="append", default=[], help="job option as name=value")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.root:
        parser.error(f"unknown job or missing root; run with --list (got {args.job!r})")
    options = dict(o.split("=", 1) for o in args.option)
    spark = SparkSession.builder.appName(f"sitepulse-{args.job}").getOrCreate()
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    result = registry[args.job](spark, args.root, **{k: _value(v) for k, v in options.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
