"""Run one job over a data folder and write its result as Parquet.

    spark-submit halyard/cli.py <job> <data_dir> <output> [--overwrite]
    python -m halyard.cli --list

``<job>`` is a function name from :mod:`halyard.plans` (for example
``market.best_symbol_per_month`` or just ``best_symbol_per_month``).  The
output path is not replaced unless ``--overwrite`` is given.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from halyard.plans import climate, events, market, posts

MODULES = {"market": market, "events": events, "climate": climate, "posts": posts}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public ``(spark, data_dir)`` functions of the plan modules, keyed ``module.name``."""
    found = {}
    for mod_name, module in MODULES.items():
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                found[f"{mod_name}.{name}"] = fn
    return found


def resolve(name: str) -> Callable[[SparkSession, str], DataFrame]:
    table = jobs()
    if name in table:
        return table[name]
    matches = [fn for key, fn in table.items() if key.split(".", 1)[1] == name]
    if len(matches) != 1:
        raise SystemExit(f"unknown or ambiguous job {name!r}; use --list")
    return matches[0]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--overwrite", action="store_true")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(jobs())))
        return
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    spark = SparkSession.builder.appName(f"halyard {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.data_dir)
    result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
