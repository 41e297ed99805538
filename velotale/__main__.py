"""Run one job from the command line and write its result.

    spark-submit --py-files velotale.zip -m velotale JOB BASE OUT [--format parquet|json] [--list]

JOB is the name of a job in ``velotale.plans`` taking ``(spark, base)``;
BASE is the folder holding the landed tables; OUT is where the result is
written (replaced if it exists).  Set ``spark.checkpoint.dir`` to shared
storage on a cluster: jobs that build tables write there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from velotale.plans import activities, completions, enrichment, payloads, places, routes, tracks

MODULES = (activities, tracks, places, routes, payloads, completions, enrichment)


def jobs() -> dict:
    """Every job taking exactly ``(spark, base)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="velotale", description="Run one velotale job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            summary = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if not (args.job and args.base and args.out):
        parser.error("JOB, BASE and OUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")
    from velotale.session import build_session

    spark = build_session()
    result = available[args.job](spark, args.base)
    if args.format == "json":
        from velotale.sources.sinks import write_json

        write_json(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
