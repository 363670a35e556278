"""Run one job and store its result as Parquet.

    python -m basketwise <job> <data_dir> <output_path> [--master local[8]]
    spark-submit --py-files basketwise.zip basketwise/__main__.py <job> <data_dir> <output_path>

``job`` is a job name from ``basketwise.plans`` (for example
``hfss_audit_run`` or ``hfss_spend_share_by_year``); ``data_dir`` holds the
stored tables; the result is written to ``output_path``, which must not
exist yet.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from basketwise.plans import behaviour, changes, classification, estimates, households, linkage, panel, products, publication, quality, spend
from basketwise.session import build_session

MODULES = (quality, linkage, panel, products, classification, spend, estimates, changes, households, behaviour, publication)


def jobs() -> dict:
    """Public ``(spark, data_dir)`` jobs of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketwise", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return
    if not (args.job and args.data_dir and args.output_path):
        parser.error("job, data_dir and output_path are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master, app_name=f"basketwise-{args.job}")
    registry[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output_path)


if __name__ == "__main__":
    main()
