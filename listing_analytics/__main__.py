"""Command line: run one job over a folder of listing tables.

    python -m listing_analytics JOB TABLES_DIR [--show N | --out PATH] [--master URL]
    python -m listing_analytics JOB --tsv PATH --csv PATH [--show N | --out PATH]
    python -m listing_analytics JOB TABLES_DIR --set NAME=VALUE ...
    python -m listing_analytics --list

``--tsv`` and ``--csv`` name folders of export files to run on instead of tables;
a job needs those that it reads.  ``--set`` gives a job one of its parameters, such as
``--set max_k=12`` for the clustering.  ``--show`` prints the first N rows; ``--out`` writes the result as Parquet
to a path that must not exist yet.  Jobs that publish tables or files also
write under ``listing_analytics.output.dir`` or ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from listing_analytics import jobs
from listing_analytics.plans.exports_import import stage_export_folders
from listing_analytics.session import build_session, new_run_dir


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def parameters(job, settings: list[str]) -> dict:
    """The values of ``NAME=VALUE`` settings, typed as literals where they are any."""
    known = list(inspect.signature(job).parameters)[2:]
    values = {}
    for setting in settings:
        name, found, value = setting.partition("=")
        if not found or name not in known:
            raise ValueError(f"{setting!r} sets no parameter of the job; it has {', '.join(known) or 'none'}")
        try:
            values[name] = ast.literal_eval(value)
        except (SyntaxError, ValueError):
            values[name] = value
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m listing_analytics", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder with listings, listing_lines and csv_files Parquet")
    parser.add_argument("--tsv", help="tab-separated export files to run on")
    parser.add_argument("--csv", help="CSV export files to run on")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new path instead of printing")
    parser.add_argument("--master", help="Spark master URL, for example local[8]")
    args = parser.parse_args(argv)

    catalogue = available_jobs()
    if args.list:
        for name, fn in sorted(catalogue.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not args.job or bool(args.tables_dir) == bool(args.tsv or args.csv):
        parser.error("JOB and either TABLES_DIR or export files are required")
    if args.job not in catalogue:
        parser.error(f"unknown job {args.job!r}; see --list")
    try:
        settings = parameters(catalogue[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))

    spark = build_session(args.master)
    tables_dir = args.tables_dir or stage_export_folders(spark, new_run_dir(spark, "export_files"), args.tsv, args.csv)
    result = catalogue[args.job](spark, tables_dir, **settings)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
