"""Command-line runner: ``python -m tessera.cli JOB --input DIR [--output DIR] [--show N]``.

Runs one job over the tables in ``--input`` (``<DIR>/<table>.parquet``). With ``--output``
the job writes its files there (report lines, CSV, quarantine, models); ``--show`` prints the
first rows of the result. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from tessera.jobs import approx, commerce, models, ratings, streams, text
from tessera.session import build_session

MODULES = (ratings, text, commerce, approx, models, streams)


def jobs() -> dict:
    """Every public job function, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "base_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="tessera", description="Run one analysis job over a folder of tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--input", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="folder for the job's written files")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print (0 for none)")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    spark = build_session(app_name=f"tessera-{args.job}", master=args.master)
    result = available[args.job](spark, args.input, args.output)
    if args.show:
        result.show(args.show, truncate=False)
    elif args.output is None:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
