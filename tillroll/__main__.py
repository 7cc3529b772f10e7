"""Run one job from the command line.

    python -m tillroll JOB FOLDER [--output PATH] [--show N] [--master URL]

JOB is a function of `tillroll.plans.jobs` taking (spark, folder); FOLDER holds the
landed raw tables. The result is shown, or written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import inspect

from tillroll.plans import jobs
from tillroll.session import build_session


def available_jobs() -> dict:
    """Public functions of `tillroll.plans.jobs` whose first two parameters are spark, folder."""
    found = {}
    for name, fn in inspect.getmembers(jobs, callable):
        if name.startswith("_") or not inspect.isfunction(fn):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = known[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
