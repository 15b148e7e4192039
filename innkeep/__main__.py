"""Run one job from the command line and write its result as Parquet.

    python -m innkeep room_report /data/lodging /data/out/room_report --as-of 2025-07-15
    python -m innkeep --list
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date

from innkeep.plans import jobs
from innkeep.session import build_session, stages_removed
from innkeep.streaming import jobs as streams


def available() -> dict:
    found = {name[: -len("_job")]: fn for name, fn in vars(jobs).items() if name.endswith("_job") and callable(fn)}
    found.update({name: fn for name, fn in vars(streams).items() if name.startswith("stream_") and inspect.isfunction(fn)})
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="innkeep", description="Run a lodging analytics job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding rooms.parquet, reservations.parquet, ...")
    parser.add_argument("output", nargs="?", help="new folder to write the result to, as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--as-of", default=None, help="report day (yyyy-MM-dd) for the jobs that take one; default: today")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="any other parameter that --list shows for the job")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            params = [
                f"{p.name}={p.default!r}"
                for p in inspect.signature(fn).parameters.values()
                if p.default is not inspect.Parameter.empty and p.default is not None
            ]
            print(f"{name:34s} {' '.join(params)}")
        return
    if not (args.tables and args.output):
        parser.error("give the tables folder and the output folder")
    fn = table[args.job]
    kwargs = {}
    for setting in args.set:
        name, _, value = setting.partition("=")
        if name not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} has no parameter {name}")
        default = inspect.signature(fn).parameters[name].default
        kwargs[name] = int(value) if isinstance(default, int) else value
    if "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of or kwargs.get("as_of") or date.today().isoformat()
    spark = build_session(args.master)
    with stages_removed(spark):
        fn(spark, args.tables, **kwargs).write.parquet(args.output)


if __name__ == "__main__":
    main()
