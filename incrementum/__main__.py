"""Run one named job and store its result as Parquet.

    spark-submit --py-files incrementum.zip incrementum/__main__.py segment_lift /data/media /data/out/segment_lift
    python -m incrementum monthly_delivery /data/media /tmp/delivery --master 'local[*]'

The job reads `<input_root>/<table>.parquet` for its input tables, uses the
default study parameters, and writes its result to `output`, a folder that
must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from incrementum import jobs
from incrementum.session import build_session


def job_names() -> list[str]:
    """The public jobs: functions of `incrementum.jobs` taking (spark, root, ...)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="incrementum", description="Run one incrementality job and store its result.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("input_root", help="folder holding <table>.parquet for each input table")
    parser.add_argument("output", help="new folder for the result, written as Parquet")
    parser.add_argument("--master", default=None, help="Spark master; by default the launcher's")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    getattr(jobs, args.job)(spark, args.input_root).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
