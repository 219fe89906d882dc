"""Run one job: ``python -m wrenchlake JOB DATA_DIR [--out PATH] [--show N] [--master URL]``.

With ``--out`` the result is written as Parquet (``--overwrite`` replaces an
existing folder); otherwise the first rows are printed.  Under spark-submit the cluster settings apply.
"""

from __future__ import annotations

import argparse
import inspect

from wrenchlake import jobs
from wrenchlake.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="wrenchlake", description=__doc__)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing --out")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
