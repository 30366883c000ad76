"""Run one named job over a folder of news tables.

    python -m feedstar JOB TABLES_DIR [--out PATH] [--as-of YYYY-MM-DD] [--show N]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet to a new location. Under ``spark-submit`` the submitted session is used;
otherwise a local one is started.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from feedstar.operators.inspection import sort_mart
from feedstar.plans import jobs
from feedstar.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                if name not in ("reporting_date", "star_base"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m feedstar", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new location")
    parser.add_argument("--as-of", help="reporting date, YYYY-MM-DD")
    parser.add_argument("--sort", help="show or write the rows in order of these columns, separated by commas")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    active = SparkSession.getActiveSession()
    if active is None:
        from feedstar.session import local_session

        active = local_session()
    if args.as_of:
        active.conf.set("feedstar.as_of", args.as_of)
    result = registry[args.job](active, args.tables_dir)
    if args.sort:
        result = sort_mart(result, args.sort.split(","))
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
