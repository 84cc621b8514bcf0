"""Run one job from the command line.

    python -m tallyspark JOB EXPORTS_FOLDER [--out FOLDER] [--format parquet|json|csv]
                                            [--show N] [--explain]

JOB is a function of `tallyspark.plans.jobs` (for example region_summary,
data_quality_audit, sales_json_ingest, live_sales_by_region). Without
--out the first rows are printed; with --out the whole result is written
there (the folder must not exist); --explain prints the formatted physical
plan instead of running the result. Under spark-submit, pass this file's
package with --py-files and the same arguments.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import jobs
from .session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tallyspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding the <collection>.parquet exports")
    parser.add_argument("--out", help="write the whole result to this new folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--explain", action="store_true", help="print the formatted plan only")
    args = parser.parse_args(argv)

    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
