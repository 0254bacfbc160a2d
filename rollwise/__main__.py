"""Run a job from the command line or ``spark-submit``.

    python -m rollwise JOB DATA_DIR [--work-dir DIR] [--output PATH] [--show N]

``JOB`` names a function of ``rollwise.plans`` taking ``(spark, data_dir)``,
e.g. ``cleaned_hour_of_day_profile`` or ``restart_safe_deployed_chain``.  The
session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings
given to ``spark-submit`` apply.  With ``--output`` the result is written as
Parquet to a new folder; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import sys

from pyspark.sql import SparkSession

MODULES = ("quality", "cleaning", "hourly", "tables", "generation", "repeated", "incremental", "configured")


def find_job(name: str):
    """The ``rollwise.plans`` function named ``name`` that takes ``(spark, data_dir)``."""
    for module_name in MODULES:
        module = importlib.import_module(f"rollwise.plans.{module_name}")
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            # A job needs nothing beyond the session and the data folder.
            if names[:2] == ["spark", "data_dir"] and all(p.default is not p.empty for p in params[2:]):
                return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m rollwise", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--work-dir", help="folder for the job's tables; reuse it to resume a stopped run")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"rollwise-{args.job}").getOrCreate()
    kwargs = {}
    if args.work_dir:
        if "work_dir" not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.job} keeps no tables; --work-dir does not apply")
        kwargs["work_dir"] = args.work_dir
    result = job(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
