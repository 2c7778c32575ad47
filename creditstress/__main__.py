"""Run a job from the command line.

    python -m creditstress list
    python -m creditstress run portfolio_stress_summary /data/credit --show 20
    spark-submit --py-files creditstress.zip creditstress/__main__.py \
        run stress_test_results /data/credit --write /out/results

``run`` takes the job name and the folder holding the input tables. The
session comes from ``spark-submit`` (or a local one); set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from creditstress.plans import analysis, jobs, ledger, models, portfolio, reports, views
from creditstress.streaming import ledger as streams, overdue

JOB_MODULES = (reports, ledger, analysis, jobs, models, streams, overdue, portfolio, views)


def _is_job(module, name: str, fn) -> bool:
    """A public function of ``module`` whose only required arguments are (spark, root)."""
    if name.startswith("_") or not inspect.isfunction(fn) or inspect.getmodule(fn) is not module:
        return False
    required = [p.name for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
    return required == ["spark", "root"]


def find_job(name: str):
    """The job function called ``name`` in the plan modules."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if _is_job(module, name, fn):
            return fn
    raise SystemExit(f"unknown job: {name}")


def job_names() -> list[str]:
    return sorted(
        name
        for module in JOB_MODULES
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if _is_job(module, name, fn)
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="creditstress", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet inputs")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--write", help="also write the result as Parquet to this new folder")
    run.add_argument("--replace", action="store_true", help="allow --write to replace an existing folder")
    run.add_argument("--explain", action="store_true", help="print the formatted physical plan first")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = SparkSession.builder.appName(f"creditstress-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.root)
    if args.explain:
        result.explain("formatted")
    if args.write:
        result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
