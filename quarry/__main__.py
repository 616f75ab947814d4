"""Run one job over a folder of tables: ``python -m quarry <job> <data_dir> [--out PATH] [--show N]``.

Jobs are the functions of ``quarry.plans`` and ``quarry.streaming.jobs``
taking (spark, data_dir).  ``--out`` writes the result as Parquet; ``--show``
prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect

from quarry.plans import clicks, policies, similarity, svm, text, visitors
from quarry.session import build_session
from quarry.streaming import jobs as streaming


def available_jobs() -> dict:
    found = {}
    for module in (text, clicks, policies, visitors, similarity, svm, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="quarry", description="Run one quarry job over a folder of tables.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: spark-submit's")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
