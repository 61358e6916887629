"""Run one job from the command line.

    python -m reelrank JOB DATA_DIR [--store FORMAT] [--out PATH] [--show N] [--param name=value ...]

Without ``--out`` the first ``N`` rows are printed; with it the result is
written as Parquet to ``PATH`` (which must not exist yet). ``--param`` passes
keyword arguments to the job (numbers and comma-separated lists are
converted). With ``--store``, DATA_DIR is the root of stored collections of that
format (parquet, json, csv, orc or mongodb). The session comes from ``SparkSession.builder``, so
``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reelrank.plans import approx, collections, content, delivery, models, quality, reports, similarity
from reelrank.sources.store import Store
from reelrank.streaming import jobs as streams

MODULES = [similarity, content, reports, quality, delivery, collections, models, approx, streams]


def find_job(name: str):
    """The job function called ``name`` in one of the job modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def _value(text: str):
    if "," in text:
        return [_value(t) for t in text.split(",") if t]
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="python -m reelrank", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--store")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"reelrank {args.job}").getOrCreate()
    values = {k: _value(v) for k, v in params.items()}
    if isinstance(values.get("user_ids"), int):
        values["user_ids"] = [values["user_ids"]]
    df = find_job(args.job)(spark, Store(args.store, args.data_dir) if args.store else args.data_dir, **values)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
