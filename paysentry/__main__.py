"""Run one job from the command line.

    python -m paysentry <area>.<job> <data_dir> [--show N] [--out PATH]

``<area>`` is one of features, analytics, feed, models, streams (the modules of
:mod:`paysentry.plans`), ``<job>`` a function there, e.g.
``python -m paysentry features.user_feature_tables /data/payments --show 20``.
The session is created with ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
settings (master, ``spark.checkpoint.dir``, memory) apply.
"""

from __future__ import annotations

import argparse
import importlib

AREAS = ("features", "analytics", "feed", "models", "streams")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m paysentry")
    parser.add_argument("job", help="<area>.<job>, e.g. features.user_feature_tables")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--out", default=None, help="write the result as Parquet here")
    args = parser.parse_args(argv)

    area, _, name = args.job.partition(".")
    if area not in AREAS or not name:
        parser.error(f"job must be <area>.<name> with area in {AREAS}")
    job = getattr(importlib.import_module(f"paysentry.plans.{area}"), name)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"paysentry {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
