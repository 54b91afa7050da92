"""Run one report query or job and write its result as Parquet.

    python -m storelens model_queries.kpi_revenue /data/reports /data/out/kpi_revenue
    spark-submit --py-files storelens.zip -m storelens pipelines.gold_star_build /data/reports /data/out/gold_counts

The first argument names a function ``module.function`` of ``storelens.plans`` or
``storelens.streaming`` taking ``(spark, tables_dir)``. The session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings come from the
submit command or the cluster's defaults.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PACKAGES = ("storelens.plans", "storelens.streaming")


def resolve(name: str):
    """The query function ``module.function`` from one of the query packages."""
    module, _, function = name.rpartition(".")
    for package in PACKAGES:
        try:
            found = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(found, function):
            return getattr(found, function)
    raise SystemExit(f"no query named {name} in {', '.join(PACKAGES)}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m storelens", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="module.function, for example model_queries.kpi_revenue")
    parser.add_argument("tables_dir", help="folder holding report_files, raw_<feed> and id_aliases")
    parser.add_argument("output", help="new folder to write the result to as Parquet (must not exist)")
    args = parser.parse_args(argv)
    query = resolve(args.query)
    spark = SparkSession.builder.appName(f"storelens {args.query}").getOrCreate()
    query(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
