"""Run one job over a folder of landed tables and write its result.

    python -m chainlens plans.prices.coin_change_24h /data/landed /data/out/coin_change_24h
    python -m chainlens streaming.jobs.stream_indicators /data/landed /data/out/indicators --show 20

The job is named by its module path under `chainlens` and its function name;
it must take (spark, tables_dir).  The result is written as Parquet
(overwriting the output folder) unless --show is given.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, func = name.rpartition(".")
    if not module:
        raise SystemExit(f"name the job as <module>.<function>, for example plans.prices.coin_change_24h, not {name!r}")
    return getattr(importlib.import_module(f"chainlens.{module}"), func)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m chainlens", description=__doc__.split("\n\n")[0])
    p.add_argument("job", help="module path and function, e.g. plans.prices.coin_change_24h")
    p.add_argument("tables_dir", help="folder holding <table>.parquet for every landed table")
    p.add_argument("output", nargs="?", help="Parquet folder for the result")
    p.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    p.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    a = p.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"chainlens {a.job}")
        .config("spark.ui.enabled", "true" if a.ui else "false")
        .getOrCreate()
    )
    df = resolve(a.job)(spark, a.tables_dir)
    if a.show or not a.output:
        df.show(a.show or 20, truncate=False)
    else:
        df.write.mode("overwrite").parquet(a.output)


if __name__ == "__main__":
    main()
