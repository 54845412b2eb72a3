"""Run one analysis and write its result: python -m stationkit NAME DATA_DIR OUT_PATH.

NAME is any analysis of stationkit.plans (for example temperature_period_change);
DATA_DIR holds daily_readings.parquet, station_lines.parquet and precip_grid.parquet;
the result is written to OUT_PATH as Parquet (or CSV with --format csv), replacing what
was there. Spark settings come from the environment, e.g. spark-submit or
PYSPARK_SUBMIT_ARGS.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from stationkit.plans import (
    climate_analyses,
    grid_analyses,
    model_analyses,
    period_analyses,
    station_analyses,
    table_jobs,
    year_analyses,
)

PLAN_MODULES = (period_analyses, station_analyses, year_analyses, table_jobs, grid_analyses, model_analyses, climate_analyses)


def analyses() -> dict:
    """Public functions of the plan modules whose first parameters are (spark, data_dir)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = analyses()
    parser = argparse.ArgumentParser(prog="python -m stationkit", description=__doc__.splitlines()[0])
    parser.add_argument("name", help="analysis to run; 'list' prints the names")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)
    if args.name == "list":
        print("\n".join(sorted(known)))
        return 0
    if args.name not in known or not args.data_dir or not args.out_path:
        parser.error(f"give an analysis name ({', '.join(sorted(known))}), a data folder and an output path")
    spark = SparkSession.builder.appName(f"stationkit {args.name}").getOrCreate()
    try:
        writer = known[args.name](spark, args.data_dir).write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out_path)
        else:
            writer.parquet(args.out_path)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
