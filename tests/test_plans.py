"""Physical plans of the headline analyses: one scan of the readings with the filters and
columns pushed into it, no Python in the plan, and no exchange into a single partition."""

from __future__ import annotations

import contextlib
import io
import os

from conftest import scale_dir
from stationkit.plans.period_analyses import temperature_period_change, tmax_period_histogram
from stationkit.plans.year_analyses import tmin_year_histogram


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _reading_scans(plan: str) -> list[str]:
    blocks = plan.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and "daily_readings" in b]


def test_flagship_plan(spark, data_root):
    plan = _plan(temperature_period_change(spark, scale_dir(data_root, "0.001")))
    scans = _reading_scans(plan)
    assert len(scans) == 1, plan
    (scan,) = scans
    assert "PushedFilters" in scan and "file_year" in scan and "element" in scan
    read_schema = [line for line in scan.splitlines() if "ReadSchema" in line][0]
    for unused in ("mflag", "qflag", "sflag", "obs_time", "loaded_at"):
        assert unused not in read_schema
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_histograms_are_one_aggregate_over_one_scan(spark, data_root):
    for df in (
        tmax_period_histogram(spark, scale_dir(data_root, "0.001")),
        tmin_year_histogram(spark, scale_dir(data_root, "0.001")),
    ):
        plan = _plan(df)
        assert len(_reading_scans(plan)) == 1, plan
        assert "EvalPython" not in plan


def test_year_partitioned_table_prunes_partitions_and_gives_the_same_rows(spark, data_root, scratch_dir):
    import shutil

    source = scale_dir(data_root, "0.001")
    target = os.path.join(scratch_dir, "partitioned")
    os.makedirs(target)
    spark.read.parquet(f"{source}/daily_readings.parquet").write.partitionBy("file_year").parquet(
        f"{target}/daily_readings.parquet"
    )
    shutil.copy(f"{source}/station_lines.parquet", f"{target}/station_lines.parquet")
    here = temperature_period_change(spark, target)
    plan = _plan(here)
    (scan,) = _reading_scans(plan)
    assert "PartitionFilters" in scan and "file_year" in scan.split("PartitionFilters")[1].splitlines()[0]
    assert sorted(here.collect()) == sorted(temperature_period_change(spark, source).collect())


def test_broadcast_only_within_the_checked_bound(spark):
    from stationkit.sizing import broadcast_if_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    side = spark.range(50).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = _plan(big.join(broadcast_if_small(side, max_rows=100), "k"))
        beyond = _plan(big.join(broadcast_if_small(side, max_rows=10), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in within
    assert "BroadcastHashJoin" not in beyond and "SortMergeJoin" in beyond
