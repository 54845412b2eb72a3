"""Reruns, odd text, ties and empty cohorts."""

import itertools
import os

import pytest
from pyspark.sql import functions as F

from conftest import catalogue_line, raw_frame
from stationkit.functions.parsing import parse_decimal
from stationkit.operators.yearly import mean_col, period_value
from stationkit.plans import period_analyses, year_analyses
from stationkit.sizing import path_exists
from stationkit.sources.readings import ingest_readings, typed_readings


def test_corrected_year_leaves_no_quarantined_rows(spark, scratch_dir):
    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    bad = [("S1", 2021, "20210101", "TMAX", "x"), ("S1", 2022, "20220101", "TMAX", "x")]
    ingest_readings(typed_readings(raw_frame(spark, bad)), table, quarantine)
    ingest_readings(typed_readings(raw_frame(spark, [("S1", 2022, "20220101", "TMAX", "5")])), table, quarantine)
    assert [r["year"] for r in spark.read.parquet(quarantine).collect()] == [2021]
    assert spark.read.parquet(table).count() == 2


@pytest.mark.parametrize("end", ["\u0085", " ", "\n", "\r\n", "\x00", "\x1f"])
def test_odd_characters_never_fail_the_parsing_of_numbers(spark, end):
    row = spark.createDataFrame([("12" + end,)], "v string").select(parse_decimal("v").alias("v")).first()
    assert row["v"] == (12.0 if end in ("\n", "\r\n") else None)


def test_equal_yearly_means_in_any_order_give_equal_periods(spark):
    years = range(2018, 2023)
    rows = list(itertools.permutations([101.1, 98.7, 103.3, 99.9, 100.2]))
    df = spark.createDataFrame(rows, [mean_col(y, None) for y in years])
    assert df.select(period_value(years).alias("v")).distinct().count() == 1


def test_empty_cohorts_give_rows_of_zeros(spark, scratch_dir):
    raw_frame(spark, [("S1", 1952, "19520101", "TMAX", "5")]).write.parquet(f"{scratch_dir}/daily_readings.parquet")
    lines = [(catalogue_line("S1", 1.0, 2.0, 3.0, "PLACE"),)]
    spark.createDataFrame(lines, "line string").write.parquet(f"{scratch_dir}/station_lines.parquet")
    for counts in (year_analyses.tmax_year_change_counts, year_analyses.diurnal_year_change_counts):
        assert [r["n_stations"] for r in counts(spark, scratch_dir).collect()] == [0]
    means = period_analyses.cohort_yearly_means(spark, scratch_dir)
    assert means.count() == 20 and means.agg(F.sum("n_stations"), F.max("mean_value")).first()[:] == (0, None)
    assert period_analyses.period_change_counts(spark, scratch_dir).count() == 2
    assert [r[1:] for r in year_analyses.arid_station_counts(spark, scratch_dir).collect()] == [(0, 0), (0, 0)]


def test_paths_without_a_scheme_lie_on_the_default_file_system(spark, scratch_dir):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.tests.link./tables", f"file://{scratch_dir}")
    conf.set("fs.defaultFS", "viewfs://tests/")
    try:
        assert path_exists(spark, "/tables")
        assert not path_exists(spark, scratch_dir)
    finally:
        conf.set("fs.defaultFS", before)
