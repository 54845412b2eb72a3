"""Round trips through files: reading tables, ingestion, catalogue text, CSV export and grids.

All readings, stations and grid values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import catalogue_line, raw_frame
from stationkit.plans.period_analyses import export_change_csv
from stationkit.plans.table_jobs import ingest_daily_readings
from stationkit.sources.catalogue import read_stations
from stationkit.sources.export import read_csv, write_csv
from stationkit.sources.grid import flatten_grid, grid_values
from stationkit.sources.readings import (
    ingest_readings,
    load_raw_readings,
    read_year_files,
    require_columns,
    typed_readings,
)


def test_year_comes_from_the_file_and_years_are_pruned(spark, scratch_dir):
    rows = [
        ("A", 1972, "19730103", "TMAX", "10"),  # filed late, under the previous year
        ("A", 1973, "19730104", "TMAX", "20"),
        ("A", 1999, "19990101", "TMAX", "30"),
    ]
    path = os.path.join(scratch_dir, "readings")
    raw_frame(spark, rows).write.parquet(path)
    got = sorted((r.year, str(r.date)) for r in read_year_files(spark, path, [1972, 1973]).collect())
    assert got == [(1972, "1973-01-03"), (1973, "1973-01-04")]


def test_scan_fails_without_a_declared_column(spark, scratch_dir):
    path = os.path.join(scratch_dir, "partial")
    spark.createDataFrame([("A", 1972)], "station_id string, file_year int").write.parquet(path)
    with pytest.raises(ValueError):
        load_raw_readings(spark, path)


def test_ingestion_fails_if_one_of_several_files_lacks_a_column(spark, scratch_dir):
    path = os.path.join(scratch_dir, "daily_readings.parquet")
    whole = raw_frame(spark, [("A", 1972, "19720101", "TMAX", "1")]).coalesce(1)  # its flags are all null
    whole.write.parquet(path)
    whole.write.mode("append").parquet(path)
    require_columns(spark, path)
    whole.drop("qflag").write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="qflag"):
        ingest_daily_readings(spark, scratch_dir)


def test_ingestion_writes_year_partitions_and_quarantine(spark, scratch_dir):
    rows = [
        ("A", 2021, "20210101", "PRCP", "5"),
        ("A", 2021, "20211340", "PRCP", "5"),
        ("A", 2022, "20220101", "PRCP", "x"),
        ("A", 2022, "20220102", "PRCP", "-9999"),
    ]
    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    typed = typed_readings(raw_frame(spark, rows))
    out = ingest_readings(typed, table, quarantine)
    assert sorted(p for p in os.listdir(table) if not p.startswith(("_", "."))) == ["year=2021", "year=2022"]
    assert sorted((r.year, r.valid) for r in out.collect()) == [(2021, False), (2021, True), (2022, False), (2022, True)]
    assert spark.read.parquet(quarantine).count() == 2
    # a rerun of one year replaces that year only
    again = ingest_readings(typed.where(F.col("year") == 2022), table, quarantine)
    assert again.count() == 4


def test_a_first_ingestion_computes_its_rows_once(spark, scratch_dir):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = [("A", 2021, "20210101", "PRCP", "5"), ("A", 2022, "20220101", "PRCP", "x"), ("A", None, "20220101", "PRCP", "x")]
    typed = typed_readings(raw_frame(spark, rows))
    typed = typed.mapInPandas(counted, typed.schema)
    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    assert ingest_readings(typed, table, quarantine).count() == computed.value == 3
    assert [r.year for r in spark.read.parquet(quarantine).collect()] == [2022]  # rows without a year are in no yearly file


def test_catalogue_from_text_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stations.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write(catalogue_line("XB000000001", -33.5, 151.25, 20.0, "HARBOUR") + "\n")
        f.write(catalogue_line("XB000000002", 60.0, 10.0, 0.0, "ÅSEN") + "\n")
        f.write("XB000000003   short\n")
    got = {r.station_id: r.name for r in read_stations(spark, path).collect()}
    assert got == {"XB000000001": "HARBOUR", "XB000000002": "ÅSEN"}
    with pytest.raises(Exception):
        read_stations(spark, path, on_error="fail").collect()


def test_csv_round_trip_with_nulls_and_metric_folders(spark, scratch_dir):
    rows = [
        ("A", "ONE", 1.0, 2.0, "TMAX", 10.0, 11.0, 1.0, "increase", "#FF0000"),
        ("B", None, -1.0, -2.0, "TMIN", 5.0, None, None, None, None),
    ]
    cols = "station_id string, name string, lat double, lon double, metric string, past double, present double, delta double, direction string, color string"
    df = spark.createDataFrame(rows, cols)
    path = os.path.join(scratch_dir, "change")
    back = export_change_csv(df, path)
    assert sorted(os.path.basename(p) for p in os.listdir(path) if p.startswith("metric=")) == ["metric=TMAX", "metric=TMIN"]
    assert sorted(back.collect()) == sorted(df.collect())
    # writing again replaces the earlier contents
    back = export_change_csv(df.where("metric = 'TMAX'"), path)
    assert back.count() == 1


def test_csv_writes_header_and_empty_nulls(spark, scratch_dir):
    path = os.path.join(scratch_dir, "plain")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.DoubleType())])
    write_csv(spark.createDataFrame([("x", None), (None, 1.5)], schema).coalesce(1), path)
    (part,) = [p for p in os.listdir(path) if p.endswith(".csv")]
    with open(os.path.join(path, part), encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == "a,b"
    assert sorted(lines[1:]) == [",1.5", "x,"]
    assert sorted(read_csv(spark, path, schema).collect(), key=repr) == sorted(
        [T.Row(a="x", b=None), T.Row(a=None, b=1.5)], key=repr
    )


def test_csv_keeps_empty_texts_and_blanks_apart_from_nulls(spark, scratch_dir):
    schema = "a string, b string, part string"
    rows = [("", None, "x"), (None, "", "x"), (None, None, "y"), (" b ", '"', "y"), ('""', "c, d", "y"), ("\\", "e", "x")]
    write_csv(spark.createDataFrame(rows, schema), f"{scratch_dir}/texts", partition_by=["part"])
    assert sorted(map(tuple, read_csv(spark, f"{scratch_dir}/texts", schema).select("a", "b", "part").collect()), key=repr) == sorted(rows, key=repr)


GRID_SCHEMA = "tile_id bigint, time date, lat array<double>, lon array<double>, prcp array<array<double>>"


def test_flatten_grid_keeps_every_cell(spark):
    slab = (1, dt.date(1972, 1, 1), [10.0, 0.0], [1.0, 2.0, 3.0], [[1.0, None, -9999.0], [2.0]])
    grid = spark.createDataFrame([slab, slab], GRID_SCHEMA)  # the slab delivered twice
    cells = flatten_grid(grid).collect()
    assert len(cells) == 12
    first = sorted({(c.lat_index, c.lon_index, c.lat, c.lon, c.prcp) for c in cells})
    assert first == [
        (0, 0, 10.0, 1.0, 1.0), (0, 1, 10.0, 2.0, None), (0, 2, 10.0, 3.0, -9999.0),
        (1, 0, 0.0, 1.0, 2.0), (1, 1, 0.0, 2.0, None), (1, 2, 0.0, 3.0, None),
    ]
    values = sorted((v.lat, v.lon, v.prcp) for v in grid_values(grid).collect())
    assert values == [(0.0, 1.0, 2.0), (10.0, 1.0, 1.0)]


def test_observation_csv_files_take_their_year_from_the_name(spark, scratch_dir):
    from stationkit.sources.readings import read_observations, read_years

    lines = {
        "1972.csv": ["XC000000001,19720105,TMAX,105,,,S,0700", "XC000000001,19730102,TMAX, 12,,G,,"],
        "2022.csv": ["XC000000001,20220105,TMAX,x,,,,", "XC000000001,20220106,TMIN,-9999,T,,,"],
        "misc.csv": ["XC000000002,19990101,PRCP,3,,,,", "XC000000002,bad,PRCP,4"],
    }
    for name, rows in lines.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as f:
            f.write("\n".join(rows) + "\n")
    typed = read_years(spark, scratch_dir, [1972, 2022]).collect()
    got = sorted((r.year, str(r.date), r.element, r.value, r.qflag) for r in typed)
    assert got == [
        (1972, "1972-01-05", "TMAX", 105.0, None),
        (1972, "1973-01-02", "TMAX", 12.0, "G"),
        (2022, "2022-01-05", "TMAX", None, None),
        (2022, "2022-01-06", "TMIN", -9999.0, None),
    ]
    assert all(r.loaded_at is not None for r in typed)
    misc = read_observations(spark, os.path.join(scratch_dir, "misc.csv")).collect()
    assert sorted(((r.file_year, r.obs_date) for r in misc), key=repr) == [(1999, "19990101"), (None, "bad")]
    with gzip.open(os.path.join(scratch_dir, "1973.csv.gz"), "wt", encoding="utf-8") as f:
        f.write("XC000000001,19730105,TMAX,7,,,,\n")
    packed = read_years(spark, scratch_dir, [1973, 1974]).collect()  # there is no file of 1974
    assert [(r.year, r.value) for r in packed] == [(1973, 7.0)]
    unflagged = read_years(spark, scratch_dir, [1972], drop_flagged=True).collect()
    assert [r.value for r in unflagged] == [105.0]


def test_flatten_grid_with_missing_and_extra_value_rows(spark):
    short = (2, dt.date(2020, 6, 1), [5.0, 6.0, 7.0], [1.0, 2.0], [[1.0, 2.0]])
    extra = (3, dt.date(2020, 6, 1), [5.0], [1.0], [[9.0], [8.0]])
    cells = flatten_grid(spark.createDataFrame([short, extra], GRID_SCHEMA)).collect()
    got = sorted((c.tile_id, c.lat_index, c.lon_index, c.prcp) for c in cells if c.tile_id == 2)
    assert got == [(2, 0, 0, 1.0), (2, 0, 1, 2.0), (2, 1, 0, None), (2, 1, 1, None), (2, 2, 0, None), (2, 2, 1, None)]
    assert [(c.lat, c.lon, c.prcp) for c in cells if c.tile_id == 3] == [(5.0, 1.0, 9.0)]


def test_grid_period_change_and_monthly_means(spark):
    from stationkit.operators.grids import cell_period_change, monthly_area_mean

    rows = [
        # one tile stored north to south; 1972 delivered twice, a fill value and a null cell
        (7, dt.date(1972, 1, 1), [20.0, 10.0], [5.0], [[2.0], [-9999.0]]),
        (7, dt.date(1972, 1, 1), [20.0, 10.0], [5.0], [[2.0], [-9999.0]]),
        (7, dt.date(1973, 2, 1), [20.0, 10.0], [5.0], [[4.0], [1.0]]),
        (7, dt.date(2020, 1, 1), [20.0, 10.0], [5.0], [[5.0], [None]]),
        (7, dt.date(1990, 1, 1), [20.0, 10.0], [5.0], [[9.0], [9.0]]),  # outside both periods
    ]
    grid = spark.createDataFrame(rows, GRID_SCHEMA)
    values = grid_values(grid)
    change = {(r.lat, r.lon): r for r in cell_period_change(values).collect()}
    north, south = change[(20.0, 5.0)], change[(10.0, 5.0)]
    assert (north.n_past, north.past, north.n_present, north.present, north.delta) == (2, 3.0, 1, 5.0, 2.0)
    assert (south.n_past, south.past, south.n_present, south.present) == (1, 1.0, 0, None)
    monthly = {r.time.isoformat(): r for r in monthly_area_mean(grid, values).collect()}
    assert (monthly["1972-01-01"].n_cells, monthly["1972-01-01"].mean_prcp) == (1, 2.0)
    assert (monthly["1973-02-01"].n_cells, monthly["1973-02-01"].mean_prcp) == (2, 2.5)
    assert (monthly["2020-01-01"].n_cells, monthly["2020-01-01"].mean_prcp) == (1, 5.0)
    assert len(monthly) == 4


def test_catalogue_reader_rejects_an_unknown_error_mode(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stations.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write(catalogue_line("XE000000001", 1.0, 1.0, 1.0, "ONE") + "\n")
    with pytest.raises(ValueError):
        read_stations(spark, path, on_error="ignore")
    assert read_stations(spark, path, on_error="fail").count() == 1
