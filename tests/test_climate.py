"""Hand-built cases of the daily climate operators."""

import datetime as dt

import pytest

from conftest import catalogue_line, raw_frame
from stationkit.operators.grids import station_grid_values
from stationkit.operators.neighbours import neighbour_medians

DAY = dt.date(1972, 7, 1)


def test_neighbours_across_the_date_line_and_at_the_pole(spark):
    places = [("A", 0.0, 179.5), ("B", 0.0, -179.5), ("C", 0.5, 179.9), ("D", 0.0, 170.0), ("P", 89.5, 0.0), ("Q", 89.5, 180.0)]
    stations = spark.createDataFrame(places, "station_id string, lat double, lon double")
    anomaly = {"A": 1.0, "B": 2.0, "C": 6.0, "D": 50.0, "P": 3.0, "Q": 4.0}
    values = spark.createDataFrame(
        [(s, "TMAX", DAY, 20.0, a) for s, a in anomaly.items()] + [("A", "TMIN", DAY, 1.0, 9.0)],
        "station_id string, element string, date date, t double, anomaly double",
    )
    got = {(r.station_id, r.element): (r.date, r.n_neighbours, r.expected) for r in neighbour_medians(values, stations).collect()}
    assert got == {
        ("A", "TMAX"): (DAY, 2, 4.0), ("B", "TMAX"): (DAY, 2, 3.5), ("C", "TMAX"): (DAY, 2, 1.5),
        ("P", "TMAX"): (DAY, 1, 4.0), ("Q", "TMAX"): (DAY, 1, 3.0),
    }


def test_a_cell_holds_its_lower_edges_only(spark):
    grid = spark.createDataFrame(
        [(1, DAY, 1.0, [1.5, 0.5], [0.5, 1.5], [[1.0, None], [3.0, -9999.0]])] * 2,
        "tile_id long, time date, cell_size double, lat array<double>, lon array<double>, prcp array<array<double>>",
    )
    stations = spark.createDataFrame(
        [("A", 1.0, 0.0), ("B", 0.999, 0.999), ("C", 1.0, 1.0), ("D", 0.0, 1.0), ("E", 2.0, 0.5)], "station_id string, lat double, lon double"
    )
    assert {(r.station_id, r.prcp) for r in station_grid_values(grid, stations).collect()} == {("A", 1.0), ("B", 3.0)}
    assert station_grid_values(grid, stations).count() == 2


def test_reports_are_written_where_asked(spark, scratch_dir):
    from stationkit.plans.table_jobs import parse_station_catalogue, reading_quality_report

    lines = [(catalogue_line("A", 1, 2, 3, "GOOD"),), ("short",)]
    spark.createDataFrame(lines, "line string").write.parquet(f"{scratch_dir}/station_lines.parquet")
    assert parse_station_catalogue(spark, scratch_dir, report_path=f"{scratch_dir}/problems").count() == 1
    assert spark.read.parquet(f"{scratch_dir}/problems").count() == 1
    raw_frame(spark, [("A", 1972, "19720701", "TMAX", "250")]).write.parquet(f"{scratch_dir}/daily_readings.parquet")
    reading_quality_report(spark, scratch_dir, table_path=f"{scratch_dir}/table")
    assert spark.read.parquet(f"{scratch_dir}/table_quality_report").first()["n_rows"] == 1


@pytest.mark.parametrize("partitions", [1, 7])
def test_clusters_do_not_depend_on_partitions(spark, partitions):
    from stationkit.operators.clustering import geo_clusters

    rows = [(f"S{i}", float(i * 37 % 101), float(i * 53 % 89)) for i in range(120)]
    stations = spark.createDataFrame(rows, "station_id string, lat double, lon double")
    label = {r.station_id: r.cluster for r in geo_clusters(stations.repartition(partitions), 12).collect()}
    assert label == {r.station_id: r.cluster for r in geo_clusters(stations, 12).collect()}
