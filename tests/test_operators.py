"""The composable long-form operators, on small hand-built readings.

All station codes and readings here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import catalogue_line, raw_frame
from stationkit.functions.parsing import fixed_width_columns
from stationkit.operators.comparisons import (
    attach_clusters,
    change_direction,
    common_stations,
    complete_cohort,
    joint_cohort,
    paired_year_mean,
    period_mean,
    station_delta,
    station_year_mean,
)
from stationkit.operators.observations import (
    calendar_columns,
    daily_diurnal_range,
    pair_elements,
    row_counts,
    scale_units,
    select_element,
)
from stationkit.sources.readings import typed_readings


@pytest.fixture
def typed(spark):
    rows = [
        ("A", 1972, "19720101", "TMAX", "100"),
        ("A", 1972, "19720101", "TMIN", "20"),
        ("A", 1972, "19720102", "TMAX", "300"),
        ("A", 2022, "20220101", "TMAX", "150"),
        ("A", 2022, "20220101", "TMIN", "50"),
        ("B", 1972, "19720101", "TMAX", "90"),
        ("B", 1972, "19720101", "PRCP", "4"),
        ("C", 2022, "20221231", "TMAX", "x"),
    ]
    return typed_readings(raw_frame(spark, rows))


def test_element_slices_units_and_calendar(typed):
    rows = select_element(typed, "TMAX", "tmax").collect()
    assert sorted((r.station_id, r.tmax) for r in rows if r.tmax is not None)[0] == ("A", 100.0)
    assert select_element(typed, "tmax", "tmax").count() == 0
    got = typed.select(scale_units("value").alias("c"), scale_units("value", 10).alias("x")).where("c = 10").first()
    assert (got.c, got.x) == (10.0, 1000.0)
    cal = {r.date.isoformat(): r for r in calendar_columns(typed).collect()}
    assert (cal["2022-12-31"].date_year, cal["2022-12-31"].doy) == (2022, 365)


def test_pairs_ranges_and_counts(typed):
    pairs = daily_diurnal_range(pair_elements(typed)).collect()
    assert sorted((r.station_id, r.dtr_c) for r in pairs) == [("A", 8.0), ("A", 10.0)]
    means = {(r.station_id, r.year): r for r in paired_year_mean(typed).collect()}
    assert means[("A", 1972)].tmax == 100.0 and means[("A", 2022)].dtr == 100.0
    counts = {(r.station_id): r.n_rows for r in row_counts(typed, ["station_id"]).collect()}
    assert counts == {"A": 5, "B": 2, "C": 1}


def test_long_form_comparisons(typed):
    yearly = station_year_mean(typed, ["TMAX"])
    common = common_stations(yearly, 1972, 2022).collect()
    assert [(r.station_id, r.past, r.present) for r in common] == [("A", 200.0, 150.0)]
    changed = change_direction(station_delta(common_stations(yearly, 1972, 2022))).collect()
    assert [(r.delta, r.direction) for r in changed] == [(-50.0, "decrease")]
    assert change_direction(station_delta(common_stations(yearly, 1972, 2022)), keep="increase").count() == 0
    cohort = complete_cohort(yearly, [1972, 2022]).collect()
    assert sorted({r.station_id for r in cohort}) == ["A"]
    joint = joint_cohort(station_year_mean(typed), [1972, 2022], ["TMAX", "TMIN"]).collect()
    assert sorted({r.station_id for r in joint}) == ["A"] and len(joint) == 4
    periods = {(r.station_id, r.period): r.value for r in period_mean(yearly, {"old": [1972], "new": [2022]}).collect()}
    assert periods[("A", "old")] == pytest.approx(20.0)
    assert periods[("C", "new")] is None


def test_cluster_tags(spark, typed):
    assignments = spark.createDataFrame([("A", 3), ("B", 1)], "station_id string, cluster int")
    tagged = attach_clusters(typed, assignments)
    assert {r.station_id for r in tagged.collect()} == {"A", "B"}
    assert tagged.where(F.col("cluster") == 3).count() == 5


def test_fixed_width_columns(spark):
    lines = spark.createDataFrame([(catalogue_line("XD000000001", 12.5, -3.25, 7.0, "NAME"),), ("short",)], "line string")
    layout = {"station_id": (1, 11, "string"), "lat": (13, 20, "double"), "name": (42, 71, "string")}
    rows = fixed_width_columns(lines, layout).collect()
    assert (rows[0].station_id, rows[0].lat, rows[0].name) == ("XD000000001", 12.5, "NAME")
    assert (rows[1].station_id, rows[1].lat, rows[1].name) == ("short", None, "")
    with pytest.raises(ValueError):
        fixed_width_columns(lines, {"x": (1, 2, "int")})
