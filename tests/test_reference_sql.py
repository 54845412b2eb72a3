"""Each analysis against its DuckDB reference SQL on the same tables.

The reference SQL states each result in the plainest form (joins per year, window
ranking, DISTINCT), independently of the aggregate forms the analyses use.
"""

from __future__ import annotations

import math

import pytest

from conftest import scale_dir
from stationkit.plans import (
     period_analyses, table_jobs, year_analyses,
)

PERIOD = [
    "temperature_period_change", "temperature_period_change_screened", "precipitation_period_change",
    "tmax_period_histogram", "tmax_period_histogram_closed", "diurnal_period_bands",
    "diurnal_period_histogram", "diurnal_period_change", "diurnal_level_map",
    "period_change_counts", "period_change_by_latitude_band", "period_change_by_elevation_band", "cohort_yearly_means", "pooled_period_mean",
    "pooled_temperature_period_change", "export_period_change_csv", "station_warming_trend",
]
YEAR = [
    "tmax_year_change_counts", "tmin_year_change_counts", "diurnal_year_change_counts",
    "tmax_year_change_map", "tmin_year_change_map", "tmin_year_histogram", "diurnal_year_bands",
    "band_members", "diurnal_paired_period_change", "paired_day_screened_year_change", "precipitation_decline",
    "arid_stations_both_years", "arid_stations_past", "semiarid_stations_past",
    "arid_stations_annual_mm", "arid_station_counts", "mean_annual_total",
]
TABLE = [
    "ingest_daily_readings", "read_year_files", "parse_station_catalogue", "station_year_means",
    "paired_days", "dataset_size", "reading_quality_report", "station_year_coverage",
    "duplicate_station_days", "late_filed_readings", "uncatalogued_stations", "station_inventory",
    "capped_readings",
]
GRID = ["flatten_grid", "grid_to_csv_export", "grid_period_precip_change", "grid_monthly_area_mean"]
CLIMATE = [
    "clean_station_days", "network_temperature_anomalies", "heat_waves", "moving_heat_waves", "neighbour_outliers", "grid_station_precip_agreement",
]
MODEL = ["seasonal_fit", "seasonal_fit_per_station", "seasonal_curve", "evaluate_seasonal_fit"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def compare(spark, duck, module, name, data_dir):
    df = getattr(module, name)(spark, data_dir)
    got = df.collect()
    res = duck.execute(getattr(module, name.upper() + "_SQL"))
    cols = [c[0] for c in res.description]
    assert df.columns == cols
    assert _rows(got) == _rows(res.fetchall())
    return got


@pytest.mark.parametrize(
    "name", ["temperature_period_change", "tmin_year_histogram", "diurnal_period_bands", "capped_readings"]
)
def test_matches_reference_sql_larger_scale(spark, duck_views, data_root, name):
    module = period_analyses if name in PERIOD else year_analyses if name in YEAR else table_jobs
    got = compare(spark, duck_views("0.01"), module, name, scale_dir(data_root, "0.01"))
    assert got, "the larger scale must give rows"


def test_flagship_has_both_elements_and_both_directions(spark, data_root):
    rows = period_analyses.temperature_period_change(spark, scale_dir(data_root, "0.01")).collect()
    metrics = {r.metric for r in rows}
    assert metrics == {"TMAX", "TMIN"}
    for r in rows:
        assert r.delta == pytest.approx(r.present - r.past)
        if r.delta > 0:
            assert (r.direction, r.color) == ("increase", "#FF0000")
        elif r.delta < 0:
            assert (r.direction, r.color) == ("decrease", "#0000FF")


@pytest.mark.parametrize("n", [1, 250, 4000])
def test_row_cap_cuts_like_a_window_ranking(spark, duck_views, data_root, n):
    got = table_jobs.capped_readings(spark, scale_dir(data_root, "0.01"), n).collect()
    res = duck_views("0.01").execute(table_jobs.capped_readings_sql(n))
    assert _rows(got) == _rows(res.fetchall())
