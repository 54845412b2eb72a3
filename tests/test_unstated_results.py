"""Analyses whose result has no exact SQL form: approximate quantiles and counts are
checked against exact ranks and counts, k-means results against their defining
properties and brute-force least squares."""

from __future__ import annotations

import bisect
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from stationkit.operators.quality import delivery_lag_hours
from stationkit.plans import model_analyses, period_analyses, table_jobs
from stationkit.plans.common import raw_readings, readings, stations

SF = "0.01"


def _rank_ok(sorted_values, v, q, slack=1):
    """The approximate quantile v must be a data value whose rank is within `slack` of q·n."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, v)
    hi = bisect.bisect_right(sorted_values, v)
    target = max(1, math.ceil(q * n))
    return hi > lo and lo + 1 - slack <= target <= hi + slack


def test_approx_stations_per_year(spark, duck_views, data_root):
    got = {(r.file_year, r.element): r for r in table_jobs.approx_stations_per_year(spark, scale_dir(data_root, SF)).collect()}
    exact = duck_views(SF).execute(
        "SELECT file_year, element, count(*), count(DISTINCT station_id) FROM daily_readings GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for year, element, n_rows, n_stations in exact:
        r = got[(year, element)]
        assert r.n_rows == n_rows
        assert abs(r.n_stations_est - n_stations) <= max(1.0, 0.05 * n_stations)


def test_approx_period_change_quantiles(spark, data_root):
    folder = scale_dir(data_root, SF)
    deltas = {}
    for r in period_analyses.temperature_period_change(spark, folder).collect():
        if r.delta is not None:
            deltas.setdefault(r.metric, []).append(r.delta)
    rows = period_analyses.approx_period_change_quantiles(spark, folder).collect()
    assert {r.metric for r in rows} == set(deltas)
    for r in rows:
        values = sorted(deltas[r.metric])
        assert r.n == len(values)
        assert _rank_ok(values, r.delta_q, r.q)


def test_hot_day_threshold(spark, duck_views, data_root):
    got = {r.station_id: r for r in table_jobs.hot_day_threshold_approx(spark, scale_dir(data_root, SF)).collect()}
    catalogued = {r.station_id for r in stations(spark, scale_dir(data_root, SF)).collect()}
    assert set(got) <= catalogued and got
    values = {}
    for st, v in duck_views(SF).execute(
        "SELECT station_id, CAST(trim(raw_value) AS DOUBLE) FROM daily_readings "
        "WHERE element = 'TMAX' AND file_year BETWEEN 2018 AND 2022 "
        "AND regexp_full_match(trim(raw_value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')"
    ).fetchall():
        values.setdefault(st, []).append(v)
    for st, r in got.items():
        vs = sorted(values[st])
        assert r.n == len(vs)
        assert _rank_ok(vs, r.t90 * 10, 0.9)


def test_delivery_lag_quantiles(spark, data_root):
    folder = scale_dir(data_root, SF)
    lags = {}
    for r in delivery_lag_hours(raw_readings(spark, folder)).select("file_year", "lag_hours").collect():
        if r.lag_hours is not None:
            lags.setdefault(r.file_year, []).append(r.lag_hours)
    rows = {r.file_year: r for r in table_jobs.delivery_lag_quantiles_approx(spark, folder).collect()}
    assert set(rows) == set(lags)
    for year, r in rows.items():
        exact = sorted(lags[year])
        assert r.n == len(exact)
        assert _rank_ok(exact, r.lag_p50, 0.5, 0.01 * r.n) and _rank_ok(exact, r.lag_p99, 0.99, 0.01 * r.n)


def test_geo_clusters_cover_the_catalogue_once(spark, data_root):
    folder = scale_dir(data_root, SF)
    rows = model_analyses.geo_clusters(spark, folder).collect()
    ids = [r.station_id for r in rows]
    assert sorted(ids) == sorted(r.station_id for r in stations(spark, folder).collect())
    assert all(0 <= r.cluster < model_analyses.GEO_CLUSTERS for r in rows)
    colored = model_analyses.geo_cluster_map(spark, folder).collect()
    assert all(r.color and r.color.startswith("#") for r in colored)


def test_temperature_zones_are_contiguous_and_sized(spark, data_root):
    rows = model_analyses.temperature_zones(spark, scale_dir(data_root, SF)).collect()
    zones = {}
    for r in rows:
        zones.setdefault(r.cluster, []).append(r.tmax)
    order = sorted(zones)
    assert order == list(range(len(order)))
    for a, b in zip(order, order[1:]):
        assert max(zones[a]) < min(zones[b])
    for r in rows:
        assert r.n_stations == len(zones[r.cluster])


def test_fits_per_cluster_match_least_squares(spark, data_root):
    folder = scale_dir(data_root, SF)
    scored = model_analyses.clustered_seasonal_model(spark, folder).collect()
    fits = {r.cluster: r for r in model_analyses.seasonal_fit_per_cluster(spark, folder).collect()}
    by_cluster = {}
    for r in scored:
        by_cluster.setdefault(r.cluster, []).append((r.doy, r.value))
    assert set(fits) == set(by_cluster)
    for cluster, pts in by_cluster.items():
        fit = fits[cluster]
        assert fit.n == len(pts)
        if len({d for d, _ in pts}) < 3:
            assert fit.coef_sin is None
            continue
        doy = np.array([d for d, _ in pts], dtype=float)
        x = np.column_stack([np.sin(2 * np.pi * doy / 365), np.cos(2 * np.pi * doy / 365), np.ones(len(pts))])
        coef, *_ = np.linalg.lstsq(x, np.array([v for _, v in pts]), rcond=None)
        assert fit.coef_sin == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
        assert fit.coef_cos == pytest.approx(coef[1], rel=1e-6, abs=1e-6)
        assert fit.intercept == pytest.approx(coef[2], rel=1e-6, abs=1e-6)


def test_cluster_profile_positions(spark, data_root):
    folder = scale_dir(data_root, SF)
    assigned = model_analyses.geo_clusters(spark, folder)
    profile = {r.cluster: r for r in model_analyses.cluster_profile(spark, folder).collect()}
    means = {r.cluster: r for r in assigned.groupBy("cluster").agg(F.count("*").alias("n"), F.avg("lat").alias("lat")).collect()}
    assert set(profile) == set(means)
    for c, m in means.items():
        assert profile[c].n_stations == m.n
        assert profile[c].lat_mean == pytest.approx(m.lat)

    placed = readings(spark, folder, [model_analyses.MODEL_YEAR]).where("date is not null").join(
        assigned.select("station_id", "cluster"), "station_id"
    )
    values = placed.select("cluster", "element", "value").toPandas().groupby(["cluster", "element"])["value"]
    means, spreads = ((x / 10).dropna().to_dict() for x in (values.mean(), values.std()))
    for c, r in profile.items():
        for element in ("TMAX", "TMIN", "PRCP"):
            assert r[f"{element.lower()}_mean"] == pytest.approx(means.get((c, element)))
        for element in ("TMAX", "TMIN"):
            assert r[f"{element.lower()}_std"] == pytest.approx(spreads.get((c, element)))
