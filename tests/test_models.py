"""Seasonal fits against MLlib's least squares, fit quality against numpy, and k-means.

The synthetic seasonal series and station positions are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from stationkit.operators.clustering import kmeans_assign, value_zones
from stationkit.operators.regression import evaluate_fit, fit_seasonal, predict_seasonal, seasonal_features


def _series(spark, groups=("g1",), days=500, seed=1):
    rng = random.Random(seed)
    rows = []
    start = dt.date(2021, 1, 1)
    for gi, g in enumerate(groups):
        for k in range(days):
            d = start + dt.timedelta(days=k)
            doy = d.timetuple().tm_yday
            y = (40 + 10 * gi) * math.sin(2 * math.pi * doy / 365) + 25 * math.cos(2 * math.pi * doy / 365)
            rows.append((g, d, 150 + 20 * gi + y + rng.gauss(0, 5)))
    rows.append(("g1", start, None))  # a missing value is ignored
    return spark.createDataFrame(rows, "grp string, date date, value double")


def test_closed_form_fit_equals_linear_regression(spark):
    df = _series(spark)
    (fit,) = fit_seasonal(df).collect()
    feats = VectorAssembler(inputCols=["s", "c"], outputCol="features").transform(
        seasonal_features(df.where(F.col("value").isNotNull()))
    )
    model = LinearRegression(featuresCol="features", labelCol="value", regParam=0.0, solver="normal").fit(feats)
    assert fit.n == 500
    assert fit.coef_sin == pytest.approx(model.coefficients[0], rel=1e-9)
    assert fit.coef_cos == pytest.approx(model.coefficients[1], rel=1e-9)
    assert fit.intercept == pytest.approx(model.intercept, rel=1e-9)


def test_fits_per_group_equal_separate_fits(spark):
    df = _series(spark, groups=("g1", "g2"))
    per = {r.grp: r for r in fit_seasonal(df, by=["grp"]).collect()}
    for g in ("g1", "g2"):
        (alone,) = fit_seasonal(df.where(F.col("grp") == g)).collect()
        assert per[g].coef_sin == pytest.approx(alone.coef_sin)
        assert per[g].intercept == pytest.approx(alone.intercept)


def test_too_few_days_give_no_fit(spark):
    df = spark.createDataFrame([("g", dt.date(2022, 1, 1), 1.0), ("g", dt.date(2022, 1, 2), 2.0)], "grp string, date date, value double")
    (fit,) = fit_seasonal(df).collect()
    assert (fit.n, fit.coef_sin, fit.coef_cos, fit.intercept) == (2, None, None, None)


def test_fit_quality_matches_numpy(spark):
    df = _series(spark, days=200)
    scored = predict_seasonal(df, fit_seasonal(df))
    (q,) = evaluate_fit(scored).collect()
    pairs = np.array([(r.value, r.predicted) for r in scored.collect() if r.value is not None])
    res = pairs[:, 0] - pairs[:, 1]
    assert q.n == len(pairs)
    assert q.rmse == pytest.approx(math.sqrt(np.mean(res**2)))
    assert q.mae == pytest.approx(np.mean(np.abs(res)))
    assert q.r2 == pytest.approx(1 - np.sum(res**2) / np.sum((pairs[:, 0] - pairs[:, 0].mean()) ** 2))


def test_kmeans_recovers_separated_groups(spark):
    rng = random.Random(5)
    rows = []
    for gi, (lat, lon) in enumerate([(50.0, 10.0), (-30.0, 140.0), (10.0, -70.0)]):
        for i in range(30):
            rows.append((f"S{gi}{i:02d}", gi, lat + rng.uniform(-1, 1), lon + rng.uniform(-1, 1)))
    df = spark.createDataFrame(rows, "station_id string, truth int, lat double, lon double").coalesce(1)
    labelled, centres = kmeans_assign(df, ["lat", "lon"], k=3, seed=11)
    pairs = {(r.truth, r.cluster) for r in labelled.collect()}
    assert len(pairs) == 3 and len({t for t, _ in pairs}) == 3 and len({c for _, c in pairs}) == 3
    for r in labelled.collect():
        dists = [(r.lat - c[0]) ** 2 + (r.lon - c[1]) ** 2 for c in centres]
        assert r.cluster == int(np.argmin(dists))


def test_zones_are_numbered_by_ascending_centre(spark):
    values = [1.0, 1.1, 1.2, 10.0, 10.5, 20.0, 20.1, 20.2, 20.3]
    df = spark.createDataFrame([(f"S{i}", v) for i, v in enumerate(values)], "station_id string, t double").coalesce(1)
    zones = {r.t: (r.cluster, r.n_stations) for r in value_zones(df, "t", k=3, seed=3).collect()}
    assert zones[1.0] == (0, 3) and zones[10.0] == (1, 2) and zones[20.0] == (2, 4)


def test_yearly_trend_matches_polyfit(spark):
    from stationkit.operators.trends import yearly_trend

    rng = random.Random(8)
    rows = []
    for st in ("A", "B"):
        for y in (1952, 1968, 1970, 1975, 2016, 2020, 2022):
            rows.append((st, y, 150 + 0.3 * (y - 1950) + rng.gauss(0, 4)))
    rows += [("C", 1972, 100.0), ("D", 1972, None), ("D", 1973, 5.0)]
    df = spark.createDataFrame(rows, "station_id string, year int, mean_raw double")
    got = {r.station_id: r for r in yearly_trend(df, by=("station_id",)).collect()}
    for st in ("A", "B"):
        pts = [(y, v) for s, y, v in rows if s == st]
        slope = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)[0]
        assert got[st].slope == pytest.approx(slope, rel=1e-9)
        assert (got[st].n_years, got[st].first_year, got[st].last_year) == (7, 1952, 2022)
    assert got["C"].slope is None and got["D"].slope is None and got["D"].n_years == 1
