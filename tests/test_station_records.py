"""Breaks, gaps, trends, extremes, percentiles and events on small hand-built records."""

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from conftest import catalogue_line, raw_frame
from stationkit.operators.breaks import segment_starts, without_breaks
from stationkit.operators.events import event_days, with_events
from stationkit.operators.extremes import level_factor
from stationkit.operators.infill import fill_missing_days, nearest_stations
from stationkit.operators.percentiles import summary_percentiles, write_monthly_summaries
from stationkit.sources.readings import typed_readings


@pytest.fixture
def tables(spark, scratch_dir):
    """Write readings (station, date or None, element, tenths, file year) and stations as a data folder."""
    def write(readings, places):
        rows = [(s, year, f"{day:%Y%m%d}" if day else "x", element, str(value)) for s, day, element, value, year in readings]
        raw_frame(spark, rows).write.parquet(f"{scratch_dir}/daily_readings.parquet")
        lines = [(catalogue_line(s, lat, lon, 0, s),) for s, (lat, lon) in places.items()]
        spark.createDataFrame(lines, "line string").write.parquet(f"{scratch_dir}/station_lines.parquet")
        return scratch_dir

    return write


def day_reading(station, day, value, element="TMAX"):
    return station, day, element, round(value), day.year


def test_segments_are_the_best_of_all_divisions():
    draw = np.random.default_rng(4)
    for n, jump in [(30, 0.0), (30, 3.0), (33, 1.0), (9, 5.0)]:
        values = draw.normal(size=n) + np.where(np.arange(n) >= n // 2, jump, 0)
        penalty = 3 * (np.diff(values) ** 2).mean() / 2 * math.log(n)
        divisions = [(0, *cuts) for k in range(4) for cuts in combinations(range(1, n), k)]
        allowed = [d for d in divisions if d == (0,) or min(np.diff([*d, n])) >= 7]
        costs = {d: sum(((p - p.mean()) ** 2).sum() for p in np.split(values, d[1:])) + penalty * (len(d) - 1) for d in allowed}
        assert segment_starts(values, least=7) == min(costs, key=costs.get)
    assert segment_starts(np.full(60, 0.1)) == (0,)


def test_months_move_to_the_latest_level(spark):
    first = [dt.date(1970, m, 1) for m in range(1, 7)]
    monthly = spark.createDataFrame([("A", "TMAX", m, 10.0) for m in first] + [("B", "TMAX", first[0], 5.0)], "station_id string, element string, month date, mean double")
    segments = spark.createDataFrame([("A", "TMAX", first[i], level) for i, level in ((1, 0.0), (3, 2.0), (4, 3.0))], "station_id string, element string, start date, level double")
    got = {(r.station_id, r.month.month): r.adjusted for r in without_breaks(monthly, segments).collect()}
    assert got == {("A", 1): 13.0, ("A", 2): 13.0, ("A", 3): 13.0, ("A", 4): 11.0, ("A", 5): 10.0, ("A", 6): 10.0, ("B", 1): 5.0}


def test_nearest_stations_with_ties(spark):
    places = [("A", 0.0, 0.0), ("B", 0.0, 1.0), ("C", 0.0, -1.0), ("D", 0.0, 179.5), ("E", 0.0, -179.5), ("F", 0.0, 0.0)]
    got = nearest_stations(spark.createDataFrame(places, "station_id string, lat double, lon double"), 2).collect()
    near = {s: [r.neighbour for r in sorted(got, key=lambda r: r["rank"]) if r.station_id == s] for s, _, _ in places}
    assert near["A"] == ["F", "B"] and near["F"] == ["A", "B"] and near["D"][0] == "E" and near["B"] == ["A", "F"]
    assert nearest_stations(spark.createDataFrame(places[:1], "station_id string, lat double, lon double"), 2).count() == 0


def test_days_reach_the_stations_around_in_few_shuffles(spark):
    day = lambda n: dt.date(1970, 1, n)
    t = {"A": (1, 2, 3), "B": (1, 2, 3, 4), "ALONE": (1, 3), None: (1, 2)}
    daily = spark.createDataFrame([(s, "TMAX", day(n), float(n)) for s, days in t.items() for n in days], "station_id string, element string, date date, t double")
    near = [("A", "TMAX", "B", 1), ("B", "TMAX", "A", 1), ("A", "TMAX", None, 2)]
    filled = fill_missing_days(daily, spark.createDataFrame(near, "station_id string, element string, neighbour string, rank int"), 2)
    (row,) = filled.collect()  # stations without neighbours and days without a station fill nothing
    assert (row.station_id, row.date, row.n_neighbours) == ("A", day(4), 1)
    weight = (-1 * -1.5 + 0 * -0.5 + 1 * 0.5) / (1.5**2 + 0.5**2 + 0.5**2 + 1)
    assert row.value == pytest.approx(2 + 1.5 * weight)
    # the days by station, the list of neighbours, and what each station receives
    assert filled._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 3


@pytest.mark.parametrize("k", [-0.4, -1e-9, 0.0, 0.3, 2.5])
def test_levels_are_quantiles_of_the_distribution_with_these_moments(k):
    f = (np.arange(2_000_000) + 0.5) / 2_000_000
    quantile = lambda p: -np.log(-np.log(p)) if abs(k) < 1e-6 else (1 - (-np.log(p)) ** k) / k
    x = quantile(f)
    b0, b1, b2 = x.mean(), (x * f).mean(), (x * f * f).mean()
    skew = (6 * b2 - 6 * b1 + b0) / (2 * b1 - b0)
    years = np.array([10.0, 100.0])
    assert b0 + (2 * b1 - b0) * level_factor(np.full(2, skew), years) == pytest.approx(quantile(1 - 1 / years), rel=0.01)


def test_stored_summaries_answer_any_period(spark, scratch_dir):
    from pyspark.sql import functions as F

    draw = np.random.default_rng(6)
    values = {dt.date(1970 + i // 12, i % 12 + 1, 1): draw.normal(0, 100, 400).round() for i in range(24)}
    rows = [("A", day.year, f"{day:%Y%m%d}", "TMAX", str(v)) for day, month in values.items() for v in month]
    summaries = write_monthly_summaries(typed_readings(raw_frame(spark, rows)), f"{scratch_dir}/summaries")
    assert summaries.count() == 24
    for first, last in [(dt.date(1970, 1, 1), dt.date(1971, 12, 1)), (dt.date(1970, 11, 1), dt.date(1971, 2, 1))]:
        period = F.when(F.col("month").between(first, last), "x")
        (row,) = summary_percentiles(summaries, period, [0.05, 0.5, 0.95]).collect()
        chosen = np.sort(np.concatenate([v for day, v in values.items() if first <= day <= last]))
        assert row.n == len(chosen)
        for q, value in zip([0.05, 0.5, 0.95], row.percentiles):
            wanted, error = math.ceil(q * len(chosen)), math.ceil(0.01 * len(chosen))
            assert np.searchsorted(chosen, value) + 1 - error <= wanted <= np.searchsorted(chosen, value, "right") + error


def test_spells_that_touch_over_several_steps_are_one_event(spark):
    day = lambda n: dt.date(1972, 7, n)
    spells = [
        ("B", 0.0, 2.0, day(1), day(3)), ("A", 0.0, 4.0, day(3), day(6)), ("C", 0.0, 6.0, day(5), day(8)),  # a chain of 2-degree steps
        ("D", 0.0, 30.0, day(1), day(3)), ("B", 0.0, 2.0, day(5), day(7)), ("E", 0.0, 2.0, day(9), day(11)),
    ]
    table = spark.createDataFrame(spells, "station_id string, lat double, lon double, start_date date, end_date date")
    joined = with_events(table, 250.0)
    found = {(r.station_id, r.start_date.day): (r.event_start.day, r.event_station) for r in joined.collect()}
    chain = (1, "B")
    assert found == {("B", 1): chain, ("A", 3): chain, ("C", 5): chain, ("B", 5): chain, ("D", 1): (1, "D"), ("E", 9): (9, "E")}
    days = {(r.event_station, r.date.day): r for r in event_days(joined).collect()}
    fifth = days["B", 5]
    assert fifth.n_stations == 3 and fifth.lon == pytest.approx(4) and fifth.extent_km == pytest.approx(math.radians(4) * 6371)
    assert days["B", 1].extent_km == 0 and len(days) == 8 + 3 + 3
