"""Hand-computed cases for the rules that change an answer: parsing, catalogue lines,
cohorts, mean of yearly means, pairing, bin edges, bands, signs and colours.

All station codes, names and readings here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from conftest import catalogue_line, raw_frame
from stationkit.functions.colors import BLUE, GREEN, RED, gradient_color
from stationkit.functions.parsing import parse_day, parse_decimal
from stationkit.operators.capping import cap_rows
from stationkit.operators.distributions import (
    band_counts,
    band_label,
    compare_histogram,
    direction_counts,
    even_bins,
    threshold_counts,
)
from stationkit.operators.layers import with_change
from stationkit.operators.periods import period_change, period_diurnal_range, pooled_period_wide
from stationkit.sources.catalogue import catalogue_problems, parse_catalogue
from stationkit.sources.readings import PAST_YEARS, PERIOD_YEARS, PRESENT_YEARS, typed_readings


def test_decimal_text(spark):
    texts = [" 12", "12.0", "-9999", "1O5", "x", "T", "", "   ", "1e5", "NaN", "1.5d", ".5", "+7", None, "-0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_decimal("t").alias("v")).collect()]
    assert got == [12.0, 12.0, -9999.0, None, None, None, None, None, None, None, None, 0.5, 7.0, None, 0.0]
    assert str(got[-1]) == "0.0"


def test_calendar_day_text(spark):
    texts = ["20220101", "20000229", "19730229", "20221340", "00000000", "2021-07-04", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_day("t").alias("d")).collect()]
    assert [str(d) if d else None for d in got] == ["2022-01-01", "2000-02-29"] + [None] * 6


def test_catalogue_lines(spark):
    good = catalogue_line("XA000000001", 10.5, -20.25, 100.0, "  PADDED NAME")
    lines = [
        good,
        good,  # an exact repeat counts once
        catalogue_line("XA000000002", 1.0, 2.0, -999.9, "UNKNOWN HEIGHT"),
        catalogue_line("XA000000003", 1.0, 2.0, 3.0, "FIRST")[:60],  # cut short
        catalogue_line("XA000000004", 1.0, 2.0, 3.0, "BAD LAT").replace("  1.0000", "  1.OOOO"),
        catalogue_line("XA000000005", 1.0, 2.0, 3.0, "TWIN A"),
        catalogue_line("XA000000005", 1.5, 2.0, 3.0, "TWIN B"),
        catalogue_line("XA000000006", 3.0, 4.0, 5.0, "WITH COMMENT") + "  GSN     12345 # note",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    cat = {r.station_id: r for r in parse_catalogue(df).collect()}
    assert sorted(cat) == ["XA000000001", "XA000000002", "XA000000006"]
    assert cat["XA000000001"].name == "PADDED NAME"
    assert (cat["XA000000001"].lat, cat["XA000000001"].lon) == (10.5, -20.25)
    assert cat["XA000000002"].elev == -999.9
    problems = {(r.station_id, r.reason) for r in catalogue_problems(df).collect()}
    assert ("XA000000003", "short line") in problems
    assert ("XA000000004", "latitude is not a number") in problems
    assert ("XA000000005", "ambiguous") in problems
    with pytest.raises(Exception):
        parse_catalogue(df, strict=True).collect()


def _year_rows(station, element, values_by_year):
    rows = []
    for year, values in values_by_year.items():
        for i, v in enumerate(values):
            rows.append((station, year, f"{year}03{i + 1:02d}", element, v))
    return rows


def test_period_value_is_mean_of_yearly_means_on_the_complete_cohort(spark):
    full = {y: ["100"] for y in PERIOD_YEARS}
    a = {**full, 1972: ["100", "200", "300"], 1973: ["50"]}  # 1972 mean 200, not pooled
    b = {y: v for y, v in full.items() if y != 1974}  # a year missing: not in the cohort
    c = {**full, 2020: ["x", ""]}  # a year of unreadable values: in the cohort, null present
    rows = _year_rows("A", "TMAX", a) + _year_rows("B", "TMAX", b) + _year_rows("C", "TMAX", c)
    rows += _year_rows("A", "TMIN", {1972: ["1"]})  # TMIN has its own (empty) cohort
    typed = typed_readings(raw_frame(spark, rows))
    got = {(r.station_id, r.metric): r for r in period_change(typed).collect()}
    assert sorted(got) == [("A", "TMAX"), ("C", "TMAX")]
    assert got[("A", "TMAX")].past == pytest.approx((200 + 50 + 100 * 3) / 50)
    assert got[("A", "TMAX")].present == pytest.approx(10.0)
    assert got[("C", "TMAX")].present is None
    pooled = {r.station_id: r for r in pooled_period_wide(typed, ["TMAX"]).collect()}
    assert pooled["A"].past == pytest.approx((100 + 200 + 300 + 50 + 100 * 3) / 7 / 10)


def test_repeated_rows_count_in_yearly_means(spark):
    rows = _year_rows("A", "TMAX", {y: ["100"] for y in PERIOD_YEARS})
    rows.append(("A", 2022, "20220301", "TMAX", "100"))
    rows.append(("A", 2022, "20220301", "TMAX", "400"))  # a re-delivery with another value
    typed = typed_readings(raw_frame(spark, rows))
    (r,) = period_change(typed, ["TMAX"]).collect()
    assert r.present == pytest.approx((100 * 4 + (100 + 100 + 400) / 3) / 50)


def test_diurnal_range_needs_both_elements_every_year(spark):
    tmax = {y: ["300"] for y in PERIOD_YEARS}
    tmin = {y: ["100"] for y in PERIOD_YEARS}
    rows = _year_rows("A", "TMAX", tmax) + _year_rows("A", "TMIN", tmin)
    rows += _year_rows("B", "TMAX", tmax) + _year_rows("B", "TMIN", {y: v for y, v in tmin.items() if y != 2019})
    typed = typed_readings(raw_frame(spark, rows))
    got = {r.station_id: r for r in period_diurnal_range(typed).collect()}
    assert sorted(got) == ["A"]
    assert (got["A"].past, got["A"].present) == (pytest.approx(20.0), pytest.approx(20.0))


def test_open_bins_skip_edges_and_closed_bins_count_each_value_once(spark):
    values = [-6.0, -4.0, -3.0, -2.0, 0.0, 1.0, 40.0, 45.0, None]
    df = spark.createDataFrame([(v, v) for v in values], "past double, present double")
    bins = [(None, -4.0)] + even_bins(-4.0, 2.0, 22)
    open_rows = {r.bin: r.n_past for r in compare_histogram(df, bins, closed="neither").collect()}
    assert (open_rows[0], open_rows[1], open_rows[2], open_rows[3]) == (1, 1, 0, 1)
    assert sum(open_rows.values()) == 3
    closed = compare_histogram(df, bins + [(40.0, None)], closed="left").collect()
    assert sum(r.n_past for r in closed) == 8
    assert len(closed) == 24 and all(r.n_past == r.n_present for r in closed)


def test_bands_and_thresholds(spark):
    values = [4.0, 5.0, 6.0, 15.0, 16.0, None]
    df = spark.createDataFrame([(v, v) for v in values], "past double, present double")
    rows = {r.period: r for r in band_counts(df, 5.0, 15.0).collect()}
    assert (rows["past"].n_low, rows["past"].n_mid, rows["past"].n_high) == (2, 2, 1)
    labels = [r.b for r in df.select(band_label(F.col("past"), 5.0, 15.0).alias("b")).collect()]
    assert labels == ["low", "low", "mid", "high", "high", None]
    below = {r.period: r.n_below for r in threshold_counts(df, 6.0).collect()}
    assert below == {"past": 2, "present": 2}


def test_signs_and_colours(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (1.5, 1.5), (None, 1.0)], "past double, present double")
    rows = with_change(df).collect()
    assert [(r.direction, r.color) for r in rows] == [
        ("increase", RED), ("decrease", BLUE), ("unchanged", None), (None, None)
    ]
    counts = direction_counts(with_change(df).withColumn("metric", F.lit("m"))).first()
    assert (counts.n_stations, counts.n_increase, counts.n_decrease, counts.n_unchanged) == (4, 1, 1, 1)


def test_gradient_colours(spark):
    df = spark.createDataFrame([(v,) for v in [2.0, 5.0, 7.5, 10.0, 12.5, 15.0, 20.0, None]], "x double")
    stops = [(10.0, GREEN), (5.0, BLUE), (15.0, RED)]  # unsorted on purpose
    got = [r.c for r in df.select(gradient_color(F.col("x"), stops).alias("c")).collect()]
    assert got == ["#0000FF", "#0000FF", "#008080", "#00FF00", "#808000", "#FF0000", "#FF0000", None]
    one = [r.c for r in df.select(gradient_color(F.col("x"), [(0.0, "#123456")]).alias("c")).collect()]
    assert one[:-1] == ["#123456"] * 7 and one[-1] is None


def _cap_brute_force(rows, n):
    groups = {}
    for r in rows:
        groups.setdefault((r[3], r[1]), []).append(r)

    def key(r):
        return (r[0], r[2] is not None, r[2] or "", r[4] is not None, r[4] or 0.0)

    kept = []
    for g in groups.values():
        kept += sorted(g, key=key)[:n]
    return sorted(kept, key=repr)


@pytest.mark.parametrize("n", [1, 3, 7, 100])
def test_row_cap_matches_brute_force(spark, n):
    rng = random.Random(n)
    raw = []
    for _ in range(120):
        st = rng.choice(["A", "B", "C"])
        day = rng.choice(["20220101", "20220102", "bad", "20220103"])
        val = rng.choice(["1", "2", "3", "x"])
        raw.append((st, rng.choice([2021, 2022]), day, rng.choice(["TMAX", "TMIN"]), val))
    typed = typed_readings(raw_frame(spark, raw)).repartition(5)
    got = sorted((tuple(r) for r in cap_rows(typed, n).collect()), key=repr)
    rows = [tuple(r) for r in typed.select("station_id", "year", "date", "element", "value").collect()]
    want = _cap_brute_force(rows, n)
    assert got == want


def test_swapping_periods_negates_the_change(spark):
    rng = random.Random(7)
    rows = []
    for st in ["A", "B", "C"]:
        rows += _year_rows(st, "TMAX", {y: [str(rng.randint(-50, 300)) for _ in range(3)] for y in PERIOD_YEARS})
    typed = typed_readings(raw_frame(spark, rows))
    fwd = {r.station_id: r.present - r.past for r in period_change(typed, ["TMAX"]).collect()}
    back = {
        r.station_id: r.present - r.past
        for r in period_change(typed, ["TMAX"], PRESENT_YEARS, PAST_YEARS).collect()
    }
    assert fwd.keys() == back.keys()
    for k in fwd:
        assert fwd[k] == pytest.approx(-back[k])


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    rows = []
    for st in ["A", "B", "C", "D"]:
        rows += _year_rows(st, "TMIN", {y: [str(rng.randint(-100, 100)) for _ in range(4)] for y in PERIOD_YEARS})
    raw = raw_frame(spark, rows)
    one = sorted(period_change(typed_readings(raw.repartition(1)), ["TMIN"]).collect())
    many = sorted(period_change(typed_readings(raw.repartition(7)), ["TMIN"]).collect())
    assert one == many


def test_elevation_bands_on_hand_built_tables(spark, scratch_dir):
    import os

    from stationkit.plans.period_analyses import period_change_by_elevation_band

    rows = []
    for st, past, present in (("E1", "100", "120"), ("E2", "200", "150"), ("E3", "50", "80")):
        rows += _year_rows(st, "TMAX", {y: [past if y in PAST_YEARS else present] for y in PERIOD_YEARS})
    raw_frame(spark, rows).write.parquet(os.path.join(scratch_dir, "daily_readings.parquet"))
    lines = [
        catalogue_line("E1", 10.0, 10.0, 120.0, "LOW"),
        catalogue_line("E2", 10.0, 10.0, 1800.0, "HIGH"),
        catalogue_line("E3", 10.0, 10.0, -999.9, "UNKNOWN HEIGHT"),
    ]
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(
        os.path.join(scratch_dir, "station_lines.parquet")
    )
    got = {r.band_lo: r for r in period_change_by_elevation_band(spark, scratch_dir).collect()}
    assert sorted(got, key=repr) == [0, 1500, None]
    assert (got[0].n_increase, got[1500].n_decrease, got[None].n_increase) == (1, 1, 1)
    assert got[1500].mean_delta == pytest.approx(-5.0)


def test_quality_report_counts(spark):
    import datetime as dt

    from stationkit.operators.quality import quality_report

    t0, t1 = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    rows = [
        ("A", 2022, "20220101", "PRCP", "5", None, None, None, None, t0),
        ("A", 2022, "20220101", "PRCP", "5", None, None, None, None, t0),  # exact repeat
        ("A", 2022, "20220101", "PRCP", "6", None, "G", None, None, t1),  # re-delivery, flagged
        ("A", 2022, "20221340", "PRCP", "x", None, None, None, None, t0),  # bad date and value
        ("B", 2022, "20220102", "PRCP", "-9999", None, None, None, None, t0),  # sentinel
        ("B", 2022, "20220102", "prcp", "1", None, None, None, None, t0),  # another element text
    ]
    got = {r.element: r for r in quality_report(raw_frame(spark, rows)).collect()}
    p = got["PRCP"]
    assert (p.n_rows, p.n_stations, p.n_bad_date, p.n_bad_value, p.n_sentinel, p.n_flagged) == (5, 2, 1, 1, 1, 1)
    assert (p.n_repeated, p.n_versions) == (1, 2)
    assert (got["prcp"].n_rows, got["prcp"].n_repeated) == (1, 0)


def test_uncatalogued_reasons_on_hand_built_tables(spark, scratch_dir):
    import os

    from stationkit.plans.table_jobs import uncatalogued_stations

    rows = [
        ("OK", 1972, "19720101", "TMAX", "1"),
        ("TWIN", 1972, "19720101", "TMAX", "1"),
        ("TWIN", 2022, "20220101", "TMAX", "1"),
        ("BROKEN", 1990, "19900101", "TMAX", "1"),
        ("GONE", 1968, "19680101", "TMAX", "1"),
        ("GONE", 1968, "19680101", "TMAX", "1"),
    ]
    raw_frame(spark, rows).write.parquet(os.path.join(scratch_dir, "daily_readings.parquet"))
    lines = [
        catalogue_line("OK", 1.0, 1.0, 1.0, "FINE"),
        catalogue_line("TWIN", 1.0, 1.0, 1.0, "ONE"),
        catalogue_line("TWIN", 2.0, 1.0, 1.0, "TWO"),
        catalogue_line("BROKEN", 1.0, 1.0, 1.0, "CUT")[:50],
    ]
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(
        os.path.join(scratch_dir, "station_lines.parquet")
    )
    got = {r.station_id: (r.n_rows, r.first_year, r.last_year, r.reason) for r in uncatalogued_stations(spark, scratch_dir).collect()}
    assert got == {
        "TWIN": (2, 1972, 2022, "ambiguous"),
        "BROKEN": (1, 1990, 1990, "bad line"),
        "GONE": (2, 1968, 1968, "absent"),
    }


def test_late_filing_and_delivery_lag(spark):
    import datetime as dt

    from stationkit.operators.quality import delivery_lag_hours, late_filed

    rows = [
        ("A", 1972, "19730103", "TMAX", "1", None, None, None, None, dt.datetime(1973, 1, 4, 6, 0)),
        ("A", 1972, "19721231", "TMAX", "1", None, None, None, None, dt.datetime(1972, 12, 30, 12, 0)),
        ("A", 1972, "1972-12-31", "TMAX", "1", None, None, None, None, dt.datetime(1973, 1, 1)),
    ]
    raw = raw_frame(spark, rows)
    late = late_filed(raw).collect()
    assert [(r.file_year, str(r.date)) for r in late] == [(1972, "1973-01-03")]
    lags = sorted(r.lag_hours for r in delivery_lag_hours(raw).collect())
    assert lags == [-12.0, 30.0]


def test_station_year_coverage_counts(spark):
    from stationkit.operators.quality import station_year_coverage

    rows = [
        ("A", 2022, "20220105", "PRCP", "1"),
        ("A", 2022, "20220105", "PRCP", "2"),  # the same day again
        ("A", 2022, "20220107", "PRCP", "x"),  # a day with no value
        ("A", 2022, "bad", "PRCP", "3"),  # a value without a date
        ("A", 2022, "20220103", "PRCP", "4"),
    ]
    (r,) = station_year_coverage(typed_readings(raw_frame(spark, rows))).collect()
    assert (r.n_rows, r.n_values, r.n_days) == (5, 4, 2)
    assert (str(r.first_date), str(r.last_date)) == ("2022-01-03", "2022-01-07")


def test_cluster_and_zone_colour_scales(spark):
    from stationkit.plans.model_analyses import GEO_CLUSTER_STOPS, ZONE_STOPS

    df = spark.createDataFrame([(v,) for v in [0.0, 500.0, 1000.0, 1500.0, 2000.0, 5.0, 2.5]], "x double")
    geo = [r.c for r in df.select(gradient_color(F.col("x"), GEO_CLUSTER_STOPS).alias("c")).collect()]
    assert geo[:5] == ["#0000FF", "#800080", "#FF0000", "#808000", "#00FF00"]
    zone = [r.c for r in df.select(gradient_color(F.col("x"), ZONE_STOPS).alias("c")).collect()]
    assert zone[0] == "#0000FF" and zone[5] == "#00FF00" and zone[6] == "#008080"


def test_pooled_period_means_long_form(spark):
    from stationkit.operators.periods import pooled_period_means

    rows = [
        ("A", 1972, "19720101", "TMAX", "100"),
        ("A", 1973, "19730101", "TMAX", "200"),
        ("A", 1973, "19730102", "TMAX", "300"),
        ("B", 2020, "20200101", "TMAX", "x"),  # a present reading without a value
    ]
    got = {(r.station_id, r.period): (r.value, r.n_values) for r in pooled_period_means(typed_readings(raw_frame(spark, rows)), ["TMAX"]).collect()}
    assert got == {("A", "past"): (pytest.approx(20.0), 3), ("B", "present"): (None, 0)}
