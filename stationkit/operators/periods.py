"""Comparisons between two multi-year periods.

A period value is the mean of the station's yearly means (sum of yearly means divided
by ten times the number of years, in whole units), and a station is compared only when
it has a reading in every year of both periods (the complete cohort). Both the cohort
test and the period sums come out of the same rows, one per station with its years side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.operators.yearly import (
    element_years_wide,
    mean_col,
    period_value,
    present_in_all,
    safe_mean,
    station_years_wide,
)
from stationkit.sources.readings import PAST_YEARS, PRESENT_YEARS, typed_readings


def period_change(
    typed: DataFrame,
    elements: Sequence[str] = ("TMAX", "TMIN"),
    past_years: Sequence[int] = PAST_YEARS,
    present_years: Sequence[int] = PRESENT_YEARS,
) -> DataFrame:
    """Per element and complete-cohort station: metric, past, present (whole units).

    Each element has its own cohort: stations with a reading of it in every year.
    """
    years = list(past_years) + list(present_years)
    wide = element_years_wide(typed, elements, years)
    return wide.where(present_in_all(years)).select(
        "station_id",
        F.col("element").alias("metric"),
        period_value(past_years).alias("past"),
        period_value(present_years).alias("present"),
    )


def cohort_yearly_means(
    typed: DataFrame,
    elements: Sequence[str] = ("TMAX", "TMIN"),
    years: Sequence[int] = PAST_YEARS + PRESENT_YEARS,
) -> DataFrame:
    """Per element and complete-cohort station, one row per year with its yearly mean (tenths)."""
    wide = element_years_wide(typed, elements, years).where(present_in_all(years))
    pairs = ", ".join(f"{y}, {mean_col(y)}" for y in years)
    return wide.selectExpr(
        "station_id", "element", f"stack({len(years)}, {pairs}) as (year, mean_raw)"
    )


def period_diurnal_range(
    typed: DataFrame,
    past_years: Sequence[int] = PAST_YEARS,
    present_years: Sequence[int] = PRESENT_YEARS,
    high: str = "TMAX",
    low: str = "TMIN",
) -> DataFrame:
    """Unpaired diurnal range per period: period mean TMAX minus period mean TMIN, in °C.

    Cohort: stations with both elements in every year of both periods. The range is
    (sum of yearly TMAX means − sum of yearly TMIN means) ÷ (10 × years); null when any
    yearly mean is null; negative ranges are kept.
    """
    years = list(past_years) + list(present_years)
    wide = station_years_wide(typed, [high, low], years)
    cohort = wide.where(present_in_all(years, high) & present_in_all(years, low))

    def rng(period: Sequence[int]):
        return (period_value(period, high, divisor=1.0) - period_value(period, low, divisor=1.0)) / F.lit(
            10.0 * len(period)
        )

    return cohort.select(
        "station_id",
        rng(past_years).alias("past"),
        rng(present_years).alias("present"),
    )


def pooled_period_wide(
    typed: DataFrame,
    elements: Sequence[str] = ("TMAX", "TMIN"),
    past_years: Sequence[int] = PAST_YEARS,
    present_years: Sequence[int] = PRESENT_YEARS,
) -> DataFrame:
    """Pooled period means side by side: one row per station and element.

    Columns: rows_past, rows_present (readings), n_past, n_present (non-null values),
    past and present (mean of all values in whole units, null without values). Every
    reading weighs the same, so years with more readings weigh more.
    """
    cut = typed.where(
        F.col("element").isin(list(elements)) & F.col("year").isin(list(past_years) + list(present_years))
    )
    is_past = F.col("year").isin(list(past_years))
    is_present = F.col("year").isin(list(present_years))
    agg = cut.groupBy("station_id", "element").agg(
        F.count_if(is_past).alias("rows_past"),
        F.count_if(is_present).alias("rows_present"),
        F.count(F.when(is_past, F.col("value"))).alias("n_past"),
        F.count(F.when(is_present, F.col("value"))).alias("n_present"),
        F.sum(F.when(is_past, F.col("value"))).alias("sum_past"),
        F.sum(F.when(is_present, F.col("value"))).alias("sum_present"),
    )
    return agg.select(
        "station_id", "element", "rows_past", "rows_present", "n_past", "n_present",
        (safe_mean(F.col("sum_past"), F.col("n_past")) / F.lit(10.0)).alias("past"),
        (safe_mean(F.col("sum_present"), F.col("n_present")) / F.lit(10.0)).alias("present"),
    )


def pooled_period_means(
    typed: DataFrame,
    elements: Sequence[str] = ("TMAX", "TMIN"),
    past_years: Sequence[int] = PAST_YEARS,
    present_years: Sequence[int] = PRESENT_YEARS,
) -> DataFrame:
    """Pooled period means in long form: one row per station, element and period with a
    reading there: element, period ('past' or 'present'), value, n_values."""
    wide = pooled_period_wide(typed, elements, past_years, present_years)
    long = wide.selectExpr(
        "station_id", "element",
        "stack(2, 'past', past, n_past, rows_past, 'present', present, n_present, rows_present)"
        " as (period, value, n_values, n_rows)",
    )
    return long.where(F.col("n_rows") > 0).drop("n_rows")


def screen_readings(raw: DataFrame) -> DataFrame:
    """Typed readings without flagged rows, sentinels, null values or bad dates, and with
    rows equal in all delivered columns counted once.

    Exact repeats are removed on the raw columns, so ' 12' and '12' stay two readings.
    Filters on year or element placed after this still reach the scan, because they
    refer only to grouping columns of the de-duplication.
    """
    typed = typed_readings(raw.dropDuplicates())
    return typed.where(
        F.col("qflag").isNull()
        & F.col("value").isNotNull()
        & (F.col("value") != F.lit(-9999.0))
        & F.col("date").isNotNull()
    )
