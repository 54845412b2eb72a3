"""Small operators over typed readings: element slices, units, calendar columns, daily
ranges and row counts. They are the pieces the analyses are written in, exposed for
composition with `DataFrame.transform`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.operators.pairing import paired_days

# Tenths of °C or mm to whole units.
TENTHS = 0.1


def select_element(typed: DataFrame, element: str, name: str) -> DataFrame:
    """Readings of one element (exact, case-sensitive match) as (station_id, year, date, <name>)."""
    return typed.where(F.col("element") == F.lit(element)).select(
        "station_id", "year", "date", F.col("value").alias(name)
    )


def scale_units(c: str | Column, scale: float = TENTHS) -> Column:
    """A raw value times `scale`: 0.1 turns tenths into °C or mm, 10 gives the ×10 scale."""
    col = F.col(c) if isinstance(c, str) else c
    # Dividing by 10 gives the nearest number to a tenth; multiplying by 0.1 doesn't always.
    return col / F.lit(round(1 / scale, 9)) if scale < 1 else col * F.lit(float(scale))


def calendar_columns(typed: DataFrame, date: str = "date") -> DataFrame:
    """Add `date_year` (the calendar year of the date, which can differ from the file year)
    and `doy` (day of year, 1-366); both null when the date is null."""
    return typed.withColumn("date_year", F.year(date)).withColumn("doy", F.dayofyear(date))


def pair_elements(typed: DataFrame, left: str = "TMAX", right: str = "TMIN") -> DataFrame:
    """Every combination of a `left` and a `right` reading of the same station, year and date."""
    return paired_days(typed, left, right)


def daily_diurnal_range(paired: DataFrame) -> DataFrame:
    """Add `dtr_c`, the daily range (TMAX − TMIN) in °C; negative ranges are kept."""
    return paired.withColumn("dtr_c", (F.col("tmax") - F.col("tmin")) / F.lit(10.0))


def row_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows per group, whatever their element: (by…, n_rows)."""
    return df.groupBy(*by).agg(F.count("*").alias("n_rows"))
