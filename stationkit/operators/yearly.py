"""Per-station yearly statistics of readings, in long and in wide form.

Raw values are averaged in tenths and divided last, so exact ties stay exact. Every form
starts from one row per station, year and element, aggregated map-side first, however many
rows a single station holds. The wide forms then put the requested years side by side, which
moves only these yearly rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def station_year_means(typed: DataFrame) -> DataFrame:
    """One row per station, year and element: n_rows, n_values and mean_raw (in tenths)."""
    return typed.groupBy("station_id", "year", "element").agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_raw"),
    )


def safe_mean(total: Column, n: Column) -> Column:
    """total / n, null when n is 0 or null."""
    return F.when(n > 0, total / n.cast("double"))


def sum_of_means(means: Column) -> Column:
    """Sum of an array of means, smallest first, so that equal means give equal sums whichever
    years they belong to; null when any mean is null."""
    return F.aggregate(F.array_sort(means), F.lit(0.0), lambda total, mean: total + mean)


def rows_col(year: int, element: str | None = None) -> str:
    return f"rows_{element}_{year}" if element else f"rows_{year}"


def mean_col(year: int, element: str | None = None) -> str:
    return f"mean_{element}_{year}" if element else f"mean_{year}"


def _year_columns(years: Iterable[int], element: str | None = None) -> list[Column]:
    """Row count and mean of every year, from the one yearly row it has at most."""
    columns = []
    for y in years:
        hit = F.col("year") == F.lit(y)
        if element is not None:
            hit = hit & (F.col("element") == F.lit(element))
        columns.append(F.coalesce(F.max(F.when(hit, F.col("n_rows"))), F.lit(0)).alias(rows_col(y, element)))
        columns.append(F.max(F.when(hit, F.col("mean_raw"))).alias(mean_col(y, element)))
    return columns


def _chosen_years(typed: DataFrame, elements: Sequence[str], years: Sequence[int]) -> DataFrame:
    """Yearly means of the requested elements and years; the filter reaches the scan."""
    return station_year_means(typed.where(F.col("element").isin(list(elements)) & F.col("year").isin(list(years))))


def element_years_wide(typed: DataFrame, elements: Sequence[str], years: Sequence[int]) -> DataFrame:
    """One row per station and element; per year Y the columns rows_Y and mean_Y (tenths)."""
    return _chosen_years(typed, elements, years).groupBy("station_id", "element").agg(*_year_columns(years))


def station_years_wide(typed: DataFrame, elements: Sequence[str], years: Sequence[int]) -> DataFrame:
    """One row per station; per element E and year Y the columns rows_E_Y and mean_E_Y."""
    columns = [c for e in elements for c in _year_columns(years, e)]
    return _chosen_years(typed, elements, years).groupBy("station_id").agg(*columns)


def present_in_all(years: Iterable[int], element: str | None = None) -> Column:
    """True when the station has at least one row in every year."""
    cond = F.lit(True)
    for y in years:
        cond = cond & (F.col(rows_col(y, element)) > 0)
    return cond


def period_value(years: Sequence[int], element: str | None = None, divisor: float | None = None) -> Column:
    """Sum of the yearly means of a period, smallest first, divided by 10 × years.

    This is the mean of yearly means in whole units; null when any yearly mean is null.
    """
    d = float(divisor) if divisor is not None else 10.0 * len(years)
    return sum_of_means(F.array(*[F.col(mean_col(y, element)) for y in years])) / F.lit(d)
