"""Long-form comparison operators: yearly and period means per station, the stations
common to two years, complete cohorts, changes and their direction, and cluster tags.

They keep year, element and period as values, for callers that compose their own comparisons.
`stationkit.operators.yearly` and `stationkit.operators.periods` put the same yearly means side
by side for the analyses.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.operators.layers import direction
from stationkit.operators.pairing import paired_day_stats, paired_year_means
from stationkit.operators.yearly import station_year_means, sum_of_means
from stationkit.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def station_year_mean(
    typed: DataFrame, elements: Sequence[str] | None = None, years: Sequence[int] | None = None
) -> DataFrame:
    """Per station, element and year: n_rows, n_values and mean_raw (tenths), ignoring
    null values; optionally only some elements and years (filters reach the scan)."""
    rows = typed
    if elements is not None:
        rows = rows.where(F.col("element").isin(list(elements)))
    if years is not None:
        rows = rows.where(F.col("year").isin([int(y) for y in years]))
    return station_year_means(rows)


def paired_year_mean(typed: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Per station and year, over paired TMAX-TMIN days: pairs, tmax, tmin and dtr means (tenths)."""
    return paired_year_means(paired_day_stats(typed, years))


def complete_cohort(yearly: DataFrame, years: Sequence[int]) -> DataFrame:
    """Yearly rows of the stations that have a row of the element in every one of `years`.

    The count runs over a window per station and element, whose partitions hold at most
    one row per year.
    """
    rows = yearly.where(F.col("year").isin([int(y) for y in years]))
    w = Window.partitionBy("station_id", "element")
    counted = rows.withColumn("_years", F.count("*").over(w))
    return counted.where(F.col("_years") == len(set(years))).drop("_years")


def joint_cohort(yearly: DataFrame, years: Sequence[int], elements: Sequence[str]) -> DataFrame:
    """Yearly rows of the stations that have every element in every year."""
    rows = yearly.where(F.col("year").isin([int(y) for y in years]) & F.col("element").isin(list(elements)))
    w = Window.partitionBy("station_id")
    counted = rows.withColumn("_cells", F.count("*").over(w))
    return counted.where(F.col("_cells") == len(set(years)) * len(set(elements))).drop("_cells")


def period_mean(yearly: DataFrame, periods: Mapping[str, Sequence[int]], value: str = "mean_raw") -> DataFrame:
    """Mean of yearly means per station, element and period, in whole units:
    (station_id, element, period, value). A period value is null unless every one of the
    period's years has a non-null yearly mean."""
    label = None
    for name, ys in periods.items():
        hit = F.col("year").isin([int(y) for y in ys])
        label = F.when(hit, F.lit(name)) if label is None else label.when(hit, F.lit(name))
    tagged = yearly.withColumn("period", label).where(F.col("period").isNotNull())
    sizes = F.create_map(*[x for name, ys in periods.items() for x in (F.lit(name), F.lit(len(set(ys))))])
    agg = tagged.groupBy("station_id", "element", "period").agg(
        F.collect_list(value).alias("_means")  # at most one a year; nulls are left out
    )
    n = sizes[F.col("period")]
    return agg.select(
        "station_id", "element", "period",
        F.when(F.size("_means") == n, sum_of_means(F.col("_means")) / (F.lit(10.0) * n)).alias("value"),
    )


def common_stations(yearly: DataFrame, past: int, present: int, value: str = "mean_raw") -> DataFrame:
    """Two years side by side, per station and element, for stations with rows in both:
    (station_id, element, past, present) in the units of `value`."""
    in_past, in_present = F.col("year") == F.lit(int(past)), F.col("year") == F.lit(int(present))
    agg = yearly.where(in_past | in_present).groupBy("station_id", "element").agg(
        F.count_if(in_past).alias("_np"),
        F.count_if(in_present).alias("_nq"),
        F.max(F.when(in_past, F.col(value))).alias("past"),
        F.max(F.when(in_present, F.col(value))).alias("present"),
    )
    return agg.where((F.col("_np") > 0) & (F.col("_nq") > 0)).select("station_id", "element", "past", "present")


def station_delta(comparison: DataFrame) -> DataFrame:
    """Add delta = present − past."""
    return comparison.withColumn("delta", F.col("present") - F.col("past"))


def change_direction(comparison: DataFrame, keep: str | None = None) -> DataFrame:
    """Add `direction` ('increase', 'decrease' or 'unchanged'); with `keep`, only rows of
    that direction remain."""
    out = comparison.withColumn("direction", direction(F.col("delta")))
    return out.where(F.col("direction") == F.lit(keep)) if keep else out


def attach_clusters(
    df: DataFrame, assignments: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Tag rows with their station's cluster; rows of unassigned stations are dropped. The
    assignments are broadcast when a count shows they are catalogue-sized."""
    side = broadcast_if_small(assignments.select("station_id", "cluster"), max_broadcast_rows)
    return df.join(side, "station_id", "inner")
