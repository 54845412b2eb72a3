"""Trends of yearly values: least-squares slopes, and rank-based slopes with their significance.

The least-squares slope of y on x is covar_pop(x, y) / var_pop(x); both are partial aggregates,
so a trend per station is one grouped aggregation over its yearly rows. Rank-based trends
compare a station's years pair by pair, in arrays that hold one value for each year.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def yearly_trend(yearly: DataFrame, by: Sequence[str], y: str = "mean_raw", x: str = "year") -> DataFrame:
    """Per group of `by`: n_years, first_year, last_year and slope (units of y per x).

    Rows with a null y are left out; the slope is null with fewer than two years.
    """
    rows = yearly.where(F.col(y).isNotNull())
    agg = rows.groupBy(*by).agg(
        F.count(y).alias("n_years"),
        F.min(x).alias("first_year"),
        F.max(x).alias("last_year"),
        F.covar_pop(F.col(x).cast("double"), F.col(y)).alias("cxy"),
        F.var_pop(F.col(x).cast("double")).alias("vx"),
    )
    return agg.select(
        *by, "n_years", "first_year", "last_year",
        F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).alias("slope"),
    )


@F.pandas_udf(DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Probability that a standard normal value is at least as far from 0 as `z`."""
    return (z.abs() / math.sqrt(2)).map(math.erfc)


def median_of(values: Column) -> Column:
    """Median of an array column without nulls; null if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    return F.when(n > 0, (ordered[F.floor((n - 1) / 2).cast("int")] + ordered[F.floor(n / 2).cast("int")]) / 2)


def rank_trend(yearly: DataFrame, by: Sequence[str], least_years: int, y: str = "mean_raw", x: str = "year") -> DataFrame:
    """Per group of `by` with at least `least_years`: n_years, trend and p_value.

    The trend is the median slope over all pairs of years (Theil-Sen), which outliers don't bend.
    The Mann-Kendall test compares how many pairs rise and fall; its variance allows for ties.
    `yearly` has one row per group and x, without null y.
    """
    rows = yearly.groupBy(*by).agg(F.collect_list(F.struct(F.col(x).alias("x"), F.col(y).alias("y"))).alias("years"))
    rows = rows.withColumn("n_years", F.size("years").cast("long")).where(F.col("n_years") >= least_years)
    slopes = F.flatten(F.transform("years", lambda a: F.transform(
        F.filter("years", lambda b: b["x"] > a["x"]), lambda b: (b["y"] - a["y"]) / (b["x"] - a["x"])
    )))
    n = F.col("n_years")
    # Each value in a group of g equal ones adds (g - 1)(2g + 5).
    ties = F.aggregate("years", F.lit(0).cast("long"), lambda total, a: total + F.transform(
        F.array(F.size(F.filter("years", lambda b: b["y"] == a["y"]))), lambda g: (g - 1) * (2 * g + 5)
    )[0])
    rows = rows.withColumns({"slopes": slopes, "variance": (n * (n - 1) * (2 * n + 5) - ties) / 18})
    rows = rows.withColumn("s", F.aggregate("slopes", F.lit(0.0), lambda total, slope: total + F.signum(slope)))
    z = F.when(F.col("s") != 0, (F.col("s") - F.signum("s")) / F.sqrt("variance")).otherwise(0.0)
    return rows.select(*by, "n_years", median_of(F.col("slopes")).alias("trend"), two_sided_p(z).alias("p_value"))


def with_significance(tests: DataFrame, by: str, rate: float = 0.05) -> DataFrame:
    """Mark the tests that are significant when at most `rate` of those marked may be false.

    Benjamini and Hochberg's limit, for each value of the column `by` (a few): the greatest
    p-value that isn't above `rate` times the share of tests up to it. The limit starts at `rate`
    and moves down to `rate` times the share below it until it stays. `tests` is read each time.
    """
    limits: dict = {}
    while True:
        limit = F.lit(rate)
        for value, known in limits.items():
            limit = F.when(F.col(by).eqNullSafe(F.lit(value)), F.lit(known)).otherwise(limit)
        shares = tests.groupBy(by).agg(F.count(F.when(F.col("p_value") <= limit, True)).alias("below"), F.count("*").alias("n")).collect()
        moved = {r[by]: rate * r["below"] / r["n"] for r in shares}
        if moved == limits:
            return tests.withColumn("significant", F.col("p_value") <= limit)
        limits = moved
