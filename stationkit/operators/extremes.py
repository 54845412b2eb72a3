"""Return levels of yearly extremes: what a station must expect once in so many years."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def shape_of(skew: np.ndarray) -> np.ndarray:
    """Shape k of the generalised extreme value distribution with the given L-skewness.

    The L-skewness 2(1 - 3^-k) / (1 - 2^-k) - 3 falls from 1 to -1 as k grows from -1, so the
    interval that holds k is halved until no double lies within it.
    """
    low, high = np.full(len(skew), -1.0), np.full(len(skew), 64.0)
    for _ in range(80):
        k = (low + high) / 2
        k = np.where(k == 0, 1e-300, k)
        above = 2 * np.expm1(-k * math.log(3)) / np.expm1(-k * math.log(2)) - 3 > skew
        low, high = np.where(above, k, low), np.where(above, high, k)
    return (low + high) / 2


def level_factor(skew: np.ndarray, years: np.ndarray) -> np.ndarray:
    """How many L-scales the level that a yearly maximum exceeds once in `years` lies above the mean."""
    k = shape_of(skew)
    k = np.where(np.abs(k) < 1e-8, 1e-8, k)
    reduced = np.log(-np.log1p(-1 / years))
    return np.expm1(k * reduced - np.vectorize(math.lgamma, otypes=[float])(1 + k)) / np.expm1(-k * math.log(2))


@F.pandas_udf(DoubleType())
def _level_factor(skew: pd.Series, years: pd.Series) -> pd.Series:
    return pd.Series(level_factor(skew.to_numpy(float), years.to_numpy(float)))


def return_levels(maxima: DataFrame, by: Sequence[str], return_years: Sequence[int], least_years: int) -> DataFrame:
    """Levels that a year's maximum exceeds with probability 1 / return_years, per group of `by`.

    `maxima` has one row per group and year with its maximum `x`. The maxima are described by the
    generalised extreme value distribution with their first three L-moments. A level is null if at
    most one of the maxima differs from the others. Groups with fewer than `least_years` are left
    out. Returns `by`, return_years, n_years and level.
    """
    rows = maxima.groupBy(*by).agg(F.array_sort(F.collect_list("x")).alias("x")).withColumn("n", F.size("x"))
    rows = rows.where(F.col("n") >= least_years).withColumn("least", F.col("x")[0])
    n = F.col("n").cast("double")

    def weighted(weight) -> F.Column:
        terms = F.transform("x", lambda x, i: (x - F.col("least")) * weight(i.cast("double")))
        return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)

    b0, b1, b2 = F.col("b0"), F.col("b1"), F.col("b2")
    rows = rows.withColumns({
        "b0": weighted(lambda i: F.lit(1.0)) / n, "b1": weighted(lambda i: i) / (n * (n - 1)),
        "b2": weighted(lambda i: i * (i - 1)) / (n * (n - 1) * (n - 2)),
    }).withColumns({"scale": 2 * b1 - b0, "skew": F.try_divide(6 * b2 - 6 * b1 + b0, 2 * b1 - b0)})
    varied = (F.element_at("x", 1) != F.element_at("x", -2)) & (F.element_at("x", 2) != F.element_at("x", -1))
    rows = rows.withColumn("return_years", F.explode(F.array(*[F.lit(y) for y in return_years])))
    # A constant skewness stands in where there is none, since Python code sees every row.
    factor = _level_factor(F.when(varied, F.col("skew")).otherwise(0.0), F.col("return_years").cast("double"))
    return rows.select(
        *by, "return_years", F.col("n").cast("long").alias("n_years"),
        F.when(varied, F.col("least") + b0 + F.col("scale") * factor).alias("level"),
    )
