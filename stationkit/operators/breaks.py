"""Sudden shifts of a station against its neighbours, as moves and new instruments cause them."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_SCHEMA = "station_id string, element string, start date, level double"


def segment_starts(values: np.ndarray, least: int = 12, strictness: float = 3.0) -> tuple[int, ...]:
    """Where the segments of the best division of a series start; the first is 0.

    A segment has at least `least` values. The best division has the smallest sum of squared
    deviations from segment means plus, for each cut, `strictness` times the noise variance times
    ln(n); the variance is taken from successive differences, which a few shifts hardly change.
    Of divisions that are equal up to rounding, the one with the fewest cuts counts, then the one
    with the earliest.
    """
    n = len(values)
    if n < 2 * least:
        return (0,)
    values = values - values.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values ** 2))
    penalty = strictness * (np.diff(values) ** 2).mean() / 2 * math.log(n)
    rounding = 1e-10 * squares[-1]
    cost = np.full(n + 1, np.inf)  # of the best division of the first values
    cost[0] = -penalty
    starts: list[tuple[int, ...]] = [()] * (n + 1)
    for end in range(least, n + 1):
        begin = np.arange(end - least + 1)
        costs = cost[begin] + penalty + squares[end] - squares[begin] - (total[end] - total[begin]) ** 2 / (end - begin)
        best = np.flatnonzero(costs <= costs.min() + rounding)
        _, starts[end] = min((len(starts[i]), (*starts[i], int(i))) for i in best)
        cost[end] = costs[starts[end][-1]]
    return starts[n]


def _segments(least: int, strictness: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        starts = list(segment_starts(series["difference"].to_numpy(), least, strictness))
        return series.iloc[starts].assign(
            start=lambda s: s["month"], level=[part.mean() for part in np.split(series["difference"].to_numpy(), starts[1:])]
        )[["station_id", "element", "start", "level"]]

    return run


def level_segments(differences: DataFrame, least: int = 12, strictness: float = 3.0) -> DataFrame:
    """Segments of each station's level against its neighbours.

    `differences` has station_id, element, month and difference, one row per month; a group holds
    the months of one station. Returns station_id, element, start (first month) and level.
    """
    return differences.groupBy("station_id", "element").applyInPandas(_segments(least, strictness), SEGMENT_SCHEMA)


def breaks(segments: DataFrame) -> DataFrame:
    """Every cut between two segments: month, the levels before and after, and the shift."""
    order = Window.partitionBy("station_id", "element").orderBy("start")
    return segments.withColumn("before", F.lag("level").over(order)).where(F.col("before").isNotNull()).select(
        "station_id", "element", F.col("start").alias("month"), "before", F.col("level").alias("after"),
        (F.col("level") - F.col("before")).alias("shift"),
    )


def without_breaks(monthly: DataFrame, segments: DataFrame) -> DataFrame:
    """Move the months of every segment to the level of the station's latest.

    `monthly` has station_id, element, month and mean. A month belongs to the segment that started
    last; those before the first segment belong to it, and stations without segments don't change.
    Adds `adjusted`.
    """
    order = Window.partitionBy("station_id", "element").orderBy("start")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    moves = segments.select(
        "station_id", "element", (F.last("level").over(whole) - F.col("level")).alias("move"),
        F.when(F.row_number().over(order) > 1, F.col("start")).alias("since"), F.lead("start").over(order).alias("until"),
    )
    series = moves.groupBy("station_id", "element").agg(F.collect_list(F.struct("since", "until", "move")).alias("moves"))
    own = F.filter("moves", lambda m: F.coalesce(F.col("month") >= m["since"], F.lit(True)) & F.coalesce(F.col("month") < m["until"], F.lit(True)))
    move = F.coalesce(own[0]["move"], F.lit(0.0))
    return monthly.join(series, ["station_id", "element"], "left").withColumn("adjusted", F.col("mean") + move).drop("moves")
