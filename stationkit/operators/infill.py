"""Missing days of a station, estimated from the stations around it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Stations that others are compared with at a time; they are sent to every task.
STATION_BLOCK = 200_000
# Distances held at a time in a task.
DISTANCES = 2_000_000


def nearest_stations(stations: DataFrame, k: int) -> DataFrame:
    """The `k` nearest other stations of each station, by great circle; ties go by station_id.

    `stations` has station_id, lat and lon, one row each. Returns station_id, neighbour and rank
    (from 1). Every station is compared with all others, block by block.
    """
    spark = stations.sparkSession
    blocks = max(1, -(-stations.count() // STATION_BLOCK))
    schema = "station_id string, neighbour string, haversine double"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = stations.where(F.pmod(F.xxhash64("station_id"), F.lit(blocks)) == block)
        part = part.select("station_id", "lat", "lon").toPandas().sort_values("station_id", ignore_index=True)
        others = spark.sparkContext.broadcast(part)

        def run(batches: Iterator[pd.DataFrame], others=others) -> Iterator[pd.DataFrame]:
            names, lat, lon = others.value["station_id"].to_numpy(), *np.radians(others.value[["lat", "lon"]].to_numpy().T)
            for batch in batches:
                step = max(1, DISTANCES // max(1, len(names)))
                for begin in range(0, len(batch), step):
                    rows = batch.iloc[begin: begin + step]
                    la, lo = np.radians(rows[["lat", "lon"]].to_numpy().T)[:, :, None]
                    away = np.sin((lat - la) / 2) ** 2 + np.cos(la) * np.cos(lat) * np.sin((lon - lo) / 2) ** 2
                    away[rows["station_id"].to_numpy()[:, None] == names] = np.inf
                    first = np.argsort(away, axis=1, kind="stable")[:, :k]  # names are in order
                    near = np.take_along_axis(away, first, axis=1)
                    yield pd.DataFrame({
                        "station_id": np.repeat(rows["station_id"].to_numpy(), first.shape[1]),
                        "neighbour": names[first.ravel()], "haversine": near.ravel(),
                    })[np.isfinite(near.ravel())]

        found = found.union(stations.select("station_id", "lat", "lon").mapInPandas(run, schema))
    order = Window.partitionBy("station_id").orderBy("haversine", "neighbour")  # k rows for each block
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("haversine")


def _fill(k: int, ridge: float):
    def run(series: pd.DataFrame) -> pd.DataFrame:
        sizes = series["day"].str.len()
        rank, levels = np.repeat(series["rank"].to_numpy(), sizes), np.repeat(series["level"].to_numpy(), sizes)
        days, line = np.unique(np.concatenate(series["day"].to_list()), return_inverse=True)
        table = np.full((len(days), k + 1), np.nan)  # the station itself, then its neighbours
        table[line, rank] = np.concatenate(series["t"].to_list()) - levels
        year, calendar = np.divmod(days.astype("datetime64[D]").astype("datetime64[M]").astype(int), 12)
        own, x = table[:, 0], np.nan_to_num(table[:, 1:])
        known = ~np.isnan(own)
        level = np.full(12, np.nan)
        of_station = series[series["rank"] == 0]
        level[of_station["month"] - 1] = of_station["level"]
        years, group = np.unique(year[known], return_inverse=True)
        squares = np.zeros((len(years), k, k))
        products = np.zeros((len(years), k))
        np.add.at(squares, group, x[known][:, :, None] * x[known][:, None, :])
        np.add.at(products, group, x[known] * own[known][:, None])
        penalty = ridge * np.eye(k)
        weights = np.linalg.solve(squares.sum(axis=0) + penalty, products.sum(axis=0))
        # For each year, the weights that the other years give.
        held_out = np.linalg.solve(squares.sum(axis=0) - squares + penalty, (products.sum(axis=0) - products)[:, :, None])[:, :, 0]
        error = np.sqrt(((own[known] - (x[known] * held_out[group]).sum(axis=1)) ** 2).mean())
        count = (~np.isnan(table[:, 1:])).sum(axis=1)
        gap = ~known & np.isin(year, years) & ~np.isnan(level[calendar]) & (count > 0)
        return pd.DataFrame({
            "station_id": series["station_id"].iloc[0], "element": series["element"].iloc[0], "day": days[gap],
            "value": level[calendar[gap]] + x[gap] @ weights, "n_neighbours": count[gap], "error": error,
        })

    return run


def fill_missing_days(daily: DataFrame, neighbours: DataFrame, k: int, ridge: float = 1.0) -> DataFrame:
    """Estimate the days that a station lacks in the years in which it reports.

    `daily` has station_id, element, date and t, one row each; `neighbours` has station_id, element,
    neighbour and rank (1 to `k`). A day's estimate is the station's mean for the calendar month
    plus a weighted sum of the neighbours' departures from theirs. The weights are the ridge
    regression over the station's own days. Returns station_id, element, date, value, n_neighbours
    (those that report on the day) and error: the root mean square error on the station's own
    days, each estimated with weights from the other years. A group holds the days of one station
    and its neighbours.
    """
    # A station's days of a calendar month travel as one row, so that copies cost little.
    series = daily.repartition("station_id", "element").groupBy("station_id", "element", F.month("date").alias("month")).agg(
        F.avg("t").alias("level"), F.collect_list(F.struct(F.unix_date("date").alias("day"), "t")).alias("v")
    ).select(F.col("station_id").alias("neighbour"), "element", "month", "level", "v.day", "v.t")
    # They go to the stations around it and, with rank 0, to itself.
    ranks = F.when(F.col("rank") == 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array("rank"))
    sources = neighbours.withColumn("rank", F.explode(ranks)).withColumn(
        "neighbour", F.when(F.col("rank") == 0, F.col("station_id")).otherwise(F.col("neighbour"))
    )
    rows = sources.join(series, ["neighbour", "element"]).drop("neighbour")
    schema = "station_id string, element string, day int, value double, n_neighbours long, error double"
    filled = rows.groupBy("station_id", "element").applyInPandas(_fill(k, ridge), schema)
    return filled.select("station_id", "element", F.date_from_unix_date("day").alias("date"), "value", "n_neighbours", "error")
