"""What the stations around a station report on the same day or in the same month.

The sphere is cut into cubes. A station's values go to its own cube and to those within reach,
so each cube finds all neighbours of its stations by itself, and a row is copied to a few cubes
instead of to every neighbour.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.sizing import broadcast_if_small

EARTH_RADIUS_KM = 6371.0
# Times compared in one task; a group holds a cube's stations at so many dates or months.
TIMES = 256


def station_cubes(stations: DataFrame, km: float) -> DataFrame:
    """The cubes that each of `stations` (station_id, lat, lon) belongs to or reaches.

    Returns station_id, x, y, z (on the unit sphere), cube and home (whether it lies there).
    Cubes without a station of their own are left out.
    """
    reach = 2 * math.sin(km / EARTH_RADIUS_KM / 2) * (1 + 1e-9)
    size = 2 * reach
    per_axis = math.ceil(2 / size) + 4
    lat, lon = F.radians("lat"), F.radians("lon")
    placed = stations.select(
        "station_id", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )

    def number(x, y, z):
        return (x * per_axis + y) * per_axis + z

    placed = placed.withColumn("own", number(*[F.floor(F.col(c) / size) for c in "xyz"]))
    reached = placed
    for c in "xyz":
        reached = reached.withColumn(
            f"{c}_cube", F.explode(F.sequence(F.floor((F.col(c) - reach) / size), F.floor((F.col(c) + reach) / size)))
        )
    reached = reached.withColumn("cube", number(*[F.col(f"{c}_cube") for c in "xyz"]))
    filled = placed.select(F.col("own").alias("cube")).distinct()
    return reached.join(filled, "cube", "left_semi").select(
        "station_id", "x", "y", "z", "cube", (F.col("cube") == F.col("own")).alias("home")
    )


def _medians(km: float) -> Callable[[pa.Table], pa.Table]:
    nearest = math.cos(km / EARTH_RADIUS_KM)

    def run(series: pa.Table) -> pa.Table:
        series = series.combine_chunks()
        station = series["station_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        element = series["element"].combine_chunks().dictionary_encode().indices.to_numpy()
        one = np.unique(station, return_index=True)[1]
        place = np.column_stack([series[c].to_numpy() for c in "xyz"])[one]
        home = series["home"].to_numpy()
        sizes = pc.list_value_length(series["time"]).to_numpy()
        ends = np.cumsum(sizes)
        # a line for each element and time
        line = np.repeat(element * TIMES, sizes) + pc.list_flatten(series["time"]).to_numpy() % TIMES
        values = np.full(((element.max() + 1) * TIMES, len(one)), np.nan)
        values[line, np.repeat(station, sizes)] = pc.list_flatten(series["anomaly"]).to_numpy()
        count = np.zeros(len(line), np.int64)
        median = np.full(len(line), np.nan)
        for i in np.flatnonzero(home):
            near = place @ place[station[i]] >= nearest
            near[station[i]] = False
            near = np.flatnonzero(near)
            if len(near):
                own = slice(ends[i] - sizes[i], ends[i])
                others = np.sort(values[line[own, None], near], axis=1)  # missing values come last
                n = count[own] = (~np.isnan(others)).sum(axis=1)
                at = np.arange(len(n))
                median[own] = (others[at, np.maximum(n - 1, 0) // 2] + others[at, np.minimum(n // 2, len(near) - 1)]) / 2
        found = np.flatnonzero(count)
        of = np.repeat(np.arange(len(sizes)), sizes)[found]
        return pa.table(
            {c: series[c].take(of) for c in ("station_id", "element")}
            | {c: pc.list_flatten(series[c]).take(found) for c in ("day", "t", "anomaly")}
            | {"n_neighbours": count[found], "expected": median[found]}
        )

    return run


def neighbour_medians(values: DataFrame, stations: DataFrame, km: float = 250.0, time: Column | None = None) -> DataFrame:
    """Median anomaly of the other stations within `km`, for every row of `values`.

    `values` has one row per station_id, element and date, with t and anomaly; rows of stations
    that `stations` (station_id, lat, lon) lacks are left out, as are those without neighbours
    on the date. `time` numbers the times to compare at, by default the dates; a series with fewer
    should number them without gaps. Adds n_neighbours and expected.
    """
    cubes = broadcast_if_small(station_cubes(stations, km))
    day = F.unix_date("date")
    rows = values.select("station_id", "element", day.alias("day"), (day if time is None else time).alias("time"), "t", "anomaly")
    # A station's values at the times of a group travel as one row, so that copies cost little.
    series = rows.groupBy("station_id", "element", F.floor(F.col("time") / TIMES).alias("times")).agg(
        F.collect_list(F.struct("day", "time", "t", "anomaly")).alias("v")
    ).select("station_id", "element", "times", "v.day", "v.time", "v.t", "v.anomaly")
    schema = "station_id string, element string, day int, t double, anomaly double, n_neighbours long, expected double"
    found = series.join(cubes, "station_id").groupBy("cube", "times").applyInArrow(_medians(km), schema)
    return found.withColumn("date", F.date_from_unix_date("day")).drop("day")
