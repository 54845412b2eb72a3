"""Spells of single stations joined over space and time into the events they belong to."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stationkit.operators.components import connected_components
from stationkit.operators.neighbours import EARTH_RADIUS_KM, TIMES, station_cubes
from stationkit.sizing import broadcast_if_small, written

# Stations compared with all others of an event at a time.
ROWS = 1024


def _links(km: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    nearest = math.cos(km / EARTH_RADIUS_KM)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, same_day in rows.groupby("day"):
            places = same_day[["x", "y", "z"]].to_numpy()
            left = np.ones(len(places), bool)
            for seed in range(len(places)):
                waiting = [seed] if left[seed] else []
                left[seed] = False
                while waiting:  # one link leads to each station, not one to each of its neighbours
                    at = waiting.pop()
                    near = np.flatnonzero(left & (places @ places[at] >= nearest))
                    left[near] = False
                    waiting += near.tolist()
                    out.append(pd.DataFrame({"one": same_day.index[at], "other": same_day.index[near]}))
        links = pd.concat(out).drop_duplicates()
        ends = [rows.loc[links[end], ["start", "station_id"]].reset_index(drop=True) for end in ("one", "other")]
        return pd.concat(ends, axis=1).set_axis(["a_start", "a_station", "b_start", "b_station"], axis=1)

    return run


def with_events(spells: DataFrame, km: float) -> DataFrame:
    """Add the event of every spell: event_start and event_station, those of its first spell.

    `spells` has station_id, lat, lon, start_date and end_date; one station's don't overlap. Two
    spells belong together if they share a date and their stations lie within `km`, and so does
    whatever is connected over several such steps. Each date's stations are compared in cubes of
    the sphere, which leave a tree of links instead of all pairs.
    """
    cubes = broadcast_if_small(station_cubes(spells.select("station_id", "lat", "lon").distinct(), km))
    days = spells.select("station_id", F.unix_date("start_date").alias("start"), F.explode(
        F.sequence(F.unix_date("start_date"), F.unix_date("end_date"))
    ).alias("day"))
    found = days.join(cubes, "station_id").groupBy("cube", F.floor(F.col("day") / TIMES)).applyInPandas(
        _links(km), "a_start int, a_station string, b_start int, b_station string"
    )
    links = found.select(*[F.struct(
        F.date_from_unix_date(f"{end}_start").alias("event_start"), F.col(f"{end}_station").alias("event_station")
    ).alias(end) for end in ("a", "b")])
    events = connected_components(links).select("node.*", "component").toDF("start_date", "station_id", "event")
    own = F.struct(F.col("start_date").alias("event_start"), F.col("station_id").alias("event_station"))
    return spells.join(events, ["start_date", "station_id"], "left").withColumn("event", F.coalesce("event", own)).select(
        *spells.columns, "event.*"
    )


@F.pandas_udf(DoubleType())
def extent_km(lat: pd.Series, lon: pd.Series) -> pd.Series:
    """Greatest distance between two of the places in each row's arrays."""
    def extent(lat: np.ndarray, lon: np.ndarray) -> float:
        lat, lon = np.radians(lat), np.radians(lon)
        places = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
        chord = 0.0
        for begin in range(0, len(places), ROWS):
            part = places[begin: begin + ROWS]
            one, other = np.unravel_index((part @ places.T).argmin(), (len(part), len(places)))
            chord = max(chord, float(np.linalg.norm(part[one] - places[other])))
        return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, chord / 2))

    return pd.Series([extent(*place) for place in zip(lat, lon)], dtype=float)


def event_days(spells: DataFrame) -> DataFrame:
    """A row for each event and date: n_stations, their centre (lat, lon) and extent_km.

    `spells` is a result of `with_events`. The centre is the direction of the sum of the stations'
    unit vectors.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    days = spells.withColumn("date", F.explode(F.sequence("start_date", "end_date"))).groupBy("event_start", "event_station", "date").agg(
        F.count("*").alias("n_stations"), F.sum(F.cos(lat) * F.cos(lon)).alias("x"), F.sum(F.cos(lat) * F.sin(lon)).alias("y"),
        F.sum(F.sin(lat)).alias("z"), F.collect_list("lat").alias("lats"), F.collect_list("lon").alias("lons"),
    )
    return written(days, "event-days").select(
        "event_start", "event_station", "date", "n_stations",
        F.degrees(F.atan2("z", F.sqrt(F.col("x") ** 2 + F.col("y") ** 2))).alias("lat"), F.degrees(F.atan2("y", "x")).alias("lon"),
        extent_km("lats", "lons").alias("extent_km"),
    )
