"""Station metadata joins and map-table columns: change, direction and colour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.functions.colors import BLUE, RED, gradient_color
from stationkit.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

COMPARISON_COLUMNS = [
    "station_id", "name", "lat", "lon", "metric", "past", "present", "delta", "direction", "color",
]


def attach_stations(
    df: DataFrame,
    stations: DataFrame,
    columns: Sequence[str] = ("name", "lat", "lon"),
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join with the catalogue: adds station metadata and drops uncatalogued stations.

    The catalogue is broadcast when a count shows it is catalogue-sized; otherwise the
    join is left to a shuffle.
    """
    side = broadcast_if_small(stations.select("station_id", *columns), max_broadcast_rows)
    return df.join(side, "station_id", "inner")


def only_catalogued(df: DataFrame, stations: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Semi-join: keep rows of catalogued stations, adding no columns."""
    side = broadcast_if_small(stations.select("station_id"), max_broadcast_rows)
    return df.join(side, "station_id", "left_semi")


def direction(delta: Column, up: str = "increase", down: str = "decrease", same: str = "unchanged") -> Column:
    """Sign of a change as a word; null when the change is null."""
    return F.when(delta > 0, F.lit(up)).when(delta < 0, F.lit(down)).when(delta == 0, F.lit(same))


def direction_color(delta: Column, up_color: str | None = RED, down_color: str | None = BLUE) -> Column:
    """Red for increase and blue for decrease by default; null otherwise."""
    up = F.lit(up_color) if up_color else F.lit(None).cast("string")
    down = F.lit(down_color) if down_color else F.lit(None).cast("string")
    return F.when(delta > 0, up).when(delta < 0, down).otherwise(F.lit(None).cast("string"))


def with_change(
    df: DataFrame,
    up: str = "increase",
    down: str = "decrease",
    up_color: str | None = RED,
    down_color: str | None = BLUE,
) -> DataFrame:
    """Add delta = present − past, its direction and its colour."""
    delta = F.col("present") - F.col("past")
    return (
        df.withColumn("delta", delta)
        .withColumn("direction", direction(F.col("delta"), up, down))
        .withColumn("color", direction_color(F.col("delta"), up_color, down_color))
    )


def map_layer(df: DataFrame, value: str, layer: str | Column) -> DataFrame:
    """One point table per map: (layer, station_id, lon, lat, value)."""
    lay = F.lit(layer) if isinstance(layer, str) else layer
    return df.select(lay.alias("layer"), "station_id", "lon", "lat", F.col(value).alias("value"))


def color_scale(df: DataFrame, value: str, stops: Sequence[tuple[float, str]], out: str = "color") -> DataFrame:
    """Colour each row from `value` on a gradient of (position, colour) stops."""
    return df.withColumn(out, gradient_color(F.col(value), stops))
