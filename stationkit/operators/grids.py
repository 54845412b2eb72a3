"""Statistics of gridded precipitation cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.sizing import broadcast_if_small
from stationkit.sources.grid import GRID_FILL_VALUE
from stationkit.sources.readings import PAST_YEARS, PRESENT_YEARS


def in_years(time: str, years: Sequence[int]) -> Column:
    """Whether a date lies in one of `years`, as ranges of dates that a scan can skip by."""
    ranges = [F.col(time).between(F.lit(f"{y}-01-01").cast("date"), F.lit(f"{y}-12-31").cast("date")) for y in years]
    out = F.lit(False)
    for one in ranges:
        out = out | one
    return out


def cell_period_change(
    values: DataFrame, past_years: Sequence[int] = PAST_YEARS, present_years: Sequence[int] = PRESENT_YEARS
) -> DataFrame:
    """Per cell: months with a value and mean value in each period, and their difference."""
    is_past, is_present = in_years("time", past_years), in_years("time", present_years)
    # First per month, so that counting months needs no distinct count.
    months = values.where(is_past | is_present).groupBy("tile_id", "lat", "lon", "time").agg(
        F.sum("prcp").alias("s"), F.count("prcp").alias("c")
    )

    def mean(period: Column) -> Column:
        return F.sum(F.when(period, F.col("s"))) / F.sum(F.when(period, F.col("c")))

    per_cell = months.groupBy("tile_id", "lat", "lon").agg(
        F.count_if(is_past).alias("n_past"), F.count_if(is_present).alias("n_present"),
        mean(is_past).alias("past"), mean(is_present).alias("present"),
    )
    return per_cell.withColumn("delta", F.col("present") - F.col("past"))


def monthly_area_mean(grid: DataFrame, values: DataFrame) -> DataFrame:
    """Per month present in the slabs: cells with a value and their unweighted mean."""
    per_cell = values.groupBy("time", "tile_id", "lat", "lon").agg(
        F.sum("prcp").alias("s"), F.count("prcp").alias("c")
    )
    monthly = per_cell.groupBy("time").agg(
        F.count("*").alias("n_cells"), (F.sum("s") / F.sum("c")).alias("mean_prcp")
    )
    months = grid.select("time").distinct()
    return months.join(monthly, "time", "left").select(
        "time", F.coalesce(F.col("n_cells"), F.lit(0)).alias("n_cells"), "mean_prcp"
    )


def station_grid_values(grid: DataFrame, stations: DataFrame) -> DataFrame:
    """Monthly values of the grid cells that contain each of `stations` (station_id, lat, lon).

    A cell reaches half of `cell_size` from its centre, its lower edges included. Returns
    station_id, time and prcp; equal values of a month count once, whichever cells hold them.
    Stations are placed in the layout of the tiles first, so only their cells are read out.
    """
    layout = F.xxhash64("tile_id", "cell_size", "lat", "lon")
    half = F.col("cell_size") / 2
    cells = grid.select("tile_id", "cell_size", "lat", "lon").distinct().withColumn("layout", layout)
    cells = cells.select("layout", "cell_size", "lon", F.posexplode("lat").alias("i", "cell_lat"))
    cells = cells.select("layout", "cell_size", "i", "cell_lat", F.posexplode("lon").alias("j", "cell_lon"))
    # Cells and stations meet in squares of one degree.
    for c in ("lat", "lon"):
        centre = F.col(f"cell_{c}")
        cells = cells.withColumn(f"{c}_square", F.explode(F.sequence(F.floor(centre - half), F.floor(centre + half))))
    points = stations.select("station_id", "lat", "lon", *[F.floor(c).alias(f"{c}_square") for c in ("lat", "lon")])
    inside = F.lit(True)
    for c in ("lat", "lon"):
        inside = inside & (F.col(c) >= F.col(f"cell_{c}") - half) & (F.col(c) < F.col(f"cell_{c}") + half)
    placed = cells.join(broadcast_if_small(points), ["lat_square", "lon_square"]).where(inside)
    placed = placed.select("layout", "station_id", "i", "j")
    values = grid.select(layout.alias("layout"), "time", "prcp").join(broadcast_if_small(placed), "layout").select(
        "station_id", "time", F.try_element_at(F.try_element_at("prcp", F.col("i") + 1), F.col("j") + 1).alias("prcp")
    )
    prcp = F.col("prcp")
    return values.where(prcp.isNotNull() & ~F.isnan(prcp) & (prcp != GRID_FILL_VALUE)).distinct()
