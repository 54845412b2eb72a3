"""Gridded precipitation fields stored as array slabs: one row per tile and month with
cell-centre coordinate arrays and a [lat][lon] value array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fill value marking cells without data.
GRID_FILL_VALUE = -9999.0


def flatten_grid(grid: DataFrame) -> DataFrame:
    """One row per slab row and cell: tile_id, time, lat_index, lon_index, lat, lon, prcp.

    Indices count from 0 in storage order. Null cells stay null, the fill value is kept,
    and a cell missing because an inner array is short is null. Each latitude is
    exploded together with its own row of values, so an intermediate row carries one row
    of the field, not the whole slab.
    """
    by_lat = grid.select(
        "tile_id", "time", "lon", F.size("lat").alias("n_lat"),
        F.posexplode(F.arrays_zip(F.col("lat").alias("lat"), F.col("prcp").alias("row"))).alias("lat_index", "cell_row"),
    ).where(F.col("lat_index") < F.col("n_lat"))
    cells = by_lat.select(
        "tile_id", "time", "lat_index", F.col("cell_row.lat").alias("lat"), F.col("cell_row.row").alias("row"),
        F.posexplode("lon").alias("lon_index", "lon"),
    )
    return cells.select(
        "tile_id", "time",
        F.col("lat_index").cast("int").alias("lat_index"),
        F.col("lon_index").cast("int").alias("lon_index"),
        "lat", "lon", F.try_element_at(F.col("row"), F.col("lon_index") + 1).alias("prcp"),
    )


def grid_values(grid: DataFrame) -> DataFrame:
    """Valid cell-month values: (tile_id, lat, lon, time, prcp) without nulls or fill
    values, a cell-month repeated with the same value counted once."""
    cells = flatten_grid(grid).where(F.col("prcp").isNotNull() & (F.col("prcp") != F.lit(GRID_FILL_VALUE)))
    return cells.select("tile_id", "lat", "lon", "time", "prcp").dropDuplicates()
