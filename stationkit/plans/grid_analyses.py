"""Analyses of the gridded precipitation field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stationkit.operators.grids import cell_period_change, in_years, monthly_area_mean
from stationkit.plans.common import grid_path
from stationkit.sizing import new_table_path
from stationkit.sources.export import read_csv, write_csv
from stationkit.sources.grid import flatten_grid as flatten, grid_values
from stationkit.sources.readings import PERIOD_YEARS

GRID_CSV_SCHEMA = T.StructType(
    [
        T.StructField("time", T.DateType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("prcp", T.DoubleType()),
    ]
)


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(grid_path(data_dir))


def flatten_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tile, month and cell of the gridded field."""
    return flatten(_grid(spark, data_dir))


def grid_to_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the field to (time, lat, lon, prcp), write it as CSV with a header, return the written rows."""
    path = new_table_path(spark, "grid_csv")
    write_csv(flatten(_grid(spark, data_dir)).select("time", "lat", "lon", "prcp"), path)
    return read_csv(spark, path, GRID_CSV_SCHEMA)


def grid_period_precip_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid cell: mean monthly precipitation in 1972-76 and 2018-22 and the change."""
    months = _grid(spark, data_dir).where(in_years("time", PERIOD_YEARS))
    change = cell_period_change(grid_values(months))
    return change.select("tile_id", "lat", "lon", "n_past", "n_present", "past", "present", "delta")


def grid_monthly_area_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean precipitation over all valid cells, each cell weighing the same."""
    grid = _grid(spark, data_dir)
    return monthly_area_mean(grid, grid_values(grid))


# --- reference SQL -------------------------------------------------------------------

_CELLS_SQL = """cells AS (
  SELECT tile_id, time, CAST(i - 1 AS INTEGER) AS lat_index, CAST(j - 1 AS INTEGER) AS lon_index,
         lat[i] AS lat, lon[j] AS lon, prcp[i][j] AS prcp
  FROM precip_grid, LATERAL range(1, len(lat) + 1) r(i), LATERAL range(1, len(lon) + 1) s(j)
)"""
_VALUES_SQL = """vals AS (
  SELECT DISTINCT tile_id, lat, lon, time, prcp FROM cells WHERE prcp IS NOT NULL AND prcp <> -9999.0
)"""

# Every cell of every slab row.
FLATTEN_GRID_SQL = "WITH " + _CELLS_SQL + "\nSELECT tile_id, time, lat_index, lon_index, lat, lon, prcp FROM cells\n"

# The flat export rows.
GRID_TO_CSV_EXPORT_SQL = "WITH " + _CELLS_SQL + "\nSELECT time, lat, lon, prcp FROM cells\n"

# Per-cell period means and change.
GRID_PERIOD_PRECIP_CHANGE_SQL = "WITH " + _CELLS_SQL + ", " + _VALUES_SQL + """
SELECT tile_id, lat, lon,
  count(DISTINCT CASE WHEN year(time) BETWEEN 1972 AND 1976 THEN time END) AS n_past,
  count(DISTINCT CASE WHEN year(time) BETWEEN 2018 AND 2022 THEN time END) AS n_present,
  avg(CASE WHEN year(time) BETWEEN 1972 AND 1976 THEN prcp END) AS past,
  avg(CASE WHEN year(time) BETWEEN 2018 AND 2022 THEN prcp END) AS present,
  avg(CASE WHEN year(time) BETWEEN 2018 AND 2022 THEN prcp END)
    - avg(CASE WHEN year(time) BETWEEN 1972 AND 1976 THEN prcp END) AS delta
FROM vals WHERE year(time) BETWEEN 1972 AND 1976 OR year(time) BETWEEN 2018 AND 2022
GROUP BY tile_id, lat, lon
"""

# Monthly mean over valid cells.
GRID_MONTHLY_AREA_MEAN_SQL = "WITH " + _CELLS_SQL + ", " + _VALUES_SQL + """
, m AS (SELECT time, count(DISTINCT (tile_id, lat, lon)) AS n_cells, avg(prcp) AS mean_prcp FROM vals GROUP BY time)
SELECT t.time, coalesce(m.n_cells, 0) AS n_cells, m.mean_prcp
FROM (SELECT DISTINCT time FROM precip_grid) t LEFT JOIN m USING (time)
"""
