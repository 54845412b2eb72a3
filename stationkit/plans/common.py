"""Shared inputs of the analyses and the SQL fragments their reference queries build on."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stationkit.sources.catalogue import load_station_lines, parse_catalogue
from stationkit.sources.readings import load_raw_readings, typed_readings


def readings_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/daily_readings.parquet"


def catalogue_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/station_lines.parquet"


def grid_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/precip_grid.parquet"


def readings(spark: SparkSession, data_dir: str, years: Iterable[int] | None = None) -> DataFrame:
    """Typed readings of the chosen file years (all when None)."""
    return typed_readings(load_raw_readings(spark, readings_path(data_dir), years))


def raw_readings(spark: SparkSession, data_dir: str, years: Iterable[int] | None = None) -> DataFrame:
    return load_raw_readings(spark, readings_path(data_dir), years)


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued stations: bad and ambiguous lines skipped."""
    return parse_catalogue(load_station_lines(spark, catalogue_path(data_dir)))


# --- SQL fragments (DuckDB dialect) -------------------------------------------------

# A decimal number, as in stationkit.functions.parsing.DECIMAL_PATTERN.
_DEC = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

# Typed readings: year from the file, date from yyyyMMdd, value from the trimmed text.
TYPED_READINGS_SQL = f"""typed AS (
  SELECT station_id, file_year AS year,
         CASE WHEN regexp_full_match(obs_date, '[0-9]{{8}}')
              THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS date,
         element,
         CASE WHEN regexp_full_match(trim(raw_value, {_WS}), {_DEC})
              THEN CAST(trim(raw_value, {_WS}) AS DOUBLE) + 0.0 END AS value,
         mflag, qflag, sflag, obs_time, timezone('UTC', loaded_at) AS loaded_at,
         obs_date, raw_value, file_year
  FROM daily_readings
)"""

# Catalogue: distinct good lines, then codes with exactly one of them.
CATALOGUE_SQL = f"""cat_lines AS (
  SELECT line, trim(substr(line, 1, 11)) AS station_id,
         trim(substr(line, 13, 8)) AS lat_t, trim(substr(line, 22, 9)) AS lon_t,
         trim(substr(line, 32, 6)) AS elev_t, trim(substr(line, 42, 30)) AS name
  FROM (SELECT DISTINCT line FROM station_lines)
), cat_good AS (
  SELECT * FROM cat_lines
  WHERE length(line) >= 71 AND regexp_full_match(lat_t, {_DEC})
    AND regexp_full_match(lon_t, {_DEC}) AND regexp_full_match(elev_t, {_DEC})
), catalogue AS (
  SELECT station_id, CAST(lat_t AS DOUBLE) + 0.0 AS lat, CAST(lon_t AS DOUBLE) + 0.0 AS lon,
         CAST(elev_t AS DOUBLE) + 0.0 AS elev, name
  FROM cat_good
  WHERE station_id IN (SELECT station_id FROM cat_good GROUP BY station_id HAVING count(*) = 1)
)"""


def with_ctes(*parts: str) -> str:
    """Join CTE fragments into one WITH clause."""
    return "WITH " + ",\n".join(parts) + "\n"
