"""Table jobs over the delivered readings and the catalogue: ingestion, materialised
base tables, validation reports and inventories.

Jobs that materialise a table write it under the session's shared folder
(`spark.checkpoint.dir`) and return the table read back, so later steps start from the
written data instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.operators.capping import cap_rows
from stationkit.operators.distributions import approx_quantiles
from stationkit.operators.layers import only_catalogued
from stationkit.operators.pairing import paired_days as pair_days
from stationkit.operators.quality import (
    catalogue_status,
    dataset_size as count_file_rows,
    delivery_lag_hours,
    duplicate_station_days as find_duplicates,
    element_inventory,
    late_filed,
    quality_report,
    station_summary,
    station_year_coverage as coverage,
    uncatalogued_reason,
)
from stationkit.operators.yearly import station_year_means as year_means
from stationkit.plans.common import (
    CATALOGUE_SQL,
    TYPED_READINGS_SQL,
    catalogue_path,
    raw_readings,
    readings,
    readings_path,
    stations,
    with_ctes,
)
from stationkit.sizing import broadcast_if_small, new_table_path, open_partitions
from stationkit.sources.catalogue import catalogue_problems, classify_lines, load_station_lines, parse_catalogue
from stationkit.sources.readings import (
    PERIOD_YEARS,
    TYPED_COLUMNS,
    ingest_readings,
    quality_report_path,
    require_columns,
    typed_readings,
)

# The established cap on readings per element-year, applied only on request.
DEFAULT_ROW_CAP = 10_000_000
HOT_DAY_YEARS = (2018, 2019, 2020, 2021, 2022)


def ingest_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type every delivered row, mark `valid`, and write a year-partitioned table with a
    quarantine table of invalid rows beside it. Returns the written table; fails before
    writing if any reading file lacks a declared column."""
    require_columns(spark, readings_path(data_dir))
    base = new_table_path(spark, "readings")
    return ingest_readings(readings(spark, data_dir), base, base + "_quarantine")


def read_year_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the ten period years, each keeping the year of its file."""
    return readings(spark, data_dir, PERIOD_YEARS).select(*TYPED_COLUMNS)


def parse_station_catalogue(
    spark: SparkSession, data_dir: str, strict: bool = False, report_path: str | None = None
) -> DataFrame:
    """Typed station table: one row per code with exactly one distinct good line.

    The problems (each bad line with its text and reason, and the lines of ambiguous
    codes) are written as a new table at `report_path`, by default one under the shared
    folder; with `strict=True` the job fails on the first bad line instead.
    """
    lines = load_station_lines(spark, catalogue_path(data_dir))
    parsed = parse_catalogue(lines, strict=strict)
    if not strict:
        catalogue_problems(lines).write.parquet(report_path or new_table_path(spark, "catalogue_problems"))
    return parsed


def station_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, year and element: rows, values and mean (tenths), written partitioned by element."""
    path = new_table_path(spark, "station_year_means")
    year_means(readings(spark, data_dir)).write.partitionBy("element").parquet(path)
    return spark.read.parquet(path).select("station_id", "year", "element", "n_rows", "n_values", "mean_raw")


def paired_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every TMAX-TMIN combination of a station-day with its range, written partitioned by year."""
    path = new_table_path(spark, "paired_days")
    with open_partitions(spark):
        pair_days(readings(spark, data_dir)).write.partitionBy("year").parquet(path)
    return spark.read.parquet(path).select("station_id", "year", "date", "tmax", "tmin", "dtr")


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carried by each yearly file."""
    return count_file_rows(raw_readings(spark, data_dir))


def reading_quality_report(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the validation summary of the readings per file year and element beside their
    ingested table (`<table>_quality_report`); returns the report. `table_path` is that table;
    without it the readings are ingested first."""
    raw = raw_readings(spark, data_dir)
    if table_path is None:
        table_path = new_table_path(spark, "readings")
        ingest_readings(typed_readings(raw), table_path, table_path + "_quarantine")
    path = quality_report_path(table_path)
    quality_report(raw).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def station_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, values, distinct valid days and date range per station, year and element."""
    return coverage(readings(spark, data_dir))


def duplicate_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day-element keys delivered more than once, with their value spread."""
    return find_duplicates(readings(spark, data_dir))


def late_filed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings filed under a year other than their own date's year."""
    return late_filed(raw_readings(spark, data_dir))


def uncatalogued_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station codes with readings but no usable catalogue line, and why."""
    status = catalogue_status(classify_lines(load_station_lines(spark, catalogue_path(data_dir))))
    summary = station_summary(raw_readings(spark, data_dir))
    joined = summary.join(broadcast_if_small(status), "station_id", "left")
    missing = joined.where(F.coalesce(F.col("n_good"), F.lit(0)) != 1)
    return missing.select("station_id", "n_rows", "first_year", "last_year", uncatalogued_reason().alias("reason"))


def station_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which elements each station reports in which years, with its catalogue position."""
    inv = element_inventory(readings(spark, data_dir))
    cat = broadcast_if_small(stations(spark, data_dir).select("station_id", "lat", "lon"))
    joined = inv.join(cat, "station_id", "left")
    return joined.select(
        "station_id", "element", "first_year", "last_year", "n_years", "n_values",
        F.col("lat").isNotNull().alias("catalogued"), "lat", "lon",
    )


def capped_readings(spark: SparkSession, data_dir: str, n: int = DEFAULT_ROW_CAP) -> DataFrame:
    """At most n readings per element-year, the first by station, date and value."""
    return cap_rows(readings(spark, data_dir), n)


def approx_stations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and an estimate (within a few percent) of distinct stations per file and element."""
    raw = raw_readings(spark, data_dir)
    return raw.groupBy("file_year", "element").agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("station_id", 0.01).cast("double").alias("n_stations_est"),
    )


def delivery_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of delivery delay in hours per file year."""
    q = approx_quantiles(delivery_lag_hours(raw_readings(spark, data_dir)), "lag_hours", (0.5, 0.99), by=("file_year",))
    return q.groupBy("file_year", "n").agg(
        F.max(F.when(F.col("q") == 0.5, F.col("lag_hours_q"))).alias("lag_p50"),
        F.max(F.when(F.col("q") == 0.99, F.col("lag_hours_q"))).alias("lag_p99"),
    )


def hot_day_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 90th percentile of daily TMAX per catalogued station over 2018-22, in °C."""
    tmax = readings(spark, data_dir, HOT_DAY_YEARS).where(
        (F.col("element") == "TMAX") & F.col("value").isNotNull()
    )
    tmax = only_catalogued(tmax, stations(spark, data_dir))
    return tmax.groupBy("station_id").agg(
        F.count("value").alias("n"),
        (F.percentile_approx("value", 0.9, 1_000) / F.lit(10.0)).alias("t90"),
    )


# --- reference SQL -------------------------------------------------------------------

# Typed rows of every delivery with their validity.
INGEST_DAILY_READINGS_SQL = with_ctes(TYPED_READINGS_SQL) + """
SELECT station_id, year, date, element, value, mflag, qflag, sflag, obs_time, loaded_at,
       date IS NOT NULL AND value IS NOT NULL AS valid
FROM typed
"""

# Typed rows of the ten period years.
READ_YEAR_FILES_SQL = with_ctes(TYPED_READINGS_SQL) + """
SELECT station_id, year, date, element, value, mflag, qflag, sflag, obs_time, loaded_at
FROM typed WHERE year IN (1972, 1973, 1974, 1975, 1976, 2018, 2019, 2020, 2021, 2022)
"""

# Catalogued stations.
PARSE_STATION_CATALOGUE_SQL = with_ctes(CATALOGUE_SQL) + "SELECT * FROM catalogue\n"

# Yearly means per station, year and element.
STATION_YEAR_MEANS_SQL = with_ctes(TYPED_READINGS_SQL) + """
SELECT station_id, year, element, count(*) AS n_rows, count(value) AS n_values, avg(value) AS mean_raw
FROM typed GROUP BY station_id, year, element
"""

# Every TMAX-TMIN combination of a dated station-day.
PAIRED_DAYS_SQL = with_ctes(TYPED_READINGS_SQL) + """
SELECT x.station_id, x.year, x.date, x.value AS tmax, n.value AS tmin, x.value - n.value AS dtr
FROM typed x JOIN typed n ON x.station_id = n.station_id AND x.year = n.year AND x.date = n.date
WHERE x.element = 'TMAX' AND n.element = 'TMIN'
"""

# Rows per yearly file.
DATASET_SIZE_SQL = "SELECT file_year, count(*) AS n_rows FROM daily_readings GROUP BY file_year\n"

# Validation summary per file year and element.
READING_QUALITY_REPORT_SQL = with_ctes(TYPED_READINGS_SQL) + """
, dr AS (SELECT file_year, element, count(*) AS d FROM (SELECT DISTINCT * FROM daily_readings) GROUP BY 1, 2)
, dk AS (SELECT file_year, element, count(*) AS k FROM (SELECT DISTINCT file_year, element, station_id, obs_date FROM daily_readings) GROUP BY 1, 2)
SELECT t.file_year, t.element, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
       count_if(date IS NULL) AS n_bad_date, count_if(value IS NULL) AS n_bad_value,
       count_if(value = -9999) AS n_sentinel, count_if(qflag IS NOT NULL) AS n_flagged,
       count(*) - any_value(dr.d) AS n_repeated, count(*) - any_value(dk.k) AS n_versions
FROM typed t JOIN dr USING (file_year, element) JOIN dk USING (file_year, element)
GROUP BY t.file_year, t.element
"""

# Coverage per station, year and element.
STATION_YEAR_COVERAGE_SQL = with_ctes(TYPED_READINGS_SQL) + """
SELECT station_id, year, element, count(*) AS n_rows, count(value) AS n_values,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN date END) AS n_days,
       min(date) AS first_date, max(date) AS last_date
FROM typed GROUP BY station_id, year, element
"""

# Keys delivered more than once.
DUPLICATE_STATION_DAYS_SQL = with_ctes(TYPED_READINGS_SQL) + """
SELECT station_id, year, date, element, count(*) AS n_rows, count(DISTINCT value) AS n_distinct_values,
       min(value) AS min_value, max(value) AS max_value
FROM typed WHERE date IS NOT NULL GROUP BY station_id, year, date, element HAVING count(*) > 1
"""

# Dated rows filed under another year.
LATE_FILED_READINGS_SQL = with_ctes(TYPED_READINGS_SQL) + """
SELECT station_id, file_year, date, element, raw_value, loaded_at
FROM typed WHERE date IS NOT NULL AND year(date) <> file_year
"""

# Station codes with readings but no usable catalogue line.
UNCATALOGUED_STATIONS_SQL = with_ctes(CATALOGUE_SQL) + """
, st AS (SELECT station_id, count(*) AS n_rows, min(file_year) AS first_year, max(file_year) AS last_year
         FROM daily_readings GROUP BY station_id)
, g AS (SELECT station_id, count(*) AS n_good FROM cat_good GROUP BY station_id)
, b AS (SELECT DISTINCT station_id FROM cat_lines WHERE line NOT IN (SELECT line FROM cat_good))
SELECT st.station_id, n_rows, first_year, last_year,
       CASE WHEN coalesce(g.n_good, 0) > 1 THEN 'ambiguous'
            WHEN coalesce(g.n_good, 0) = 0 AND b.station_id IS NOT NULL THEN 'bad line'
            ELSE 'absent' END AS reason
FROM st LEFT JOIN g USING (station_id) LEFT JOIN b USING (station_id)
WHERE coalesce(g.n_good, 0) <> 1
"""

# Elements per station and year range, with catalogue position.
STATION_INVENTORY_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL) + """
SELECT t.station_id, element, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS n_years, count(value) AS n_values,
       any_value(c.station_id) IS NOT NULL AS catalogued, any_value(c.lat) AS lat, any_value(c.lon) AS lon
FROM typed t LEFT JOIN catalogue c USING (station_id)
GROUP BY t.station_id, element
"""

# First n readings per element-year by station, date and value (nulls first).
def capped_readings_sql(n: int) -> str:
    """The first n readings per element and year, by station, date and value (nulls first)."""
    return with_ctes(TYPED_READINGS_SQL) + f"""
SELECT station_id, year, date, element, value FROM (
  SELECT *, row_number() OVER (PARTITION BY element, year
            ORDER BY station_id NULLS FIRST, date NULLS FIRST, value NULLS FIRST) AS rn
  FROM typed) WHERE rn <= {int(n)}
"""


CAPPED_READINGS_SQL = capped_readings_sql(DEFAULT_ROW_CAP)
