"""Climate analyses over quality-controlled days: the clean series itself, anomalies of the
whole network, heat waves, outliers among neighbours, and stations against the grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationkit.functions.seasonal import seasonal_cos, seasonal_sin
from stationkit.operators.daily import (
    MISSING,
    area_weighted_mean,
    daily_means,
    monthly_anomalies,
    sound_readings,
    spells,
    write_clean_days,
)
from stationkit.operators.events import event_days, with_events
from stationkit.operators.grids import in_years, station_grid_values
from stationkit.operators.layers import attach_stations, only_catalogued
from stationkit.operators.neighbours import neighbour_medians
from stationkit.operators.periods import period_change
from stationkit.operators.regression import fit_seasonal
from stationkit.plans.common import CATALOGUE_SQL, TYPED_READINGS_SQL, raw_readings, readings, stations, with_ctes
from stationkit.sizing import broadcast_if_small, new_table_path, written
from stationkit.sources.readings import PAST_YEARS, PERIOD_YEARS, PRESENT_YEARS, typed_readings

TEMPERATURES = ("TMAX", "TMIN")
# A heat wave: so many °C above the expected temperature on so many dates in a row, for stations
# with so many dates to expect it from.
HEAT_EXCESS = 5.0
HEAT_DAYS = 3
HEAT_BASE_DATES = 365
# Heat waves that share a date belong together if their stations are at most so far apart.
HEAT_KM = 250.0
# An outlier: so many °C from the median of at least so many neighbours.
OUTLIER_DIFFERENCE = 10.0
OUTLIER_NEIGHBOURS = 3


def clean_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-controlled temperature and precipitation per station and date, written by year;
    the rejected readings are written beside them (`<table>_rejected`)."""
    path = new_table_path(spark, "clean-days")
    return write_clean_days(readings(spark, data_dir), path, f"{path}_rejected")


def network_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly TMAX and TMIN anomaly of the network against 1972-76, weighted by area."""
    where = stations(spark, data_dir).where("lat >= -90 and lat < 90")
    raw = only_catalogued(raw_readings(spark, data_dir).where(F.col("element").isin(*TEMPERATURES)), where)
    sound = sound_readings(typed_readings(raw.where("qflag is null").dropDuplicates()), TEMPERATURES)
    anomalies = attach_stations(monthly_anomalies(sound, PAST_YEARS), where, ("lat", "lon"))
    return area_weighted_mean(anomalies, ("element", "month"))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days far above the station's own seasonal curve of 1972-76."""
    where = stations(spark, data_dir)
    daily = daily_means(only_catalogued(sound_readings(readings(spark, data_dir), ["TMAX"]), where))
    curve = fit_seasonal(daily.where(in_years("date", PAST_YEARS)), ("station_id",), "t").where(F.col("n") >= HEAT_BASE_DATES)
    day = F.dayofyear("date")
    expected = F.col("coef_sin") * seasonal_sin(day) + F.col("coef_cos") * seasonal_cos(day) + F.col("intercept")
    hot = daily.join(broadcast_if_small(curve), "station_id").withColumn("excess", F.col("t") - expected)
    waves = spells(hot.where(F.col("excess") > HEAT_EXCESS), ("station_id",), HEAT_DAYS).groupBy("station_id", "start_date").agg(
        F.max("date").alias("end_date"), F.count("*").alias("n_days"),
        F.avg("excess").alias("mean_excess"), F.max("excess").alias("max_excess"),
    )
    return attach_stations(waves, where).select(
        "station_id", "name", "lat", "lon", "start_date", "end_date", "n_days", "mean_excess", "max_excess"
    )


def moving_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat waves of stations within 250 km joined into events, with their place and extent per day."""
    return event_days(with_events(written(heat_waves(spark, data_dir), "heat-waves"), HEAT_KM))


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unflagged temperatures that contradict the stations within 250 km on the same day."""
    where = stations(spark, data_dir)
    daily = daily_means(only_catalogued(sound_readings(readings(spark, data_dir), TEMPERATURES), where))
    month = Window.partitionBy("station_id", "element", F.month("date"))  # a month's dates of all years
    compared = neighbour_medians(daily.withColumn("anomaly", F.col("t") - F.avg("t").over(month)), where)
    return compared.withColumn("difference", F.col("anomaly") - F.col("expected")).where(
        (F.col("n_neighbours") >= OUTLIER_NEIGHBOURS) & (F.abs("difference") > OUTLIER_DIFFERENCE)
    ).select("station_id", "element", "date", F.col("t").alias("value"), "anomaly", "n_neighbours", "expected", "difference")


def grid_station_precip_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily precipitation of each station and of the grid cells that contain it, in
    1972-76 and 2018-22, for stations that report in all ten years."""
    value = F.when(F.col("value") != MISSING, F.col("value"))
    change = period_change(readings(spark, data_dir, PERIOD_YEARS).withColumn("value", value), ["PRCP"])
    cohort = attach_stations(change, stations(spark, data_dir)).selectExpr(
        "station_id", "name", "lat", "lon", "stack(2, 'past', past, 'present', present) as (period, station_mm)"
    )
    grid = spark.read.parquet(f"{data_dir.rstrip('/')}/station_precip_grid.parquet").where(in_years("time", PERIOD_YEARS))
    months = station_grid_values(grid, stations(spark, data_dir)).groupBy(
        "station_id", F.when(in_years("time", PAST_YEARS), "past").when(in_years("time", PRESENT_YEARS), "present").alias("period"), "time"
    ).agg(F.sum("prcp").alias("s"), F.count("*").alias("c"))
    means = months.groupBy("station_id", "period").agg(
        (F.sum("s") / F.sum("c")).alias("grid_mm"), F.count("*").alias("n_months")
    )
    return cohort.join(means, ["station_id", "period"], "left").select(
        "station_id", "name", "lat", "lon", "period", "station_mm", "grid_mm",
        F.coalesce("n_months", F.lit(0).cast("long")).alias("n_months"), (F.col("grid_mm") - F.col("station_mm")).alias("difference"),
    )


# --- reference SQL -------------------------------------------------------------------

_SOUND_SQL = """sound AS (
  SELECT t.station_id, t.element, t.date, t.value FROM typed t JOIN catalogue USING (station_id)
  WHERE date IS NOT NULL AND value IS NOT NULL AND value <> -9999 AND qflag IS NULL
), daily AS (
  SELECT station_id, element, date, avg(value) / 10 AS t FROM sound GROUP BY ALL
)"""

# The latest version of each reading, judged, side by side per station and date.
CLEAN_STATION_DAYS_SQL = with_ctes(TYPED_READINGS_SQL) + """
, latest AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, date, element
            ORDER BY loaded_at DESC, value DESC NULLS LAST, qflag DESC NULLS LAST) AS rn
  FROM typed WHERE date IS NOT NULL AND element IN ('TMAX', 'TMIN', 'PRCP')
), good AS (SELECT * FROM latest WHERE rn = 1 AND value IS NOT NULL AND value <> -9999 AND qflag IS NULL)
, wide AS (
  SELECT station_id, date, max(value) FILTER (element = 'TMAX') AS x, max(value) FILTER (element = 'TMIN') AS n,
         max(value) FILTER (element = 'PRCP') AS p
  FROM good GROUP BY station_id, date
), checked AS (SELECT *, coalesce(n > x, false) AS crossed FROM wide)
SELECT station_id, date, CAST(year(date) AS INTEGER) AS year, CASE WHEN NOT crossed THEN x / 10 END AS tmax,
       CASE WHEN NOT crossed THEN n / 10 END AS tmin, p / 10 AS prcp
FROM checked WHERE NOT crossed OR p IS NOT NULL
"""

# Anomaly per station and month, then per box, then over the boxes.
NETWORK_TEMPERATURE_ANOMALIES_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL) + """
, m AS (
  SELECT station_id, lat, lon, element, CAST(date_trunc('month', date) AS DATE) AS month, avg(value) / 10 AS m
  FROM (SELECT DISTINCT * FROM typed) JOIN catalogue USING (station_id)
  WHERE element IN ('TMAX', 'TMIN') AND lat >= -90 AND lat < 90
    AND date IS NOT NULL AND value IS NOT NULL AND value <> -9999 AND qflag IS NULL
  GROUP BY ALL
), normal AS (
  SELECT station_id, element, month(month) AS cal, avg(m) AS normal FROM m
  WHERE year(month) BETWEEN 1972 AND 1976 GROUP BY ALL HAVING count(*) = 5
), box AS (
  SELECT m.element, m.month, floor(lat / 5) AS r, floor(lon / 5) AS c, count(*) AS n, avg(m - normal) AS a
  FROM m JOIN normal ON m.station_id = normal.station_id AND m.element = normal.element AND month(m.month) = cal
  GROUP BY ALL
)
SELECT element, month, CAST(sum(n) AS BIGINT) AS n_stations, count(*) AS n_boxes,
       sum(a * cos(radians(5 * r + 2.5))) / sum(cos(radians(5 * r + 2.5))) AS anomaly
FROM box GROUP BY element, month
"""

# Seasonal curve per station, then runs of hot dates.
HEAT_WAVES_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _SOUND_SQL) + """
, d AS (
  SELECT station_id, date, t, sin(2 * pi() * dayofyear(date) / 365) AS s, cos(2 * pi() * dayofyear(date) / 365) AS c
  FROM daily WHERE element = 'TMAX'
), v AS (
  SELECT station_id, var_pop(s) AS ss, var_pop(c) AS cc, covar_pop(s, c) AS sc, covar_pop(s, t) AS st,
         covar_pop(c, t) AS ct, avg(s) AS ms, avg(c) AS mc, avg(t) AS mt
  FROM d WHERE year(date) BETWEEN 1972 AND 1976 GROUP BY station_id HAVING count(*) >= 365
), f AS (
  SELECT *, (st * cc - ct * sc) / (ss * cc - sc * sc) AS a, (ct * ss - st * sc) / (ss * cc - sc * sc) AS b FROM v
), hot AS (
  SELECT d.station_id, date, t - (a * (s - ms) + b * (c - mc) + mt) AS excess,
         date - CAST(row_number() OVER (PARTITION BY d.station_id ORDER BY date) AS INTEGER) AS run
  FROM d JOIN f USING (station_id) WHERE t - (a * (s - ms) + b * (c - mc) + mt) > 5
)
SELECT station_id, name, lat, lon, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days,
       avg(excess) AS mean_excess, max(excess) AS max_excess
FROM hot JOIN catalogue USING (station_id) GROUP BY station_id, name, lat, lon, run HAVING count(*) >= 3
"""

# Heat waves that share a date within 250 km, followed from each one to all that it reaches.
MOVING_HEAT_WAVES_SQL = f"""
WITH RECURSIVE waves AS ({HEAT_WAVES_SQL}), w AS (SELECT *, row_number() OVER (ORDER BY start_date, station_id) AS id FROM waves)
, touch AS (
  SELECT a.id AS a, b.id AS b FROM w a JOIN w b ON a.start_date <= b.end_date AND b.start_date <= a.end_date
  WHERE 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 250
), reach AS (SELECT id AS a, id AS b FROM w UNION SELECT r.a, t.b FROM reach r JOIN touch t ON r.b = t.a)
, event AS (SELECT a AS id, min(b) AS event FROM reach GROUP BY a)
, days AS (
  SELECT event, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date, lat, lon FROM w JOIN event USING (id)
), far AS (
  SELECT a.event, a.date, max(2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
         + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))) AS extent_km
  FROM days a JOIN days b ON a.event = b.event AND a.date = b.date GROUP BY ALL
), centre AS (
  SELECT event, date, count(*) AS n_stations, sum(cos(radians(lat)) * cos(radians(lon))) AS x,
         sum(cos(radians(lat)) * sin(radians(lon))) AS y, sum(sin(radians(lat))) AS z
  FROM days GROUP BY ALL
)
SELECT start_date AS event_start, station_id AS event_station, date, n_stations,
       degrees(atan2(z, sqrt(x * x + y * y))) AS lat, degrees(atan2(y, x)) AS lon, extent_km
FROM centre JOIN far USING (event, date) JOIN w ON w.id = event
"""

# Every pair of stations within 250 km, then the median of the neighbours' anomalies.
NEIGHBOUR_OUTLIERS_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _SOUND_SQL) + """
, an AS (
  SELECT *, t - avg(t) OVER (PARTITION BY station_id, element, month(date)) AS anomaly
  FROM daily WHERE element IN ('TMAX', 'TMIN')
), near AS (
  SELECT a.station_id AS a, b.station_id AS b FROM catalogue a JOIN catalogue b ON a.station_id <> b.station_id
  WHERE 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 250
), m AS (
  SELECT x.station_id, x.element, x.date, x.t AS value, x.anomaly, count(*) AS n_neighbours, median(y.anomaly) AS expected
  FROM an x JOIN near ON x.station_id = near.a
  JOIN an y ON y.station_id = near.b AND y.element = x.element AND y.date = x.date
  GROUP BY ALL
)
SELECT *, anomaly - expected AS difference FROM m WHERE n_neighbours >= 3 AND abs(anomaly - expected) > 10
"""

# Yearly station means, and distinct monthly values of the cells around each station.
GRID_STATION_PRECIP_AGREEMENT_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL) + """
, y AS (
  SELECT station_id, year, CASE WHEN year < 2000 THEN 'past' ELSE 'present' END AS period,
         avg(value) FILTER (value <> -9999) AS y
  FROM typed WHERE element = 'PRCP' AND (year BETWEEN 1972 AND 1976 OR year BETWEEN 2018 AND 2022) GROUP BY ALL
), st AS (
  SELECT station_id, period, CASE WHEN count(y) = 5 THEN sum(y) / 50 END AS station_mm FROM y
  WHERE station_id IN (SELECT station_id FROM y GROUP BY station_id HAVING count(*) = 10) GROUP BY station_id, period
), cells AS (
  SELECT time, cell_size / 2 AS h, lat[i] AS la, lon[j] AS lo, prcp[i][j] AS prcp
  FROM station_precip_grid, LATERAL range(1, len(lat) + 1) r(i), LATERAL range(1, len(lon) + 1) s(j)
  WHERE year(time) BETWEEN 1972 AND 1976 OR year(time) BETWEEN 2018 AND 2022
), vals AS (
  SELECT DISTINCT station_id, time, prcp FROM cells JOIN catalogue c
    ON c.lat >= la - h AND c.lat < la + h AND c.lon >= lo - h AND c.lon < lo + h
  WHERE prcp IS NOT NULL AND NOT isnan(prcp) AND prcp <> -9999.0
), g AS (
  SELECT station_id, CASE WHEN year(time) < 2000 THEN 'past' ELSE 'present' END AS period,
         avg(prcp) AS grid_mm, count(DISTINCT time) AS n_months
  FROM vals GROUP BY ALL
)
SELECT station_id, name, lat, lon, period, station_mm, grid_mm, coalesce(n_months, 0) AS n_months,
       grid_mm - station_mm AS difference
FROM st JOIN catalogue USING (station_id) LEFT JOIN g USING (station_id, period)
"""
