"""Clustering and seasonal-model analyses.

Geographic clusters come from MLlib k-means on catalogued stations' latitude and
longitude; zones from one-dimensional k-means on a station statistic. Seasonal fits are
closed-form least squares computed as grouped aggregates (see
stationkit.operators.regression).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.functions.colors import BLUE, GREEN, RED, gradient_color
from stationkit.operators.clustering import geo_clusters as cluster_stations
from stationkit.operators.clustering import value_zones
from stationkit.operators.layers import attach_stations, only_catalogued
from stationkit.operators.regression import (
    amplitude,
    evaluate_fit,
    fit_aggregates,
    fit_columns,
    fit_seasonal,
    predict_seasonal,
    seasonal_features,
)
from stationkit.plans.common import CATALOGUE_SQL, TYPED_READINGS_SQL, readings, stations, with_ctes
from stationkit.sizing import broadcast_if_small

GEO_CLUSTERS = 2000
ZONES = 10
MODEL_YEAR = 2022
ZONE_YEAR = 1972
STATION_FIT_YEARS = (2018, 2019, 2020, 2021, 2022)
# Colour stops of the zone map: zone 0 blue, 5 green, 10 red.
ZONE_STOPS = [(0.0, BLUE), (5.0, GREEN), (10.0, RED)]
# Colour stops of the geographic cluster map: cluster 0 blue, 1000 red, 2000 green.
GEO_CLUSTER_STOPS = [(0.0, BLUE), (1000.0, RED), (2000.0, GREEN)]


def _tmax_rows(spark: SparkSession, data_dir: str, years) -> DataFrame:
    """TMAX readings of catalogued stations in the given file years with a date and value."""
    rows = readings(spark, data_dir, years).where(
        (F.col("element") == "TMAX") & F.col("date").isNotNull() & F.col("value").isNotNull()
    )
    return only_catalogued(rows, stations(spark, data_dir)).select("station_id", "date", "value")


def geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued station with one of up to 2,000 k-means clusters on (lat, lon)."""
    labelled = cluster_stations(stations(spark, data_dir), k=GEO_CLUSTERS)
    return labelled.select("station_id", "lat", "lon", "cluster")


def geo_cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map table of stations coloured by geographic cluster (0 blue, 1000 red, 2000 green)."""
    labelled = cluster_stations(stations(spark, data_dir), k=GEO_CLUSTERS)
    return labelled.select(
        "station_id", "name", "lat", "lon", "cluster", gradient_color(F.col("cluster"), GEO_CLUSTER_STOPS).alias("color")
    )


def temperature_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten zones of catalogued stations by 1972 mean TMAX (°C), with zone sizes and colours."""
    tmax = readings(spark, data_dir, [ZONE_YEAR]).where(F.col("element") == "TMAX")
    means = tmax.groupBy("station_id").agg((F.avg("value") / F.lit(10.0)).alias("tmax"))
    means = attach_stations(means.where(F.col("tmax").isNotNull()), stations(spark, data_dir))
    zoned = value_zones(means, "tmax", k=ZONES)
    return zoned.select(
        "station_id", "name", "lat", "lon", "tmax", "cluster", "n_stations",
        gradient_color(F.col("cluster"), ZONE_STOPS).alias("color"),
    )


def seasonal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One seasonal fit of daily TMAX over all years for catalogued stations (tenths)."""
    return fit_seasonal(_tmax_rows(spark, data_dir, None))


def seasonal_fit_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seasonal fit of TMAX per catalogued station over 2018-22, with its amplitude in °C."""
    fits = fit_seasonal(_tmax_rows(spark, data_dir, STATION_FIT_YEARS), by=("station_id",))
    return fits.withColumn("amplitude", amplitude(F.col("coef_sin"), F.col("coef_cos")))


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tmax_rows(spark, data_dir, [MODEL_YEAR])


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _model_rows(spark, data_dir)
    return predict_seasonal(rows, fit_seasonal(rows))


def clustered_seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geographic clusters, then one seasonal fit of 2022 TMAX scored on every training row."""
    clusters = cluster_stations(stations(spark, data_dir), k=GEO_CLUSTERS).select("station_id", "cluster")
    scored = _scored(spark, data_dir)
    tagged = scored.join(broadcast_if_small(clusters), "station_id", "inner")
    return tagged.select("station_id", "date", "value", "cluster", "doy", "predicted")


def seasonal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed mean and fitted 2022 TMAX per day of year (tenths of °C)."""
    scored = _scored(spark, data_dir)
    return scored.groupBy("doy").agg(
        F.count("*").alias("n"), F.avg("value").alias("observed"), F.first("predicted").alias("predicted")
    )


def evaluate_seasonal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R² of the global 2022 TMAX seasonal fit."""
    return evaluate_fit(_scored(spark, data_dir))


def seasonal_fit_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seasonal fit of 2022 TMAX per geographic cluster, with amplitude in °C."""
    clusters = cluster_stations(stations(spark, data_dir), k=GEO_CLUSTERS).select("station_id", "cluster")
    rows = _model_rows(spark, data_dir).join(broadcast_if_small(clusters), "station_id", "inner")
    fits = fit_seasonal(rows, by=("cluster",))
    return fits.withColumn("amplitude", amplitude(F.col("coef_sin"), F.col("coef_cos")))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per geographic cluster: size, mean and spread of position, of daily TMAX and TMIN
    (°C), mean daily precipitation (mm) and seasonal amplitude of TMAX and TMIN (°C),
    from the 2022 readings."""
    cat = stations(spark, data_dir)
    clusters = cluster_stations(cat, k=GEO_CLUSTERS).select("station_id", "lat", "lon", "cluster")
    position = clusters.groupBy("cluster").agg(
        F.count("*").alias("n_stations"),
        F.avg("lat").alias("lat_mean"), F.stddev_samp("lat").alias("lat_std"),
        F.avg("lon").alias("lon_mean"), F.stddev_samp("lon").alias("lon_std"),
    )
    rows = readings(spark, data_dir, [MODEL_YEAR]).where(
        F.col("element").isin("TMAX", "TMIN", "PRCP") & F.col("date").isNotNull()
    )
    rows = seasonal_features(rows.join(broadcast_if_small(clusters.select("station_id", "cluster")), "station_id"))
    tmax = F.when(F.col("element") == "TMAX", F.col("value"))
    tmin = F.when(F.col("element") == "TMIN", F.col("value"))
    prcp = F.when(F.col("element") == "PRCP", F.col("value"))
    stats = rows.groupBy("cluster").agg(
        (F.avg(tmax) / 10).alias("tmax_mean"), (F.stddev_samp(tmax) / 10).alias("tmax_std"),
        (F.avg(tmin) / 10).alias("tmin_mean"), (F.stddev_samp(tmin) / 10).alias("tmin_std"),
        (F.avg(prcp) / 10).alias("prcp_mean"),
        *fit_aggregates(tmax, F.col("s"), F.col("c"), F.col("doy"), prefix="x_"),
        *fit_aggregates(tmin, F.col("s"), F.col("c"), F.col("doy"), prefix="n_"),
    )
    stats = stats.select(
        "cluster", "tmax_mean", "tmax_std", "tmin_mean", "tmin_std", "prcp_mean",
        *fit_columns("x_", "tmax_"), *fit_columns("n_", "tmin_"),
    ).select(
        "cluster", "tmax_mean", "tmax_std", "tmin_mean", "tmin_std", "prcp_mean",
        amplitude(F.col("tmax_coef_sin"), F.col("tmax_coef_cos")).alias("tmax_seasonal_amplitude"),
        amplitude(F.col("tmin_coef_sin"), F.col("tmin_coef_cos")).alias("tmin_seasonal_amplitude"),
    )
    return position.join(stats, "cluster", "left")


# --- reference SQL -------------------------------------------------------------------

_TRAIN_SQL = """train AS (
  SELECT t.station_id, t.date, t.value, dayofyear(t.date) AS doy,
         sin(2 * pi() * dayofyear(t.date) / 365) AS s, cos(2 * pi() * dayofyear(t.date) / 365) AS c
  FROM typed t JOIN catalogue USING (station_id)
  WHERE t.element = 'TMAX' AND t.date IS NOT NULL AND t.value IS NOT NULL {year_filter}
)"""

_FIT_SQL = """fit AS (
  SELECT {keys} count(*) AS n, count(DISTINCT doy) AS days,
         var_pop(s) AS vss, var_pop(c) AS vcc, covar_pop(s, c) AS vsc,
         covar_pop(s, value) AS vsy, covar_pop(c, value) AS vcy,
         avg(value) AS my, avg(s) AS ms, avg(c) AS mc
  FROM train {group}
), coef AS (
  SELECT {keys} n,
    CASE WHEN days >= 3 THEN (vsy * vcc - vcy * vsc) / (vss * vcc - vsc * vsc) END AS coef_sin,
    CASE WHEN days >= 3 THEN (vcy * vss - vsy * vsc) / (vss * vcc - vsc * vsc) END AS coef_cos,
    my, ms, mc
  FROM fit
), coefs AS (
  SELECT {keys} n, coef_sin, coef_cos, my - coef_sin * ms - coef_cos * mc AS intercept FROM coef
)"""


def _fit_sql(year_filter: str, keys: str = "") -> str:
    group = f"GROUP BY {keys.rstrip(', ')}" if keys else ""
    return with_ctes(
        TYPED_READINGS_SQL, CATALOGUE_SQL, _TRAIN_SQL.format(year_filter=year_filter),
        _FIT_SQL.format(keys=keys, group=group),
    )


# Global seasonal fit of TMAX over all years.
SEASONAL_FIT_SQL = _fit_sql("") + "SELECT n, coef_sin, coef_cos, intercept FROM coefs\n"

# Seasonal fit of TMAX per station over 2018-22.
SEASONAL_FIT_PER_STATION_SQL = _fit_sql("AND t.year BETWEEN 2018 AND 2022", "station_id, ") + """
SELECT station_id, n, coef_sin, coef_cos, intercept,
       sqrt(coef_sin * coef_sin + coef_cos * coef_cos) / 10 AS amplitude FROM coefs
"""

# Observed and fitted 2022 TMAX per day of year.
SEASONAL_CURVE_SQL = _fit_sql("AND t.year = 2022") + """
SELECT doy, count(*) AS n, avg(value) AS observed,
       any_value(coefs.coef_sin * s + coefs.coef_cos * c + coefs.intercept) AS predicted
FROM train, coefs GROUP BY doy
"""

# Quality of the global 2022 TMAX fit.
EVALUATE_SEASONAL_FIT_SQL = _fit_sql("AND t.year = 2022") + """
, r AS (SELECT value, value - (coefs.coef_sin * s + coefs.coef_cos * c + coefs.intercept) AS e FROM train, coefs)
SELECT count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN var_pop(value) > 0 THEN 1 - sum(e * e) / (var_pop(value) * count(*)) END AS r2
FROM r
"""
