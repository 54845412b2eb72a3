"""Analyses comparing the five-year periods 1972-76 and 2018-22.

Per station, element and year the yearly mean of all readings is taken (repeats
count, no pairing); a station enters an element's cohort when it has a reading of the
element in all ten years; a period value is the sum of its five yearly means divided
by 50, i.e. the mean of yearly means in °C (or mm for precipitation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationkit.functions.colors import BLUE, GREEN, RED, gradient_color
from stationkit.operators.distributions import (
    approx_quantiles,
    band_counts,
    compare_histogram,
    direction_counts,
    metric_direction_counts,
    even_bins,
)
from stationkit.operators.layers import COMPARISON_COLUMNS, attach_stations, with_change
from stationkit.operators.periods import (
    cohort_yearly_means as yearly_cohort_means,
    period_change,
    period_diurnal_range,
    pooled_period_means,
    pooled_period_wide,
    screen_readings,
)
from stationkit.operators.trends import yearly_trend
from stationkit.operators.yearly import station_year_means
from stationkit.plans.common import (
    CATALOGUE_SQL,
    TYPED_READINGS_SQL,
    raw_readings,
    readings,
    stations,
    with_ctes,
)
from stationkit.sizing import new_table_path
from stationkit.sources.export import read_csv, write_csv
from stationkit.sources.readings import PAST_YEARS, PERIOD_YEARS, PRESENT_YEARS, typed_readings

TEMPERATURE_ELEMENTS = ("TMAX", "TMIN")

# Histogram of five-year mean TMAX: below -4 °C, then 2° bins from -4 to 40.
TMAX_PERIOD_BINS = [(None, -4.0)] + even_bins(-4.0, 2.0, 22)
# Histogram of five-year diurnal range: 1° bins from 0 to 24, then 24 to 27.
DIURNAL_PERIOD_BINS = even_bins(0.0, 1.0, 24) + [(24.0, 27.0)]
# Band cuts of the five-year diurnal range, °C.
DIURNAL_PERIOD_BAND_CUTS = (8.0, 14.0)
# Colour stops of the diurnal level map: 5 °C blue, 10 °C green, 15 °C red.
DIURNAL_LEVEL_STOPS = [(5.0, BLUE), (10.0, GREEN), (15.0, RED)]


def _change_table(spark: SparkSession, data_dir: str, elements=TEMPERATURE_ELEMENTS) -> DataFrame:
    typed = readings(spark, data_dir, PERIOD_YEARS)
    return attach_stations(period_change(typed, elements), stations(spark, data_dir))


def temperature_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of five-year mean TMAX and TMIN per cohort station, as map layers.

    One row per element and station: past, present, delta, direction and colour (red
    for warming, blue for cooling). The two elements have independent cohorts.
    """
    return with_change(_change_table(spark, data_dir)).select(*COMPARISON_COLUMNS)


# Columns of the exported change table; `metric` comes back from the folder names.
CHANGE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("past", T.DoubleType()),
        T.StructField("present", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
        T.StructField("direction", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("metric", T.StringType()),
    ]
)


def export_change_csv(change: DataFrame, path: str) -> DataFrame:
    """Write a change table as CSV with a header, one `metric=<name>` folder per metric,
    replacing the folder's earlier contents; returns the rows read back from `path`."""
    write_csv(change.select(*COMPARISON_COLUMNS), path, partition_by=("metric",))
    spark = change.sparkSession
    return read_csv(spark, path, CHANGE_CSV_SCHEMA).select(*COMPARISON_COLUMNS)


def export_period_change_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship change table exported as CSV under the shared folder, split by metric."""
    return export_change_csv(temperature_period_change(spark, data_dir), new_table_path(spark, "period_change_csv"))


def temperature_period_change_screened(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period change after removing flagged readings, sentinels, bad values and dates,
    and exact repeated rows."""
    typed = screen_readings(raw_readings(spark, data_dir, PERIOD_YEARS))
    change = attach_stations(period_change(typed, TEMPERATURE_ELEMENTS), stations(spark, data_dir))
    return with_change(change).select(*COMPARISON_COLUMNS)


def period_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose five-year mean TMAX or TMIN rose, fell or stayed equal, over the network."""
    return metric_direction_counts(with_change(_change_table(spark, data_dir)), TEMPERATURE_ELEMENTS)


def precipitation_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of five-year mean daily precipitation (mm per day) per cohort station."""
    change = with_change(_change_table(spark, data_dir, ("PRCP",)))
    return change.select(*COMPARISON_COLUMNS[:-1])


def tmax_period_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-year mean TMAX of cohort stations in 23 bins open at both ends."""
    values = _change_table(spark, data_dir, ("TMAX",))
    return compare_histogram(values, TMAX_PERIOD_BINS, closed="neither")


def tmax_period_histogram_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The TMAX histogram with left-closed bins and an overflow bin, so every value counts once."""
    values = _change_table(spark, data_dir, ("TMAX",))
    return compare_histogram(values, TMAX_PERIOD_BINS + [(40.0, None)], closed="left")


def _diurnal(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = readings(spark, data_dir, PERIOD_YEARS)
    return attach_stations(period_diurnal_range(typed), stations(spark, data_dir))


def diurnal_period_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort stations per band of five-year diurnal range: ≤ 8, (8, 14], > 14 °C."""
    low, high = DIURNAL_PERIOD_BAND_CUTS
    return band_counts(_diurnal(spark, data_dir), low, high)


def diurnal_period_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-year diurnal range of cohort stations in 25 bins open at both ends."""
    return compare_histogram(_diurnal(spark, data_dir), DIURNAL_PERIOD_BINS, closed="neither")


def diurnal_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose five-year diurnal range widened (red) or narrowed (blue)."""
    dtr = _diurnal(spark, data_dir).withColumn("metric", F.lit("DTR"))
    return with_change(dtr, up="widened", down="narrowed").select(*COMPARISON_COLUMNS)


def diurnal_level_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort station's five-year diurnal range in both periods, on a blue-green-red scale."""
    dtr = _diurnal(spark, data_dir)
    long = dtr.selectExpr("station_id", "name", "lat", "lon", "stack(2, 'past', past, 'present', present) as (period, value)")
    return long.withColumn("color", gradient_color(F.col("value"), DIURNAL_LEVEL_STOPS))


def period_change_by_latitude_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warming and cooling counts of the period change per 10-degree latitude band."""
    change = with_change(_change_table(spark, data_dir))
    banded = change.withColumn("band_lo", (F.floor(F.col("lat") / F.lit(10.0)) * 10).cast("int"))
    return direction_counts(banded, by=("metric", "band_lo"), extra=[F.avg("delta").alias("mean_delta")])


# Elevation bands of the elevation summary, in metres; -999.9 marks an unknown elevation.
ELEVATION_BAND_M = 500.0
UNKNOWN_ELEVATION = -999.9


def period_change_by_elevation_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warming and cooling counts of the period change per 500 m elevation band.

    `band_lo` is the band's lower edge in metres; stations of unknown elevation form the
    band with a null `band_lo`.
    """
    typed = readings(spark, data_dir, PERIOD_YEARS)
    change = with_change(
        attach_stations(period_change(typed, TEMPERATURE_ELEMENTS), stations(spark, data_dir), columns=("elev",))
    )
    band = F.when(
        F.col("elev") != F.lit(UNKNOWN_ELEVATION),
        (F.floor(F.col("elev") / F.lit(ELEVATION_BAND_M)) * F.lit(int(ELEVATION_BAND_M))).cast("int"),
    )
    banded = change.withColumn("band_lo", band)
    return direction_counts(banded, by=("metric", "band_lo"), extra=[F.avg("delta").alias("mean_delta")])


def cohort_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-by-year mean TMAX and TMIN over each element's fixed cohort, stations weighing equally."""
    typed = readings(spark, data_dir, PERIOD_YEARS)
    yearly = yearly_cohort_means(typed, TEMPERATURE_ELEMENTS, PERIOD_YEARS)
    yearly = attach_stations(yearly, stations(spark, data_dir), columns=())
    found = yearly.groupBy("element", "year").agg(
        F.count("mean_raw").alias("n_stations"),
        (F.avg("mean_raw") / F.lit(10.0)).alias("mean_value"),
    )
    every = spark.createDataFrame(
        [(element, year) for element in TEMPERATURE_ELEMENTS for year in PERIOD_YEARS], "element string, year int"
    )
    return every.join(found, ["element", "year"], "left").fillna(0, ["n_stations"])


def pooled_period_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled mean of all TMAX and TMIN values per catalogued station and period, no cohort."""
    typed = readings(spark, data_dir, PERIOD_YEARS)
    pooled = attach_stations(pooled_period_means(typed, TEMPERATURE_ELEMENTS), stations(spark, data_dir))
    return pooled.select("station_id", "name", "lat", "lon", "element", "period", "value", "n_values")


def pooled_temperature_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change between pooled period means, for stations with a value in both periods."""
    typed = readings(spark, data_dir, PERIOD_YEARS)
    both = pooled_period_wide(typed, TEMPERATURE_ELEMENTS).where(
        F.col("past").isNotNull() & F.col("present").isNotNull()
    )
    change = attach_stations(both.withColumnRenamed("element", "metric"), stations(spark, data_dir))
    return with_change(change).select(*COMPARISON_COLUMNS)


def approx_period_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of the per-station period change, per element."""
    change = with_change(_change_table(spark, data_dir))
    return approx_quantiles(change, "delta", (0.1, 0.25, 0.5, 0.75, 0.9), by=("metric",))


def station_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogued station and temperature element: the least-squares trend of its
    yearly means over every file year with a readable value, in °C per decade.

    Yearly means are in tenths of °C, so a slope in tenths per year equals °C per decade.
    """
    typed = readings(spark, data_dir).where(F.col("element").isin(list(TEMPERATURE_ELEMENTS)))
    trend = yearly_trend(station_year_means(typed), by=("station_id", "element"))
    with_meta = attach_stations(trend, stations(spark, data_dir))
    return with_meta.select(
        "station_id", "name", "lat", "lon", "element", "n_years", "first_year", "last_year",
        F.col("slope").alias("trend_per_decade"),
    )


# --- reference SQL -------------------------------------------------------------------

def _years_sql(years) -> str:
    return ", ".join(str(y) for y in years)


def _sum_sql(prefix: str, years) -> str:
    return " + ".join(f"{prefix}{y}" for y in years)


_YEARLY_WIDE_SQL = f"""ym AS (
  SELECT station_id, element, year, avg(value) AS y
  FROM typed WHERE year IN ({_years_sql(PERIOD_YEARS)})
  GROUP BY station_id, element, year
), wide AS (
  SELECT station_id, element, count(*) AS n_years,
         {", ".join(f"max(y) FILTER (WHERE year = {y}) AS y{y}" for y in PERIOD_YEARS)}
  FROM ym GROUP BY station_id, element
), change AS (
  SELECT w.station_id, c.name, c.lat, c.lon, w.element AS metric,
         ({_sum_sql("y", PAST_YEARS)}) / 50 AS past,
         ({_sum_sql("y", PRESENT_YEARS)}) / 50 AS present
  FROM wide w JOIN catalogue c USING (station_id)
  WHERE n_years = {len(PERIOD_YEARS)}
)"""

_DIRECTION_SQL = """CASE WHEN present - past > 0 THEN 'increase' WHEN present - past < 0 THEN 'decrease'
            WHEN present - past = 0 THEN 'unchanged' END"""
_COLOR_SQL = """CASE WHEN present - past > 0 THEN '#FF0000' WHEN present - past < 0 THEN '#0000FF' END"""

# Period change of TMAX and TMIN per cohort station, with direction and colour.
TEMPERATURE_PERIOD_CHANGE_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _YEARLY_WIDE_SQL) + f"""
SELECT station_id, name, lat, lon, metric, past, present, present - past AS delta,
       {_DIRECTION_SQL} AS direction, {_COLOR_SQL} AS color
FROM change WHERE metric IN ('TMAX', 'TMIN')
"""

# Period change of mean daily precipitation per cohort station.
EXPORT_PERIOD_CHANGE_CSV_SQL = TEMPERATURE_PERIOD_CHANGE_SQL

PRECIPITATION_PERIOD_CHANGE_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _YEARLY_WIDE_SQL) + f"""
SELECT station_id, name, lat, lon, metric, past, present, present - past AS delta,
       {_DIRECTION_SQL} AS direction
FROM change WHERE metric = 'PRCP'
"""

# Screened period change: flagged, sentinel, null-value and bad-date rows removed, repeats once.
TEMPERATURE_PERIOD_CHANGE_SCREENED_SQL = f"""WITH screened_raw AS (
  SELECT DISTINCT * FROM daily_readings
), {TYPED_READINGS_SQL.replace("FROM daily_readings", "FROM screened_raw")},
{CATALOGUE_SQL}, ok AS (
  SELECT * FROM typed WHERE qflag IS NULL AND value IS NOT NULL AND value <> -9999 AND date IS NOT NULL
), {_YEARLY_WIDE_SQL.replace("FROM typed", "FROM ok")}
SELECT station_id, name, lat, lon, metric, past, present, present - past AS delta,
       {_DIRECTION_SQL} AS direction, {_COLOR_SQL} AS color
FROM change WHERE metric IN ('TMAX', 'TMIN')
"""


def _histogram_sql(source: str, bins_sql: str, closed: str) -> str:
    lo_op, hi_op = {"neither": (">", "<"), "left": (">=", "<")}[closed]

    def cond(col: str) -> str:
        return f"{col} IS NOT NULL AND (lo IS NULL OR {col} {lo_op} lo) AND (hi IS NULL OR {col} {hi_op} hi)"

    return f"""bins AS ({bins_sql})
SELECT bin, lo, hi,
       count(v.station_id) FILTER (WHERE {cond("past")}) AS n_past,
       count(v.station_id) FILTER (WHERE {cond("present")}) AS n_present
FROM bins LEFT JOIN ({source}) v ON true
GROUP BY bin, lo, hi
"""


_TMAX_BINS_SQL = """SELECT 0 AS bin, CAST(NULL AS DOUBLE) AS lo, -4.0 AS hi
  UNION ALL SELECT i, -4.0 + 2 * (i - 1), -2.0 + 2 * (i - 1) FROM range(1, 23) t(i)"""

# Five-year mean TMAX histogram, open bins.
TMAX_PERIOD_HISTOGRAM_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _YEARLY_WIDE_SQL) + ", " + _histogram_sql(
    "SELECT * FROM change WHERE metric = 'TMAX'", _TMAX_BINS_SQL, "neither"
)

# Five-year mean TMAX histogram, left-closed bins with an overflow bin.
TMAX_PERIOD_HISTOGRAM_CLOSED_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _YEARLY_WIDE_SQL) + ", " + _histogram_sql(
    "SELECT * FROM change WHERE metric = 'TMAX'",
    _TMAX_BINS_SQL + " UNION ALL SELECT 23, 40.0, CAST(NULL AS DOUBLE)",
    "left",
)

_DIURNAL_SQL = f"""dtr AS (
  SELECT a.station_id, a.name, a.lat, a.lon,
         (({_sum_sql("a.y", PAST_YEARS)}) - ({_sum_sql("b.y", PAST_YEARS)})) / 50 AS past,
         (({_sum_sql("a.y", PRESENT_YEARS)}) - ({_sum_sql("b.y", PRESENT_YEARS)})) / 50 AS present
  FROM (SELECT w.*, c.name, c.lat, c.lon FROM wide w JOIN catalogue c USING (station_id)
        WHERE element = 'TMAX' AND n_years = 10) a
  JOIN (SELECT * FROM wide WHERE element = 'TMIN' AND n_years = 10) b USING (station_id)
)"""

# Five-year unpaired diurnal range in bands.
DIURNAL_PERIOD_BANDS_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _YEARLY_WIDE_SQL, _DIURNAL_SQL) + """
SELECT 'past' AS period, count_if(past <= 8) AS n_low, count_if(past > 8 AND past <= 14) AS n_mid,
       count_if(past > 14) AS n_high FROM dtr
UNION ALL
SELECT 'present', count_if(present <= 8), count_if(present > 8 AND present <= 14), count_if(present > 14) FROM dtr
"""

# Five-year unpaired diurnal range histogram, 25 open bins.
DIURNAL_PERIOD_HISTOGRAM_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _YEARLY_WIDE_SQL, _DIURNAL_SQL) + ", " + _histogram_sql(
    "SELECT * FROM dtr",
    "SELECT i AS bin, CAST(i AS DOUBLE) AS lo, CAST(i + 1 AS DOUBLE) AS hi FROM range(0, 24) t(i) UNION ALL SELECT 24, 24.0, 27.0",
    "neither",
)

# Five-year unpaired diurnal range change per cohort station.
DIURNAL_PERIOD_CHANGE_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _YEARLY_WIDE_SQL, _DIURNAL_SQL) + """
SELECT station_id, name, lat, lon, 'DTR' AS metric, past, present, present - past AS delta,
       CASE WHEN present - past > 0 THEN 'widened' WHEN present - past < 0 THEN 'narrowed'
            WHEN present - past = 0 THEN 'unchanged' END AS direction,
       CASE WHEN present - past > 0 THEN '#FF0000' WHEN present - past < 0 THEN '#0000FF' END AS color
FROM dtr
"""

def _gradient_sql(x: str, stops) -> str:
    """DuckDB form of the piecewise-linear RGB gradient over sorted stops."""
    ordered = sorted((float(p), tuple(int(c.lstrip("#")[k:k + 2], 16) for k in (0, 2, 4))) for p, c in stops)

    def channel(i: int) -> str:
        parts = [f"WHEN {x} <= {ordered[0][0]} THEN {ordered[0][1][i]}.0"]
        for (p0, c0), (p1, c1) in zip(ordered, ordered[1:]):
            parts.append(f"WHEN {x} <= {p1} THEN {c0[i]}.0 + ({x} - {p0}) / {p1 - p0} * {c1[i] - c0[i]}.0")
        return f"CAST(floor((CASE {' '.join(parts)} ELSE {ordered[-1][1][i]}.0 END) + 0.5) AS INTEGER)"

    return f"CASE WHEN {x} IS NOT NULL THEN printf('#%02X%02X%02X', {channel(0)}, {channel(1)}, {channel(2)}) END"


# Five-year unpaired diurnal range per cohort station and period, coloured.
DIURNAL_LEVEL_MAP_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _YEARLY_WIDE_SQL, _DIURNAL_SQL) + f"""
SELECT station_id, name, lat, lon, period, value, {_gradient_sql("value", DIURNAL_LEVEL_STOPS)} AS color
FROM (SELECT station_id, name, lat, lon, 'past' AS period, past AS value FROM dtr
      UNION ALL SELECT station_id, name, lat, lon, 'present', present FROM dtr)
"""

# Flagship counts per 10-degree latitude band.
PERIOD_CHANGE_BY_LATITUDE_BAND_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _YEARLY_WIDE_SQL) + """
SELECT metric, CAST(floor(lat / 10) * 10 AS INTEGER) AS band_lo, count(*) AS n_stations,
       count_if(present - past > 0) AS n_increase, count_if(present - past < 0) AS n_decrease,
       count_if(present - past = 0) AS n_unchanged, avg(present - past) AS mean_delta
FROM change WHERE metric IN ('TMAX', 'TMIN') GROUP BY 1, 2
"""

# Flagship counts over the whole network.
PERIOD_CHANGE_COUNTS_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _YEARLY_WIDE_SQL) + """
SELECT metric, count(*) AS n_stations, count_if(present - past > 0) AS n_increase,
       count_if(present - past < 0) AS n_decrease, count_if(present - past = 0) AS n_unchanged
FROM change WHERE metric IN ('TMAX', 'TMIN') GROUP BY 1
"""

# Flagship counts per 500 m elevation band; unknown elevation is its own band.
PERIOD_CHANGE_BY_ELEVATION_BAND_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _YEARLY_WIDE_SQL) + """
SELECT ch.metric,
       CASE WHEN c.elev <> -999.9 THEN CAST(floor(c.elev / 500) * 500 AS INTEGER) END AS band_lo,
       count(*) AS n_stations, count_if(present - past > 0) AS n_increase,
       count_if(present - past < 0) AS n_decrease, count_if(present - past = 0) AS n_unchanged,
       avg(present - past) AS mean_delta
FROM change ch JOIN catalogue c USING (station_id)
WHERE ch.metric IN ('TMAX', 'TMIN') GROUP BY 1, 2
"""

# Network mean per year over each element's complete cohort.
COHORT_YEARLY_MEANS_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _YEARLY_WIDE_SQL) + """
SELECT ym.element, ym.year, count(ym.y) AS n_stations, avg(ym.y) / 10 AS mean_value
FROM ym JOIN wide w USING (station_id, element) JOIN catalogue c USING (station_id)
WHERE w.n_years = 10 AND ym.element IN ('TMAX', 'TMIN')
GROUP BY 1, 2
"""

_POOLED_SQL = f"""pooled AS (
  SELECT station_id, element, CASE WHEN year <= 1976 THEN 'past' ELSE 'present' END AS period,
         count(value) AS n_values, avg(value) / 10 AS value
  FROM typed WHERE element IN ('TMAX', 'TMIN') AND year IN ({_years_sql(PERIOD_YEARS)})
  GROUP BY 1, 2, 3
)"""

# Pooled mean per catalogued station, element and period.
POOLED_PERIOD_MEAN_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _POOLED_SQL) + """
SELECT station_id, name, lat, lon, element, period, value, n_values
FROM pooled JOIN catalogue USING (station_id)
"""

# Change between pooled period means.
POOLED_TEMPERATURE_PERIOD_CHANGE_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _POOLED_SQL) + f"""
, both_periods AS (
  SELECT p.station_id, c.name, c.lat, c.lon, p.element AS metric, p.value AS past, q.value AS present
  FROM pooled p JOIN pooled q ON p.station_id = q.station_id AND p.element = q.element
   AND p.period = 'past' AND q.period = 'present'
  JOIN catalogue c ON c.station_id = p.station_id
  WHERE p.value IS NOT NULL AND q.value IS NOT NULL
)
SELECT station_id, name, lat, lon, metric, past, present, present - past AS delta,
       {_DIRECTION_SQL} AS direction, {_COLOR_SQL} AS color
FROM both_periods
"""

# Least-squares trend of yearly means per catalogued station and element.
STATION_WARMING_TREND_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL) + """
SELECT y.station_id, c.name, c.lat, c.lon, y.element, count(*) AS n_years,
       min(y.year) AS first_year, max(y.year) AS last_year,
       CASE WHEN count(*) > 1 THEN regr_slope(y.m, y.year) END AS trend_per_decade
FROM (SELECT station_id, element, year, avg(value) AS m FROM typed
      WHERE element IN ('TMAX', 'TMIN') GROUP BY 1, 2, 3) y
JOIN catalogue c USING (station_id)
WHERE y.m IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""
