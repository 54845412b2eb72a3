"""Analyses comparing single years: paired temperature days and precipitation means.

Temperature comparisons use paired days only (a TMAX and a TMIN reading of the same
station and date, every combination counting); precipitation uses all readings. A
station is compared when it is catalogued and has data in both years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.functions.colors import BLUE, GREEN, RED
from stationkit.operators.distributions import (
    band_counts,
    band_label,
    compare_histogram,
    metric_direction_counts,
    even_bins,
)
from stationkit.operators.layers import COMPARISON_COLUMNS, attach_stations, direction, direction_color
from stationkit.operators.pairing import paired_day_stats, paired_in_all, paired_years_wide
from stationkit.operators.periods import screen_readings
from stationkit.operators.yearly import element_years_wide, mean_col, present_in_all, sum_of_means
from stationkit.plans.common import CATALOGUE_SQL, TYPED_READINGS_SQL, raw_readings, readings, stations, with_ctes
from stationkit.sources.readings import PAST_YEARS, PERIOD_YEARS, PRESENT_YEARS

PAST_YEAR = 1972
PRESENT_YEAR = 2022
EARLY_YEAR = 1952
# Histogram of paired mean TMIN: a first bin below -14 (labelled "below -16" in the
# established report, which overlaps the next bin), then 2° bins from -16 to 28.
TMIN_YEAR_BINS = [(None, -14.0)] + even_bins(-16.0, 2.0, 22)
# Band cuts of the paired diurnal range, °C.
DIURNAL_YEAR_BAND_CUTS = (5.0, 15.0)
# Band cuts of band_members; its top band includes the upper cut.
MEMBER_BAND_CUTS = (5.0, 15.0)
MEMBER_BAND_COLORS = {"low": BLUE, "mid": GREEN, "high": RED}
# Aridity limits: 250 (arid) and 500 (semi-arid), compared with the scale each analysis names.
ARID_LIMIT = 250.0
SEMIARID_LIMIT = 500.0


def _paired_comparison(spark: SparkSession, data_dir: str, past: int, present: int) -> DataFrame:
    """Cohort stations with paired days in both years, with per-year pair means (tenths)."""
    typed = readings(spark, data_dir, [past, present])
    wide = paired_years_wide(paired_day_stats(typed, [past, present]), [past, present])
    cohort = wide.where(paired_in_all([past, present]))
    return attach_stations(cohort, stations(spark, data_dir))


def _year_change_map(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    m = metric.lower()
    cmp = _paired_comparison(spark, data_dir, PAST_YEAR, PRESENT_YEAR)
    delta = (F.col(f"{m}_{PRESENT_YEAR}") - F.col(f"{m}_{PAST_YEAR}")) / F.lit(10.0)
    return cmp.select(
        "station_id", "name", "lat", "lon",
        F.lit(metric).alias("metric"),
        (F.col(f"{m}_{PAST_YEAR}") / F.lit(10.0)).alias("past"),
        (F.col(f"{m}_{PRESENT_YEAR}") / F.lit(10.0)).alias("present"),
        delta.alias("delta"),
        direction(delta).alias("direction"),
        direction_color(delta).alias("color"),
    )


def _year_change_counts(spark: SparkSession, data_dir: str, metric: str, past: int, present: int) -> DataFrame:
    m = metric.lower()
    cmp = _paired_comparison(spark, data_dir, past, present)
    change = cmp.select(F.lit(metric).alias("metric"), (F.col(f"{m}_{present}") - F.col(f"{m}_{past}")).alias("delta"))
    return metric_direction_counts(change, [metric])


def tmax_year_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose paired mean TMAX rose, fell or stayed equal, 1972 against 2022."""
    return _year_change_counts(spark, data_dir, "TMAX", PAST_YEAR, PRESENT_YEAR)


def tmin_year_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose paired mean TMIN rose, fell or stayed equal, 1972 against 2022."""
    return _year_change_counts(spark, data_dir, "TMIN", PAST_YEAR, PRESENT_YEAR)


def diurnal_year_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose paired mean diurnal range widened, narrowed or stayed, 1952 against 2022."""
    return _year_change_counts(spark, data_dir, "DTR", EARLY_YEAR, PRESENT_YEAR)


def tmax_year_change_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map table of the TMAX year comparison: red for warming, blue for cooling."""
    return _year_change_map(spark, data_dir, "TMAX")


def tmin_year_change_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map table of the TMIN year comparison: red for warming, blue for cooling."""
    return _year_change_map(spark, data_dir, "TMIN")


def tmin_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired mean TMIN of cohort stations, 1972 against 2022, in 23 open bins."""
    cmp = _paired_comparison(spark, data_dir, PAST_YEAR, PRESENT_YEAR).select(
        (F.col(f"tmin_{PAST_YEAR}") / F.lit(10.0)).alias("past"),
        (F.col(f"tmin_{PRESENT_YEAR}") / F.lit(10.0)).alias("present"),
    )
    return compare_histogram(cmp, TMIN_YEAR_BINS, closed="neither")


def diurnal_year_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort stations per band of paired mean diurnal range, 1952 against 2022."""
    cmp = _paired_comparison(spark, data_dir, EARLY_YEAR, PRESENT_YEAR).select(
        (F.col(f"dtr_{EARLY_YEAR}") / F.lit(10.0)).alias("past"),
        (F.col(f"dtr_{PRESENT_YEAR}") / F.lit(10.0)).alias("present"),
    )
    low, high = DIURNAL_YEAR_BAND_CUTS
    bands = band_counts(cmp, low, high)
    year = F.when(F.col("period") == "past", F.lit(EARLY_YEAR)).otherwise(F.lit(PRESENT_YEAR))
    return bands.select("period", year.alias("year"), "n_low", "n_mid", "n_high")


def band_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued stations by band of their 2022 paired mean diurnal range, with band colours."""
    typed = readings(spark, data_dir, [PRESENT_YEAR])
    wide = paired_years_wide(paired_day_stats(typed, [PRESENT_YEAR]), [PRESENT_YEAR])
    rows = attach_stations(wide.where(paired_in_all([PRESENT_YEAR])), stations(spark, data_dir))
    value = F.col(f"dtr_{PRESENT_YEAR}") / F.lit(10.0)
    low, high = MEMBER_BAND_CUTS
    band = band_label(value, low, high)
    color = F.when(band == "low", F.lit(MEMBER_BAND_COLORS["low"])).when(
        band == "mid", F.lit(MEMBER_BAND_COLORS["mid"])
    ).when(band == "high", F.lit(MEMBER_BAND_COLORS["high"]))
    return rows.select("station_id", "name", "lat", "lon", value.alias("value"), band.alias("band"), color.alias("color"))


def diurnal_paired_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the paired diurnal range between the periods (mean of daily differences)."""
    typed = readings(spark, data_dir, PERIOD_YEARS)
    wide = paired_years_wide(paired_day_stats(typed, PERIOD_YEARS), PERIOD_YEARS)
    cohort = attach_stations(wide.where(paired_in_all(PERIOD_YEARS)), stations(spark, data_dir))

    def period(years):
        return sum_of_means(F.array(*[F.col(f"dtr_{y}") for y in years])) / F.lit(10.0 * len(years))

    delta = F.col("present") - F.col("past")
    out = cohort.select(
        "station_id", "name", "lat", "lon", F.lit("DTR").alias("metric"),
        period(PAST_YEARS).alias("past"), period(PRESENT_YEARS).alias("present"),
    )
    return out.select(
        "*", delta.alias("delta"), direction(delta, "widened", "narrowed").alias("direction"),
        direction_color(delta).alias("color"),
    ).select(*COMPARISON_COLUMNS)


def paired_day_screened_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired-day change of TMAX, TMIN and daily range, 1972 against 2022, after removing
    flagged readings, sentinels, unreadable dates or values and exact repeated rows.

    One row per metric and catalogued station with screened paired days in both years:
    past and present pair means in °C, delta, direction and colour.
    """
    years = [PAST_YEAR, PRESENT_YEAR]
    typed = screen_readings(raw_readings(spark, data_dir, years))
    wide = paired_years_wide(paired_day_stats(typed, years), years).where(paired_in_all(years))
    cmp = attach_stations(wide, stations(spark, data_dir))
    parts = ", ".join(
        f"'{m.upper()}', {m}_{PAST_YEAR}, {m}_{PRESENT_YEAR}" for m in ("tmax", "tmin", "dtr")
    )
    long = cmp.selectExpr("station_id", "name", "lat", "lon", f"stack(3, {parts}) as (metric, p, q)")
    delta = (F.col("q") - F.col("p")) / F.lit(10.0)
    return long.select(
        "station_id", "name", "lat", "lon", "metric",
        (F.col("p") / F.lit(10.0)).alias("past"),
        (F.col("q") / F.lit(10.0)).alias("present"),
        delta.alias("delta"),
        direction(delta).alias("direction"),
        direction_color(delta).alias("color"),
    )


def _precip_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort stations with PRCP in both years, with the yearly mean PRCP (tenths of mm)."""
    typed = readings(spark, data_dir, [PAST_YEAR, PRESENT_YEAR])
    wide = element_years_wide(typed, ["PRCP"], [PAST_YEAR, PRESENT_YEAR])
    cohort = wide.where(present_in_all([PAST_YEAR, PRESENT_YEAR]))
    return attach_stations(cohort, stations(spark, data_dir))


def precipitation_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every common station's change of mean daily precipitation; declines coloured blue."""
    cmp = _precip_years(spark, data_dir)
    past, present = F.col(mean_col(PAST_YEAR)), F.col(mean_col(PRESENT_YEAR))
    delta = (present - past) / F.lit(10.0)
    return cmp.select(
        "station_id", "name", "lat", "lon", F.lit("PRCP").alias("metric"),
        (past / F.lit(10.0)).alias("past"), (present / F.lit(10.0)).alias("present"),
        delta.alias("delta"), direction(delta).alias("direction"),
        direction_color(delta, up_color=None).alias("color"),
    )


def _precip_long(spark: SparkSession, data_dir: str, scale, years) -> DataFrame:
    """One row per cohort station and year with value = scale(mean raw PRCP)."""
    cmp = _precip_years(spark, data_dir)
    pairs = ", ".join(f"{y}, {mean_col(y)}" for y in years)
    return cmp.selectExpr(
        "station_id", "name", "lat", "lon", f"stack({len(years)}, {pairs}) as (year, mean_raw)"
    ).withColumn("value", scale(F.col("mean_raw"))).drop("mean_raw")


def _times_ten(m):
    """The ×10 aridity scale of the established report: mean raw tenths × 10."""
    return m * F.lit(10.0)


def _mm_per_day(m):
    return m / F.lit(10.0)


def _mm_per_year(m):
    return m / F.lit(10.0) * F.lit(365.0)


def arid_stations_both_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common stations with mean raw PRCP × 10 below 250, in 1972 (blue) and 2022 (red)."""
    rows = _precip_long(spark, data_dir, _times_ten, [PAST_YEAR, PRESENT_YEAR]).where(F.col("value") < ARID_LIMIT)
    color = F.when(F.col("year") == PAST_YEAR, F.lit(BLUE)).otherwise(F.lit(RED))
    return rows.select("station_id", "name", "lat", "lon", "year", "value", color.alias("color"))


def arid_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common stations with mean raw PRCP × 10 below 250, counted for 1972 and for 2022."""
    years = [PAST_YEAR, PRESENT_YEAR]
    value = {y: _times_ten(F.col(mean_col(y))) for y in years}
    wide = _precip_years(spark, data_dir).agg(
        F.count("*").alias("n_stations"), *[F.count_if(value[y] < ARID_LIMIT).alias(f"n_{y}") for y in years]
    )
    rows = [F.struct(F.lit(y).alias("year"), "n_stations", F.col(f"n_{y}").alias("n_arid")) for y in years]
    return wide.select(F.inline(F.array(*rows)))


def _past_below(spark: SparkSession, data_dir: str, limit: float) -> DataFrame:
    rows = _precip_long(spark, data_dir, _mm_per_day, [PAST_YEAR]).where(F.col("value") < F.lit(limit))
    return rows.select("station_id", "name", "lat", "lon", "year", "value", F.lit(BLUE).alias("color"))


def arid_stations_past(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common stations whose 1972 mean daily precipitation in mm is below 250."""
    return _past_below(spark, data_dir, ARID_LIMIT)


def semiarid_stations_past(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common stations whose 1972 mean daily precipitation in mm is below 500."""
    return _past_below(spark, data_dir, SEMIARID_LIMIT)


def arid_stations_annual_mm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arid (< 250) and semi-arid (< 500) common stations judged on annual mm, 1972 and 2022."""
    rows = _precip_long(spark, data_dir, _mm_per_year, [PAST_YEAR, PRESENT_YEAR])
    kept = rows.where(F.col("value") < SEMIARID_LIMIT)
    cls = F.when(F.col("value") < ARID_LIMIT, F.lit("arid")).otherwise(F.lit("semiarid"))
    return kept.select("station_id", "name", "lat", "lon", "year", "value", cls.alias("class"))


def mean_annual_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean annual PRCP total per station over 1972-76: the sum of its values ÷ 10 ÷ 5 years."""
    years = list(PAST_YEARS)
    typed = readings(spark, data_dir, years).where(F.col("element") == "PRCP")
    return typed.groupBy("station_id").agg(
        (F.coalesce(F.sum("value"), F.lit(0.0)) / F.lit(10.0) / F.lit(float(len(years)))).alias("total"),
        F.count_distinct("year").alias("n_years"),
    )


# --- reference SQL -------------------------------------------------------------------

def _pairs_sql(years) -> str:
    ys = ", ".join(str(y) for y in years)
    return f"""pairs AS (
  SELECT x.station_id, x.year, x.date, x.value AS tmax, n.value AS tmin
  FROM typed x JOIN typed n
    ON x.station_id = n.station_id AND x.year = n.year AND x.date = n.date
  WHERE x.element = 'TMAX' AND n.element = 'TMIN' AND x.year IN ({ys}) AND n.year IN ({ys})
), py AS (
  SELECT station_id, year, avg(tmax) AS tmax, avg(tmin) AS tmin, avg(tmax - tmin) AS dtr
  FROM pairs GROUP BY station_id, year
)"""


def _cmp_sql(past: int, present: int) -> str:
    return f"""cmp AS (
  SELECT p.station_id, c.name, c.lat, c.lon,
         p.tmax AS tmax_p, q.tmax AS tmax_q, p.tmin AS tmin_p, q.tmin AS tmin_q,
         p.dtr AS dtr_p, q.dtr AS dtr_q
  FROM py p JOIN py q ON p.station_id = q.station_id AND p.year = {past} AND q.year = {present}
  JOIN catalogue c ON c.station_id = p.station_id
)"""


def _counts_sql(metric: str, past: int, present: int) -> str:
    m = metric.lower()
    return with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _pairs_sql([past, present]), _cmp_sql(past, present)) + f"""
SELECT '{metric}' AS metric, count(*) AS n_stations,
       count_if({m}_q - {m}_p > 0) AS n_increase, count_if({m}_q - {m}_p < 0) AS n_decrease,
       count_if({m}_q - {m}_p = 0) AS n_unchanged
FROM cmp
"""


def _map_sql(metric: str) -> str:
    m = metric.lower()
    d = f"({m}_q - {m}_p) / 10"
    return with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _pairs_sql([1972, 2022]), _cmp_sql(1972, 2022)) + f"""
SELECT station_id, name, lat, lon, '{metric}' AS metric, {m}_p / 10 AS past, {m}_q / 10 AS present,
       {d} AS delta,
       CASE WHEN {d} > 0 THEN 'increase' WHEN {d} < 0 THEN 'decrease' WHEN {d} = 0 THEN 'unchanged' END AS direction,
       CASE WHEN {d} > 0 THEN '#FF0000' WHEN {d} < 0 THEN '#0000FF' END AS color
FROM cmp
"""


# Paired mean TMAX change counts, 1972 against 2022.
TMAX_YEAR_CHANGE_COUNTS_SQL = _counts_sql("TMAX", 1972, 2022)
# Paired mean TMIN change counts, 1972 against 2022.
TMIN_YEAR_CHANGE_COUNTS_SQL = _counts_sql("TMIN", 1972, 2022)
# Paired mean diurnal range change counts, 1952 against 2022.
DIURNAL_YEAR_CHANGE_COUNTS_SQL = _counts_sql("DTR", 1952, 2022)
# Paired mean TMAX change map, 1972 against 2022.
TMAX_YEAR_CHANGE_MAP_SQL = _map_sql("TMAX")
# Paired mean TMIN change map, 1972 against 2022.
TMIN_YEAR_CHANGE_MAP_SQL = _map_sql("TMIN")

# Paired mean TMIN histogram with the overlapping underflow bin.
TMIN_YEAR_HISTOGRAM_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _pairs_sql([1972, 2022]), _cmp_sql(1972, 2022)) + """,
bins AS (SELECT 0 AS bin, CAST(NULL AS DOUBLE) AS lo, -14.0 AS hi
         UNION ALL SELECT i, -16.0 + 2 * (i - 1), -14.0 + 2 * (i - 1) FROM range(1, 23) t(i))
SELECT bin, lo, hi,
  count(v.station_id) FILTER (WHERE v.tmin_p / 10 IS NOT NULL AND (lo IS NULL OR v.tmin_p / 10 > lo) AND v.tmin_p / 10 < hi) AS n_past,
  count(v.station_id) FILTER (WHERE v.tmin_q / 10 IS NOT NULL AND (lo IS NULL OR v.tmin_q / 10 > lo) AND v.tmin_q / 10 < hi) AS n_present
FROM bins LEFT JOIN cmp v ON true GROUP BY bin, lo, hi
"""

# Paired mean diurnal range in bands, 1952 against 2022.
DIURNAL_YEAR_BANDS_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _pairs_sql([1952, 2022]), _cmp_sql(1952, 2022)) + """
SELECT 'past' AS period, 1952 AS year, count_if(dtr_p / 10 <= 5) AS n_low,
       count_if(dtr_p / 10 > 5 AND dtr_p / 10 <= 15) AS n_mid, count_if(dtr_p / 10 > 15) AS n_high FROM cmp
UNION ALL
SELECT 'present', 2022, count_if(dtr_q / 10 <= 5), count_if(dtr_q / 10 > 5 AND dtr_q / 10 <= 15),
       count_if(dtr_q / 10 > 15) FROM cmp
"""

# 2022 paired mean diurnal range by band.
BAND_MEMBERS_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _pairs_sql([2022])) + """
SELECT station_id, c.name, c.lat, c.lon, py.dtr / 10 AS value,
       CASE WHEN py.dtr / 10 <= 5 THEN 'low' WHEN py.dtr / 10 < 15 THEN 'mid' WHEN py.dtr / 10 >= 15 THEN 'high' END AS band,
       CASE WHEN py.dtr / 10 <= 5 THEN '#0000FF' WHEN py.dtr / 10 < 15 THEN '#00FF00' WHEN py.dtr / 10 >= 15 THEN '#FF0000' END AS color
FROM py JOIN catalogue c USING (station_id)
"""

_PY_WIDE = ", ".join(f"max(dtr) FILTER (WHERE year = {y}) AS r{y}" for y in PERIOD_YEARS)
# Period change of the paired diurnal range.
DIURNAL_PAIRED_PERIOD_CHANGE_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _pairs_sql(PERIOD_YEARS)) + f""",
w AS (SELECT station_id, count(*) AS n_years, {_PY_WIDE} FROM py GROUP BY station_id),
v AS (
  SELECT w.station_id, c.name, c.lat, c.lon,
         ({" + ".join(f"r{y}" for y in PAST_YEARS)}) / 50 AS past,
         ({" + ".join(f"r{y}" for y in PRESENT_YEARS)}) / 50 AS present
  FROM w JOIN catalogue c USING (station_id) WHERE n_years = 10
)
SELECT station_id, name, lat, lon, 'DTR' AS metric, past, present, present - past AS delta,
       CASE WHEN present - past > 0 THEN 'widened' WHEN present - past < 0 THEN 'narrowed'
            WHEN present - past = 0 THEN 'unchanged' END AS direction,
       CASE WHEN present - past > 0 THEN '#FF0000' WHEN present - past < 0 THEN '#0000FF' END AS color
FROM v
"""

_PRECIP_SQL = """pm AS (
  SELECT station_id, year, avg(value) AS m FROM typed
  WHERE element = 'PRCP' AND year IN (1972, 2022) GROUP BY station_id, year
), pc AS (
  SELECT p.station_id, c.name, c.lat, c.lon, p.m AS m_p, q.m AS m_q
  FROM pm p JOIN pm q ON p.station_id = q.station_id AND p.year = 1972 AND q.year = 2022
  JOIN catalogue c ON c.station_id = p.station_id
)"""

# Change of mean daily precipitation, 1972 against 2022; declines coloured blue.
PRECIPITATION_DECLINE_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _PRECIP_SQL) + """
SELECT station_id, name, lat, lon, 'PRCP' AS metric, m_p / 10 AS past, m_q / 10 AS present,
       (m_q - m_p) / 10 AS delta,
       CASE WHEN (m_q - m_p) / 10 < 0 THEN 'decrease' WHEN (m_q - m_p) / 10 > 0 THEN 'increase'
            WHEN (m_q - m_p) / 10 = 0 THEN 'unchanged' END AS direction,
       CASE WHEN (m_q - m_p) / 10 < 0 THEN '#0000FF' END AS color
FROM pc
"""

# Arid stations on the ×10 scale in both years.
ARID_STATIONS_BOTH_YEARS_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _PRECIP_SQL) + """
SELECT station_id, name, lat, lon, 1972 AS year, m_p * 10 AS value, '#0000FF' AS color FROM pc WHERE m_p * 10 < 250
UNION ALL
SELECT station_id, name, lat, lon, 2022, m_q * 10, '#FF0000' FROM pc WHERE m_q * 10 < 250
"""

# 1972 mean daily precipitation below 250 (mm per day).
ARID_STATIONS_PAST_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _PRECIP_SQL) + """
SELECT station_id, name, lat, lon, 1972 AS year, m_p / 10 AS value, '#0000FF' AS color FROM pc WHERE m_p / 10 < 250
"""

# 1972 mean daily precipitation below 500 (mm per day).
SEMIARID_STATIONS_PAST_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _PRECIP_SQL) + """
SELECT station_id, name, lat, lon, 1972 AS year, m_p / 10 AS value, '#0000FF' AS color FROM pc WHERE m_p / 10 < 500
"""

# How many common stations were arid in each year.
ARID_STATION_COUNTS_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _PRECIP_SQL) + """
SELECT 1972 AS year, count(*) AS n_stations, count_if(m_p * 10 < 250) AS n_arid FROM pc
UNION ALL SELECT 2022, count(*), count_if(m_q * 10 < 250) FROM pc
"""

# Arid and semi-arid stations on annual mm, 1972 and 2022.
ARID_STATIONS_ANNUAL_MM_SQL = with_ctes(TYPED_READINGS_SQL, CATALOGUE_SQL, _PRECIP_SQL) + """
SELECT *, CASE WHEN value < 250 THEN 'arid' ELSE 'semiarid' END AS class FROM (
  SELECT station_id, name, lat, lon, 1972 AS year, m_p / 10 * 365 AS value FROM pc
  UNION ALL SELECT station_id, name, lat, lon, 2022, m_q / 10 * 365 FROM pc
) WHERE value < 500
"""

# Mean annual PRCP total over 1972-76 per station.
MEAN_ANNUAL_TOTAL_SQL = with_ctes(TYPED_READINGS_SQL) + """
SELECT station_id, coalesce(sum(value), 0) / 10 / 5 AS total, count(DISTINCT year) AS n_years
FROM typed WHERE element = 'PRCP' AND year BETWEEN 1972 AND 1976 GROUP BY station_id
"""


# Screened paired-day change of TMAX, TMIN and range, 1972 against 2022.
PAIRED_DAY_SCREENED_YEAR_CHANGE_SQL = f"""WITH screened_raw AS (
  SELECT DISTINCT * FROM daily_readings
), {TYPED_READINGS_SQL.replace("FROM daily_readings", "FROM screened_raw")},
{CATALOGUE_SQL}, ok AS (
  SELECT * FROM typed WHERE qflag IS NULL AND value IS NOT NULL AND value <> -9999 AND date IS NOT NULL
), {_pairs_sql([1972, 2022]).replace("FROM typed x JOIN typed n", "FROM ok x JOIN ok n")},
{_cmp_sql(1972, 2022)}
SELECT station_id, name, lat, lon, metric, p / 10 AS past, q / 10 AS present, (q - p) / 10 AS delta,
       CASE WHEN (q - p) / 10 > 0 THEN 'increase' WHEN (q - p) / 10 < 0 THEN 'decrease'
            WHEN (q - p) / 10 = 0 THEN 'unchanged' END AS direction,
       CASE WHEN (q - p) / 10 > 0 THEN '#FF0000' WHEN (q - p) / 10 < 0 THEN '#0000FF' END AS color
FROM (SELECT station_id, name, lat, lon, 'TMAX' AS metric, tmax_p AS p, tmax_q AS q FROM cmp
      UNION ALL SELECT station_id, name, lat, lon, 'TMIN', tmin_p, tmin_q FROM cmp
      UNION ALL SELECT station_id, name, lat, lon, 'DTR', dtr_p, dtr_q FROM cmp)
"""
