"""Validation and inventory of delivered readings.

Distinct counts are built as a chain of grouped aggregations, each one's key a prefix
of the previous. Rows are dealt to tasks by station and day, so no large group (such as a
station whose archive is re-sent with every delivery) lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.functions.parsing import parse_day, parse_decimal
from stationkit.sizing import spread
from stationkit.sources.readings import RAW_COLUMNS


def dataset_size(raw: DataFrame) -> DataFrame:
    """Rows carried by each yearly file: (file_year, n_rows)."""
    return raw.groupBy("file_year").agg(F.count("*").alias("n_rows"))


def quality_report(raw: DataFrame) -> DataFrame:
    """Per file year and element: rows, stations, bad dates, bad values, sentinels, flagged
    rows, exact repeats (rows − distinct rows) and versions (rows − distinct station-day keys).
    """
    date = parse_day("obs_date")
    value = parse_decimal("raw_value")
    # 1. distinct delivered rows with their number of copies
    dealt = spread(raw, "file_year", "element", "station_id", "obs_date")
    distinct_rows = dealt.groupBy(*RAW_COLUMNS).agg(F.count("*").alias("copies"))
    c = F.col("copies")
    weighted = distinct_rows.select(
        "file_year", "element", "station_id", "obs_date", "copies",
        F.when(date.isNull(), c).otherwise(0).alias("bad_date"),
        F.when(value.isNull(), c).otherwise(0).alias("bad_value"),
        F.when(value == F.lit(-9999.0), c).otherwise(0).alias("sentinel"),
        F.when(F.col("qflag").isNotNull(), c).otherwise(0).alias("flagged"),
    )
    sums = ["bad_date", "bad_value", "sentinel", "flagged"]
    # 2. station-day keys
    keys = weighted.groupBy("file_year", "element", "station_id", "obs_date").agg(
        F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows"), *[F.sum(s).alias(s) for s in sums]
    )
    # 3. stations
    per_station = keys.groupBy("file_year", "element", "station_id").agg(
        F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
        F.count("*").alias("keys"), *[F.sum(s).alias(s) for s in sums]
    )
    # 4. file year and element
    report = per_station.groupBy("file_year", "element").agg(
        F.sum("rows").alias("n_rows"),
        F.count("*").alias("n_stations"),
        F.sum("bad_date").alias("n_bad_date"),
        F.sum("bad_value").alias("n_bad_value"),
        F.sum("sentinel").alias("n_sentinel"),
        F.sum("flagged").alias("n_flagged"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("keys").alias("keys"),
    )
    return report.select(
        "file_year", "element", "n_rows", "n_stations", "n_bad_date", "n_bad_value", "n_sentinel", "n_flagged",
        (F.col("n_rows") - F.col("distinct_rows")).alias("n_repeated"),
        (F.col("n_rows") - F.col("keys")).alias("n_versions"),
    )


def station_year_coverage(typed: DataFrame) -> DataFrame:
    """Per station, year and element: rows, values, distinct valid days, first and last date.

    Rows are first combined per day (which folds repeated copies map-side), then per
    station-year; a day counts as valid when one of its rows has a value.
    """
    key = ["station_id", "year", "element"]
    per_day = typed.groupBy(*key, "date").agg(
        F.count("*").alias("rows"), F.count("value").alias("values")
    )
    return per_day.groupBy(*key).agg(
        F.sum("rows").alias("n_rows"),
        F.sum("values").alias("n_values"),
        F.count_if(F.col("date").isNotNull() & (F.col("values") > 0)).alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def duplicate_station_days(typed: DataFrame) -> DataFrame:
    """Station-day-element keys delivered more than once, and whether their values agree.

    Copies are first counted per key and value, then each key sums its copies and counts its
    distinct non-null values. Both happen in one task, which holds a bounded number of rows.
    """
    key = ["station_id", "year", "date", "element"]
    dealt = spread(typed.select(*key, "value"), *key)
    per_value = dealt.where(F.col("date").isNotNull()).groupBy(*key, "value").agg(F.count("*").alias("copies"))
    keyed = per_value.groupBy(*key).agg(
        F.sum("copies").alias("n_rows"),
        F.count("value").alias("n_distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return keyed.where(F.col("n_rows") > 1)


def late_filed(raw: DataFrame) -> DataFrame:
    """Rows with a real date whose calendar year differs from the year of their file."""
    date = parse_day("obs_date")
    return raw.select(
        "station_id", "file_year", date.alias("date"), "element", "raw_value", "loaded_at"
    ).where(F.col("date").isNotNull() & (F.year("date") != F.col("file_year")))


def station_summary(raw: DataFrame) -> DataFrame:
    """Per station code: n_rows, first_year and last_year of its files."""
    return raw.groupBy("station_id").agg(
        F.count("*").alias("n_rows"),
        F.min("file_year").alias("first_year"),
        F.max("file_year").alias("last_year"),
    )


def catalogue_status(classified_lines: DataFrame) -> DataFrame:
    """Per station code of the catalogue: number of distinct good lines and of bad lines."""
    return classified_lines.groupBy("station_id").agg(
        F.count_if(F.col("reason").isNull()).alias("n_good"),
        F.count_if(F.col("reason").isNotNull()).alias("n_bad"),
    )


def uncatalogued_reason():
    """'ambiguous', 'bad line' or 'absent' from catalogue_status columns (nulls: absent)."""
    good = F.coalesce(F.col("n_good"), F.lit(0))
    bad = F.coalesce(F.col("n_bad"), F.lit(0))
    return F.when(good > 1, F.lit("ambiguous")).when((good == 0) & (bad > 0), F.lit("bad line")).otherwise(
        F.lit("absent")
    )


def element_inventory(typed: DataFrame) -> DataFrame:
    """Per station and element: first and last file year, distinct years, non-null values."""
    return typed.groupBy("station_id", "element").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").alias("n_years"),
        F.count("value").alias("n_values"),
    )


def delivery_lag_hours(raw: DataFrame) -> DataFrame:
    """file_year and lag_hours = loaded_at − midnight UTC of the reading's day, for dated rows."""
    date = parse_day("obs_date")
    day_start_micros = F.unix_date(date).cast("long") * F.lit(86_400_000_000)
    lag = (F.unix_micros("loaded_at") - day_start_micros).cast("double") / F.lit(3_600_000_000.0)
    return raw.select("file_year", lag.alias("lag_hours")).where(F.col("lag_hours").isNotNull())
