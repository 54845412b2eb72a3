"""The fixed-width station catalogue.

Layout by character position (1-based, inclusive): station code 1-11, latitude 13-20,
longitude 22-30, elevation 32-37 (-999.9 means unknown), name 42-71. A line is good
when it has at least 71 characters and the three numeric fields read as decimal
numbers. Exactly repeated lines count once. A code that appears on more than one
distinct good line is ambiguous and is left out; a catalogued station has exactly one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.functions.parsing import DECIMAL_PATTERN, fixed_field, parse_decimal

# Character positions (first, last), 1-based and inclusive.
STATION_LAYOUT = {
    "station_id": (1, 11),
    "lat": (13, 20),
    "lon": (22, 30),
    "elev": (32, 37),
    "name": (42, 71),
}
MIN_LINE_LENGTH = 71
STATION_COLUMNS = ["station_id", "lat", "lon", "elev", "name"]


def load_station_lines(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue lines as a one-column table `line`, from Parquet or from plain text."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("line")
    return spark.read.text(path).select(F.col("value").alias("line"))


def _field(name: str) -> F.Column:
    first, last = STATION_LAYOUT[name]
    return fixed_field("line", first, last)


def _bad_reason() -> F.Column:
    """Why a line is bad, or null for a good line."""
    return (
        F.when(F.length("line") < MIN_LINE_LENGTH, F.lit("short line"))
        .when(~_field("lat").rlike(DECIMAL_PATTERN), F.lit("latitude is not a number"))
        .when(~_field("lon").rlike(DECIMAL_PATTERN), F.lit("longitude is not a number"))
        .when(~_field("elev").rlike(DECIMAL_PATTERN), F.lit("elevation is not a number"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with their station code, parsed fields and `reason` (null when good)."""
    return lines.select("line").distinct().select(
        "line",
        _field("station_id").alias("station_id"),
        _bad_reason().alias("reason"),
        parse_decimal(_field("lat")).alias("lat"),
        parse_decimal(_field("lon")).alias("lon"),
        parse_decimal(_field("elev")).alias("elev"),
        _field("name").alias("name"),
    )


def parse_catalogue(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed station table: one row per catalogued station.

    With `strict=True` the job fails on a bad line, naming it, instead of skipping it.
    """
    classified = classify_lines(lines)
    if strict:
        classified = classified.withColumn(
            "reason",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("bad catalogue line ("), F.col("reason"), F.lit("): "), F.col("line"))),
            ),
        )
    good = classified.where(F.col("reason").isNull())
    per_station = good.groupBy("station_id").agg(
        F.count("*").alias("n_lines"),
        F.min(F.struct("lat", "lon", "elev", "name")).alias("s"),
    )
    return per_station.where(F.col("n_lines") == 1).select("station_id", "s.lat", "s.lon", "s.elev", "s.name")


def catalogue_problems(lines: DataFrame) -> DataFrame:
    """Bad lines with their reason, and ambiguous station codes with their lines.

    Columns: station_id, line, reason ('ambiguous' or why the line is bad).
    """
    classified = classify_lines(lines)
    bad = classified.where(F.col("reason").isNotNull()).select("station_id", "line", "reason")
    good = classified.where(F.col("reason").isNull())
    ambiguous_ids = good.groupBy("station_id").count().where(F.col("count") > 1).select("station_id")
    ambiguous = good.join(ambiguous_ids, "station_id", "left_semi").select(
        "station_id", "line", F.lit("ambiguous").alias("reason")
    )
    return bad.unionByName(ambiguous)


def read_stations(spark: SparkSession, path: str, on_error: str = "drop") -> DataFrame:
    """Load and parse a station catalogue in one call. `on_error="drop"` skips bad lines;
    `on_error="fail"` fails the job on the first bad line, naming it."""
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    return parse_catalogue(load_station_lines(spark, path), strict=on_error == "fail")
