"""Daily reading files: the declared schema, typed reading tables and ingestion.

A reading is one delivered row of one element at one station on one day. Raw text is
kept as delivered; typing adds `year` (the file the row came in), `date` and `value`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationkit.functions.parsing import parse_day, parse_decimal
from stationkit.sizing import open_partitions, path_exists

# Declared schema of the delivered reading files.
RAW_READING_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("file_year", T.IntegerType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("element", T.StringType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("mflag", T.StringType()),
        T.StructField("qflag", T.StringType()),
        T.StructField("sflag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_READING_SCHEMA.fields]

# Columns of a typed reading table, in order.
TYPED_COLUMNS = [
    "station_id", "year", "date", "element", "value",
    "mflag", "qflag", "sflag", "obs_time", "loaded_at",
]

# The ten years of the standard period comparison: 1972-76 against 2018-22.
PAST_YEARS = (1972, 1973, 1974, 1975, 1976)
PRESENT_YEARS = (2018, 2019, 2020, 2021, 2022)
PERIOD_YEARS = PAST_YEARS + PRESENT_YEARS


def load_raw_readings(spark: SparkSession, path: str, years: Iterable[int] | None = None) -> DataFrame:
    """Scan reading files with the declared schema, optionally only some file years.

    The year filter is a predicate on `file_year`, which becomes partition pruning on a
    table partitioned by year and row-group skipping on a plain Parquet file. The scan
    fails when the table lacks a declared column instead of silently reading nulls; that is
    judged by one file, and `require_columns` looks at all of them.
    """
    present = set(spark.read.parquet(path).columns)
    missing = [c for c in RAW_COLUMNS if c not in present]
    if missing:
        raise ValueError(f"reading files at {path} lack declared columns: {missing}")
    df = spark.read.schema(RAW_READING_SCHEMA).parquet(path)
    if years is not None:
        df = df.where(F.col("file_year").isin([int(y) for y in years]))
    return df


def require_columns(spark: SparkSession, path: str) -> None:
    """Fail if any single reading file at `path` lacks a declared column.

    A column that a file lacks reads as null. So one scan counts the values per file, and only
    files without any value in some column are opened to look at their own schema.
    """
    raw = load_raw_readings(spark, path)
    per_file = raw.groupBy(F.col("_metadata.file_path").alias("file")).agg(*[F.count(c).alias(c) for c in RAW_COLUMNS])
    for row in per_file.where(F.least(*RAW_COLUMNS) == 0).toLocalIterator():
        present = set(spark.read.parquet(unquote(row["file"])).columns)
        missing = [c for c in RAW_COLUMNS if row[c] == 0 and c not in present]
        if missing:
            raise ValueError(f"reading file {row['file']} lacks declared columns: {missing}")


# Fields of a headerless daily observation CSV line, in order.
OBSERVATION_CSV_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("element", T.StringType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("mflag", T.StringType()),
        T.StructField("qflag", T.StringType()),
        T.StructField("sflag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
    ]
)
# A yearly observation file is named after its year, e.g. 1972.csv or 1972.csv.gz.
YEAR_FILE_PATTERN = r"^([0-9]{4})[.]csv([.]gz)?$"


def read_observations(spark: SparkSession, paths: str | Sequence[str], drop_flagged: bool = False) -> DataFrame:
    """Raw readings from headerless daily observation CSV files, in the columns of the
    reading table.

    `file_year` is the year in the file name (`<year>.csv`), or the year of the row's own
    date for files not named after a year; `loaded_at` is the file's modification time.
    Every field is read as text, so nothing is lost to parsing here; lines with fewer
    fields get nulls. With `drop_flagged`, rows with a quality flag are left out.
    """
    df = spark.read.schema(OBSERVATION_CSV_SCHEMA).option("header", False).option("mode", "PERMISSIVE").csv(
        [paths] if isinstance(paths, str) else list(paths)
    )
    named = F.regexp_extract(F.col("_metadata.file_name"), YEAR_FILE_PATTERN, 1)
    file_year = F.coalesce(F.when(named != "", named.cast("int")), F.year(parse_day("obs_date")))
    raw = df.select(
        F.trim("station_id").alias("station_id"),
        file_year.alias("file_year"),
        "obs_date", "element", "raw_value",
        *[F.when(F.trim(c) != "", F.col(c)).alias(c) for c in ("mflag", "qflag", "sflag", "obs_time")],
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )
    if drop_flagged:
        raw = raw.where(F.col("qflag").isNull())
    return raw


def read_years(
    spark: SparkSession, roots: str | Sequence[str], years: Iterable[int], drop_flagged: bool = False
) -> DataFrame:
    """Typed readings of the chosen `<year>.csv` or `<year>.csv.gz` files from one or more
    folders, in one scan; each row's year is the year of its file. A year without a file gives
    no rows; a folder with none of the years is an error."""
    folders = [roots] if isinstance(roots, str) else list(roots)
    names = ",".join(f"{int(y)}.csv,{int(y)}.csv.gz" for y in years)
    paths = [f"{root.rstrip('/')}/{{{names}}}" for root in folders]
    return typed_readings(read_observations(spark, paths, drop_flagged))


def typed_readings(raw: DataFrame) -> DataFrame:
    """Type raw rows: year from the file, date from `yyyyMMdd`, value from the trimmed text.

    No row is dropped or added; unparsable dates and values become null and the
    sentinel -9999 stays a number.
    """
    return raw.select(
        "station_id",
        F.col("file_year").alias("year"),
        parse_day("obs_date").alias("date"),
        "element",
        parse_decimal("raw_value").alias("value"),
        "mflag", "qflag", "sflag", "obs_time", "loaded_at",
    )


def read_year_files(spark: SparkSession, path: str, years: Iterable[int] = PERIOD_YEARS) -> DataFrame:
    """Typed readings of the chosen yearly files; each row keeps the year of its file."""
    return typed_readings(load_raw_readings(spark, path, years))


def with_validity(typed: DataFrame) -> DataFrame:
    """Add `valid`: true when both date and value parsed."""
    return typed.withColumn("valid", F.col("date").isNotNull() & F.col("value").isNotNull())


def ingest_readings(typed: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write typed rows as a table partitioned by year, and invalid rows to a quarantine table.

    Only the years present in `typed` are replaced, in both tables, so a rerun for some
    years leaves and reads none of the others. Returns the written table.
    """
    spark = typed.sparkSession

    def replace_years(rows: DataFrame, path: str) -> None:
        with open_partitions(spark):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)

    first_run = not path_exists(spark, table_path) and not path_exists(spark, quarantine_path)
    replace_years(with_validity(typed), table_path)
    invalid = spark.read.parquet(table_path).where(F.col("year").isNotNull() & ~F.col("valid"))
    if first_run:  # all years are of this run, and none has been corrected
        replace_years(invalid, quarantine_path)
    else:
        years = [r["year"] for r in typed.select("year").distinct().collect()]  # bounded by the calendar
        invalid = invalid.where(F.col("year").isin(years))
        replace_years(invalid, quarantine_path)
        clean = set(years) - {r["year"] for r in invalid.select("year").distinct().collect()}
        for year in sorted(clean):
            partition = f"{quarantine_path.rstrip('/')}/year={year}"
            if path_exists(spark, partition):  # rows of an earlier run that have been corrected
                invalid.drop("year").limit(0).write.mode("overwrite").parquet(partition)
    return spark.read.parquet(table_path).select(*TYPED_COLUMNS, "valid")


def quality_report_path(table_path: str) -> str:
    """Where the validation report of an ingested table lives: a folder beside it."""
    return f"{table_path.rstrip('/')}_quality_report"
