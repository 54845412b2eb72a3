"""CSV export for mapping and spreadsheet tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What the CSV reader gives for an empty text in quotes, to tell it from an empty field.
QUOTED_EMPTY = "\x00"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with a header line, replacing the folder's earlier contents.

    Nulls are written as empty fields, empty texts as a pair of quotes, and blanks around a text
    are kept. With `partition_by`, one sub-folder per value (`<column>=<value>`) holds the rows of
    that value; Spark has one folder for both null and empty values.
    """
    writer = df.write.mode("overwrite").option("header", True).option("nullValue", "").option("emptyValue", '""')
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read back a folder written by `write_csv` with the given schema; partition
    columns come from the folder names."""
    rows = spark.read.schema(schema).option("header", True).option("emptyValue", QUOTED_EMPTY).csv(path)
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    return rows.withColumns({c: F.when(F.col(c) == QUOTED_EMPTY, "").otherwise(F.col(c)) for c in texts}) if texts else rows
