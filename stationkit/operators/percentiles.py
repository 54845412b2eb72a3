"""Percentiles of daily values from small summaries that are stored once and merged for any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accuracy of a summary: ranks are off by about 0.3 % of the values. Up to this many values it
# holds them all.
SUMMARY_SIZE = 1600


def write_monthly_summaries(sound: DataFrame, path: str) -> DataFrame:
    """Write a quantile sketch of the values of every station, element and month to a new table.

    `sound` has readings with a date and a value. Returns station_id, element, month (its first
    day), year and summary; the table is partitioned by year.
    """
    summaries = sound.groupBy("station_id", "element", F.trunc("date", "month").alias("month")).agg(
        F.kll_sketch_agg_double("value", SUMMARY_SIZE).alias("summary")
    ).withColumn("year", F.year("month"))
    summaries.hint("rebalance", "year").write.partitionBy("year").parquet(path)
    return sound.sparkSession.read.schema(summaries.schema).parquet(path)


def summary_percentiles(summaries: DataFrame, period: Column, probabilities: Sequence[float]) -> DataFrame:
    """Approximate percentiles per station, element and `period`, merged from monthly summaries.

    Months with a null period are left out. Returns station_id, element, period, n (the exact number
    of values) and percentiles, an array in the order of `probabilities`.
    """
    merged = summaries.withColumn("period", period).where(F.col("period").isNotNull()).groupBy("station_id", "element", "period").agg(
        F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("summary")
    )
    return merged.select(
        "station_id", "element", "period", F.kll_sketch_get_n_double("summary").alias("n"),
        F.kll_sketch_get_quantile_double("summary", F.array(*[F.lit(float(p)) for p in probabilities])).alias("percentiles"),
    )
