"""A deterministic cap on readings per element-year.

Readings of each element and year are ordered by station, then date, then value (nulls
first) and the first n are kept. A window over a whole element-year would put it in a
single task, so the cut is found on counts instead: cumulative counts per station
locate the one station that straddles the cut, cumulative counts per day of that
station locate the one day, and only the rows of that station-day are ranked. The
window over stations holds one row per station, never the readings themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small, shared_folder

CAP_COLUMNS = ["station_id", "year", "date", "element", "value"]
GROUP = ["element", "year"]


def _cumulative_before(df: DataFrame, partition: list[str], order: list, count: str) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("before", F.coalesce(F.sum(count).over(w), F.lit(0)))


def cap_rows(typed: DataFrame, n: int, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """At most `n` readings per element and year; groups of n or fewer are kept whole.

    The readings are scanned three times: for the per-station counts, for the stations
    kept whole and for the stations that straddle the cut. The per-station plan and the
    straddling stations' rows (at most one station per element-year) are checkpointed to
    the shared folder, so the finer cuts work from those instead of the readings.
    """
    spark = typed.sparkSession
    shared_folder(spark)
    rows = typed.select(*CAP_COLUMNS)
    # Per station: keep all, drop all, or cut inside the station.
    per_station = rows.groupBy(*GROUP, "station_id").agg(F.count("*").alias("cnt"))
    per_station = _cumulative_before(per_station, GROUP, [F.col("station_id").asc_nulls_first()], "cnt")
    plan = per_station.select(
        *GROUP, "station_id",
        F.when(F.col("before") + F.col("cnt") <= n, F.lit("all"))
        .when(F.col("before") >= n, F.lit("none"))
        .otherwise(F.lit("cut")).alias("keep"),
        (F.lit(n) - F.col("before")).alias("room"),
    ).where(F.col("keep") != "none").checkpoint()
    whole = rows.join(broadcast_if_small(plan.where(F.col("keep") == "all").drop("keep", "room"), max_broadcast_rows),
                      [*GROUP, "station_id"], "inner").select(*CAP_COLUMNS)

    # Inside the straddling station (at most one per element-year): the same on days.
    straddling = plan.where(F.col("keep") == "cut").drop("keep")
    cut = rows.join(broadcast_if_small(straddling, max_broadcast_rows), [*GROUP, "station_id"], "inner").checkpoint()
    per_day = cut.groupBy(*GROUP, "station_id", "date", "room").agg(F.count("*").alias("cnt"))
    per_day = _cumulative_before(per_day, [*GROUP, "station_id"], [F.col("date").asc_nulls_first()], "cnt")
    per_day = per_day.select(
        *GROUP, "station_id", "date",
        F.when(F.col("before") + F.col("cnt") <= F.col("room"), F.lit("all"))
        .when(F.col("before") >= F.col("room"), F.lit("none"))
        .otherwise(F.lit("cut")).alias("keep"),
        (F.col("room") - F.col("before")).alias("day_room"),
    ).where(F.col("keep") != "none")
    on = [*GROUP, "station_id", "date"]
    day_plan = per_day.select(*[F.col(c).alias(f"p_{c}") for c in on], "keep", "day_room")
    # Null dates are a day of their own (they sort first), so match them null-safely.
    cond = [F.col(c).eqNullSafe(F.col(f"p_{c}")) for c in on]
    cut_tagged = cut.drop("room").join(day_plan, cond, "inner").select(*CAP_COLUMNS, "keep", "day_room")
    whole_days = cut_tagged.where(F.col("keep") == "all").select(*CAP_COLUMNS)

    # Inside the straddling day (at most one per element-year): rank its rows by value.
    edge = cut_tagged.where(F.col("keep") == "cut")
    w = Window.partitionBy(*GROUP, "station_id", "date").orderBy(F.col("value").asc_nulls_first())
    edge_rows = edge.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("day_room"))
    return whole.unionByName(whole_days).unionByName(edge_rows.select(*CAP_COLUMNS))
