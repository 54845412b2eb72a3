"""What a task holds doesn't grow with the table: partitioned tables are written without sorting,
and rows are dealt to tasks before they are grouped. All readings here are made up for the tests."""

import pyarrow as pa
import pytest
from conftest import raw_frame
from pyspark.sql import DataFrameWriter

from stationkit.operators import neighbours, quality
from stationkit.plans import table_jobs
from stationkit.sizing import spread
from stationkit.sources.readings import typed_readings

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _readings(spark):
    rows = [(s, y, f"{y}0101", e, str(v)) for s in "AB" for y in (2020, 2021, 2022) for e in ("TMAX", "TMIN") for v in (1, 1, 2)]
    return raw_frame(spark, rows)


@pytest.fixture
def partitioned_writes(spark, monkeypatch):
    """For each write of a partitioned table, how many files a task may keep open."""
    seen, partition, write = [], DataFrameWriter.partitionBy, DataFrameWriter.parquet

    def by(self, *columns):
        self.partitioned = True
        return partition(self, *columns)

    def watched(self, path, *args, **kwargs):
        if getattr(self, "partitioned", False):
            seen.append(int(spark.conf.get(SETTING)))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", by)
    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(SETTING)
    yield seen
    assert seen and min(seen) > 3
    assert spark.conf.get(SETTING) == before


def test_readings_are_ingested_without_sorting(spark, scratch_dir, partitioned_writes):
    _readings(spark).write.parquet(f"{scratch_dir}/daily_readings.parquet")
    counts = table_jobs.ingest_daily_readings(spark, scratch_dir).groupBy("year").count().collect()
    assert sorted(map(tuple, counts)) == [(y, 12) for y in (2020, 2021, 2022)]


def test_paired_days_are_written_without_sorting(spark, scratch_dir, partitioned_writes):
    _readings(spark).write.parquet(f"{scratch_dir}/daily_readings.parquet")
    counts = table_jobs.paired_days(spark, scratch_dir).groupBy("year").count().collect()
    assert sorted(map(tuple, counts)) == [(y, 18) for y in (2020, 2021, 2022)]


def test_rows_are_dealt_to_tasks_once(spark, monkeypatch):
    assert spread(spark.range(25), "id", rows=10).rdd.getNumPartitions() == 3
    monkeypatch.setattr(quality, "spread", lambda df, *keys: df.repartition(3, *keys))
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
    assert shuffles(quality.duplicate_station_days(typed_readings(_readings(spark)))) == 1
    assert shuffles(quality.quality_report(_readings(spark))) == 3  # station-days, stations, years


def test_a_stations_values_reach_its_neighbours_as_one_row(spark, monkeypatch):
    def rows_received(km):  # in place of the medians
        def run(series):
            row = {"station_id": "A", "element": "TMAX", "day": 0, "t": 0.0, "anomaly": 0.0, "n_neighbours": series.num_rows, "expected": 0.0}
            return pa.Table.from_pylist([row], pa.schema([
                ("station_id", pa.string()), ("element", pa.string()), ("day", pa.int32()), ("t", pa.float64()),
                ("anomaly", pa.float64()), ("n_neighbours", pa.int64()), ("expected", pa.float64()),
            ]))

        return run

    monkeypatch.setattr(neighbours, "_medians", rows_received)
    stations = spark.createDataFrame([("A", 10.0, 10.0), ("B", 10.1, 10.1)], "station_id string, lat double, lon double")
    values = spark.range(100).selectExpr(
        "explode(array('A', 'B')) as station_id", "'TMAX' as element", f"date_from_unix_date(cast({neighbours.TIMES} + id as int)) as date",
        "1D as t", "1D as anomaly",
    )
    assert [r.n_neighbours for r in neighbours.neighbour_medians(values, stations).collect()] == [2]
