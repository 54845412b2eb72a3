"""Shared fixtures: a local Spark session, the test table folders and DuckDB views.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from stationkit.sources.readings import RAW_READING_SCHEMA

TABLES = ("daily_readings", "station_lines", "precip_grid", "station_precip_grid")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stationkit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("stationkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(root: str, sf: str) -> str:
    return os.path.join(root, f"sf{sf}")


@pytest.fixture(scope="session")
def duck_views(data_root):
    """One DuckDB connection per scale, with the tables as views."""
    import duckdb

    cons = {}

    def get(sf: str):
        if sf not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            folder = scale_dir(data_root, sf)
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
            cons[sf] = con
        return cons[sf]

    yield get
    for con in cons.values():
        con.close()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="stationkit-case-")


def ts(day: str, hour: int = 0) -> dt.datetime:
    return dt.datetime.strptime(day, "%Y%m%d").replace(hour=hour)


def raw_frame(spark, rows):
    """Raw readings from tuples (station_id, file_year, obs_date, element, raw_value,
    mflag, qflag, sflag, obs_time, loaded_at); short tuples are padded with nulls and a
    fixed delivery time."""
    full = []
    for r in rows:
        r = tuple(r)
        pad = (None, None, None, None, dt.datetime(2023, 1, 1))
        full.append(r + pad[len(r) - 5:] if len(r) < 10 else r)
    return spark.createDataFrame(full, RAW_READING_SCHEMA)


def catalogue_line(station_id: str, lat: float, lon: float, elev: float, name: str) -> str:
    """A catalogue line in the fixed-width layout (positions 1-11, 13-20, 22-30, 32-37, 42-71)."""
    return f"{station_id:<11} {lat:>8.4f} {lon:>9.4f} {elev:>6.1f}    {name:<30}"
