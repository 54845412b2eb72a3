"""The command line runs an analysis in its own Spark process and writes the result."""

from __future__ import annotations

import os
import subprocess
import sys

from conftest import scale_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_command_line_writes_an_analysis(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "sizes")
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    done = subprocess.run(
        [sys.executable, "-m", "stationkit", "dataset_size", scale_dir(data_root, "0.001"), out],
        cwd=ROOT, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    rows = spark.read.parquet(out).collect()
    assert rows and {r.file_year for r in rows} >= {1972, 2022}
    listed = subprocess.run([sys.executable, "-m", "stationkit", "list"], cwd=ROOT, capture_output=True, text=True, timeout=120)
    assert "temperature_period_change" in listed.stdout.split()
