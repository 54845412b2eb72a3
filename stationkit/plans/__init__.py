"""End-to-end analyses: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` is a folder holding `daily_readings.parquet`, `station_lines.parquet` and
`precip_grid.parquet`. Beside each analysis sits its reference SQL, written for DuckDB
over views of the same names, which the test suite compares against.
"""
