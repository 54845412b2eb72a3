"""stationkit: weather-station climate analytics on Spark.

Daily station readings and a fixed-width station catalogue go in; comparisons of
temperature, diurnal range and precipitation between years or multi-year periods,
distributions, map tables, quality reports, clusters and seasonal fits come out.
Every operator takes and returns DataFrames, so plans stay lazy and Catalyst
decides the physical strategy.
"""

__version__ = "0.1.0"
