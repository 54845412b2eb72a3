"""Seasonal terms of a day of year."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_CYCLE = 365


def seasonal_sin(doy: Column, period: int = DAYS_PER_CYCLE) -> Column:
    """sin(2π·doy/period), with floating-point division."""
    return F.sin(F.lit(2.0 * math.pi) * doy.cast("double") / F.lit(float(period)))


def seasonal_cos(doy: Column, period: int = DAYS_PER_CYCLE) -> Column:
    """cos(2π·doy/period), with floating-point division."""
    return F.cos(F.lit(2.0 * math.pi) * doy.cast("double") / F.lit(float(period)))
