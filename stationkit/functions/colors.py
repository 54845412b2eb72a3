"""Colour scales for map tables, as Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RED = "#FF0000"
GREEN = "#00FF00"
BLUE = "#0000FF"


def _rgb(hex_color: str) -> tuple[int, int, int]:
    h = hex_color.lstrip("#")
    return int(h[0:2], 16), int(h[2:4], 16), int(h[4:6], 16)


def gradient_color(value: Column, stops: Sequence[tuple[float, str]]) -> Column:
    """Colour of `value` on a piecewise-linear RGB gradient.

    `stops` are (position, "#RRGGBB") pairs in any order. Between neighbouring stops each
    channel is interpolated linearly and rounded half up; beyond the end stops the end
    colour is used. A single stop gives a constant colour. Null values give null.
    The result is upper-case hex, e.g. "#7F8000".
    """
    ordered = sorted((float(p), _rgb(c)) for p, c in stops)
    if not ordered:
        raise ValueError("a colour scale needs at least one stop")
    x = value.cast("double")

    def channel(i: int) -> Column:
        first_pos, first_rgb = ordered[0]
        last_pos, last_rgb = ordered[-1]
        expr = F.when(x <= F.lit(first_pos), F.lit(float(first_rgb[i])))
        for (p0, c0), (p1, c1) in zip(ordered, ordered[1:]):
            if p1 == p0:
                continue
            frac = (x - F.lit(p0)) / F.lit(p1 - p0)
            expr = expr.when(x <= F.lit(p1), F.lit(float(c0[i])) + frac * F.lit(float(c1[i] - c0[i])))
        expr = expr.otherwise(F.lit(float(last_rgb[i])))
        return F.floor(expr + F.lit(0.5)).cast("int")

    return F.when(
        x.isNotNull(),
        F.format_string("#%02X%02X%02X", channel(0), channel(1), channel(2)),
    )
