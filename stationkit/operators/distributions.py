"""Distributions of per-station values: histograms, bands, threshold and sign counts.

Every result is one aggregation: all bins or bands are conditional counts in a single
pass, then unpivoted into rows, instead of one job per bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Bound = float | None


def in_interval(x: Column, lo: Bound, hi: Bound, closed: str = "neither") -> Column:
    """Range predicate; a None bound is unbounded. `closed` is neither, left, right or both.

    Unlike `between`, the default is open at both ends.
    """
    if closed not in ("neither", "left", "right", "both"):
        raise ValueError(f"closed must be neither, left, right or both, not {closed!r}")
    cond = x.isNotNull()
    if lo is not None:
        cond = cond & ((x >= F.lit(float(lo))) if closed in ("left", "both") else (x > F.lit(float(lo))))
    if hi is not None:
        cond = cond & ((x <= F.lit(float(hi))) if closed in ("right", "both") else (x < F.lit(float(hi))))
    return cond


def below_threshold(df: DataFrame, column: str, limit: float) -> DataFrame:
    """Rows whose column is strictly below the limit; nulls never qualify."""
    return df.where(F.col(column) < F.lit(float(limit)))


def even_bins(start: float, width: float, count: int) -> list[tuple[Bound, Bound]]:
    """`count` consecutive bins of equal width from `start`."""
    return [(start + width * i, start + width * (i + 1)) for i in range(count)]


def compare_histogram(
    df: DataFrame,
    bins: Sequence[tuple[Bound, Bound]],
    closed: str = "neither",
    columns: Sequence[str] = ("past", "present"),
) -> DataFrame:
    """Station counts per bin for each value column: (bin, lo, hi, n_<column>...).

    Bins may be uneven or overlap; a None bound is unbounded; empty bins show 0.
    """
    aggs = []
    for i, (lo, hi) in enumerate(bins):
        for c in columns:
            aggs.append(F.count_if(in_interval(F.col(c), lo, hi, closed)).alias(f"b{i}_{c}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).alias("bin"),
            F.lit(lo).cast("double").alias("lo"),
            F.lit(hi).cast("double").alias("hi"),
            *[F.col(f"b{i}_{c}").alias(f"n_{c}") for c in columns],
        )
        for i, (lo, hi) in enumerate(bins)
    ]
    return wide.select(F.inline(F.array(*rows)))


def band_counts(
    df: DataFrame, low: float, high: float, columns: Sequence[str] = ("past", "present")
) -> DataFrame:
    """Three bands per value column: x ≤ low, low < x ≤ high, x > high. Nulls are in no band.

    One row per column, named by `period`.
    """
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs += [
            F.count_if(x <= F.lit(float(low))).alias(f"{c}_low"),
            F.count_if((x > F.lit(float(low))) & (x <= F.lit(float(high)))).alias(f"{c}_mid"),
            F.count_if(x > F.lit(float(high))).alias(f"{c}_high"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("period"),
            F.col(f"{c}_low").alias("n_low"),
            F.col(f"{c}_mid").alias("n_mid"),
            F.col(f"{c}_high").alias("n_high"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def band_label(x: Column, low: float, high: float) -> Column:
    """Band of a value: 'low' (x ≤ low), 'mid' (low < x < high), 'high' (x ≥ high); null for null."""
    return (
        F.when(x <= F.lit(float(low)), F.lit("low"))
        .when(x < F.lit(float(high)), F.lit("mid"))
        .when(x >= F.lit(float(high)), F.lit("high"))
    )


def direction_counts(
    df: DataFrame, by: Sequence[str] = ("metric",), delta: str = "delta", extra: Sequence[Column] = ()
) -> DataFrame:
    """Stations by sign of change: n_stations, n_increase, n_decrease, n_unchanged.

    A null change counts only in n_stations. `extra` aggregates ride along in the same pass.
    """
    d = F.col(delta)
    return df.groupBy(*by).agg(
        F.count("*").alias("n_stations"),
        F.count_if(d > 0).alias("n_increase"),
        F.count_if(d < 0).alias("n_decrease"),
        F.count_if(d == 0).alias("n_unchanged"),
        *extra,
    )


def metric_direction_counts(df: DataFrame, metrics: Sequence[str], delta: str = "delta") -> DataFrame:
    """`direction_counts` with one row for each of `metrics`, of zeros where `df` has none."""
    d = F.col(delta)
    tests = {"n_stations": F.lit(True), "n_increase": d > 0, "n_decrease": d < 0, "n_unchanged": d == 0}
    wide = df.agg(*[
        F.count_if((F.col("metric") == m) & test).alias(f"{m}_{name}") for m in metrics for name, test in tests.items()
    ])
    rows = [F.struct(F.lit(m).alias("metric"), *[F.col(f"{m}_{name}").alias(name) for name in tests]) for m in metrics]
    return wide.select(F.inline(F.array(*rows)))


def threshold_counts(df: DataFrame, limit: float, columns: Sequence[str] = ("past", "present")) -> DataFrame:
    """Stations strictly below `limit` per value column: (period, n_below)."""
    wide = df.agg(*[F.count_if(F.col(c) < F.lit(float(limit))).alias(c) for c in columns])
    rows = [F.struct(F.lit(c).alias("period"), F.col(c).alias("n_below")) for c in columns]
    return wide.select(F.inline(F.array(*rows)))


def approx_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group: (by…, q, n, <value>_q), rank error about n/accuracy.

    Groups with no non-null value give no rows.
    """
    grouped = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, list(qs), accuracy).alias("qv"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("qv").alias("v"))
    return grouped.select(*by, "n", F.inline(pairs)).select(*by, "q", "n", F.col("v").alias(f"{value}_q"))
