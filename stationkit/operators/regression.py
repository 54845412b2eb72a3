"""Seasonal least-squares fits: value ≈ coef_sin·sin(2π·doy/365) + coef_cos·cos(…) + intercept.

The unregularised fit has a closed form in population variances and covariances, so a
fit per group is a single grouped aggregation whose buffers are partial-aggregated on
the map side (it matches MLlib's LinearRegression to rounding). With features s and c,
value y and V the population (co)variance:

    det      = Vss·Vcc − Vsc²
    coef_sin = (Vsy·Vcc − Vcy·Vsc) / det
    coef_cos = (Vcy·Vss − Vsy·Vsc) / det
    intercept = ȳ − coef_sin·s̄ − coef_cos·c̄
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.functions.seasonal import seasonal_cos, seasonal_sin
from stationkit.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

MIN_DISTINCT_DAYS = 3
BITS = 62
FIT_COLUMNS = ["n", "coef_sin", "coef_cos", "intercept"]


def seasonal_features(df: DataFrame, date: str = "date") -> DataFrame:
    """Add doy (day of year, 1-366) and its seasonal terms s and c."""
    doy = F.dayofyear(F.col(date))
    return df.withColumn("doy", doy).withColumn("s", seasonal_sin(F.col("doy"))).withColumn(
        "c", seasonal_cos(F.col("doy"))
    )


def fit_aggregates(y: Column, s: Column, c: Column, doy: Column, prefix: str = "") -> list[Column]:
    """The aggregate buffers of one fit; rows where y is null are ignored."""
    keep = y.isNotNull()
    sv, cv = F.when(keep, s), F.when(keep, c)
    # The days of the year that occur, as bits of a few long numbers.
    days = F.lit(0)
    for word in range(-(-367 // BITS)):
        bit = F.when(keep & (F.floor(doy / BITS) == word), F.call_function("shiftleft", F.lit(1).cast("long"), doy % BITS))
        days = days + F.coalesce(F.bit_count(F.bit_or(bit)), F.lit(0))
    return [
        F.count(y).alias(f"{prefix}n"),
        days.alias(f"{prefix}days"),
        F.var_pop(sv).alias(f"{prefix}vss"),
        F.var_pop(cv).alias(f"{prefix}vcc"),
        F.covar_pop(sv, cv).alias(f"{prefix}vsc"),
        F.covar_pop(sv, y).alias(f"{prefix}vsy"),
        F.covar_pop(cv, y).alias(f"{prefix}vcy"),
        F.avg(y).alias(f"{prefix}my"),
        F.avg(sv).alias(f"{prefix}ms"),
        F.avg(cv).alias(f"{prefix}mc"),
    ]


def fit_columns(prefix: str = "", out_prefix: str = "") -> list[Column]:
    """Coefficients from the buffers of `fit_aggregates`; null with fewer than three distinct days."""

    def p(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    det = p("vss") * p("vcc") - p("vsc") * p("vsc")
    ok = (p("days") >= MIN_DISTINCT_DAYS) & (det != 0)
    a = F.when(ok, (p("vsy") * p("vcc") - p("vcy") * p("vsc")) / det)
    b = F.when(ok, (p("vcy") * p("vss") - p("vsy") * p("vsc")) / det)
    i0 = F.when(ok, p("my") - a * p("ms") - b * p("mc"))
    return [
        p("n").alias(f"{out_prefix}n"),
        a.alias(f"{out_prefix}coef_sin"),
        b.alias(f"{out_prefix}coef_cos"),
        i0.alias(f"{out_prefix}intercept"),
    ]


def fit_seasonal(df: DataFrame, by: Sequence[str] = (), value: str = "value") -> DataFrame:
    """One fit per group of `by` (one global fit when empty): (by…, n, coef_sin, coef_cos, intercept).

    `df` needs `value` and `date`; rows with a null value or date are ignored.
    """
    rows = seasonal_features(df.where(F.col(value).isNotNull() & F.col("date").isNotNull()))
    agg = rows.groupBy(*by).agg(*fit_aggregates(F.col(value), F.col("s"), F.col("c"), F.col("doy")))
    return agg.select(*by, *fit_columns())


def amplitude(coef_sin: Column, coef_cos: Column, scale: float = 10.0) -> Column:
    """Seasonal amplitude √(coef_sin² + coef_cos²) in whole units."""
    return F.sqrt(coef_sin * coef_sin + coef_cos * coef_cos) / F.lit(scale)


def predict_seasonal(
    df: DataFrame, fit: DataFrame, by: Sequence[str] = (), max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Add doy and `predicted` from the fit of each row's group.

    A global fit is one row; its three coefficients are read once and applied as
    literals. Per-group fits are joined on the group key.
    """
    rows = seasonal_features(df)
    pred = F.col("coef_sin") * F.col("s") + F.col("coef_cos") * F.col("c") + F.col("intercept")
    if not by:
        coefs = fit.select("coef_sin", "coef_cos", "intercept").first()
        a, b, i0 = (F.lit(coefs[k]).cast("double") for k in ("coef_sin", "coef_cos", "intercept"))
        return rows.withColumn("predicted", a * F.col("s") + b * F.col("c") + i0).drop("s", "c")
    side = broadcast_if_small(fit.select(*by, "coef_sin", "coef_cos", "intercept"), max_broadcast_rows)
    joined = rows.join(side, list(by), "left")
    return joined.withColumn("predicted", pred).drop("s", "c", "coef_sin", "coef_cos", "intercept")


def evaluate_fit(predictions: DataFrame, value: str = "value", predicted: str = "predicted") -> DataFrame:
    """Fit quality over scored rows: n, rmse, mae and r2 (null when every value is equal)."""
    r = F.col(value) - F.col(predicted)
    agg = predictions.where(F.col(value).isNotNull() & F.col(predicted).isNotNull()).agg(
        F.count("*").alias("n"),
        F.avg(r * r).alias("mse"),
        F.avg(F.abs(r)).alias("mae"),
        F.sum(r * r).alias("ssr"),
        F.var_pop(value).alias("vy"),
    )
    sst = F.col("vy") * F.col("n")
    return agg.select(
        "n",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(sst > 0, F.lit(1.0) - F.col("ssr") / sst).alias("r2"),
    )
