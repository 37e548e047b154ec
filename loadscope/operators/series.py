"""Per-area hourly series for forecasting: complete rows, numbering, scaling, windows.

A series holds one row per area-hour, so a per-area window partition is bounded
by the calendar (8,784 hours a year) whatever the number of meters; modelling
further caps it at the earliest ``max_rows`` complete rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.operators.context import WEATHER_VARS, hourly_weather_means, population_of_year
from loadscope.operators.readings import area_hour_consumption

SERIES_FEATURES = ["airtemperature", "relativehumidity", "windspeed", "population"]
SERIES_TARGET = "consumption"
SERIES_COLUMNS = [*SERIES_FEATURES, SERIES_TARGET]


def complete_hourly_rows(current: DataFrame, weather: DataFrame, socio: DataFrame, year: int = 2024) -> DataFrame:
    """Area-hours with consumption, the hour's weather means and the year's population all present."""
    hourly = area_hour_consumption(current).select("postalcode", "hour", "consumption")
    rows = hourly.join(hourly_weather_means(weather), ["postalcode", "hour"], "inner").join(
        population_of_year(socio, year), "postalcode", "inner"
    )
    present = F.lit(True)
    for c in ["consumption", *WEATHER_VARS, "population"]:
        present = present & F.col(c).isNotNull()
    return rows.where(present).select("postalcode", "hour", "consumption", *WEATHER_VARS, "population")


def number_rows(series: DataFrame, order: str = "hour", name: str = "rn") -> DataFrame:
    """Add the 1-based position of each row within its area by ``order``."""
    w = Window.partitionBy("postalcode").orderBy(order)
    return series.withColumn(name, F.row_number().over(w))


def first_rows(series: DataFrame, n: int | None = 1000, keep_number: bool = False) -> DataFrame:
    """Each area's earliest ``n`` rows by hour (Spark plans this as a per-group limit), or all rows if ``n`` is None."""
    out = number_rows(series)
    if n is not None:
        out = out.where(F.col("rn") <= n)
    return out if keep_number else out.drop("rn")


def series_statistics(series: DataFrame, columns: list[str] = SERIES_COLUMNS) -> DataFrame:
    """Per (area, column): rows, mean and population deviation (a deviation of 0 becomes 1)."""
    aggs = [F.count(F.lit(1)).cast("int").alias("rows")]
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    stats = series.groupBy("postalcode").agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.when(F.col(f"{c}__sd") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__sd")).alias("deviation"),
                )
                for c in columns
            ]
        )
    )
    return stats.select("postalcode", "rows", stacked).select("postalcode", "column_name", "rows", "mean", "deviation")


def wide_statistics(series: DataFrame, columns: list[str] = SERIES_COLUMNS) -> DataFrame:
    """Per area: ``<col>_mean`` and ``<col>_sd`` (population deviation, 0 becomes 1) side by side."""
    aggs = []
    for c in columns:
        sd = F.stddev_pop(c)
        aggs += [F.avg(c).alias(f"{c}_mean"), F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias(f"{c}_sd")]
    return series.groupBy("postalcode").agg(*aggs)


def window_counts(n: F.Column, lookback: int = 48, horizon: int = 96, test_share: float = 0.2, val_share: float = 0.2):
    """Window, test, train and validation counts for a series of ``n`` rows."""
    windows = F.greatest(n - lookback - horizon, F.lit(0))
    test = F.ceil(windows * F.lit(test_share)).cast("int")
    rest = windows - test
    train = F.floor(rest * F.lit(1 - val_share)).cast("int")
    return windows.cast("int"), test, train, (rest - train).cast("int")


def sliding_windows(
    numbered: DataFrame,
    features: list[str] = SERIES_FEATURES,
    target: str = SERIES_TARGET,
    lookback: int = 48,
    horizon: int = 96,
) -> DataFrame:
    """One row per origin with ``lookback`` input rows before it and ``horizon`` target rows from it.

    Origins are rows i = lookback .. n - horizon - 1 (0-based), giving
    max(0, n - lookback - horizon) windows; gaps in time are not bridged or
    rejected. ``numbered`` needs ``rn`` from :func:`number_rows`. Columns:
    postalcode, origin, rn, widx (0-based window index), n, x, y.
    """
    by_area = Window.partitionBy("postalcode").orderBy("rn")
    before = by_area.rowsBetween(-lookback, -1)
    ahead = by_area.rowsBetween(0, horizon - 1)
    whole = Window.partitionBy("postalcode")
    framed = numbered.select(
        "postalcode",
        "rn",
        F.col("hour").alias("origin"),
        F.count(F.lit(1)).over(whole).alias("n"),
        F.collect_list(F.array(*[F.col(c).cast("double") for c in features])).over(before).alias("x"),
        F.collect_list(F.col(target).cast("double")).over(ahead).alias("y"),
    )
    return framed.where(
        (F.col("rn") > lookback) & (F.col("rn") <= F.col("n") - horizon)
    ).select("postalcode", "origin", "rn", (F.col("rn") - lookback - 1).alias("widx"), "n", "x", "y")
