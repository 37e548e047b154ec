"""The per-area-day feature table behind day-type classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.operators.context import WEATHER_VARS, day_weather_means, yearly_socio_means

DAY_FEATURES = [
    "prev_day_consumption",
    "airtemperature",
    "relativehumidity",
    "windspeed",
    "population",
    "peopleperhousehold",
]


def day_feature_table(profile: DataFrame, weather: DataFrame, socio: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled area-days with yesterday's total, the day's weather means and that year's demographics.

    ``profile`` must carry ``daily_consumption`` per area-day. Yesterday is the
    previous calendar day: an equi-join on a shifted date, so rows stay
    partitioned by area and date and no per-area window is needed.
    """
    yesterday = profile.select(
        "postalcode",
        F.date_add("date", 1).alias("date"),
        F.col("daily_consumption").alias("prev_day_consumption"),
    )
    return (
        labels.join(yesterday, ["postalcode", "date"], "left")
        .join(day_weather_means(weather), ["postalcode", "date"], "left")
        .withColumn("year", F.year("date"))
        .join(yearly_socio_means(socio), ["postalcode", "year"], "left")
        .select("postalcode", "date", "prev_day_consumption", *WEATHER_VARS, "population", "peopleperhousehold", "cluster")
    )
