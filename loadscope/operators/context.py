"""Weather, demographic and postal-code context for the readings.

Context tables grow with the number of areas, not with the number of readings,
so their joins are small on one side. Join strategies are left to AQE, which
broadcasts a side only after measuring it against
``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.functions.timeparts import hour_start, parse_written_time
from loadscope.operators.readings import trim_code

WEATHER_VARS = ["airtemperature", "relativehumidity", "windspeed"]


def parsed_weather(weather: DataFrame) -> DataFrame:
    """Every weather row with ``time_text`` (raw) and ``time`` (written clock time or null)."""
    return weather.select(
        "postalcode",
        F.col("time").alias("time_text"),
        parse_written_time("time").alias("time"),
        *WEATHER_VARS,
    )


def daily_weather(weather: DataFrame) -> DataFrame:
    """Per (area, date): means of non-null values and distinct observed hours.

    Identical repeated rows count once; rows whose time cannot be read are dropped.
    """
    obs = parsed_weather(weather.dropDuplicates()).where(F.col("time").isNotNull())
    return obs.groupBy("postalcode", F.to_date("time").alias("date")).agg(
        *[F.avg(v).alias(v) for v in WEATHER_VARS],
        F.count_distinct(hour_start("time")).cast("int").alias("hours"),
    )


def day_weather_means(weather: DataFrame) -> DataFrame:
    """Per (area, date): means of the day's non-null values over all readable rows."""
    obs = parsed_weather(weather).where(F.col("time").isNotNull())
    return obs.groupBy("postalcode", F.to_date("time").alias("date")).agg(
        *[F.avg(v).alias(v) for v in WEATHER_VARS]
    )


def hourly_weather_means(weather: DataFrame) -> DataFrame:
    """Per (area, clock hour): means of non-null values over the hour's rows."""
    obs = parsed_weather(weather).where(F.col("time").isNotNull())
    return obs.groupBy("postalcode", hour_start("time").alias("hour")).agg(
        *[F.avg(v).alias(v) for v in WEATHER_VARS]
    )


def distinct_socio(socio: DataFrame) -> DataFrame:
    """Demographic rows with identical repeats removed."""
    return socio.dropDuplicates()


def yearly_socio_means(socio: DataFrame) -> DataFrame:
    """Per (area, year): mean population and household size over distinct rows."""
    return (
        distinct_socio(socio)
        .groupBy("postalcode", "year")
        .agg(F.avg("population").alias("population"), F.avg("peopleperhousehold").alias("peopleperhousehold"))
    )


def population_of_year(socio: DataFrame, year: int = 2024) -> DataFrame:
    """Per area: mean population over distinct rows of the given year."""
    return (
        distinct_socio(socio)
        .where(F.col("year") == year)
        .groupBy("postalcode")
        .agg(F.avg("population").alias("population"))
    )


def reading_areas(raw: DataFrame) -> DataFrame:
    """Distinct trimmed areas that appear in raw readings (null excluded).

    Each partition keeps its distinct areas before the shuffle, so the exchange
    carries at most (partitions x areas) rows however large the readings are.
    """
    return raw.select(trim_code("postalcode").alias("postalcode")).where(F.col("postalcode").isNotNull()).distinct()


def listed_codes(codes: DataFrame) -> DataFrame:
    """Distinct trimmed codes of the postal-code list."""
    return codes.select(trim_code("codpos").alias("postalcode")).where(F.col("postalcode").isNotNull()).distinct()


def listed_areas(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Areas with readings that are on the list of codes to model."""
    return reading_areas(raw).join(listed_codes(codes), "postalcode", "left_semi")


def area_coverage_gaps(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes in exactly one of the two sets: 'unlisted' (readings only) or 'no_data' (list only)."""
    areas = reading_areas(raw).withColumn("has_data", F.lit(True))
    listed = listed_codes(codes).withColumn("listed", F.lit(True))
    both = areas.join(listed, "postalcode", "full_outer")
    return both.where(F.col("has_data").isNull() | F.col("listed").isNull()).select(
        "postalcode",
        F.when(F.col("listed").isNull(), F.lit("unlisted")).otherwise(F.lit("no_data")).alias("status"),
    )
