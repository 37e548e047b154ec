"""Jobs over meter readings alone: cleaning, hourly and daily roll-ups, profiles.

Each job takes a session and the folder holding the input tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
the tables registered as views; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.functions.profile import HOUR_COLS, SHARE_COLS
from loadscope.operators import readings as R
from loadscope.operators.labels import previous_day_totals
from loadscope.operators.series import number_rows
from loadscope.plans.sql_common import (
    AREA_HOUR_CTE,
    CURRENT_READINGS_CTE,
    HOUR_LIST_SQL,
    PROFILE_CTE,
    TOTAL_SQL,
    TRIM_CHARS_SQL,
    with_ctes,
)
from loadscope.sources.tables import meter_readings


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return R.current_readings(meter_readings(spark, folder))


def hourly_area_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly consumption per area with the number of distinct meters reporting."""
    return R.area_hour_consumption(_current(spark, folder)).select("postalcode", "hour", "consumption", "meters")


HOURLY_AREA_CONSUMPTION_SQL = with_ctes(
    CURRENT_READINGS_CTE, AREA_HOUR_CTE, body="SELECT postalcode, hour, consumption, meters FROM area_hour"
)


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw reading with its wall-clock date, hour of day and year."""
    return R.readings_calendar(meter_readings(spark, folder))


CALENDAR_PARTS_SQL = """
SELECT meter_id, time, received_at, CAST(time AS DATE) AS date,
       CAST(hour(time) AS INTEGER) AS hour, CAST(year(time) AS INTEGER) AS year
FROM meter_readings"""


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per area-day with its 24 hourly sums."""
    return R.area_day_profile(_current(spark, folder))


HOURLY_PROFILE_SQL = with_ctes(
    CURRENT_READINGS_CTE, PROFILE_CTE, body=f"SELECT postalcode, date, {HOUR_LIST_SQL} FROM profile"
)


def profile_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each area-day's hourly sums as shares of its signed total."""
    return R.profile_shares(R.area_day_profile(_current(spark, folder)))


PROFILE_SHARES_SQL = with_ctes(
    CURRENT_READINGS_CTE,
    PROFILE_CTE,
    body=f"""SELECT postalcode, date, ({TOTAL_SQL}) AS total,
       {", ".join(f"CASE WHEN ({TOTAL_SQL}) <> 0 THEN h{h:02d} / ({TOTAL_SQL}) END AS s{h:02d}" for h in range(24))}
FROM profile""",
)


def daily_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Total consumption per area and day."""
    return R.daily_consumption(_current(spark, folder))


DAILY_CONSUMPTION_SQL = with_ctes(
    CURRENT_READINGS_CTE,
    body="""SELECT postalcode, CAST(time AS DATE) AS date, coalesce(sum(consumption), 0.0) AS daily_consumption
FROM cur GROUP BY 1, 2""",
)


def mean_area_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 24-hour consumption curve of each area over its days."""
    profile = R.area_day_profile(_current(spark, folder))
    return profile.groupBy("postalcode").agg(
        F.count(F.lit(1)).alias("days"), *[F.avg(h).alias(h) for h in HOUR_COLS]
    )


MEAN_AREA_PROFILE_SQL = with_ctes(
    CURRENT_READINGS_CTE,
    PROFILE_CTE,
    body=f"""SELECT postalcode, count(*) AS days, {", ".join(f"avg(h{h:02d}) AS h{h:02d}" for h in range(24))}
FROM profile GROUP BY 1""",
)


def area_slice(spark: SparkSession, folder: str, code: str = "25001") -> DataFrame:
    """Hourly consumption rows of one area.

    Only meters that ever reported the area are deduplicated, with all their
    rows, so a correction that moves a meter to another area still counts.
    """
    wanted = code.strip(R.WHITESPACE)
    raw = meter_readings(spark, folder)
    meters = raw.where(R.trim_code("postalcode") == wanted).select("meter_id").distinct()
    hourly = R.area_hour_consumption(R.current_readings(raw.join(meters, "meter_id", "left_semi")))
    return hourly.where(F.col("postalcode") == wanted).select("postalcode", "hour", "consumption")


AREA_SLICE_SQL = with_ctes(
    CURRENT_READINGS_CTE,
    AREA_HOUR_CTE,
    body="SELECT postalcode, hour, consumption FROM area_hour WHERE postalcode = '25001'",
)


def readings_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per area and day, raw rows counted by defect."""
    return R.readings_quality(meter_readings(spark, folder))


READINGS_QUALITY_REPORT_SQL = f"""
WITH raw AS (
  SELECT trim(postalcode, {TRIM_CHARS_SQL}) AS postalcode, CAST(time AS DATE) AS date, *
  EXCLUDE (postalcode)
  FROM meter_readings
)
SELECT postalcode, date,
       count(*) AS raw_rows,
       count(*) - count(DISTINCT (meter_id, time, received_at)) AS repeats,
       count(DISTINCT (meter_id, time, received_at)) - count(DISTINCT (meter_id, time)) AS corrections,
       count(*) FILTER (WHERE received_at > time + INTERVAL 72 HOUR) AS late_rows,
       count(*) FILTER (WHERE consumption IS NULL OR isnan(consumption)) AS null_values
FROM raw GROUP BY 1, 2"""


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five raw readings in key order."""
    return R.preview(meter_readings(spark, folder), 5)


PREVIEW_SQL = """
SELECT meter_id, postalcode, time, consumption, sector, received_at
FROM meter_readings ORDER BY meter_id, time, received_at LIMIT 5"""


def previous_day(spark: SparkSession, folder: str) -> DataFrame:
    """Previous day's consumption per area, by row order and by calendar."""
    return previous_day_totals(R.daily_consumption(_current(spark, folder)))


PREVIOUS_DAY_SQL = with_ctes(
    CURRENT_READINGS_CTE,
    """
daily AS (
  SELECT postalcode, CAST(time AS DATE) AS date, coalesce(sum(consumption), 0.0) AS daily_consumption
  FROM cur GROUP BY 1, 2
)""",
    body="""SELECT d.postalcode, d.date, d.daily_consumption,
       lag(d.daily_consumption) OVER (PARTITION BY d.postalcode ORDER BY d.date) AS prev_row,
       p.daily_consumption AS prev_calendar
FROM daily d LEFT JOIN daily p ON p.postalcode = d.postalcode AND p.date = d.date - INTERVAL 1 DAY""",
)


def order_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's hourly rows numbered by time."""
    hourly = R.area_hour_consumption(_current(spark, folder)).select("postalcode", "hour", "consumption")
    return number_rows(hourly).select("postalcode", "hour", "consumption", F.col("rn").cast("int").alias("rn"))


ORDER_BY_TIME_SQL = with_ctes(
    CURRENT_READINGS_CTE,
    AREA_HOUR_CTE,
    body="""SELECT postalcode, hour, consumption,
       CAST(row_number() OVER (PARTITION BY postalcode ORDER BY hour) AS INTEGER) AS rn
FROM area_hour""",
)


SHARE_LIST = ", ".join(SHARE_COLS)
