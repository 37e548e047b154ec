"""Raw meter readings to current readings and their hourly and daily roll-ups.

A meter may deliver the same interval several times: exact repeats, and
corrections that arrive later with another value. The *current* reading of a
(meter, interval) is the one with the latest ``received_at``; copies count once.

Partitioning: raw rows are shuffled once, on ``meter_id``. That partitioning
satisfies both the dedup on (meter_id, time) and any per-meter roll-up on
(meter_id, ...), so the only other exchange in a roll-up carries partially
aggregated rows. Large tables get more partitions, so that the memory of a task
does not grow with them. A meter delivers a bounded number of intervals a year, so a
``meter_id`` partition cannot become a hot group even when one area holds a
large share of all meters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.functions.profile import HOUR_COLS, SHARE_COLS, hourly_sum, share, signed_total
from loadscope.functions.timeparts import calendar_parts as _calendar_parts
from loadscope.functions.timeparts import hour_start

# Characters trimmed from both ends of a postal code.
WHITESPACE = " \t\r\n"
#: Raw rows that a task should hold to find repeats and corrections.
ROWS_PER_TASK = 500_000


def trim_code(c: Column | str) -> Column:
    """Postal code with surrounding white space removed; inner characters and leading zeros kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITESPACE))


def nan_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def by_meter(raw: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The rows dealt out by ``meter_id``, about ``rows_per_task`` to a partition at most.

    Without a number of partitions Spark merges them up to a size in compressed bytes, which is millions of readings.
    Counting a stored table only reads its footers.
    """
    needed = math.ceil(raw.count() / rows_per_task)
    if needed > raw.sparkSession.sparkContext.defaultParallelism:
        return raw.repartition(needed, "meter_id")
    return raw.repartition("meter_id")


def latest_readings(raw: DataFrame, with_sector: bool = False) -> DataFrame:
    """One row per (meter_id, time): the delivery with the latest ``received_at``.

    The area is trimmed and NaN consumption becomes null. Rows whose latest
    delivery has no area are kept here (with a null postalcode) so callers can
    quarantine them; ``current_readings`` drops them. ``sector`` is only read and
    shuffled on request.
    """
    sector = ["sector"] if with_sector else []
    latest = (
        by_meter(raw)
        .groupBy("meter_id", "time")
        .agg(
            F.max_by(
                F.struct("postalcode", "consumption", *sector, "received_at"), "received_at"
            ).alias("r")
        )
    )
    return latest.select(
        "meter_id",
        trim_code("r.postalcode").alias("postalcode"),
        "time",
        nan_to_null("r.consumption").alias("consumption"),
        *[F.col(f"r.{c}").alias(c) for c in sector],
        F.col("r.received_at").alias("received_at"),
    )


def current_readings(raw: DataFrame, with_sector: bool = False) -> DataFrame:
    """Current readings with an area: columns of ``meter_readings`` (``sector`` on request), key (meter_id, time)."""
    return latest_readings(raw, with_sector).where(F.col("postalcode").isNotNull())


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """Current readings whose latest delivery carries no area."""
    return latest_readings(raw).where(F.col("postalcode").isNull())


def meter_hour_sums(current: DataFrame) -> DataFrame:
    """Per (meter, area, clock hour): summed consumption and number of readings.

    Grouped on ``meter_id`` first so the aggregation reuses the dedup's
    partitioning and needs no exchange of its own.
    """
    return current.groupBy("meter_id", "postalcode", hour_start("time").alias("hour")).agg(
        F.sum("consumption").alias("consumption"),
        F.count(F.lit(1)).alias("readings"),
    )


def area_hour_consumption(current: DataFrame) -> DataFrame:
    """Per (postalcode, hour): hourly sum (0 if all null), distinct meters and readings."""
    return (
        meter_hour_sums(current)
        .groupBy("postalcode", "hour")
        .agg(
            F.coalesce(F.sum("consumption"), F.lit(0.0)).alias("consumption"),
            F.count(F.lit(1)).alias("meters"),
            F.sum("readings").alias("readings"),
        )
    )


def daily_consumption(current: DataFrame) -> DataFrame:
    """Per (postalcode, date): sum of non-null consumption, 0 if all null."""
    return current.groupBy("postalcode", F.to_date("time").alias("date")).agg(
        F.coalesce(F.sum("consumption"), F.lit(0.0)).alias("daily_consumption")
    )


def area_day_profile(current: DataFrame, with_daily_total: bool = False) -> DataFrame:
    """One row per area-day with the 24 hourly sums ``h00..h23`` (absent hours 0).

    Twenty-four conditional sums in one aggregation: a single exchange with
    partial aggregation, where ``pivot`` would plan two. With
    ``with_daily_total`` the same aggregation also returns ``daily_consumption``
    (the sum of the day's readings).
    """
    hour = F.hour("time")
    aggs = [hourly_sum(hour, F.col("consumption"), h).alias(c) for h, c in enumerate(HOUR_COLS)]
    if with_daily_total:
        aggs.append(F.coalesce(F.sum("consumption"), F.lit(0.0)).alias("daily_consumption"))
    return current.groupBy("postalcode", F.to_date("time").alias("date")).agg(*aggs)


def profile_shares(profile: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Hourly sums to shares of the signed day total; all shares null when the total is 0."""
    keys = keys or ["postalcode", "date"]
    total = signed_total(HOUR_COLS)
    with_total = profile.select(*keys, *HOUR_COLS, total.alias("total"))
    return with_total.select(
        *keys, "total", *[share(h, F.col("total")).alias(s) for h, s in zip(HOUR_COLS, SHARE_COLS)]
    )


def share_vectors(current: DataFrame) -> DataFrame:
    """Area-days with a non-zero total: keys plus ``s00..s23``."""
    return profile_shares(area_day_profile(current)).where(F.col("total") != 0).drop("total")


def readings_calendar(raw: DataFrame) -> DataFrame:
    """Every raw row with its wall-clock date, hour of day and year."""
    parts = _calendar_parts("time")
    return raw.select(
        "meter_id",
        "time",
        "received_at",
        parts["date"].alias("date"),
        parts["hour"].alias("hour"),
        parts["year"].alias("year"),
    )


def readings_quality(raw: DataFrame, late_after_hours: int = 72) -> DataFrame:
    """Per (area, date) counts of raw rows by defect.

    ``repeats`` are rows beyond the first copy, ``corrections`` deliveries
    beyond the first of a (meter, interval), ``late_rows`` rows received more
    than ``late_after_hours`` after the interval, ``null_values`` rows with
    null or NaN consumption. The null area is its own group.
    """
    late = (
        F.col("received_at") > F.col("time") + F.make_dt_interval(F.lit(0), F.lit(late_after_hours))
    ).cast("long")
    missing = (F.col("consumption").isNull() | F.isnan("consumption")).cast("long")
    copies = (
        by_meter(raw)
        .groupBy("meter_id", "time", "received_at", trim_code("postalcode").alias("postalcode"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max(late).alias("late"),
            F.max(missing).alias("missing"),
        )
    )
    per_interval = copies.groupBy(
        "meter_id", "time", "postalcode"
    ).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("copies") * F.col("late")).alias("late_rows"),
        F.sum(F.col("copies") * F.col("missing")).alias("null_values"),
    )
    return (
        per_interval.groupBy("postalcode", F.to_date("time").alias("date"))
        .agg(
            F.sum("rows").alias("raw_rows"),
            F.sum("distinct_rows").alias("distinct_rows"),
            F.count(F.lit(1)).alias("intervals"),
            F.sum("late_rows").alias("late_rows"),
            F.sum("null_values").alias("null_values"),
        )
        .select(
            "postalcode",
            "date",
            "raw_rows",
            (F.col("raw_rows") - F.col("distinct_rows")).alias("repeats"),
            (F.col("distinct_rows") - F.col("intervals")).alias("corrections"),
            "late_rows",
            "null_values",
        )
    )


def preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows by (meter_id, time, received_at): a top-k, not a global sort."""
    return raw.orderBy("meter_id", "time", "received_at").limit(n)
