"""Expressions over 24-hour load profiles.

A profile is 24 hourly sums of one area-day, kept either as the columns
``h00..h23`` or as an array. Shares divide each hour by the day's signed total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS = list(range(24))
HOUR_COLS = [f"h{h:02d}" for h in HOURS]
SHARE_COLS = [f"s{h:02d}" for h in HOURS]


def hourly_sum(hour_of_reading: Column, value: Column, h: int) -> Column:
    """Sum of non-null values falling in clock hour ``h``; 0 when there are none."""
    return F.coalesce(F.sum(F.when(hour_of_reading == h, value)), F.lit(0.0))


def profile_array(cols: list[str] = HOUR_COLS) -> Column:
    return F.array(*[F.col(c) for c in cols])


def signed_total(cols: list[str] = HOUR_COLS) -> Column:
    """Sum of the 24 hourly sums, negative hours included."""
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total


def share(col: str, total: Column) -> Column:
    """Hour sum over the day's total; null when the total is 0."""
    return F.try_divide(F.col(col), total)


def peak_hour(values: Column) -> Column:
    """0-based position of the largest value, the earliest on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def peak_label(values: Column, k: int | Column) -> Column:
    """Stand-in cluster label: floor(peak hour x k / 24)."""
    kk = F.lit(k) if isinstance(k, int) else k
    return F.floor(peak_hour(values) * kk / 24).cast("int")
