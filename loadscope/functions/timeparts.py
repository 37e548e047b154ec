"""Wall-clock time expressions.

All times here are local wall-clock times without a zone (``timestamp_ntz``).
The expressions never pass through a zoned timestamp, so results do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted weather time text: date, 'T' or space, clock time, optional offset
# ('+01:00', '-0500' or 'Z'), which is ignored so the written clock time counts.
WRITTEN_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:[+-]\d{2}:?\d{2}|Z)?$"


def parse_written_time(text: Column | str) -> Column:
    """Text to ``timestamp_ntz`` keeping the clock time as written; null if unreadable."""
    t = F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\n\r\x0b\x0c"))
    ok = t.rlike(WRITTEN_TIME_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(t, WRITTEN_TIME_PATTERN, i).cast("int")

    parsed = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(ok, parsed)


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour of a ``timestamp_ntz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Date, hour of day (0-23) and year of a wall-clock timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return {"date": F.to_date(c), "hour": F.hour(c), "year": F.year(c)}
