"""Reference SQL fragments shared by the plan modules.

These are DuckDB statements over the input tables registered as views under
their own names. Tests run them beside the Spark jobs and compare results; the
jobs themselves never execute them.
"""

# Characters trimmed from postal codes: space, tab, carriage return, newline.
TRIM_CHARS_SQL = "' ' || chr(9) || chr(13) || chr(10)"

# Current readings: the latest delivery of each (meter_id, time), copies once,
# area trimmed, null area dropped, NaN consumption as null.
CURRENT_READINGS_CTE = f"""
latest AS (
  SELECT meter_id, time, max(received_at) AS received_at
  FROM meter_readings GROUP BY meter_id, time
),
cur AS MATERIALIZED (
  SELECT DISTINCT r.meter_id, trim(r.postalcode, {TRIM_CHARS_SQL}) AS postalcode, r.time,
         CASE WHEN isnan(r.consumption) THEN NULL ELSE r.consumption END AS consumption,
         r.sector, r.received_at
  FROM meter_readings r
  JOIN latest l ON r.meter_id = l.meter_id AND r.time = l.time AND r.received_at = l.received_at
  WHERE r.postalcode IS NOT NULL
)"""

# Hourly sums per area over current readings.
AREA_HOUR_CTE = """
area_hour AS (
  SELECT postalcode, date_trunc('hour', time) AS hour,
         coalesce(sum(consumption), 0.0) AS consumption,
         count(DISTINCT meter_id) AS meters, count(*) AS readings
  FROM cur GROUP BY 1, 2
)"""


def _hour_sums(alias_prefix: str = "h") -> str:
    return ",\n         ".join(
        f"coalesce(sum(CASE WHEN hour(time) = {h} THEN consumption END), 0.0) AS {alias_prefix}{h:02d}"
        for h in range(24)
    )


# One row per area-day with 24 hourly sums and the day's total of readings.
PROFILE_CTE = f"""
profile AS (
  SELECT postalcode, CAST(time AS DATE) AS date,
         {_hour_sums()},
         coalesce(sum(consumption), 0.0) AS daily_consumption
  FROM cur GROUP BY 1, 2
)"""

HOUR_LIST_SQL = ", ".join(f"h{h:02d}" for h in range(24))
TOTAL_SQL = " + ".join(f"h{h:02d}" for h in range(24))


def peak_label_sql(values: str, k: int | str) -> str:
    """floor(peak hour x k / 24), earliest peak on ties, for a DuckDB list expression."""
    return f"CAST(floor((list_position({values}, list_max({values})) - 1) * {k} / 24) AS INTEGER)"


# Stand-in labels, peak of hourly sums, k = 3; days with total 0 get none.
SUM_LABELS_CTE = f"""
labels AS (
  SELECT postalcode, date, {peak_label_sql(f"[{HOUR_LIST_SQL}]", 3)} AS cluster
  FROM profile WHERE ({TOTAL_SQL}) <> 0
)"""

# Share vectors: area-days with non-zero total, s00..s23.
SHARES_CTE = f"""
shares AS (
  SELECT postalcode, date, {", ".join(f"h{h:02d} / ({TOTAL_SQL}) AS s{h:02d}" for h in range(24))}
  FROM profile WHERE ({TOTAL_SQL}) <> 0
)"""

# Weather rows with the written clock time parsed, offsets ignored.
WEATHER_PARSED_CTE = """
wx AS (
  SELECT postalcode, time AS time_text,
         try_strptime(regexp_extract(trim(time), '^(\\d{4}-\\d{2}-\\d{2})[T ](\\d{2}:\\d{2}:\\d{2})(?:[+-]\\d{2}:?\\d{2}|Z)?$', 1)
                      || ' ' ||
                      regexp_extract(trim(time), '^(\\d{4}-\\d{2}-\\d{2})[T ](\\d{2}:\\d{2}:\\d{2})(?:[+-]\\d{2}:?\\d{2}|Z)?$', 2),
                      '%Y-%m-%d %H:%M:%S') AS time,
         airtemperature, relativehumidity, windspeed
  FROM weather_obs
)"""

# Complete hourly modelling rows: hourly sum, hour weather means, 2024 population.
COMPLETE_ROWS_CTE = """
wx_hour AS (
  SELECT postalcode, date_trunc('hour', time) AS hour,
         avg(airtemperature) AS airtemperature, avg(relativehumidity) AS relativehumidity,
         avg(windspeed) AS windspeed
  FROM wx WHERE time IS NOT NULL GROUP BY 1, 2
),
pop AS (
  SELECT postalcode, avg(population) AS population
  FROM (SELECT DISTINCT * FROM socio_economic) WHERE year = 2024 GROUP BY 1
),
complete AS (
  SELECT a.postalcode, a.hour, a.consumption, w.airtemperature, w.relativehumidity, w.windspeed, p.population
  FROM area_hour a JOIN wx_hour w ON a.postalcode = w.postalcode AND a.hour = w.hour
  JOIN pop p ON a.postalcode = p.postalcode
  WHERE a.consumption IS NOT NULL AND w.airtemperature IS NOT NULL AND w.relativehumidity IS NOT NULL
    AND w.windspeed IS NOT NULL AND p.population IS NOT NULL
),
series AS MATERIALIZED (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY postalcode ORDER BY hour) AS rn,
           least(count(*) OVER (PARTITION BY postalcode), 1000) AS n
    FROM complete) WHERE rn <= 1000
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body
