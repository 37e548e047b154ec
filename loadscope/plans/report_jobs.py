"""Reports that join use with its context: what goes with each load shape, and how intensely areas use electricity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.functions.profile import HOUR_COLS, SHARE_COLS
from loadscope.operators.context import WEATHER_VARS, daily_weather, yearly_socio_means
from loadscope.operators.readings import current_readings, daily_consumption
from loadscope.operators.spatial import point_in_polygon_join
from loadscope.plans.clustering_jobs import LoadShapes, find_load_shapes
from loadscope.plans.geo_jobs import SPATIAL_MATCHES_CTE, parcel_summary_by_area
from loadscope.plans.sql_common import CURRENT_READINGS_CTE
from loadscope.sources.tables import cadaster_parcels, meter_readings, socio_economic, weather_obs, zone_polygons

YEAR = 2024


def context_of_shapes(shapes: LoadShapes, weather: DataFrame, socio: DataFrame) -> DataFrame:
    """One row per cluster: its days and areas, its mean shares, and the means over its days of what went with them.

    ``prev_day_consumption`` is the area's total on the calendar day before; weather is the day's, demographics are the
    year's. A day without a value doesn't count for its mean.
    """
    days = shapes.labelled.select("postalcode", "date", "cluster", *SHARE_COLS, F.year("date").alias("year"))
    total = sum((F.col(h) for h in HOUR_COLS[1:]), F.col(HOUR_COLS[0]))
    before = shapes.table.select("postalcode", F.date_add("date", 1).alias("date"), total.alias("prev_day_consumption"))
    context = [*WEATHER_VARS, "population", "peopleperhousehold"]
    joined = days.join(before, ["postalcode", "date"], "left").join(daily_weather(weather), ["postalcode", "date"], "left").join(yearly_socio_means(socio), ["postalcode", "year"], "left")
    return joined.groupBy("cluster").agg(
        F.count("*").alias("days"), F.count_distinct("postalcode").alias("areas"), *[F.avg(c).alias(c) for c in [*SHARE_COLS, "prev_day_consumption", *context]]
    )


def cluster_context_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each typical load shape with the weather, demographics and previous day's use of its days."""
    return context_of_shapes(find_load_shapes(spark, folder, write_csv=False), weather_obs(spark, folder), socio_economic(spark, folder))


def use_intensity(current: DataFrame, socio: DataFrame, parcels: DataFrame, polygons: DataFrame, year: int = YEAR) -> DataFrame:
    """Per area with readings: mean daily use, and that use by resident, household and built square metre."""
    daily = daily_consumption(current).groupBy("postalcode").agg(F.count("*").alias("days"), (F.sum("daily_consumption") / F.count("*")).alias("daily_consumption"))
    people = yearly_socio_means(socio).where(F.col("year") == year).drop("year")
    inside = point_in_polygon_join(parcels, polygons, ["postalcode"], how="inner")
    built = parcel_summary_by_area(inside, polygons).drop("mean_year_built")

    def by(divisor: str) -> Column:
        return F.try_divide("daily_consumption", divisor)

    joined = daily.join(people, "postalcode", "left").join(built, "postalcode", "left")
    return joined.select(
        "postalcode", "days", "daily_consumption", "population", "peopleperhousehold", F.coalesce("parcels", F.lit(0)).cast("long").alias("parcels"), "built_area",
        by("population").alias("per_resident"), (by("population") * F.col("peopleperhousehold")).alias("per_household"), by("built_area").alias("per_built_m2"),
    )


def area_use_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare areas by electricity use per resident, household and built square metre."""
    parcels = cadaster_parcels(spark, folder).select("parcel_id", "x", "y", "built_area", "year_built")
    return use_intensity(current_readings(meter_readings(spark, folder)), socio_economic(spark, folder), parcels, zone_polygons(spark, folder))


AREA_USE_INTENSITY_SQL = f"""WITH {CURRENT_READINGS_CTE.strip()},
{SPATIAL_MATCHES_CTE.strip()},
used AS (
  SELECT postalcode, count(DISTINCT CAST(time AS DATE)) AS days, coalesce(sum(consumption), 0) / count(DISTINCT CAST(time AS DATE)) AS daily_consumption
  FROM cur WHERE postalcode IS NOT NULL GROUP BY 1
),
people AS (
  SELECT postalcode, avg(population) AS population, avg(peopleperhousehold) AS peopleperhousehold
  FROM (SELECT DISTINCT * FROM socio_economic WHERE year = {YEAR}) GROUP BY 1
),
built AS (
  SELECT postalcode, count(*) AS parcels, sum(built_area) AS built_area
  FROM (SELECT DISTINCT m.postalcode, c.parcel_id, c.built_area FROM matches m JOIN cadaster_parcels c ON c.parcel_id = m.parcel_id) GROUP BY 1
)
SELECT u.postalcode, u.days, u.daily_consumption, p.population, p.peopleperhousehold, coalesce(b.parcels, 0) AS parcels, b.built_area,
  u.daily_consumption / nullif(p.population, 0) AS per_resident,
  u.daily_consumption / nullif(p.population, 0) * p.peopleperhousehold AS per_household,
  u.daily_consumption / nullif(b.built_area, 0) AS per_built_m2
FROM used u LEFT JOIN people p USING (postalcode) LEFT JOIN built b USING (postalcode)"""
