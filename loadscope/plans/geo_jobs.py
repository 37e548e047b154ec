"""Parcel and boundary jobs: projections, point-in-polygon tagging and exports.

Parcels carry a point in ETRS89 / UTM zone 30N (EPSG:25830), and boundary
polygons are in the same system, so containment is tested in those metres,
where shared edges are exact. Geographic output (EPSG:4326, longitude first)
is computed from the same points by column math.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from loadscope.functions.geo import bounding_box, point_wkt, ring_to_lonlat, rings_to_lonlat, to_lonlat, utm_central_meridian, utm_to_lonlat
from loadscope.operators.spatial import point_in_polygon_join
from loadscope.session import run_folder
from loadscope.sources.csv_io import read_headed_csv, write_headed_csv
from loadscope.sources.tables import boundary_layers, cadaster_parcels, zone_polygons

PARCEL_SRID = 25830
# Cell edge of the grid for joins in degrees: about 1 km.
DEGREE_CELL = 0.01


def _with_lonlat(parcels: DataFrame) -> DataFrame:
    lon, lat = utm_to_lonlat(F.col("x"), F.col("y"), utm_central_meridian(F.lit(PARCEL_SRID)))
    return parcels.withColumn("lon", lon).withColumn("lat", lat)


def reproject_points(spark: SparkSession, folder: str) -> DataFrame:
    """Parcel points in longitude and latitude (EPSG:4326); null where x or y is null."""
    return _with_lonlat(cadaster_parcels(spark, folder).select("parcel_id", "x", "y")).select("parcel_id", "lon", "lat")


def make_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each parcel with a point struct (x, y, srid); null point where x or y is null."""
    p = cadaster_parcels(spark, folder)
    point = F.when(
        F.col("x").isNotNull() & F.col("y").isNotNull(),
        F.struct(F.col("x"), F.col("y"), F.lit(PARCEL_SRID).cast("int").alias("srid")),
    )
    return p.select("parcel_id", point.alias("point"))


def polygons_to_lonlat(polygons: DataFrame) -> DataFrame:
    """Polygons with every vertex in EPSG:4326 and the bounding box of the projected vertices."""
    cm = utm_central_meridian(F.col("srid"))
    projected = polygons.withColumn("rings", F.transform(F.col("rings"), lambda r: ring_to_lonlat(r, cm)))
    min_lon, max_lon, min_lat, max_lat = bounding_box(F.col("rings"))
    return projected.select(
        "polygon_id",
        "rings",
        min_lon.alias("min_lon"),
        max_lon.alias("max_lon"),
        min_lat.alias("min_lat"),
        max_lat.alias("max_lat"),
    )


def reproject_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Every polygon vertex in longitude and latitude, with a bounding box."""
    return polygons_to_lonlat(zone_polygons(spark, folder))


def tag_parcels(parcels: DataFrame, polygons: DataFrame, polygon_columns: list[str] | None = None) -> DataFrame:
    """Left point-in-polygon join of parcels to polygons in their shared projected coordinates."""
    return point_in_polygon_join(parcels, polygons, polygon_columns or ["polygon_id", "postalcode"])


def spatial_join(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (parcel, covering polygon); unmatched parcels once with null polygon."""
    parcels = cadaster_parcels(spark, folder).select("parcel_id", "x", "y")
    return tag_parcels(parcels, zone_polygons(spark, folder))


SPATIAL_MATCHES_CTE = """
poly_rings AS (
  SELECT polygon_id, postalcode, rings, unnest(range(1, len(rings) + 1)) AS ri FROM zone_polygons
),
edges AS (
  SELECT polygon_id, postalcode, ri, rings[ri][e] AS a, rings[ri][e + 1] AS b
  FROM (SELECT *, unnest(range(1, len(rings[ri]))) AS e FROM poly_rings)
),
per_edge AS (
  SELECT c.parcel_id, e.polygon_id, e.postalcode, e.ri,
         ((e.b.x - e.a.x) * (c.y - e.a.y) - (e.b.y - e.a.y) * (c.x - e.a.x) = 0
          AND c.x BETWEEN least(e.a.x, e.b.x) AND greatest(e.a.x, e.b.x)
          AND c.y BETWEEN least(e.a.y, e.b.y) AND greatest(e.a.y, e.b.y)) AS on_edge,
         CASE WHEN (e.a.y > c.y) <> (e.b.y > c.y)
               AND c.x < e.a.x + (e.b.x - e.a.x) * (c.y - e.a.y) / (e.b.y - e.a.y) THEN 1 ELSE 0 END AS crossing
  FROM cadaster_parcels c CROSS JOIN edges e
  WHERE c.x IS NOT NULL AND c.y IS NOT NULL
),
per_ring AS (
  SELECT parcel_id, polygon_id, postalcode, ri, bool_or(on_edge) AS on_edge, sum(crossing) % 2 = 1 AS inside
  FROM per_edge GROUP BY parcel_id, polygon_id, postalcode, ri
),
matches AS (
  SELECT parcel_id, polygon_id, postalcode FROM per_ring
  GROUP BY parcel_id, polygon_id, postalcode
  HAVING bool_or(on_edge) OR (bool_or(ri = 1 AND inside) AND NOT bool_or(ri > 1 AND inside))
)"""

SPATIAL_JOIN_SQL = f"""WITH {SPATIAL_MATCHES_CTE.strip()}
SELECT c.parcel_id, c.x, c.y, m.polygon_id, m.postalcode
FROM cadaster_parcels c LEFT JOIN matches m ON c.parcel_id = m.parcel_id"""


def parcel_summary_by_area(tagged: DataFrame, polygons: DataFrame) -> DataFrame:
    """Parcel count, built area and mean construction year per polygon area; a parcel counts once per area."""
    per_parcel = (
        tagged.where(F.col("postalcode").isNotNull())
        .groupBy("postalcode", "parcel_id")
        .agg(F.first("built_area", ignorenulls=True).alias("built_area"), F.first("year_built", ignorenulls=True).alias("year_built"))
    )
    per_area = per_parcel.groupBy("postalcode").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.sum("built_area").alias("built_area"),
        F.avg("year_built").alias("mean_year_built"),
    )
    areas = polygons.select("postalcode").distinct()
    return areas.join(per_area, "postalcode", "left").select(
        "postalcode",
        F.coalesce(F.col("parcels"), F.lit(0)).cast("long").alias("parcels"),
        "built_area",
        "mean_year_built",
    )


def area_parcel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per polygon area: parcels inside its polygons, their built area and mean construction year."""
    parcels = cadaster_parcels(spark, folder).select("parcel_id", "x", "y", "built_area", "year_built")
    polygons = zone_polygons(spark, folder)
    return parcel_summary_by_area(point_in_polygon_join(parcels, polygons, ["postalcode"], how="inner"), polygons)


AREA_PARCEL_SUMMARY_SQL = f"""WITH {SPATIAL_MATCHES_CTE.strip()},
per_parcel AS (
  SELECT DISTINCT m.postalcode, c.parcel_id, c.built_area, c.year_built
  FROM matches m JOIN cadaster_parcels c ON c.parcel_id = m.parcel_id
),
per_area AS (
  SELECT postalcode, count(*) AS parcels, sum(built_area) AS built_area, avg(year_built) AS mean_year_built
  FROM per_parcel GROUP BY postalcode
)
SELECT a.postalcode, coalesce(p.parcels, 0) AS parcels, p.built_area, p.mean_year_built
FROM (SELECT DISTINCT postalcode FROM zone_polygons) a LEFT JOIN per_area p ON a.postalcode = p.postalcode"""


TAGGED_PARCELS_CSV = StructType(
    [
        StructField("parcel_id", LongType()),
        StructField("refcat", StringType()),
        StructField("geometry_wkt", StringType()),
        StructField("polygon_id", LongType()),
        StructField("postalcode", StringType()),
        StructField("land_use", StringType()),
    ]
)


def export_tagged_parcels(spark: SparkSession, tagged: DataFrame, path: str) -> DataFrame:
    """Write tagged parcels as headed CSV with the point as WKT, then read the files back typed."""
    out = tagged.select(
        "parcel_id",
        "refcat",
        point_wkt(F.col("x"), F.col("y")).alias("geometry_wkt"),
        "polygon_id",
        "postalcode",
        "land_use",
    )
    write_headed_csv(out, path)
    return read_headed_csv(spark, path, TAGGED_PARCELS_CSV)


def tagged_parcels_export(spark: SparkSession, folder: str) -> DataFrame:
    """Tag parcels with polygons in source coordinates, export as CSV with WKT points and read back."""
    parcels = cadaster_parcels(spark, folder).select("parcel_id", "refcat", "x", "y", "land_use")
    tagged = tag_parcels(parcels, zone_polygons(spark, folder))
    return export_tagged_parcels(spark, tagged, run_folder(spark, "tagged_parcels"))


TAGGED_PARCELS_EXPORT_SQL = f"""WITH {SPATIAL_MATCHES_CTE.strip()}
SELECT c.parcel_id, c.refcat,
       CASE WHEN c.x IS NULL OR c.y IS NULL THEN NULL
            ELSE 'POINT (' || CAST(c.x AS VARCHAR) || ' ' || CAST(c.y AS VARCHAR) || ')' END AS geometry_wkt,
       m.polygon_id, m.postalcode, c.land_use
FROM cadaster_parcels c LEFT JOIN matches m ON c.parcel_id = m.parcel_id"""


GEOTAGGED_CSV = StructType(
    [
        StructField("parcel_id", LongType()),
        StructField("refcat", StringType()),
        StructField("lon", DoubleType()),
        StructField("lat", DoubleType()),
        StructField("geometry_wkt", StringType()),
        StructField("polygon_id", LongType()),
        StructField("postalcode", StringType()),
    ]
)


def geotag_parcels(spark: SparkSession, parcels: DataFrame, polygons: DataFrame, out_folder: str) -> DataFrame:
    """Parcels tagged with covering polygons, exported in EPSG:4326.

    Containment is tested in the shared projected coordinates. The export
    folder receives ``polygons`` (the boundary layer moved to EPSG:4326, as
    Parquet) and ``parcels`` (headed CSV, point as longitude/latitude WKT); the
    returned table is the parcel CSV read back.
    """
    polygons_to_lonlat(polygons).write.mode("errorifexists").parquet(f"{out_folder}/polygons")
    tagged = _with_lonlat(tag_parcels(parcels, polygons))
    out = tagged.select(
        "parcel_id",
        "refcat",
        "lon",
        "lat",
        point_wkt(F.col("lon"), F.col("lat")).alias("geometry_wkt"),
        "polygon_id",
        "postalcode",
    )
    write_headed_csv(out, f"{out_folder}/parcels")
    return read_headed_csv(spark, f"{out_folder}/parcels", GEOTAGGED_CSV)


def parcel_geotagging(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every parcel with the polygons containing it; geographic coordinates out."""
    parcels = cadaster_parcels(spark, folder).select("parcel_id", "refcat", "x", "y")
    tagged = geotag_parcels(spark, parcels, zone_polygons(spark, folder), run_folder(spark, "parcel_geotagging"))
    return tagged.select("parcel_id", "refcat", "lon", "lat", "polygon_id", "postalcode")


def layer_polygons(features: DataFrame) -> DataFrame:
    """Features read from shapefiles as one polygon table, with their attributes ``polygon_id`` and ``name`` typed."""
    return features.select("layer", "srid", F.col("attributes")["polygon_id"].cast("long").alias("polygon_id"), F.col("attributes")["name"].alias("name"), "polygons", "rings")


def layers_in_degrees(layers: DataFrame) -> DataFrame:
    """Layers from several publishers as one polygon table in EPSG:4326; ``srid`` says which system each row came in."""
    return layers.withColumn("rings", rings_to_lonlat(F.col("rings"), F.col("srid")))


def tag_with_layers(parcels: DataFrame, layers: DataFrame) -> DataFrame:
    """One row per parcel and zone that contains it, of all layers; a parcel outside all of them has one row without a zone.

    ``layers`` are in degrees, so parcels are taken there too and edges are straight lines between longitudes and latitudes.
    """
    lon, lat = to_lonlat(F.col("x"), F.col("y"), F.lit(PARCEL_SRID))
    points = parcels.select("parcel_id", lon.alias("lon"), lat.alias("lat"))
    return point_in_polygon_join(points, layers, ["layer", "polygon_id", "zone_name"], x="lon", y="lat", cell_size=DEGREE_CELL)


def multi_layer_geotagging(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every parcel with all zones of all boundary layers that contain it; the unified layers are written as a table of their own."""
    path = f"{run_folder(spark, 'multi_layer_geotagging')}/layers"
    layers_in_degrees(boundary_layers(spark, folder)).write.parquet(path)
    return tag_with_layers(cadaster_parcels(spark, folder).select("parcel_id", "x", "y"), spark.read.parquet(path))


MAKE_POINTS_SQL = """SELECT parcel_id,
       CASE WHEN x IS NULL OR y IS NULL THEN NULL
            ELSE {'x': x, 'y': y, 'srid': CAST(25830 AS INTEGER)} END AS point
FROM cadaster_parcels"""
