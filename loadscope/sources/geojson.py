"""GeoJSON boundary layers read into one polygon table.

A layer is a folder of text files. Each line holds either one GeoJSON
``Feature`` or a whole ``FeatureCollection`` (both may occur in one layer), with
Polygon or MultiPolygon geometry and the attributes ``polygon_id``, ``postalcode``
and ``zone_name``, or ``layer`` and ``name``, as properties; the coordinate system
is the named CRS (``EPSG:<code>``) of the collection or of the feature. Reading is
line-based with a declared schema, so files split across tasks and nothing is
inferred. Features of any other geometry are an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

CRS = StructType([StructField("type", StringType()), StructField("properties", StructType([StructField("name", StringType())]))])

FEATURE = StructType(
    [
        StructField("type", StringType()),
        StructField(
            "geometry",
            StructType(
                [
                    StructField("type", StringType()),
                    StructField("coordinates", StringType()),  # nested once more for MultiPolygon than for Polygon
                ]
            ),
        ),
        StructField(
            "properties",
            StructType(
                [
                    StructField("polygon_id", LongType()),
                    StructField("postalcode", StringType()),
                    StructField("zone_name", StringType()),
                    StructField("layer", StringType()),
                    StructField("name", StringType()),
                ]
            ),
        ),
        StructField("crs", CRS),
    ]
)

LINE = StructType(
    [
        StructField("type", StringType()),
        StructField("crs", CRS),
        StructField("features", ArrayType(FEATURE)),
        StructField("geometry", FEATURE["geometry"].dataType),
        StructField("properties", FEATURE["properties"].dataType),
    ]
)


def _srid(crs_name: Column) -> Column:
    return F.regexp_extract(crs_name, r"EPSG:{1,2}(\d+)$", 1).cast("int")


def _polygons(geometry: Column) -> Column:
    """The polygons of a feature, each an array of rings."""

    def parsed(levels: int) -> Column:
        return F.from_json(geometry["coordinates"], "array<" * levels + "double" + ">" * levels, {"mode": "FAILFAST"})

    other = F.raise_error(F.concat(F.lit("not a polygon: "), F.coalesce(geometry["type"], F.lit("no geometry"))))
    parts = F.when(geometry["type"] == "Polygon", F.array(parsed(3))).when(geometry["type"] == "MultiPolygon", parsed(4)).otherwise(other)
    return F.transform(parts, lambda rings: F.transform(rings, lambda ring: F.transform(ring, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))))


def _features(spark: SparkSession, path: str) -> DataFrame:
    """Every feature as ``f``, with ``srid`` and ``parts`` (its polygons)."""
    lines = spark.read.schema(LINE).option("mode", "FAILFAST").json(path)
    layer_crs = F.col("crs.properties.name").alias("layer_crs")
    collections = lines.where(F.col("type") == "FeatureCollection").select(layer_crs, F.explode("features").alias("f"))
    singles = lines.where(F.col("type") == "Feature").select(layer_crs, F.struct("type", "geometry", "properties", "crs").alias("f"))
    srid = _srid(F.coalesce(F.col("f.crs.properties.name"), F.col("layer_crs")))
    return collections.unionByName(singles).select("f", srid.alias("srid"), _polygons(F.col("f.geometry")).alias("parts"))


def read_boundary_layer(spark: SparkSession, path: str) -> DataFrame:
    """One row per polygon: polygon_id, postalcode, zone_name, srid, rings (ring and vertex order kept).

    A feature of several polygons gives a row for each, with the same attributes.
    """
    features = _features(spark, path).withColumn("rings", F.explode("parts"))
    return features.select("f.properties.polygon_id", "f.properties.postalcode", "f.properties.zone_name", "srid", "rings")


def clockwise_outside(rings: Column) -> Column:
    """A polygon's rings with the first clockwise and the holes counterclockwise; each keeps its first vertex."""

    def turn(ring: Column, place: Column) -> Column:
        first, steps = ring[0], F.sequence(F.lit(0), F.size(ring) - 2)

        def corner(i: Column) -> Column:
            a, b = ring[i], ring[i + 1]
            return (a["x"] - first["x"]) * (b["y"] - first["y"]) - (b["x"] - first["x"]) * (a["y"] - first["y"])

        area = F.aggregate(steps, F.lit(0.0), lambda total, i: total + corner(i))
        return F.when((area < 0) == (place == 0), ring).otherwise(F.reverse(ring))

    return F.transform(rings, turn)


def read_layer_features(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature: layer, srid, polygon_id, name, polygons (how many it has) and all their rings, turned as in shapefiles."""
    rings = F.flatten(F.transform("parts", clockwise_outside))
    return _features(spark, path).select("f.properties.layer", "srid", "f.properties.polygon_id", "f.properties.name", F.size("parts").alias("polygons"), rings.alias("rings"))
