"""Declared schemas and readers for the input tables.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reading
with a declared schema keeps types stable (no inference pass over the data) and
lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

VERTEX = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
RINGS = ArrayType(ArrayType(VERTEX))

METER_READINGS = StructType(
    [
        StructField("meter_id", LongType()),
        StructField("postalcode", StringType()),
        StructField("time", TimestampNTZType()),
        StructField("consumption", DoubleType()),
        StructField("sector", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

WEATHER_OBS = StructType(
    [
        StructField("postalcode", StringType()),
        StructField("time", StringType()),
        StructField("airtemperature", DoubleType()),
        StructField("relativehumidity", DoubleType()),
        StructField("windspeed", DoubleType()),
    ]
)

SOCIO_ECONOMIC = StructType(
    [
        StructField("postalcode", StringType()),
        StructField("year", IntegerType()),
        StructField("population", DoubleType()),
        StructField("peopleperhousehold", DoubleType()),
        StructField("income", DoubleType()),
    ]
)

POSTAL_CODES = StructType(
    [
        StructField("codpos", StringType()),
        StructField("municipality", StringType()),
        StructField("province", StringType()),
    ]
)

ZONE_POLYGONS = StructType(
    [
        StructField("polygon_id", LongType()),
        StructField("postalcode", StringType()),
        StructField("zone_name", StringType()),
        StructField("srid", IntegerType()),
        StructField("rings", RINGS),
    ]
)

BOUNDARY_LAYERS = StructType(
    [
        StructField("polygon_id", LongType()),
        StructField("layer", StringType()),
        StructField("zone_name", StringType()),
        StructField("srid", IntegerType()),
        StructField("rings", RINGS),
    ]
)

CADASTER_PARCELS = StructType(
    [
        StructField("parcel_id", LongType()),
        StructField("refcat", StringType()),
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("land_use", StringType()),
        StructField("built_area", DoubleType()),
        StructField("year_built", IntegerType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "meter_readings": METER_READINGS,
    "weather_obs": WEATHER_OBS,
    "socio_economic": SOCIO_ECONOMIC,
    "postal_codes": POSTAL_CODES,
    "zone_polygons": ZONE_POLYGONS,
    "cadaster_parcels": CADASTER_PARCELS,
    "boundary_layers": BOUNDARY_LAYERS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def meter_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "meter_readings")


def weather_obs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_obs")


def socio_economic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "socio_economic")


def postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "postal_codes")


def zone_polygons(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "zone_polygons")


def cadaster_parcels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cadaster_parcels")


def boundary_layers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "boundary_layers")
