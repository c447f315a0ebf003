"""Census block features: GeoJSON reading and geometry parsing.

Geometries arrive as GeoJSON text.  A Polygon is read as a MultiPolygon of
one part so that both kinds share one column type:
`array<array<array<array<double>>>>` (part, ring, vertex, ordinate), with
coordinates as [longitude, latitude].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POLYGONS_TYPE = "array<array<array<array<double>>>>"

# The block properties the jobs read, with their types.
BLOCK_PROPERTIES = ["cb10", "ct10", "zcta10", "comm", "city", "pop_2010", "housing10"]

# The main city whose blocks are dissolved into community regions.
MAIN_CITY = "Los Angeles"


def parse_geometry(geometry: Column | str) -> Column:
    """GeoJSON Polygon/MultiPolygon text -> struct(geom_type, polygons).

    Unreadable text, other geometry types and NULL give NULL for both fields.
    """
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    gtype = F.get_json_object(g, "$.type")
    coords = F.get_json_object(g, "$.coordinates")
    polygons = (
        F.when(gtype == "MultiPolygon", F.from_json(coords, POLYGONS_TYPE))
        .when(gtype == "Polygon", F.from_json(F.concat(F.lit("["), coords, F.lit("]")), POLYGONS_TYPE))
    )
    ok = polygons.isNotNull()
    return F.struct(F.when(ok, gtype).alias("geom_type"), polygons.alias("polygons"))


def read_block_table(spark: SparkSession, path: str) -> DataFrame:
    """Blocks stored as a table of (objectid, properties struct, geometry text)."""
    return spark.read.parquet(path)


FEATURES_SCHEMA = (
    "features array<struct<properties:struct<OBJECTID:bigint,CB10:string,CT10:string,ZCTA10:string,COMM:string,"
    "CITY:string,POP_2010:bigint,HOUSING10:bigint>,geometry:string>>"
)


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON FeatureCollection files into (objectid, properties, geometry text).

    The geometry stays JSON text, since one type for both Polygon and
    MultiPolygon coordinates would degrade them.  A document spread over many
    lines is read whole by one task per file, so large exports should come as
    several files.
    """
    raw = spark.read.option("multiLine", True).schema(FEATURES_SCHEMA).json(path)
    feature = raw.select(F.explode("features").alias("f"))
    properties = [F.col(f"f.properties.{name.upper()}").alias(name) for name in BLOCK_PROPERTIES]
    return feature.select(
        F.col("f.properties.OBJECTID").alias("objectid"), F.struct(*properties).alias("properties"), "f.geometry"
    )


def flatten_blocks(blocks: DataFrame) -> DataFrame:
    """One row per feature with typed properties and the parsed geometry."""
    geom = parse_geometry("geometry")
    return blocks.select(
        "objectid",
        F.col("properties.comm").alias("comm"),
        F.col("properties.city").alias("city"),
        F.col("properties.zcta10").alias("zcta10"),
        F.col("properties.pop_2010").cast("bigint").alias("pop_2010"),
        F.col("properties.housing10").cast("bigint").alias("housing10"),
        geom["geom_type"].alias("geom_type"),
        geom["polygons"].alias("polygons"),
    )


def block_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All census block rows of a table folder, flattened and parsed."""
    return flatten_blocks(read_block_table(spark, f"{sf_dir}/census_blocks.parquet"))


def block_extents(blocks: DataFrame) -> DataFrame:
    """One row per feature: its properties, geometry text and bounding box."""
    vertices = F.flatten(F.flatten(parse_geometry("geometry")["polygons"]))
    x, y = F.transform(vertices, lambda v: v[0]), F.transform(vertices, lambda v: v[1])
    return blocks.select(
        "objectid",
        *[f"properties.{p}" for p in BLOCK_PROPERTIES],
        "geometry",
        F.array_min(x).alias("x_min"),
        F.array_min(y).alias("y_min"),
        F.array_max(x).alias("x_max"),
        F.array_max(y).alias("y_max"),
    )


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per objectid; repeated features are copies of one block."""
    return blocks.dropDuplicates(["objectid"])


def city_blocks(blocks: DataFrame, city: str = MAIN_CITY) -> DataFrame:
    """Distinct blocks of one city with a geometry."""
    return distinct_blocks(blocks.filter((F.col("city") == city) & F.col("polygons").isNotNull()))
