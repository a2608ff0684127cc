"""GeoJSON features into the nested polygon type.

A folder may mix FeatureCollection files and files of one feature per line.
Each file is read as one text value; collections are exploded into their
features, line files are split into lines.  Geometry is parsed by type:
Polygon coordinates are three levels deep, MultiPolygon four; a null
geometry becomes the empty shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURE_SCHEMA = "struct<type:string, properties:map<string,string>, geometry:string>"
GEOMETRY_SCHEMA = "struct<type:string, coordinates:string>"


def _points(ring: Column) -> Column:
    return F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))


def parse_geometry(text: Column) -> Column:
    g = F.from_json(text, GEOMETRY_SCHEMA)
    poly = F.from_json(g["coordinates"], "array<array<array<double>>>")
    multi = F.from_json(g["coordinates"], "array<array<array<array<double>>>>")
    as_poly = F.array(F.transform(poly, _points))
    as_multi = F.transform(multi, lambda p: F.transform(p, _points))
    empty = F.array().cast("array<array<array<struct<x:double,y:double>>>>")
    return (
        F.when(text.isNull() | (F.trim(text) == "null"), empty)
        .when(g["type"] == "Polygon", as_poly)
        .when(g["type"] == "MultiPolygon", as_multi)
        .otherwise(empty)
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature: ``properties`` (text values by name) and ``geometry``."""
    files = spark.read.text(path, wholetext=True)
    text = F.trim(F.col("value"))
    is_collection = F.get_json_object(text, "$.type") == F.lit("FeatureCollection")
    collection = F.from_json(text, "struct<features:array<string>>")["features"]
    lines = F.filter(F.split(text, "\n"), lambda s: F.length(F.trim(s)) > 0)
    feats = files.select(F.explode(F.when(is_collection, collection).otherwise(lines)).alias("f"))
    parsed = feats.select(F.from_json("f", FEATURE_SCHEMA).alias("p"))
    return parsed.select(F.col("p.properties").alias("properties"), parse_geometry(F.col("p.geometry")).alias("geometry"))
