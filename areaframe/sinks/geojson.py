"""GeoJSON features rendered as JSON text by Spark expressions.

Each feature is one line: ``{"type":"Feature","properties":{...},"geometry":{...}}``.
Properties keep nulls; a one-polygon shape is a Polygon, more make a
MultiPolygon, and an empty shape has a null geometry.  Coordinates are [x, y].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def coordinates(geom: Column) -> Column:
    return F.transform(geom, lambda poly: F.transform(poly, lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"]))))


def geometry_json(geom: Column | str) -> Column:
    g = F.col(geom) if isinstance(geom, str) else geom
    coords = coordinates(g)
    n = F.coalesce(F.size(g), F.lit(0))
    return (
        F.when(n == 0, F.lit("null"))
        .when(
            n == 1,
            F.concat(F.lit('{"type":"Polygon","coordinates":'), F.to_json(coords[0]), F.lit("}")),
        )
        .otherwise(F.concat(F.lit('{"type":"MultiPolygon","coordinates":'), F.to_json(coords), F.lit("}")))
    )


def feature_json(df: DataFrame, geom: str = "geometry") -> Column:
    props = [c for c in df.columns if c != geom]
    return F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.to_json(F.struct(*props), {"ignoreNullFields": "false"}),
        F.lit(',"geometry":'),
        geometry_json(geom),
        F.lit("}"),
    )


def _as_collection(batches):
    import pyarrow as pa

    lines = []
    for b in batches:
        lines += [x for x in b.column(0).to_pylist() if x is not None]
    if lines:
        text = '{"type":"FeatureCollection","features":[' + ",".join(lines) + "]}"
        yield pa.RecordBatch.from_arrays([pa.array([text], pa.string())], names=["value"])


def write_collections(df: DataFrame, path: str, geom: str = "geometry") -> None:
    """Write one FeatureCollection file per partition (each file as large as its partition)."""
    lines = df.select(feature_json(df, geom).alias("line"))
    lines.mapInArrow(_as_collection, "value string").write.mode("overwrite").text(path)
