"""Conversions between a WKB column and the nested polygon type, in Arrow batches."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaframe.functions import geo_arrow, wkb
from areaframe.functions.geo_arrow import GEOMETRY_DDL

CRS_METADATA = {"crs": "EPSG:4326"}


def geometry_from_wkb(df: DataFrame, id_col: str, wkb_col: str = "wkb") -> DataFrame:
    """``id_col``, the WKB and the decoded geometry, tagged with its coordinate system."""
    schema = pa.schema([(id_col, pa.string()), (wkb_col, pa.binary()), ("geometry", geo_arrow.GEOMETRY_TYPE)])

    def run(batches):
        for b in batches:
            blobs = b.column(b.schema.get_field_index(wkb_col)).to_pylist()
            shapes = [wkb.decode(x) if x is not None else [] for x in blobs]
            yield pa.RecordBatch.from_arrays(
                [b.column(b.schema.get_field_index(id_col)), pa.array(blobs, pa.binary()), geo_arrow.encode(shapes)],
                schema=schema,
            )

    out = df.select(id_col, wkb_col).mapInArrow(run, f"{id_col} string, {wkb_col} binary, geometry {GEOMETRY_DDL}")
    return out.select(id_col, wkb_col, F.col("geometry").alias("geometry", metadata=CRS_METADATA))


def wkb_from_geometry(df: DataFrame, id_col: str, multi: bool | None = None) -> DataFrame:
    """``id_col`` and the WKB of ``geometry`` (MultiPolygon when ``multi``, else by part count)."""
    schema = pa.schema([(id_col, pa.string()), ("wkb", pa.binary())])

    def run(batches):
        for b in batches:
            shapes = geo_arrow.decode(b.column(b.schema.get_field_index("geometry")))
            yield pa.RecordBatch.from_arrays(
                [b.column(b.schema.get_field_index(id_col)), pa.array([wkb.encode(s, multi) for s in shapes], pa.binary())],
                schema=schema,
            )

    return df.select(id_col, "geometry").mapInArrow(run, f"{id_col} string, wkb binary")


def read_geoparquet(spark, path: str) -> DataFrame:
    """A GeoParquet folder back as a feature table: attributes as stored, WKB decoded to geometry.

    Attributes travel with their geometry, so features that share an id each come back once.
    """
    stored = spark.read.parquet(path)

    def run(batches):
        for b in batches:
            at = b.schema.get_field_index("geometry")
            shapes = [wkb.decode(x) if x is not None else [] for x in b.column(at).to_pylist()]
            columns = [geo_arrow.encode(shapes) if i == at else c for i, c in enumerate(b.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=b.schema.names)

    ddl = ", ".join(f"`{name}` {GEOMETRY_DDL if name == 'geometry' else kind}" for name, kind in stored.dtypes)
    return stored.mapInArrow(run, ddl).withMetadata("geometry", CRS_METADATA)
