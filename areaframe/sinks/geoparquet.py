"""GeoParquet files written by the executors.

Spark's Parquet writer cannot add a file-level metadata key, so each task
writes its own partition with PyArrow: attribute columns as they are, the
geometry as WKB, and the ``geo`` footer key naming the primary column, its
encoding and coordinate system.  Tasks write under a temporary name and
rename, so a retried task replaces its file rather than adding one; the
driver moves the finished folder into place.
"""

from __future__ import annotations

import json
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.functions import geo_arrow, wkb
from areaframe.stages import full_path, replace_path

GEO_METADATA = {
    "version": "1.0.0",
    "primary_column": "geometry",
    "columns": {
        "geometry": {
            "encoding": "WKB",
            "geometry_types": ["Polygon", "MultiPolygon"],
            "crs": {"id": {"authority": "EPSG", "code": 4326}},
        }
    },
}


def wkb_column(geoms) -> pa.Array:
    return pa.array([wkb.encode(s) for s in geo_arrow.decode(geoms)], pa.binary())


def file_system(path: str):
    """The file system of a full path and the path within it; Spark's forms file:/ and s3a:// included."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return pafs.LocalFileSystem(), path
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pafs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def write_geoparquet(spark: SparkSession, df: DataFrame, path: str, geom: str = "geometry") -> str:
    """Write ``df`` as a folder of GeoParquet files; returns ``path``."""
    tmp_dir = full_path(spark, f"{path}.tmp-{uuid.uuid4().hex}")
    attrs = [c for c in df.columns if c != geom]

    def run(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        filesystem, base = file_system(tmp_dir)
        filesystem.create_dir(base, recursive=True)
        final = f"{base}/part-{part:05d}.parquet"
        temp = f"{base}/.part-{part:05d}-{uuid.uuid4().hex}.parquet"
        writer = None
        rows = 0
        for batch in batches:
            cols = [batch.column(batch.schema.get_field_index(c)) for c in attrs]
            cols.append(wkb_column(batch.column(batch.schema.get_field_index(geom))))
            table = pa.Table.from_arrays(cols, names=attrs + [geom])
            if writer is None:
                schema = table.schema.with_metadata({b"geo": json.dumps(GEO_METADATA).encode()})
                writer = pq.ParquetWriter(temp, schema, filesystem=filesystem)
            writer.write_table(table.replace_schema_metadata(writer.schema.metadata))
            rows += table.num_rows
        if writer is not None:
            writer.close()
            filesystem.move(temp, final)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([rows], pa.int64())], names=["part", "rows"])

    df.mapInArrow(run, "part int, rows bigint").agg(F.sum("rows")).collect()
    replace_path(spark, tmp_dir, path)
    return path


def read_geo_metadata(path: str) -> dict:
    """The ``geo`` footer key of one GeoParquet file."""
    filesystem, base = file_system(path)
    with filesystem.open_input_file(base) as f:
        meta = pq.ParquetFile(f).schema_arrow.metadata or {}
    return json.loads(meta[b"geo"])


def list_parts(path: str) -> list[str]:
    filesystem, base = file_system(path)
    infos = filesystem.get_file_info(pafs.FileSelector(base))
    return sorted(os.path.join(path, os.path.basename(i.path)) for i in infos if i.path.endswith(".parquet"))
