"""Archives and raw files unpacked on the executors.

Archives are unpacked in parallel and never pass through the driver.
"""

from __future__ import annotations

import csv
import io
import zipfile

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.functions import geo_arrow
from areaframe.functions.geo_arrow import GEOMETRY_DDL
from areaframe.sinks import shapefile
from areaframe.sinks.geoparquet import file_system
from areaframe.sources.csv_records import read_csv_records
from areaframe.stages import settled

#: Tasks that read archive members; with more members than this, a task reads several in turn.
MOST_TASKS = 10_000
#: Bytes of an archive with one member of an empty name and no content; shorter ones have no members.
LEAST_ARCHIVE = 98


def _opened(path: str):
    """A file of any file system, open for reading at any place."""
    filesystem, name = file_system(path)
    return filesystem.open_input_file(name)


def _files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")


def read_zipped_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """CSV members of every ZIP archive under ``path``, columns picked by header name, all as text.

    Empty fields become null. One step lists the members of each archive from its directory; then
    each member has a task of its own, which unpacks it as a stream. No archive or member is
    held in memory, whatever its size.
    """
    schema = pa.schema([(c, pa.string()) for c in columns])

    def members(batches):
        for b in batches:
            for archive in b.column(0).to_pylist():
                with _opened(archive) as f, zipfile.ZipFile(f) as z:
                    names = [n for n in z.namelist() if n.lower().endswith(".csv")]
                yield pa.RecordBatch.from_arrays([pa.array([archive] * len(names), pa.string()), pa.array(names, pa.string())], ["archive", "member"])

    def rows(batches):
        convert = pacsv.ConvertOptions(column_types=schema, include_columns=columns, strings_can_be_null=True, null_values=[""])
        parse = pacsv.ParseOptions(newlines_in_values=True)
        for b in batches:
            for archive, member in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                with _opened(archive) as f, zipfile.ZipFile(f) as z, z.open(member) as data:
                    if z.getinfo(member).file_size:
                        yield from pacsv.open_csv(data, convert_options=convert, parse_options=parse)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).where(F.col("length") >= LEAST_ARCHIVE).select("path")
    listed = settled(archives.mapInArrow(members, "archive string, member string"))
    tasks = max(1, min(listed.count(), MOST_TASKS))
    dealt = listed.repartitionByRange(tasks, "archive", "member")
    return dealt.mapInArrow(rows, ", ".join(f"`{c}` string" for c in columns))


def read_csv_lines(spark: SparkSession, path: str, encoding: str = "latin-1", glob: str = "*.csv") -> DataFrame:
    """Every CSV record of every file under ``path``: file name, 1-based record number and fields.

    Quoted fields with commas or line breaks stay intact. Empty lines are counted but left out.
    """
    schema = pa.schema([("source_file", pa.string()), ("line_no", pa.int64()), ("fields", pa.list_(pa.string()))])

    def run(batches):
        for b in batches:
            fields = pa.array(list(csv.reader(b.column(2).to_pylist())), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([b.column(0).cast(pa.string()), b.column(1), fields], schema=schema)

    name = F.url_decode(F.replace(F.element_at(F.split("file", "/"), -1), F.lit("+"), F.lit("%2B")))
    records = read_csv_records(spark, path, encoding, glob).select(name.alias("source_file"), F.col("record_no").alias("line_no"), "record")
    return records.mapInArrow(run, "source_file string, line_no bigint, fields array<string>")


def first_header(spark: SparkSession, path: str, encoding: str = "latin-1", glob: str = "*.csv") -> list[str]:
    """Fields of the first record of the first file under ``path`` that is not empty; only its beginning is read."""
    def run(batches):
        for b in batches:
            for file in b.column(0).to_pylist():
                with _opened(file) as f, io.TextIOWrapper(f, encoding, "replace", newline="") as text:
                    yield pa.RecordBatch.from_arrays([pa.array([next(csv.reader(text), [])], pa.list_(pa.string()))], ["fields"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).where(F.col("length") > 0).select("path")
    first = files.orderBy(F.element_at(F.split("path", "/"), -1)).limit(1).mapInArrow(run, "fields array<string>").first()
    return list(first["fields"]) if first else []


def read_shapefile_archives(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """Features of every zipped shapefile under ``path``: the named text fields and the geometry."""
    schema = pa.schema([(f, pa.string()) for f in fields] + [("geometry", geo_arrow.GEOMETRY_TYPE)])

    def run(batches):
        for b in batches:
            for blob in b.column(b.schema.get_field_index("content")).to_pylist():
                _, rows, shapes = shapefile.read_archive(blob)
                cols = [pa.array([r.get(f) for r in rows], pa.string()) for f in fields]
                cols.append(geo_arrow.encode(shapes))
                yield pa.RecordBatch.from_arrays(cols, schema=schema)

    ddl = ", ".join(f"`{f}` string" for f in fields) + f", geometry {GEOMETRY_DDL}"
    return _files(spark, path, "*.zip").mapInArrow(run, ddl)
