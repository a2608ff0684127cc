"""Line-oriented file sets: CSV variants and line-delimited JSON.

Each Spark task writes one part file, and every part file starts with the
header, so any file of the set can be read on its own.  A set is written
under a temporary name and moved into place when complete, so readers see the
old set or the new one, never a mix.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.functions.text import csv_field, csv_header
from areaframe.stages import settled, write_atomically


def csv_lines(df: DataFrame, style: str) -> DataFrame:
    """One ``line`` per row: the fields joined by commas."""
    fields = [csv_field(name, dtype, style) for name, dtype in df.dtypes]
    return df.select(F.concat_ws(",", *fields).alias("line"))


LINE_SCHEMA = pa.schema([pa.field("line", pa.string())])


def _with_header(header: str | None):
    def run(batches):
        if header is not None:
            yield pa.RecordBatch.from_arrays([pa.array([header], pa.string())], schema=LINE_SCHEMA)
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0).cast(pa.string())], schema=LINE_SCHEMA)

    return run


def write_lines(spark: SparkSession, lines: DataFrame, path: str, header: str | None = None) -> str:
    """Write the ``line`` column as text part files, each beginning with ``header``."""
    out = lines.select("line").mapInArrow(_with_header(header), "line string")
    return write_atomically(spark, path, lambda tmp: out.write.mode("overwrite").text(tmp))


def read_data_lines(spark: SparkSession, path: str, header: str | None = None) -> DataFrame:
    """Lines of a written set, header lines left out."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return lines if header is None else lines.where(F.col("line") != F.lit(header))


def write_csv(spark: SparkSession, df: DataFrame, path: str, style: str = "plain") -> tuple[str, str]:
    """Write ``df`` as CSV part files with a header; returns (path, header)."""
    header = csv_header(df.columns, style)
    write_lines(spark, csv_lines(df, style), path, header)
    return path, header


def write_csv_records(spark: SparkSession, df: DataFrame, path: str, style: str = "plain") -> DataFrame:
    """Write ``df`` like :func:`write_csv` and return the ``line`` of every record.

    A record whose text holds line breaks is one row, which the lines of the files alone do not tell.
    """
    records = settled(csv_lines(df, style))
    write_lines(spark, records, path, csv_header(df.columns, style))
    return records
