"""Readers for the raw input tables of a run.

Every job takes the folder that holds the raw tables and reads them here, so
the scan is a plain Parquet scan that Catalyst can prune and filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "block_values",
    "xwalk_rows",
    "survey_responses",
    "place_shapes",
    "metro_shapes",
    "water_areas",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
