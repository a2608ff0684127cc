"""Published files: CSV tables, GeoJSON features, GeoParquet layers and per-state shapefiles.

Every writer publishes a complete file set under its final name by writing
under a temporary name and renaming, so an interrupted run never leaves a
partial set behind.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.functions import geo_arrow
from areaframe.plans import affordability, boundaries, home_values
from areaframe.session import run_dir, run_id
from areaframe.sinks import geojson, geoparquet, shapefile
from areaframe.sinks.text_files import read_data_lines, write_csv, write_csv_records, write_lines
from areaframe.stages import full_path, replace_path

ATTRIBUTE_COLUMNS = [c for c in affordability.FINAL_COLUMNS if c != "geometry"]


def output_dir(spark: SparkSession, tables_dir: str, name: str, root: str | None = None) -> str:
    return f"{root or run_dir(spark, tables_dir) + '/outputs/' + run_id(spark)}/{name}"


# --- CSV ----------------------------------------------------------------------------------


def place_values_quoted_csv(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Place and tract values as text that quotes text but not numbers; returns the data lines."""
    out = []
    for file, df in (
        ("place", home_values.place_home_values(spark, tables_dir)),
        ("tract", home_values.tract_home_values(spark, tables_dir)),
    ):
        records = write_csv_records(spark, df, output_dir(spark, tables_dir, f"{file}_values_csv", root), style="nonnumeric")
        out.append(records.select(F.lit(file).alias("file"), "line"))
    return out[0].unionByName(out[1])


def raw_ratio_csv(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The unrounded ratio table as plain CSV with a header; returns the data lines."""
    raw = affordability.place_ratios_raw(spark, tables_dir).select(*affordability.RAW_RATIO_COLUMNS)
    return write_csv_records(spark, raw, output_dir(spark, tables_dir, "place_ratios_raw_csv", root))


def table_csv(spark: SparkSession, df: DataFrame, path: str) -> str:
    write_csv(spark, df, path)
    return path


# --- GeoJSON ------------------------------------------------------------------------------


def write_features(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write one GeoJSON feature per line; returns (place_2020_id, feature) as written."""
    feats = df.select("place_2020_id", geojson.feature_json(df).alias("line"))
    write_lines(spark, feats.select("line"), path)
    written = read_data_lines(spark, path)
    return written.select(
        F.get_json_object("line", "$.properties.place_2020_id").alias("place_2020_id"), F.col("line").alias("feature")
    )


def affordability_geojson(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The flagship table as line-delimited GeoJSON features in WGS84 degrees."""
    final = affordability.place_affordability(spark, tables_dir).select(*ATTRIBUTE_COLUMNS, "geometry")
    return write_features(spark, final, output_dir(spark, tables_dir, "place_affordability_geojson", root))


# --- GeoParquet ---------------------------------------------------------------------------


def feature_geoparquet(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Cleaned places and metros stored as GeoParquet in the order of their ids; returns the stored WKB per feature."""
    results = []
    for layer, id_col, df in (
        ("place", "place_2020_id", boundaries.clean_place_boundaries(spark, tables_dir)),
        ("metro", "cbsa_2020_id", boundaries.metro_boundaries(spark, tables_dir)),
    ):
        path = geoparquet.write_geoparquet(spark, df.orderBy(id_col), output_dir(spark, tables_dir, f"{layer}_geoparquet", root))
        stored = spark.read.parquet(path)
        results.append(stored.select(F.lit(layer).alias("layer"), F.col(id_col).alias("id"), F.col("geometry").alias("wkb")))
    return results[0].unionByName(results[1])


# --- shapefiles ---------------------------------------------------------------------------


def _spark_kinds(df: DataFrame, cols: list[str]) -> list[str]:
    types = dict(df.dtypes)
    return ["F" if types[c] in ("double", "float") else "N" if types[c] in ("bigint", "int") else "C" for c in cols]


def write_state_archives(spark: SparkSession, df: DataFrame, path: str, state_col: str = "state") -> DataFrame:
    """One zipped shapefile per state under ``path``; returns the manifest."""
    cols = [c for c in df.columns if c != "geometry"]
    fields = shapefile.short_field_names(cols)
    kinds = _spark_kinds(df, cols)
    tmp_dir = full_path(spark, f"{path}.tmp-{uuid.uuid4().hex}")
    manifest_schema = pa.schema(
        [
            ("state", pa.string()),
            ("file", pa.string()),
            ("features", pa.int64()),
            ("field_names", pa.list_(pa.struct([("column", pa.string()), ("field", pa.string())]))),
        ]
    )

    def one_state(table: pa.Table) -> pa.Table:
        import os

        state = table.column(state_col)[0].as_py()
        rows = list(zip(*[table.column(c).to_pylist() for c in cols])) if table.num_rows else []
        shapes = geo_arrow.decode(table.column("geometry"))
        data = shapefile.archive_bytes(f"places_{state}", fields, kinds, rows, shapes)
        filesystem, base = geoparquet.file_system(tmp_dir)
        filesystem.create_dir(base, recursive=True)
        name = f"places_{state}.zip"
        temp = f"{base}/.{name}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp) as f:
            f.write(data)
        filesystem.move(temp, f"{base}/{name}")
        mapping = [{"column": c, "field": f} for c, f in fields]
        return pa.Table.from_pylist(
            [{"state": state, "file": os.path.basename(name), "features": table.num_rows, "field_names": mapping}],
            schema=manifest_schema,
        )

    manifest = df.groupBy(state_col).applyInArrow(
        one_state, "state string, file string, features bigint, field_names array<struct<column:string,field:string>>"
    )
    rows = manifest.collect()
    replace_path(spark, tmp_dir, path)
    return spark.createDataFrame(
        [(r["state"], f"{path}/{r['file']}", r["features"], [(m["column"], m["field"]) for m in r["field_names"]]) for r in rows],
        "state string, path string, features bigint, field_names array<struct<column:string,field:string>>",
    )


def state_shapefile_archives(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The flagship table as one zipped shapefile per state, with unique short field names."""
    final = affordability.place_affordability(spark, tables_dir).select(*ATTRIBUTE_COLUMNS, "geometry")
    return write_state_archives(spark, final, output_dir(spark, tables_dir, "place_affordability_shapefiles", root))

