"""Raw file ingestion: zipped block files, Latin-1 crosswalk files, GeoJSON,
zipped shapefiles and WKB columns, each turned into the tables the jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.functions.keys import nan_to_null
from areaframe.plans.home_values import HEADER_LINES
from areaframe.sources import archives, geojson, wkb_columns
from areaframe.sources.csv_files import read_csv_typed
from areaframe.stages import write_atomically

#: Value files by the folder that holds them: the columns with the id and the value, and further ones.
VALUE_FILES = {
    "place_avm": ("place_2020_id", "avm_2023", {"PlaceName": "string", "stab": "string", "avg_annual_hpa_2012_2024": "double"}),
    "place_survey": ("place_2020_id", "place_home_value_census_2022", {}),
    "metro_income": ("cbsa_2020_id", "cbsa_income_2022", {}),
}
BLOCK_FILE_COLUMNS = ["block_2020", "p50_avm_202312", "avg_annual_hpa_2012_2024"]
CROSSWALK_FIELDS = ["county", "tract", "block", "state", "place", "stab", "cntyname", "PlaceName", "pop20", "afact"]


def block_values_from_zips(spark: SparkSession, path: str) -> DataFrame:
    """Block values from CSV files inside ZIP archives: id kept as text, values as doubles, NaN and empty as null."""
    raw = archives.read_zipped_csv(spark, path, BLOCK_FILE_COLUMNS)
    return raw.select(
        "block_2020",
        nan_to_null(F.col("p50_avm_202312").try_cast("double")).alias("avm_2023"),
        nan_to_null(F.col("avg_annual_hpa_2012_2024").try_cast("double")).alias("avg_annual_hpa_2012_2024"),
    )


def crosswalk_lines_from_csv(spark: SparkSession, path: str, encoding: str = "latin-1") -> DataFrame:
    """Crosswalk data lines from Latin-1 CSV files with two header lines each.

    Fields are named by the first file's header line; the label line is dropped.
    """
    lines = archives.read_csv_lines(spark, path, encoding)
    names = archives.first_header(spark, path, encoding) or CROSSWALK_FIELDS
    data = lines.where(F.col("line_no") > HEADER_LINES)
    cols = {name: F.try_element_at("fields", F.lit(i + 1)) for i, name in enumerate(names)}
    out = data.select("source_file", "line_no", *[cols[n].alias(n) for n in CROSSWALK_FIELDS if n in cols])
    return out.withColumn("PlaceName", F.when(F.col("PlaceName") != "", F.col("PlaceName")))


def features_from_geojson(spark: SparkSession, path: str, properties: list[str]) -> DataFrame:
    feats = geojson.read_features(spark, path)
    return feats.select(*[F.col("properties")[p].alias(p) for p in properties], "geometry")


def features_from_shapefiles(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    return archives.read_shapefile_archives(spark, path, fields)


def values_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stored place values, survey values and metro incomes as one table; ``folder`` has one folder for each."""
    out = None
    for source, (id_column, value, more) in VALUE_FILES.items():
        rows = read_csv_typed(spark, f"{folder}/{source}", {id_column: "string", value: "double", **more})
        rows = rows.select(
            F.lit(source).alias("source"), F.col(id_column).alias("id"), F.col(value).alias("value"), *more
        )
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select("source", "id", "PlaceName", "stab", "value", "avg_annual_hpa_2012_2024")


def layers_from_geoparquet(spark: SparkSession, folders: dict[str, str], target: str) -> DataFrame:
    """GeoParquet layers (name -> folder) as one feature table in the order of layers and ids.

    Each layer is also stored under ``target`` as a table in ascending id order, which lets later
    reads by id skip most of its files.
    """
    out = None
    for layer, folder in folders.items():
        rows = wkb_columns.read_geoparquet(spark, folder).orderBy("id")
        table = write_atomically(spark, f"{target}/{layer}", rows.write.parquet)
        stored = spark.read.parquet(table).select(F.lit(layer).alias("layer"), "id", "name", "geometry")
        out = stored if out is None else out.union(stored)
    return out.orderBy("layer", "id")


def geometry_from_wkb(df: DataFrame, id_col: str) -> DataFrame:
    return wkb_columns.geometry_from_wkb(df, id_col)
