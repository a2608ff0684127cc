"""Block home values rolled up to places and tracts.

The crosswalk assigns each 2020 Census block to one place.  Block values are
joined to it by exact block id and rolled up with exact medians: per place
(only blocks inside a place) and per tract (all blocks, by id prefix).

Plan shape: the crosswalk keep-first aggregate and the block join both
partition on ``block_2020``; the place and tract roll-ups partition on their
group keys after a map-side count of repeated values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.functions.keys import block_id, id_prefix, nan_to_null, place_id
from areaframe.operators.keep_first import keep_first
from areaframe.operators.medians import approx_medians, exact_medians
from areaframe.sources.tables import read_table
from areaframe.stages import stage

HEADER_LINES = 2
PLACE_KEYS = ["place_2020_id", "PlaceName", "stab"]


# --- operators ---------------------------------------------------------------


def crosswalk_data_lines(xwalk_rows: DataFrame) -> DataFrame:
    """Data lines of the raw crosswalk files (the first two lines of each file are headers),
    with block and place ids built from the text exactly as stored."""
    return xwalk_rows.where(F.col("line_no") > HEADER_LINES).withColumns(
        {"block_2020": block_id(), "place_2020_id": place_id()}
    )


def dedupe_crosswalk(lines: DataFrame) -> DataFrame:
    """One place per block: the line first by (source_file, line_no)."""
    return keep_first(
        lines, ["block_2020"], ["source_file", "line_no"], ["place_2020_id", "PlaceName", "stab"]
    )


def clean_block_values(block_values: DataFrame) -> DataFrame:
    """Id, median value (renamed ``avm_2023``) and appreciation; NaN becomes null."""
    return block_values.select(
        "block_2020",
        nan_to_null(F.col("p50_avm_202312").cast("double")).alias("avm_2023"),
        nan_to_null(F.col("avg_annual_hpa_2012_2024").cast("double")).alias("avg_annual_hpa_2012_2024"),
    )


def attach_places(values: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Inner join of block values with the one-place-per-block crosswalk."""
    return values.join(crosswalk, "block_2020", "inner").select(
        "block_2020", "avm_2023", "avg_annual_hpa_2012_2024", "place_2020_id", "PlaceName", "stab"
    )


def place_value_groups(block_places: DataFrame, median=exact_medians) -> DataFrame:
    """Medians per (place id, name, state abbreviation) before valueless groups are dropped."""
    named = block_places.dropna(how="any", subset=PLACE_KEYS)
    rolled = median(named, PLACE_KEYS, {"avm": "avm_2023", "hpa": "avg_annual_hpa_2012_2024"})
    return rolled.select(
        *PLACE_KEYS,
        F.rint(F.col("avm")).alias("avm_2023"),
        F.col("hpa").alias("avg_annual_hpa_2012_2024"),
    )


def valued_places(groups: DataFrame) -> DataFrame:
    return groups.where(F.col("avm_2023").isNotNull())


def tract_values(values: DataFrame, median=exact_medians) -> DataFrame:
    """Medians per tract (first 11 characters of the block id) from every block row."""
    rolled = median(
        values.withColumn("tract_2020_id", id_prefix("block_2020", 11)),
        ["tract_2020_id"],
        {"avm": "avm_2023", "hpa": "avg_annual_hpa_2012_2024"},
    )
    return rolled.select(
        "tract_2020_id", F.rint(F.col("avm")).alias("avm_2023"), F.col("hpa").alias("avg_annual_hpa_2012_2024")
    )


# --- jobs ----------------------------------------------------------------------


def block_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored one-place-per-block crosswalk built from the raw crosswalk lines."""
    return stage(
        spark,
        tables_dir,
        "block_crosswalk",
        lambda: dedupe_crosswalk(crosswalk_data_lines(read_table(spark, tables_dir, "xwalk_rows"))),
    )


def block_values_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored block values: id, ``avm_2023`` and appreciation, NaN as null, repeats kept."""
    return stage(
        spark, tables_dir, "block_values_clean", lambda: clean_block_values(read_table(spark, tables_dir, "block_values"))
    )


def block_place_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each block value row with the place its block is assigned to."""
    return attach_places(block_values_clean(spark, tables_dir), block_crosswalk(spark, tables_dir))


def place_value_groups_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place groups including those whose blocks carry no value (input of the uniqueness check)."""
    return stage(
        spark, tables_dir, "place_value_groups", lambda: place_value_groups(block_place_values(spark, tables_dir))
    )


def place_home_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median block value (whole dollars, halves to even) and median appreciation per place."""
    return stage(spark, tables_dir, "place_home_values", lambda: valued_places(place_value_groups_all(spark, tables_dir)))


def tract_home_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median block value and appreciation per tract, valueless tracts kept."""
    return stage(spark, tables_dir, "tract_home_values", lambda: tract_values(block_values_clean(spark, tables_dir)))


def place_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place values with sketch-based medians: same rows, bounded rank error."""
    groups = place_value_groups(block_place_values(spark, tables_dir), median=approx_medians)
    return valued_places(groups)
