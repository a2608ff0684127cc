"""Reports over the stages: class tables, coverage, duplicates, profiles and lookups.

All are grouped aggregates over stored stages; conditional counts are folded
into one aggregate per report so each needs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.functions.affordability import CLASS_LABELS, NO_DATA
from areaframe.functions.geometry_columns import all_points, is_empty, parts, point_count, ring_count, ring_formula_area, to_web_mercator
from areaframe.functions.keys import block_id, id_prefix
from areaframe.operators.medians import exact_medians
from areaframe.plans import affordability, boundaries, home_values, survey
from areaframe.plans.home_values import HEADER_LINES, crosswalk_data_lines
from areaframe.sources.tables import read_table

CLASS_COLUMNS = ["highly_inclusive", "inclusive", "at_risk", "exclusionary", "extremely_exclusionary"]


def _class_counts(label_col: str) -> list[Column]:
    counts = [F.count_if(F.col(label_col) == F.lit(NO_DATA)).alias("no_data")]
    counts += [F.count_if(F.col(label_col) == F.lit(lab)).alias(name) for lab, name in zip(CLASS_LABELS, CLASS_COLUMNS)]
    return counts


# --- affordability reports -------------------------------------------------------------


def class_agreement_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places per (block-value class, survey-value class) pair."""
    return (
        affordability.place_affordability(spark, tables_dir)
        .groupBy("avm_income_ratio_category", "census_income_ratio_category")
        .agg(F.count(F.lit(1)).alias("places"))
    )


def metro_affordability_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metro: places, places per block-value class, median positive rounded ratio."""
    final = affordability.place_affordability(spark, tables_dir)
    positive = F.when(F.col("avm_income_ratio") > 0, F.col("avm_income_ratio"))
    counts = final.groupBy("cbsa_2020_id").agg(
        F.first("cbsa_name").alias("cbsa_name"),
        F.count(F.lit(1)).alias("places"),
        *_class_counts("avm_income_ratio_category"),
    )
    medians = exact_medians(final, ["cbsa_2020_id"], {"median_avm_income_ratio": positive})
    return counts.join(medians, "cbsa_2020_id", "left")


def state_affordability_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state prefix: places, places per block-value class, places without a survey class."""
    final = affordability.place_affordability(spark, tables_dir)
    return final.groupBy(id_prefix("place_2020_id", 2).alias("state")).agg(
        F.count(F.lit(1)).alias("places"),
        *_class_counts("avm_income_ratio_category"),
        F.count_if(F.col("census_income_ratio_category") == F.lit(NO_DATA)).alias("census_no_data"),
    )


def dropped_places_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place boundary missing from the flagship table, with the first stage that lost it."""
    shapes = read_table(spark, tables_dir, "place_shapes").select(F.col("GEOID").alias("place_2020_id"), F.col("STUSPS").alias("state"))
    clean = boundaries.clean_place_boundaries(spark, tables_dir).select("place_2020_id", F.lit(True).alias("_clean"))
    assigned = boundaries.place_metro_assignment(spark, tables_dir).select("place_2020_id", "cbsa_2020_id")
    incomes = survey.metro_income_survey(spark, tables_dir).select("cbsa_2020_id", F.lit(True).alias("_income")).distinct()
    surveyed = survey.place_survey_values(spark, tables_dir).select("place_2020_id", F.lit(True).alias("_survey")).distinct()
    ratios = (
        affordability.place_ratios_raw(spark, tables_dir)
        .groupBy("place_2020_id")
        .agg(F.bool_or(F.col("avm_income_ratio").isNotNull() | F.col("census_income_ratio").isNotNull()).alias("_ratio"))
    )
    final = affordability.place_affordability(spark, tables_dir).select("place_2020_id").distinct()
    missing = shapes.join(final, "place_2020_id", "left_anti")
    staged = (
        missing.join(clean, "place_2020_id", "left")
        .join(assigned, "place_2020_id", "left")
        .join(incomes, "cbsa_2020_id", "left")
        .join(surveyed, "place_2020_id", "left")
        .join(ratios, "place_2020_id", "left")
    )
    reason = (
        F.when(F.col("_clean").isNull(), F.lit("erased by water"))
        .when(F.col("cbsa_2020_id").isNull(), F.lit("no metro"))
        .when(F.col("_income").isNull(), F.lit("no metro income"))
        .when(F.col("_survey").isNull(), F.lit("no survey value"))
        .otherwise(F.lit("no ratio"))
    )
    return staged.select("place_2020_id", "state", reason.alias("reason"))


def state_places(spark: SparkSession, tables_dir: str, prefix: str = "72") -> DataFrame:
    """Flagship rows whose place id starts with ``prefix`` (Puerto Rico by default)."""
    return affordability.place_affordability(spark, tables_dir).where(F.col("place_2020_id").startswith(prefix))


def known_place_lookup(spark: SparkSession, tables_dir: str, name: str | None = None, known_place: str = "4800417") -> DataFrame:
    """The assigned metro of the place called ``name`` (exact text); the smallest id wins.

    Without a name, the name of place ``known_place`` in the flagship table is looked up.
    """
    final = affordability.place_affordability(spark, tables_dir).select("place_2020_id", "place_name", "cbsa_2020_id", "cbsa_name")
    if name is None:
        target = final.where(F.col("place_2020_id") == known_place).select("place_name").distinct()
    else:
        target = spark.createDataFrame([(name,)], "place_name string")
    hits = final.join(target, "place_name", "left_semi")
    return hits.groupBy("place_name").agg(F.min(F.struct("place_2020_id", "cbsa_2020_id", "cbsa_name")).alias("b")).select(
        "b.place_2020_id", "place_name", "b.cbsa_2020_id", "b.cbsa_name"
    )


# --- home value reports ------------------------------------------------------------------


def places_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valued places and tracts per two-digit prefix."""
    p = home_values.place_home_values(spark, tables_dir).groupBy(id_prefix("place_2020_id", 2).alias("state")).agg(
        F.count(F.lit(1)).alias("places")
    )
    t = home_values.tract_home_values(spark, tables_dir).groupBy(id_prefix("tract_2020_id", 2).alias("state")).agg(
        F.count(F.lit(1)).alias("tracts")
    )
    return p.join(t, "state", "full").select(
        "state", F.coalesce("places", F.lit(0)).alias("places"), F.coalesce("tracts", F.lit(0)).alias("tracts")
    )


def national_median_place_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, median and mean of place home values."""
    places = home_values.place_home_values(spark, tables_dir).withColumn("_all", F.lit("all"))
    totals = places.groupBy("_all").agg(F.count(F.lit(1)).alias("places"), F.avg("avm_2023").alias("mean_avm_2023"))
    median = exact_medians(places, ["_all"], {"median_avm_2023": "avm_2023"})
    return totals.join(median, "_all").select("places", "median_avm_2023", "mean_avm_2023")


def place_value_deciles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of place home values from a mergeable sketch."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    vals = home_values.place_home_values(spark, tables_dir).agg(
        F.percentile_approx("avm_2023", qs, 10000).alias("v")
    )
    return vals.select(F.posexplode("v").alias("i", "value")).select(
        ((F.col("i") + 1) / F.lit(10.0)).alias("q"), F.col("value").cast("double").alias("value")
    )


def state_distinct_blocks_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and approximate distinct block ids per prefix of the block file."""
    bv = read_table(spark, tables_dir, "block_values").select("block_2020")
    return bv.groupBy(id_prefix("block_2020", 2).alias("state")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("block_2020", 0.01).alias("blocks")
    ).select("state", "rows", F.least("blocks", "rows").alias("blocks"))


def duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys and repeated whole rows in the block file, crosswalk lines and place values."""
    bv = read_table(spark, tables_dir, "block_values")
    lines = crosswalk_data_lines(read_table(spark, tables_dir, "xwalk_rows"))
    pv = home_values.place_home_values(spark, tables_dir)

    def summary(source: str, df: DataFrame, key: str, row_cols: list[str]) -> DataFrame:
        # dealt out first: a small file may hold more distinct rows than one task should
        keyed = df.select(F.col(key).alias("_k"), F.struct(*row_cols).alias("_r")).repartition("_k", "_r")
        per_row = keyed.groupBy("_k", "_r").agg(F.count(F.lit(1)).alias("n"))
        per_key = per_row.groupBy("_k").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("r"))
        return per_key.agg(
            F.lit(source).alias("source"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.count("_k").alias("distinct_keys"),
            F.coalesce(F.sum("r"), F.lit(0)).alias("_distinct_rows"),
        ).select(
            "source", "rows", "distinct_keys", (F.col("rows") - F.col("distinct_keys")).alias("repeated_keys"),
            (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
        )

    xcols = [c for c in read_table(spark, tables_dir, "xwalk_rows").columns if c not in ("source_file", "line_no")]
    return (
        summary("block_values", bv, "block_2020", bv.columns)
        .unionByName(summary("xwalk_rows", lines, "block_2020", xcols))
        .unionByName(summary("place_home_values", pv, "place_2020_id", pv.columns))
    )


def crosswalk_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks whose crosswalk lines name more than one place, and the place the first line keeps."""
    lines = crosswalk_data_lines(read_table(spark, tables_dir, "xwalk_rows"))
    agg = lines.groupBy("block_2020").agg(
        F.count_distinct("place_2020_id").alias("places"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("source_file").alias("files"),
        F.min(F.struct("source_file", "line_no", "place_2020_id")).alias("_first"),
    )
    return agg.where(F.col("places") >= 2).select(
        "block_2020", "places", "lines", "files", F.col("_first.place_2020_id").alias("kept_place_2020_id")
    )


def crosswalk_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crosswalk file: header and data lines, line range, states, blocks, repeats, unnamed lines."""
    rows = read_table(spark, tables_dir, "xwalk_rows")
    data = F.col("line_no") > HEADER_LINES
    blk = F.when(data, block_id())
    agg = rows.groupBy("source_file").agg(
        F.count_if(~data).alias("header_lines"),
        F.count_if(data).alias("data_lines"),
        F.min(F.when(data, F.col("line_no"))).alias("first_line"),
        F.max(F.when(data, F.col("line_no"))).alias("last_line"),
        F.count_distinct(F.when(data, F.col("state"))).alias("states"),
        F.count_distinct(blk).alias("blocks"),
        F.count_if(data & F.col("PlaceName").isNull()).alias("unnamed_lines"),
    )
    return agg.select(
        "source_file", "header_lines", "data_lines", "first_line", "last_line", "states", "blocks",
        (F.col("data_lines") - F.col("blocks")).alias("repeated_blocks"), "unnamed_lines",
    )


def block_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prefix: blocks with a value, with a place, with both, or with only one."""
    v = read_table(spark, tables_dir, "block_values").select("block_2020").distinct().withColumn("_v", F.lit(True))
    x = home_values.block_crosswalk(spark, tables_dir).select("block_2020").withColumn("_x", F.lit(True))
    both = v.join(x, "block_2020", "full")
    return both.groupBy(id_prefix("block_2020", 2).alias("state")).agg(
        F.count_if(F.col("_v").isNotNull()).alias("value_blocks"),
        F.count_if(F.col("_x").isNotNull()).alias("xwalk_blocks"),
        F.count_if(F.col("_v").isNotNull() & F.col("_x").isNotNull()).alias("in_both"),
        F.count_if(F.col("_v").isNotNull() & F.col("_x").isNull()).alias("value_only"),
        F.count_if(F.col("_v").isNull() & F.col("_x").isNotNull()).alias("xwalk_only"),
    )


# --- layer reports ----------------------------------------------------------------------


def layer_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature count, empty features and bounding box of each boundary layer."""

    def extent(name: str, table: str) -> DataFrame:
        df = read_table(spark, tables_dir, table).select("geometry")
        pts = all_points("geometry")
        return df.agg(
            F.lit(name).alias("layer"),
            F.count(F.lit(1)).alias("features"),
            F.count_if(is_empty("geometry")).alias("empty_features"),
            F.min(F.array_min(F.transform(pts, lambda p: p["x"]))).alias("min_x"),
            F.min(F.array_min(F.transform(pts, lambda p: p["y"]))).alias("min_y"),
            F.max(F.array_max(F.transform(pts, lambda p: p["x"]))).alias("max_x"),
            F.max(F.array_max(F.transform(pts, lambda p: p["y"]))).alias("max_y"),
        )

    return extent("place", "place_shapes").unionByName(extent("metro", "metro_shapes")).unionByName(extent("water", "water_areas"))


def web_mercator_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place boundaries reprojected to spherical web mercator metres."""
    return read_table(spark, tables_dir, "place_shapes").select("GEOID", to_web_mercator("geometry").alias("geometry"))


def layer_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and metros as one table of (layer, id, geometry)."""
    p = read_table(spark, tables_dir, "place_shapes").select(F.lit("place").alias("layer"), F.col("GEOID").alias("id"), "geometry")
    m = read_table(spark, tables_dir, "metro_shapes").select(F.lit("metro").alias("layer"), F.col("GEOID").alias("id"), "geometry")
    return p.unionByName(m)


def ring_statistics(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "ring_area": ring_formula_area("geometry"),
            "parts": parts("geometry"),
            "rings": ring_count("geometry"),
            "points": point_count("geometry"),
        }
    )
