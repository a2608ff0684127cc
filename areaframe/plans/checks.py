"""Data checks on place values, cleaned boundaries and the flagship table.

Thresholds are parameters; the defaults are those of a national run, so on
small extracts the size and coverage checks are expected to fail.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.functions import shape_checks
from areaframe.functions.affordability import CLASS_LABELS, NO_DATA
from areaframe.functions.geometry_columns import is_empty
from areaframe.functions.keys import id_prefix
from areaframe.operators.checks import Check, run_checks
from areaframe.operators.medians import exact_medians
from areaframe.operators.spatial import per_shape
from areaframe.plans import affordability, boundaries, home_values
from areaframe.sources.tables import read_table


def with_validity(df: DataFrame, id_col: str) -> DataFrame:
    """``df``'s ids with an ``is_valid`` flag for their geometry."""
    return per_shape(df, [id_col], lambda s: (shape_checks.is_valid(s),), [("is_valid", pa.bool_(), "boolean")])


def place_value_checks(
    spark: SparkSession,
    tables_dir: str,
    min_places: int = 30000,
    known_place: str = "4800417",
    states: int = 51,
    min_median: float = 200000,
    tract_states: int | None = None,
) -> DataFrame:
    """Unique places, enough places, a known place, state coverage and a plausible median.

    ``tract_states`` is for regions whose tracts lie in other states than their places.
    """
    groups = home_values.place_value_groups_all(spark, tables_dir)
    places = home_values.place_home_values(spark, tables_dir)
    tracts = home_values.tract_home_values(spark, tables_dir)
    g = run_checks(groups, [Check("unique_place_id", F.count(F.lit(1)) - F.count_distinct("place_2020_id"), 0, "eq")])
    p = run_checks(
        places,
        [
            Check("min_places", F.count(F.lit(1)), min_places, "gt"),
            Check("known_place_once", F.count_if(F.col("place_2020_id") == known_place), 1, "eq"),
            Check("place_states", F.count_distinct(id_prefix("place_2020_id", 2)), states, "eq"),
        ],
    )
    median = exact_medians(places.withColumn("_all", F.lit("all")), ["_all"], {"median": "avm_2023"})
    m = run_checks(median, [Check("median_place_value", F.max("median"), min_median, "gt")])
    t = run_checks(tracts, [Check("tract_states", F.count_distinct(id_prefix("tract_2020_id", 2)), tract_states or states, "eq")])
    return g.unionByName(p).unionByName(m).unionByName(t)


def boundary_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No place lost to water erasing, in total or per state; geometry present and valid."""
    shapes = read_table(spark, tables_dir, "place_shapes")
    clean = boundaries.clean_place_boundaries(spark, tables_dir)
    s_counts = shapes.groupBy(F.col("STUSPS").alias("state")).agg(F.count(F.lit(1)).alias("s"))
    b_counts = clean.groupBy("state").agg(F.count(F.lit(1)).alias("b"))
    per_state = s_counts.join(b_counts, "state", "full").select(
        F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("b", F.lit(0)).alias("b")
    )
    lost = run_checks(
        per_state,
        [
            Check("places_preserved", F.sum("s") - F.sum("b"), 0, "eq"),
            Check("states_preserved", F.count_if(F.col("s") != F.col("b")), 0, "eq"),
        ],
    )
    valid = with_validity(clean.select("place_2020_id", "geometry"), "place_2020_id").join(
        clean.select("place_2020_id", (~is_empty("geometry")).alias("present")), "place_2020_id"
    )
    geo = run_checks(
        valid,
        [
            Check("geometry_present", F.count_if("present"), 1, "ge"),
            Check("geometry_valid", F.count_if(~F.col("is_valid")), 0, "eq"),
        ],
    )
    return lost.unionByName(geo)


def final_table_checks(
    spark: SparkSession,
    tables_dir: str,
    min_rows: int = 20000,
    states: int = 52,
    prefix: str = "72",
    known_place: str = "4800417",
    known_metro: str = "10020",
) -> DataFrame:
    """Checks on the flagship table before it is published."""
    final = affordability.place_affordability(spark, tables_dir)
    required = [name for name, _ in affordability.DATA_DICTIONARY] + ["hpa_2012_2024", "geometry"]
    missing = len([c for c in required if c not in final.columns])
    allowed = CLASS_LABELS + [NO_DATA]
    recomputed = F.abs(F.col("avm_2023") / F.col("cbsa_income_2022") - F.col("avm_income_ratio"))
    valid = with_validity(final.select("place_2020_id", "geometry").distinct(), "place_2020_id")
    table = final.join(valid, "place_2020_id", "left")
    return run_checks(
        table,
        [
            Check("unique_place_id", F.count(F.lit(1)) - F.count_distinct("place_2020_id"), 0, "eq"),
            Check("min_rows", F.count(F.lit(1)), min_rows, "gt"),
            Check("state_count", F.count_distinct(id_prefix("place_2020_id", 2)), states, "eq"),
            Check("required_columns", F.lit(missing), 0, "eq"),
            Check("prefix_present", F.count_if(F.col("place_2020_id").startswith(prefix)), 1, "ge"),
            Check(
                "avm_class_values",
                F.count_if(F.col("avm_income_ratio_category").isNull() | ~F.col("avm_income_ratio_category").isin(allowed)),
                0,
                "eq",
            ),
            Check(
                "avm_ratio_recomputed",
                F.count_if(
                    F.col("avm_2023").isNotNull()
                    & F.col("cbsa_income_2022").isNotNull()
                    & (F.coalesce(recomputed, F.lit(0.0)) >= 0.1)
                ),
                0,
                "eq",
            ),
            Check(
                "key_fields_null",
                F.count_if(F.col("place_2020_id").isNull() | F.col("place_name").isNull() | F.col("cbsa_name").isNull()),
                0,
                "eq",
            ),
            Check("geometry_valid", F.count_if(~F.coalesce(F.col("is_valid"), F.lit(True))), 0, "eq"),
            Check(
                "known_place_metro",
                F.count_if((F.col("place_2020_id") == known_place) & (F.col("cbsa_2020_id") == known_metro)),
                1,
                "ge",
            ),
        ],
    )
