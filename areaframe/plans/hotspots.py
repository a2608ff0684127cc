"""Blocks valued far above their place, to look at before they skew its median."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.operators.medians import exact_medians
from areaframe.plans import home_values
from areaframe.plans.home_values import PLACE_KEYS
from areaframe.stages import stage


def hotspot_blocks(rows: DataFrame, places: DataFrame, factor: float) -> DataFrame:
    """Distinct block values over ``factor`` times the median of their place, and the median without them.

    ``rows`` are block values with their place, ``places`` the medians per place. Rows without a
    value or a place with a median above 0 are never hotspots, but the others still count.
    """
    medians = places.where(F.col("avm_2023") > 0).select(*PLACE_KEYS, F.col("avm_2023").alias("place_median"))
    valued = rows.where(F.col("avm_2023").isNotNull()).join(medians, PLACE_KEYS)
    valued = valued.withColumn("hot", F.col("avm_2023") > factor * F.col("place_median"))
    hot = (
        valued.where("hot")
        .groupBy("block_2020", "avm_2023", *PLACE_KEYS, "place_median")
        .agg(F.count("*").alias("value_rows"))
        .withColumn("times_median", F.col("avm_2023") / F.col("place_median"))
    )
    affected = valued.join(hot.select(*PLACE_KEYS).distinct(), PLACE_KEYS, "left_semi")
    without = exact_medians(affected.where("not hot"), PLACE_KEYS, {"rest": "avm_2023"})
    return hot.join(without.withColumn("median_without", F.rint("rest")), PLACE_KEYS, "left").select(
        "block_2020", "avm_2023", *PLACE_KEYS, "value_rows", "place_median", "times_median", "median_without"
    )


def place_hotspot_blocks(spark: SparkSession, tables_dir: str, factor: float = 3.0) -> DataFrame:
    """Blocks worth more than ``factor`` times their place's median home value."""
    return stage(
        spark,
        tables_dir,
        f"place_hotspot_blocks_{factor!r}",
        lambda: hotspot_blocks(
            home_values.block_place_values(spark, tables_dir), home_values.place_home_values(spark, tables_dir), factor
        ),
    )
