"""Places ranked from least to most affordable: nationally, within their state and their metro.

Rows are dealt into ranges of the ratio, so each range can rank its own rows. What a row's group
holds in earlier ranges is added from a small table of counts. No group is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areaframe.plans import affordability
from areaframe.plans.exports import output_dir
from areaframe.sinks.text_files import write_csv
from areaframe.stages import settled, stage


def rank_places(ratios: DataFrame) -> DataFrame:
    """Rows with a ratio above 0, with their position and ranks; equal ratios share a rank."""
    rows = settled(
        ratios.where(F.col("avm_income_ratio") > 0)
        .select("place_2020_id", "place_name", "state", "cbsa_2020_id", "cbsa_name", "avm_income_ratio", F.lit("all").alias("nation"))
        .repartitionByRange(F.col("avm_income_ratio").desc())
        .withColumn("range", F.spark_partition_id())
    )
    by_ratio = F.col("avm_income_ratio").desc()
    ranked = rows
    for name, group, number, order in (
        ("position", "nation", F.row_number(), [by_ratio, F.col("place_2020_id")]),
        ("national_rank", "nation", F.rank(), [by_ratio]),
        ("state_rank", "state", F.rank(), [by_ratio]),
        ("metro_rank", "cbsa_2020_id", F.rank(), [by_ratio]),
    ):
        before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        earlier = rows.groupBy(group, "range").agg(F.count("*").alias("rows"))
        earlier = earlier.select(group, "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"))
        within = number.over(Window.partitionBy(group, "range").orderBy(*order))
        ranked = ranked.withColumn(name, within).join(earlier, [group, "range"])
        ranked = ranked.withColumn(name, F.col(name) + F.col("earlier")).drop("earlier")
    return ranked.select(
        "position", "place_2020_id", "place_name", "state", "cbsa_2020_id", "cbsa_name", "avm_income_ratio",
        "national_rank", "state_rank", "metro_rank",
    )


def affordability_ranking(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All places from least to most affordable, in order; also written as text files in this order."""
    ranked = stage(
        spark, tables_dir, "affordability_ranking", lambda: rank_places(affordability.place_ratios_raw(spark, tables_dir))
    ).orderBy("position")
    write_csv(spark, ranked, output_dir(spark, tables_dir, "affordability_ranking_csv", root))
    return ranked
