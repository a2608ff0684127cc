"""Map-ready layers: classed places with colours, money strings and tooltips, and the legend."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.functions.affordability import NO_DATA, class_color, class_rank, dollars, html_escape
from areaframe.plans import affordability

# Source credit printed as the last line of every tooltip.
SOURCE_CREDIT = "Home values: automated valuations and Census survey; incomes: Census survey"
# Tooltip line prefixes, in display order.
TOOLTIP_PREFIXES = [
    "Price to Income Ratio: ",
    "Home Value (2023 Place Median): ",
    "Household Income (CBSA, 2022 Median): ",
    "Place:",
    "CBSA: ",
]
MAP_COLUMNS = [
    "place_2020_id", "place_name", "cbsa_name", "avm_income_ratio", "avm_income_ratio_category", "class_rank",
    "color", "avm_2023_usd", "cbsa_income_2022_usd", "place_home_value_census_2022_usd", "tooltip", "geometry",
]


def short_number(col: Column | str) -> Column:
    """A rounded ratio as text without a trailing '.0' (5.0 -> '5', 5.2 -> '5.2'); null as 'NA'."""
    c = F.col(col) if isinstance(col, str) else col
    whole = c == F.rint(c)
    text = F.when(whole, c.cast("decimal(38,0)").cast("string")).otherwise(c.cast("string"))
    return F.coalesce(text, F.lit("NA"))


MONEY_COLUMNS = r"202[23]$"  # value columns of the 2022 and 2023 vintages are shown in dollars


def with_matching(df: DataFrame, pattern: str, fn, suffix: str) -> DataFrame:
    """Add ``fn(column)`` as ``column + suffix`` for every column whose name matches ``pattern``."""
    names = [c for c in df.columns if re.search(pattern, c)]
    return df.withColumns({f"{c}{suffix}": fn(c) for c in names})


def map_features(final: DataFrame) -> DataFrame:
    classed = final.where(F.col("avm_income_ratio_category") != F.lit(NO_DATA))
    money = with_matching(classed, MONEY_COLUMNS, dollars, "_usd").withColumns(
        {
            "class_rank": class_rank("avm_income_ratio_category"),
            "color": class_color("avm_income_ratio_category"),
        }
    )
    parts = [
        F.concat(F.lit(TOOLTIP_PREFIXES[0]), short_number("avm_income_ratio")),
        F.concat(F.lit(TOOLTIP_PREFIXES[1]), F.coalesce("avm_2023_usd", F.lit("NA"))),
        F.concat(F.lit(TOOLTIP_PREFIXES[2]), F.coalesce("cbsa_income_2022_usd", F.lit("NA"))),
        F.concat(F.lit(TOOLTIP_PREFIXES[3]), F.coalesce(html_escape("place_name"), F.lit("NA"))),
        F.concat(F.lit(TOOLTIP_PREFIXES[4]), F.coalesce(html_escape("cbsa_name"), F.lit("NA")), F.lit(" ")),
        F.lit(SOURCE_CREDIT),
    ]
    return money.withColumn("tooltip", F.concat_ws("<br>", *parts)).select(*MAP_COLUMNS)


def map_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classed places with rank, colour, dollar strings and an HTML tooltip."""
    return map_features(affordability.place_affordability(spark, tables_dir))


def legend(layer: DataFrame) -> DataFrame:
    return (
        layer.select(F.col("avm_income_ratio_category").alias("label"))
        .distinct()
        .select("label", class_rank("label").alias("rank"), class_color("label").alias("color"))
    )


def map_legend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes present on the map, each with its rank and colour."""
    return legend(map_layer(spark, tables_dir))
