"""What the affordability classes mean for people and for the years ahead.

All jobs start from the classed places: how a metro's places move between classes as home values
grow, how many people live in each class, and whether a class holds across the survey's margin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areaframe.functions.affordability import CLASS_LABELS, NO_DATA, affordability_class, class_rank, ratio, round_half_even
from areaframe.functions.keys import whole_number
from areaframe.operators.keep_first import keep_first
from areaframe.plans import affordability, survey
from areaframe.plans.home_values import crosswalk_data_lines
from areaframe.plans.reports import CLASS_COLUMNS
from areaframe.sources.tables import read_table


def class_moves(final: DataFrame, years: int) -> DataFrame:
    """Per metro: places by present class and by their class after ``years`` of home value growth.

    Incomes stay as they are. Places without growth or without a class at either time are only
    counted as not compared.
    """
    grown = F.col("avm_2023") * F.pow(1 + F.col("hpa_2012_2024"), F.lit(years))
    later = affordability_class(round_half_even(ratio(grown, "cbsa_income_2022"), 1))
    ranked = final.select(
        "cbsa_2020_id", "cbsa_name", class_rank("avm_income_ratio_category").alias("now"), class_rank(later).alias("later")
    )
    compared = F.col("now").isNotNull() & F.col("later").isNotNull()
    by_class = [
        F.count_if(compared & (F.col(when) == place)).alias(f"{name}_{when}")
        for when in ("now", "later")
        for place, name in enumerate(CLASS_COLUMNS, 1)
    ]
    return ranked.groupBy("cbsa_2020_id").agg(
        F.min("cbsa_name").alias("cbsa_name"),
        F.count_if(compared).alias("places"),
        F.count_if(~compared).alias("not_compared"),
        *by_class,
        F.count_if(F.col("later") > F.col("now")).alias("moved_less_inclusive"),
        F.count_if(F.col("later") < F.col("now")).alias("moved_more_inclusive"),
    )


def place_populations(xwalk_rows: DataFrame) -> DataFrame:
    """People per place: each block counts once, by the crosswalk line that assigns it."""
    kept = keep_first(crosswalk_data_lines(xwalk_rows), ["block_2020"], ["source_file", "line_no"], ["place_2020_id", "pop20"])
    people = whole_number("pop20")
    return kept.groupBy("place_2020_id").agg(F.sum(F.when(people >= 0, people).otherwise(0)).alias("population"))


def population_by_class(final: DataFrame, populations: DataFrame) -> DataFrame:
    """Places, people and share of the metro's people per metro and class.

    A place with several rows counts once, by the one with the highest ratio.
    """
    fields = ["avm_income_ratio", "avm_income_ratio_category", "cbsa_2020_id", "cbsa_name"]
    places = final.groupBy("place_2020_id").agg(F.max(F.struct(*fields)).alias("row")).select("place_2020_id", "row.*")
    people = F.coalesce(F.sum("population"), F.lit(0))
    metro = F.sum("population").over(Window.partitionBy("cbsa_2020_id"))
    return (
        places.join(populations, "place_2020_id", "left")
        .groupBy("cbsa_2020_id", "avm_income_ratio_category")
        .agg(F.min("cbsa_name").alias("cbsa_name"), F.count("*").alias("places"), people.alias("population"))
        .withColumn("population_share", F.try_divide("population", metro))
        .select("cbsa_2020_id", "cbsa_name", "avm_income_ratio_category", "places", "population", "population_share")
    )


def certainty(final: DataFrame, margins: DataFrame) -> DataFrame:
    """The ratio and class of each classed place at both ends of its metro's income margin.

    An income that the margin could bring down to nothing has no highest ratio and the last class.
    """
    income, margin = F.col("cbsa_income_2022"), F.col("income_margin")
    known, reached = margin.isNotNull(), margin >= income
    lowest = round_half_even(ratio("avm_2023", income + margin), 1)
    highest = F.when(~reached, round_half_even(ratio("avm_2023", income - margin), 1))
    top = F.when(reached, F.lit(CLASS_LABELS[-1])).otherwise(affordability_class("highest_ratio"))
    return (
        final.where(F.col("avm_income_ratio_category") != NO_DATA)
        .join(margins, "cbsa_2020_id", "left")
        .withColumns({"lowest_ratio": lowest, "highest_ratio": highest})
        .withColumns({"lowest_class": F.when(known, affordability_class("lowest_ratio")), "highest_class": F.when(known, top)})
        .select(
            "place_2020_id", "place_name", "cbsa_2020_id", "avm_income_ratio", "avm_income_ratio_category", "income_margin",
            "lowest_ratio", "highest_ratio", "lowest_class", "highest_class",
            (F.col("lowest_class") == F.col("highest_class")).alias("class_certain"),
        )
    )


# --- jobs ----------------------------------------------------------------------------


def metro_affordability_trend(spark: SparkSession, tables_dir: str, years: int = 5) -> DataFrame:
    """How the places of each metro move between classes if home values keep growing for ``years``."""
    return class_moves(affordability.place_affordability(spark, tables_dir), years)


def metro_population_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people of each metro live in places of each class."""
    final = affordability.place_affordability(spark, tables_dir)
    return population_by_class(final, place_populations(read_table(spark, tables_dir, "xwalk_rows")))


def class_certainty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each place keeps its class across the margin of error of its metro's income."""
    margins = survey.metro_income_margins(read_table(spark, tables_dir, "survey_responses"))
    return certainty(affordability.place_affordability(spark, tables_dir), margins)
