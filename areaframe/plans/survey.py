"""Survey estimates: median household income per metro, median home value per place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.functions.keys import id_suffix, whole_number
from areaframe.sources.survey import data_rows, field, latest_per_geography, payload_cells
from areaframe.sources.tables import read_table
from areaframe.stages import stage

INCOME_TABLE = "B19013"
HOME_VALUE_TABLE = "B25077"


def survey_estimates(responses: DataFrame, table_id: str, id_chars: int, id_col: str, value_col: str) -> DataFrame:
    """Rows of the latest response per requested geography of one survey table:
    the geography id (suffix of ``geo_id``) and the estimate as a whole number."""
    chosen = latest_per_geography(responses.where(F.col("table_id") == table_id), ["ucgid"])
    rows = data_rows(chosen)
    estimate = f"{table_id.lower()}_001e"
    return rows.select(
        id_suffix(field(F.col("row"), F.col("header"), "geo_id"), id_chars).alias(id_col),
        whole_number(field(F.col("row"), F.col("header"), estimate)).alias(value_col),
    )


def metro_incomes(responses: DataFrame) -> DataFrame:
    return survey_estimates(responses, INCOME_TABLE, 5, "cbsa_2020_id", "cbsa_income_2022")


def metro_income_margins(responses: DataFrame) -> DataFrame:
    """Margin of error of each metro's income, from the response that gives the income.

    Negative numbers are codes for missing margins; of several margins the largest counts.
    """
    rows = data_rows(latest_per_geography(responses.where(F.col("table_id") == INCOME_TABLE), ["ucgid"]))
    margin = whole_number(field(F.col("row"), F.col("header"), f"{INCOME_TABLE.lower()}_001m"))
    return rows.groupBy(id_suffix(field(F.col("row"), F.col("header"), "geo_id"), 5).alias("cbsa_2020_id")).agg(
        F.max(F.when(margin >= 0, margin)).alias("income_margin")
    )


def place_survey_estimates(responses: DataFrame) -> DataFrame:
    return survey_estimates(responses, HOME_VALUE_TABLE, 7, "place_2020_id", "place_home_value_census_2022")


def metro_income_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored median household income per metro, from the latest income response."""
    return stage(spark, tables_dir, "metro_income", lambda: metro_incomes(read_table(spark, tables_dir, "survey_responses")))


def place_survey_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored survey median home value per place, from the latest response per state."""
    return stage(
        spark,
        tables_dir,
        "place_survey_values",
        lambda: place_survey_estimates(read_table(spark, tables_dir, "survey_responses")),
    )


def survey_payload_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every survey body flattened to one row per data cell."""
    return payload_cells(read_table(spark, tables_dir, "survey_responses"))
