"""Rounding, classes, money strings, tooltips and legend pairing."""

from pyspark.sql import functions as F

from areaframe.functions.affordability import affordability_class, class_color, class_rank, dollars, ratio, round_half_even
from areaframe.plans.mapping import legend, map_features, short_number

# raw ratio, expected rounded value, expected class
ROUNDING_CASES = [
    (None, None, "No Data"),
    (-1.0, -1.0, "No Data"),
    (0.04, 0.0, "No Data"),
    (0.05, 0.0, "No Data"),
    (0.25, 0.2, "Highly Inclusive: 0-2.9"),
    (0.8500000000000001, 0.8, "Highly Inclusive: 0-2.9"),
    (2.85, 2.8, "Highly Inclusive: 0-2.9"),
    (2.94, 2.9, "Highly Inclusive: 0-2.9"),
    (2.95, 3.0, "Inclusive: 3-4.9"),
    (4.94, 4.9, "Inclusive: 3-4.9"),
    (4.95, 5.0, "At-Risk: 5-9.9"),
    (9.94, 9.9, "At-Risk: 5-9.9"),
    (9.95, 10.0, "Exclusionary: 10-14.9"),
    (14.94, 14.9, "Exclusionary: 10-14.9"),
    (14.95, 15.0, "Extremely Exclusionary: 15+"),
]


def test_round_then_class(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in ROUNDING_CASES], "r double")
    out = df.select("r", round_half_even("r", 1).alias("x")).select("r", "x", affordability_class("x").alias("c")).collect()
    got = [(row.r, row.x, row.c) for row in out]
    assert got == ROUNDING_CASES


def test_ratio_is_null_for_zero_or_missing_income(spark):
    df = spark.createDataFrame([(100.0, 0), (None, 5), (-10.0, 5), (10.0, None)], "v double, i bigint")
    got = [r.q for r in df.select(ratio("v", "i").alias("q")).collect()]
    assert got == [None, None, -2.0, None]


def test_dollars_and_short_numbers(spark):
    df = spark.createDataFrame([(1234567.0, 5.0), (-5.0, 5.2), (None, None), (0.4, 15.0)], "v double, r double")
    got = [(r.d, r.s) for r in df.select(dollars("v").alias("d"), short_number("r").alias("s")).collect()]
    assert got == [("$1,234,567", "5"), ("-$5", "5.2"), (None, "NA"), ("$0", "15")]


def test_rank_and_colour_pair_by_class(spark):
    labels = ["Extremely Exclusionary: 15+", "Highly Inclusive: 0-2.9", "At-Risk: 5-9.9", "something else"]
    df = spark.createDataFrame([(x,) for x in labels], "avm_income_ratio_category string")
    got = {r.label: (r.rank, r.color) for r in legend(df).collect()}
    assert got["Extremely Exclusionary: 15+"] == (5, "#ff0000")
    assert got["Highly Inclusive: 0-2.9"] == (1, "#00ff00")
    assert got["At-Risk: 5-9.9"] == (3, "#ffffbf")
    assert got["something else"] == (None, None)
    assert [r.x for r in df.select(class_rank("avm_income_ratio_category").alias("x")).collect()] == [5, 1, 3, None]
    assert df.select(class_color(F.lit("Inclusive: 3-4.9")).alias("c")).first().c == "#a6d96a"


def test_tooltip_escapes_names_and_prints_missing_as_na(spark):
    # a made-up place name with markup characters, for the test
    row = ("0100001", "A & B <town>", "AL", [], "10100", "Metro, AL", 50000, None, None, 0.1, 3.0, None,
           "Inclusive: 3-4.9", "No Data")
    cols = ("place_2020_id string, place_name string, state string, "
            "geometry array<array<array<struct<x:double,y:double>>>>, cbsa_2020_id string, cbsa_name string, "
            "cbsa_income_2022 bigint, place_home_value_census_2022 bigint, avm_2023 double, hpa_2012_2024 double, "
            "avm_income_ratio double, census_income_ratio double, avm_income_ratio_category string, "
            "census_income_ratio_category string")
    out = map_features(spark.createDataFrame([row], cols)).first()
    assert out.tooltip == (
        "Price to Income Ratio: 3<br>Home Value (2023 Place Median): NA<br>"
        "Household Income (CBSA, 2022 Median): $50,000<br>Place:A &amp; B &lt;town&gt;<br>"
        "CBSA: Metro, AL <br>Home values: automated valuations and Census survey; incomes: Census survey"
    )
    assert out.class_rank == 2 and out.color == "#a6d96a" and out.place_home_value_census_2022_usd is None
