"""Blocks far above their place's median, worked out by hand."""

from areaframe.plans.hotspots import hotspot_blocks, place_hotspot_blocks


def test_hotspots_and_the_median_without_them(spark):
    values = [("b1", 100.0), ("b2", 200.0), ("b3", 301.0), ("b4", 900.0), ("b4", 900.0), ("b5", None)]
    rows = spark.createDataFrame([(b, v, "p", "P", "AL") for b, v in values] + [("b6", 9.0, None, None, "AL")],
                                 "block_2020 string, avm_2023 double, place_2020_id string, PlaceName string, stab string")
    places = spark.createDataFrame([("p", "P", "AL", 301.0)], "place_2020_id string, PlaceName string, stab string, avm_2023 double")
    assert hotspot_blocks(rows, places, 3.0).count() == 0
    found = hotspot_blocks(rows, places, 2.5).collect()
    assert [tuple(r) for r in found] == [("b4", 900.0, "p", "P", "AL", 2, 301.0, 900 / 301, 200.0)]


def test_a_larger_factor_adds_no_rows(spark, small_dir):
    few, many = (place_hotspot_blocks(spark, small_dir, f).collect() for f in (4.0, 1.5))
    assert {r.block_2020 for r in few} <= {r.block_2020 for r in many} and many
    assert all(r.median_without is None or r.median_without <= r.place_median for r in many)
