"""The check suites pass when their parameters fit the data and fail on cue; publishing writes every output."""

import os

from areaframe.plans import checks, refresh
from areaframe.stages import write_atomically


def test_place_value_checks_fail_on_cue(spark, small_dir):
    rows = {r.check: r for r in checks.place_value_checks(spark, small_dir, min_places=10**9, known_place="0000000").collect()}
    assert not rows["min_places"].passed and not rows["known_place_once"].passed
    loose = {r.check: r for r in checks.place_value_checks(spark, small_dir, min_places=0, min_median=0).collect()}
    assert loose["min_places"].passed and loose["median_place_value"].passed


def test_publish_writes_every_output(spark, small_dir, scratch):
    target = f"{scratch}/published"
    write_atomically(spark, target, lambda folder: refresh.write_outputs(spark, small_dir, folder))
    names = set(os.listdir(target))
    assert {
        "place_values_csv", "tract_values_csv", "place_ratios_raw_csv", "metro_income_csv", "place_survey_values_csv",
        "data_dictionary_csv", "place_affordability_geojson", "map_layer_geojson", "place_affordability_shapefiles",
        "place_geoparquet", "metro_geoparquet",
    } <= names
    assert not [n for n in os.listdir(scratch) if ".tmp-" in n]
