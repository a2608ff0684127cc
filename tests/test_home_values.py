import statistics
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from areaframe.operators.medians import exact_medians
from areaframe.plans import home_values as hv
from areaframe.plans import home_values_sql as q
from areaframe.streaming import block_rollup
from tests.helpers import assert_same_rows, duck


def test_crosswalk_matches_sql(spark, mid_dir):
    assert_same_rows(hv.block_crosswalk(spark, mid_dir), duck(mid_dir, q.BLOCK_CROSSWALK_SQL))


def test_block_values_clean_matches_sql(spark, mid_dir):
    assert_same_rows(hv.block_values_clean(spark, mid_dir), duck(mid_dir, q.BLOCK_VALUES_CLEAN_SQL))


def test_block_place_values_matches_sql(spark, mid_dir):
    assert_same_rows(hv.block_place_values(spark, mid_dir), duck(mid_dir, q.BLOCK_PLACE_VALUES_SQL))


def test_place_values_match_sql(spark, mid_dir):
    assert_same_rows(hv.place_home_values(spark, mid_dir), duck(mid_dir, q.PLACE_HOME_VALUES_SQL))


def test_tract_values_match_sql(spark, mid_dir):
    assert_same_rows(hv.tract_home_values(spark, mid_dir), duck(mid_dir, q.TRACT_HOME_VALUES_SQL))


def test_exact_median_hand_cases(spark):
    # {2, 3} -> 2.5; {3, 4} -> 3.5; {1, NaN-as-null, 3} -> 2; {null} -> null; repeats count per occurrence
    rows = [("a", 2.0), ("a", 3.0), ("b", 3.0), ("b", 4.0), ("c", 1.0), ("c", None), ("c", 3.0), ("d", None),
            ("e", 5.0), ("e", 5.0), ("e", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.med for r in exact_medians(df, ["g"], {"med": "v"}).collect()}
    assert got == {"a": 2.5, "b": 3.5, "c": 2.0, "d": None, "e": 5.0}


def test_place_rounding_is_half_even(spark):
    rows = [("0100001", "P, AL", "AL", 2.0, 0.1), ("0100001", "P, AL", "AL", 3.0, 0.3),
            ("0100002", "Q, AL", "AL", 3.0, None), ("0100002", "Q, AL", "AL", 4.0, None),
            ("0100003", "R, AL", "AL", None, 0.2), ("0100004", None, "AL", 9.0, 0.1)]
    df = spark.createDataFrame(rows, "place_2020_id string, PlaceName string, stab string, avm_2023 double, avg_annual_hpa_2012_2024 double")
    got = {r.place_2020_id: (r.avm_2023, r.avg_annual_hpa_2012_2024) for r in hv.valued_places(hv.place_value_groups(df)).collect()}
    assert got == {"0100001": (2.0, 0.2), "0100002": (4.0, None)}


def test_crosswalk_keeps_first_line_and_skips_headers(spark):
    cols = "source_file string, line_no long, county string, tract string, block string, state string, place string, PlaceName string, stab string"
    rows = [("b.csv", 1, "county", "tract", "block", "state", "place", "name", "stab"),
            ("b.csv", 2, "County code", "Tract", "Block", "State code", "Place code", "Place name", "St"),
            ("b.csv", 3, "01001", "0201.00", "1000", "01", "00100", "A city, AL", "AL"),
            ("a.csv", 9, "01001", "0201.00", "1000", "01", "99999", None, "AL"),
            ("a.csv", 4, "01001", "0201.00", "1001", "01", "00200", "B town, AL", "AL")]
    lines = hv.crosswalk_data_lines(spark.createDataFrame(rows, cols))
    got = {r.block_2020: r.place_2020_id for r in hv.dedupe_crosswalk(lines).collect()}
    assert got == {"010010201001000": "0199999", "010010201001001": "0100200"}


@pytest.fixture
def many_ranges(spark):
    """Keep small groups spread over several ranges, as large ones are."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_medians_over_many_ranges_equal_plain_ones(spark, mid_dir, many_ranges):
    rows = hv.block_place_values(spark, mid_dir).dropna(subset=hv.PLACE_KEYS)
    for keys in (hv.PLACE_KEYS, ["stab"]):
        values = {}
        for r in rows.select(*keys, "avm_2023", "avg_annual_hpa_2012_2024").collect():
            known = values.setdefault(tuple(r)[:-2], ([], []))
            for place, v in zip(known, tuple(r)[-2:]):
                place += [] if v is None else [v]
        want = {k: tuple(statistics.median(v) if v else None for v in known) for k, known in values.items()}
        got = exact_medians(rows, keys, {"avm": "avm_2023", "hpa": "avg_annual_hpa_2012_2024"}).collect()
        assert len(got) == len(want) and {tuple(r)[:-2]: tuple(r)[-2:] for r in got} == want


def test_median_hand_cases_over_many_ranges(spark, many_ranges):
    # many repeats and ties around the middle, one all-null group, a null key
    rows = [("a", float(v)) for v in [1, 2, 2, 2, 3, 4, 5, 5, 9, 10, 11, 12]] + [("b", None)] + [("c", float(v)) for v in range(1, 40)]
    rows += [(None, 1.0), (None, 2.0)] + [("d", 7.0)] * 50 + [("d", float(v)) for v in range(100, 149)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.med for r in exact_medians(df, ["g"], {"med": "v"}).collect()}
    assert got == {"a": 4.5, "b": None, "c": 20.0, None: 1.5, "d": 7.0}


def test_home_value_jobs_match_sql_on_odd_rows(spark):
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    for job, sql in (
        (hv.block_crosswalk, q.BLOCK_CROSSWALK_SQL),
        (hv.block_values_clean, q.BLOCK_VALUES_CLEAN_SQL),
        (hv.block_place_values, q.BLOCK_PLACE_VALUES_SQL),
        (hv.place_home_values, q.PLACE_HOME_VALUES_SQL),
        (hv.tract_home_values, q.TRACT_HOME_VALUES_SQL),
    ):
        assert_same_rows(job(spark, odd), duck(odd, sql))


def test_medians_shuffle_each_value_once(spark):
    rows = spark.range(1000).select((F.col("id") % 7).cast("string").alias("k"), F.when(F.col("id") >= 0, F.col("id").cast("double")).alias("v"))
    medians = exact_medians(rows, ["k"], {"m": "v"})
    assert {r.k: r.m for r in medians.collect()} == {str(k): statistics.median(range(k, 1000, 7)) for k in range(7)}
    plan = medians._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan.split("== Initial Plan ==")[0]


def test_stream_state_stores_each_row_once(spark, scratch):
    crosswalk = spark.createDataFrame([(str(b), "p", "P", "S") for b in range(9)], "block_2020 string, place_2020_id string, PlaceName string, stab string")
    blocks = spark.range(9).select(F.col("id").cast("string").alias("block_2020"), F.col("id").cast("double").alias("p50_avm_202312"), F.lit(0.5).alias("avg_annual_hpa_2012_2024"))
    blocks.repartition(3).write.parquet(f"{scratch}/files")
    (place,) = block_rollup.run(spark, f"{scratch}/files", crosswalk, f"{scratch}/state").collect()
    assert (place.avm_2023, place.avg_annual_hpa_2012_2024) == (4.0, 0.5)
    assert sum(spark.read.parquet(str(v)).count() for v in Path(scratch, "state/values").glob("v=*")) == 9
