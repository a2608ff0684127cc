"""Every check passes on good input and fails on input made to break it."""

from pyspark.sql import functions as F

from areaframe.operators.checks import Check, all_passed, run_checks


def test_rules_pass_and_fail(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None)], "k string, v double")
    rows = {
        r.check: r.passed
        for r in run_checks(
            df,
            [
                Check("eq_ok", F.count_distinct("k"), 2, "eq"),
                Check("eq_bad", F.count(F.lit(1)) - F.count_distinct("k"), 0, "eq"),
                Check("gt_ok", F.count(F.lit(1)), 2, "gt"),
                Check("gt_bad", F.count(F.lit(1)), 3, "gt"),
                Check("ge_ok", F.count_if(F.col("v").isNull()), 1, "ge"),
                Check("null_observed_fails", F.max(F.when(F.lit(False), F.col("v"))), 0, "eq"),
            ],
        ).collect()
    }
    assert rows == {"eq_ok": True, "eq_bad": False, "gt_ok": True, "gt_bad": False, "ge_ok": True, "null_observed_fails": False}


def test_all_passed(spark):
    ok = run_checks(spark.range(3), [Check("n", F.count(F.lit(1)), 3, "eq")])
    bad = run_checks(spark.range(3), [Check("n", F.count(F.lit(1)), 4, "eq")])
    assert all_passed(ok) and not all_passed(bad)
