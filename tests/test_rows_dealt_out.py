"""Aggregates over files that hold very many rows: their rows are dealt out before any task sorts them."""

from areaframe.operators.keep_first import keep_first
from areaframe.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_first_rows_are_sought_among_dealt_rows(spark):
    rows = spark.createDataFrame([("a", 2, "y"), ("a", 1, "x"), ("b", 3, None)], "k string, n int, v string")
    first = keep_first(rows, ["k"], ["n"], ["v"])
    assert sorted(map(tuple, first.collect()), key=str) == [("a", "x"), ("b", None)]
    assert "RepartitionByExpression" in _plan(first)


def test_duplicates_are_counted_without_copying_rows(spark, small_dir):
    summary = reports.duplicate_summary(spark, small_dir)
    assert summary.count() == 3 and "Expand" not in _plan(summary)
