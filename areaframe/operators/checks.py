"""Data checks as DataFrames of (check, passed, observed, expected).

Each table's observations are gathered by one aggregate, and the check rows
are built from that single row by an explode, so checks never pull a table to
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_DDL = "check string, passed boolean, observed double, expected double"


@dataclass(frozen=True)
class Check:
    name: str
    observed: Column  # an aggregate expression over the checked table
    expected: float
    rule: str  # "eq", "gt" or "ge"


def _passed(obs: Column, expected: float, rule: str) -> Column:
    exp = F.lit(float(expected))
    if rule == "eq":
        return F.coalesce(obs == exp, F.lit(False))
    if rule == "gt":
        return F.coalesce(obs > exp, F.lit(False))
    if rule == "ge":
        return F.coalesce(obs >= exp, F.lit(False))
    raise ValueError(f"unknown rule {rule}")


def run_checks(table: DataFrame, checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` over ``table`` in one aggregate."""
    agg = table.agg(*[c.observed.cast("double").alias(f"_o{i}") for i, c in enumerate(checks)])
    rows = [
        F.struct(
            F.lit(c.name).alias("check"),
            _passed(F.col(f"_o{i}"), c.expected, c.rule).alias("passed"),
            F.col(f"_o{i}").alias("observed"),
            F.lit(float(c.expected)).alias("expected"),
        )
        for i, c in enumerate(checks)
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def all_passed(checks: DataFrame) -> bool:
    """Whether every check row passed (a one-row aggregate)."""
    row = checks.agg(F.bool_and("passed").alias("ok"), F.count(F.lit(1)).alias("n")).first()
    return bool(row["ok"]) and row["n"] > 0
