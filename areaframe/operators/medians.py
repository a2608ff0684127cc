"""Grouped medians.

``exact_medians`` gives the exact, unweighted median of each measure per
group, skipping nulls, with the mean of the two middle values for an even
count.  Values are dealt out by group and by steps of about an eighth.  Counts
per step tell which step holds the middle ranks, and only the values of that
step are ordered.  So each value is shuffled once, no group is sorted whole, and
a place holding a third of all blocks spreads over its steps.

``approx_medians`` uses Spark's mergeable quantile sketch instead, for block
files so large that the exact sort is too slow; its rank error is bounded by
``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _long_form(df: DataFrame, keys: list[str], measures: dict[str, Column | str]) -> DataFrame:
    pairs = [
        F.struct(F.lit(name).alias("m"), (F.col(c) if isinstance(c, str) else c).cast("double").alias("v"))
        for name, c in measures.items()
    ]
    return df.select(*keys, F.explode(F.array(*pairs)).alias("mv")).select(*keys, "mv.m", "mv.v")


def _step(v: Column) -> Column:
    """A number that grows with ``v``, the same for values within about an eighth; nulls come first, NaN last."""
    size = F.floor(F.least(F.log1p(F.abs(v) * 1e6) * 8, F.lit(9000.0)))
    step = F.when(F.isnan(v), F.lit(10_000)).otherwise((F.signum(v) * size).cast("int"))
    return F.coalesce(step, F.lit(-10_000))


def exact_medians(df: DataFrame, keys: list[str], measures: dict[str, Column | str]) -> DataFrame:
    """One row per distinct ``keys`` with the exact median of every measure.

    A group whose measure has no non-null value gets null for it.
    """
    # a struct of keys matches itself in joins even where a key is null
    rows = _long_form(df, keys, measures).select(F.struct(*keys, "m").alias("group"), _step(F.col("v")).alias("step"), "v")
    # one shuffle serves both the counts per step and the values of the middle steps
    rows = rows.repartition("group", "step")
    upto = Window.partitionBy("group").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum("here").over(Window.partitionBy("group"))
    steps = rows.groupBy("group", "step").agg(F.count("v").alias("here")).select(
        "group", "step", (F.sum("here").over(upto) - F.col("here")).alias("earlier"), "here", n.alias("n")
    )
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1

    def holds(rank: Column) -> Column:
        return (F.col("earlier") < rank) & (rank <= F.col("earlier") + F.col("here"))

    # a group without values keeps its one step of nulls
    middle = steps.where(holds(low) | holds(high) | (F.col("n") == 0)).select("group", "step", "earlier", "n")
    # the few middle steps are hashed, so that the values need no sort
    near = rows.join(middle.hint("shuffle_hash"), ["group", "step"]).groupBy("group", "step", "earlier", "n", "v").agg(F.count("v").alias("here"))
    before = Window.partitionBy("group", "step").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = near.withColumn("earlier", F.col("earlier") + F.sum("here").over(before) - F.col("here"))
    found = near.select("group", F.when(holds(low), F.col("v")).alias("low"), F.when(holds(high), F.col("v")).alias("high"))

    def middle_of(measure: str) -> Column:
        own = F.col("group.m") == measure
        return ((F.max(F.when(own, F.col("low"))) + F.max(F.when(own, F.col("high")))) / 2).alias(measure)

    return found.groupBy(*[F.col(f"group.{k}").alias(k) for k in keys]).agg(*[middle_of(m) for m in measures])


def approx_medians(
    df: DataFrame, keys: list[str], measures: dict[str, Column | str], accuracy: int = 10000
) -> DataFrame:
    """One row per distinct ``keys`` with an approximate median of every measure.

    Partial sketches are merged across partitions, so memory per group is
    bounded by ``accuracy`` whatever the group's size.
    """
    aggs = [
        F.percentile_approx((F.col(c) if isinstance(c, str) else c).cast("double"), 0.5, accuracy).alias(name)
        for name, c in measures.items()
    ]
    return df.groupBy(*keys).agg(*aggs)
