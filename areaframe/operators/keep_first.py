"""Keep the first row per key under an explicit order.

Files have no reliable row order once Spark reads them in parallel, so "keep
the first line" is stated as an order over columns.  The minimum of a struct
is taken in two steps.  Rows are first dealt out by key and order, because a
small file may hold very many rows, which one task would have to sort; each
task then keeps one row per key, so a frequent key is no burden to the last
step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """For each distinct ``keys``, the ``carry`` columns of the row first in ``order``.

    ``order`` must identify a row within its key (ties would make the choice
    depend on the values carried).
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in carry])
    return df.repartition(*keys, *order).groupBy(*keys).agg(F.min(packed).alias("_first")).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in carry]
    )
