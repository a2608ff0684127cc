"""Exact top-k search over binary codes by incremental multi-index hashing.

Codes of 64 bits are cut into segments, and every row is listed under each of its segments. A
query looks up its own segments first, then those one bit away, and so on. Once all segments
within r bits were looked up, every code that differs in fewer than segments * (r + 1) bits has
been met; a query is done when its k-th nearest, verified over all bits, lies below that bound.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areaframe.llm.written import written

SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS


def sign_codes(vectors: pd.Series) -> pd.Series:
    """64-bit codes of vectors: the signs of their numbers; missing and null ones count as negative.

    A vector of more than 64 numbers fails: a part of it would have other neighbours.
    """
    bits = np.zeros((len(vectors), 64), bool)
    for row, vector in zip(bits, vectors):
        if vector is not None:
            if len(vector) > 64:
                raise ValueError(f"a vector of {len(vector)} numbers has no code of 64 bits")
            known = np.array([np.nan if x is None else x for x in vector], float)
            row[: len(known)] = known > 0
    return pd.Series(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def _segments(code: Column) -> Column:
    """(number, value) of each segment of a code."""
    mask = F.lit((1 << SEGMENT_BITS) - 1)
    return F.array(
        *[
            F.struct(F.lit(n).alias("n"), F.shiftrightunsigned(code, n * SEGMENT_BITS).bitwiseAND(mask).alias("value"))
            for n in range(SEGMENTS)
        ]
    )


def _flips(radius: int) -> list[int]:
    """All ways to change ``radius`` bits of a segment."""
    return [sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)]


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of (code, distance, id) per code, ranked; each task sends at most ``k`` of them."""
    order = Window.partitionBy("code").orderBy("distance", "id")
    return pairs.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _meeting(pending: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """(code, distance, id) of the rows that share a segment with a query once ``radius`` of its bits are changed.

    The changed segments are hundreds of times as many as the queries. They are shuffled: from the size
    of the queries alone they would seem small enough to be gathered and sent to every executor.
    """
    probes = (
        pending.withColumn("segment", F.explode(_segments(F.col("code"))))
        .withColumn("flip", F.explode(F.array(*map(F.lit, _flips(radius)))))
        .select("code", "within", "segment.n", F.col("segment.value").bitwiseXOR(F.col("flip")).alias("value"))
    )
    distance = F.bit_count(F.col("code").bitwiseXOR(F.col("found")))
    met = probes.alias("p").hint("merge").join(
        index.alias("i"),
        (F.col("p.n") == F.col("i.n")) & (F.col("p.value") == F.col("i.value")) & (distance <= F.col("within")),
    )
    return met.select("code", distance.alias("distance"), F.explode("ids").alias("id"))


def nearest_codes(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, distance): the ``k`` nearest ``rows`` of every query, ties by least id.

    Both sides have id and code (bigint). Rows with a null id or code are left out; repeated rows
    are found once, and a row finds itself. With fewer than ``k`` rows all are returned. Rows
    of one code are listed with their ``k`` least ids, which are all that can be among the
    nearest, so a code that a third of all rows share costs no more than another.
    """
    known = F.col("id").isNotNull() & F.col("code").isNotNull()
    asked = queries.where(known).select(F.col("id").alias("query_id"), "code").distinct()
    least = _nearest(rows.where(known).select("code", F.lit(0).alias("distance"), "id"), k)
    codes = written(least.groupBy("code").agg(F.collect_list("id").alias("ids")), "codes")
    index = codes.select(F.explode(_segments(F.col("code"))).alias("segment"), F.col("code").alias("found"), "ids")
    index = index.select("segment.*", "found", "ids")
    total = rows.where(known).select("id", "code").distinct().limit(k).count()

    pending = written(asked.select("code", F.lit(64).alias("within")).distinct(), "open-queries")
    best = None
    for radius in range(SEGMENT_BITS + 1):
        found = _meeting(pending, index, radius)
        best = written(_nearest(found if best is None else best.drop("rank").union(found), k), "nearest")
        last = best.where(F.col("rank") == total).select(F.col("code").alias("__code"), F.col("distance").alias("__last"))
        pending = pending.join(last, F.col("code") == F.col("__code"), "left").where(
            F.col("__last").isNull() | (F.col("__last") >= SEGMENTS * (radius + 1))
        )
        pending = written(pending.select("code", F.coalesce("__last", "within").alias("within")), "open-queries")
        if pending.isEmpty():
            break
    return asked.join(best, "code").select("query_id", "rank", "id", "distance")


def nearest_embeddings(spark, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten nearest neighbours by binary code of every hundredth embedding, among all of them."""
    code = F.pandas_udf(sign_codes, "bigint")
    rows = written(
        spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), code("embedding").alias("code")),
        "embedding-codes",
    )
    return nearest_codes(rows.where(F.col("id") % 100 == 0), rows, k).withColumnRenamed("id", "neighbour_id")
