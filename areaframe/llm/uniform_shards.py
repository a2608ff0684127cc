"""Sharding: a uniform shuffle of all rows into shards of exactly even size.

Rows fall into partitions by a hash. A communication matrix says how many rows each partition
sends to each shard; it is drawn from the multivariate hypergeometric law, which is the law of
these counts under a uniform permutation. Rows are permuted within their partition, dealt out by
the matrix, and permuted again within their shard. Only counts reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Partitions of the shuffle; more are used once they would exceed ROWS_PER_PARTITION on average.
PARTITIONS = 1024
ROWS_PER_PARTITION = 1_000_000


def draw_hypergeometric(rng: np.random.Generator, marked: int, others: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement are ``marked``; exact at any size.

    The probabilities are built from the mode outwards by their exact ratios; 40 standard
    deviations either way hold all that double precision can tell from zero.
    """
    low, high = max(0, draws - others), min(draws, marked)
    if low == high:
        return low
    total = marked + others
    mode = min(high, max(low, (draws + 1) * (marked + 1) // (total + 2)))
    reach = 40 + int(40 * math.sqrt(draws * (marked / total) * (others / total)))
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=float)
    ratios = (marked - k[:-1]) * (draws - k[:-1]) / ((k[:-1] + 1) * (others - draws + k[:-1] + 1))
    logs = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    weights = np.exp(logs - logs.max())
    return int(k[np.searchsorted(np.cumsum(weights), rng.random() * weights.sum(), side="right").clip(0, len(k) - 1)])


def communication_matrix(counts: list[int], sizes: list[int], seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; lines add up to ``counts``, columns to ``sizes``."""
    rng, left, matrix = np.random.default_rng(seed), list(sizes), []
    for count in counts:
        line, rest = [], sum(left)
        for s, room in enumerate(left):
            rest -= room
            taken = draw_hypergeometric(rng, room, rest, count)
            line.append(taken)
            left[s] -= taken
            count -= taken
        matrix.append(line)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, identity: list[str], seed: int = 0) -> DataFrame:
    """``df`` with shard (from 0, sizes at most one apart) and slot (the row's place in it, from 0).

    ``identity`` names columns that tell rows apart; the outcome depends on them and the seed
    alone, so a rerun or a recomputed task deals alike. Rows equal in all of them are
    interchangeable. Nulls are values like any other; columns shard and slot are replaced.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    draw = lambda k: F.xxhash64(F.lit(seed), F.lit(k), *identity, *[F.col(c).isNull() for c in identity])
    total = df.count()
    parts = max(PARTITIONS, -(-total // ROWS_PER_PARTITION))
    keyed = df.withColumn("__part", F.pmod(draw(1), F.lit(parts)).cast("int"))

    counts = {r["__part"]: r["count"] for r in keyed.groupBy("__part").count().collect()}
    order = sorted(counts)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([counts[p] for p in order], sizes, seed)
    bounds = spark.createDataFrame(
        [(p, np.cumsum(line).tolist()) for p, line in zip(order, matrix)], "__p int, __bounds array<bigint>"
    )

    place = F.row_number().over(Window.partitionBy("__part").orderBy(draw(2), *identity))
    dealt = (
        keyed.withColumn("__place", place)
        .join(bounds, F.col("__part") == F.col("__p"))
        .withColumn("shard", F.size(F.filter("__bounds", lambda b: b < F.col("__place"))))
        .withColumn("__block", F.pmod(draw(3), F.lit(-(-parts // shards))).cast("int"))
    )
    return _permute_within_shards(dealt, draw(4), identity).select(*df.columns, "shard", "slot")


def _permute_within_shards(dealt: DataFrame, key: Column, identity: list[str]) -> DataFrame:
    """Gapless places in random order: blocks of a shard follow one another, rows are ordered within theirs."""
    before = Window.partitionBy("__s").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(F.col("shard").alias("__s"), F.col("__block").alias("__b"))
        .count()
        .withColumn("__start", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .drop("count")
    )
    within = F.row_number().over(Window.partitionBy("shard", "__block").orderBy(key, *identity))
    return (
        dealt.withColumn("__within", within)
        .join(starts, (F.col("shard") == F.col("__s")) & (F.col("__block") == F.col("__b")))
        .withColumn("slot", F.col("__start") + F.col("__within") - 1)
    )


def shard_documents(spark, tables_dir: str) -> DataFrame:
    """Every document's shard and place for a training run that reads 16 even, shuffled shards."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_into_shards(docs, 16, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
