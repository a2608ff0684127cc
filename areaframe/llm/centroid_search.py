"""Clusters of integer vectors by repeated assignment to the nearest centroid.

Distances are compared in the Walsh-Hadamard domain, where a few coarse coefficients hold much of a
vector. The transform of whole numbers is exact and multiplies every squared distance by the
number of components, so partial sums over coefficients are lower bounds of it. A centroid whose
partial sum already exceeds the whole distance to another one is dropped; those that are left get
all coefficients, so the nearest one is always found, ties included.

Each task assigns the vectors it reads and adds up its clusters; only one row per cluster and
component reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areaframe.llm.written import written

COMPONENTS = 64
SCALE = 64
#: Coefficients compared before each elimination, from coarse to fine.
BLOCKS = ((0, 4), (4, 16), (16, COMPONENTS))
#: Whole numbers up to this size keep all sums within 64 bits.
LARGEST = 1 << 24


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, exact for whole numbers, those of few sign changes first."""
    out = np.array(rows, np.int64).reshape(-1, COMPONENTS)
    half = 1
    while half < COMPONENTS:
        pairs = out.reshape(len(out), COMPONENTS // (2 * half), 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), COMPONENTS)
        half *= 2
    return out[:, _COARSE_FIRST]


_COARSE_FIRST = np.arange(COMPONENTS)
_COARSE_FIRST = np.argsort((np.diff(np.sign(transform(np.eye(COMPONENTS))), axis=0) != 0).sum(0), kind="stable")


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the number of its nearest centroid, the smaller one of equally near ones, and the squared distance."""
    rows, centres = transform(vectors), transform(centroids)
    row, centre = np.divmod(np.arange(len(rows) * len(centres)), len(centres))
    sums, limit = np.zeros(len(row), np.int64), None
    for start, end in BLOCKS:
        sums = sums + ((rows[row, start:end] - centres[centre, start:end]) ** 2).sum(1)
        if limit is None:
            leading = sums.reshape(len(rows), len(centres)).argmin(1)
            limit = ((rows - centres[leading]) ** 2).sum(1)
        left = sums <= limit[row]
        row, centre, sums = row[left], centre[left], sums[left]
    table = np.full((len(rows), len(centres)), np.iinfo(np.int64).max)
    table[row, centre] = sums
    best = table.argmin(1)
    return best, table[np.arange(len(rows)), best] // COMPONENTS


def whole_vectors(vectors: pd.Series) -> np.ndarray:
    """floor(64 * x) of every component x."""
    found = np.floor(SCALE * np.array(vectors.tolist(), np.float64).reshape(-1, COMPONENTS))
    if found.size and np.abs(found).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // SCALE} have no exact distances in 64 bits")
    return found.astype(np.int64)


def usable(vector: str) -> Column:
    """Whether a vector has exactly 64 components, none of them null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == COMPONENTS) & finite, F.lit(False))


def first_centroids(df: DataFrame, clusters: int, seed: str = "1") -> np.ndarray:
    """The vectors whose ids have the least checksums, in their order; equal ids are settled by the vectors."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return whole_vectors(df.orderBy(order, "vector").limit(clusters).toPandas()["vector"])


def moved_centroids(df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floored mean of the vectors nearest to it; those without any stay."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(centroids), COMPONENTS + 1), np.int64)
        for batch in batches:
            vectors = whole_vectors(batch["vector"])
            own = nearest(vectors, centroids)[0]
            np.add.at(sums, own, np.column_stack([vectors, np.ones(len(own), np.int64)]))
        cluster, place = np.divmod(np.arange(sums.size), COMPONENTS + 1)
        yield pd.DataFrame({"cluster": cluster, "place": place, "total": sums.ravel()})

    moved = np.zeros((len(centroids), COMPONENTS + 1), np.int64)
    totals = df.select("vector").mapInPandas(add_up, "cluster int, place int, total long").groupBy("cluster", "place").agg(F.sum("total"))
    for cluster, place, total in totals.collect():
        moved[cluster, place] = total
    counts = moved[:, COMPONENTS:]
    return np.where(counts > 0, moved[:, :COMPONENTS] // np.maximum(counts, 1), centroids)


def cluster_vectors(df: DataFrame, id: str = "vec_id", vector: str = "embedding", clusters: int = 16, rounds: int = 3) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    Vectors that are null, of another length than 64 or with components that are null or not
    finite are left out. Components become whole numbers, floor(64 * x). ``distance`` is the
    squared distance to the centroid, ``cluster_inertia`` its sum over the cluster and ``inertia``
    over all vectors; ``centroid_sha256`` digests the centroid's components. Repeated rows count
    each on its own, and fewer vectors than ``clusters`` give as many clusters as there are vectors.
    """
    kept = df.where(usable(vector)).select(F.col(id).alias("id"), F.col(vector).alias("vector"))
    centroids = first_centroids(kept, clusters)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(kept, centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, distance = nearest(whole_vectors(batch["vector"]), centroids)
            yield pd.DataFrame({"id": batch["id"], "cluster": own, "distance": distance})

    kind = kept.schema["id"].dataType.simpleString()
    assigned = written(kept.mapInPandas(assign, f"id {kind}, cluster int, distance long"), "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    totals = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    found = [(i, totals.get(i, 0), sum(totals.values()), digest) for i, digest in digests]
    facts = df.sparkSession.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # one row per cluster, so sending it to every task is safe at any size
    return assigned.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with how tight its cluster is."""
    return cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
