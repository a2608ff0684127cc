"""SimHash near-duplicates, with candidates from tables of distances to pivots.

The Hamming distances of each fingerprint to a set of reference fingerprints, the pivots, are
computed once. Two fingerprints within k bits of each other differ by at most k in every
distance. The pivots come in groups that differ from one base in one block of bits each, so the
distances of a group, taken relative to the base, stay equal unless that block differs. With k
differing bits at most k blocks do: fingerprints are looked up by the distances of all other
groups, for each choice of k blocks. What meets there is discarded if any coordinate differs by
more than k, and survivors are verified bit by bit. No pair within k bits is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaframe.llm.graph_components import connected_components
from areaframe.llm.written import written

BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS
_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Words lie between ASCII white space, and A-Z count as a-z. Fewer words than a shingle takes
    form one shorter shingle. A bit is set if it is set in over half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles, total, count = zip(*runs), np.zeros(64, np.int64), len(runs[-1])
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64, count)
    for i in range(0, count, _AT_ONCE):
        part = hashes[i : i + _AT_ONCE].astype("<u8")
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > count, bitorder="little").view("<u8")[0])


def pivots(seed: int = 7) -> np.ndarray:
    """The base 0 and, for each block of bits, references that set some of its bits only.

    Each block takes random references until the distances to them tell all its values apart.
    """
    rng, values, out = np.random.default_rng(seed), np.arange(1 << BLOCK_BITS, dtype=np.uint64), [np.uint64(0)]
    chosen = np.zeros(0, np.uint64)
    while len(np.unique(np.bitwise_count(values[:, None] & chosen), axis=0)) < len(values):
        chosen = np.unique(rng.integers(1, len(values), len(chosen) + 1, dtype=np.uint64))
    for block in range(BLOCKS):
        out += list(chosen << np.uint64(block * BLOCK_BITS))
    return np.array(out, np.uint64)


def distance_table(fingerprints: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ references[None, :]).astype(np.int16)


def _cells(references: np.ndarray, bits: int):
    """Cells in which a fingerprint meets all others within ``bits``, keyed by pivot distances."""
    per_block = (len(references) - 1) // BLOCKS
    factors = np.random.default_rng(11).integers(1, 1 << 63, (BLOCKS, per_block), dtype=np.uint64) | np.uint64(1)
    left_out = list(combinations(range(BLOCKS), bits))

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            table = distance_table(prints, references)
            relative = (table[:, 1:] - table[:, :1]).astype(np.int64).view(np.uint64).reshape(len(prints), BLOCKS, per_block)
            keys = (relative * factors).sum(2, dtype=np.uint64)
            for n, blocks in enumerate(left_out):
                kept = keys.sum(1, dtype=np.uint64) - keys[:, blocks].sum(1, dtype=np.uint64)
                mixed = (kept + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
                yield pd.DataFrame({"cell": mixed.view(np.int64), "fingerprint": prints.view(np.int64)})

    return emit


def _links_in(members: np.ndarray, references: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (later, earlier) that join all members of a cell that pairs within ``bits`` connect."""
    table = distance_table(members, references)
    root = np.arange(len(members))
    for i in range(1, len(members)):
        near = np.flatnonzero(np.abs(table[:i] - table[i]).max(1) <= bits)
        near = near[np.bitwise_count(members[near] ^ members[i]) <= bits]
        if len(near):
            roots = np.unique(root[near])
            root[np.isin(root, roots)] = roots[0]
            root[i] = roots[0]
    moved = np.flatnonzero(root != np.arange(len(members)))
    return members[moved], members[root[moved]]


def _links(references: np.ndarray, bits: int):
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            members = [np.asarray(m, np.int64).view(np.uint64) for m in batch["members"]]
            pairs = np.array([m for m in members if len(m) == 2], np.uint64).reshape(-1, 2)
            apart = np.abs(distance_table(pairs[:, 0], references) - distance_table(pairs[:, 1], references)).max(1, initial=0)
            pairs = pairs[apart <= bits]
            pairs = pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= bits]
            found = [(pairs[:, 0], pairs[:, 1])] + [_links_in(m, references, bits) for m in members if len(m) > 2]
            a, b = (np.concatenate([f[k] for f in found]).view(np.int64) for k in (0, 1))
            yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    return emit


def fingerprint_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect distinct ``prints`` (fingerprint) as all pairs within ``bits`` would.

    The members of a cell agree on all but ``bits`` blocks, which bounds their number whatever
    the data. Within a cell, one link per member is enough.
    """
    references = pivots()
    cells = prints.select("fingerprint").mapInPandas(_cells(references, bits), "cell bigint, fingerprint bigint")
    met = cells.groupBy("cell").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members")
    return met.mapInPandas(_links(references, bits), "a bigint, b bigint").distinct()


def near_duplicate_groups(df: DataFrame, id_column: str, text: str = "text", shingle_words: int = 3, bits: int = 2) -> DataFrame:
    """(id_column, fingerprint long, component_id) for every row of ``df``.

    Rows whose fingerprints differ in at most ``bits`` bits are linked; component_id is the least
    id that links lead to. Null and empty texts have fingerprint 0 and link like any other.
    Repeated rows stay; a null id is never the least unless a component has no other.
    """

    @F.pandas_udf("bigint")
    def sketch(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    prints = written(df.select(F.col(id_column).alias("id"), sketch(F.col(text)).alias("fingerprint")), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.select("fingerprint", "root").join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, bits: int = 2) -> DataFrame:
    """``docs`` with one document left of each group of near-duplicates: the one with the least doc_id.

    Documents without an id come after all others, and texts of one id are told apart.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id"), F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("__key", key)
    groups = near_duplicate_groups(keyed, "__key", "text", shingle_words, bits)
    first = groups.where(F.col("__key") == F.col("component_id")).select("__key").distinct()
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)


def document_groups(spark, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs, "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
