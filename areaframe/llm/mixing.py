"""Mixing sources to target weights: how often each document enters the training mix.

A source whose target is t times its size takes each document floor(t) times, and once more with
the fraction as probability. Pivotal rounding settles these fractions dependently: two documents
meet, and words move at random from one to the other until one of them is taken whole or not at
all; the other goes on. Every expectation is kept, and so is the sum of words. One document per
source stays open in the end and goes to the nearer side, so the sum misses the target by half of
its words at most. Chunks of a source are settled side by side, and what each leaves over meets in the
next level of a reduction tree, so no source, however large, is settled in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areaframe.llm.line_frequency import words_of
from areaframe.llm.written import written

#: Documents settled in one chunk, and leftovers in one node of the tree, on average.
CHUNK = 100
#: Copies of a row that are numbered together.
BLOCK = 10_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size and any others) with the target of each source. Targets share ``share`` of the total by weight.

    ``weights`` repeat along the sources in code point order, null last. No target exceeds
    ``most`` times the source's size; what is above is shared again by weight. The common level
    of target per weight follows in one pass: in order of size per weight, sources are full up to
    the first that can hold its share of what the fuller ones leave.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    by_room = everything.orderBy("room", F.col("source").asc_nulls_last())
    full = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[F.pmod(place, F.lit(len(weights)))])
        .withColumn("room", most * F.col("source_size") / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(full), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(everything)["level"])
        .withColumn("target", F.least(most * F.col("source_size"), F.coalesce(F.col("level") * F.col("weight"), most * F.col("source_size"))))
        .select(*sizes.columns, "target")
    )


def _settle(units: DataFrame, seed: int) -> DataFrame:
    """One chunk of units to a row: (source, chunk, done array, rest); ``rest`` is the unit still open."""
    unit = units.schema["unit"].dataType.simpleString()
    start = F.struct(F.lit(None).cast(unit).alias("rest"), F.array().cast(f"array<{unit}>").alias("done"))

    def meet(state: Column, b: Column) -> Column:
        a = state["rest"]
        to_a = F.least(a["size"] * (1 - a["part"]), b["size"] * b["part"])
        to_b = F.least(a["size"] * a["part"], b["size"] * (1 - b["part"]))
        chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), b["at"], a["at"]), 11) / float(1 << 53)
        first = chance * (to_a + to_b) < to_b
        a_part = F.when(
            first, F.when(to_a == a["size"] * (1 - a["part"]), 1.0).otherwise(a["part"] + to_a / a["size"])
        ).otherwise(F.when(to_b == a["size"] * a["part"], 0.0).otherwise(a["part"] - to_b / a["size"]))
        b_part = F.when(
            first, F.when(to_a == b["size"] * b["part"], 0.0).otherwise(b["part"] - to_a / b["size"])
        ).otherwise(F.when(to_b == b["size"] * (1 - b["part"]), 1.0).otherwise(b["part"] + to_b / b["size"]))

        def sort_out(pair: Column) -> Column:
            settled = pair[0]["part"].isin(0.0, 1.0)
            return F.struct(
                F.when(settled, pair[1]).otherwise(pair[0]).alias("rest"),
                F.concat(state["done"], F.array(F.when(settled, pair[0]).otherwise(pair[1]))).alias("done"),
            )

        moved = F.transform(F.array(F.array(a.withField("part", a_part), b.withField("part", b_part))), sort_out)[0]
        return F.when(a.isNull(), F.struct(b.alias("rest"), state["done"].alias("done"))).otherwise(moved)

    return (
        units.groupBy("source", "chunk")
        .agg(F.sort_array(F.collect_list("unit")).alias("units"))
        .select("source", "chunk", F.aggregate("units", start, meet).alias("state"))
        .select("source", "chunk", "state.done", "state.rest")
    )


def _mix(rows: DataFrame, weights: tuple[float, ...], share: float, most: float, seed: int) -> DataFrame:
    """The different ``rows`` with source_size, target, equal, whole and extra.

    Each of the ``equal`` rows that are alike is taken ``whole`` times, and ``extra`` of them once more.
    Which of them makes no difference, so they share out their words among themselves first, and
    one at most stays open to meet others: a row repeated a million times costs no more than another.
    """
    names = rows.columns
    rows = written(rows.groupBy(*names).agg(F.count("*").alias("__equal")), "different-rows")
    size = F.coalesce(F.col("size"), F.lit(0))
    sums = rows.groupBy("source").agg(F.sum(size * F.col("__equal")).cast("long").alias("source_size"), F.count("*").alias("rows"))
    sums = written(sums, "source-sizes")
    plan = source_targets(sums, weights, share, most).withColumnRenamed("source", "__source")
    times = F.coalesce(F.col("target") / F.col("source_size"), F.lit(0.0))
    more = F.col("__equal") * (times - F.floor(times))
    drawn = F.xxhash64(F.lit(seed), *names)
    units = (
        rows.join(plan, F.col("source").eqNullSafe(F.col("__source")))
        .select(
            "source",
            "source_size",
            "target",
            F.pmod(drawn, F.ceil(F.col("rows") / CHUNK)).alias("chunk"),
            F.struct(
                F.xxhash64(drawn).alias("at"),
                size.cast("double").alias("size"),
                (more - F.floor(more)).alias("part"),
                F.floor(times).cast("int").alias("whole"),
                F.floor(more).alias("sure"),
                F.struct(*names, "source_size", "target", F.col("__equal").alias("equal")).alias("row"),
            ).alias("unit"),
        )
        .drop("source_size", "target")
    )
    empty = units.where(F.col("unit.size") == 0).select("unit.row.*", F.lit(0).alias("whole"), F.lit(0).cast("long").alias("extra"))
    units = units.where(F.col("unit.size") > 0)

    def taken(part: Column) -> list[Column]:
        return [F.col("done.row.*"), F.col("done.whole").alias("whole"), (F.col("done.sure") + part.cast("long")).alias("extra")]

    chunks = (sums.agg(F.max("rows")).first()[0] or 0) / CHUNK
    results = [empty]
    while True:
        level = written(_settle(units, seed + len(results)), "mix-level")
        results.append(level.select(F.explode("done").alias("done")).select(*taken(F.col("done.part"))))
        if chunks <= 1:
            break
        chunks /= CHUNK
        units = level.select("source", F.floor(F.col("chunk") / CHUNK).alias("chunk"), F.col("rest").alias("unit"))
    results.append(level.select(F.col("rest").alias("done")).select(*taken(F.round("done.part"))))
    out = results[0]
    for more_rows in results[1:]:
        out = out.union(more_rows)
    return out


def _repeated(df: DataFrame, times: Column) -> DataFrame:
    """Each row of ``df`` as often as ``times`` says, numbered from 0 by __at; no long list of numbers is built."""
    blocks = F.sequence(F.lit(0).cast("long"), F.floor((times - 1) / BLOCK))
    first = F.col("__block") * BLOCK
    return (
        df.withColumn("__times", times)
        .where("__times > 0")
        .withColumn("__block", F.explode(blocks))
        .withColumn("__at", F.explode(F.sequence(first, F.least(first + BLOCK, F.col("__times")) - 1)))
        .drop("__times", "__block")
    )


def mix_sources(
    rows: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Rows (source, size and any others) with source_size, target and copies, the times each is taken.

    Rows without words are never taken. The copies of repeated rows differ by one at most. A null source
    is a source of its own. The draw depends on the rows and the seed alone, so reruns agree.
    Columns source_size, target and copies are replaced.
    """
    names = [c for c in rows.columns if c not in ("source_size", "target", "copies")]
    # Plain names inside, so that no column of the rows can be taken for one of the mix.
    inner = [c if c in ("source", "size") else f"row_{i}" for i, c in enumerate(names)]
    mixed = _repeated(_mix(rows.select(*names).toDF(*inner), weights, share, most, seed), F.col("equal"))
    copies = F.col("whole") + (F.col("__at") < F.col("extra")).cast("int")
    return mixed.select(*inner, "source_size", "target", copies.alias("copies")).toDF(*names, "source_size", "target", "copies")


def mix_documents(spark, tables_dir: str) -> DataFrame:
    """Words that the training mix takes from every document, so that sources meet their target weights."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size")
    )
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source", "copies"
    )


def repeat_documents(docs: DataFrame) -> DataFrame:
    """``docs`` in the mix: each document as many times as the mix takes it, with its columns.

    Repeated rows are taken as often as the mix takes them together.
    """
    key = ["__id", "__text"]
    keyed = docs.withColumns({"__id": F.xxhash64("doc_id", F.col("doc_id").isNull()), "__text": F.xxhash64("text")})
    slim = keyed.select(*key, "source", F.size(words_of(F.col("text"))).cast("long").alias("size"))
    taken = F.sum(F.col("equal") * F.col("whole") + F.col("extra")).alias("__taken")
    times = _mix(slim, (5, 2, 1), 1.5, 2.0, 0).groupBy(*key).agg(taken).where("__taken > 0")
    return _repeated(keyed.dropDuplicates(key).join(times, key), F.col("__taken")).select(*docs.columns)
