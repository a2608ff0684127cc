"""Quality rules: lines that many documents of a source share are boilerplate.

Lines are normalised and hashed, and each is counted over the documents of its source, near
copies together as one.
Lines above the limits are removed, and a document that little remains of is rejected. Simple
statistics of each text reject very short and very repetitive documents before that.

Everything is DataFrame expressions. Texts are digested where they are read; only hashes and
counts are shuffled, and counting runs in steps that combine before each shuffle, so neither a
line found in most documents nor a source with a third of all rows meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areaframe.llm.written import written

WORD_BREAK = r"[\x20\x09-\x0D]+"
HAS_WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
#: Lines of fewer words tell texts apart only together.
PIECE_WORDS = 6
#: Hashes by which a piece of text is found again after some of its words were changed.
MARKS = 4
#: A document in the whole numbers that its near copies share.
WHOLE = 10**9


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """How many words stand in three-word windows that the text holds twice or more.

    The last two words start no whole window; their hashes, of fewer words, equal no other.
    """
    windows = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(w: Column) -> Column:
        again = F.filter(
            w,
            lambda x, i: F.coalesce(F.get(w, i + 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(w, i - 1)["h"] == x["h"], F.lit(False)),
        )
        spread = F.flatten(F.transform(again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
        return F.size(F.array_distinct(spread))

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(placed, covered))

    return let(windows, count).cast("long")


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of its texts.

    Columns of these names are replaced. A null text has no words; every figure is then 0.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(HAS_WORD))
    counts = let(
        words_of(F.col(text)),
        lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated")),
    )
    return (
        df.withColumn("__counts", counts)
        .withColumns(
            {
                "n_words": F.col("__counts.n").cast("long"),
                "word_chars": F.col("__counts.chars").cast("long"),
                "n_symbols": F.regexp_count(whole, F.lit(SYMBOL)).cast("long"),
                "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": F.col("__counts.repeated"),
            }
        )
        .drop("__counts")
    )


def fails_base_rules(min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    """Whether the statistics show too few words or too many repeated ones."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


def _normal_lines(text: Column) -> Column:
    """The lines of a text without regard to case, numbers and spacing."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"[0-9]+", "0"), r"[\x20\x09\x0B-\x0D]{2,}", " ")
    return F.split(plain, "\n")


def _key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("__text"), F.hash(text, F.length(text)).alias("__text_too")]


def _marks(lines: Column, source: Column) -> Column:
    """For each piece of a text the least hashes of its three-word windows.

    A line is a piece; lines of fewer than ``PIECE_WORDS`` words are one piece together. A piece
    in which some words were changed keeps some of its marks.
    """

    def marks(w: Column) -> Column:
        windows = F.transform(w, lambda x, i: F.xxhash64(source, x, F.get(w, i + 1), F.get(w, i + 2)))
        return F.slice(F.sort_array(F.slice(windows, 1, F.greatest(F.size(w) - 2, F.lit(1)))), 1, MARKS)

    def pieces(w: Column) -> Column:
        long = F.filter(w, lambda x: F.size(x) >= PIECE_WORDS)
        short = F.flatten(F.filter(w, lambda x: F.size(x) < PIECE_WORDS))
        enough = (F.size(short) >= PIECE_WORDS) | (F.size(long) == 0)
        return F.when(enough, F.concat(long, F.array(short))).otherwise(long)

    return F.transform(let(F.transform(lines, words_of), pieces), marks)


def _copies(digest: DataFrame) -> DataFrame:
    """(source, __text, __text_too, copies): texts without a piece of their own, and how many share their rarest one."""
    key = ["source", "__text", "__text_too"]
    shared = (
        digest.select(F.explode(F.array_distinct(F.flatten("marks"))).alias("__mark"))
        .groupBy("__mark")
        .agg(F.count("*").alias("texts"))
        .where("texts > 1")
    )
    pieces = digest.select(*key, F.size("marks").alias("pieces"), F.posexplode("marks").alias("piece", "marks"))
    return (
        pieces.select(*key, "pieces", "piece", F.explode("marks").alias("mark"))
        .join(shared, F.col("mark") == F.col("__mark"))
        .groupBy(*key, "pieces", "piece")
        .agg(F.max("texts").alias("texts"))
        .groupBy(*key, "pieces")
        .agg(F.count("*").alias("found"), F.min("texts").alias("copies"))
        .where("found = pieces")
        .select(*[F.col(k).alias(f"__of_{k}") for k in key], "copies")
    )


def frequent_lines(
    df: DataFrame, text: str = "text", source: str = "source", max_share: float = 0.02, min_documents: int = 10
) -> DataFrame:
    """Per text that holds any: its lines found in more than ``max_share`` of its source's documents.

    In small sources a line must be found in more than ``min_documents`` as well.
    Exact copies count as one document, and so do near copies: texts that differ in scattered
    words only. Each of n near copies counts as an nth of a document. A text with a line that no
    other resembles is a document of its own, however much it shares besides.

    Returns (source, __text, __text_too, frequent array of line hashes, frequent_chars): the two
    hashes identify a text. Null texts and lines without a word are left out; a null source is a
    source of its own.
    """
    digest = (
        df.where(F.col(text).isNotNull())
        .select(
            F.col(source).alias("source"),
            *_key(F.col(text)),
            let(
                F.filter(_normal_lines(F.col(text)), lambda x: x.rlike(HAS_WORD)),
                lambda lines: F.struct(
                    F.transform(lines, lambda x: F.struct(F.xxhash64(F.trim(x)).alias("h"), F.length(x).alias("n"))).alias("lines"),
                    _marks(lines, F.col(source)).alias("marks"),
                ),
            ).alias("found"),
        )
        .select("source", "__text", "__text_too", "found.lines", "found.marks")
        .where(F.size("lines") > 0)
        .dropDuplicates(["source", "__text", "__text_too"])
    )
    digest = written(digest, "line-digests")

    same = [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in ("source", "__text", "__text_too")]
    hashes = F.array_distinct(F.transform("lines", lambda x: x["h"]))
    counts = (
        digest.drop("marks")
        .join(_copies(digest), same, "left")
        .select(
            "source",
            F.explode(F.concat(hashes, F.array(F.lit(None).cast("long")))).alias("h"),  # null counts the source's documents
            F.floor(WHOLE / F.coalesce("copies", F.lit(1))).alias("part"),
        )
        .groupBy("source", "h")
        .agg(F.sum("part").alias("parts"))
        .where(F.col("parts") > min_documents * WHOLE)
    )
    counts = written(counts, "line-counts")
    documents = counts.where("h IS NULL").select(F.col("source").alias("__of_source"), F.col("parts").alias("all_parts"))
    counted = (
        counts.where("h IS NOT NULL")
        .join(documents, F.col("source").eqNullSafe(F.col("__of_source")))
        .where(F.col("parts") > max_share * F.col("all_parts"))
        .select(F.col("source").alias("__source"), F.col("h").alias("__h"))
    )
    lines = digest.select("source", "__text", "__text_too", F.explode("lines").alias("line"))
    return (
        lines.join(counted, F.col("source").eqNullSafe(F.col("__source")) & (F.col("line.h") == F.col("__h")))
        .groupBy("source", "__text", "__text_too")
        .agg(F.collect_set("line.h").alias("frequent"), F.sum("line.n").alias("frequent_chars"))
    )


def apply_quality_rules(
    df: DataFrame,
    text: str = "text",
    source: str = "source",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    max_share: float = 0.02,
    min_documents: int = 10,
    min_left: float = 0.2,
    clean: bool = False,
) -> DataFrame:
    """``df`` with text statistics, frequent_chars, base_failed and kept; columns of these names are replaced.

    A document is kept if it passes the base rules and more than ``min_left`` of its characters
    stand outside frequent lines. Every row gets a verdict, repeated rows the same one; null and empty
    texts fail the base rules. With ``clean`` the frequent lines are also cut from the texts.
    """
    found = frequent_lines(df, text, source, max_share, min_documents).select(
        F.col("source").alias("__source"), F.col("__text").alias("__t"), F.col("__text_too").alias("__u"), "frequent", "frequent_chars"
    ).withColumnsRenamed({"frequent": "__frequent", "frequent_chars": "__frequent_chars"})
    stats = text_statistics(df, text)
    columns = [c for c in stats.columns if c not in ("frequent_chars", "base_failed", "kept")]
    keyed = stats.select(*columns, *_key(F.col(text)), F.length(text).alias("__length"))
    if not clean:
        keyed, columns = keyed.drop(text), [c for c in columns if c != text]
    joined = keyed.join(
        found,
        F.col(source).eqNullSafe(F.col("__source")) & (F.col("__text") == F.col("__t")) & (F.col("__text_too") == F.col("__u")),
        "left",
    )
    lost = F.coalesce(F.col("__frequent_chars"), F.lit(0))
    failed = fails_base_rules(min_words, max_repeated_percent)
    # One expression over both sides of the join: a filter on it stays above the join, where the statistics are known.
    kept = F.when(failed, False).otherwise(lost < (1 - min_left) * F.col("__length"))
    out = joined.withColumns({"frequent_chars": lost, "base_failed": failed, "kept": kept})
    if clean:
        cut = let(
            _normal_lines(F.col(text)),
            lambda normal: F.array_join(
                F.filter(
                    F.split(F.col(text), "\n"),
                    lambda x, i: ~F.array_contains(F.col("__frequent"), F.xxhash64(F.trim(normal[i]))),
                ),
                "\n",
            ),
        )
        out = out.withColumn(text, F.when(F.col("__frequent").isNull(), F.col(text)).otherwise(cut))
    return out.select(*columns, "frequent_chars", "base_failed", "kept")


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document: is it long enough, varied and more than boilerplate?"""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return apply_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "frequent_chars"
    )
