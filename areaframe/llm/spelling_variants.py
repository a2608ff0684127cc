"""Groups of spelling variants: words one edit apart, found through an index of variable-length grams.

Grams that stand in many words form a dictionary. Elsewhere in a word a gram ends as soon as it is
rare, so each gram is just as long as it must be to have a short list of words. For every place of
a word the grams that an edit there would affect are known: those that hold the place. A word that
differs only there has the nearest grams on either side of that run at the same places. The lists
of these two are merged by one key for both, and words that meet are compared letter by letter.

Only words are compared, never their occurrences, and every key is shuffled on its own, so neither
a frequent word nor a frequent beginning such as a common prefix gathers in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaframe.llm.written import written

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Lengths of grams that the dictionary holds; a gram is one letter longer at most.
GRAMS = (2, 3, 4)
#: The dictionary holds grams found in more than one of so many words, so its size has a bound.
RARE = 5000


def count_words(df: DataFrame, id: str = "doc_id", text: str = "text", min_length: int = 7, min_count: int = 2, slips: int = 31) -> DataFrame:
    """(word, n): how often each word of at least ``min_length`` letters occurs, if ``min_count`` times or more.

    Words are runs of Latin letters, A-Z in lower case. One in ``slips`` occurrences, chosen by a
    checksum of the document's id and the word, loses a letter as by a slip of the keyboard.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    key = F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), F.col("run"))
    at = (F.col("sum") % F.length("run")).cast("int")
    slipped = F.overlay("run", F.lit(""), at + 1, F.lit(1))
    return (
        df.select(F.col(id).alias("id"), F.explode(runs).alias("run"))
        .select("id", F.translate("run", UPPER, UPPER.lower()).alias("run"))
        .select("run", F.crc32(key.cast("binary")).alias("sum"))
        .select(F.when(F.col("sum") % slips == 0, slipped).otherwise(F.col("run")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where((F.col("n") >= min_count) & (F.length("word") >= min_length))
    )


def frequent_grams(words: DataFrame, rare: int) -> set[str]:
    """Grams at more than one place in ``rare`` words.

    A word has fewer grams than letters, so there are fewer than ``rare`` times the mean word length of each
    length, however many words there are.
    """
    grams = [
        F.transform(F.sequence(F.lit(1), F.length("word") - (size - 1)), lambda i, size=size: F.substring(F.col("word"), i, F.lit(size)))
        for size in GRAMS
    ]
    fitting = F.concat(*[F.when(F.length("word") >= size, g).otherwise(F.array().cast("array<string>")) for size, g in zip(GRAMS, grams)])
    counts = words.select(F.explode(fitting).alias("gram")).groupBy("gram").count()
    return {r.gram for r in counts.where(F.col("count") > words.count() / rare).select("gram").collect()}


def merged_lists(word: str, frequent: set[str]) -> list[tuple[str, int, bool]]:
    """(key, place, gap) for every place where an edit may fall: on a letter, or in a gap between letters.

    The key names the variable grams next to the place with their positions. Words that are equal
    but for one letter share the key of its place, and a word without the letter has it for the gap.
    """
    size, before, after = len(word), [""], []
    for end in range(1, size + 1):  # the gram that ends here, read to the left until it is rare
        start = max(0, end - GRAMS[0])
        while start and end - start <= GRAMS[-1] and word[start:end] in frequent:
            start -= 1
        before.append(word[start:end])
    for start in range(size):
        end = min(size, start + GRAMS[0])
        while end < size and end - start <= GRAMS[-1] and word[start:end] in frequent:
            end += 1
        after.append(word[start:end])
    after.append("")
    letters = [(f"{size - 1}.{i}.{before[i]}.{after[i + 1]}", i, False) for i in range(size)]
    return letters + [(f"{size}.{i}.{before[i]}.{after[i]}", i, True) for i in range(size + 1)]


def near_words(words: DataFrame, rare: int = RARE) -> DataFrame:
    """(word, n, near, near_n) for every two of the distinct ``words`` (word, n) that differ by one inserted, deleted or replaced letter."""
    frequent = frequent_grams(words, rare)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):  # each word has many keys
                part = batch.iloc[start : start + 2000]
                rows = [(key, place, gap, word, n) for word, n in zip(part["word"], part["n"]) for key, place, gap in merged_lists(word, frequent)]
                yield pd.DataFrame(rows, columns=["key", "place", "gap", "word", "n"])

    lists = words.mapInPandas(index, "key string, place int, gap boolean, word string, n long")
    lists = written(lists.withColumn("key", F.xxhash64("key")), "gram-lists")
    one = lists.where("not gap").drop("gap")
    other = lists.select("key", *[F.col(c).alias(f"other_{c}") for c in ("place", "gap", "word", "n")])
    rest, letter = F.expr("substring(word, place + 2)"), F.expr("substring(word, place + 1, 1)")
    before = F.expr("left(word, place) = left(other_word, place)")
    replaced = ~F.col("other_gap") & (F.col("word") != F.col("other_word")) & (rest == F.expr("substring(other_word, place + 2)"))
    # of equal letters in a row only the first counts as the one inserted, so that a pair is found once
    first = (F.col("place") == 0) | (letter != F.expr("substring(word, place, 1)"))
    inserted = F.col("other_gap") & (rest == F.expr("substring(other_word, place + 1)")) & first
    met = one.join(other, "key").where((F.col("place") == F.col("other_place")) & before & (replaced | inserted))
    both = F.array(
        F.struct("word", "n", F.col("other_word").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other_word").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return met.select(F.explode(F.when(F.col("other_gap"), both).otherwise(F.slice(both, 1, 1))).alias("pair")).select("pair.*")


def spelling_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct ``words`` (word, n).

    ``form`` is the most frequent near word, the first in code-point order of equally frequent
    ones, if it occurs at least ``times`` as often as the word; else it is null. ``root`` is where
    following the forms ends, the word itself if it has none.
    """
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= times * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word",
        F.when(enough, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n"),
    )
    forms = written(forms, "spelling-forms")
    # Each step to a form multiplies the count, so chains are short; every join doubles the steps taken.
    longest = math.log(max(forms.agg(F.max("n")).first()[0] or 1, 1), times)
    steps = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest + 1))):
        then = steps.select(F.col("word").alias("__at"), F.col("root").alias("__next"))
        steps = written(steps.join(then, F.col("root") == F.col("__at"), "left").select("word", F.coalesce("__next", "root").alias("root")), "roots")
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spellings(df: DataFrame, id: str = "doc_id", text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Forms and roots of the words in whole texts; see :func:`spelling_forms`.

    Null and empty texts hold no words, repeated rows count each on its own, and an empty table
    gives no rows. Other columns of ``df`` are not read.
    """
    return spelling_forms(written(count_words(df, id, text, min_length, min_count), "words"))


def document_spellings(spark, tables_dir: str) -> DataFrame:
    """Variants of the words in all documents, each with the usual form it stands for."""
    return group_spellings(spark.read.parquet(f"{tables_dir}/documents.parquet"))
