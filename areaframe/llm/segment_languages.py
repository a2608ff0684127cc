"""Language of texts from the probabilities of word pieces, summed over all ways to cut a word.

The pieces come from a fixed tokenizer vocabulary. Each language has a probability for every piece,
learnt by expectation maximisation: a forward and a backward pass over each word share its count
out to the pieces of all its segmentations. A text is scored by the forward pass alone, which sums
the probabilities of all segmentations of each of its words.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from areaframe.llm.written import written

SPACE = "▁"
WORD = re.compile(r"[^\W\d_]+")
#: A letter that is no piece is this likely in every language.
UNKNOWN = 1e-7
#: Shares of a piece's probability that come from all languages together and from no language at all.
SHARED, EVEN = 0.02, 1e-4
#: Words whose probabilities a worker remembers.
REMEMBERED = 400_000
#: Texts whose words are looked up together.
AT_ONCE = 200
UNDECIDED = "und"


def vocabulary(model_file: str) -> list[str]:
    """The pieces of a SentencePiece model that lower-case words consist of."""
    with open(model_file, "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    texts = {p.piece for p in proto.pieces if p.type == proto.SentencePiece.NORMAL}
    return sorted(t for t in texts if t == SPACE or (t.removeprefix(SPACE).isalpha() and t == t.lower()))


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case; signs such as superscript digits may stand among them."""
    return WORD.findall((text or "").lower())


def passes(word: str, pieces: dict[str, float], longest: int, share: float, counts: Counter) -> None:
    """Add ``share`` occurrences of a word to ``counts`` of pieces, by how likely each segmentation is."""
    marked = SPACE + word
    size = len(marked)
    found: list[tuple[int, int, str, float]] = []
    scale = [1.0] * (size + 1)  # each forward sum by the one before, so long words do not run out of range
    for end in range(1, size + 1):
        total, factor = 0.0, 1.0
        for start in range(end - 1, max(-1, end - longest - 1), -1):
            piece = marked[start:end]
            likely = pieces.get(piece, UNKNOWN if end - start == 1 else 0.0)
            if likely:
                found.append((start, end, piece, likely * factor))
                total += likely * factor
            factor /= scale[start]
        scale[end] = total
    backward = [0.0] * size + [1.0]
    for start, end, piece, likely in reversed(found):
        part = likely * backward[end] / scale[end]
        backward[start] += part
        counts[piece] += share * part


class WordScores(dict):
    """Rows of a table with the log probability of each word in every language.

    ``pieces`` has a probability per language for each piece.
    """

    def __init__(self, pieces: dict[str, tuple[float, ...]], languages: int):
        super().__init__()
        self.languages = languages
        self.likely = np.array([*pieces.values(), (UNKNOWN,) * languages]).reshape(-1, languages)
        self.sizes = np.array([*map(len, pieces), 1])
        self.logs = array("d")
        self.automaton = ahocorasick.Automaton()
        for number, piece in enumerate(pieces):
            self.automaton.add_word(piece, number)
        self.automaton.make_automaton()

    def forward(self, words: list[str]) -> np.ndarray:
        """Log of the summed probabilities of all segmentations, per word and language.

        One pass finds the pieces of all words at once; then the sums grow by one letter at a time.
        """
        text = "".join(SPACE + word for word in words)
        sizes = np.array([len(word) + 1 for word in words])
        owner = np.repeat(np.arange(len(words)), sizes)
        first = (np.cumsum(sizes) - sizes)[owner]  # per letter, where its word begins
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        end, piece = found[found[:, 0] - self.sizes[found[:, 1]] >= first[found[:, 0]] - 1].T  # none from word to word
        alone = np.ones(len(text), bool)
        alone[end[self.sizes[piece] == 1]] = False  # the rest are letters that are no piece
        end = np.concatenate([end, np.flatnonzero(alone)])
        piece = np.concatenate([piece, np.full(alone.sum(), len(self.sizes) - 1)])
        place, before = end - first[end], end - self.sizes[piece]
        order = np.argsort(place * len(text) + end)
        end, piece, place = end[order], piece[order], place[order]
        before = np.where(before[order] < first[end], -1, before[order])
        heads = np.flatnonzero(np.diff(end, prepend=-1))  # of the pieces with one end
        borders = np.searchsorted(place[heads], np.arange(sizes.max() + 1))
        sums, shift, longest = np.ones((len(text) + 1, self.languages)), np.zeros((len(words), self.languages)), self.sizes.max()
        for at, (low, high) in enumerate(zip(borders, borders[1:])):
            to = end[heads[low:high]]
            part = slice(heads[low], heads[high] if high < len(heads) else len(end))
            sums[to] = np.add.reduceat(sums[before[part]] * self.likely[piece[part]], heads[low:high] - heads[low])
            if (at + 1) % longest == 0:  # long words would run out of range
                most = sums[to]
                sums[to[:, None] - np.arange(longest)] /= most[:, None]
                shift[owner[to]] += np.log(most)
        return np.log(sums[np.cumsum(sizes) - 1]) + shift

    def learn(self, words: list[str]) -> None:
        """Add rows for new words; runs without any letter get no probability."""
        if words:
            logs = self.forward(words)
            logs[[not (w.isalpha() or any(map(str.isalpha, w))) for w in words]] = np.nan
            self.update(zip(words, range(len(self), len(self) + len(words))))
            self.logs.frombytes(logs.tobytes())

    def score(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Log probability of each text in every language; None without a letter."""
        found = [words_of(text) for text in texts]
        if len(self) > REMEMBERED:
            self.forget(len(self) // 2)
        self.learn(sorted(word for word in set().union(*found) if word not in self))
        table, scores = np.frombuffer(self.logs).reshape(-1, self.languages), []
        for words in found:
            logs = table[np.fromiter(map(self.__getitem__, words), np.int64, len(words))]
            logs = logs[~np.isnan(logs[:, 0])]
            scores.append(logs.sum(0) if len(logs) else None)
        return scores

    def forget(self, rows: int) -> None:
        """Drop the words that have been known longest."""
        kept = [word for word, row in self.items() if row >= rows]
        self.logs = self.logs[rows * self.languages :]
        self.clear()
        self.update(zip(kept, range(len(kept))))


class LanguageModel:
    """Probabilities of pieces and of documents per language."""

    def __init__(self, languages: list[str], pieces: dict[str, tuple[float, ...]], usual: list[float]):
        self.languages, self.pieces, self.usual = languages, pieces, np.log(usual)

    @cached_property
    def words(self) -> WordScores:
        """Scores of words, which a worker keeps from one task to the next."""
        return WordScores(self.pieces, len(self.languages))


def labelled_words(docs: DataFrame, learn: Column, per_language: int, text: str, lang: str) -> tuple[DataFrame, dict[str, int]]:
    """(lang, word, n) of about ``per_language`` labelled documents of each language, and how many documents each has."""
    known = docs.where(learn & F.col(lang).isNotNull()).select(F.col("doc_id").alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return known.selectExpr("lang", "text AS word", "0L AS n").limit(0), sizes
    share = F.create_map(*[F.lit(x) for lang, size in sizes.items() for x in (lang, per_language / size)])
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter((lang, word) for lang, text in zip(batch["lang"], batch["text"]) for word in words_of(text))
            yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["lang", "word", "n"])

    words = known.where(drawn).select("lang", "text").mapInPandas(count, "lang string, word string, n long")
    return words.groupBy("lang", "word").agg(F.sum("n").alias("n")), sizes


def train_languages(
    docs: DataFrame, model_file: str, learn: Column | None = None, per_language: int = 2000, rounds: int = 3, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Piece probabilities of every language in ``lang``, from a bounded sample of its documents.

    ``per_language`` documents of each language are drawn by a hash of doc_id, all if there are
    fewer. Rows without text or language teach nothing; without any, the model knows no language.
    """
    pieces = vocabulary(model_file)
    longest = max(map(len, pieces))
    words, sizes = labelled_words(docs, F.lit(True) if learn is None else learn, per_language, text, lang)
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, [])
    words = written(words, "language-words")
    likely = {name: dict.fromkeys(pieces, 1 / len(pieces)) for name in languages}
    for _ in range(rounds):

        def expect(batches: Iterator[pd.DataFrame], likely=likely) -> Iterator[pd.DataFrame]:
            counts = {name: Counter() for name in languages}
            for batch in batches:
                for name, word, n in zip(batch["lang"], batch["word"], batch["n"]):
                    passes(word, likely[name], longest, n, counts[name])
            rows = [(name, piece, n) for name, own in counts.items() for piece, n in own.items() if piece in likely[name]]
            yield pd.DataFrame(rows, columns=["lang", "piece", "n"])

        # at most one row for each language and piece of the vocabulary
        found = words.mapInPandas(expect, "lang string, piece string, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
        counts = {name: Counter() for name in languages}
        for row in found:
            counts[row.lang][row.piece] = row.n
        own = {name: {p: n / max(c.total(), 1e-9) for p, n in c.items()} for name, c in counts.items()}
        shared = {p: sum(o.get(p, 0.0) for o in own.values()) / len(own) for p in pieces}
        likely = {
            name: {p: (1 - SHARED - EVEN) * o.get(p, 0.0) + SHARED * shared[p] + EVEN / len(pieces) for p in pieces} for name, o in own.items()
        }
    usual = [sizes[name] / sum(sizes.values()) for name in languages]
    return LanguageModel(languages, {p: tuple(likely[name][p] for name in languages) for p in pieces}, usual)


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with lang_pred and score, the likeliest language of each whole text and its probability.

    Columns of these names are replaced. Texts that are null or hold no letter are ``und`` with
    score 0, and so is every text if the model knows no language.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)  # as large as the vocabulary, whatever the input

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = sent.value
        for texts in batches:
            rows, scores = [], [None] * len(texts)
            if model.languages:
                parts = (texts.iloc[start : start + AT_ONCE] for start in range(0, len(texts), AT_ONCE))
                scores = [logs for part in parts for logs in model.words.score(part.tolist())]
            for logs in scores:
                if logs is None:
                    rows.append((UNDECIDED, 0.0))
                else:
                    logs = logs + model.usual
                    rows.append((model.languages[logs.argmax()], 1 / np.exp(logs - logs.max()).sum()))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    found = df.drop("lang_pred", "score").withColumn("__found", identify(F.col(text)))
    return found.select(*[c for c in found.columns if c != "__found"], "__found.*")


def held_out(id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The language of every document.

    The vocabulary defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_languages(docs.select("doc_id", "lang", "text"), model_file, ~held_out())
    return identify_language(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
