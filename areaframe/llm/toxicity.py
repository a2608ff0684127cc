"""Toxicity of documents from averaged subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so an unseen misspelling or
compound shares most of them. Vectors of neighbouring words are averaged, and a linear softmax
reads the average; embeddings and softmax are trained jointly in numpy. A few words make a long
text toxic, so the averages are taken over short windows of the whole text and the worst window
counts. Labels are per document: training starts from n-grams that toxic documents hold more often than
chance has it, and goes on with the windows that the model itself finds worst in toxic documents,
against the worst and some random windows of clean ones.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
WINDOW = 3
BUCKETS = 1 << 16
DIMENSIONS = 8
#: Words whose scores a worker remembers.
REMEMBERED = 200_000


def subwords(word: str) -> list[int]:
    """Buckets of a word and its character n-grams of 3 and 5 letters, ends marked."""
    marked = f"<{word}>".encode("utf-32-le", "surrogatepass")
    size = len(marked)
    grams = [marked[i : i + 12] for i in range(0, size - 8, 4)] + [marked[i : i + 20] for i in range(0, size - 16, 4)]
    return [crc32(gram) % BUCKETS for gram in [*grams, marked]]


class WordScores(dict):
    """Per word the part of the toxic logit that its vector adds, computed when first asked for."""

    def __init__(self, grams: np.ndarray):
        super().__init__()
        self.grams = grams.tolist()

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        buckets, grams = subwords(word), self.grams
        value = self[word] = sum([grams[b] for b in buckets]) / len(buckets)
        return value


def window_scores(values: np.ndarray) -> np.ndarray:
    """Means over every window of neighbouring words; one over all of them if there are fewer."""
    if len(values) <= WINDOW:
        return values.mean(keepdims=True)
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return (sums[WINDOW:] - sums[:-WINDOW]) / WINDOW


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class ToxicityModel:
    """Subword vectors, softmax weights, and how the worst window's logit becomes a probability."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
        self.weights = rng.normal(0, 0.5, DIMENSIONS)
        self.slope, self.offset, self.usual = 1.0, 0.0, 0.0
        self._seen = np.full((BUCKETS, DIMENSIONS), 1e-3)
        self._rng = rng

    def word_scores(self) -> WordScores:
        return WordScores((self.vectors @ self.weights).astype(np.float32))

    def fit_windows(self, windows: np.ndarray, toxic: np.ndarray, grams: np.ndarray, starts: np.ndarray, passes: int) -> None:
        """Steps of the softmax over windows of word numbers; n-grams of word w are grams[starts[w]:starts[w + 1]]."""
        share = np.array([1 / max(1, (~toxic).sum()), 1 / max(1, toxic.sum())]) * len(toxic) / 2
        bias = 0.0
        for _ in range(passes):
            for batch in np.array_split(self._rng.permutation(len(windows)), max(1, len(windows) // 1000)):
                words = windows[batch]
                counts = (starts[words + 1] - starts[words]).ravel()
                first = np.repeat(starts[words].ravel() - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
                ids = grams[first + np.arange(counts.sum())]
                part = np.repeat(1 / (counts * words.shape[1]), counts)
                owner = np.repeat(np.repeat(np.arange(len(batch)), words.shape[1]), counts)
                means = np.stack([np.bincount(owner, part * self.vectors[ids, d], len(batch)) for d in range(DIMENSIONS)], 1)
                error = 1 / (1 + np.exp(-(means @ self.weights + bias))) - toxic[batch]
                error *= share[toxic[batch].astype(int)]
                pull = np.bincount(ids, part * error[owner], BUCKETS)
                step = pull[:, None] * self.weights + 1e-6 * self.vectors
                self._seen += step**2
                self.weights -= 0.05 * (error @ means / len(batch) * 10 + 1e-4 * self.weights)
                self.vectors -= 0.1 * step / np.sqrt(self._seen)
                bias -= 0.1 * error.mean()

    def fit(self, texts: list[str], toxic: np.ndarray, rounds: int = 4) -> ToxicityModel:
        """Learn from whole documents and their labels; without documents of both kinds every score is the usual share."""
        numbers: dict[str, int] = {}
        coded = [np.array([numbers.setdefault(w, len(numbers)) for w in _words(t)], np.int32) for t in texts]
        toxic = np.asarray(toxic, bool)[[len(d) > 0 for d in coded]]
        coded = [d for d in coded if len(d)]
        self.usual = float(toxic.mean()) if len(toxic) else 0.0
        if not 0 < self.usual < 1:
            self.slope, self.offset = 0.0, (-20.0 if self.usual == 0 else 20.0)
            return self
        counts, packed = np.zeros(len(numbers), np.int32), array("i")
        for word, number in numbers.items():
            before = len(packed)
            packed.extend(subwords(word))
            counts[number] = len(packed) - before
        del numbers
        starts, grams = np.concatenate([[0], np.cumsum(counts)]), np.frombuffer(packed, np.int32)
        self._start_from_counts(coded, toxic, grams, starts)

        def window(document: np.ndarray, at: int) -> np.ndarray:
            return np.resize(document[at : at + WINDOW], WINDOW)

        for _ in range(rounds):
            chosen, labels = [], []
            scores = np.add.reduceat((self.vectors @ self.weights)[grams], starts[:-1]) / np.diff(starts)
            for document, label in zip(coded, toxic):
                at = np.argsort(-window_scores(scores[document]))[: 2 if label else 4]
                if not label:
                    at = np.concatenate([at, self._rng.integers(0, max(1, len(document) - WINDOW + 1), 8)])
                chosen += [window(document, int(a)) for a in at]
                labels += [label] * len(at)
            self.fit_windows(np.array(chosen), np.array(labels), grams, starts, 3)
        scores = np.add.reduceat((self.vectors @ self.weights)[grams], starts[:-1]) / np.diff(starts)
        self._calibrate(np.array([window_scores(scores[d]).max() for d in coded]), toxic)
        return self

    def _start_from_counts(self, coded: list[np.ndarray], toxic: np.ndarray, grams: np.ndarray, starts: np.ndarray) -> None:
        """First vectors: how many standard deviations more often toxic documents hold an n-gram than chance has it."""
        held = np.zeros((2, len(starts) - 1))
        for document, label in zip(coded, toxic):
            held[int(label), np.unique(document)] += 1
        by_gram = [np.bincount(grams, np.repeat(h, np.diff(starts)), BUCKETS) for h in held]
        expected = (by_gram[0] + by_gram[1]) * held[1].sum() / held.sum()
        surprise = (by_gram[1] - expected) / np.sqrt(expected + 1 + (0.3 * expected) ** 2)
        self.vectors[:, 0] = surprise
        self.weights[0] = 1.0

    def _calibrate(self, worst: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic curve over the worst windows' logits, by Newton steps with a small penalty."""
        centre, width = worst.mean(), worst.std() + 1e-9
        x, beta = np.stack([(worst - centre) / width, np.ones(len(worst))], 1), np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-(x @ beta)))
            slope = x.T @ (p - toxic) + 0.05 * beta
            beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), slope)
        self.slope, self.offset = beta[0] / width, beta[1] - beta[0] * centre / width


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows_per_class: int) -> pd.DataFrame:
    """Texts and labels (text, label) of at most ``rows_per_class`` labelled documents of either class.

    Which ones is settled by a hash of doc_id, so reruns agree. Rows without doc_id or label are
    left out, and a document with labels of both kinds counts as 1.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    known = known.where(learn)
    order = F.xxhash64("doc_id")
    one = [known.where(F.col("label") == k).orderBy(order, "doc_id").limit(rows_per_class) for k in (0, 1)]
    return docs.select("doc_id", "text").join(one[0].union(one[1]), "doc_id").orderBy(order, "doc_id", "text").limit(
        2 * rows_per_class
    ).select("text", "label").toPandas()


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``df`` with score, the probability that the text is toxic; a column of this name is replaced.

    The whole text counts. Null texts and texts without a word hold nothing toxic: their score is 0.
    """
    grams, slope, offset = (model.vectors @ model.weights).astype(np.float32), model.slope, model.offset

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordScores(grams)
        for texts in batches:
            out = np.zeros(len(texts))
            for i, words in enumerate(map(_words, texts)):
                if words:
                    worst = window_scores(np.fromiter(map(known.__getitem__, words), float, len(words))).max()
                    out[i] = 1 / (1 + np.exp(-np.clip(slope * worst + offset, -500, 500)))
            yield pd.Series(out)

    return df.withColumn("score", score(F.col(text)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000) -> ToxicityModel:
    """A model from a bounded sample of the labelled documents that are not held out."""
    sample = labelled_sample(docs, labels, "toxic", ~held_out(), rows_per_class)
    return ToxicityModel().fit(sample["text"].tolist(), sample["label"].to_numpy() == 1)


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, and the verdict at 0.7."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs.withColumn("held_out", held_out()), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
