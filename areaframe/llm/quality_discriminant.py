"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each class is a normal distribution of transformed statistics of the text. Its covariance is
shrunk towards the pooled one and towards a multiple of the identity. A document's score compares
the two log densities, whose Mahalanobis distances are solved with Cholesky factors computed once.
Means and covariances come from sums over all labelled documents, added up where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areaframe.llm.toxicity import held_out
from areaframe.llm.written import written

MARKS = b"#*$%&|<>@{}[]\\^_~=+/"
_KINDS = np.zeros((256, 6))
for _column, _bytes in enumerate(
    (bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", MARKS, b"!?", b".,;:")
):
    _KINDS[list(_bytes), _column] = 1
FEATURES = 6 + 8


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text: shares of kinds of characters, sizes and repetition.

    Shares are taken to their square roots, which evens out their spread; sizes to logarithms.
    An empty or null text has the statistics of no characters and no words.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    count = max(1, len(raw))
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KINDS / count
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    many = max(1, len(words))
    pairs = max(1, len(words) - 1)
    return [
        *np.sqrt(shares),
        np.log1p(len(words)),
        np.log1p(count / many),
        np.sqrt(len(set(words)) / many),
        np.sqrt(len(set(zip(words, words[1:]))) / pairs),
        np.log1p(len(words) / max(1, len(lines))),
        np.sqrt(len(set(lines)) / max(1, len(lines))),
        np.sqrt(raw.count(b"http") / many),
        np.sqrt(sum(1 for w in words if len(w) == 1) / many),
    ]


class Discriminant:
    """Two normal distributions with cached Cholesky factors."""

    def __init__(self, sums: dict[int, tuple[float, np.ndarray, np.ndarray]], to_pooled: float = 0.2, to_identity: float = 0.02):
        """``sums``: per class the count, the sum of features and the sum of their products."""
        self.known = sorted(k for k, (n, _, _) in sums.items() if n > 0)
        if len(self.known) < 2:
            return
        total = sum(n for n, _, _ in sums.values())
        means = {k: first / n for k, (n, first, _) in sums.items()}
        scatter = {k: second - np.outer(first, first) / n for k, (n, first, second) in sums.items()}
        pooled = sum(scatter.values()) / total
        self.width = np.sqrt(np.diag(pooled) + 1e-9)
        scale = np.outer(self.width, self.width)
        self.parts = []
        for k in (0, 1):
            n = sums[k][0]
            own = (scatter[k] + len(self.width) * pooled) / (n + len(self.width))
            cov = ((1 - to_pooled) * own + to_pooled * pooled) / scale
            cov = (1 - to_identity) * cov + to_identity * np.trace(cov) / len(cov) * np.eye(len(cov))
            factor = np.linalg.cholesky(cov)
            inverse = np.linalg.inv(factor)
            self.parts.append((means[k], inverse, np.log(n / total) - np.log(np.diag(factor)).sum()))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1; with one class in training it is that class, with none 0.5."""
        if len(self.known) < 2:
            return np.full(len(features), float(self.known[0]) if self.known else 0.5)
        logs = [
            offset - 0.5 * ((((features - mean) / self.width) @ inverse.T) ** 2).sum(1) for mean, inverse, offset in self.parts
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def text_features(text: str) -> Column:
    """The statistics of each whole text in column ``text``, as an array."""

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    return features(F.col(text))


def fit_features(known: DataFrame, labels: DataFrame, label: str, learn: Column) -> Discriminant:
    """A discriminant from the features of all labelled documents for which ``learn`` holds.

    ``known`` has doc_id and features, so no text is shuffled, however many labels there are. Each task adds up the
    features it reads. Rows without doc_id or label are left out; with labels of both kinds a
    document counts as 1.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, 1 + FEATURES + FEATURES * FEATURES))
        for batch in batches:
            features = np.array(batch["features"].tolist()).reshape(-1, FEATURES)
            for k in (0, 1):
                own = features[batch["label"].to_numpy() == k]
                sums[k] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        kind, place = np.divmod(np.arange(sums.size), sums.shape[1])
        yield pd.DataFrame({"k": kind, "place": place, "part": sums.ravel()})

    marked = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label")).where(learn)
    parts = known.select("doc_id", "features").join(marked, "doc_id").select("features", "label")
    sums = np.zeros((2, 1 + FEATURES + FEATURES * FEATURES))
    totals = parts.mapInPandas(add_up, "k int, place int, part double").groupBy("k", "place").agg(F.sum("part"))
    for k, place, total in totals.collect():  # a fixed number of rows
        sums[k, place] = total
    return Discriminant({k: (s[0], s[1 : FEATURES + 1], s[FEATURES + 1 :].reshape(FEATURES, FEATURES)) for k, s in enumerate(sums)})


def score_features(known: DataFrame, model: Discriminant) -> DataFrame:
    """``known`` with score, the probability of good quality by its column features."""

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.array(features.tolist()).reshape(-1, FEATURES)))

    return known.withColumn("score", score(F.col("features")))


def fit_discriminant(docs: DataFrame, labels: DataFrame, label: str, learn: Column) -> Discriminant:
    """A discriminant from the texts of all labelled documents for which ``learn`` holds; see :func:`fit_features`."""
    return fit_features(docs.select("doc_id", text_features("text").alias("features")), labels, label, learn)


def score_quality(df: DataFrame, model: Discriminant, text: str = "text") -> DataFrame:
    """``df`` with score, the probability of good quality; a column of this name is replaced.

    The whole text counts; null and empty texts are scored by the statistics of no words.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.array([statistics(t) for t in texts]).reshape(-1, FEATURES)))

    return df.withColumn("score", score(F.col(text)))


def document_quality_scores(spark, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, and the verdict at 0.5.

    Texts are read once; their statistics serve both the fit and the scores.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    known = written(docs.select("doc_id", text_features("text").alias("features")), "text-features")
    model = fit_features(known, spark.read.parquet(f"{tables_dir}/labels.parquet"), "quality", ~held_out())
    return score_features(known, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
