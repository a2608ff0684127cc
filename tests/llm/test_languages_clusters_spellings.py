"""Languages, vector clusters and spelling variants against plain Python on small rows.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from areaframe.llm import centroid_search, segment_languages, spelling_variants
from areaframe.llm.centroid_search import cluster_vectors, nearest, transform
from areaframe.llm.segment_languages import WordScores, identify_language, passes, train_languages
from areaframe.llm.spelling_variants import group_spellings, near_words
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentations(word):
    for cuts in product((False, True), repeat=len(word) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
        yield [word[a:b] for a, b in zip([0, *ends], ends)]


def test_words_score_the_sum_over_all_segmentations():
    rng = random.Random(3)
    pieces = {"".join(rng.choices("▁ab", k=rng.randint(1, 3))): (rng.random() / 9, rng.random() / 9) for _ in range(25)}
    pieces.pop("b", None)  # a letter that is no piece
    scores = WordScores(pieces, 2)
    for word in ("a", "b", "abba", "bababab", "aaaaabbb"):
        for k in (0, 1):
            likely = {p: v[k] for p, v in pieces.items()}
            each = {
                tuple(s): math.prod(likely.get(p, segment_languages.UNKNOWN if len(p) == 1 else 0) for p in s) for s in segmentations("▁" + word)
            }
            assert scores.forward(["b", word, "aba"])[1, k] == pytest.approx(math.log(sum(each.values())))
            counts, want = Counter(), Counter()
            passes(word, likely, 3, 2.0, counts)
            for s, p in each.items():
                for piece in s:
                    want[piece] += 2 * p / sum(each.values())
            assert all(counts[p] == pytest.approx(n) for p, n in want.items())
    one, two = scores.forward(["ab" * 400, "ab" * 800])
    assert np.isfinite([*one, *two]).all() and two == pytest.approx(2 * one, rel=0.01)


def test_words_known_longest_are_forgotten(monkeypatch):
    monkeypatch.setattr(segment_languages, "REMEMBERED", 4)
    scores = WordScores({"a": (0.5, 0.1)}, 2)
    first = scores.score(["a aa aaa aaaa aaaaa", None, "²"])
    again = scores.score(["a aa aaa aaaa aaaaa"])
    assert first[1:] == [None, None] and again[0] == pytest.approx(first[0])
    assert scores.score(["aaa"])[0] == pytest.approx(scores.forward(["aaa"])[0]) and len(scores) < 8


def test_languages_are_told_apart_on_held_out_texts(spark, model_file):
    rng = random.Random(5)
    syllables = {"x": ["the", "ing", "and", "wh"], "y": ["sch", "ung", "ein", "ü"]}
    rows = [(i, lang, " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(12))) for i in range(120) for lang in "xy"]
    rows = [(i, lang, text, "kept", 7) for i, (_, lang, text) in enumerate(rows)]
    odd = [(900, None, None, "kept", 7), (901, "x", "", "kept", 7), (902, "y", "12 ² !", "kept", 7), (903, None, "THE AND thing", "kept", 7), (904, None, "ü" * 5000, "kept", 7)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, lang string, text string, lang_pred string, n int")
    model = train_languages(docs, model_file, F.col("doc_id") % 4 != 2)
    found = identify_language(docs, model)
    assert found.columns == ["doc_id", "lang", "text", "n", "lang_pred", "score"]
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, lang, *_ in rows)
    assert [got[i].lang_pred for i in (900, 901, 902, 903, 904)] == ["und", "und", "und", "x", "y"]
    assert got[900].score == got[902].score == 0
    nothing = identify_language(docs, train_languages(docs.limit(0), model_file))
    assert {(r.lang_pred, r.score) for r in nothing.collect()} == {("und", 0.0)}


def plain_clusters(rows, clusters=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def best(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        own = [best(v)[1] for _, v in kept]
        groups = [[v for (_, v), k in zip(kept, own) if k == j] for j in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    found = [(i, *best(v)) for i, v in kept]
    total = Counter()
    for _, distance, k in found:
        total[k] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, k, d, total[k], total.total(), digests[k]) for i, d, k in found)


def test_clusters_match_plain_distances(spark):
    rng = random.Random(7)
    few = [[rng.choice((-1.5, 0.0, 0.25)) for _ in range(64)] for _ in range(12)]
    rows = [(i, [x + rng.choice((0, 0, 0.1)) for x in rng.choice(few)]) for i in range(300)]
    rows += [(i, few[0]) for i in range(300, 340)] + [(5, few[1]), (5, few[1])]  # equal vectors, and an id given again
    rows += [(900, None), (901, [0.5] * 63), (902, [0.5] * 63 + [None]), (903, [math.nan] * 64), (904, [math.inf] + [0.0] * 63), (905, [])]
    df = spark.createDataFrame([(i, v, 1, "z") for i, v in rows], "vec_id long, embedding array<double>, cluster int, id string")
    for size in (len(rows), 5):  # with 5 vectors there are 5 clusters
        some = [r for r in rows if size == len(rows) or r[0] < size and r[1] != few[1]]
        part = df if size == len(rows) else spark.createDataFrame(some, "vec_id long, embedding array<double>")
        assert sorted(map(tuple, cluster_vectors(part).collect())) == plain_clusters(some)
    assert cluster_vectors(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        centroid_search.whole_vectors(pd.Series([[1e9] * 64]))


def test_no_centroid_that_could_be_nearest_is_dropped():
    rng = np.random.default_rng(1)
    vectors, centres = rng.integers(-40, 40, (500, 64)), rng.integers(-40, 40, (16, 64))
    centres[9] = centres[4]
    apart = ((vectors[:, None] - centres) ** 2).sum(2)
    own, distance = nearest(vectors, centres)
    assert (own == apart.argmin(1)).all() and (distance == apart.min(1)).all()
    assert ((transform(vectors) ** 2).sum(1) == 64 * (vectors**2).sum(1)).all()


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_spellings(docs):
    counts = Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c in spelling_variants.UPPER else c for c in run)
            h = crc32(f"{'' if i is None else i}:{word}".encode())
            counts[word if h % 31 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 7 and c >= 2}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: f for w, f in form.items() if n[f] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


def test_spellings_match_a_comparison_of_all_words(spark, monkeypatch):
    rng = random.Random(9)
    words = ["".join(rng.choices("ab", k=rng.randint(6, 9))) for _ in range(150)] + ["ÀÉàéüßÿ×", "Aaaaaaaa", "aaaaaaa", "ÀÉàéüß÷×"]
    chain = {"slippezy": 2, "slippery": 30, "slippers": 500}  # a form that has a form itself
    texts = [" ".join(rng.choices(words, k=60)) + rng.choice(("", "1", "\n")) for _ in range(80)]
    texts += [" ".join([w] * n) for w, n in chain.items()] + [None, "", "short", texts[0], "ab" * 3000, "ab" * 3000]
    docs = [(None if i == 3 else i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, word string, n int")
    want = plain_spellings(docs)
    assert any(form and root != form for _, form, root, *_ in want)
    for rare in (spelling_variants.RARE, 10):
        monkeypatch.setattr(spelling_variants.near_words, "__defaults__", (rare,))
        assert sorted(map(tuple, group_spellings(df).collect()), key=lambda r: r[0]) == want
    assert group_spellings(df.limit(0)).count() == 0


def test_near_words_are_found_once(spark):
    words = ["aaaaaaaa", "aaaaaaa", "aaabaaa", "aaabbaaa"]
    found = sorted((r.word, r.near) for r in near_words(spark.createDataFrame([(w, 2) for w in words], "word string, n long")).collect())
    assert found == sorted((a, b) for a in words for b in words if one_edit(a, b))
