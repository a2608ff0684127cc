"""Document operators against plain Python on small rows, nulls, repeats and empty tables among them.

All texts are made up for the tests.
"""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
import xxhash

from areaframe.llm import piece_encoding
from areaframe.llm.line_frequency import apply_quality_rules, text_statistics
from areaframe.llm.mixing import mix_sources, repeat_documents
from areaframe.llm.piece_encoding import PieceEncoder, encode_texts, token_digests
from areaframe.llm.quality_discriminant import fit_discriminant, score_quality
from areaframe.llm.simhash_pivots import fingerprint, fingerprint_links, near_duplicate_groups, one_per_group
from areaframe.llm.toxicity import held_out, score_toxicity, train_toxicity
from areaframe.llm.uniform_shards import communication_matrix, draw_hypergeometric, shuffle_into_shards
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def documents(spark, texts, sources=("a",)):
    rows = [(i, t, None, sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_statistics_match_a_plain_count(spark):
    texts = [None, "", " \n\t ", "one", "a b c a b c", "x y\x0bz # $|", "l 1\nl 1\n\nl 1 ", "a a a a a", "a b c d a b c", "é " * 300]
    for row in text_statistics(documents(spark, texts)).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered)), text
        assert (row.n_symbols, row.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines))), text


def test_shared_lines_go_and_depleted_documents_are_rejected(spark):
    rng = random.Random(1)
    banner = prose(rng, 55)
    mixed = [f"{banner}\n{prose(rng, 60)}" for _ in range(30)]
    depleted = [f"{banner}\n{word}" for word in ("yes", "no")]
    copied = prose(rng, 60) + "\n" + prose(rng, 60)
    docs = documents(spark, mixed + depleted + [copied] * 40 + [None, "short"])
    rows = {r.doc_id: r for r in apply_quality_rules(docs, clean=True).collect()}
    assert all(rows[i].kept and banner not in rows[i].text for i in range(30))
    assert not rows[30].kept and not rows[31].kept and not rows[30].base_failed
    assert all(rows[i].kept and rows[i].text == copied for i in range(32, 72))
    assert rows[72].base_failed and rows[73].base_failed
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_near_copies_count_as_one_document_and_shared_blocks_do_not_hide(spark):
    rng = random.Random(11)

    def edited(lines):
        return "\n".join(" ".join(prose(rng, 1) if rng.random() < 0.03 else w for w in x.split()) for x in lines)

    block = "\n".join(prose(rng, 9) for _ in range(12))
    banner, story = prose(rng, 12), [prose(rng, 40) for _ in range(4)]
    depleted = [f"{block}\n{prose(rng, 9)}" for _ in range(200)]
    others = [f"{banner}\n{prose(rng, 60)}" for _ in range(60)]
    copies = [f"{banner}\n{edited(story)}" for _ in range(400)]
    texts = [("a", t) for t in depleted] + [("b", t) for t in others + copies]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(texts)], "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in apply_quality_rules(docs, clean=True).collect()}
    assert not any(rows[i].kept or rows[i].base_failed for i in range(200))
    assert all(rows[i].kept and rows[i].text == texts[i][1].removeprefix(banner + "\n") for i in range(200, 660))


def test_lines_are_judged_alike_in_small_and_large_sources(spark):
    rng = random.Random(12)
    banner, phrase = prose(rng, 12), "and so on."

    def text(i):  # one in 10 has the banner, one in 100 the phrase
        return "\n".join([prose(rng, 55)] + [banner] * (i % 10 == 0) + [phrase] * (i % 100 == 1))

    texts = [("small", text(i)) for i in range(300)] + [("large", text(i)) for i in range(3000)]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(texts)], "doc_id long, text string, source string")
    rows = apply_quality_rules(docs, clean=True).collect()
    assert len(rows) == 3300 and all(r.kept and r.text == texts[r.doc_id][1].replace("\n" + banner, "") for r in rows)


def test_fingerprint_follows_its_definition():
    text = "The cat  SAT on\tthe mat the cat sat Ä"
    words = [w for w in re.split(rb"[\x20\x09-\x0D]+", text.encode().lower()) if w]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert fingerprint(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("Two words", 3) == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


@pytest.mark.parametrize("bits", [1, 2])
def test_pivot_cells_connect_what_all_pairs_connect(spark, bits):
    rng = random.Random(bits)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for base in list(prints)[:12]:  # chains and dense groups
        for _ in range(12):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
            prints.add(base)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), bits).collect()

    def classes(pairs):
        root = {p: p for p in signed}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[find(a)] = find(b)
        groups = defaultdict(set)
        for p in signed:
            groups[find(p)].add(p)
        return {frozenset(g) for g in groups.values()}

    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= bits]
    assert classes([(r.a, r.b) for r in links]) == classes(near)


def test_groups_and_the_document_that_stays(spark):
    rng = random.Random(3)
    text = prose(rng, 400)
    texts = ["other " + prose(rng, 90), text, text, text.upper(), None, "", prose(rng, 100)]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id = 6")).union(docs.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long")))
    groups = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs, "doc_id").collect()}
    assert groups == {(0, 0), (1, 1), (2, 1), (3, 1), (None, 1), (4, 4), (5, 4), (6, 6)}
    assert sorted(r.doc_id for r in one_per_group(docs).collect()) == [0, 1, 4, 6]
    assert one_per_group(docs.limit(0)).count() == 0


def test_mix_meets_targets_and_settles_every_row(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "b", "b", None]), rng.choice([0, None, 5, 20, 90, 200])) for i in range(3000)] + [(1, "a", 5)] * 3
    out = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert len(out) == len(rows) and {r.copies for r in out} <= {0, 1, 2}
    assert sorted(map(str, out)) == sorted(
        map(str, mix_sources(spark.createDataFrame(rows[::-1], "doc_id long, source string, size long")).collect())
    )
    for source in ("a", "b", None):
        own = [r for r in out if r.source == source]
        assert abs(sum(r.copies * (r["size"] or 0) for r in own) - own[0].target) <= 100
        assert own[0].target <= 2 * own[0].source_size
    total = sum(size or 0 for _, _, size in rows)
    assert sum({r.source: r.target for r in out}.values()) == pytest.approx(1.5 * total)
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0


def test_documents_repeat_as_mixed(spark):
    docs = documents(spark, ["a b c", "d e", None, "f"], ("x", "y"))
    counts = Counter(r.doc_id for r in repeat_documents(docs).collect())
    assert set(counts) <= {0, 1, 3} and max(counts.values()) <= 2


def test_hypergeometric_draws_have_the_right_law():
    rng = np.random.default_rng(0)
    drawn = [draw_hypergeometric(rng, 30, 70, 20) for _ in range(20000)]
    assert np.mean(drawn) == pytest.approx(6, abs=0.05)
    assert np.var(drawn) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.05)
    huge = [draw_hypergeometric(rng, 10**10, 15 * 10**10, 10**6) for _ in range(300)]
    assert np.mean(huge) == pytest.approx(62500, abs=60)
    matrix = np.array(communication_matrix([5, 0, 17, 9], [11, 10, 10], 1))
    assert matrix.sum(1).tolist() == [5, 0, 17, 9] and matrix.sum(0).tolist() == [11, 10, 10]


def test_shards_are_even_gapless_and_stable(spark):
    rows = [(i if i % 9 else None, f"t{i % 50}") for i in range(1000)] + [(1, "t1")] * 5
    frame = lambda r: spark.createDataFrame(r, "doc_id long, text string")
    out = shuffle_into_shards(frame(rows), 7, ["doc_id", "text"]).collect()
    places = defaultdict(list)
    for r in out:
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sorted(map(len, places.values())) == [143] * 3 + [144] * 4
    assert sorted(map(str, out)) == sorted(map(str, shuffle_into_shards(frame(rows[::-1]), 7, ["doc_id", "text"]).collect()))
    assert shuffle_into_shards(frame([]), 7, ["doc_id"]).count() == 0


#: Deliberately odd, to be encoded all the same.
ODD_TEXTS = [
    None, "", " ", "  a  b", "\n\n x\t\ty\r\n", "▁▁ x▁y", "日本語 テスト 😀 é é", "a" * 300, "    def f(x):\n        return x²...",
    "²., 12345 $x_1$", "\x00\x01", "ﷺ ق ا", "hello" * 50, "!!!!!!!! ........", "​ x", "<s></s><unk> <0x41>",
]


def test_encoding_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        encoder = PieceEncoder(file.read())
    rng = random.Random(5)
    for text in ODD_TEXTS + ["".join(rng.choices("etaoin shrdlu.,\n'", k=rng.randint(1, 200))) for _ in range(300)]:
        ids = encoder.encode(text)
        assert ids == library.encode(text or "") and encoder.decode(ids) == library.decode(ids), text
    docs = documents(spark, ODD_TEXTS)
    assert {r.doc_id: r.ids for r in encode_texts(docs, path).collect()} == {i: library.encode(t or "") for i, t in enumerate(ODD_TEXTS)}
    assert token_digests(docs, path, ["doc_id"]).where("n_tokens = 0").count() == 2


def test_encoder_remembers_a_bounded_number_of_words(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoder = PieceEncoder(file.read())
    monkeypatch.setattr(piece_encoding, "REMEMBERED", 10)
    words = [f"word{chr(97 + i)}" for i in range(26)]
    ids = encoder.encode(" ".join(words))
    assert len(encoder) <= 10 and "▁wordz" in encoder and encoder.encode(" ".join(words)) == ids
    assert encoder.encode("x" * 500) and max(map(len, encoder)) < 500


def labelled(spark, rng, texts_of):
    texts = [texts_of(i % 3 == 0) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, label int")
    return documents(spark, texts), labels


def test_toxicity_finds_unseen_spellings(spark):
    rng = random.Random(6)

    def text(toxic):  # made-up insults
        words = prose(rng, rng.randint(5, 300)).split()
        for _ in range(1 + len(words) // 60 if toxic else 0):
            words.insert(rng.randrange(len(words)), "zorkwump" + rng.choice(["", "er", "ing", "ito", "ov", "ash"]))
        return " ".join(words)

    docs, labels = labelled(spark, rng, text)
    model = train_toxicity(docs, labels.withColumnRenamed("label", "toxic"))
    rows = score_toxicity(docs.withColumn("held_out", held_out()), model).where("held_out").collect()
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 3 == 0) for r in rows]) > 0.95
    more = [r.score for r in score_toxicity(documents(spark, [None, "", "such a zorkwumpling you are", "a fine day"]), model).collect()]
    assert more[:2] == [0, 0] and more[2] > 0.7 > more[3]


def test_quality_discriminant_on_held_out_documents(spark):
    rng = random.Random(7)
    docs, labels = labelled(spark, rng, lambda good: prose(rng, 80) + "." if good else " | ".join(prose(rng, 40).upper().split()))
    model = fit_discriminant(docs, labels, "label", ~held_out())
    rows = score_quality(docs.withColumn("held_out", held_out()), model).where("held_out").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in score_quality(documents(spark, [None, "", "x" * 100000]), model).collect())
    none = fit_discriminant(docs, labels.limit(0), "label", ~held_out())
    assert {r.score for r in score_quality(docs.limit(3), none).collect()} == {0.5}


def test_rows_repeated_many_times_share_the_mix_evenly(spark):
    rows = [(1, "a", 7)] * 30_001 + [(i, "b", 7) for i in range(2, 3000)]
    mixed = mix_sources(spark.createDataFrame(rows, "equal long, source string, size long"))
    out = mixed.groupBy("equal", "source", "target", "source_size", "copies").count().collect()
    own = [r for r in out if r.source == "a"]
    assert sum(r["count"] for r in own) == 30_001 and max(r.copies for r in own) - min(r.copies for r in own) <= 1
    for source in "ab":
        own = [r for r in out if r.source == source]
        assert abs(sum(7 * r.copies * r["count"] for r in own) - own[0].target) <= 7
