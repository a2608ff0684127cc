"""The corpus pipeline on small rows that the tests build; all texts are made up."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    rng = random.Random(2)

    def prose(words):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))

    copied = prose(120)
    texts = [prose(150) for _ in range(60)] + [copied, copied, copied.upper(), None, "", "too short", "again and again " * 40]
    rows = [(i, t, "en", f"s{i % 2}", "own", True) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string, kept boolean")
    spark.createDataFrame([(0, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    left = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, left, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        left = spark.read.parquet(f"{tmp_path}/{name}")
        assert left.columns == docs.columns, name
    found = {r.doc_id: r for r in left.collect()}
    assert set(found) == set(range(61)) and all(found[i].text == texts[i] and found[i].score == "own" for i in found)

    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in tokens} <= set(found) and all(r.n_tokens == len(r.ids) > 0 for r in tokens)
    assert corpus_pipeline.quality_rules(spark, docs.limit(0), str(tmp_path)).count() == 0
