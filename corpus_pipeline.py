"""From raw documents to token ids: the stages that make a training corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. It is written as Parquet and
read again as the documents of the next, so a restart repeats one stage at most.

Documents need doc_id, lang, source and text; other columns pass through whatever their names. Null
and empty texts fail the quality rules, repeated rows are judged alike, and no documents give no tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.llm.line_frequency import apply_quality_rules
from areaframe.llm.mixing import repeat_documents
from areaframe.llm.piece_encoding import encode_texts
from areaframe.llm.simhash_pivots import one_per_group
from areaframe.llm.toxicity import score_toxicity, train_toxicity
from areaframe.llm.written import written


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their source repeats."""
    own = {c: f"doc_{i}" for i, c in enumerate(docs.columns)}
    judged = apply_quality_rules(docs.withColumnsRenamed(own), own["text"], own["source"], clean=True)
    kept = judged.where("kept").select(*own.values()).toDF(*docs.columns)
    if "n_chars" in own:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model learnt from the labelled ones among them."""
    model = train_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    renamed = docs.withColumnsRenamed({c: f"doc_{i}" for i, c in enumerate(docs.columns)})
    scored = score_toxicity(renamed, model, f"doc_{docs.columns.index('text')}").where("score < 0.7").drop("score")
    return scored.toDF(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles differ in two bits or fewer."""
    return one_per_group(docs, shingle_words=3, bits=2)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, model).select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("near-duplicates", near_duplicates),
    ("mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``, each written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
