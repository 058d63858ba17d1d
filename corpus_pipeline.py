"""Prepares a corpus for training: keeps clean documents of known languages once and packs them into sequences.

Each stage takes all that the stage before kept and its output is written before the next one reads it, so a lost
executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomekit.llm import contamination, language, packing, setjoin, toxicity
from tomekit.llm.scratch import Scratch
from tomekit.llm.tokens import read_tokenizer
from tomekit.sources.tables import table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language is too uncertain."""
    model = language.fit_language(docs)
    return language.identify_language(docs.withColumn("_text", F.col("text")), model, "_text").filter("not rejected").select(*docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), score_col="_toxicity")
    return scored.filter("_toxicity < 0.5").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = setjoin.near_duplicates(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def not_in_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    hits = contamination.contaminated_words(docs, table(spark, sf_dir, "benchmark")).filter("n_hit > 0").select("doc_id")
    return docs.join(hits, "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document lies in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, read_tokenizer(None, "byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("toxicity filter", not_toxic),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", not_in_benchmark),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packing plan."""
    scratch = Scratch(spark)
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, sf_dir), f"stage-{number}")
        scratch.keep(f"stage-{number}")
    return docs
