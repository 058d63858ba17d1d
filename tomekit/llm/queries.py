"""Jobs over a folder of tables: each reads whole tables, runs one operator on them and returns a row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomekit.llm import alignment, bytebpe, contamination, language, licences, mainpage, packing, quality, setjoin, tokenfiles, toxicity
from tomekit.llm.scratch import Scratch
from tomekit.llm.tokens import read_tokenizer
from tomekit.sources.tables import table


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are copies of each other, at a shingle similarity of 0.8."""
    return setjoin.near_duplicates(table(spark, tables, "documents"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    labels = table(spark, tables, "labels").filter(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return _judged(quality.score_quality(docs, quality.fit_quality(docs, labels)), 0.3)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    labels = table(spark, tables, "labels").filter(_fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return _judged(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)), 0.5)


def _judged(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document lies when all are packed into sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, tables, "documents"), read_tokenizer(None, "byte_bpe_50k.json"))


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    docs = table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = language.fit_language(docs.filter(_fold(4) != 2))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def token_file(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to a token file and tell from it where each lies and what it holds."""
    path = f"{Scratch(spark).root}/tokens"
    tokenfiles.write_token_file(table(spark, tables, "documents"), path, read_tokenizer(None, "word_bpe_49k.json"))
    return tokenfiles.read_token_file(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def licence_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are the text of a known licence."""
    return licences.find_licences(table(spark, tables, "documents"), licences.known_licences(spark))


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page."""
    return mainpage.extract_main_text(table(spark, tables, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document also stands in the benchmark, and in which items."""
    found = contamination.contaminated_words(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def byte_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of every document by a rank file, and the bytes that they decode to."""
    tokenizer = bytebpe.tokenizer_of_ranks(bytebpe.read_ranks())
    docs = table(spark, tables, "documents").select("doc_id", "text")
    found = bytebpe.encode_and_decode(docs, tokenizer)
    return found.select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, measured by how usual their pairs of ids are."""
    return alignment.align_documents(table(spark, tables, "documents"), alignment.read_tokenizers())
