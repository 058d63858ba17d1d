"""Chunk corpora and search indexes of the manuals, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomekit.operators import chunks as CH
from tomekit.operators import guidelines as G
from tomekit.operators import outline as O
from tomekit.operators.retrieval import build_postings, newest_per_id
from tomekit.operators.statutes import keyed_sections
from tomekit.sources.manuals import paged_json_lines
from tomekit.sources.tables import table
from tomekit.plans import manual_tables as MT


def _files(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "manual_files")


def _body_lines(files: DataFrame) -> DataFrame:
    raw = paged_json_lines(files)
    return (G.drop_page_furniture(raw).join(O.body_pages(raw), "path")
            .filter(F.col("page_no") >= F.col("body_page")).drop("body_page"))


def code_manual_chunks(files: DataFrame) -> list[DataFrame]:
    """Chunks of the tabular code manual, the term index and the coding guidelines."""
    tabular = CH.code_tree_chunks(MT.code_nodes(files))
    index = CH.term_index_chunks(MT.term_nodes(files))
    lines = _body_lines(files).filter(F.col("path").rlike(r"^icd/[0-9]+/guidelines\.json$"))
    segs = O.heading_segments(lines, O.CODING_HEADINGS).select(
        F.col("path").alias("source_path"), F.col("edition").alias("source_year"),
        F.col("section_no").alias("order"), F.col("heading").alias("chunk_title"),
        F.col("context_header").alias("semantic_path"), F.lit(None).cast("string").alias("code"),
        F.col("citation"), F.col("text"))
    guidelines = CH.section_chunks(segs, "icd_guidelines", F.lit("ICD-10-CM Official Guidelines"))
    return [tabular, index, guidelines]


def legal_manual_chunks(files: DataFrame) -> list[DataFrame]:
    """Chunks of the statute manuals and the guideline manuals of every edition."""
    statutes = keyed_sections(MT.statute_sections(files)).select(
        F.col("path").alias("source_path"), F.col("edition").alias("source_year"), F.col("ordinal").alias("order"),
        F.col("section_heading").alias("chunk_title"), "semantic_path", F.lit(None).cast("string").alias("code"),
        F.col("section_no").alias("citation"), F.col("body").alias("text"))
    usc = CH.section_chunks(statutes, "usc", F.lit("United States Code, Title 18"))
    sections = O.guideline_sections(_body_lines(files)).select(
        F.col("path").alias("source_path"), F.col("edition").alias("source_year"),
        F.col("page_start").alias("order"),
        F.concat(F.lit("§"), F.col("citation"), F.lit(" "), F.coalesce("title", F.lit(""))).alias("chunk_title"),
        F.concat_ws(" > ", F.concat(F.lit("Chapter "), F.col("chapter").cast("string")),
                    F.concat(F.lit("Part "), F.col("part")), F.col("citation")).alias("semantic_path"),
        F.lit(None).cast("string").alias("code"), "citation", "text")
    manual = CH.section_chunks(sections, "guidelines_manual", F.lit("Guidelines Manual"))
    return [usc, manual]


def build_chunk_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All manual chunks in the fixed source order, numbered by corpus rank."""
    files = _files(spark, root)
    return CH.chunk_corpus(code_manual_chunks(files) + legal_manual_chunks(files))


def chunk_code_tree(spark: SparkSession, root: str) -> DataFrame:
    """Context-headed chunks of each chapter subtree of the code manual."""
    return CH.code_tree_chunks(MT.code_nodes(_files(spark, root)))


def _indexed(chunks: DataFrame) -> DataFrame:
    docs = chunks.select("chunk_id", F.col("source_year").alias("edition"), F.col("ordinal"),
                         F.concat_ws(" ", "chunk_title", "text").alias("text"))
    postings = build_postings(newest_per_id(docs))
    terms = postings.groupBy("chunk_id").agg(F.count("*").cast("int").alias("n_terms"),
                                             F.first("doc_len").alias("doc_len"))
    return chunks.join(terms, "chunk_id", "left").select(
        *CH.CHUNK_COLUMNS, F.coalesce("n_terms", F.lit(0)).alias("n_terms"),
        F.coalesce("doc_len", F.lit(0)).alias("doc_len"))


def index_code_manual(spark: SparkSession, root: str) -> DataFrame:
    """Keyed, token-counted chunks of the code manual, term index and coding
    guidelines, with their size in the keyword index."""
    files = _files(spark, root)
    return _indexed(CH.chunk_corpus(code_manual_chunks(files)))


def index_legal_manuals(spark: SparkSession, root: str) -> DataFrame:
    """Keyed, size-limited chunks of the statute and guideline manuals of every
    edition, with their size in the keyword index."""
    files = _files(spark, root)
    return _indexed(CH.chunk_corpus(legal_manual_chunks(files)))
