"""Retrieval jobs over the statute chunk corpus, one query per case summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomekit.functions.text import is_blank
from tomekit.session import checkpoint_dir
from tomekit.operators import retrieval as RT
from tomekit.operators.statutes import keyed_sections
from tomekit.plans import manual_tables as MT
from tomekit.sources.tables import table

SEARCH_FIELDS = ["section_heading", "chapter_heading", "part_heading", "title_heading", "body"]


def statute_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Keyed statute section chunks with every column used by the retrieval jobs."""
    return keyed_sections(MT.statute_sections(table(spark, root, "manual_files")))


def case_queries(spark: SparkSession, root: str) -> DataFrame:
    """One query per docket with a case summary: its distinct non-blank
    summaries, sorted and joined by a space."""
    src = table(spark, root, "case_sources").filter(~is_blank("case_facts_summary"))
    return (src.groupBy(F.col("docket_id").cast("string").alias("query_id"))
            .agg(F.array_join(F.array_sort(F.collect_set("case_facts_summary")), " ").alias("text")))


def _docs(corpus: DataFrame, edition: int | None = None) -> DataFrame:
    docs = RT.searchable_chunks(corpus, SEARCH_FIELDS)
    return docs if edition is None else docs.filter(F.col("edition") == edition)


def _stored(df: DataFrame) -> DataFrame:
    """Materialize a frame that a job reads several times, in the session's
    checkpoint folder (so the read-back survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def build_keyword_index(spark: SparkSession, root: str) -> DataFrame:
    """Postings of the statute chunks: term, chunk, term frequency, length."""
    return RT.build_postings(_docs(statute_corpus(spark, root)))


def _keyword(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    return RT.bm25_top_k(queries, _stored(RT.build_postings(docs)), k)


def _vector(docs: DataFrame, queries: DataFrame, k: int, method: str) -> DataFrame:
    return RT.vector_top_k(RT.hashed_vectors(queries, "query_id"), RT.hashed_vectors(docs, "chunk_id"), k, method)


def keyword_top_k(spark: SparkSession, root: str, k: int = 8, edition: int | None = None) -> DataFrame:
    """Top statute chunks per case summary by BM25."""
    docs = _docs(statute_corpus(spark, root), edition)
    return _keyword(docs, case_queries(spark, root), k)


def vector_top_k(spark: SparkSession, root: str, k: int = 8, edition: int | None = None,
                 method: str = "exact") -> DataFrame:
    """Nearest statute chunks per case summary by hashed-embedding cosine."""
    docs = _docs(statute_corpus(spark, root), edition)
    return _vector(docs, case_queries(spark, root), k, method)


def _hybrid(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    return RT.reciprocal_rank_fusion(_keyword(docs, queries, 8), _vector(docs, queries, 8, "exact"), k=k)


def all_rankings(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The keyword, vector and fused rankings of the statute chunks for every case summary, eight each."""
    docs, queries = _stored(_docs(statute_corpus(spark, root))), _stored(case_queries(spark, root))
    keyword, vector = _stored(_keyword(docs, queries, 8)), _stored(_vector(docs, queries, 8, "exact"))
    return keyword, vector, RT.reciprocal_rank_fusion(keyword, vector)


def hybrid_top_k(spark: SparkSession, root: str, k: int = 8, edition: int | None = None) -> DataFrame:
    """Reciprocal-rank fusion of the keyword and vector rankings."""
    docs = _stored(_docs(statute_corpus(spark, root), edition))
    return _hybrid(docs, _stored(case_queries(spark, root)), k)


def assemble_context(spark: SparkSession, root: str) -> DataFrame:
    """The numbered context block of retrieved statute chunks per case."""
    corpus = _stored(statute_corpus(spark, root))
    chunks = (corpus.groupBy("chunk_id")
              .agg(F.max_by(F.struct("edition", "title_heading", "section_heading", "section_no",
                                     "semantic_path", "body"), F.struct("ordinal", "edition")).alias("c"))
              .select("chunk_id", "c.*"))
    queries = _stored(case_queries(spark, root))
    hits = _hybrid(_stored(_docs(corpus)), queries, 8)
    return RT.assemble_context(queries, hits, chunks)


def embed_chunks(spark: SparkSession, root: str, batch_size: int = 32) -> DataFrame:
    """Statute chunks and case queries with vectors from a batch embedder."""
    chunks = _docs(statute_corpus(spark, root)).select(
        F.lit("chunk").alias("kind"), F.col("chunk_id").alias("id"), "text")
    queries = case_queries(spark, root).select(F.lit("query").alias("kind"), F.col("query_id").alias("id"), "text")
    return RT.embed(chunks.unionByName(queries), "text", RT.hashed_embedder, batch_size).drop("text")
