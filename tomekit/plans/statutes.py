"""Statute manual jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomekit.operators import statutes as S
from tomekit.plans import manual_tables as MT
from tomekit.sources.tables import table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "manual_files")


def clean_statute_html(spark: SparkSession, root: str) -> DataFrame:
    """Statute HTML files as plain text with block breaks."""
    return S.statute_text(_files(spark, root))


def segment_statute_html(spark: SparkSession, root: str) -> DataFrame:
    """Statute sections with their heading context and plain-text bodies."""
    return MT.statute_sections(_files(spark, root)).drop("path")


def statute_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Keyed statute section chunks (the statute part of the search corpus)."""
    return S.keyed_sections(MT.statute_sections(_files(spark, root)))


def key_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Stable ids and token estimates of the statute section chunks."""
    return statute_chunks(spark, root).select("edition", "ordinal", "chunk_id", "estimated_tokens")


def chunk_cost_stats(spark: SparkSession, root: str, price: float = 0.02) -> DataFrame:
    """Statute chunk counts, tokens and embedding cost, overall and per edition."""
    return S.chunk_cost_stats(statute_chunks(spark, root), price)


def cap_chunks_per_source(spark: SparkSession, root: str, per_source: int = 50,
                          limit: int = 120) -> DataFrame:
    """A trial corpus: the first chunks of each edition, then an overall limit."""
    capped = S.cap_per_source(statute_chunks(spark, root), per_source, limit)
    return capped.select("corpus_rank", "edition", "ordinal", "chunk_id")


def pick_manual_editions(spark: SparkSession, root: str) -> DataFrame:
    """One statute manual file per edition year by file-name priority."""
    return S.pick_editions(_files(spark, root))
