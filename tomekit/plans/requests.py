"""Requests of agents to the manual tools, answered over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomekit.operators import guidelines as G
from tomekit.operators import outline as O
from tomekit.operators import requests as Q
from tomekit.plans import manual_tables as MT
from tomekit.plans.retrieval import SEARCH_FIELDS, statute_corpus
from tomekit.operators.retrieval import searchable_chunks
from tomekit.session import checkpoint_dir
from tomekit.sources.manuals import paged_json_lines
from tomekit.sources.tables import table


def _sections(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_dir(spark)
    lines = G.drop_page_furniture(paged_json_lines(table(spark, root, "manual_files")))
    return O.guideline_sections(lines).checkpoint(eager=True)


def _searched(spark: SparkSession, root: str, sections: DataFrame) -> DataFrame:
    statutes = searchable_chunks(statute_corpus(spark, root), SEARCH_FIELDS).select(
        "chunk_id", "edition", F.lit("usc_title18").alias("source"), "text")
    guidelines = sections.select(
        F.concat_ws("|", F.lit("ussg"), F.col("edition").cast("string"), "citation").alias("chunk_id"), "edition",
        F.lit("ussg").alias("source"), F.concat_ws(" ", F.concat_ws(". ", "citation", "title"), "text").alias("text"))
    return Q.search(table(spark, root, "manual_requests"), statutes.unionByName(guidelines))


def search_manuals(spark: SparkSession, root: str) -> DataFrame:
    """Hits of the agents' searches over statutes and guidelines, each in its own edition and source."""
    return _searched(spark, root, _sections(spark, root))


def answer_manual_requests(spark: SparkSession, root: str) -> DataFrame:
    """The answer to every request that agents send to the manual tools."""
    files, sections = table(spark, root, "manual_files"), _sections(spark, root)
    return Q.answer(table(spark, root, "manual_requests"), sections, MT.code_nodes(files), MT.term_nodes(files),
                    _searched(spark, root, sections).checkpoint(eager=True))
