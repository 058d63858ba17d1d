"""Paged guideline manual jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomekit.operators import guidelines as G
from tomekit.sources.manuals import paged_json_lines
from tomekit.sources.tables import table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return paged_json_lines(table(spark, root, "manual_files"))


def read_paged_manuals(spark: SparkSession, root: str) -> DataFrame:
    """Page and line rows of every paged JSON manual export."""
    return _lines(spark, root)


def drop_page_furniture(spark: SparkSession, root: str) -> DataFrame:
    """Manual lines without running headers, page counters and debris."""
    return G.drop_page_furniture(_lines(spark, root))


def statute_cross_reference(spark: SparkSession, root: str) -> DataFrame:
    """Statute lines of the statutory appendices with their guideline sections."""
    return G.statute_cross_reference(_lines(spark, root))


def match_citations(spark: SparkSession, root: str) -> DataFrame:
    """Charged statute citations resolved against each edition's statutory index."""
    requests = G.charged_statutes(table(spark, root, "case_sources"))
    return G.match_citations(requests, G.statute_cross_reference(_lines(spark, root)))
