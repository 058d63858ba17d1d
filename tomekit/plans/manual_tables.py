"""Parsed manual tables shared by the jobs, built once per manual version."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tomekit.operators.statutes import segment_statutes
from tomekit.sources.stored import derived_table
from tomekit.sources.trees import code_tree_nodes, term_index_nodes


def code_nodes(files: DataFrame) -> DataFrame:
    """Node rows of the tabular code manual (stored after the first build)."""
    return derived_table(files.sparkSession, "code_tree_nodes", files, code_tree_nodes)


def term_nodes(files: DataFrame) -> DataFrame:
    """Rows of the alphabetic term index (stored after the first build)."""
    return derived_table(files.sparkSession, "term_index_nodes", files, term_index_nodes)


def statute_sections(files: DataFrame) -> DataFrame:
    """Sections of the statute manuals (stored after the first build)."""
    return derived_table(files.sparkSession, "statute_sections", files, segment_statutes)
