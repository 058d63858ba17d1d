"""Code-tree and term-index jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomekit.functions.text import code_without_dots, strip_ws
from tomekit.operators import hierarchy as H
from tomekit.operators.evaluate import parse_predictions
from tomekit.sources.tables import table
from tomekit.plans import manual_tables as MT


def _code_nodes(spark: SparkSession, root: str) -> DataFrame:
    return MT.code_nodes(table(spark, root, "manual_files"))


def _term_nodes(spark: SparkSession, root: str) -> DataFrame:
    return MT.term_nodes(table(spark, root, "manual_files"))


def read_code_tree(spark: SparkSession, root: str) -> DataFrame:
    """One node row per chapter, section and diagnosis entry of the code manual."""
    return H.read_code_tree(_code_nodes(spark, root))


def read_term_index(spark: SparkSession, root: str) -> DataFrame:
    """One row per main term and sub-term of the alphabetic index."""
    return H.read_term_index(_term_nodes(spark, root))


def chapters_for_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code-manual chapters covering every distinct ICD-10 diagnosis code."""
    dia = table(spark, root, "diagnoses").filter(F.col("icd_version") == 10)
    codes = (dia.select(code_without_dots(strip_ws("icd_code")).alias("code"))
             .filter(F.col("code").isNotNull() & (F.col("code") != "")).distinct())
    return H.chapters_for_codes(codes, H.chapter_ranges(_code_nodes(spark, root)))


def _predicted_codes(spark: SparkSession, root: str) -> DataFrame:
    parsed = parse_predictions(table(spark, root, "model_outputs").distinct())
    return (parsed.filter(F.col("method").startswith("icd_"))
            .select(F.explode("predicted_codes").alias("code"))
            .filter(F.col("code") != "").distinct())


def describe_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code-manual entries of every distinct predicted code, or not found."""
    return H.describe_codes(_predicted_codes(spark, root), _code_nodes(spark, root))


def suggest_codes(spark: SparkSession, root: str) -> DataFrame:
    """Manual codes sharing the first five characters of unknown predicted codes."""
    nodes = _code_nodes(spark, root)
    unknown = (H.describe_codes(_predicted_codes(spark, root), nodes)
               .filter(F.col("status") == "not_found").select("code"))
    return H.suggest_codes(unknown, nodes)


def expand_index_terms(spark: SparkSession, root: str) -> DataFrame:
    """Every main term with its direct sub-terms and coded descendants."""
    return H.expand_terms(_term_nodes(spark, root))


def browse_index_terms(spark: SparkSession, root: str, offset: int = 0, limit: int = 50) -> DataFrame:
    """Index browsing answers for every (letter, three-letter prefix) of the index."""
    terms = _term_nodes(spark, root)
    requests = (H.valid(terms).filter(F.col("level") == 0)
                .select("letter", F.substring(F.lower("title"), 1, 3).alias("prefix")).distinct())
    return H.browse_terms(requests, terms, offset, limit)


def list_tree_children(spark: SparkSession, root: str) -> DataFrame:
    """Every chapter and section with its note kinds and ordered children."""
    return H.list_children(_code_nodes(spark, root))
