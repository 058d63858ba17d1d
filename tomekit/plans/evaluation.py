"""Evaluation jobs over stored model outputs and the sampled cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomekit.functions.text import parse_json
from tomekit.operators import evaluate as E
from tomekit.operators.cohort import select_by_partial_key
from tomekit.operators.traces import trace_usage
from tomekit.plans import retrieval as RP
from tomekit.plans.cohort import build_icd10_cohort, sample_cases
from tomekit.sources.tables import table

# Coding methods and prompt variants of the evaluation runs.
CODING_METHODS = ["icd_rag", "icd_agentic_rag", "icd_react_v2"]
PROMPT_VARIANTS = ["v1", "v2", "v3", "v4"]

# A charge under the federal criminal code: its section without what follows in parentheses.
CHARGED_SECTION = r"(?i)^\s*18\s*U\.\s*S\.\s*C\.\s*§\s*([0-9]+[a-z]*)\s*(?:\(.*)?$"

OUTPUT_KEYS = ["run_id", "variant", "case_id", "created_at"]


def _outputs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored outputs, with ``created_at`` as a session-zone timestamp."""
    out = table(spark, root, "model_outputs").distinct()
    return out.withColumn("created_at", F.col("created_at").cast("timestamp"))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return E.parse_predictions(_outputs(spark, root))


def parse_model_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Structured predictions parsed from every distinct raw model answer."""
    return _parsed(spark, root).select(
        "run_id", "method", "variant", "case_id", "created_at", "parse_status",
        "predicted_codes", "offense_level", "justifications")


def normalize_expected_codes(spark: SparkSession, root: str) -> DataFrame:
    """Expected labels of coding runs as clean ordered code lists."""
    rows = _outputs(spark, root).filter(F.col("method").startswith("icd_"))
    return rows.select(*OUTPUT_KEYS, E.normalize_expected("expected").alias("expected_codes"))


def _code_scores(spark: SparkSession, root: str) -> DataFrame:
    return E.score_code_sets(_parsed(spark, root))


def score_code_sets(spark: SparkSession, root: str) -> DataFrame:
    """Set-based scores of every coding prediction."""
    return _code_scores(spark, root).select(
        *OUTPUT_KEYS, "status", "predicted_count", "expected_count", "tp", "precision",
        "recall", "f1", "exact_match", "primary_accuracy")


def score_offense_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact-match scores of every sentencing prediction."""
    return E.score_offense_exact(_parsed(spark, root)).select(
        *OUTPUT_KEYS, "status", "predicted", "target", "match", "has_prediction")


def summarize_runs(spark: SparkSession, root: str) -> DataFrame:
    """Counts and metric means per run, method and prompt variant."""
    parsed = _parsed(spark, root)
    return E.summarize_runs(E.score_code_sets(parsed), E.score_offense_exact(parsed))


def rank_prompt_variants(spark: SparkSession, root: str) -> DataFrame:
    """Prompt variants of each coding method ranked, with stage-one finalists."""
    return E.rank_variants(_code_scores(spark, root))


def label_diff(spark: SparkSession, root: str) -> DataFrame:
    """Correct, missed and unexpected codes of every coding prediction."""
    return E.label_diff(_code_scores(spark, root))


def resume_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Sampled cases still lacking an ok prediction per coding method and variant."""
    return E.pending_predictions(sample_cases(spark, root), table(spark, root, "model_outputs"),
                                 CODING_METHODS, PROMPT_VARIANTS)


def compare_methods(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise comparison of the evaluated methods on the cases that both answered."""
    parsed = _parsed(spark, root)
    return E.compare_methods(E.score_code_sets(parsed), E.score_offense_exact(parsed))


def measure_answer_cost(spark: SparkSession, root: str) -> DataFrame:
    """Score, run time, tokens and tool calls per answer of every method and prompt variant."""
    parsed = _parsed(spark, root)
    return E.answer_cost(E.score_code_sets(parsed), E.score_offense_exact(parsed), trace_usage(table(spark, root, "trace_spans")))


def evaluate_retrieval(spark: SparkSession, root: str) -> DataFrame:
    """How well each kind of search finds the statute sections that a docket is charged under."""
    corpus = RP.statute_corpus(spark, root)
    statute = F.regexp_extract(F.try_variant_get("charge", "$.statute", "string"), CHARGED_SECTION, 1)
    charges = (table(spark, root, "case_sources")
               .select(F.col("docket_id").cast("string").alias("query_id"),
                       F.explode(F.try_variant_get(parse_json("charges_or_offense_json"), "$", "array<variant>")).alias("charge"))
               .select("query_id", F.lower(statute).alias("item")).filter("item <> ''").distinct())
    sections = corpus.select("chunk_id", F.lower("section_no").alias("item")).filter("item is not null").distinct()
    relevant = charges.join(sections.select("item").distinct(), "item", "left_semi").join(
        RP.case_queries(spark, root).select("query_id"), "query_id", "left_semi")
    keyword, vector, hybrid = RP.all_rankings(spark, root)
    rankings = [hits.select(F.lit(name).alias("method"), "query_id", "rank", "chunk_id")
                for name, hits in (("keyword", keyword), ("vector", vector), ("hybrid", hybrid))]
    ranked = rankings[0].unionByName(rankings[1]).unionByName(rankings[2]).join(sections, "chunk_id").drop("chunk_id")
    return E.score_rankings(ranked.checkpoint(eager=True), relevant.checkpoint(eager=True))


def select_coding_cases(spark: SparkSession, root: str) -> DataFrame:
    """Cohort cases that recorded coding runs name by stay id alone, and the ids that the cohort lacks."""
    named = F.trim("case_id")
    asked = (table(spark, root, "model_outputs").filter(F.col("method").startswith("icd_") & (named != ""))
             .select(named.alias("case_id")).distinct())
    requests = asked.withColumn("hadm_id", F.when(F.col("case_id").rlike("^[0-9]+$"), F.col("case_id").try_cast("bigint")))
    return select_by_partial_key(build_icd10_cohort(spark, root), requests, "case_id").select(
        "case_id", "status", "subject_id", "hadm_id", "note_id", "input_text", "output_icd_codes")
