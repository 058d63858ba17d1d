"""Review and release jobs over a folder of tables.

The stored artifact and review tables are inputs; batches of changes are
derived from them where a job needs one (for example, artifacts generated
after a cut-off date act as a newly generated batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomekit.functions.text import strip_ws
from tomekit.operators import review as R
from tomekit.operators import cases as K
from tomekit.operators import guidelines as G
from tomekit.operators import outline as O
from tomekit.sources.manuals import paged_json_lines
from tomekit.sources.tables import table

# Time at which decisions are applied and claims are assigned.
RUN_TIME = "2021-01-01T00:00:00+00:00"
CLAIM_TIME = "2021-01-01T00:00:00Z"
# Artifacts generated before this date form the stored table; later ones are a new batch.
BATCH_CUTOFF = "2020-01-01"


def _artifacts(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "review_artifacts")


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "review_state")


def sanitize_case_facts(spark: SparkSession, root: str) -> DataFrame:
    """Label-safe, deduplicated case facts of every artifact."""
    return R.sanitize_case_facts(_artifacts(spark, root))


def gate_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Final dataset rows of the artifacts that pass the gate."""
    return R.gate_artifacts(_artifacts(spark, root))


def artifact_records(spark: SparkSession, root: str) -> DataFrame:
    """Artifact JSON projected to table columns, with a consistency flag."""
    return R.artifact_records(_artifacts(spark, root))


def upsert_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """The artifact table after merging the batch generated since the cut-off."""
    arts = _artifacts(spark, root)
    target = arts.filter(F.col("generated_at_utc") < BATCH_CUTOFF)
    source = arts.filter(~(F.col("generated_at_utc") < BATCH_CUTOFF))
    return R.upsert_artifacts(target, source)


def review_queue(spark: SparkSession, root: str, version: int = 1) -> DataFrame:
    """The review queue of a version, with attached or carried-forward reviews."""
    return R.review_queue(_artifacts(spark, root), _reviews(spark, root), version)


def assign_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims of eligible queue rows assigned round-robin to the known reviewers."""
    reviews = _reviews(spark, root)
    queue = R.review_queue(_artifacts(spark, root), reviews, 1)
    return R.assign_claims(queue, R.reviewer_tokens(reviews), CLAIM_TIME)


def apply_review_events(spark: SparkSession, root: str) -> DataFrame:
    """Review state per docket and version replayed from reviewer events."""
    return R.replay_events(table(spark, root, "review_events"))


def _decided_final(spark: SparkSession, root: str) -> DataFrame:
    return R.apply_decisions(R.gate_artifacts(_artifacts(spark, root)), _reviews(spark, root), RUN_TIME)


def apply_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Final rows with completed reviewer decisions applied."""
    return _decided_final(spark, root).select(
        "docket_id", "review_version", "source_run_id", "approved", "review_decision",
        "approved_by", "reviewed_at_utc", "ground_truth_offense_level")


def copy_review_approvals(spark: SparkSession, root: str, src: int = 0, dst: int = 1) -> DataFrame:
    """Approvals of version ``src`` copied to version ``dst``."""
    return R.copy_approvals(_reviews(spark, root), R.gate_artifacts(_artifacts(spark, root)), src, dst)


def upsert_final_preserving(spark: SparkSession, root: str) -> DataFrame:
    """Final rows refreshed from newer gated artifacts, approvals preserved."""
    decided = _decided_final(spark, root)
    target = decided.filter(F.col("generated_at_utc") < BATCH_CUTOFF)
    source = R.gate_artifacts(_artifacts(spark, root)).filter(~(F.col("generated_at_utc") < BATCH_CUTOFF))
    return R.upsert_final_preserving(target, source).select(
        "docket_id", "review_version", "source_run_id", "generated_at_utc", "input_case_facts_text",
        "ground_truth_offense_level", "approved", "review_decision", "approved_by")


def publish_approved_release(spark: SparkSession, root: str) -> DataFrame:
    """The approved single-label release: newest usable row per approved docket."""
    return R.publish_release(_decided_final(spark, root), _reviews(spark, root))


def audit_release(spark: SparkSession, root: str) -> DataFrame:
    """Release audit counts and approved dockets lacking a usable row."""
    return R.audit_release(_decided_final(spark, root), _reviews(spark, root))


def _year_inputs(spark: SparkSession, root: str):
    release = publish_approved_release(spark, root)
    return release, table(spark, root, "case_sources"), _artifacts(spark, root)


def resolve_case_year(spark: SparkSession, root: str) -> DataFrame:
    """Sentencing year of each released docket from its case sources."""
    release, sources, arts = _year_inputs(spark, root)
    return K.resolve_year(release, sources, arts).select(
        "docket_id", "year", "year_status", "government_sm_doc_id")


def resolve_acceptance_flag(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance-of-responsibility flag of each released docket."""
    release, sources, arts = _year_inputs(spark, root)
    return K.resolve_flag(K.resolve_year(release, sources, arts), sources)


def attach_year(spark: SparkSession, root: str, years: list[int] | None = None) -> DataFrame:
    """Released cases with their year, ordered by year for evaluation."""
    release, sources, arts = _year_inputs(spark, root)
    return K.attach_year(release, K.resolve_year(release, sources, arts), years)


def prepare_review_dataset(spark: SparkSession, root: str, version: int = 0) -> DataFrame:
    """Dataset-format rows of the release with fact counts and approval constants."""
    release, sources, arts = _year_inputs(spark, root)
    return K.to_review_dataset(release, K.resolve_year(release, sources, arts), version)


def select_cases(spark: SparkSession, root: str) -> DataFrame:
    """Released cases requested by the sentencing runs, in request order."""
    outputs = table(spark, root, "model_outputs")
    requests = (outputs.filter(F.col("method").startswith("legal_"))
                .select(strip_ws("case_id").alias("case_id")).distinct())
    return K.select_cases(publish_approved_release(spark, root), requests)


def pending_dockets(spark: SparkSession, root: str, version: int = 1, mode: str = "skip",
                    limit: int | None = None) -> DataFrame:
    """Dockets still needing a review artifact at ``version``."""
    return K.pending_work(table(spark, root, "filing_exports"), _artifacts(spark, root), version, mode, limit)


def overlay_votes(spark: SparkSession, root: str) -> DataFrame:
    """Case rows with deduplicated classification votes overlaid."""
    sources = table(spark, root, "case_sources")
    return K.overlay_votes_from_sources(sources)


def build_review_cards(spark: SparkSession, root: str) -> DataFrame:
    """One card per offense-level step of every artifact, with the guideline text that it cites."""
    sections = O.guideline_sections(G.drop_page_furniture(paged_json_lines(table(spark, root, "manual_files"))))
    return R.review_cards(_artifacts(spark, root), sections)
