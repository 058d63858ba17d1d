"""Filing-corpus jobs over a folder of tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tomekit.operators import filings as FL
from tomekit.session import checkpoint_dir
from tomekit.sources.tables import table


def _filings(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "filing_exports")


def scan_filing_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of the filing corpus per docket directory."""
    return FL.scan_corpus(_filings(spark, root))


def prefer_filing_text(spark: SparkSession, root: str) -> DataFrame:
    """One usable text per filing, or none."""
    return FL.prefer_text(_filings(spark, root))


def bundle_filings(spark: SparkSession, root: str, max_chars: int = 60000) -> DataFrame:
    """Each docket's case summary of numbered document blocks under a budget."""
    return FL.bundle_documents(_filings(spark, root), max_chars)


def pack_blocks(spark: SparkSession, root: str, max_chars: int = 12000) -> DataFrame:
    """Docket summaries packed into pieces of at most ``max_chars`` characters."""
    return FL.pack_texts(bundle_filings(spark, root), "docket_key", "summary", max_chars)


def export_filing_text(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Extract every filing from its page export into ``store`` (a new folder by default) and report on each."""
    store = store or f"{checkpoint_dir(spark)}/filing-text-{uuid.uuid4().hex}"
    files = _filings(spark, root).select("docket_id", "source_pdf_path", "pages")
    return FL.export_corpus(files, FL.stored_pages_extractor, store)


def verify_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Check every quote that backs a case fact against the filings of its docket."""
    return FL.verify_evidence(table(spark, root, "fact_evidence"), _filings(spark, root))
