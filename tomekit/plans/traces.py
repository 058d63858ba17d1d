"""Trace analysis jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomekit.operators import traces as TR
from tomekit.sources.tables import table


def _spans(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "trace_spans")


def flatten_traces(spark: SparkSession, root: str) -> DataFrame:
    """Span rows with order, parent, duration, size, tokens and trace summary."""
    return TR.flatten_traces(_spans(spark, root))


def profile_span_types(spark: SparkSession, root: str) -> DataFrame:
    """Where agent time goes, per span type."""
    return TR.profile_span_types(_spans(spark, root))


def slowest_spans(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The slowest non-root spans across all traces."""
    return TR.slowest_spans(_spans(spark, root), n)


def context_growth(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First versus last model calls of each trace, and model and tool shares."""
    return TR.context_growth(_spans(spark, root), n)


def tool_usage(spark: SparkSession, root: str) -> DataFrame:
    """Tool use per agent trace."""
    return TR.tool_usage(_spans(spark, root))


def flatten_messages(spark: SparkSession, root: str) -> DataFrame:
    """Model turns as plain text with tool calls, and the answer turn marked."""
    return TR.flatten_messages(_spans(spark, root))


def flatten_assessments(spark: SparkSession, root: str) -> DataFrame:
    """Assessments stored with agent traces, tied to the spans that they judge."""
    return TR.flatten_assessments(table(spark, root, "trace_infos"), _spans(spark, root))
