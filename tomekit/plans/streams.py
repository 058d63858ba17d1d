"""Streaming jobs run to completion over a folder of tables.

Each run writes under a fresh folder inside the session's checkpoint folder
(``spark.checkpoint.dir`` on a cluster), consumes every file available now,
and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomekit.session import checkpoint_dir
from tomekit.streaming import jobs as S

#: Files that one micro-batch takes from a table, so that a table of many small files isn't one batch for each.
FILES_AT_ONCE = 32


def stream_review_state(spark: SparkSession, root: str) -> DataFrame:
    """Review state maintained from the reviewer-event stream."""
    out = S.run_folder(checkpoint_dir(spark), "review-state")
    query = S.run_review_state_stream(spark, output=out, max_files=FILES_AT_ONCE, **S.table_files(spark, root, "review_events"))
    query.awaitTermination()
    return S.review_state_result(spark, out)


def stream_span_profile(spark: SparkSession, root: str) -> DataFrame:
    """Span-type time profile maintained from the trace-span stream."""
    out = S.run_folder(checkpoint_dir(spark), "span-profile")
    query = S.run_span_profile_stream(spark, output=out, max_files=FILES_AT_ONCE, **S.table_files(spark, root, "trace_spans"))
    query.awaitTermination()
    return S.span_profile_result(spark, out)
