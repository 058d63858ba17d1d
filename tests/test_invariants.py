"""Invariants: distributed ranking, streaming versus batch, approximate search recall,
and results that do not depend on partitioning."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tomekit.functions.ranking import global_rank, grouped_rank
from tomekit.operators import retrieval as RT
from tomekit.operators import review as R
from tomekit.operators import traces as TR
from tomekit.plans import retrieval, review, streams, traces
from tomekit.sources.tables import table
from tomekit.streaming import jobs as S

from .helpers import _sort_key, norm, same


def _hot_key_rows(spark):
    # one key holds a third of the rows, the rest spread thinly; ties broken by id
    return spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("k"),
        (F.col("id") * 7919 % 1000).alias("v"), F.col("id"))


def test_grouped_rank_matches_row_number(spark):
    df = _hot_key_rows(spark)
    want = {(r.k, r.id): r.n for r in df.withColumn(
        "n", F.row_number().over(Window.partitionBy("k").orderBy("v", "id"))).collect()}
    for parts in (3, 8):
        got = {(r.k, r.id): r.n for r in grouped_rank(df, ["k"], ["v", "id"], "n", num_partitions=parts).collect()}
        assert got == want


def test_global_rank_matches_row_number(spark):
    df = _hot_key_rows(spark)
    want = {r.id: r.n for r in df.withColumn("n", F.row_number().over(Window.orderBy("k", "v", "id"))).collect()}
    got = {r.id: r.n for r in global_rank(df, ["k", "v", "id"], "n", num_partitions=5).collect()}
    assert got == want


def _write_parts(df, folder: str, name: str, parts: int) -> None:
    # the table split into several files, as a stream of arrivals
    rows = df.withColumn("_p", F.monotonically_increasing_id() % parts)
    for p in range(parts):
        rows.filter(F.col("_p") == p).drop("_p").toPandas().to_parquet(
            os.path.join(folder, f"{name}-{p}.parquet"), coerce_timestamps="us", allow_truncated_timestamps=True)


def test_review_state_stream_equals_batch(spark, sf001):
    events = table(spark, sf001, "review_events")
    src = tempfile.mkdtemp(prefix="events-")
    out = tempfile.mkdtemp(prefix="state-")
    _write_parts(events, src, "review_events", 3)
    S.run_review_state_stream(spark, src, out, file_glob="review_events-*.parquet").awaitTermination()
    streamed = sorted((tuple(norm(v) for v in r) for r in S.review_state_result(spark, out).collect()), key=_sort_key)
    batch = sorted((tuple(norm(v) for v in r) for r in R.replay_events(events).collect()), key=_sort_key)
    assert same(tuple(streamed), tuple(batch))


def test_review_stream_resumes_with_late_and_repeated_events(spark, tmp_path):
    # made-up events for the test: (event_id, docket, type, token, minute), in the order of arrival
    arrivals = [
        [(2, "1", "claim", "b", 10), (3, "2", "claim", "a", 5), (5, "3", "submit", "c", 30)],
        [(1, "1", "claim", "a", 0), (2, "1", "claim", "b", 10), (4, "2", "release", "a", 7)],
        [(6, "3", "submit", "d", 20), (7, "3", "claim", "d", 40), (8, None, "claim", "a", None)],
    ]
    schema = ("event_id long, docket_id string, event_type string, claim_token string, event_time timestamp, "
              "review_version int, reviewer_name string, review_decision string, review_notes string")
    start = dt.datetime(2020, 1, 1)
    source, out, seen = str(tmp_path / "events"), str(tmp_path / "state"), None
    for rows in arrivals:
        batch = spark.createDataFrame(
            [(i, docket, kind, token, None if at is None else start + dt.timedelta(minutes=at), 1, token.upper(), None, None)
             for i, docket, kind, token, at in rows], schema)
        batch.coalesce(1).write.mode("append").parquet(source)
        S.run_review_state_stream(spark, source, out).awaitTermination()
        seen = batch if seen is None else seen.unionByName(batch)
        got, want = ({(r.docket_id, r.review_version): tuple(r) for r in df.collect()}
                     for df in (S.review_state_result(spark, out), R.replay_events(seen)))
        assert got == want
    assert got["1", 1][3] == "A" and got["2", 1][2] == "available" and got["3", 1][3] == "C"
    changed = spark.read.parquet(f"{out}/changes").groupBy("epoch").agg(F.sort_array(F.collect_set("docket_id")).alias("d"))
    assert [r.d for r in changed.orderBy("epoch").collect()] == [["1", "2", "3"], ["1", "2"], ["3"]]


def test_span_profile_stream_equals_batch(spark, sf001):
    spans = table(spark, sf001, "trace_spans")
    src = tempfile.mkdtemp(prefix="spans-")
    out = tempfile.mkdtemp(prefix="profile-")
    _write_parts(spans.unionByName(spans.limit(50)), src, "trace_spans", 3)
    S.run_span_profile_stream(spark, src, out, file_glob="trace_spans-*.parquet").awaitTermination()
    streamed = sorted((tuple(norm(v) for v in r) for r in S.span_profile_result(spark, out).collect()), key=_sort_key)
    batch = sorted((tuple(norm(v) for v in r) for r in TR.profile_span_types(spans).collect()), key=_sort_key)
    assert same(tuple(streamed), tuple(batch))


def test_lsh_recall_against_exact(spark, sf001):
    docs = retrieval._docs(retrieval.statute_corpus(spark, sf001))
    queries = retrieval.case_queries(spark, sf001)
    qv = RT.hashed_vectors(queries, "query_id")
    cv = RT.hashed_vectors(docs, "chunk_id")
    exact = RT.vector_top_k(qv, cv, 8, "exact").collect()
    approx = RT.vector_top_k(qv, cv, 8, "lsh").collect()
    truth: dict = {}
    for r in exact:
        truth.setdefault(r.query_id, set()).add(r.chunk_id)
    scores = {(r.query_id, r.chunk_id): r.score for r in exact}
    found: dict = {}
    for r in approx:
        found.setdefault(r.query_id, set()).add(r.chunk_id)
        if (r.query_id, r.chunk_id) in scores:
            assert abs(scores[(r.query_id, r.chunk_id)] - r.score) <= 1e-6
    recall = sum(len(truth[q] & found.get(q, set())) / len(truth[q]) for q in truth) / len(truth)
    assert recall >= 0.9


def test_top_per_group_with_large_k_matches_row_number(spark):
    from tomekit.functions.ranking import top_per_group
    df = _hot_key_rows(spark)
    w = Window.partitionBy("k").orderBy("v", "id")
    want = {(r.k, r.id): r.n for r in df.withColumn("n", F.row_number().over(w)).filter("n <= 1200").collect()}
    got = {(r.k, r.id): r.n for r in top_per_group(df, ["k"], ["v", "id"], 1200, "n", salt_buckets=7).collect()}
    assert got == want


def test_ranks_with_null_order_values(spark):
    df = _hot_key_rows(spark).withColumn("v", F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("v")))
    want = {(r.k, r.id): r.n for r in df.withColumn(
        "n", F.row_number().over(Window.partitionBy("k").orderBy("v", "id"))).collect()}
    got = {(r.k, r.id): r.n for r in grouped_rank(df, ["k"], ["v", "id"], "n", num_partitions=6).collect()}
    assert got == want


def _in_files(df, root, name: str) -> None:
    # a table as a folder of files whose names don't tell the table
    df.repartition(3).write.parquet(str(root / f"{name}.parquet"))


def test_review_state_of_a_table_of_several_files(spark, tmp_path):
    # made-up events for the test
    _in_files(spark.range(40).selectExpr(
        "id div 2 event_id", "string(id div 2 % 5) docket_id", "1 review_version", "'claim' event_type", "string(id div 2) claim_token",
        "timestamp_seconds(id div 2 * 600) event_time", "'A' reviewer_name", "string(null) review_decision", "string(null) review_notes"),
        tmp_path, "review_events")
    spark.range(1).write.parquet(str(tmp_path / "other.parquet"))
    streamed, batch = (sorted(map(tuple, plan(spark, str(tmp_path)).collect()), key=str)
                       for plan in (streams.stream_review_state, review.apply_review_events))
    assert len(streamed) == 5 and streamed == batch


def test_span_profile_of_a_table_of_several_files(spark, tmp_path):
    # made-up spans for the test, each of them twice
    _in_files(spark.range(80).selectExpr(
        "string(id div 2 % 7) trace_id", "string(id div 2) span_id", "if(id div 2 < 7, null, '0') parent_span_id",
        "if(id div 2 % 3 = 0, 'LLM', 'TOOL') span_type", "0L start_time_unix_nano", "(id div 2 + 1) * 1000000000 end_time_unix_nano",
        """'{"usage":{"input_tokens":2,"output_tokens":1}}' attributes"""), tmp_path, "trace_spans")
    streamed, batch = (sorted(map(tuple, plan(spark, str(tmp_path)).collect()))
                       for plan in (streams.stream_span_profile, traces.profile_span_types))
    assert [row[1] for row in streamed] == [14, 26] and same(tuple(streamed), tuple(batch))
