"""Jobs that write versioned tables: snapshots, reports and resumable batches."""

from __future__ import annotations

import json
import tempfile
import time
import uuid

import pytest
from pyspark.sql import functions as F

from tomekit.operators import inference


def _stage_one(rec):
    # a made-up annotator for the test: every docket gets one supported artifact
    return json.dumps({"docket_id": rec["docket_id"], "docket_support_status": "supported",
                       "final_total_offense_level": 10, "offense_level_steps": [], "case_facts": []})


def _stage_two(rec):
    # made-up second stage: one fact per docket
    return json.dumps({"case_facts": [{"fact": "A made-up fact."}]})


class Stopped(BaseException):
    """Ends a task as a lost process would; no try catches it."""


def test_open_calls_shorten_a_run_and_keep_answers_with_their_requests(spark):
    requests = spark.createDataFrame([(f"r{i}", f"p{i}") for i in range(16)], "request_id string, prompt string").coalesce(1)

    def slow(rec):
        # made-up model for the test: answers after a while, and fails at first for some prompts
        time.sleep(0.25)
        if rec["prompt"] in ("p3", "p7") and rec["prompt"] not in tried:
            tried.add(rec["prompt"])
            raise RuntimeError("busy")
        return rec["prompt"].upper()

    took = {}
    for open_calls in (1, 8):
        tried = set()
        began = time.perf_counter()
        rows = inference.predict(requests, slow, open_calls=open_calls, pause=0.01).collect()
        took[open_calls] = time.perf_counter() - began
        assert {r.request_id: (r.raw_output, r.attempts) for r in rows} == {f"r{i}": (f"P{i}", 2 if i in (3, 7) else 1) for i in range(16)}
    assert took[8] < took[1] / 2


def test_derived_tables_build_once_per_source_version(spark):
    from tomekit.sources.stored import derived_table
    folder = tempfile.mkdtemp(prefix="src-")
    spark.createDataFrame([(1,), (2,)], "x int").write.parquet(f"{folder}/v1")
    calls = []

    def build(df):
        calls.append(1)
        return df.withColumn("y", F.col("x") * 2)

    src = spark.read.parquet(f"{folder}/v1")
    a = derived_table(spark, "doubled", src, build)
    b = derived_table(spark, "doubled", src, build)
    assert len(calls) == 1 and sorted(r.y for r in b.collect()) == [2, 4] == sorted(r.y for r in a.collect())
    spark.createDataFrame([(3,)], "x int").write.parquet(f"{folder}/v2")
    c = derived_table(spark, "doubled", spark.read.parquet(f"{folder}/v2"), build)
    assert len(calls) == 2 and [r.y for r in c.collect()] == [6]
