"""Retrieve-then-predict and agent baselines, end to end, around user callables.

Each pipeline selects cases, retrieves manual chunks for all of them with
joins, renders one prompt per case and variant, calls the supplied model in
batches with retries, parses and scores the answers, and summarizes per
method and variant.  The model (or agent policy) is a parameter; nothing here
calls a service.  Answers are checkpointed right after the calls, since a
recomputed call may answer differently.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomekit.operators import evaluate as E
from tomekit.operators import inference as I
from tomekit.operators import retrieval as RT
from tomekit.plans import agents as A
from tomekit.plans import cohort as C
from tomekit.plans import indexes as X
from tomekit.operators import chunks as CH
from tomekit.plans import jobs as J
from tomekit.plans import review as R
from tomekit.session import checkpoint_dir
from tomekit.sources.tables import table


def _stored(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _context(queries: DataFrame, chunks: DataFrame, k: int) -> DataFrame:
    """Hybrid top-k over ``chunks`` (``chunk_id, chunk_title, text, source_year``)
    and the numbered context block per query.  Queries with a ``year`` search
    that edition alone; a null year searches all."""
    docs = chunks.select("chunk_id", F.col("source_year").alias("edition"), F.col("ordinal"),
                         F.concat_ws(" ", "chunk_title", "text").alias("text"))
    docs = RT.newest_per_id(docs)
    asked = RT.hashed_vectors(queries, "query_id")
    if "year" in queries.columns:
        anywhere = F.lit(None).cast("string")
        queries = queries.withColumn("scope", RT.scope_of(F.col("year"), anywhere))
        docs = docs.withColumn("scopes", RT.scopes_of(F.col("edition"), anywhere))
        asked = asked.join(queries.select("query_id", "scope"), "query_id")
    docs = _stored(docs)
    held = RT.hashed_vectors(docs, "chunk_id")
    if "scopes" in docs.columns:
        held = held.join(docs.select("chunk_id", "scopes"), "chunk_id")
    keyword = RT.bm25_top_k(queries, _stored(RT.build_postings(docs)), k)
    vector = RT.vector_top_k(asked, held, k)
    hits = RT.reciprocal_rank_fusion(keyword, vector, k=k)
    block = F.concat(F.lit("["), F.col("rank").cast("string"), F.lit("] "), F.col("chunk_title"), F.lit("\n"),
                     F.col("text"))
    ctx = (hits.join(RT.newest_per_id(chunks).select("chunk_id", "chunk_title", "text"), "chunk_id")
           .groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", block.alias("b")))).alias("bs")))
    return (queries.select("query_id").join(ctx, "query_id", "left")
            .select("query_id", F.coalesce(F.array_join(F.transform("bs", lambda x: x["b"]), "\n\n"), F.lit(""))
                    .alias("context")))


def _summary(scored: DataFrame, metric: str) -> DataFrame:
    ok = F.col("status") == "ok"
    return scored.groupBy("method", "variant").agg(
        F.count("*").alias("rows"), F.count_if(ok).alias("ok_rows"),
        F.count_if(F.col("status") == "error").alias("error_rows"),
        F.coalesce(F.avg(F.when(ok, F.col(metric))), F.lit(0.0)).alias("mean_ok"),
        F.coalesce(F.avg(metric), F.lit(0.0)).alias("mean_all"))


def icd_single_pass(spark: SparkSession, root: str, model: Callable[[dict], str], n: int = 1000,
                    k: int = 8, method: str = "icd_rag") -> DataFrame:
    """Coding baseline over the sampled cohort; one summary row per variant."""
    sample = C.sample_cases(spark, root, n=n)
    cases = _stored(sample.select(F.col("hadm_id").cast("string").alias("query_id"),
                                  F.col("input_text").alias("text"), "output_icd_codes"))
    chunks = CH.chunk_corpus(X.code_manual_chunks(table(spark, root, "manual_files")))
    ctx = _context(cases.select("query_id", "text"), chunks, k)
    staged = cases.join(ctx, "query_id", "left")
    requests = I.render_requests(staged, "query_id", A.CODING_TEMPLATE, A.PROMPT_VARIANTS,
                                 {"summary": F.col("text"), "context": F.col("context")})
    preds = _stored(I.predict(requests, model, attempts=4, pass_columns=("prompt",)))
    rows = (requests.join(preds, "request_id").join(cases.select("query_id", "output_icd_codes"), "query_id")
            .select(F.lit(method).alias("method"), "variant", F.col("query_id").alias("case_id"), "status",
                    "raw_output", F.to_json("output_icd_codes").alias("expected")))
    scored = E.score_code_sets(E.parse_predictions(rows))
    return _summary(scored, "f1")


def legal_single_pass(spark: SparkSession, root: str, model: Callable[[dict], str], k: int = 8,
                      method: str = "legal_rag") -> DataFrame:
    """Sentencing baseline over the approved release; one summary row per variant."""
    release = R.attach_year(spark, root)
    cases = _stored(release.select(F.col("docket_id").alias("query_id"), F.col("input").alias("text"),
                                   "output", "year"))
    chunks = CH.chunk_corpus(X.legal_manual_chunks(table(spark, root, "manual_files")))
    ctx = _context(cases.select("query_id", "text", "year"), chunks, k)
    staged = cases.join(ctx, "query_id", "left")
    requests = I.render_requests(staged, "query_id", A.SENTENCING_TEMPLATE, A.PROMPT_VARIANTS,
                                 {"summary": F.col("text"), "context": F.col("context"), "year": F.col("year")})
    preds = _stored(I.predict(requests, model, attempts=4, pass_columns=("prompt",)))
    rows = (requests.join(preds, "request_id").join(cases.select("query_id", "output"), "query_id")
            .select(F.lit(method).alias("method"), "variant", F.col("query_id").alias("case_id"), "status",
                    "raw_output", F.col("output").cast("string").alias("expected")))
    scored = E.score_offense_exact(E.parse_predictions(rows)).withColumn(
        "metric", F.col("match").cast("double"))
    return _summary(scored, "metric")


#: The agent methods: searching passages, and browsing the manuals, in both domains.
AGENT_METHODS = {"icd_agentic_rag": "coding", "icd_react_v2": "coding", "legal_agentic_rag": "sentencing", "legal_react_v2": "sentencing"}


def agentic(spark: SparkSession, root: str, policy_factory: Callable[[DataFrame], Callable],
            answer_model: Callable[[dict], str], max_steps: int = 60) -> DataFrame:
    """Search and browsing agents of both domains; one summary row per method.

    The open cases of all methods advance together, one tool round at a time.
    ``policy_factory(cases)`` builds the policy from ``case_id, method, domain,
    text, year``; the answers are then parsed and scored.
    """
    notes = C.sample_cases(spark, root).select(
        F.lit("coding").alias("domain"), F.col("hadm_id").cast("string").alias("case"), F.col("input_text").alias("text"),
        F.to_json("output_icd_codes").alias("expected"), F.lit(None).cast("int").alias("year"))
    legal = R.attach_year(spark, root).select(
        F.lit("sentencing").alias("domain"), F.col("docket_id").alias("case"), F.col("input").alias("text"),
        F.col("output").cast("string").alias("expected"), F.col("year").cast("int").alias("year"))
    methods = F.array(*[F.struct(F.lit(m).alias("method"), F.lit(d).alias("d")) for m, d in AGENT_METHODS.items()])
    cases = _stored(notes.unionByName(legal).select("*", F.inline(methods)).filter("d = domain")
                    .withColumn("case_id", F.concat_ws(":", "method", "case")).drop("d"))
    outcome = I.retrieve_in_rounds(cases, policy_factory(cases), A.manual_tools(spark, root, cases.select("case_id", "year", "domain")), max_steps)
    answered = outcome.join(cases, "case_id").withColumn("request_id", F.col("case_id"))
    preds = _stored(I.predict(answered.withColumn("prompt", F.col("answer")), answer_model, attempts=1,
                              pass_columns=("prompt", "method")))
    rows = (answered.join(preds.withColumnRenamed("status", "call_status"), "request_id")
            .select("method", F.lit("v1").alias("variant"), "case_id", "expected", "raw_output",
                    F.when((F.col("status") == "ok") & (F.col("call_status") == "ok"), "ok").otherwise("error")
                    .alias("status")))
    parsed = E.parse_predictions(rows)
    icd = E.score_code_sets(parsed).select("method", "variant", "status", F.col("f1").alias("metric"))
    leg = E.score_offense_exact(parsed).select("method", "variant", "status",
                                               F.col("match").cast("double").alias("metric"))
    return _summary(icd.unionByName(leg), "metric")


def generate_review_artifacts(spark: SparkSession, root: str, stage_one: Callable[[dict], str],
                              stage_two: Callable[[dict], str], version: int = 1,
                              mode: str = "refresh") -> DataFrame:
    """Annotate every pending docket's bundle in two model stages, store artifacts and gated final rows, and return the
    stored artifacts with their final rows, and the dockets that failed with their error."""
    store = f"{checkpoint_dir(spark).rstrip('/')}/generation-{uuid.uuid4().hex}"
    report = J.generation_job(spark, root, store, stage_one, stage_two, version, mode=mode, run="generated")
    keys = ["docket_id", "review_version"]
    final = spark.read.parquet(report["final_rows"]).filter("source_run_id = 'generated'").select(*keys, "input_case_facts_text", "ground_truth_offense_level")
    stored = spark.read.parquet(report["artifacts"]).filter("source_run_id = 'generated'").drop("source_run_id", "generated_at_utc", "updated_at_utc")
    return stored.join(final, keys, "left").unionByName(spark.read.parquet(report["failed_dockets"]), allowMissingColumns=True)
