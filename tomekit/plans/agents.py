"""Model inputs, replayed predictions and multi-round manual lookups over a folder of tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomekit.functions.text import clean_block_text, code_alnum, parse_json, strip_ws
from tomekit.operators import guidelines as G
from tomekit.operators import hierarchy as H
from tomekit.operators import inference as I
from tomekit.operators import outline as O
from tomekit.operators import traces as TR
from tomekit.operators.segment import extract_section_items
from tomekit.sources.manuals import paged_json_lines
from tomekit.sources.tables import table
from tomekit.plans import browsing as BR
from tomekit.plans import manual_tables as MT
from tomekit.plans import passages as P
from tomekit.session import checkpoint_dir

# Prompt variants of the evaluation runs and the instruction each appends.
PROMPT_VARIANTS = [("v1", ""), ("v2", "Answer with JSON only."), ("v3", "List the most specific codes first."),
                   ("v4", "Cite the manual passage behind each answer.")]

CODING_TEMPLATE = ("Summary:\n{summary}\n\nListed diagnoses:\n{context}\n\nCase record: {record}\n"
                   "Return JSON with predicted_icd_codes. {suffix}")
SENTENCING_TEMPLATE = ("Case facts:\n{summary}\n\nCharges: {context}\nGuideline year: {year}\n"
                       "Case record: {record}\nReturn JSON with offense_level and justifications. {suffix}")


def render_requests(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs for every discharge note and case-source docket, per prompt variant."""
    notes = (table(spark, root, "discharge_notes").dropDuplicates(["note_id"])
             .select(F.col("note_id").alias("case_id"), "hadm_id", "note_type",
                     clean_block_text("text").alias("summary"),
                     F.array_join(extract_section_items("text"), "\n").alias("context")))
    coding = I.render_requests(notes, "case_id", CODING_TEMPLATE, PROMPT_VARIANTS,
                               {"summary": F.col("summary"), "context": F.col("context")},
                               safe_fields=["hadm_id", "note_type"])
    src = table(spark, root, "case_sources")
    dockets = (src.groupBy(F.col("docket_id").cast("string").alias("case_id"))
               .agg(F.array_join(F.array_sort(F.collect_set("case_facts_summary")), " ").alias("summary"),
                    F.min("year").alias("year"),
                    F.array_join(F.array_sort(F.collect_set("charges_or_offense_json")), " ").alias("context"),
                    F.min("government_sm_doc_id").alias("government_sm_doc_id")))
    legal = I.render_requests(dockets, "case_id", SENTENCING_TEMPLATE, PROMPT_VARIANTS,
                              {"summary": F.col("summary"), "context": F.col("context"), "year": F.col("year")},
                              safe_fields=["government_sm_doc_id", "year"])
    return (coding.withColumn("domain", F.lit("coding"))
            .unionByName(legal.withColumn("domain", F.lit("sentencing"))))


def predict_batch(spark: SparkSession, root: str) -> DataFrame:
    """Replay every stored run through the batch predictor: stored answers come
    back as ``ok`` rows and stored failures as ``error`` rows."""
    stored = table(spark, root, "model_outputs").dropDuplicates(
        ["run_id", "method", "variant", "case_id", "created_at"])
    requests = stored.withColumn("request_id", F.sha2(F.concat_ws(
        "|", "run_id", "method", "variant", "case_id", F.col("created_at").cast("string")), 256))
    preds = I.predict(requests, I.stored_answer_model, attempts=4,
                      pass_columns=("status", "raw_output", "error"))
    return (requests.select("request_id", "run_id", "method", "variant", "case_id")
            .join(preds, "request_id"))


def manual_tools(spark: SparkSession, root: str, years: DataFrame | None = None) -> dict:
    """Lookup jobs the agents call, each mapping request rows to result rows.

    ``years`` has one ``case_id, year`` per case: its guideline lookups keep to that edition.  Cases without a year
    search all editions, and open a section in the newest that has it.  With a ``domain`` (``coding`` or
    ``sentencing``) a case searches and browses the manuals of that domain alone, else all of them.  Searches return
    the passages found, with their text.
    """
    checkpoint_dir(spark)
    files = table(spark, root, "manual_files")
    nodes = MT.code_nodes(files)
    terms = MT.term_nodes(files)
    lines = G.drop_page_furniture(paged_json_lines(files))
    sections = O.guideline_sections(lines).checkpoint(eager=True)
    editions = [r.edition for r in sections.select("edition").distinct().collect() if r.edition is not None]
    passages = P.all_passages(files)
    library: list[DataFrame] = []
    index = G.statute_cross_reference(paged_json_lines(files)).checkpoint(eager=True)

    def keyed(req: DataFrame) -> DataFrame:
        return req.withColumn("rid", F.concat_ws(":", "case_id", F.col("step").cast("string"),
                                                 F.col("call_no").cast("string")))

    def dated(req: DataFrame) -> DataFrame:
        known = {} if years is None else {c: years[c] for c in ("year", "domain") if c in years.columns}
        missing = [F.lit(None).cast(kind).alias(c) for c, kind in (("year", "int"), ("domain", "string")) if c not in known]
        if not known:
            return keyed(req).select("*", *missing)
        return keyed(req).join(years.select("case_id", *known.values()), "case_id", "left").select("*", *missing)

    def finish(req: DataFrame, found: DataFrame) -> DataFrame:
        return (req.join(found, "rid", "left")
                .select("case_id", "step", "call_no", "tool", "query",
                        F.when(F.col("result").isNotNull(), "ok").otherwise("not_found").alias("status"),
                        "result"))

    def search(req: DataFrame) -> DataFrame:
        r = dated(req).checkpoint(eager=True)
        # Code manuals have one edition; a case's year chooses among the others.
        hits = P.find_passages(r.select(F.col("rid").alias("query_id"), F.col("query").alias("text"), F.col("year").cast("int").alias("edition"), "domain"), passages)
        block = F.concat(F.lit("["), F.col("rank").cast("string"), F.lit("] "), "chunk_id", F.lit("\n"), "text")
        found = hits.groupBy(F.col("query_id").alias("rid")).agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", block.alias("b")))), lambda x: x["b"]), "\n\n").alias("result"))
        return finish(r, found)

    def from_library(answer: Callable[[DataFrame, DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
        def tool(req: DataFrame) -> DataFrame:
            if not library:  # built when an agent first browses
                library.append(BR.manual_library(files))
            r = dated(req)
            return finish(r, answer(r, library[0]))
        return tool

    def browse(req: DataFrame) -> DataFrame:
        r = keyed(req).withColumn("letter", F.upper(F.substring(strip_ws("query"), 1, 1))) \
            .withColumn("prefix", F.lower(strip_ws("query")))
        hits = H.browse_terms(r.select("letter", "prefix").distinct(), terms, 0, 50)
        agg = hits.groupBy("letter", "prefix").agg(F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "title"))), lambda x: x["title"]), "; ").alias("result"))
        return finish(r, r.join(agg, ["letter", "prefix"]).select("rid", "result"))

    def describe(req: DataFrame) -> DataFrame:
        r = keyed(req).withColumn("code", code_alnum("query"))
        d = H.describe_codes(r.select("code").distinct(), nodes).filter(F.col("status") == "found")
        return finish(r, r.join(d.select("code", F.col("title").alias("result")), "code").select("rid", "result"))

    def children(req: DataFrame) -> DataFrame:
        r = keyed(req).withColumn("code", strip_ws("query"))
        kids = H.list_children(nodes).select("code", F.array_join("children", "; ").alias("result"))
        return finish(r, r.join(kids, "code").select("rid", "result"))

    def open_section(req: DataFrame) -> DataFrame:
        r = dated(req)
        every = F.array(*[F.lit(e) for e in editions]).cast("array<int>")
        asked = r.select("rid", F.col("query").alias("request"), F.explode(
            F.when(F.col("year").isNotNull(), F.array("year")).otherwise(every)).alias("edition"))
        opened = O.open_sections(asked.select("request", "edition"), sections).filter(F.col("status") == "found")
        return finish(r, asked.join(opened, ["request", "edition"]).groupBy("rid").agg(F.max_by("text", "edition").alias("result")))

    def citation(req: DataFrame) -> DataFrame:
        r = keyed(req)
        m = G.match_citations(r.select(F.col("query").alias("request")).distinct(), index)
        agg = m.groupBy(F.col("request").alias("query")).agg(
            F.array_join(F.array_sort(F.collect_set("statute_citation")), "; ").alias("result"))
        return finish(r, r.join(agg, "query").select("rid", "result"))

    return {"search_guidelines": search, "browse_index": browse, "describe_code": describe,
            "list_children": children, "open_section": open_section, "match_citation": citation,
            "open_entry": from_library(BR.open_entries), "list_entries": from_library(BR.list_entries)}


def recorded_actions(trace_spans: DataFrame) -> DataFrame:
    """Every recorded round of the agent traces as policy actions: round k
    holds the tool calls of the trace's k-th model turn, and a trace's last turn
    answers with its text if it calls nothing.  Earlier turns of text alone are
    rounds without an action."""
    turns = TR.flatten_messages(trace_spans)
    sp = TR.spans(trace_spans).filter(F.col("span_type") == "CHAT_MODEL").select(
        "trace_id", "span_id",
        F.transform(F.coalesce(F.try_variant_get("attrs", "$.outputs.tool_calls", "array<variant>"),
                               F.array().cast("array<variant>")),
                    lambda c: F.struct(F.try_variant_get(c, "$.name", "string").alias("tool"),
                                       F.try_variant_get(parse_json(F.try_variant_get(c, "$.args", "string")),
                                                         "$.query", "string").alias("query"))).alias("calls"))
    recorded = turns.join(sp, ["trace_id", "span_id"]).select(
        F.col("trace_id").alias("case_id"), F.col("turn_no").alias("step"), "text", "calls", "is_answer")
    tool_rows = recorded.select("case_id", "step", F.explode("calls").alias("c")).select(
        "case_id", "step", F.lit("tool").alias("action"), F.col("c.tool").alias("tool"),
        F.col("c.query").alias("query"), F.lit(None).cast("string").alias("answer"))
    answer_rows = recorded.filter(F.col("is_answer") & (F.size("calls") == 0)).select(
        "case_id", "step", F.lit("answer").alias("action"), F.lit(None).cast("string").alias("tool"),
        F.lit(None).cast("string").alias("query"), F.coalesce("text", F.lit("")).alias("answer"))
    return tool_rows.unionByName(answer_rows)


def recorded_policy(trace_spans: DataFrame):
    """The recorded rounds as a policy for the round-by-round loop."""
    checkpoint_dir(trace_spans.sparkSession)
    acts = recorded_actions(trace_spans).checkpoint(eager=True)

    def policy(open_cases: DataFrame, step: int, results: DataFrame) -> DataFrame:
        return (acts.filter(F.col("step") == step).join(open_cases.select("case_id"), "case_id", "left_semi")
                .drop("step"))

    return policy


def retrieve_in_rounds(spark: SparkSession, root: str, max_steps: int = 30) -> DataFrame:
    """Replay every recorded agent run against the manual lookup tables: each
    run's tool calls are answered round by round until it answers or runs out
    of budget (the recorded rounds are known up front, so they resolve in one
    distributed pass)."""
    spans = table(spark, root, "trace_spans")
    cases = spans.select(F.col("trace_id").alias("case_id")).distinct()
    result = I.replay_rounds(cases, recorded_actions(spans), manual_tools(spark, root), max_steps)
    return result.select("case_id", "status", "outcome", "answer", "steps",
                         F.size("history").alias("tool_calls"),
                         F.size(F.filter("history", lambda h: h["status"] == "ok")).alias("tool_hits"),
                         F.size(F.filter("history", lambda h: h["status"] == "error")).alias("tool_errors"))
