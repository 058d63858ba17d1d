"""Model inputs, batch prediction and multi-round retrieval around user callables.

The library never calls a model service itself: ``predict`` runs a callable
supplied by the user inside ``mapInPandas`` (Arrow batches, one Python worker
per task), with bounded retries, turning failures into error rows.  Model
calls are not pure, so results are meant to be written out by key before
reuse; ``pending_requests`` finds the keys still to run.

``retrieve_in_rounds`` advances all open cases together: each round a policy
(a function from the open cases and the results so far to requests) emits tool
requests or answers, the requests are joined to lookup tables, and the results
are appended to one stored table, so lineage stays short.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomekit.functions.text import is_blank, parse_json
from tomekit.session import checkpoint_dir

PREDICTION_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("raw_output", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("runtime_ms", T.LongType()),
])


def render_template(template: str, fields: Mapping[str, Column]) -> Column:
    """Fill ``{name}`` placeholders of ``template`` with columns (null as empty)."""
    parts = [p for p in re.split(r"(\{[a-z_]+\})", template) if p]
    cols = [F.coalesce(fields[p[1:-1]].cast("string"), F.lit("")) if p[1:-1] in fields and p.startswith("{")
            else F.lit(p) for p in parts]
    return F.concat(*cols) if cols else F.lit("")


def safe_record(df: DataFrame, safe_fields: Sequence[str]) -> Column:
    """JSON of the allow-listed fields that are present and non-empty; other
    fields (labels, targets) never reach the model input."""
    present = [c for c in safe_fields if c in df.columns]
    values = []
    for c in present:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.StringType):
            values.append(F.when(~is_blank(c), F.col(c)).alias(c))
        elif isinstance(dtype, (T.ArrayType, T.MapType)):
            values.append(F.when(F.size(c) > 0, F.col(c)).alias(c))
        else:
            values.append(F.col(c).alias(c))
    return F.to_json(F.struct(*values)) if values else F.lit("{}")


def render_requests(cases: DataFrame, key: str, template: str, variants: Sequence[tuple[str, str]],
                    fields: Mapping[str, Column], safe_fields: Sequence[str] = ()) -> DataFrame:
    """One model input per case and prompt variant.

    ``fields`` maps template placeholders to columns of ``cases``; ``{record}``
    is the JSON of ``safe_fields`` and ``{suffix}`` the variant's suffix.
    Returns ``request_id, <key>, variant, prompt``.
    """
    combos = F.array(*[F.struct(F.lit(v).alias("variant"), F.lit(s).alias("suffix")) for v, s in variants])
    staged = cases.withColumn("record", safe_record(cases, safe_fields)).withColumn("vv", F.explode(combos))
    all_fields = {**fields, "record": F.col("record"), "suffix": F.col("vv.suffix")}
    return staged.select(
        F.sha2(F.concat_ws("|", F.col(key).cast("string"), F.col("vv.variant")), 256).alias("request_id"),
        key, F.col("vv.variant").alias("variant"), render_template(template, all_fields).alias("prompt"))


def predict(requests: DataFrame, model: Callable[[dict], str], attempts: int = 4,
            pass_columns: Sequence[str] = ("prompt",), open_calls: int = 1, pause: float = 0.0) -> DataFrame:
    """Call ``model`` on every request row with up to ``attempts`` tries.

    The model receives the row's ``pass_columns`` as a dict and returns the raw
    answer text.  Each task keeps up to ``open_calls`` calls open at once (the
    model must then allow calls from several threads) and waits ``pause``
    seconds before the first repeated try, twice as long before each further
    one.  A request whose tries all fail becomes a row with status ``error``
    and ``error`` text ``Type: message``.  Returns ``PREDICTION_SCHEMA`` rows
    keyed by ``request_id``.
    """
    cols = ["request_id", *[c for c in pass_columns if c != "request_id"]]

    def call(rec: dict) -> tuple:
        began, err = time.perf_counter(), None
        for tried in range(1, attempts + 1):
            if tried > 1:
                time.sleep(pause * 2 ** (tried - 2))
            try:
                text = model(rec)
                return rec["request_id"], "ok", None, text, tried, int((time.perf_counter() - began) * 1000)
            except StoredError as exc:
                err = exc.text
            except Exception as exc:  # reported as an error row after the last try
                err = f"{type(exc).__name__}: {exc}"
        return rec["request_id"], "error", err, None, attempts, int((time.perf_counter() - began) * 1000)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(open_calls) as pool:
            for pdf in batches:
                records = pdf.to_dict("records")
                out = list(map(call, records) if open_calls == 1 else pool.map(call, records))
                yield pd.DataFrame(out, columns=PREDICTION_SCHEMA.fieldNames()).astype(
                    {"attempts": "int32", "runtime_ms": "int64"})

    return requests.select(*cols).mapInPandas(run, PREDICTION_SCHEMA)


class StoredError(Exception):
    """An error replayed from a stored prediction; its text keeps the stored type."""

    def __init__(self, text: str):
        super().__init__(text)
        self.text = text


def stored_answer_model(rec: dict) -> str:
    """Replay a stored run: return the stored raw answer, or fail with the stored error.

    ``rec`` carries ``status``, ``raw_output`` and ``error`` of the stored row.
    """
    if rec.get("status") == "error" or rec.get("raw_output") is None:
        raise StoredError(rec.get("error") or "EmptyAnswer: no stored answer")
    return rec["raw_output"]


def pending_requests(requests: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Requests without a stored ``ok`` prediction (for resuming a run)."""
    if stored is None:
        return requests
    done = stored.filter(F.col("status") == "ok").select("request_id").distinct()
    return requests.join(done, "request_id", "left_anti")


def replace_case_facts(artifact_json: Column, facts_json: Column) -> Column:
    """Artifact JSON with its ``case_facts`` replaced by a second-stage list."""
    doc = F.try_variant_get(parse_json(artifact_json), "$", "map<string,variant>")
    facts = F.try_variant_get(parse_json(facts_json), "$.case_facts", "variant")
    kept = F.map_filter(doc, lambda k, v: k != "case_facts")
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("case_facts"), facts)))


ToolFn = Callable[[DataFrame], DataFrame]

TOOL_RESULT_SCHEMA = "case_id string, step int, call_no int, tool string, query string, status string, result string"
TOOL_RESULT_COLUMNS = [column.split()[0] for column in TOOL_RESULT_SCHEMA.split(", ")]


def run_tools(requests: DataFrame, tools: Mapping[str, ToolFn]) -> DataFrame:
    """Answer tool requests (``case_id, step, call_no, tool, query``) with the
    registered lookup jobs; blank queries and unknown tools become error rows.
    Only tools that are asked for run."""
    known = list(tools)
    req = requests.withColumn("bad", F.when(is_blank("query"), "error: blank query")
                              .when(~F.col("tool").isin(known), F.concat(F.lit("error: unknown tool "), F.col("tool"))))
    results = req.filter(F.col("bad").isNotNull()).select(
        "case_id", "step", "call_no", "tool", "query", F.lit("error").alias("status"), F.col("bad").alias("result"))
    valid = req.filter(F.col("bad").isNull()).drop("bad")
    for name in sorted(r.tool for r in valid.select("tool").distinct().collect()):
        answered = tools[name](valid.filter(F.col("tool") == name))
        results = results.unionByName(answered.select("case_id", "step", "call_no", "tool", "query", "status", "result"))
    return results


def retrieve_in_rounds(cases: DataFrame, policy: Callable[[DataFrame, int, DataFrame], DataFrame],
                       tools: Mapping[str, ToolFn], max_steps: int, exhausted: str = "empty") -> DataFrame:
    """Advance all open cases one tool round at a time.

    ``policy(open_cases, step, results)`` returns ``case_id, action, tool,
    query, answer`` rows (``action`` is ``tool`` or ``answer``; several tool
    rows per case are calls of the same round).  ``results`` holds the tool
    results of all rounds so far (``TOOL_RESULT_SCHEMA``).  Each round appends its own to that table, and
    nothing that earlier rounds wrote is read again unless the policy asks for
    it.  A case closes when it answers.  After ``max_steps`` rounds the open
    cases end with an empty answer (``exhausted='empty'``) or an error
    (``'error'``).  Returns one row per case: ``case_id, status, outcome,
    answer, steps, history``.
    """
    spark = cases.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/rounds-{uuid.uuid4().hex}"
    kinds = {"results": TOOL_RESULT_SCHEMA, "answers": "case_id string, step int, answer string"}
    known = {name: spark.createDataFrame([], kind) for name, kind in kinds.items()}

    def append(name: str, rows: DataFrame, step: int) -> None:
        rows.drop("step").write.parquet(f"{folder}/{name}/step={step}")
        known[name] = spark.read.schema(kinds[name]).parquet(f"{folder}/{name}").select(*rows.columns)

    asked = cases.select("case_id").checkpoint(eager=True)
    step = 0
    while step < max_steps:
        open_cases = asked.join(known["answers"], "case_id", "left_anti")
        if open_cases.isEmpty():
            break
        step += 1
        # A policy may answer differently when it is run again, so its actions are stored before they are used.
        actions = policy(open_cases, step, known["results"]).checkpoint(eager=True)
        calls = (actions.filter(F.col("action") == "tool")
                 .withColumn("call_no", F.row_number().over(
                     Window.partitionBy("case_id").orderBy("tool", "query")).cast("int"))
                 .select("case_id", F.lit(step).alias("step"), "call_no", "tool", "query"))
        append("results", run_tools(calls, tools).select(*TOOL_RESULT_COLUMNS), step)
        append("answers", actions.filter("action = 'answer' and answer is not null").groupBy("case_id").agg(
            F.min("answer").alias("answer")).select("case_id", F.lit(step).alias("step"), "answer"), step)
    history = known["results"].groupBy("case_id").agg(F.array_sort(F.collect_list(F.struct(*TOOL_RESULT_COLUMNS[1:]))).alias("history"))
    done = F.col("step").isNotNull()
    return (asked.join(known["answers"], "case_id", "left").join(history, "case_id", "left")
            .select("case_id", F.when(done, "ok").otherwise("ok" if exhausted == "empty" else "error").alias("status"),
                    F.when(done, "answered").otherwise("exhausted").alias("outcome"),
                    F.when(done, F.col("answer")).otherwise(F.lit("" if exhausted == "empty" else None)).alias("answer"),
                    F.coalesce("step", F.lit(step)).alias("steps"),
                    F.coalesce("history", F.array().cast("array<struct<step:int,call_no:int,tool:string,query:string,status:string,result:string>>"))
                    .alias("history")))


def replay_rounds(cases: DataFrame, actions: DataFrame, tools: Mapping[str, ToolFn], max_steps: int,
                  exhausted: str = "empty") -> DataFrame:
    """All rounds of a fixed (recorded) policy in one pass.

    ``actions`` holds every round's actions up front (``case_id, step, action,
    tool, query, answer``), so the rounds do not depend on tool results and
    can be answered together: a case closes at its first answer within
    ``max_steps``; the tool calls of earlier rounds form its history.  Gives
    the same rows as ``retrieve_in_rounds`` with the equivalent policy.
    """
    checkpoint_dir(cases.sparkSession)
    acts = actions.filter(F.col("step") <= max_steps).checkpoint(eager=True)
    first_answer = (acts.filter(F.col("action") == "answer").groupBy("case_id")
                    .agg(F.min_by("answer", "step").alias("answer"), F.min("step").alias("answer_step")))
    calls = (acts.filter(F.col("action") == "tool").join(first_answer, "case_id", "left")
             .filter(F.col("answer_step").isNull() | (F.col("step") < F.col("answer_step")))
             .withColumn("call_no", F.row_number().over(
                 Window.partitionBy("case_id", "step").orderBy("tool", "query")).cast("int"))
             .select("case_id", "step", "call_no", "tool", "query")).checkpoint(eager=True)
    results = (run_tools(calls, tools).groupBy("case_id")
               .agg(F.array_sort(F.collect_list(F.struct("step", "call_no", "tool", "query", "status", "result")))
                    .alias("history")))
    last_step = acts.groupBy("case_id").agg(F.max("step").alias("last_step"))
    j = (cases.select("case_id").join(first_answer, "case_id", "left").join(results, "case_id", "left")
         .join(last_step, "case_id", "left"))
    done = F.col("answer_step").isNotNull()
    return j.select(
        "case_id",
        F.when(done, "ok").otherwise("ok" if exhausted == "empty" else "error").alias("status"),
        F.when(done, "answered").otherwise("exhausted").alias("outcome"),
        F.when(done, F.col("answer")).otherwise(F.lit("" if exhausted == "empty" else None)).alias("answer"),
        F.coalesce(F.col("answer_step"), F.least(F.coalesce("last_step", F.lit(0)), F.lit(max_steps)))
        .cast("int").alias("steps"),
        F.coalesce("history", F.array().cast(
            "array<struct<step:int,call_no:int,tool:string,query:string,status:string,result:string>>"))
        .alias("history"))
