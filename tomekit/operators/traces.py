"""Analysis of exported agent traces.

Span rows are deduplicated on ``(trace_id, span_id)``; JSON attributes are
parsed once into a variant.  Per-trace measures are partial aggregates joined
back to spans, orderings inside a trace use ``grouped_rank`` (a single huge
trace is spread over several tasks), and first/last-n selections use
``row_number`` filters that Spark limits before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomekit.functions.ranking import grouped_rank, top_per_group
from tomekit.functions.text import parse_json



def spans(trace_spans: DataFrame) -> DataFrame:
    """Distinct spans with ``duration_s``, ``attrs`` (variant) and token counts.

    On a streaming input the deduplication keeps seen keys in state, so a
    span repeated in a later micro-batch is still counted once.
    """
    s = trace_spans.dropDuplicates(["trace_id", "span_id"])
    attrs = parse_json("attributes")
    return s.select(
        "*",
        ((F.col("end_time_unix_nano") - F.col("start_time_unix_nano")) / 1e9).alias("duration_s"),
        attrs.alias("attrs"),
    ).withColumn("input_tokens", F.try_variant_get("attrs", "$.usage.input_tokens", "bigint")) \
     .withColumn("output_tokens", F.try_variant_get("attrs", "$.usage.output_tokens", "bigint"))


def trace_summary(sp: DataFrame) -> DataFrame:
    """Per trace: root span name (smallest span id among roots), span count, earliest start."""
    return sp.groupBy("trace_id").agg(
        F.min_by(F.when(F.col("parent_span_id").isNull(), F.col("name")),
                 F.when(F.col("parent_span_id").isNull(), F.col("span_id"))).alias("root_name"),
        F.count("*").cast("int").alias("trace_spans_count"),
        F.min("start_time_unix_nano").alias("trace_start_ns"))


def flatten_traces(trace_spans: DataFrame) -> DataFrame:
    """One row per span with start order, parent name, duration, payload size,
    tokens, and its trace's root name, span count and start."""
    sp = spans(trace_spans)
    ordered = grouped_rank(sp, ["trace_id"], ["start_time_unix_nano", "span_id"], "start_order")
    parents = sp.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("name").alias("parent_name"))
    return (ordered.join(parents, ["trace_id", "parent_span_id"], "left")
            .join(trace_summary(sp), "trace_id")
            .select("trace_id", "span_id", "start_order", "name", "span_type", "parent_name", "duration_s",
                    F.length("attributes").cast("int").alias("payload_chars"), "input_tokens",
                    "output_tokens", "root_name", "trace_spans_count", "trace_start_ns"))


def profile_span_types(trace_spans: DataFrame) -> DataFrame:
    """Per span type: count, total/mean/max seconds, tokens, share of traced time."""
    sp = spans(trace_spans)
    root_total = sp.filter(F.col("parent_span_id").isNull()).select(F.sum("duration_s")).scalar()
    per_type = sp.groupBy("span_type").agg(
        F.count("*").alias("n_spans"), F.sum("duration_s").alias("total_s"),
        F.avg("duration_s").alias("mean_s"), F.max("duration_s").alias("max_s"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("bigint").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("bigint").alias("output_tokens"))
    return per_type.select("span_type", "n_spans", "total_s", "mean_s", "max_s", "input_tokens",
                           "output_tokens", (F.col("total_s") / root_total).alias("share"))


def slowest_spans(trace_spans: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` slowest non-root spans (ties by trace, then span id)."""
    sp = spans(trace_spans).filter(F.col("parent_span_id").isNotNull() & F.col("duration_s").isNotNull())
    order = [F.desc("duration_s"), F.asc("trace_id"), F.asc("span_id")]
    top = sp.orderBy(*order).limit(n)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "trace_id", "span_id", "name", "span_type", "duration_s")


def context_growth(trace_spans: DataFrame, n: int = 5) -> DataFrame:
    """Per trace: mean duration and input tokens of the first and last ``n``
    model calls, and model and tool shares of the root span's duration."""
    sp = spans(trace_spans)
    calls = sp.filter(F.col("span_type") == "CHAT_MODEL")
    first = top_per_group(calls, ["trace_id"], [F.asc("start_time_unix_nano"), F.asc("span_id")], n, "_r") \
        .groupBy("trace_id").agg(F.avg("duration_s").alias("first_mean_s"),
                                 F.avg("input_tokens").alias("first_mean_tokens"))
    last = top_per_group(calls, ["trace_id"], [F.desc("start_time_unix_nano"), F.desc("span_id")], n, "_r") \
        .groupBy("trace_id").agg(F.avg("duration_s").alias("last_mean_s"),
                                 F.avg("input_tokens").alias("last_mean_tokens"))
    totals = sp.groupBy("trace_id").agg(
        F.count_if(F.col("span_type") == "CHAT_MODEL").cast("int").alias("model_calls"),
        F.sum(F.when(F.col("span_type") == "CHAT_MODEL", F.col("duration_s"))).alias("model_s"),
        F.sum(F.when(F.col("span_type") == "TOOL", F.col("duration_s"))).alias("tool_s"),
        F.min_by(F.when(F.col("parent_span_id").isNull(), F.col("duration_s")),
                 F.when(F.col("parent_span_id").isNull(), F.col("span_id"))).alias("root_s"))
    root_ok = F.col("root_s").isNotNull() & (F.col("root_s") != 0)
    return (totals.filter(F.col("model_calls") > 0).join(first, "trace_id").join(last, "trace_id")
            .select("trace_id", "model_calls", "first_mean_s", "last_mean_s", "first_mean_tokens",
                    "last_mean_tokens",
                    F.when(root_ok, F.coalesce("model_s", F.lit(0.0)) / F.col("root_s")).alias("model_share"),
                    F.when(root_ok, F.coalesce("tool_s", F.lit(0.0)) / F.col("root_s")).alias("tool_share")))


def _content_parts(attrs: Column) -> tuple[Column, Column]:
    """(string content, list of part texts) of a model turn's output content."""
    content = F.try_variant_get(attrs, "$.outputs.content", "variant")
    kind = F.schema_of_variant(content)
    as_string = F.when(kind == "STRING", F.try_variant_get(content, "$", "string"))
    parts = F.when(kind.startswith("ARRAY"), F.filter(
        F.transform(F.try_variant_get(content, "$", "array<variant>"),
                    lambda p: F.try_variant_get(p, "$.text", "string")),
        lambda t: t.isNotNull()))
    return as_string, parts


def _tool_calls(attrs: Column) -> Column:
    calls = F.try_variant_get(attrs, "$.outputs.tool_calls", "array<variant>")
    return F.coalesce(F.transform(calls, lambda c: F.struct(
        F.try_variant_get(c, "$.name", "string").alias("name"),
        F.try_variant_get(c, "$.args", "string").alias("args"))),
        F.array().cast("array<struct<name:string,args:string>>"))


def tool_usage(trace_spans: DataFrame) -> DataFrame:
    """Per trace with model turns: turns, tool calls, distinct tools, argument
    and content sizes."""
    turns = spans(trace_spans).filter(F.col("span_type") == "CHAT_MODEL")
    as_string, parts = _content_parts(F.col("attrs"))
    calls = _tool_calls(F.col("attrs"))
    per_turn = turns.select(
        "trace_id", calls.alias("calls"),
        F.coalesce(F.length(as_string),
                   F.aggregate(parts, F.lit(0), lambda a, t: a + F.length(t)), F.lit(0)).alias("content_chars"))
    return per_turn.groupBy("trace_id").agg(
        F.count("*").cast("int").alias("turns"),
        F.sum(F.size("calls")).cast("int").alias("tool_calls"),
        F.max(F.size("calls")).cast("int").alias("max_calls_per_turn"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(
            F.filter(F.transform("calls", lambda c: c["name"]), lambda x: x.isNotNull())))))
        .alias("tools"),
        F.sum(F.aggregate("calls", F.lit(0).cast("bigint"),
                          lambda a, c: a + F.coalesce(F.length(c["name"]), F.lit(0))
                          + F.coalesce(F.length(c["args"]), F.lit(0)))).cast("bigint").alias("args_chars"),
        F.sum("content_chars").cast("bigint").alias("content_chars"))


def flatten_messages(trace_spans: DataFrame) -> DataFrame:
    """One row per model turn: plain text, tool names, turn number and whether
    it is the trace's last turn (the answer)."""
    turns = spans(trace_spans).filter(F.col("span_type") == "CHAT_MODEL")
    as_string, parts = _content_parts(F.col("attrs"))
    text = F.coalesce(as_string, F.when(parts.isNotNull(), F.array_join(parts, "\n")))
    msgs = turns.select("trace_id", "span_id", "start_time_unix_nano", text.alias("text"),
                        F.transform(_tool_calls(F.col("attrs")), lambda c: c["name"]).alias("tool_names"))
    numbered = grouped_rank(msgs, ["trace_id"], ["start_time_unix_nano", "span_id"], "turn_no")
    last = numbered.groupBy("trace_id").agg(F.max("turn_no").alias("_last"))
    return (numbered.join(last, "trace_id")
            .select("trace_id", "span_id", "turn_no", "text", "tool_names",
                    (F.col("turn_no") == F.col("_last")).alias("is_answer")))


def trace_usage(trace_spans: DataFrame) -> DataFrame:
    """``trace_id, input_tokens, output_tokens, tool_calls`` of every trace; 0 where its model turns tell nothing."""
    turn = F.col("span_type") == "CHAT_MODEL"
    tokens = spans(trace_spans).groupBy("trace_id").agg(*[
        F.coalesce(F.sum(F.when(turn, F.col(c))), F.lit(0)).alias(c) for c in ("input_tokens", "output_tokens")])
    return tokens.join(tool_usage(trace_spans).select("trace_id", "tool_calls"), "trace_id", "left").fillna(0, ["tool_calls"])


_ASSESSMENT = ("assessment_id string, name string, value string, source struct<source_type: string, source_id: string>, span_id string, "
               "rationale string, valid boolean, error struct<error_code: string>")


def flatten_assessments(trace_infos: DataFrame, trace_spans: DataFrame) -> DataFrame:
    """One row per assessment stored with a trace, with the name of the span that it judges.

    Numbers stand as they are written in the JSON. Null, invalid and empty lists give no rows; an assessment of the whole trace
    or of an unknown span has no span name.
    """
    # Numbers are put in quotes first, so that reading them doesn't change how they are written.
    written = F.regexp_replace("assessments", r'("value"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
    listed = F.when(parse_json("assessments").isNotNull(), F.from_json(written, f"array<struct<{_ASSESSMENT}>>"))
    rows = (trace_infos.select("trace_id", F.posexplode(listed).alias("place", "a")).filter("a is not null")
            .select("trace_id", (F.col("place") + 1).cast("int").alias("assessment_no"), "a.*"))
    names = trace_spans.groupBy("trace_id", "span_id").agg(F.min("name").alias("span_name"))
    return rows.join(names, ["trace_id", "span_id"], "left").select(
        "trace_id", "assessment_no", "assessment_id", "name", "value", "source.source_type", "source.source_id", "span_id",
        "span_name", "rationale", "valid", "error.error_code")
