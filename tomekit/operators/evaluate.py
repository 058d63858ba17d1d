"""Scoring of model predictions and selection of evaluation cases.

Raw model answers are parsed with Spark's JSON-to-variant functions, so the
parse, normalization and scoring of a whole prediction table is one
projection over its rows.  Per-run summaries and variant rankings are
aggregations with partial (map-side) combine, which keeps them skew-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomekit.functions.text import code_alnum, empty_strings, is_blank, md5_hex, parse_json, strip_ws
from tomekit.sources.tables import require_columns

INTEGER_VARIANTS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def strip_code_fence(raw) -> Column:
    """Trim; if the text opens with a code fence, drop it, an optional ``json``
    tag and a closing fence at the end."""
    t = strip_ws(raw)
    unfenced = strip_ws(F.regexp_replace(F.regexp_replace(t, r"^```(json)?", ""), r"```$", ""))
    return F.when(t.startswith("```"), unfenced).otherwise(t)


def parse_json_object(text) -> Column:
    """The text as a JSON object (variant), else the span from the first ``{``
    to the last ``}`` as an object, else null."""
    t = F.col(text) if isinstance(text, str) else text
    whole = parse_json(t)
    first = F.instr(t, "{")
    last = F.length(t) - F.instr(F.reverse(t), "}") + 1
    span = F.when((first > 0) & (F.instr(t, "}") > 0) & (last >= first),
                  parse_json(t.substr(first, last - first + 1)))
    return F.when(_is_object(whole), whole).when(_is_object(span), span)


def normalize_code_list(codes: Column) -> Column:
    """Normalize each code (trim, upper case, keep A-Z0-9) and drop blanks."""
    return F.filter(F.transform(codes, lambda c: code_alnum(c)), lambda c: c != "")


def offense_level_of(v: Column) -> Column:
    """An integer offense level: a JSON integer, or a string of an optional sign
    and digits; booleans, decimals and other text give null."""
    lvl = F.try_variant_get(v, "$.offense_level", "variant")
    kind = F.schema_of_variant(lvl)
    as_text = strip_ws(F.try_variant_get(lvl, "$", "string"))
    return (F.when(kind.isin(INTEGER_VARIANTS), F.try_variant_get(lvl, "$", "int"))
            .when((kind == "STRING") & as_text.rlike(r"^[-+]?[0-9]+$"),
                  as_text.try_cast("int")))


def parse_predictions(outputs: DataFrame) -> DataFrame:
    """Structured predictions from raw answers, one row per distinct input row.

    Adds ``parse_status`` (``ok``, ``error`` or ``failed_run``), ``predicted_codes``
    (coding methods), ``offense_level`` and ``justifications`` (sentencing methods).
    """
    require_columns(outputs, ["method", "status", "raw_output"], "model_outputs")
    failed = F.col("status") == "error"
    return _parse_select(outputs, failed, F.col("method").startswith("icd_"),
                         F.col("method").startswith("legal_"))


def _parse_select(outputs: DataFrame, failed: Column, is_icd: Column, is_legal: Column) -> DataFrame:
    staged = outputs.withColumn("_obj", parse_json_object(strip_code_fence("raw_output")))
    obj = F.col("_obj")
    ok = ~failed & obj.isNotNull()
    codes = normalize_code_list(F.coalesce(
        F.try_variant_get(obj, "$.predicted_icd_codes", "array<string>"), empty_strings()))
    justs = F.filter(
        F.transform(F.coalesce(F.try_variant_get(obj, "$.justifications", "array<string>"), empty_strings()),
                    lambda j: strip_ws(j)),
        lambda j: j != "")
    return staged.select(
        *outputs.columns,
        F.when(failed, "failed_run").when(obj.isNotNull(), "ok").otherwise("error").alias("parse_status"),
        F.when(ok & is_icd, codes).alias("predicted_codes"),
        F.when(ok & is_legal, offense_level_of(obj)).alias("offense_level"),
        F.when(ok & is_legal, justs).alias("justifications"),
    )


def normalize_expected(expected) -> Column:
    """Expected labels as a clean ordered code list.

    Null or blank gives an empty list; a JSON list gives its items; text with a
    comma, line break, semicolon or bar is split on them; otherwise one code.
    """
    e = F.col(expected) if isinstance(expected, str) else expected
    parsed = parse_json(e)
    as_list = F.when(F.coalesce(F.schema_of_variant(parsed).startswith("ARRAY"), F.lit(False)),
                     F.try_variant_get(parsed, "$", "array<string>"))
    split = F.when(e.rlike(r"[,\n\r;|]"),
                   F.split(F.regexp_replace(F.regexp_replace(e, "\r", "\n"), r"[;|\n]", ","), ",", -1))
    raw = F.coalesce(as_list, split, F.array(e))
    return F.when(is_blank(e), empty_strings()).otherwise(normalize_code_list(raw))


def score_code_sets(parsed: DataFrame) -> DataFrame:
    """Set-based scores of coding predictions (rows of ``parse_predictions``).

    Adds ``expected_codes``, ``pred_set``, ``exp_set``, ``predicted_count``,
    ``expected_count``, ``tp``, ``precision``, ``recall``, ``f1``,
    ``exact_match`` and ``primary_accuracy`` (scores rounded to 6 places).
    """
    p = F.array_distinct(F.coalesce(F.col("predicted_codes"), empty_strings()))
    e = F.array_distinct(F.col("expected_codes"))
    staged = (parsed.filter(F.col("method").startswith("icd_"))
              .withColumn("expected_codes", normalize_expected("expected"))
              .withColumn("pred_set", p).withColumn("exp_set", e))
    tp = F.size(F.array_intersect("pred_set", "exp_set"))
    np_, ne = F.size("pred_set"), F.size("exp_set")
    prec = F.when(np_ > 0, tp / np_).otherwise(F.lit(0.0))
    rec = F.when(ne > 0, tp / ne).otherwise(F.lit(0.0))
    scored = staged.select(
        "*", np_.cast("int").alias("predicted_count"), ne.cast("int").alias("expected_count"),
        tp.cast("int").alias("tp"), prec.alias("_p"), rec.alias("_r"))
    f1 = F.when(F.col("_p") + F.col("_r") > 0,
                2 * F.col("_p") * F.col("_r") / (F.col("_p") + F.col("_r"))).otherwise(F.lit(0.0))
    exact = ((F.col("predicted_count") == F.col("expected_count"))
             & (F.col("tp") == F.col("expected_count")))
    primary = F.coalesce(F.get("exp_set", 0) == F.get("pred_set", 0), F.lit(False))
    return scored.select(
        *[c for c in scored.columns if c not in ("_p", "_r")],
        F.round("_p", 6).alias("precision"), F.round("_r", 6).alias("recall"),
        F.round(f1, 6).alias("f1"),
        F.when(exact, 1.0).otherwise(0.0).alias("exact_match"),
        F.when(primary & F.get("exp_set", 0).isNotNull(), 1.0).otherwise(0.0).alias("primary_accuracy"),
    )


def score_offense_exact(parsed: DataFrame) -> DataFrame:
    """Exact-match scoring of sentencing predictions.

    ``predicted`` is the offense level as decimal text; ``target`` the trimmed
    expected value.  A missing prediction does not match a present target; a
    predicted 0 is a real prediction.
    """
    target = F.when(~is_blank("expected"), strip_ws("expected"))
    predicted = F.col("offense_level").cast("string")
    return (parsed.filter(F.col("method").startswith("legal_"))
            .withColumn("predicted", predicted).withColumn("target", target)
            .withColumn("match", F.when(F.col("target").isNotNull(),
                                        F.coalesce(F.col("predicted") == F.col("target"), F.lit(False))))
            .withColumn("has_prediction", F.col("predicted").isNotNull()))


def summarize_runs(code_scores: DataFrame, offense_scores: DataFrame) -> DataFrame:
    """Per (run, method, variant): counts and metric means over ok and all rows."""
    keys = ["run_id", "method", "variant"]
    icd = code_scores.select(*keys, "status", F.col("f1").alias("metric"),
                             F.lit(None).cast("boolean").alias("match"),
                             (F.size("pred_set") > 0).alias("has_pred"))
    legal = offense_scores.select(*keys, "status",
                                  F.col("match").cast("double").alias("metric"), "match",
                                  F.col("has_prediction").alias("has_pred"))
    rows = icd.unionByName(legal)
    ok = F.col("status") == "ok"
    is_legal = F.first(F.col("method").startswith("legal_"))
    return rows.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.count_if(ok).alias("ok_rows"),
        F.count_if(F.col("status") == "error").alias("error_rows"),
        F.coalesce(F.avg(F.when(ok, F.col("metric"))), F.lit(0.0)).alias("mean_ok"),
        F.coalesce(F.avg("metric"), F.lit(0.0)).alias("mean_all"),
        F.when(is_legal, F.coalesce(F.avg(F.col("match").cast("double")), F.lit(0.0))).alias("match_rate"),
        F.avg(F.col("has_pred").cast("double")).alias("has_prediction_rate"),
    )


def rank_variants(code_scores: DataFrame, stage_one_cases: int = 3, finalists: int = 2) -> DataFrame:
    """Rank prompt variants of each coding method by mean F1, recall, runtime.

    Stage one scores only the method's first ``stage_one_cases`` distinct case
    ids (string order); the top ``finalists`` there are marked as finalists.
    """
    ok = code_scores.filter(F.col("status") == "ok")

    def ranked(df: DataFrame) -> DataFrame:
        means = df.groupBy("method", "variant").agg(
            F.avg("f1").alias("mean_f1"), F.avg("recall").alias("mean_recall"),
            F.avg("runtime_ms").alias("mean_runtime_ms"))
        w = Window.partitionBy("method").orderBy(
            F.desc("mean_f1"), F.desc("mean_recall"), F.asc("mean_runtime_ms"), F.asc("variant"))
        return means.withColumn("rank", F.row_number().over(w).cast("int"))

    first_cases = (ok.select("method", "case_id").distinct()
                   .withColumn("_n", F.row_number().over(Window.partitionBy("method").orderBy("case_id")))
                   .filter(F.col("_n") <= stage_one_cases).drop("_n"))
    stage_one = (ranked(ok.join(first_cases, ["method", "case_id"], "left_semi"))
                 .select("method", "variant", (F.col("rank") <= finalists).alias("finalist")))
    return (ranked(ok).join(stage_one, ["method", "variant"], "left")
            .select("method", "variant", "mean_f1", "mean_recall", "mean_runtime_ms", "rank",
                    F.coalesce("finalist", F.lit(False)).alias("finalist")))


def label_diff(code_scores: DataFrame) -> DataFrame:
    """One row per prediction and code in predicted ∪ expected, with its membership."""
    return (code_scores
            .select("run_id", "variant", "case_id", "created_at", "pred_set", "exp_set",
                    F.explode(F.array_union("pred_set", "exp_set")).alias("code"))
            .select("run_id", "variant", "case_id", "created_at", "code",
                    F.when(F.array_contains("pred_set", F.col("code"))
                           & F.array_contains("exp_set", F.col("code")), "correct")
                    .when(F.array_contains("exp_set", F.col("code")), "missed")
                    .otherwise("unexpected").alias("membership")))


SAMPLE_COLUMNS = ["hadm_id", "subject_id", "note_id", "input_text", "output_icd_codes"]


def sample_cases(cohort: DataFrame, n: int = 1000, seed: int = 42, mode: str = "random") -> DataFrame:
    """Evaluation sample: usable cohort rows, one per key, first ``n`` in order.

    ``random`` orders by the MD5 hex of ``'<seed>:<hadm_id>'`` (stable across
    runs and partitionings); ``ordered`` orders by the keys.
    """
    require_columns(cohort, SAMPLE_COLUMNS, "cohort")
    keys = ["hadm_id", "subject_id", "note_id"]
    usable = (cohort.filter(F.col("input_text").isNotNull() & F.col("output_icd_codes").isNotNull())
                    .dropDuplicates(keys))
    if mode == "random":
        order = [md5_hex(F.concat(F.lit(f"{seed}:"), F.col("hadm_id").cast("string"))), *keys]
    elif mode == "ordered":
        order = list(keys)
    else:
        raise ValueError(f"unknown sample mode {mode!r}")
    usable = usable.withColumn("_o", F.struct(*[F.col(c) if isinstance(c, str) else c for c in order]))
    top = usable.orderBy("_o").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("_o")).cast("int").alias("sample_rank"),
        "hadm_id", "note_id", "input_text", "output_icd_codes")


def pending_predictions(sample: DataFrame, outputs: DataFrame,
                        methods: Sequence[str], variants: Sequence[str]) -> DataFrame:
    """Sampled cases still lacking an ok stored prediction per method and variant."""
    combos = F.array(*[F.struct(F.lit(m).alias("method"), F.lit(v).alias("variant"))
                       for m in methods for v in variants])
    wanted = sample.select(F.col("hadm_id").cast("string").alias("case_id"), "sample_rank",
                           F.explode(combos).alias("mv")).select(
        "mv.method", "mv.variant", "case_id", "sample_rank")
    done = (outputs.filter((F.col("status") == "ok") & F.col("method").startswith("icd_"))
            .select("method", "variant", "case_id").distinct())
    return wanted.join(done, ["method", "variant", "case_id"], "left_anti")


def compare_methods(code_scores: DataFrame, offense_scores: DataFrame) -> DataFrame:
    """Every two methods of a domain on the cases that both answered: means, wins and ties.

    A case's score for a method is the mean over all its runs and variants.
    Sentencing rows without a target don't count.
    """
    scores = code_scores.select(F.lit("icd").alias("domain"), "method", "case_id", F.col("f1").alias("score")).unionByName(
        offense_scores.filter("target is not null").select(F.lit("legal").alias("domain"), "method", "case_id",
                                                          F.col("match").cast("double").alias("score")))
    cases = scores.groupBy("domain", "case_id", "method").agg(F.avg("score").alias("score"))
    a, b = (cases.select("domain", "case_id", F.col("method").alias(f"method_{side}"), F.col("score").alias(side)) for side in "ab")
    lead = F.col("a") - F.col("b")
    return (a.join(b, ["domain", "case_id"]).filter("method_a < method_b").groupBy("domain", "method_a", "method_b")
            .agg(F.count("*").alias("n_cases"), F.avg("a").alias("mean_a"), F.avg("b").alias("mean_b"), F.count_if(lead > 1e-9).alias("wins_a"),
                 F.count_if(lead < -1e-9).alias("wins_b"), F.count_if(F.abs(lead) <= 1e-9).alias("ties")))


def answer_cost(code_scores: DataFrame, offense_scores: DataFrame, usage: DataFrame) -> DataFrame:
    """What the answers of each method and variant cost: time, tokens and tool calls beside their score.

    Both scores also have ``trace_id`` and ``runtime_ms``; ``usage`` has one ``trace_id, input_tokens, output_tokens,
    tool_calls`` per trace.  Every answer bears the whole cost of its trace.  Answers without a known trace count for
    score and time only; sentencing rows without a target don't count.  ``tokens_per_point`` divides all tokens of the traced answers by
    the sum of their scores.
    """
    kept = ["method", "variant", "trace_id", "runtime_ms"]
    scores = code_scores.select(*kept, F.col("f1").alias("score")).unionByName(
        offense_scores.filter("target is not null").select(*kept, F.coalesce(F.col("match").cast("double"), F.lit(0.0)).alias("score")))
    rows = scores.join(usage.withColumn("known", F.lit(True)), "trace_id", "left")
    points = F.sum(F.when(F.col("known"), F.col("score")))
    return rows.groupBy("method", "variant").agg(
        F.count("*").alias("answers"), F.count("known").alias("traced"), F.avg("score").alias("mean_score"),
        F.avg(F.col("runtime_ms") / 1000).alias("mean_seconds"), F.avg("input_tokens").alias("mean_input_tokens"),
        F.avg("output_tokens").alias("mean_output_tokens"), F.avg("tool_calls").alias("mean_tool_calls"),
        F.when(points > 0, F.sum(F.col("input_tokens") + F.col("output_tokens")) / points).alias("tokens_per_point"))


def score_rankings(rankings: DataFrame, relevant: DataFrame) -> DataFrame:
    """``method, queries, hit_rate, recall, mrr`` of ranked hits against the items that each query should find.

    ``rankings`` has ``method, query_id, rank, item``, ``relevant`` distinct ``query_id, item``.  Queries without a
    relevant item are left out; those without hits count as misses for every method.
    """
    wanted = relevant.groupBy("query_id").agg(F.count("*").alias("n"))
    found = (rankings.join(relevant, ["query_id", "item"]).groupBy("method", "query_id")
             .agg(F.countDistinct("item").alias("found"), F.min("rank").alias("first")))
    methods = F.array(*[F.lit(r.method) for r in rankings.select("method").distinct().collect()]).cast("array<string>")
    every = wanted.withColumn("method", F.explode(methods))
    return every.join(found, ["method", "query_id"], "left").groupBy("method").agg(
        F.count("*").alias("queries"), F.avg(F.col("found").isNotNull().cast("int")).alias("hit_rate"),
        F.avg(F.coalesce(F.col("found") / F.col("n"), F.lit(0.0))).alias("recall"), F.avg(F.coalesce(1 / F.col("first"), F.lit(0.0))).alias("mrr"))
