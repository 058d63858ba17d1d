"""Curation of reviewed dataset releases.

Model-made review artifacts are gated into final dataset rows, reviewers
claim, release and submit decisions, and approved rows are published as a
single-label release.  The stored tables change through batch operators that
compute the next state from the current state plus a batch of changes (an
upsert is an anti-join plus a union), and each new state is written as a new
snapshot rather than updated in place.

Latest-row-per-key choices use ``max_by`` over an ordering struct, which is a
partial aggregate and therefore safe when one key holds many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomekit.functions.text import collapse_ws, is_blank, parse_json, strip_ws
from tomekit.operators.outline import link_citations
from tomekit.sources.tables import require_columns

# Phrases whose presence in a case fact leaks the label (the offense level
# computation) into the dataset input; compared in lower case.
LEAK_PHRASES = [
    "offense level", "guideline range", "guidelines range", "u.s.s.g.",
    "acceptance of responsibility", "criminal history category", "base offense",
    "total offense", "reduction will be appropriate", "enhancement", "tax table",
    "psr computed", "guideline calculation", "guidelines computation",
]

ANONYMOUS_REVIEWER = "anonymous_reviewer"
LEASE_MINUTES = 45

ARTIFACT_COLUMNS = [
    "docket_id", "generated_at_utc", "updated_at_utc", "guideline_year", "docket_support_status",
    "queue_label", "final_total_offense_level", "selected_document_count",
    "offense_level_step_count", "case_facts_count", "review_version", "source_run_id", "artifact_json",
]
REVIEW_COLUMNS = [
    "docket_id", "reviewer_name", "claim_status", "claim_token", "claimed_at_utc", "updated_at_utc",
    "review_version", "review_decision", "review_notes", "verification_json",
]
FINAL_COLUMNS = [
    "docket_id", "generated_at_utc", "updated_at_utc", "guideline_year", "docket_support_status",
    "queue_label", "approved", "review_decision", "reviewed_at_utc", "approved_by",
    "input_case_facts_json", "input_case_facts_text", "input_case_fact_count",
    "ground_truth_offense_level", "review_version", "source_run_id",
]
APPROVAL_COLUMNS = ["approved", "review_decision", "reviewed_at_utc", "approved_by"]

def version_of(c="review_version") -> Column:
    """A null review version counts as version 0."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))


def lower_trim(c) -> Column:
    return F.lower(strip_ws(c))


# --------------------------------------------------------------------------- artifacts

def parsed_artifacts(artifacts: DataFrame) -> DataFrame:
    """Distinct artifact rows whose JSON is an object, with ``doc`` (variant),
    ``docket`` (trimmed id) and ``version`` (null as 0)."""
    require_columns(artifacts, ARTIFACT_COLUMNS, "review_artifacts")
    doc = parse_json("artifact_json")
    return (artifacts.distinct()
            .withColumn("doc", doc)
            .filter(F.coalesce(F.schema_of_variant("doc").startswith("OBJECT"), F.lit(False)))
            .withColumn("docket", strip_ws("docket_id"))
            .withColumn("version", version_of()))


def sanitized_facts(doc: Column) -> Column:
    """Case facts of an artifact: white space collapsed, blanks and leaking
    facts dropped, then deduplicated case-insensitively keeping the first."""
    items = F.coalesce(F.try_variant_get(doc, "$.case_facts", "array<variant>"),
                       F.array().cast(T.ArrayType(T.VariantType())))
    texts = F.transform(items, lambda f: F.coalesce(
        collapse_ws(F.try_variant_get(f, "$.fact", "string")), F.lit("")))
    phrases = F.array(*[F.lit(p) for p in LEAK_PHRASES])
    kept = F.filter(texts, lambda t: (t != "") & ~F.exists(phrases, lambda p: F.lower(t).contains(p)))
    return F.filter(kept, lambda t, i: F.array_position(F.transform(kept, lambda u: F.lower(u)),
                                                          F.lower(t)) == i + 1)


def sanitize_case_facts(artifacts: DataFrame) -> DataFrame:
    """``docket_id, version, source_run_id, facts, n_facts`` per artifact row."""
    return (parsed_artifacts(artifacts)
            .select(F.col("docket").alias("docket_id"), "version", "source_run_id",
                    sanitized_facts(F.col("doc")).alias("facts"))
            .withColumn("n_facts", F.size("facts").cast("int")))


def _facts_json(facts: Column) -> Column:
    """A JSON list of strings with ``", "`` separators."""
    return F.regexp_replace(F.to_json(facts), '","', '", "')


def gate_artifacts(artifacts: DataFrame) -> DataFrame:
    """Final dataset rows for artifacts that are supported, have no weakly
    supported step included in the total, have a total and keep a fact."""
    staged = parsed_artifacts(artifacts).withColumn("facts", sanitized_facts(F.col("doc")))
    doc = F.col("doc")
    steps = F.coalesce(F.try_variant_get(doc, "$.offense_level_steps", "array<variant>"),
                       F.array().cast(T.ArrayType(T.VariantType())))
    weak_included = F.exists(steps, lambda s: F.coalesce(
        F.try_variant_get(s, "$.included_in_total_offense_level", "boolean"), F.lit(False))
        & (lower_trim(F.try_variant_get(s, "$.support_strength", "string")) == "weak"))
    status = F.try_variant_get(doc, "$.docket_support_status", "string")
    total = F.try_variant_get(doc, "$.final_total_offense_level", "int")
    passing = staged.filter(
        (F.coalesce(lower_trim(status), F.lit("")) == "supported") & ~weak_included
        & total.isNotNull() & (F.size("facts") > 0))
    return passing.select(
        F.col("docket").alias("docket_id"), F.col("version").alias("review_version"),
        "generated_at_utc", "updated_at_utc", "guideline_year",
        F.coalesce(status, F.lit("")).alias("docket_support_status"), "queue_label",
        _facts_json(F.col("facts")).alias("input_case_facts_json"),
        F.array_join(F.transform("facts", lambda f: F.concat(F.lit("- "), f)), "\n")
        .alias("input_case_facts_text"),
        F.size("facts").cast("int").alias("input_case_fact_count"),
        total.alias("ground_truth_offense_level"),
        F.lit(None).cast("boolean").alias("approved"),
        F.lit(None).cast("string").alias("review_decision"),
        F.lit(None).cast("string").alias("reviewed_at_utc"),
        F.lit(None).cast("string").alias("approved_by"),
        "source_run_id",
    )


def artifact_records(artifacts: DataFrame) -> DataFrame:
    """Artifact JSON projected to table columns, flagging stored values that
    disagree with it."""
    require_columns(artifacts, ARTIFACT_COLUMNS, "review_artifacts")
    doc = parse_json("artifact_json")
    rows = artifacts.distinct().withColumn("doc", doc).withColumn(
        "json_ok", F.coalesce(F.schema_of_variant("doc").startswith("OBJECT"), F.lit(False)))

    def count(path: str) -> Column:
        items = F.try_variant_get("doc", path, "array<variant>")
        return F.when(F.col("json_ok"), F.when(items.isNotNull(), F.size(items)).otherwise(0).cast("int"))

    out = rows.select(
        "docket_id", "review_version", "source_run_id", "json_ok",
        "docket_support_status", "final_total_offense_level", "selected_document_count",
        "offense_level_step_count", "case_facts_count",
        F.when(F.col("json_ok"), F.try_variant_get("doc", "$.docket_support_status", "string")).alias("status"),
        F.when(F.col("json_ok"), F.try_variant_get("doc", "$.final_total_offense_level", "int")).alias("total"),
        count("$.selected_documents").alias("n_documents"),
        count("$.offense_level_steps").alias("n_steps"),
        count("$.case_facts").alias("n_facts"),
    )
    same = (F.col("json_ok")
            & F.col("docket_support_status").eqNullSafe(F.col("status"))
            & F.col("final_total_offense_level").eqNullSafe(F.col("total"))
            & F.col("selected_document_count").eqNullSafe(F.col("n_documents"))
            & F.col("offense_level_step_count").eqNullSafe(F.col("n_steps"))
            & F.col("case_facts_count").eqNullSafe(F.col("n_facts")))
    return out.select("docket_id", "review_version", "source_run_id", "json_ok", "status", "total",
                      "n_documents", "n_steps", "n_facts", same.alias("consistent"))


def review_cards(artifacts: DataFrame, sections: DataFrame) -> DataFrame:
    """One row per offense-level step: its claim, the guideline text it cites, and the sum of the steps so far.

    ``sections`` are guideline sections; each reference is read in the artifact's ``guideline_year``.  ``adds_up`` says
    whether all included steps make the artifact's total (null without one).
    """
    step = lambda s, name, kind: F.try_variant_get(s, f"$.{name}", kind)
    items = F.transform(F.try_variant_get("doc", "$.offense_level_steps", "array<variant>"), lambda s: F.struct(
        step(s, "step_name", "string").alias("step_name"), step(s, "claim", "string").alias("claim"), step(s, "proposed_adjustment", "int").alias("adjustment"),
        F.coalesce(step(s, "included_in_total_offense_level", "boolean"), F.lit(False)).alias("included"),
        F.coalesce(step(s, "guideline_reference", "string"), F.lit("")).alias("reference")))
    total = lambda steps: F.aggregate(steps, F.lit(0), lambda a, s: a + F.when(s["included"], F.coalesce(s["adjustment"], F.lit(0))).otherwise(0))
    rows = (parsed_artifacts(artifacts).withColumn("steps", items)
            .withColumn("adds_up", total(F.col("steps")) == F.try_variant_get("doc", "$.final_total_offense_level", "int"))
            .select(F.col("docket").alias("docket_id"), F.col("version").alias("review_version"), "source_run_id", "guideline_year", "steps", "adds_up",
                    F.posexplode("steps").alias("place", "s"))
            .withColumn("running_total", total(F.slice("steps", F.lit(1), F.col("place") + 1))))
    # Equal references of one edition are resolved once.
    asked = rows.select("guideline_year", "s.reference").distinct()
    texts = asked.select(F.concat_ws("|", F.coalesce(F.col("guideline_year").cast("string"), F.lit("")), "reference").alias("text_id"),
                         F.col("guideline_year").alias("edition"), F.col("reference").alias("text"))
    linked = link_citations(texts, sections).select("text_id", F.col("section").alias("citation"), F.col("status").alias("guideline_status"), F.col("excerpt").alias("guideline_text"))
    key = F.concat_ws("|", F.coalesce(F.col("guideline_year").cast("string"), F.lit("")), "s.reference")
    return rows.withColumn("text_id", key).join(linked, "text_id").select(
        "docket_id", "review_version", "source_run_id", (F.col("place") + 1).cast("int").alias("step_no"), "s.step_name", "s.claim", "s.adjustment",
        "s.included", "citation", "guideline_status", "guideline_text", "running_total", "adds_up")


# --------------------------------------------------------------------------- upserts

def align_to_schema(df: DataFrame, target: DataFrame) -> DataFrame:
    """Add the target's missing columns as nulls and cast to its column order and types."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.schema.fields])


def upsert(target: DataFrame, source: DataFrame, key: Sequence[Column], latest: Sequence[Column]) -> DataFrame:
    """Replace target rows whose key has a source row; insert new source keys once.

    ``key`` are key expressions evaluated on either side; within the source one
    row per key survives: the greatest under ``latest``.  Applying the same
    source twice gives the same result.
    """
    source = align_to_schema(source, target)
    key_cols = [k.alias(f"_k{i}") for i, k in enumerate(key)]
    knames = [f"_k{i}" for i in range(len(key))]
    src = (source.select(*key_cols, F.struct(*source.columns).alias("_row"), F.struct(*latest).alias("_o"))
           .groupBy(*knames).agg(F.max_by("_row", "_o").alias("_row")))
    tgt = target.select(*key_cols, F.struct(*target.columns).alias("_old"))
    merged = tgt.join(src, knames, "left").select(F.coalesce("_row", "_old").alias("_r"))
    inserted = src.join(tgt.select(*knames).distinct(), knames, "left_anti").select(F.col("_row").alias("_r"))
    return merged.unionByName(inserted).select("_r.*")


def upsert_artifacts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge artifacts by (trimmed docket, version with null as 0)."""
    key = [strip_ws("docket_id"), version_of()]
    return upsert(target, source, key, [F.col("updated_at_utc"), F.col("source_run_id")])


# --------------------------------------------------------------------------- reviews

def review_queue(artifacts: DataFrame, reviews: DataFrame, version: int = 1) -> DataFrame:
    """Supported artifacts with a total at ``version``, each with this version's
    review or else the best completed review carried from another version."""
    require_columns(reviews, REVIEW_COLUMNS, "review_state")
    arts = (artifacts.distinct()
            .filter((version_of() == version) & (lower_trim("docket_support_status") == "supported")
                    & F.col("final_total_offense_level").isNotNull()))
    same = version_of() == version
    completed = F.coalesce(lower_trim("claim_status") == "completed", F.lit(False))
    candidates = reviews.filter(same | completed)
    # Same-version reviews first (newest update wins); then the highest other version.
    priority = F.struct(same.alias("same"), F.when(same, F.lit(0)).otherwise(version_of()).alias("v"),
                        F.col("updated_at_utc").alias("u"))
    best = candidates.groupBy("docket_id").agg(
        F.max_by(F.struct(*REVIEW_COLUMNS), priority).alias("rv"))
    joined = arts.join(best, "docket_id", "left")
    rv = F.col("rv")
    return joined.select(
        "docket_id", "source_run_id", "final_total_offense_level",
        rv["reviewer_name"].alias("reviewer_name"), rv["claim_status"].alias("claim_status"),
        rv["claim_token"].alias("claim_token"), rv["claimed_at_utc"].alias("claimed_at_utc"),
        rv["review_decision"].alias("review_decision"),
        rv["review_version"].alias("review_source_version"),
        (rv.isNotNull() & (F.coalesce(rv["review_version"], F.lit(0)) != version)).alias("carried_forward"),
    )


def iso_timestamp(c) -> Column:
    """Parse an ISO-8601 text; a missing offset means UTC; bad text gives null."""
    s = strip_ws(c)
    return F.coalesce(
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")),
    )


def assign_claims(queue: DataFrame, reviewers: DataFrame, now: str,
                  ttl_minutes: int = LEASE_MINUTES) -> DataFrame:
    """Round-robin assignment of eligible queue rows to reviewers at ``now``.

    A row is eligible unless completed; it must be unclaimed, not in the
    ``claimed`` state, or held by a stale claim (missing or bad time, or
    strictly older than the lease).  Rows are ordered by the SHA-256 of the
    docket id; row k goes to reviewer ``(k - 1) mod R + 1`` in name order.
    ``reviewers`` has ``reviewer_name`` and ``claim_token``.
    """
    from tomekit.functions.ranking import global_rank

    now_ts = F.to_timestamp(F.lit(now))
    claimed_at = iso_timestamp("claimed_at_utc")
    stale = claimed_at.isNull() | (claimed_at < now_ts - F.expr(f"INTERVAL {ttl_minutes} MINUTES"))
    eligible = queue.filter(
        ~F.coalesce(F.col("claim_status") == "completed", F.lit(False))
        & (F.col("reviewer_name").isNull() | (F.col("reviewer_name") == "")
           | ~F.coalesce(F.col("claim_status") == "claimed", F.lit(False)) | stale))
    ranked = global_rank(eligible.select("docket_id"),
                         [F.sha2(F.encode("docket_id", "UTF-8"), 256), F.col("docket_id")], "k")
    team = reviewers.select("reviewer_name", "claim_token").distinct()
    size = team.count()
    if size == 0:
        raise ValueError("no reviewers to assign claims to")
    team = team.withColumn("slot", (F.row_number().over(Window.orderBy("reviewer_name")) - 1).cast("int"))
    return (ranked.withColumn("slot", ((F.col("k") - 1) % size).cast("int"))
            .join(team, "slot")
            .select("docket_id", "reviewer_name", "claim_token",
                    now_ts.alias("claimed_at_utc"), F.lit("claimed").alias("claim_status")))


def reviewer_tokens(reviews: DataFrame) -> DataFrame:
    """Distinct non-null reviewer names with token ``tok-<lower name, no spaces>``."""
    return (reviews.select("reviewer_name").filter(F.col("reviewer_name").isNotNull()).distinct()
            .withColumn("claim_token", F.concat(F.lit("tok-"),
                                                F.regexp_replace(F.lower("reviewer_name"), " ", ""))))


REVIEW_STATE_FIELDS = ["claim_status", "reviewer_name", "claim_token", "claimed_at",
                       "review_decision", "review_notes", "updated_at"]


def replay_events(events: DataFrame, lease_minutes: int = LEASE_MINUTES) -> DataFrame:
    """Current review state per (docket, version) from claim, release and submit events.

    Events apply in ``event_time`` then ``event_id`` order.  A submit always
    applies and sets every field, so a key's state after its last submit is
    that submit: claims and releases cannot touch a completed review.  Keys
    with a submit therefore reduce to a ``max_by`` (a partial aggregate); only
    keys without one replay their claims and releases in order.
    """
    ev = (events.dropDuplicates(["event_id"])
          .select("docket_id", "review_version", "event_id", "event_type", "claim_token",
                  "reviewer_name", F.col("event_time").cast("timestamp").alias("t"),
                  "review_decision", "review_notes"))
    keys = ["docket_id", "review_version"]
    submits = (ev.filter(F.col("event_type") == "submit")
               .groupBy(*keys)
               .agg(F.max_by(F.struct("t", "claim_token", "reviewer_name", "review_decision", "review_notes"),
                             F.struct("t", "event_id")).alias("s")))
    done = submits.select(
        *keys, F.lit("completed").alias("claim_status"), F.col("s.reviewer_name").alias("reviewer_name"),
        F.col("s.claim_token").alias("claim_token"), F.col("s.t").alias("claimed_at"),
        F.col("s.review_decision").alias("review_decision"), F.col("s.review_notes").alias("review_notes"),
        F.col("s.t").alias("updated_at"))
    open_keys = ev.join(submits.select(*keys), keys, "left_anti").filter(
        F.col("event_type").isin("claim", "release"))
    seq = open_keys.groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.struct("t", "event_id", "event_type", "claim_token", "reviewer_name"))).alias("evs"))
    null_ts = F.lit(None).cast("timestamp")
    null_s = F.lit(None).cast("string")
    init = F.struct(F.lit("available").alias("status"), null_s.alias("token"), null_s.alias("reviewer"),
                    null_ts.alias("claimed_at"), null_ts.alias("updated_at"))
    lease = F.expr(f"INTERVAL {lease_minutes} MINUTES")

    def step(acc, e):
        held_by_other = ((acc["status"] == "claimed") & (acc["token"] != e["claim_token"])
                         & (acc["claimed_at"] + lease > e["t"]))
        blocked = F.coalesce(held_by_other, F.lit(False))
        claimed = F.struct(F.lit("claimed").alias("status"), e["claim_token"].alias("token"),
                           e["reviewer_name"].alias("reviewer"), e["t"].alias("claimed_at"),
                           e["t"].alias("updated_at"))
        released = F.struct(F.lit("available").alias("status"), null_s.alias("token"), null_s.alias("reviewer"),
                            null_ts.alias("claimed_at"), e["t"].alias("updated_at"))
        return (F.when(blocked, acc)
                .when(e["event_type"] == "claim", claimed)
                .otherwise(released))

    replayed = seq.select(*keys, F.aggregate("evs", init, step).alias("st"))
    live = replayed.select(
        *keys, F.col("st.status").alias("claim_status"), F.col("st.reviewer").alias("reviewer_name"),
        F.col("st.token").alias("claim_token"), F.col("st.claimed_at").alias("claimed_at"),
        null_s.alias("review_decision"), null_s.alias("review_notes"),
        F.col("st.updated_at").alias("updated_at"))
    return done.unionByName(live)


# --------------------------------------------------------------------------- decisions and release

def latest_decisions(reviews: DataFrame) -> DataFrame:
    """Completed, non-blank decisions per (trimmed docket, version), newest update wins."""
    done = reviews.filter((lower_trim("claim_status") == "completed") & ~is_blank("review_decision"))
    return (done.groupBy(strip_ws("docket_id").alias("docket_id"), version_of().alias("review_version"))
            .agg(F.max_by(F.struct("review_decision", "reviewer_name"), F.col("updated_at_utc")).alias("d")))


def apply_decisions(final: DataFrame, reviews: DataFrame, run_time: str) -> DataFrame:
    """Final rows with their reviewer decision applied; never adds rows."""
    d = latest_decisions(reviews)
    joined = final.join(d, ["docket_id", "review_version"], "left")
    has = F.col("d").isNotNull()
    decision = strip_ws(F.col("d.review_decision"))
    reviewer = F.when(is_blank(F.col("d.reviewer_name")), F.lit(ANONYMOUS_REVIEWER)).otherwise(
        strip_ws(F.col("d.reviewer_name")))
    updates = {
        "approved": F.when(has, F.lower(decision) == "approved").otherwise(F.col("approved")),
        "review_decision": F.when(has, decision).otherwise(F.col("review_decision")),
        "approved_by": F.when(has, reviewer).otherwise(F.col("approved_by")),
        "reviewed_at_utc": F.when(has, F.lit(run_time)).otherwise(F.col("reviewed_at_utc")),
        "updated_at_utc": F.when(has, F.lit(run_time)).otherwise(F.col("updated_at_utc")),
    }
    return joined.select(*[updates[c].alias(c) if c in updates else F.col(c) for c in final.columns])


def approved_dockets(reviews: DataFrame) -> DataFrame:
    """Distinct trimmed docket ids with a completed approval at any version."""
    return (reviews.filter(~is_blank("docket_id") & (lower_trim("claim_status") == "completed")
                           & (lower_trim("review_decision") == "approved"))
            .select(strip_ws("docket_id").alias("docket_id")).distinct())


def usable_final_rows(final: DataFrame, approved: DataFrame) -> DataFrame:
    return (final.join(approved, "docket_id", "left_semi")
            .filter(~is_blank("input_case_facts_text") & F.col("ground_truth_offense_level").isNotNull()))


def publish_release(final: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per approved docket, the newest usable final row as ``docket_id, input, output``.

    Newest: review version, reviewed, updated and generated times, run id, all
    descending with nulls last (``max_by`` treats nulls as smallest).
    """
    require_columns(final, FINAL_COLUMNS, "final table")
    require_columns(reviews, REVIEW_COLUMNS, "review table")
    usable = usable_final_rows(final, approved_dockets(reviews))
    order = F.struct("review_version", "reviewed_at_utc", "updated_at_utc", "generated_at_utc", "source_run_id")
    return (usable.groupBy("docket_id")
            .agg(F.max_by(F.struct("input_case_facts_text", "ground_truth_offense_level"), order).alias("r"))
            .select("docket_id", F.col("r.input_case_facts_text").alias("input"),
                    F.col("r.ground_truth_offense_level").cast("int").alias("output")))


def audit_release(final: DataFrame, reviews: DataFrame) -> DataFrame:
    """Counts of approved, usable, duplicate and published rows, and the
    approved dockets lacking a usable row (sorted)."""
    approved = approved_dockets(reviews)
    usable = usable_final_rows(final, approved)
    per_docket = usable.groupBy("docket_id").agg(F.count("*").alias("n"))
    flags = approved.join(per_docket, "docket_id", "left")
    return flags.agg(
        F.count("*").alias("approved_dockets"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("usable_rows"),
        F.count("n").alias("usable_dockets"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count("n")).cast("bigint").alias("duplicate_rows"),
        F.count("n").alias("final_rows"),
        F.sort_array(F.collect_list(F.when(F.col("n").isNull(), F.col("docket_id")))).alias("missing_dockets"),
    )


def decide_final_rows(final: DataFrame, state: DataFrame) -> DataFrame:
    """Distinct final rows with the decision of their own docket and version: ``approved, approved_by, reviewed_at``.

    ``state`` is the review state that ``replay_events`` gives.  Only completed
    reviews with a decision count; other rows have nulls.
    """
    decided = state.filter((lower_trim("claim_status") == "completed") & ~is_blank("review_decision")).select(
        "docket_id", "review_version", (lower_trim("review_decision") == "approved").alias("approved"),
        F.when(is_blank("reviewer_name"), F.lit(ANONYMOUS_REVIEWER)).otherwise(strip_ws("reviewer_name")).alias("approved_by"),
        F.col("updated_at").alias("reviewed_at"))
    kept = [c for c in final.columns if c not in (*APPROVAL_COLUMNS, "reviewed_at")]
    return final.select(*kept).distinct().join(decided, ["docket_id", "review_version"], "left")


def release_of_reviewed(final: DataFrame, state: DataFrame) -> DataFrame:
    """One row per docket approved at any version: its newest final row, or nulls for a docket without one.

    ``final`` comes from ``decide_final_rows``.  Newest: review version, time of
    the review, updated and generated times, run id, all with nulls last.
    """
    approved = state.filter((lower_trim("claim_status") == "completed") & (lower_trim("review_decision") == "approved")
                            ).select("docket_id").distinct()
    row = F.struct("review_version", F.col("input_case_facts_text").alias("input"),
                   F.col("ground_truth_offense_level").alias("output"), "approved", "approved_by", "reviewed_at")
    order = F.struct("review_version", "reviewed_at", "updated_at_utc", "generated_at_utc", "source_run_id",
                     "input_case_facts_text", "ground_truth_offense_level")
    newest = final.groupBy("docket_id").agg(F.max_by(row, order).alias("newest"))
    return approved.join(newest, "docket_id", "left").select("docket_id", "newest.*")


def upsert_final_preserving(target: DataFrame, source: DataFrame) -> DataFrame:
    """Refresh final rows from newer gated rows, keeping each row's first
    generation time and its approval columns."""
    keys = ["docket_id", "review_version"]
    src = (source.groupBy(*keys).agg(F.max_by(F.struct(*source.columns), F.col("source_run_id")).alias("s")))
    tgt = target.withColumn("_t", F.lit(True))
    joined = tgt.join(src, keys, "left")
    matched = F.col("s").isNotNull()
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in APPROVAL_COLUMNS:
            cols.append(F.col(c))
        elif c == "generated_at_utc":
            cols.append(F.when(matched, F.coalesce(F.col(c), F.col("s")[c])).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(matched, F.col("s")[c]).otherwise(F.col(c)).alias(c))
    updated = joined.select(*cols)
    new = (src.join(target.select(*keys).distinct(), keys, "left_anti").select("s.*")
           .select(*[F.lit(None).cast(target.schema[c].dataType).alias(c) if c in APPROVAL_COLUMNS
                     else F.col(c) for c in target.columns]))
    return updated.unionByName(new)


def copy_approvals(reviews: DataFrame, final: DataFrame, src: int, dst: int) -> DataFrame:
    """Review rows at version ``dst`` copied from completed approvals at ``src``
    for dockets with a final row at ``dst``; provenance goes into the JSON.
    Missing claim and update times and notes are copied as empty text."""
    if src == dst:
        raise ValueError("source and target review versions must differ")
    targets = final.filter(F.col("review_version") == dst).select("docket_id").distinct()
    approvals = (reviews.filter((version_of() == src) & (lower_trim("claim_status") == "completed")
                                & (lower_trim("review_decision") == "approved"))
                 .withColumn("docket_id", strip_ws("docket_id"))
                 .join(targets, "docket_id", "left_semi"))
    best = approvals.groupBy("docket_id").agg(
        F.max_by(F.struct(*[c for c in REVIEW_COLUMNS if c != "docket_id"]), F.col("updated_at_utc")).alias("r"))
    r = F.col("r")
    reviewer = F.when(F.coalesce(r["reviewer_name"], F.lit("")) == "", F.lit(ANONYMOUS_REVIEWER)) \
        .otherwise(r["reviewer_name"])
    return best.select(
        "docket_id", F.lit(dst).cast("int").alias("review_version"), reviewer.alias("reviewer_name"),
        F.lit("completed").alias("claim_status"), F.lit("copied_approval").alias("claim_token"),
        F.coalesce(r["claimed_at_utc"], F.lit("")).alias("claimed_at_utc"),
        F.coalesce(r["updated_at_utc"], F.lit("")).alias("updated_at_utc"),
        F.lit("approved").alias("review_decision"),
        F.coalesce(r["review_notes"], F.lit("")).alias("review_notes"),
        provenance_json(r["verification_json"], src, dst).alias("verification_json"))


def provenance_json(existing: Column, src: int, dst: int) -> Column:
    """Add copy provenance to a JSON object text.

    Blank text starts an empty object; text that is not a JSON object is kept
    under ``copied_from_raw``.  ``copied_from_review_version`` and
    ``review_version`` are set (replacing earlier values of those keys).
    """
    variant_map = T.MapType(T.StringType(), T.VariantType())
    parsed = parse_json(existing)
    is_obj = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    base = (F.when(is_blank(existing), F.create_map().cast(variant_map))
            .when(is_obj, F.try_variant_get(parsed, "$", "map<string,variant>"))
            .otherwise(F.create_map(F.lit("copied_from_raw"), existing.cast("variant"))))
    extra = F.create_map(F.lit("copied_from_review_version"), F.lit(src).cast("variant"),
                         F.lit("review_version"), F.lit(dst).cast("variant"))
    kept = F.map_filter(base, lambda k, v: ~k.isin("copied_from_review_version", "review_version"))
    return F.to_json(F.map_concat(kept, extra))
