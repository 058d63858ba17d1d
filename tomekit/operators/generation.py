"""Generation of review artifacts: two model stages per docket, joined into complete artifact and final dataset rows.

Answers go to an append-only log.  A task adds the answers of its few dockets as soon as it ends, so a run that is
stopped in the middle repeats no docket that had been finished.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomekit.functions.text import parse_json, strip_ws
from tomekit.operators import inference as I
from tomekit.operators.review import gate_artifacts

LOG_SCHEMA = "docket_id string, stage int, review_version int, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in I.PREDICTION_SCHEMA if f.name != "request_id")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """All answers in the log, those of runs that were stopped included; empty before the first run."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def answers(log: DataFrame, stage: int, version: int) -> DataFrame:
    """``docket_id, answer, error``: one good answer per docket if it has any, else one of its errors."""
    good = F.col("status") == "ok"
    return (log.filter((F.col("stage") == stage) & (F.col("review_version") == version)).groupBy("docket_id")
            .agg(F.min(F.when(good, F.col("raw_output"))).alias("answer"), F.min(F.when(~good, F.col("error"))).alias("error"))
            .withColumn("error", F.when(F.col("answer").isNull(), F.col("error"))))


def log_stage(requests: DataFrame, path: str, stage: int, version: int, model: Callable[[dict], str], attempts: int,
              columns: tuple[str, ...], dockets_per_task: int, **calls) -> None:
    """Call ``model`` for the dockets of ``requests`` without a good answer in the log, and append the answers."""
    log = read_log(requests.sparkSession, path)
    todo = requests.join(answers(log, stage, version).filter("answer is not null"), "docket_id", "left_anti")
    todo = todo.select(F.col("docket_id").alias("request_id"), *columns).checkpoint(eager=True)
    tasks = -(-todo.count() // dockets_per_task)
    if not tasks:
        return
    answered = I.predict(todo.repartition(tasks), model, attempts, columns, **calls)
    # This way of committing moves the files of each task when it ends, not all of them when the whole job does.
    (answered.withColumnRenamed("request_id", "docket_id").withColumns({"stage": F.lit(stage), "review_version": F.lit(version)})
     .write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path))


def annotate(bundles: DataFrame, path: str, version: int, stage_one: Callable[[dict], str], stage_two: Callable[[dict], str],
             attempts: int = 3, dockets_per_task: int = 8, known: DataFrame | None = None, **calls) -> DataFrame:
    """``docket_id, first, second, error``: both stages' answers for every docket of ``bundles`` (``docket_id, summary``).

    ``known`` (``docket_id, artifact_json``) holds first-stage answers that need no call.  The second stage runs where the
    first succeeded and receives its answer as ``stage1``.  ``error`` is the first one that a docket met.
    """
    bundles = bundles.checkpoint(eager=True)
    given = known if known is not None else bundles.sparkSession.createDataFrame([], "docket_id string, artifact_json string")
    given = given.select("docket_id", "artifact_json").checkpoint(eager=True)
    log_stage(bundles.join(given, "docket_id", "left_anti"), path, 1, version, stage_one, attempts, ("docket_id", "summary"), dockets_per_task, **calls)
    first = (bundles.join(answers(read_log(bundles.sparkSession, path), 1, version), "docket_id", "left").join(given, "docket_id", "left")
             .select("docket_id", "summary", F.coalesce("artifact_json", "answer").alias("stage1"), "error"))
    log_stage(first.filter("stage1 is not null"), path, 2, version, stage_two, attempts, ("docket_id", "summary", "stage1"), dockets_per_task, **calls)
    second = answers(read_log(bundles.sparkSession, path), 2, version).withColumnRenamed("error", "error2")
    return first.join(second, "docket_id", "left").select(
        "docket_id", F.col("stage1").alias("first"), F.col("answer").alias("second"),
        F.when(F.col("stage1").isNull(), F.col("error")).otherwise(F.col("error2")).alias("error"))


def _is_object(json: Column) -> Column:
    return F.coalesce(F.schema_of_variant(parse_json(json)).startswith("OBJECT"), F.lit(False))


def own_years(sources: DataFrame) -> DataFrame:
    """``docket_id, own_year``: the year of each docket whose sources agree on one."""
    return (sources.filter("year is not null").groupBy(strip_ws(F.col("docket_id").cast("string")).alias("docket_id"))
            .agg(F.min("year").alias("own_year"), F.max("year").alias("last")).filter("own_year = last").drop("last"))


def complete_rows(staged: DataFrame, sources: DataFrame) -> DataFrame:
    """Both stages of each docket as one complete artifact row with its final dataset row.

    ``staged`` has ``docket_id``, ``first`` (the first stage's JSON), ``second`` (JSON with ``case_facts``) and
    ``guideline_year``, the year that a docket has unless its ``sources`` agree on one.  Status, label, total and counts
    come from the joined JSON.  ``error`` is ``stage_one`` or ``stage_two`` for a docket that lacks that stage; then all
    else is null.  The last two columns are null for an artifact that may not enter the final dataset.
    """
    one, two = _is_object(F.col("first")), F.size(F.try_variant_get(parse_json("second"), "$.case_facts", "array<variant>")) > 0
    error = F.when(~one, "stage_one").when(~F.coalesce(two, F.lit(False)), "stage_two")
    rows = (staged.join(own_years(sources), "docket_id", "left").withColumn("error", error)
            .withColumn("artifact_json", F.when(F.col("error").isNull(), I.replace_case_facts(F.col("first"), F.col("second"))))
            .withColumn("doc", parse_json("artifact_json")).checkpoint(eager=True))
    count = lambda name: F.when(F.col("error").isNull(), F.coalesce(F.nullif(F.size(F.try_variant_get("doc", f"$.{name}", "array<variant>")), F.lit(-1)), F.lit(0)))
    whole = rows.select(
        "docket_id", "error", F.when(F.col("error").isNull(), F.coalesce("own_year", "guideline_year")).cast("int").alias("guideline_year"),
        F.try_variant_get("doc", "$.docket_support_status", "string").alias("docket_support_status"),
        F.try_variant_get("doc", "$.queue_label", "string").alias("queue_label"),
        F.try_variant_get("doc", "$.final_total_offense_level", "int").alias("final_total_offense_level"),
        count("selected_documents").alias("selected_document_count"), count("offense_level_steps").alias("offense_level_step_count"),
        count("case_facts").alias("case_facts_count"), "artifact_json")
    gated = gate_artifacts(as_artifacts(whole, 0, "", "")).select("docket_id", "input_case_facts_text", "ground_truth_offense_level")
    return whole.join(gated, "docket_id", "left")


def as_artifacts(rows: DataFrame, version: int, run: str, time: str) -> DataFrame:
    """The complete rows without an error in the columns of the artifact table."""
    return rows.filter("error is null").select(
        "docket_id", F.lit(time).alias("generated_at_utc"), F.lit(time).alias("updated_at_utc"), "guideline_year", "docket_support_status",
        "queue_label", "final_total_offense_level", "selected_document_count", "offense_level_step_count", "case_facts_count",
        F.lit(version).alias("review_version"), F.lit(run).alias("source_run_id"), "artifact_json")


def stored_stages(artifacts: DataFrame, evidence: DataFrame) -> DataFrame:
    """Both stages from stored tables: each docket's newest readable artifact, and its facts with their evidence in order."""
    docket = strip_ws("docket_id").alias("docket_id")
    order = ["generated_at_utc", "updated_at_utc", "source_run_id", "artifact_json"]
    readable = F.when(_is_object(F.col("artifact_json")), F.struct(*order))
    first = artifacts.groupBy(docket).agg(F.max_by(F.struct("artifact_json", "guideline_year"), readable).alias("a"))
    fact = F.struct("fact", "source_document", "evidence_excerpt", "support_strength")
    second = evidence.groupBy(docket).agg(F.array_sort(F.collect_list(F.struct("fact_id", fact.alias("f")))).alias("facts"))
    facts = F.to_json(F.struct(F.col("facts.f").alias("case_facts")), {"ignoreNullFields": "false"})
    return first.join(second, "docket_id", "left").select("docket_id", F.col("a.artifact_json").alias("first"), "a.guideline_year",
                                                         F.when(F.col("facts").isNotNull(), facts).alias("second"))
