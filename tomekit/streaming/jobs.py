"""Structured Streaming versions of the review-state and span-profile jobs.

Both read a folder of Parquet files as a stream, so files that land later are
picked up by the next micro-batch.  Late and repeated rows are handled
without a watermark (nothing is dropped for lateness):

* Review state: Spark's keyed state holds, per (docket, version), the events
  that can still matter.  A micro-batch reads its new events and the held ones
  of the keys it touches, never older input, and writes the changed rows.
* Span profile: spans are deduplicated on ``(trace_id, span_id)`` across
  micro-batches by Spark's streaming deduplication state, and the per-type
  sums are kept by a streaming aggregation.

Every micro-batch writes under ``epoch=<id>`` folders with overwrite, so a
batch replayed after a failure rewrites the same output; the checkpoint holds
source offsets and operator state, so a restart neither loses nor
double-counts input.
"""

from __future__ import annotations

import os

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tomekit.operators import review as R
from tomekit.operators.traces import spans as span_rows

STATE_KEYS = ["docket_id", "review_version"]
HELD_EVENT = ("event_id bigint, event_type string, claim_token string, reviewer_name string, event_micros bigint, "
              "review_decision string, review_notes string")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class HeldEvents(StatefulProcessor):
    """Keeps each key's events and returns those of the touched keys.

    A submit settles a review whatever claims and releases surround it, so
    from the first submit on only the latest one is held.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getListState("held", HELD_EVENT)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        events = {event[0]: tuple(event) for event in self.held.get()}
        for row in rows:
            events.setdefault(row.event_id, tuple(row)[len(STATE_KEYS):])
        submits = [event for event in events.values() if event[1] == "submit"]
        held_row = Row(*STATE_KEYS, *(field.split()[0] for field in HELD_EVENT.split(", ")))
        kept = [max(submits, key=_event_order)] if submits else list(events.values())
        self.held.put(kept)
        for event in kept:
            yield held_row(*key, *event)

    def close(self) -> None:
        pass


def _event_order(event: tuple) -> tuple:
    """By time, then id; events without a time come first."""
    return event[4] is not None, event[4] or 0, event[0]


def _source(spark: SparkSession, folder: str, file_glob: str, max_files: int) -> DataFrame:
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    return (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", max_files).parquet(folder))


def table_files(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """Where a stream finds the table ``name`` under ``root``, as arguments of the jobs here.

    A table is a folder of files or a single file that stands beside other tables.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return {"source_folder": path.toString(), "file_glob": "*"}
    return {"source_folder": root, "file_glob": path.getName()}


def _latest_epoch(spark: SparkSession, folder: str) -> DataFrame | None:
    """The snapshot under the highest ``epoch=`` sub-folder, or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    epochs = [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(path)
              if s.isDirectory() and s.getPath().getName().startswith("epoch=")]
    if not epochs:
        return None
    return spark.read.parquet(f"{folder}/epoch={max(epochs)}")


def run_review_state_stream(spark: SparkSession, source_folder: str, output: str,
                            file_glob: str = "*.parquet", max_files: int = 1,
                            available_now: bool = True):
    """Maintain the review state from a stream of reviewer events.

    Each micro-batch writes the rows it changed to ``<output>/changes``, to be
    upserted by docket and version; its progress and held events are in
    ``<output>/_checkpoint``.  Returns the started query.
    """
    def write_changes(batch: DataFrame, epoch: int) -> None:
        # Kept while it is read several times, so that the keyed state is worked on once.
        events = batch.withColumn("event_time", F.timestamp_micros("event_micros")).persist()
        R.replay_events(events).write.mode("overwrite").parquet(f"{output}/changes/epoch={epoch}")
        events.unpersist()

    events = _source(spark, source_folder, file_glob, max_files).select(
        *STATE_KEYS, "event_id", "event_type", "claim_token", "reviewer_name",
        F.unix_micros(F.col("event_time").cast("timestamp")).alias("event_micros"), "review_decision", "review_notes")
    held = events.groupBy(*STATE_KEYS).transformWithState(
        HeldEvents(), f"docket_id string, review_version int, {HELD_EVENT}", "Update", "None")
    writer = (held.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", f"{output}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _start_with_rocksdb(spark, writer)


def _start_with_rocksdb(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose keyed state needs RocksDB.  A query copies the settings as it starts, so the session gets its own back."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def review_state_result(spark: SparkSession, output: str) -> DataFrame:
    """The current review state: the newest change of every docket and version."""
    if _latest_epoch(spark, f"{output}/changes") is None:
        raise ValueError(f"no review state written under {output}")
    changes = spark.read.parquet(f"{output}/changes")
    newest = F.max_by(F.struct(*R.REVIEW_STATE_FIELDS), "epoch").alias("row")
    return changes.groupBy(*STATE_KEYS).agg(newest).select(*STATE_KEYS, "row.*")


def run_span_profile_stream(spark: SparkSession, source_folder: str, output: str,
                            file_glob: str = "*.parquet", max_files: int = 1,
                            available_now: bool = True):
    """Maintain per-span-type time sums from a stream of trace spans.

    Writes the running totals per span type as ``<output>/totals/epoch=<id>``.
    """
    stream = _source(spark, source_folder, file_glob, max_files)
    sp = span_rows(stream)
    totals = sp.groupBy("span_type").agg(
        F.count("*").alias("n_spans"), F.sum("duration_s").alias("total_s"),
        F.count("duration_s").alias("n_timed"), F.max("duration_s").alias("max_s"),
        F.sum("input_tokens").alias("input_tokens"), F.sum("output_tokens").alias("output_tokens"),
        F.sum(F.when(F.col("parent_span_id").isNull(), F.col("duration_s"))).alias("root_s"))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/totals/epoch={epoch}")

    writer = (totals.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", f"{output}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def span_profile_result(spark: SparkSession, output: str) -> DataFrame:
    """The span-type profile from the latest totals of ``run_span_profile_stream``."""
    totals = _latest_epoch(spark, f"{output}/totals")
    if totals is None:
        raise ValueError(f"no span totals written under {output}")
    all_root_s = totals.select(F.sum("root_s")).scalar()
    return totals.select(
        "span_type", "n_spans", "total_s",
        (F.col("total_s") / F.col("n_timed")).alias("mean_s"), "max_s",
        F.coalesce("input_tokens", F.lit(0)).cast("bigint").alias("input_tokens"),
        F.coalesce("output_tokens", F.lit(0)).cast("bigint").alias("output_tokens"),
        (F.col("total_s") / all_root_s).alias("share"))


def run_folder(base: str, name: str) -> str:
    """A fresh output folder for one run of a streaming job under ``base``."""
    import uuid
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
