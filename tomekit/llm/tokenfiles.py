"""Token-id files: whole texts as compressed ids in document order, and the way back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tomekit.llm.coder import decode, encode
from tomekit.llm.tokens import encoder

#: Ids after which a frame is closed; a longer document has a frame of its own.
FRAME_IDS = 1 << 23
#: Bytes of text that are encoded together: words that come up again among them are looked up once.
TEXT_BYTES = 1 << 22
_FRAMES = "part int, frame int, n_ids long, doc_ids array<long>, lengths array<long>, ids binary"


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts whose texts begin within the same ``TEXT_BYTES``."""
    size = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff((np.cumsum(size) - size) // TEXT_BYTES)) + 1
    bounds = np.unique([0, *cuts, len(batch)]).tolist()
    for start, end in zip(bounds, bounds[1:]):
        yield batch.slice(start, end - start)


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> None:
    """Write the ids of every text, each with ``end_id`` last, to a new folder ``path`` in ascending order of ids.

    ``tokenizer`` is the text of a tokenizer file.  The folder holds Parquet rows of one frame each (see ``coder``),
    with the documents in it and their lengths.  Null and empty texts hold the end id alone; document ids must be
    unique and not null.  Documents are dealt out by ranges of ids, so a hot source or a group of copies is no burden.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = int(end_id).to_bytes(4, "little")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        held: list[tuple[int, bytes]] = []
        size = 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(i for _, i in held), "<u4")
            row = [[part], [number], [len(ids)], [[d for d, _ in held]], [[len(i) // 4 for _, i in held]], [encode(ids)]]
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(row, kinds)],
                                              ["part", "frame", "n_ids", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for some in _portions(batch):
                for doc, ids in zip(some.column(0).to_pylist(), encoder(shared.value).encode(some.column(1).to_pylist())):
                    held.append((doc, ids + end))
                    size += len(ids) // 4 + 1
                    if size >= FRAME_IDS:
                        yield close()
                        held, size, number = [], 0, number + 1
        if held:
            yield close()

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col)
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(frames, _FRAMES).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: each document's ids and the number of ids before it in the whole file.

    Only the heads of the frames are read to find where each begins.  A damaged block raises an error.
    """
    stored = spark.read.schema(_FRAMES).parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inner = Window.partitionBy("part").orderBy("frame")
    begins = (stored.select("part", "frame", "n_ids").withColumn("inner", F.sum("n_ids").over(inner) - F.col("n_ids"))
              .join(before, "part").select("part", "frame", (F.col("before") + F.col("inner")).alias("begin")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, docs, lengths, frame in zip(*(batch.column(i) for i in range(4))):
                ids = decode(frame.as_py()).astype("<u4")
                ends = np.cumsum(lengths.values.to_numpy())
                starts = ends - lengths.values.to_numpy()
                for at in range(0, len(ends), 4096):
                    some = slice(at, at + 4096)
                    yield pa.RecordBatch.from_arrays(
                        [docs.values.slice(at, 4096), pa.array(starts[some] + begin.as_py(), pa.int64()),
                         pa.array([ids[a:b].tobytes() for a, b in zip(starts[some], ends[some])], pa.binary())],
                        ["doc_id", "start", "ids"])

    return (stored.join(F.broadcast(begins) if stored.count() <= 1_000_000 else begins, ["part", "frame"])
            .select("begin", "doc_ids", "lengths", "ids").mapInArrow(documents, "doc_id long, start long, ids binary"))
