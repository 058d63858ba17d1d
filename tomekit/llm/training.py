"""Bounded samples of labelled texts for models that are fitted where the job starts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int, size: int, id_col: str = "doc_id",
                   text_col: str = "text") -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of at most ``rows`` documents and ``size`` bytes, in a fixed random order.

    ``labels`` has ``id_col`` and ``label``; null labels and documents without text are left out.  Texts are whole:
    one that no longer fits is passed over for later ones, and if none fits, the shortest is taken.  The sample is drawn
    by a hash of the id, so it is the same on every run.
    """
    known = labels.select(F.col(id_col).alias("id"), "label").filter("label is not null")
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(rows)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("length(text) > 0")
    sized = found.select("id", F.octet_length("text").alias("n")).join(F.broadcast(drawn), "id")
    lengths = sized.select("id", "n").orderBy(F.xxhash64("id"), "id").toArrow()
    if not len(lengths):
        return pa.array([], pa.string()), np.empty(0, object)
    within = []
    for i, n in zip(lengths["id"].to_pylist(), lengths["n"].to_pylist()):
        if n <= size:
            within.append(i)
            size -= n
    within = within or [lengths["id"][int(np.argmin(lengths["n"].to_numpy()))].as_py()]
    last = drawn.sparkSession.createDataFrame([(i,) for i in within], "id long")
    texts = (found.join(F.broadcast(drawn.join(last, "id")), "id").orderBy(F.xxhash64("id"), "id")
             .select("text", "label").toArrow())
    column = texts["text"].combine_chunks()
    return column, np.array(texts["label"].to_pylist())


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
