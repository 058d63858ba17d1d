"""Packing documents into training sequences of a fixed number of tokens.

Documents above a third of the capacity are matched first: at most two of them fit one sequence, so the longest takes
the longest other one that still fits.  All smaller documents then go, longest first, into the narrowest gap that
holds them.  Only documents longer than a sequence are cut.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomekit.llm.scratch import Scratch
from tomekit.llm.tokens import encoder

#: Pieces matched within one task.  Each group leaves at most a few sequences unfilled.
GROUP_PIECES = 50_000
TEXTS_AT_ONCE = 256


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's token ids with ``end_id`` last, cut if over ``capacity``.

    ``tokenizer`` is the text of a tokenizer file, ``ids`` holds little-endian unsigned 32-bit integers.  Of a
    document that is cut, all pieces but the first are full.  Null texts count as empty and hold the end id alone.
    """
    step = 4 * capacity
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = int(end_id).to_bytes(4, "little")
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), encoder(shared.value).encode(part.column(1).to_pylist())):
                    ids += end
                    cuts = [0, *range(len(ids) % step or step, len(ids) + 1, step)]
                    rows += [(doc, i, a // 4, (b - a) // 4, ids[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece (with a ``length`` up to ``capacity``) its ``sequence_id`` and its ``offset`` there.

    Offsets in a sequence have no gaps.  Pieces are dealt out by hash into groups of about ``GROUP_PIECES``, each
    packed in one task, so repeated lengths or copies never gather.  Other columns stay; keep them narrow.
    """
    scratch = Scratch(pieces.sparkSession)
    pieces = scratch.store(pieces, "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = pack_lengths(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["group"].to_numpy() * (1 << 32) + sequence, offset=offset).drop(columns="group")

    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return grouped.groupBy("group").applyInPandas(place, f"{kind}, sequence_id long, offset long")


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length.  Sets of lengths and gaps are bit masks, so each search is one operation."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting: dict[int, list[int]] = defaultdict(list)
    for i in np.argsort(-lengths, kind="stable")[::-1].tolist():
        waiting[int(lengths[i])].append(i)
    large = sum(1 << length for length in waiting if 3 * length > capacity)
    gaps: dict[int, list[int]] = defaultdict(list)
    open_gaps = used = 0

    def take(longest: int) -> int:
        """The next of the longest large documents up to this length, or -1."""
        nonlocal large
        length = (large & ((2 << longest) - 1)).bit_length() - 1
        if length < 0:
            return -1
        item = waiting[length].pop()
        if not waiting[length]:
            large &= ~(1 << length)
        return item

    def leave(gap: int, at: int) -> None:
        nonlocal open_gaps
        if gap:
            gaps[gap].append(at)
            open_gaps |= 1 << gap

    while large:
        first = take(capacity)
        gap = capacity - int(lengths[first])
        sequence[first] = used
        if (second := take(gap)) >= 0:
            sequence[second], offset[second] = used, capacity - gap
            gap -= int(lengths[second])
        leave(gap, used)
        used += 1
    for length in sorted((n for n in waiting if 3 * n <= capacity), reverse=True):
        for item in reversed(waiting[length]):
            if fitting := open_gaps >> length:
                gap = length + (fitting & -fitting).bit_length() - 1
                at = gaps[gap].pop()
                if not gaps[gap]:
                    open_gaps &= ~(1 << gap)
            else:
                gap, at, used = capacity, used, used + 1
            sequence[item], offset[item] = at, capacity - gap
            leave(gap - length, at)
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: where each piece of each document goes.

    Only lengths and checksums are moved to plan the sequences; ``sequences`` renders them.  An empty table gives an
    empty plan, repeated texts are packed like any others, and other columns of ``docs`` are ignored.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def sequences(docs: DataFrame, plan: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``sequence_id, n_tokens, ids``: the packed sequences of a plan made by ``pack_documents`` with the same arguments."""
    placed = token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col).select("doc_id", "piece", "ids").join(
        plan.select("doc_id", "piece", "length", "sequence_id", "offset"), ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit(b"").cast("binary"), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), whole.alias("ids"))
