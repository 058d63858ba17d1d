"""Near-duplicate documents by an exact Jaccard join of their word shingle sets.

The join is size-aware.  With a threshold t, two linked sets share at least ceil(t * size) elements, so under any
common order of all shingles their first ``size - ceil(t * size) + c`` elements share at least c.  Small sets
therefore meet on *pairs* (fixed-size subsets, c = 2) of those first elements, which are far rarer than single
shingles; large sets, whose pairs would be too many, are found by scanning the inverted lists of their single first
elements (c = 1).  Sets just below the boundary do both, so that they meet large ones.  The boundary is the size at
which the rows of both ways, counted over the sizes of all documents, cost least.

No step makes all pairs of a group of copies: equal sets are one representative, a group's candidates are reduced to a
spanning forest where they are found, and sets that are already connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tomekit.llm.bytetext import mix, shingle_hashes, text_pieces, word_hashes
from tomekit.llm.components import Forest, connected_components
from tomekit.llm.scratch import Scratch

#: Counters for how often shingles occur, by hash; they only order the shingles, so collisions cost time, not results.
COUNTERS = 1 << 18
#: Sizes from here on share one counter when the boundary is chosen.
LARGEST_SIZE = 1 << 10
#: Cost of one entry of a scanned inverted list, in rows of enumerated pairs.
SCAN_COST = 3.0
#: Sets compared within one task; larger groups are dealt out as pairs of blocks.
BLOCK_SETS = 4096
#: Member lists up to this length are broadcast to the scan of the texts; longer ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents linked when 100 * |A and B| >= percent * |A or B|.

    A document's set holds its distinct shingles of ``words`` lower-cased (A-Z) words split at ASCII white space; a
    shorter text is one shingle.  ``component_id`` is the smallest id reachable by links, the document's own id when
    it has none.  Null, empty and blank texts have ``n_shingles`` 0 and link with nothing.  Ids must be unique longs.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.  Shingles are compared by 64-bit
    hashes.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counts, sizes = _corpus_counts(docs, words, scratch)
    boundary = choose_boundary(sizes, percent)
    order = docs.sparkSession.sparkContext.broadcast(
        np.minimum(counts, (1 << 24) - 1).astype(np.uint64) << np.uint64(40))
    signed = scratch.store(docs.mapInArrow(
        _signatures(order, words, percent, boundary),
        "doc_id long, n_shingles long, digest binary, level int, sketch binary, keys array<long>"), "signatures")
    sets = scratch.store(signed.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("rep")), "sets")
    copies = scratch.store(signed.select("doc_id", "digest").join(sets, "digest").filter("doc_id <> rep")
                           .select("doc_id"), "copies")
    distinct = signed.join(_small(copies), "doc_id", "left_anti")
    candidates = connected_components(_candidates(distinct, percent, scratch), scratch, "candidates")
    linked = connected_components(_links(docs, candidates, words, percent, scratch), scratch, "links")
    labels = (sets.join(linked.withColumnRenamed("node", "rep"), "rep", "left")
              .select("digest", F.coalesce("component", "rep").alias("component")))
    found = scratch.store(signed.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left")
                          .select("doc_id", "n_shingles",
                                  F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
                                  .alias("component_id")), "result")
    scratch.keep("result")
    return found


def _small(rows: DataFrame) -> DataFrame:
    """Mark a counted table for broadcast if it is small; else Spark shuffles both sides."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _least_shared(size, percent: int):
    """Fewest elements that a set of ``size`` shares with any set it links with."""
    return -(-percent * size // 100)


def choose_boundary(sizes: np.ndarray, percent: int) -> int:
    """Largest set size whose pairs are enumerated, given the number of sets of each size."""
    size = np.arange(len(sizes), dtype=np.int64)
    first = size - _least_shared(size, percent) + 1
    pairs = np.cumsum(sizes * first * (first + 1) / 2)
    scans = np.cumsum((sizes * first * SCAN_COST)[::-1])[::-1]
    lowest = np.minimum(_least_shared(size + 1, percent), len(sizes) - 1)
    return int(np.argmin(pairs + scans[lowest]))


def _corpus_counts(docs: DataFrame, words: int, scratch: Scratch) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of shingles by hash, and the number of documents by set size, over all documents.

    A task adds up its own rows; what reaches the driver is one fixed-size table.
    """
    slices = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, sizes = np.zeros(COUNTERS, np.int64), np.zeros(LARGEST_SIZE, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_pieces(batch.column(0)):
                for found in shingle_hashes(*word_hashes(data, offsets), words):
                    sizes[min(len(found), LARGEST_SIZE - 1)] += 1
                    seen[found & np.uint64(COUNTERS - 1)] += 1
        parts = [*np.split(seen, slices), sizes]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()),
                                          pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.frombuffer(counts.as_buffer(), np.int64)
                total[part] = total[part] + found if part in total else found
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()),
                                          pa.array([c.tobytes() for c in total.values()], pa.binary())],
                                         ["part", "counts"])

    kind = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, kind).repartition(8, "part").mapInArrow(add, kind).collect()
    total = {r.part: np.frombuffer(r.counts, np.int64) for r in rows}
    if not total:
        return np.zeros(COUNTERS, np.int64), np.zeros(LARGEST_SIZE, np.int64)
    return np.concatenate([total[p] for p in range(slices)]), total[slices]


def _signatures(order: Broadcast, words: int, percent: int, boundary: int) -> Callable:
    """Per document: set size, digest of the set, parity sketch, and the keys on which it meets others."""

    def keys_of(found: np.ndarray) -> np.ndarray:
        size = len(found)
        if 100 * size < percent * (size + 1):
            return found[:0]  # too small to link with any other set
        least = _least_shared(size, percent)
        ranked = order.value[found & np.uint64(COUNTERS - 1)] | (found >> np.uint64(24))
        needed = min(size, size - least + 2)
        first = np.sort(np.partition(ranked, needed - 1)[:needed])
        parts = []
        if size <= boundary:
            left, right = np.triu_indices(needed, 1)
            parts.append(mix(first[left] * np.uint64(3) + mix(first[right])))
        if size >= _least_shared(boundary + 1, percent) or least < 2:
            parts.append(mix(first[:size - least + 1]))
        return np.concatenate(parts)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                sizes, digests, levels, sketches, keys = [], [], [], [], []
                for found in shingle_hashes(*word_hashes(data, offsets), words):
                    sizes.append(len(found))
                    digests.append(np.array([found.sum(dtype=np.uint64), mix(found + np.uint64(1)).sum(dtype=np.uint64),
                                             len(found)], np.uint64).tobytes())
                    levels.append(_level(len(found)))
                    sketches.append(_parity(found))
                    keys.append(keys_of(found).view(np.int64))
                ends = np.cumsum([0, *map(len, keys)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(levels, pa.int32()), pa.array(sketches, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys)))],
                    ["doc_id", "n_shingles", "digest", "level", "sketch", "keys"])

    return sign


def _level(size: int) -> int:
    """Base-2 logarithm of the bits in the parity sketch of a set: they are 64 at least, and no fewer than its elements."""
    return max(6, (size - 1).bit_length() if size else 0)


def _parity(found: np.ndarray) -> bytes:
    """Bit i tells whether an odd number of elements fall on i.

    Two sketches differ in no more bits than the sets differ in elements, so they rule out pairs without error.
    """
    bits = 1 << _level(len(found))
    odd = np.bincount((found >> np.uint64(20)) & np.uint64(bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _meetings(postings: DataFrame) -> DataFrame:
    """``doc_id, meeting, n``: the groups of ``n`` sets that share a key, once each however many keys they share.

    Near copies share dozens of keys, and each row of a group carries a sketch from here on.
    """
    key, member = Window.partitionBy("key"), F.xxhash64("doc_id")
    members = F.xxhash64(F.sum(member.bitwiseAND(0xFFFFFFFF)).over(key), F.sum(F.shiftrightunsigned(member, 32)).over(key), "n")
    return (postings.withColumn("n", F.count("*").over(key)).withColumn("meeting", members).filter("n > 1")
            .select("doc_id", "meeting", "n").repartition("doc_id").distinct())


def _candidates(distinct: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Edges ``a, b`` that connect all sets which may be linked."""
    met = scratch.store(_meetings(distinct.select("doc_id", F.explode("keys").alias("key"))), "meetings")
    below = F.pow(F.lit(2), F.col("level") - 1)
    both = (F.col("level") > 6) & (F.col("n_shingles") * percent <= below * 100)
    sized = distinct.select("doc_id", "n_shingles", "sketch", F.explode(
        F.when(both, F.array("level", F.col("level") - 1)).otherwise(F.array("level"))).alias("level"))
    rows = _in_blocks(met.join(sized, "doc_id"), ["meeting", "level"], F.col("n"))

    def connect(cells: pa.Table) -> pa.Table:
        own, node = np.unique(cells["doc_id"].to_numpy(), return_inverse=True)
        size, levels, cell = (cells[c].to_numpy() for c in ("n_shingles", "level", "cell"))
        number = np.cumsum(np.concatenate(([0], cell[1:] != cell[:-1])))
        forest = Forest(len(own))
        for level in np.unique(levels):
            rows = np.flatnonzero(levels == level)
            sketch = np.stack([_folded(s.as_buffer(), 1 << int(level)) for s in cells["sketch"].take(rows)])
            place, group = np.arange(len(rows)), number[rows]
            end = np.searchsorted(group, group, "right")
            step = 1
            while len(place := place[place + step < end[place]]):
                apart = place[forest.root[node[rows[place]]] != forest.root[node[rows[place + step]]]]
                a, b = size[rows[apart]], size[rows[apart + step]]
                apart = apart[(100 * np.minimum(a, b) >= percent * np.maximum(a, b))]
                differ = np.bitwise_count(sketch[apart] ^ sketch[apart + step]).sum(1, dtype=np.int64)
                both = size[rows[apart]] + size[rows[apart + step]]
                near = apart[(100 + percent) * differ <= (100 - percent) * both]
                forest.join(node[rows[near]], node[rows[near + step]])
                step += 1
        return _edges(own, forest)

    return rows.mapInArrow(_by_cell(connect), "a long, b long").distinct()


def _folded(sketch: pa.Buffer, bits: int) -> np.ndarray:
    """A sketch as words of 64 bits, halved to ``bits`` if it is longer."""
    words = np.frombuffer(sketch, np.uint64)
    return words if len(words) * 64 <= bits else words[:len(words) // 2] ^ words[len(words) // 2:]


def _links(docs: DataFrame, candidates: DataFrame, words: int, percent: int, scratch: Scratch) -> DataFrame:
    """Edges ``a, b`` that connect all linked sets, found by comparing whole sets within each candidate component."""
    members = candidates.join(candidates.groupBy("component").agg(F.count("*").alias("n")), "component")
    members = scratch.store(members.select(F.col("node").alias("doc_id"), "component", "n"), "members")
    found = docs.join(_small(members), "doc_id")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(3)):
                sets = [s.tobytes() for s in shingle_hashes(*word_hashes(data, offsets), words)]
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(first, end - first) for i in range(3)),
                                                  pa.array(sets, pa.binary())], ["doc_id", "component", "n", "found"])

    sets = found.select("doc_id", "component", "n", "text").mapInArrow(
        shingle, "doc_id long, component long, n long, found binary")

    def connect(cells: pa.Table) -> pa.Table:
        own, node = np.unique(cells["doc_id"].to_numpy(), return_inverse=True)
        cell = cells["cell"].to_numpy()
        forest = Forest(len(own))
        for rows in np.split(np.arange(len(cell)), np.flatnonzero(cell[1:] != cell[:-1]) + 1):
            _scan([np.frombuffer(s.as_buffer(), np.uint64) for s in cells["found"].take(rows)], node[rows], percent, forest)
        return _edges(own, forest)

    return _in_blocks(sets, ["component"], F.col("n")).mapInArrow(_by_cell(connect), "a long, b long").distinct()


def _scan(sets: list[np.ndarray], node: np.ndarray, percent: int, forest: Forest) -> None:
    """Link sets by the inverted lists of their elements: each set counts how often the lists of its elements name
    every other set."""
    if len(sets) < 2:
        return
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = np.array([0, len(np.intersect1d(*sets, assume_unique=True))])
        if 100 * shared[1] >= percent * (size.sum() - shared[1]):
            forest.join(node[:1], node[1:])
        return
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    holder = np.repeat(np.arange(len(sets)), size)
    holder = holder[np.argsort(element, kind="stable")]
    length = np.bincount(element)
    begin = np.cumsum(length) - length
    for i, own in enumerate(np.split(element, np.cumsum(size)[:-1])):
        own = own[length[own] > 1]
        if not len(own):
            continue
        spans = length[own]
        at = np.repeat(begin[own] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        shared = np.bincount(holder[at], minlength=len(sets))
        near = np.flatnonzero(100 * shared >= percent * (size + size[i] - shared))
        forest.join(np.full(len(near), node[i]), node[near])


def _edges(own: np.ndarray, forest: Forest) -> pa.Table:
    inner = np.flatnonzero(forest.root != np.arange(len(own)))
    return pa.table({"a": own[forest.root[inner]], "b": own[inner]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _in_blocks(rows: DataFrame, group: list[str], members) -> DataFrame:
    """Rows dealt out by group, each group in one partition; a group over ``BLOCK_SETS`` members becomes pairs of
    blocks ``left, right``, so that no task holds more than two blocks of it and every two members still meet."""
    blocks = F.ceil(members / BLOCK_SETS).cast("long")
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                        lambda other: F.struct(F.least(own, other).alias("left"), F.greatest(own, other).alias("right")))
    cells = rows.select("*", F.explode(pairs).alias("pair")).select("*", "pair.left", "pair.right").drop("pair")
    return cells.repartition(*group, "left", "right").sortWithinPartitions(*group, "left", "right").withColumn(
        "cell", F.xxhash64(*group, "left", "right"))


def _by_cell(connect: Callable[[pa.Table], pa.Table], rows: int = 20_000, size: int = 64 << 20) -> Callable:
    """Hand ``connect`` whole cells at a time: rows arrive sorted by cell, and the last cell waits for the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        count = held_bytes = 0
        for batch in batches:
            held.append(batch)
            count, held_bytes = count + len(batch), held_bytes + batch.nbytes
            if count < rows and held_bytes < size:
                continue
            table = pa.Table.from_batches(held)
            cell = table["cell"].to_numpy()
            whole = int(np.flatnonzero(cell != cell[-1])[-1]) + 1 if cell[0] != cell[-1] else 0
            if whole:
                yield from connect(table.slice(0, whole)).to_batches()
            held = table.slice(whole).to_batches()
            count = held_bytes = 0
        if held:
            yield from connect(pa.Table.from_batches(held)).to_batches()

    return run
