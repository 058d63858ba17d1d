"""How two tokenizers cut the same texts: which of their ids end together, and how usual each such pair is.

Each distinct text is tokenized and aligned once, whatever the number of its copies: texts are shuffled whole, their pairs
count as often as they have copies, and the measures go back to the documents by the text's digest.  Texts are aligned
run by run (white space and the word behind it), since neither tokenizer merges across the start of a run.

Only tokens of which one ends like the other can end together.  So the vocabularies bound the number of pairs (below a
million here), and the table of pair counts is small for any corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomekit.llm.bytebpe import token_bytes
from tomekit.llm.scratch import Scratch
from tomekit.llm.tokens import ODD_SPACE, RUNS, Encoder

SPACE = "▁"
#: Aligned runs kept per Python worker, and token ids of runs, which are asked for only while a run is new.
CACHED_RUNS, CACHED_IDS = 150_000, 20_000
LONGEST_CACHED = 64
TEXTS_AT_ONCE = 128
#: A text with more than one in so many of all documents is hot: there are fewer such texts than this.
HOT_TEXTS = 1000
#: Tasks that share the documents of a hot text.
SPREAD = 64


class Tokenizers(NamedTuple):
    """The text of a byte-level ``tokenizers`` file (A) and the bytes of a ``sentencepiece`` model (B)."""

    a: str
    b: bytes


def read_tokenizers(folder: str | None = None, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> Tokenizers:
    """Both files from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    path = Path(folder or os.environ["TOKENIZER_DIR"])
    return Tokenizers((path / a).read_text(encoding="utf-8"), (path / b).read_bytes())


class Aligned(NamedTuple):
    """Numbers of ids, places of the linked pairs in the list of possible pairs, and the groups as text."""

    n_a: int
    n_b: int
    links: bytes
    groups: str


class Aligner:
    """Aligns the ids of a space and a text by A with those of the text by B, which adds that space itself."""

    def __init__(self, tokenizers: Tokenizers):
        from sentencepiece import SentencePieceProcessor

        self._encoder = Encoder(tokenizers.a, CACHED_IDS)
        self._bytes_a = token_bytes(tokenizers.a)
        self._pieces = SentencePieceProcessor(model_proto=tokenizers.b)
        pieces = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        self._bytes_b = [self._piece_bytes(i, piece) for i, piece in enumerate(pieces)]
        self._space = self._pieces.piece_to_id(SPACE)
        #: Texts with these signs are tokenized whole: there a piece might reach into the next run.
        joining = {sign for piece in pieces for sign in piece if sign in " \t\n\r\f\v"}
        joining |= {" "} if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces) else set()
        self._uncut = re.compile("|".join([ODD_SPACE.pattern, *map(re.escape, sorted(joining))]))
        self.pairs = self._possible_pairs()
        self._lengths_a = np.zeros(max(self._bytes_a) + 1, np.int64)
        self._lengths_a[list(self._bytes_a)] = [len(token) for token in self._bytes_a.values()]
        self._lengths_b = np.array([len(token) for token in self._bytes_b], np.int64)
        #: Each id as text, inside a list, as the last of A in its group, and as the last of B.
        self._written = [np.array([f"{i}{sign}" for i in range(max(len(self._lengths_a), len(self._bytes_b)))], object) for sign in ",|;"]
        self._known: dict[str, Aligned | None] = {}

    def _piece_bytes(self, i: int, piece: str) -> bytes:
        if self._pieces.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self._pieces.is_control(i) or self._pieces.is_unknown(i) else piece.replace(SPACE, " ").encode()

    def _possible_pairs(self) -> np.ndarray:
        """``a * number of B ids + b`` of all ids of which one ends like the other, in order."""
        found = set()
        size = len(self._bytes_b)
        for swapped, these, others in ((False, self._bytes_a.items(), enumerate(self._bytes_b)), (True, enumerate(self._bytes_b), self._bytes_a.items())):
            ending: dict[bytes, list[int]] = {}
            for i, token in others:
                ending.setdefault(token, []).append(i)
            ending.pop(b"", None)
            for i, token in these:
                for cut in range(len(token)):
                    found.update(j * size + i if swapped else i * size + j for j in ending.get(token[cut:], ()))
        return np.array(sorted(found), np.int64)

    def align(self, texts: list[str | None]) -> list[Aligned | None]:
        """The alignment of each text; None if it is null or empty, or if B's pieces don't spell it."""
        runs = [[] if not t else [" " + t] if self._uncut.search(" " + t) else RUNS.findall(" " + t) for t in texts]
        if len(self._known) > CACHED_RUNS:
            self._known.clear()
        new = list(set().union(*runs).difference(self._known))
        self._known.update(zip(new, self._learn(new)))
        out = []
        for own in runs:
            parts = [self._known[r] for r in own]
            if not parts or None in parts:
                out.append(None)
                continue
            n_a, n_b, links, groups = zip(*parts)
            out.append(Aligned(sum(n_a), sum(n_b), b"".join(links), "".join(groups)[:-1]))
        for run in new:
            if len(run) > LONGEST_CACHED:
                del self._known[run]
        return out

    def _learn(self, runs: list[str]) -> list[Aligned | None]:
        """Each run alone.  B puts a space before every text: runs that have it lose theirs, and the others lose B's."""
        ids_b = self._pieces.encode([r[1:] if r[0] == " " else r for r in runs], num_threads=1)
        ids_b = [ids if run[0] == " " else ids[1:] for run, ids in zip(runs, ids_b)]
        held = self._bytes_b
        spelled = []
        for i, run in enumerate(runs):
            if run == " ":
                ids_b[i] = [self._space]
            if b"".join([held[j] for j in ids_b[i]]) == run.encode():
                spelled.append(i)
        out: list[Aligned | None] = [None] * len(runs)
        if spelled:
            found = self._aligned(self._encoder.encode([runs[i] for i in spelled]), [ids_b[i] for i in spelled])
            for i, own in zip(spelled, found):
                out[i] = own
        return out

    def _aligned(self, ids_a: list[bytes], ids_b: list[list[int]]) -> Iterator[Aligned]:
        """All runs at once, as if they were one text: they end together, so no group spans two of them."""
        a, each_a = _joined(ids_a)
        each_b = np.array([len(ids) for ids in ids_b], np.int64)
        b = np.fromiter((i for ids in ids_b for i in ids), np.int64, each_b.sum())
        ends_a, ends_b = np.cumsum(self._lengths_a[a]), np.cumsum(self._lengths_b[b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, common), np.searchsorted(ends_b, common)
        links = np.searchsorted(self.pairs, a[last_a] * len(self._bytes_b) + b[last_b]).astype("<u4")
        signs_a, signs_b = self._written[0][a], self._written[0][b]
        signs_a[last_a], signs_b[last_b] = self._written[1][a[last_a]], self._written[2][b[last_b]]
        order = np.argsort(np.concatenate((2 * np.searchsorted(common, ends_a), 2 * np.searchsorted(common, ends_b) + 1)), kind="stable")
        signs = np.concatenate((signs_a, signs_b))[order].tolist()
        links_at = np.searchsorted(last_a, np.cumsum(each_a)).tolist()
        first = first_link = 0
        for n_a, n_b, link in zip(each_a.tolist(), each_b.tolist(), links_at):
            yield Aligned(n_a, n_b, links[first_link:link].tobytes(), "".join(signs[first:first + n_a + n_b]))
            first += n_a + n_b
            first_link = link

@lru_cache(maxsize=1)
def aligner(tokenizers: Tokenizers) -> Aligner:
    """One aligner per Python worker."""
    return Aligner(tokenizers)


def align_texts(texts: DataFrame, tokenizers: Tokenizers, text_col: str = "text") -> DataFrame:
    """``texts`` with ``aligned``: ``n_a``, ``n_b``, ``links`` and ``groups``.

    ``groups`` lists ids of A and B between common ends (``a1,a2|b1;a3|b2``); ``links`` holds, per group, the place of its
    last two ids in ``Aligner.pairs``.  ``aligned`` is null for null and empty texts and for those that B doesn't spell.
    """
    shared = texts.sparkSession.sparkContext.broadcast(tokenizers)
    kind = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("links", pa.binary()), ("groups", pa.string())])

    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = aligner(shared.value)
        for batch in batches:
            yield pa.array([found and found._asdict() for at in range(0, len(batch), TEXTS_AT_ONCE)
                            for found in own.align(batch.slice(at, TEXTS_AT_ONCE).to_pylist())], kind)

    return texts.withColumn("aligned", F.arrow_udf(aligned, "n_a long, n_b long, links binary, groups string")(F.col(text_col)))


def pair_counts(aligned: DataFrame, possible: int) -> np.ndarray:
    """How many links hold each of the ``possible`` pairs; ``aligned`` has ``links`` and ``copies``.

    Tasks count all of their links in one array, so at most one row per pair and task is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(possible, np.int64)
        for batch in batches:
            links, each = _joined(batch.column(0).to_pylist())
            np.add.at(total, links, np.repeat(batch.column(1).to_numpy(), each))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])

    summed = aligned.select("links", "copies").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(possible, np.int64)
    counts[summed["pair"].to_numpy()] = summed["n"].to_numpy()
    return counts


def _joined(rows: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows one after the other, and how many each row has."""
    rows = [row or b"" for row in rows]
    return np.frombuffer(b"".join(rows), "<u4").astype(np.int64), np.array([len(row) // 4 for row in rows], np.int64)


def align_documents(docs: DataFrame, tokenizers: Tokenizers, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How A and B cut each document: ``id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    A pair's count is the number of links that hold it in all documents.  ``n_best`` counts the links whose pair is, with
    ties, the most frequent one of its B id; ``count_sum`` sums the counts over the links.  Documents that are null, empty
    or not spelled by B have zeros and an empty digest.  Repeated ids give a row each; other columns are left out.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    distinct = own.filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = scratch.store(align_texts(distinct, tokenizers).select(
        F.sha2("text", 256).alias("digest"), "copies", "aligned.n_a", "aligned.n_b", "aligned.links",
        F.sha2("aligned.groups", 256).alias("groups_sha256")), "aligned")

    pairs = aligner(tokenizers).pairs
    counts = pair_counts(aligned, len(pairs))
    of_b = pairs % len(aligner(tokenizers)._bytes_b)
    highest = np.zeros(of_b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, of_b, counts)
    shared = spark.sparkContext.broadcast((counts, counts == highest[of_b]))

    def rated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count, best = shared.value
        for batch in batches:
            links, each = _joined(batch.to_pylist())
            ends = np.cumsum(each)
            sums = [np.concatenate(([0], np.cumsum(x[links], dtype=np.int64))) for x in (best, count)]
            yield pa.StructArray.from_arrays([pa.array(each), *(pa.array(s[ends] - s[ends - each]) for s in sums)], ["n_links", "n_best", "count_sum"])

    measured = aligned.withColumn("rated", F.arrow_udf(rated, "n_links long, n_best long, count_sum long")("links"))
    total = aligned.agg(F.sum("copies")).first()[0] or 0
    hot = F.col("copies") > max(1, total // HOT_TEXTS)
    measures = measured.select("digest", F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))).alias("share"),
                               "n_a", "n_b", "rated.*", "groups_sha256")
    hot_texts = aligned.filter(hot).select("digest", F.lit(True).alias("hot"))
    keyed = own.select("id", F.sha2("text", 256).alias("digest")).join(F.broadcast(hot_texts), "digest", "left")
    keyed = keyed.withColumn("share", F.when(F.col("hot"), F.pmod(F.xxhash64("id"), F.lit(SPREAD))).otherwise(0).cast("int"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return keyed.join(measures, ["digest", "share"], "left").select(
        F.col("id").alias(id_col), zero("n_a"), zero("n_b"), F.coalesce("n_links", F.lit(0)).alias("n_groups"), zero("n_links"),
        zero("n_best"), zero("count_sum"), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
