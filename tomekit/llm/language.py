"""Language identification by averaged hashed subword embeddings with a linear softmax.

A text is the mean of the embeddings of all its byte trigrams and quadrigrams (lower-cased, everything but letters as
one boundary mark).  Both layers are fitted by stochastic gradient descent in numpy.  As both are linear, tasks look up
one row of logits per subword.  Part of the sample is held back to scale the probabilities to the share of right
answers and to find below which score to reject.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomekit.llm.bytetext import byte_table, text_pieces
from tomekit.llm.training import labelled_texts

BUCKETS, EMBEDDED = 1 << 15, 16
UNKNOWN = "und"
_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha())).astype(np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the logits of each subword, what the mean logits are multiplied by, and the least accepted score."""

    languages: list[str]
    logits: np.ndarray
    scale: float
    accepted: float

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Probability of each language for each text."""
        out = np.zeros((len(texts), len(self.languages)))
        for first, end, data, offsets in text_pieces(texts):
            for found, at in _subwords(data, offsets):
                inner = np.searchsorted(at, offsets)
                rows = self.logits[found]
                filled = np.flatnonzero(np.diff(inner))
                if len(filled):
                    out[first + filled] += np.add.reduceat(rows, inner[filled], axis=0)[:, :-1] / np.diff(inner)[filled, None] / 2
        return _softmax(out * self.scale)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True)) if x.shape[-1] else x
    return e / e.sum(-1, keepdims=True)


def _subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket, place) of each trigram and of each quadrigram that has a letter in its middle and lies in one document."""
    codes = _LETTERS[data]
    for size in (3, 4):
        count = max(0, len(codes) - size + 1)
        mixed = np.zeros(count, np.uint32)
        for i in range(size):
            mixed = (mixed ^ codes[i:i + count]) * np.uint32(0x9E3779B1)
        inside = codes[1:1 + count] != 0
        across = (offsets[1:-1, None] - np.arange(1, size)).ravel()
        inside[across[(across >= 0) & (across < count)]] = False
        at = np.flatnonzero(inside)
        mixed = mixed[at]
        yield ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(17), at


def fit_language(docs: DataFrame, rows: int = 6_000, size: int = 12 << 20, rate: float = 20.0, id_col: str = "doc_id",
                 text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on a bounded sample of the documents that name a language.

    The least accepted score lies halfway, in log odds and so at any scale, between that of a blind guess and one that
    99 % of the rightly named held-back texts reach.  Gibberish and languages not learned score near a guess, and wrong labels hardly move either end.  Of
    fewer than 50 texts none is held back, and no score is too low.  Without labelled text nothing is known and every
    text is ``und``.
    """
    texts, label = labelled_texts(docs, docs.select(id_col, F.col(lang_col).alias("label")), rows, size, id_col, text_col)
    languages = sorted(set(label.tolist()))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 1), np.float32), 1.0, 0.0)
    wanted = np.searchsorted(languages, label)
    draw = np.random.default_rng(7)
    embedding = draw.normal(0, 0.1, (BUCKETS, EMBEDDED))
    output = draw.normal(0, 0.1, (EMBEDDED, len(languages)))
    examples = []
    for first, end, data, offsets in text_pieces(texts):
        parts = [(found, np.searchsorted(at, offsets)) for found, at in _subwords(data, offsets)]
        for i in range(end - first):
            own = np.zeros(0, np.int64), np.zeros(0)
            for found, inner in parts:
                bucket, count = np.unique(found[inner[i]:inner[i + 1]], return_counts=True)
                own = np.concatenate((own[0], bucket)).astype(np.int64), np.concatenate((own[1], count / max(1, count.sum()) / 2))
            examples.append(own)
    held = np.arange(len(examples)) % 5 == 0 if len(examples) >= 50 else np.zeros(len(examples), bool)
    fitted = np.flatnonzero(~held)
    rounds = min(20, max(2, 12_000 // max(1, len(fitted))))
    for turn in range(rounds * len(fitted)):
        i = fitted[draw.integers(len(fitted))]
        bucket, share = examples[i]
        mean = share @ embedding[bucket]
        error = _softmax(mean @ output)
        error[wanted[i]] -= 1
        now = rate * (1 - turn / (rounds * len(fitted)))
        back = output @ error
        output -= now * 0.05 * np.outer(mean, error)
        np.subtract.at(embedding, bucket, now * share[:, None] * back)
    logits = np.zeros((BUCKETS, len(languages) + 1), np.float32)
    logits[:, :-1] = embedding @ output
    tested = np.flatnonzero(held)
    if not len(tested):
        return LanguageModel(languages, logits, 1.0, 0.0)
    means = np.stack([examples[i][1] @ logits[examples[i][0], :-1] for i in tested])
    scale = min((2.0 ** k for k in np.arange(-3, 6.5, 0.5)), key=lambda s: -np.log(
        _softmax(means * s)[np.arange(len(tested)), wanted[tested]] + 1e-4).mean())
    chances = _softmax(means * scale)
    right = chances.argmax(1) == wanted[tested]
    usual = np.quantile(chances.max(1)[right if right.any() else ~right], 0.01)
    odds = np.sqrt(usual / max(1 - usual, 1e-15))
    return LanguageModel(languages, logits, scale, float(odds / (odds + np.sqrt(len(languages) - 1))))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    Whole texts are read.  A null text or one without a letter is ``und`` with score 0 and rejected; a text whose score
    is below the model's least accepted score keeps its language and is rejected.  Other columns pass through; columns
    with the three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def name(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(shared.value.languages or [UNKNOWN], object)
        for batch in texts:
            chances = shared.value.chances(batch)
            if not chances.shape[1]:
                chances = np.zeros((len(batch), 1))
            yield pa.StructArray.from_arrays([pa.array(names[chances.argmax(1)], pa.string()), pa.array(chances.max(1))],
                                             ["lang", "score"])

    spoken = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = F.arrow_udf(name, "lang string, score double")(F.col(text_col))
    return (docs.withColumn("_found", found)
            .withColumn("lang_pred", F.when(spoken, F.col("_found.lang")).otherwise(UNKNOWN))
            .withColumn("score", F.when(F.col("lang_pred") != UNKNOWN, F.col("_found.score")).otherwise(0.0))
            .withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("score") < model.accepted)).drop("_found"))
