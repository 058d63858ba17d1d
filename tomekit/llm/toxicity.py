"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams, fitted with FTRL-proximal.

Every weight has a learning rate of its own, and the L1 term keeps weights at zero until there is evidence, so the
fitted model is a short list of features that is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomekit.llm.bytetext import byte_table, mix, text_pieces, word_hashes
from tomekit.llm.training import labelled_texts, sigmoid

FEATURES = 1 << 22
#: Words are runs of ASCII letters, digits and non-ASCII bytes.
_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that have one, in ascending order of the features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text; empty ones get the bias alone."""
        table = np.zeros(FEATURES, np.float32)
        table[self.features] = self.weights
        return self._scores(texts, table)

    def _scores(self, texts: pa.Array, table: np.ndarray) -> np.ndarray:
        out = np.zeros(len(texts))
        for first, end, data, offsets in text_pieces(texts):
            doc, feature = _features(*word_hashes(data, offsets, _WORDS))
            live = np.flatnonzero(table[feature])
            pairs = np.unique(doc[live] * FEATURES + feature[live])
            out[first:end] = np.bincount(pairs // FEATURES, table[pairs % FEATURES], minlength=end - first)
        return sigmoid(out + self.bias)


def _features(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) of every word, word pair and pair with one word between."""
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    docs, found = [doc], [words]
    for gap in (1, 2):
        same = np.flatnonzero(doc[gap:] == doc[:-gap])
        docs.append(doc[same])
        found.append(mix(words[same] * np.uint64(2 * gap + 1) + words[same + gap]))
    return np.concatenate(docs), (np.concatenate(found) & np.uint64(FEATURES - 1)).astype(np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 8_000, size: int = 20 << 20, alpha: float = 3.0,
                 beta: float = 1.0, l1: float = 3.0, l2: float = 0.0, id_col: str = "doc_id",
                 text_col: str = "text") -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents (``labels``: ``id_col``, ``label`` 0 or 1).

    Without any labelled text the model gives every text 0.5.
    """
    texts, label = labelled_texts(docs, labels, rows, size, id_col, text_col)
    examples = []
    for first, end, data, offsets in text_pieces(texts):
        doc, feature = _features(*word_hashes(data, offsets, _WORDS))
        pairs = np.unique(doc * FEATURES + feature)
        cuts = np.searchsorted(pairs, np.arange(1, end - first) * FEATURES)
        examples += list(zip(np.split((pairs % FEATURES).astype(np.int32), cuts), label[first:end]))
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)
    bias_z = bias_n = bias = 0.0
    order = np.random.default_rng(7)

    def weights(at: np.ndarray) -> np.ndarray:
        near = np.abs(z[at]) <= l1
        return np.where(near, 0, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(min(20, max(2, 24_000 // max(1, len(examples))))):
        for i in order.permutation(len(examples)):
            at, wanted = examples[i]
            own = weights(at)
            error = float(sigmoid(np.asarray(own.sum() + bias))) - wanted
            z[at] += error - (np.sqrt(n[at] + error ** 2) - np.sqrt(n[at])) / alpha * own
            n[at] += error ** 2
            bias_z += error - ((bias_n + error ** 2) ** 0.5 - bias_n ** 0.5) / alpha * bias
            bias_n += error ** 2
            bias = -bias_z / ((beta + bias_n ** 0.5) / alpha)
    live = np.flatnonzero(np.abs(z) > l1)
    return ToxicityModel(live, weights(live).astype(np.float32), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, a probability from 0 to 1.

    Texts are scored whole; null counts as empty, and other columns pass through (one named ``score_col`` is replaced).
    """
    return with_scores(docs, model, text_col, score_col)


def with_scores(docs: DataFrame, model, text_col: str, score_col: str) -> DataFrame:
    """Add what ``model.scores`` gives for each text; the model is sent to each executor once."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(shared.value.scores(batch))

    return docs.withColumn(score_col, F.arrow_udf(score, "double")(F.col(text_col)))
