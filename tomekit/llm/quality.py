"""Quality scores by a byte-level convolutional network in numpy.

Bytes are embedded and run through learned filters.  Each filter's strongest answer is kept for every chunk of 512
bytes; chunks overlap by half and cover the whole document, and the mean of their ratings gives one probability.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tomekit.llm.bytetext import text_pieces
from tomekit.llm.toxicity import with_scores
from tomekit.llm.training import labelled_texts, sigmoid

#: Bytes per half chunk, bytes per filter, bytes between filter positions, numbers per embedded byte, filters.
HALF, WIDTH, STRIDE, EMBEDDED, FILTERS = 256, 8, 4, 4, 32
_STEPS = HALF // STRIDE


@dataclass(frozen=True)
class QualityModel:
    """embedding (256, EMBEDDED), filters (WIDTH * EMBEDDED, FILTERS), their bias, ratings (FILTERS), their bias (1)"""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    ratings: np.ndarray
    rating_bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text; an empty one is a chunk of padding."""
        out = np.zeros(len(texts))
        for first, end, data, offsets in text_pieces(texts):
            padded, halves = _padded(data, offsets)
            answers = np.concatenate([self._halves(padded[at:at + 1024 * HALF + WIDTH])[0]
                                      for at in range(0, len(padded) - WIDTH, 1024 * HALF)])
            out[first:end] = self._documents(answers, halves)[0]
        return sigmoid(out)

    def _halves(self, padded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(strongest answer of each filter in each half chunk, embedded bytes, all answers)"""
        embedded = self.embedding[padded]
        steps = embedded[:len(padded) // STRIDE * STRIDE].reshape(-1, STRIDE * EMBEDDED)
        count = (len(padded) - WIDTH) // STRIDE
        answers = sum(steps[i:i + count] @ part for i, part in enumerate(np.split(self.filters, WIDTH // STRIDE)))
        answers = answers.reshape(-1, _STEPS, FILTERS)
        return answers.max(1) + self.filter_bias, embedded, answers

    def _documents(self, halves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(rating of each document, first half of each chunk, second half, number of chunks of each document)"""
        last = np.cumsum(counts) - 1
        left = np.setdiff1d(np.arange(len(halves)), last[counts > 1], assume_unique=True)
        right = np.minimum(left + 1, last[np.searchsorted(last, left)])
        chunks = np.maximum(counts - 1, 1)
        rated = np.maximum(np.maximum(halves[left], halves[right]), 0) @ self.ratings
        return np.add.reduceat(rated, np.cumsum(chunks) - chunks) / chunks + self.rating_bias[0], left, right, chunks


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents one after the other, each filled up with zeros to whole half chunks, and their numbers of those.

    Each begins with as many zeros as a filter reads beyond the document before it.
    """
    sizes = np.diff(offsets)
    halves = -(-(sizes + WIDTH - STRIDE) // HALF)
    begins = (np.cumsum(halves) - halves) * HALF + WIDTH - STRIDE
    padded = np.zeros(halves.sum() * HALF + WIDTH, np.uint8)
    padded[np.arange(len(data)) + np.repeat(begins - offsets[:-1], sizes)] = data
    return padded, halves


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 4_000, size: int = 8 << 20, steps: int = 900,
                rate: float = 0.01, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit on a bounded sample of the labelled documents (``labels``: ``id_col``, ``label`` 0 or 1), whole texts.

    The rarer label counts as much as the other while the filters form; a last shift restores the true share.  Without
    both labels the ratings stay near zero.
    """
    texts, label = labelled_texts(docs, labels, rows, size, id_col, text_col)
    draw = np.random.default_rng(7)
    model = QualityModel(*(a.astype(np.float32) for a in (
        draw.normal(0, 0.5, (256, EMBEDDED)), draw.normal(0, 0.25, (WIDTH * EMBEDDED, FILTERS)), np.zeros(FILTERS),
        draw.normal(0, 0.1, FILTERS), np.zeros(1))))
    if not len(texts) or len(np.unique(label)) < 2:
        return model
    raw = [np.frombuffer(t.encode(), np.uint8) for t in texts.to_pylist()]
    by_label = [np.flatnonzero(label == k) for k in (0, 1)]
    moments = {f.name: (np.zeros_like(getattr(model, f.name)), np.zeros_like(getattr(model, f.name))) for f in fields(model)}
    for step in range(1, steps + 1):
        chosen = np.concatenate([draw.choice(rows_of, 8) for rows_of in by_label])
        slopes = _slopes(model, [raw[i] for i in chosen], label[chosen])
        for name, slope in slopes.items():
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            now = rate * min(1, 2 * (1 - step / (steps + 1)))
            getattr(model, name)[...] -= now * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    model.rating_bias[0] += np.log(len(by_label[1]) / len(by_label[0]))
    return model


def _slopes(model: QualityModel, texts: list[np.ndarray], label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss for each array of the model."""
    padded, counts = _padded(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    halves, embedded, answers = model._halves(padded)
    rating, left, right, chunks = model._documents(halves, counts)
    error = np.repeat((sigmoid(rating) - label) / len(label) / chunks, chunks).astype(np.float32)
    pooled = np.maximum(halves[left], halves[right])
    back = (pooled > 0) * error[:, None] * model.ratings
    to_halves = np.zeros_like(halves)
    from_left = halves[left] >= halves[right]
    np.add.at(to_halves, left, back * from_left)
    np.add.at(to_halves, right, back * ~from_left)
    best = answers.argmax(1) + np.arange(len(halves))[:, None] * _STEPS
    places = (best * STRIDE)[:, :, None] + np.arange(WIDTH)
    inputs = embedded[places].reshape(*best.shape, -1)
    to_inputs = (to_halves[:, :, None] * model.filters.T[None]).reshape(-1, EMBEDDED)
    at = padded[places].reshape(-1)
    return {"embedding": np.stack([np.bincount(at, to_inputs[:, i], minlength=256) for i in range(EMBEDDED)], 1),
            "filters": np.einsum("hf,hfd->df", to_halves, inputs), "filter_bias": to_halves.sum(0),
            "ratings": error @ np.maximum(pooled, 0), "rating_bias": np.array([error.sum()])}


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability of label 1, from 0 to 1.

    Texts are scored whole; null counts as empty, and other columns pass through (one named ``score_col`` is replaced).
    """
    return with_scores(docs, model, text_col, score_col)
