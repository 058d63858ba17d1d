"""Vectorized views of Arrow text columns: bytes, words and word shingles as numpy arrays.

A batch is worked on in pieces of about one megabyte of whole documents, which bounds the memory of a task
whatever the batch size is.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: One odd multiplier for each place in a shingle.
_PLACES = np.array([(0xD6E8FEB86659FD93 * (2 * i + 1) ** 5) % (1 << 64) | 1 for i in range(64)], dtype=np.uint64)


def text_pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, document offsets into the bytes) for runs of whole documents."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def byte_table(separators: bytes) -> np.ndarray:
    """Code of each byte value: 0 for separators, else the byte with A-Z lower-cased, plus one."""
    table = np.arange(1, 257, dtype=np.uint64)
    table[65:91] += np.uint64(32)
    table[list(separators)] = 0
    return table


#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = byte_table(b" \t\n\x0b\x0c\r")


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of each word, offsets of each document's words); equal words have equal hashes everywhere."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    codes = table[data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = _powers(max(2 * PIECE_BYTES, 1 << int(len(data)).bit_length()))
    codes *= up[:len(data)]
    return mix(np.add.reduceat(codes, starts) * down[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each document's distinct shingle hashes, sorted; a document of fewer words is one shingle, one without is none."""
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for place in range(size):
        rolled += words[place:place + len(rolled)] * _PLACES[place]
    rolled = mix(rolled)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= size:
            found = np.sort(rolled[start:end - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif end > start:
            short = (words[start:end] * _PLACES[size + 1:size + 1 + end - start]).sum(dtype=np.uint64)
            yield mix(np.array([short + np.uint64(end - start)], np.uint64))
        else:
            yield np.empty(0, np.uint64)
