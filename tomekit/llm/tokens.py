"""Token ids of whole texts, encoded piece by piece with a cache in front of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa

#: A run of ASCII white space with the word after it.  Byte-pair tokenizers that split at white space never merge
#: across the start of such a run, so the ids of a text are the ids of its runs, one after the other.
RUNS = re.compile(r"[ \t\n\r\f\v]*[^ \t\n\r\f\v]+|[ \t\n\r\f\v]+")
#: White space that tokenizers and this module might see differently; texts that hold any are encoded whole.
ODD_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")
_ODD_SIGNS = [chr(c) for c in range(1 << 16) if ODD_SPACE.match(chr(c))]
#: A word of Latin letters.
_PLAIN = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
_PROBES = ["the", " The", " ontion", "HAND", " \u00e9t\u00e9", "\u00dcbung", " anblewhsttible", "x", " Q", " ciones\u00f1"]
#: Texts with the pieces that a tokenizer must treat apart for its runs to be cut further.
_CUT_PROBES = [(" ontion", "***"), ("HAND", ".", "\n", "The"), ("x", "<|", "x", "|>"), ("the", "-", "the", ",\"", " Q"), ("a", "_1", " b", "(s", ")")]

#: What a byte of UTF-8 is where texts are cut.
_SPACE, _LETTER, _MARK = 1, 2, 4
_KINDS = np.zeros(256, np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32]] = _SPACE
_KINDS[[*range(65, 91), *range(97, 123)]] = _LETTER
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = _MARK


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level tokenizers write each byte: itself if it prints, else one from U+0100 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return {b: chr(next(others)) for b in range(256) if b not in prints}


_BYTE_LETTERS = byte_letters()
#: Pieces kept per Python worker.
CACHED_RUNS = 1_000_000
LONGEST_CACHED = 64


def read_tokenizer(path: str | None, name: str) -> str:
    """The text of a tokenizer file; the default is ``name`` in the folder that ``TOKENIZER_DIR`` names.

    The file is read once where the job starts and its text goes to the tasks, so executors need no copy of it.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts to unsigned 32-bit ids in the machine's (little-endian) order; strings of special tokens count as ordinary text."""

    def __init__(self, tokenizer: str, cached: int = CACHED_RUNS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._cached = cached
        self._model = self._tokenizer.model
        self._form = self._word_form()
        self._cuts_words = all(self._whole(["".join(p)])[0] == b"".join(self._whole(p)) for p in _CUT_PROBES)

    def _whole(self, texts: Sequence[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_form(self) -> Callable[[str], str] | None:
        """How this tokenizer hands a plain word to its model, if that is one of the usual ways.

        The model alone is several times as fast as the whole tokenizer, and most new pieces are plain words.
        """
        def kept(word: str) -> str:
            return word.replace(" ", _BYTE_LETTERS[32]) if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)

        def lowered(word: str) -> str:
            return kept(word.strip(" ").lower())

        wanted = self._whole(_PROBES)
        for form in (kept, lowered):
            if [self._word(form(w)) for w in _PROBES] == wanted:
                return form
        return None

    def _word(self, word: str) -> bytes:
        return array("I", [t.id for t in self._model.tokenize(word)]).tobytes()

    def _learn(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of new pieces."""
        words = [piece.decode() for piece in pieces]
        form, word_ids = self._form, self._word
        found = [word_ids(form(w)) if form and _PLAIN.fullmatch(w) else None for w in words]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(rest, self._whole([words[i] for i in rest])):
            found[i] = ids
        return found

    def _starts(self, data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where the pieces of UTF-8 ``data`` start; ``texts`` tells where its texts do.

        Pieces are the runs of ``RUNS``.  If the tokenizer allows, words are also cut from a mark behind them and from a
        single line break before them, as the same words then come up more often.
        """
        kind = _KINDS[data]
        before, now = kind[:-1], kind[1:]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (now == _SPACE) & (before != _SPACE)
        if self._cuts_words:
            cut[1:-1] |= (before == _LETTER) & (now == _MARK)
            cut[2:-1] |= (data[1:-1] == 10) & (kind[:-2] != _SPACE) & (now[1:] == _LETTER)
        cut[texts] = True
        return np.flatnonzero(cut[:-1])

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; null is empty."""
        texts = [t or "" for t in texts]
        together = "".join(texts)
        signs = [sign for sign in _ODD_SIGNS if sign in together]
        odd = {i: t for i, t in enumerate(texts) if any(sign in t for sign in signs)} if signs else {}
        column = pa.array(["" if i in odd else t for i, t in enumerate(texts)] if odd else texts, pa.large_string())
        ends = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1)
        ids, at = self._joined(np.frombuffer(column.buffers()[2], np.uint8, ends[-1]), ends) if ends[-1:].any() else (b"", ends)
        found = [ids[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        for i, own in zip(odd, self._whole(list(odd.values()))):
            found[i] = own
        return found

    def _joined(self, data: np.ndarray, texts: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids of all texts, one after the other, and the byte at which each text's ids begin and end."""
        starts = self._starts(data, texts)
        bounds = np.append(starts, len(data))
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        distinct, place = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy()
        known = self._known
        if len(known) > self._cached:
            known.clear()
        each = list(map(known.get, distinct))
        new = [i for i, ids in enumerate(each) if ids is None]
        for i, ids in zip(new, self._learn([distinct[i] for i in new])):
            each[i] = ids
            if len(distinct[i]) <= LONGEST_CACHED:
                known[distinct[i]] = ids
        size = np.fromiter(map(len, each), np.int64, len(each)) // 4
        first = np.cumsum(size) - size
        sizes = size[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        taken = np.repeat(first[place] - ends[:-1], sizes) + np.arange(ends[-1])
        return np.frombuffer(b"".join(each), np.uint32)[taken].tobytes(), 4 * ends[np.searchsorted(bounds, texts)]


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> Encoder:
    """One encoder per tokenizer and Python worker."""
    return Encoder(tokenizer)
