"""Byte-level BPE with the ``tokenizers`` library: rank files to ids, ids back to bytes, and where each id stands in the text.

Byte-level tokenizers write every byte as a letter and merge letters, so an id may hold a part of a character.  Ids are
therefore decoded to bytes through the reversed letter table, and spans name every character that an id touches.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from tomekit.llm.tokens import byte_letters, encoder

#: How texts are split before merging: contractions, words, numbers and other signs with the space before them, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS_AT_ONCE = 256


def read_ranks(path: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    """The id of each token in a rank file (a token in base 64 and its rank per line).

    The default is ``name`` in the folder that ``TOKENIZER_DIR`` names.
    """
    lines = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


def tokenizer_of_ranks(ranks: dict[bytes, int], pattern: str = PATTERN) -> str:
    """The text of a ``tokenizers`` file that splits by ``pattern`` and merges as the ranks say.

    A rank file names no merges: any two neighbours whose joined bytes are a token may merge, the lowest rank first.  So
    every way to cut a token into two others becomes a merge.  There are no special tokens.
    """
    letters = byte_letters()
    written = {token: token.decode("latin-1").translate(letters) for token in ranks}
    merges = [(written[token[:cut]], written[token[cut:]]) for token in sorted(ranks, key=ranks.__getitem__)
              for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
    own = Tokenizer(models.BPE({written[token]: rank for token, rank in ranks.items()}, merges, ignore_merges=True))
    own.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex(pattern), "isolated"),
                                                 pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    own.decoder = decoders.ByteLevel()
    return own.to_str()


@lru_cache(maxsize=2)
def token_bytes(tokenizer: str) -> dict[int, bytes]:
    """The bytes of each id, by the reversed letter table; special tokens stand for their own text."""
    own = Tokenizer.from_str(tokenizer)
    special = own.get_added_tokens_decoder()
    back = {letter: chr(byte) for byte, letter in byte_letters().items()}
    table = str.maketrans(back)
    return {i: token.encode() if i in special else token.translate(table).encode("latin-1") for token, i in own.get_vocab().items()}


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``ids_col``: each whole text's ids as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the text of a tokenizer file.  Strings of special tokens are ordinary text.  Null and empty texts
    have no ids.  Other columns pass through; one named ``ids_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _encoded(texts, shared.value)

    return docs.withColumn(ids_col, F.arrow_udf(encoded, "binary")(F.col(text_col)))


def decode_ids(rows: DataFrame, tokenizer: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``rows`` with ``bytes_col``: the bytes that the ids stand for.

    Lists of ids may be cut anywhere, also inside a character: bytes of successive lists join to the bytes of the whole.
    Null ids give null; an id that the tokenizer lacks raises an error.  Other columns pass through.
    """
    shared = rows.sparkSession.sparkContext.broadcast(token_bytes(tokenizer))  # tasks need no tokenizer to decode

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield _decoded(lists, shared.value)

    return rows.withColumn(bytes_col, F.arrow_udf(decoded, "binary")(F.col(ids_col)))


def _encoded(texts: pa.Array, tokenizer: str) -> pa.Array:
    return pa.array([ids for at in range(0, len(texts), TEXTS_AT_ONCE)
                     for ids in encoder(tokenizer).encode(texts.slice(at, TEXTS_AT_ONCE).to_pylist())], pa.binary())


def _decoded(lists: pa.Array, held: dict[int, bytes]) -> pa.Array:
    return pa.array([None if ids is None else b"".join(map(held.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                     for ids in (i.as_py() for i in lists)], pa.binary())


def encode_and_decode(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids",
                      bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the columns of ``encode_texts`` and of ``decode_ids`` on its ids, from one Python worker per task.

    Each step on its own needs a worker, so this takes about half their memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, token_bytes(tokenizer)))

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids = _encoded(texts, shared.value[0])
            yield pa.StructArray.from_arrays([ids, _decoded(ids, shared.value[1])], ["ids", "decoded"])

    found = F.arrow_udf(both, "struct<ids binary, decoded binary>")(F.col(text_col))
    return docs.withColumns({ids_col: found["ids"], bytes_col: found["decoded"]})


def readable(decoded: Column) -> Column:
    """Decoded bytes as text; what is left of a character that was cut off shows as U+FFFD."""
    return F.make_valid_utf8(decoded.cast("string"))


def character_spans(rows: DataFrame, tokenizer: str, ids_col: str = "ids", spans_col: str = "spans") -> DataFrame:
    """``rows`` with ``spans_col``: for each id the characters that it touches, from ``start`` up to ``end``.

    ``ids_col`` holds a whole text's ids.  Ids that share a character both name it, so spans may overlap by one.  Null
    ids give null.  Other columns pass through.
    """
    shared = rows.sparkSession.sparkContext.broadcast(token_bytes(tokenizer))  # tasks need no tokenizer to decode
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def located(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held = shared.value
        for lists in batches:
            yield pa.array([None if ids is None else spans([held[i] for i in np.frombuffer(ids, "<u4").tolist()])
                            for ids in (i.as_py() for i in lists)], kind)

    return rows.withColumn(spans_col, F.arrow_udf(located, "array<struct<start int, end int>>")(F.col(ids_col)))


def spans(tokens: list[bytes]) -> list[dict[str, int]]:
    """First character and the one after the last of each token, by a map from bytes to characters."""
    data = np.frombuffer(b"".join(tokens), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    ends = np.cumsum([len(t) for t in tokens], dtype=np.int64)
    starts = ends - [len(t) for t in tokens]
    return [{"start": a, "end": b} for a, b in zip(character[starts].tolist(), (character[ends - 1] + 1).tolist())] if tokens else []
