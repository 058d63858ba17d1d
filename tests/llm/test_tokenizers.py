"""Byte-level ids and token alignment against the tokenizer libraries, on small texts that the tests make up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tomekit.llm import alignment, bytebpe
from tomekit.llm.tokens import encoder

PARTS = ["a", " ", "the", " in", "\n", "  ", "\t", "é", "日", "ß", "\x1c", "\xa0", "😀", "'s", "42", "<s>", "<0x41>", "\x00", ";\r", "　", "<|endoftext|>", "ontion"]


def made_up_texts(count: int, parts=PARTS) -> list[str | None]:
    draw = random.Random(8)
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(40))) for _ in range(count)]
    return [None, "", " ", "word " * 4000, "x" * 3000, *texts, *texts[:5] * 3]


@pytest.fixture(scope="module")
def by_rank():
    return bytebpe.tokenizer_of_ranks(bytebpe.read_ranks())


def documents(spark, texts):
    """Also holds columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, digest string, n_a long")


def test_ids_equal_those_of_the_rank_file(spark, by_rank):
    texts = made_up_texts(300)
    own = tiktoken.Encoding("own", pat_str=bytebpe.PATTERN, mergeable_ranks=bytebpe.read_ranks(), special_tokens={})
    docs = documents(spark, texts)
    for rows in (bytebpe.decode_ids(bytebpe.encode_texts(docs, by_rank), by_rank), bytebpe.encode_and_decode(docs, by_rank)):
        assert rows.columns == ["doc_id", "text", "digest", "n_a", "ids", "decoded"]
        found = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in rows.collect()}
        assert found == {i: (own.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}


def test_every_character_class_is_split_alike(by_rank):
    own = tiktoken.Encoding("own", pat_str=bytebpe.PATTERN, mergeable_ranks=bytebpe.read_ranks(), special_tokens={})
    texts = [f"a{chr(c)}1{chr(c)} b" for c in range(0, 0x20000, 7) if not 0xD800 <= c < 0xE000]
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder(by_rank).encode(texts)] == own.encode_ordinary_batch(texts, num_threads=2)


def test_characters_may_be_cut(spark, by_rank):
    text = "é 😀 naïve 日本"
    rows = bytebpe.character_spans(bytebpe.encode_texts(documents(spark, [text, None]), by_rank), by_rank).orderBy("doc_id").collect()
    ids = np.frombuffer(rows[0].ids, "<u4")
    assert rows[1].spans == [] and len(rows[0].spans) == len(ids)
    end = 0
    for token, (first, last) in zip(ids.tolist(), rows[0].spans):
        held = bytebpe.token_bytes(by_rank)[token]
        assert first <= end <= last and held in text[first:last].encode()
        end = last
    assert end == len(text)
    cuts = spark.createDataFrame([(i, bytearray(ids[i:i + 1].tobytes())) for i in range(len(ids))] + [(99, None)], "at int, ids binary")
    parts = bytebpe.decode_ids(cuts, by_rank).withColumn("text", bytebpe.readable(F.col("decoded"))).orderBy("at").collect()
    assert b"".join(bytes(r.decoded) for r in parts[:-1]).decode() == text and parts[-1].decoded is None
    assert any("�" in r.text for r in parts[:-1])


def plain_alignment(texts):
    """Both libraries on each whole text, and every pair of tokens looked at."""
    files = alignment.read_tokenizers()
    a, b = Tokenizer.from_str(files.a), SentencePieceProcessor(model_proto=files.b)
    a.encode_special_tokens = True
    held = bytebpe.token_bytes(files.a)
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    groups, links = [], []
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if text and b"".join(map(piece, ids_b)) != (" " + text).encode():
            ids_a = ids_b = []
        ends_a, ends_b = (np.cumsum([len(x) for x in tokens]).tolist() for tokens in (map(held.get, ids_a), map(piece, ids_b)))
        own, first = [], (0, 0)
        for end in sorted(set(ends_a) & set(ends_b)):
            last = ends_a.index(end) + 1, ends_b.index(end) + 1
            own.append((ids_a[first[0]:last[0]], ids_b[first[1]:last[1]]))
            first = last
        groups.append((len(ids_a), len(ids_b), own))
        links.append([(x[-1], y[-1]) for x, y in own])
    count = Counter(link for own in links for link in own)
    best = {}
    for (_, y), n in count.items():
        best[y] = max(best.get(y, 0), n)
    out = {}
    for i, ((n_a, n_b, own), linked) in enumerate(zip(groups, links)):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own)
        out[i] = (n_a, n_b, len(own), len(own), sum(count[x] == best[x[1]] for x in linked), sum(count[x] for x in linked),
                  hashlib.sha256(written.encode()).hexdigest() if own else "")
    return out


def test_alignment_equals_the_libraries(spark, monkeypatch):
    monkeypatch.setattr(alignment, "HOT_TEXTS", 20)
    texts = made_up_texts(250, [*PARTS[:13], *PARTS[15:]]) + ["x▁y", "▁"] + ["many copies of this"] * 60
    rows = alignment.align_documents(documents(spark, texts), alignment.read_tokenizers()).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == plain_alignment(texts)


def test_alignment_of_an_empty_table(spark):
    assert alignment.align_documents(documents(spark, []), alignment.read_tokenizers()).count() == 0
    assert [tuple(r) for r in alignment.align_documents(documents(spark, [None]), alignment.read_tokenizers()).collect()] == [(0, 0, 0, 0, 0, 0, 0, "")]
