"""Spelling variants against every pair of words, on small texts that the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter

from tomekit.llm import spelling


def is_near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced character."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, length: int, count: int, ratio: int):
    seen = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in seen.items() if len(w) >= length and n >= count}
    near = {w: [u for u in words if is_near(u, w)] for w in words}
    form = {w: min(near[w], key=lambda u: (-words[u], u)) for w in words if near[w]}
    form = {w: u for w, u in form.items() if words[u] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def documents(spark, texts):
    """Also holds columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, word string, n long")


def found(rows):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows.collect()}


def test_variants_equal_brute_force(spark):
    draw = random.Random(6)
    words = ["".join(draw.choice("aabé") for _ in range(draw.randrange(3, 7))) for _ in range(150)]
    texts = [None, "", "12 -- ,", *(" ".join(draw.choices(words, range(1, 151), k=60)) for _ in range(40)), "ÀÉaab Aab ÀÉaab éé÷"]
    assert found(spelling.spelling_variants(documents(spark, texts), least_length=3, ratio=2)) == expected(texts, 3, 2, 2)


def test_forms_are_followed_to_the_root(spark):
    texts = ["abcdefgh " * 2, "abcdefgx " * 20, "abcdefyx " * 200, "abcdezyx " * 2000, "abcdwzyx " * 20000, "alone here words words"]
    rows = found(spelling.spelling_variants(documents(spark, texts)))
    assert rows == expected(texts, 7, 2, 10)
    assert rows["abcdefgh"][:2] == ("abcdefgx", "abcdwzyx")


def test_very_long_words(spark):
    long = "ab" * 20_000
    texts = [long, long, long[:-1], long[:-1] + "!" + "a" * 9, "a" * 10, "a" * 9 + " " + "a" * 10]
    rows = found(spelling.spelling_variants(documents(spark, texts)))
    assert {w[:12]: r[2:4] for w, r in rows.items()} == {long[:12]: (2, 1), "a" * 10: (2, 1), "a" * 9: (2, 1)}
    assert len(rows) == 4


def test_no_words(spark):
    assert spelling.spelling_variants(documents(spark, [])).count() == 0
    assert spelling.spelling_variants(documents(spark, [None, "few words"])).count() == 0
