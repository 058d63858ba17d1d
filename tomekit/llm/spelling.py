"""Spelling variants: words that differ by one inserted, deleted or replaced character, found through pairs of trie nodes.

Every word is a path in a trie and, read backwards, one in a second trie.  A pair (node of a prefix, node of a suffix)
names all words that read so around one free position.  Two words of one length are near if they share a pair that skips
a character of both; a word is near a longer one if a pair that skips a character of the longer joins up to the shorter.
Nodes are numbered from parent to child by a 64-bit mixing function, so tasks agree on the numbers without a pass that
hands them out, and only integers are shuffled.

No two words of a pair have the same character at the free position: a pair holds at most one word per letter of the
alphabet, however large or skewed the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomekit.llm.bytetext import mix
from tomekit.llm.scratch import Scratch

#: A word: a run of Latin letters, of which only A to Z are lower-cased.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
WORDS_AT_ONCE = 2_000
_ROOTS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 1) -> DataFrame:
    """``word, n``: how often each word of enough characters stands in all texts.

    Tasks count first, so a frequent word is few rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(f"{LETTERS[:-1]}{{{least_length},}}").findall
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(find((text.as_py() or "").encode().lower().decode()))  # bytes lower A to Z alone
                if len(seen) > COUNTED_WORDS:
                    yield _columns(seen)
                    seen.clear()
        yield _columns(seen)

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _columns(seen: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])


def node_pairs(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(word, prefix node, suffix node, skips, joins) of all pairs of ``words``, word after word.

    ``skips``: the pair leaves out a character of the word; else prefix and suffix make up the whole word.  ``joins``: a
    shorter word may meet the pair.  Of equal characters in a row only the last does that, as without any of them the
    same word is left.
    """
    size = np.array([len(w) for w in words], np.int64)
    for some in _alike(size):
        length = int(size[some].max())
        signs = np.zeros((len(some), length + 1), np.uint64)
        for row, i in enumerate(some):
            signs[row, :size[i]] = np.frombuffer(words[i].encode("utf-32-le"), "<u4")
        own = size[some]
        prefix, suffix = (np.empty((len(some), length + 1), np.uint64) for _ in range(2))
        prefix[:, 0], suffix[:, length] = _ROOTS
        for at in range(length):
            prefix[:, at + 1] = mix(prefix[:, at] * _STEP + signs[:, at])
            back = length - 1 - at
            suffix[:, back] = np.where(back < own, mix(suffix[:, back + 1] * _STEP + signs[:, back]), _ROOTS[1])
        row, at = np.nonzero(np.arange(length + 1) < own[:, None])
        yield some[row], prefix[row, at], suffix[row, at + 1], np.ones(len(row), bool), signs[row, at] != signs[row, at + 1]
        row, at = np.nonzero(np.arange(length + 1) <= own[:, None])
        yield some[row], prefix[row, at], suffix[row, at], np.zeros(len(row), bool), np.ones(len(row), bool)


def _alike(size: np.ndarray) -> Iterator[np.ndarray]:
    """Words in groups of similar length, each with a bounded number of characters, padding included."""
    order = np.argsort(size, kind="stable")
    end = len(order)
    while end:
        first = max(0, end - max(1, WORDS_AT_ONCE * 64 // int(size[order[end - 1]] + 1)))
        yield order[first:end]
        end = first


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``number, n_near, near_n, near``: how many words are near each one, and the most frequent of them.

    ``vocabulary`` has ``word``, ``number`` (unique) and ``n``.  Of equally frequent near words the one with the smallest
    number is taken.  Words without near ones are left out.
    """
    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, n = (batch.column(i).to_numpy() for i in (1, 2))
            for word, prefix, suffix, skips, joins in node_pairs(batch.column(0).to_pylist()):
                for at in range(0, len(word), 1 << 17):
                    some = slice(at, at + (1 << 17))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in (prefix[some].view(np.int64), suffix[some].view(np.int64), -n[word[some]], number[word[some]], skips[some], joins[some])],
                        ["prefix", "suffix", "rare", "number", "skips", "joins"])

    pairs = vocabulary.select("word", "number", "n").mapInArrow(
        paired, "prefix long, suffix long, rare long, number long, skips boolean, joins boolean")
    met = (pairs.repartition("prefix", "suffix").groupBy("prefix", "suffix").agg(F.sort_array(F.collect_list(F.struct("rare", "number", "skips", "joins"))).alias("words"))
           .filter(F.size("words") > 1))
    # Two words that both skip a character here are near; one that is whole here is near those that may lose theirs.
    near = F.expr("""inline(transform(words, own -> named_struct('number', own.number, 'near', filter(words, other ->
        other.number <> own.number and case when own.skips and other.skips then true
                                            when own.skips then own.joins else other.skips and other.joins end))))""")
    return (met.select(near).filter(F.size("near") > 0).groupBy("number")
            .agg(F.sum(F.size("near")).alias("n_near"), F.min(F.struct(F.col("near")[0]["rare"], F.col("near")[0]["number"])).alias("best"))
            .select("number", F.col("n_near").cast("long"), (-F.col("best.rare")).alias("near_n"), F.col("best.number").alias("near")))


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word with enough characters and occurrences.

    ``form`` is the most frequent near word (of equals, the first in code-point order) if it occurs at least ``ratio``
    times as often as the word, else null; ``root`` is where the forms lead in the end, the word itself if it has none.
    Whole texts are read; null texts have no words; other columns don't matter.
    """
    scratch = Scratch(docs.sparkSession)
    words = count_words(docs, text_col, least_length).filter(F.col("n") >= least_count)
    # Ranges of words are numbered one after the other, so numbers are in code-point order.
    words = scratch.store(words.repartitionByRange("word").sortWithinPartitions("word").withColumn("number", F.monotonically_increasing_id()), "words")
    near = near_words(words).withColumnRenamed("number", "own")
    found = words.join(near, words["number"] == near["own"], "left").drop("own")
    found = scratch.store(found.withColumn("form", F.when(F.col("near_n") >= ratio * F.col("n"), F.col("near"))), "near")

    # Counts grow by the ratio with each step, so a way has few steps, and each turn doubles how far the rows see.
    roots = found.filter("form is not null").select("number", F.col("form").alias("root"))
    top = found.agg(F.max("n")).first()[0] or 0
    steps, turn = 1, 0
    while least_count * ratio ** steps < top:
        onward = roots.select(F.col("number").alias("root"), F.col("root").alias("next"))
        roots = scratch.store(roots.join(onward, "root", "left").select("number", F.coalesce("next", "root").alias("root")), f"roots-{turn}")
        steps, turn = 2 * steps, turn + 1

    named = lambda column: words.select(F.col("number").alias(column), F.col("word").alias(f"{column}_word"))
    return (found.join(roots, "number", "left").join(named("form"), "form", "left").join(named("root"), "root", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(F.col("form").isNotNull(), F.col("near_n")).alias("form_n")))
