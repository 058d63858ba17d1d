"""Find benchmark passages in training documents by winnowing.

From every run of neighbouring word k-grams the one with the smallest hash is a fingerprint.  Texts that share a span
of ``window`` words share all k-grams of it and so its fingerprint, wherever the span lies.  Documents that share one
with a benchmark item are looked at again around the hit, where whole windows are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomekit.llm.scratch import Scratch

#: Tables up to this many rows are broadcast; longer ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: runs of ASCII digits, letters (A-Z lower-cased) and non-ASCII characters."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def _spans(words: Column, size: int | Column) -> Column:
    """Hash of every run of ``size`` words; none if the text is shorter."""
    places = F.sequence(F.lit(1), F.size(words) - size + 1)
    return F.when(F.size(words) >= size, F.transform(places, lambda i: F.xxhash64(F.slice(words, i, size)))).otherwise(
        F.array().cast("array<bigint>"))


def _grams(words: Column, size: int) -> Column:
    places = F.sequence(F.lit(0), F.size(words) - size)
    return F.when(F.size(words) >= size, F.transform(
        places, lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(size))))).otherwise(
        F.array().cast("array<bigint>"))


def _winnowed(grams: Column, run: int) -> Column:
    """The smallest of every ``run`` neighbouring hashes."""
    places = F.sequence(F.lit(0), F.size(grams) - run)
    return F.when(F.size(grams) >= run, F.array_distinct(F.transform(
        places, lambda i: F.least(*(F.get(grams, i + j) for j in range(run)))))).otherwise(F.array().cast("array<bigint>"))


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def contaminated_words(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for every document.

    A document word is hit if it lies in a run of ``window`` words that some benchmark item has too; an item of fewer
    words has to occur whole.  ``item_ids`` are the items with such runs, sorted as strings.  Null and wordless texts
    have no words and no hits, items without words match nothing, and repeated items are all named.  Other columns are
    ignored.  Spans are compared by 64-bit hashes.
    """
    scratch = Scratch(docs.sparkSession)
    run = window - gram + 1
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = scratch.store(benchmark.select(F.col(item_col).cast("string").alias("item_id"),
                                           word_hashes(F.col(item_text_col)).alias("words")).filter("size(words) > 0"), "items")
    short = sorted(r[0] for r in items.filter(F.size("words") < window).select(F.size("words")).distinct().collect())
    length = F.least(F.size("words"), F.lit(window))
    windows = scratch.store(items.select("item_id", F.explode(_spans(F.col("words"), length)).alias("span")).distinct(), "windows")
    marks = items.select(F.explode(F.when(F.size("words") < window, _spans(F.col("words"), length))
                                   .otherwise(_winnowed(_grams(F.col("words"), gram), run))).alias("mark")).distinct()
    marks = _small(scratch.store(marks, "marks"))

    def doc_marks(words: Column) -> Column:
        own = _once(_grams(words, gram), lambda grams: _winnowed(grams, run))
        return F.array_distinct(F.concat(own, *(_spans(words, n) for n in short))) if short else own

    marked = scratch.store(docs.select("doc_id", _once(word_hashes(F.col("text")), lambda words: F.struct(
        F.size(words).alias("n_words"), doc_marks(words).alias("marks"))).alias("found")).select("doc_id", "found.*"), "marked")
    met = scratch.store(marked.select("doc_id", F.explode("marks").alias("mark")).join(marks, "mark")
                        .groupBy("doc_id").agg(F.collect_set("mark").alias("met")), "met")

    def near(words: Column) -> Column:
        """(place, length, hash) of the whole windows around a hit."""
        grams = _grams(words, gram)
        places = F.when(F.size(words) >= window, F.sequence(F.lit(1), F.size(words) - window + 1)).otherwise(
            F.array().cast("array<int>"))
        whole = _once(grams, lambda found: F.filter(places, lambda i: F.arrays_overlap(F.slice(found, i, run), F.col("met"))))
        parts = [F.transform(whole, lambda i: _span(words, i, window))]
        parts += [_placed(words, n) for n in short]
        return F.concat(*parts)

    spans = (docs.join(_small(met), "doc_id")
             .select("doc_id", F.explode(_once(word_hashes(F.col("text")), near)).alias("at")).select("doc_id", "at.*"))
    hits = scratch.store(spans.join(_small(windows.select("span").distinct()), "span"), "hits")
    covered = hits.groupBy("doc_id").agg(F.size(F.array_distinct(F.flatten(F.collect_list(
        F.sequence("place", F.col("place") + F.col("length") - 1))))).alias("n_hit"))
    named = (hits.select("doc_id", "span").distinct().join(_small(windows), "span").groupBy("doc_id")
             .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    found = scratch.store(covered.join(named, "doc_id"), "result")
    heads = scratch.store(marked.select("doc_id", "n_words"), "heads")
    scratch.keep("result", "heads")
    return heads.join(found, "doc_id", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def _placed(words: Column, length: int) -> Column:
    """All runs of ``length`` words with their places."""
    places = F.sequence(F.lit(1), F.size(words) - length + 1)
    return F.when(F.size(words) >= length, F.transform(places, lambda i: _span(words, i, length))).otherwise(
        F.array().cast("array<struct<place:int,length:int,span:bigint>>"))


def _span(words: Column, place: Column, length: int) -> Column:
    return F.struct(place.alias("place"), F.lit(length).alias("length"), F.xxhash64(F.slice(words, place, length)).alias("span"))


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
