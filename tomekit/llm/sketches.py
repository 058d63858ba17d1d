"""Document fingerprints: the k smallest hashes of a text's word shingles, as plain column expressions.

Sketches of parts merge into the sketch of the whole.  Two sketches tell how alike their texts are, how much of one
the other holds, and one tells how many distinct shingles its text has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomekit.functions.ranking import top_per_group

SIZE = 128
#: Hashes keep this many bits, so that a stored sketch stays short.
BITS = 48


def sketch(text: Column, words: int = 5, size: int = SIZE) -> Column:
    """The smallest ``size`` hashes, ascending, of all shingles of ``words`` lower-cased words; an array of longs.

    A text of fewer words is one shingle; null, empty and blank texts give an empty sketch.  Equal texts have equal
    sketches, and repeated passages count once.
    """
    spaced = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\f\r", "     ")
    hashes = F.transform(F.array_remove(F.split(spaced, " "), ""), lambda word: F.xxhash64(word))

    def shingles(found: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(found) - words)
        return (F.when(F.size(found) >= words,
                       F.transform(places, lambda i: _bits(F.xxhash64(*(F.get(found, i + j) for j in range(words))))))
                .when(F.size(found) > 0, F.array(_bits(F.xxhash64(found))))
                .otherwise(F.array().cast("array<bigint>")))

    # One-element array so that the word hashes are worked out once and not once per use.
    return F.get(F.transform(F.array(hashes), lambda found: _smallest(shingles(found), size)), F.lit(0))


def _bits(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BITS)


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(left: Column, right: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def merge_groups(sketches: DataFrame, keys: Sequence[str], column: str = "sketch", size: int = SIZE) -> DataFrame:
    """One sketch per group of parts; groups of any size are reduced before and after the shuffle."""
    hashes = sketches.select(*keys, F.explode(column).alias("_hash")).distinct()
    return (top_per_group(hashes, keys, ["_hash"], size, "_place").groupBy(*keys)
            .agg(F.sort_array(F.collect_list("_hash")).alias(column)))


def resemblance(left: Column, right: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both texts, 0 to 1; two empty sketches are alike."""
    both = merged(left, right, size)
    common = F.size(F.array_intersect(F.array_intersect(both, left), right))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(found: Column, size: int = SIZE) -> Column:
    """Number of distinct shingles: exact below ``size``, else estimated from how densely the smallest hashes lie."""
    spread = F.lit(float(size - 1)) * F.lit(2.0 ** BITS) / F.get(found, F.lit(size - 1))
    return F.when(F.size(found) < size, F.size(found).cast("double")).otherwise(spread)


def containment(part: Column, whole: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too, 0 to 1; an empty part is contained."""
    common = resemblance(part, whole, size) * distinct_shingles(merged(part, whole, size), size)
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(part, size)))


def as_text(found: Column) -> Column:
    """A sketch as base64 text of its hashes, six bytes each."""
    packed = F.unhex(F.array_join(F.transform(found, lambda h: F.lpad(F.hex(h), BITS // 4, "0")), ""))
    return F.translate(F.base64(packed), "\r\n", "")
