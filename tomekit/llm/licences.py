"""Recognize texts that are a known licence, by a digest of their canonical form."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use interchangeably, and the one that the canonical form keeps.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "artefact": "artifact", "authorisation": "authorization",
    "authorised": "authorized", "cancelled": "canceled", "catalogue": "catalog", "centre": "center",
    "copyright holder": "copyright owner", "favour": "favor", "fulfil ": "fulfill ", "initialise": "initialize",
    "judgement": "judgment", "labelling": "labeling", "licence": "license", "non commercial": "noncommercial",
    "organisation": "organization", "per cent": "percent", "practise": "practice", "programme": "program",
    "recognised": "recognized", "sub license": "sublicense", "utilisation": "utilization", "whilst": "while",
    "wilful": "willful",
}


#: Titles that stand above the short licences, whose texts are also found without one.
TITLES = {
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "Zlib": ("zlib License", "The zlib License", "zlib/libpng License", "The zlib/libpng License"),
}
#: Ends the terms of licences that go on with advice on how to apply them, which many copies leave out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: Start of a line that names who holds the copyright: a sign, a year, a placeholder or a name follows the word.  Licence
#: texts wrapped before "copyright notice" or "copyright holders" go on in such a line and are kept.
NOTICE = (r"(?m)^[\s*#/;-]*(?:(?i:copyright|\(c\)|©)[\s:,]*(?:(?i:\(c\)|©|by\b)|[\d<\[{])|©"
          r"|Copyright:?[ \t]+(?!(?i:holder|owner|notice|licen[cs]e|law|act|and|or|in|statement|interest|treaty)s?\b)\p{Lu}).*$")


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines, comment marks and punctuation, in one spelling, words one space apart."""
    kept = F.regexp_replace(F.coalesce(text, F.lit("")), NOTICE, " ")
    # After a (b), a line that begins with (c) is an item of a list.
    kept = F.lower(F.when(F.lower(kept).contains("(b)"), kept).otherwise(F.regexp_replace(kept, r"(?mi)^[\s*#/;-]*\(c\).*$", " ")))
    kept = F.regexp_replace(kept, r"\ball\s+rights\s+reserved\b", " ")
    plain = F.regexp_replace(F.regexp_replace(kept, r"\bhttp://", "https://"), r"[^\p{L}\p{N}]+", " ")
    for spelling, common in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(common))
    return F.trim(plain)


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text`` of the licences that come with the library, with a row for each usual title and ending."""
    folder = files("tomekit.llm") / "licence_texts"
    rows = []
    for name, text in [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]:
        rows.append((name, text))
        if name in TITLES:
            first, rest = text.split("\n\n", 1)
            body = rest if first in TITLES[name] else text
            rows += [(name, body), *((name, f"{title}\n\n{body}") for title in TITLES[name])]
        terms, end, _ = text.partition(END_OF_TERMS)
        if end:
            rows += [(name, terms), (name, terms + end)]
    return spark.createDataFrame(sorted(rows), "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, digest, licence`` for every document: the licence whose whole text it is, else null.

    ``known`` has ``licence`` and ``text``; of several with one canonical form the first by name counts.  Texts without
    a letter or digit (null and empty ones too) have the digest of the empty text and no licence.  Other columns are
    ignored.
    """
    digests = (known.select("licence", canonical(F.col("text")).alias("form")).filter("form <> ''")
               .groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("licence").alias("licence")))
    return (docs.select(F.col(id_col).alias("doc_id"), F.sha2(canonical(F.col(text_col)), 256).alias("digest"))
            .join(digests, "digest", "left").select("doc_id", "digest", "licence"))
