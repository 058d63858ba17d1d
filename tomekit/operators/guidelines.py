"""Paged guideline manuals: furniture removal, the statutory appendix and
citation lookups.

Line scans are window queries partitioned by file (or page) and ordered by
``line_no``: running counts split a page into segments that start at a
statute line, and ``min_by`` picks the first qualifying line of a segment.
Citation matching by exact value, prefix or substring is turned into
equi-joins by exploding the prefixes and substrings of the (small, bounded)
index entries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomekit.functions.text import parse_json, strip_ws

CODING_GUIDELINES = "icd/2019/guidelines.json"
GUIDELINE_MANUALS = r"^guidelines/[0-9]+/[^/]*\.json$"

# Running header of the coding guidelines, dropped with or without a final period.
CODING_HEADER = "ICD-10-CM Official Guidelines for Coding and Reporting"
# Scan debris lines of the guideline manuals, compared after trimming.
DEBRIS_LINES = ["=", "Il", "ǁ", "|", "*", "**"]

APPENDIX_MARK = "APPENDIX A"
INDEX_MARK = "INDEX TO GUIDELINES MANUAL"
STATUTE_LINE = r"^[0-9]+\s+U\.S\.C\.\s+§{1,2}\s+.+$"
GUIDELINE_REF = r"\b[0-9][A-Z][0-9]+\.[0-9]+\b"


def drop_page_furniture(lines: DataFrame) -> DataFrame:
    """Drop blanks, running headers, page counters, bare numbers and debris,
    by each manual's preset; kept rows keep their original ``line_no``."""
    coding = F.col("path") == CODING_GUIDELINES
    manual = F.col("path").rlike(GUIDELINE_MANUALS)
    norm = strip_ws(F.regexp_replace(F.translate("line", "‘’“”", "''\"\""), "[ \t]+", " "))
    coding_drop = ((norm == "") | (norm == F.concat(F.lit("FY "), F.col("edition").cast("string")))
                   | norm.isin(CODING_HEADER, CODING_HEADER + ".") | norm.rlike(r"^Page [0-9]+ of [0-9]+$"))
    t = strip_ws("line")
    manual_drop = ((t == "") | t.isin(DEBRIS_LINES) | t.rlike(r"^[0-9]+$")
                   | (t == F.concat(F.lit("Guidelines Manual (November 1, "), F.col("edition").cast("string"),
                                    F.lit(")"))))
    drop = F.when(coding, coding_drop).when(manual, manual_drop).otherwise(F.lit(False))
    return lines.filter(~drop)


def statute_cross_reference(lines: DataFrame) -> DataFrame:
    """Statute lines of each manual's statutory appendix with the guideline
    sections on the first later line of the same page that lists any.

    ``lines`` are paged-manual lines of the guideline manuals.  Pages before
    the first ``APPENDIX A`` page are skipped; once an entry exists, a page
    containing the index heading ends the file.
    """
    manual = lines.filter(F.col("path").rlike(GUIDELINE_MANUALS))
    pages = manual.groupBy("path", "page_no").agg(
        F.bool_or(F.col("line").contains(APPENDIX_MARK)).alias("has_app"),
        F.bool_or(F.col("line").contains(INDEX_MARK)).alias("has_idx"))
    start = pages.filter("has_app").groupBy("path").agg(F.min("page_no").alias("start_page"))
    body = (manual.join(start, "path").filter(F.col("page_no") >= F.col("start_page"))
            .withColumn("t", strip_ws("line")).filter(F.col("t") != ""))
    is_statute = F.col("t").rlike(STATUTE_LINE)
    is_stop = is_statute | F.col("t").contains(APPENDIX_MARK) | F.col("t").contains(INDEX_MARK)
    w = Window.partitionBy("path", "page_no").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    seg = body.select(
        "path", "edition", "page_no", "line_no", "t", is_statute.alias("statute"),
        F.sum(is_stop.cast("int")).over(w).alias("seg"),
        F.regexp_extract_all("t", F.lit(GUIDELINE_REF), 0).alias("refs"))
    heads = seg.filter("statute").select("path", "edition", "page_no", "seg",
                                         F.col("t").alias("statute_citation"))
    firsts = (seg.filter(~F.col("statute") & (F.size("refs") > 0))
              .groupBy("path", "page_no", "seg").agg(F.min_by("refs", "line_no").alias("refs")))
    entries = heads.join(firsts, ["path", "page_no", "seg"]).select(
        "path", "edition", "page_no", "statute_citation",
        F.array_distinct("refs").alias("guideline_sections"))
    first_entry = entries.groupBy("path").agg(F.min("page_no").alias("first_page"))
    ends = (pages.filter("has_idx").join(first_entry, "path")
            .filter(F.col("page_no") > F.col("first_page"))
            .groupBy("path").agg(F.min("page_no").alias("end_page")))
    kept = (entries.join(ends, "path", "left")
            .filter(F.col("end_page").isNull() | (F.col("page_no") < F.col("end_page"))))
    return kept.select("path", "edition", "statute_citation", "guideline_sections").distinct()


def citation_key(citation: Column) -> Column:
    """Lower-case ASCII letters and digits of a citation, nothing else."""
    return F.regexp_replace(F.lower(citation), "[^a-z0-9]", "")


def _marked(request: Column) -> Column:
    """The request in lower case, with ``<usc>`` for the code's name and one space for spaces and section signs."""
    named = F.regexp_replace(F.lower(request), "u[.]?s[.]?c[.]?", " <usc> ")
    return F.regexp_replace(F.translate(named, "§", " "), "(?U)\\s+", " ")


def citation_variants(request: Column) -> Column:
    """Keys under which a request is looked up, best first: all of it, without what stands in parentheses, and for a
    numbered title of the United States Code the title with its section, then the section alone."""
    parts = F.split(_marked(request), "<usc>")
    title = F.regexp_extract(F.get(parts, 0), "([0-9]+) $", 1)
    section = F.regexp_extract(F.get(parts, 1), "^ ([0-9]+[a-z]*)", 1)
    cited = (title != "") & (section != "")
    keys = F.array(citation_key(request), citation_key(F.regexp_replace(request, "[(][^)]*[)]", "")),
                   F.when(cited, F.concat(title, F.lit("usc"), section)), F.when(cited, section))
    return F.array_distinct(F.filter(keys, lambda key: key != ""))


def _part_of(text: str, length: int) -> Callable[[Column], Column]:
    return lambda start: F.substring(F.col(text), start, F.lit(length))


def match_citations(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Best matches of each request in each edition's statutory index.

    Tiers: 1 the whole entry, 2 its beginning if no digit follows, 3 any part of
    it (only for requests that name neither the code nor a section sign).  For
    each (request, edition) the first tier, then the first variant, with any
    match wins, with all its entries.
    """
    wanted = requests.select("request").distinct().select(
        "request", (~_marked(F.col("request")).contains("<usc>") & ~F.col("request").contains("§")).alias("loose"),
        F.posexplode(citation_variants(F.col("request"))).alias("place", "key"))
    entries = (index.groupBy("edition", "statute_citation")
               .agg(F.array_sort(F.collect_list(F.struct("path", "guideline_sections"))).alias("by_path"))
               .select("edition", "statute_citation", citation_key(F.col("statute_citation")).alias("entry"), F.array_distinct(
                   F.flatten(F.transform("by_path", lambda g: g["guideline_sections"]))).alias("guideline_sections")))
    # Keys meet the beginnings of entries; only keys that may stand anywhere meet parts, and only parts of their lengths.
    lengths = [r[0] for r in wanted.filter("loose").select(F.length("key")).distinct().collect()]
    size = F.length("entry")
    met_on = F.transform(F.sequence(F.lit(1), size), lambda n: F.left("entry", n))
    for length in lengths:
        met_on = F.concat(met_on, F.when(size >= length, F.transform(
            F.sequence(F.lit(1), size - length + 1), _part_of("entry", length))).otherwise(F.array().cast("array<string>")))
    met = wanted.join(entries.withColumn("key", F.explode(F.array_distinct(met_on))), "key")
    after = F.substring(F.col("entry"), F.length("key") + 1, F.lit(1))
    tier = (F.when(F.col("entry") == F.col("key"), 1)
            .when(F.col("entry").startswith(F.col("key")) & ~after.between("0", "9"), 2)
            .when(F.col("loose") & F.col("entry").contains(F.col("key")), 3))
    hits = met.withColumn("tier", tier).filter("tier is not null").withColumn("variant_no", F.col("place") + 1)
    best = hits.groupBy("request", "edition").agg(F.min(F.struct("tier", "variant_no")).alias("best"))
    return (hits.join(best, ["request", "edition"]).filter(F.struct("tier", "variant_no") == F.col("best"))
            .select("request", "edition", "statute_citation", "tier", "variant_no", "guideline_sections"))


def charged_statutes(sources: DataFrame) -> DataFrame:
    """Distinct statute strings of the charge lists (invalid JSON ignored)."""
    items = F.try_variant_get(parse_json("charges_or_offense_json"), "$", "array<variant>")
    text = F.coalesce(F.try_variant_get(F.col("item"), "$.statute", "string"),
                      F.when(F.schema_of_variant(F.col("item")) == "STRING",
                             F.try_variant_get(F.col("item"), "$", "string")))
    return (sources.select(F.explode(items).alias("item")).select(text.alias("request"))
            .filter(F.col("request").isNotNull() & (strip_ws("request") != "")).distinct())
