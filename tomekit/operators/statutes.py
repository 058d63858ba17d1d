"""Statute manuals (HTML) to sections and keyed retrieval chunks.

A statute file is split at classed ``h1``-``h4`` headings in one pass per file
(``split`` and ``regexp_extract_all`` with the same pattern give aligned
bodies and headings); title, part and chapter headings carry forward with a
``last(ignorenulls)`` window per file, where a part heading emits an empty
chapter so that the chapter is cleared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomekit.functions.html import html_to_text
from tomekit.functions.ranking import top_per_group
from tomekit.functions.text import collapse_ws, sha1_hex, strip_ws

# A classed h1-h4 heading: group 1 is the level, group 3 the class value, group 4 the inner HTML.
CLASSED_HEADING = (r"(?is)<h([1-4])\b([^>]*?\bclass\s*=\s*[\"']([^\"']*)[\"'][^>]*)>(.*?)</h\1\s*>")

# Statute manual file names in priority order (shell-style patterns on the file name).
EDITION_FILE_PATTERNS = ["title18.html", "*usc18*.htm*", "PRELIMusc18.htm", "*.html", "*.htm"]

SOURCE_TYPE = "usc"
SLUG_MAX = 187


def _has_class(classes: Column, name: str) -> Column:
    return F.lower(classes).rlike(r"(^|\s)" + name + r"(\s|$)")


def statute_text(files: DataFrame) -> DataFrame:
    """``path, edition, text`` of every HTML manual file."""
    return files.filter(F.col("media_type") == "text/html").select(
        "path", "edition", html_to_text("content").alias("text"))


def segment_statutes(files: DataFrame) -> DataFrame:
    """One row per section heading with its title, part and chapter headings,
    section number, cleaned body, position and per-chapter count."""
    html_files = files.filter(F.col("media_type") == "text/html")
    pieces = html_files.select(
        "path", "edition",
        F.regexp_extract_all("content", F.lit(CLASSED_HEADING), 3).alias("classes"),
        F.regexp_extract_all("content", F.lit(CLASSED_HEADING), 4).alias("inner"),
        F.slice(F.split("content", CLASSED_HEADING, -1), 2, 1 << 30).alias("bodies"),
    )
    heads = pieces.select(
        "path", "edition",
        F.posexplode(F.arrays_zip("classes", "inner", "bodies")).alias("idx", "h"))
    w = Window.partitionBy("path").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    cls = F.col("h.classes")
    is_section = _has_class(cls, "section-head")
    marked = heads.select(
        "path", "edition", "idx", is_section.alias("is_section"),
        F.col("h.inner").alias("heading_html"), F.col("h.bodies").alias("body_html"),
        F.when(_has_class(cls, "usc-title-head"), F.col("h.inner")).alias("t_mark"),
        F.when(_has_class(cls, "part-head"), F.col("h.inner")).alias("p_mark"),
        F.when(_has_class(cls, "chapter-head"), F.col("h.inner"))
        .when(_has_class(cls, "part-head"), F.lit("")).alias("c_mark"),
    )
    carried = marked.select(
        "path", "edition", "idx", "is_section", "heading_html", "body_html",
        F.last("t_mark", ignorenulls=True).over(w).alias("t"),
        F.last("p_mark", ignorenulls=True).over(w).alias("p"),
        F.last("c_mark", ignorenulls=True).over(w).alias("c"),
    ).filter("is_section")
    sections = carried.select(
        "path", "edition", "idx",
        html_to_text("t").alias("title_heading"),
        html_to_text("p").alias("part_heading"),
        F.when(F.col("c") != "", html_to_text("c")).alias("chapter_heading"),
        html_to_text("heading_html").alias("section_heading"),
        html_to_text("body_html").alias("body"),
    )
    num = F.regexp_extract("section_heading", r"§([^.]*)", 1)
    ordered = Window.partitionBy("path").orderBy("idx")
    chapter = Window.partitionBy("edition", "part_heading", "chapter_heading")
    return sections.select(
        "path", "edition", F.row_number().over(ordered).cast("int").alias("ordinal"),
        "title_heading", "part_heading", "chapter_heading",
        F.when(F.col("section_heading").contains("§"), strip_ws(num)).alias("section_no"),
        "section_heading", "body",
        F.count("*").over(chapter).cast("int").alias("sections_in_chapter"),
    )


def statute_headings(files: DataFrame) -> DataFrame:
    """``path, edition, place, level, heading``: title, part, chapter and section headings (levels 0 to 3) in document order."""
    found = files.filter(F.col("media_type") == "text/html").select("path", "edition", F.posexplode(F.arrays_zip(
        F.regexp_extract_all("content", F.lit(CLASSED_HEADING), 3).alias("classes"),
        F.regexp_extract_all("content", F.lit(CLASSED_HEADING), 4).alias("inner"))).alias("place", "h"))
    level = F.coalesce(*[F.when(_has_class(F.col("h.classes"), name), F.lit(i))
                         for i, name in enumerate(("usc-title-head", "part-head", "chapter-head", "section-head"))])
    return found.select("path", "edition", "place", level.alias("level"), html_to_text("h.inner").alias("heading")).filter("level is not null")


def slugify(c: Column) -> Column:
    """Characters outside ``A-Za-z0-9_-`` become hyphens; hyphens trimmed at both
    ends; cut to 187 characters; trailing hyphens removed."""
    s = F.regexp_replace(F.regexp_replace(c, "[^A-Za-z0-9_-]", "-"), "^-+|-+$", "")
    return F.regexp_replace(F.substring(s, 1, SLUG_MAX), "-+$", "")


def estimated_tokens(text: Column) -> Column:
    """``max(1, floor(chars / 4 + 0.9999))``."""
    return F.greatest(F.lit(1), F.floor(F.length(text) / 4 + 0.9999)).cast("int")


def chunk_key(source_type: Column, source_path: Column, semantic_path: Column,
              part: Column | None = None) -> Column:
    """Stable chunk id: slug of ``type|path|semantic path`` (plus ``|part``), a
    hyphen, and the first 12 hex digits of its SHA-1."""
    raw = F.concat_ws("|", source_type, source_path, semantic_path, *([part] if part is not None else []))
    return F.concat(slugify(raw), F.lit("-"), F.substring(sha1_hex(raw), 1, 12))


def keyed_sections(sections: DataFrame) -> DataFrame:
    """Statute sections as retrieval chunks with ``chunk_id``, ``semantic_path``
    and ``estimated_tokens``."""
    semantic = F.concat_ws(" > ", "title_heading", "part_heading", "chapter_heading", "section_heading")
    return (sections.withColumn("source_type", F.lit(SOURCE_TYPE))
            .withColumn("semantic_path", semantic)
            .withColumn("chunk_id", chunk_key(F.col("source_type"), F.col("path"), F.col("semantic_path")))
            .withColumn("estimated_tokens", estimated_tokens(F.col("body"))))


def chunk_cost_stats(chunks: DataFrame, price_per_million: float = 0.02) -> DataFrame:
    """Chunk counts, tokens and embedding cost overall and per edition."""
    agg = chunks.rollup("edition").agg(
        F.count("*").alias("chunks"), F.coalesce(F.sum("estimated_tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.grouping("edition").alias("g"))
    return agg.select(
        F.when(F.col("g") == 1, "all").otherwise("edition").alias("level"),
        F.col("edition").cast("int"), "chunks", "tokens",
        F.round(F.col("tokens") / 1_000_000 * price_per_million, 6).alias("cost"))


def cap_per_source(chunks: DataFrame, per_source: int = 50, limit: int = 120,
                   source: str = "edition", order: tuple[str, ...] = ("edition", "ordinal")) -> DataFrame:
    """The first ``per_source`` chunks of each source, then the first ``limit``
    overall, in corpus order, numbered by ``corpus_rank``."""
    kept = top_per_group(chunks, [source], [F.col(c) for c in order], per_source, "_r").drop("_r")
    top = kept.orderBy(*order).limit(limit)
    return top.withColumn("corpus_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _glob_regex(pattern: str) -> str:
    import re
    return "^" + ".*".join(re.escape(p) for p in pattern.split("*")) + "$"


def pick_editions(files: DataFrame, patterns: list[str] = EDITION_FILE_PATTERNS) -> DataFrame:
    """One statute file per year directory: the smallest path among files
    matching the earliest pattern that matches any."""
    year_re = r"^usc/([0-9]+)/.+"
    cand = files.filter(F.col("path").rlike(year_re)).select(
        "path", F.regexp_extract("path", year_re, 1).cast("int").alias("year"),
        F.regexp_extract("path", "[^/]+$", 0).alias("name"))
    rank = F.lit(None).cast("int")
    for i in range(len(patterns), 0, -1):
        rank = F.when(F.col("name").rlike(_glob_regex(patterns[i - 1])), F.lit(i)).otherwise(rank)
    return (cand.withColumn("pattern_rank", rank).filter(F.col("pattern_rank").isNotNull())
            .groupBy("year").agg(F.min(F.struct("pattern_rank", "path")).alias("m"))
            .select("year", F.col("m.path").alias("chosen_path"), F.col("m.pattern_rank").alias("pattern_rank")))


def compare_editions(sections: DataFrame) -> DataFrame:
    """Sections that were added, removed, changed or left unchanged from each edition to the next.

    ``sections`` has ``source_type, edition, section, place, text``; parts of one
    section are read in order of ``place``, and white space alone is no change.
    """
    parts = F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda part: part["text"])
    whole = (sections.filter("section is not null").groupBy("source_type", "edition", "section")
             .agg(F.sha2(collapse_ws(F.array_join(parts, " ")), 256).alias("digest")))
    editions = whole.select("source_type", "edition").distinct()
    later = F.lead("edition").over(Window.partitionBy("source_type").orderBy("edition"))
    steps = editions.select("source_type", F.col("edition").alias("from_edition"), later.alias("to_edition")).filter("to_edition is not null")
    none = F.lit(None).cast("string")
    old = whole.withColumnRenamed("edition", "from_edition").join(steps, ["source_type", "from_edition"])
    new = whole.withColumnRenamed("edition", "to_edition").join(steps, ["source_type", "to_edition"])
    both = (old.withColumn("new", none).withColumnRenamed("digest", "old")
            .unionByName(new.withColumn("old", none).withColumnRenamed("digest", "new"))
            .groupBy("source_type", "from_edition", "to_edition", "section").agg(F.max("old").alias("old"), F.max("new").alias("new")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old") == F.col("new"), "unchanged").otherwise("changed"))
    return both.select("source_type", "from_edition", "to_edition", "section", change.alias("change"))
