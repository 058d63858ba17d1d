"""Sections, contents pages and section lookups of the paged manuals.

All scans are per document and ordered by ``line_no``:

* heading levels come from ordered rules; a heading emits its text at its
  own level and an empty marker at deeper levels, so ``last(ignorenulls)``
  carries the open heading of every level and a shallower heading clears the
  deeper ones;
* contents entries are parsed by an ``aggregate`` over the contents lines of
  one document (a queue of detached markers needs order);
* locating contents titles in the body joins title keys with line n-grams
  (an equi-join), and each body line is assigned to the open entry of every
  level by the same carry-forward, so slicing needs no range join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomekit.functions.text import collapse_ws, strip_ws

# Heading rules of the coding guidelines: (level, pattern), tried in order.
CODING_HEADINGS = [(1, r"^Section [IVXL]+\.\s"), (2, r"^[A-Z]\.\s"), (3, r"^[0-9]+\.\s"), (4, r"^[a-z]\.\s")]
# Heading rules of the guideline manuals' bodies.
MANUAL_HEADINGS = [(1, r"^CHAPTER [A-Z]+$"), (2, r"^PART [A-Z]( - .*)?$"),
                   (3, r"^§[0-9][A-Z][0-9]+\.[0-9]+\.?(\s|$)")]

# Chapter numbers written as words in the guideline manual contents.
CHAPTER_WORDS = ["ONE", "TWO", "THREE", "FOUR", "FIVE", "SIX", "SEVEN", "EIGHT", "NINE", "TEN"]

# A guideline citation: section such as 2B1.1 and optional subsections such as (b)(1).
CITATION = r"§?\s*([0-9][A-Z][0-9]+\.[0-9]+)((?:\([A-Za-z0-9]+\))*)"
GUIDELINE_MANUALS = r"^guidelines/[0-9]+/[^/]*\.json$"
SECTION_LINE = r"^§([0-9][A-Z][0-9]+\.[0-9]+)\.?(\s+(.*))?$"

CONTENTS_MARKER = r"^(Section [IVXL]+\.|Appendix [A-Z0-9]+\.?|[A-Z]\.|[0-9]+\.|[a-z]\.|\(?[0-9]+\)|\(?[a-z]\))"


def one_manual_per_edition(lines: DataFrame) -> DataFrame:
    """Lines of one guideline manual of each edition: ``manual.json`` if there is one, else the first path."""
    manual = lines.filter(F.col("path").rlike(GUIDELINE_MANUALS))
    chosen = manual.groupBy("edition").agg(F.min_by("path", F.struct(~F.col("path").endswith("/manual.json"), "path")).alias("path"))
    return manual.join(chosen.select("path"), "path", "left_semi")


def marker_level(marker: Column) -> Column:
    """Outline level 1-6 from a marker's shape."""
    return (F.when(marker.rlike(r"^(Section|Appendix) "), 1).when(marker.rlike(r"^[A-Z]\.$"), 2)
            .when(marker.rlike(r"^[0-9]+\.$"), 3).when(marker.rlike(r"^[a-z]\.$"), 4)
            .when(marker.rlike(r"^\(?[0-9]+\)$"), 5).when(marker.rlike(r"^\(?[a-z]\)$"), 6))


def _level_of(text: Column, rules: Sequence[tuple[int, str]]) -> Column:
    level = F.lit(None).cast("int")
    for lvl, pattern in reversed(list(rules)):
        level = F.when(text.rlike(pattern), F.lit(lvl)).otherwise(level)
    return level


def _carry(df: DataFrame, level_col: str, text_col: str, levels: int, prefix: str = "h") -> DataFrame:
    """Add ``h1..hN``: the open heading of each level at every line."""
    w = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for lvl in range(1, levels + 1):
        mark = (F.when(F.col(level_col) == lvl, F.col(text_col))
                .when(F.col(level_col) < lvl, F.lit("")))
        out = out.withColumn(f"{prefix}{lvl}", F.last(mark, ignorenulls=True).over(w))
        out = out.withColumn(f"{prefix}{lvl}", F.when(F.col(f"{prefix}{lvl}") != "", F.col(f"{prefix}{lvl}")))
    return out


# Lines that open a part of a guideline section below its rule.
SECTION_PARTS = ("commentary", "application notes", "application note", "background", "introductory commentary", "historical note",
                 "statutory provisions")


def body_pages(lines: DataFrame) -> DataFrame:
    """``path, body_page``: the first body page of each paged manual.

    For the coding guidelines it is the first page with the running body
    header; for the guideline manuals the first page with a section citation.
    ``lines`` are raw manual lines (before furniture removal).
    """
    t = strip_ws("line")
    header = t.rlike(r"^ICD-10-CM Official Guidelines for Coding and Reporting\.?$")
    cite = t.rlike(SECTION_LINE)
    marked = lines.withColumn("is_body", F.when(F.col("path").rlike(r"^icd/"), header).otherwise(cite))
    return marked.filter("is_body").groupBy("path").agg(F.min("page_no").alias("body_page"))


def heading_segments(lines: DataFrame, rules: Sequence[tuple[int, str]]) -> DataFrame:
    """Leaf sections by ordered heading rules.

    A heading starts a segment and closes deeper open headings; text before
    the first heading and segments without body text are dropped.  Emits the
    heading path, citation (the heading's leading marker), page range, text
    and a context header.
    """
    levels = max(lvl for lvl, _ in rules)
    t = strip_ws("line")
    staged = lines.withColumn("t", t).filter(F.col("t") != "").withColumn("level", _level_of(F.col("t"), rules))
    w = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    carried = _carry(staged, "level", "t", levels).withColumn(
        "seg", F.sum(F.col("level").isNotNull().cast("int")).over(w))
    segs = (carried.filter(F.col("seg") > 0)
            .groupBy("path", "edition", "seg")
            .agg(F.min_by(F.struct(*[F.col(f"h{i}") for i in range(1, levels + 1)], "level", "t"),
                          F.col("line_no")).alias("head"),
                 F.min("page_no").alias("page_start"), F.max("page_no").alias("page_end"),
                 F.array_sort(F.collect_list(F.when(F.col("level").isNull(),
                                                    F.struct("line_no", "t")))).alias("body")))
    path = F.filter(F.array(*[F.col(f"head.h{i}") for i in range(1, levels + 1)]), lambda x: x.isNotNull())
    text = F.array_join(F.transform("body", lambda b: b["t"]), "\n")
    return (segs.filter(F.size("body") > 0)
            .select("path", "edition", F.col("seg").cast("int").alias("section_no"),
                    F.col("head.level").alias("level"), F.col("head.t").alias("heading"),
                    path.alias("heading_path"),
                    F.regexp_extract(F.col("head.t"), r"^(Section [IVXL]+\.|§[0-9][A-Z][0-9]+\.[0-9]+|[A-Za-z0-9]+\.)", 1)
                    .alias("citation"),
                    "page_start", "page_end", text.alias("text"),
                    F.array_join(path, " > ").alias("context_header")))


def guideline_sections(lines: DataFrame) -> DataFrame:
    """Citation-keyed sections of the guideline manuals.

    A citation line starts a section only when the citation is followed by
    nothing, a capital letter or ``[``.  The title is the rest of the line
    plus all wrapped lines of the same page up to the first ``(`` line, heading
    or line that ends a sentence.  A later bare
    citation (a continuation on another page) merges into the same section as
    a new block.
    """
    manual = one_manual_per_edition(lines)
    staged = manual.withColumn("t", strip_ws("line")).filter(F.col("t") != "")
    rest = F.regexp_extract("t", SECTION_LINE, 3)
    is_cite = F.col("t").rlike(SECTION_LINE) & ((rest == "") | rest.rlike(r"^[A-Z\[]"))
    run = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    marked = (staged.withColumn("cite", F.when(is_cite, F.regexp_extract("t", SECTION_LINE, 1)))
              .withColumn("head_rest", F.when(is_cite, rest))
              .withColumn("block", F.sum(is_cite.cast("int")).over(run))
              .filter(F.col("block") > 0))
    marked = marked.withColumn("citation", F.last("cite", ignorenulls=True).over(run))
    stop = (F.col("t").startswith("(") | F.col("t").rlike(r"^(CHAPTER|PART|APPENDIX)\b") | F.col("t").endswith(".")
            | F.lower("t").isin(*SECTION_PARTS))
    in_block = Window.partitionBy("path", "block").orderBy("line_no")
    marked = (marked.withColumn("stop", stop & F.col("cite").isNull())
              .withColumn("stopped", F.max(F.col("stop").cast("int")).over(
                  in_block.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("first_block", F.min("block").over(Window.partitionBy("path", "citation")))
              .withColumn("block_page", F.first("page_no").over(in_block)))
    is_title = (F.col("cite").isNull() & (F.col("stopped") == 0) & (F.col("block") == F.col("first_block"))
                & (F.col("page_no") == F.col("block_page")))
    blocks = marked.withColumn("is_title", is_title)
    per_block = blocks.groupBy("path", "edition", "citation", "block").agg(
        F.min("page_no").alias("page_start"), F.max("page_no").alias("page_end"),
        F.first("head_rest", ignorenulls=True).alias("head_rest"),
        F.array_sort(F.collect_list(F.when(F.col("is_title"), F.struct("line_no", "t")))).alias("title_lines"),
        F.array_sort(F.collect_list(F.when(F.col("cite").isNull() & ~F.col("is_title"),
                                           F.struct("line_no", "t")))).alias("body_lines"))
    per_block = per_block.select(
        "path", "edition", "citation", "block", "page_start", "page_end",
        collapse_ws(F.concat_ws(" ", F.col("head_rest"),
                                F.array_join(F.transform("title_lines", lambda x: x["t"]), " "))).alias("title"),
        F.array_join(F.transform("body_lines", lambda x: x["t"]), "\n").alias("block_text"))
    return (per_block.groupBy("path", "edition", "citation").agg(
        F.min("page_start").alias("page_start"), F.max("page_end").alias("page_end"),
        F.count("*").cast("int").alias("n_blocks"),
        F.array_sort(F.collect_list(F.struct("block", "title", "block_text"))).alias("bs"))
        .select("path", "edition", "citation",
                F.get(F.filter(F.transform("bs", lambda b: b["title"]), lambda x: x != ""), 0).alias("title"),
                F.regexp_extract("citation", r"^([0-9])", 1).cast("int").alias("chapter"),
                F.regexp_extract("citation", r"^[0-9]([A-Z])", 1).alias("part"),
                F.regexp_extract("citation", r"^([0-9][A-Z][0-9]+\.)", 1).alias("prefix"),
                "page_start", "page_end", "n_blocks", F.col("bs")[0]["block"].alias("place"),
                F.array_join(F.filter(F.transform("bs", lambda b: b["block_text"]), lambda x: x != ""), "\n\n")
                .alias("text")))


def contents_entries(lines: DataFrame, path_pattern: str = r"^icd/[0-9]+/guidelines\.json$",
                     body_header: str = r"^ICD-10-CM Official Guidelines for Coding and Reporting\.?$") -> DataFrame:
    """Contents entries of the coding guidelines: ``marker, level, title, target_page``.

    Contents pages are the pages before the first page carrying the running
    body header.  A number-only line closes the open entry and gives its page;
    marker-only lines queue up and attach, in order, to the following titles.
    """
    doc = lines.filter(F.col("path").rlike(path_pattern)).withColumn("t", strip_ws("line"))
    body = doc.filter(F.col("t").rlike(body_header)).groupBy("path").agg(F.min("page_no").alias("body_page"))
    heading = (doc.filter(F.lower("t") == "table of contents").groupBy("path")
               .agg(F.min("line_no").alias("toc_line")))
    contents = (doc.join(body, "path").join(heading, "path", "left")
                .filter((F.col("page_no") < F.col("body_page")) & (F.col("t") != "")
                        & (F.col("line_no") > F.coalesce("toc_line", F.lit(0)))))
    seq = contents.groupBy("path", "edition").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "t"))).alias("ls"))
    empty_s = F.array().cast("array<string>")
    entry_t = "array<struct<marker:string,title:string,page:int>>"
    init = F.struct(empty_s.alias("queue"), empty_s.alias("title"), F.lit(None).cast("string").alias("marker"),
                    F.array().cast(entry_t).alias("out"))

    def step(acc, x):
        line = x["t"]
        is_num = line.rlike(r"^[0-9]+$")
        is_marker = line.rlike(CONTENTS_MARKER + "$")
        inline = F.regexp_extract(line, CONTENTS_MARKER + r"\s+\S", 1)
        starting = F.size(acc["title"]) == 0
        new_marker = (F.when(~starting, acc["marker"]).when(inline != "", inline)
                      .when(F.size(acc["queue"]) > 0, F.get(acc["queue"], 0)))
        new_queue = F.when(starting & (inline == "") & (F.size(acc["queue"]) > 0),
                           F.slice(acc["queue"], 2, 1 << 20)).otherwise(acc["queue"])
        emitted = F.struct(acc["marker"].alias("marker"), F.array_join(acc["title"], " ").alias("title"),
                           line.cast("int").alias("page"))
        return (F.when(is_num & ~starting, F.struct(
                    acc["queue"].alias("queue"), empty_s.alias("title"), F.lit(None).cast("string").alias("marker"),
                    F.concat(acc["out"], F.array(emitted)).alias("out")))
                .when(is_num, acc)
                .when(is_marker & starting, F.struct(
                    F.concat(acc["queue"], F.array(line)).alias("queue"), acc["title"].alias("title"),
                    acc["marker"].alias("marker"), acc["out"].alias("out")))
                .otherwise(F.struct(new_queue.alias("queue"), F.concat(acc["title"], F.array(line)).alias("title"),
                                    new_marker.alias("marker"), acc["out"].alias("out"))))

    parsed = seq.select("path", "edition", F.aggregate("ls", init, step, lambda a: a["out"]).alias("out"))
    ex = parsed.select("path", "edition", F.posexplode("out").alias("i", "e"))
    title = F.col("e.title")
    inline = F.regexp_extract(title, CONTENTS_MARKER + r"\s+", 1)
    clean_title = F.when(inline != "", strip_ws(F.expr("substring(e.title, length(regexp_extract(e.title, '"
                                                       + CONTENTS_MARKER.replace("\\", "\\\\") + "\\\\s+', 0)) + 1)")))
    return ex.select("path", "edition", (F.col("i") + 1).cast("int").alias("entry_no"),
                     F.col("e.marker").alias("marker"), marker_level(F.col("e.marker")).alias("level"),
                     F.coalesce(clean_title, title).alias("title"), F.col("e.page").alias("target_page"))


def outline_aliases(entries: DataFrame, levels: int = 6) -> DataFrame:
    """Dotted outline addresses (such as ``I.C.1.a``) from the open marker of each level."""
    short = F.regexp_replace(F.regexp_replace(F.col("marker"), r"^Section\s+", ""), r"[.()]", "")
    staged = entries.withColumn("short", short).withColumnRenamed("entry_no", "line_no")
    carried = _carry(staged, "level", "short", levels, prefix="m")
    open_markers = F.filter(F.array(*[F.when(F.lit(i) <= F.col("level"), F.col(f"m{i}"))
                                      for i in range(1, levels + 1)]), lambda x: x.isNotNull())
    return carried.select("path", "edition", F.col("line_no").alias("entry_no"), "level", "marker", "title",
                          F.array_join(open_markers, ".").alias("alias"),
                          F.lower(F.regexp_replace(F.regexp_replace("title", r"[^A-Za-z0-9]+", "-"), "^-+|-+$", ""))
                          .alias("entry_id"))


def slice_by_contents(lines: DataFrame, entries: DataFrame, numbers: DataFrame, max_lines: int = 4) -> DataFrame:
    """Body text of each contents entry; ``status`` is ``found``, or ``not_found`` with null text.

    A title is found as 1 to ``max_lines`` consecutive non-blank lines of one
    page whose printed number (``numbers``: ``path, page_no, page_number``; the
    position if none is printed) is at least the entry's target page (white
    space collapsed, case ignored); the first such place wins.  The text runs
    until the next entry of the same or a higher level, and to the end if that
    one isn't found.
    """
    key = lambda c: F.lower(collapse_ws(c))
    body = (lines.join(entries.select("path").distinct(), "path", "left_semi")
            .withColumn("t", strip_ws("line")).filter(F.col("t") != ""))
    w = Window.partitionBy("path", "page_no").orderBy("line_no")
    following = body.select("path", "page_no", "line_no", "t",
                            *[F.lead("t", i).over(w).alias(f"n{i}") for i in range(1, max_lines)])
    joined = [F.concat_ws(" ", "t", *[f"n{i}" for i in range(1, n)]) for n in range(1, max_lines + 1)]
    plain = [F.regexp_replace(text, CONTENTS_MARKER + r"\s+", "") for text in joined]
    titles = (following.select("path", "page_no", "line_no", F.explode(F.array(*map(key, joined + plain))).alias("k"))
              .join(numbers, ["path", "page_no"], "left").withColumn("page", F.coalesce("page_number", "page_no")))
    ent = entries.select("path", "entry_no", F.coalesce("level", F.lit(7)).alias("depth"), "level", "title", "target_page")
    starts = (ent.withColumn("k", key(F.col("title"))).join(titles, ["path", "k"]).filter(F.col("page") >= F.col("target_page"))
              .groupBy("path", "entry_no").agg(F.min("line_no").alias("start_line")))
    later = ent.select("path", F.col("entry_no").alias("next_no"), F.col("depth").alias("next_depth"))
    bounds = (ent.join(later, "path").filter("next_no > entry_no and next_depth <= depth")
              .groupBy("path", "entry_no").agg(F.min("next_no").alias("next_no"))
              .join(starts.select("path", F.col("entry_no").alias("next_no"), F.col("start_line").alias("end_line")), ["path", "next_no"]))
    spans = ent.join(starts, ["path", "entry_no"], "left").join(bounds.drop("next_no"), ["path", "entry_no"], "left")
    inside = (F.col("line_no") >= F.col("start_line")) & (F.col("end_line").isNull() | (F.col("end_line") <= F.col("start_line"))
                                                         | (F.col("line_no") < F.col("end_line")))
    texts = (spans.join(body.select("path", "line_no", "t"), "path").filter(inside).groupBy("path", "entry_no")
             .agg(F.array_sort(F.collect_list(F.struct("line_no", "t"))).alias("ls")))
    return spans.join(texts, ["path", "entry_no"], "left").select(
        "path", "entry_no", "level", "title", F.when(F.col("ls").isNull(), "not_found").otherwise("found").alias("status"),
        "start_line", F.array_join(F.transform("ls", lambda x: x["t"]), "\n").alias("text"))


def contents_tree(lines: DataFrame) -> DataFrame:
    """Chapter, part and numbered subheading rows of the guideline manual contents.

    Contents pages run from the contents heading up to the first page with a
    section citation.  Chapter numbers may be written as words (ONE to TEN).
    Wrapped subheading titles are joined; page numbers are stripped.
    """
    manual = one_manual_per_edition(lines).withColumn("t", strip_ws("line"))
    first_body = (manual.filter(F.col("t").rlike(SECTION_LINE)).groupBy("path")
                  .agg(F.min("page_no").alias("body_page")))
    toc = manual.join(first_body, "path").filter((F.col("page_no") < F.col("body_page")) & (F.col("t") != ""))
    w = Window.partitionBy("path").orderBy("line_no")
    words = F.create_map(*[x for i, word in enumerate(CHAPTER_WORDS, 1) for x in (F.lit(word), F.lit(i))])
    chap_word = F.regexp_extract("t", r"^CHAPTER ([A-Z]+|[0-9]+)$", 1)
    staged = toc.select(
        "path", "edition", "page_no", "line_no", "t",
        F.when(chap_word != "", F.coalesce(F.try_element_at(words, chap_word), chap_word.try_cast("int"))).alias("chap"),
        F.lag("t").over(w).alias("prev"),
        F.regexp_extract("t", r"^PART ([A-Z])\b", 1).alias("part_letter"),
        F.regexp_extract("t", r"^PART [A-Z]\s*-\s*(.*)$", 1).alias("part_title"),
        F.regexp_extract("t", r"^([0-9]+)\.\s+(.*)$", 1).alias("sub_no"),
        F.regexp_extract("t", r"^([0-9]+)\.\s+(.*)$", 2).alias("sub_title"),
        F.col("t").rlike(r"^[0-9]+$").alias("is_page"))
    run = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    staged = (staged.withColumn("chapter", F.last("chap", ignorenulls=True).over(run))
              .withColumn("part", F.last(F.when(F.col("chap").isNotNull(), F.lit(""))
                                         .when(F.col("part_letter") != "", F.col("part_letter")), ignorenulls=True).over(run))
              .withColumn("sub_group", F.sum(((F.col("sub_no") != "") | F.col("chap").isNotNull()
                                              | (F.col("part_letter") != "")).cast("int")).over(run)))
    chapters = staged.filter(F.col("prev").rlike(r"^CHAPTER ([A-Z]+|[0-9]+)$")).select(
        "path", "edition", F.last("chapter").over(Window.partitionBy("path").orderBy("line_no")).alias("chapter"),
        F.lit(None).cast("string").alias("part"), F.lit(None).cast("int").alias("subheading"),
        F.lit("chapter").alias("kind"), F.col("t").alias("title"), F.lit(None).cast("int").alias("page"),
        F.concat_ws(". ", "prev", "t").alias("heading"), "line_no")
    parts = staged.filter(F.col("part_letter") != "").select(
        "path", "edition", "chapter", F.col("part_letter").alias("part"), F.lit(None).cast("int").alias("subheading"),
        F.lit("part").alias("kind"), F.col("part_title").alias("title"), F.lit(None).cast("int").alias("page"),
        F.col("t").alias("heading"), "line_no")
    subs = (staged.filter(F.col("part").isNotNull() & (F.col("part") != ""))
            .groupBy("path", "edition", "chapter", "part", "sub_group")
            .agg(F.min_by(F.struct("sub_no", "sub_title"), "line_no").alias("h"),
                 F.array_sort(F.collect_list(F.when(~F.col("is_page") & (F.col("sub_no") == ""), F.struct("line_no", "t"))))
                 .alias("more"),
                 F.min(F.when(F.col("is_page"), F.col("t").cast("int"))).alias("page"), F.min("line_no").alias("line_no"))
            .filter(F.col("h.sub_no") != "")
            .select("path", "edition", "chapter", "part", F.col("h.sub_no").cast("int").alias("subheading"),
                    F.lit("subheading").alias("kind"),
                    collapse_ws(F.concat_ws(" ", F.col("h.sub_title"),
                                            F.array_join(F.transform("more", lambda x: x["t"]), " "))).alias("title"),
                    "page", "line_no").withColumn("heading", F.concat_ws(". ", "subheading", "title")))
    rows = chapters.unionByName(parts).unionByName(subs)
    counts_part = subs.groupBy("path", "chapter", "part").agg(F.count("*").cast("int").alias("n_sub"))
    counts_chap = parts.groupBy("path", "chapter").agg(F.count("*").cast("int").alias("n_parts"))
    prefix = F.when(F.col("kind") == "subheading",
                    F.concat(F.col("chapter").cast("string"), F.col("part"), F.col("subheading").cast("string"), F.lit(".")))
    return (rows.join(counts_part, ["path", "chapter", "part"], "left").join(counts_chap, ["path", "chapter"], "left")
            .select("path", "edition", "kind", "chapter", "part", "subheading", "title", "page",
                    prefix.alias("prefix"), "heading", "line_no",
                    F.when(F.col("kind") == "chapter", F.coalesce("n_parts", F.lit(0)))
                    .when(F.col("kind") == "part", F.coalesce("n_sub", F.lit(0))).otherwise(F.lit(0))
                    .cast("int").alias("child_count")))


def sections_under(requests: DataFrame, sections: DataFrame) -> DataFrame:
    """Sections whose citation starts with each request's prefix: a subheading (``2A1.``) or a whole part (``2A``).

    ``requests`` has ``edition`` and ``prefix``; the dot is respected, so
    ``2A1.`` does not match ``2A10.1``.
    """
    part = F.concat(F.col("chapter").cast("string"), F.col("part"))
    secs = sections.select("edition", F.explode(F.array("prefix", part)).alias("prefix"), "citation", "title", "page_start")
    return (requests.join(secs, ["edition", "prefix"], "left")
            .select("edition", "prefix", "citation", "title", "page_start"))


def prefix_from_parts(chapter: Column, part: Column, subheading: Column) -> Column:
    """``<chapter><PART><subheading>.``, or ``<chapter><PART>`` for a null subheading.

    Each may be given alone or as its whole heading (``CHAPTER TWO``,
    ``PART B - TITLE``, ``1. TITLE``); chapters are numbers or words ONE-TEN.
    Anything else gives null.
    """
    words = F.create_map(*[x for i, word in enumerate(CHAPTER_WORDS, 1) for x in (F.lit(word), F.lit(str(i)))])
    named = F.regexp_replace(F.upper(strip_ws(chapter.cast("string"))), r"^CHAPTER\s+", "")
    number = F.coalesce(F.try_element_at(words, named), F.when(named.rlike(r"^[0-9]+$"), named))
    letter = F.regexp_extract(F.upper(strip_ws(part)), r"^(?:PART\s+)?([A-Z])(?:\s*-.*)?$", 1)
    place = F.regexp_extract(strip_ws(subheading.cast("string")), r"^([0-9]+)(?:\..*)?$", 1)
    ending = F.when(subheading.isNull(), F.lit("")).when(place != "", F.concat(place, F.lit(".")))
    return F.concat(number, F.when(letter != "", letter), ending)


def citation_key(c: Column) -> Column:
    """A citation without section sign, spaces, case and closing dots."""
    return F.regexp_replace(F.lower(F.regexp_replace(c, r"[^A-Za-z0-9.]", "")), r"\.+$", "")


def section_id(edition: Column, citation: Column) -> Column:
    """The stable id of a guideline section, such as ``ussg|2019|2b1-1``."""
    return F.concat_ws("|", F.lit("ussg"), edition.cast("string"), F.lower(F.replace(citation, F.lit("."), F.lit("-"))))


def open_sections(requests: DataFrame, sections: DataFrame) -> DataFrame:
    """The first section of an edition matching each request by id, citation
    or heading (the title with or without its citation); ``not_found`` otherwise.

    ``requests`` has ``request`` and ``edition``.
    """
    def heading(c: Column) -> Column:
        return F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]", "")

    def keys(*ways: Column) -> Column:
        return F.explode(F.filter(F.array(*[F.struct(F.lit(i).alias("how"), w.alias("k")) for i, w in enumerate(ways)]),
                                  lambda way: way["k"] != "")).alias("key")

    title = heading(F.col("title"))
    keyed = sections.select("edition", "citation", "title", "text", "page_start", keys(
        section_id(F.col("edition"), F.col("citation")), citation_key(F.col("citation")), title,
        F.concat(heading(F.col("citation")), title))).select("*", "key.*").drop("key")
    asked = F.col("request")
    req = requests.select("request", "edition", keys(F.lower(strip_ws(asked)), citation_key(asked), heading(asked), heading(asked))
                          ).distinct().select("request", "edition", "key.*")
    hits = (req.join(keyed, ["edition", "how", "k"])
            .groupBy("request", "edition")
            .agg(F.min_by(F.struct("citation", "title", "text"), F.struct("how", "page_start", "citation")).alias("s")))
    return (requests.select("request", "edition").distinct().join(hits, ["request", "edition"], "left")
            .select("request", "edition",
                    F.when(F.col("s").isNotNull(), "found").otherwise("not_found").alias("status"),
                    F.col("s.citation").alias("citation"), F.col("s.title").alias("title"),
                    F.col("s.text").alias("text")))


def link_citations(texts: DataFrame, sections: DataFrame, before: int = 80, after: int = 260) -> DataFrame:
    """The section behind the first guideline citation of each free text.

    ``texts`` has ``text_id``, ``edition`` and ``text``.  A citation with a
    subsection gives the section text from ``before`` characters ahead of the
    subsection's first mention to ``after`` characters past it (or the first
    ``after`` characters); without one, the whole section.  A text without a
    citation is ``unsupported_query``; an unknown section ``section_not_found``.
    """
    sec = F.upper(F.regexp_extract("text", "(?i)" + CITATION, 1))
    sub = F.regexp_extract("text", "(?i)" + CITATION, 2)
    parsed = texts.select("text_id", "edition", "text", F.when(sec != "", sec).alias("section"),
                          F.when(sub != "", sub).alias("subsection"))
    first_sub = F.regexp_extract(F.col("subsection"), r"^(\([A-Za-z0-9]+\))", 1)
    j = parsed.join(sections.select("edition", F.col("citation").alias("section"), F.col("text").alias("section_text")),
                    ["edition", "section"], "left")
    pos = F.instr(F.col("section_text"), first_sub)
    begin = F.greatest(F.lit(1), pos - before)
    excerpt = (F.when(F.col("subsection").isNull(), F.col("section_text"))
               .when(pos > 0, F.substring(F.col("section_text"), begin, pos + after - begin))
               .otherwise(F.substring("section_text", 1, after)))
    status = (F.when(F.col("section").isNull(), "unsupported_query")
              .when(F.col("section_text").isNull(), "section_not_found").otherwise("ok"))
    return j.select("text_id", "edition", "section", "subsection", status.alias("status"),
                    F.when(status == "ok", excerpt).alias("excerpt"))
