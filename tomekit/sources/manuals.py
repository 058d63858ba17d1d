"""Reference manuals stored as whole files in a ``manual_files`` table.

A manual file row is ``(path, edition, media_type, content, size_bytes)``.
These readers explode files into lines and pages with stable ordinals, so the
segmentation jobs downstream are window queries over ``(path, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomekit.functions.text import parse_json, split_lines, strip_ws

# Labels that open a line of a yearly code change list, as written in the files.
CHANGE_LABELS = ["Add", "Delete", "Revise from", "Revise to"]

CHANGE_LIST_PREFIX = "icd/addenda/"


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file: ``path, edition, line_no`` (from 1), ``line``.

    Lines split on LF, CRLF or CR; blank lines are kept.
    """
    return files.select(
        "path", "edition",
        F.posexplode(split_lines("content")).alias("pos", "line"),
    ).select("path", "edition", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def change_list_entries(files: DataFrame) -> DataFrame:
    """Labelled lines of the code change lists.

    ``path, edition, line_no, label, code``: the label without its colon and the
    first white-space separated token after it, dots removed, upper case.  A
    labelled line with nothing after the label has a null code.
    """
    label_re = r"^(" + "|".join(CHANGE_LABELS) + r"):(.*)$"
    lines = file_lines(files.filter(F.col("path").startswith(CHANGE_LIST_PREFIX)))
    trimmed = strip_ws("line")
    token = F.regexp_extract(F.regexp_extract(trimmed, label_re, 2), r"^(?U)\s*(\S+)", 1)
    return (
        lines.withColumn("trimmed", trimmed)
        .filter(F.col("trimmed").rlike(label_re))
        .select(
            "path", "edition", "line_no",
            F.regexp_extract("trimmed", label_re, 1).alias("label"),
            F.when(token != "", F.upper(F.regexp_replace(token, r"\.", ""))).alias("code"),
        )
    )


def change_list_codes(files: DataFrame) -> DataFrame:
    """Every code touched by each change list: ``edition, code, kinds, lines``."""
    return (
        change_list_entries(files)
        .filter(F.col("code").isNotNull())
        .groupBy("edition", "code")
        .agg(F.sort_array(F.collect_set("label")).alias("kinds"),
             F.count("*").cast("int").alias("lines"))
    )


def change_list_violations(files: DataFrame) -> DataFrame:
    """Malformed revise blocks: ``path, line_no, kind, from_code, to_code``.

    Scanning a file in order, a ``Revise from`` sets the pending code and any
    ``Revise to`` clears it, so the pending code seen by a ``Revise to`` is the
    previous revise line when that line is a ``Revise from``.  A ``Revise to``
    naming another code is ``mismatched_revise``; a ``Revise from`` that is the
    file's last revise line is ``unclosed_revise``.
    """
    from pyspark.sql import Window

    revise = (change_list_entries(files)
              .filter((F.col("label") == "Revise to") | (F.col("label") == "Revise from") & F.col("code").isNotNull()))
    w = Window.partitionBy("path").orderBy("line_no")
    seq = revise.select(
        "path", "line_no", "label", "code",
        F.lag("label").over(w).alias("prev_label"),
        F.lag("code").over(w).alias("prev_code"),
        F.lead("label").over(w).alias("next_label"),
    )
    mismatched = seq.filter(
        (F.col("label") == "Revise to") & (F.col("prev_label") == "Revise from")
        & (F.col("prev_code") != F.col("code"))
    ).select("path", "line_no", F.lit("mismatched_revise").alias("kind"),
             F.col("prev_code").alias("from_code"), F.col("code").alias("to_code"))
    unclosed = seq.filter(
        (F.col("label") == "Revise from") & F.col("next_label").isNull()
    ).select("path", "line_no", F.lit("unclosed_revise").alias("kind"),
             F.col("code").alias("from_code"), F.lit(None).cast("string").alias("to_code"))
    return mismatched.unionByName(unclosed)


def page_numbers(files: DataFrame) -> DataFrame:
    """The printed number of each page of the paged exports: ``path, page_no, page_number`` (null if none)."""
    pages = F.try_variant_get(parse_json("content"), "$.pages", "array<variant>")
    return (files.filter(F.col("media_type") == "application/json").select("path", F.posexplode(pages).alias("pos", "page"))
            .select("path", (F.col("pos") + 1).alias("page_no"), F.try_variant_get("page", "$.page_number", "int").alias("page_number")))


def paged_json_lines(files: DataFrame) -> DataFrame:
    """Explode paged JSON exports into ``path, edition, page_no, line_no, line``.

    The content holds a ``pages`` list; a page is an object with a ``text``
    field or a bare string.  ``page_no`` is the 1-based position in the list and
    ``line_no`` counts lines across the whole document.  Files whose JSON does
    not parse or has no pages list give no rows.  The numbering is computed
    inside each file's row (flatten, then posexplode), so no shuffle is needed.
    """
    page_lines = F.expr(r"""
        flatten(transform(
            try_variant_get(doc, '$.pages', 'array<variant>'),
            (p, i) -> transform(
                split(coalesce(
                    try_variant_get(p, '$.text', 'string'),
                    CASE WHEN schema_of_variant(p) = 'STRING'
                         THEN try_variant_get(p, '$', 'string') END,
                    ''), '\\r\\n|\\r|\\n', -1),
                l -> named_struct('page_no', i + 1, 'line', l))))""")
    return (
        files.filter(F.col("media_type") == "application/json").withColumn("doc", parse_json("content"))
        .select("path", "edition", F.posexplode(page_lines).alias("pos", "pl"))
        .select("path", "edition", F.col("pl.page_no").cast("int").alias("page_no"),
                (F.col("pos") + 1).cast("int").alias("line_no"), F.col("pl.line").alias("line"))
    )
