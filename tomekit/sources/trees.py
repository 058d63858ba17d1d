"""Recursive XML manuals flattened to node tables.

A ``StructType`` cannot recurse, so each XML file (one chapter of the code
manual, or one letter of the term index) is flattened once, inside a task,
into node rows with parentage and document order.  Every later tree
operation (children, ancestors, subtrees, prefixes) is relational over those
rows.  Files are independent, so the work spreads over all executors.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CODE_TREE_FILES = r"^icd/2019/tabular/[^/]*\.xml$"
TERM_INDEX_FILES = r"^icd/2019/index/letter_[^/]*\.xml$"

NODE_KINDS = ("chapter", "section", "diag")
# Child elements of a code-tree node that are structure, not note groups.
STRUCTURAL_CHILDREN = {"name", "desc", "sectionIndex", "section", "diag"}

ANCESTOR = T.StructType([T.StructField("kind", T.StringType()), T.StructField("code", T.StringType()),
                         T.StructField("preorder", T.IntegerType())])

CODE_NODE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("preorder", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("parent_code", T.StringType()),
    T.StructField("parent_preorder", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("child_count", T.IntegerType()),
    T.StructField("notes", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("ancestors", T.ArrayType(ANCESTOR)),
    T.StructField("range_first", T.StringType()),
    T.StructField("range_last", T.StringType()),
    T.StructField("parse_error", T.StringType()),
])

TERM_NODE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("preorder", T.IntegerType()),
    T.StructField("letter", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("see", T.StringType()),
    T.StructField("see_also", T.StringType()),
    T.StructField("parent_preorder", T.IntegerType()),
    T.StructField("root_preorder", T.IntegerType()),
    T.StructField("child_count", T.IntegerType()),
    T.StructField("parse_error", T.StringType()),
])


def _text(el) -> str:
    return " ".join(" ".join(el.itertext()).split()) if el is not None else ""


def _own(el, tag: str) -> str | None:
    """Trimmed text of the element's own ``tag`` child, or None when absent."""
    child = el.find(tag)
    return "".join(child.itertext()).strip() if child is not None else None


def flatten_code_tree(path: str, content: str) -> list[dict]:
    """Node rows of one code-manual file in document order."""
    rows: list[dict] = []
    root = ET.fromstring(content)

    def visit(el, parent: dict | None, ancestors: list[dict]) -> None:
        if el.tag in NODE_KINDS:
            kind = el.tag
            if kind == "section":
                code = (el.get("id") or "").strip()
            else:
                name = el.find("name")
                code = "".join(name.itertext()).strip() if name is not None else ""
            notes: dict[str, list[str]] = {}
            for child in el:
                if child.tag in STRUCTURAL_CHILDREN:
                    continue
                notes.setdefault(child.tag, []).extend(
                    "".join(n.itertext()).strip() for n in child.findall("note"))
            refs = el.findall("sectionIndex/sectionRef") if kind == "chapter" else []
            depth = 0 if kind == "chapter" else (1 if kind == "section" else
                                                 (parent["depth"] + 1 if parent else 0))
            row = {
                "path": path, "preorder": len(rows), "kind": kind, "code": code,
                "title": _text(el.find("desc")),
                "parent_code": parent["code"] if parent else None,
                "parent_preorder": parent["preorder"] if parent else None,
                "depth": depth,
                "child_count": sum(1 for c in el if c.tag in ("section", "diag")),
                "notes": notes,
                "ancestors": [{"kind": a["kind"], "code": a["code"], "preorder": a["preorder"]} for a in ancestors],
                "range_first": refs[0].get("first") if refs else None,
                "range_last": refs[-1].get("last") if refs else None,
                "parse_error": None,
            }
            rows.append(row)
            for child in el:
                visit(child, row, ancestors + [row])
        else:
            for child in el:
                visit(child, parent, ancestors)

    visit(root, None, [])
    return rows


def flatten_term_index(path: str, content: str) -> list[dict]:
    """Term rows of one index letter file in document order."""
    rows: list[dict] = []
    root = ET.fromstring(content)
    letter = _own(root, "title") if root.tag == "letter" else None

    def visit(el, parent: dict | None, root_pre: int | None) -> None:
        if el.tag in ("mainTerm", "term"):
            row = {
                "path": path, "preorder": len(rows), "letter": letter,
                "level": 0 if parent is None else parent["level"] + 1,
                "title": _own(el, "title") or "",
                "code": _own(el, "code"), "see": _own(el, "see"), "see_also": _own(el, "seeAlso"),
                "parent_preorder": parent["preorder"] if parent else None,
                "root_preorder": root_pre if root_pre is not None else len(rows),
                "child_count": sum(1 for c in el if c.tag == "term"),
                "parse_error": None,
            }
            rows.append(row)
            for child in el:
                visit(child, row, row["root_preorder"])
        else:
            for child in el:
                visit(child, parent, root_pre)

    visit(root, None, None)
    return rows


def _flatten(files: DataFrame, pattern: str, fn, schema: T.StructType) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out: list[dict] = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    out.extend(fn(path, content))
                except ET.ParseError as exc:
                    out.append({"path": path, "parse_error": str(exc)})
            yield pd.DataFrame(out, columns=schema.fieldNames())

    return (files.filter(F.col("path").rlike(pattern)).select("path", "content")
            .repartition("path").mapInPandas(run, schema))


def code_tree_nodes(files: DataFrame) -> DataFrame:
    """Chapter, section and diagnosis nodes of the tabular code manual.

    Columns of ``CODE_NODE_SCHEMA``; files that fail to parse give one row
    with ``parse_error`` set, which the node accessors filter out.
    """
    return _flatten(files, CODE_TREE_FILES, flatten_code_tree, CODE_NODE_SCHEMA)


def term_index_nodes(files: DataFrame) -> DataFrame:
    """Main terms and sub-terms of the alphabetic index (``TERM_NODE_SCHEMA``)."""
    return _flatten(files, TERM_INDEX_FILES, flatten_term_index, TERM_NODE_SCHEMA)
