"""Code tree, term index and chapter lookup against a separate DOM parse in plain Python."""

from __future__ import annotations

from xml.dom import minidom

from tomekit.plans import trees
from tomekit.sources.tables import table


def _text(node) -> str:
    out = []
    for c in node.childNodes:
        out.append(c.data if c.nodeType == c.TEXT_NODE else _text(c))
    return "".join(out)


def _children(node, tag=None):
    return [c for c in node.childNodes if c.nodeType == c.ELEMENT_NODE and (tag is None or c.tagName == tag)]


def _code_nodes(path: str, content: str) -> list[tuple]:
    rows = []

    def visit(el, parent_code, depth_parent):
        if el.tagName in ("chapter", "section", "diag"):
            if el.tagName == "section":
                code = el.getAttribute("id").strip()
            else:
                names = _children(el, "name")
                code = _text(names[0]).strip() if names else ""
            desc = _children(el, "desc")
            title = " ".join(" ".join(_text(desc[0]).split()).split()) if desc else ""
            depth = 0 if el.tagName == "chapter" else 1 if el.tagName == "section" else depth_parent + 1
            kids = sum(1 for c in _children(el) if c.tagName in ("section", "diag"))
            rows.append((path, len(rows), el.tagName, code, title, parent_code, depth, kids))
            for c in _children(el):
                visit(c, code, depth)
        else:
            for c in _children(el):
                visit(c, parent_code, depth_parent)

    visit(minidom.parseString(content).documentElement, None, -1)
    return rows


def test_code_tree_matches_dom_parse(spark, sf001):
    files = table(spark, sf001, "manual_files").filter("path rlike '^icd/2019/tabular/'").collect()
    want = sorted(r for f in files for r in _code_nodes(f.path, f.content))
    got = sorted((r.path, r.preorder, r.kind, r.code, r.title, r.parent_code, r.depth, r.child_count)
                 for r in trees.read_code_tree(spark, sf001).collect())
    assert got == want


def test_term_index_matches_dom_parse(spark, sf001):
    files = table(spark, sf001, "manual_files").filter("path rlike '^icd/2019/index/letter_'").collect()
    want = []
    for f in files:
        root = minidom.parseString(f.content).documentElement
        letter = _text(_children(root, "title")[0]).strip()
        count = [0]

        def own(el, tag):
            c = _children(el, tag)
            return _text(c[0]).strip() if c else None

        def visit(el, parent, level):
            for c in _children(el):
                if c.tagName in ("mainTerm", "term"):
                    pre = count[0]
                    count[0] += 1
                    want.append((f.path, pre, letter, level, own(c, "title") or "", own(c, "code"), own(c, "see"),
                                 own(c, "seeAlso"), parent, len(_children(c, "term"))))
                    visit(c, pre, level + 1)
                else:
                    visit(c, parent, level)

        visit(root, None, 0)
    got = sorted(tuple(r) for r in trees.read_term_index(spark, sf001).collect())
    assert got == sorted(want)


def test_chapter_lookup_matches_python(spark, sf001):
    files = table(spark, sf001, "manual_files").filter("path rlike '^icd/2019/tabular/'").collect()
    chapters = []
    for f in files:
        root = minidom.parseString(f.content).documentElement
        refs = root.getElementsByTagName("sectionRef")
        chapters.append((_text(_children(root, "name")[0]).strip(), refs[0].getAttribute("first"),
                         refs[-1].getAttribute("last")))
    codes = {(r.icd_code or "").strip().upper().replace(".", "")
             for r in table(spark, sf001, "diagnoses").filter("icd_version = 10").collect()}
    codes = {c for c in codes if c}
    want = sorted((c, ch, a, b) for c in codes for ch, a, b in chapters
                  if c == ch or (a and b and a[0] <= c[0] <= b[0]))
    got = sorted(tuple(r) for r in trees.chapters_for_codes(spark, sf001).collect())
    assert got == want
