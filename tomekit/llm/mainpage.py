"""Main text of web pages by host-wide consensus.

Pages of one host share a template, whose texts stand on most of them.  Every page names the innermost container around
all text of its own, as a path of tags and classes without numbers; each host's most named path wins, and all its pages
are read again with it.  Inside that container only parts that belong to the template are left out; outside it, a page
keeps what is neither template nor mostly links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomekit.llm.scratch import Scratch

BROADCAST_ROWS = 200_000
_PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_CLASS = re.compile(r"""\bclass\s*=\s*["']?\s*([^\s"'>]+)""", re.IGNORECASE)
CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption th hr address "
                                "details summary".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are not part of an article.  A form is, if it wraps the page.
ASIDE = frozenset("nav header footer aside button select menu dialog".split())
#: A class, id or role marks what is not part of an article if it begins or ends with one of these words, also in one with
#: a word of PLACES.  Names that say what a part has next to it (``with-sidebar``) mark nothing.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                        "disqus footer menu nav navbar navigation newsletter notice popup promo related share sharing "
                        "sidebar social sponsored subscribe toolbar widget".split())
PLACES = frozenset("area bar box global links list main primary secondary section site".split())
BESIDE = frozenset("with without has no".split())
_ASIDE_WORD = re.compile(f"(?:{'|'.join(sorted(ASIDE_NAMES, key=len, reverse=True))})(?:{'|'.join(sorted(PLACES))})?")


def _names_aside(attributes: str) -> bool:
    for names in _NAMES.findall(attributes):
        for name in names.strip("\"'").lower().split():
            words = re.findall(r"[a-z]+", name)
            # In ``site-footer`` and ``main-menu-links`` words of place stand around the one that counts.
            telling = [word for word in words if word not in PLACES]
            if telling and not BESIDE.intersection(words) and any(_ASIDE_WORD.fullmatch(word) for word in (telling[0], telling[-1])):
                return True
    return False


def page_blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(path of containers, text, characters inside links) of each block of text outside navigation and the like.

    Tags that are never closed end with the element around them, and the head ends where text or the body begins.  A
    form that holds most of the page's text outside links wraps the page and counts as part of it; so does an element
    with a name like ``sidebar`` if the page's main heading stands in it too.  Links in main headings count as text.
    """
    found: list[tuple[tuple[str, ...], str, int, tuple[int, ...]]] = []
    # Of each open element: tag, whether it is hidden, path, and the numbers of the forms and named elements around it.
    stack: list[tuple[str, bool, tuple[str, ...], tuple[int, ...]]] = [("", False, (), ())]
    forms: list[bool] = []
    headed: set[int] = set()
    pieces: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        if pieces and (text := " ".join(unescape("".join(pieces)).split())):
            found.append((stack[-1][2], text, min(linked, len(text)), stack[-1][3]))
        pieces.clear()
        linked = 0

    for part in _PARTS.finditer(html):
        if text := part["text"]:
            if stack[-1][0] == "head" and not text.isspace():
                stack.pop()
            if not stack[-1][1]:
                pieces.append(text)
                near = [tag for tag, *_ in stack[-3:]]
                if "a" in near and "h1" not in near:
                    linked += len(text)
            continue
        tag = (part["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        if tag in BLOCKS or tag in ASIDE or tag == "form":
            flush()
        if part["close"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in EMPTY and not (tag == "p" and stack[-1][0] == "p"):
            if stack[-1][0] == "head":
                stack.pop()
            attributes = part["attributes"]
            _, hidden, path, around = stack[-1]
            hidden = hidden or tag in ASIDE
            if not hidden and (tag == "form" or tag not in ("html", "body") and _names_aside(attributes)):
                around = (*around, len(forms))
                forms.append(tag == "form")
            if tag in ("h1", "main") and not hidden:
                headed.update(around)
            if tag in CONTAINERS:
                name = _CLASS.search(attributes)
                path = (*path, tag + "." + re.sub(r"[\d_/-]+", "", name[1].lower()) if name else tag)
            if not attributes.rstrip().endswith("/") or tag in BLOCKS:
                stack.append((tag, hidden, path, around))
    flush()
    held = [0] * len(forms)
    for _, text, links, around in found:
        for number in around:
            held[number] += len(text) - links
    total = sum(len(text) - links for _, text, links, _ in found)
    wraps = {n for n, form in enumerate(forms) if 2 * held[n] > total and (form or n in headed)}
    return [(path, text, links) for path, text, links, around in found if wraps.issuperset(around)]


def own_text(blocks: list[tuple[int, int]], repeated: set[int]) -> list[bool]:
    """Whether each block, given as (key, characters or 0 if mostly links), is text of the page's own.

    On a page that consists mostly of repeated text, which then is a copy of others, repeated text counts too.
    """
    if 2 * sum(size for key, size in blocks if key in repeated) > sum(size for _, size in blocks):
        repeated = set()
    return [size > 0 and key not in repeated for key, size in blocks]


def common_path(paths: list[tuple[str, ...]]) -> tuple[str, ...]:
    """The innermost container around all ``paths``."""
    first, last = min(paths, default=()), max(paths, default=())
    same = next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))
    return first[:same]


def _measure(text: str, linked: int) -> tuple[int, int]:
    return crc32(text.encode("utf-8", "replace")), len(text) if 2 * linked <= len(text) else 0


def article(html: str, winner: tuple[str, ...] | None, repeated: set[int]) -> str:
    """The page's text by its host's container and repeated texts."""
    blocks = page_blocks(html)
    own = own_text([_measure(text, linked) for _, text, linked in blocks], repeated)
    paths = [path for (path, _, _), mine in zip(blocks, own) if mine]
    if winner is None or not any(path[:len(winner)] == winner for path, _, _ in blocks):
        winner = common_path(paths)
    depth = len(winner) + 1
    parts = {path[:depth] for path in paths}
    first, last = (own.index(True), len(own) - own[::-1].index(True)) if any(own) else (0, 0)

    def belongs(place: int, path: tuple[str, ...], text: str, linked: int) -> bool:
        """Inside the container: text of its own, in a part that has such text, or between two blocks of it."""
        key, size = _measure(text, linked)
        return len(path) < depth or path[:depth] in parts or key not in repeated or first < place < last and size > 0

    return "\n\n".join(text for i, ((path, text, linked), mine) in enumerate(zip(blocks, own))
                       if mine or path[:depth - 1] == winner and belongs(i, path, text, linked))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text``: the article of every page, its blocks joined by an empty line.

    Character references are decoded and white space in a block becomes one space.  Null, empty and textless pages have
    an empty text; pages without a readable host vote together.  Other columns are ignored.
    """
    scratch = Scratch(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"),
                         F.coalesce(html_col, F.lit("")).alias("html"))

    def outline(html: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in html:
            yield pa.array([[("/".join(path), *_measure(text, linked)) for path, text, linked in page_blocks(h.as_py())]
                            for h in batch], pa.list_(pa.struct({"path": pa.string(), "key": pa.int64(), "size": pa.int64()})))

    def choose(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outlines, repeated in columns:
            named = []
            for blocks, keys in zip(outlines.to_pylist(), repeated):
                own = own_text([(b["key"], b["size"]) for b in blocks], set(keys.as_py() or ()))
                paths = [tuple(b["path"].split("/")) for b, mine in zip(blocks, own) if mine]
                named.append("/".join(common_path(paths)) if paths else None)
            yield pa.array(named, pa.string())

    def read(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html, winners, repeated in columns:
            yield pa.array([article(page.as_py(), tuple(filter(None, path.as_py().split("/"))) if path.is_valid else None,
                                    set(keys.as_py() or ())) for page, path, keys in zip(html, winners, repeated)], pa.string())

    def small(hosts: DataFrame) -> DataFrame:
        return F.broadcast(hosts) if hosts.count() <= BROADCAST_ROWS else hosts

    outlines = scratch.store(pages.select("host", F.arrow_udf(outline, "array<struct<path:string,key:bigint,size:bigint>>")(
        "html").alias("blocks")), "outlines").filter(F.size("blocks") > 0)
    seen = outlines.select("host", F.explode(F.array_distinct("blocks.key")).alias("key")).groupBy("host", "key").agg(F.count("*").alias("pages"))
    sizes = outlines.groupBy("host").agg(F.count("*").alias("of")).filter("of > 1")
    # At most twice as many texts as a page has on average can stand on more than half of the pages.
    repeated = scratch.store(seen.filter("pages > 1").join(small(sizes), "host").filter("2 * pages > of")
                             .groupBy("host").agg(F.collect_list("key").alias("repeated")), "repeated")
    votes = (outlines.join(small(repeated), "host", "left").select("host", F.arrow_udf(choose, "string")("blocks", "repeated").alias("path"))
             .groupBy("host", "path").agg(F.count("path").alias("pages")).filter("pages > 0"))
    winners = scratch.store(votes.groupBy("host").agg(F.max(F.struct("pages", "path"))["path"].alias("path"))
                            .join(repeated, "host", "left"), "winners")
    return pages.join(small(winners), "host", "left").select(
        "page_id", "url", F.arrow_udf(read, "string")("html", "path", "repeated").alias("text"))
