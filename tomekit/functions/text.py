"""Column expressions for text cleaning and code normalization.

All helpers return Spark ``Column`` expressions built from built-in functions,
so they run inside whole-stage code generation.  Regular expressions use
Java syntax; ``(?U)`` makes ``\\s`` match Unicode white space (including the
no-break space) as Python's ``str.strip`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def strip_chars(c, chars: str) -> Column:
    """Remove any of ``chars`` at both ends (like ``str.strip(chars)``)."""
    cls = "".join("\\" + ch if ch in "\\^-]" else ch for ch in chars)
    return F.regexp_replace(col(c), f"^[{cls}]+|[{cls}]+$", "")


def collapse_ws(c) -> Column:
    """Every run of Unicode white space becomes one space; ends trimmed."""
    return strip_ws(F.regexp_replace(col(c), r"(?U)\s+", " "))


def is_blank(c) -> Column:
    """True when null or only white space."""
    return col(c).isNull() | (strip_ws(col(c)) == "")


def non_blank(c) -> Column:
    return ~is_blank(c)


def split_lines(c) -> Column:
    """Split on LF, CRLF or CR, keeping empty lines."""
    return F.split(col(c), LINE_BREAK, -1)


def code_without_dots(c) -> Column:
    """Cohort code form: dots removed, upper case, anything else kept."""
    return F.upper(F.regexp_replace(col(c), r"\.", ""))


def code_alnum(c) -> Column:
    """Scoring code form: trimmed, upper case, only A-Z and 0-9 kept."""
    return F.regexp_replace(F.upper(strip_ws(col(c))), "[^A-Z0-9]", "")


def normalize_newlines(c) -> Column:
    """CRLF and lone CR become LF."""
    return F.regexp_replace(col(c), r"\r\n?", "\n")


def clean_block_text(c) -> Column:
    """Chunker white-space normalization.

    CRLF/CR become LF, runs of spaces and tabs become one space, runs of three
    or more LF become two, and white space at both ends is removed.  Only ASCII
    space and tab collapse, so a no-break space inside the text stays.
    """
    t = normalize_newlines(c)
    t = F.regexp_replace(t, "[ \t]+", " ")
    t = F.regexp_replace(t, "\n{3,}", "\n\n")
    return strip_ws(t)


def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def parse_json(c) -> Column:
    """The text as one JSON value (a variant), null if anything else stands before or behind it.

    ``try_parse_json`` stops after the first value; as a member of an object the whole text has to be one.
    """
    whole = F.try_parse_json(F.concat(F.lit('{"value":'), col(c), F.lit(',"whole":true}')))
    return F.when(F.try_variant_get(whole, "$.whole", "boolean"), F.try_variant_get(whole, "$.value", "variant"))


def sha1_hex(c) -> Column:
    return F.sha1(F.encode(col(c), "UTF-8"))


def md5_hex(c) -> Column:
    return F.md5(F.encode(col(c), "UTF-8"))


def word_tokens(c) -> Column:
    """Maximal runs of Unicode letters or digits, lower-cased, in order."""
    return F.expr("filter(regexp_extract_all(lower({}), '[\\\\p{{L}}\\\\p{{Nd}}]+', 0), t -> t != '')"
                  .format(_sql(c)))


def _sql(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("word_tokens takes a column name")


def clean_line(c) -> Column:
    """One-line form: curly quotes straightened, line breaks flattened to
    spaces, white space collapsed and trimmed."""
    straight = F.translate(col(c), "‘’“”", "''\"\"")
    return collapse_ws(F.regexp_replace(straight, r"\r\n|\r|\n", " "))
