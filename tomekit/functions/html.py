"""HTML to text as column expressions.

Tag handling is regular-expression work done by Spark; decoding HTML entities
is the one step Spark has no built-in for, so it runs as an Arrow-batched
pandas UDF around Python's standard ``html.unescape``.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomekit.functions.text import col, normalize_newlines, strip_ws

# Tags that start or end a block of text and become line breaks.
OPENING_BLOCK_TAGS = r"(?i)<(br|p|div|tr|li|h[1-6])\b[^>]*>"
CLOSING_BLOCK_TAGS = r"(?i)</(p|div|tr|li|h[1-6])\s*>"


@F.pandas_udf(T.StringType())
def unescape_entities(s: pd.Series) -> pd.Series:
    """Decode HTML character references once (named, decimal and hex)."""
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)


def html_to_text(c) -> Column:
    """Plain text with block breaks.

    Comments become a space; opening ``br, p, div, tr, li, h1-h6`` tags and the
    matching closing tags become line breaks; every other tag becomes a space.
    Then newlines are unified, entities decoded once, runs of spaces and tabs
    collapsed, runs of three or more newlines cut to two, and the ends trimmed.
    No-break spaces from entities stay.
    """
    t = F.regexp_replace(col(c), r"(?s)<!--.*?-->", " ")
    t = F.regexp_replace(t, OPENING_BLOCK_TAGS, "\n")
    t = F.regexp_replace(t, CLOSING_BLOCK_TAGS, "\n")
    t = F.regexp_replace(t, r"<[^>]*>", " ")
    t = unescape_entities(normalize_newlines(t))
    t = F.regexp_replace(t, "[ \t]+", " ")
    t = F.regexp_replace(t, "\n{3,}", "\n\n")
    return strip_ws(t)
