"""Order-dependent text segmentation.

Scans whose state depends on every earlier line (open/close sections, greedy
packing under a budget) run as ``aggregate`` over the array of a row's lines,
which keeps them inside one task with no shuffle.  Scans whose state is a
"latest marker so far" run as window queries over exploded lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomekit.functions.text import col, split_lines, strip_chars, strip_ws

# Headings that open the discharge diagnosis list (plural forms only, as the
# coding agents read them), optionally followed by a colon.
DIAGNOSIS_OPEN = r"(?i)^(discharge|final|hospital) diagnoses?:?$"

# Headings that end the discharge diagnosis list.
DIAGNOSIS_STOP = (r"(?i)^(discharge medications?|medications on discharge|brief hospital course|"
                  r"hospital course|history of present illness|past medical history|physical exam|"
                  r"discharge condition|disposition|follow-up|followup|follow up):?$")


def extract_section_items(text, open_pattern: str = DIAGNOSIS_OPEN,
                          stop_pattern: str = DIAGNOSIS_STOP, max_items: int = 12) -> Column:
    """Distinct cleaned lines listed under a heading, in first-seen order.

    Lines are stripped of spaces, hyphens and tabs, then of white space.  The
    first line matching ``open_pattern`` opens the list.  Inside it, a blank line
    ends the scan once an item exists, a ``stop_pattern`` line ends it, and any
    other line (white space collapsed, ``' -:;'`` stripped) is an item unless
    empty or already listed.  The scan ends after ``max_items`` items.
    """
    lines = F.transform(split_lines(col(text)), lambda l: strip_ws(strip_chars(l, " -\t")))
    state = F.struct(F.lit(0).alias("phase"), F.array().cast(T.ArrayType(T.StringType())).alias("items"))

    def step(acc, line):
        phase, items = acc["phase"], acc["items"]
        item = strip_chars(F.regexp_replace(line, r"(?U)\s+", " "), " -:;")
        take = (item != "") & ~F.array_contains(items, item)
        new_items = F.when(take, F.concat(items, F.array(item))).otherwise(items)
        inside = (F.when((line == "") & (F.size(items) > 0), F.struct(F.lit(2).alias("phase"), items.alias("items")))
                  .when(line.rlike(stop_pattern), F.struct(F.lit(2).alias("phase"), items.alias("items")))
                  .otherwise(F.struct(
                      F.when(F.size(new_items) >= max_items, F.lit(2)).otherwise(F.lit(1)).alias("phase"),
                      new_items.alias("items"))))
        return (F.when(phase == 0, F.struct(
                    F.when(line.rlike(open_pattern), F.lit(1)).otherwise(F.lit(0)).alias("phase"),
                    items.alias("items")))
                .when(phase == 1, inside)
                .otherwise(acc))

    return F.aggregate(lines, state, step, lambda acc: acc["items"])
