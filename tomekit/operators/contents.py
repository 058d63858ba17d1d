"""One outline over manuals of all kinds: numbered headings in which every subtree is a range of positions.

``nest`` turns headings with a level each into a tree.  In it the children of a heading are the rows that name it as their
parent, and all that lies below it are the positions after its own up to ``last_pos``, so any entry opens with one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomekit.functions.text import collapse_ws

#: Characters of a heading that requests by prefix are joined on.
KEY_LENGTH = 3


def nest(headings: DataFrame) -> DataFrame:
    """``headings`` with ``pos``, ``last_pos``, ``parent_pos``, ``depth`` and ``headings`` (the way from the top).

    ``headings`` has ``manual``, ``edition``, ``place`` (sorts a manual's headings in document order), ``level`` (from 0)
    and ``heading``.  A heading's parent is the nearest earlier one of a smaller level; levels may be left out.
    """
    document = Window.partitionBy("manual", "edition")
    rows = headings.withColumn("pos", F.row_number().over(document.orderBy("place"))).checkpoint(eager=True)
    levels = (rows.agg(F.max("level")).first()[0] or 0) + 1
    entry = F.struct("pos", "heading")

    def nearest(way: Column) -> list[Column]:
        """The nearest heading of each level, on one side."""
        window = document.orderBy(way).rowsBetween(Window.unboundedPreceding, -1)
        return [F.last(F.when(F.col("level") == k, entry), ignorenulls=True).over(window) for k in range(levels)]

    rows = rows.select("*", F.array(*nearest(F.col("pos"))).alias("before"))
    rows = rows.select("*", F.array(*nearest(F.col("pos").desc())).alias("after"), F.count("*").over(document).alias("total"))
    # Of the headings before, those above are the ones that stand after all others of their own or a smaller level.
    above = F.expr("""filter(slice(before, 1, level), (own, k) -> own is not null and not exists(slice(before, 1, k), other -> other.pos > own.pos))""")
    next_pos = F.array_min(F.transform(F.slice("after", F.lit(1), F.col("level") + 1), lambda x: x["pos"]))
    return rows.withColumn("above", above).select(
        *headings.columns, F.col("pos").cast("int").alias("pos"), F.coalesce(next_pos - 1, "total").cast("int").alias("last_pos"),
        F.get("above.pos", F.size("above") - 1).cast("int").alias("parent_pos"),
        F.size("above").alias("depth"), F.concat("above.heading", F.array("heading")).alias("headings"))


def guideline_headings(tree: DataFrame, sections: DataFrame) -> DataFrame:
    """``edition, place, level, heading, citation`` of the guideline manuals: contents rows, and sections below them.

    A section lies below the deepest contents row (``contents_tree``) whose prefix its citation begins with, after that
    row's own contents rows; one without any stands at the top, at the end.
    """
    prefix = F.concat(F.col("chapter").cast("string"), F.coalesce("part", F.lit("")), F.coalesce(F.concat(F.col("subheading").cast("string"), F.lit(".")), F.lit("")))
    level = F.when(F.col("kind") == "chapter", 0).when(F.col("kind") == "part", 1).otherwise(2)
    rows = tree.select("edition", "heading", "line_no", level.alias("level"), prefix.alias("prefix"), "chapter", "part")
    within = [rows.groupBy("edition", *keys).agg(F.max("line_no").alias("last_line")).select(
                  "edition", F.concat_ws("", *[F.col(k).cast("string") for k in keys]).alias("prefix"), F.lit(i).alias("under"), "last_line")
              for i, keys in enumerate((["chapter"], ["chapter", "part"]))]
    within.append(rows.filter("level = 2").select("edition", "prefix", F.lit(2).alias("under"), F.col("line_no").alias("last_line")))
    holders = within[0].union(within[1].join(rows.filter("level = 1").select("edition", "prefix"), ["edition", "prefix"], "left_semi")).union(within[2])
    cuts = F.array(F.regexp_extract("citation", r"^[0-9]+", 0), F.regexp_extract("citation", r"^[0-9]+[A-Z]", 0), F.regexp_extract("citation", r"^[0-9]+[A-Z][0-9]+\.", 0))
    held = (sections.select("edition", "citation", F.explode(cuts).alias("prefix")).join(holders, ["edition", "prefix"])
            .groupBy("edition", "citation").agg(F.max_by(F.struct("under", "last_line"), "under").alias("holder")))
    last = F.lit(2 ** 31 - 1)
    below = sections.join(held, ["edition", "citation"], "left").select(
        "edition", F.struct(F.coalesce("holder.last_line", last).cast("long").alias("a"), F.coalesce(3 - F.col("holder.under"), F.lit(4)).cast("long").alias("b"),
                            F.col("place").cast("long").alias("c")).alias("place"),
        F.coalesce(F.col("holder.under") + 1, F.lit(0)).alias("level"),
        F.concat_ws(". ", F.concat(F.lit("§"), "citation"), F.when(F.col("title") != "", F.col("title"))).alias("heading"), "citation")
    return rows.select("edition", F.struct(F.col("line_no").cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("c")).alias("place"),
                       "level", "heading", F.lit(None).cast("string").alias("citation")).unionByName(below)


def heading_key(heading: Column) -> Column:
    """A heading in lower case with single spaces, by which requests find it."""
    return F.lower(collapse_ws(heading))


def find_entries(requests: DataFrame, outline: DataFrame) -> DataFrame:
    """``request_id`` with ``manual, edition, pos, last_pos, heading`` of every entry that a request names.

    ``requests`` has ``request_id``, ``manual``, ``edition`` (null: all) and ``target``: the beginning of a heading, or
    beginnings of the headings on the way to it, from any of them on, parted by ``>``.  Letter case and spacing don't matter.  A blank target
    names nothing.
    """
    parts = F.transform(F.split("target", ">"), lambda part: F.lower(F.trim(F.regexp_replace(part, r"\s+", " "))))
    asked = requests.select("request_id", "manual", F.col("edition").alias("of"), parts.alias("parts"))
    asked = asked.withColumn("last", F.get("parts", F.size("parts") - 1)).filter("last <> ''").withColumn("start", F.substring("last", 1, KEY_LENGTH))
    name = heading_key(F.col("heading"))
    starts = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.length(name), F.lit(KEY_LENGTH)))), lambda n: F.substring(name, F.lit(1), n))
    held = outline.select("manual", "edition", "pos", "last_pos", "heading", F.transform("headings", heading_key).alias("way"), F.explode(starts).alias("start"))
    fits = F.expr("""size(way) >= size(parts) and
                     forall(sequence(1, size(parts)), i -> startswith(element_at(way, -i), element_at(parts, -i)))""")
    return (asked.join(held, ["manual", "start"]).filter("of is null or of = edition").filter(F.when(F.size("way") >= F.size("parts"), fits).otherwise(False))
            .select("request_id", "manual", "edition", "pos", "last_pos", "heading"))


def children(entries: DataFrame, outline: DataFrame) -> DataFrame:
    """``entries`` (``manual, edition, pos``) with ``children``: their direct children's headings in order."""
    below = (outline.filter("parent_pos is not null").groupBy("manual", "edition", F.col("parent_pos").alias("pos"))
             .agg(F.array_sort(F.collect_list(F.struct(F.col("pos").alias("at"), "heading"))).alias("held")))
    return entries.join(below, ["manual", "edition", "pos"], "left").withColumn(
        "children", F.coalesce("held.heading", F.array().cast("array<string>"))).drop("held")
