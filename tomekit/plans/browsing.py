"""Browsing tools for agents: open any entry of the manuals' outline with its text and its ordered children."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomekit.functions.text import strip_ws
from tomekit.operators import contents as N
from tomekit.operators import guidelines as G
from tomekit.operators import hierarchy as H
from tomekit.operators import outline as O
from tomekit.operators import statutes as S
from tomekit.plans import manual_tables as MT
from tomekit.plans.contents import outline_of
from tomekit.sources.manuals import page_numbers, paged_json_lines
from tomekit.sources.stored import derived_table

#: The manuals that cases of each domain are worked on with.
DOMAINS = {"coding": ("icd_tabular", "icd_index", "icd_guidelines"), "sentencing": ("usc_title18", "ussg")}
#: What a request names to see the top of every manual.
TOP = "/"


def domain_of(manual: Column) -> Column:
    return F.when(manual.isin(*DOMAINS["coding"]), "coding").otherwise("sentencing")


def entry_texts(files: DataFrame) -> DataFrame:
    """``manual, edition, key, text``: what stands under the headings themselves, by the keys of ``manual_headings``."""
    raw = paged_json_lines(files)
    starts = O.body_pages(raw)
    lines = G.drop_page_furniture(raw)
    body = lines.join(starts, "path").filter("page_no >= body_page").drop("body_page")
    editions = files.select("path", "edition")
    notes = F.flatten(F.transform(F.map_entries("notes"), lambda group: F.transform(group["value"], lambda note: F.concat(group["key"], F.lit(": "), note))))
    codes = H.read_code_tree(MT.code_nodes(files)).join(editions, "path").select(
        F.lit("icd_tabular").alias("manual"), "edition", F.concat_ws("#", "path", F.col("preorder").cast("string")).alias("key"),
        F.concat_ws("\n", F.concat_ws(" ", "code", "title"), F.array_join(notes, "\n")).alias("text"))
    terms = H.read_term_index(MT.term_nodes(files)).join(editions, "path").select(
        F.lit("icd_index").alias("manual"), "edition", F.concat_ws("#", "path", F.col("preorder").cast("string")).alias("key"),
        F.concat_ws(" ", "title", "code", F.concat(F.lit("see "), "see"), F.concat(F.lit("see also "), "see_also")).alias("text"))
    entries = O.slice_by_contents(body, O.contents_entries(raw), page_numbers(files)).join(editions, "path").select(
        F.lit("icd_guidelines").alias("manual"), "edition", F.concat_ws("#", "path", F.col("entry_no").cast("string")).alias("key"), "text")
    # The n-th section heading of a statute file begins its n-th section.
    heads = S.statute_headings(files).filter("level = 3").withColumn(
        "ordinal", F.row_number().over(Window.partitionBy("path").orderBy("place")).cast("int"))
    statutes = MT.statute_sections(files).select("path", "ordinal", "body").join(heads, ["path", "ordinal"]).select(
        F.lit("usc_title18").alias("manual"), "edition", F.concat_ws("#", "path", F.col("place").cast("string")).alias("key"),
        F.col("body").alias("text"))
    sections = O.guideline_sections(lines).select(F.lit("ussg").alias("manual"), "edition", F.col("citation").alias("key"), "text")
    return codes.unionByName(terms).unionByName(entries).unionByName(statutes).unionByName(sections)


def manual_library(files: DataFrame) -> DataFrame:
    """The outline of all manuals with the text and the children of each entry (stored after the first build)."""
    def build(own: DataFrame) -> DataFrame:
        outline = outline_of(own)
        return N.children(outline, outline).join(entry_texts(own), ["manual", "edition", "key"], "left")

    return derived_table(files.sparkSession, "manual_library", files, build)


def open_entries(requests: DataFrame, library: DataFrame) -> DataFrame:
    """``rid, result``: the entry that each request names, with its way from the top, its text and its children.

    ``requests`` has ``rid``, ``query``, ``domain`` (null: both) and ``year`` (null, or without a manual of that year: the newest).
    A heading is named by its beginning or by its way (``chapter > section``); of several the first is opened.
    ``/`` lists the top of every manual.
    """
    editions = library.groupBy("manual").agg(F.sort_array(F.collect_set("edition"), False).alias("editions"))
    asked = (requests.select("rid", "domain", "year", strip_ws("query").alias("target"))
             .join(F.broadcast(editions), F.col("domain").isNull() | (F.col("domain") == domain_of(F.col("manual"))))
             .withColumn("edition", F.when(F.array_contains("editions", F.col("year")), F.col("year")).otherwise(F.col("editions")[0])))
    lines = lambda items: F.array_join(F.transform(items, lambda heading: F.concat(F.lit("- "), heading)), "\n")

    top = library.filter("parent_pos is null").groupBy("manual", "edition").agg(F.array_sort(F.collect_list(F.struct("pos", "heading"))).alias("held"))
    listed = (asked.filter(F.col("target") == TOP).join(top, ["manual", "edition"])
              .groupBy("rid").agg(F.array_sort(F.collect_list(F.struct("manual", lines(F.col("held.heading")).alias("t")))).alias("parts"))
              .select("rid", F.array_join("parts.t", "\n").alias("result")))
    named = N.find_entries(asked.filter(F.col("target") != TOP).select(F.col("rid").alias("request_id"), "manual", "edition", "target"), library)
    first = named.groupBy(F.col("request_id").alias("rid")).agg(F.min(F.struct("manual", "edition", "pos")).alias("e")).select("rid", "e.*")
    opened = first.join(library, ["manual", "edition", "pos"]).select("rid", F.concat_ws(
        "\n", F.array_join("headings", " > "), F.nullif("text", F.lit("")), F.nullif(lines(F.col("children")), F.lit(""))).alias("result"))
    return listed.unionByName(opened)


def list_entries(requests: DataFrame, library: DataFrame, most: int = 50) -> DataFrame:
    """``rid, result``: the ways of all entries whose heading or way begins as the request says, the first ``most``."""
    domains = F.col("domain").isNull() | (F.col("domain") == domain_of(F.col("manual")))
    manuals = library.select("manual").distinct()
    asked = requests.join(F.broadcast(manuals), domains).select(F.col("rid").alias("request_id"), "manual", F.col("year").alias("edition"), F.col("query").alias("target"))
    found = N.find_entries(asked, library).join(library.select("manual", "edition", "pos", "headings"), ["manual", "edition", "pos"])
    place = Window.partitionBy("request_id").orderBy("manual", "edition", "pos")
    ranked = found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= most)
    return ranked.groupBy(F.col("request_id").alias("rid")).agg(
        F.array_sort(F.collect_list(F.struct("rank", F.array_join("headings", " > ").alias("t")))).alias("parts")).select(
        "rid", F.array_join("parts.t", "\n").alias("result"))
