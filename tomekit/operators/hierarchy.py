"""Lookups over the code tree and the term index, for whole tables of requests.

The coding agents browse the manuals one request at a time; here every
lookup is a join between a request table and the node tables.  Prefix and
range lookups are turned into equi-joins by expanding the small side (node
prefixes up to the request length, or the first characters a chapter range
covers), so no lookup becomes a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomekit.functions.ranking import top_per_group
from tomekit.functions.text import code_alnum


def valid(nodes: DataFrame) -> DataFrame:
    return nodes.filter(F.col("parse_error").isNull())


def read_code_tree(nodes: DataFrame) -> DataFrame:
    return valid(nodes).select("path", "preorder", "kind", "code", "title", "parent_code", "depth",
                               "child_count", "notes")


def read_term_index(nodes: DataFrame) -> DataFrame:
    return valid(nodes).select("path", "preorder", "letter", "level", "title", "code", "see", "see_also",
                               "parent_preorder", "child_count")


def chapter_ranges(nodes: DataFrame) -> DataFrame:
    """``chapter, range_first, range_last`` of every chapter node."""
    return valid(nodes).filter(F.col("kind") == "chapter").select(
        F.col("code").alias("chapter"), "range_first", "range_last")


def chapters_for_codes(codes: DataFrame, chapters: DataFrame) -> DataFrame:
    """Chapters matching each code: by name, or by a section range whose first
    characters span the code's first character."""
    first = F.substring("range_first", 1, 1)
    last = F.substring("range_last", 1, 1)
    covered = chapters.filter(first.isNotNull() & (first != "") & last.isNotNull() & (last != "")).select(
        "chapter", "range_first", "range_last",
        F.explode(F.sequence(F.ascii(first), F.ascii(last))).alias("cp"))
    by_range = covered.select("chapter", "range_first", "range_last", F.char("cp").alias("c1")).join(
        codes.withColumn("c1", F.substring("code", 1, 1)), "c1").drop("c1")
    by_name = chapters.join(codes, chapters["chapter"] == codes["code"]).select(
        "chapter", "range_first", "range_last", "code")
    return by_range.unionByName(by_name).select("code", "chapter", "range_first", "range_last").distinct()


def describe_codes(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """First diag node (files in path order, then document order) whose
    normalized code equals each request, with chapter, section, ancestors and
    children; ``not_found`` otherwise."""
    diags = valid(nodes).filter(F.col("kind") == "diag")
    first = (diags.withColumn("norm", code_alnum("code"))
             .groupBy("norm")
             .agg(F.min_by(F.struct("path", "preorder", "title", "ancestors"),
                           F.struct("path", "preorder")).alias("n")))
    children = (diags.filter(F.col("parent_preorder").isNotNull())
                .groupBy("path", "parent_preorder")
                .agg(F.array_sort(F.collect_list(F.struct("preorder", "code"))).alias("kids")))
    hit = requests.join(first, requests["code"] == first["norm"], "left")
    kids = children.select(F.col("path").alias("_p"), F.col("parent_preorder").alias("_pp"), "kids")
    j = hit.join(kids, (F.col("n.path") == F.col("_p")) & (F.col("n.preorder") == F.col("_pp")), "left")
    anc = F.col("n.ancestors")
    found = F.col("n").isNotNull()
    return j.select(
        "code",
        F.when(found, "found").otherwise("not_found").alias("status"),
        F.col("n.title").alias("title"),
        F.get(F.filter(anc, lambda a: a["kind"] == "chapter"), 0)["code"].alias("chapter"),
        F.get(F.filter(anc, lambda a: a["kind"] == "section"), 0)["code"].alias("section"),
        F.when(found, F.transform(F.filter(anc, lambda a: a["kind"] == "diag"), lambda a: a["code"]))
        .alias("ancestors"),
        F.when(found, F.coalesce(F.transform("kids", lambda k: k["code"]),
                                 F.array().cast("array<string>"))).alias("children"),
    )


def suggest_codes(requests: DataFrame, nodes: DataFrame, prefix_len: int = 5, k: int = 10) -> DataFrame:
    """Up to ``k`` manual codes sharing each request's first ``prefix_len``
    characters, in document order, first occurrence of each code only."""
    req = requests.select("code", F.substring("code", 1, prefix_len).alias("prefix"))
    diags = valid(nodes).filter(F.col("kind") == "diag").withColumn("norm", code_alnum("code"))
    firsts = diags.groupBy("norm").agg(F.min(F.struct("path", "preorder")).alias("pos"))
    prefixes = firsts.select(
        "norm", "pos",
        F.explode(F.transform(F.sequence(F.lit(1), F.least(F.length("norm"), F.lit(prefix_len))),
                              lambda n: F.substring("norm", 1, n))).alias("prefix")) \
        .filter(F.length("norm") > 0)
    cands = req.join(prefixes, "prefix")
    top = top_per_group(cands, ["code"], [F.col("pos")], k, "_r")
    lists = top.groupBy("code").agg(F.array_sort(F.collect_list(F.struct("_r", "norm"))).alias("s"))
    return (req.join(lists, "code", "left").select(
        "code", "prefix",
        F.coalesce(F.transform("s", lambda x: x["norm"]), F.array().cast("array<string>")).alias("suggestions"))
        .withColumn("n_suggestions", F.size("suggestions").cast("int")))


def expand_terms(terms: DataFrame, max_children: int = 40, max_coded: int = 80) -> DataFrame:
    """Per main term: its first direct sub-terms and its first coded
    descendants (with truncation flags at the agents' limits)."""
    t = valid(terms)
    mains = t.filter(F.col("level") == 0).select("path", "preorder", "title", "child_count")
    kids = t.filter(F.col("level") == 1).select(
        "path", F.col("parent_preorder").alias("root"), "preorder", "title")
    kid_lists = (top_per_group(kids, ["path", "root"], [F.col("preorder")], max_children, "_r")
                 .groupBy("path", "root").agg(F.array_sort(F.collect_list(F.struct("_r", "title"))).alias("k")))
    coded = t.filter((F.col("level") > 0) & (F.col("code").isNotNull() | F.col("see").isNotNull()
                                             | F.col("see_also").isNotNull())).select(
        "path", F.col("root_preorder").alias("root"), "preorder", "title")
    coded_counts = coded.groupBy("path", "root").agg(F.count("*").alias("n_coded"))
    coded_lists = (top_per_group(coded, ["path", "root"], [F.col("preorder")], max_coded, "_r")
                   .groupBy("path", "root").agg(F.array_sort(F.collect_list(F.struct("_r", "title"))).alias("d")))
    empty = F.array().cast("array<string>")
    j = (mains.withColumnRenamed("preorder", "root")
         .join(kid_lists, ["path", "root"], "left")
         .join(coded_lists, ["path", "root"], "left")
         .join(coded_counts, ["path", "root"], "left"))
    return j.select(
        "path", F.col("root").alias("preorder"), "title", "child_count",
        F.coalesce(F.transform("k", lambda x: x["title"]), empty).alias("children"),
        (F.col("child_count") > max_children).alias("children_truncated"),
        F.coalesce(F.transform("d", lambda x: x["title"]), empty).alias("coded_descendants"),
        (F.coalesce("n_coded", F.lit(0)) >= max_coded).alias("descendants_truncated"),
    )


def browse_terms(requests: DataFrame, terms: DataFrame, offset: int = 0, limit: int = 50,
                 key_length: int = 3) -> DataFrame:
    """Main terms of a letter whose lower-case title starts with the request
    prefix, ranked in document order and paged by ``offset``/``limit``.

    ``requests`` has ``letter`` and ``prefix`` of any length; terms and requests
    meet on the prefix's first ``key_length`` characters.
    """
    mains = valid(terms).filter(F.col("level") == 0).select(
        F.upper("letter").alias("L"), "path", "preorder", "title", "code", "child_count")
    keyed = mains.select(
        "*", F.explode(F.transform(F.sequence(F.lit(0), F.least(F.length("title"), F.lit(key_length))),
                                   lambda n: F.substring(F.lower("title"), 1, n))).alias("key"))
    req = requests.select("letter", "prefix", F.upper("letter").alias("L"),
                          F.substring(F.lower("prefix"), 1, key_length).alias("key")).distinct()
    cands = req.join(keyed, ["L", "key"]).filter(F.lower("title").startswith(F.lower("prefix")))
    totals = cands.groupBy("letter", "prefix").agg(F.count("*").cast("int").alias("total"))
    ranked = top_per_group(cands, ["letter", "prefix"], [F.col("path"), F.col("preorder")], offset + limit, "rank")
    return (ranked.filter(F.col("rank") > offset).join(totals, ["letter", "prefix"])
            .select("letter", "prefix", "rank", "title", "code", "child_count", "total"))


def list_children(nodes: DataFrame) -> DataFrame:
    """Every chapter and section with its ordered direct children and note kinds."""
    n = valid(nodes)
    kids = (n.filter(F.col("kind").isin("section", "diag") & F.col("parent_preorder").isNotNull())
            .groupBy("path", F.col("parent_preorder").alias("preorder"))
            .agg(F.array_sort(F.collect_list(F.struct("preorder", "code"))).alias("k")))
    heads = n.filter(F.col("kind").isin("chapter", "section"))
    return heads.join(kids, ["path", "preorder"], "left").select(
        "path", "code", "kind", "title",
        F.coalesce(F.transform("k", lambda x: x["code"]), F.array().cast("array<string>")).alias("children"),
        F.when(F.col("k").isNotNull(), F.size("k")).otherwise(F.lit(0)).cast("int").alias("n_children"),
        F.array_sort(F.map_keys("notes")).alias("note_kinds"))
