"""Answers to the requests that agents send to the manual tools, for whole tables of requests.

Requests have ``request_id``, ``tool``, ``edition``, ``target``, ``letter``, ``chapter``, ``part``, ``subheading``,
``source_type`` and ``top_k``.  Each tool is one join between its requests and a manual table, so the number of
requests does not change how often the manuals are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomekit.functions.ranking import top_per_group
from tomekit.functions.text import code_alnum, is_blank, strip_ws
from tomekit.operators import outline as O
from tomekit.operators import retrieval as RT
from tomekit.operators.hierarchy import valid

SOURCES = ("ussg", "usc_title18")
TOOLS = ("open_section", "link_citation", "list_sections", "search", "describe_code", "browse_terms")
MOST_HITS = 8
TERMS_PER_PAGE = 50


def search(requests: DataFrame, chunks: DataFrame) -> DataFrame:
    """``request_id, rank, status, chunk_id, score``: fused keyword and vector hits of every ``search`` request.

    ``chunks`` has ``chunk_id``, ``edition``, ``source`` and ``text``.  Only chunks of the request's edition and source
    are hits (null edition or blank source: all).  A blank target or unknown source is an ``error``; an error or a
    request without hits is one row of rank 0.
    """
    source = F.lower(strip_ws("source_type"))
    source = F.when(source != "", source)
    wrong = is_blank("target") | ~F.coalesce(source.isin(*SOURCES), F.lit(True))
    asked = requests.filter(F.col("tool") == "search").select(
        "request_id", F.col("request_id").cast("string").alias("query_id"), F.col("target").alias("text"),
        RT.scope_of(F.col("edition"), source).alias("scope"), F.when(wrong, "error").otherwise("ok").alias("status"),
        F.greatest(F.lit(1), F.least(F.coalesce("top_k", F.lit(MOST_HITS)), F.lit(MOST_HITS))).alias("most"))
    docs = chunks.select("chunk_id", "edition", "text", RT.scopes_of(F.col("edition"), F.col("source")).alias("scopes"))
    docs = docs.checkpoint(eager=True)
    # Equal questions are searched once.
    questions = asked.filter("status = 'ok'").groupBy("text", "scope").agg(F.min("query_id").alias("query_id"))
    questions = questions.checkpoint(eager=True)
    vectors = RT.hashed_vectors(questions, "query_id").join(questions.select("query_id", "scope"), "query_id")
    held = RT.hashed_vectors(docs, "chunk_id").join(docs.select("chunk_id", "scopes"), "chunk_id")
    fused = RT.reciprocal_rank_fusion(
        RT.bm25_top_k(questions, RT.build_postings(docs).checkpoint(eager=True), MOST_HITS),
        RT.vector_top_k(vectors, held, MOST_HITS), k=MOST_HITS)
    hits = fused.join(questions, "query_id").select("text", "scope", F.struct("rank", "chunk_id", "score").alias("hit"))
    found = (asked.filter("status = 'ok'").join(hits, ["text", "scope"]).filter("hit.rank <= most")
             .select("request_id", "hit.rank", "status", "hit.chunk_id", "hit.score").checkpoint(eager=True))
    without = asked.join(found.select("request_id"), "request_id", "left_anti").select(
        "request_id", F.lit(0).alias("rank"), "status", F.lit(None).cast("string").alias("chunk_id"),
        F.lit(None).cast("double").alias("score"))
    return found.unionByName(without)


def _list(order: Column | str, value: str) -> Column:
    """The values of a group as a list in ``order``."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order) if isinstance(order, str) else order.alias("o"),
                                                 F.col(value).alias("v"))))
    return F.transform(pairs, lambda p: p["v"]).alias("results")


def _browsed(requests: DataFrame, terms: DataFrame) -> DataFrame:
    """Titles of main terms by letter and title prefix; a blank one admits all terms."""
    key_length = 3
    asked = requests.select("request_id", F.coalesce(F.upper(strip_ws("letter")), F.lit("")).alias("letter"),
                            F.coalesce(F.lower(strip_ws("target")), F.lit("")).alias("prefix"),
                            F.coalesce("top_k", F.lit(TERMS_PER_PAGE)).alias("most"))
    title = F.lower("title")
    starts = F.transform(F.sequence(F.lit(0), F.least(F.length("title"), F.lit(key_length))), lambda n: F.substring(title, F.lit(1), n))
    mains = valid(terms).filter("level = 0").select(
        "path", "preorder", "title", F.explode(F.array_distinct(F.array(F.upper(strip_ws("letter")), F.lit("")))).alias("letter"),
        starts.alias("starts")).select("*", F.explode("starts").alias("start")).drop("starts")
    pages = asked.select("letter", "prefix").distinct().withColumn("start", F.substring("prefix", 1, key_length))
    met = pages.join(mains, ["letter", "start"]).filter(title.startswith(F.col("prefix")))
    # No page is longer than the main terms themselves, so the largest page asked for bounds the ranking.
    longest = max(1, asked.agg(F.max("most")).first()[0] or 1)
    ranked = top_per_group(met.select("letter", "prefix", "path", "preorder", "title"), ["letter", "prefix"],
                           [F.col("path"), F.col("preorder")], longest, "place")
    listed = ranked.groupBy("letter", "prefix").agg(_list("place", "title"))
    return (asked.join(listed, ["letter", "prefix"])
            .select("request_id", F.slice("results", F.lit(1), F.greatest("most", F.lit(0))).alias("results")))


def answer(requests: DataFrame, sections: DataFrame, codes: DataFrame, terms: DataFrame, searched: DataFrame) -> DataFrame:
    """``request_id, tool, status, results, n_results``: one answer per request, each by its own tool.

    ``sections`` are guideline sections, ``codes`` and ``terms`` the nodes of the code manual and the term index,
    ``searched`` the result of ``search``.  An unknown tool, a failed search and a negative page size are errors;
    requests without results are ``not_found``.
    """
    def of(tool: str) -> DataFrame:
        return requests.filter(F.col("tool") == tool)

    opened = of("open_section").withColumn("request", F.col("target"))
    opened = opened.select("request_id", "request", "edition").join(
        O.open_sections(opened, sections).filter("status = 'found'"), ["request", "edition"]
    ).select("request_id", F.array("citation").alias("results"))
    texts = of("link_citation").select(F.col("request_id").alias("text_id"), "edition", F.col("target").alias("text"))
    linked = O.link_citations(texts, sections).filter("status = 'ok'").select(
        F.col("text_id").alias("request_id"), F.array("section").alias("results"))
    asked = of("list_sections").select("request_id", "edition", O.prefix_from_parts(
        F.col("chapter"), F.col("part"), F.col("subheading")).alias("prefix"))
    numbers = F.transform(F.regexp_extract_all("citation", F.lit(r"[0-9]+"), F.lit(0)), lambda n: n.cast("int"))
    under = (O.sections_under(asked.select("edition", "prefix").distinct(), sections).filter("citation is not null")
             .groupBy("edition", "prefix").agg(_list(numbers, "citation")))
    listed = asked.join(under, ["edition", "prefix"]).select("request_id", "results")
    first = (valid(codes).filter("kind = 'diag'").groupBy(code_alnum("code").alias("key"))
             .agg(F.min_by("code", F.struct("path", "preorder")).alias("code")).filter("key <> ''"))
    described = of("describe_code").withColumn("key", code_alnum("target")).join(first, "key").select(
        "request_id", F.array("code").alias("results"))
    hits = searched.filter("rank > 0").groupBy("request_id").agg(_list("rank", "chunk_id"))
    found = opened
    for results in (linked, listed, described, hits, _browsed(of("browse_terms").filter("top_k is null or top_k >= 0"), terms)):
        found = found.unionByName(results)
    failed = searched.filter("status = 'error'").select("request_id", F.lit(True).alias("failed"))
    wrong = (F.col("failed").isNotNull() | ~F.col("tool").isin(*TOOLS)
             | ((F.col("tool") == "browse_terms") & F.coalesce(F.col("top_k") < 0, F.lit(False))))
    results = F.coalesce("results", F.array().cast("array<string>"))
    return (requests.select("request_id", "tool", "top_k").join(found, "request_id", "left").join(failed, "request_id", "left")
            .select("request_id", "tool", F.when(wrong, "error").when(F.size(results) > 0, "ok").otherwise("not_found").alias("status"),
                    results.alias("results"), F.size(results).alias("n_results")))
