"""Retrieval chunks of every manual and the combined chunk corpus.

Chunks share one schema::

    chunk_id, ordinal, source_type, source_year, document_title, chunk_title,
    semantic_path, code, citation, source_path, text, estimated_tokens

Tree chunks are rendered with ordered ``collect_list`` per subtree; section
chunks are packed to a soft size limit with ``pack_blocks``; ids come from
``chunk_key`` so equal heading paths give equal ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomekit.functions.ranking import global_rank
from tomekit.operators.filings import pack_blocks
from tomekit.operators.statutes import chunk_key, estimated_tokens

CHUNK_COLUMNS = ["chunk_id", "ordinal", "source_type", "source_year", "document_title", "chunk_title",
                 "semantic_path", "code", "citation", "source_path", "text", "estimated_tokens"]

# Source types of the corpus in their fixed order.
SOURCE_ORDER = ["icd_tabular", "icd_index", "icd_guidelines", "usc", "guidelines_manual"]


def _ordinal(df: DataFrame, order: Sequence) -> DataFrame:
    """Position of each chunk inside its source file (a file is one bounded document)."""
    return df.withColumn("ordinal", F.row_number().over(
        Window.partitionBy("source_path").orderBy(*order)).cast("int"))


def _finish(df: DataFrame) -> DataFrame:
    return df.withColumn("estimated_tokens", estimated_tokens(F.col("text"))).select(*CHUNK_COLUMNS)


def _node_line(depth: Column, code: Column, title: Column, notes: Column) -> Column:
    indent = F.repeat(F.lit("  "), depth)
    head = F.concat(indent, F.concat_ws(" ", code, title))
    note_lines = F.flatten(F.transform(F.map_entries(notes), lambda e: F.transform(
        e["value"], lambda n: F.concat(indent, F.lit("  "), e["key"], F.lit(": "), n))))
    return F.array_join(F.concat(F.array(head), note_lines), "\n")


def code_tree_chunks(nodes: DataFrame, max_chars: int = 12000, year: int = 2019) -> DataFrame:
    """One chunk per chapter subtree, or one per direct child when the chapter
    is longer than ``max_chars`` (never split deeper).  A chunk without a code
    inherits its parent's."""
    n = nodes.filter(F.col("parse_error").isNull())
    chapters = n.filter(F.col("kind") == "chapter").select(
        "path", F.col("code").alias("ch_code"), F.col("title").alias("ch_title"))
    top = F.when(F.col("depth") == 0, F.lit(None)).when(F.size("ancestors") >= 2, F.get("ancestors", 1)["preorder"]) \
        .otherwise(F.col("preorder"))
    rendered = n.select("path", "preorder", "kind", "code", "title", top.alias("top"),
                        _node_line(F.col("depth"), F.col("code"), F.col("title"), F.col("notes")).alias("line"))
    header = F.concat(F.lit("Chapter "), F.col("ch_code"), F.lit(": "), F.col("ch_title"))
    whole = (rendered.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("preorder", "line"))).alias("ls"))
             .join(chapters, "path")
             .select("path", "ch_code", "ch_title", F.concat_ws("\n", header, F.array_join(
                 F.transform("ls", lambda x: x["line"]), "\n")).alias("text")))
    parts = (rendered.filter(F.col("top").isNotNull())
             .groupBy("path", "top").agg(F.array_sort(F.collect_list(F.struct("preorder", "line", "code", "title")))
                                         .alias("ls")))
    parts = parts.join(chapters, "path").select(
        "path", "top", "ch_code", "ch_title",
        F.coalesce(F.nullif(F.get("ls", 0)["code"], F.lit("")), F.col("ch_code")).alias("code"),
        F.get("ls", 0)["title"].alias("child_title"),
        F.concat_ws("\n", header, F.array_join(F.transform("ls", lambda x: x["line"]), "\n")).alias("text"))
    big = whole.filter(F.length("text") > max_chars).select("path")
    small = whole.join(big, "path", "left_anti").select(
        "path", F.lit(0).alias("top"), F.col("ch_code").alias("code"), "ch_title",
        F.concat(F.lit("Chapter "), F.col("ch_code"), F.lit(": "), F.col("ch_title")).alias("chunk_title"),
        "text", F.col("ch_code").alias("semantic_code"))
    split = parts.join(big, "path").select(
        "path", "top", "code", "ch_title", F.concat_ws(" ", "code", "child_title").alias("chunk_title"),
        "text", F.col("ch_code").alias("semantic_code"))
    chunks = small.unionByName(split)
    semantic = F.concat_ws(" > ", F.concat(F.lit("Chapter "), F.col("semantic_code")), F.col("chunk_title"))
    out = chunks.select(
        F.lit("icd_tabular").alias("source_type"), F.lit(year).alias("source_year"),
        F.lit("ICD-10-CM Tabular List").alias("document_title"), "chunk_title",
        semantic.alias("semantic_path"), "code", F.lit(None).cast("string").alias("citation"),
        F.col("path").alias("source_path"), "text", "top")
    out = _ordinal(out, ["top"])
    return _finish(out.withColumn("chunk_id", chunk_key(F.col("source_type"), F.col("source_path"),
                                                         F.col("semantic_path"))))


def term_index_chunks(terms: DataFrame, year: int = 2019) -> DataFrame:
    """One chunk per main term: the term and its sub-terms in pre-order with
    codes and cross-references."""
    t = terms.filter(F.col("parse_error").isNull())
    line = F.concat(F.repeat(F.lit("  "), F.col("level")), F.col("title"),
                    F.concat_ws("", F.when(F.col("code").isNotNull(), F.concat(F.lit(" "), F.col("code"))),
                                F.when(F.col("see").isNotNull(), F.concat(F.lit(" (see "), F.col("see"), F.lit(")"))),
                                F.when(F.col("see_also").isNotNull(),
                                       F.concat(F.lit(" (see also "), F.col("see_also"), F.lit(")")))))
    per = (t.groupBy("path", "letter", "root_preorder")
           .agg(F.array_sort(F.collect_list(F.struct("preorder", line.alias("l"), "title", "code"))).alias("ls")))
    out = per.select(
        F.lit("icd_index").alias("source_type"), F.lit(year).alias("source_year"),
        F.lit("ICD-10-CM Index").alias("document_title"), F.get("ls", 0)["title"].alias("chunk_title"),
        F.concat_ws(" > ", F.concat(F.lit("Letter "), F.col("letter")), F.get("ls", 0)["title"]).alias("semantic_path"),
        F.get("ls", 0)["code"].alias("code"), F.lit(None).cast("string").alias("citation"),
        F.col("path").alias("source_path"),
        F.array_join(F.transform("ls", lambda x: x["l"]), "\n").alias("text"), "root_preorder")
    out = _ordinal(out, ["root_preorder"])
    return _finish(out.withColumn("chunk_id", chunk_key(F.col("source_type"), F.col("source_path"),
                                                         F.col("semantic_path"))))


def section_chunks(sections: DataFrame, source_type: str, document_title: Column, max_chars: int = 12000) -> DataFrame:
    """Sections packed into pieces of at most ``max_chars`` along blank-line blocks.

    ``sections`` has ``source_path, source_year, order, chunk_title,
    semantic_path, code, citation, text``.  A section over the limit gets
    ``(part n)`` in its title and ``|part`` in its key, one chunk per piece.
    """
    header = F.concat_ws("\n", F.col("semantic_path"), F.col("text"))
    packed = sections.select("*", header.alias("_h"), pack_blocks(header, max_chars).alias("pieces"))
    ex = packed.select("*", F.posexplode("pieces").alias("pos", "piece"), F.size("pieces").alias("n"))
    multi = F.col("n") > 1
    out = ex.select(
        F.lit(source_type).alias("source_type"), F.col("source_year").cast("int").alias("source_year"),
        document_title.alias("document_title"),
        F.when(multi, F.concat(F.col("chunk_title"), F.lit(" (part "), (F.col("pos") + 1).cast("string"), F.lit(")")))
        .otherwise(F.col("chunk_title")).alias("chunk_title"),
        "semantic_path", "code", "citation", "source_path", F.col("piece").alias("text"), "order",
        F.when(multi, (F.col("pos") + 1).cast("string")).alias("part"))
    out = _ordinal(out, ["order", F.col("part").cast("int")])
    return _finish(out.withColumn("chunk_id", chunk_key(F.col("source_type"), F.col("source_path"),
                                                         F.col("semantic_path"), F.col("part"))))


def chunk_corpus(parts: Sequence[DataFrame], sources: Sequence[str] = SOURCE_ORDER,
                 years: Sequence[int] | None = None) -> DataFrame:
    """Concatenate chunk tables in a fixed source order (then year and ordinal),
    numbering the corpus by ``corpus_rank``; ``years`` limits the editions."""
    corpus = parts[0]
    for p in parts[1:]:
        corpus = corpus.unionByName(p, allowMissingColumns=True)
    corpus = corpus.filter(F.col("source_type").isin(list(sources)))
    if years is not None:
        corpus = corpus.filter(F.col("source_year").isin(list(years)))
    rank = F.array_position(F.array(*[F.lit(s) for s in sources]), F.col("source_type"))
    ranked = global_rank(corpus.withColumn("_src", rank), ["_src", "source_year", "ordinal", "chunk_id"], "corpus_rank")
    return ranked.drop("_src")


def collisions(corpus: DataFrame) -> DataFrame:
    """Chunk ids shared by several chunks; the last one in corpus order wins an upsert."""
    w = Window.partitionBy("chunk_id")
    return (corpus.withColumn("n", F.count("*").over(w)).filter(F.col("n") > 1)
            .select("chunk_id", "source_type", "source_path", "ordinal", "n"))


def main_term_chunks(terms: DataFrame, max_chars: int = 12000) -> DataFrame:
    """``path, ordinal, code, text``: each main term of the index with all terms below it, under a header.

    A text over ``max_chars`` with sub-terms is split: each direct sub-term and its own terms make a chunk as if they
    stood on top.  A chunk without a code takes its main term's.
    """
    own = terms.filter(F.col("parse_error").isNull())
    mains = own.filter("level = 0").select("path", F.col("preorder").alias("root_preorder"), F.col("code").alias("main_code"), F.col("title").alias("main"))
    labels = [F.when(F.col(name) != "", F.concat(F.lit(f"{name}="), F.col(name))) for name in ("code", "see", "see_also")]
    about = F.concat_ws(", ", *labels)
    line = F.concat("title", F.when(about != "", F.concat(F.lit(" ("), about, F.lit(")"))).otherwise(""))
    # The direct sub-term that each term belongs to: the last one of level 1 up to it.
    below = Window.partitionBy("path", "root_preorder").orderBy("preorder").rowsBetween(Window.unboundedPreceding, 0)
    rows = own.withColumn("sub", F.last(F.when(F.col("level") == 1, F.col("preorder")), ignorenulls=True).over(below)).select(
        "path", "letter", "root_preorder", "sub", "preorder", line.alias("line"), "code")

    def rendered(*keys: str) -> DataFrame:
        header = F.array_join(F.array(F.lit("Document: ICD-10-CM INDEX TO DISEASES and INJURIES"), F.concat(F.lit("Letter: "), "letter"),
                                      F.concat(F.lit("Main term: "), "main"), F.lit("")), "\n", "")
        lines = F.transform("held", lambda x, i: F.when(i == 0, x["line"]).otherwise(F.concat(F.lit(" "), x["line"])))
        return (rows.filter(" and ".join(f"{key} is not null" for key in keys)).groupBy("path", "letter", *keys)
                .agg(F.array_sort(F.collect_list(F.struct("preorder", "line", "code"))).alias("held"))
                .join(mains, ["path", "root_preorder"])
                .select("path", "root_preorder", F.col("held")[0]["preorder"].alias("at"), F.size("held").alias("n"),
                        F.coalesce(F.nullif(F.col("held")[0]["code"], F.lit("")), F.nullif("main_code", F.lit(""))).alias("code"),
                        F.concat_ws("\n", header, F.array_join(lines, "\n")).alias("text")))

    whole = rendered("root_preorder")
    large = (F.length("text") > max_chars) & (F.col("n") > 1)
    parts = rendered("root_preorder", "sub").join(whole.filter(large).select("path", "root_preorder"), ["path", "root_preorder"], "left_semi")
    return whole.filter(~large).unionByName(parts).select(
        "path", F.row_number().over(Window.partitionBy("path").orderBy("at")).cast("int").alias("ordinal"), "code", "text")
