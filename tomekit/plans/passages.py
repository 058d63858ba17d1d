"""Searches over the manuals that return text: the code manuals for coding, statutes and guidelines for sentencing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomekit.operators import chunks as CH
from tomekit.operators import guidelines as G
from tomekit.operators import outline as O
from tomekit.operators import retrieval as RT
from tomekit.operators.segment import extract_section_items
from tomekit.plans import manual_tables as MT
from tomekit.plans.retrieval import SEARCH_FIELDS
from tomekit.operators.statutes import keyed_sections
from tomekit.session import checkpoint_dir
from tomekit.sources.manuals import paged_json_lines
from tomekit.sources.stored import derived_table
from tomekit.sources.tables import table


def chunk_term_index(spark: SparkSession, root: str) -> DataFrame:
    """Each main term of the index with its sub-terms as one text."""
    return CH.main_term_chunks(MT.term_nodes(table(spark, root, "manual_files")))


def code_passages(files: DataFrame) -> DataFrame:
    """``chunk_id, source_type, edition, code, text, searched`` of the code manual, term index and coding guidelines."""
    def rows(chunks: DataFrame, source: str, path: str, ordinal: str, code: str | None, *headings: str) -> DataFrame:
        return chunks.select(F.concat_ws("#", path, F.col(ordinal).cast("string")).alias("chunk_id"), F.lit(source).alias("source_type"),
                             F.regexp_extract(path, r"^icd/([0-9]+)/", 1).cast("int").alias("edition"),
                             (F.col(code) if code else F.lit(None).cast("string")).alias("code"), "text",
                             F.concat_ws(" ", *headings, "text").alias("searched"))

    raw = paged_json_lines(files)
    lines = G.drop_page_furniture(raw).join(O.body_pages(raw), "path").filter("page_no >= body_page").drop("body_page")
    segments = O.heading_segments(lines.filter(F.col("path").rlike(r"^icd/[0-9]+/guidelines\.json$")), O.CODING_HEADINGS)
    return (rows(CH.code_tree_chunks(MT.code_nodes(files)), "tabular", "source_path", "ordinal", "code")
            .unionByName(rows(CH.main_term_chunks(MT.term_nodes(files)), "index", "path", "ordinal", "code"))
            .unionByName(rows(segments, "guidelines", "path", "section_no", None, "heading_path")))


def legal_passages(files: DataFrame) -> DataFrame:
    """The same columns for the sections of every statute and guideline manual; ``code`` is null."""
    none = F.lit(None).cast("string").alias("code")
    statutes = RT.newest_per_id(keyed_sections(MT.statute_sections(files)).select(
        "chunk_id", "edition", "ordinal", F.concat_ws("\n", "section_heading", "body").alias("text"), F.concat_ws(" ", *SEARCH_FIELDS).alias("searched"))
    ).select("chunk_id", F.lit("usc_title18").alias("source_type"), "edition", none, "text", "searched")
    sections = O.guideline_sections(G.drop_page_furniture(paged_json_lines(files)))
    text = F.concat_ws("\n", F.concat_ws(". ", F.concat(F.lit("§"), "citation"), "title"), "text")
    return statutes.unionByName(sections.select(
        O.section_id(F.col("edition"), F.col("citation")).alias("chunk_id"), F.lit("ussg").alias("source_type"), "edition", none,
        text.alias("text"), text.alias("searched")))


def all_passages(files: DataFrame) -> DataFrame:
    """Both sets of passages with their ``domain`` (stored after the first build)."""
    def build(own: DataFrame) -> DataFrame:
        return code_passages(own).withColumn("domain", F.lit("coding")).unionByName(legal_passages(own).withColumn("domain", F.lit("sentencing")))

    return derived_table(files.sparkSession, "manual_passages", files, build)


def find_passages(questions: DataFrame, passages: DataFrame, k: int = 8) -> DataFrame:
    """``query_id, rank, source_type, chunk_id, code, score, text``: the ``k`` best passages of every question.

    Fuses the keyword and the vector ranking.  ``questions`` has ``query_id`` and ``text``.  It may have ``edition`` and
    ``domain``, which limit each question to the passages of that edition and domain (null: all); ``passages`` then has
    both too.  Equal questions are searched once.
    """
    checkpoint_dir(questions.sparkSession)
    scoped = "edition" in questions.columns
    scope = RT.scope_of(F.col("edition"), F.col("domain")) if scoped else F.lit("")
    asked = questions.select(F.col("query_id").alias("asked"), F.lower("text").alias("text"), scope.alias("scope")).checkpoint(eager=True)
    single = asked.groupBy("text", "scope").agg(F.min("asked").alias("query_id")).checkpoint(eager=True)
    docs = passages.select("chunk_id", "edition", F.col("searched").alias("text"), *([RT.scopes_of(F.col("edition"), F.col("domain")).alias("scopes")] if scoped else []))
    docs = docs.checkpoint(eager=True)
    queries, vectors, held = single if scoped else single.drop("scope"), RT.hashed_vectors(single, "query_id"), RT.hashed_vectors(docs, "chunk_id")
    if scoped:
        vectors, held = vectors.join(single.select("query_id", "scope"), "query_id"), held.join(docs.select("chunk_id", "scopes"), "chunk_id")
    hits = RT.reciprocal_rank_fusion(RT.bm25_top_k(queries, RT.build_postings(docs).checkpoint(eager=True), 8), RT.vector_top_k(vectors, held, 8), k=k)
    found = hits.join(single, "query_id").drop("query_id").join(asked, ["text", "scope"]).drop("text")
    return found.join(passages.select("chunk_id", "source_type", "code", "text"), "chunk_id").select(
        F.col("asked").alias("query_id"), "rank", "source_type", "chunk_id", "code", "score", "text")


def search_code_manuals(spark: SparkSession, root: str) -> DataFrame:
    """The passages of the code manuals that fit the diagnoses of each discharge summary best."""
    notes = table(spark, root, "discharge_notes").dropDuplicates(["note_id"])
    questions = notes.select(F.col("note_id").alias("query_id"), extract_section_items("text").alias("items")).filter(F.size("items") > 0)
    passages = code_passages(table(spark, root, "manual_files"))
    checkpoint_dir(spark)
    found = find_passages(questions.select("query_id", F.array_join("items", " ").alias("text")), passages.checkpoint(eager=True))
    return found.withColumnRenamed("query_id", "note_id")
