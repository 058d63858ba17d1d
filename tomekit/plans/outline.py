"""Manual sectioning, contents pages and section lookups over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomekit.functions.text import parse_json, strip_ws
from tomekit.operators import guidelines as G
from tomekit.operators import outline as O
from tomekit.operators import statutes as S
from tomekit.sources.manuals import page_numbers, paged_json_lines
from tomekit.sources.tables import table


def _raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return paged_json_lines(table(spark, root, "manual_files"))


def _clean_lines(spark: SparkSession, root: str) -> DataFrame:
    return G.drop_page_furniture(_raw_lines(spark, root))


def _body_lines(spark: SparkSession, root: str) -> DataFrame:
    """Furniture-free lines of the body pages (contents pages left out)."""
    raw = _raw_lines(spark, root)
    starts = O.body_pages(raw)
    return (G.drop_page_furniture(raw).join(starts, "path")
            .filter(F.col("page_no") >= F.col("body_page")).drop("body_page"))


def segment_by_headings(spark: SparkSession, root: str) -> DataFrame:
    """Leaf sections of the coding guidelines and the guideline manuals by heading rules."""
    lines = _body_lines(spark, root)
    coding = O.heading_segments(lines.filter(F.col("path").rlike(r"^icd/[0-9]+/guidelines\.json$")),
                                O.CODING_HEADINGS)
    manuals = O.heading_segments(O.one_manual_per_edition(lines),
                                 O.MANUAL_HEADINGS)
    # Manual bodies carry only section headings; chapter and part come from the citation (2A1.1: 2, A).
    cite = F.regexp_extract("heading", r"^§([0-9])([A-Z])", 0)
    derived = F.when(cite != "", F.array(
        F.concat(F.lit("Chapter "), F.regexp_extract("heading", r"^§([0-9])", 1)),
        F.concat(F.lit("Part "), F.regexp_extract("heading", r"^§[0-9]([A-Z])", 1))))
    path = F.when(derived.isNotNull() & (F.size("heading_path") == 1),
                  F.concat(derived, F.col("heading_path"))).otherwise(F.col("heading_path"))
    manuals = (manuals.withColumn("heading_path", path)
               .withColumn("context_header", F.array_join("heading_path", " > ")))
    return coding.unionByName(manuals)


def segment_guideline_sections(spark: SparkSession, root: str) -> DataFrame:
    """Citation-keyed guideline sections with titles, merged continuations and page ranges."""
    return O.guideline_sections(_clean_lines(spark, root))


def toc_entries(spark: SparkSession, root: str) -> DataFrame:
    """Contents entries of the coding guidelines with outline level and target page."""
    return O.contents_entries(_raw_lines(spark, root))


def outline_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Dotted outline addresses of the coding-guidelines contents entries."""
    return O.outline_aliases(O.contents_entries(_raw_lines(spark, root)))


def slice_by_contents(spark: SparkSession, root: str) -> DataFrame:
    """Body text of each coding-guidelines contents entry, located by its title."""
    return O.slice_by_contents(_body_lines(spark, root), O.contents_entries(_raw_lines(spark, root)),
                               page_numbers(table(spark, root, "manual_files")))


def toc_tree(spark: SparkSession, root: str) -> DataFrame:
    """Chapter, part and subheading rows of the guideline manual contents pages."""
    return O.contents_tree(_clean_lines(spark, root))


def sections_under_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Guideline sections under every subheading prefix of the contents pages."""
    lines = _clean_lines(spark, root)
    tree = O.contents_tree(lines).filter(F.col("kind") == "subheading")
    requests = tree.select("edition", O.prefix_from_parts(F.col("chapter"), F.col("part"),
                                                          F.col("subheading")).alias("prefix")).distinct()
    return O.sections_under(requests, O.guideline_sections(lines))


def open_sections(spark: SparkSession, root: str) -> DataFrame:
    """Text of every guideline section that the statutory appendices reference, per edition."""
    lines = _clean_lines(spark, root)
    refs = G.statute_cross_reference(lines).select(
        "edition", F.explode("guideline_sections").alias("request")).distinct()
    return O.open_sections(refs, O.guideline_sections(lines))


def link_citations(spark: SparkSession, root: str) -> DataFrame:
    """Guideline text behind the citation of every artifact's offense-level step."""
    arts = table(spark, root, "review_artifacts").distinct()
    steps = arts.select(
        strip_ws("docket_id").alias("docket_id"), F.coalesce("review_version", F.lit(0)).alias("version"),
        F.col("guideline_year").alias("edition"),
        F.posexplode(F.try_variant_get(parse_json("artifact_json"), "$.offense_level_steps", "array<variant>"))
        .alias("step_no", "step"))
    texts = steps.select(
        F.concat_ws(":", "docket_id", F.col("version").cast("string"), F.col("step_no").cast("string")).alias("text_id"),
        "edition", F.coalesce(F.try_variant_get("step", "$.guideline_reference", "string"), F.lit("")).alias("text"))
    return O.link_citations(texts, O.guideline_sections(_clean_lines(spark, root)))


def compare_editions(spark: SparkSession, root: str) -> DataFrame:
    """What changed in the statute and guideline manuals from one edition to the next, by section."""
    files = table(spark, root, "manual_files")
    chosen = S.pick_editions(files).select(F.col("chosen_path").alias("path"))
    statutes = S.segment_statutes(files.join(chosen, "path", "left_semi")).select(
        F.lit("usc_title18").alias("source_type"), "edition", F.col("section_no").alias("section"), F.col("ordinal").alias("place"),
        F.concat_ws(" ", "section_heading", "body").alias("text"))
    manuals = O.guideline_sections(_clean_lines(spark, root)).select(
        F.lit("ussg").alias("source_type"), "edition", F.col("citation").alias("section"), F.lit(1).alias("place"),
        F.concat_ws(" ", "title", "text").alias("text"))
    return S.compare_editions(statutes.unionByName(manuals).filter("section <> ''"))
