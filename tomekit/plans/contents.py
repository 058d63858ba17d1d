"""The outline over all manuals, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomekit.operators import contents as N
from tomekit.operators import guidelines as G
from tomekit.operators import hierarchy as H
from tomekit.operators import outline as O
from tomekit.operators import statutes as S
from tomekit.plans import manual_tables as MT
from tomekit.session import checkpoint_dir
from tomekit.sources.manuals import paged_json_lines
from tomekit.sources.stored import derived_table
from tomekit.sources.tables import table


def manual_headings(files: DataFrame) -> DataFrame:
    """``manual, edition, place, level, heading, key`` of every heading in the manuals.

    ``key`` ties a heading to what stands under it: a file's path and the node's number there, or a citation.
    """
    checkpoint_dir(files.sparkSession)
    raw = paged_json_lines(files).checkpoint(eager=True)
    lines = G.drop_page_furniture(raw)
    tree, sections = (found.checkpoint(eager=True) for found in (O.contents_tree(lines), O.guideline_sections(lines)))
    chosen = S.pick_editions(files).select(F.col("chosen_path").alias("path"))

    def rows(found: DataFrame, manual: str, place: str) -> DataFrame:
        return found.select(F.lit(manual).alias("manual"), "edition", F.struct(F.col("path"), F.col(place).cast("long").alias("a"),
                            F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("c")).alias("place"),
                            "level", "heading", F.concat_ws("#", "path", F.col(place).cast("string")).alias("key"))

    editions = files.select("path", "edition")
    codes = H.read_code_tree(MT.code_nodes(files)).join(editions, "path").withColumn("level", F.col("depth")).withColumn("heading", F.col("title"))
    terms = H.read_term_index(MT.term_nodes(files)).join(editions, "path").withColumn("heading", F.col("title"))
    entries = O.contents_entries(raw).withColumn("level", F.coalesce(F.col("level") - 1, F.lit(6))).withColumn("heading", F.col("title"))
    statutes = S.statute_headings(files.join(chosen, "path", "left_semi"))
    guidelines = N.guideline_headings(tree, sections).select(
        F.lit("ussg").alias("manual"), "edition", F.struct(F.lit("").alias("path"), "place.*").alias("place"), "level", "heading", F.col("citation").alias("key"))
    return (rows(codes, "icd_tabular", "preorder").unionByName(rows(terms, "icd_index", "preorder"))
            .unionByName(rows(entries, "icd_guidelines", "entry_no")).unionByName(rows(statutes, "usc_title18", "place")).unionByName(guidelines))


def outline_of(files: DataFrame) -> DataFrame:
    """Every heading of every manual with its place in the tree, its way from the top and its key (stored after the first build)."""
    checkpoint_dir(files.sparkSession)
    return derived_table(files.sparkSession, "manual_outline", files, lambda own: N.nest(manual_headings(own)))


def outline_manuals(spark: SparkSession, root: str) -> DataFrame:
    """One outline over all manuals: each heading's position, parent, depth and the last position below it."""
    return outline_of(table(spark, root, "manual_files")).select("manual", "edition", "pos", "last_pos", "parent_pos", "depth", "heading")
