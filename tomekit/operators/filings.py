"""Court-filing corpora: inventory, text choice, case bundles and chunk packing.

Filings are rows of a paged-export table keyed by ``source_pdf_path`` under
``/corpus/dockets/<docket>/``.  Per-docket inventories are partial
aggregates.  Bundles keep only the documents that can fit in the character
budget before collecting a docket's blocks, so a docket with a huge number of
filings never ships more than that bound to one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomekit.functions.ranking import top_per_group
from tomekit.functions.text import collapse_ws, is_blank, strip_ws

CORPUS_ROOT = "/corpus/dockets/"

# Shortest possible document block: its three fixed header lines and one character of text.
MIN_BLOCK_CHARS = len("Document 1: \nSource PDF: \nFull text:\nx")


def docket_key(path="source_pdf_path") -> Column:
    """The numeric directory right after the corpus root, as a long (else null)."""
    p = F.col(path) if isinstance(path, str) else path
    d = F.regexp_extract(p, "^" + CORPUS_ROOT.replace("/", "\\/") + "([^/]+)/", 1)
    return F.when(d.rlike("^[0-9]+$"), d.try_cast("bigint"))


def pages_text(pages="pages") -> Column:
    """Page texts in page-number order joined by a blank line."""
    sorted_pages = F.array_sort(F.col(pages) if isinstance(pages, str) else pages,
                                lambda a, b: F.when(a["page_number"] < b["page_number"], -1)
                                .when(a["page_number"] > b["page_number"], 1).otherwise(0))
    return F.array_join(F.transform(sorted_pages, lambda p: F.coalesce(p["text"], F.lit(""))), "\n\n")


def has_text(pages="pages") -> Column:
    """At least one page text is non-blank."""
    return F.exists(F.coalesce(F.col(pages), F.array()), lambda p: ~is_blank(p["text"]))


def scan_corpus(filings: DataFrame) -> DataFrame:
    """Per docket directory: distinct files, failed exports, pages, characters,
    and the distinct docket id spellings seen."""
    files = (filings.withColumn("docket_key", docket_key()).filter(F.col("docket_key").isNotNull())
             .dropDuplicates(["source_pdf_path"]))
    return files.groupBy("docket_key").agg(
        F.count("*").cast("int").alias("files"),
        F.count_if(F.col("page_count").isNull()).cast("int").alias("failed_files"),
        F.coalesce(F.sum(F.coalesce("page_count", F.lit(0))), F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce(F.sum(F.coalesce("content_length", F.lit(0))), F.lit(0)).cast("bigint").alias("chars"),
        F.count_distinct("docket_id").cast("int").alias("docket_id_variants"),
    )


def prefer_text(filings: DataFrame) -> DataFrame:
    """One text per file: the page export, else the full text, else none."""
    files = filings.dropDuplicates(["source_pdf_path"])
    from_pages = F.when(has_text(), pages_text())
    from_full = F.when(~is_blank("full_text"), F.col("full_text"))
    return files.select(
        "source_pdf_path", "docket_id",
        F.when(from_pages.isNotNull(), "pages").when(from_full.isNotNull(), "full_text")
        .otherwise("none").alias("source"),
        F.coalesce(from_pages, from_full).alias("text"))


def rstrip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)\s+$", "")


def bundle_documents(filings: DataFrame, max_chars: int = 60000) -> DataFrame:
    """Per docket, numbered document blocks in path order cut at ``max_chars``.

    Each used block costs its length + 2; the block that crosses the budget is
    cut and right-trimmed and later ones are dropped.  Since a block costs at
    least ``MIN_BLOCK_CHARS + 2``, only that many leading documents of a docket
    can be used, and only they are collected.
    """
    docs = (filings.withColumn("docket_key", docket_key()).filter(F.col("docket_key").isNotNull())
            .dropDuplicates(["source_pdf_path"]).filter(has_text()))
    limit = max_chars // (MIN_BLOCK_CHARS + 2) + 1
    ranked = top_per_group(docs, ["docket_key"], [F.col("source_pdf_path")], limit, "n")
    block = strip_ws(F.concat(
        F.lit("Document "), F.col("n").cast("string"), F.lit(": "), F.coalesce("source_file_name", F.lit("")),
        F.lit("\nSource PDF: "), F.col("source_pdf_path"), F.lit("\nFull text:\n"), strip_ws(pages_text())))
    blocks = (ranked.select("docket_key", "n", block.alias("block"))
              .groupBy("docket_key").agg(F.array_sort(F.collect_list(F.struct("n", "block"))).alias("bs")))
    init = F.struct(F.lit(0).alias("used"), F.array().cast(T.ArrayType(T.StringType())).alias("out"))

    def step(acc, b):
        remaining = F.lit(max_chars) - acc["used"]
        text = F.when(F.length(b["block"]) > remaining,
                      rstrip_ws(b["block"].substr(F.lit(1), remaining))) \
            .otherwise(b["block"])
        return F.when((remaining <= 0) | (acc["used"] >= max_chars), acc).otherwise(
            F.struct((acc["used"] + F.length(text) + 2).alias("used"),
                     F.concat(acc["out"], F.array(text)).alias("out")))

    packed = blocks.select("docket_key", F.aggregate("bs", init, step, lambda a: a["out"]).alias("out"))
    summary = strip_ws(F.array_join("out", "\n\n"))
    return packed.select("docket_key", summary.alias("summary"),
                         F.size("out").cast("int").alias("n_documents")).withColumn(
        "n_chars", F.length("summary").cast("int"))


def pack_blocks(text: Column, max_chars: int = 12000) -> Column:
    """Greedy packing of blank-line separated blocks into pieces of at most
    ``max_chars`` (soft: an oversized block stays whole).

    A block costs its length + 2, except that the opening block of every piece
    after the first costs its length alone.  Text within the limit is one
    piece, unchanged.
    """
    blocks = F.filter(F.transform(F.split(text, "\n\n", -1), lambda b: strip_ws(b)), lambda b: b != "")
    empty = F.array().cast(T.ArrayType(T.StringType()))
    init = F.struct(empty.alias("done"), empty.alias("cur"), F.lit(0).alias("run"))

    def step(acc, b):
        cost = F.length(b) + 2
        close = (F.size(acc["cur"]) > 0) & (acc["run"] + cost > max_chars)
        return F.when(close, F.struct(
            F.concat(acc["done"], F.array(F.array_join(acc["cur"], "\n\n"))).alias("done"),
            F.array(b).alias("cur"), F.length(b).alias("run"))).otherwise(F.struct(
                acc["done"].alias("done"), F.concat(acc["cur"], F.array(b)).alias("cur"),
                (acc["run"] + cost).alias("run")))

    pieces = F.aggregate(blocks, init, step, lambda a: F.when(
        F.size(a["cur"]) > 0, F.concat(a["done"], F.array(F.array_join(a["cur"], "\n\n")))).otherwise(a["done"]))
    return F.when(F.length(text) <= max_chars, F.array(text)).otherwise(pieces)


def pack_texts(df: DataFrame, key: str, text: str, max_chars: int = 12000) -> DataFrame:
    """Rows ``key, part_no, n_parts, text, n_chars`` of the packed pieces."""
    packed = df.select(key, pack_blocks(F.col(text), max_chars).alias("pieces"))
    return packed.select(key, F.posexplode("pieces").alias("pos", "text"), F.size("pieces").alias("n_parts")) \
        .select(key, (F.col("pos") + 1).cast("int").alias("part_no"), F.col("n_parts").cast("int"),
                "text", F.length("text").cast("int").alias("n_chars"))


# --------------------------------------------------------------------------- incremental export

#: Files whose rows and texts a task holds as Python values at a time.
FILES_AT_ONCE = 32
STORED_FILE = pa.schema([("source_pdf_path", pa.string()), ("pages", pa.list_(pa.string())), ("failure", pa.string()), ("run", pa.string())])


def export_corpus(files: DataFrame, extractor: Callable[[dict], list[str]], store: str, overwrite: bool = False) -> DataFrame:
    """Extract the text of every filing that ``store`` lacks, keep it there, and report on all files.

    ``files`` has ``docket_id``, ``source_pdf_path`` and any columns that the
    ``extractor`` reads; the extractor maps a row (as a dict) to a list of page
    texts, or raises.  ``store`` is a folder of Parquet rows ``source_pdf_path,
    pages, failure``; a run adds its own, and files whose extraction failed are
    tried again by the next.  The report is read from what was stored: ``docket_id,
    source_pdf_path, status`` (``exported``, ``skipped_existing``, ``failed``),
    ``n_pages, n_chars, failure``.
    """
    spark = files.sparkSession
    files = files.dropDuplicates(["source_pdf_path"])
    run_id = uuid.uuid4().hex
    stored_type = "source_pdf_path string, pages array<string>, failure string, run string"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, FILES_AT_ONCE) for batch in batches for at in range(0, len(batch), FILES_AT_ONCE)):
            rows = []
            for record in part.to_pylist():
                try:
                    pages, failure = list(extractor(record)), None
                except Exception as error:  # one unreadable file doesn't end the run
                    pages, failure = None, f"{type(error).__name__}: {error}"
                rows.append({"source_pdf_path": record["source_pdf_path"], "pages": pages, "failure": failure, "run": run_id})
            yield pa.RecordBatch.from_pylist(rows, STORED_FILE)

    folder = spark._jvm.org.apache.hadoop.fs.Path(store)
    todo = files
    if not overwrite and folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        done = spark.read.schema(stored_type).parquet(store).filter("failure is null").select("source_pdf_path")
        todo = files.join(done, "source_pdf_path", "left_anti")
    todo.mapInArrow(extract, stored_type).write.mode("append").parquet(store)
    text = F.array_join("pages", "\n\n")
    now = F.col("run") == run_id
    kept = (spark.read.schema(stored_type).parquet(store).filter(now | F.col("failure").isNull())
            .select("source_pdf_path", "failure", now.alias("now"), F.size("pages").alias("n_pages"), F.length(text).alias("n_chars"))
            .groupBy("source_pdf_path").agg(F.max_by(F.struct("now", "failure", "n_pages", "n_chars"), "now").alias("last")))
    status = F.when(F.col("last.failure").isNotNull(), "failed").when(F.col("last.now"), "exported").otherwise("skipped_existing")
    exported = F.col("last.failure").isNull()
    return files.join(kept, "source_pdf_path").select(
        "docket_id", "source_pdf_path", status.alias("status"), F.when(exported, F.col("last.n_pages")).alias("n_pages"),
        F.when(exported, F.col("last.n_chars")).alias("n_chars"), F.col("last.failure").alias("failure"))


def stored_pages_extractor(rec: dict) -> list[str]:
    """Re-extract a filing from its stored page export (text per page in order).

    Raises ``ValueError`` when the stored export holds no pages, which marks a
    failed extraction.
    """
    pages = rec.get("pages")
    if pages is None or len(pages) == 0:
        raise ValueError("no pages in stored export")
    ordered = sorted(pages, key=lambda p: (p["page_number"] is None, p["page_number"]))
    return [p["text"] or "" for p in ordered]


def verify_evidence(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Where each fact's quote stands among the filings of its docket: ``fact_id, docket_id, status, source_pdf_path, page_no``.

    Case and white space don't matter.  ``found`` is in the named document,
    ``other_document`` in another one of the docket, ``not_found`` in none;
    ``no_evidence`` has no quote.  ``page_no`` is null if the quote runs across pages.
    """
    plain = lambda text: F.lower(collapse_ws(text))
    quoted = facts.select("fact_id", strip_ws("docket_id").alias("docket_id"), "source_document", plain(F.col("evidence_excerpt")).alias("quote"))
    pages = F.transform(F.array_sort(F.transform("pages", lambda p: F.struct(p["page_number"].alias("number"), F.coalesce(p["text"], F.lit("")).alias("text")))),
                        lambda p: F.struct(p["number"].alias("number"), plain(p["text"]).alias("text")))
    texts = (filings.dropDuplicates(["source_pdf_path"]).select(strip_ws("docket_id").alias("docket_id"), "source_pdf_path", "source_file_name", pages.alias("pages"))
             .withColumn("whole", plain(F.array_join(F.transform("pages", lambda p: p["text"]), " "))))
    met = quoted.filter("quote <> ''").join(texts, "docket_id").filter(F.col("whole").contains(F.col("quote")))
    page = F.get(F.filter("pages", lambda p: p["text"].contains(F.col("quote"))), F.lit(0))["number"]
    other = ~F.coalesce(F.col("source_file_name") == F.col("source_document"), F.lit(False))
    best = met.groupBy("fact_id").agg(F.min(F.struct(other.alias("other"), "source_pdf_path", page.alias("page_no"))).alias("best"))
    status = (F.when(F.coalesce("quote", F.lit("")) == "", "no_evidence").when(F.col("best").isNull(), "not_found")
              .when(F.col("best.other"), "other_document").otherwise("found"))
    return quoted.join(best, "fact_id", "left").select("fact_id", "docket_id", status.alias("status"), "best.source_pdf_path",
                                                       F.col("best.page_no").cast("int").alias("page_no"))
