"""Keyword, vector and hybrid retrieval for whole tables of queries.

* Keyword search is BM25 over a postings table: query terms join postings on
  the term (an equi-join; AQE splits partitions of very common terms), scores
  are a partial aggregate per (query, chunk), and the top k per query comes
  from a ``row_number`` filter that Spark limits before the shuffle.
* Vector search scores every query against every chunk in blocks: each task
  holds one block of queries and one block of chunks and keeps the best k of
  its scores.  An approximate search by random-hyperplane LSH buckets can be
  asked for.
* Hybrid search fuses the two ranked lists by reciprocal rank.

A query can be limited to a part of the corpus: it names one ``scope``, and
chunks list the ``scopes`` they belong to (``scope_of`` and ``scopes_of`` make
them from edition and source).
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomekit.functions.ranking import top_per_group
from tomekit.functions.text import is_blank, strip_ws, word_tokens

BM25_K1 = 1.2
BM25_B = 0.75
RRF_K = 60
DIM = 64
# Queries and chunks that one task scores against each other in vector search.
QUERY_BLOCK, CHUNK_BLOCK = 32_768, 16_384
# Queries scored at once within a task: bounds its score matrix to 128 MB.
SCORED_AT_ONCE = 1024


def scope_of(edition: Column, source: Column) -> Column:
    """The part of the corpus that a query searches; a null edition or source admits all."""
    return F.concat_ws("|", F.coalesce(edition.cast("string"), F.lit("*")), F.coalesce(source, F.lit("*")))


def scopes_of(edition: Column, source: Column) -> Column:
    """Every scope that admits a chunk."""
    none = F.lit(None).cast("string")
    return F.array_distinct(F.array(*[scope_of(e, s) for e in (edition, none) for s in (source, none)]))


# --------------------------------------------------------------------------- keyword index

def searchable_chunks(chunks: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """One row per ``chunk_id`` (the highest ordinal, then edition, wins) with
    its searchable ``text``."""
    text = F.concat_ws(" ", *text_cols)
    keep = chunks.select("chunk_id", "edition", "ordinal", text.alias("text"))
    return (keep.groupBy("chunk_id")
            .agg(F.max_by(F.struct("edition", "text"), F.struct("ordinal", "edition")).alias("c"))
            .select("chunk_id", F.col("c.edition").alias("edition"), F.col("c.text").alias("text")))


def newest_per_id(chunks: DataFrame) -> DataFrame:
    """One chunk per ``chunk_id``: the one with the highest ordinal, then the highest edition."""
    order = [F.col(c) for c in ("ordinal", "edition", "source_year") if c in chunks.columns]
    return (chunks.groupBy("chunk_id").agg(F.max_by(F.struct(*chunks.columns), F.struct(*order, "text")).alias("c"))
            .select("c.*"))


def build_postings(docs: DataFrame) -> DataFrame:
    """Postings ``term, chunk_id, tf, doc_len, edition`` of tokenized chunks, with their ``scopes`` if they have any."""
    kept = ["edition", *(["scopes"] if "scopes" in docs.columns else [])]
    toks = docs.select("chunk_id", *kept, word_tokens("text").alias("toks"))
    return (toks.select("chunk_id", *kept, F.size("toks").cast("int").alias("doc_len"),
                        F.explode("toks").alias("term"))
            .groupBy("term", "chunk_id", "doc_len", *kept)
            .agg(F.count("*").cast("int").alias("tf"))
            .select("term", "chunk_id", "tf", "doc_len", *kept))


def collision_report(chunks: DataFrame) -> DataFrame:
    """Chunk ids shared by several chunks (equal heading paths), with counts."""
    return chunks.groupBy("chunk_id").agg(F.count("*").alias("n")).filter(F.col("n") > 1)


def upsert_index(existing: DataFrame | None, postings: DataFrame, recreate: bool = False) -> DataFrame:
    """Index after replacing the postings of re-indexed chunk ids."""
    if existing is None or recreate:
        return postings
    kept = existing.join(postings.select("chunk_id").distinct(), "chunk_id", "left_anti")
    return kept.unionByName(postings)


def bm25_top_k(queries: DataFrame, postings: DataFrame, k: int = 8,
               k1: float = BM25_K1, b: float = BM25_B) -> DataFrame:
    """Top ``k`` chunks per query by BM25: ``query_id, rank, chunk_id, score``.

    ``queries`` has ``query_id`` and ``text``; scores are rounded to 6 places
    and ties break on ``chunk_id``; chunks scoring 0 are not returned.  If
    queries have a ``scope``, only postings whose ``scopes`` hold it count as
    hits; term statistics always cover all postings.
    """
    docs = postings.select("chunk_id", "doc_len").distinct()
    n_docs = docs.select(F.count("*")).scalar()
    avgdl = docs.select(F.avg("doc_len")).scalar()
    df = postings.groupBy("term").agg(F.count("*").alias("df"))
    idf = df.select("term", F.log(1 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf"),
                    avgdl.alias("avgdl"))
    scoped = ["scope"] if "scope" in queries.columns else []
    qterms = queries.select("query_id", *scoped, F.explode(F.array_distinct(word_tokens("text"))).alias("term"))
    hits = qterms.join(postings, "term")
    if scoped:
        hits = hits.filter(F.array_contains("scopes", F.col("scope")))
    scored = (hits.join(idf, "term")
              .select("query_id", "chunk_id",
                      (F.col("idf") * F.col("tf") * (k1 + 1)
                       / (F.col("tf") + k1 * (1 - b + b * F.col("doc_len") / F.col("avgdl")))).alias("w"))
              .groupBy("query_id", "chunk_id").agg(F.round(F.sum("w"), 6).alias("score"))
              .filter(F.col("score") > 0))
    return top_per_group(scored, ["query_id"], [F.desc("score"), F.asc("chunk_id")], k, "rank").select(
        "query_id", "rank", "chunk_id", "score")


# --------------------------------------------------------------------------- embeddings

def hashed_vectors(df: DataFrame, key: str, text: str = "text", dim: int = DIM) -> DataFrame:
    """``key, vec``: the stand-in embedding of each row's text.

    Component j counts tokens whose CRC-32 (UTF-8) mod ``dim`` is j; the
    vector is scaled to unit length (all-zero stays zero).  Counting is a
    grouped aggregation on (row, bucket), so it stays in generated JVM code.
    """
    toks = df.select(key, F.explode_outer(word_tokens(text)).alias("t"))
    bucket = (F.crc32(F.encode("t", "UTF-8")) % dim).cast("int")
    counts = (toks.groupBy(key, F.when(F.col("t").isNotNull(), bucket).alias("b"))
              .agg(F.count("t").cast("double").alias("n")))
    per_row = counts.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("b").isNotNull(), F.struct("b", "n")))).alias("m"),
        F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                        lambda j: F.coalesce(F.try_element_at("m", j), F.lit(0.0)))
    return per_row.select(key, F.when(F.col("norm") > 0, F.transform(dense, lambda x: x / F.col("norm")))
                          .otherwise(dense).alias("vec"))


def hashed_embedder(texts: Sequence[str], dim: int = DIM) -> list[list[float]]:
    """The same stand-in embedding as a plain Python callable (for ``embed``)."""
    import regex
    out = []
    for text in texts:
        v = np.zeros(dim)
        for tok in regex.findall(r"[\p{L}\p{Nd}]+", (text or "").lower()):
            v[zlib.crc32(tok.encode("utf-8")) % dim] += 1
        n = np.linalg.norm(v)
        out.append((v / n if n > 0 else v).tolist())
    return out


def embed(df: DataFrame, column: str, embedder: Callable[[list[str]], list[list[float]]],
          batch_size: int = 32, out: str = "embedding") -> DataFrame:
    """Add a vector per row from a user-supplied embedder, called on batches of
    ``batch_size`` texts; a batch that returns a different number of vectors
    fails the task."""
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.ArrayType(T.FloatType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            vectors: list = []
            texts = pdf[column].tolist()
            for i in range(0, len(texts), batch_size):
                chunk = texts[i:i + batch_size]
                got = list(embedder(chunk))
                if len(got) != len(chunk):
                    raise ValueError(f"embedder returned {len(got)} vectors for {len(chunk)} inputs")
                vectors.extend([list(map(float, v)) for v in got])
            yield pdf.assign(**{out: vectors})

    return df.mapInPandas(run, schema)


def _best_of_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score one block of queries against one block of chunks; ``k`` rows per query, ties by chunk id."""

    def matrix(block: pa.Table) -> np.ndarray:
        values = block["vec"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return values.astype(np.float64).reshape(block.num_rows, -1)

    def score(queries: pa.Table, chunks: pa.Table) -> pa.Table:
        asked, named, best = [], [], []
        if queries.num_rows and chunks.num_rows:
            chunks = chunks.take(np.argsort(np.array(chunks["chunk_id"].to_pylist(), dtype=object), kind="stable"))
            held, vectors = matrix(chunks), matrix(queries)
            for at in range(0, len(vectors), SCORED_AT_ONCE):
                scores = np.round(vectors[at:at + SCORED_AT_ONCE] @ held.T, 6)
                least = np.partition(scores, -k, axis=1)[:, -k] if k < len(held) else np.full(len(scores), -np.inf)
                for row, (found, bound) in enumerate(zip(scores, least)):
                    near = np.flatnonzero(found >= bound)
                    near = near[np.argsort(-found[near], kind="stable")][:k]
                    asked.append(np.full(len(near), at + row))
                    named.append(near)
                    best.append(found[near])
        rows = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (asked, named)]
        return pa.table({"query_id": queries["query_id"].take(rows[0]), "chunk_id": chunks["chunk_id"].take(rows[1]),
                         "score": pa.array(np.concatenate(best) if best else [], pa.float64())})

    return score


def _top_k_exact(queries: DataFrame, chunks: DataFrame, k: int) -> DataFrame:
    """Every query meets every chunk of its scope in exactly one (query block, chunk block) cell."""
    scope = ["scope"] if "scope" in queries.columns else []
    queries = queries.select(F.col("query_id").cast("string").alias("query_id"), "vec", *scope)
    chunks = chunks.select("chunk_id", "vec", *([F.explode("scopes").alias("scope")] if scope else []))
    rows, columns = (max(1, -(-df.count() // size)) for df, size in ((queries, QUERY_BLOCK), (chunks, CHUNK_BLOCK)))
    own = F.pmod(F.xxhash64("query_id"), F.lit(rows)).cast("int")
    held = F.pmod(F.xxhash64("chunk_id"), F.lit(columns)).cast("int")
    left = queries.withColumn("row", own).withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1))))
    right = chunks.withColumn("column", held).withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))))
    cell = [*scope, "row", "column"]
    scored = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        _best_of_block(k), "query_id string, chunk_id string, score double")
    return top_per_group(scored, ["query_id"], [F.desc("score"), F.asc("chunk_id")], k, "rank").select(
        "query_id", "rank", "chunk_id", "score")


def _top_k_lsh(queries: DataFrame, chunks: DataFrame, k: int, bands: int = 32, bits: int = 6,
               seed: int = 7) -> DataFrame:
    rng = np.random.default_rng(seed)
    planes = rng.standard_normal((bands * bits, DIM)).tolist()
    plane_cols = F.array(*[F.array(*[F.lit(float(x)) for x in p]) for p in planes])

    def band_keys(vec: Column) -> Column:
        signs = F.transform(plane_cols, lambda p: F.when(
            F.aggregate(F.zip_with(p, vec, lambda a, x: a * x), F.lit(0.0), lambda s, x: s + x) >= 0, 1)
            .otherwise(0))
        return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda bnd: F.struct(
            bnd.alias("band"), F.slice(signs, bnd * bits + 1, bits).alias("key")))

    qk = queries.select("query_id", "vec", F.explode(band_keys(F.col("vec"))).alias("bk"))
    ck = chunks.select("chunk_id", F.col("vec").alias("cvec"), F.explode(band_keys(F.col("vec"))).alias("bk"))
    pairs = qk.join(ck, "bk").select("query_id", "chunk_id", "vec", "cvec").dropDuplicates(["query_id", "chunk_id"])
    scored = pairs.select("query_id", "chunk_id", F.round(F.aggregate(
        F.zip_with("vec", "cvec", lambda a, x: a * x), F.lit(0.0), lambda s, x: s + x), 6).alias("score"))
    return top_per_group(scored, ["query_id"], [F.desc("score"), F.asc("chunk_id")], k, "rank").select(
        "query_id", "rank", "chunk_id", "score")


def vector_top_k(queries: DataFrame, chunks: DataFrame, k: int = 8, method: str = "exact") -> DataFrame:
    """Top ``k`` chunks per query by cosine similarity of unit vectors.

    ``queries`` has ``query_id, vec``; ``chunks`` has ``chunk_id, vec``.  If
    queries have a ``scope``, they meet only chunks whose ``scopes`` hold it.
    ``exact`` scores all of them in blocks; ``lsh`` joins on hyperplane band
    keys and scores only candidates, which can miss some, and knows no scopes.
    """
    if method == "exact":
        return _top_k_exact(queries, chunks, k)
    if method != "lsh" or "scope" in queries.columns:
        raise ValueError(f"unknown method {method!r}, or one without scopes")
    return _top_k_lsh(queries, chunks, k)


# --------------------------------------------------------------------------- fusion and context

def reciprocal_rank_fusion(*ranked: DataFrame, k: int = 8, constant: int = RRF_K) -> DataFrame:
    """Fuse ranked lists: score = sum of ``1 / (constant + rank)`` (9 places)."""
    k = max(1, min(int(k), 8))
    union = ranked[0].select("query_id", "chunk_id", "rank")
    for r in ranked[1:]:
        union = union.unionByName(r.select("query_id", "chunk_id", "rank"))
    fused = (union.groupBy("query_id", "chunk_id")
             .agg(F.round(F.sum(1.0 / (constant + F.col("rank"))), 9).alias("score")))
    return top_per_group(fused, ["query_id"], [F.desc("score"), F.asc("chunk_id")], k, "rank").select(
        "query_id", "rank", "chunk_id", "score")


def assemble_context(queries: DataFrame, hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per query, numbered context blocks in rank order: ``query_id, context, n_hits``."""
    def field(name: str, c: str) -> Column:
        return F.when(~is_blank(c), F.concat(F.lit(f"{name}="), F.col(c)))

    header = F.concat_ws(
        " | ", F.lit("source=usc"), F.concat(F.lit("year="), F.col("edition").cast("string")),
        F.concat(F.lit("score="), F.col("score").cast("string")),
        field("document", "title_heading"), field("chunk", "section_heading"),
        field("citation", "section_no"), field("path", "semantic_path"))
    block = strip_ws(F.concat(F.lit("["), F.col("rank").cast("string"), F.lit("] "), header, F.lit("\n"),
                              F.coalesce("body", F.lit(""))))
    blocks = (hits.join(chunks, "chunk_id").select("query_id", "rank", block.alias("block"))
              .groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "block"))).alias("bs")))
    return (queries.select("query_id").distinct().join(blocks, "query_id", "left")
            .select("query_id",
                    F.coalesce(F.array_join(F.transform("bs", lambda x: x["block"]), "\n\n"), F.lit(""))
                    .alias("context"),
                    F.when(F.col("bs").isNotNull(), F.size("bs")).otherwise(F.lit(0)).cast("int").alias("n_hits")))
