"""Reading source tables.

``table`` loads one named Parquet table from a folder of tables.  ``read_table``
is the general reader: it picks the format from the file suffix, resolves
column aliases case-insensitively and fails with the sorted list of missing
required columns, so a job never runs half-way on a malformed input.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; names them sorted."""


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``root``.

    Jobs that start here read JSON objects that repeat a key as most parsers do: the last value counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> DataFrame:
    """Fail naming the sorted missing columns; return ``df`` unchanged otherwise."""
    present = {c.lower() for c in df.columns}
    missing = sorted({c for c in required if c.lower() not in present})
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")
    return df


def resolve_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rename columns to canonical names.

    ``aliases`` maps a canonical name to candidate source names; the first
    candidate present (compared case-insensitively) wins.  Canonical names
    already present are left alone.
    """
    lower = {c.lower(): c for c in df.columns}
    renames = {}
    for canonical, candidates in aliases.items():
        if canonical.lower() in lower:
            continue
        for cand in candidates:
            if cand.lower() in lower:
                renames[lower[cand.lower()]] = canonical
                break
    return df.withColumnsRenamed(renames) if renames else df


def read_table(spark: SparkSession, path: str, fmt: str | None = None,
               required: Iterable[str] = (), aliases: Mapping[str, Sequence[str]] | None = None,
               view: str | None = None) -> DataFrame:
    """Read a CSV, TSV, JSON or Parquet source into a DataFrame.

    The format comes from ``fmt`` or the suffix (``.csv``/``.tsv`` with an
    optional ``.gz``, ``.json``/``.jsonl``, otherwise Parquet).  Text formats
    read headers and multi-line quoted fields.  Optionally registers a view.
    """
    lowered = path.lower().removesuffix(".gz")
    kind = fmt or ("csv" if lowered.endswith(".csv") else
                   "tsv" if lowered.endswith(".tsv") else
                   "json" if lowered.endswith((".json", ".jsonl")) else "parquet")
    if kind in ("csv", "tsv"):
        df = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("inferSchema", True)
              .option("sep", "\t" if kind == "tsv" else ",").csv(path))
    elif kind == "json":
        df = spark.read.option("multiLine", not lowered.endswith(".jsonl")).json(path)
    else:
        df = spark.read.parquet(path)
    if aliases:
        df = resolve_aliases(df, aliases)
    require_columns(df, required, path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows counted once."""
    return df.distinct()


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep one row per key: the first under ``order`` (a list of sort columns)."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def list_corpus_files(spark: SparkSession, root: str, glob: str = "*", key_pattern: str = r"/([0-9]+)/",
                      keys: DataFrame | None = None) -> DataFrame:
    """Files under ``root`` (recursively) matching ``glob``: ``path, size_bytes,
    modified, group_key``.

    ``group_key`` is the first numeric directory of the path (as a long);
    ``keys`` (a ``group_key`` column) keeps only those groups.  Only file
    metadata is read: the ``content`` column is pruned from the scan.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", glob).load(root)
             .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified"),
                     F.regexp_extract("path", key_pattern, 1).try_cast("bigint").alias("group_key"))
             .dropDuplicates(["path"]))
    return files if keys is None else files.join(keys.select("group_key").distinct(), "group_key", "left_semi")
