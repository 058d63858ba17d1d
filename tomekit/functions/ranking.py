"""Ordering helpers that stay distributed.

``global_rank`` numbers all rows 1..N in a total order without a
single-partition window: rows are range-partitioned and sorted, each row's
position inside its partition comes from ``monotonically_increasing_id``,
and partition offsets come from a tiny per-partition count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomekit.session import checkpoint_dir


def _sort_key(values: tuple) -> tuple:
    """Python sort key matching Spark's ascending order with nulls first."""
    return tuple((0,) if v is None else (1, v) for v in values)


# Inputs up to this many rows are numbered with one plain window; the count
# that checks the bound also sizes the sample for larger inputs.
SMALL_INPUT_ROWS = 200_000


def _range_buckets(df: DataFrame, keys: Sequence[Column], n: int, total: int, seed: int = 17) -> Column:
    """A bucket number 0..n-1 per row from sampled range bounds on ``keys``.

    The bounds become literals, so a row's bucket is a pure function of its
    values and stays the same in every branch and every recomputation.
    """
    names = [f"k{i}" for i in range(len(keys))]
    row = F.struct(*[k.alias(nm) for k, nm in zip(keys, names)])
    if total == 0 or n <= 1:
        return F.lit(0)
    fraction = min(1.0, 200.0 * n / total)
    sample = sorted((tuple(r[0]) for r in df.select(row).sample(fraction=fraction, seed=seed).collect()),
                    key=_sort_key)
    if not sample:
        return F.lit(0)
    cuts = []
    for i in range(1, n):
        b = sample[min(len(sample) - 1, i * len(sample) // n)]
        if not cuts or _sort_key(b) > _sort_key(cuts[-1]):
            cuts.append(b)
    types = df.select(row).schema.fields[0].dataType.fields
    bounds = F.array(*[F.struct(*[F.lit(v).cast(t.dataType).alias(t.name) for v, t in zip(b, types)])
                       for b in cuts])
    return F.size(F.filter(bounds, lambda bound: bound <= row))


def global_rank(df: DataFrame, order: Sequence[Column | str], name: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order``
    (ascending, nulls first).

    Rows get a range bucket from sampled bounds (a pure function of the row),
    are numbered inside their bucket with ``row_number``, and each bucket is
    offset by the sizes of the buckets before it (a table of at most
    ``num_partitions`` rows).  ``order`` must be a total order for the
    numbering to be deterministic.
    """
    return grouped_rank(df, [], order, name, num_partitions)


# Largest k for which Spark limits each group before the shuffle (its default
# spark.sql.optimizer.windowGroupLimitThreshold).
PARTIAL_LIMIT_MAX_K = 1000


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  k: int, rank_name: str = "rank", salt_buckets: int = 32) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so a hot group ships at most ``k`` rows per partition.
    For larger ``k`` Spark does not do that, so the rows are first limited to
    ``k`` per (group, salt) sub-group (a group's top ``k`` lies in the union of
    its sub-groups' top ``k``) and only then ranked per group.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if k > PARTIAL_LIMIT_MAX_K:
        hashable = [F.col(f.name) for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
        salt = F.pmod(F.xxhash64(*hashable), F.lit(salt_buckets))
        sw = Window.partitionBy(*keys, "_salt").orderBy(*cols)
        df = (df.withColumn("_salt", salt).withColumn("_sr", F.row_number().over(sw))
              .filter(F.col("_sr") <= k).drop("_salt", "_sr"))
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).filter(F.col(rank_name) <= k)


def grouped_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 name: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group under
    ``order`` (ascending, nulls first).

    Unlike ``row_number`` over a window partitioned by the group, a group that
    holds a large share of all rows is spread over several range buckets of
    (keys, order): rows are numbered inside their (group, bucket) piece, and
    each piece is offset by the sizes of the group's pieces in earlier buckets
    (a small table).  Buckets come from sampled bounds turned into literals,
    so a row's bucket never differs between the two sides of the final join.
    The input is materialized once (checkpoint) since numbering reads it
    twice; inputs of at most ``SMALL_INPUT_ROWS`` rows (checked by a count)
    are numbered with one plain window instead.  ``order`` must be a total order
    within a group.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kcols = [F.col(k) for k in keys]
    ocols = [F.col(c) if isinstance(c, str) else c for c in order]
    checkpoint_dir(spark)
    df = df.checkpoint(eager=True)
    total = df.count()
    if total <= SMALL_INPUT_ROWS and num_partitions is None:
        return df.withColumn(name, F.row_number().over(Window.partitionBy(*kcols).orderBy(*ocols)).cast("int"))
    staged = df.withColumn("_bucket", _range_buckets(df, [*kcols, *ocols], n, total))
    local = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*ocols))
    numbered = staged.withColumn("_local", local)
    pieces = staged.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    offsets = pieces.select(*keys, "_bucket",
                            (F.sum("_n").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col("_n"))
                            .alias("_offset"))
    return (numbered.join(offsets, [*keys, "_bucket"])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_bucket", "_local", "_offset"))
