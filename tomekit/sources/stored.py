"""Derived tables built once and kept as Parquet.

Parsing the manuals (XML flattening, HTML sectioning) is the same work for
every job that reads them.  ``derived_table`` builds such a table once, stores
it under the session's checkpoint folder keyed by a fingerprint of the source
files (path, size and modification time), of the rows and columns selected from
them and of the parser's code, and reads the stored copy in later jobs.  Any
change gives a new fingerprint and a fresh build.
"""

from __future__ import annotations

import hashlib
import inspect
import sys
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tomekit.session import checkpoint_dir


def _fingerprint(spark: SparkSession, source: DataFrame, name: str, build: Callable) -> str:
    """Changes with the source's files, with what the source selects from them, and with the code that parses it."""
    files = sorted(source.inputFiles())
    if not files:
        raise ValueError(f"derived table {name} needs a source read from files")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [name, source._jdf.queryExecution().optimizedPlan().canonicalized().toString(),
             inspect.getsource(sys.modules[build.__module__])]
    for f in files:
        p = jvm.org.apache.hadoop.fs.Path(f)
        st = p.getFileSystem(conf).getFileStatus(p)
        parts.append(f"{f}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:20]


def derived_table(spark: SparkSession, name: str, source: DataFrame,
                  build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``build(source)``, built once per source version and stored as Parquet."""
    base = checkpoint_dir(spark).rstrip("/")
    path = f"{base}/derived/{name}-{_fingerprint(spark, source, name, build)}"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")):
        tmp = f"{path}.tmp-{uuid.uuid4().hex[:12]}"
        build(source).write.parquet(tmp)
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(tmp), target) and not fs.exists(target):
            raise OSError(f"could not store derived table {name} at {path}")
    return spark.read.parquet(path)
