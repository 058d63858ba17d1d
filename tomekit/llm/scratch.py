"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tomekit.session import checkpoint_dir


class Scratch:
    """Writes intermediate tables as Parquet, so a lost executor costs no recomputation of what came before.

    Each instance makes a folder of its own below the session's checkpoint folder; ``keep`` deletes
    the tables that nothing reads any more.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/tomekit-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return a DataFrame that reads it back."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep(self, *names: str) -> None:
        """Delete the tables that this instance wrote, apart from ``names``, once nothing else reads them."""
        for path in sorted(self._written - {f"{self.root}/{name}" for name in names}):
            self._written.remove(path)
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
