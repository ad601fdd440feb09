"""Tables and files that an operator keeps on the cluster's shared storage while it works."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import shared_dir


class Workspace:
    """A new folder below ``spark.checkpoint.dir`` for one run of one operator.

    Saved tables cut the lineage: a lost executor costs the tasks it was
    running, not the steps before them. The folder outlives the run, because
    the returned DataFrames read from it; :meth:`drop` removes a table that
    nothing reads any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{shared_dir(spark)}/feedlens-llm/{job}-{uuid.uuid4().hex}"
        self._saved: set[str] = set()

    def folder(self, name: str) -> str:
        """Path of a folder for files that tasks write themselves."""
        return f"{self.path}/{name}"

    def save(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the Parquet table ``name`` and read it back."""
        path = self.folder(name)
        df.write.partitionBy(*partition_by).parquet(path)
        self._saved.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that :meth:`save` wrote in this run."""
        if name not in self._saved:
            raise ValueError(f"{name} was not saved in this run")
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._saved.discard(name)
