"""Versioned state tables for micro-batch jobs.

Batch ``n`` reads the newest version below ``n``, merges its rows and writes
version ``n`` atomically.  A batch replayed after a stop (its offsets not yet
committed) therefore recomputes exactly the same version, so rows are never
lost or counted twice, and readers always see a complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areaframe.stages import _WRITTEN, _fs, write_atomically


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        fs, path = _fs(self.spark, self.root)
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v=") and ".tmp-" not in name:
                out.append(int(name[2:]))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:09d}"

    def read_before(self, version: int) -> DataFrame:
        """The newest version older than ``version``, or an empty table."""
        older = [v for v in self.versions() if v < version]
        if not older:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(self.path(older[-1]))

    def read_version(self, version: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path(version))

    def read_all(self, upto: int) -> DataFrame:
        """All versions up to ``upto`` together, for a table whose versions each hold the rows of one batch."""
        return self.spark.read.schema(self.schema).parquet(*[self.path(v) for v in self.versions() if v <= upto])

    def read_latest(self) -> DataFrame:
        vs = self.versions()
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(self.path(vs[-1]))

    def write(self, df: DataFrame, version: int) -> None:
        path = self.path(version)
        fs, p = _fs(self.spark, path)
        if fs.exists(p) and path not in _WRITTEN:
            # a batch replayed after a stop: its version is already complete and identical
            return
        write_atomically(self.spark, path, lambda tmp: df.write.mode("overwrite").parquet(tmp))


def run_available(spark: SparkSession, stream: DataFrame, checkpoint: str, handle) -> None:
    """Process every file available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
