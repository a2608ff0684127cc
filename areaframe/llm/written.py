"""Intermediate tables of the training-data jobs, written to the shared folder and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from areaframe.session import checkpoint_root, run_id


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared working folder and return it as read back.

    The lineage ends at the files, so a lost executor never sends a job back beyond them, and
    columns drawn from an unstable order keep the values they were written with.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm/{run_id(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
