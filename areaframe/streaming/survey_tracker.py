"""The latest survey response per requested table and geography, from a stream.

State per (table, geography): the newest (retrieved_at, response_id), the
number of responses seen, and the set of distinct body digests.  A response
older than the stored one never replaces it, whatever order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.streaming.versioned import VersionedTable, run_available

LATEST_SCHEMA = "table_id string, ucgid string, latest struct<retrieved_at:timestamp,response_id:bigint>, responses bigint"
BODIES_SCHEMA = "table_id string, ucgid string, body_digest string"
KEYS = ["table_id", "ucgid"]


def run(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    """Track every survey response file under ``source_dir``; return one row per (table_id, ucgid)."""
    latest = VersionedTable(spark, f"{state_dir}/latest", LATEST_SCHEMA)
    bodies = VersionedTable(spark, f"{state_dir}/bodies", BODIES_SCHEMA)
    schema = spark.read.parquet(source_dir).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.groupBy(*KEYS).agg(
            F.max(F.struct("retrieved_at", "response_id")).alias("latest"), F.count(F.lit(1)).alias("responses")
        )
        merged = (
            latest.read_before(batch_id)
            .unionByName(fresh)
            .groupBy(*KEYS)
            .agg(F.max("latest").alias("latest"), F.sum("responses").alias("responses"))
        )
        latest.write(merged, batch_id)
        seen = batch.select(*KEYS, F.sha2("body", 256).alias("body_digest"))
        bodies.write(bodies.read_before(batch_id).unionByName(seen).distinct(), batch_id)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
    run_available(spark, stream, f"{state_dir}/checkpoint", handle)
    distinct = bodies.read_latest().groupBy(*KEYS).agg(F.count(F.lit(1)).alias("distinct_bodies"))
    return latest.read_latest().join(distinct, KEYS, "left").select(
        *KEYS,
        F.col("latest.response_id").alias("response_id"),
        F.col("latest.retrieved_at").alias("retrieved_at"),
        "responses",
        F.coalesce("distinct_bodies", F.lit(0)).alias("distinct_bodies"),
    )
