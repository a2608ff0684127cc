"""The block-to-place table kept current while crosswalk files land.

Each micro-batch of whole files is reduced to the first data line per block,
merged with the stored table by the same keep-first rule (so a later file
with a smaller name can replace an earlier choice, and a file seen twice
changes nothing) and stored as a new version with the list of files done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.operators.keep_first import keep_first
from areaframe.plans.home_values import crosswalk_data_lines
from areaframe.streaming.versioned import VersionedTable, run_available

STATE_SCHEMA = "block_2020 string, source_file string, line_no bigint, place_2020_id string, PlaceName string, stab string"
FILES_SCHEMA = "source_file string"


def run(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    """Ingest every crosswalk line file under ``source_dir``; return the block-to-place table."""
    table = VersionedTable(spark, f"{state_dir}/crosswalk", STATE_SCHEMA)
    done = VersionedTable(spark, f"{state_dir}/files_done", FILES_SCHEMA)
    schema = spark.read.parquet(source_dir).schema
    carry = ["source_file", "line_no", "place_2020_id", "PlaceName", "stab"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = crosswalk_data_lines(batch).select("block_2020", *carry)
        merged = keep_first(table.read_before(batch_id).unionByName(lines), ["block_2020"], ["source_file", "line_no"], carry)
        table.write(merged, batch_id)
        files = done.read_before(batch_id).unionByName(batch.select("source_file").distinct()).distinct()
        done.write(files, batch_id)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
    run_available(spark, stream, f"{state_dir}/checkpoint", handle)
    return table.read_latest().select("block_2020", "place_2020_id", "PlaceName", "stab")


def files_done(spark: SparkSession, state_dir: str) -> DataFrame:
    return VersionedTable(spark, f"{state_dir}/files_done", FILES_SCHEMA).read_latest().select(F.col("source_file"))
