"""Place medians kept current while block value files arrive.

The state is the values of every place, as an exact median needs them all.  Each
micro-batch adds its own rows and leaves the earlier ones as they are stored.
Only the places it touched are replaced in the place table, so the table always
equals the batch job over all rows read so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areaframe.plans.home_values import PLACE_KEYS, attach_places, clean_block_values, place_value_groups, valued_places
from areaframe.streaming.versioned import VersionedTable, run_available

PLACES_SCHEMA = "place_2020_id string, PlaceName string, stab string, avm_2023 double, avg_annual_hpa_2012_2024 double"


def run(spark: SparkSession, source_dir: str, crosswalk: DataFrame, state_dir: str) -> DataFrame:
    """Stream every block value file under ``source_dir`` into the place table; return it."""
    # the columns are the same as those of the place table, with a row per block
    values = VersionedTable(spark, f"{state_dir}/values", PLACES_SCHEMA)
    places = VersionedTable(spark, f"{state_dir}/places", PLACES_SCHEMA)
    schema = spark.read.parquet(source_dir).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = attach_places(clean_block_values(batch), crosswalk).dropna(how="any", subset=PLACE_KEYS)
        values.write(rows.select(*PLACE_KEYS, "avm_2023", "avg_annual_hpa_2012_2024"), batch_id)
        touched = values.read_version(batch_id).select(*PLACE_KEYS).distinct()
        redone = valued_places(place_value_groups(values.read_all(batch_id))).join(touched, PLACE_KEYS, "left_semi")
        kept = places.read_before(batch_id).join(touched, PLACE_KEYS, "left_anti")
        places.write(kept.unionByName(redone), batch_id)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
    run_available(spark, stream, f"{state_dir}/checkpoint", handle)
    return places.read_latest()
