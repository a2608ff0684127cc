"""The end-to-end refresh: rebuild every stage, check, and publish all outputs or none.

Every intermediate table is written as a stage. The three check suites run on the stored stages;
only if every check passes are the outputs written, as one new version beside the earlier ones:

    published/versions/<digest of the inputs>/...   complete file sets, never changed again
    published/log/<number>                          the version that became current with this entry

An entry of the log appears in one rename, after its version is complete, so readers switch from
all old outputs to all new ones at once. Running again over the same inputs, also after a stop at
any point, ends with the same version and no second copy.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.operators.checks import all_passed
from areaframe.plans import affordability, boundaries, checks, exports, home_values, mapping, survey
from areaframe.session import run_dir
from areaframe.stages import list_names, listed_once, path_exists, read_text, resumable, stage, write_atomically, write_text


def rebuild(spark: SparkSession, tables_dir: str) -> None:
    """Write every intermediate and final stage for the inputs in ``tables_dir``."""
    home_values.block_crosswalk(spark, tables_dir)
    home_values.block_values_clean(spark, tables_dir)
    home_values.place_home_values(spark, tables_dir)
    home_values.tract_home_values(spark, tables_dir)
    survey.metro_income_survey(spark, tables_dir)
    survey.place_survey_values(spark, tables_dir)
    boundaries.clean_place_boundaries(spark, tables_dir)
    boundaries.metro_boundaries(spark, tables_dir)
    boundaries.place_metro_assignment(spark, tables_dir)
    affordability.place_ratios_raw(spark, tables_dir)
    affordability.place_affordability(spark, tables_dir)
    affordability.data_dictionary(spark, tables_dir)
    _map_features(spark, tables_dir)


def _map_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(spark, tables_dir, "map_layer", lambda: mapping.map_layer(spark, tables_dir))


def write_outputs(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Every published file set, under ``folder``."""
    exports.place_values_quoted_csv(spark, tables_dir, root=folder)
    exports.raw_ratio_csv(spark, tables_dir, root=folder)
    exports.table_csv(spark, survey.metro_income_survey(spark, tables_dir), f"{folder}/metro_income_csv")
    exports.table_csv(spark, survey.place_survey_values(spark, tables_dir), f"{folder}/place_survey_values_csv")
    exports.table_csv(spark, affordability.data_dictionary(spark, tables_dir), f"{folder}/data_dictionary_csv")
    exports.affordability_geojson(spark, tables_dir, root=folder)
    exports.write_features(spark, _map_features(spark, tables_dir), f"{folder}/map_layer_geojson")
    exports.state_shapefile_archives(spark, tables_dir, root=folder)
    exports.feature_geoparquet(spark, tables_dir, root=folder)


def _log(spark: SparkSession, tables_dir: str) -> list[str]:
    """Paths of the log's entries, oldest first."""
    entries = list_names(spark, f"{run_dir(spark, tables_dir)}/published/log")
    return [f"{run_dir(spark, tables_dir)}/published/log/{name}" for name in sorted(entries) if name.isdigit()]


def published_folder(spark: SparkSession, tables_dir: str) -> str | None:
    """The folder of the outputs that are current for ``tables_dir``; None before the first are published."""
    entries = _log(spark, tables_dir)
    return f"{run_dir(spark, tables_dir)}/published/versions/{read_text(spark, entries[-1])}" if entries else None


def publish(spark: SparkSession, tables_dir: str, version: str) -> None:
    """Write the outputs as ``version`` unless they are complete already, then make it the current one."""
    target = f"{run_dir(spark, tables_dir)}/published/versions/{version}"
    if not path_exists(spark, target):
        write_atomically(spark, target, lambda folder: write_outputs(spark, tables_dir, folder))
    if published_folder(spark, tables_dir) != target:
        entry = f"{len(_log(spark, tables_dir)) + 1:08d}"
        write_text(spark, f"{run_dir(spark, tables_dir)}/published/log/{entry}", version)


def affordability_refresh(
    spark: SparkSession, tables_dir: str, place_thresholds: dict | None = None, **final_thresholds
) -> DataFrame:
    """Rebuild all stages, run all checks and publish only when every check passes.

    ``place_thresholds`` are those of the place value checks and the others those of the final table,
    by parameter name; the defaults suit a national run. Returns every check row tagged with its
    stage and whether the outputs were published. Stages stored by an earlier, stopped run over
    the same inputs are reused.
    """
    with resumable(), listed_once(spark, tables_dir) as inputs:
        return _refresh(spark, tables_dir, inputs, place_thresholds or {}, final_thresholds)


def _refresh(spark: SparkSession, tables_dir: str, inputs: str, of_places: dict, of_final: dict) -> DataFrame:
    rebuild(spark, tables_dir)
    thresholds = hashlib.sha1(repr((sorted(of_places.items()), sorted(of_final.items()))).encode()).hexdigest()[:8]
    results = stage(
        spark,
        tables_dir,
        f"refresh_checks_{thresholds}",
        lambda: checks.place_value_checks(spark, tables_dir, **of_places)
        .withColumn("stage", F.lit("place_values"))
        .unionByName(checks.boundary_checks(spark, tables_dir).withColumn("stage", F.lit("boundaries")))
        .unionByName(checks.final_table_checks(spark, tables_dir, **of_final).withColumn("stage", F.lit("final"))),
    )
    ok = all_passed(results)
    if ok:
        publish(spark, tables_dir, inputs[:16])
    return results.select("stage", "check", "passed", "observed", "expected", F.lit(ok).alias("published"))
