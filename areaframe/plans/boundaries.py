"""Boundary layers: dried and cleaned places, metro shapes, overlaps with metros.

Cleaning a place erases the water of its own state, thins the outline at
0.001 degrees and makes it valid.  Water is cut at grid cells before it meets
any place, so a lake on which thousands of places lie is spread over its cells.
Each place is joined with the water near it, and the exact difference runs over
Arrow batches of many places.

Metros are cut in the same way.  What of a metro lies near a place is put
together again, clipped to the place's box, and measured exactly.  The plan is
the same for a few metros and for any number of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areaframe.functions import geo_arrow, planar, shape_checks
from areaframe.functions.geo_arrow import GEOMETRY_DDL
from areaframe.operators.cells import pieces_near
from areaframe.operators.spatial import overlay_pairs, spread
from areaframe.sources.tables import read_table
from areaframe.stages import stage

SIMPLIFY_TOLERANCE = 0.001  # degrees
MIN_AREA = 1e-12  # square degrees; smaller overlaps count as none
CRUMB_AREA = 1e-15  # polygons smaller than this after an overlay are rounding debris
TIE_RELATIVE = 1e-9  # overlaps this close to the largest tie with it
WATER_CHUNK = 32  # water features erased per overlay step
DRIED_AT_ONCE = 200  # places held as arrays at once
CRS_METADATA = {"crs": "EPSG:4326"}  # feature tables are in WGS84 longitude/latitude degrees

DRIED_DDL = (
    "place_2020_id string, place_name string, state string, STATEFP string, area_before double, "
    f"area_after double, water_features bigint, fully_erased boolean, geometry {GEOMETRY_DDL}"
)


def _drop_crumbs(shape):
    return [p for p in shape if planar.ring_formula_area([p]) > CRUMB_AREA]


def clean_shapes(dried: list, valid: list[bool], tolerance: float = SIMPLIFY_TOLERANCE) -> list:
    """Thin the outlines of dried regions and make sure the results are valid; ``valid`` if a region is known to be."""
    thinned = shape_checks.thin_and_check(dried, tolerance, [set() if v else None for v in valid])
    return [shape if not left else _repaired(shape) or whole for whole, (shape, left) in zip(dried, thinned)]


def _repaired(shape):
    """The region of a shape with problems as valid polygons; empty if there is none."""
    fixed = _drop_crumbs(planar.region(shape))
    return fixed if fixed and shape_checks.is_valid(fixed) else []


def _dry(place_rings: list[np.ndarray], whole, water: list[list[np.ndarray]], first: planar.Arrangement | None):
    """(area before, area after, water features that overlap, dried region) of one place, whose valid region is ``whole``.

    ``first`` is the place laid over its first ``WATER_CHUNK`` water features, if it has any.
    """
    before = planar.ring_formula_area(whole)
    features, current = 0, whole
    # erase water a bounded number of features at a time: P - (A u B) = (P - A) - B,
    # so memory stays bounded however many lakes border the place
    for start in range(0, len(water), WATER_CHUNK):
        if start == 0:
            if first.empty:
                current = []
                break
            features += int(np.count_nonzero(first.areas(lambda p: p[:, :1] & p[:, 1:]) > MIN_AREA))
            if features or len(water) > WATER_CHUNK:
                current = first.shape(lambda p: p[:, 0] & ~p[:, 1:].any(axis=1))
            continue
        arr = planar.Arrangement([place_rings, planar.shape_rings(current)] + water[start : start + WATER_CHUNK])
        features += int(np.count_nonzero(arr.areas(lambda p: p[:, :1] & p[:, 2:]) > MIN_AREA))
        current = arr.shape(lambda p: p[:, 1] & ~p[:, 2:].any(axis=1))
    # water that only comes near leaves the place, and so its area, exactly as it was
    dried = _drop_crumbs(current if features else whole)
    after = planar.ring_formula_area(dried) if dried else 0.0
    return before, after, features, dried


def _dry_all(shapes: list, water: list[list[list[np.ndarray]]]) -> list[tuple]:
    """(area before, area after, water features that overlap, fully erased, cleaned boundary) of each place."""
    rings = [planar.shape_rings(shape) for shape in shapes]
    regions = shape_checks.checked_regions([[[r] for r in own] for own in rings])
    laid_over = planar.arrangements([[own, *near[:WATER_CHUNK]] for own, near in zip(rings, water) if near])
    dried = [_dry(own, whole, near, next(laid_over) if near else None) for own, (whole, _), near in zip(rings, regions, water)]
    cleaned = clean_shapes([d[3] for d in dried], [valid and not d[2] for d, (_, valid) in zip(dried, regions)])
    return [(before, after, features, not left, shape) for (before, after, features, left), shape in zip(dried, cleaned)]


def _dry_group(places: pa.Table, pieces: pa.Table) -> pa.Table:
    """Places dried by the pieces of water near them, which name their place by ``GEOID``."""
    near: dict = {}
    for place, feature, piece in zip(pieces.column("GEOID").to_pylist(), pieces.column("hydro_id").to_pylist(), geo_arrow.decode(pieces.column("geometry"))):
        near.setdefault(place, {}).setdefault(int(feature), []).extend(planar.shape_rings(piece))
    features = [near.get(place, {}) for place in places.column("GEOID").to_pylist()]
    dried = _dry_all(geo_arrow.decode(places.column("geometry")), [[own[f] for f in sorted(own)] for own in features])
    *values, shapes = zip(*dried)
    columns = [places.column(c) for c in ("GEOID", "NAMELSAD", "STUSPS", "STATEFP")]
    columns += [pa.array(v, kind) for v, kind in zip(values, (pa.float64(), pa.float64(), pa.int64(), pa.bool_()))]
    return pa.table([*columns, geo_arrow.encode(shapes)], names=[field.split()[0] for field in DRIED_DDL.split(", ")])


def _dry_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, DRIED_AT_ONCE):
            places = pa.table(batch.slice(start, DRIED_AT_ONCE))
            water = places.column("water").combine_chunks()
            pieces = water.flatten()
            owner = places.column("GEOID").take(water.value_parent_indices())
            pieces = pa.table({"GEOID": owner, "hydro_id": pieces.field("hydro_id"), "geometry": pieces.field("geometry")})
            yield from _dry_group(places, pieces).to_batches()


def dry_places(place_shapes: DataFrame, water_areas: DataFrame) -> DataFrame:
    """Every place with its area before and after erasing its own state's water,
    and its cleaned (dried, thinned, valid) boundary."""
    places = place_shapes.select("GEOID", "STATEFP", "STUSPS", "NAMELSAD", "geometry")
    pieces = pieces_near(places, water_areas, "GEOID", "hydro_id", keys=["STATEFP"])
    water = spread(pieces, "GEOID").groupBy("GEOID").agg(F.collect_list(F.struct("hydro_id", "geometry")).alias("water"))
    return spread(places, "GEOID").join(water.hint("merge"), "GEOID", "left").mapInArrow(_dry_batches, DRIED_DDL)


def metro_layer(metro_shapes: DataFrame) -> DataFrame:
    return metro_shapes.select(
        F.col("GEOID").alias("cbsa_2020_id"), F.col("NAME").alias("cbsa_name"), "geometry"
    )


def overlaps_with_metros(places: DataFrame, metros: DataFrame, with_shape: bool = False, with_touch: bool = False, cleaned: bool = False) -> DataFrame:
    """Exact overlap of every place (``place_2020_id``, ``geometry``) with every metro
    (``cbsa_2020_id``, ``geometry``) whose box meets it. ``cleaned`` places have valid shapes as
    :func:`clean_place_boundaries` gives them, which are measured faster."""
    near = pieces_near(places, metros, "place_2020_id", "cbsa_2020_id")
    clipped = spread(near, "place_2020_id").groupBy("place_2020_id", "cbsa_2020_id").agg(F.flatten(F.collect_list("geometry")).alias("r_geometry"))
    own = spread(places.select("place_2020_id", F.col("geometry").alias("l_geometry")), "place_2020_id")
    return overlay_pairs(own.join(clipped, "place_2020_id"), "place_2020_id", "cbsa_2020_id", with_shape=with_shape, with_touch=with_touch, valid_left=cleaned)


def rank_overlaps(overlaps: DataFrame) -> DataFrame:
    """Rank each place's overlaps: equal areas (within relative 1e-9) tie and
    ties order by the smaller metro id."""
    w = Window.partitionBy("place_2020_id").orderBy(F.col("overlap_area").desc(), "cbsa_2020_id")
    by_area = Window.partitionBy("place_2020_id").orderBy(F.col("overlap_area").desc())
    # collapse near-equal areas to the largest area of their run before ranking
    lead = overlaps.withColumn("_prev", F.lag("overlap_area").over(by_area)).withColumn(
        "_new", F.when(F.col("_prev").isNull() | (F.col("_prev") - F.col("overlap_area") > F.lit(TIE_RELATIVE) * F.col("_prev")), 1).otherwise(0)
    )
    runs = lead.withColumn("_run", F.sum("_new").over(by_area.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    wr = Window.partitionBy("place_2020_id").orderBy("_run", "cbsa_2020_id")
    return runs.withColumn("overlap_rank", F.row_number().over(wr).cast("int")).drop("_prev", "_new", "_run")


def best_metro(overlaps: DataFrame) -> DataFrame:
    """The metro with the largest overlap per place (ties to the smallest id)."""
    real = overlaps.where(F.col("overlap_area") > MIN_AREA)
    return rank_overlaps(real).where(F.col("overlap_rank") == 1).drop("overlap_rank")


# --- jobs -----------------------------------------------------------------------------


def dried_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(
        spark,
        tables_dir,
        "dried_places",
        lambda: dry_places(read_table(spark, tables_dir, "place_shapes"), read_table(spark, tables_dir, "water_areas")),
    )


def clean_place_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place feature table: water of the own state erased, outline thinned at 0.001 degrees, valid."""
    return dried_places(spark, tables_dir).where(~F.col("fully_erased")).select(
        "place_2020_id", "place_name", "state", F.col("geometry").alias("geometry", metadata=CRS_METADATA)
    )


def water_erased_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area of every place before and after erasing its state's water."""
    return dried_places(spark, tables_dir).select(
        "place_2020_id", "state", "area_before", "area_after", "water_features", "fully_erased"
    )


def metro_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro feature table: id, name and boundary as given."""
    stored = stage(spark, tables_dir, "metro_boundaries", lambda: metro_layer(read_table(spark, tables_dir, "metro_shapes")))
    return stored.select("cbsa_2020_id", "cbsa_name", F.col("geometry").alias("geometry", metadata=CRS_METADATA))


def clean_place_metro_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(
        spark,
        tables_dir,
        "clean_place_metro_overlaps",
        lambda: overlaps_with_metros(clean_place_boundaries(spark, tables_dir), metro_boundaries(spark, tables_dir), cleaned=True),
    )


def place_metro_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metro each cleaned place overlaps most, by planar area."""
    best = best_metro(clean_place_metro_overlaps(spark, tables_dir))
    return best.join(metro_boundaries(spark, tables_dir).select("cbsa_2020_id", "cbsa_name"), "cbsa_2020_id").select(
        "place_2020_id", "cbsa_2020_id", "cbsa_name", "overlap_area"
    )
