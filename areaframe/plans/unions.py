"""Dissolved layers: water per state, mapped places per state and overall, metro remainders."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.functions import geo_arrow, planar
from areaframe.functions.geo_arrow import GEOMETRY_DDL
from areaframe.functions.geometry_columns import bounds, ring_formula_area
from areaframe.functions.keys import id_prefix
from areaframe.operators.cells import cell_pieces
from areaframe.operators.dissolve import boundary_edges, dissolve, group_sizes, join_cells
from areaframe.operators.spatial import spread
from areaframe.plans import boundaries, mapping
from areaframe.sources.tables import read_table

CELLS_AT_ONCE = 200  # cells whose pieces are held as arrays at once


def state_water_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All water of each state dissolved into one shape, with its area and bounds."""
    water = read_table(spark, tables_dir, "water_areas").select(F.col("STATEFP").alias("state"), "geometry")
    merged = dissolve(water, ["state"])
    return merged.select(
        "state",
        "features",
        ring_formula_area("geometry").alias("union_area"),
        *[v.alias(k) for k, v in bounds("geometry").items()],
        "geometry",
    )


def mapped_places_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped place boundaries dissolved per state prefix and overall ('ALL')."""
    layer = mapping.map_layer(spark, tables_dir).select(id_prefix("place_2020_id", 2).alias("state"), "geometry")
    both = dissolve(layer, ["state"]).unionByName(dissolve(layer.withColumn("state", F.lit("ALL")), ["state"]))
    return both.select(
        "state", F.col("features").alias("places"), ring_formula_area("geometry").alias("union_area"), "geometry"
    )


def _merge_covers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The union of the pieces in each cell."""
    for batch in batches:
        for start in range(0, batch.num_rows, CELLS_AT_ONCE):
            part = batch.slice(start, CELLS_AT_ONCE)
            pieces = part.column("pieces")
            shapes = iter(geo_arrow.decode(pieces.flatten()))
            groups = [[next(shapes) for _ in range(n)] for n in pieces.value_lengths().to_pylist()]
            merged = geo_arrow.encode([g[0] if len(g) == 1 else planar.union(g) for g in groups])
            yield pa.RecordBatch.from_arrays([part.column("cell"), merged], names=["cell", "covered"])


def _uncovered_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Boundary edges of what remains of each metro's piece in a cell."""
    for batch in batches:
        edges = []
        for piece, covered in zip(geo_arrow.decode(batch.column("geometry")), geo_arrow.decode(batch.column("covered"))):
            arr = planar.Arrangement([planar.shape_rings(piece), planar.shape_rings(covered)])
            edges.append(boundary_edges(arr.shape(lambda p: p[:, 0] & ~p[:, 1])).ravel())
        yield pa.RecordBatch.from_arrays(
            [batch.column("cbsa_2020_id"), pa.array([0] * len(edges), pa.int64()), pa.array(edges, pa.list_(pa.float64()))],
            names=["cbsa_2020_id", "features", "edges"],
        )


def remainders(metros: DataFrame, places: DataFrame) -> DataFrame:
    """Each metro (``cbsa_2020_id``, ``cbsa_name``, ``geometry``) minus the union of ``places``, whose shapes are cleaned.

    Both layers are cut at grid cells. The places in a cell are merged once, whatever the number of
    metros there, and each metro's piece loses them. A metro that holds a third of all places is so
    spread over many tasks, and the last step only strings its outline together.
    """
    pieces = cell_pieces(places, []).groupBy("cell").agg(F.collect_list("geometry").alias("pieces"))
    covers = spread(pieces, "cell").mapInArrow(_merge_covers, f"cell long, covered {GEOMETRY_DDL}")
    metro_pieces = cell_pieces(metros, ["cbsa_2020_id"]).select("cbsa_2020_id", "cell", "geometry")
    left = spread(metro_pieces.join(covers.hint("merge"), "cell", "left")).mapInArrow(
        _uncovered_edges, "cbsa_2020_id string, features bigint, edges array<double>"
    )
    merged = join_cells(left.unionByName(group_sizes(metros, ["cbsa_2020_id"])), ["cbsa_2020_id"])
    whole = F.filter("geometry", lambda polygon: ring_formula_area(F.array(polygon)) > boundaries.CRUMB_AREA)
    meets = boundaries.overlaps_with_metros(
        places.select(F.col("place_key").alias("place_2020_id"), "geometry"), metros, with_touch=True, cleaned=True
    ).where("meets").select("cbsa_2020_id").distinct()
    return (
        merged.withColumn("geometry", whole)
        .join(meets, "cbsa_2020_id")
        .join(metros.select("cbsa_2020_id", "cbsa_name"), "cbsa_2020_id")
        .select("cbsa_2020_id", "cbsa_name", "geometry", ring_formula_area("geometry").alias("remainder_area"))
    )


def metro_remainder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each metro touching a mapped place, the part no mapped place covers."""
    metros = boundaries.metro_layer(read_table(spark, tables_dir, "metro_shapes"))
    # a place listed twice (two name variants) has one shape; one copy is enough for the union
    layer = (
        mapping.map_layer(spark, tables_dir)
        .select(F.col("place_2020_id").alias("place_key"), "geometry")
        .dropDuplicates(["place_key"])
    )
    return remainders(metros, layer)
