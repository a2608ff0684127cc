"""The nearest place that is still inclusive, for every exclusionary one.

Centres are points on a sphere, listed in cubes of space. A place looks into its own cube and those
around it, which hold everything within one edge length. Places that find nothing look again with
longer edges, so the few remote ones search widely and the others stay among their neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areaframe.functions.affordability import CLASS_LABELS
from areaframe.functions.geometry_columns import bounds
from areaframe.plans import affordability
from areaframe.sources.tables import read_table
from areaframe.stages import settled

EARTH_RADIUS_KM = 6371.0088
#: Edges of the cubes, in km; the last exceeds the diameter of the earth, so it holds every pair.
EDGES_KM = (50.0, 200.0, 800.0, 3200.0, 12800.0)
TIE_KM = 1e-6


def centres(shapes: DataFrame) -> DataFrame:
    """(place_2020_id, x, y, z): the middle of each shape's bounding box, in km from the earth's centre."""
    box = shapes.select(F.col("GEOID").alias("place_2020_id"), *[c.alias(name) for name, c in bounds("geometry").items()])
    lon, lat = (F.radians((F.col(f"min_{a}") + F.col(f"max_{a}")) / 2) for a in "xy")
    return box.select(
        "place_2020_id",
        (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat)).alias("z"),
    )


def _along_surface(straight: Column) -> Column:
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), straight / (2 * EARTH_RADIUS_KM)))


def _nearest_within(sources: DataFrame, targets: DataFrame, edge: float) -> DataFrame:
    """(id, nearest, distance_km) for the sources with a target less than ``edge`` away."""
    looking, listed = sources, targets.select(F.col("id").alias("nearest"), *[F.col(a).alias(f"t{a}") for a in "xyz"])
    for a in "xyz":
        cube = F.floor(F.col(a) / edge)
        looking = looking.withColumn(f"cube_{a}", F.explode(F.sequence(cube - 1, cube + 1)))
        listed = listed.withColumn(f"cube_{a}", F.floor(F.col(f"t{a}") / edge))
    straight = F.sqrt(sum((F.col(a) - F.col(f"t{a}")) ** 2 for a in "xyz"))
    pairs = looking.join(listed, [f"cube_{a}" for a in "xyz"]).select("id", "nearest", straight.alias("straight"))
    least = F.min("straight").over(Window.partitionBy("id"))
    return (
        pairs.where(F.col("straight") <= edge)
        .select("id", "nearest", _along_surface(F.col("straight")).alias("distance_km"), least.alias("least"))
        .where((F.col("distance_km") <= _along_surface(F.col("least")) + TIE_KM) & (F.col("least") < edge - 1))
        .groupBy("id")
        .agg(F.min(F.struct("nearest", "distance_km")).alias("best"))
        .select("id", "best.*")
    )


def nearest_points(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """(id, nearest, distance_km) for every source; both sides have id, x, y, z. Ties go to the least id.

    Without any target, or without a centre, a source has no row.
    """
    pending, targets, found = settled(sources.dropna()), settled(targets.dropna()), None
    for edge in EDGES_KM:
        near = settled(_nearest_within(pending, targets, edge))
        found = near if found is None else found.union(near)
        pending = settled(pending.join(near, "id", "left_anti"))
        if pending.isEmpty():
            break
    return found


def nearest_inclusive(final: DataFrame, shapes: DataFrame) -> DataFrame:
    """Exclusionary places of ``final`` with the nearest inclusive one; a place counts by its highest ratio."""
    fields = ["avm_income_ratio", "avm_income_ratio_category", "place_name", "cbsa_name"]
    places = final.groupBy("place_2020_id").agg(F.max(F.struct(*fields)).alias("row")).select("place_2020_id", "row.*")
    places = settled(places.join(centres(shapes), "place_2020_id", "left"))
    category, point = F.col("avm_income_ratio_category"), [F.col("place_2020_id").alias("id"), "x", "y", "z"]
    sources, targets = places.where(category.isin(CLASS_LABELS[3:])), places.where(category.isin(CLASS_LABELS[:2]))
    links = nearest_points(sources.select(*point), targets.select(*point))
    named = targets.select(
        F.col("place_2020_id").alias("nearest"),
        F.col("place_name").alias("nearest_place_name"),
        F.col("cbsa_name").alias("nearest_cbsa_name"),
        F.col("avm_income_ratio").alias("nearest_avm_income_ratio"),
    )
    return (
        sources.select("place_2020_id", "place_name", "avm_income_ratio")
        .join(links.join(named, "nearest").withColumnRenamed("id", "place_2020_id"), "place_2020_id", "left")
        .select(
            "place_2020_id", "place_name", "avm_income_ratio", F.col("nearest").alias("nearest_place_2020_id"),
            "nearest_place_name", "nearest_cbsa_name", "nearest_avm_income_ratio", "distance_km",
        )
    )


def nearest_inclusive_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every exclusionary place, the nearest inclusive one in the country and how far away it is."""
    final = affordability.place_affordability(spark, tables_dir).drop("geometry")
    return nearest_inclusive(final, read_table(spark, tables_dir, "place_shapes"))
