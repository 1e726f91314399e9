"""Spatial join of grid cells with county outlines.

Spark has no polygon-containment join, and an ungrouped containment test plans as a
nested loop over every cell and feature. Instead each feature's bounding box is cut
into square tiles and every cell names the one tile it falls in; an equi-join on the
tile id yields the candidate (cell, feature) pairs, and only those pairs run the exact
even-odd test. A tile holds a bounded number of cells, so the join grows linearly with
the grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatlas.functions.geometry import bounding_box, polygons_contain

# Tile edge in degrees: about ten 1 km cells a side.
DEFAULT_TILE_DEGREES = 0.1


def _tile(v, size: float):
    return F.floor(v / F.lit(size)).cast("long")


def feature_tiles(features: DataFrame, tile: float = DEFAULT_TILE_DEGREES) -> DataFrame:
    """One row per feature and tile that its bounding box touches."""
    boxed = features.select("*", *bounding_box(F.col("polygons")))
    return (boxed
            .withColumn("tx", F.explode(F.sequence(_tile(F.col("min_lon"), tile),
                                                   _tile(F.col("max_lon"), tile))))
            .withColumn("ty", F.explode(F.sequence(_tile(F.col("min_lat"), tile),
                                                   _tile(F.col("max_lat"), tile))))
            .drop("min_lon", "min_lat", "max_lon", "max_lat"))


def containing_pairs(points: DataFrame, features: DataFrame,
                     tile: float = DEFAULT_TILE_DEGREES) -> DataFrame:
    """Every (point, feature) pair where the feature contains the point.

    ``points`` has ``lat, lon`` and any other columns; ``features`` has ``ord, fips,
    county, polygons``. The result has the point columns plus ``ord, fips, county``.
    """
    tiled = feature_tiles(features.select("ord", "fips", "county", "polygons"), tile)
    pts = (points.withColumn("tx", _tile(F.col("lon"), tile))
           .withColumn("ty", _tile(F.col("lat"), tile)))
    pairs = pts.join(tiled, ["tx", "ty"])
    inside = polygons_contain(F.col("polygons"), F.col("lon"), F.col("lat"))
    return pairs.where(inside).drop("tx", "ty", "polygons")


def assign_regions(points: DataFrame, features: DataFrame, keys: list[str],
                   tile: float = DEFAULT_TILE_DEGREES) -> DataFrame:
    """Label each point with the containing feature of greatest ``ord``, or NULL.

    One pass over the points: a left join with the tiled features keeps points that meet
    no tile, and ``max_by`` over the ``ord`` of containing features only (NULL
    otherwise) picks the winner, or NULL when no feature contains the point.
    """
    tiled = feature_tiles(features.select("ord", "fips", "county", "polygons"), tile)
    pts = (points.select(*keys).withColumn("tx", _tile(F.col("lon"), tile))
           .withColumn("ty", _tile(F.col("lat"), tile)))
    pairs = pts.join(tiled, ["tx", "ty"], "left")
    inside = F.coalesce(polygons_contain(F.col("polygons"), F.col("lon"), F.col("lat")), F.lit(False))
    ranked = pairs.withColumn("ord_inside", F.when(inside, F.col("ord")))
    won = ranked.groupBy(*keys).agg(F.max_by(F.struct("fips", "county"), "ord_inside").alias("w"))
    return won.select(*keys, F.col("w.fips").alias("fips"), F.col("w.county").alias("county"))


def grid_sample_points(cells: DataFrame, sampling: str = "centre") -> DataFrame:
    """The point at which each cell is tested against the outlines: ``x``, ``y``.

    ``centre`` uses the cell's own centre, whatever the row order of its store.
    ``extent`` spreads the cells evenly over the grid's outer coordinates, row 0 at the
    northern edge (the layout of a rasterised mask); it needs ``iy`` and ``ix``. The
    per-grid extent is one small aggregate joined back on the grid name.
    """
    if sampling == "centre":
        return cells.withColumn("x", F.col("lon")).withColumn("y", F.col("lat"))
    if sampling != "extent":
        raise ValueError(f"unknown sampling {sampling!r}")
    extent = cells.groupBy("grid").agg(
        F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"),
        F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
        F.count_distinct("lon").alias("nx"), F.count_distinct("lat").alias("ny"))
    joined = cells.join(extent, "grid")
    x = F.col("lon_min") + (F.col("ix") + 0.5) * (F.col("lon_max") - F.col("lon_min")) / F.col("nx")
    y = F.col("lat_max") - (F.col("iy") + 0.5) * (F.col("lat_max") - F.col("lat_min")) / F.col("ny")
    return joined.select(*cells.columns, x.alias("x"), y.alias("y"))
