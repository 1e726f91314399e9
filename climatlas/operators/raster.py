"""County outlines laid over a whole grid, row by row, as a rasterised mask.

The point test looks at every edge of an outline for every cell near it. Here each edge is
cut only with the grid rows that it crosses. The crossings of a ring with a row, sorted and taken
in pairs, bound the spans of cells that lie inside. So the work follows the length of the
outlines and the cells inside them, however many vertices an outline has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climatlas.sources.tables import broadcast_lookup


def grid_extent(cells: DataFrame) -> DataFrame:
    """Outermost cell centres of each grid, and how many rows and columns it has."""
    return cells.groupBy("grid").agg(
        F.min("lon").alias("west"), F.max("lon").alias("east"), F.min("lat").alias("south"), F.max("lat").alias("north"),
        F.count_distinct("lon").alias("n_lon"), F.count_distinct("lat").alias("n_lat"))


def sample_lon(column: Column) -> Column:
    """Longitude at which a column of the grid is tested: its share of the extent from the west."""
    return F.col("west") + (column + 0.5) * (F.col("east") - F.col("west")) / F.col("n_lon")


def sample_lat(row: Column) -> Column:
    """Latitude at which a row of the grid is tested: its share of the extent from the north."""
    return F.col("north") - (row + 0.5) * (F.col("north") - F.col("south")) / F.col("n_lat")


def place_cells(cells: DataFrame) -> DataFrame:
    """``cells`` with ``iy``, their row from the north, and ``ix``, their column from the west."""
    rows = cells.select("grid", "lat").distinct().withColumn("iy", F.row_number().over(Window.partitionBy("grid").orderBy(F.desc("lat"))) - 1)
    columns = cells.select("grid", "lon").distinct().withColumn("ix", F.row_number().over(Window.partitionBy("grid").orderBy("lon")) - 1)
    return cells.join(rows, ["grid", "lat"]).join(columns, ["grid", "lon"]).select(*cells.columns, "iy", "ix")


def ring_edges(regions: DataFrame) -> DataFrame:
    """One row per edge of every ring: feature, polygon, ring (0 is the outer one) and both ends."""
    rings = (regions.select("ord", "fips", "county", F.posexplode("polygons").alias("polygon", "rings"))
             .select("ord", "fips", "county", "polygon", F.posexplode("rings").alias("ring", "vertices"))
             .where(F.size("vertices") >= 3))
    n = F.size("vertices")
    ends = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        F.col("vertices")[i][0].alias("xi"), F.col("vertices")[i][1].alias("yi"),
        F.col("vertices")[(i + 1) % n][0].alias("xj"), F.col("vertices")[(i + 1) % n][1].alias("yj")))
    return rings.select("ord", "fips", "county", "polygon", "ring", F.inline(ends))


def _steps(low: Column, high: Column, count: Column) -> Column:
    """Whole numbers from ``low`` to ``high``, one more at either end, within ``count`` places; NULL reaches the end."""
    first = F.greatest(F.floor(F.coalesce(low, F.lit(0.0))) - 1, F.lit(0))
    last = F.least(F.ceil(F.coalesce(high, count.cast("double"))) + 1, count - 1)
    return F.when(first <= last, F.sequence(first, last))


def rasterise(extents: DataFrame, regions: DataFrame) -> DataFrame:
    """``(grid, iy, ix, fips, county)`` for every place of a grid that lies in a region.

    The rules are those of the point test: inside a polygon's outer ring and in none of its
    holes; of several regions the one with the greatest ``ord`` wins. ``extents`` is that of
    ``grid_extent``.
    """
    edges = ring_edges(regions).join(broadcast_lookup(extents), (F.greatest("yi", "yj") >= F.col("south")) & (F.least("yi", "yj") <= F.col("north")))

    def rows_down_to(lat: Column) -> Column:
        return F.try_divide((F.col("north") - lat) * F.col("n_lat"), F.col("north") - F.col("south")) - 0.5

    ring = ["grid", "ord", "fips", "county", "polygon", "ring"]
    extent = ["west", "east", "n_lon"]
    y = sample_lat(F.col("iy"))
    crossings = (edges.withColumn("iy", F.explode(_steps(rows_down_to(F.greatest("yi", "yj")), rows_down_to(F.least("yi", "yj")), F.col("n_lat"))))
                 .where((F.col("yi") > y) != (F.col("yj") > y))
                 .select(*ring, *extent, "iy", ((F.col("xj") - F.col("xi")) * (y - F.col("yi")) / (F.col("yj") - F.col("yi")) + F.col("xi")).alias("x")))
    rows = crossings.groupBy(*ring, *extent, "iy").agg(F.sort_array(F.collect_list("x")).alias("x"))
    pairs = F.transform(F.sequence(F.lit(0), F.size("x") - 2, F.lit(2)), lambda k: F.struct(F.col("x")[k].alias("enter"), F.col("x")[k + 1].alias("leave")))

    def columns_up_to(lon: str) -> Column:
        return F.try_divide((F.col(lon) - F.col("west")) * F.col("n_lon"), F.col("east") - F.col("west")) - 0.5

    x = sample_lon(F.col("ix"))
    inside = (rows.select(*ring, *extent, "iy", F.inline(pairs))
              .withColumn("ix", F.explode(_steps(columns_up_to("enter"), columns_up_to("leave"), F.col("n_lon"))))
              .where((x >= F.col("enter")) & (x < F.col("leave"))))
    place = ["grid", "iy", "ix"]
    covered = inside.groupBy(*place, "ord", "fips", "county", "polygon").agg(F.min("ring").alias("first"), F.max("ring").alias("last")).where("first = 0 AND last = 0")
    return (covered.groupBy(*place).agg(F.max_by(F.struct("fips", "county"), "ord").alias("region"))
            .select(*place, F.col("region.fips").alias("fips"), F.col("region.county").alias("county")))
