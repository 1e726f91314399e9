"""The clean daily grid stored in the order of places, so that an area can be read by itself.

Parquet keeps the smallest and largest value of every column for each row group and passes over
the groups that a filter rules out. Rows are therefore sorted by the Morton code of their cell, which
interleaves the bits of latitude and longitude: cells that are close on the map are mostly close
in the files. Within a cell they are sorted by year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.plans.grid import SCAN_COLUMNS, SCAN_GRID_SQL, load_clean_grid
from climatlas.session import new_work_dir

#: Steps per degree of the Morton code, about half a cell.
STEPS_PER_DEGREE = 200
#: Small row groups can be passed over more often; at this size reading them one by one still costs little.
ROW_GROUP_BYTES = 4 << 20
#: The area and years of the standard extract.
SOUTH, NORTH, WEST, EAST = 29.20, 29.22, -95.88, -95.86
START_YEAR, END_YEAR = 2035, 2065

_SPREAD = [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)]


def morton_code(lat: Column, lon: Column) -> Column:
    """One number for a place, with the bits of its latitude and longitude in turns."""
    def spread(degrees: Column) -> Column:
        bits = F.floor(degrees * STEPS_PER_DEGREE).cast("long")
        for shift, mask in _SPREAD:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return F.shiftleft(spread(lat + 90), 1).bitwiseOR(spread(lon + 180))


def write_by_place(clean: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write the clean grid in the order of places; a hot cell is spread over files by year."""
    code = morton_code(F.col("lat"), F.col("lon"))
    (clean.withColumn("place", code).repartitionByRange("place", "year", "time").sortWithinPartitions("place", "year").drop("place")
     .write.option("parquet.block.size", row_group_bytes).parquet(path))


def read_area(spark: SparkSession, path: str, south: float, north: float, west: float, east: float, first_year: int,
              last_year: int) -> DataFrame:
    """Rows of the stored grid in a rectangle and a range of years, limits included."""
    return spark.read.parquet(path).where(
        F.col("lat").between(south, north) & F.col("lon").between(west, east) & F.col("year").between(first_year, last_year)).select(*SCAN_COLUMNS)


def grid_area_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily values of one small rectangle from 2035 to 2065, from the grid stored by place."""
    path = f"{new_work_dir(spark, 'grid-by-place')}/grid"
    write_by_place(load_clean_grid(spark, data_dir), path)
    return read_area(spark, path, SOUTH, NORTH, WEST, EAST, START_YEAR, END_YEAR)


# Reference SQL (DuckDB): the same rows, picked from the whole clean grid.
GRID_AREA_EXTRACT_SQL = f"""
SELECT * FROM ({SCAN_GRID_SQL}) AS clean
WHERE lat BETWEEN {SOUTH} AND {NORTH} AND lon BETWEEN {WEST} AND {EAST} AND year BETWEEN {START_YEAR} AND {END_YEAR}
"""
