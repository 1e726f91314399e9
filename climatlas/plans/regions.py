"""County outlines and the grid-cell mask.

Outlines arrive as GeoJSON features, one row each with its position in the file
(``ord``). The mask assigns every grid cell to the state's county whose outline
contains the cell centre; where outlines overlap, the later feature wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.functions.geometry import parse_polygons
from climatlas.operators.spatial import assign_regions, containing_pairs
from climatlas.plans.grid import clean_grid_values, grid_cell_table, valid_rows, with_store_keys
from climatlas.sources.tables import read_table

# The atlas covers one state, selected by the two-digit prefix of the county code.
STATE_PREFIX = "48"
MASK_KEYS = ["grid", "lat", "lon"]


def parse_regions(features: DataFrame) -> DataFrame:
    """``(ord, fips, county, state, polygons)`` of every feature with a geometry."""
    props = F.col("properties")
    return (features.where(F.col("geometry").isNotNull())
            .select("ord", F.col("id").alias("fips"),
                    F.coalesce(props["NAME"], F.col("id")).alias("county"),
                    props["STATE"].alias("state"),
                    parse_polygons(F.col("geometry.type"), F.col("geometry.coordinates"))
                    .alias("polygons")))


def state_regions(features: DataFrame, prefix: str = STATE_PREFIX) -> DataFrame:
    """Features of one state, by the text prefix of their code."""
    return parse_regions(features.where(F.col("id").startswith(prefix)))


def first_names(regions: DataFrame) -> DataFrame:
    """``(fips, county)``: the name that the first feature of each code has."""
    return regions.groupBy("fips").agg(F.min_by("county", "ord").alias("county"))


def cell_mask(cells: DataFrame, regions: DataFrame) -> DataFrame:
    """``(grid, lat, lon, fips, county)`` for every cell; NULL where no county contains it."""
    return assign_regions(cells.select(*MASK_KEYS), regions, MASK_KEYS)


def scan_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """County outline features with code, name, state and parsed polygons, in file order."""
    return parse_regions(read_table(spark, data_dir, "county_features"))


def select_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state's county features with code and display name."""
    return (state_regions(read_table(spark, data_dir, "county_features"))
            .select("ord", "fips", "county"))


def county_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by two or more codes of one state (ambiguous in name-keyed files)."""
    regions = scan_regions(spark, data_dir).withColumn("state", F.substring("fips", 1, 2))
    grouped = regions.groupBy("state", "county").agg(
        F.array_sort(F.collect_set("fips")).alias("fips_list"))
    return (grouped.where(F.size("fips_list") >= 2)
            .select("state", "county", F.size("fips_list").cast("int").alias("n_codes"),
                    "fips_list"))


def region_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid cell with the state county that contains its centre, or NULL."""
    grid = read_table(spark, data_dir, "grid_daily")
    cells = grid_cell_table(valid_rows(spark, grid))
    regions = state_regions(read_table(spark, data_dir, "county_features"))
    return cell_mask(cells, regions)


def mask_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells contained by two or more features of any state, and the feature that wins."""
    grid = read_table(spark, data_dir, "grid_daily")
    cells = grid_cell_table(valid_rows(spark, grid)).select(*MASK_KEYS)
    regions = parse_regions(read_table(spark, data_dir, "county_features"))
    pairs = containing_pairs(cells, regions)
    grouped = pairs.groupBy(*MASK_KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("n_features"),
        F.array_sort(F.collect_list(F.struct("ord", "fips"))).alias("claims"),
        F.max_by("fips", "ord").alias("winner_fips"))
    return (grouped.where(F.col("n_features") >= 2)
            .select(*MASK_KEYS, "n_features",
                    F.transform("claims", lambda c: c["fips"]).alias("fips_list"),
                    "winner_fips"))


def county_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per county in the mask (and unassigned cells), with cells holding any value."""
    grid = read_table(spark, data_dir, "grid_daily")
    rows = valid_rows(spark, grid)
    mask = cell_mask(grid_cell_table(rows), state_regions(read_table(spark, data_dir,
                                                                     "county_features")))
    valued = (with_store_keys(clean_grid_values(rows).where(F.col("value").isNotNull())
                              .select("store", "lat", "lon").distinct())
              .select(*MASK_KEYS).distinct().withColumn("has_value", F.lit(True)))
    return (mask.join(valued, MASK_KEYS, "left")
            .groupBy("grid", "fips")
            .agg(F.first("county", ignorenulls=True).alias("county"),
                 F.count(F.lit(1)).alias("n_cells"),
                 F.count("has_value").alias("n_valid_cells"))
            .select("grid", "fips", "county", "n_cells", "n_valid_cells"))


# Reference SQL (DuckDB) for the queries above that need no polygon test.

SELECT_REGIONS_SQL = """
SELECT ord, id AS fips, coalesce(properties['NAME'], id) AS county
FROM county_features WHERE starts_with(id, '48') AND geometry IS NOT NULL
"""

COUNTY_NAME_CONFLICTS_SQL = """
SELECT state, county, CAST(count(DISTINCT fips) AS INTEGER) AS n_codes,
       list_sort(list(DISTINCT fips)) AS fips_list
FROM (SELECT substr(id, 1, 2) AS state, id AS fips, coalesce(properties['NAME'], id) AS county
      FROM county_features WHERE geometry IS NOT NULL)
GROUP BY state, county HAVING count(DISTINCT fips) >= 2
"""
