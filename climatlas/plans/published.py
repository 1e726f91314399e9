"""The county annual tables as they were published, with a mask rasterised over the grid's extent.

That mask tests a cell not at its centre but at its share of the distance between the outermost
centres, which moves the test points towards the middle of the grid by up to half a cell. Cells
at county borders then change sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.operators.raster import grid_extent, place_cells, rasterise
from climatlas.plans.county import COUNTY_ANNUAL_KEYS, check_name_conflicts, check_store_keys, county_means
from climatlas.plans.grid import CELL, cell_annual_means, distinct_rows, valid_rows
from climatlas.plans.regions import cell_mask, state_regions
from climatlas.session import new_work_dir
from climatlas.sources.tables import read_table

PUBLISHED_COLUMNS = [*COUNTY_ANNUAL_KEYS, "year", "fips", "county", "n_cells", "value", "centre_value"]


def published_mask(cells: DataFrame, regions: DataFrame) -> DataFrame:
    """``(grid, lat, lon, fips, county)`` by the rasterised outlines; NULL where there is no county."""
    placed = place_cells(cells.select(*CELL))
    return placed.join(rasterise(grid_extent(cells), regions), ["grid", "iy", "ix"], "left").select(*CELL, "fips", "county")


def mask_differences(published: DataFrame, centres: DataFrame) -> DataFrame:
    """Cells that the two masks give to different counties, with both codes."""
    both = published.select(*CELL, F.col("fips").alias("published_fips")).join(centres.select(*CELL, F.col("fips").alias("centre_fips")), CELL)
    return both.where(~F.col("published_fips").eqNullSafe(F.col("centre_fips")))


def run_published_build(spark: SparkSession, grid: DataFrame, features: DataFrame, out_dir: str) -> DataFrame:
    """County annual means by the published mask, beside those by cell centres.

    Writes the cells that change sides to ``<out_dir>/mask_differences``. The raw rows are
    reduced to cell means once, for both masks.
    """
    check_store_keys(grid)
    regions = state_regions(features)
    check_name_conflicts(regions)
    means = cell_annual_means(distinct_rows(valid_rows(spark, grid)))
    means.write.parquet(f"{out_dir}/cell_means")
    means = spark.read.schema(means.schema).parquet(f"{out_dir}/cell_means")
    cells = means.select(*CELL).distinct()
    masks = {}
    for name, mask in (("published", published_mask(cells, regions)), ("centres", cell_mask(cells, regions))):
        mask.write.parquet(f"{out_dir}/mask_{name}")
        masks[name] = spark.read.schema(mask.schema).parquet(f"{out_dir}/mask_{name}")
    mask_differences(masks["published"], masks["centres"]).write.parquet(f"{out_dir}/mask_differences")

    keys = [*COUNTY_ANNUAL_KEYS, "grid"]
    sizes = masks["published"].where("fips IS NOT NULL").groupBy("grid", "fips").agg(F.count("*").alias("n_cells"))
    centre = county_means(means, masks["centres"], keys).select(*keys, "year", "fips", F.col("value").alias("centre_value"))
    return (county_means(means, masks["published"], keys).join(sizes, ["grid", "fips"])
            .join(centre, [*keys, "year", "fips"], "left").select(*PUBLISHED_COLUMNS))


def published_county_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published county annual values of every store, and what the cell centres give instead."""
    return run_published_build(spark, read_table(spark, data_dir, "grid_daily"), read_table(spark, data_dir, "county_features"),
                               new_work_dir(spark, "published"))
