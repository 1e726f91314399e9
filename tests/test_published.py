"""The rasterised mask against the point test, on made-up outlines and on the tables."""

import random

from pyspark.sql import functions as F

from climatlas.operators.raster import grid_extent, place_cells, rasterise
from climatlas.operators.spatial import assign_regions, grid_sample_points
from climatlas.plans.county import load_county_annual
from climatlas.plans.published import PUBLISHED_COLUMNS, mask_differences, published_mask, run_published_build
from climatlas.plans.regions import cell_mask, state_regions
from tests.fixtures import FEATURE_SCHEMA, GRID_SCHEMA, box, feature, grid_rows


def at_sample_points(cells, regions):
    """The mask by the point test, at the places that the extent gives."""
    points = grid_sample_points(place_cells(cells), "extent").select("grid", "iy", "ix", F.col("y").alias("lat"), F.col("x").alias("lon"))
    return assign_regions(points, regions, ["grid", "iy", "ix", "lat", "lon"]).select("grid", "iy", "ix", "fips", "county")


def test_rasterised_outlines_equal_the_point_test(spark):
    """Holes, islands, overlaps, slanted and very long outlines, a grid with gaps and one with a single row."""
    draw = random.Random(8)
    star = [[5 + (3 if k % 2 else 1.5 + draw.random()) * x, 5 + 3 * y * draw.random()]
            for k, (x, y) in enumerate([(1, 0), (0.7, 0.7), (0, 1), (-0.7, 0.7), (-1, 0), (-0.7, -0.7), (0, -1), (0.7, -0.7)])]
    comb = [[k / 50, 8 + (k % 2)] for k in range(500)] + [[10, 7], [0, 7]]
    features = [
        feature(1, "48001", "Holed", "Polygon", [box(1, 1, 9, 9), box(3, 3, 5, 6), box(8.5, 2, 11, 3)]),
        feature(2, "48002", "Star", "Polygon", [[*star, star[0]]]),
        feature(3, "48003", "Islands", "MultiPolygon", [[box(0, 0, 2, 2)], [box(6.2, 1.1, 7.7, 2.3), box(6.5, 1.3, 7, 2)]]),
        feature(4, "48004", "Comb", "Polygon", [comb]),
        feature(5, "22001", "Other state", "Polygon", [box(0, 0, 10, 10)]),
        feature(6, "48005", "Elsewhere", "Polygon", [box(50, 50, 60, 60)])]
    cells = [("g1", i * 0.27, j * 0.31) for i in range(38) for j in range(33) if draw.random() < 0.9]
    cells += [("g2", 4.4, j * 0.5) for j in range(20)] + [("g3", 4.5, 4.5)]
    cells = spark.createDataFrame(cells, "grid string, lat double, lon double")
    regions = state_regions(spark.createDataFrame(features, FEATURE_SCHEMA))
    points = at_sample_points(cells, regions).where("fips IS NOT NULL").collect()
    filled = rasterise(grid_extent(cells), regions).join(place_cells(cells), ["grid", "iy", "ix"], "left_semi").collect()
    assert len(points) > 300 and {r.fips for r in points} == {"48001", "48002", "48003", "48004"}
    assert sorted(map(str, filled)) == sorted(map(str, points))


def test_published_mask_of_the_tables(spark, data_root):
    grid, features = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("grid_daily", "county_features"))
    cells = grid.selectExpr("substring_index(store, '_', -1) AS grid", "lat", "lon").distinct().cache()
    regions = state_regions(features)
    found = published_mask(cells, regions)
    points = place_cells(cells).join(at_sample_points(cells, regions), ["grid", "iy", "ix"]).select(found.columns)
    assert found.count() == cells.count() and found.exceptAll(points).isEmpty()
    moved = mask_differences(found, cell_mask(cells, regions)).collect()
    assert moved and all(r.published_fips != r.centre_fips for r in moved)


def test_both_masks_side_by_side(spark, tmp_path):
    """Four columns, tested at 0.875, 1.625, 2.375 and 3.125 instead of their centres 0.5, 1.5, 2.5 and 3.5."""
    rows = grid_rows("tas/M_hist_r1_g", ["2000-01-01", "2001-01-01"], lambda t, r, c: float(c) if t < "2001" else None, mirrored=True)
    features = [feature(1, "48001", "West", "Polygon", [box(0, 0, 2.2, 4)]), feature(2, "48002", "East", "Polygon", [box(2.2, 0, 4, 4)])]
    found = run_published_build(spark, spark.createDataFrame(rows, GRID_SCHEMA), spark.createDataFrame(features, FEATURE_SCHEMA), str(tmp_path / "out"))
    assert found.columns == PUBLISHED_COLUMNS
    assert {(r.fips, r.year): (r.n_cells, r.value, r.centre_value) for r in found.collect()} == {
        ("48001", 2000): (8, 0.5, 0.5), ("48001", 2001): (8, None, None), ("48002", 2000): (8, 2.5, 2.5), ("48002", 2001): (8, None, None)}
    features[0], features[1] = (feature(1, "48001", "West", "Polygon", [box(0, 0, 2.45, 4)]), feature(2, "48002", "East", "Polygon", [box(2.45, 0, 4, 4)]))
    found = run_published_build(spark, spark.createDataFrame(rows, GRID_SCHEMA), spark.createDataFrame(features, FEATURE_SCHEMA), str(tmp_path / "moved"))
    assert {r.fips: (r.n_cells, r.value, r.centre_value) for r in found.where("year = 2000").collect()} == {"48001": (12, 1.0, 0.5), "48002": (4, 3.0, 2.5)}
    moved = spark.read.parquet(str(tmp_path / "moved" / "mask_differences")).collect()
    assert {(r.lon, r.centre_fips, r.published_fips) for r in moved} == {(2.5, "48002", "48001")} and len(moved) == 4


def test_centre_values_are_those_of_the_county_build(spark, data_root, tmp_path):
    grid, features = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("grid_daily", "county_features"))
    found = run_published_build(spark, grid, features, str(tmp_path / "out")).cache()
    built = {(r.model, r.scenario, r.variable, r.year, r.fips): r.value for r in load_county_annual(spark, f"{data_root}/sf0.001").collect()}
    assert found.count() > 0
    for r in found.collect():
        expected = built.get((r.model, r.scenario, r.variable, r.year, r.fips))
        assert (r.centre_value is None) == (expected is None) and (expected is None or abs(r.centre_value - expected) < 1e-9 * abs(expected))
