"""Reading an area of the grid stored by place."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from climatlas.plans.extracts import GRID_AREA_EXTRACT_SQL, grid_area_extract, morton_code, read_area, write_by_place
from climatlas.plans.grid import load_clean_grid
from tests.oracle import assert_same, duck_connection, plan_text


def test_matches_reference_sql(spark, data_dir):
    assert_same(grid_area_extract(spark, data_dir), duck_connection(data_dir), GRID_AREA_EXTRACT_SQL)


def test_bits_take_turns(spark):
    row = spark.createDataFrame([(-90.0 + 5 / 200 + 1e-9, -180.0 + 3 / 200 + 1e-9)], "lat double, lon double").select(
        morton_code(F.col("lat"), F.col("lon")).alias("m")).first()
    assert row.m == 0b100111


def test_most_row_groups_are_passed_over(spark, data_root, tmp_path):
    path = str(tmp_path / "grid")
    clean = load_clean_grid(spark, f"{data_root}/sf0.01")
    write_by_place(clean, path, row_group_bytes=20_000)
    lats, lons = ([r[0] for r in clean.select(c).distinct().orderBy(c).collect()] for c in ("lat", "lon"))
    area = lats[1], lats[2], lons[1], lons[2]
    found = read_area(spark, path, *area, 2000, 2050)
    assert "GreaterThanOrEqual(lat" in plan_text(found)
    plain = clean.where(F.col("lat").between(*area[:2]) & F.col("lon").between(*area[2:]) & F.col("year").between(2000, 2050))
    assert found.count() == plain.count() > 0 and found.exceptAll(plain.select(found.columns)).isEmpty()
    groups = read = 0
    for name in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        for g in range(meta.num_row_groups):
            limits = {c.path_in_schema: c.statistics for c in map(meta.row_group(g).column, range(meta.num_columns))}
            groups += 1
            read += all(limits[c].max >= a and limits[c].min <= b for c, a, b in (("lat", *area[:2]), ("lon", *area[2:]), ("year", 2000, 2050)))
    assert groups >= 20 and read <= 0.25 * groups
