"""Operators used by the queries, on small made-up frames."""

import pytest

from climatlas.operators.spatial import grid_sample_points
from climatlas.operators.wide import align_models
from climatlas.plans import maps, series
from climatlas.plans.annual import load_annual
from climatlas.sources.annual_csv import UnreadableFiles, read_annual
from climatlas.sources.tables import read_table
from tests.fixtures import csv_lines, lookups, write_tables

LONG = "folder STRING, model STRING, scenario STRING, variable STRING, year INT, county STRING, value DOUBLE"


def test_align_models(spark):
    df = spark.createDataFrame([(2000, "A", 1.0), (2000, "B", 2.0), (2001, "A", 3.0)],
                               "year INT, model STRING, value DOUBLE")
    rows = align_models(df, "year", ["A", "B", "C"]).orderBy("year").collect()
    assert [tuple(r) for r in rows] == [(2000, 1.0, 2.0, None), (2001, 3.0, None, None)]


def test_sample_points(spark):
    # Rows stored south-first: iy 0 is the southern row.
    cells = spark.createDataFrame([("g", 0, 0, 0.5, 0.5), ("g", 1, 0, 1.5, 0.5),
                                   ("g", 0, 1, 0.5, 1.5), ("g", 1, 1, 1.5, 1.5)],
                                  "grid STRING, iy INT, ix INT, lat DOUBLE, lon DOUBLE")
    centre = {(r.iy, r.ix): (r.x, r.y) for r in grid_sample_points(cells).collect()}
    assert centre[(0, 0)] == (0.5, 0.5)
    extent = {(r.iy, r.ix): (r.x, r.y) for r in grid_sample_points(cells, "extent").collect()}
    # The extent layout puts row 0 in the north: the mirrored point of a south-first store.
    assert extent[(0, 0)] == (pytest.approx(0.75), pytest.approx(1.25))


FILES = {  # made-up files: one good, one with a bad cell
    "atlas/f/A_ssp370_tas.csv": "year,Hardin\n2035,280\n2036,282",
    "atlas/f/B_ssp370_tas.csv": "year,Hardin\n2035,oops",
}


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    tables = lookups(["A", "B"], [("Hardin", "48199")])
    tables["annual_lines"] = (csv_lines(FILES), "path STRING, line_no INT, line STRING")
    return write_tables(spark, str(tmp_path_factory.mktemp("small")), tables)


def test_strict_reading(spark, small_dir):
    lines = read_table(spark, small_dir, "annual_lines")
    long, rejects = read_annual(lines)
    assert [tuple(r) for r in rejects.collect()] == [("atlas/f/B_ssp370_tas.csv", "bad cell")]
    with pytest.raises(UnreadableFiles):
        read_annual(lines, strict=True)


def test_period_map_single_model_and_strict(spark, small_dir):
    long = load_annual(spark, small_dir)
    codes = read_table(spark, small_dir, "county_codes")
    a = maps.period_map(long, codes, ["A", "B"], model="A").collect()
    assert [(r.fips, r.n_models, round(r.value, 6)) for r in a] == [
        ("48199", 1, round((281 - 273.15) * 1.8 + 32, 6))]
    ens = maps.period_map(long, codes, ["A", "B"]).collect()
    assert [(r.n_models, round(r.value, 6)) for r in ens] == [(1, round((281 - 273.15) * 1.8 + 32, 6))]
    with pytest.raises(maps.NoData):
        maps.period_map(long, codes, ["A", "B"], variable="hurs", strict=True)


def test_time_series_one_county(spark, small_dir):
    long = load_annual(spark, small_dir)
    rows = series.time_series(long, ["A", "B"], county="Hardin").collect()
    kinds = sorted((r.kind, r.model, r.year) for r in rows)
    assert kinds == [("ensemble", None, 2035), ("ensemble", None, 2036),
                     ("model", "A", 2035), ("model", "A", 2036), ("model", "B", 2035)]
    with pytest.raises(LookupError):
        series.time_series(long, ["A", "B"], county="Nowhere", strict=True)


def test_annual_cells_and_years_that_are_no_numbers(spark):
    # Made-up file: cells that only resemble numbers, and two different unreadable years.
    path = "atlas/a/M_hist_tas.csv"
    rows = ["year,X,Y,Z", "2000,12d, nan,1.5", "20x1,1,2,3", "20x2,4,5,6", "2002,Infinity,-2e1,.5"]
    lines = spark.createDataFrame([(path, i + 1, r) for i, r in enumerate(rows)], "path STRING, line_no INT, line STRING")
    long, rejects = read_annual(lines)
    assert {(r.year, r.county): r.value for r in long.collect()} == {
        (2000, "X"): None, (2000, "Y"): None, (2000, "Z"): 1.5, (2002, "X"): None, (2002, "Y"): -20.0, (2002, "Z"): 0.5}
    assert [r.reason for r in rejects.collect()] == ["bad cell"]
