"""Small inputs where each likely mistake gives a different number."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from climatlas.functions.units import clean_grid_value, to_display_units, year_of_time
from climatlas.plans import maps, series
from climatlas.plans.annual import load_annual
from climatlas.plans.county import county_annual_from
from climatlas.plans.grid import clean_grid
from climatlas.plans.regions import cell_mask, state_regions
from climatlas.sources.tables import read_table
from tests.fixtures import (FEATURE_SCHEMA, GRID_SCHEMA, box, csv_lines, feature, grid_rows,
                            lookups, write_tables)

# Made-up annual files: model A has both files overlapping in 2013-2014, B orders its
# columns differently and has no future file, C has no history and an uncoded county,
# D is not an ensemble member.
RAGGED = {
    "atlas/f1/A_hist_sfcWind.csv": "year,Hardin,San Jacinto\n1979,100,100\n1980,2,4\n2013,,6\n2014,4,8",
    "atlas/f1/A_ssp370_sfcWind.csv": "year,Hardin,San Jacinto\n2013,50,50\n2014,60,60\n2035,6,10\n2065,8,\n2066,99,99",
    "atlas/f1/B_hist_sfcWind.csv": "year,San Jacinto,Hardin\n1980,13,9",
    "atlas/f1/C_ssp370_sfcWind.csv": "year,Hardin,Nowhere\n2035,13,1",
    "atlas/f1/D_ssp370_sfcWind.csv": "year,Hardin\n2035,1000",
}
CODES = [("Hardin", "48199"), ("San Jacinto", "48407"), ("Harris", "48201")]


@pytest.fixture(scope="module")
def ragged_dir(spark):
    folder = tempfile.mkdtemp(prefix="ragged-")
    tables = lookups(["A", "B", "C"], CODES)
    tables["annual_lines"] = (csv_lines(RAGGED), "path STRING, line_no INT, line STRING")
    return write_tables(spark, folder, tables)


def _by(rows, key, value="value"):
    return {r[key]: r[value] for r in rows}


def test_ensemble_map(spark, ragged_dir):
    long = load_annual(spark, ragged_dir)
    codes = read_table(spark, ragged_dir, "county_codes")
    rows = maps.ensemble_period_map(long, codes, ["A", "B", "C"], "sfcWind", "ssp370",
                                    2035, 2065).collect()
    assert _by(rows, "county") == {"Hardin": 10.0, "San Jacinto": 10.0}


def test_single_model_maps(spark, ragged_dir):
    long = load_annual(spark, ragged_dir)
    a = maps.model_period_map(long, "sfcWind", "ssp370", 2035, 2065, ["A"]).collect()
    assert _by(a, "county") == {"Hardin": 7.0, "San Jacinto": 10.0}
    b = maps.model_period_map(long, "sfcWind", "ssp370", 2035, 2065, ["B"]).collect()
    assert b == []


def test_splice_keeps_history_even_when_missing(spark, ragged_dir):
    rows = (series.model_series(spark, ragged_dir)
            .where((F.col("model") == "A") & (F.col("county") == "Hardin")
                   & (F.col("scenario") == "ssp370")).collect())
    assert _by(rows, "year") == {1979: 100, 1980: 2, 2013: None, 2014: 4, 2035: 6, 2065: 8,
                                 2066: 99}


def test_ensemble_series(spark, ragged_dir):
    ens = series.ensemble_annual_mean(spark, ragged_dir).where(F.col("scenario") == "ssp370")
    hardin = _by(ens.where(F.col("county") == "Hardin").collect(), "year")
    assert hardin == {1979: 100, 1980: 5.5, 2013: None, 2014: 4, 2035: 9.5, 2065: 8, 2066: 99}
    overall = _by(ens.where(F.col("county").isNull()).collect(), "year")
    assert overall == {1979: 100, 1980: 7, 2013: 6, 2014: 6, 2035: 7.5, 2065: 8, 2066: 99}


def test_baselines(spark, ragged_dir):
    base = series.baseline_means(spark, ragged_dir).where(F.col("scenario") == "ssp370").collect()
    got = {r["county"]: r["baseline"] for r in base}
    assert got["Hardin"] == pytest.approx(6.0)
    assert got[None] == pytest.approx(8.0)


# Made-up 4 x 4 grid and outlines: a county with a hole, an unnamed two-part county that
# wins an overlap, and a feature of another state covering everything.
FEATURES = [
    feature(0, "48199", "Hardin", "Polygon", [box(0, 0, 3, 3), box(1, 1, 2, 2)]),
    feature(1, "48245", None, "MultiPolygon", [[box(2, 0, 4, 1)], [box(3, 3, 4, 4)]]),
    feature(2, "22019", "Calcasieu", "Polygon", [box(0, 0, 4, 4)]),
]


def _county_values(spark, mirrored: bool, prefix: str):
    rows = grid_rows("tas/M_hist_r1_g", ["2000-01-01"], lambda t, r, c: float(4 * r + c),
                     mirrored=mirrored)
    grid = spark.createDataFrame(rows, GRID_SCHEMA)
    features = spark.createDataFrame(FEATURES, FEATURE_SCHEMA)
    clean = clean_grid(spark, grid)
    mask = cell_mask(clean.select("grid", "lat", "lon").distinct(), state_regions(features, prefix))
    counts = {r["fips"]: r["n"] for r in mask.groupBy("fips").agg(F.count("*").alias("n")).collect()}
    values = {r["fips"]: r["value"] for r in county_annual_from(clean, mask).collect()}
    return counts, values


@pytest.mark.parametrize("mirrored", [False, True])
def test_grid_mask_holes_overlaps_and_direction(spark, mirrored):
    counts, values = _county_values(spark, mirrored, "48")
    assert counts == {"48199": 7, "48245": 3, None: 6}
    assert values["48199"] == pytest.approx(38 / 7)
    assert values["48245"] == pytest.approx(20 / 3)


def test_every_cell_assigned_keeps_the_county(spark):
    counts, values = _county_values(spark, False, "22")
    assert counts == {"22019": 16}
    assert values == {"22019": pytest.approx(7.5)}


def test_days_then_cells(spark):
    # One county, one year: cell 1 has days 1 and 3, cell 2 has days 8 and NaN.
    rows = [("tas/M_hist_r1_g", "2000-01-01", 0, 0, 0.5, 0.5, 1.0, None),
            ("tas/M_hist_r1_g", "2000-01-02", 0, 0, 0.5, 0.5, 3.0, None),
            ("tas/M_hist_r1_g", "2000-01-01", 0, 1, 0.5, 1.5, 8.0, None),
            ("tas/M_hist_r1_g", "2000-01-02", 0, 1, 0.5, 1.5, float("nan"), None)]
    grid = spark.createDataFrame(rows, GRID_SCHEMA)
    features = spark.createDataFrame([feature(0, "48001", "Only", "Polygon", [box(0, 0, 2, 1)])],
                                     FEATURE_SCHEMA)
    clean = clean_grid(spark, grid)
    mask = cell_mask(clean.select("grid", "lat", "lon").distinct(), state_regions(features))
    (row,) = county_annual_from(clean, mask).collect()
    assert row["value"] == pytest.approx(5.0)


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [("tas", 273.15), ("tasmax", 300.0), ("hurs", 0.5), ("huss", 0.012), ("tas", None)],
        "variable STRING, value DOUBLE")
    got = [r[0] for r in df.select(to_display_units("value", "variable")).collect()]
    assert got[0] == pytest.approx(32.0, abs=1e-9)
    assert got[1] == pytest.approx(80.33, abs=1e-9)
    assert got[2] == pytest.approx(50.0) and got[3] == pytest.approx(0.012) and got[4] is None
    t = spark.createDataFrame([("2000-02-30 12:00:00",), ("1999-12-31",)], "time STRING")
    assert [r[0] for r in t.select(year_of_time("time")).collect()] == [2000, 1999]
    v = spark.createDataFrame([(1.0e20,), (float("nan"),), (None,), (2.5,)], "value DOUBLE")
    cleaned = [r[0] for r in v.select(clean_grid_value("value")).collect()]
    assert cleaned[:3] == [None, None, None] and cleaned[3] == 2.5
    assert not math.isnan(cleaned[3])


def test_malformed_store_names_never_fail_parsing(spark):
    # Made-up store names, several of them malformed on purpose.
    from climatlas.plans.grid import store_catalog, with_store_keys
    names = ["tas/A_hist_r1_g", "tas/A", "noslash", "tas/A_hist_r1", "/A_b_c_d", "tas/A__r1_g", "tas/A_b_c_d_e"]
    df = spark.createDataFrame([(n,) for n in names], "store STRING")
    got = {r.store: r.valid for r in store_catalog(df).collect()}
    assert got == {"tas/A_hist_r1_g": True, "tas/A": False, "noslash": False, "tas/A_hist_r1": False,
                   "/A_b_c_d": False, "tas/A__r1_g": False, "tas/A_b_c_d_e": False}
    assert len(with_store_keys(df).collect()) == len(names)
