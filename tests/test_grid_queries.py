"""Queries from the daily grids to counties, on a 4 x 4 grid with answers worked by hand."""

import pytest

from climatlas.plans import county, regions
from tests.fixtures import FEATURE_SCHEMA, GRID_SCHEMA, box, csv_lines, feature, grid_rows, lookups, write_tables
from tests.oracle import plan_text

# Made-up stores in kelvin. West is columns 0 and 1, East is column 2; column 3 has no county.
STORES = {
    "tas/A_hist_r1_g1": {"1990-01-01": 280.0, "1990-01-02": 282.0, "1990-07-01": 300.0, "2014-01-01": 290.0},
    "tas/A_ssp370_r1_g1": {"2014-01-01": 999.0, "2040-01-01": 300.0},
    "tas/B_hist_r1_g1": {"1990-01-01": 284.0},
    "tas/C_hist_r1_g1": {"1990-01-01": 270.0},
    "tas/A_ssp126_r1_g1": {"2040-01-01": 310.0},
}


def fahrenheit(kelvin):
    return pytest.approx((kelvin - 273.15) * 1.8 + 32)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = lookups(["A", "B"], [("West", "48001"), ("East", "48002")])
    rows = []
    for store, steps in STORES.items():  # a column further east is one kelvin warmer
        rows += grid_rows(store, list(steps), lambda t, r, c: steps[t] + c)
    tables["grid_daily"] = (rows + rows[:5], GRID_SCHEMA)
    tables["county_features"] = ([feature(1, "48001", "West", "Polygon", [box(0, 0, 2, 4)]),
                                  feature(2, "48002", "East", "Polygon", [box(2, 0, 3, 4)])], FEATURE_SCHEMA)
    observed = [("1990-01-01", r + 0.5, c + 0.5, 281.0 + c) for r in range(4) for c in range(4)]
    observed += [observed[0], ("1990-07-01", 0.5, 0.5, float("nan")), ("2020-07-01", 0.5, 0.5, 1.0)]
    tables["observed_daily"] = (observed, "time STRING, lat DOUBLE, lon DOUBLE, tas DOUBLE")
    tables["annual_lines"] = (csv_lines({"a/f1/A_hist_tas.csv": "year,East,West\n1990,290,280"}),
                              "path STRING, line_no INT, line STRING")
    return write_tables(spark, str(tmp_path_factory.mktemp("grid")), tables)


def test_county_cell_counts(spark, folder):
    counts = {r["fips"]: r["n_cells"] for r in regions.county_cell_counts(spark, folder).collect()}
    assert counts["48001"] == 8 and counts["48002"] == 4


def test_county_daily_series(spark, folder):
    rows = {(r["model"], r["scenario"], r["time"], r["fips"]): (r["n_cells"], r["value"])
            for r in county.county_daily_series(spark, folder).collect()}
    assert len(rows) == 2 * sum(map(len, STORES.values()))
    assert rows["A", "hist", "1990-01-02", "48001"] == (8, pytest.approx(282.5))


def test_grid_map_reads_only_its_stores(spark, folder):
    result = county.grid_county_period_map(spark, folder)
    assert {r["fips"]: r["value"] for r in result.collect()} == {"48001": fahrenheit(300.5), "48002": fahrenheit(302)}
    plan = plan_text(result)
    assert "tas/A_ssp370_r1_g1" in plan and "hist_r1_g1" not in plan and "ssp126" not in plan


def test_charts_from_the_grid(spark, folder):
    rows = {(r["fips"], r["model"], r["year"]): r for r in
            county.grid_county_time_series_by_county(spark, folder).collect()}
    assert len(rows) == 2 * (51 + 1 + 51)  # A and the ensemble have 1990 to 2040, B one year
    assert rows["48002", "A", 2014]["value"] == fahrenheit(292)  # history wins over the scenario
    assert rows["48002", None, 1990]["n_models"] == 2
    a_1990 = (282 + 284 + 302) / 3
    assert rows["48002", None, 1990]["value"] == fahrenheit((a_1990 + 286) / 2)
    assert rows["48002", "B", 1990]["baseline"] == fahrenheit(((a_1990 + 292) / 2 + 286) / 2)
    whole = {(r["model"], r["year"]): r["value"] for r in county.grid_county_time_series(spark, folder).collect()}
    assert whole["B", 1990] == fahrenheit((284.5 + 286) / 2)


def test_grid_against_annual_files(spark, folder):
    rows = {r["county"]: r["diff"] for r in county.grid_vs_csv_check(spark, folder).collect()}
    mean = (280 + 282 + 300) / 3
    assert rows == {"East": pytest.approx(290 - mean - 2), "West": pytest.approx(280 - mean - 0.5)}


def test_labelled_layers_from_the_grid(spark, folder):
    rows = {(r["scenario"], r["period"], r["fips"]): r for r in county.grid_atlas_map_layers(spark, folder).collect()}
    assert rows["ssp126", "2035-2065", "48002"]["value"] == fahrenheit(312)
    assert rows["hist", "1985-2015", "48001"]["n_models"] == 2


def test_monthly_normals(spark, folder):
    rows = {(r["scenario"], r["fips"], r["month"]): (r["n_models"], r["value"])
            for r in county.county_monthly_normals(spark, folder).collect()}
    assert rows["hist", "48001", 7] == (1, fahrenheit(300.5))
    # January of A: 281 in 1990 and 290 in 2014; the mean with B counts each model once.
    assert rows["hist", "48002", 1] == (2, fahrenheit(((283 + 292) / 2 + 286) / 2))
    assert len(rows) == 2 * 4


def test_model_skill(spark, folder):
    rows = [tuple(r) for r in county.model_skill_ranking(spark, folder).collect()]
    # January of A is 284 on average, as for B: the name decides.
    assert sorted(rows) == [(1, "A", "r1", "g1", 16, pytest.approx(3.0), pytest.approx(3.0)),
                            (2, "B", "r1", "g1", 16, pytest.approx(3.0), pytest.approx(3.0)),
                            (3, "C", "r1", "g1", 16, pytest.approx(-11.0), pytest.approx(11.0))]
