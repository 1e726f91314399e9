"""Plan shape of the main queries, and properties every result must have."""

import os

import pytest
from pyspark.sql import functions as F

from climatlas.plans import annual, county, grid, maps, series
from climatlas.plans.annual import load_annual
from climatlas.sources.tables import read_members, read_table
from tests.oracle import plan_text

PYTHON_STAGES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                 "PythonUDF")


@pytest.mark.parametrize("query", [
    maps.county_period_map, maps.atlas_map_layers, series.county_time_series,
    series.ensemble_annual_mean, annual.ingest_annual_csvs, grid.cell_annual_mean,
    county.grid_county_period_map, county.approx_daily_quantiles,
])
def test_no_python_stage(spark, data_root, query):
    plan = plan_text(query(spark, os.path.join(data_root, "sf0.001")))
    assert not any(stage in plan for stage in PYTHON_STAGES)


def test_grid_scan_reads_only_needed_columns_and_valid_stores(spark, data_root):
    plan = plan_text(grid.cell_annual_mean(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<store:string,time:string,lat:double,lon:double,value:double>" in plan
    assert "PushedFilters: [In(store" in plan or "PushedFilters: [IsNotNull(store), In(store" in plan


def test_member_filter_is_pushed_to_the_scan(spark, data_root):
    plan = plan_text(maps.period_map_from_long_table(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [In(model" in plan or "In(model," in plan


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def test_ensemble_of_one_equals_the_model(spark, sf001):
    long = load_annual(spark, sf001)
    codes = read_table(spark, sf001, "county_codes")
    model = read_members(spark, sf001)[0]
    one = {r.fips: r.value for r in maps.ensemble_period_map(long, codes, [model]).collect()}
    alone = {r.fips: r.value for r in maps.period_map(long, codes, [model], model=model).collect()}
    assert one == alone


def test_ensemble_lies_between_its_members(spark, sf001):
    spread = maps.model_spread_map(spark, sf001)
    ens = maps.ensemble_period_mean(spark, sf001)
    joined = spread.join(ens, ["folder", "scenario", "variable", "period", "county"]).collect()
    assert joined
    for r in joined:
        assert r.min_value - 1e-9 <= r.value <= r.max_value + 1e-9


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in county.grid_county_period_map(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in county.grid_county_period_map(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [x[:3] for x in a] == [x[:3] for x in b]
    for x, y in zip(a, b):
        assert x[3] == pytest.approx(y[3], rel=1e-12)


def test_each_cell_has_at_most_one_county(spark, sf001):
    from climatlas.plans.regions import region_mask
    mask = region_mask(spark, sf001)
    assert mask.count() == mask.select("grid", "lat", "lon").distinct().count()
    assert mask.where(F.col("fips").isNotNull() & ~F.col("fips").startswith("48")).count() == 0


def test_grid_layers_contain_the_grid_default_map(spark, sf001):
    layers = county.grid_atlas_map_layers(spark, sf001).where(
        (F.col("variable") == "tas") & (F.col("scenario") == "ssp370") & (F.col("period") == "2035-2065"))
    got = {r.fips: (r.county, r.n_models, r.value) for r in layers.collect()}
    want = {r.fips: (r.county, r.n_models, r.value) for r in county.grid_county_period_map(spark, sf001).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][:2] == want[k][:2]
        assert got[k][2] == pytest.approx(want[k][2], rel=1e-12)
    labels = county.grid_atlas_map_layers(spark, sf001).select("variable_label", "period_label").distinct().collect()
    assert all(r.variable_label and r.period_label for r in labels)
