"""The nightly refresh writes the same rows the individual queries compute."""

import os

from climatlas.plans import annual, maps, series
from climatlas.plans.county import load_county_annual
from climatlas.plans.refresh import run_atlas_refresh
from tests.oracle import spark_rows


def test_refresh_tables_equal_queries(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    summary = {r["table"]: r for r in run_atlas_refresh(spark, data_dir, str(tmp_path)).collect()}

    def read(name, cols):
        return spark.read.parquet(summary[name]["path"]).select(*cols)

    layers = maps.atlas_map_layers(spark, data_dir)
    assert spark_rows(read("map_layers", layers.columns)) == spark_rows(layers)
    ms = series.model_series(spark, data_dir)
    assert spark_rows(read("model_series", ms.columns)) == spark_rows(ms)
    ens = series.ensemble_annual_mean(spark, data_dir)
    assert spark_rows(read("ensemble_series", ens.columns)) == spark_rows(ens)
    base = series.baseline_means(spark, data_dir)
    assert spark_rows(read("baselines", base.columns)) == spark_rows(base)
    long = annual.load_annual(spark, data_dir)
    assert spark_rows(read("county_annual_csv", long.columns)) == spark_rows(long)
    grid = load_county_annual(spark, data_dir)
    assert spark_rows(read("county_annual_grid", grid.columns)) == spark_rows(grid)
    rejects = annual.annual_csv_rejects(spark, data_dir)
    assert summary["annual_rejects"]["n_rows"] == rejects.count()


def test_refresh_twice_is_stable(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    first = {r["table"]: r["n_rows"] for r in run_atlas_refresh(spark, data_dir, str(tmp_path)).collect()}
    second = {r["table"]: r["n_rows"] for r in run_atlas_refresh(spark, data_dir, str(tmp_path)).collect()}
    assert first == second
