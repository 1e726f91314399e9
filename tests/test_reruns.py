"""A second run into the same tables gives what a fresh run over the same input would."""

import datetime as dt

import pytest

from climatlas.plans import county
from climatlas.plans.annual import read_annual_table, run_annual_ingest
from climatlas.plans.county import county_annual_plan, read_county_annual, run_county_annual_build
from climatlas.streaming.csv_stream import CsvStreamTables, csv_batch_handler, read_stream_long, read_stream_rejects
from tests.fixtures import FEATURE_SCHEMA, GRID_SCHEMA, box, csv_lines, feature, grid_rows
from tests.oracle import spark_rows

LINES = "path STRING, line_no INT, line STRING"
# Made-up annual files.
TAS, WIND, RAIN = "a/f1/A_hist_tas.csv", "a/f1/A_hist_sfcWind.csv", "a/f1/A_ssp370_pr.csv"


def _value(t, r, c):
    return 270.0 + int(t[:4]) % 100 + r * 0.5 + c


def _ingested(spark, folder, batches):
    for files in batches:
        run_annual_ingest(spark, spark.createDataFrame(csv_lines(files), LINES), f"{folder}/long", f"{folder}/rejects")
    long = {(r["variable"], r["year"]): r["value"] for r in read_annual_table(spark, f"{folder}/long").collect()}
    return long, {tuple(r) for r in spark.read.parquet(f"{folder}/rejects").select("path", "reason").collect()}


def test_a_file_read_again_replaces_its_rows_and_rejects(spark, tmp_path):
    first = {TAS: "year,X\n1990,280", WIND: "year,X\n1990,12d\n1991,3", RAIN: "year,X\n2040,7"}
    again = {TAS: "jahr,X\n1990,280", WIND: "year,X\n1990,2\n1991,3"}
    long, rejects = _ingested(spark, tmp_path, [first, again])
    assert long == {("sfcWind", 1990): 2.0, ("sfcWind", 1991): 3.0, ("pr", 2040): 7.0}
    assert rejects == {(TAS, "no year column")}


def test_batches_without_a_readable_file(spark, tmp_path):
    bad = {TAS: "jahr,X\n1990,280"}
    assert _ingested(spark, tmp_path, [bad, bad]) == ({}, {(TAS, "no year column")})
    long, rejects = _ingested(spark, tmp_path, [{TAS: "year,X\n1990,280"}, bad])
    assert long == {} and rejects == {(TAS, "no year column")}


def test_a_partition_that_loses_its_last_row_in_the_stream(spark, tmp_path):
    tables = CsvStreamTables(str(tmp_path))
    handle = csv_batch_handler(spark, tables)
    handle(spark.createDataFrame([(TAS, 1, "year,X"), (TAS, 2, "1990,280")], LINES), 0)
    assert read_stream_long(spark, tables).count() == 1
    handle(spark.createDataFrame([(TAS, 3, "1990,281")], LINES), 1)
    assert read_stream_long(spark, tables).count() == 0
    assert [tuple(r) for r in read_stream_rejects(spark, tables).collect()] == [(TAS, "repeated year")]


@pytest.fixture(scope="module")
def grids(spark):
    late = dt.datetime(2026, 2, 1)
    a, b = "tas/A_hist_r1_g1", "tas/B_hist_r1_g1"
    early = grid_rows(a, ["1990-01-01", "1990-07-01"], _value) + grid_rows(b, ["1990-01-01"], _value)
    rows = early + grid_rows(a, ["1991-01-01", "1989-01-01"], _value, loaded=late)
    return spark.createDataFrame(early, GRID_SCHEMA), spark.createDataFrame(rows, GRID_SCHEMA)


def _outlines(spark, *columns):
    return spark.createDataFrame([feature(i, f"4800{i}", f"County {i}", "Polygon", [box(w, 0, e, 4)])
                                  for i, (w, e) in enumerate(columns, 1)], FEATURE_SCHEMA)


def test_late_years_and_new_areas_reach_the_county_table(spark, grids, tmp_path):
    early, everything = grids
    runs = [(early, _outlines(spark, (0, 2))), (everything, _outlines(spark, (0, 2))),
            (everything, _outlines(spark, (0, 2), (2, 4))), (everything, _outlines(spark, (8, 9)))]
    for grid, outlines in runs:
        table = run_county_annual_build(spark, grid, outlines, str(tmp_path), stores_per_batch=1)
        assert spark_rows(read_county_annual(spark, table)) == spark_rows(county_annual_plan(spark, grid, outlines))


def test_unchanged_stores_are_not_built_again(spark, grids, tmp_path):
    early, everything = grids
    outlines = _outlines(spark, (0, 2))

    def files():
        table = run_county_annual_build(spark, grid, outlines, str(tmp_path))
        return {m: sorted(p.name for p in (tmp_path / "county_annual").glob(f"*/*/model={m}/part-*")) for m in "AB"}

    grid = early
    first = files()
    assert files() == first
    grid = everything
    assert files()["A"] != first["A"]


def test_daily_rows_are_read_once_for_all_batches(spark, grids, tmp_path, monkeypatch):
    """Also after a stop: the means that it left are committed as they are."""
    passes, outlines = [], _outlines(spark, (0, 2))
    monkeypatch.setattr(county, "distinct_rows", lambda rows, read=county.distinct_rows: passes.append(1) or read(rows))
    for stop in (1, None):
        table = run_county_annual_build(spark, grids[1], outlines, str(tmp_path), stores_per_batch=1, stop_after_batches=stop)
        models = {r.model for r in read_county_annual(spark, table).select("model").collect()}
        assert models == ({"A"} if stop else {"A", "B"}) and len(passes) == 1
    assert spark_rows(read_county_annual(spark, table)) == spark_rows(county_annual_plan(spark, grids[1], outlines))


def test_rows_changed_in_place_are_built_again(spark, tmp_path):
    """The same number of rows and the same landing time, but another value."""
    features = spark.createDataFrame([feature(1, "48001", "All", "Polygon", [box(0, 0, 4, 4)])], FEATURE_SCHEMA)
    for value in (280.0, 290.0):
        grid = spark.createDataFrame(grid_rows("tas/A_hist_r1_g", ["2000-01-01"], lambda t, r, c: value), GRID_SCHEMA)
        table = run_county_annual_build(spark, grid, features, str(tmp_path / "build"))
        assert [r.value for r in read_county_annual(spark, table).collect()] == [value]
