"""How the grid queries spread their work: names parsed once, rows shuffled once. All rows are made up."""

from climatlas.plans import county, grid
from climatlas.plans.grid import grid_duplicate_audit, store_catalog, with_store_keys
from tests.fixtures import FEATURE_SCHEMA, GRID_SCHEMA, box, feature, grid_rows, write_tables


def _plan(df, capsys, mode):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def test_store_names_are_parsed_once_each(spark, tmp_path, capsys):
    rows = grid_rows("tas/M_hist_r1_g", ["2000-01-01"], lambda t, r, c: 1.0) + grid_rows("tas/M_hist", ["2000-01-01"], lambda t, r, c: 1.0)
    folder = write_tables(spark, str(tmp_path), {"grid_daily": (rows, GRID_SCHEMA)})
    valid = store_catalog(spark.read.parquet(f"{folder}/grid_daily.parquet")).where("valid")
    optimized = _plan(valid, capsys, "extended").split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    above, below = optimized.split("Aggregate [store", 1)
    assert "split(" in above and "split(" not in below
    assert [r.store for r in valid.collect()] == ["tas/M_hist_r1_g"]


def test_a_row_splits_its_store_name_once(spark, tmp_path, capsys):
    rows = grid_rows("tas/M_hist_r1_g", ["2000-01-01"], lambda t, r, c: 1.0)
    folder = write_tables(spark, str(tmp_path), {"grid_daily": (rows, GRID_SCHEMA)})
    keyed = with_store_keys(spark.read.parquet(f"{folder}/grid_daily.parquet").select("store"))
    assert _plan(keyed, capsys, "simple").count("split(") == 1
    assert {tuple(r) for r in keyed.collect()} == {("tas/M_hist_r1_g", "M", "hist", "tas", "r1", "g")}


def test_audited_rows_are_shuffled_once(spark, tmp_path, capsys):
    rows = grid_rows("tas/M_hist_r1_g", ["2000-01-01"], lambda t, r, c: 1.0)
    folder = write_tables(spark, str(tmp_path), {"grid_daily": (rows + rows[:3], GRID_SCHEMA)})
    audit = grid_duplicate_audit(spark, folder)
    assert _plan(audit, capsys, "simple").count("Exchange hashpartitioning") == 2  # the rows, then one count for each store
    assert [tuple(r) for r in audit.collect()] == [("tas/M_hist_r1_g", 19, 16, 3, 0)]


def test_repeats_are_removed_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(grid, "ROWS_PER_TASK", 8)
    days = [f"2000-01-{d:02d}" for d in range(1, 9)]
    rows = grid_rows("tas/M_hist_r1_g", days, lambda t, r, c: 1.0)
    clean = grid.distinct_rows(spark.createDataFrame(rows + rows[:20], GRID_SCHEMA))
    assert clean.count() == len(rows)
    assert clean.rdd.getNumPartitions() > len(rows) // 8


def test_filters_on_keys_do_not_parse_names_in_every_row(spark, capsys):
    rows = spark.createDataFrame(grid_rows("tas/M_hist_r1_g", ["2000-01-01"], lambda t, r, c: 1.0), GRID_SCHEMA)
    for groups in (grid.cell_annual_means(grid.distinct_rows(rows)), grid.grid_cell_table(rows)):
        found = groups.where("grid = 'g'")
        optimized = _plan(found, capsys, "extended").split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
        assert "split(" not in optimized.split("Aggregate [store")[-1]
        assert found.count() == groups.count() == 16


def test_completeness_counts_time_steps_and_cells_without_copying_rows(spark, tmp_path, capsys):
    rows = grid_rows("tas/M_hist_r1_g", ["2000-01-01", "2000-01-02"], lambda t, r, c: None if r == c == 0 else 1.0)
    folder = write_tables(spark, str(tmp_path), {"grid_daily": (rows + rows[:3], GRID_SCHEMA)})
    report = grid.grid_completeness(spark, folder)
    assert "Expand" not in _plan(report, capsys, "simple")
    assert [tuple(r)[5:] for r in report.collect()] == [(2000, 2, 16, 30, 2)]


def test_daily_rows_find_their_county_without_parsing_names(spark, tmp_path, capsys):
    def store(name, value):
        return grid_rows(name, ["2000-01-01", "2000-01-02"], lambda t, r, c: value)

    # Two members of one dataset and another dataset; the county holds four of the sixteen cells.
    rows = store("tas/M_hist_r1_g", 1.0) + store("tas/M_hist_r2_g", 4.0) + store("tas/N_hist_r1_g", None)
    folder = write_tables(spark, str(tmp_path), {
        "grid_daily": (rows + rows[:5], GRID_SCHEMA),
        "county_features": ([feature(0, "48001", "A", "Polygon", [box(0, 0, 2, 2)])], FEATURE_SCHEMA)})
    plan = _plan(county.masked_clean_grid(spark, folder), capsys, "simple")
    assert "split(" not in plan and plan.count("REPARTITION") == 1
    assert sorted(tuple(r) for r in county.county_daily_series(spark, folder).collect()) == [
        (m, "hist", "tas", t, 2000, "48001", n, v)
        for m, n, v in (("M", 8, 2.5), ("N", 0, None)) for t in ("2000-01-01", "2000-01-02")]
