"""Grid queries against their reference SQL, on every test table set."""

import pytest

from climatlas.plans import grid
from tests.oracle import assert_same, duck_connection

CASES = [
    (grid.scan_grid, grid.SCAN_GRID_SQL),
    (grid.grid_store_rejects, grid.GRID_STORE_REJECTS_SQL),
    (grid.grid_completeness, grid.GRID_COMPLETENESS_SQL),
    (grid.grid_duplicate_audit, grid.GRID_DUPLICATE_AUDIT_SQL),
    (grid.store_calendars, grid.STORE_CALENDARS_SQL),
    (grid.landing_lateness, grid.LANDING_LATENESS_SQL),
    (grid.grid_cells, grid.GRID_CELLS_SQL),
    (grid.cell_annual_mean, grid.CELL_ANNUAL_MEAN_SQL),
    (grid.cell_period_mean_raster, grid.CELL_PERIOD_MEAN_RASTER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, query, sql):
    assert_same(query(spark, data_dir), duck_connection(data_dir), sql)
