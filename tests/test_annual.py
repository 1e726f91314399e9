"""Annual-file queries against their reference SQL, on every test table set."""

import pytest

from climatlas.plans import annual
from tests.oracle import assert_same, duck_connection

CASES = [
    (annual.ingest_annual_csvs, annual.INGEST_ANNUAL_CSVS_SQL),
    (annual.annual_csv_rejects, annual.ANNUAL_CSV_REJECTS_SQL),
    (annual.display_values, annual.DISPLAY_VALUES_SQL),
    (annual.all_counties_annual_mean, annual.ALL_COUNTIES_ANNUAL_MEAN_SQL),
    (annual.annual_file_profile, annual.ANNUAL_FILE_PROFILE_SQL),
    (annual.ensemble_membership, annual.ENSEMBLE_MEMBERSHIP_SQL),
    (annual.history_overlap, annual.HISTORY_OVERLAP_SQL),
    (annual.unmatched_counties, annual.UNMATCHED_COUNTIES_SQL),
    (annual.list_counties, annual.LIST_COUNTIES_SQL),
    (annual.manifest_reconcile, annual.MANIFEST_RECONCILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, query, sql):
    assert_same(query(spark, data_dir), duck_connection(data_dir), sql)


def test_list_counties_is_sorted_by_code_point(spark, data_dir):
    names = [r["county"] for r in annual.list_counties(spark, data_dir).collect()]
    assert names == sorted(names)


def test_dataset_catalog(spark, data_dir):
    from climatlas.plans import catalog
    assert_same(catalog.dataset_catalog(spark, data_dir), duck_connection(data_dir),
                catalog.DATASET_CATALOG_SQL)
