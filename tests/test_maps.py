"""Map queries against their reference SQL, on every test table set."""

import pytest

from climatlas.plans import maps
from tests.oracle import assert_same, duck_connection, plan_text

CASES = [
    (maps.county_period_mean, maps.COUNTY_PERIOD_MEAN_SQL),
    (maps.ensemble_period_mean, maps.ENSEMBLE_PERIOD_MEAN_SQL),
    (maps.county_period_map, maps.COUNTY_PERIOD_MAP_SQL),
    (maps.county_period_map_model, maps.COUNTY_PERIOD_MAP_MODEL_SQL),
    (maps.county_period_map_default_entry, maps.COUNTY_PERIOD_MAP_DEFAULT_ENTRY_SQL),
    (maps.atlas_map_layers, maps.ATLAS_MAP_LAYERS_SQL),
    (maps.period_change_map, maps.PERIOD_CHANGE_MAP_SQL),
    (maps.model_spread_map, maps.MODEL_SPREAD_MAP_SQL),
    (maps.ensemble_median_map, maps.ENSEMBLE_MEDIAN_MAP_SQL),
    (maps.model_deviation_map, maps.MODEL_DEVIATION_MAP_SQL),
    (maps.warming_rank, maps.WARMING_RANK_SQL),
    (maps.scenario_comparison_map, maps.SCENARIO_COMPARISON_MAP_SQL),
    (maps.scenario_periods, maps.SCENARIO_PERIODS_SQL),
    (maps.period_map_from_long_table, maps.PERIOD_MAP_FROM_LONG_TABLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, query, sql):
    assert_same(query(spark, data_dir), duck_connection(data_dir), sql)


def test_long_table_map_prunes_partitions(spark, data_root):
    import os
    df = maps.period_map_from_long_table(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(variable" in plan
    assert "(variable#" in plan and "= tas)" in plan and "= ssp370)" in plan
