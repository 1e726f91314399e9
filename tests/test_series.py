"""Series queries against their reference SQL, on every test table set."""

import pytest

from climatlas.plans import series
from tests.oracle import assert_same, duck_connection

CASES = [
    (series.model_series, series.MODEL_SERIES_SQL),
    (series.ensemble_annual_mean, series.ENSEMBLE_ANNUAL_MEAN_SQL),
    (series.baseline_means, series.BASELINE_MEAN_SQL),
    (series.ensemble_spread_series, series.ENSEMBLE_SPREAD_SERIES_SQL),
    (series.anomaly_series, series.ANOMALY_SERIES_SQL),
    (series.first_exceedance_year, series.FIRST_EXCEEDANCE_YEAR_SQL),
    (series.decadal_means, series.DECADAL_MEANS_SQL),
    (series.county_trend, series.COUNTY_TREND_SQL),
    (series.county_time_series, series.COUNTY_TIME_SERIES_SQL),
    (series.county_time_series_by_county, series.COUNTY_TIME_SERIES_BY_COUNTY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, query, sql):
    assert_same(query(spark, data_dir), duck_connection(data_dir), sql)
