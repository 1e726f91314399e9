"""Normals, model columns and uncertainty against reference SQL and known answers."""

import pytest

from climatlas.plans import normals
from climatlas.plans.series import member_series
from climatlas.sources.tables import read_members
from tests.oracle import assert_same, duck_connection, spark_rows

CASES = [(normals.thirty_year_normals, normals.THIRTY_YEAR_NORMALS_SQL), (normals.uncertainty_sources, normals.UNCERTAINTY_SOURCES_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, query, sql):
    assert_same(query(spark, data_dir), duck_connection(data_dir), sql)


def test_windows_follow_the_calendar(spark):
    """A year without a row, one without a value, and an extreme value that only its own windows may show."""
    rows = [("a", y, v) for y, v in ((2000, 1e300), (2001, 1.0), (2003, 2.0), (2004, None), (2005, 4.0))] + [("b", 2000, 1.0), ("b", 2001, 2.0)]
    found = normals.window_means(spark.createDataFrame(rows, "model string, year int, value double"), ["model"], 3)
    assert sorted(map(tuple, found.collect())) == [("a", 2000, 2002, 2, 5e299), ("a", 2001, 2003, 2, 1.5), ("a", 2002, 2004, 1, 2.0), ("a", 2003, 2005, 2, 3.0)]


def test_member_columns_hold_the_member_series(spark, data_root):
    data_dir = f"{data_root}/odd"
    wide, members = normals.member_columns(spark, data_dir), read_members(spark, data_dir)
    assert wide.columns == ["folder", "variable", "scenario", "county", "year", *members]
    back = [(*r[:5], m, r[m]) for r in wide.collect() for m in members if r[m] is not None]
    series = member_series(spark, data_dir).where("value IS NOT NULL").select("folder", "variable", "scenario", "county", "year", "model", "value")
    assert sorted(back, key=str) == sorted(map(tuple, series.collect()), key=str) and spark_rows(wide)
