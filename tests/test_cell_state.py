"""Annual means by keyed state: late, repeated and missing values. All rows are made up."""

import datetime as dt

from climatlas.plans.grid import cell_annual_means, distinct_rows
from climatlas.streaming.cell_state import read_cell_years, run_cell_year_stream
from tests.fixtures import GRID_SCHEMA, grid_rows
from tests.oracle import spark_rows


def test_means_stay_current(spark, tmp_path):
    store = "tas/M_hist_r1_g"
    first = grid_rows(store, ["2000-01-01", "2000-01-02", "2001-02-30"], lambda t, r, c: float("nan") if r == c else r + c + len(t) / 7)
    late = [(store, "1990-05-05 03:00:00", 0, 0, 0.5, 0.5, 4.0, dt.datetime(2026, 2, 1)), (store, "2000-01-03", 3, 3, 3.5, 3.5, 1e20, dt.datetime(2026, 2, 1)),
            (store, "2000-01-02", 0, 1, 0.5, 1.5, 99.0, dt.datetime(2026, 2, 1))]
    bad_name = [("tas/M_hist_r1", "2000-01-01", 0, 0, 0.5, 0.5, 1.0, dt.datetime(2026, 2, 1))]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def land(rows):
        spark.createDataFrame(rows, GRID_SCHEMA).write.mode("append").parquet(landing)
        return run_cell_year_stream(spark, spark.readStream.schema(GRID_SCHEMA).parquet(landing), out)

    land(first + first[:5])
    means = land(late + first[3:9] + bad_name)
    everything = distinct_rows(spark.createDataFrame(first + late, GRID_SCHEMA))
    assert spark_rows(read_cell_years(spark, means)) == spark_rows(cell_annual_means(everything))
    changed = spark.read.parquet(means).where("batch = 1").collect()
    assert {(r.lat, r.lon, r.year) for r in changed} == {(0.5, 0.5, 1990), (3.5, 3.5, 2000), (0.5, 1.5, 2000)} and len(changed) == 3
    assert [r.n_steps for r in changed] == [1, 1, 1]  # what the batch adds, not all steps of the year again
    land(first[:9])
    assert spark.read.parquet(means).where("batch > 1").isEmpty()
