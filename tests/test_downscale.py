"""Coarse model output on the fine grid: a hand-worked case, and its climate on the test tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from climatlas.plans.downscale import downscale, downscale_to_1km
from climatlas.sources.tables import read_table

COARSE = "store STRING, time STRING, lat DOUBLE, lon DOUBLE, value DOUBLE"
OBSERVED = "time STRING, lat DOUBLE, lon DOUBLE, tas DOUBLE"


def test_shift_by_model_and_cell(spark):
    hist, future, new = "tas/A_hist_r1_g", "tas/A_ssp370_r1_g", "tas/B_ssp370_r1_g"
    coarse = spark.createDataFrame(
        [(hist, "1990-01-01", 0.125, 0.125, 280.0), (hist, "1990-01-01", 0.125, 0.125, 280.0),
         (hist, "2000-02-30", 0.125, 0.125, 283.0), (hist, "2015-01-01", 0.125, 0.125, 400.0),
         (future, "2080-01-01", 0.125, 0.125, 290.0), (future, "2080-01-02", 0.125, 0.125, math.nan),
         (new, "2080-01-01", 0.125, 0.125, 291.5)], COARSE)
    observed = spark.createDataFrame(
        [("1990-01-01", 0.1, 0.1, 270.0), ("1990-01-02", 0.1, 0.1, 272.0), ("1990-01-02", 0.1, 0.1, 272.0),
         ("1990-01-01", 0.2, 0.1, None), ("1990-01-01", 0.3, 0.1, 270.0)], OBSERVED)
    found = {(r.store, r.time, r.lat): r.value for r in downscale(coarse, observed).collect()}
    # The model's mean is 281.5 K and the cell's 271 K; the third cell lies outside.
    assert len(found) == 12 and {lat for _, _, lat in found} == {0.1, 0.2}
    assert found[hist, "1990-01-01", 0.1] == 269.5 and found[future, "2080-01-01", 0.1] == 279.5
    assert found[new, "2080-01-01", 0.1] == 281.0
    assert found[future, "2080-01-02", 0.1] is None and all(v is None for k, v in found.items() if k[2] == 0.2)


def test_history_has_the_observed_climate(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    fine = downscale_to_1km(spark, data_dir)
    assert fine.groupBy("store", "time", "lat", "lon").count().where("count > 1").isEmpty()
    reference = F.col("store").contains("_hist_") & F.substring("time", 1, 4).cast("int").between(1980, 2014)
    modelled = fine.where(reference).groupBy("store", "lat", "lon").agg(F.avg("value").alias("modelled"))
    observed = read_table(spark, data_dir, "observed_daily").distinct().groupBy("lat", "lon").agg(F.avg("tas").alias("observed"))
    worst = modelled.join(observed, ["lat", "lon"]).agg(F.max(F.abs(F.col("modelled") - F.col("observed")))).first()[0]
    assert worst == pytest.approx(0, abs=0.5)
