"""Splicing a model's history onto each of its future scenarios.

History files run to 2014 (some into 2015) and scenario files start in 2015 (some in
2013 or 2014). A year present in both keeps the history value, even when it is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatlas.operators.aggregation import all_counties_mean

HIST = "hist"
SERIES_KEYS = ["folder", "model", "variable", "scenario", "county", "year"]


def file_series(long: DataFrame) -> DataFrame:
    """Each file's series per county plus its all-county series (``county`` NULL)."""
    keys = ["folder", "model", "scenario", "variable"]
    per_county = long.select(*keys, "year", "county", "value")
    overall = (all_counties_mean(long, keys)
               .select(*keys, "year", F.lit(None).cast("string").alias("county"), "value"))
    return per_county.unionByName(overall)


def future_targets(series: DataFrame) -> DataFrame:
    """Every (folder, variable, scenario) of a future scenario that has a file."""
    return (series.where(F.col("scenario") != F.lit(HIST))
            .select("folder", "variable", "scenario").distinct())


def splice_history(series: DataFrame, targets: DataFrame) -> DataFrame:
    """Append each model's history to each target future scenario of its folder and variable.

    ``series`` has ``folder, model, scenario, variable, county, year, value``;
    ``targets`` has ``folder, variable, scenario``. The result has one row per
    folder, model, variable, target scenario, county and year present in either file;
    history wins a shared year. Either file may be absent.
    """
    future = (series.where(F.col("scenario") != F.lit(HIST))
              .join(targets, ["folder", "variable", "scenario"], "left_semi")
              .withColumn("priority", F.lit(1)))
    history = (series.where(F.col("scenario") == F.lit(HIST)).drop("scenario")
               .join(targets, ["folder", "variable"])
               .withColumn("priority", F.lit(0)))
    both = future.unionByName(history)
    # min_by keeps the history row's value even when it is NULL.
    return both.groupBy(*SERIES_KEYS).agg(F.min_by("value", "priority").alias("value"))
