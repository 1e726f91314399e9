"""Joins with the atlas's small lookups: county codes and display labels.

The lookups are checked for size before they are broadcast (see
``climatlas.sources.tables.broadcast_lookup``); the county-code table grows with the
number of states covered, and beyond the limit an ordinary shuffle join is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatlas.sources.tables import broadcast_lookup


def attach_fips(df: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Keep rows whose county name exactly equals a coded county and add its ``fips``."""
    codes = broadcast_lookup(county_codes.select("county", "fips"))
    return df.join(codes, "county", "inner")


def lookup_fips(df: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Add the ``fips`` of an exactly matching county name, NULL when there is none."""
    codes = broadcast_lookup(county_codes.select("county", "fips"))
    return df.join(codes, "county", "left")


def attach_labels(df: DataFrame, variables: DataFrame, scenarios: DataFrame,
                  periods: DataFrame | None = None) -> DataFrame:
    """Add readable labels, unit label and display range.

    A code missing from a lookup is its own label and has NULL range values. The range
    is for display only and never clips values.
    """
    var = broadcast_lookup(variables.select(
        "variable", F.col("label").alias("_variable_label"), "unit_label", "range_min", "range_max"))
    scen = broadcast_lookup(scenarios.select("scenario", F.col("label").alias("_scenario_label")))
    out = (df.join(var, "variable", "left").join(scen, "scenario", "left")
           .withColumn("variable_label", F.coalesce("_variable_label", "variable"))
           .withColumn("scenario_label", F.coalesce("_scenario_label", "scenario"))
           .drop("_variable_label", "_scenario_label"))
    if periods is not None:
        per = broadcast_lookup(periods.select("period", F.col("label").alias("_period_label")))
        out = (out.join(per, "period", "left")
               .withColumn("period_label", F.coalesce("_period_label", "period"))
               .drop("_period_label"))
    return out
