"""Means of means, in the order the atlas defines them.

Every result is an unweighted mean of means: days, then cells, then counties, years or
models, each step skipping missing values. A single pooled ``avg`` over the lowest level
gives a different answer as soon as data is missing, so each level is its own
``groupBy``. All are two-phase hash aggregates (partial on the map side, final after the
shuffle), so a hot key only ever sends one partial row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climatlas.functions.units import is_finite, to_display_units


def mean_with_count(value: str | Column, count_name: str, value_name: str = "value") -> list[Column]:
    """``count`` of non-NULL values (as INT) and their mean."""
    v = F.col(value) if isinstance(value, str) else value
    return [F.count(v).cast("int").alias(count_name), F.avg(v).alias(value_name)]


def all_counties_mean(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Area-wide annual value of each dataset: the mean over its county columns.

    Every column counts once, coded or not, large or small.
    """
    return long.groupBy(*keys, "year").agg(*mean_with_count("value", "n_counties"))


def period_mean(df: DataFrame, keys: Sequence[str], start: int | Column, end: int | Column,
                count_name: str = "n_years") -> DataFrame:
    """Mean of each group's values for years ``start`` to ``end`` inclusive.

    Groups are formed from all rows, so a county named in a file but without a value
    in the period still gets a row (count 0, mean NULL).
    """
    s = F.lit(start) if isinstance(start, int) else start
    e = F.lit(end) if isinstance(end, int) else end
    in_period = F.when(F.col("year").between(s, e), F.col("value"))
    return df.groupBy(*keys).agg(*mean_with_count(in_period, count_name))


def with_valid_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Pair each row with every map period valid for its scenario.

    History pairs with the historical periods, future scenarios with the others. The
    periods lookup is small and broadcast; the boolean equality is the join key.
    """
    return df.join(periods.select("period", "is_hist", "start_year", "end_year"),
                   (F.col("scenario") == F.lit("hist")) == F.col("is_hist"))


def county_period_means(long: DataFrame, periods: DataFrame) -> DataFrame:
    """Per-dataset county means for every valid period, in display units."""
    paired = with_valid_periods(long, periods)
    means = period_mean(paired, ["folder", "model", "scenario", "variable", "period", "county"],
                        F.col("start_year"), F.col("end_year"))
    return means.withColumn("value", to_display_units("value", "variable"))


def ensemble_mean(df: DataFrame, keys: Sequence[str], value: str = "value",
                  count_name: str = "n_models") -> DataFrame:
    """Mean of the models' values per group, each model counted once."""
    return df.groupBy(*keys).agg(*mean_with_count(value, count_name))


def baseline_mean(series: DataFrame, keys: Sequence[str], start: int, end: int) -> DataFrame:
    """Reference level: each model's mean over the window, then the mean of the models.

    Models without a finite window mean are dropped; a group with none left has no row.
    """
    window = series.where(F.col("year").between(start, end) & F.col("value").isNotNull())
    per_model = (window.groupBy(*keys, "model").agg(F.avg("value").alias("model_mean"))
                 .where(is_finite("model_mean")))
    return per_model.groupBy(*keys).agg(
        F.count("model_mean").cast("int").alias("n_models"),
        F.avg("model_mean").alias("baseline"))
