"""Long-term views of the annual series: climate normals, model columns, sources of uncertainty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climatlas.operators.wide import align_models
from climatlas.plans.series import BASELINE_END, BASELINE_START, GROUP_KEYS, SERIES_CTES, member_series, model_series
from climatlas.sources.tables import read_members

NORMAL_YEARS = 30
SERIES_KEYS = ["folder", "model", "variable", "scenario", "county"]
FIRST_DECADE, LAST_DECADE = 2020, 2090


def window_means(series: DataFrame, keys: list[str], years: int) -> DataFrame:
    """Mean of ``value`` over every run of ``years`` calendar years within each series.

    A run lies between the first and the last year for which the series has a row. Each mean
    is taken over its own run alone: a difference of running sums would carry rounding errors,
    and any extreme value, into the runs behind it.
    """
    spans = series.groupBy(*keys).agg(F.min("year").alias("first"), F.max("year").alias("last"),
                                      F.map_from_entries(F.collect_list(F.struct("year", "value"))).alias("by_year"))
    calendar = (spans.where(F.col("last") - F.col("first") >= years - 1)
                .select(*keys, "last", "by_year", F.explode(F.sequence("first", "last")).alias("start_year"))
                .select(*keys, "last", "start_year", F.col("by_year")[F.col("start_year")].alias("value")))
    run = Window.partitionBy(*keys).orderBy("start_year").rowsBetween(0, years - 1)
    return (calendar.select(*keys, "last", "start_year", (F.col("start_year") + years - 1).alias("end_year"),
                            F.count("value").over(run).cast("int").alias("n_years"), F.avg("value").over(run).alias("value"))
            .where(F.col("end_year") <= F.col("last")).drop("last"))


def thirty_year_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 30-year mean of every model's series, per county and over all counties."""
    return window_means(model_series(spark, data_dir), SERIES_KEYS, NORMAL_YEARS)


def member_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member models' series side by side, one column for each model, as a chart's data table shows them."""
    return align_models(member_series(spark, data_dir), [*GROUP_KEYS, "year"], read_members(spark, data_dir))


def uncertainty_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much scenarios, models and single years add to the spread of the projections, per decade.

    Only models with a change under every scenario of their place take part in a decade, so that
    the means of the scenarios can be compared.
    """
    place = ["folder", "variable", "county"]
    series = member_series(spark, data_dir)
    by_place = Window.partitionBy(*place)
    scenarios = F.size(F.collect_set("scenario").over(by_place))
    years = F.col("year")
    baseline = F.avg(F.when(years.between(BASELINE_START, BASELINE_END), F.col("value"))).over(Window.partitionBy(*SERIES_KEYS))
    decade = (F.floor(years / 10) * 10).cast("int")
    changes = (series.select("*", scenarios.alias("scenarios"), baseline.alias("baseline"), decade.alias("decade"))
               .where(F.col("decade").between(FIRST_DECADE, LAST_DECADE))
               .groupBy(*SERIES_KEYS, "decade", "scenarios")
               .agg((F.avg("value") - F.max("baseline")).alias("change"), F.var_pop("value").alias("noise")).where("change IS NOT NULL"))
    complete = (changes.withColumn("present", F.count("*").over(Window.partitionBy(*place, "model", "decade")))
                .where("present = scenarios"))
    per_scenario = complete.groupBy(*place, "decade", "scenario").agg(
        F.count("*").alias("n_models"), F.avg("change").alias("change"), F.var_pop("change").alias("spread"), F.avg("noise").alias("noise"))
    return per_scenario.groupBy(*place, "decade").agg(
        F.count("*").cast("int").alias("n_scenarios"), F.max("n_models").cast("int").alias("n_models"),
        F.var_pop("change").alias("scenario_variance"), F.avg("spread").alias("model_variance"), F.avg("noise").alias("yearly_variance"))


# Reference SQL (DuckDB) for the queries above.

THIRTY_YEAR_NORMALS_SQL = SERIES_CTES + """,
spans AS (SELECT folder, model, variable, scenario, county, min(year) AS first, max(year) AS last FROM model_series GROUP BY ALL),
starts AS (SELECT *, CAST(unnest(range(first, last - 28)) AS INTEGER) AS start_year FROM spans)
SELECT s.folder, s.model, s.variable, s.scenario, s.county, s.start_year, s.start_year + 29 AS end_year,
       CAST(count(m.value) AS INTEGER) AS n_years, avg(m.value) AS value
FROM starts s JOIN model_series m
  ON m.folder IS NOT DISTINCT FROM s.folder AND m.model = s.model AND m.variable = s.variable AND m.scenario = s.scenario
 AND m.county IS NOT DISTINCT FROM s.county AND m.year BETWEEN s.start_year AND s.start_year + 29
GROUP BY ALL
"""

UNCERTAINTY_SOURCES_SQL = SERIES_CTES + """,
places AS (SELECT folder, variable, county, count(DISTINCT scenario) AS scenarios FROM member_series GROUP BY ALL),
baseline AS (SELECT folder, variable, county, scenario, model, avg(value) AS base
             FROM member_series WHERE year BETWEEN 1980 AND 2014 GROUP BY ALL),
decades AS (SELECT folder, variable, county, scenario, model, CAST(year // 10 * 10 AS INTEGER) AS decade, avg(value) AS mean,
                   var_pop(value) AS noise
            FROM member_series WHERE year BETWEEN 2020 AND 2099 GROUP BY ALL),
changes AS (SELECT d.*, d.mean - b.base AS change FROM decades d JOIN baseline b
            ON d.folder IS NOT DISTINCT FROM b.folder AND d.variable = b.variable AND d.county IS NOT DISTINCT FROM b.county
           AND d.scenario = b.scenario AND d.model = b.model WHERE d.mean - b.base IS NOT NULL),
complete AS (SELECT c.* FROM changes c JOIN places p
             ON c.folder IS NOT DISTINCT FROM p.folder AND c.variable = p.variable AND c.county IS NOT DISTINCT FROM p.county
             QUALIFY count(*) OVER (PARTITION BY c.folder, c.variable, c.county, c.model, c.decade) = p.scenarios),
per_scenario AS (SELECT folder, variable, county, decade, scenario, count(*) AS n, avg(change) AS change, var_pop(change) AS spread,
                        avg(noise) AS noise FROM complete GROUP BY ALL)
SELECT folder, variable, county, decade, CAST(count(*) AS INTEGER) AS n_scenarios, CAST(max(n) AS INTEGER) AS n_models,
       var_pop(change) AS scenario_variance, avg(spread) AS model_variance, avg(noise) AS yearly_variance
FROM per_scenario GROUP BY ALL
"""
