"""Time-series queries: each model's spliced annual series, ensembles and baselines.

A series is a model's history file followed by one of its scenario files; where both
cover a year, history wins even when its value is missing. The all-county series of a
file is the unweighted mean over all of its county columns (``county`` NULL). Values
are converted to display units after splicing and before averaging models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.functions.units import to_display_units
from climatlas.operators.aggregation import baseline_mean, ensemble_mean
from climatlas.operators.splice import file_series, future_targets, splice_history
from climatlas.plans.annual import ANNUAL_CTES, load_annual
from climatlas.sources.tables import read_members

# The baseline window of the atlas chart, inclusive.
BASELINE_START, BASELINE_END = 1980, 2014
# The chart's default variable and scenario.
CHART_VARIABLE, CHART_SCENARIO = "tas", "ssp370"
# Warming threshold (degrees F above the baseline) and the projection window for trends.
EXCEEDANCE_THRESHOLD = 2.0
FUTURE_START, FUTURE_END = 2015, 2100

GROUP_KEYS = ["folder", "variable", "scenario", "county"]
SERIES_COLUMNS = ["folder", "model", "variable", "scenario", "county", "year", "value"]


def spliced_series(long: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Every model's spliced series per county and over all counties, in display units."""
    series = file_series(long)
    if targets is None:
        targets = future_targets(series)
    spliced = splice_history(series, targets)
    return spliced.withColumn("value", to_display_units("value", "variable")).select(*SERIES_COLUMNS)


def member_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model_series`` rows of member models."""
    members = read_members(spark, data_dir)
    long = load_annual(spark, data_dir)
    targets = future_targets(file_series(long))
    return spliced_series(long.where(F.col("model").isin(members)), targets)


def model_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's series for every future scenario with a file, history spliced in."""
    return spliced_series(load_annual(spark, data_dir))


def ensemble_annual_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the member models' values per year, per county and over all counties."""
    return ensemble_mean(member_series(spark, data_dir), GROUP_KEYS + ["year"])


def baseline_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1980-2014 reference level of every spliced series (mean of model means)."""
    return baseline_mean(member_series(spark, data_dir), GROUP_KEYS, BASELINE_START, BASELINE_END)


def ensemble_spread_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly lowest, highest and mean member value: the band around the ensemble line."""
    series = member_series(spark, data_dir).where(F.col("value").isNotNull())
    return series.groupBy(*GROUP_KEYS, "year").agg(
        F.count("value").cast("int").alias("n_models"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"))


def anomalies(ensemble: DataFrame, baseline: DataFrame) -> DataFrame:
    """Ensemble series as departure from its baseline (NULL county matches NULL)."""
    b = baseline.select(*[F.col(k).alias(f"b_{k}") for k in GROUP_KEYS], "baseline")
    cond = None
    for k in GROUP_KEYS:
        c = F.col(k).eqNullSafe(F.col(f"b_{k}"))
        cond = c if cond is None else cond & c
    return (ensemble.join(b, cond, "left")
            .select(*GROUP_KEYS, "year", "value", "baseline",
                    (F.col("value") - F.col("baseline")).alias("anomaly")))


def anomaly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble annual series minus its 1980-2014 baseline."""
    series = member_series(spark, data_dir)
    ens = ensemble_mean(series, GROUP_KEYS + ["year"])
    base = baseline_mean(series, GROUP_KEYS, BASELINE_START, BASELINE_END)
    return anomalies(ens, base)


def first_exceedance_year(spark: SparkSession, data_dir: str,
                          threshold: float = EXCEEDANCE_THRESHOLD) -> DataFrame:
    """First year from 2015 the all-county ensemble tas exceeds its baseline by ``threshold``."""
    anom = anomaly_series(spark, data_dir).where(
        (F.col("variable") == CHART_VARIABLE) & F.col("county").isNull())
    above = (F.col("year") >= FUTURE_START) & (F.col("anomaly") > F.lit(threshold))
    return anom.groupBy("folder", "scenario").agg(
        F.min(F.when(above, F.col("year"))).alias("first_year"),
        F.count_if(above).cast("int").alias("n_years_above"))


def decadal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decade means of the ensemble annual series (2015 falls in the 2010s)."""
    ens = ensemble_annual_mean(spark, data_dir)
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return (ens.withColumn("decade", decade)
            .groupBy(*GROUP_KEYS, "decade")
            .agg(F.count("value").cast("int").alias("n_years"), F.avg("value").alias("value")))


def county_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend per decade of every model's series over 2015-2100."""
    series = model_series(spark, data_dir)
    inside = F.col("year").between(FUTURE_START, FUTURE_END) & F.col("value").isNotNull()
    y = F.when(inside, F.col("value"))
    x = F.when(inside, F.col("year").cast("double"))
    trend = (series.groupBy("folder", "model", "variable", "scenario", "county")
             .agg(F.count(y).cast("int").alias("n_years"),
                  (F.regr_slope(y, x) * 10).alias("slope")))
    return trend.select("folder", "model", "variable", "scenario", "county", "n_years",
                        F.when(F.col("n_years") >= 2, F.col("slope")).alias("slope_per_decade"))


def chart(long: DataFrame, members: list[str], variable: str, scenario: str,
          per_county: bool) -> DataFrame:
    """The atlas chart's rows: member series, ensemble mean and baseline.

    ``per_county`` False gives the all-county chart of every folder; True gives one
    chart per county name found in a member file.
    """
    rows = long.where(F.col("model").isin(members) & (F.col("variable") == variable)
                      & F.col("scenario").isin("hist", scenario))
    targets = (rows.select("folder").distinct()
               .select("folder", F.lit(variable).alias("variable"),
                       F.lit(scenario).alias("scenario")))
    series = spliced_series(rows, targets)
    series = series.where(F.col("county").isNotNull() if per_county else F.col("county").isNull())
    keys = ["folder", "county"] if per_county else ["folder"]
    base = baseline_mean(series, keys, BASELINE_START, BASELINE_END).select(*keys, "baseline")
    model_rows = series.select(*keys, F.lit("model").alias("kind"), "model", "year",
                               F.lit(None).cast("int").alias("n_models"), "value")
    ens_rows = (ensemble_mean(series, keys + ["year"])
                .select(*keys, F.lit("ensemble").alias("kind"),
                        F.lit(None).cast("string").alias("model"), "year", "n_models", "value"))
    return (model_rows.unionByName(ens_rows).join(base, keys, "left")
            .select(*keys, "kind", "model", "year", "n_models", "value", "baseline"))


def time_series(long: DataFrame, members: list[str], variable: str = CHART_VARIABLE,
                scenario: str = CHART_SCENARIO, county: str | None = None,
                strict: bool = False) -> DataFrame:
    """The chart of one county (or all counties with ``None``): member series, ensemble
    mean and baseline, per folder. With ``strict`` an empty chart is an error."""
    rows = chart(long, members, variable, scenario, per_county=county is not None)
    if county is not None:
        rows = rows.where(F.col("county") == county).drop("county")
    if strict and rows.limit(1).count() == 0:
        raise LookupError(f"no series for {variable} {scenario} {county or 'all counties'}")
    return rows


def county_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default chart: all-county tas, history spliced to ssp370, ensemble, baseline."""
    return chart(load_annual(spark, data_dir), read_members(spark, data_dir),
                 CHART_VARIABLE, CHART_SCENARIO, per_county=False)


def county_time_series_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default chart for every single county."""
    return chart(load_annual(spark, data_dir), read_members(spark, data_dir),
                 CHART_VARIABLE, CHART_SCENARIO, per_county=True)


# Reference SQL (DuckDB) for the queries above.

SERIES_CTES = ANNUAL_CTES + """
, file_series AS (
  SELECT folder, model, scenario, variable, year, county, value FROM annual_long
  UNION ALL
  SELECT folder, model, scenario, variable, year, NULL AS county, avg(value) AS value
  FROM annual_long GROUP BY folder, model, scenario, variable, year),
targets AS (SELECT DISTINCT folder, variable, scenario FROM annual_long WHERE scenario <> 'hist'),
spliced_in AS (
  SELECT f.folder, f.model, f.variable, f.scenario, f.county, f.year, f.value, 1 AS priority
  FROM file_series f JOIN targets t USING (folder, variable, scenario)
  UNION ALL
  SELECT h.folder, h.model, h.variable, t.scenario, h.county, h.year, h.value, 0 AS priority
  FROM file_series h JOIN targets t
    ON h.scenario = 'hist' AND h.folder = t.folder AND h.variable = t.variable),
model_series AS (
  SELECT folder, model, variable, scenario, county, year,
         CASE WHEN contains(variable, 'tas') THEN (value - 273.15) * 1.8 + 32
              WHEN variable = 'hurs' THEN value * 100 ELSE value END AS value
  FROM (SELECT *, row_number() OVER (PARTITION BY folder, model, variable, scenario, county, year
                                     ORDER BY priority) AS rn
        FROM spliced_in) WHERE rn = 1),
member_series AS (SELECT * FROM model_series WHERE model IN (SELECT model FROM members)),
ensemble_annual AS (
  SELECT folder, variable, scenario, county, year,
         CAST(count(value) AS INTEGER) AS n_models, avg(value) AS value
  FROM member_series GROUP BY ALL),
model_baseline AS (
  SELECT folder, variable, scenario, county, model, avg(value) AS m
  FROM member_series WHERE year BETWEEN 1980 AND 2014 AND value IS NOT NULL GROUP BY ALL),
baselines AS (
  SELECT folder, variable, scenario, county, CAST(count(m) AS INTEGER) AS n_models,
         avg(m) AS baseline
  FROM model_baseline WHERE isfinite(m) GROUP BY ALL),
anomaly AS (
  SELECT e.folder, e.variable, e.scenario, e.county, e.year, e.value, b.baseline,
         e.value - b.baseline AS anomaly
  FROM ensemble_annual e LEFT JOIN baselines b
    ON b.folder = e.folder AND b.variable = e.variable AND b.scenario = e.scenario
   AND b.county IS NOT DISTINCT FROM e.county)
"""

MODEL_SERIES_SQL = SERIES_CTES + "SELECT * FROM model_series"

ENSEMBLE_ANNUAL_MEAN_SQL = SERIES_CTES + "SELECT * FROM ensemble_annual"

BASELINE_MEAN_SQL = SERIES_CTES + "SELECT * FROM baselines"

ENSEMBLE_SPREAD_SERIES_SQL = SERIES_CTES + """
SELECT folder, variable, scenario, county, year, CAST(count(value) AS INTEGER) AS n_models,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM member_series WHERE value IS NOT NULL GROUP BY ALL
"""

ANOMALY_SERIES_SQL = SERIES_CTES + "SELECT * FROM anomaly"

FIRST_EXCEEDANCE_YEAR_SQL = SERIES_CTES + """
SELECT folder, scenario,
       min(CASE WHEN year >= 2015 AND anomaly > 2.0 THEN year END) AS first_year,
       CAST(count(CASE WHEN year >= 2015 AND anomaly > 2.0 THEN 1 END) AS INTEGER) AS n_years_above
FROM anomaly WHERE variable = 'tas' AND county IS NULL GROUP BY ALL
"""

DECADAL_MEANS_SQL = SERIES_CTES + """
SELECT folder, variable, scenario, county, CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
       CAST(count(value) AS INTEGER) AS n_years, avg(value) AS value
FROM ensemble_annual GROUP BY ALL
"""

COUNTY_TREND_SQL = SERIES_CTES + """
SELECT folder, model, variable, scenario, county,
       CAST(count(CASE WHEN year BETWEEN 2015 AND 2100 THEN value END) AS INTEGER) AS n_years,
       CASE WHEN count(CASE WHEN year BETWEEN 2015 AND 2100 THEN value END) >= 2
            THEN regr_slope(CASE WHEN year BETWEEN 2015 AND 2100 THEN value END,
                            CASE WHEN year BETWEEN 2015 AND 2100 AND value IS NOT NULL
                                 THEN CAST(year AS DOUBLE) END) * 10 END AS slope_per_decade
FROM model_series GROUP BY ALL
"""

CHART_CTES = ANNUAL_CTES + """
, rows_in AS (
  SELECT * FROM annual_long
  WHERE model IN (SELECT model FROM members) AND variable = 'tas'
    AND scenario IN ('hist', 'ssp370')),
file_series AS (
  SELECT folder, model, scenario, year, county, value FROM rows_in
  UNION ALL
  SELECT folder, model, scenario, year, NULL AS county, avg(value) AS value
  FROM rows_in GROUP BY folder, model, scenario, year),
chosen AS (
  SELECT folder, model, county, year, (value - 273.15) * 1.8 + 32 AS value
  FROM (SELECT *, row_number() OVER (PARTITION BY folder, model, county, year
                                     ORDER BY CASE WHEN scenario = 'hist' THEN 0 ELSE 1 END) AS rn
        FROM file_series) WHERE rn = 1)
"""

COUNTY_TIME_SERIES_SQL = CHART_CTES + """
, s AS (SELECT * FROM chosen WHERE county IS NULL),
b AS (SELECT folder, avg(m) AS baseline FROM (
        SELECT folder, model, avg(value) AS m FROM s
        WHERE year BETWEEN 1980 AND 2014 AND value IS NOT NULL GROUP BY ALL) GROUP BY folder)
SELECT r.folder, r.kind, r.model, r.year, r.n_models, r.value, b.baseline FROM (
  SELECT folder, 'model' AS kind, model, year, CAST(NULL AS INTEGER) AS n_models, value FROM s
  UNION ALL
  SELECT folder, 'ensemble', NULL, year, CAST(count(value) AS INTEGER), avg(value)
  FROM s GROUP BY folder, year) r
LEFT JOIN b USING (folder)
"""

COUNTY_TIME_SERIES_BY_COUNTY_SQL = CHART_CTES + """
, s AS (SELECT * FROM chosen WHERE county IS NOT NULL),
b AS (SELECT folder, county, avg(m) AS baseline FROM (
        SELECT folder, county, model, avg(value) AS m FROM s
        WHERE year BETWEEN 1980 AND 2014 AND value IS NOT NULL GROUP BY ALL)
      GROUP BY folder, county)
SELECT r.folder, r.county, r.kind, r.model, r.year, r.n_models, r.value, b.baseline FROM (
  SELECT folder, county, 'model' AS kind, model, year, CAST(NULL AS INTEGER) AS n_models, value
  FROM s
  UNION ALL
  SELECT folder, county, 'ensemble', NULL, year, CAST(count(value) AS INTEGER), avg(value)
  FROM s GROUP BY folder, county, year) r
LEFT JOIN b USING (folder, county)
"""
