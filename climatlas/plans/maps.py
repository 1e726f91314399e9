"""Map queries: county period means per model and for the ensemble.

A map value is a mean of means taken in a fixed order: each model's years within the
period, conversion to display units, then the member models, each counted once however
many years it has. History is never spliced into a map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climatlas.functions.units import to_display_units
from climatlas.operators.aggregation import county_period_means, ensemble_mean, period_mean
from climatlas.operators.lookups import attach_fips, attach_labels
from climatlas.plans.annual import ANNUAL_CTES, load_annual, read_annual_table, run_annual_ingest
from climatlas.session import new_work_dir
from climatlas.sources.tables import broadcast_lookup, read_members, read_table

# The atlas's default map: mean temperature under ssp370 in the middle of the century.
DEFAULT_VARIABLE = "tas"
DEFAULT_SCENARIO = "ssp370"
DEFAULT_START, DEFAULT_END = 2035, 2065
# The period each scenario opens with, and the late-century window used for rankings.
DEFAULT_HIST_PERIOD = "1985-2015"
DEFAULT_FUTURE_PERIOD = "2035-2065"
LATE_PERIOD = "2070-2100"
FUTURE_SCENARIOS = ["ssp126", "ssp245", "ssp370", "ssp585"]

MAP_COLUMNS = ["folder", "fips", "county", "n_models", "value"]
PERIOD_KEYS = ["folder", "scenario", "variable", "period", "county"]


def model_period_map(long: DataFrame, variable: str, scenario: str, start: int, end: int,
                     models: list[str] | None = None) -> DataFrame:
    """Each model's county mean over ``start``..``end`` in display units (no splice)."""
    rows = long.where((F.col("variable") == variable) & (F.col("scenario") == scenario))
    if models is not None:
        rows = rows.where(F.col("model").isin(models))
    means = period_mean(rows, ["folder", "model", "county"], start, end)
    return means.withColumn("value", to_display_units("value", F.lit(variable)))


def ensemble_period_map(long: DataFrame, county_codes: DataFrame, members: list[str],
                        variable: str = DEFAULT_VARIABLE, scenario: str = DEFAULT_SCENARIO,
                        start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Ensemble map: per folder and coded county, the mean of the member models' means."""
    per_model = model_period_map(long, variable, scenario, start, end, members)
    ens = ensemble_mean(per_model, ["folder", "county"])
    return attach_fips(ens, county_codes).select(*MAP_COLUMNS)


class NoData(LookupError):
    """A query asked for in strict mode found nothing to show."""


def period_map(long: DataFrame, county_codes: DataFrame, members: list[str],
               variable: str = DEFAULT_VARIABLE, scenario: str = DEFAULT_SCENARIO,
               start: int = DEFAULT_START, end: int = DEFAULT_END, model: str | None = None,
               strict: bool = False) -> DataFrame:
    """A county map of one variable, scenario and period: one model's, or the ensemble's.

    ``model=None`` averages the member models. With ``strict`` an empty map is an error
    instead of an empty result.
    """
    if model is None:
        out = ensemble_period_map(long, county_codes, members, variable, scenario, start, end)
    else:
        per_model = model_period_map(long, variable, scenario, start, end, [model])
        counted = F.when(F.col("value").isNotNull(), 1).otherwise(0).cast("int")
        out = (attach_fips(per_model.select("folder", "county", counted.alias("n_models"), "value"),
                           county_codes).select(*MAP_COLUMNS))
    if strict and out.limit(1).count() == 0:
        raise NoData(f"no map for {variable} {scenario} {start}-{end} {model or 'ensemble'}")
    return out


def member_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """``county_period_mean`` rows of member models only."""
    members = read_members(spark, data_dir)
    long = load_annual(spark, data_dir).where(F.col("model").isin(members))
    periods = broadcast_lookup(read_table(spark, data_dir, "map_periods"))
    return county_period_means(long, periods)


def county_period_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-model county means for every dataset and every period valid for its scenario."""
    periods = broadcast_lookup(read_table(spark, data_dir, "map_periods"))
    return county_period_means(load_annual(spark, data_dir), periods).select(
        "folder", "model", "scenario", "variable", "period", "county", "n_years", "value")


def ensemble_period_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-model county period means, each member model counted once."""
    return ensemble_mean(member_period_means(spark, data_dir), PERIOD_KEYS)


def county_period_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default atlas map: ensemble tas under ssp370 over 2035-2065, in degrees F."""
    return ensemble_period_map(load_annual(spark, data_dir),
                               read_table(spark, data_dir, "county_codes"),
                               read_members(spark, data_dir))


def county_period_map_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-model maps of tas under ssp370 over 2035-2065 for every model with a file."""
    per_model = model_period_map(load_annual(spark, data_dir), DEFAULT_VARIABLE,
                                 DEFAULT_SCENARIO, DEFAULT_START, DEFAULT_END)
    return (attach_fips(per_model, read_table(spark, data_dir, "county_codes"))
            .select("folder", "model", "fips", "county", "n_years", "value"))


def county_period_map_default_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map the atlas opens with: the default map of the first qualifying folder."""
    members = read_members(spark, data_dir)
    long = load_annual(spark, data_dir)
    qualifying = long.where((F.col("variable") == DEFAULT_VARIABLE)
                            & (F.col("scenario") == DEFAULT_SCENARIO)
                            & F.col("model").isin(members))
    first = qualifying.agg(F.min("folder").alias("folder")).where(F.col("folder").isNotNull())
    full = ensemble_period_map(long, read_table(spark, data_dir, "county_codes"), members)
    return full.join(first, "folder", "left_semi")


def atlas_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid labelled ensemble map: variable, scenario, allowed period, county."""
    ens = ensemble_mean(member_period_means(spark, data_dir), PERIOD_KEYS)
    coded = attach_fips(ens, read_table(spark, data_dir, "county_codes"))
    labelled = attach_labels(coded, read_table(spark, data_dir, "atlas_variables"),
                             read_table(spark, data_dir, "atlas_scenarios"),
                             read_table(spark, data_dir, "map_periods"))
    return labelled.select(
        "folder", "variable", "scenario", "period", "fips", "county", "n_models", "value",
        "variable_label", "unit_label", "range_min", "range_max", "scenario_label",
        "period_label")


def period_change_map(spark: SparkSession, data_dir: str,
                      hist_period: str = DEFAULT_HIST_PERIOD) -> DataFrame:
    """Future ensemble map minus the historical ensemble map, per county."""
    layers = atlas_map_layers(spark, data_dir)
    hist = (layers.where((F.col("scenario") == "hist") & (F.col("period") == hist_period))
            .select("folder", "variable", "fips", F.col("value").alias("hist_value")))
    future = layers.where(F.col("scenario") != "hist")
    return (future.join(hist, ["folder", "variable", "fips"], "left")
            .select("folder", "variable", "scenario", "period", "fips", "county", "n_models",
                    "hist_value", "value",
                    (F.col("value") - F.col("hist_value")).alias("change")))


def model_spread_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, highest and standard deviation of the member models' period means."""
    pm = member_period_means(spark, data_dir).where(F.col("value").isNotNull())
    return pm.groupBy(*PERIOD_KEYS).agg(
        F.count("value").cast("int").alias("n_models"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("std_value"))


def ensemble_median_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of the member models' means for the default map."""
    members = read_members(spark, data_dir)
    per_model = model_period_map(load_annual(spark, data_dir), DEFAULT_VARIABLE,
                                 DEFAULT_SCENARIO, DEFAULT_START, DEFAULT_END, members)
    med = per_model.groupBy("folder", "county").agg(
        F.count("value").cast("int").alias("n_models"), F.median("value").alias("median"))
    return (attach_fips(med, read_table(spark, data_dir, "county_codes"))
            .select("folder", "fips", "county", "n_models", "median"))


def model_deviation_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member model's period mean against the ensemble mean of its group."""
    pm = member_period_means(spark, data_dir)
    group = Window.partitionBy(*PERIOD_KEYS)
    return pm.select(
        "folder", "model", "scenario", "variable", "period", "county", "value",
        F.avg("value").over(group).alias("ensemble_value")).withColumn(
        "deviation", F.col("value") - F.col("ensemble_value"))


def warming_rank(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The coded counties of each folder with the largest late-century warming."""
    change = (period_change_map(spark, data_dir)
              .where((F.col("variable") == DEFAULT_VARIABLE)
                     & (F.col("scenario") == DEFAULT_SCENARIO)
                     & (F.col("period") == LATE_PERIOD) & F.col("change").isNotNull()))
    order = Window.partitionBy("folder").orderBy(F.col("change").desc(), F.col("fips").asc())
    return (change.select("folder", "fips", "county", "change",
                          F.row_number().over(order).cast("int").alias("rank"))
            .where(F.col("rank") <= top)
            .select("folder", "rank", "fips", "county", "change"))


def scenario_comparison_map(spark: SparkSession, data_dir: str,
                            period: str = LATE_PERIOD) -> DataFrame:
    """Ensemble county means of one period side by side for every future scenario."""
    layers = atlas_map_layers(spark, data_dir).where(
        (F.col("period") == period) & (F.col("scenario") != "hist"))
    return (layers.groupBy("folder", "variable", "fips", "county")
            .pivot("scenario", FUTURE_SCENARIOS).agg(F.first("value"))
            .select("folder", "variable", "fips", "county", *FUTURE_SCENARIOS))


def scenario_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map periods offered for each scenario, marking the one each opens with."""
    scen = read_table(spark, data_dir, "atlas_scenarios").select("scenario")
    per = read_table(spark, data_dir, "map_periods").select("period", "is_hist", "start_year",
                                                            "end_year")
    is_hist = F.col("scenario") == F.lit("hist")
    default = F.when(is_hist, F.col("period") == DEFAULT_HIST_PERIOD).otherwise(
        F.col("period") == DEFAULT_FUTURE_PERIOD)
    return (scen.join(per, is_hist == F.col("is_hist"))
            .select("scenario", "period", "start_year", "end_year", default.alias("is_default")))


def period_map_from_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default map read back from the stored long annual table.

    The ingest job writes the table partitioned by variable and scenario; the map reads
    only the ``tas``/``ssp370`` partition (partition pruning, visible as
    ``PartitionFilters`` in the scan).
    """
    work = new_work_dir(spark, "annual")
    table_dir = f"{work}/county_annual"
    run_annual_ingest(spark, read_table(spark, data_dir, "annual_lines"), table_dir,
                      f"{work}/rejects")
    stored = read_annual_table(spark, table_dir).where(
        (F.col("variable") == DEFAULT_VARIABLE) & (F.col("scenario") == DEFAULT_SCENARIO))
    return ensemble_period_map(stored, read_table(spark, data_dir, "county_codes"),
                               read_members(spark, data_dir))


# Reference SQL (DuckDB) for the queries above.

_DISPLAY = ("CASE WHEN contains(variable, 'tas') THEN ({v} - 273.15) * 1.8 + 32 "
            "WHEN variable = 'hurs' THEN {v} * 100 ELSE {v} END")

MAP_CTES = ANNUAL_CTES + f"""
, period_means AS (
  SELECT a.folder, a.model, a.scenario, a.variable, p.period, a.county,
         CAST(count(CASE WHEN a.year BETWEEN p.start_year AND p.end_year THEN a.value END) AS INTEGER)
           AS n_years,
         avg(CASE WHEN a.year BETWEEN p.start_year AND p.end_year THEN a.value END) AS raw
  FROM annual_long a JOIN map_periods p ON (a.scenario = 'hist') = p.is_hist
  GROUP BY ALL),
county_period_mean AS (
  SELECT folder, model, scenario, variable, period, county, n_years,
         {_DISPLAY.format(v='raw')} AS value
  FROM period_means),
member_means AS (SELECT * FROM county_period_mean WHERE model IN (SELECT model FROM members)),
ensemble_period_mean AS (
  SELECT folder, scenario, variable, period, county,
         CAST(count(value) AS INTEGER) AS n_models, avg(value) AS value
  FROM member_means GROUP BY ALL),
layers AS (
  SELECT e.folder, e.variable, e.scenario, e.period, c.fips, e.county, e.n_models, e.value,
         coalesce(v.label, e.variable) AS variable_label, v.unit_label, v.range_min, v.range_max,
         coalesce(s.label, e.scenario) AS scenario_label, coalesce(p.label, e.period) AS period_label
  FROM ensemble_period_mean e JOIN county_codes c USING (county)
  LEFT JOIN atlas_variables v ON v.variable = e.variable
  LEFT JOIN atlas_scenarios s ON s.scenario = e.scenario
  LEFT JOIN map_periods p ON p.period = e.period),
default_model_means AS (
  SELECT folder, model, county,
         CAST(count(CASE WHEN year BETWEEN 2035 AND 2065 THEN value END) AS INTEGER) AS n_years,
         (avg(CASE WHEN year BETWEEN 2035 AND 2065 THEN value END) - 273.15) * 1.8 + 32 AS value
  FROM annual_long WHERE variable = 'tas' AND scenario = 'ssp370' GROUP BY ALL),
default_map AS (
  SELECT d.folder, c.fips, d.county, CAST(count(d.value) AS INTEGER) AS n_models,
         avg(d.value) AS value
  FROM default_model_means d JOIN county_codes c USING (county)
  WHERE d.model IN (SELECT model FROM members)
  GROUP BY d.folder, c.fips, d.county),
change_map AS (
  SELECT f.folder, f.variable, f.scenario, f.period, f.fips, f.county, f.n_models,
         h.value AS hist_value, f.value, f.value - h.value AS change
  FROM layers f LEFT JOIN layers h
    ON h.scenario = 'hist' AND h.period = '1985-2015' AND h.folder = f.folder
   AND h.variable = f.variable AND h.fips = f.fips
  WHERE f.scenario <> 'hist')
"""

COUNTY_PERIOD_MEAN_SQL = MAP_CTES + "SELECT * FROM county_period_mean"

ENSEMBLE_PERIOD_MEAN_SQL = MAP_CTES + "SELECT * FROM ensemble_period_mean"

COUNTY_PERIOD_MAP_SQL = MAP_CTES + "SELECT * FROM default_map"

COUNTY_PERIOD_MAP_MODEL_SQL = MAP_CTES + """
SELECT d.folder, d.model, c.fips, d.county, d.n_years, d.value
FROM default_model_means d JOIN county_codes c USING (county)
"""

COUNTY_PERIOD_MAP_DEFAULT_ENTRY_SQL = MAP_CTES + """
SELECT * FROM default_map WHERE folder = (
  SELECT min(folder) FROM annual_long
  WHERE variable = 'tas' AND scenario = 'ssp370' AND model IN (SELECT model FROM members))
"""

ATLAS_MAP_LAYERS_SQL = MAP_CTES + "SELECT * FROM layers"

PERIOD_CHANGE_MAP_SQL = MAP_CTES + "SELECT * FROM change_map"

MODEL_SPREAD_MAP_SQL = MAP_CTES + """
SELECT folder, scenario, variable, period, county, CAST(count(value) AS INTEGER) AS n_models,
       min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS std_value
FROM member_means WHERE value IS NOT NULL GROUP BY ALL
"""

ENSEMBLE_MEDIAN_MAP_SQL = MAP_CTES + """
SELECT d.folder, c.fips, d.county, CAST(count(d.value) AS INTEGER) AS n_models,
       median(d.value) AS median
FROM default_model_means d JOIN county_codes c USING (county)
WHERE d.model IN (SELECT model FROM members)
GROUP BY d.folder, c.fips, d.county
"""

MODEL_DEVIATION_MAP_SQL = MAP_CTES + """
SELECT m.folder, m.model, m.scenario, m.variable, m.period, m.county, m.value,
       e.value AS ensemble_value, m.value - e.value AS deviation
FROM member_means m JOIN ensemble_period_mean e USING (folder, scenario, variable, period, county)
"""

WARMING_RANK_SQL = MAP_CTES + """
SELECT folder, rank, fips, county, change FROM (
  SELECT folder, fips, county, change,
         CAST(row_number() OVER (PARTITION BY folder ORDER BY change DESC, fips ASC) AS INTEGER)
           AS rank
  FROM change_map
  WHERE variable = 'tas' AND scenario = 'ssp370' AND period = '2070-2100'
    AND change IS NOT NULL)
WHERE rank <= 10
"""

SCENARIO_COMPARISON_MAP_SQL = MAP_CTES + """
SELECT folder, variable, fips, county,
       max(CASE WHEN scenario = 'ssp126' THEN value END) AS ssp126,
       max(CASE WHEN scenario = 'ssp245' THEN value END) AS ssp245,
       max(CASE WHEN scenario = 'ssp370' THEN value END) AS ssp370,
       max(CASE WHEN scenario = 'ssp585' THEN value END) AS ssp585
FROM layers WHERE period = '2070-2100' AND scenario <> 'hist'
GROUP BY folder, variable, fips, county
"""

SCENARIO_PERIODS_SQL = """
SELECT s.scenario, p.period, p.start_year, p.end_year,
       CASE WHEN s.scenario = 'hist' THEN p.period = '1985-2015'
            ELSE p.period = '2035-2065' END AS is_default
FROM atlas_scenarios s JOIN map_periods p ON (s.scenario = 'hist') = p.is_hist
"""

PERIOD_MAP_FROM_LONG_TABLE_SQL = COUNTY_PERIOD_MAP_SQL
