"""The nightly refresh of everything the atlas serves.

One run: ingest the downloaded annual files into the stored long table (datasets found
again replace their earlier rows), reconcile the download list, finish the county
annual build from the grid stores (stores that are unchanged since are skipped), then rewrite
the serving tables from the stored tables: labelled map layers, model series,
ensemble series and baselines, and the grid-built county means. Each serving table is
written whole to its own folder; the result lists what was refreshed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.functions.units import to_display_units
from climatlas.operators.aggregation import baseline_mean, county_period_means, ensemble_mean
from climatlas.operators.lookups import attach_fips, attach_labels
from climatlas.operators.splice import file_series, future_targets
from climatlas.plans.annual import manifest_reconcile, read_annual_table, run_annual_ingest
from climatlas.plans.county import read_county_annual, run_county_annual_build
from climatlas.plans.maps import PERIOD_KEYS
from climatlas.plans.series import BASELINE_END, BASELINE_START, GROUP_KEYS, spliced_series
from climatlas.session import new_work_dir
from climatlas.sinks.tables import write_partitioned
from climatlas.sources.tables import broadcast_lookup, read_members, read_table


def serving_tables(spark: SparkSession, data_dir: str, long: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """The atlas's serving tables computed from a stored long annual table."""
    members = read_members(spark, data_dir)
    periods = broadcast_lookup(read_table(spark, data_dir, "map_periods"))
    member_long = long.where(F.col("model").isin(members))
    layers = ensemble_mean(county_period_means(member_long, periods), PERIOD_KEYS)
    layers = attach_labels(attach_fips(layers, read_table(spark, data_dir, "county_codes")),
                           read_table(spark, data_dir, "atlas_variables"),
                           read_table(spark, data_dir, "atlas_scenarios"),
                           read_table(spark, data_dir, "map_periods"))
    targets = future_targets(file_series(long))
    series = spliced_series(long, targets)
    member_series = series.where(F.col("model").isin(members))
    return {
        "map_layers": (layers, ["variable", "scenario"]),
        "model_series": (series, ["variable", "scenario"]),
        "ensemble_series": (ensemble_mean(member_series, GROUP_KEYS + ["year"]),
                            ["variable", "scenario"]),
        "baselines": (baseline_mean(member_series, GROUP_KEYS, BASELINE_START, BASELINE_END), []),
    }


def run_atlas_refresh(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the refresh into ``out_dir``; return ``(table, path, n_rows)`` per refreshed table."""
    annual_dir, rejects_dir = f"{out_dir}/county_annual_csv", f"{out_dir}/annual_rejects"
    run_annual_ingest(spark, read_table(spark, data_dir, "annual_lines"), annual_dir, rejects_dir)
    reconcile_dir = f"{out_dir}/downloads"
    manifest_reconcile(spark, data_dir).write.mode("overwrite").parquet(reconcile_dir)
    grid_table = run_county_annual_build(spark, read_table(spark, data_dir, "grid_daily"),
                                         read_table(spark, data_dir, "county_features"),
                                         f"{out_dir}/grid_build")
    long = read_annual_table(spark, annual_dir)
    written = {"county_annual_csv": annual_dir, "annual_rejects": rejects_dir,
               "downloads": reconcile_dir, "county_annual_grid": grid_table}
    for name, (df, partition_by) in serving_tables(spark, data_dir, long).items():
        path = f"{out_dir}/serving/{name}"
        write_partitioned(df, path, partition_by)
        written[name] = path
    grid_long = read_county_annual(spark, grid_table)
    path = f"{out_dir}/serving/grid_county_annual_display"
    (grid_long.withColumn("display_value", to_display_units("value", "variable"))
     .write.mode("overwrite").partitionBy("variable", "scenario").parquet(path))
    written["grid_county_annual_display"] = path
    counts = [(name, p, spark.read.parquet(p).count()) for name, p in sorted(written.items())]
    return spark.createDataFrame(counts, "table STRING, path STRING, n_rows BIGINT")


def atlas_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly refresh into a fresh folder under the shared checkpoint folder."""
    return run_atlas_refresh(spark, data_dir, new_work_dir(spark, "atlas"))
