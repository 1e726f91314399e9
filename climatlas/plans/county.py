"""County annual means from the daily grids, and what is built on them.

The county annual value of a store and year is a mean of means: each cell's mean over
the year's time steps, then the unweighted mean of the county's cell means. The cell
mask is computed once per grid and joined to every store's cell means; adaptive
execution broadcasts it when its runtime size is under the broadcast threshold and
otherwise joins by shuffle on the cell. The cell list is reduced to distinct cells within
each scan task, so raw rows are shuffled once, for the means.

The build job reads the daily rows of all changed stores in one pass and stores their county
means. It then commits store by store: each batch of stores replaces its
``variable=/scenario=/model=`` folders, and a store is marked complete, with the state of
its input, only after its batch is written. A later run skips the stores whose input is
unchanged, commits the means that a stopped run left, and builds the rest again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import batched, islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climatlas.functions.names import store_name_parts, store_variable
from climatlas.functions.units import to_display_units, year_of_time
from climatlas.operators.aggregation import baseline_mean, ensemble_mean, period_mean
from climatlas.operators.lookups import attach_labels
from climatlas.plans.annual import load_annual
from climatlas.plans.grid import (CELL, LANDED, cell_annual_means, distinct_rows,
                                  grid_cell_table, rows_of_stores, store_catalog, valid_rows, with_group_keys, with_store_keys)
from climatlas.plans.regions import cell_mask, state_regions
from climatlas.session import new_work_dir
from climatlas.sinks.storage import delete_own_path, list_names, path_exists, rename_path
from climatlas.sinks.tables import partition_folder, read_partitioned, replace_datasets, write_partitioned
from climatlas.sources.tables import broadcast_lookup, read_members, read_table

COUNTY_ANNUAL_KEYS = ["model", "scenario", "variable"]
TABLE_FOLDERS = ["variable", "scenario", "model"]
COUNTY_ANNUAL_COLUMNS = ["model", "scenario", "variable", "year", "fips", "county", "value"]
COUNTY_ANNUAL_SCHEMA = ("model STRING, scenario STRING, variable STRING, year INT, fips STRING, county STRING, "
                        "value DOUBLE")
COMMITTED_SCHEMA = "model STRING, scenario STRING, variable STRING, state STRING, committed_at TIMESTAMP"
DEFAULT_STORES_PER_BATCH = 32
COMMITTED = "_committed"
# Where the means of each pass over the daily rows lie, and which stores they hold.
MEANS, REDUCED = "means", "_reduced"
REDUCED_SCHEMA = "model STRING, scenario STRING, variable STRING, state STRING, run STRING"


class BuildRefused(ValueError):
    """The inputs would make the county annual table ambiguous."""


def check_store_keys(grid: DataFrame) -> None:
    """Refuse two valid stores with the same dataset key."""
    shared = (store_catalog(grid).where("valid").groupBy(*COUNTY_ANNUAL_KEYS)
              .agg(F.min("store").alias("first"), F.max("store").alias("last"))
              .where("first <> last").limit(1).collect())
    for r in shared:
        raise BuildRefused(f"stores {r['first']!r} and {r['last']!r} share the key "
                           f"{tuple(r[k] for k in COUNTY_ANNUAL_KEYS)}")


def check_name_conflicts(regions: DataFrame) -> None:
    """Refuse two codes of one state that share a county name."""
    conflicts = (regions.withColumn("state", F.substring("fips", 1, 2))
                 .groupBy("state", "county").agg(F.count_distinct("fips").alias("n"))
                 .where(F.col("n") >= 2))
    found = conflicts.limit(5).collect()
    if found:
        names = ", ".join(f"{r['county']} ({r['state']})" for r in found)
        raise BuildRefused(f"county names shared by several codes: {names}")


def county_means(annual: DataFrame, mask: DataFrame, keys: Sequence[str]) -> DataFrame:
    """County means of cell annual means, with every year of the span of each store.

    ``keys`` tell stores apart. The unassigned group is kept to find a store's span, by a
    window over its county-year rows (never its raw rows); then each county's years are
    filled from a per-county year map, so no branch of the plan is computed twice.
    """
    # No hint: adaptive execution broadcasts the mask when its runtime size is under the
    # broadcast threshold and otherwise joins by shuffle on the cell.
    labelled = annual.join(mask, CELL, "left")
    means = labelled.groupBy(*keys, "year", "fips", "county").agg(F.avg("value").alias("value"))
    store = Window.partitionBy(*keys)
    spans = (means.withColumn("y0", F.min("year").over(store))
             .withColumn("y1", F.max("year").over(store)))
    per_county = (spans.where(F.col("fips").isNotNull())
                  .groupBy(*keys, "fips", "county", "y0", "y1")
                  .agg(F.map_from_entries(F.collect_list(F.struct("year", "value"))).alias("by_year")))
    filled = per_county.select(*keys, "fips", "county", "by_year",
                               F.explode(F.sequence("y0", "y1")).alias("year"))
    return filled.select(*keys, "year", "fips", "county",
                         F.col("by_year")[F.col("year")].alias("value"))


def county_annual_from(clean: DataFrame, mask: DataFrame) -> DataFrame:
    """County annual means of deduplicated grid rows."""
    return county_means(cell_annual_means(clean), mask, COUNTY_ANNUAL_KEYS)


def county_annual_plan(spark: SparkSession, grid: DataFrame, features: DataFrame,
                       variable: str | None = None, scenarios: Sequence[str] | None = None,
                       models: Sequence[str] | None = None) -> DataFrame:
    """The whole county annual table as one lazy plan (no output written).

    With ``variable``, ``scenarios`` or ``models`` only the stores of these are read.
    """
    check_store_keys(grid)
    regions = state_regions(features)
    check_name_conflicts(regions)
    chosen = F.lit(True)
    if variable is not None:
        chosen = chosen & (F.col("variable") == variable)
    if scenarios is not None:
        chosen = chosen & F.col("scenario").isin(list(scenarios))
    if models is not None:
        chosen = chosen & F.col("model").isin(list(models))
    rows = valid_rows(spark, grid, chosen)
    return county_annual_from(distinct_rows(rows), cell_mask(grid_cell_table(rows), regions))


def load_county_annual(spark: SparkSession, data_dir: str, variable: str | None = None,
                       scenarios: Sequence[str] | None = None, models: Sequence[str] | None = None) -> DataFrame:
    return county_annual_plan(spark, read_table(spark, data_dir, "grid_daily"),
                              read_table(spark, data_dir, "county_features"), variable, scenarios, models)


def store_states(grid: DataFrame, features: DataFrame) -> DataFrame:
    """``(store, model, scenario, variable, state)`` of every valid store.

    ``state`` changes whenever the store's county means may: with rows that landed since or
    changed in place, with another store under the same key, and with any change of the outlines.
    """
    outlines = features.agg(F.count("*"), F.sum(F.pmod(F.xxhash64(F.to_json(F.struct("*"))), F.lit(1 << 40)))).first()
    rows = (rows_of_stores(grid, store_catalog(grid).where("valid")).groupBy("store")
            .agg(F.count("*").alias("n_rows"), F.max("loaded_at").alias("latest"),
                 F.sum(F.pmod(F.xxhash64("time", "lat", "lon", "value"), F.lit(1 << 24))).alias("content")))
    return with_store_keys(rows).select("store", *COUNTY_ANNUAL_KEYS, F.concat_ws(
        " ", "store", "n_rows", F.unix_micros("latest"), "content", *[F.lit(x) for x in outlines]).alias("state"))


def reduce_stores(spark: SparkSession, grid: DataFrame, regions: DataFrame, pending: DataFrame, out_dir: str) -> DataFrame:
    """Store the county means of the ``pending`` stores; returns these with the ``run`` that holds their means.

    One pass over the daily rows of all of them, whatever the size of later batches. Means that a
    stopped run left for the same state of a store are used as they are.
    """
    reduced = f"{out_dir}/{REDUCED}"
    keys = [*COUNTY_ANNUAL_KEYS, "state"]
    missing = pending
    if path_exists(spark, reduced):
        missing = pending.join(spark.read.schema(REDUCED_SCHEMA).parquet(reduced), keys, "left_anti")
    if not missing.isEmpty():
        run = f"r{uuid.uuid4().hex[:12]}"
        rows = rows_of_stores(grid, missing).select(*LANDED)
        means = county_annual_from(distinct_rows(rows), cell_mask(grid_cell_table(rows), regions))
        write_partitioned(means, f"{out_dir}/{MEANS}/run={run}", TABLE_FOLDERS, rebalance=True)
        missing.select(*keys, F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(reduced)
    runs = spark.read.schema(REDUCED_SCHEMA).parquet(reduced).groupBy(*keys).agg(F.max("run").alias("run"))
    return pending.join(runs, keys)


def read_means(spark: SparkSession, out_dir: str, stores: Sequence) -> DataFrame:
    """The stored county means of a few stores; only their folders are read."""
    root = f"{out_dir}/{MEANS}"
    folders = [partition_folder(root, {c: r[c] for c in ["run", *TABLE_FOLDERS]}) for r in stores]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], COUNTY_ANNUAL_SCHEMA)
    return (spark.read.schema(f"{COUNTY_ANNUAL_SCHEMA}, run STRING").option("basePath", root).parquet(*folders)
            .select(*COUNTY_ANNUAL_COLUMNS))


def run_county_annual_build(spark: SparkSession, grid: DataFrame, features: DataFrame,
                            out_dir: str, stores_per_batch: int = DEFAULT_STORES_PER_BATCH,
                            stop_after_batches: int | None = None) -> str:
    """Build the county annual table under ``out_dir``, or bring it up to date.

    Stores whose rows or outlines changed since they were committed are built again, the
    others are skipped. A store that is no longer in ``grid`` keeps its rows. Returns the
    table folder. ``stop_after_batches`` ends the run early, as a stop would; running again
    with the same inputs completes the table.
    """
    check_store_keys(grid)
    regions = state_regions(features)
    check_name_conflicts(regions)
    table, committed = f"{out_dir}/county_annual", f"{out_dir}/{COMMITTED}"
    pending_dir = f"{out_dir}/runs/{uuid.uuid4().hex[:12]}/pending"

    pending = store_states(grid, features)
    if path_exists(spark, committed):
        last = (spark.read.schema(COMMITTED_SCHEMA).parquet(committed).groupBy(*COUNTY_ANNUAL_KEYS)
                .agg(F.max_by("state", "committed_at").alias("state")))
        pending = pending.join(last, [*COUNTY_ANNUAL_KEYS, "state"], "left_anti")
    schema = pending.schema
    pending.write.parquet(pending_dir)
    pending = spark.read.schema(schema).parquet(pending_dir)
    if pending.isEmpty():
        return table

    ready = reduce_stores(spark, grid, regions, pending, out_dir)
    for batch in islice(batched(ready.orderBy("store").toLocalIterator(), stores_per_batch), stop_after_batches):
        built = spark.createDataFrame(batch, ready.schema)
        replace_datasets(spark, table, read_means(spark, out_dir, batch), built, COUNTY_ANNUAL_KEYS, TABLE_FOLDERS)
        (built.select(*COUNTY_ANNUAL_KEYS, "state", F.current_timestamp().alias("committed_at"))
         .coalesce(1).write.mode("append").parquet(committed))
    return table


def read_county_annual(spark: SparkSession, table: str) -> DataFrame:
    return read_partitioned(spark, table, COUNTY_ANNUAL_COLUMNS, COUNTY_ANNUAL_SCHEMA)


def build_county_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce all daily grid stores to county annual means and write the table and CSVs."""
    out = new_work_dir(spark, "county_annual")
    table = run_county_annual_build(spark, read_table(spark, data_dir, "grid_daily"),
                                    read_table(spark, data_dir, "county_features"), out)
    annual = read_county_annual(spark, table)
    write_annual_csvs(spark, annual_csv_lines(annual), f"{out}/csv")
    return annual


# Wide CSV export -------------------------------------------------------------------

def annual_csv_lines(annual: DataFrame, folder: Sequence[str] = ()) -> DataFrame:
    """The lines of one wide CSV file per dataset: header, then one line per year.

    With a ``folder`` column the file name begins with that folder.

    Counties are ordered by code; a value's text is Spark's shortest round-trip form of
    the double, and a missing value is an empty field.
    """
    keys = [*folder, *COUNTY_ANNUAL_KEYS]
    file_name = F.concat_ws("/", *folder, F.concat_ws("_", "model", "scenario", "variable"))
    cols = annual.groupBy(*keys).agg(
        F.array_sort(F.collect_set(F.struct("fips", "county"))).alias("cols"))
    yearly = annual.groupBy(*keys, "year").agg(
        F.map_from_entries(F.collect_list(F.struct("fips", F.col("value").cast("string"))))
        .alias("vals"))
    header = cols.select(*keys, F.lit(None).cast("int").alias("year"),
                         F.concat_ws(",", F.lit("year"),
                                     F.concat_ws(",", F.transform("cols", lambda c: c["county"])))
                         .alias("line"))
    body = yearly.join(cols, keys).select(
        *keys, "year",
        F.concat_ws(",", F.col("year").cast("string"),
                    F.concat_ws(",", F.transform("cols", lambda c: F.coalesce(
                        F.col("vals")[c["fips"]], F.lit(""))))).alias("line"))
    order = Window.partitionBy(*keys).orderBy(F.col("year").asc_nulls_first())
    return (header.unionByName(body)
            .select(F.concat(file_name, F.lit(".csv")).alias("file_name"),
                    (F.row_number().over(order)).cast("int").alias("line_no"), "year", "line"))


def write_annual_csvs(spark: SparkSession, lines: DataFrame, out_dir: str) -> list[str]:
    """Write one ``<model>_<scenario>_<variable>.csv`` per dataset into ``out_dir``.

    Each file's lines go to one task in line order; the part file is then renamed to
    the dataset's file name.
    """
    staging = f"{out_dir}/_parts_{uuid.uuid4().hex[:12]}"
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.partitionBy("file_name").text(staging))
    written = []
    for folder in list_names(spark, staging):
        if not folder.startswith("file_name="):
            continue
        name = unquote(folder[len("file_name="):])
        parts = [p for p in list_names(spark, f"{staging}/{folder}") if p.startswith("part-")]
        for p in parts:
            if not rename_path(spark, f"{staging}/{folder}/{p}", f"{out_dir}/{name}"):
                raise OSError(f"{name} was not put in place; its new content is in {staging}/{folder}")
            written.append(name)
    delete_own_path(spark, staging)
    return sorted(written)


def export_annual_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the county annual table as one wide CSV file per dataset; return the lines."""
    out = new_work_dir(spark, "annual_csv")
    table = run_county_annual_build(spark, read_table(spark, data_dir, "grid_daily"),
                                    read_table(spark, data_dir, "county_features"), out)
    lines = annual_csv_lines(read_county_annual(spark, table))
    write_annual_csvs(spark, lines, f"{out}/csv")
    return lines


# Atlas views built from the grid -----------------------------------------------------

GRID_MAP_VARIABLE, GRID_MAP_SCENARIO = "tas", "ssp370"
GRID_MAP_START, GRID_MAP_END = 2035, 2065
BASELINE_START, BASELINE_END = 1980, 2014


def grid_county_period_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default ensemble map computed from the grid-built county annual table."""
    members = read_members(spark, data_dir)
    annual = load_county_annual(spark, data_dir, GRID_MAP_VARIABLE, [GRID_MAP_SCENARIO], members)
    per_model = (period_mean(annual, ["model", "fips", "county"], GRID_MAP_START, GRID_MAP_END)
                 .withColumn("value", to_display_units("value", F.lit(GRID_MAP_VARIABLE))))
    return ensemble_mean(per_model, ["fips", "county"]).select(
        "fips", "county", "n_models", "value")


def grid_chart(spark: SparkSession, data_dir: str, place: list[str]) -> DataFrame:
    """Member series, ensemble and baseline of every ``place``: county columns, or none for
    the unweighted mean of all counties."""
    annual = load_county_annual(spark, data_dir, GRID_MAP_VARIABLE, ["hist", GRID_MAP_SCENARIO], read_members(spark, data_dir))
    per_year = annual.groupBy(*place, "model", "scenario", "year").agg(F.avg("value").alias("value"))
    priority = F.when(F.col("scenario") == "hist", 0).otherwise(1)
    # With no place at all the constant is the one group of the baseline.
    series = (per_year.groupBy(*place, F.lit(1).alias("one"), "model", "year")
              .agg(F.min_by("value", priority).alias("value"))
              .withColumn("value", to_display_units("value", F.lit(GRID_MAP_VARIABLE))))
    keys = [*place, "one"]
    base = baseline_mean(series, keys, BASELINE_START, BASELINE_END).select(*keys, "baseline")
    model_rows = series.select(*keys, F.lit("model").alias("kind"), "model", "year",
                               F.lit(None).cast("int").alias("n_models"), "value")
    ens_rows = ensemble_mean(series, [*keys, "year"]).select(
        *keys, F.lit("ensemble").alias("kind"), F.lit(None).cast("string").alias("model"), "year",
        "n_models", "value")
    return (model_rows.unionByName(ens_rows).join(base, keys, "left")
            .select(*place, "kind", "model", "year", "n_models", "value", "baseline"))


def grid_county_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default chart built from the grid: member series, ensemble and baseline."""
    return grid_chart(spark, data_dir, [])


def grid_county_time_series_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default chart of every single county, built from the grid."""
    return grid_chart(spark, data_dir, ["fips", "county"])


def grid_layers_from(annual: DataFrame, members: list[str], periods: DataFrame,
                     variables: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Labelled ensemble maps of every variable, scenario and valid period from a county
    annual table keyed by code (display units, each member model counted once)."""
    rows = annual.where(F.col("model").isin(members))
    paired = rows.join(broadcast_lookup(periods.select("period", "is_hist", "start_year",
                                                       "end_year")),
                       (F.col("scenario") == F.lit("hist")) == F.col("is_hist"))
    per_model = (period_mean(paired, ["model", "scenario", "variable", "period", "fips", "county"],
                             F.col("start_year"), F.col("end_year"))
                 .withColumn("value", to_display_units("value", "variable")))
    ens = ensemble_mean(per_model, ["variable", "scenario", "period", "fips", "county"])
    labelled = attach_labels(ens, variables, scenarios, periods)
    return labelled.select("variable", "scenario", "period", "fips", "county", "n_models", "value",
                           "variable_label", "unit_label", "range_min", "range_max",
                           "scenario_label", "period_label")


def grid_atlas_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled ensemble map built from the grid instead of the downloaded files."""
    members = read_members(spark, data_dir)
    return grid_layers_from(load_county_annual(spark, data_dir, models=members), members,
                            read_table(spark, data_dir, "map_periods"),
                            read_table(spark, data_dir, "atlas_variables"),
                            read_table(spark, data_dir, "atlas_scenarios"))


def grid_vs_csv_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """County annual means rebuilt from the grid against the downloaded annual files."""
    grid_rows = load_county_annual(spark, data_dir).select(
        "model", "scenario", "variable", "year", "fips", "county",
        F.col("value").alias("grid_value"))
    csv_rows = load_annual(spark, data_dir).select(
        "model", "scenario", "variable", "year", "county", "folder",
        F.col("value").alias("csv_value"))
    return (grid_rows.join(csv_rows, ["model", "scenario", "variable", "year", "county"])
            .select("model", "scenario", "variable", "year", "fips", "county", "folder",
                    "grid_value", "csv_value",
                    (F.col("csv_value") - F.col("grid_value")).alias("diff")))


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df``, stored and read back, so that what uses it several times does not compute it again."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def masked_clean_grid(spark: SparkSession, data_dir: str, together: Sequence[str] = ("store", "lat", "lon")) -> DataFrame:
    """Clean grid rows labelled with their county (cells outside every county dropped).

    Names are parsed and counties looked up once for each cell of a store, not in every row.
    ``dataset`` is the first store with the same model, scenario and variable. Rows that are equal in
    ``together`` lie in one task.
    """
    rows = valid_rows(spark, read_table(spark, data_dir, "grid_daily"))
    cells = written_once(with_group_keys(rows.groupBy("store", "lat", "lon").agg(F.count("*").alias("n_rows")), "n_rows"), "store-cells")
    mask = cell_mask(grid_cell_table(cells), state_regions(read_table(spark, data_dir, "county_features")))
    dataset = F.min("store").over(Window.partitionBy(*COUNTY_ANNUAL_KEYS)).alias("dataset")
    places = written_once(cells.select("*", dataset).join(mask.where("fips IS NOT NULL"), CELL).drop("n_rows"), "store-places")
    return distinct_rows(rows, together).join(broadcast_lookup(places), ["store", "lat", "lon"])


def county_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily county means: one value per store, time step and county."""
    # First within each store, which needs no further shuffle of daily rows.
    sums = masked_clean_grid(spark, data_dir, ["store", "time"]).groupBy("store", "dataset", "time", "fips").agg(
        F.count("value").alias("n_cells"), F.sum("value").alias("total"))
    means = sums.groupBy("dataset", "time", "fips").agg(
        F.count("*").alias("n_stores"), F.sum("n_cells").alias("n_cells"), F.try_divide(F.sum("total"), F.sum("n_cells")).alias("value"))
    return with_group_keys(means.withColumnRenamed("dataset", "store"), "n_stores").select(
        "model", "scenario", "variable", "time", year_of_time("time").alias("year"), "fips", "n_cells", "value")


def month_of_time(time: str) -> Column:
    """Month of a model time stamp written as text, in any calendar."""
    return F.get(F.split(time, "-"), F.lit(1)).try_cast("int")


def county_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal cycle of every county: ensemble mean of each month per map period.

    Means are taken over the time steps of a cell, the cells of a county, the years of the
    period and, in display units, the models. Rows are reduced to one for each cell, year
    and month in the tasks that remove repeats, before any further shuffle.
    """
    members = F.col("model").isin(read_members(spark, data_dir))
    rows = valid_rows(spark, read_table(spark, data_dir, "grid_daily"), members)
    mask = cell_mask(grid_cell_table(rows), state_regions(read_table(spark, data_dir, "county_features")))
    cells = with_group_keys(distinct_rows(rows).groupBy("store", "lat", "lon", "year", month_of_time("time").alias("month"))
                            .agg(F.count("*").alias("n_steps"), F.avg("value").alias("value")), "n_steps")
    months = (cells.join(mask.where("fips IS NOT NULL"), CELL)
              .groupBy("model", "scenario", "variable", "fips", "year", "month").agg(F.avg("value").alias("value")))
    periods = broadcast_lookup(read_table(spark, data_dir, "map_periods")
                               .select("period", "is_hist", "start_year", "end_year"))
    keys = ["variable", "scenario", "period", "fips", "month"]
    per_model = (months.join(periods, ((F.col("scenario") == "hist") == F.col("is_hist"))
                             & F.col("year").between(F.col("start_year"), F.col("end_year")))
                 .groupBy("model", *keys).agg(F.avg("value").alias("value"))
                 .withColumn("value", to_display_units("value", "variable")))
    return ensemble_mean(per_model, keys).select(*keys, "n_models", "value")


def model_skill_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate models by how well their historical runs match observed monthly means.

    A cell and month counts when the model and the observations both have a mean for it.
    """
    span = F.col("year").between(BASELINE_START, BASELINE_END) & F.col("value").isNotNull()
    grid = read_table(spark, data_dir, "grid_daily").where(
        (store_variable("store") == "tas") & (F.get(store_name_parts("store"), F.lit(1)) == "hist"))
    month = month_of_time("time").alias("month")
    modelled = (distinct_rows(valid_rows(spark, grid)).where(span)
                .groupBy("store", "lat", "lon", month).agg(F.avg("value").alias("modelled")))
    observed = (read_table(spark, data_dir, "observed_daily").select("time", "lat", "lon", "tas").distinct()
                .select("time", "lat", "lon", year_of_time("time").alias("year"), F.nanvl("tas", F.lit(None).cast("double")).alias("value"))
                .where(span).groupBy("lat", "lon", month).agg(F.avg("value").alias("observed")))
    diff = F.col("modelled") - F.col("observed")
    skill = with_store_keys(modelled.join(observed, ["lat", "lon", "month"]).groupBy("store").agg(
        F.count("*").alias("n_pairs"), F.avg(diff).alias("bias"), F.sqrt(F.avg(diff * diff)).alias("rmse")))
    order = Window.orderBy("rmse", "model", "member", "grid")  # one row for each store
    return skill.select(F.row_number().over(order).alias("rank"), "model", "member", "grid", "n_pairs", "bias", "rmse")


# Relative accuracy of the quantile sketch: 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000
QUANTILES = [0.1, 0.5, 0.9]


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily cell values per county and period.

    ``percentile_approx`` keeps a mergeable sketch per group, so a county's billions of
    values are summarised in partial aggregates before any shuffle.
    """
    rows = masked_clean_grid(spark, data_dir).where(F.col("value").isNotNull())
    periods = broadcast_lookup(read_table(spark, data_dir, "map_periods")
                               .select("period", "is_hist", "start_year", "end_year"))
    paired = rows.join(periods, ((F.col("scenario") == F.lit("hist")) == F.col("is_hist"))
                       & F.col("year").between(F.col("start_year"), F.col("end_year")))
    q = F.percentile_approx("value", QUANTILES, QUANTILE_ACCURACY)
    agg = paired.groupBy("dataset", "period", "fips").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return with_group_keys(agg.withColumnRenamed("dataset", "store"), "n").select("model", "scenario", "variable", "period", "fips", "n",
                      F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))
