"""Queries over the landed daily grid stores.

``grid_daily`` holds one row per store, time step and cell. A store is named
``<variable>/<model>_<scenario>_<member>_<grid>``; malformed names are refused before
any value is read: the distinct store names (metadata, one row per store) are checked
first and the scan is filtered to the valid ones, which Parquet evaluates against its
row-group statistics. Exact repeats (a chunk that landed twice) count once. Years come
from the time text, so every model calendar works.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climatlas.functions.names import store_name_is_valid, store_name_parts, store_variable
from climatlas.functions.units import clean_grid_value, to_display_units, year_of_time
from climatlas.operators.components import connected_patches
from climatlas.session import new_work_dir
from climatlas.sinks.tables import read_partitioned, write_partitioned
from climatlas.sources.tables import MAX_LOOKUP_ROWS, broadcast_lookup, read_members, read_table

STORE_KEYS = ["model", "scenario", "variable", "member", "grid"]
CELL = ["grid", "lat", "lon"]
ROW_KEY = ["store", "time", "iy", "ix"]
LANDED = ["store", "time", "iy", "ix", "lat", "lon", "value"]
DEDUP = ["store", "time", "lat", "lon", "value"]
SCAN_COLUMNS = STORE_KEYS + ["time", "year", "lat", "lon", "value"]
CELL_ANNUAL_COLUMNS = STORE_KEYS + ["lat", "lon", "year", "n_steps", "n_values", "value"]
# Landed rows of a task that removes repeats. Hash tables of this size stay fast, and small however large the grid.
ROWS_PER_TASK = 250_000
# Fraction of rows a preview keeps, and its seed.
PREVIEW_FRACTION = 0.001
PREVIEW_SEED = 20240101


def store_catalog(grid: DataFrame) -> DataFrame:
    """One row per distinct store name with its parsed keys and validity.

    Validity also depends on the count of the name's rows, which is never 0: a filter on it then
    stays above the aggregate, so that each name is parsed once and not in every row.
    """
    stores = grid.groupBy("store").agg(F.count(F.lit(1)).alias("n_rows"))
    parts = store_name_parts("store")
    valid = F.when(F.col("n_rows") > 0, store_name_is_valid("store")).otherwise(False)
    return stores.select(
        "store", store_variable("store").alias("variable"),
        F.when(valid, parts[0]).alias("model"), F.when(valid, parts[1]).alias("scenario"),
        F.when(valid, parts[2]).alias("member"), F.when(valid, parts[3]).alias("grid"),
        valid.alias("valid"))


def with_store_keys(df: DataFrame) -> DataFrame:
    """Add ``model, scenario, variable, member, grid`` parsed from ``store``.

    A name is split once for all of its keys, as this may run over every daily row.
    """
    def part(i: int):
        return F.try_element_at("name_parts", F.lit(i + 1))

    return df.select("*", store_name_parts("store").alias("name_parts")).select(
        "*", part(0).alias("model"), part(1).alias("scenario"), store_variable("store").alias("variable"),
        part(2).alias("member"), part(3).alias("grid")).drop("name_parts")


def with_group_keys(groups: DataFrame, count: str) -> DataFrame:
    """``with_store_keys`` for groups of rows: a name is parsed once in each group.

    The name is made to depend on the group's ``count`` of rows, which is never 0. Filters on its
    parts then stay above the grouping and do not parse the name of every single row.
    """
    return with_store_keys(groups.withColumn("store", F.when(F.col(count) > 0, F.col("store"))))


def rows_of_stores(grid: DataFrame, stores: DataFrame) -> DataFrame:
    """Rows of the named ``stores``; Parquet can skip row groups by a list of names, while it is short."""
    names = [r["store"] for r in stores.select("store").limit(MAX_LOOKUP_ROWS + 1).collect()]
    if len(names) <= MAX_LOOKUP_ROWS:
        return grid.where(F.col("store").isin(sorted(names)))
    return grid.join(stores.select("store"), "store", "left_semi")


def valid_rows(spark: SparkSession, grid: DataFrame, chosen: Column | None = None) -> DataFrame:
    """Rows of valid stores, only the columns the atlas uses (repeats not yet removed).

    ``chosen`` is a condition on the keys of a store. Each name is checked once, not in every row.
    """
    stores = store_catalog(grid).where("valid")
    return rows_of_stores(grid, stores if chosen is None else stores.where(chosen)).select(*LANDED)


def distinct_rows(rows: DataFrame, together: Sequence[str] = ("store", "lat", "lon")) -> DataFrame:
    """Exact repeats once, with year and missing values made NULL.

    Repeated rows are identical in every column, so a hash ``distinct`` is the
    deduplication. Rows are first clustered by store and cell, the one shuffle of raw
    rows: the distinct and every later per-cell aggregate (cell-year means) then run in
    the same tasks without another exchange. A cell holds one store's time steps, so no
    task receives more than one cell's series per store, however hot the store. Within a
    store the array indices and the cell centre name the same cell, so only the centre is
    carried through the shuffle. Sums over the cells of a time step name the columns to keep
    ``together`` instead.
    """
    return clean_grid_values(cluster_rows(rows, together).distinct())


def cluster_rows(rows: DataFrame, together: Sequence[str] = ("store", "lat", "lon")) -> DataFrame:
    """Landed rows hash-partitioned, by default by store and cell: the one shuffle of raw rows.

    The number of partitions grows with the rows, which are counted first, so that tasks keep their size.
    """
    tasks = max(rows.count() // ROWS_PER_TASK + 1, rows.sparkSession.sparkContext.defaultParallelism)
    return rows.select(*DEDUP).repartition(tasks, *together)


def clean_grid_values(df: DataFrame) -> DataFrame:
    """Add ``year`` and make missing values (NULL, NaN, fill value) NULL."""
    return (df.withColumn("year", year_of_time("time"))
            .withColumn("value", clean_grid_value("value")))


def clean_grid(spark: SparkSession, grid: DataFrame) -> DataFrame:
    """The clean grid: valid stores, exact repeats once, year and missing values set."""
    return with_store_keys(distinct_rows(valid_rows(spark, grid))).select(*SCAN_COLUMNS)


def load_clean_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_grid(spark, read_table(spark, data_dir, "grid_daily"))


def grid_cell_table(valid: DataFrame) -> DataFrame:
    """Distinct cells ``(grid, lat, lon)`` of valid store rows."""
    if "grid" not in valid.columns:
        valid = with_group_keys(valid.groupBy("store", "lat", "lon").agg(F.count("*").alias("n_rows")), "n_rows")
    return valid.select(*CELL).distinct()


def store_cell_annual(distinct: DataFrame) -> DataFrame:
    """Each cell's annual mean per store name, from deduplicated rows."""
    return distinct.groupBy("store", "lat", "lon", "year").agg(
        F.count(F.lit(1)).alias("n_steps"), F.count("value").alias("n_values"),
        F.avg("value").alias("value"))


def cell_annual_means(clean: DataFrame) -> DataFrame:
    """Each cell's annual mean per store: steps, valid values and their mean."""
    if "store" in clean.columns:
        return with_group_keys(store_cell_annual(clean), "n_steps").select(*CELL_ANNUAL_COLUMNS)
    return clean.groupBy(*STORE_KEYS, "lat", "lon", "year").agg(
        F.count(F.lit(1)).alias("n_steps"), F.count("value").alias("n_values"),
        F.avg("value").alias("value")).select(*CELL_ANNUAL_COLUMNS)


def write_bucketed_grid(clean: DataFrame, path: str, table: str, buckets: int) -> DataFrame:
    """Store the clean grid as ``table`` in buckets of whole cells, and return it.

    All rows of a store's cell lie in one bucket, in the order of cells. Means over a cell's
    days, and any later ones with other units or years, then need no shuffle of daily rows.
    """
    cell = [*STORE_KEYS, "lat", "lon"]
    clean.write.option("path", path).bucketBy(buckets, *cell).sortBy(*cell).saveAsTable(table)
    return clean.sparkSession.table(table)


def write_clean_grid(clean: DataFrame, path: str) -> None:
    """Store the clean grid as Parquet partitioned by variable and scenario."""
    write_partitioned(clean, path, ["variable", "scenario"], rebalance=True)


def scan_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed stores into clean rows, stored partitioned by variable and scenario."""
    path = f"{new_work_dir(spark, 'grid')}/clean_grid"
    write_clean_grid(load_clean_grid(spark, data_dir), path)
    return read_partitioned(spark, path, SCAN_COLUMNS)


def grid_store_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores whose names do not carry the expected keys, with their distinct row counts."""
    grid = read_table(spark, data_dir, "grid_daily")
    return (rows_of_stores(grid, store_catalog(grid).where("NOT valid")).distinct()
            .groupBy("store").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("store", F.lit("bad name").alias("reason"), "n_rows"))


def grid_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and year: time steps, cells, valid and missing values."""
    rows = valid_rows(spark, read_table(spark, data_dir, "grid_daily"))
    # Repeats do not matter to the distinct time steps, which are few in each task that reads rows.
    steps = (rows.select("store", "time").distinct().groupBy("store", year_of_time("time").alias("year"))
             .agg(F.count("*").alias("n_steps")))
    cells = (store_cell_annual(distinct_rows(rows)).groupBy("store", "year")
             .agg(F.count("*").alias("n_cells"), F.sum("n_values").alias("n_values"),
                  F.sum(F.col("n_steps") - F.col("n_values")).alias("n_missing")))
    same_year = (steps["store"] == cells["store"]) & steps["year"].eqNullSafe(cells["year"])
    per_store = cells.join(steps, same_year).select(cells["*"], steps["n_steps"])
    return with_store_keys(per_store).select(*STORE_KEYS, "year", "n_steps", "n_cells",
                                             "n_values", "n_missing")


def grid_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each store that landed more than once, before deduplication."""
    # Rows of one cell together: both counts below then need no further shuffle of rows.
    grid = read_table(spark, data_dir, "grid_daily").repartition("store", "iy", "ix")
    others = F.struct("lat", "lon", "value", "loaded_at")
    per_key = grid.groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("n"),
                                         F.count_distinct(others).alias("d"))
    return (per_key.groupBy("store").agg(
        F.sum("n").alias("n_rows"), F.sum("d").alias("n_distinct"),
        F.count_if(F.col("d") >= 2).alias("n_keys_conflicting"))
        .select("store", "n_rows", "n_distinct",
                (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
                "n_keys_conflicting"))


def store_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's time axis: span, steps, leap days, 30-day Februaries, sub-daily steps."""
    grid = read_table(spark, data_dir, "grid_daily").select("store", "time")
    month_day = F.substring("time", 6, 5)
    cal = grid.groupBy("store").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.count_distinct("time").alias("n_steps"),
        F.max(month_day == "02-29").alias("has_feb29"),
        F.max(month_day == "02-30").alias("has_day30_feb"),
        F.max(F.length("time") > 10).alias("sub_daily"))
    return cal.select("store", "first_time", "last_time", "n_steps", "has_feb29",
                      "has_day30_feb", "sub_daily",
                      year_of_time("first_time").alias("first_year"),
                      year_of_time("last_time").alias("last_year"))


DAY_MICROS = 86_400_000_000


def landing_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that landed after newer years of their store, per store and landing date.

    Work is done on aggregates, never on one store's raw rows in a single task: rows are
    first counted per (store, landing instant, year); the running maximum of landed
    years runs over the distinct landing instants of a store, and the earliest landing
    of any later year over the store's distinct years.
    """
    g = (read_table(spark, data_dir, "grid_daily")
         .select("store", "loaded_at", year_of_time("time").alias("year")))
    counts = g.groupBy("store", "loaded_at", "year").agg(F.count(F.lit(1)).alias("n"))
    landings = counts.groupBy("store", "loaded_at").agg(F.max("year").alias("landed_max"))
    before = Window.partitionBy("store").orderBy("loaded_at").rowsBetween(
        Window.unboundedPreceding, -1)
    landings = landings.select("store", "loaded_at",
                               F.max("landed_max").over(before).alias("prior_max_year"))
    years = counts.groupBy("store", "year").agg(F.min("loaded_at").alias("first_landing"))
    later = Window.partitionBy("store").orderBy(F.col("year").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    years = years.select("store", "year",
                         F.min("first_landing").over(later).alias("later_years_first"))
    rows = counts.join(landings, ["store", "loaded_at"]).join(years, ["store", "year"])
    late = F.coalesce(F.col("prior_max_year") > F.col("year"), F.lit(False))
    lag = F.floor((F.unix_micros("loaded_at") - F.unix_micros("later_years_first")) / DAY_MICROS).cast("int")
    landing_date = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / DAY_MICROS).cast("int"))
    return (rows.groupBy("store", landing_date.alias("landing_date"))
            .agg(F.sum("n").alias("n_rows"),
                 F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("n_late"),
                 F.max(F.when(late, lag)).alias("max_lag_days")))


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cells of each grid with the number of stores covering them."""
    rows = valid_rows(spark, read_table(spark, data_dir, "grid_daily"))
    # A valid store name maps one-to-one to its (model, scenario, variable, member, grid).
    per_store = with_store_keys(rows.select("store", "lat", "lon").distinct())
    return per_store.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n_stores"))


def load_cell_annual(spark: SparkSession, data_dir: str, chosen: Column | None = None) -> DataFrame:
    grid = read_table(spark, data_dir, "grid_daily")
    return cell_annual_means(distinct_rows(valid_rows(spark, grid, chosen)))


def cell_annual_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual mean of every grid cell for every store."""
    return load_cell_annual(spark, data_dir)


def grid_preview_sample(spark: SparkSession, data_dir: str,
                        fraction: float = PREVIEW_FRACTION, seed: int = PREVIEW_SEED) -> DataFrame:
    """A uniform random sample of the clean grid: each row kept with probability ``fraction``.

    Rows are drawn by a hash of their content. Exact repeats share it, so only the sample
    has to be shuffled to remove them.
    """
    steps = 1 << 30
    drawn = F.pmod(F.xxhash64(F.lit(seed), *DEDUP), F.lit(steps)) < int(fraction * steps)
    return clean_grid(spark, read_table(spark, data_dir, "grid_daily").where(drawn))


def cell_period_means(annual: DataFrame, members: list[str], periods: DataFrame) -> DataFrame:
    """Ensemble period mean of every cell, per variable, scenario and valid period."""
    rows = annual.where(F.col("model").isin(members)).join(
        broadcast_lookup(periods.select("period", "is_hist", "start_year", "end_year")),
        ((F.col("scenario") == F.lit("hist")) == F.col("is_hist"))
        & F.col("year").between(F.col("start_year"), F.col("end_year")))
    per_model = (rows.groupBy("model", "variable", "scenario", "period", *CELL)
                 .agg(F.avg("value").alias("raw"))
                 .withColumn("value", to_display_units("raw", "variable")))
    return (per_model.groupBy("variable", "scenario", "period", *CELL)
            .agg(F.count("value").cast("int").alias("n_models"), F.avg("value").alias("value"))
            .select("variable", "scenario", "period", *CELL, "n_models", "value"))


def cell_period_mean_raster(spark: SparkSession, data_dir: str, chosen: Column | None = None) -> DataFrame:
    """High-resolution map: ensemble period mean of every grid cell, in display units.

    With ``chosen``, a condition on the keys of a store, only the rows of these stores are read.
    """
    members = read_members(spark, data_dir)
    of_members = F.col("model").isin(members)
    annual = load_cell_annual(spark, data_dir, of_members if chosen is None else of_members & chosen)
    return cell_period_means(annual, members, read_table(spark, data_dir, "map_periods"))


# Warming hot spots compare the late-century high-emission map with the recent past.
HOTSPOT_VARIABLE = "tas"
HOTSPOT_FUTURE = ("ssp370", "2070-2100")
HOTSPOT_PAST = ("hist", "1985-2015")
# Neighbouring cells differ by one grid step in one coordinate.
GRID_STEP_DEGREES = 0.01
STEP_TOLERANCE = 1e-9


def hotspot_cells(raster: DataFrame) -> DataFrame:
    """Cells whose projected change is above their grid's mean change."""
    def value_of(scenario: str, period: str) -> Column:
        return F.max(F.when((F.col("scenario") == scenario) & (F.col("period") == period), F.col("value")))

    # A cell has one value for each scenario and period; both come from one pass over the raster.
    change = (raster.where(F.col("variable") == HOTSPOT_VARIABLE).groupBy(*CELL)
              .agg((value_of(*HOTSPOT_FUTURE) - value_of(*HOTSPOT_PAST)).alias("change"))
              .where(F.col("change").isNotNull()))
    grid_mean = change.groupBy("grid").agg(F.avg("change").alias("grid_mean"))
    return (change.join(grid_mean, "grid").where(F.col("change") > F.col("grid_mean"))
            .drop("grid_mean"))


def hotspot_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected patches of cells with above-average projected warming."""
    chosen = (F.col("variable") == HOTSPOT_VARIABLE) & F.col("scenario").isin(HOTSPOT_FUTURE[0], HOTSPOT_PAST[0])
    hot = hotspot_cells(cell_period_mean_raster(spark, data_dir, chosen))
    return connected_patches(spark, hot, GRID_STEP_DEGREES, STEP_TOLERANCE).select(
        "grid", "lat", "lon", "change", "patch_lat", "patch_lon", "patch_cells")


# Reference SQL (DuckDB) for the queries above.

GRID_CTES = r"""
WITH stores AS (
  SELECT store,
         CASE WHEN instr(store, '/') > 0 THEN split_part(store, '/', 1) END AS variable,
         CASE WHEN instr(store, '/') > 0
              THEN string_split(substr(store, instr(store, '/') + 1), '_') END AS parts
  FROM (SELECT DISTINCT store FROM grid_daily)),
valid_stores AS (
  SELECT store, variable, parts[1] AS model, parts[2] AS scenario, parts[3] AS member,
         parts[4] AS grid
  FROM stores
  WHERE coalesce(length(variable) > 0, false) AND len(parts) = 4
    AND list_bool_and(list_transform(parts, lambda p: length(p) > 0))),
clean AS (
  SELECT s.model, s.scenario, s.variable, s.member, s.grid, g.time,
         TRY_CAST(split_part(g.time, '-', 1) AS INTEGER) AS year, g.lat, g.lon,
         CASE WHEN g.value IS NULL OR isnan(g.value) OR g.value = 1e20 THEN NULL
              ELSE g.value END AS value
  FROM (SELECT DISTINCT * FROM grid_daily) g JOIN valid_stores s USING (store)),
cell_annual AS (
  SELECT model, scenario, variable, member, grid, lat, lon, year, count(*) AS n_steps,
         count(value) AS n_values, avg(value) AS value
  FROM clean GROUP BY ALL)
"""

SCAN_GRID_SQL = GRID_CTES + "SELECT * FROM clean"

GRID_STORE_REJECTS_SQL = GRID_CTES + """
SELECT store, 'bad name' AS reason, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM grid_daily)
WHERE store NOT IN (SELECT store FROM valid_stores) GROUP BY store
"""

GRID_COMPLETENESS_SQL = GRID_CTES + """
SELECT model, scenario, variable, member, grid, year, count(DISTINCT time) AS n_steps,
       count(DISTINCT (lat, lon)) AS n_cells, count(value) AS n_values,
       count(*) - count(value) AS n_missing
FROM clean GROUP BY ALL
"""

GRID_DUPLICATE_AUDIT_SQL = """
WITH d AS (SELECT store, time, iy, ix, count(*) AS n FROM (SELECT DISTINCT * FROM grid_daily)
           GROUP BY ALL)
SELECT store, sum(n_rows)::BIGINT AS n_rows, sum(n)::BIGINT AS n_distinct,
       (sum(n_rows) - sum(n))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE n >= 2) AS n_keys_conflicting
FROM d JOIN (SELECT store, time, iy, ix, count(*) AS n_rows FROM grid_daily GROUP BY ALL) r
  USING (store, time, iy, ix)
GROUP BY store
"""

STORE_CALENDARS_SQL = """
SELECT store, min(time) AS first_time, max(time) AS last_time, count(DISTINCT time) AS n_steps,
       bool_or(substr(time, 6, 5) = '02-29') AS has_feb29,
       bool_or(substr(time, 6, 5) = '02-30') AS has_day30_feb,
       bool_or(length(time) > 10) AS sub_daily,
       TRY_CAST(split_part(min(time), '-', 1) AS INTEGER) AS first_year,
       TRY_CAST(split_part(max(time), '-', 1) AS INTEGER) AS last_year
FROM grid_daily GROUP BY store
"""

LANDING_LATENESS_SQL = """
WITH g AS (SELECT store, loaded_at, TRY_CAST(split_part(time, '-', 1) AS INTEGER) AS year
           FROM grid_daily),
first_by_year AS (SELECT store, year, min(loaded_at) AS first_at FROM g GROUP BY ALL),
flagged AS (
  SELECT g.store, g.loaded_at, g.year,
         EXISTS (SELECT 1 FROM g e WHERE e.store = g.store AND e.loaded_at < g.loaded_at
                 AND e.year > g.year) AS late,
         (SELECT min(f.first_at) FROM first_by_year f WHERE f.store = g.store AND f.year > g.year)
           AS later_first
  FROM g)
SELECT store, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS landing_date, count(*) AS n_rows,
       count(*) FILTER (WHERE late) AS n_late,
       CAST(max(CASE WHEN late THEN floor((epoch(loaded_at) - epoch(later_first)) / 86400) END)
            AS INTEGER) AS max_lag_days
FROM flagged GROUP BY ALL
"""

GRID_CELLS_SQL = GRID_CTES + """
SELECT grid, lat, lon, count(DISTINCT (model, scenario, variable, member)) AS n_stores
FROM grid_daily JOIN valid_stores USING (store) GROUP BY grid, lat, lon
"""

CELL_ANNUAL_MEAN_SQL = GRID_CTES + "SELECT * FROM cell_annual"

CELL_PERIOD_MEAN_RASTER_SQL = GRID_CTES + """
, per_model_raw AS (
  SELECT a.model, a.variable, a.scenario, p.period, a.grid, a.lat, a.lon, avg(a.value) AS raw
  FROM cell_annual a JOIN map_periods p
    ON (a.scenario = 'hist') = p.is_hist AND a.year BETWEEN p.start_year AND p.end_year
  WHERE a.model IN (SELECT model FROM ensemble_models)
  GROUP BY a.model, a.variable, a.scenario, p.period, a.grid, a.lat, a.lon),
per_model AS (
  SELECT *, CASE WHEN contains(variable, 'tas') THEN (raw - 273.15) * 1.8 + 32
                 WHEN variable = 'hurs' THEN raw * 100 ELSE raw END AS value
  FROM per_model_raw)
SELECT variable, scenario, period, grid, lat, lon, CAST(count(value) AS INTEGER) AS n_models,
       avg(value) AS value
FROM per_model GROUP BY ALL
"""
