"""The catalogue of every grid store and annual file, read from names alone.

Keys come from the object names before any value is read, so malformed names and
datasets that would overwrite each other are found up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climatlas.functions.names import csv_name_is_valid, csv_name_parts, parent_segment
from climatlas.plans.grid import store_catalog
from climatlas.sources.tables import read_members, read_table

CATALOG_COLUMNS = ["source", "path", "folder", "model", "scenario", "variable", "member",
                   "grid", "listed", "status"]


def catalog_objects(grid: DataFrame, lines: DataFrame, members: list[str]) -> DataFrame:
    """One row per store and per annual file, with keys, membership and status."""
    stores = store_catalog(grid).select(
        F.lit("grid").alias("source"), F.col("store").alias("path"),
        F.lit(None).cast("string").alias("folder"), "model", "scenario", "variable", "member",
        "grid", "valid")
    parts = csv_name_parts("path")
    valid = csv_name_is_valid("path")
    files = lines.select("path").distinct().select(
        F.lit("csv").alias("source"), "path", parent_segment("path").alias("folder"),
        F.when(valid, parts[0]).alias("model"), F.when(valid, parts[1]).alias("scenario"),
        F.when(valid, parts[2]).alias("variable"),
        F.lit(None).cast("string").alias("member"), F.lit(None).cast("string").alias("grid"),
        valid.alias("valid"))
    objects = stores.unionByName(files)
    key = Window.partitionBy("source", "folder", "model", "scenario", "variable", "grid")
    dup = F.count(F.lit(1)).over(key) >= 2
    status = (F.when(~F.col("valid"), F.lit("bad name"))
              .when(dup, F.lit("duplicate key")).otherwise(F.lit("ok")))
    listed = F.when(F.col("valid"), F.col("model").isin(members))
    return objects.select(*[c for c in CATALOG_COLUMNS if c not in ("listed", "status")],
                          listed.alias("listed"), status.alias("status"))


def dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid store and annual file with the keys read from its name."""
    return catalog_objects(read_table(spark, data_dir, "grid_daily"),
                           read_table(spark, data_dir, "annual_lines"),
                           read_members(spark, data_dir))


DATASET_CATALOG_SQL = r"""
WITH stores AS (
  SELECT store AS path,
         CASE WHEN instr(store, '/') > 0 THEN split_part(store, '/', 1) END AS variable,
         CASE WHEN instr(store, '/') > 0
              THEN string_split(substr(store, instr(store, '/') + 1), '_') END AS parts
  FROM (SELECT DISTINCT store FROM grid_daily)),
grid_objects AS (
  SELECT 'grid' AS source, path, CAST(NULL AS VARCHAR) AS folder,
         coalesce(length(variable) > 0, false) AND coalesce(len(parts) = 4, false)
           AND coalesce(list_bool_and(list_transform(parts, lambda p: length(p) > 0)), false) AS ok,
         variable, parts
  FROM stores),
grid_rows AS (
  SELECT source, path, folder, CASE WHEN ok THEN parts[1] END AS model,
         CASE WHEN ok THEN parts[2] END AS scenario, variable,
         CASE WHEN ok THEN parts[3] END AS member, CASE WHEN ok THEN parts[4] END AS grid, ok
  FROM grid_objects),
csv_objects AS (
  SELECT 'csv' AS source, path, string_split(path, '/')[-2] AS folder,
         string_split(regexp_replace(string_split(path, '/')[-1], '\.csv$', ''), '_') AS parts
  FROM (SELECT DISTINCT path FROM annual_lines)),
csv_rows AS (
  SELECT source, path, folder, CASE WHEN len(parts) = 3 THEN parts[1] END AS model,
         CASE WHEN len(parts) = 3 THEN parts[2] END AS scenario,
         CASE WHEN len(parts) = 3 THEN parts[3] END AS variable,
         CAST(NULL AS VARCHAR) AS member, CAST(NULL AS VARCHAR) AS grid, len(parts) = 3 AS ok
  FROM csv_objects),
objects AS (SELECT * FROM grid_rows UNION ALL SELECT * FROM csv_rows)
SELECT source, path, folder, model, scenario, variable, member, grid,
       CASE WHEN ok THEN model IN (SELECT model FROM ensemble_models) END AS listed,
       CASE WHEN NOT ok THEN 'bad name'
            WHEN count(*) OVER (PARTITION BY source, folder, model, scenario, variable, grid) >= 2
            THEN 'duplicate key' ELSE 'ok' END AS status
FROM objects
"""
