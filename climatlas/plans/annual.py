"""Queries over the downloaded annual CSV files.

Every query here starts from the landed lines (``annual_lines``), parsed once per plan
by ``climatlas.sources.annual_csv``, and is a lazy DataFrame: filters reach the Parquet
scan and the whole plan runs as one Spark job when the result is used.

The ``*_SQL`` constants state the same results in DuckDB SQL over the input tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.functions.names import last_segment, parent_segment
from climatlas.functions.units import to_display_units
from climatlas.operators.aggregation import all_counties_mean
from climatlas.operators.lookups import lookup_fips
from climatlas.session import new_work_dir
from climatlas.sinks.tables import read_partitioned, replace_datasets
from climatlas.sinks.storage import delete_own_path
from climatlas.sources.annual_csv import (DATASET_KEYS, LONG_COLUMNS, LONG_SCHEMA, named_datasets,
                                          parse_annual_lines, read_csv_lines)
from climatlas.sources.tables import collect_lookup, read_table


def load_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long county annual table parsed from the landed CSV lines (raw units)."""
    return parse_annual_lines(read_table(spark, data_dir, "annual_lines")).long()


def run_annual_ingest(spark: SparkSession, lines: DataFrame, table_dir: str,
                      rejects_dir: str) -> None:
    """Ingest a batch of landed CSV lines into the stored long annual table.

    The table is Parquet partitioned by ``variable`` and ``scenario``. Each file of the
    batch takes its dataset's earlier rows away, also when it can no longer be read.
    Rejected files and cells go to the rejects table, keyed by path and reason, where a
    file that was repaired loses its old entries.
    """
    parsed = parse_annual_lines(lines)
    replace_datasets(spark, table_dir, parsed.long(), named_datasets(lines), DATASET_KEYS,
                     ["variable", "scenario"])
    replace_datasets(spark, rejects_dir, parsed.rejects(), lines.select("path"), ["path"], [])


def run_annual_folder_ingest(spark: SparkSession, folder: str, table_dir: str, rejects_dir: str) -> None:
    """``run_annual_ingest`` for all the files below ``folder``, read where they lie."""
    work = new_work_dir(spark, "csv-lines")
    run_annual_ingest(spark, read_csv_lines(spark, folder, work), table_dir, rejects_dir)
    delete_own_path(spark, work)


def read_annual_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored long annual table."""
    return read_partitioned(spark, table_dir, LONG_COLUMNS, LONG_SCHEMA)


def ingest_annual_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every downloaded annual CSV into the long county annual table.

    Runs the ingest job into a fresh folder under the shared checkpoint folder and
    returns the stored table.
    """
    work = new_work_dir(spark, "annual")
    table_dir, rejects_dir = f"{work}/county_annual", f"{work}/rejects"
    run_annual_ingest(spark, read_table(spark, data_dir, "annual_lines"), table_dir, rejects_dir)
    return read_annual_table(spark, table_dir)


def annual_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and cells that could not be read, one row per path and reason."""
    return parse_annual_lines(read_table(spark, data_dir, "annual_lines")).rejects()


def display_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every annual value with its display-unit value alongside."""
    long = load_annual(spark, data_dir)
    return long.withColumn("display_value", to_display_units("value", "variable"))


def all_counties_annual_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-wide annual value of every dataset: unweighted mean over its county columns."""
    return all_counties_mean(load_annual(spark, data_dir), DATASET_KEYS)


def annual_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year span, years, counties and missing cells of every accepted file."""
    long = load_annual(spark, data_dir)
    prof = long.groupBy(*DATASET_KEYS).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_distinct("year").cast("int").alias("n_years"),
        F.count_distinct("county").cast("int").alias("n_counties"),
        F.count("value").alias("n_values"),
        F.count_if(F.col("value").isNull()).alias("n_null"))
    gap = (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("int")
    return prof.select(*DATASET_KEYS, "first_year", "last_year", "n_years",
                       gap.alias("gap_years"), "n_counties", "n_values", "n_null")


def ensemble_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which member models have a file in each folder, variable and scenario."""
    files = parse_annual_lines(read_table(spark, data_dir, "annual_lines")).files.where("status IS NULL")
    present = files.select("folder", "variable", "scenario", "model").distinct()
    groups = present.select("folder", "variable", "scenario").distinct()
    # The member list is a small parameter; each group is expanded into one row per member.
    roster = F.array(*[F.struct(F.lit(r["model"]).alias("model"), F.lit(r["position"]).alias("position"))
                       for r in collect_lookup(read_table(spark, data_dir, "ensemble_models"))])
    expanded = groups.select("folder", "variable", "scenario", F.inline(roster))
    return (expanded.join(present.withColumn("has_file", F.lit(True)),
                          ["folder", "variable", "scenario", "model"], "left")
            .select("folder", "variable", "scenario", "model", "position",
                    F.coalesce("has_file", F.lit(False)).alias("has_file")))


def history_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years and counties both a model's history file and a scenario file cover."""
    long = load_annual(spark, data_dir)
    keys = ["folder", "model", "variable", "county", "year"]
    hist = long.where(F.col("scenario") == "hist").select(*keys, F.col("value").alias("hist_value"))
    fut = long.where(F.col("scenario") != "hist").select(*keys, "scenario",
                                                         F.col("value").alias("scenario_value"))
    return (fut.join(hist, keys)
            .select("folder", "model", "variable", "scenario", "county", "year",
                    "hist_value", "scenario_value", F.col("hist_value").alias("kept")))


def unmatched_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """County columns whose exact name has no code, per folder."""
    long = load_annual(spark, data_dir)
    codes = read_table(spark, data_dir, "county_codes").select("county")
    unmatched = long.join(codes, "county", "left_anti")
    return (unmatched.groupBy("folder", "county").agg(
        F.count_distinct("model", "scenario", "variable").cast("int").alias("n_files"),
        F.count("value").alias("n_values"))
        .withColumn("name_is_code", F.col("county").rlike("^[0-9]{5}$")))


def list_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county name in the annual data, sorted, with its code when known."""
    long = load_annual(spark, data_dir)
    names = long.groupBy("county").agg(F.count_distinct("folder").cast("int").alias("n_folders"))
    codes = read_table(spark, data_dir, "county_codes")
    return (lookup_fips(names, codes).select("county", "fips", "n_folders")
            .orderBy("county"))


def manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download list against the files present: failed and unlisted downloads."""
    url = F.trim(F.col("url"))
    listed = (read_table(spark, data_dir, "download_manifest")
              .select(url.alias("u")).where(F.col("u") != "")
              .select(F.split(F.col("u"), r"\?", 2)[0].alias("u"))
              .groupBy(parent_segment("u").alias("folder"), last_segment("u").alias("file_name"))
              .agg(F.count(F.lit(1)).cast("int").alias("listed_count")))
    present = (read_table(spark, data_dir, "annual_lines").select("path").distinct()
               .select(parent_segment("path").alias("folder"),
                       last_segment("path").alias("file_name"))
               .distinct().withColumn("downloaded", F.lit(True)))
    joined = listed.join(present, (listed.folder.eqNullSafe(present.folder))
                         & (listed.file_name == present.file_name), "full")
    return joined.select(
        F.coalesce(listed.folder, present.folder).alias("folder"),
        F.coalesce(listed.file_name, present.file_name).alias("file_name"),
        F.coalesce("listed_count", F.lit(0)).alias("listed_count"),
        F.coalesce("downloaded", F.lit(False)).alias("downloaded"))


# Reference SQL (DuckDB) for the queries above. ``ANNUAL_CTES`` is the shared parsing of
# the landed lines; each constant states what the query of the same name returns.

ANNUAL_CTES = r"""
WITH raw_lines AS (SELECT DISTINCT path, line_no, line FROM annual_lines),
cr_lines AS (
  SELECT path, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM raw_lines),
clean_lines AS (
  SELECT path, line_no,
         CASE WHEN line_no = 1 AND prefix(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM cr_lines),
csv_files AS (
  SELECT p.path,
         string_split(p.path, '/')[-2] AS folder,
         string_split(regexp_replace(string_split(p.path, '/')[-1], '\.csv$', ''), '_') AS parts,
         h.names,
         coalesce(list_position(h.names, 'year'), 0) AS year_pos
  FROM (SELECT DISTINCT path FROM clean_lines) p
  LEFT JOIN (SELECT path, string_split(line, ',') AS names FROM clean_lines WHERE line_no = 1) h
    USING (path)),
accepted AS (
  SELECT path, folder, parts[1] AS model, parts[2] AS scenario, parts[3] AS variable,
         names, year_pos
  FROM csv_files WHERE len(parts) = 3 AND year_pos > 0),
data_lines AS (
  SELECT a.*, string_split(c.line, ',') AS fields,
         TRY_CAST(string_split(c.line, ',')[a.year_pos] AS INTEGER) AS year
  FROM clean_lines c JOIN accepted a USING (path)
  WHERE c.line_no > 1 AND c.line <> ''),
counted AS (SELECT *, count(year) OVER (PARTITION BY path, year) AS n_lines FROM data_lines),
cells AS (
  SELECT path, folder, model, scenario, variable, year, n_lines,
         names[i] AS county, fields[i] AS txt
  FROM (SELECT *, unnest(range(1, len(names) + 1)) AS i FROM counted)
  WHERE i <> year_pos),
parsed AS (
  SELECT *,
         CASE WHEN txt IS NULL OR txt = '' OR lower(txt) = 'nan' THEN NULL
              ELSE TRY_CAST(txt AS DOUBLE) END AS value,
         (NOT (txt IS NULL OR txt = '' OR lower(txt) = 'nan') AND TRY_CAST(txt AS DOUBLE) IS NULL)
           OR year IS NULL AS bad
  FROM cells),
annual_long AS (
  SELECT folder, model, scenario, variable, year, county, value
  FROM parsed WHERE n_lines = 1 AND year IS NOT NULL),
members AS (SELECT model FROM ensemble_models),
display AS (
  SELECT *, CASE WHEN contains(variable, 'tas') THEN (value - 273.15) * 1.8 + 32
                 WHEN variable = 'hurs' THEN value * 100 ELSE value END AS display_value
  FROM annual_long)
"""

INGEST_ANNUAL_CSVS_SQL = ANNUAL_CTES + """
SELECT folder, model, scenario, variable, year, county, value FROM annual_long
"""

ANNUAL_CSV_REJECTS_SQL = ANNUAL_CTES + """
SELECT DISTINCT path, reason FROM (
  SELECT path, CASE WHEN len(parts) <> 3 THEN 'bad name' ELSE 'no year column' END AS reason
  FROM csv_files WHERE len(parts) <> 3 OR year_pos = 0
  UNION ALL SELECT path, 'bad cell' FROM parsed WHERE bad
  UNION ALL SELECT path, 'repeated year' FROM parsed WHERE n_lines > 1)
"""

DISPLAY_VALUES_SQL = ANNUAL_CTES + """
SELECT folder, model, scenario, variable, year, county, value, display_value FROM display
"""

ALL_COUNTIES_ANNUAL_MEAN_SQL = ANNUAL_CTES + """
SELECT folder, model, scenario, variable, year,
       CAST(count(value) AS INTEGER) AS n_counties, avg(value) AS value
FROM annual_long GROUP BY ALL
"""

ANNUAL_FILE_PROFILE_SQL = ANNUAL_CTES + """
SELECT folder, model, scenario, variable,
       min(year) AS first_year, max(year) AS last_year,
       CAST(count(DISTINCT year) AS INTEGER) AS n_years,
       CAST(max(year) - min(year) + 1 - count(DISTINCT year) AS INTEGER) AS gap_years,
       CAST(count(DISTINCT county) AS INTEGER) AS n_counties,
       count(value) AS n_values, count(*) - count(value) AS n_null
FROM annual_long GROUP BY ALL
"""

ENSEMBLE_MEMBERSHIP_SQL = ANNUAL_CTES + """
SELECT g.folder, g.variable, g.scenario, m.model, m.position,
       EXISTS (SELECT 1 FROM accepted a WHERE a.folder = g.folder AND a.variable = g.variable
               AND a.scenario = g.scenario AND a.model = m.model) AS has_file
FROM (SELECT DISTINCT folder, variable, scenario FROM accepted) g, ensemble_models m
"""

HISTORY_OVERLAP_SQL = ANNUAL_CTES + """
SELECT f.folder, f.model, f.variable, f.scenario, f.county, f.year,
       h.value AS hist_value, f.value AS scenario_value, h.value AS kept
FROM annual_long f JOIN annual_long h
  ON h.scenario = 'hist' AND f.scenario <> 'hist' AND h.folder = f.folder AND h.model = f.model
 AND h.variable = f.variable AND h.county = f.county AND h.year = f.year
"""

UNMATCHED_COUNTIES_SQL = ANNUAL_CTES + """
SELECT folder, county,
       CAST(count(DISTINCT model || '/' || scenario || '/' || variable) AS INTEGER) AS n_files,
       count(value) AS n_values,
       regexp_full_match(county, '[0-9]{5}') AS name_is_code
FROM annual_long
WHERE county NOT IN (SELECT county FROM county_codes)
GROUP BY folder, county
"""

LIST_COUNTIES_SQL = ANNUAL_CTES + """
SELECT a.county, c.fips, CAST(count(DISTINCT a.folder) AS INTEGER) AS n_folders
FROM annual_long a LEFT JOIN county_codes c USING (county)
GROUP BY a.county, c.fips
ORDER BY a.county
"""

MANIFEST_RECONCILE_SQL = r"""
WITH lines AS (SELECT split_part(trim(url), '?', 1) AS u FROM download_manifest WHERE trim(url) <> ''),
listed AS (
  SELECT string_split(u, '/')[-2] AS folder, string_split(u, '/')[-1] AS file_name,
         count(*) AS n
  FROM lines GROUP BY ALL),
present AS (
  SELECT DISTINCT string_split(path, '/')[-2] AS folder, string_split(path, '/')[-1] AS file_name
  FROM annual_lines)
SELECT coalesce(l.folder, p.folder) AS folder, coalesce(l.file_name, p.file_name) AS file_name,
       CAST(coalesce(l.n, 0) AS INTEGER) AS listed_count, p.file_name IS NOT NULL AS downloaded
FROM listed l FULL OUTER JOIN present p
  ON l.folder IS NOT DISTINCT FROM p.folder AND l.file_name = p.file_name
"""
