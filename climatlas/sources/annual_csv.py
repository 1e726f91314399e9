"""Reading downloaded annual CSV files from their landed lines.

Each file is ``<folder>/<model>_<scenario>_<variable>.csv``: a header ``year,<county>,...``
then one line per year, with county columns in a different order in every file. Files
arrive as rows ``(path, line_no, line)``, from a table or read from their folders. Columns are matched to names by position
within their own file only, so a multi-file CSV read (which matches by position across
files and silently swaps counties) is never used.

The plan is one join of every data line with its file's header, then an ``explode`` of
the fields. The header side is one row per file; adaptive execution broadcasts it when
it is small and otherwise keeps a shuffle join, splitting a hot file's partition if one
file holds a large share of all lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climatlas.functions.names import csv_name_is_valid, csv_name_parts, parent_segment
from climatlas.sinks.storage import qualified_path

DATASET_KEYS = ["folder", "model", "scenario", "variable"]
LONG_COLUMNS = DATASET_KEYS + ["year", "county", "value"]
LONG_SCHEMA = ("folder STRING, model STRING, scenario STRING, variable STRING, year INT, county STRING, "
               "value DOUBLE")

REJECT_BAD_NAME = "bad name"
REJECT_NO_YEAR = "no year column"
REJECT_BAD_CELL = "bad cell"
REJECT_REPEATED_YEAR = "repeated year"


def read_csv_lines(spark: SparkSession, root: str, work_dir: str) -> DataFrame:
    """Lines ``(path, line_no, line)`` of all files below the folder ``root``.

    ``path`` is relative to ``root``. Small files share a task and a large one is split, so
    only the metadata of a line tells its file and whether it stands in the file's first
    block. A file's header is the first line there; it gets number 1, and each other line
    a higher number of its own. Spark passes over files without a single byte. The lines are
    written to ``work_dir`` before they are numbered, so that all later steps see the same ones.
    """
    below = len(qualified_path(spark, root)) + 2

    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    scanned = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
               .select(path.substr(F.lit(below), F.length(path)).alias("path"),
                       (F.col("_metadata.file_block_start") == 0).alias("begins"),
                       F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")))
    scanned.write.parquet(work_dir)
    lines = spark.read.schema(scanned.schema).parquet(work_dir)
    first = lines.where("begins").groupBy("path").agg(F.min("place").alias("first"))
    number = F.when(F.col("place") == F.col("first"), 1).otherwise(F.col("place") + 2)
    return lines.join(first, "path").select("path", number.alias("line_no"), "line")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Exact repeats once; one trailing CR off every line, a leading BOM off line 1."""
    text = F.col("line")
    text = F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
    text = F.when((F.col("line_no") == 1) & text.startswith("\ufeff"),
                  text.substr(F.lit(2), F.length(text))).otherwise(text)
    return (lines.select("path", "line_no", "line").distinct()
            .select("path", "line_no", text.alias("line")))


def file_headers(clean: DataFrame) -> DataFrame:
    """One row per file: keys from its name, header names and the position of ``year``.

    ``status`` is NULL for an accepted file, otherwise the reason it is rejected.
    """
    parts = csv_name_parts("path")
    paths = clean.select("path").distinct()
    headers = (clean.where(F.col("line_no") == 1)
               .select("path", F.split(F.col("line"), ",", -1).alias("names")))
    year_pos = F.coalesce(F.array_position(F.col("names"), "year"), F.lit(0)).cast("int")
    valid = csv_name_is_valid("path")
    return (paths.join(headers, "path", "left")
            .select(
                "path",
                parent_segment("path").alias("folder"),
                F.when(valid, parts[0]).alias("model"),
                F.when(valid, parts[1]).alias("scenario"),
                F.when(valid, parts[2]).alias("variable"),
                "names",
                year_pos.alias("year_pos"),
                F.when(~valid, F.lit(REJECT_BAD_NAME))
                 .when(year_pos == 0, F.lit(REJECT_NO_YEAR)).alias("status")))


def named_datasets(lines: DataFrame) -> DataFrame:
    """The datasets that the files of ``lines`` are named for, readable or not."""
    parts = csv_name_parts("path")
    return (lines.select("path").distinct().where(csv_name_is_valid("path"))
            .select(parent_segment("path").alias("folder"), parts[0].alias("model"),
                    parts[1].alias("scenario"), parts[2].alias("variable")).distinct())


NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


@dataclass
class AnnualParse:
    """The parsed cells of every readable file and the status of every file."""

    files: DataFrame
    cells: DataFrame

    def long(self) -> DataFrame:
        """Long county annual table in raw units (rows of repeated years removed)."""
        return (self.cells.where(~F.col("repeated") & F.col("year").isNotNull())
                .select(*LONG_COLUMNS))

    def rejects(self) -> DataFrame:
        """One row per file and reason it could not be read in full."""
        file_rejects = (self.files.where(F.col("status").isNotNull())
                        .select("path", F.col("status").alias("reason")))
        cell_rejects = (self.cells.where(F.col("bad") | F.col("repeated"))
                        .select("path", F.explode(F.array_compact(F.array(
                            F.when(F.col("bad"), F.lit(REJECT_BAD_CELL)),
                            F.when(F.col("repeated"), F.lit(REJECT_REPEATED_YEAR))))).alias("reason")))
        return file_rejects.unionByName(cell_rejects).distinct()


def parse_annual_lines(lines: DataFrame) -> AnnualParse:
    """Parse landed CSV lines into long rows, keeping what is needed for rejects."""
    clean = clean_lines(lines)
    files = file_headers(clean)
    accepted = files.where(F.col("status").isNull()).drop("status")

    fields = F.split(F.col("line"), ",", -1)
    data = (clean.where(F.col("line_no") > 1)
            .join(accepted, "path")
            .select("path", *DATASET_KEYS, "names", "year_pos", "line", fields.alias("fields")))
    year_text = F.try_element_at(F.col("fields"), F.col("year_pos"))
    data = data.withColumn("year", year_text.try_cast("int"))
    # A wholly empty line carries no year and no values; a line whose year is not an
    # integer cannot be placed and is reported as a bad cell.
    data = data.where(F.col("line") != "")
    per_year = Window.partitionBy("path", "year")
    data = data.withColumn("repeated", F.col("year").isNotNull() & (F.count(F.lit(1)).over(per_year) > 1))

    cell = F.posexplode(F.arrays_zip(F.col("names").alias("county"), F.col("fields").alias("text")))
    cells = data.select("path", *DATASET_KEYS, "year", "year_pos", "repeated",
                        F.size("names").alias("n_names"), cell)
    cells = cells.where((F.col("pos") != F.col("year_pos") - 1) & (F.col("pos") < F.col("n_names")))
    missing = F.col("col.text").isNull() | (F.col("col.text") == "") | (F.lower("col.text") == "nan")
    text = F.trim("col.text")
    # The cast alone would also read "12d" and "Infinity".
    number = F.when(text.rlike(NUMBER), text.try_cast("double"))
    cells = cells.select(
        "path", *DATASET_KEYS, "year",
        F.col("col.county").alias("county"),
        F.when(missing, F.lit(None).cast("double")).otherwise(number).alias("value"),
        ((~missing & number.isNull()) | F.col("year").isNull()).alias("bad"),
        "repeated")
    cells = cells.where(F.col("year").isNotNull() | F.col("bad"))
    return AnnualParse(files=files, cells=cells)


class UnreadableFiles(ValueError):
    """Files or cells could not be read and the caller asked for strict reading."""


def read_annual(lines: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """The long table and the rejects; with ``strict``, any reject is an error."""
    parsed = parse_annual_lines(lines)
    rejects = parsed.rejects()
    if strict:
        found = rejects.limit(5).collect()
        if found:
            raise UnreadableFiles(", ".join(f"{r['path']}: {r['reason']}" for r in found))
    return parsed.long(), rejects
