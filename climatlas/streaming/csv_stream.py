"""Ingesting annual CSV files while their lines are still arriving.

Lines of one file may arrive over several micro-batches and in any order, so a file is
always judged on every line landed so far, never on one batch's part of it. Each
micro-batch (``foreachBatch``):

1. appends its lines to ``lines``, partitioned by batch id (a replayed batch overwrites
   its own folder);
2. re-parses every file the batch touched from all of its landed lines;
3. replaces those files' rows in the long annual table (partitioned by variable and
   scenario) and their rows in the rejects table.

When every line has arrived, the long table and the rejects equal a batch ingest of the
whole input. The stream checkpoint records committed batches; all writes are
overwrites of the touched datasets, so a replay neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.plans.annual import read_annual_table, run_annual_ingest
from climatlas.sinks.storage import path_exists


class CsvStreamTables:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.lines = f"{self.root}/lines"
        self.long = f"{self.root}/county_annual"
        self.rejects = f"{self.root}/rejects"
        self.checkpoint = f"{self.root}/_checkpoint"


def csv_batch_handler(spark: SparkSession, tables: CsvStreamTables):
    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.select("path", "line_no", "line").withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(tables.lines))
        landed = spark.read.parquet(tables.lines)
        touched = landed.where(F.col("batch") == batch_id).select("path").distinct()
        if touched.isEmpty():
            return
        lines = landed.join(touched, "path", "left_semi").select("path", "line_no", "line")
        run_annual_ingest(spark, lines, tables.long, tables.rejects)

    return handle


def run_csv_stream(spark: SparkSession, source: DataFrame, root: str) -> CsvStreamTables:
    """Process everything the streaming ``source`` of landed lines has, then stop."""
    tables = CsvStreamTables(root)
    query = (source.writeStream.foreachBatch(csv_batch_handler(spark, tables))
             .option("checkpointLocation", tables.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return tables


def read_stream_long(spark: SparkSession, tables: CsvStreamTables) -> DataFrame:
    return read_annual_table(spark, tables.long)


def read_stream_rejects(spark: SparkSession, tables: CsvStreamTables) -> DataFrame:
    if not path_exists(spark, tables.rejects):
        return spark.createDataFrame([], "path STRING, reason STRING")
    return spark.read.parquet(tables.rejects).select("path", "reason")
