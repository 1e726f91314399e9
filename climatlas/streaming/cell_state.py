"""Annual means of single cells, kept current by remembering every time step that was counted.

Grid chunks land in about the order of time, but years are backfilled weeks later and chunks can
land twice. The stream keeps a short key of each row it has counted, so a repeated row changes
nothing, however old it is, and a late row adds to one mean; no other row is read or written again.

A batch appends what it adds to each cell and year: steps, values and their sum, in a folder of its
own. A replayed batch overwrites its folder with the same rows. The mean of a cell and year is that of
all its additions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.functions.names import store_name_is_valid
from climatlas.functions.units import clean_grid_value, year_of_time
from climatlas.plans.grid import CELL_ANNUAL_COLUMNS, with_store_keys

CELL_YEAR = ["store", "lat", "lon", "year"]
SCHEMA = "store STRING, lat DOUBLE, lon DOUBLE, year INT, n_steps BIGINT, n_values BIGINT, total DOUBLE, batch BIGINT"
# The keys of counted rows lie on disk, with one bounded buffer for all parts of the state.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def run_cell_year_stream(spark: SparkSession, source: DataFrame, out_dir: str) -> str:
    """Take in what has landed in ``source`` since the last run; returns the folder of the additions.

    Rows of stores with malformed names are left out. The state is kept in RocksDB, on disk, below
    the stream's checkpoint.
    """
    rows = source.where(store_name_is_valid("store")).select(
        "store", "lat", "lon", year_of_time("time").alias("year"), clean_grid_value("value").alias("value"),
        F.xxhash64("store", "lat", "lon").alias("cell"), F.xxhash64("time", "value").alias("step"))

    def append(batch: DataFrame, number: int) -> None:
        added = batch.groupBy(*CELL_YEAR).agg(F.count("*").alias("n_steps"), F.count("value").alias("n_values"), F.sum("value").alias("total"))
        added.write.mode("overwrite").parquet(f"{out_dir}/means/batch={number}")

    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        query = (rows.dropDuplicates(["cell", "step"]).writeStream.foreachBatch(append)
                 .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return f"{out_dir}/means"


def read_cell_years(spark: SparkSession, means: str) -> DataFrame:
    """The current mean of every store, cell and year."""
    total = (spark.read.schema(SCHEMA).parquet(means).groupBy(*CELL_YEAR)
             .agg(F.sum("n_steps").alias("n_steps"), F.sum("n_values").alias("n_values"),
                  F.try_divide(F.sum("total"), F.sum("n_values")).alias("value")))
    return with_store_keys(total).select(*CELL_ANNUAL_COLUMNS)
