"""Reading the atlas input tables and its small lookups.

Every table is a Parquet dataset ``<data_dir>/<name>.parquet``. Large tables are returned
as lazy DataFrames so that filters and column selections reach the Parquet scan.
Lookups (models, periods, variables, scenarios, county codes) are small by nature; the
helpers here check that before broadcasting or collecting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup that is broadcast to every task or collected as a parameter list.
MAX_LOOKUP_ROWS = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one input table."""
    return spark.read.parquet(table_path(data_dir, name))


def broadcast_lookup(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
    """Mark a lookup for broadcast after checking that it is small.

    A lookup above ``max_rows`` is returned unmarked, so that the optimizer plans an
    ordinary shuffle join for it instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def collect_lookup(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> list:
    """Collect a lookup used as a query parameter, refusing one that is not small."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"lookup has more than {max_rows} rows; join it instead of collecting")
    return rows


def read_members(spark: SparkSession, data_dir: str) -> list[str]:
    """The ensemble's member models in their listed order."""
    rows = collect_lookup(read_table(spark, data_dir, "ensemble_models")
                          .select("model", "position").orderBy("position", "model"))
    return [r["model"] for r in rows]
