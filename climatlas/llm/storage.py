"""Intermediate tables of the corpus jobs, in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climatlas.session import new_work_dir
from climatlas.sinks.storage import delete_own_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it from there, so that a lost executor repeats only reads.

    The files stay for as long as the checkpoint folder's owner keeps them.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one job, which are deleted once nothing reads them any more."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``stored``; the table can be dropped."""
        path = new_work_dir(self.spark, name)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.made.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        for table, path in self.made:
            if any(table is t for t in tables):
                delete_own_path(self.spark, path)
