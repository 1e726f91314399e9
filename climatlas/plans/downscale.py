"""Coarse model output brought to the 1 km grid.

Each model is off from the observations by an amount of its own, and knows nothing of hills,
coasts and towns within a coarse cell. Both are learnt as one number for each model and fine
cell: the observed mean of the fine cell less the model's historical mean of the coarse cell
around it, over 1980-2014. Added to every coarse value, it gives the fine cell its observed
climate and leaves the model's days and its projected change as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.functions.units import year_of_time
from climatlas.plans.grid import with_store_keys
from climatlas.sources.tables import read_table

REFERENCE_START, REFERENCE_END = 1980, 2014
COARSE_STEP_DEGREES = 0.25


def _known(value: str) -> Column:
    return F.when(~F.isnan(value), F.col(value))


def _in_reference() -> Column:
    return year_of_time("time").between(REFERENCE_START, REFERENCE_END)


def cells_within(fine: DataFrame, coarse: DataFrame, step: float = COARSE_STEP_DEGREES) -> DataFrame:
    """``fine(lat, lon, ...)`` with the centre ``(c_lat, c_lon)`` of the coarse cell around each.

    Both sides meet on tiles of a coarse cell's size, of which a coarse cell touches up to four.
    """
    half = step / 2

    def tile(value: Column) -> Column:
        return F.floor(value / step)

    def tiles(value: Column) -> Column:
        return F.explode(F.array_distinct(F.array(tile(value - half), tile(value + half))))

    around = (coarse.select(F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon")).distinct()
              .withColumn("ty", tiles(F.col("c_lat"))).withColumn("tx", tiles(F.col("c_lon"))))
    placed = fine.withColumns({"ty": tile(F.col("lat")), "tx": tile(F.col("lon"))})
    return (placed.join(around, ["ty", "tx"])
            .where((F.abs(F.col("lat") - F.col("c_lat")) < half) & (F.abs(F.col("lon") - F.col("c_lon")) < half))
            .drop("ty", "tx"))


def downscale(coarse: DataFrame, observed: DataFrame) -> DataFrame:
    """``(store, time, lat, lon, value)`` on the cells of ``observed`` for every row of ``coarse``.

    Exact repeats count once. The value is NULL where the coarse one is missing or the cell was
    never observed; one observed outside the reference years only is shifted to what was seen then.
    A model without historical values borrows the other models' mean.
    """
    # Clustered by cell, repeats and means need no further shuffle.
    climate = (observed.select("time", "lat", "lon", "tas").repartition("lat", "lon").distinct()
               .groupBy("lat", "lon").agg(F.coalesce(F.avg(F.when(_in_reference(), _known("tas"))), F.avg(_known("tas"))).alias("observed")))
    rows = with_store_keys(coarse.select("store", "time", "lat", "lon", "value").repartition("store", "lat", "lon").distinct()
                           .withColumn("value", _known("value")))
    history = (rows.where((F.col("scenario") == "hist") & _in_reference())
               .groupBy("model", "lat", "lon").agg(F.avg("value").alias("modelled")))
    usual = history.groupBy("lat", "lon").agg(F.avg("modelled").alias("usual"))
    changes = (rows.join(history, ["model", "lat", "lon"], "left").join(usual, ["lat", "lon"], "left")
               .select("store", "time", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"), "value",
                       F.coalesce("modelled", "usual").alias("modelled")))
    shift = F.col("observed") - F.coalesce("modelled", "observed")
    return (changes.join(cells_within(climate, coarse), ["c_lat", "c_lon"])
            .select("store", "time", "lat", "lon", (F.col("value") + shift).alias("value")))


def downscale_to_1km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature of every coarse store on the observed 1 km cells."""
    return downscale(read_table(spark, data_dir, "coarse_daily"), read_table(spark, data_dir, "observed_daily"))
