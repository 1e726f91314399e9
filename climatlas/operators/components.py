"""Connected patches of lattice cells, as iterated DataFrame joins.

Cells are nodes; two cells of one grid are neighbours when one coordinate is equal and
the other differs by one grid step. Neighbour pairs are found with equi-joins on the
shared coordinate and an integer half-step index (never by pairing all cells of a row).
Labels then converge by min-label propagation with pointer jumping: each round a cell
takes the smallest label among itself and its neighbours, then the label of its
label. The label of a patch is its cell with the smallest latitude, then longitude.
Every round is checkpointed to the shared checkpoint folder, so lineage stays short
and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.session import ensure_checkpoint_dir

NODE = ["grid", "lat", "lon"]


def _neighbour_pairs(cells: DataFrame, step: float, tol: float) -> DataFrame:
    """Directed neighbour pairs (both directions) among ``cells``."""
    half = step / 2.0
    idx = cells.select(*NODE, F.round(F.col("lon") / half).cast("long").alias("hx"),
                       F.round(F.col("lat") / half).cast("long").alias("hy"))
    offsets = F.explode(F.array(F.lit(1), F.lit(2), F.lit(3)))
    a = idx.select(*NODE, "hx", "hy", offsets.alias("d"))
    b = idx.select(*[F.col(c).alias(f"n_{c}") for c in NODE + ["hx", "hy"]])
    horizontal = a.join(b, (F.col("grid") == F.col("n_grid")) & (F.col("lat") == F.col("n_lat"))
                        & (F.col("hx") + F.col("d") == F.col("n_hx")))
    horizontal = horizontal.where(F.abs(F.col("n_lon") - F.col("lon") - F.lit(step)) <= F.lit(tol))
    vertical = a.join(b, (F.col("grid") == F.col("n_grid")) & (F.col("lon") == F.col("n_lon"))
                      & (F.col("hy") + F.col("d") == F.col("n_hy")))
    vertical = vertical.where(F.abs(F.col("n_lat") - F.col("lat") - F.lit(step)) <= F.lit(tol))
    one_way = horizontal.unionByName(vertical).select(*NODE, "n_lat", "n_lon")
    other_way = one_way.select("grid", F.col("n_lat").alias("lat"), F.col("n_lon").alias("lon"),
                               F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon"))
    return one_way.unionByName(other_way).distinct()


def connected_labels(spark: SparkSession, cells: DataFrame, step: float, tol: float) -> DataFrame:
    """``(grid, lat, lon, patch_lat, patch_lon)`` for every cell."""
    ensure_checkpoint_dir(spark)
    nodes = cells.select(*NODE).distinct()
    edges = _neighbour_pairs(nodes, step, tol).checkpoint()
    labels = nodes.select(*NODE, F.struct(F.col("lat").alias("a"), F.col("lon").alias("b"))
                          .alias("label")).checkpoint()
    while True:
        from_neighbours = (edges.join(labels.select("grid", F.col("lat").alias("n_lat"),
                                                    F.col("lon").alias("n_lon"), "label"),
                                      ["grid", "n_lat", "n_lon"])
                           .select(*NODE, "label"))
        best = (labels.unionByName(from_neighbours).groupBy(*NODE)
                .agg(F.min("label").alias("label")))
        pointer = best.select(F.col("grid").alias("p_grid"), F.col("lat").alias("p_lat"),
                              F.col("lon").alias("p_lon"), F.col("label").alias("p_label"))
        jumped = (best.join(pointer, (F.col("grid") == F.col("p_grid"))
                            & (F.col("label.a") == F.col("p_lat"))
                            & (F.col("label.b") == F.col("p_lon")), "left")
                  .select(*NODE, F.least(F.col("label"), F.coalesce(F.col("p_label"), F.col("label")))
                          .alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.select(*NODE, F.col("label").alias("old")), NODE)
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels.select(*NODE, F.col("label.a").alias("patch_lat"),
                         F.col("label.b").alias("patch_lon"))


def connected_patches(spark: SparkSession, cells: DataFrame, step: float, tol: float) -> DataFrame:
    """``cells`` with their patch's representative cell and the patch's size."""
    ensure_checkpoint_dir(spark)
    cells = cells.checkpoint()
    labels = connected_labels(spark, cells, step, tol)
    sizes = labels.groupBy("grid", "patch_lat", "patch_lon").agg(
        F.count(F.lit(1)).alias("patch_cells"))
    return cells.join(labels, NODE).join(sizes, ["grid", "patch_lat", "patch_lon"])
