"""Shards of nearly equal size that never part equal texts.

The order of the corpus is that of a hash of the text, in 32,768 steps, so equal texts share a
step. A step is the atom: its size is the sum of its documents. The shards are contiguous runs
of atoms with the smallest possible largest shard. That capacity is found by binary search:
a capacity is feasible if filling shards greedily, atom by atom, needs no more shards than
there are; the cuts are those of the greedy filling. An atom above the fair share of what is
left, such as a text with very many copies, has a shard to itself.

All of this is DataFrame and SQL expressions. The search runs over one row of 32,768 sizes,
whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climatlas.llm.storage import stored
from climatlas.sources.tables import read_table

SHARDS = 24
ATOMS = 1 << 15
#: Parts of a shard that are numbered side by side.
PARTS = 512
RECORD_BYTES = 8

_FILLED = """aggregate({sizes}, struct(1L AS shards, 0L AS fill), (a, x) ->
    if(a.fill + x > {capacity}, struct(a.shards + 1L AS shards, x AS fill),
       struct(a.shards AS shards, a.fill + x AS fill)), a -> a.shards)"""


def cut_points(sizes: DataFrame, shards: int) -> DataFrame:
    """``(atom, shard)`` for ``sizes(atom, size)``, whose atoms have a small, fixed number.

    Each step is written before the next, for Spark would otherwise put its expression in
    the place of its name, and compute it anew for every atom.
    """
    row = sizes.groupBy().agg(F.sort_array(F.collect_list(F.struct("atom", "size"))).alias("atoms"),
                              F.coalesce(F.sum("size"), F.lit(0)).alias("total"))
    # Giants: in falling order of size, as long as one exceeds an equal part of what is left.
    least = f"""aggregate(slice(sort_array(transform(atoms, x -> x.size), false), 1, {shards - 1}),
        struct(0L AS n, total AS rest, total + 1L AS least), (a, x) -> if(x * ({shards} - a.n) > a.rest,
        struct(a.n + 1L AS n, a.rest - x AS rest, x AS least), a), a -> a.least)"""
    row = stored(row.selectExpr("atoms", f"{least} AS giant"), "giants")
    row = stored(row.selectExpr("transform(filter(atoms, x -> x.size >= giant), x -> x.atom) AS alone",
                                "filter(atoms, x -> x.size < giant) AS rest",
                                "transform(filter(atoms, x -> x.size < giant), x -> x.size) AS sizes"), "rest")
    row = stored(row.selectExpr("*", f"{shards}L - size(alone) AS shards", "coalesce(array_max(sizes), 0L) AS largest",
                                "aggregate(sizes, 0L, (a, x) -> a + x) AS total"), "totals")
    middle = "(r.low + r.high) DIV 2"
    search = f"""aggregate(sequence(1, 64), struct(greatest(largest, total DIV shards) AS low,
        total DIV shards + largest + 1L AS high), (r, i) -> if(r.low >= r.high, r,
        if({_FILLED.format(sizes="sizes", capacity=f"({middle})")} <= shards,
           struct(r.low AS low, {middle} AS high), struct({middle} + 1L AS low, r.high AS high))), r -> r.high)"""
    row = stored(row.selectExpr("alone", "rest", f"{search} AS capacity"), "capacity")
    cuts = """aggregate(rest, struct(CAST(array() AS ARRAY<INT>) AS cuts, 0L AS fill), (a, x) ->
        if(a.fill + x.size > capacity, struct(array_append(a.cuts, x.atom) AS cuts, x.size AS fill),
           struct(a.cuts AS cuts, a.fill + x.size AS fill)), a -> a.cuts)"""
    row = stored(row.selectExpr("alone", "rest", f"{cuts} AS cuts"), "points")
    contiguous = row.selectExpr("alone", "cuts", "explode(rest) AS x").selectExpr(
        "x.atom AS atom", "size(alone) + size(filter(cuts, c -> c <= x.atom)) AS shard")
    return contiguous.unionAll(row.selectExpr("posexplode(alone) AS (shard, atom)").select("atom", "shard"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and place of every row of ``docs``; rows with equal texts share a shard.

    ``size`` is the length of the text in bytes (null: none) and 8 more; ``slot`` numbers a
    shard's rows without gaps from 0. Rows with null or repeated ids are placed like others.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"), F.pmod(F.xxhash64(text), F.lit(ATOMS)).cast("int").alias("atom"))
        .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")), "sizes")
    counts = stored(rows.groupBy("atom", "part").agg(F.sum("size").alias("size"), F.count("*").alias("n")), "atoms")
    shard_of = stored(cut_points(counts.groupBy("atom").agg(F.sum("size").alias("size")), shards), "cuts")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row for each atom, and for each shard and part: both bounds are fixed.
    starts = (counts.join(F.broadcast(shard_of), "atom").groupBy("shard", "part").agg(F.sum("n").alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "crc", "size"))
    return (rows.join(F.broadcast(shard_of), "atom").withColumn("place", place)
            .join(F.broadcast(starts), ["shard", "part"])
            .select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), F.lit("bytes").alias("law"),
                    F.col("shard").cast("int").alias("shard"), (F.col("first") + F.col("place") - 1).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the corpus in 24 shards of nearly equal bytes."""
    return shard_documents(read_table(spark, data_dir, "documents"))
