"""Near-duplicate documents by weighted MinHash signatures and a banded join.

A document is the weighted set of its five-word shingles; a shingle's weight grows with the
logarithm of its count. Every shingle throws the same hashed darts everywhere, at a rate of
one for each unit of weight and of rank; a document keeps those that land below its weight.
The earliest dart in each of 120 coordinates is the signature (DartMinHash), so two documents
agree in a coordinate with the probability of their weighted Jaccard similarity.

Documents that agree in all five coordinates of one of 24 bands become candidates: at a
similarity of 0.8 a pair is missed once in 14,000 times. Candidates are linked if the exact
Jaccard similarity of their shingle sets is at least 0.8.

A group that shares a band is not paired up at once. Its members first meet one leader, the member
with the most neighbours in all its bands. Where copies were edited one by one, that is a text close to
the original, which resembles them more than they do each other. Groups that still hold several
classes get more and more fresh leaders, each compared with the members of other classes, until
one class is left or every member has led.

Most of these comparisons are settled by counting. Let a text differ from its group's first
leader in ``apart`` shingles, ``own`` of which no other open text has. Two texts then differ from
each other in all their own shingles, and at least in as many further ones as their other
differences differ in number. A bitmap of 1,024 bits, in which each shingle flips one, gives a second
bound: two texts differ in at least as many shingles as their bitmaps in bits. Pairs that exceed what
a similarity of 0.8 allows are never made. Both bounds are exact, so no link is lost; texts of several
thousand words pass the second one more often and are then compared in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.llm.components import components
from climatlas.llm.key_filter import rows_with_keys
from climatlas.llm.storage import Scratch, stored
from climatlas.llm.text import by_text, mix, shingles, slices, words
from climatlas.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, ROWS = 24, 5
MORE_LEADERS = 8
#: Words of 64 bits in the bitmap of a text's shingles.
MARK_WORDS = 16
#: Similar sets differ in at most this share of the sum of their sizes.
MAX_APART = (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY)

_STEP = np.uint64(0xD1342543DE82EF95)
_LOW = np.uint64((1 << 40) - 1)


def _shingle_sets(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle and count of every distinct shingle, in order."""
    found = words(texts)
    first, value = shingles(found, SHINGLE_WORDS)
    key, count = np.unique(by_text(found.text[first], value), return_counts=True)
    return (key >> np.uint64(40)).astype(np.int64), key & _LOW, count


def dart_signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int,
                    size: int) -> np.ndarray:
    """Earliest dart of each coordinate, one row for each text; a text without elements gets 0.

    ``text`` numbers the sets, ``element`` holds hashes and ``weight`` positive weights.
    """
    signature = np.zeros((n_texts, size), np.uint64)
    darts = size * (math.log(size) + 3)
    total = np.bincount(text, weight, n_texts)
    todo = total > 0
    while todo.any():
        own = todo[text]
        cells = np.ceil(weight[own]).astype(np.int64)
        cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
        at = np.repeat(text[own], cells)
        room = np.repeat(weight[own], cells) - cell
        seed = mix(np.repeat(element[own], cells) + cell.astype(np.uint64) * _STEP)
        last, rank = darts / total[at], np.zeros(len(at))
        thrown = []
        while len(at):
            seed = mix(seed + _STEP)
            rank = rank - np.log(((seed >> np.uint64(11)).astype(float) + 0.5) / 2.0**53)
            live = rank < last
            at, room, seed, rank, last = at[live], room[live], seed[live], rank[live], last[live]
            dart = mix(seed ^ _STEP)
            under = (dart >> np.uint64(40)).astype(float) / 2.0**24 < room
            thrown.append((at[under], rank[under], dart[under]))
        at, rank, dart = (np.concatenate(x) for x in zip(*thrown))
        slot = at * size + (dart % np.uint64(size)).astype(np.int64)
        order = np.lexsort((rank, slot))
        slot, first = np.unique(slot[order], return_index=True)
        signature.reshape(-1)[slot] = dart[order][first] | np.uint64(1)
        todo &= (signature == 0).any(axis=1)
        darts *= 2
    return signature


def _band_keys(batches):
    for batch in batches:
        keys = []
        for texts in slices(batch.column("text")):
            text, element, count = _shingle_sets(texts)
            signature = dart_signatures(text, element, 1 + np.log2(count), len(texts), BANDS * ROWS)
            band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
            for row in range(ROWS):
                band = mix(band * _STEP + signature[:, row::ROWS])
            keys += [x.tolist() if s[0] else None for x, s in zip(band.view(np.int64), signature)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "h1", "h2")), pa.array(keys, pa.list_(pa.int64()))],
            ["id", "h1", "h2", "bands"])


def _shingle_bytes(batches):
    for batch in batches:
        sets = []
        for texts in slices(batch.column("text")):
            text, element, _ = _shingle_sets(texts)
            limits = np.searchsorted(text, np.arange(len(texts) + 1))
            small = (element >> np.uint64(8)).astype(np.uint32)
            sets += [small[a:b].tobytes() for a, b in zip(limits[:-1], limits[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])


def _open_shingles(batches):
    for batch in batches:
        for texts in slices(batch.column("text")):
            text, element, _ = _shingle_sets(texts)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(text + texts.first)), pa.array(element.view(np.int64))],
                                             ["id", "shingle"])


def _compared(batches):
    for batch in batches:
        apart, similar = [], []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = (np.frombuffer(v.as_py(), np.uint32) for v in (x, y))
            both = len(np.intersect1d(x, y))
            apart.append(len(x) + len(y) - 2 * both)
            similar.append(both >= MIN_SIMILARITY * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(apart, pa.int64()), pa.array(similar, pa.bool_())],
                                         ["a", "b", "apart", "similar"])


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs(a, b)`` with the number of shingles that only one has, and whether they are similar enough."""
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .mapInArrow(_compared, "a long, b long, apart long, similar boolean"))


def _own_shingles(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, size, own, marks)``: distinct shingles of each of ``ids``, those that none of the others has, and the bitmap."""
    found = rows_with_keys(texts, ids, "id").join(ids, "id").mapInArrow(_open_shingles, "id long, shingle long")
    single = (found.groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
              .groupBy("id").agg(F.count("*").alias("own")))
    bit = F.expr("shiftleft(1L, CAST(shiftright(shingle, 4) & 63 AS INT))")
    marks = [F.bit_xor(F.when(F.col("shingle") % MARK_WORDS == k, bit).otherwise(F.lit(0).cast("long"))) for k in range(MARK_WORDS)]
    sizes = found.groupBy("id").agg(F.count("*").alias("size"), F.array(*marks).alias("marks"))
    return sizes.join(single, "id", "left").select("id", "size", F.coalesce("own", F.lit(0)).alias("own"), "marks")


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def linked_documents(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """``(node, component)`` of the documents of ``sketches(id, bands)`` that have a link."""
    scratch = Scratch(texts.sparkSession)
    banded = sketches.select("id", F.explode("bands").alias("band"))
    sizes = scratch.keep(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "bands")
    shared = scratch.keep(rows_with_keys(banded, sizes, "band").join(sizes, "band"), "shared")
    central = F.max_by("id", F.struct("weight", -F.col("id"))).alias("leader")
    leaders = shared.join(shared.groupBy("id").agg(F.sum("n").alias("weight")), "id").groupBy("band").agg(central)
    pairs = scratch.keep(shared.join(leaders, "band").where("id <> leader").select(*_ordered("id", "leader")).distinct(), "candidates")
    near = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    sets = scratch.keep(rows_with_keys(texts, near, "id").mapInArrow(_shingle_bytes, "id long, shingles binary"), "shingles")
    compared = scratch.keep(_compare(pairs, sets), "compared")
    classes = components(compared.where("similar"))
    members = _open_members(shared.where("n > 2").join(leaders, "band").where("id <> leader"), compared, classes, texts, scratch)
    led, limit = 0, MORE_LEADERS
    while True:
        members = scratch.keep(_unsettled(members, classes), "unsettled")
        if members.isEmpty():
            scratch.drop(sizes, shared, pairs, sets, compared, members)
            return classes
        # A member leads once: in the round that its place in the group, by a hash, falls to.
        place = F.pmod(F.xxhash64("id"), F.col("n"))
        fresh = members.where((place >= led) & (place < limit)).select(
            "band", F.col("id").alias("leader"), *[F.col(c).alias(f"own_{c}") for c in ("class", "far", "near", "room", "marks")])
        differ = sum(F.bit_count(F.get("marks", F.lit(k)).bitwiseXOR(F.get("own_marks", F.lit(k)))) for k in range(MARK_WORDS))
        pairs = stored(members.join(fresh, "band").where("class <> own_class AND far + own_near <= 0 AND near + own_far <= 0")
                       .where(differ <= F.col("room") + F.col("own_room"))
                       .select(*_ordered("id", "leader")).distinct(), "candidates")
        found = stored(_compare(pairs, sets).where("similar"), "similar")
        if not found.isEmpty():
            classes = components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(found.select("a", "b")))
        members = members.where(F.col("n") > limit).drop("class")
        led, limit = limit, limit * MORE_LEADERS


def _with_classes(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``members`` with the class of each; a document is looked up once for all groups it belongs to."""
    groups = members.groupBy("id").agg(F.collect_list(F.struct(*[c for c in members.columns if c != "id"])).alias("groups"))
    return (groups.join(classes, groups.id == classes.node, "left")
            .select("id", F.coalesce("component", "id").alias("class"), F.inline("groups"))
            .select(*members.columns, "class"))


def _open_members(members: DataFrame, compared: DataFrame, classes: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Members of groups with several classes, with bounds on how much they differ from others.

    Two members can only be similar if ``far`` of each and ``near`` of the other add up to 0 or less,
    and if their ``marks`` differ in no more bits than both have ``room`` for.
    """
    placed = _with_classes(members, classes)
    mixed = placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    found = scratch.keep(placed.join(mixed.select("band"), "band").select("band", "n", "id", *_ordered("id", "leader")), "open")
    counts = scratch.keep(_own_shingles(texts, found.select("a").union(found.select("b")).distinct().withColumnRenamed("a", "id")), "own")
    room = MAX_APART * F.col("size") + 1e-6
    return (found.join(compared, ["a", "b"]).join(counts, "id")
            .select("band", "n", "id", (F.col("apart") - room).alias("far"), (2 * F.col("own") - F.col("apart") - room).alias("near"),
                    room.alias("room"), "marks"))


def _unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members that may still be similar to one of another class in their group."""
    placed = _with_classes(members, classes)
    groups = (placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.min("near").alias("nearest"))
              .where("low < high"))
    return placed.join(groups, "band").where("far + nearest <= 0").select(placed.columns)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, class_id, copy_of)`` for every row of ``docs``.

    ``copy_of`` is the smallest id with the same text and ``class_id`` the smallest id among
    the texts linked to it, directly or through others; the document with ``doc_id ==
    class_id`` represents its class. A null text counts as an empty one. Texts without words
    are only ever copies of equal texts. A row without an id gets a null class.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    known = texts.where("id IS NOT NULL")
    sketches = stored(known.select("id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"), "text")
                      .mapInArrow(_band_keys, "id long, h1 long, h2 long, bands array<long>"), "sketches")
    copies = stored(sketches.groupBy("h1", "h2").agg(F.min("id").alias("copy_of"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "copies")
    members = stored(sketches.join(copies, ["h1", "h2"], "left")
                     .select("id", F.coalesce("copy_of", "id").alias("copy_of"),
                             F.when(F.coalesce("copy_of", "id") == F.col("id"), F.col("bands")).alias("bands")),
                     "members")
    classes = linked_documents(members.where("bands IS NOT NULL"), known)
    found = (members.join(classes, members.copy_of == classes.node, "left")
             .select(F.col("id").alias(id_col), F.coalesce("component", "copy_of").alias("class_id"), "copy_of"))
    return found.unionByName(texts.where("id IS NULL").select(
        F.col("id").alias(id_col), F.col("id").alias("class_id"), F.col("id").alias("copy_of")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document of the corpus."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
