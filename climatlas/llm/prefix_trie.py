"""The trie of shared conversation beginnings, with sums over every node's members and subtree.

A conversation is a path of turn keys. Paths are dealt to tasks by range, equal ones by id, so a
conversation that a large share of the rows repeats is spread as well. Each task lays the turns
of its shard out as a padded matrix, a few columns at a time. Sorting its rows brings the members
of a node together; a mask of the columns that differ from the row above, accumulated by OR from
left to right, marks where the nodes of every depth begin, and ``reduceat`` sums them up.

Only nodes on a shard's first or last path can go on in another shard. Their partial sums are
joined by key afterwards. There are few of them: two paths for each shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climatlas.llm.storage import stored

#: Turns that are sorted and compared at once.
COLUMNS = 8
#: Paths that one task holds, in bytes; 16 for each turn and as much again for each conversation.
SHARD_BYTES = 1 << 25
#: Ids of a node that several shards share travel in texts of so many.
IDS_PER_TEXT = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"
NO_IDS = hashlib.sha256().hexdigest()

#: What a task returns: finished nodes, nodes on an edge of its shard, and ids that end at those.
_INNER, _EDGE, _ENDS = range(3)
_FIELDS = [("kind", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
           ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
           ("words", pa.int64()), ("side", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()), ("ends", pa.string())]
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_sequences(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of ``(key, words)`` in order.

    Turns are ordered by number, a null first, and by key where numbers are equal. A null role
    or text is an empty one. Equal roles and texts have equal keys, a 128-bit hash. Rows without
    a conversation id belong to none and are left out. An array holds the keys of a conversation's
    turns, never their texts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col(turn_col).alias("turn"), key.alias("key"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    found = (turns.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    return found.select("conv_id", F.transform("turns", lambda t: F.struct(t.key.alias("key"), t.words.alias("words"))).alias("turns"))


def _grow(ids: np.ndarray, sizes: np.ndarray, keys: np.ndarray, words: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The nodes of some conversations, in order of depth, and the node at which each one ends.

    ``keys`` (two numbers for a turn) and ``words`` hold the turns of all conversations behind one
    another, ``sizes`` how many each has.
    """
    starts = np.cumsum(sizes) - sizes
    end = np.zeros(len(ids), np.int64)
    group = np.zeros(len(ids), np.int64)  # equal where all turns so far are
    levels = [(np.array([0]), np.array([0]), np.array([len(ids)]), ids.min(keepdims=True), np.array([0]))]
    count, columns = 1, np.arange(COLUMNS)
    for depth in range(0, int(sizes.max()), COLUMNS):
        rows = np.flatnonzero(sizes > depth)
        real = columns < (sizes[rows] - depth)[:, None]
        place = np.where(real, starts[rows][:, None] + depth + columns, 0)
        padded = np.where(real[:, :, None], keys[place], 0)
        order = np.lexsort([*padded.reshape(len(rows), -1).T[::-1], group[rows]])
        rows, real, place, padded = rows[order], real[order], place[order], padded[order]
        differs = np.ones((len(rows), COLUMNS), bool)
        differs[1:] = (padded[1:] != padded[:-1]).any(axis=2)
        differs[1:, 0] |= group[rows[1:]] != group[rows[:-1]]
        begins = np.logical_or.accumulate(differs, axis=1)
        for k in range(min(COLUMNS, int(sizes.max()) - depth)):
            own = np.flatnonzero(real[:, k])
            first = np.flatnonzero(begins[own, k])
            members = np.diff(np.r_[first, len(own)])
            levels.append((np.full(len(first), depth + k + 1), end[rows[own[first]]], members,
                           np.minimum.reduceat(ids[rows[own]], first), words[place[own[first], k]]))
            end[rows[own]] = count + np.repeat(np.arange(len(first)), members)
            count += len(first)
        group[rows] = np.cumsum(begins[:, -1])
    return dict(zip(("depth", "parent", "n_convs", "conv_id", "words"), map(np.concatenate, zip(*levels)))), end


def _sum_up(nodes: dict[str, np.ndarray], on_edge: np.ndarray) -> None:
    """Add every node's children, leaves and saved tokens, from the deepest nodes upwards.

    Nodes on an edge are counted when all shards are joined; their sums hold finished nodes only.
    """
    children, leaves, saved = np.zeros((3, len(on_edge)), np.int64)
    bounds = np.searchsorted(nodes["depth"], np.arange(nodes["depth"][-1] + 2))
    for a, b in zip(bounds[-2::-1], bounds[:0:-1]):
        inner = a + np.flatnonzero(~on_edge[a:b])
        leaves[inner] += children[inner] == 0
        saved[inner] += (nodes["n_convs"][inner] - 1) * nodes["words"][inner]
        for sums, own in ((children, 1), (leaves, leaves[inner]), (saved, saved[inner])):
            np.add.at(sums, nodes["parent"][inner], own)
    nodes |= {"n_children": children, "n_leaves": leaves, "saved_tokens": saved}


def _beginnings(path: bytes) -> list[bytes]:
    """A hash of every beginning of a path, from none of its turns to all."""
    digest, found = hashlib.md5(), []
    for at in range(0, len(path), 16):
        found.append(digest.digest())
        digest.update(path[at:at + 16])
    return [*found, digest.digest()]


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard; see the module's description."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    ids, paths = rows["conv_id"].to_numpy(), rows["path"].to_pylist()
    words = rows["words"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    keys = np.frombuffer(b"".join(paths), ">u8").astype(np.uint64).reshape(-1, 2)
    nodes, end = _grow(ids, np.array([len(p) // 16 for p in paths]), keys, words)
    count = len(nodes["depth"])

    key = np.full(count, None, object)
    sides = []
    for row in (min(range(len(paths)), key=paths.__getitem__), max(range(len(paths)), key=paths.__getitem__)):
        side = [int(end[row])]
        while side[-1]:
            side.append(int(nodes["parent"][side[-1]]))
        sides.append(side[::-1])
        key[side[::-1]] = _beginnings(paths[row])
    on_edge = key != None  # noqa: E711
    _sum_up(nodes, on_edge)

    def batch(kind: int, n: int, **columns) -> pa.RecordBatch:
        columns["kind"] = np.full(n, kind)
        return pa.RecordBatch.from_arrays([pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in _FIELDS],
                                          [c for c, _ in _FIELDS])

    order = np.lexsort([ids, end])
    ending, first = np.unique(end[order], return_index=True)
    digests = np.full(count, NO_IDS, object)
    shared = []
    for node, a, b in zip(ending.tolist(), first.tolist(), [*first[1:].tolist(), len(ids)]):
        own = ids[order[a:b]]
        if on_edge[node]:
            shared += [(key[node], int(own[i]), ",".join(map(str, own[i:i + IDS_PER_TEXT].tolist()))) for i in range(0, len(own), IDS_PER_TEXT)]
        else:
            digests[node] = hashlib.sha256(",".join(map(str, own.tolist())).encode()).hexdigest()
    if shared:
        yield batch(_ENDS, len(shared), **dict(zip(("key", "conv_id", "ends"), zip(*shared))))
    inner, parent = np.flatnonzero(~on_edge), nodes["parent"]
    yield batch(_INNER, len(inner), **{c: v[inner] for c, v in nodes.items() if c != "parent"}, ends=digests[inner],
                parent_key=key[parent[inner]], parent_conv_id=nodes["conv_id"][parent[inner]])
    counted: set[int] = set()
    for place, side in enumerate(sides):
        new = np.array([node not in counted for node in side])
        counted.update(side)
        sums = {c: nodes[c][side] * new for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
        yield batch(_EDGE, len(side), **sums, **{c: nodes[c][side] for c in ("conv_id", "depth", "words")}, key=key[side],
                    parent_key=[None, *key[side[:-1]]], side=np.full(len(side), 2 * TaskContext.get().partitionId() + place))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each key's ids, which come in texts; a text is hashed as it passes by."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
                if key == last:
                    digest.update(b"," + text.encode())
                    continue
                if digest:
                    done.append((last, digest.hexdigest()))
                last, digest = key, hashlib.sha256(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_pydict({"key": [last], "ends_sha256": [digest.hexdigest()]})

    return (ends.select("key", "conv_id", "ends").repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(hashed, "key binary, ends_sha256 string"))


def _joined_edges(parts: DataFrame) -> DataFrame:
    """Whole nodes from the parts that shards hold of them.

    A subtree's sum is taken along the sides of the shards: every node counts on one side, and
    adds to the nodes above it there. All sides that meet a node then add up to its subtree.
    """
    edges = parts.where(F.col("kind") == _EDGE)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = edges.groupBy("key", "parent_key", "depth", "words").agg(*sums, F.min("conv_id").alias("conv_id"), F.min("side").alias("side"))
    below = whole.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("n_edges"))
    children = F.col("n_children") + F.coalesce("n_edges", F.lit(0))
    whole = stored(whole.join(below, "key", "left").select(
        "key", "parent_key", "depth", "conv_id", "n_convs", "side", children.alias("n_children"),
        (F.col("n_leaves") + (children == 0).cast("long")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "shared-nodes")
    upwards = Window.partitionBy("side").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    subtrees = (edges.select("key", "side", "depth").join(whole.select("key", "side", "n_leaves", "saved_tokens"), ["key", "side"], "left")
                .select("key", *[F.sum(F.coalesce(c, F.lit(0))).over(upwards).alias(c) for c in ("n_leaves", "saved_tokens")])
                .groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    above = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (whole.drop("n_leaves", "saved_tokens", "side").join(subtrees, "key").join(above, "parent_key", "left")
            .join(_digests(parts.where(F.col("kind") == _ENDS)), "key", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_IDS))))


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row for every distinct beginning of a conversation, from none of its turns to all.

    ``sequences`` has ``conv_id``, once each, and ``turns`` as ``turn_sequences`` gives them; an
    empty or null array is a conversation without a turn. A node's members are the conversations
    that begin with it, ``n_convs`` in number, and ``conv_id`` is the smallest of them. A leaf has
    no child. ``saved_tokens`` sums, over the node and all below, the words of the last turn for every
    member but one. ``ends_sha256`` is the digest of the ids of the members that end there, in
    ascending decimals with commas. No conversation, no node.
    """
    path = F.unhex(F.array_join(F.coalesce(F.col("turns.key"), F.array().cast("array<string>")), ""))
    rows = stored(sequences.select("conv_id", path.alias("path"), F.coalesce("turns.words", F.array().cast("array<int>")).alias("words")), "paths")
    size = rows.agg(F.sum(F.length("path") + 16)).first()[0] or 0
    shards = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    kinds = {pa.int64(): "long", pa.binary(): "binary", pa.string(): "string"}
    parts = stored(rows.repartitionByRange(shards, "path", "conv_id").mapInArrow(_shard, ", ".join(f"{c} {kinds[t]}" for c, t in _FIELDS)),
                   "shards")
    edges = stored(_joined_edges(parts), "edges")
    inner = parts.where(F.col("kind") == _INNER).withColumnRenamed("ends", "ends_sha256")
    above = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    below_edges = (inner.where(F.col("parent_key").isNotNull()).join(above, "parent_key").withColumn("parent_conv_id", F.col("parent")))
    return (inner.where(F.col("parent_key").isNull()).select(_RESULT).unionByName(below_edges.select(_RESULT))
            .unionByName(edges.select(_RESULT)))
